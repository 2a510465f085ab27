"""Jobs over slide files, headers, pretiled folders and the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import bags as B
from bagspark.operators import slides as S
from bagspark.operators import tiles as T
from bagspark.operators.ordering import bucketed_rank
from bagspark.session import is_nonempty_dataset, run_dir, shared_dir
from bagspark.sources.catalog import read_table
from bagspark.sources.stores import model_store, write_nested_bags, write_tile_store
from bagspark.sources.tile_files import decode_tiles
from bagspark.streaming.incremental import not_yet_stored

PRETILED_ROOT = "file:/mnt/pretiled/"
MODELS_ROOT = "file:/mnt/project/models/"


def slide_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return S.slide_catalog(read_table(spark, root, "slide_files"))


def slide_properties_job(spark: SparkSession, root: str) -> DataFrame:
    return S.slide_properties(read_table(spark, root, "slide_headers"))


def slide_magnification_job(spark: SparkSession, root: str) -> DataFrame:
    return S.slide_magnification(read_table(spark, root, "slide_headers"))


def average_mpp_job(spark: SparkSession, root: str) -> DataFrame:
    return S.average_mpp(read_table(spark, root, "slide_headers"))


def lowest_magnification_job(spark: SparkSession, root: str) -> DataFrame:
    return S.lowest_magnification(read_table(spark, root, "slide_headers"))


def tile_geometry_job(spark: SparkSession, root: str) -> DataFrame:
    return S.tile_geometry(spark, read_table(spark, root, "slide_headers"))


def slide_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return S.slide_reconcile(
        read_table(spark, root, "cohort_labels"),
        read_table(spark, root, "slide_files"),
        read_table(spark, root, "slide_headers"),
        read_table(spark, root, "tile_features"),
    )


def assign_batches(files: DataFrame, spark: SparkSession, size: int = 10) -> DataFrame:
    """Number files in path order from 0 and cut them into batches of ``size``.

    The global order is a range partitioning on path; each range partition is a bucket
    of the distributed rank. The partitioned listing is checkpointed so that the bucket
    counts and the rows come from the same partitioning.
    """
    shared_dir(spark)  # names the checkpoint folder where none is set
    ranged = (
        files.select("path")
        .repartitionByRange("path")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    ranked = bucketed_rank(ranged, groups=[], bucket=F.col("_part"), order=[F.col("path")], name="_rank")
    number = F.col("_rank") - 1
    return ranked.select(
        "path",
        F.floor(number / size).cast("int").alias("batch"),
        F.pmod(number, F.lit(size)).cast("int").alias("pos"),
    )


def assign_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_batches(read_table(spark, root, "slide_files"), spark, size=10)


def detect_pretiled_job(spark: SparkSession, root: str) -> DataFrame:
    labels = read_table(spark, root, "cohort_labels").where(F.col("slide").isNotNull())
    return T.detect_pretiled(read_table(spark, root, "tile_files"), PRETILED_ROOT, labels)


def tile_grid_job(spark: SparkSession, root: str) -> DataFrame:
    tiles = T.loose_tiles(read_table(spark, root, "tile_files"), PRETILED_ROOT)
    return T.tile_grid(tiles)


def ingest_pretiled(
    spark: SparkSession, files: DataFrame, labels: DataFrame, pretiled_root: str, store: str
) -> DataFrame:
    """Ingest a pretiled folder listing into the tile store; stored slides are skipped.

    Fails when the root holds no slide folder. Returns the store after the write.
    """
    tiles = T.loose_tiles(files, pretiled_root)
    if tiles.isEmpty():
        raise ValueError(f"no slide folder with tiles under {pretiled_root}")
    known = labels.where(F.col("slide").isNotNull()).select("slide").distinct()
    grid = T.tile_grid(tiles.join(known, "slide", "left_semi"))
    rows = grid.withColumn("preset", F.lit("pretiled"))
    stored = write_tile_store(spark, rows, store)
    return stored.select("slide", "path", "tile_idx", "loc_x", "loc_y")


def ingest_pretiled_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest twice into a fresh store: the second run adds nothing."""
    store = run_dir(spark, "tile_index")
    files = read_table(spark, root, "tile_files")
    labels = read_table(spark, root, "cohort_labels")
    ingest_pretiled(spark, files, labels, PRETILED_ROOT, store)
    return ingest_pretiled(spark, files, labels, PRETILED_ROOT, store)


def quarantine_bad_tiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Reason per tile; unusable tiles are also written apart."""
    q = T.quarantine_bad_tiles(read_table(spark, root, "tile_pixels"))
    q.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(run_dir(spark, "quarantine"))
    return q


def tile_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all tiles to a fresh store, then write again: the store keeps one copy."""
    store = run_dir(spark, "tile_store")
    pixels = read_table(spark, root, "tile_pixels")
    write_tile_store(spark, pixels, store)
    return write_tile_store(spark, pixels, store)


def features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_features")


def dedupe_tile_features_job(spark: SparkSession, root: str) -> DataFrame:
    return B.dedupe_tile_features(features(spark, root))


def tile_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return B.tile_manifest(features(spark, root))


def bag_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return B.bag_stats(features(spark, root))


def build_bags_job(spark: SparkSession, root: str) -> DataFrame:
    return B.build_bags(features(spark, root), max_tiles=500)


def select_bags_job(spark: SparkSession, root: str) -> DataFrame:
    return B.select_bags(features(spark, root), read_table(spark, root, "cohort_labels"))


def label_bags_job(spark: SparkSession, root: str) -> DataFrame:
    return B.label_bags(features(spark, root), read_table(spark, root, "cohort_labels"))


def pending_slides_job(spark: SparkSession, root: str) -> DataFrame:
    return B.pending_slides(read_table(spark, root, "cohort_labels"), features(spark, root), "Low")


def bag_store(spark: SparkSession, feats: DataFrame, store: str) -> DataFrame:
    """Write the tiles of valid bags by preset and slide and scan them back.

    Corrupt bags (a null vector, a NaN, mixed widths) are written to a report beside the
    store. No valid bag at all is an error.
    """
    tiles, health = B.valid_bag_tiles(feats)
    health.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(store.rstrip("/") + ".skipped")
    cols = ["preset", "slide", "tile_idx", "loc_x", "loc_y", "features"]
    written = write_tile_store(spark, tiles.select(*cols), store)
    if written.isEmpty():
        raise ValueError("no valid bag to store")
    return written


def bag_store_job(spark: SparkSession, root: str) -> DataFrame:
    return bag_store(spark, features(spark, root), run_dir(spark, "bag_store"))


def build_bag_store(spark: SparkSession, feats: DataFrame, store: str) -> DataFrame:
    """Validated nested bags, one per (preset, slide), appended when not yet stored.

    Invalid bags go to ``<store>.rejects`` with their reason, each once. Bags are built only for
    slides the store lacks, so a restart redoes nothing.
    """
    if is_nonempty_dataset(spark, store):
        feats = not_yet_stored(feats, spark.read.parquet(store), B.BAG_KEY)
    current = B.current_tiles(feats, keep_bucket=True)
    health = B.bag_health(current)
    rejects = store.rstrip("/") + ".rejects"
    invalid = health.where(F.col("reason").isNotNull()).select("preset", "slide", "n_tiles", "reason")
    if is_nonempty_dataset(spark, rejects):
        invalid = not_yet_stored(invalid, spark.read.parquet(rejects), B.BAG_KEY)
    invalid.write.mode("append").parquet(rejects)
    valid = health.where(F.col("reason").isNull()).select("preset", "slide", "width")
    nested = B.nest_bags(current.join(valid.select("preset", "slide"), B.BAG_KEY, "left_semi"))
    bags = nested.join(valid, B.BAG_KEY).select("preset", "slide", "n_tiles", "width", "instances")
    out = write_nested_bags(spark, bags, store)
    if out.isEmpty():
        raise ValueError("no valid bag to store")
    return out.select("preset", "slide", "n_tiles", "width", "instances")


def build_bag_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the store, then rerun: the second run adds nothing."""
    store = run_dir(spark, "bags")
    build_bag_store(spark, features(spark, root), store)
    return build_bag_store(spark, features(spark, root), store)


def model_store_job(spark: SparkSession, root: str) -> DataFrame:
    return model_store(read_table(spark, root, "model_files"), MODELS_ROOT)


def read_tiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded tiles of the pretiled folders; those that can't be decoded are written apart."""
    out = run_dir(spark, "decoded_tiles")
    decode_tiles(read_table(spark, root, "tile_images"), PRETILED_ROOT).write.parquet(f"{out}/all")
    tiles = spark.read.parquet(f"{out}/all")
    tiles.where("pixels IS NULL").select("path", "slide", "tile_idx").write.parquet(f"{out}/undecodable")
    return tiles.where("pixels IS NOT NULL")
