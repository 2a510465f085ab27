"""Bags: the current feature vector of every tile, grouped by (preset, slide).

The feature store holds repeated writes and re-extractions. A tile is
(preset, slide, tile_idx); its current row is the latest ``extracted_at``, ties to the
smallest ``tile_id``.

Partitioning: tiles are hash-partitioned by ``(preset, slide, tile_idx div 4096)``. A bag
of up to 4096 tiles therefore sits in one partition, so every per-bag aggregate is
mostly finished map-side, while a huge bag is spread over many partitions instead of
landing in one task. The dedupe window runs on the same partitioning with no extra
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagspark.operators.annotations import encode_labels, slide_labels
from bagspark.operators.ordering import bucketed_rank

#: Tiles per bag bucket: a bag bucket holds at most this many distinct tiles.
BAG_BUCKET_TILES = 4096
TILE_KEY = ["preset", "slide", "tile_idx"]
BAG_KEY = ["preset", "slide"]


def bag_bucket() -> Column:
    return F.floor(F.col("tile_idx") / F.lit(BAG_BUCKET_TILES)).cast("int")


def bag_partitioned(tiles: DataFrame) -> DataFrame:
    """Hash-partition tiles by (preset, slide, bucket); adds column ``bucket``."""
    return tiles.withColumn("bucket", bag_bucket()).repartition("preset", "slide", "bucket")


def _current_window():
    return Window.partitionBy("preset", "slide", "bucket", "tile_idx").orderBy(
        F.col("extracted_at").desc(), F.col("tile_id").asc()
    )


def current_tiles(features: DataFrame, keep_bucket: bool = False) -> DataFrame:
    """The current row of every tile (one per preset, slide, tile_idx)."""
    w = _current_window()
    out = (
        bag_partitioned(features)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )
    return out if keep_bucket else out.drop("bucket")


def dedupe_tile_features(features: DataFrame) -> DataFrame:
    """Current row per tile with ``n_versions``, the distinct tile ids seen for it."""
    w = _current_window()
    versions = Window.partitionBy("preset", "slide", "bucket", "tile_idx")
    return (
        bag_partitioned(features)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("n_versions", F.size(F.collect_set("tile_id").over(versions)).cast("long"))
        .where("_rn = 1")
        .select(
            "preset", "slide", "tile_idx", "tile_id", "loc_x", "loc_y", "features",
            "extracted_at", "n_versions",
        )
    )


def features_ok(features: Column) -> Column:
    """Vector present and free of NaN."""
    return features.isNotNull() & ~F.exists(features, lambda x: F.isnan(x))


def tile_manifest(features: DataFrame) -> DataFrame:
    """Per bag: current tiles, usable tiles, all rows and the latest extraction.

    Raises ``ValueError`` when the store is empty.
    """
    if features.isEmpty():
        raise ValueError("the feature store is empty: no tiles to list")
    w = _current_window()
    tagged = bag_partitioned(features).withColumn("_rn", F.row_number().over(w))
    return tagged.groupBy(*BAG_KEY).agg(
        F.count_if(F.col("_rn") == 1).alias("n_tiles"),
        F.count_if((F.col("_rn") == 1) & features_ok(F.col("features"))).alias("n_usable"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("extracted_at").alias("last_extracted"),
    )


def bag_health(current: DataFrame) -> DataFrame:
    """Per bag: tile count, width and the first reason it is unusable (or null).

    Aggregated per (preset, slide, bucket) first, then per bag, so a huge bag is reduced
    in parallel.
    """
    size = F.size("features")
    part = current.groupBy(*BAG_KEY, "bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("features").isNull()).alias("_nulls"),
        F.count_if(F.col("features").isNotNull() & F.exists("features", lambda x: F.isnan(x))).alias("_nans"),
        F.min(F.when(F.col("features").isNotNull(), size)).alias("_wmin"),
        F.max(F.when(F.col("features").isNotNull(), size)).alias("_wmax"),
    )
    bag = part.groupBy(*BAG_KEY).agg(
        F.sum("_n").alias("n_tiles"),
        F.sum("_nulls").alias("_nulls"),
        F.sum("_nans").alias("_nans"),
        F.min("_wmin").alias("_wmin"),
        F.max("_wmax").alias("_wmax"),
    )
    reason = (
        F.when(F.col("n_tiles") == 0, "empty")
        .when(F.col("_nulls") > 0, "null_features")
        .when(F.col("_nans") > 0, "nan_features")
        .when(F.col("_wmin") != F.col("_wmax"), "mixed_width")
    )
    return bag.select(
        *BAG_KEY,
        F.col("n_tiles").cast("long").alias("n_tiles"),
        F.when(F.col("_wmin") == F.col("_wmax"), F.col("_wmin")).cast("int").alias("width"),
        reason.alias("reason"),
        F.col("_wmin").alias("width_min"),
        F.col("_wmax").alias("width_max"),
    )


def valid_bag_tiles(features: DataFrame, n_in: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(tiles of valid bags, per-bag health). ``n_in`` also requires that width."""
    current = current_tiles(features, keep_bucket=True)
    health = bag_health(current)
    ok = F.col("reason").isNull()
    if n_in is not None:
        ok = ok & (F.col("width") == n_in)
    valid = health.where(ok).select(*BAG_KEY)
    return current.join(valid, BAG_KEY, "left_semi"), health


def bag_stats(features: DataFrame) -> DataFrame:
    """Per preset: bag count, mean tiles per bag truncated, and the shared width."""
    health = bag_health(current_tiles(features, keep_bucket=True))
    return health.groupBy("preset").agg(
        F.count(F.lit(1)).alias("n_bags"),
        F.floor(F.avg("n_tiles")).cast("long").alias("avg_tiles"),
        F.min("width_min").alias("_wmin"),
        F.max("width_max").alias("_wmax"),
    ).select(
        "preset",
        "n_bags",
        "avg_tiles",
        F.when(F.col("_wmin") == F.col("_wmax"), F.col("_wmin")).cast("int").alias("width"),
        F.coalesce(F.col("_wmin") != F.col("_wmax"), F.lit(False)).alias("mixed_width"),
    )


def instance() -> Column:
    """One bag instance: tile index, grid location and vector."""
    return F.struct("tile_idx", "loc_x", "loc_y", "features")


def nest_bags(tiles: DataFrame) -> DataFrame:
    """(preset, slide, instances sorted by tile_idx) from per-tile rows."""
    return tiles.groupBy(*BAG_KEY).agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.sort_array(F.collect_list(instance())).alias("instances"),
    )


def build_bags(features: DataFrame, max_tiles: int | None = None) -> DataFrame:
    """One nested bag per (preset, slide) of current tiles with features.

    With ``max_tiles`` a bag keeps the tiles with the smallest
    ``xxhash64(preset, slide, tile_idx)``: fixed for any partitioning and rerun, and a
    bag at or under the cap keeps everything. The last hash that each bag keeps is found from
    the tiles' keys alone; vectors are only compared with it.
    """
    tiles = current_tiles(features).where(F.col("features").isNotNull())
    if max_tiles is None:
        return tiles.groupBy(*BAG_KEY).agg(
            F.count(F.lit(1)).alias("n_tiles"),
            F.count(F.lit(1)).alias("n_total"),
            F.sort_array(F.collect_list(instance())).alias("instances"),
        )
    place = F.struct(F.xxhash64("preset", "slide", "tile_idx").alias("hash"), "tile_idx")
    cuts = last_kept(features, place, max_tiles)
    kept = tiles.join(cuts, BAG_KEY).where(place <= F.col("_last"))
    return kept.groupBy(*BAG_KEY).agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.first("n_total").cast("long").alias("n_total"),
        F.sort_array(F.collect_list(instance())).alias("instances"),
    )


def last_kept(features: DataFrame, place: Column, max_tiles: int) -> DataFrame:
    """Per bag: ``n_total`` tiles with a vector, and ``_last``, the ``place`` of the last to keep.

    Tiles are counted by hash range; only the range in which the cap lies is put in order.
    """
    keys = features.select("tile_id", *TILE_KEY, "extracted_at", F.col("features").isNotNull().alias("whole"))
    placed = current_tiles(keys).where("whole").select(*BAG_KEY, place.alias("_place"))
    ranked = bucketed_rank(
        placed, groups=BAG_KEY, bucket=F.shiftright(F.col("_place.hash"), 52), order=[F.col("_place")], name="_rank", count_name="n_total"
    )
    return ranked.where(F.col("_rank") == F.least(F.col("n_total"), F.lit(max_tiles))).select(*BAG_KEY, "n_total", F.col("_place").alias("_last"))


def select_bags(features: DataFrame, cohort: DataFrame) -> DataFrame:
    """Current tiles of slides listed in ``cohort`` (semi join, any label)."""
    slides = cohort.where(F.col("slide").isNotNull()).select("slide")
    return current_tiles(features).join(slides, "slide", "left_semi").select(
        "preset", "slide", "tile_idx", "loc_x", "loc_y", "features"
    )


def label_bags(features: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each bag with its slide's label and class index; unlabelled bags drop."""
    bags = features.groupBy(*BAG_KEY).agg(F.count_distinct("tile_idx").alias("n_tiles"))
    labels = slide_labels(cohort).join(encode_labels(cohort).select("label", "class_idx"), "label")
    return bags.join(labels, "slide").select("preset", "slide", "label", "class_idx", "n_tiles")


def pending_slides(cohort: DataFrame, features: DataFrame, preset: str) -> DataFrame:
    """Labelled slides with no usable vector yet at ``preset`` (anti join)."""
    candidates = (
        cohort.where(F.col("slide").isNotNull() & F.col("label").isNotNull()).select("slide").distinct()
    )
    done = features.where((F.col("preset") == preset) & F.col("features").isNotNull()).select("slide")
    return candidates.join(done, "slide", "left_anti")
