"""Jobs that turn slide images in blocks into pyramids and cut tiles from them.

The pyramid store is a folder with two Parquet tables: ``blocks``, partitioned by run and
level, and ``slides``, one status row per slide handled. A run writes its status rows last,
and blocks count only if their run has a status for the slide. So a run that breaks off
leaves nothing behind that a reader sees, and the next one starts its slides afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import pyramids as PY
from bagspark.operators.slides import slide_properties, tile_geometry
from bagspark.session import is_nonempty_dataset, materialize, run_dir
from bagspark.sources.catalog import read_table
from bagspark.sources.stores import BAG_KEY, write_tile_store
from bagspark.streaming.incremental import not_yet_stored

#: Side of the blocks that slide images are stored in, and how much smaller the images are
#: than the scans that their headers describe.
STORED_BLOCK, STORED_REDUCTION = 128, 16


def slide_extents(pieces: DataFrame, block: int) -> DataFrame:
    """Per slide: ``width``, ``height`` and why its pieces make no whole image, if they don't."""
    area = F.sum(F.col("width").cast("long") * F.col("height"))
    sizes = pieces.groupBy("slide").agg(
        F.max(F.col("bx") * block + F.col("width")).alias("width"),
        F.max(F.col("by") * block + F.col("height")).alias("height"),
        area.alias("_area"),
        (F.count("*") - F.count_distinct("bx", "by")).alias("_twice"),
        F.bool_and(PY.is_whole(F.col("pixels"), F.col("width"), F.col("height"))).alias("_whole"),
    )
    reason = F.when(~F.col("_whole"), "a piece has missing or truncated pixels").when(
        (F.col("_twice") > 0) | (F.col("_area") != F.col("width").cast("long") * F.col("height")), "the pieces do not cover the image once"
    )
    return sizes.select("slide", "width", "height", reason.alias("error"))


def build_pyramid(spark: SparkSession, pieces: DataFrame, store: str, block: int = STORED_BLOCK) -> DataFrame:
    """Add the pyramids of slides that the store lacks, and return the store's blocks.

    ``pieces`` holds level 0: ``slide``, ``bx``, ``by``, ``width``, ``height`` and RGB
    ``pixels``. A slide whose pieces are damaged or incomplete gets a ``failed`` status with
    the reason; it is tried again by the next run.
    """
    slides_path, blocks_path, run = f"{store}/slides", f"{store}/blocks", uuid.uuid4().hex
    if is_nonempty_dataset(spark, slides_path):
        done = spark.read.parquet(slides_path).where("status = 'converted'")
        pieces = not_yet_stored(pieces, done, ["slide"])
    levels = PY.level_count(F.col("width"), F.col("height"), block)
    sizes = slide_extents(pieces, block).withColumns({"levels": levels, "run": F.lit(run), "status": F.when(F.col("error").isNull(), "converted").otherwise("failed")})
    sizes.write.parquet(f"{store}/sizes/{run}")
    sizes = spark.read.parquet(f"{store}/sizes/{run}")
    whole = sizes.where("error IS NULL")
    top = whole.agg(F.max("levels")).first()[0] or 0
    for level in range(top):
        growing = whole.where(F.col("levels") > level).select("slide")
        if level == 0:
            made = pieces.withColumn("level", F.lit(0)).join(growing, "slide", "left_semi")
        else:
            below = spark.read.parquet(f"{blocks_path}/run={run}/level={level - 1}").withColumn("level", F.lit(level - 1))
            made = PY.next_level(below.join(growing, "slide", "left_semi"), block)
        made.select("slide", "bx", "by", "width", "height", "pixels").write.parquet(f"{blocks_path}/run={run}/level={level}")
    sizes.write.mode("append").parquet(slides_path)
    return read_pyramids(spark, store)


def read_pyramids(spark: SparkSession, store: str) -> DataFrame:
    """The blocks of all finished slides: ``slide``, ``level``, ``bx``, ``by``, size, ``pixels``."""
    finished = spark.read.parquet(f"{store}/slides").where("status = 'converted'").select("slide", "run")
    schema = "slide string, bx int, by int, width int, height int, pixels binary, run string, level int"
    if finished.isEmpty():
        return spark.createDataFrame([], schema).drop("run")
    blocks = spark.read.schema(schema).parquet(f"{store}/blocks")
    return blocks.join(finished, ["slide", "run"], "left_semi").select("slide", "level", "bx", "by", "width", "height", "pixels")


def build_pyramid_job(spark: SparkSession, root: str) -> DataFrame:
    """Build all pyramids, then run again, which adds nothing; a digest stands for the pixels."""
    store, pieces = run_dir(spark, "pyramids"), read_table(spark, root, "slide_blocks")
    build_pyramid(spark, pieces, store)
    return build_pyramid(spark, pieces, store).select("slide", "level", "bx", "by", "width", "height", F.md5("pixels").alias("digest"))


def extract_tiles(
    spark: SparkSession, pieces: DataFrame, headers: DataFrame, store: str, min_tissue: float = 0.4, covered: DataFrame | None = None
) -> DataFrame:
    """Cut the tissue tiles of every (preset, slide) that the store lacks; returns the store.

    The pairs in ``covered`` have tiles elsewhere and are not cut. A slide is cut at its own
    microns per pixel, or at the preset's where its header has none. Gaps and damaged pieces
    are background.
    """
    geometry = tile_geometry(spark, headers)
    wanted = pieces.select("slide").distinct().crossJoin(F.broadcast(geometry.select("preset")))
    if covered is not None:
        wanted = not_yet_stored(wanted, covered, BAG_KEY)
    if is_nonempty_dataset(spark, store):
        wanted = not_yet_stored(wanted, spark.read.schema("preset string, slide string").parquet(store), BAG_KEY)
    wanted = materialize(wanted, spark, "wanted_tiles")
    pieces = pieces.join(wanted, "slide", "left_semi")
    sizes = slide_extents(pieces, STORED_BLOCK).drop("error")
    mpp = slide_properties(headers).groupBy("slide").agg(F.min_by("mpp", "path").alias("mpp"))
    level0 = pieces.where(PY.is_whole(F.col("pixels"), F.col("width"), F.col("height"))).withColumn("level", F.lit(0))
    slides = sizes.join(mpp, "slide", "left")
    tiles = PY.extract_tiles(level0, slides, geometry, min_tissue, STORED_BLOCK, reduction=STORED_REDUCTION, wanted=wanted)
    # Writing in order reads its input twice; tiles are cut once.
    return write_tile_store(spark, materialize(tiles, spark, "cut_tiles"), store)


def extract_tiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Every kept tile's place and size in its slide."""
    pieces, headers = (read_table(spark, root, name) for name in ("slide_blocks", "slide_headers"))
    tiles = extract_tiles(spark, pieces, headers, run_dir(spark, "slide_tiles"))
    place = {k: (F.col(f"loc_{k}") * F.col("side")).cast("int") for k in ("x", "y")}
    return tiles.withColumns(place).select("preset", "slide", "x", "y", "side", F.col("width").alias("px"), "tissue_fraction")
