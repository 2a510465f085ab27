"""Pretiled folders: detect the layout, number loose tiles, quarantine bad pixels.

A pretiled root holds one folder per slide, each with loose tile images. Tiles get grid
coordinates from their sorted position in the folder, wrapping at a width of 32.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.operators.ordering import bucketed_rank

#: Loose tile suffixes, matched case-sensitively.
TILE_SUFFIXES = (".png", ".svs", ".tif", ".tiff")
GRID_WIDTH = 32
#: Characters by which the tiles of a folder are dealt out when they are numbered.
NAME_BUCKET_CHARS = 3


def _relative(path: Column, root: str) -> Column:
    root = root if root.endswith("/") else root + "/"
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30))


def _is_tile(name: Column) -> Column:
    cond = F.lit(False)
    for s in TILE_SUFFIXES:
        cond = cond | name.endswith(s)
    return cond


def folder_entries(files: DataFrame, root: str) -> DataFrame:
    """Files below ``root`` split into (path, folder, name, depth); depth 1 is the root."""
    rel = _relative(F.col("path"), root)
    parts = F.split(rel, "/")
    return (
        files.where(rel.isNotNull())
        .withColumn("_parts", parts)
        .select(
            "path",
            F.when(F.size("_parts") > 1, F.col("_parts")[0]).alias("folder"),
            F.element_at("_parts", -1).alias("name"),
            F.size("_parts").alias("depth"),
        )
    )


def detect_pretiled(files: DataFrame, root: str, known_ids: DataFrame | None = None) -> DataFrame:
    """One row: whether ``root`` is pretiled, with folder counts.

    Pretiled means at least one subfolder, every subfolder a known slide id (when ids are
    given) and every file directly inside a subfolder a tile image. Files in the root do
    not matter.
    """
    entries = folder_entries(files, root).where(F.col("folder").isNotNull())
    folders = entries.groupBy("folder").agg(
        F.bool_and(~((F.col("depth") == 2) & ~_is_tile(F.col("name")))).alias("_tiles_only")
    )
    if known_ids is not None:
        ids = known_ids.select(F.col("slide").alias("folder")).distinct().withColumn("_known", F.lit(True))
        folders = folders.join(ids, "folder", "left")
    else:
        folders = folders.withColumn("_known", F.lit(True))
    stats = folders.agg(
        F.count(F.lit(1)).alias("n_folders"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
        F.count_if(~F.col("_tiles_only")).alias("n_bad"),
    )
    return stats.select(
        ((F.col("n_folders") > 0) & (F.col("n_unknown") == 0) & (F.col("n_bad") == 0)).alias("pretiled"),
        "n_folders",
        "n_unknown",
        "n_bad",
    )


def loose_tiles(files: DataFrame, root: str) -> DataFrame:
    """Tile images directly inside a slide folder: (slide, path, name)."""
    return (
        folder_entries(files, root)
        .where((F.col("depth") == 2) & _is_tile(F.col("name")))
        .select(F.col("folder").alias("slide"), "path", "name")
    )


def tile_grid(tiles: DataFrame, width: int = GRID_WIDTH) -> DataFrame:
    """Number tiles by path within their slide and place them on a grid.

    ``tile_idx`` counts from 0 in path order compared as text (``tile_10`` before
    ``tile_2``); with n tiles, ``w = min(n, width)``, ``loc_x = idx mod w`` and
    ``loc_y = idx div w``. The numbering is bucketed by the characters that follow what all
    names of a folder begin with, so that a slide with very many tiles is not sorted in one
    task.
    """
    ends = tiles.groupBy("slide").agg(F.min("name").alias("_low"), F.max("name").alias("_high"))
    same = F.filter(F.sequence(F.lit(1), F.length("_low")), lambda n: F.left("_low", n) == F.left("_high", n))
    shared = ends.select("slide", F.size(same).alias("_shared"))
    ranked = bucketed_rank(
        tiles.join(shared, "slide"),
        groups=["slide"],
        bucket=F.substring(F.col("name"), F.col("_shared") + 1, F.lit(NAME_BUCKET_CHARS)),
        order=[F.col("path")],
        name="_rank",
        count_name="_count",
    )
    w = F.least(F.col("_count"), F.lit(width))
    idx = F.col("_rank") - 1
    return ranked.select(
        "slide",
        "path",
        idx.cast("int").alias("tile_idx"),
        F.pmod(idx, w).cast("int").alias("loc_x"),
        F.floor(idx / w).cast("int").alias("loc_y"),
    )


def pixel_reason(pixels: Column, width: Column, height: Column) -> Column:
    """Why a tile's pixels cannot be used: 'missing', 'size', or null when usable."""
    return F.when(pixels.isNull(), "missing").when(
        F.octet_length(pixels) != width * height * 3, "size"
    )


def quarantine_bad_tiles(pixels: DataFrame) -> DataFrame:
    """tile_id, slide, n_bytes and reason for every tile; null reason means usable."""
    return pixels.select(
        "tile_id",
        "slide",
        F.octet_length("pixels").cast("int").alias("n_bytes"),
        pixel_reason(F.col("pixels"), F.col("width"), F.col("height")).alias("reason"),
    )


def usable_pixels(pixels: DataFrame) -> DataFrame:
    """Tiles whose pixel bytes are present and of the declared size."""
    return pixels.where(pixel_reason(F.col("pixels"), F.col("width"), F.col("height")).isNull())
