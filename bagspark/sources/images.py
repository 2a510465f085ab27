"""Tile and slide images on a shared file system, decoded by Spark's ``image`` source.

The ``image`` source decodes PNG, JPEG and TIFF in the JVM, one file per row, and hands
out the pixels in OpenCV order (BGR or BGRA). ``to_rgb`` turns them into the row-major
RGB bytes used everywhere in this package. Listings are read with the ``binaryFile``
source with its content pruned, so no file is opened until it is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import tiles as T
from bagspark.session import ship_package
from bagspark.sources.catalog import list_files

DECODED_SCHEMA = "path string, width int, height int, pixels binary"


def canonical_path(path) -> Column:
    """``file:///x``, ``file:/x`` and ``/x`` all become ``file:/x``; other schemes stay."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.regexp_replace(path, r"^file:/+", "/"), r"^/", "file:/")


def canonical_root(root: str) -> str:
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if root.startswith("/"):
        root = "file:" + root
    return root if root.endswith("/") else root + "/"


def _rgb_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """OpenCV-ordered pixels (grey, BGR or BGRA) to row-major RGB bytes."""
    for batch in batches:
        d = batch.to_pydict()
        out = []
        for data, h, w, c in zip(d["data"], d["height"], d["width"], d["n_channels"]):
            if data is None or not h or not w or c not in (1, 3, 4) or len(data) != h * w * c:
                out.append(None)
                continue
            px = np.frombuffer(data, np.uint8).reshape(h, w, c)
            rgb = np.repeat(px, 3, axis=2) if c == 1 else px[:, :, 2::-1]
            out.append(np.ascontiguousarray(rgb).tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "path": d["path"],
                "width": pa.array(d["width"], pa.int32()),
                "height": pa.array(d["height"], pa.int32()),
                "pixels": pa.array(out, pa.binary()),
            }
        )


def decode_images(spark: SparkSession, root: str | list[str], glob: str | None = None) -> DataFrame:
    """Decode every image below ``root`` (a folder or a list of files).

    Returns (path, width, height, pixels as RGB bytes); files that are not images, or
    cannot be decoded, yield no row.
    """
    ship_package(spark)
    reader = spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(root).select(
        canonical_path(F.col("image.origin")).alias("path"),
        F.col("image.width").alias("width"),
        F.col("image.height").alias("height"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.data").alias("data"),
    )
    return raw.mapInArrow(_rgb_kernel, DECODED_SCHEMA)


def read_tiles(
    spark: SparkSession,
    root: str,
    known_slides: DataFrame | None = None,
    preset: str = "pretiled",
) -> DataFrame:
    """Ingest loose tiles ``root/<slide>/<tile>`` as decoded RGB rows.

    Tiles are files directly inside a slide folder with a tile suffix (case-sensitive);
    with ``known_slides`` only folders named by one of its ``slide`` values count. Tiles
    are numbered and placed on the grid by ``tile_grid``; a tile that cannot be decoded
    keeps its row with null pixels, for quarantine. ``tile_id`` is a hash of the path.
    No tile folder at all is an error.
    """
    root = canonical_root(root)
    listing = list_files(spark, root).select(canonical_path("path").alias("path"))
    tiles = T.loose_tiles(listing, root)
    if known_slides is not None:
        tiles = tiles.join(known_slides.select("slide").distinct(), "slide", "left_semi")
    if tiles.isEmpty():
        raise ValueError(f"no slide folder with tiles under {root}")
    grid = T.tile_grid(tiles)
    pattern = "*{" + ",".join(T.TILE_SUFFIXES) + "}"
    decoded = decode_images(spark, root, pattern)
    return grid.join(decoded, "path", "left").select(
        F.xxhash64("path").alias("tile_id"),
        F.lit(preset).alias("preset"),
        "slide",
        "tile_idx",
        "loc_x",
        "loc_y",
        "width",
        "height",
        "pixels",
        "path",
    )
