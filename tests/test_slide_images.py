"""Slide images read in regions: the same pixels and pyramid as from the whole image."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from bagspark.plans.pyramids import build_pyramid
from bagspark.sources.slide_images import slide_pieces


def write_tiff(path, image: np.ndarray, big: bool, rows: int = 7) -> None:
    """An uncompressed TIFF in strips of ``rows`` rows."""
    height, width, _ = image.shape
    strips = [image[y : y + rows].tobytes() for y in range(0, height, rows)]
    head, number, entry = (16, "Q", "<HHQQ") if big else (8, "I", "<HHII")
    starts = np.cumsum([head] + [len(s) for s in strips])
    lists = struct.pack(f"<{len(strips)}{number}", *starts[:-1])
    tags = {256: width, 257: height, 259: 1, 273: int(starts[-1]), 277: 3, 278: rows}
    kind = 16 if big else 4
    table = b"".join(struct.pack(entry, tag, kind, len(strips) if tag == 273 else 1, value) for tag, value in tags.items())
    at = int(starts[-1]) + len(lists)
    first = struct.pack("<2sHHHQ", b"II", 43, 8, 0, at) if big else struct.pack("<2sHI", b"II", 42, at)
    path.write_bytes(first + b"".join(strips) + lists + struct.pack("<Q" if big else "<H", len(tags)) + table)


@pytest.mark.parametrize("big", [False, True])
def test_regions_make_the_pyramid_of_the_whole_image(spark, tmp_path, big):
    image = np.random.default_rng(4).integers(0, 256, (150, 230, 3)).astype(np.uint8)  # made up
    write_tiff(tmp_path / "a.tif", image, big)
    pieces = slide_pieces(spark, [("a", f"file://{tmp_path}/a.tif")], block=32, blocks=2)
    assert pieces.rdd.getNumPartitions() == 3 * 4
    rows = pieces.collect()
    assert len(rows) == 5 * 8
    for r in rows:
        part = image[r.by * 32 : r.by * 32 + r.height, r.bx * 32 : r.bx * 32 + r.width]
        assert bytes(r.pixels) == part.tobytes()
    whole = spark.createDataFrame([("a", r.bx, r.by, r.width, r.height, r.pixels) for r in rows], pieces.schema)
    levels = [build_pyramid(spark, p, f"file:{tmp_path}/{name}", 32).select("level", "bx", "by", F.md5("pixels")).collect() for name, p in (("read", pieces), ("given", whole))]
    assert sorted(levels[0]) == sorted(levels[1]) and max(r.level for r in levels[0]) == 3


def test_a_region_is_all_that_a_task_reads(spark):
    class Endless:
        """Made up: an image of ten billion pixels that can only be read in small parts."""

        width = height = 100_000

        def __init__(self, path: str):
            pass

        def read(self, x: int, y: int, width: int, height: int) -> np.ndarray:
            assert width * height <= 128 * 2048
            return np.full((height, width, 3), (x // 2048 + y // 128) % 256, np.uint8)

    pieces = slide_pieces(spark, [("s", "any")], Endless)
    assert pieces.rdd.getNumPartitions() == 49 * 49
    assert len(pieces.take(3)) == 3
    assert slide_pieces(spark, []).count() == 0
