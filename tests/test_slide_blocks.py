"""Pyramids, tiles and tile files of the cohort's own tables against NumPy and Spark's image source."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bagspark.operators import pyramids as PY
from bagspark.operators.imaging import saturation_bins
from bagspark.operators.slides import slide_properties, tile_geometry
from bagspark.plans import pyramids
from bagspark.plans.slides import PRETILED_ROOT
from bagspark.sources.images import decode_images
from bagspark.sources.tile_files import decode_tiles
from test_pyramids import _otsu


def images(pieces) -> dict[str, tuple[np.ndarray, bool]]:
    """Each slide's image with damaged pieces black, and whether it is whole."""
    found = {}
    for slide, own in pieces.groupby("slide"):
        w, h = (int((own[b] * 128 + own[s]).max()) for b, s in (("bx", "width"), ("by", "height")))
        image, whole = np.zeros((h, w, 3), np.uint8), int((own.width * own.height).sum()) == w * h
        for p in own.itertuples():
            if p.pixels is None or len(p.pixels) != p.width * p.height * 3:
                whole = False
                continue
            image[p.by * 128 : p.by * 128 + p.height, p.bx * 128 : p.bx * 128 + p.width] = np.frombuffer(p.pixels, np.uint8).reshape(p.height, p.width, 3)
        found[slide] = image, whole
    return found


@pytest.fixture(scope="module")
def pieces(spark, data_dir):
    """Stored pieces, with a slide that lacks one and a slide with a truncated one."""
    table = spark.read.parquet(f"{data_dir}/sf0.01/slide_blocks.parquet")
    a, b = (r.slide for r in table.groupBy("slide").count().where("count > 1").orderBy("slide").limit(2).collect())
    first = (F.col("bx") == 0) & (F.col("by") == 0)
    return table.where(~((F.col("slide") == a) & first)).withColumn("pixels", F.when((F.col("slide") == b) & first, F.unhex(F.lit("00"))).otherwise(F.col("pixels")))


def test_pyramids_equal_halved_images(spark, pieces, tmp_path):
    got = {(r.slide, r.level, r.bx, r.by): r.digest for r in pyramids.build_pyramid(spark, pieces, str(tmp_path)).withColumn("digest", F.md5("pixels")).collect()}
    want = {}
    for slide, (image, whole) in images(pieces.toPandas()).items():
        level = 0
        while whole:
            for by in range(math.ceil(image.shape[0] / 128)):
                for bx in range(math.ceil(image.shape[1] / 128)):
                    block = image[by * 128 : by * 128 + 128, bx * 128 : bx * 128 + 128]
                    want[slide, level, bx, by] = hashlib.md5(block.tobytes()).hexdigest()
            if max(image.shape[:2]) <= 128:
                break
            image, level = PY.halve(image), level + 1
    assert got == want
    failed = spark.read.parquet(f"{tmp_path}/slides").where("status = 'failed'").collect()
    assert len(failed) >= 2 and all(r.error for r in failed)


def test_a_broken_run_leaves_no_block_twice(spark, pieces, tmp_path, monkeypatch):
    store = str(tmp_path)
    with monkeypatch.context() as m:
        m.setattr(PY, "next_level", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pyramids.build_pyramid(spark, pieces, store)
    for _ in range(2):
        blocks = pyramids.build_pyramid(spark, pieces, store)
        assert blocks.count() == blocks.select("slide", "level", "bx", "by").distinct().count() > 0


def test_tiles_equal_brute_force(spark, data_dir, pieces, tmp_path):
    headers = spark.read.parquet(f"{data_dir}/sf0.01/slide_headers.parquet")
    for _ in range(2):  # the second run adds nothing
        tiles = pyramids.extract_tiles(spark, pieces, headers, str(tmp_path / "tiles"))
    got = {(r.preset, r.slide, r.loc_x * r.side, r.loc_y * r.side): (r.side, r.width, r.tissue_fraction) for r in tiles.drop("pixels").collect()}
    mpp = {r.slide: r.mpp for r in slide_properties(headers).orderBy(F.col("path").desc()).collect()}
    want, table = {}, pieces.toPandas()
    for slide, (image, _) in images(table).items():
        own = table[table.slide == slide]
        usable = [np.frombuffer(p.pixels, np.uint8).reshape(1, -1, 3) for p in own.itertuples() if p.pixels is not None and len(p.pixels) == p.width * p.height * 3]
        tissue = saturation_bins(image.astype(np.int64)) > (_otsu(np.concatenate(usable, axis=1)) if usable else 0)
        for g in tile_geometry(spark, headers).collect():
            m = mpp.get(slide) if (mpp.get(slide) or 0) > 0 else g.mpp
            side = max(1, math.floor(g.tile_um / (16 * m) + 0.5))
            for y in range(0, image.shape[0] - side + 1, side):
                for x in range(0, image.shape[1] - side + 1, side):
                    share = tissue[y : y + side, x : x + side].mean()
                    if share >= 0.4:
                        want[g.preset, slide, x, y] = side, g.tile_px // 16, pytest.approx(share)
    assert got == want and tiles.count() == len(want) > 0


def test_tile_files_equal_the_image_source(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/sf0.01/tile_images.parquet")
    got = {r.path: r for r in decode_tiles(files, PRETILED_ROOT).collect()}
    names = {}
    for i, r in enumerate(files.where(F.col("path").isin(list(got))).collect()):
        names[f"{i}.img"] = r.path
        (tmp_path / f"{i}.img").write_bytes(r.content or b"")
    other = {names[r.path.rsplit("/", 1)[1]]: r for r in decode_images(spark, str(tmp_path)).collect()}
    assert len(other) > 100
    for path, r in other.items():
        assert (got[path].width, got[path].height) == (r.width, r.height)
    same = sum(got[p].pixels == r.pixels for p, r in other.items())
    assert same >= 0.9 * len(other)  # the image source converts the colours of grey images
    assert {p for p, r in got.items() if r.pixels is None} == set(got) - set(other)
