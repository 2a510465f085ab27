"""Pyramids and grid tiles against NumPy brute force on small images built here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from bagspark.operators import pyramids as PY
from bagspark.operators.imaging import saturation_bins


def _image(seed: int, h: int, w: int) -> np.ndarray:
    """A made-up slide: a saturated disc on a pale background."""
    rng = np.random.default_rng(seed)
    img = rng.integers(225, 250, (h, w, 3)).astype(np.uint8)
    yy, xx = np.mgrid[0:h, 0:w]
    disc = (xx - w * 0.4) ** 2 + (yy - h * 0.5) ** 2 <= (min(h, w) * 0.35) ** 2
    img[disc] = rng.integers(60, 200, (int(disc.sum()), 3)).astype(np.uint8)
    img[disc, 1] //= 3
    return img


def _images_frame(spark, images: dict[str, np.ndarray | None]):
    rows = [
        (s, None if im is None else im.shape[1], None if im is None else im.shape[0], None if im is None else im.tobytes())
        for s, im in images.items()
    ]
    return spark.createDataFrame(rows, "slide string, width int, height int, pixels binary")


def _assemble(rows, level_shape) -> np.ndarray:
    h, w = level_shape
    out = np.zeros((h, w, 3), np.uint8)
    for r in rows:
        part = np.frombuffer(r["pixels"], np.uint8).reshape(r["height"], r["width"], 3)
        y0, x0 = r["by"] * BLOCK, r["bx"] * BLOCK
        out[y0 : y0 + r["height"], x0 : x0 + r["width"]] = part
    return out


BLOCK = 8


def test_halve_matches_box_mean():
    img = np.random.default_rng(1).integers(0, 256, (5, 7, 3)).astype(np.uint8)
    padded = np.pad(img.astype(float), ((0, 1), (0, 1), (0, 0)), mode="edge")
    expected = np.floor((padded[0::2, 0::2] + padded[1::2, 0::2] + padded[0::2, 1::2] + padded[1::2, 1::2] + 2) / 4)
    assert np.array_equal(PY.halve(img), expected.astype(np.uint8))


def test_levels_rebuild_the_halved_image(spark):
    img = _image(3, 37, 23)
    frame = _images_frame(spark, {"S1": img, "broken": None})
    level0 = PY.cut_blocks(frame, BLOCK).cache()
    rows0 = [r for r in level0.collect() if r["slide"] == "S1"]
    assert {r["slide"] for r in level0.collect()} == {"S1"}
    assert len(rows0) == 5 * 3
    assert np.array_equal(_assemble(rows0, (37, 23)), img)
    level1 = PY.next_level(level0, BLOCK).collect()
    assert {r["level"] for r in level1} == {1}
    assert np.array_equal(_assemble(level1, (19, 12)), PY.halve(img))
    level2 = PY.next_level(spark.createDataFrame(level1), BLOCK).collect()
    assert np.array_equal(_assemble(level2, (10, 6)), PY.halve(PY.halve(img)))


def _otsu(img: np.ndarray) -> int:
    bins = saturation_bins(img.astype(np.int64)).ravel()
    hist = np.bincount(bins, minlength=256).astype(float)
    best, best_t = 0.0, 0
    total, total_s = hist.sum(), (hist * np.arange(256)).sum()
    for t in range(256):
        n0 = hist[: t + 1].sum()
        n1 = total - n0
        if n0 == 0 or n1 == 0:
            continue
        s0 = (hist[: t + 1] * np.arange(t + 1)).sum()
        var = (s0 * n1 - (total_s - s0) * n0) ** 2 / (n0 * n1)
        if var > best + 1e-9:
            best, best_t = var, t
    return best_t


@pytest.mark.parametrize("upscale", [True, False])
def test_extract_tiles_matches_brute_force(spark, upscale):
    img = _image(7, 45, 61)
    blocks = PY.cut_blocks(_images_frame(spark, {"S1": img}), BLOCK)
    slides = spark.createDataFrame(
        [("S1", 61, 45, 2.0), ("no_mpp", 61, 45, 0.0)], "slide string, width int, height int, mpp double"
    )
    geometry = spark.createDataFrame([("P", 12, 20, 1.0)], "preset string, tile_px int, tile_um int, mpp double")
    got = {
        (r["tile_idx"], r["loc_x"], r["loc_y"]): r
        for r in PY.extract_tiles(blocks, slides, geometry, 0.5, BLOCK, upscale).collect()
    }
    side, t = 10, _otsu(img)
    expected = {}
    nx, ny = 61 // side, 45 // side
    for idx in range(nx * ny):
        x, y = idx % nx, idx // nx
        cell = img[y * side : (y + 1) * side, x * side : (x + 1) * side]
        frac = float((saturation_bins(cell.astype(np.int64)) > t).mean())
        if frac >= 0.5:
            size = 12 if upscale else side
            pick = np.arange(size) * side // size
            expected[(idx, x, y)] = (frac, cell[pick][:, pick])
    assert 0 < len(expected) < nx * ny
    assert set(got) == set(expected)
    for key, (frac, pixels) in expected.items():
        r = got[key]
        assert r["width"] == r["height"] == pixels.shape[0]
        assert r["tissue_fraction"] == pytest.approx(frac)
        assert bytes(r["pixels"]) == pixels.tobytes()


def test_a_task_unpacks_few_images_at_once():
    image, n = _image(1, BLOCK, BLOCK).tobytes(), 500
    row = {"preset": "Low", "slide": "a", "bx": 0, "by": 0, "width": BLOCK, "height": BLOCK, "pixels": image, "side": BLOCK, "nx": 1, "ny": 1, "kept": b"\x80"}
    found = [*PY._piece_kernel(BLOCK)(iter([pa.RecordBatch.from_pylist([row] * n)]))]
    assert sum(b.num_rows for b in found) == n and max(b.num_rows for b in found) <= 100
    assert {p for b in found for p in b.column("piece").to_pylist()} == {image}
