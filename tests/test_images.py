"""Loose tile images decoded from a folder written here: layout, numbering and colour order."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np
import pytest

from bagspark.operators import imaging
from bagspark.sources.images import canonical_root, read_tiles


def _png(rgb: np.ndarray) -> bytes:
    """Minimal PNG encoder for the made-up test tiles."""
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))

    def chunk(tag, data):
        return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF)

    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
        + chunk(b"IDAT", zlib.compress(raw))
        + chunk(b"IEND", b"")
    )


@pytest.fixture(scope="module")
def tile_folder():
    """A made-up pretiled folder with odd entries beside the tiles."""
    root = tempfile.mkdtemp(prefix="tiles-")
    rng = np.random.default_rng(5)
    images = {}
    layout = {
        "S1/tile_0.png": (4, 6),
        "S1/tile_10.png": (5, 3),
        "S1/tile_2.tif": (2, 2),
        "S1/Thumbs.db": None,
        "S1/upper.PNG": (3, 3),
        "S2/tile_0.png": (3, 4),
        "S2/broken.png": "broken",
        "S3/tile_0.png": (2, 2),
        "loose.png": (2, 2),
    }
    for rel, size in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            if size is None:
                f.write(b"not an image")
            elif size == "broken":
                f.write(b"\x89PNG\r\n\x1a\n truncated")
            else:
                img = rng.integers(0, 256, (size[0], size[1], 3)).astype(np.uint8)
                images[rel] = img
                f.write(_png(img))
    return root, images


def test_read_tiles_layout_order_and_rgb(spark, tile_folder):
    root, images = tile_folder
    known = spark.createDataFrame([("S1",), ("S2",)], "slide string")
    rows = read_tiles(spark, root, known).collect()
    prefix = canonical_root(root)
    got = {r["path"][len(prefix):]: r for r in rows}
    assert set(got) == {"S1/tile_0.png", "S1/tile_10.png", "S1/tile_2.tif", "S2/tile_0.png", "S2/broken.png"}
    assert [got[p]["tile_idx"] for p in ("S1/tile_0.png", "S1/tile_10.png", "S1/tile_2.tif")] == [0, 1, 2]
    assert [(got[p]["loc_x"], got[p]["loc_y"]) for p in ("S2/broken.png", "S2/tile_0.png")] == [(0, 0), (1, 0)]
    for rel, img in images.items():
        if rel in got:
            r = got[rel]
            assert (r["height"], r["width"]) == img.shape[:2]
            assert bytes(r["pixels"]) == img.tobytes()
    assert got["S2/broken.png"]["pixels"] is None


def test_read_tiles_without_slide_folders_fails(spark, tile_folder):
    root, _ = tile_folder
    none = spark.createDataFrame([("S9",)], "slide string")
    with pytest.raises(ValueError):
        read_tiles(spark, root, none)


def test_tiles_worked_on_together_equal_single_ones():
    rng, mean, std = np.random.default_rng(3), np.array([3.0, 0.1, 0.02]), np.array([0.3, 0.05, 0.02])
    images = [rng.integers(0, 256, (h, w, 3)) for h, w in [(16, 16)] * 200 + [(1, 5), (9, 12), (1, 1), (9, 12)]]
    groups = [(own, rgb) for own, rgb in imaging.stacks(images)]
    assert sorted(i for own, _ in groups for i in own) == [*range(len(images))] and len(groups) < 10
    for own, rgb in groups:
        together = imaging.normalize_tiles(rgb, np.array([i % 250 for i in own]), mean, std)
        for i, image, tissue in zip(own, *together):
            alone, n = imaging.normalize_tile(images[i], i % 250, mean, std)
            assert n == tissue and (alone == image).all()
    apart = np.concatenate([imaging.colour_texture_encoder([image]) for image in images])
    np.testing.assert_allclose(imaging.colour_texture_encoder(images), apart, atol=1e-12)
