"""Decode small tile images that are stored as rows of file contents.

PNG (8 bits, not interlaced) and uncompressed TIFF are read as they are: grey goes to all
three channels, alpha is dropped, and no colours are converted.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.operators import tiles as T
from bagspark.session import ship_package

#: Values per pixel by PNG colour type.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

#: Struct codes of TIFF's whole-number types.
TIFF_TYPES = {1: "B", 3: "H", 4: "I"}


def read_png(data: bytes) -> np.ndarray:
    """The stored values of a PNG as height x width x channels."""
    at, packed, palette, head = 8, b"", None, None
    while at + 8 <= len(data):
        size, kind = struct.unpack_from(">I4s", data, at)
        body = data[at + 8 : at + 8 + size]
        if kind == b"IHDR":
            head = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            packed += body
        at += size + 12
    width, height, bits, colour, _, _, interlaced = head or (0,) * 7
    if not width or not height or bits != 8 or interlaced:
        raise ValueError("not an 8-bit PNG")
    n = PNG_CHANNELS[colour]
    rows = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(height, 1 + width * n)
    image = np.zeros((height + 1, width + 1, n), np.uint8)  # with a border of zeros above and to the left
    for y, row in enumerate(rows, 1):
        how, values = row[0], row[1:].reshape(width, n)
        if how in (0, 2):
            image[y, 1:] = values + (image[y - 1, 1:] if how else 0)
            continue
        for x in range(1, width + 1):
            left, up, corner = (image[j, i].astype(int) for j, i in ((y, x - 1), (y - 1, x), (y - 1, x - 1)))
            if how == 1:
                guess = left
            elif how == 3:
                guess = (left + up) // 2
            else:
                near = [abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)]
                guess = np.where((near[0] <= near[1]) & (near[0] <= near[2]), left, np.where(near[1] <= near[2], up, corner))
            image[y, x] = (values[x - 1] + guess) % 256
    image = image[1:, 1:]
    return palette[image[:, :, 0]] if colour == 3 else image


def read_tiff(data: bytes) -> np.ndarray:
    """The stored values of the first image of an uncompressed TIFF."""
    order = "<" if data[:2] == b"II" else ">"
    (at,) = struct.unpack_from(order + "I", data, 4)
    tags = {}
    for i in range(struct.unpack_from(order + "H", data, at)[0]):
        entry = at + 2 + 12 * i
        tag, kind, n = struct.unpack_from(order + "HHI", data, entry)
        if kind in TIFF_TYPES:
            form = f"{order}{n}{TIFF_TYPES[kind]}"
            place = entry + 8 if struct.calcsize(form) <= 4 else struct.unpack_from(order + "I", data, entry + 8)[0]
            tags[tag] = struct.unpack_from(form, data, place)
    width, height, n = tags[256][0], tags[257][0], tags.get(277, (1,))[0]
    if tags.get(259, (1,))[0] != 1 or set(tags.get(258, (1,))) != {8} or tags.get(284, (1,))[0] != 1:
        raise ValueError("not an uncompressed 8-bit TIFF")
    strips = (data[start : start + size] for start, size in zip(tags[273], tags[279]))
    return np.frombuffer(b"".join(strips), np.uint8).reshape(height, width, n)


def read_rgb(data: bytes | None) -> np.ndarray | None:
    """An image as height x width x RGB; None if it can't be decoded."""
    try:
        if data and data[:8] == b"\x89PNG\r\n\x1a\n":
            image = read_png(data)
        elif data and data[:4] in (b"II*\0", b"MM\0*"):
            image = read_tiff(data)
        else:
            return None
    except (ValueError, KeyError, TypeError, IndexError, struct.error, zlib.error):  # cut off or damaged
        return None
    return image[:, :, :3] if image.shape[2] >= 3 else np.repeat(image[:, :, :1], 3, axis=2)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        images = [read_rgb(c.as_py()) for c in batch.column("content")]
        size = [pa.array([None if i is None else i.shape[k] for i in images], pa.int32()) for k in (1, 0)]
        pixels = pa.array([None if i is None else i.tobytes() for i in images], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("path"), *size, pixels], ["path", "width", "height", "pixels"])


def pretiled_tiles(files: DataFrame, images: DataFrame, root: str) -> DataFrame:
    """``path``, ``slide``, ``tile_idx``, ``loc_x``, ``loc_y``, ``width``, ``height``, ``pixels`` of loose tiles.

    ``files`` lists the tiles by ``path``, ``images`` has their ``content``. Tiles lie in slide
    folders below ``root``, are numbered in path order and placed on a grid. A tile that can't
    be decoded keeps its row, without size and pixels.
    """
    ship_package(images.sparkSession)
    decoded = images.select("path", "content").mapInArrow(_decode, "path string, width int, height int, pixels binary")
    return T.tile_grid(T.loose_tiles(files.select("path"), root)).join(decoded, "path")


def decode_tiles(files: DataFrame, root: str) -> DataFrame:
    """``path``, ``slide``, ``tile_idx``, ``width``, ``height``, ``pixels`` of loose tiles.

    As ``pretiled_tiles``, with ``path`` and ``content`` in one table. No slide folder at all is an error.
    """
    if T.loose_tiles(files.select("path"), root).isEmpty():
        raise ValueError(f"no slide folder with tiles under {root}")
    return pretiled_tiles(files, files, root).select("path", "slide", "tile_idx", "width", "height", "pixels")
