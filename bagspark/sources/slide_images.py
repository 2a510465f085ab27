"""Read slide images region by region, so that no task holds a whole slide.

``slide_pieces`` plans one partition for each region of each image and reads only that region's
pixels. How an image is opened is up to the caller: anything with ``width``, ``height`` and
``read`` will do, such as a thin wrapper around a whole-slide library. ``PlainTiff`` opens
uncompressed TIFF files, also those over 4 GB.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from bagspark.session import ship_package

PIECES = "slide string, bx int, by int, width int, height int, pixels binary"


class SlideImage(Protocol):
    """An image of which parts can be read."""

    width: int
    height: int

    def read(self, x: int, y: int, width: int, height: int) -> np.ndarray:
        """The RGB pixels of a rectangle inside the image, as height x width x 3."""


class PlainTiff:
    """The first image of an uncompressed 8-bit RGB TIFF that is stored in strips of rows."""

    #: Bytes and struct codes of TIFF's whole-number types.
    TYPES = {1: (1, "B"), 3: (2, "H"), 4: (4, "I"), 16: (8, "Q")}

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        head = self._bytes(0, 16)
        self.order = "<" if head[:2] == b"II" else ">"
        big = struct.unpack_from(self.order + "H", head, 2)[0] == 43
        tags = self._tags(big, *struct.unpack_from(self.order + ("Q" if big else "I"), head, 8 if big else 4))
        (self.width,), (self.height,) = tags[256], tags[257]
        if tags.get(259, (1,)) != (1,) or tags.get(277, (1,)) != (3,) or tags.get(284, (1,)) != (1,) or 273 not in tags:
            raise ValueError(f"{path} is no uncompressed RGB TIFF in strips")
        self.starts, self.rows = tags[273], tags.get(278, (self.height,))[0]

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _tags(self, big: bool, at: int) -> dict[int, tuple[int, ...]]:
        counter, entry, room = ("Q", "HHQ", 8) if big else ("H", "HHI", 4)
        size = struct.calcsize("=" + entry) + room
        (n,) = struct.unpack(self.order + counter, self._bytes(at, struct.calcsize("=" + counter)))
        table, found = self._bytes(at + struct.calcsize("=" + counter), n * size), {}
        for i in range(n):
            tag, kind, count = struct.unpack_from(self.order + entry, table, i * size)
            if kind in self.TYPES:
                width, code = self.TYPES[kind]
                data = table[(i + 1) * size - room : (i + 1) * size]
                if count * width > room:
                    data = self._bytes(struct.unpack(self.order + ("Q" if big else "I"), data)[0], count * width)
                found[tag] = struct.unpack_from(f"{self.order}{count}{code}", data)
        return found

    def read(self, x: int, y: int, width: int, height: int) -> np.ndarray:
        rows = [self._bytes(self.starts[r // self.rows] + (r % self.rows * self.width + x) * 3, width * 3) for r in range(y, y + height)]
        return np.frombuffer(b"".join(rows), np.uint8).reshape(height, width, 3)


@dataclass
class Region(InputPartition):
    """A rectangle of blocks of one image."""

    slide: str
    path: str
    bx: int
    by: int


def slide_pieces(spark: SparkSession, slides: Sequence[tuple[str, str]], open_image: Callable[[str], SlideImage] = PlainTiff, block: int = 128, blocks: int = 16) -> DataFrame:
    """``slide``, ``bx``, ``by``, ``width``, ``height``, ``pixels``: images in blocks, as ``build_pyramid`` takes them.

    ``slides`` has each slide's name and the path of its image. A task reads a region of
    ``blocks`` x ``blocks`` blocks, one row of blocks at a time. An image that can't be opened
    is an error.
    """
    ship_package(spark)

    class Regions(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            found = []
            for slide, path in slides:
                image = open_image(path)
                corners = ((x, y) for y in range(0, -(-image.height // block), blocks) for x in range(0, -(-image.width // block), blocks))
                found += [Region(slide, path, x, y) for x, y in corners]
            return found or [Region("", "", 0, 0)]

        def read(self, region: Region) -> Iterator[tuple]:
            if not region.path:
                return
            image = open_image(region.path)
            left = region.bx * block
            width = min(blocks * block, image.width - left)
            for by in range(region.by, min(region.by + blocks, -(-image.height // block))):
                strip = image.read(left, by * block, width, min(block, image.height - by * block))
                for x in range(0, width, block):
                    part = np.ascontiguousarray(strip[:, x : x + block])
                    yield region.slide, region.bx + x // block, by, part.shape[1], part.shape[0], part.tobytes()

    class SlideRegions(DataSource):
        @classmethod
        def name(cls) -> str:
            return "slide_regions"

        def schema(self) -> str:
            return PIECES

        def reader(self, schema) -> DataSourceReader:
            return Regions()

    spark.dataSource.register(SlideRegions)
    return spark.read.format("slide_regions").load()
