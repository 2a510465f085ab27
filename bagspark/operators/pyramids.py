"""Slide images as tiled multi-level pyramids, and tiles cut from them on a grid.

A pyramid is a table of square blocks: level 0 holds the image cut into ``block``-pixel
squares, and each further level halves the one below with a 2 x 2 box filter. A block
of level ``l + 1`` is made from at most four blocks of level ``l`` (grouped by
``(slide, bx div 2, by div 2)``), so no task ever holds more than four blocks, however
large the slide. Levels stop once a slide fits in one block.

Tiles are cut from level 0: a slide's grid has square cells of ``round(tile_um / mpp)``
pixels with no partial cells at the edges. Blocks first count the tissue pixels of the cells
they overlap, by the slide's Otsu threshold of saturation. Then they hand each cell with
enough tissue the overlapping piece; a cell's pieces are gathered, assembled and resized to
the preset's ``tile_px``. Pixels of other cells are not moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.operators.imaging import in_slices, saturation_bins, tissue_mask
from bagspark.session import materialize, ship_package

#: Side of a pyramid block in pixels (a 256 px RGB block is 192 KiB).
BLOCK_PX = 256
#: Least share of tissue pixels for a grid cell to be kept as a tile.
MIN_TISSUE = 0.5

BLOCK_SCHEMA = "slide string, level int, bx int, by int, width int, height int, pixels binary"


def _cut_kernel(block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("slide", "level", "bx", "by", "width", "height", "pixels")}
            d = batch.to_pydict()
            for slide, w, h, px in zip(d["slide"], d["width"], d["height"], d["pixels"]):
                img = np.frombuffer(px, np.uint8).reshape(h, w, 3)
                for by in range(math.ceil(h / block)):
                    for bx in range(math.ceil(w / block)):
                        part = img[by * block : (by + 1) * block, bx * block : (bx + 1) * block]
                        out["slide"].append(slide)
                        out["level"].append(0)
                        out["bx"].append(bx)
                        out["by"].append(by)
                        out["width"].append(part.shape[1])
                        out["height"].append(part.shape[0])
                        out["pixels"].append(np.ascontiguousarray(part).tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "slide": pa.array(out["slide"], pa.string()),
                    **{k: pa.array(out[k], pa.int32()) for k in ("level", "bx", "by", "width", "height")},
                    "pixels": pa.array(out["pixels"], pa.binary()),
                }
            )

    return run


def cut_blocks(images: DataFrame, block: int = BLOCK_PX) -> DataFrame:
    """Level 0 of the pyramid: each image (slide, width, height, RGB pixels) in blocks."""
    ship_package(images.sparkSession)
    good = images.where(
        F.col("pixels").isNotNull() & (F.octet_length("pixels") == F.col("width") * F.col("height") * 3)
    )
    return good.select("slide", "width", "height", "pixels").mapInArrow(_cut_kernel(block), BLOCK_SCHEMA)


def halve(img: np.ndarray) -> np.ndarray:
    """2 x 2 box filter; an odd last row or column is repeated."""
    h, w, _ = img.shape
    if h % 2:
        img = np.concatenate([img, img[-1:]], axis=0)
    if w % 2:
        img = np.concatenate([img, img[:, -1:]], axis=1)
    f = img.astype(np.uint16)
    s = f[0::2, 0::2] + f[1::2, 0::2] + f[0::2, 1::2] + f[1::2, 1::2]
    return ((s + 2) // 4).astype(np.uint8)


def _halve_group(block: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        px, py = int(pdf["bx"].iloc[0]) // 2, int(pdf["by"].iloc[0]) // 2
        ex = int(max((b - 2 * px) * block + w for b, w in zip(pdf["bx"], pdf["width"])))
        ey = int(max((b - 2 * py) * block + h for b, h in zip(pdf["by"], pdf["height"])))
        canvas = np.zeros((ey, ex, 3), np.uint8)
        for bx, by, w, h, data in zip(pdf["bx"], pdf["by"], pdf["width"], pdf["height"], pdf["pixels"]):
            x0, y0 = (int(bx) - 2 * px) * block, (int(by) - 2 * py) * block
            canvas[y0 : y0 + int(h), x0 : x0 + int(w)] = np.frombuffer(data, np.uint8).reshape(int(h), int(w), 3)
        small = halve(canvas)
        return pd.DataFrame(
            {
                "slide": [pdf["slide"].iloc[0]],
                "level": [int(pdf["level"].iloc[0]) + 1],
                "bx": [px],
                "by": [py],
                "width": [small.shape[1]],
                "height": [small.shape[0]],
                "pixels": [small.tobytes()],
            }
        )

    return run


def next_level(blocks: DataFrame, block: int = BLOCK_PX) -> DataFrame:
    """The level above ``blocks`` (one level, any number of slides)."""
    ship_package(blocks.sparkSession)
    return blocks.groupBy(
        "slide", (F.col("bx") / 2).cast("int").alias("_px"), (F.col("by") / 2).cast("int").alias("_py")
    ).applyInPandas(_halve_group(block), BLOCK_SCHEMA)


def level_count(width, height, block: int = BLOCK_PX) -> F.Column:
    """Levels of a slide's pyramid: halvings until it fits in one block, plus one."""
    side = F.greatest(width, height).cast("double")
    return (F.greatest(F.ceil(F.log2(side / F.lit(block))), F.lit(0)) + 1).cast("int")


# ---------------------------------------------------------------------------
# Tiles on a grid.


def is_whole(pixels, width, height) -> F.Column:
    """Whether a piece has exactly the RGB bytes of its size."""
    return F.coalesce(F.octet_length(pixels) == width * height * 3, F.lit(False))


def grid_parameters(slides: DataFrame, geometry: DataFrame, reduction: int = 1) -> DataFrame:
    """Per (preset, slide): cell side in pixels, cells across and down, output size.

    ``slides`` has (slide, width, height, mpp), where ``mpp`` is that of the scan and the
    image is ``reduction`` times smaller; a missing one is replaced by the preset's. A cell
    is ``tile_um`` wide, one pixel at least; cells that would cross the right or bottom edge
    are left out.
    """
    mpp = F.when(F.col("mpp") > 0, F.col("mpp")).otherwise(F.col("preset_mpp")) * reduction
    presets = geometry.select("preset", F.floor(F.col("tile_px") / reduction).cast("int").alias("tile_px"), "tile_um", F.col("mpp").alias("preset_mpp"))
    return (
        slides.crossJoin(F.broadcast(presets))
        .withColumn("side", F.greatest(F.floor(F.col("tile_um") / mpp + 0.5), F.lit(1)).cast("int"))
        .select(
            "preset", "slide", "side", "tile_px",
            F.floor(F.col("width") / F.col("side")).cast("int").alias("nx"),
            F.floor(F.col("height") / F.col("side")).cast("int").alias("ny"),
        )
        .where((F.col("nx") > 0) & (F.col("ny") > 0))
    )


TISSUE_SCHEMA = "preset string, slide string, tile_idx int, tissue long"
PIECE_SCHEMA = "preset string, slide string, tile_idx int, ox int, oy int, w int, h int, piece binary"


def overlaps(row: dict, block: int) -> Iterator[tuple[int, int, int, slice, slice]]:
    """The grid cells that a block overlaps: index, offset in the cell, rows and columns of the block."""
    side, nx, ny = row["side"], row["nx"], row["ny"]
    gx, gy = row["bx"] * block, row["by"] * block
    ex, ey = gx + row["width"], gy + row["height"]
    for cy in range(gy // side, min((ey - 1) // side, ny - 1) + 1):
        for cx in range(gx // side, min((ex - 1) // side, nx - 1) + 1):
            x, y = cx * side, cy * side
            rows = slice(max(y, gy) - gy, min(y + side, ey) - gy)
            columns = slice(max(x, gx) - gx, min(x + side, ex) - gx)
            yield cy * nx + cx, max(gx - x, 0), max(gy - y, 0), rows, columns


def _image(row: dict) -> np.ndarray:
    return np.frombuffer(row["pixels"], np.uint8).reshape(row["height"], row["width"], 3)


def _tissue_kernel(block: int):
    """Per block: the tissue pixels in every grid cell that the block overlaps."""
    schema = pa.schema([("preset", pa.string()), ("slide", pa.string()), ("tile_idx", pa.int32()), ("tissue", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = []
            for row in batch.to_pylist():
                tissue = saturation_bins(_image(row).astype(np.int64)) > row["threshold"]
                for cell, _, _, rows, columns in overlaps(row, block):
                    if n := int(tissue[rows, columns].sum()):
                        found.append({"preset": row["preset"], "slide": row["slide"], "tile_idx": cell, "tissue": n})
            yield pa.RecordBatch.from_pylist(found, schema)

    return run


def _piece_kernel(block: int):
    """Per block: the part of every grid cell to keep that the block overlaps."""
    schema = pa.schema([("preset", pa.string()), ("slide", pa.string()), *((k, pa.int32()) for k in ("tile_idx", "ox", "oy", "w", "h")), ("piece", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = []
            for row in batch.to_pylist():
                image, kept = _image(row), np.unpackbits(np.frombuffer(row["kept"], np.uint8))
                for cell, ox, oy, rows, columns in overlaps(row, block):
                    if cell < len(kept) and kept[cell]:
                        part = np.ascontiguousarray(image[rows, columns])
                        found.append({"preset": row["preset"], "slide": row["slide"], "tile_idx": cell, "ox": ox, "oy": oy, "w": part.shape[1], "h": part.shape[0], "piece": part.tobytes()})
            yield pa.RecordBatch.from_pylist(found, schema)

    return run


def _bits(cells: pa.Array) -> pa.Array:
    """For each list of cells a bit string in which theirs are set."""
    found = []
    for own in cells:
        bits = np.zeros(max(own.as_py()) + 1, np.uint8)
        bits[own.as_py()] = 1
        found.append(np.packbits(bits).tobytes())
    return pa.array(found, pa.binary())


def _cell_kernel(upscale: bool):
    """Assemble each cell from its pieces and resize it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            d = batch.to_pydict()
            sizes, pixels = [], []
            for side, tile_px, pieces in zip(d["side"], d["tile_px"], d["pieces"]):
                region = np.zeros((side, side, 3), np.uint8)
                for p in pieces:
                    part = np.frombuffer(p["piece"], np.uint8).reshape(p["h"], p["w"], 3)
                    region[p["oy"] : p["oy"] + p["h"], p["ox"] : p["ox"] + p["w"]] = part
                size = tile_px if (upscale or side >= tile_px) else side
                pick = (np.arange(size) * side // size).clip(0, side - 1)
                sizes.append(size)
                pixels.append(np.ascontiguousarray(region[pick][:, pick]).tobytes())
            place = [np.array(d["tile_idx"], np.int32) % d["nx"], np.array(d["tile_idx"], np.int32) // d["nx"]] if sizes else [[], []]
            columns = [d["preset"], d["slide"], d["tile_idx"], *place, d["side"], sizes, sizes, pixels, d["tissue_fraction"]]
            types = [pa.string(), pa.string(), *[pa.int32()] * 6, pa.binary(), pa.float64()]
            names = [c.split()[0] for c in CELL_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


CELL_SCHEMA = (
    "preset string, slide string, tile_idx int, loc_x int, loc_y int, side int, "
    "width int, height int, pixels binary, tissue_fraction double"
)


def slide_thresholds(blocks: DataFrame) -> DataFrame:
    """Per slide: the Otsu threshold of saturation over its level-0 blocks."""
    as_tiles = blocks.where(F.col("level") == 0).select(
        F.lit("slide").alias("preset"), "slide", "width", "height", "pixels"
    )
    return tissue_mask(as_tiles).select("slide", "threshold")


def extract_tiles(
    blocks: DataFrame,
    slides: DataFrame,
    geometry: DataFrame,
    min_tissue: float = MIN_TISSUE,
    block: int = BLOCK_PX,
    upscale: bool = True,
    reduction: int = 1,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Tiles of every preset, or of the (preset, slide) pairs ``wanted``, cut from level-0 blocks on each slide's grid.

    ``slides`` holds (slide, width, height, mpp); ``geometry`` (preset, tile_px, mpp,
    tile_um). A cell is kept when the share of its pixels above the slide's Otsu threshold is
    at least ``min_tissue``; missing pixels are no tissue. The pieces of a kept cell are
    gathered by a hash aggregate, so the data moved is about the size of the tissue, whatever
    the cell size. Kept cells are resized (nearest pixel) to ``tile_px``, or, with ``upscale``
    off, kept at their own size when smaller.
    """
    spark, key = blocks.sparkSession, ["preset", "slide"]
    ship_package(spark)
    level0 = blocks.where(F.col("level") == 0)
    params = grid_parameters(slides, geometry, reduction)
    if wanted is not None:
        params = params.join(wanted, key, "left_semi")
    params = materialize(params.join(slide_thresholds(level0), "slide"), spark, "tile_grids")
    image = ["preset", "slide", "bx", "by", "width", "height", "pixels", "side", "nx", "ny"]
    counted = level0.join(params, "slide").select(*image, "threshold").mapInArrow(_tissue_kernel(block), TISSUE_SCHEMA)
    share = (F.col("tissue") / (F.col("side").cast("long") * F.col("side"))).alias("tissue_fraction")
    cells = counted.groupBy(*key, "tile_idx").agg(F.sum("tissue").alias("tissue")).join(params.select(*key, "side", "nx", "tile_px"), key)
    if min_tissue <= 0:
        every = params.select(*key, F.explode(F.sequence(F.lit(0), F.col("nx") * F.col("ny") - 1)).alias("tile_idx"), "side", "nx", "tile_px")
        cells = every.join(cells.select(*key, "tile_idx", "tissue"), [*key, "tile_idx"], "left").fillna(0, "tissue")
    cells = materialize(cells.select(*key, "tile_idx", "side", "nx", "tile_px", share).where(F.col("tissue_fraction") >= min_tissue), spark, "tissue_cells")
    kept = cells.groupBy(*key).agg(F.collect_list("tile_idx").alias("cells")).select(*key, F.arrow_udf(_bits, "binary")("cells").alias("kept"))
    pieces = level0.join(params.join(kept, key), "slide").select(*image, "kept").mapInArrow(_piece_kernel(block), PIECE_SCHEMA)
    pieces = pieces.groupBy(*key, "tile_idx").agg(F.collect_list(F.struct("ox", "oy", "w", "h", "piece")).alias("pieces"))
    cut = cells.join(pieces, [*key, "tile_idx"]).mapInArrow(_cell_kernel(upscale), CELL_SCHEMA)
    return cut.select(F.xxhash64("preset", "slide", "tile_idx").alias("tile_id"), *cut.columns)
