"""Pixel work on tiles as Arrow tasks: tissue masks, stain normalisation, embeddings.

Tiles are rows ``(tile_id, preset, slide, tile_idx, loc_x, loc_y, width, height,
pixels)`` with ``pixels`` as row-major RGB bytes. Every kernel is a narrow map over
Arrow batches; where a per-slide statistic is needed, tasks emit small partial sums
(histograms, moments) that Spark adds up with ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.operators.tiles import usable_pixels
from bagspark.session import materialize, ship_package

N_BINS = 256


#: Image rows that a task unpacks at once.
SLICE_ROWS = 64
#: Pixels that a task works on at once, unless a single image has more.
STACK_PIXELS = 1 << 15


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` a few at a time, so that a task never holds copies of a whole batch of images."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def rgb_array(buf: bytes, width: int, height: int) -> np.ndarray:
    """Row-major RGB bytes as an int array [height, width, 3]."""
    return np.frombuffer(buf, dtype=np.uint8).reshape(height, width, 3).astype(np.int64)


def stacks(images: Sequence[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Images of one size together, as their places in ``images`` and an int array [n, height, width, 3].

    For small tiles, array calls on one at a time would cost more than the pixels do.
    """
    alike: dict[tuple[int, ...], list[int]] = {}
    for i, image in enumerate(images):
        alike.setdefault(image.shape, []).append(i)
    for (height, width, _), places in alike.items():
        n = max(1, STACK_PIXELS // max(height * width, 1))
        for at in range(0, len(places), n):
            own = places[at : at + n]
            yield own, np.stack([images[i] for i in own]).astype(np.int64, copy=False)


def _stacked(d: dict[str, list]) -> Iterator[tuple[list[int], np.ndarray]]:
    """``stacks`` of the tiles in a batch's columns."""
    return stacks([np.frombuffer(px, np.uint8).reshape(h, w, 3) for w, h, px in zip(d["width"], d["height"], d["pixels"])])


def saturation_bins(rgb: np.ndarray) -> np.ndarray:
    """Per pixel ``floor(255 * (max - min) / max)`` of R, G, B; 0 where max is 0."""
    r, g, b = (rgb[..., i] for i in range(3))
    mx, mn = np.maximum(np.maximum(r, g), b), np.minimum(np.minimum(r, g), b)
    return (255 * (mx - mn)) // np.maximum(mx, 1)


def _counts(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Per image, how many of its ``bins`` [n, ...] have each value: [n, n_bins]."""
    flat = bins.reshape(len(bins), -1) + n_bins * np.arange(len(bins))[:, None]
    return np.bincount(flat.ravel(), minlength=n_bins * len(bins)).reshape(len(bins), n_bins)


# ---------------------------------------------------------------------------
# Tissue mask (Otsu 1979 on the saturation histogram of each slide).

HIST_SCHEMA = "preset string, slide string, n_tiles long, hist array<long>"


def _histogram_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc: dict[tuple[str, str], list] = {}
    for batch in in_slices(batches):
        d = batch.to_pydict()
        for own, rgb in _stacked(d):
            for i, hist in zip(own, _counts(saturation_bins(rgb), N_BINS)):
                cur = acc.setdefault((d["preset"][i], d["slide"][i]), [0, np.zeros(N_BINS, dtype=np.int64)])
                cur[0] += 1
                cur[1] += hist
    if acc:
        keys = list(acc)
        yield pa.RecordBatch.from_pydict(
            {
                "preset": [k[0] for k in keys],
                "slide": [k[1] for k in keys],
                "n_tiles": pa.array([acc[k][0] for k in keys], pa.int64()),
                "hist": [acc[k][1].tolist() for k in keys],
            }
        )


def slide_histograms(pixels: DataFrame) -> DataFrame:
    """(preset, slide, bin, count) over usable tiles, plus n_tiles per slide."""
    ship_package(pixels.sparkSession)
    tiles = usable_pixels(pixels).select("preset", "slide", "width", "height", "pixels")
    partial = materialize(tiles.mapInArrow(_histogram_kernel, HIST_SCHEMA), pixels.sparkSession, "tile_histograms")
    counts = partial.groupBy("preset", "slide").agg(F.sum("n_tiles").alias("n_tiles"))
    hist = (
        partial.select("preset", "slide", F.posexplode("hist").alias("bin", "c"))
        .where(F.col("c") > 0)
        .groupBy("preset", "slide", "bin")
        .agg(F.sum("c").alias("c"))
    )
    return hist.join(counts, ["preset", "slide"])


def otsu_thresholds(hist: DataFrame) -> DataFrame:
    """Per slide: the threshold maximising between-class variance, lowest on ties.

    ``hist`` holds non-empty bins only; the variance is constant between them, so only
    those thresholds are tried. A slide whose pixels share one bin gets threshold 0.
    """
    key = ["preset", "slide"]
    upto = Window.partitionBy(*key).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*key)
    h = (
        hist.withColumn("n0", F.sum("c").over(upto))
        .withColumn("s0", F.sum(F.col("c") * F.col("bin")).over(upto))
        .withColumn("N", F.sum("c").over(whole))
        .withColumn("S", F.sum(F.col("c") * F.col("bin")).over(whole))
    )
    n0, s0 = F.col("n0").cast("double"), F.col("s0").cast("double")
    n1, s1 = (F.col("N") - F.col("n0")).cast("double"), (F.col("S") - F.col("s0")).cast("double")
    var = F.when((n0 > 0) & (n1 > 0), F.pow(s0 * n1 - s1 * n0, 2) / (n0 * n1)).otherwise(F.lit(0.0))
    best = h.withColumn("_var", var).groupBy(*key).agg(
        F.max_by("bin", F.struct(F.col("_var"), -F.col("bin"))).alias("_t"),
        F.max("_var").alias("_vmax"),
        F.first("n_tiles").alias("n_tiles"),
    )
    best = best.select(*key, "n_tiles", F.when(F.col("_vmax") > 0, F.col("_t")).otherwise(F.lit(0)).cast("int").alias("threshold"))
    frac = hist.join(best.select(*key, "threshold"), key).groupBy(*key).agg(
        (F.sum(F.when(F.col("bin") > F.col("threshold"), F.col("c")).otherwise(0)) / F.sum("c")).alias(
            "tissue_fraction"
        )
    )
    return best.join(frac, key).select(*key, F.col("n_tiles").cast("long"), "threshold", "tissue_fraction")


def tissue_mask(pixels: DataFrame) -> DataFrame:
    """Per (preset, slide): usable tiles, Otsu threshold and tissue share of pixels."""
    return otsu_thresholds(slide_histograms(pixels))


# ---------------------------------------------------------------------------
# Stain normalisation (Reinhard et al. 2001), on tissue pixels only.

_RGB2LMS = np.array([[0.3811, 0.5783, 0.0402], [0.1967, 0.7244, 0.0782], [0.0241, 0.1288, 0.8444]])
_LMS2LAB = np.diag([1 / np.sqrt(3), 1 / np.sqrt(6), 1 / np.sqrt(2)]) @ np.array(
    [[1, 1, 1], [1, 1, -2], [1, -1, 0]], dtype=float
)


def rgb_to_lab(rgb: np.ndarray) -> np.ndarray:
    """RGB in 0..255 to Reinhard's l-alpha-beta space; input [..., 3]."""
    lms = np.maximum(rgb.astype(float) @ _RGB2LMS.T, 1.0)
    return np.log(lms) @ (_LMS2LAB.T / np.log(10))  # quicker than log10


def lab_to_rgb(lab: np.ndarray) -> np.ndarray:
    lms = np.exp(lab @ (np.linalg.inv(_LMS2LAB).T * np.log(10)))
    return lms @ np.linalg.inv(_RGB2LMS).T


MOMENT_SCHEMA = "n long, s array<double>, q array<double>"


def _tissue(rgb: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return saturation_bins(rgb) > thresholds[:, None, None]


def _moment_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, s, q = 0, np.zeros(3), np.zeros(3)
    for batch in in_slices(batches):
        d = batch.to_pydict()
        thresholds = np.array(d["threshold"])
        for own, rgb in _stacked(d):
            lab = rgb_to_lab(rgb[_tissue(rgb, thresholds[own])])
            n += lab.shape[0]
            s += lab.sum(axis=0)
            q += (lab * lab).sum(axis=0)
    yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "s": [s.tolist()], "q": [q.tolist()]})


def stain_target(tiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and std of tissue pixels in l-alpha-beta over all tiles.

    Each task returns one row of count, sums and sums of squares; only that summary
    reaches the driver.
    """
    ship_package(tiles.sparkSession)
    parts = tiles.select("width", "height", "pixels", "threshold").mapInArrow(_moment_kernel, MOMENT_SCHEMA)
    agg = parts.select(
        F.sum("n").alias("n"),
        *[F.sum(F.col("s")[i]).alias(f"s{i}") for i in range(3)],
        *[F.sum(F.col("q")[i]).alias(f"q{i}") for i in range(3)],
    ).first()
    n = max(agg["n"] or 0, 1)
    mean = np.array([agg[f"s{i}"] or 0.0 for i in range(3)]) / n
    var = np.array([agg[f"q{i}"] or 0.0 for i in range(3)]) / n - mean**2
    return mean, np.sqrt(np.maximum(var, 1e-12))


def normalize_tile(rgb: np.ndarray, threshold: int, mean: np.ndarray, std: np.ndarray) -> tuple[np.ndarray, int]:
    """Match the tile's tissue colour statistics to (mean, std); background unchanged."""
    images, tissue = normalize_tiles(rgb[None], np.array([threshold]), mean, std)
    return images[0], int(tissue[0])


def normalize_tiles(rgb: np.ndarray, thresholds: np.ndarray, mean: np.ndarray, std: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``normalize_tile`` for tiles [n, height, width, 3], each by its own statistics."""
    mask = _tissue(rgb, thresholds)
    tissue = mask.sum(axis=(1, 2))
    out, mask = rgb.astype(np.uint8), mask & (tissue > 1)[:, None, None]
    sizes = tissue[tissue > 1]
    if len(sizes):
        lab, starts = rgb_to_lab(rgb[mask]), np.cumsum(sizes) - sizes
        means = lambda x: np.add.reduceat(x, starts) / sizes[:, None]
        lab -= np.repeat(means(lab), sizes, axis=0)
        sd = np.sqrt(means(lab * lab))
        lab *= np.repeat(std / np.where(sd < 1e-6, 1.0, sd), sizes, axis=0)
        out[mask] = np.clip(np.rint(lab_to_rgb(lab + mean)), 0, 255).astype(np.uint8)
    return out, tissue


NORMALIZED_SCHEMA = (
    "tile_id long, preset string, slide string, tile_idx int, loc_x int, loc_y int, "
    "width int, height int, pixels binary, n_tissue long"
)


def _normalize_kernel(mean: np.ndarray, std: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            d = batch.to_pydict()
            thresholds, pixels, tissue = np.array(d["threshold"]), [b""] * len(batch), [0] * len(batch)
            for own, rgb in _stacked(d):
                for i, image, k in zip(own, *normalize_tiles(rgb, thresholds[own], mean, std)):
                    pixels[i], tissue[i] = image.tobytes(), int(k)
            d["pixels"] = pixels
            d["n_tissue"] = tissue
            del d["threshold"]
            yield pa.RecordBatch.from_pydict(d, schema=_NORM_ARROW)

    return run


_NORM_ARROW = pa.schema(
    [
        ("tile_id", pa.int64()), ("preset", pa.string()), ("slide", pa.string()), ("tile_idx", pa.int32()),
        ("loc_x", pa.int32()), ("loc_y", pa.int32()), ("width", pa.int32()), ("height", pa.int32()),
        ("pixels", pa.binary()), ("n_tissue", pa.int64()),
    ]
)


def with_thresholds(pixels: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Usable tiles with the ``threshold`` above which their slide's pixels are tissue."""
    return usable_pixels(pixels).join(thresholds.select("preset", "slide", "threshold"), ["preset", "slide"]).select(
        "tile_id", "preset", "slide", "tile_idx", "loc_x", "loc_y", "width", "height", "pixels", "threshold"
    )


def normalize_stain(
    pixels: DataFrame,
    thresholds: DataFrame | None = None,
    target: tuple[np.ndarray, np.ndarray] | None = None,
) -> DataFrame:
    """Masked Reinhard normalisation of every usable tile.

    Tissue pixels are those above the slide's Otsu threshold (computed when not given).
    The target is the cohort's tissue colour mean and std unless one is passed.
    """
    ship_package(pixels.sparkSession)
    if thresholds is None:
        thresholds = materialize(tissue_mask(pixels), pixels.sparkSession, "tissue_thresholds")
    tiles = with_thresholds(pixels, thresholds)
    mean, std = target if target is not None else stain_target(tiles)
    return tiles.mapInArrow(_normalize_kernel(np.asarray(mean), np.asarray(std)), NORMALIZED_SCHEMA)


# ---------------------------------------------------------------------------
# Embeddings: a pluggable encoder from a batch of tiles to a feature matrix.

Encoder = Callable[[list[np.ndarray]], np.ndarray]


def colour_texture_encoder(images: list[np.ndarray]) -> np.ndarray:
    """Built-in encoder: 24 colour and texture statistics per tile.

    RGB mean and std (6), l-alpha-beta mean and std (6), an 8-bin saturation histogram
    (8), grey-level gradient energy mean and std (2), tissue share at saturation 32 (1)
    and grey-level entropy (1).
    """
    out = np.zeros((len(images), 24))
    for own, rgb in stacks(images):
        f = rgb.reshape(len(own), -1, 3).astype(float)
        lab, sat, grey = rgb_to_lab(f), saturation_bins(rgb), rgb.mean(axis=-1)
        size = max(sat[0].size, 1)
        gy, gx = np.gradient(grey, axis=(1, 2)) if min(grey.shape[1:]) > 1 else (np.zeros_like(grey), np.zeros_like(grey))
        energy = np.hypot(gx, gy).reshape(len(own), -1)
        gh = _counts(grey.astype(int) // 16, 16) / size
        entropy = -np.sum(gh * np.log2(np.where(gh > 0, gh, 1.0)), axis=1)
        single = [energy.mean(1) / 255, energy.std(1) / 255, (sat > 32).mean(axis=(1, 2)), entropy]
        out[own] = np.hstack([f.mean(1) / 255, f.std(1) / 255, lab.mean(1), lab.std(1), _counts(sat // 32, 8) / size, np.stack(single, axis=1)])
    return out


class OnnxEncoder:
    """Encoder backed by an ONNX model taking float32 [n, 3, H, W] in 0..1.

    The session is created lazily once per Python worker, not per batch.
    """

    _sessions: dict[str, object] = {}

    def __init__(self, path: str, input_size: int = 224):
        self.path, self.input_size = path, input_size

    def _session(self):
        sess = self._sessions.get(self.path)
        if sess is None:
            import onnxruntime as ort

            sess = ort.InferenceSession(self.path, providers=["CPUExecutionProvider"])
            self._sessions[self.path] = sess
        return sess

    def __call__(self, images: list[np.ndarray]) -> np.ndarray:
        s = self.input_size
        batch = np.stack([_resize_nearest(im, s) for im in images]).astype(np.float32) / 255.0
        sess = self._session()
        name = sess.get_inputs()[0].name
        return np.asarray(sess.run(None, {name: batch.transpose(0, 3, 1, 2)})[0], dtype=np.float64).reshape(len(images), -1)


def _resize_nearest(img: np.ndarray, size: int) -> np.ndarray:
    h, w = img.shape[:2]
    ys = (np.arange(size) * h // size).clip(0, h - 1)
    xs = (np.arange(size) * w // size).clip(0, w - 1)
    return img[ys][:, xs]


FEATURE_SCHEMA = (
    "tile_id long, preset string, slide string, tile_idx int, loc_x int, loc_y int, features array<float>"
)


def _feature_kernel(encoder: Encoder, batch_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, batch_rows) for b in batches for at in range(0, b.num_rows, batch_rows)):
            d = batch.to_pydict()
            imgs = [rgb_array(px, w, h) for w, h, px in zip(d["width"], d["height"], d["pixels"])]
            feats = encoder(imgs).astype(np.float32)
            yield pa.RecordBatch.from_pydict(
                {
                    "tile_id": pa.array(d["tile_id"], pa.int64()),
                    "preset": d["preset"],
                    "slide": d["slide"],
                    "tile_idx": pa.array(d["tile_idx"], pa.int32()),
                    "loc_x": pa.array(d["loc_x"], pa.int32()),
                    "loc_y": pa.array(d["loc_y"], pa.int32()),
                    "features": pa.array(list(feats), pa.list_(pa.float32())),
                }
            )

    return run


def extract_features(pixels: DataFrame, encoder: Encoder = colour_texture_encoder, batch_rows: int = 256) -> DataFrame:
    """Embed every usable tile with ``encoder``; unusable tiles are left out.

    The encoder gets at most ``batch_rows`` tiles at once.
    """
    ship_package(pixels.sparkSession)
    tiles = usable_pixels(pixels).select(
        "tile_id", "preset", "slide", "tile_idx", "loc_x", "loc_y", "width", "height", "pixels"
    )
    return tiles.mapInArrow(_feature_kernel(encoder, batch_rows), FEATURE_SCHEMA).withColumn(
        "extracted_at", F.current_timestamp()
    )
