"""Score bags with attention-MIL models as Spark jobs.

A bag can be far larger than one task should hold, so a bag is scored in pieces:

1. Tiles are current rows partitioned by (preset, slide, bucket) (see ``bags``).
2. An Arrow task computes ``s_i = w . tanh(V h_i)`` for every tile and model of the
   tile's preset with one matrix product per batch, and keeps, per (model, bag,
   bucket), the running softmax partials ``m = max s``, ``S = sum exp(s - m)`` and
   ``Z = sum exp(s - m) h``. One small row per (model, bag, bucket) leaves the task.
3. Built-in aggregates rescale the partials to the bag maximum ``M`` and add them up, so
   ``z = Z / S`` is exact for any bag size. The classifier head is a narrow Arrow map.

Model weights are read from the ``model_tensors`` table, checked for size, and shipped
to tasks with the function closure; they do not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bagspark.operators.annotations import slide_labels
from bagspark.operators.bags import bag_health, current_tiles
from bagspark.operators.networks import NETWORKS, AttentionWeights, softmax
from bagspark.operators.predictions import latest_scorings
from bagspark.session import materialize, ship_package

#: Upper bound on the stored weights collected to the driver (doubles).
MAX_WEIGHT_VALUES = 50_000_000
ATTENTION_UNITS = "attention.w"
#: Models whose scores of a batch of tiles are held at once.
MODELS_AT_ONCE = 64
GRID_PX = {"Low": 1000, "High": 299, "Ultra_Low": 2000, "Ultra": 224}

PARTIAL_SCHEMA = (
    "model string, preset string, slide string, bucket int, n long, bad boolean, "
    "smax double, ssum double, z array<double>"
)
TILE_SCHEMA = "model string, preset string, slide string, tile_idx int, loc_x int, loc_y int, score double"


class StoredModel:
    """One attention model read from the tensor table."""

    def __init__(self, name: str, arch: str, preset: str, n_in: int, classes: list[str], weights: AttentionWeights):
        self.name, self.arch, self.preset, self.n_in = name, arch, preset, n_in
        self.classes = list(classes)
        self.weights = weights


def stored_tensors(tensors: DataFrame, archs: list[str]) -> dict[str, tuple[Row, dict[str, np.ndarray]]]:
    """Per stored model of some architectures: a row that describes it, and its tensors by name.

    The tensor table holds a few rows per model; its size is checked before it is
    collected, since weights are shipped to every task.
    """
    t = tensors.where(F.col("arch").isin(archs)).dropDuplicates(["model", "tensor"])
    total = t.select(F.coalesce(F.sum(F.size("weights")), F.lit(0))).first()[0]
    if total > MAX_WEIGHT_VALUES:
        raise ValueError(f"stored weights too large to ship to tasks: {total} values")
    by_model: dict[str, tuple[Row, dict[str, np.ndarray]]] = {}
    for r in t.collect():
        _, found = by_model.setdefault(r["model"], (r, {}))
        found[r["tensor"]] = np.asarray(r["weights"], dtype=np.float64).reshape(tuple(r["shape"]))
    return by_model


def load_models(tensors: DataFrame) -> tuple[list[StoredModel], dict[str, str]]:
    """Stored models of all attention networks and, for models that cannot score, the reason."""
    by_model = stored_tensors(tensors, [*NETWORKS])
    models, skipped = [], {}
    for name in sorted(by_model):
        meta, ts = by_model[name]
        network = NETWORKS[meta["arch"]]
        missing = [k for k in network.TENSORS if k not in ts]
        if missing:
            skipped[name] = f"missing tensors {missing}"
            continue
        shapes = network.shapes(ts[ATTENTION_UNITS].size, meta["n_in"], len(meta["classes"]))
        if [ts[k].shape for k in network.TENSORS] != shapes:
            skipped[name] = "tensor shapes do not fit n_in and classes"
            continue
        models.append(StoredModel(name, meta["arch"], meta["preset"], meta["n_in"], meta["classes"], network(*(ts[k] for k in network.TENSORS))))
    return models, skipped


def _feature_matrix(col: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(H [n, width] float64 with bad rows zeroed, bad mask) from an Arrow list column."""
    n = len(col)
    if n == 0:
        return np.zeros((0, width)), np.zeros(0, dtype=bool)
    nulls = col.is_null().to_numpy(zero_copy_only=False)
    col = col.fill_null(pa.scalar([], type=col.type)) if nulls.any() else col
    offsets = col.offsets.to_numpy()
    lengths = np.diff(offsets)
    values = col.values.to_numpy(zero_copy_only=False).astype(np.float64)
    bad = nulls | (lengths != width)
    H = np.zeros((n, width))
    ok = np.flatnonzero(~bad)
    if ok.size:
        H[ok] = values[offsets[ok][:, None] + np.arange(width)[None, :]]
    nan = np.isnan(H).any(axis=1)
    bad |= nan
    H[nan] = 0.0
    return H, bad


class _Partial:
    __slots__ = ("n", "bad", "m", "s", "z")

    def __init__(self, width: int):
        self.n, self.bad, self.m, self.s, self.z = 0, False, -np.inf, 0.0, np.zeros(width)

    def add(self, n: int, bad: bool, m: float, s: float, z: np.ndarray) -> None:
        self.n += n
        self.bad |= bad
        if not np.isfinite(m):
            return
        top = max(self.m, m)
        a, b = np.exp(self.m - top) if np.isfinite(self.m) else 0.0, np.exp(m - top)
        self.s = self.s * a + s * b
        self.z = self.z * a + z * b
        self.m = top


def _by_width(models: list[StoredModel]) -> list[list[StoredModel]]:
    """The models in groups that read vectors of the same width, ``MODELS_AT_ONCE`` at most."""
    widths: dict[int, list[StoredModel]] = {}
    for m in models:
        widths.setdefault(m.n_in, []).append(m)
    return [own[i : i + MODELS_AT_ONCE] for own in widths.values() for i in range(0, len(own), MODELS_AT_ONCE)]


def partial_kernel(models: list[StoredModel]):
    """Arrow task: per (model, bag, bucket) softmax partials of its tiles."""
    by_preset: dict[str, list[StoredModel]] = {}
    for m in models:
        by_preset.setdefault(m.preset, []).append(m)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple, _Partial] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            presets = batch.column("preset").to_numpy(zero_copy_only=False)
            slides = batch.column("slide").to_numpy(zero_copy_only=False)
            buckets = batch.column("bucket").to_numpy(zero_copy_only=False)
            feats = batch.column("features")
            for preset, group in by_preset.items():
                rows = np.flatnonzero(presets == preset)
                if rows.size == 0:
                    continue
                sub = feats.take(pa.array(rows))
                keys = pd.DataFrame({"slide": slides[rows], "bucket": buckets[rows]})
                codes = keys.groupby(["slide", "bucket"], sort=False).ngroup().to_numpy()
                first = keys.drop_duplicates().reset_index(drop=True)
                G = len(first)
                order = np.argsort(codes, kind="stable")
                n_rows = np.bincount(codes, minlength=G)
                ends = np.cumsum(n_rows)
                starts = ends - n_rows
                sub = sub.take(pa.array(order))
                for some in _by_width(group):
                    H, bad = _feature_matrix(sub, some[0].n_in)
                    scores = np.stack([m.weights.scores(H) for m in some], axis=1)
                    scores[bad] = -np.inf
                    top = np.maximum.reduceat(scores, starts)
                    e = np.exp(scores - np.repeat(np.where(np.isfinite(top), top, 0.0), n_rows, axis=0))
                    sums, n_bad = np.add.reduceat(e, starts), np.add.reduceat(bad.astype(int), starts)
                    for g in range(G):
                        Z = e[starts[g] : ends[g]].T @ H[starts[g] : ends[g]]
                        for i, model in enumerate(some):
                            key = (model.name, preset, first.slide[g], int(first.bucket[g]))
                            p = acc.get(key)
                            if p is None:
                                p = acc[key] = _Partial(model.n_in)
                            p.add(int(n_rows[g]), bool(n_bad[g] > 0), float(top[g, i]), float(sums[g, i]), Z[i])
        if not acc:
            return
        keys = list(acc)
        vals = [acc[k] for k in keys]
        yield pa.RecordBatch.from_pydict(
            {
                "model": [k[0] for k in keys],
                "preset": [k[1] for k in keys],
                "slide": [k[2] for k in keys],
                "bucket": pa.array([k[3] for k in keys], pa.int32()),
                "n": pa.array([v.n for v in vals], pa.int64()),
                "bad": [v.bad for v in vals],
                "smax": [float(v.m) if np.isfinite(v.m) else None for v in vals],
                "ssum": [float(v.s) for v in vals],
                "z": [v.z.tolist() for v in vals],
            }
        )

    return run


def tile_score_kernel(models: list[StoredModel]):
    """Arrow task: each tile's attention logit for each model of its preset; null if it has none."""
    by_preset: dict[str, list[StoredModel]] = {}
    for m in models:
        by_preset.setdefault(m.preset, []).append(m)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            presets = batch.column("preset").to_numpy(zero_copy_only=False)
            for preset, group in by_preset.items():
                rows = np.flatnonzero(presets == preset)
                if rows.size == 0:
                    continue
                sub = batch.take(pa.array(rows))
                place = {k: sub.column(k) for k in ("preset", "slide", "tile_idx", "loc_x", "loc_y")}
                for some in _by_width(group):
                    H, bad = _feature_matrix(sub.column("features"), some[0].n_in)
                    for model in some:
                        scores = pa.array(model.weights.scores(H), mask=bad)
                        yield pa.RecordBatch.from_pydict({"model": pa.repeat(model.name, len(rows)), **place, "score": scores})

    return run


def _scoring_input(features: DataFrame, models: list[StoredModel]) -> DataFrame:
    ship_package(features.sparkSession)
    presets = sorted({m.preset for m in models})
    cur = current_tiles(features.where(F.col("preset").isin(presets)), keep_bucket=True)
    return cur.select("preset", "slide", "bucket", "tile_idx", "loc_x", "loc_y", "features")


def bag_softmax(features: DataFrame, models: list[StoredModel]) -> tuple[DataFrame, DataFrame]:
    """Per (model, bag): tile count, score maximum, softmax sum and z for valid bags."""
    return bag_softmax_current(_scoring_input(features, models), models)


def bag_softmax_current(current: DataFrame, models: list[StoredModel]) -> tuple[DataFrame, DataFrame]:
    """``bag_softmax`` over tiles that are already current and carry ``bucket``.

    The per-bucket partials (one small row per model, bag and bucket) are written once
    and read back, so the tile table is scored once although four branches use them.
    """
    spark = current.sparkSession
    ship_package(spark)
    partials = current.select("preset", "slide", "bucket", "features").mapInArrow(
        partial_kernel(models), PARTIAL_SCHEMA
    )
    partials = materialize(partials, spark, "bag_partials")
    key = ["model", "preset", "slide"]
    bag = partials.groupBy(*key).agg(
        F.sum("n").alias("n_tiles"), F.bool_or("bad").alias("bad"), F.max("smax").alias("bag_max")
    )
    scaled = partials.join(bag.select(*key, "bag_max"), key).withColumn(
        "_w", F.exp(F.col("smax") - F.col("bag_max"))
    )
    s_total = scaled.groupBy(*key).agg(F.sum(F.col("ssum") * F.col("_w")).alias("bag_sum"))
    z_long = (
        scaled.select(*key, "_w", F.posexplode("z").alias("d", "zv"))
        .groupBy(*key, "d")
        .agg(F.sum(F.col("zv") * F.col("_w")).alias("zv"))
    )
    z = z_long.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("d", "zv"))).alias("_z"))
    out = (
        bag.where(~F.col("bad") & (F.col("n_tiles") > 0))
        .join(s_total, key)
        .join(z, key)
        .select(
            *key, "n_tiles", "bag_max", "bag_sum",
            F.transform("_z", lambda e: e["zv"] / F.col("bag_sum")).alias("z"),
        )
    )
    return out, partials


def head_kernel(models: list[StoredModel]):
    heads = {m.name: m.weights for m in models}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.to_pandas()
            logits, probs = [], []
            for name, z in zip(pdf["model"], pdf["z"]):
                wts = heads[name]
                lg = wts.W @ np.asarray(z, dtype=np.float64) + wts.b
                logits.append(lg.tolist())
                probs.append(softmax(lg).tolist())
            yield pa.RecordBatch.from_pydict(
                {
                    "model": pdf["model"].tolist(),
                    "slide": pdf["slide"].tolist(),
                    "n_tiles": pa.array(pdf["n_tiles"].tolist(), pa.int64()),
                    "logits": logits,
                    "probs": probs,
                }
            )

    return run


def attention_mil(features: DataFrame, models: list[StoredModel]) -> DataFrame:
    """Bag logits and class probabilities for every model and valid bag of its preset."""
    bags, _ = bag_softmax(features, models)
    return bag_heads(bags, models)


def bag_heads(bags: DataFrame, models: list[StoredModel]) -> DataFrame:
    """Apply each model's classifier head to its pooled bag vectors."""
    return bags.select("model", "slide", "n_tiles", "z").mapInArrow(
        head_kernel(models), "model string, slide string, n_tiles long, logits array<double>, probs array<double>"
    )


def attention_scores(features: DataFrame, models: list[StoredModel]) -> DataFrame:
    """Attention weight of every tile of every valid bag, per model.

    The tiles' scores are written once; the softmax of each bag is taken from them.
    """
    key, score = ["model", "preset", "slide"], F.col("score")
    scored = _scoring_input(features, models).mapInArrow(tile_score_kernel(models), TILE_SCHEMA)
    tiles = materialize(scored, features.sparkSession, "tile_scores")
    top = tiles.groupBy(*key).agg(F.max("score").alias("top"), F.bool_or(score.isNull()).alias("bad")).where(~F.col("bad"))
    total = tiles.join(top, key).groupBy(*key, "top").agg(F.sum(F.exp(score - F.col("top"))).alias("total"))
    weight = F.exp(score - F.col("top")) / F.col("total")
    return tiles.join(total, key).select("model", "slide", "tile_idx", "loc_x", "loc_y", weight.alias("weight"), "preset")


def most_attended(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tiles of each (model, slide) with the largest weight, by ``place`` from 1.

    Equal weights go by the smaller ``tile_idx``. ``covered`` is the share of the bag's
    attention down to that place.
    """
    own = Window.partitionBy("model", "slide").orderBy(F.desc("weight"), "tile_idx")
    best = scores.withColumn("place", F.row_number().over(own)).where(F.col("place") <= k)
    covered = F.sum("weight").over(Window.partitionBy("model", "slide").orderBy("place"))
    return best.withColumn("covered", covered)


def with_images(tiles: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``pixels``, the image of each (preset, slide, tile_idx); null where none is whole.

    Of several images of a tile, the one with the smallest ``tile_id`` counts.
    """
    key = ["preset", "slide", "tile_idx"]
    whole = F.length("pixels") == F.col("width").cast("long") * F.col("height") * 3
    found = images.where(whole).join(tiles.select(*key), key, "left_semi").groupBy(*key).agg(F.min_by("pixels", "tile_id").alias("pixels"))
    return tiles.join(found, key, "left")


def attention_heatmap(scores: DataFrame) -> DataFrame:
    """Mean attention per grid cell, min-max scaled within each (model, slide)."""
    px = F.lit(None).cast("int")
    for preset, size in GRID_PX.items():
        px = F.when(F.col("preset") == preset, F.lit(size)).otherwise(px)
    cells = (
        scores.withColumn("_px", px)
        .groupBy(
            "model",
            "slide",
            F.floor(F.col("loc_x") / F.col("_px")).cast("int").alias("cell_x"),
            F.floor(F.col("loc_y") / F.col("_px")).cast("int").alias("cell_y"),
        )
        .agg(F.avg("weight").alias("value"))
    )
    bounds = cells.groupBy("model", "slide").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return cells.join(bounds, ["model", "slide"]).select(
        "model",
        "slide",
        "cell_x",
        "cell_y",
        "value",
        F.when(F.col("_hi") > F.col("_lo"), (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .otherwise(F.lit(0.0))
        .alias("scaled"),
    )


def models_frame(spark: SparkSession, models: list[StoredModel]) -> DataFrame:
    """(model, preset, classes) of the loaded models; one row per model."""
    return spark.createDataFrame(
        [(m.name, m.preset, m.classes) for m in models], "model string, preset string, classes array<string>"
    )


def predict_bags(spark: SparkSession, features: DataFrame, models: list[StoredModel], labels: DataFrame | None) -> DataFrame:
    """Probabilities per (model, slide) with the slide's class position as truth, if known."""
    scored = attention_mil(features, models).select("model", "slide", "probs")
    with_classes = scored.join(F.broadcast(models_frame(spark, models)).select("model", "classes"), "model")
    if labels is None:
        return with_classes.select("model", "slide", F.lit(None).cast("int").alias("y_true"), "probs")
    lab = slide_labels(labels)
    pos = F.array_position(F.col("classes"), F.col("label"))
    return with_classes.join(lab, "slide", "left").select(
        "model", "slide", F.when(pos > 0, pos - 1).cast("int").alias("y_true"), "probs"
    )


def update_predictions(outputs: DataFrame, features: DataFrame, models: list[StoredModel]) -> DataFrame:
    """``outputs`` brought up to date: one row per (model, slide), with the ``action`` taken.

    Only bags that a model has not scored yet (``new``) or that have tiles extracted after
    its last scoring (``updated``) are scored; all other rows are ``kept``. Bags that a model
    can't score stay as they are. ``scored_at`` of a
    fresh row is its bag's latest extraction, so tiles that arrive while this runs are not
    missed by the next update, and an update without news scores nothing.
    """
    spark, pair = features.sparkSession, ["model", "slide"]
    stored = latest_scorings(outputs)
    newest = features.groupBy("preset", "slide").agg(F.max("extracted_at").alias("newest"))
    bags = newest.join(F.broadcast(models_frame(spark, models)).select("model", "preset"), "preset")
    last = stored.select(*pair, F.col("scored_at").alias("last"), F.lit(True).alias("known"))
    due = bags.join(last, pair, "left").where(F.col("known").isNull() | (F.col("newest") > F.col("last")))
    due = materialize(due.select(*pair, "preset", "newest"), spark, "due_bags")
    widths = spark.createDataFrame([(m.name, m.n_in) for m in models], "model string, n_in int")
    health = bag_health(current_tiles(features.join(due, ["preset", "slide"], "left_semi"), keep_bucket=True)).where("reason IS NULL")
    usable = due.join(health.select("preset", "slide", "width"), ["preset", "slide"]).join(F.broadcast(widths), "model").where("width = n_in")
    due = materialize(usable.select(*pair, "preset", "newest"), spark, "usable_bags")
    if due.isEmpty():
        return stored.select(*pair, "y_true", "probs", "scored_at", F.lit("kept").alias("action"))
    scored = attention_mil(features.join(due, ["preset", "slide"], "left_semi"), models)
    fresh = scored.join(due, pair).select(*pair, F.col("probs").alias("fresh"), "newest")
    scored_now, known = F.col("fresh").isNotNull(), F.col("known").isNotNull()
    merged = stored.withColumn("known", F.lit(True)).join(fresh, pair, "full")
    return merged.select(
        *pair, "y_true",
        F.when(scored_now, F.col("fresh")).otherwise(F.col("probs")).alias("probs"),
        F.when(scored_now, F.col("newest")).otherwise(F.col("scored_at")).alias("scored_at"),
        F.when(~scored_now, "kept").when(known, "updated").otherwise("new").alias("action"),
    )
