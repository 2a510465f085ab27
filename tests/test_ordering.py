"""Ranks and running sums that are dealt out to many tasks, on keys that crowd together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from bagspark.operators.ordering import running_sums
from bagspark.operators.tiles import tile_grid


def test_crowded_scores_are_summed_in_many_buckets(spark):
    # Made-up scores of a confident model: nearly all lie just below 1.
    scores = np.unique(np.r_[np.linspace(0, 0.99, 20), 1 - 1e-6 * np.random.default_rng(1).random(2000)])
    rows = spark.createDataFrame([("m", float(s), i % 5) for i, s in enumerate(scores)], "model string, score double, pos int")
    summed = running_sums(rows, ["model"], "score", ["pos"])
    upto = Window.partitionBy("model").orderBy(F.desc("score"))
    plain = rows.withColumn("cum_pos", F.sum("pos").over(upto))
    assert sorted(map(tuple, summed.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    edges = rows.groupBy("model").agg(F.percentile_approx("score", F.array(*[F.lit(i / 128) for i in range(1, 128)])).alias("e")).first().e
    assert np.bincount(np.searchsorted(edges, scores)).max() < 40


def test_tiles_whose_names_begin_alike_are_numbered_in_order(spark):
    names = [f"RX-03-00012.A1_tile_{i}.png" for i in range(300)]
    tiles = spark.createDataFrame([("s", f"/s/{n}", n) for n in names] + [("t", "/t/a.png", "a.png")], "slide string, path string, name string")
    got = {(r.slide, r.path): (r.tile_idx, r.loc_x, r.loc_y) for r in tile_grid(tiles.repartition(4)).collect()}
    assert got == {("t", "/t/a.png"): (0, 0, 0), **{("s", f"/s/{n}"): (i, i % 32, i // 32) for i, n in enumerate(sorted(names))}}
