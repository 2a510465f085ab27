"""Invariants that hold on any data: splits, attention, reruns and partitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from bagspark.operators.bags import current_tiles
from bagspark.plans import scoring as scoring_jobs
from bagspark.plans import slides as slide_jobs
from bagspark.sources.catalog import read_table


def test_attention_sums_to_one(spark, data_dir):
    scores = scoring_jobs.attention_scores_job(spark, f"{data_dir}/sf0.01")
    sums = scores.groupBy("model", "slide").agg(F.sum("weight").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    probs = scoring_jobs.attention_mil_job(spark, f"{data_dir}/sf0.01").collect()
    assert all(abs(sum(r["probs"]) - 1.0) < 1e-9 for r in probs)


def test_bag_scores_ignore_tile_order_and_partitioning(spark, data_dir):
    feats = read_table(spark, f"{data_dir}/sf0.01", "tile_features")
    from bagspark.operators.scoring import attention_mil, load_models

    models, _ = load_models(read_table(spark, f"{data_dir}/sf0.01", "model_tensors"))
    a = {(r["model"], r["slide"]): r["probs"] for r in attention_mil(feats, models).collect()}
    b = {(r["model"], r["slide"]): r["probs"] for r in attention_mil(feats.repartition(13).orderBy(F.rand(3)), models).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k], b[k], atol=1e-12)


def test_second_ingest_adds_nothing(spark, data_dir):
    out = slide_jobs.ingest_pretiled_job(spark, f"{data_dir}/sf0.01")
    assert out.count() == out.select("path").distinct().count()


def test_current_tiles_unique(spark, data_dir):
    cur = current_tiles(read_table(spark, f"{data_dir}/odd", "tile_features"))
    assert cur.count() == cur.select("preset", "slide", "tile_idx").distinct().count()
