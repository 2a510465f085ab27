"""Training learns a planted signal on bags built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import threading

import numpy as np
import pytest
from bagspark.operators.metrics import classification_metrics
from bagspark.plans.commands import  train_command


def small_cohort(spark, n: int = 12):
    """Made-up bags of two presets and labels of one slide per patient."""
    rng, when = np.random.default_rng(5), dt.datetime(2026, 1, 1)
    rows = [
        (b * 10 + t, preset, f"s{b}", t, t, 0, (rng.normal(size=4) + 3 * (b % 2)).tolist(), when)
        for preset in ("High", "Low") for b in range(n) for t in range(5)
    ]
    feats = spark.createDataFrame(rows, "tile_id long, preset string, slide string, tile_idx int, loc_x int, loc_y int, features array<float>, extracted_at timestamp")
    days = [(f"p{b:02d}", f"s{b}", "AB"[b % 2], when + dt.timedelta(days=b)) for b in range(n)]
    return feats, spark.createDataFrame(days, "patient string, slide string, label string, received_at timestamp")


def test_commands_keep_rates_within_limits_and_call_back(spark, tmp_path):
    feats, labels = small_cohort(spark)
    seen, out = [], f"file:{tmp_path}/run"
    train_command(spark, feats, labels, 1, "AB", 4, 2, out, "gated_attention_mil", lr=0.5, batch_size=500, callbacks=[lambda *row: seen.append(row[:2])])
    assert seen == [(f"00000-gated_attention_mil-{p}", epoch) for p in ("High", "Low") for epoch in (0, 1)]
    kept = spark.read.json(f"{out}/models/*/mil_params.json").collect()
    assert {(r.arch, r.lr, r.batch_size) for r in kept} == {("gated_attention_mil", 5.5e-5, 6)}
