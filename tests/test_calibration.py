"""Temperatures against a fine search, and labels that a report doubts."""

from __future__ import annotations

import numpy as np
import pytest

from bagspark.operators.calibration import calibration_report, fit_temperatures
from bagspark.operators.reports import suggest_labels


def scaled(p: np.ndarray, t: float) -> np.ndarray:
    q = np.maximum(p, 0.001) ** (1 / t)
    return q / q.sum(1, keepdims=True)


def test_temperatures_minimise_the_loss(spark):
    # Made up: a model that is too sure, one that is too shy, one always wrong and one without an opinion.
    draw = np.random.default_rng(2)
    truth = draw.integers(0, 3, 300)
    logits = draw.normal(size=(300, 3)) + 1.5 * np.eye(3)[truth]
    soft = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
    models = {"sure": scaled(soft, 0.3), "shy": scaled(soft, 4), "wrong": np.roll(np.eye(3)[truth], 1, axis=1), "even": np.full((300, 3), 1 / 3)}
    rows = [(m, int(y), p.tolist()) for m, probs in models.items() for y, p in zip(truth, probs)]
    preds = spark.createDataFrame(rows, "model string, y_true int, probs array<double>")
    temperatures = fit_temperatures(preds)
    got = {r.model: r for r in calibration_report(preds, temperatures).collect()}
    for name, p in models.items():
        loss = lambda t: -np.log(scaled(p, t)[range(300), truth]).mean()
        r, best = got[name], min(map(loss, np.geomspace(0.1, 10, 4001)))
        assert r.loss_after <= best + 1e-9 and r.loss_after <= r.loss_before + 1e-12
        assert (r.loss_before, r.loss_after) == pytest.approx((loss(1), loss(r.temperature)))
        assert (r.confidence_after, r.accuracy) == pytest.approx((scaled(p, r.temperature).max(1).mean(), (p.argmax(1) == truth).mean()))
    assert got["even"].temperature == 1 and got["wrong"].temperature == pytest.approx(10) and got["sure"].temperature > 1 > got["shy"].temperature


def test_only_confident_contradictions_are_suggested(spark):
    # Bars: class 0 (0.9 + 0.7 + 0.2) / 3 = 0.6, class 1 0.8; no slide is recorded as class 2.
    rows = [("a", 0, [0.9, 0.1, 0.0]), ("b", 0, [0.7, 0.3, 0.0]), ("c", 0, [0.2, 0.8, 0.0]), ("d", 1, [0.0, 0.8, 0.2])]
    scored = spark.createDataFrame([("Low", *r) for r in rows], "preset string, slide string, y_true int, probs array<double>")
    assert {r.slide: r.suggested for r in suggest_labels(scored).collect()} == {"a": None, "b": None, "c": 1, "d": None}
