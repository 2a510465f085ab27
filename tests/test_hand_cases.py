"""Hand-worked cases: small tables built here with ties, gaps and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bagspark.operators import history, metrics, predictions, slides, tiles
from bagspark.operators.annotations import MissingColumnsError, encode_labels, normalize_annotations
from bagspark.operators.experiments import plan_runs
from bagspark.plans.slides import assign_batches, build_bag_store

BINARY = [
    ("s1", 0, 0.125, 0.25),
    ("s2", 0, 0.5, 0.25),
    ("s3", 1, 0.5, 0.75),
    ("s4", 1, 0.875, 0.625),
    ("s5", 0, 0.75, 0.5),
    ("s6", 1, 0.625, None),
]


def binary_preds(spark):
    rows = []
    for slide, y, m0, m1 in BINARY:
        rows.append(("m0", slide, y, [1 - m0, m0]))
        if m1 is not None:
            rows.append(("m1", slide, y, [1 - m1, m1]))
    return spark.createDataFrame(rows, "model string, slide string, y_true int, probs array<double>")


def approx(x):
    return pytest.approx(x, rel=1e-12, abs=1e-12)


def test_binary_member_metrics(spark):
    m = {r["model"]: r for r in metrics.classification_metrics(binary_preds(spark)).collect()}
    assert m["m0"]["accuracy"] == approx(2 / 3)
    assert m["m0"]["auc"] == approx(13 / 18)
    assert m["m0"]["ap"] == approx(34 / 45)
    assert m["m0"]["f1"] == approx(2 / 3)
    cm = {(r["y_true"], r["y_pred"]): r["n"] for r in metrics.confusion_matrix(binary_preds(spark)).where("model = 'm0'").collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_binary_ensemble(spark):
    ens = predictions.ensemble_predictions(predictions.align_predictions(binary_preds(spark)))
    got = {r["slide"]: r["probs"][1] for r in ens.collect()}
    assert got == {"s1": approx(0.1875), "s2": approx(0.375), "s3": approx(0.625), "s4": approx(0.75), "s5": approx(0.625)}
    m = metrics.classification_metrics(predictions.ensemble_as_model(ens)).first()
    assert (m["accuracy"], m["auc"], m["ap"], m["f1"]) == (approx(4 / 5), approx(11 / 12), approx(5 / 6), approx(4 / 5))


def test_three_classes(spark):
    eighths = [(0, (4, 2, 2)), (0, (2, 4, 2)), (1, (1, 6, 1)), (1, (3, 3, 2)), (2, (2, 2, 4)), (2, (1, 1, 6))]
    rows = [("m", f"s{i}", y, [v / 8 for v in p]) for i, (y, p) in enumerate(eighths)]
    df = spark.createDataFrame(rows, "model string, slide string, y_true int, probs array<double>")
    m = metrics.classification_metrics(df).first()
    assert (m["accuracy"], m["auc"], m["ap"], m["f1"]) == (approx(2 / 3), approx(43 / 48), approx(31 / 36), approx(2 / 3))
    cm = {(r["y_true"], r["y_pred"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert [[cm[(t, p)] for p in range(3)] for t in range(3)] == [[1, 1, 0], [1, 1, 0], [0, 0, 2]]


def test_predict_label_lowest_class_on_ties(spark):
    df = spark.createDataFrame(
        [("m", "a", 0, [0.4, 0.4, 0.2], dt.datetime(2026, 1, 1)), ("m", "b", None, [0.1, 0.45, 0.45], dt.datetime(2026, 1, 1))],
        "model string, slide string, y_true int, probs array<double>, scored_at timestamp",
    )
    got = {r["slide"]: (r["y_true"], r["y_pred"]) for r in predictions.predict_label(df).collect()}
    assert got == {"a": (0, 0), "b": (None, 1)}


def test_early_stopping_example(spark):
    losses = [0.9, 0.7, 0.7, 0.8, 0.1]
    rows = [("r", e, 1.0, v, dt.datetime(2026, 1, 1)) for e, v in enumerate(losses)]
    # The resumed run logs epoch 1 twice; the later row wins.
    rows.append(("r", 1, 1.0, 0.95, dt.datetime(2025, 12, 31)))
    df = spark.createDataFrame(rows, "run string, epoch int, train_loss double, valid_loss double, logged_at timestamp")
    r = history.early_stopping(df, patience=2).first()
    assert (r["stop_epoch"], r["best_epoch"], r["best_loss"], r["n_epochs"]) == (3, 1, 0.7, 5)


def test_average_mpp_skips_zero_and_null(spark):
    rows = [("a", "a", {"openslide.mpp-x": "0.25"}), ("b", "b", {"openslide.mpp-x": " 0.27 "}),
            ("c", "c", {"openslide.mpp-x": "0"}), ("d", "d", None), ("e", "e", {"openslide.mpp-x": "0,3"})]
    df = spark.createDataFrame(rows, "path string, slide string, properties map<string,string>")
    r = slides.average_mpp(df).first()
    assert (r["avg_mpp"], r["n"]) == (0.26, 2)


def test_tile_geometry_defaults_without_metadata(spark):
    geo = {r["preset"]: (r["mpp"], r["tile_um"]) for r in slides.tile_geometry(spark, None).collect()}
    assert geo["High"] == (0.5, 149)
    assert geo["Ultra_Low"] == (2.0, 4000)


def test_tile_grid_text_order(spark):
    files = spark.createDataFrame(
        [(f"file:/p/slideA/tile_{i}.png",) for i in range(40)] + [("file:/p/loose.png",), ("file:/p/slideA/notes.txt",)],
        "path string",
    )
    grid = {r["path"].rsplit("/", 1)[1]: (r["loc_x"], r["loc_y"]) for r in tiles.tile_grid(tiles.loose_tiles(files, "file:/p/")).collect()}
    assert grid["tile_10.png"] == (2, 0)
    assert grid["tile_9.png"] == (7, 1)
    assert len(grid) == 40


def test_only_whole_folders_of_known_slides_are_pretiled(spark):
    # Made-up listings: each adds one thing that a pretiled folder may not hold.
    good = [f"hdfs:/scans/{slide}/{slide}_x{x}.png" for slide in ("RX-7.A1", "RX-8.B2") for x in range(3)]
    known = spark.createDataFrame([("RX-7.A1",), ("RX-8.B2",), ("RX-9.C3",)], "slide string")
    for extra, expected in [([], True), (["hdfs:/scans/stranger/0.png"], False), (["hdfs:/scans/RX-9.C3/notes.txt"], False)]:
        files = spark.createDataFrame([(p,) for p in good + extra], "path string")
        assert tiles.detect_pretiled(files, "hdfs:/scans/", known).first()["pretiled"] == expected


def test_batches_follow_path_order_whatever_the_partitions(spark):
    names = [f"{'north' if i % 3 else 'south'}/{i * 37 % 101:03d}.svs" for i in range(57)]
    for partitions in (1, 6):
        files = spark.createDataFrame([(n,) for n in names], "path string").repartition(partitions)
        got = {r["path"]: (r["batch"], r["pos"]) for r in assign_batches(files, spark, 8).collect()}
        assert got == {n: divmod(i, 8) for i, n in enumerate(sorted(names))}


def test_label_codes_follow_text_order(spark):
    sent = spark.createDataFrame([("p1", "scan-4", "stage 10"), ("p2", None, "stage 9"), ("p3", "scan-5", None)], "who string, scan string, finding string")
    clean = normalize_annotations(sent, "who", "finding", "scan")
    assert {(r["patient"], r["label"]) for r in clean.collect()} == {("p1", "stage 10"), ("p2", "stage 9"), ("p3", None)}
    assert {r["label"]: r["class_idx"] for r in encode_labels(clean).collect()} == {"stage 10": 0, "stage 9": 1}
    with pytest.raises(MissingColumnsError) as err:
        normalize_annotations(sent, "who", "verdict")
    assert err.value.missing == {"verdict"}


def test_rejected_bags_are_listed_once(spark, tmp_path):
    rows = [("Low", s, i, 0, 0, i, None if s == "bad" else [1.0, 2.0], dt.datetime(2026, 1, 1)) for s in ("good", "bad") for i in range(3)]
    feats = spark.createDataFrame(rows, "preset string, slide string, tile_idx int, loc_x int, loc_y int, tile_id long, features array<float>, extracted_at timestamp")
    for _ in range(2):
        assert build_bag_store(spark, feats, f"{tmp_path}/bags").count() == 1
    assert [r["slide"] for r in spark.read.parquet(f"{tmp_path}/bags.rejects").collect()] == ["bad"]


def test_compare_models_rejects_unknown_metric(spark):
    with pytest.raises(ValueError):
        metrics.compare_models(binary_preds(spark), metrics=("accuracy", "kappa"))
