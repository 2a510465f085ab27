"""Command jobs: model matching, evaluation of stored models, and incremental bag preparation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bagspark.plans.commands import  prepare_dataset, prepare_dataset_job
from bagspark.plans.pyramids import extract_tiles
from bagspark.session import run_dir
from bagspark.sources.catalog import read_table

ROOT = "file:/models/"
ARTIFACTS = ["models/best_valid.pth", "predictions.parquet", "history.csv", "mil_params.json", "slide_manifest.csv"]


def _forward(V, w, W, b, H):
    s = np.tanh(H @ V.T) @ w
    a = np.exp(s - s.max())
    a /= a.sum()
    z = a @ H
    logits = W @ z + b
    p = np.exp(logits - logits.max())
    return p / p.sum()


@pytest.fixture(scope="module")
def small_project(spark):
    """Made-up bags, labels, weights and model folders for one evaluation."""
    rng = np.random.default_rng(11)
    V, w, W, b = rng.normal(size=(2, 3)), rng.normal(size=2), rng.normal(size=(2, 3)), rng.normal(size=2)
    t0 = dt.datetime(2026, 1, 1)
    bags = {"s1": rng.normal(size=(4, 3)), "s2": rng.normal(size=(2, 3)), "s3": rng.normal(size=(3, 3)),
            "s4": rng.normal(size=(2, 3)), "nan_bag": rng.normal(size=(2, 3))}
    bags["nan_bag"][1, 2] = np.nan
    feats = [
        (i * 10 + j, "Low", s, j, j, 0, [float(x) for x in H[j]], t0)
        for i, (s, H) in enumerate(bags.items())
        for j in range(len(H))
    ]
    feats.append(feats[0])  # an exact repeated row
    features = spark.createDataFrame(
        feats,
        "tile_id long, preset string, slide string, tile_idx int, loc_x int, loc_y int, "
        "features array<float>, extracted_at timestamp",
    )
    labels = spark.createDataFrame(
        [("p1", "s1", "A", t0), ("p2", "s2", "B", t0), ("p3", "s3", "A", t0), ("p3", "s3", "B", t0 + dt.timedelta(1)),
         ("p4", "s4", None, t0), ("p5", "nan_bag", "A", t0)],
        "patient string, slide string, label string, received_at timestamp",
    )
    tensors = spark.createDataFrame(
        [("000000-attention_mil-Low", "Low", 3, ["A", "B"], name, list(a.shape), a.ravel().tolist())
         for name, a in (("attention.V", V), ("attention.w", w), ("head.weight", W), ("head.bias", b))],
        "run string, preset string, n_in int, classes array<string>, tensor string, "
        "shape array<int>, weights array<double>",
    )
    files = [(f"{ROOT}000000-attention_mil-Low/{a}", 10) for a in ARTIFACTS]
    files += [(f"{ROOT}000001-attention_mil-Low/{a}", 10) for a in ARTIFACTS[:4]]
    files += [(f"{ROOT}000002-transmil-Low/{a}", 0) for a in ARTIFACTS]
    model_files = spark.createDataFrame(files, "path string, length long")
    truth = {"s1": 0, "s2": 1, "s3": 1}
    expected = {s: _forward(V, w, W, b, bags[s]) for s in truth}
    return features, labels, tensors, model_files, truth, expected


def test_prepare_dataset_rerun_adds_nothing(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    out = run_dir(spark, "prepare_test")
    first = prepare_dataset_job(spark, tables, out=out).collect()
    stored = spark.read.parquet(f"{out}/bags").count()
    second = prepare_dataset_job(spark, tables, out=out).collect()
    assert first and stored == len(first)
    assert spark.read.parquet(f"{out}/bags").count() == stored
    assert sorted((r["preset"], r["slide"]) for r in second) == sorted((r["preset"], r["slide"]) for r in first)
    assert {r["label"] for r in first} <= {"ADC", "LCC", "SCC"}


def test_each_tile_is_embedded_once(spark, data_dir):
    labels, headers, files, tiles = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("cohort_labels", "slide_headers", "tile_files", "tile_pixels"))
    embedded, out = spark.sparkContext.accumulator(0), run_dir(spark, "embedded_once")

    def encoder(images):
        embedded.add(len(images))
        return np.array([[float(image.mean())] for image in images])

    prepare_dataset(spark, labels, headers, files, tiles, encoder=encoder, out=out)
    assert embedded.value == spark.read.parquet(f"{out}/features").count() > 0


def test_slides_with_tiles_of_one_preset_are_cut_at_the_others(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    tiles, pieces, headers = (read_table(spark, tables, name) for name in ("tile_pixels", "slide_blocks", "slide_headers"))
    pairs = lambda table: {(r.preset, r.slide) for r in table.select("preset", "slide").distinct().collect()}
    out = run_dir(spark, "presets_test")
    bags = pairs(prepare_dataset_job(spark, tables, out=out))
    images = {r.slide for r in pieces.select("slide").distinct().collect()} & {slide for _, slide in bags}
    every = pairs(extract_tiles(spark, pieces, headers, run_dir(spark, "all_tiles_test")))
    missing = {(p, s) for p, s in every - pairs(tiles) if s in images}
    assert missing and missing <= bags
    assert pairs(spark.read.parquet(f"{out}/slide_tiles")) == missing  # given tiles are not cut again


def test_a_changed_tile_image_changes_its_bag(spark, data_dir):
    names = ("cohort_labels", "slide_headers", "tile_files", "tile_pixels", "tile_images")
    labels, headers, files, tiles, images = (read_table(spark, f"{data_dir}/sf0.001", name) for name in names)
    bags = []
    for changed in (False, True):
        out = run_dir(spark, "pretiled_test")
        if changed:  # one image takes the place of another of the same slide
            slide = min(bags[0])
            own = images.where(F.col("path").contains(f"/{slide}/"))
            first, second = (r for r in own.orderBy("path").where("length(content) > 60").limit(2).collect())
            images = images.withColumn("content", F.when(F.col("path") == first.path, F.lit(second.content)).otherwise(F.col("content")))
        prepare_dataset(spark, labels, headers, files, tiles.where("false"), images=images, out=out)
        stored = spark.read.parquet(f"{out}/bags").where("preset = 'pretiled'").collect()
        bags.append({r.slide: [(i.tile_idx, list(i.features)) for i in r.instances] for r in stored})
    assert bags[0].keys() == bags[1].keys() and bags[0][slide] != bags[1][slide]
