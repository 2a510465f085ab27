"""Updates of predictions and stores touch what is new and leave the rest."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bagspark.operators.scoring import update_predictions
from bagspark.plans.scoring import stored_models, update_predictions_job
from bagspark.session import materialize
from bagspark.sources.catalog import list_files, read_table


def test_second_update_changes_nothing(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    outputs, features = read_table(spark, tables, "model_outputs"), read_table(spark, tables, "tile_features")
    models = stored_models(spark, tables)
    # As if one scored slide had been scanned again on a later day.
    scanned = features.join(outputs.select("slide"), "slide", "left_semi").agg(F.min("slide")).first()[0]
    later = F.when(F.col("slide") == scanned, F.col("extracted_at") + F.expr("interval 400 days")).otherwise(F.col("extracted_at"))
    features = features.withColumn("extracted_at", later)
    first = materialize(update_predictions(outputs, features, models), spark, "first_update")
    actions = Counter((r.slide == scanned, r.action) for r in first.collect())
    assert actions[True, "updated"] and actions[False, "kept"]
    second = update_predictions(first.drop("action"), features, models)
    assert {r.action for r in second.collect()} == {"kept"}
    assert second.drop("action").exceptAll(first.drop("action")).isEmpty() and second.count() == first.count()


def test_the_nightly_job_can_run_again(spark, data_dir, tmp_path):
    given, tables, out = f"{data_dir}/sf0.001", f"file:{tmp_path}/tables", f"file:{tmp_path}/out"
    for name in ("model_outputs", "model_tensors"):
        read_table(spark, given, name).write.parquet(f"{tables}/{name}.parquet")
    features = read_table(spark, given, "tile_features")
    # Made up: a bag that no model can score, since one of its vectors is missing.
    broken = features.where(F.col("slide") == features.agg(F.min("slide")).first()[0]).withColumns(
        {"slide": F.lit("broken"), "features": F.when(F.col("tile_idx") > 0, F.col("features"))}
    )
    features.unionByName(broken).write.parquet(f"{tables}/tile_features.parquet")
    first = update_predictions_job(spark, tables, out).collect()
    assert {r.action for r in first} > {"kept"} and "broken" not in {r.slide for r in first}
    second = update_predictions_job(spark, tables, out).collect()
    assert {r.action for r in second} == {"kept"}
    plain = lambda rows: sorted((r.model, r.slide, str(r.y_true), str(r.probs)) for r in rows)
    assert plain(second) == plain(first)
    assert len({r.path.split("/predictions/")[1].split("/")[0] for r in list_files(spark, f"{out}/predictions").collect()}) == 1
