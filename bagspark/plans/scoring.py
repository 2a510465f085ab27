"""Jobs that score bags with stored attention models and place attention on slides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import scoring as SC
from bagspark.operators import similarity as SI
from bagspark.operators.annotations import slide_labels
from bagspark.session import is_nonempty_dataset, materialize, run_dir
from bagspark.sources.catalog import read_table
from bagspark.sources.predictions import write_predictions


def stored_models(spark: SparkSession, root: str):
    models, skipped = SC.load_models(read_table(spark, root, "model_tensors"))
    if not models:
        raise ValueError(f"no attention model can score: {skipped}")
    return models


def attention_mil_job(spark: SparkSession, root: str) -> DataFrame:
    models = stored_models(spark, root)
    return SC.attention_mil(read_table(spark, root, "tile_features"), models)


def attention_scores_job(spark: SparkSession, root: str) -> DataFrame:
    models = stored_models(spark, root)
    return SC.attention_scores(read_table(spark, root, "tile_features"), models).drop("preset")


def attention_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    models = stored_models(spark, root)
    return SC.attention_heatmap(SC.attention_scores(read_table(spark, root, "tile_features"), models))


def predict_bags_job(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of every bag and model, also written in the wide layout."""
    return predict_run(spark, root)


def predict_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prediction command: score every bag with each attention model and write the files.

    Bags of the wrong width or with unusable vectors are skipped; truth is optional.
    Predictions are written per model in the wide layout and the long rows returned.
    """
    models = stored_models(spark, root)
    preds = SC.predict_bags(
        spark, read_table(spark, root, "tile_features"), models, read_table(spark, root, "cohort_labels")
    )
    out = out or run_dir(spark, "predict")
    path = out + "/predictions.parquet"
    preds.write.mode("overwrite").parquet(out + "/long")
    stored = spark.read.parquet(out + "/long")
    k = max(len(m.classes) for m in models)
    write_predictions(stored, path, n_classes=k)
    return stored.select("model", "slide", "y_true", "probs")


def review_tiles_job(spark: SparkSession, root: str) -> DataFrame:
    """What decided each slide: its ten most attended tiles per model, with their images."""
    scores = SC.attention_scores(read_table(spark, root, "tile_features"), stored_models(spark, root))
    best = materialize(SC.most_attended(scores), spark, "most_attended")
    shown = SC.with_images(best, read_table(spark, root, "tile_pixels"))
    return shown.select("model", "slide", "place", "tile_idx", "weight", "covered", "pixels")


def update_predictions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly update: score new and re-extracted bags only, and write the merged predictions.

    Each run with news adds a version below ``<out>/predictions`` and starts from the last one,
    so a run that breaks off leaves the predictions as they were.
    """
    path, version = (out or run_dir(spark, "update_predictions")) + "/predictions", 0
    while is_nonempty_dataset(spark, f"{path}/{version:06d}"):
        version += 1
    last = spark.read.parquet(f"{path}/{version - 1:06d}").drop("action") if version else read_table(spark, root, "model_outputs")
    merged = materialize(SC.update_predictions(last, read_table(spark, root, "tile_features"), stored_models(spark, root)), spark, "merged_predictions")
    if not version or not merged.where("action <> 'kept'").isEmpty():
        merged.write.parquet(f"{path}/{version:06d}")
    return merged.drop("scored_at")


def similar_cases_job(spark: SparkSession, root: str, classes: Sequence[str] = ("ADC", "LCC", "SCC")) -> DataFrame:
    """Precedents for each slide: the five most similar slides of other patients with a diagnosis."""
    labels = read_table(spark, root, "cohort_labels")
    diagnoses = slide_labels(labels).where(F.col("label").isin([*classes]))
    return SI.similar_cases(SI.slide_vectors(read_table(spark, root, "tile_features")), labels.select("slide", "patient"), diagnoses)
