"""Stored predictions: pick the current score per (model, slide), align models, ensemble.

Predictions are long: (model, slide, y_true, probs) with ``probs`` in class order. A
model may have scored a slide more than once; the latest ``scored_at`` wins, ties to the
smallest ``probs`` as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.functions import argmax, has_null_element


def latest_scorings(outputs: DataFrame) -> DataFrame:
    """One row per (model, slide): the latest scoring, with its ``scored_at``."""
    w = Window.partitionBy("model", "slide").orderBy(
        F.col("scored_at").desc(), F.col("probs").cast("string").asc()
    )
    return (
        outputs.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("model", "slide", "y_true", "probs", "scored_at")
    )


def latest_outputs(outputs: DataFrame) -> DataFrame:
    """One row per (model, slide): the latest scoring."""
    return latest_scorings(outputs).drop("scored_at")


def unusable_probs(probs) -> F.Column:
    return probs.isNull() | (F.size(probs) == 0) | has_null_element(probs)


def read_predictions(outputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable predictions with n_classes, rejected rows with a reason)."""
    latest = latest_outputs(outputs)
    bad = unusable_probs(F.col("probs"))
    good = latest.where(~bad).withColumn("n_classes", F.size("probs").cast("int"))
    rejects = latest.where(bad).withColumn(
        "reason",
        F.when(F.col("probs").isNull(), "null_probs")
        .when(F.size("probs") == 0, "empty_probs")
        .otherwise("null_element"),
    )
    return good, rejects


def scored_outputs(outputs: DataFrame) -> DataFrame:
    """Latest rows with a truth and a complete probability vector: the rows metrics use."""
    return latest_outputs(outputs).where(
        F.col("y_true").isNotNull() & ~unusable_probs(F.col("probs"))
    )


def with_predicted_label(preds: DataFrame) -> DataFrame:
    """Add ``y_pred``, the argmax of probs (lowest class on ties)."""
    return preds.withColumn("y_pred", argmax(F.col("probs")))


def predict_label(outputs: DataFrame) -> DataFrame:
    """model, slide, y_true, y_pred for latest rows with a complete vector."""
    latest = latest_outputs(outputs).where(~unusable_probs(F.col("probs")))
    return with_predicted_label(latest).select("model", "slide", "y_true", "y_pred")


def align_predictions(preds: DataFrame) -> DataFrame:
    """Rows of (slide, y_true) pairs that every model scored: an N-way inner join.

    Written as one count over ``partitionBy(slide, y_true)`` compared with the number of
    distinct models (a scalar subquery), so any number of models costs one shuffle.
    """
    n_models = preds.select(F.count_distinct("model")).scalar()
    w = Window.partitionBy("slide", "y_true")
    return (
        preds.where(F.col("y_true").isNotNull())
        .withColumn("_m", F.count(F.lit(1)).over(w))
        .where(F.col("_m") == n_models)
        .drop("_m")
    )


def ensemble_predictions(aligned: DataFrame) -> DataFrame:
    """Unweighted mean probability per class over aligned models, and its argmax.

    Nulls are skipped; a class no model scores gets 0.0. The aggregation runs on the
    partitioning of the alignment window, so it adds no shuffle.
    """
    per_class = (
        aligned.select("slide", "y_true", F.posexplode("probs").alias("class_idx", "p"))
        .groupBy("slide", "y_true", "class_idx")
        .agg(F.coalesce(F.avg("p"), F.lit(0.0)).alias("p"))
    )
    return (
        per_class.groupBy("slide", "y_true")
        .agg(F.sort_array(F.collect_list(F.struct("class_idx", "p"))).alias("_cp"))
        .select("slide", "y_true", F.transform("_cp", lambda s: s["p"]).alias("probs"))
        .withColumn("y_pred_label", argmax(F.col("probs")))
    )


def ensemble_as_model(ensemble: DataFrame, name: str = "ensemble") -> DataFrame:
    """Ensemble rows in the long predictions layout under model ``name``."""
    return ensemble.select(F.lit(name).alias("model"), "slide", "y_true", "probs")
