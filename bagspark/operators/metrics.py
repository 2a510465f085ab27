"""Exact classification metrics for many models in one plan.

Input is long predictions: ``by`` columns (default ``model``), ``y_true`` and ``probs``
(class order), already filtered to usable rows. Classes are positions 0..K-1 of
``probs``. Everything is a grouped aggregate keyed by ``by``:

* Confusion counts are a grouped count; TP, FP and FN per class follow from them.
* Score metrics (ROC, AUC, AP) first reduce rows to counts per distinct score, then take
  running sums from the highest score down. The running sums use score-range buckets
  (``running_sums``), so one model with millions of slides is not sorted in one task.

AUC counts ties as one half: ``sum(neg * (2 tp - pos)) / (2 P N)``. AP is the step-wise
``sum(pos * tp / (tp + fp)) / P`` without interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.functions import round_half_up
from bagspark.operators.ordering import running_sums
from bagspark.operators.predictions import with_predicted_label

METRICS = ("accuracy", "auc", "ap", "f1")


def _by(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def class_count(preds: DataFrame, by="model") -> DataFrame:
    """K per group: the largest probability vector length."""
    return preds.groupBy(*_by(by)).agg(F.max(F.size("probs")).cast("int").alias("n_classes"))


def confusion_matrix(preds: DataFrame, by="model") -> DataFrame:
    """Dense confusion counts: every (y_true, y_pred) in 0..K-1 squared, zeros included."""
    by = _by(by)
    counts = with_predicted_label(preds).groupBy(*by, "y_true", "y_pred").agg(F.count(F.lit(1)).alias("n"))
    seq = F.sequence(F.lit(0), F.col("n_classes") - 1)
    grid = (
        class_count(preds, by)
        .withColumn("y_true", F.explode(seq))
        .withColumn("y_pred", F.explode(seq))
        .drop("n_classes")
    )
    return grid.join(counts, [*by, "y_true", "y_pred"], "left").select(
        *by, "y_true", "y_pred", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def class_rows(preds: DataFrame, by="model") -> DataFrame:
    """One row per (prediction, class): truth, argmax, class index and its score."""
    by = _by(by)
    return with_predicted_label(preds).select(
        *by,
        "y_true",
        "y_pred",
        F.size("probs").alias("n_classes"),
        F.posexplode("probs").alias("class_idx", "score"),
    )


def per_class_stats(rows: DataFrame, by="model") -> DataFrame:
    """Per group and class: tp, fp, fn, positives, negatives, rows and correct rows."""
    by = _by(by)
    is_t = F.col("y_true") == F.col("class_idx")
    is_p = F.col("y_pred") == F.col("class_idx")
    return rows.groupBy(*by, "class_idx").agg(
        F.count_if(is_t & is_p).alias("tp"),
        F.count_if(~is_t & is_p).alias("fp"),
        F.count_if(is_t & ~is_p).alias("fn"),
        F.count_if(is_t).alias("n_pos"),
        F.count_if(~is_t).alias("n_neg"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y_true") == F.col("y_pred")).alias("n_correct"),
        F.max("n_classes").alias("n_classes"),
    )


def accuracy(preds: DataFrame, by="model") -> DataFrame:
    """n and the share of rows whose argmax equals the truth."""
    by = _by(by)
    return with_predicted_label(preds).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.col("y_true") == F.col("y_pred")) / F.count(F.lit(1))).alias("accuracy"),
    )


def class_counts(preds: DataFrame, by="model") -> DataFrame:
    """Per group and class: tp, fp, fn."""
    by = _by(by)
    return per_class_stats(class_rows(preds, by), by).select(*by, "class_idx", "tp", "fp", "fn")


def per_class_accuracy(preds: DataFrame, by="model") -> DataFrame:
    """Per group and true class: n_true, n_correct and recall (null when n_true is 0)."""
    by = _by(by)
    st = per_class_stats(class_rows(preds, by), by)
    return st.select(
        *by,
        F.col("class_idx").cast("int").alias("y_true"),
        F.col("n_pos").cast("long").alias("n_true"),
        F.col("tp").cast("long").alias("n_correct"),
        F.try_divide(F.col("tp"), F.col("n_pos")).cast("double").alias("recall"),
    )


def _f1(tp, fp, fn):
    return F.try_divide(2 * tp, 2 * tp + fp + fn).cast("double")


def f1_score(preds: DataFrame, by="model") -> DataFrame:
    """F1 of class 1 when K = 2, else the macro mean over classes where it is defined."""
    by = _by(by)
    st = per_class_stats(class_rows(preds, by), by).withColumn("_f1", _f1(F.col("tp"), F.col("fp"), F.col("fn")))
    return st.groupBy(*by).agg(
        F.max("n_classes").alias("_k"),
        F.avg("_f1").alias("_macro"),
        F.max(F.when(F.col("class_idx") == 1, F.col("_f1"))).alias("_f1_pos"),
    ).select(*by, F.when(F.col("_k") == 2, F.col("_f1_pos")).otherwise(F.col("_macro")).alias("f1"))


def score_counts(rows: DataFrame, by="model") -> DataFrame:
    """Per group, class and distinct score: positives and negatives at that score."""
    by = _by(by)
    pos = (F.col("y_true") == F.col("class_idx")).cast("long")
    return rows.groupBy(*by, "class_idx", "score").agg(F.sum(pos).alias("pos"), F.sum(1 - pos).alias("neg"))


def cumulative_counts(rows: DataFrame, by="model") -> DataFrame:
    """score_counts plus tp and fp: rows scoring at least this value."""
    by = _by(by)
    counts = score_counts(rows, by)
    return (
        running_sums(counts, [*by, "class_idx"], "score", ["pos", "neg"])
        .withColumnRenamed("cum_pos", "tp")
        .withColumnRenamed("cum_neg", "fp")
    )


def _score_sums(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class: the AUC and AP numerators over distinct scores."""
    cum = cumulative_counts(rows, by)
    return cum.groupBy(*by, "class_idx").agg(
        F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos"))).alias("_auc_num"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap_num"),
    )


def class_metrics(preds: DataFrame, by="model") -> DataFrame:
    """Per group and class: counts, tp/fp/fn, f1, auc and ap (null without both outcomes)."""
    by = _by(by)
    rows = class_rows(preds, by)
    st = per_class_stats(rows, by)
    sums = _score_sums(rows, by)
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return st.join(sums, [*by, "class_idx"], "left").select(
        *by,
        F.col("class_idx").cast("int").alias("class_idx"),
        "n_classes",
        "n",
        "n_correct",
        "tp",
        "fp",
        "fn",
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
        F.when(both, F.col("_auc_num") / (2.0 * F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        F.when(both, F.col("_ap_num") / F.col("n_pos")).alias("ap"),
    )


def roc_curve(preds: DataFrame, by="model") -> DataFrame:
    """ROC points per group and class with both outcomes, plus the origin."""
    by = _by(by)
    cum = cumulative_counts(class_rows(preds, by), by)
    totals = cum.groupBy(*by, "class_idx").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = cum.join(totals.where((F.col("P") > 0) & (F.col("N") > 0)), [*by, "class_idx"])
    points = cum.select(
        *by,
        "class_idx",
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    origins = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *by,
        "class_idx",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return points.unionByName(origins).withColumn("class_idx", F.col("class_idx").cast("int"))


def roc_auc(preds: DataFrame, by="model") -> DataFrame:
    """Exact one-vs-rest AUC per group and class with positive and negative counts."""
    by = _by(by)
    return class_metrics(preds, by).select(*by, "class_idx", "n_pos", "n_neg", "auc")


def average_precision(preds: DataFrame, by="model") -> DataFrame:
    """Step-wise average precision per group and class (null without both outcomes)."""
    by = _by(by)
    return class_metrics(preds, by).select(*by, "class_idx", "ap")


def classification_metrics(preds: DataFrame, by="model") -> DataFrame:
    """n, accuracy, auc, ap and f1 per group.

    K = 2 uses class 1 for every metric. Otherwise auc is the macro mean over classes
    with both outcomes (null if none), ap the same mean (0.0 if none) and f1 the macro
    mean over classes where it is defined.
    """
    by = _by(by)
    cm = class_metrics(preds, by)
    pos = F.col("class_idx") == 1
    agg = cm.groupBy(*by).agg(
        F.max("n").alias("n"),
        F.max("n_correct").alias("_correct"),
        F.max("n_classes").alias("_k"),
        F.avg("auc").alias("_auc_macro"),
        F.avg("ap").alias("_ap_macro"),
        F.avg("f1").alias("_f1_macro"),
        F.max(F.when(pos, F.col("auc"))).alias("_auc_pos"),
        F.max(F.when(pos, F.col("ap"))).alias("_ap_pos"),
        F.max(F.when(pos, F.col("f1"))).alias("_f1_pos"),
    )
    binary = F.col("_k") == 2
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        (F.col("_correct") / F.col("n")).alias("accuracy"),
        F.when(binary, F.col("_auc_pos")).otherwise(F.col("_auc_macro")).alias("auc"),
        F.coalesce(F.when(binary, F.col("_ap_pos")).otherwise(F.col("_ap_macro")), F.lit(0.0)).alias("ap"),
        F.when(binary, F.col("_f1_pos")).otherwise(F.col("_f1_macro")).alias("f1"),
    )


def compare_models(preds: DataFrame, metrics: Sequence[str] = ("accuracy", "auc", "f1"), digits: int = 2) -> DataFrame:
    """One row per model with the chosen metrics rounded half up.

    Unknown metric names are rejected before any work is planned.
    """
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {list(METRICS)}")
    m = classification_metrics(preds)
    return m.select("model", *[round_half_up(F.col(c), digits).alias(c) for c in metrics])


def metric_distribution(metrics: DataFrame, names: Sequence[str] = METRICS) -> DataFrame:
    """Box-plot statistics of each metric across models.

    Quartiles interpolate linearly between order statistics; whiskers are the extreme
    values within 1.5 IQR of the quartiles; values beyond are outliers.
    """
    long = metrics.unpivot("model", list(names), "metric", "value").where(F.col("value").isNotNull())
    q = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select("metric", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    return (
        long.join(q, "metric")
        .groupBy("metric", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col("value"))).alias("lower"),
            F.max(F.when(inside, F.col("value"))).alias("upper"),
            F.count_if(~inside).alias("n_outliers"),
        )
    )
