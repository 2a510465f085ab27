"""Parameter sweeps: summarise folds, draw the sweep curve, plan runs within limits.

Sweep results hold one row per (parameter set, fold). A parameter set is keyed by its
sorted ``name_value`` pairs. Failed folds carry an error text and null metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.functions import parse_number

#: Learning-rate band of the attention architectures and the value used outside it.
LR_MIN, LR_MAX, LR_FALLBACK = 1e-5, 1e-4, 5.5e-5
#: Batch caps and tile caps per architecture; "transmil" is the quadratic one.
BATCH_CAP = {"transmil": 32}
BATCH_CAP_DEFAULT = 100
TILE_CAP = {"transmil": 500}
TILE_CAP_DEFAULT = 1000


def distinct_folds(folds: DataFrame) -> DataFrame:
    """Drop rows appended twice (copies share ``trial_id``)."""
    return folds.dropDuplicates(["trial_id"])


def param_key(params) -> F.Column:
    """Sorted ``name_value`` pairs joined by ``_``: the key of a parameter set."""
    entries = F.array_sort(F.map_entries(params))
    return F.array_join(F.transform(entries, lambda e: F.concat_ws("_", e["key"], e["value"])), "_")


def aggregate_folds(folds: DataFrame) -> DataFrame:
    """Per parameter set: fold count, failures, and time, loss, accuracy, memory summaries."""
    f = distinct_folds(folds)
    return f.groupBy("param_key").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.count("error").alias("n_failed"),
        F.sum("training_time").alias("total_time"),
        F.avg("training_time").alias("mean_time"),
        F.stddev_pop("training_time").alias("std_time"),
        F.avg("val_loss").alias("mean_loss"),
        F.stddev_pop("val_loss").alias("std_loss"),
        F.min("val_loss").alias("min_loss"),
        F.avg("val_accuracy").alias("mean_acc"),
        F.stddev_pop("val_accuracy").alias("std_acc"),
        F.max("val_accuracy").alias("max_acc"),
        F.avg("peak_memory_mb").alias("mean_memory"),
        F.max("peak_memory_mb").alias("max_memory"),
    )


def sweep_curve(folds: DataFrame, name: str = "lr") -> DataFrame:
    """Mean validation accuracy and loss per value of parameter ``name``, failures apart."""
    f = distinct_folds(folds).withColumn("value", parse_number(F.try_element_at("params", F.lit(name))))
    ok = F.col("error").isNull()
    return (
        f.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count_distinct("param_key").alias("n_sets"),
            F.count_if(~ok).alias("n_failed"),
            F.avg(F.when(ok, F.col("val_accuracy"))).alias("mean_acc"),
            F.avg(F.when(ok, F.col("val_loss"))).alias("mean_loss"),
        )
    )


def _cap(table: dict, default: int, model) -> F.Column:
    expr = F.lit(default)
    for name, cap in table.items():
        expr = F.when(F.lower(model) == name, F.lit(cap)).otherwise(expr)
    return expr


def plan_runs(runs: DataFrame, num_slides) -> DataFrame:
    """Check each requested run against its architecture's limits and the cohort size.

    ``runs`` has param_key and params (model, lr, batch_size). A rate outside
    [1e-5, 1e-4] becomes 5.5e-5; batch is ``max(1, min(batch_size, num_slides div 2,
    cap))``; the tile cap depends on the architecture. ``num_slides`` is a column
    (usually a scalar subquery) or a number.
    """
    if not isinstance(num_slides, F.Column):
        num_slides = F.lit(int(num_slides))
    model = F.try_element_at("params", F.lit("model"))
    lr = parse_number(F.try_element_at("params", F.lit("lr")))
    batch = parse_number(F.try_element_at("params", F.lit("batch_size")))
    out_of_band = (lr < LR_MIN) | (lr > LR_MAX)
    batch_used = F.greatest(
        F.lit(1),
        F.least(F.floor(batch), F.floor(num_slides / 2), _cap(BATCH_CAP, BATCH_CAP_DEFAULT, model)),
    )
    return runs.dropDuplicates(["param_key"]).select(
        "param_key",
        model.alias("model"),
        F.when(out_of_band, F.lit(LR_FALLBACK)).otherwise(lr).alias("lr"),
        batch_used.cast("int").alias("batch_size"),
        _cap(TILE_CAP, TILE_CAP_DEFAULT, model).cast("int").alias("max_tiles"),
        F.coalesce(out_of_band, F.lit(False)).alias("lr_changed"),
    )


def fold_details(folds: DataFrame) -> DataFrame:
    """Per parameter set: its params and the sorted list of fold details."""
    f = distinct_folds(folds)
    detail = F.struct(
        F.col("fold").cast("int").alias("fold"),
        "val_loss",
        "val_accuracy",
        "training_time",
        "error",
    )
    return f.groupBy("param_key").agg(
        F.first("params").alias("params"),
        F.sort_array(F.collect_list(detail)).alias("folds"),
    )
