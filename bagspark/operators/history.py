"""Training histories: clean resumed logs, find improvements and the early-stopping point.

A run logs one row per epoch; a resumed run logs some epochs twice, and the latest
``logged_at`` wins. Windows are keyed by run, and a run has at most a few hundred epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PATIENCE = 10


def clean_history(log: DataFrame) -> DataFrame:
    """One row per (run, epoch): the latest logged row, ties to the smallest validation loss."""
    w = Window.partitionBy("run", "epoch").orderBy(F.col("logged_at").desc(), F.col("valid_loss").asc_nulls_last())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def history_curves(log: DataFrame, monitor: str = "valid_loss") -> DataFrame:
    """Cleaned curves with the best value so far and whether each epoch improved.

    An epoch improves when its monitored loss is non-null and strictly below every
    earlier non-null value (the first non-null value improves).
    """
    h = clean_history(log)
    upto = Window.partitionBy("run").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("run").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    prev_best = F.min(monitor).over(before)
    return h.select(
        "run",
        "epoch",
        "train_loss",
        "valid_loss",
        F.min(monitor).over(upto).alias("best_so_far"),
        (F.col(monitor).isNotNull() & (prev_best.isNull() | (F.col(monitor) < prev_best))).alias("improved"),
    )


def early_stopping(log: DataFrame, patience: int = DEFAULT_PATIENCE, monitor: str = "valid_loss") -> DataFrame:
    """Per run: epochs, the best epoch and its loss, and where early stopping stops.

    ``stop_epoch`` is the first epoch that is the ``patience``-th in a row without
    improvement; epochs after it do not count when choosing the best epoch.
    """
    curves = history_curves(log, monitor)
    order = Window.partitionBy("run").orderBy("epoch")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    pos = F.row_number().over(order) - 1
    staged = curves.withColumn("_pos", pos).withColumn(
        "_last_imp", F.max(F.when(F.col("improved"), F.col("_pos"))).over(upto)
    ).withColumn("_wait", F.col("_pos") - F.coalesce(F.col("_last_imp"), F.lit(-1)))
    stops = staged.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_epochs"),
        F.min(F.when(~F.col("improved") & (F.col("_wait") == patience), F.col("epoch"))).alias("stop_epoch"),
    )
    best = (
        staged.join(stops, "run")
        .where(F.col("improved") & (F.col("stop_epoch").isNull() | (F.col("epoch") <= F.col("stop_epoch"))))
        .groupBy("run")
        .agg(F.max_by(F.struct("epoch", F.col(monitor).alias("loss")), F.col("epoch")).alias("_b"))
    )
    return stops.join(best, "run", "left").select(
        "run",
        F.col("n_epochs").cast("long"),
        F.col("_b.epoch").cast("int").alias("best_epoch"),
        F.col("_b.loss").alias("best_loss"),
        F.col("stop_epoch").cast("int"),
    )
