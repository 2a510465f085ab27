"""Jobs over training histories and sweep results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bagspark.operators import experiments as E
from bagspark.operators import history as H
from bagspark.plans.cohort import num_labelled_slides
from bagspark.session import run_dir
from bagspark.sources.catalog import read_table
from bagspark.sources.stores import read_results, write_results

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("param_key", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "folds",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("fold", T.IntegerType()),
                        T.StructField("val_loss", T.DoubleType()),
                        T.StructField("val_accuracy", T.DoubleType()),
                        T.StructField("training_time", T.DoubleType()),
                        T.StructField("error", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def history_curves_job(spark: SparkSession, root: str) -> DataFrame:
    return H.history_curves(read_table(spark, root, "epoch_log"))


def early_stopping_job(spark: SparkSession, root: str) -> DataFrame:
    return H.early_stopping(read_table(spark, root, "epoch_log"), patience=10)


def aggregate_folds_job(spark: SparkSession, root: str) -> DataFrame:
    return E.aggregate_folds(read_table(spark, root, "trial_folds"))


def sweep_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return E.sweep_curve(read_table(spark, root, "trial_folds"), "lr")


def plan_runs_job(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "trial_folds")
    return E.plan_runs(runs, num_labelled_slides(read_table(spark, root, "cohort_labels")))


def write_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Write sweep results as JSON Lines and read them back."""
    path = run_dir(spark, "results") + "/results.jsonl"
    write_results(E.fold_details(read_table(spark, root, "trial_folds")), path)
    return read_results(spark, path, RESULTS_SCHEMA)
