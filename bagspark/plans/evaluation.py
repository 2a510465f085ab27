"""Jobs over stored predictions: labels, alignment, ensemble and metrics for all models.

All models are scored in one plan: every metric is grouped by ``model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import calibration as C
from bagspark.operators import metrics as M
from bagspark.operators import predictions as P
from bagspark.operators import reports as R
from bagspark.plans.slides import MODELS_ROOT
from bagspark.session import materialize, run_dir
from bagspark.sources.catalog import read_table
from bagspark.sources.predictions import read_wide_predictions, write_predictions


def outputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_outputs")


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Latest scoring per (model, slide) with a truth and a complete vector."""
    return P.scored_outputs(outputs(spark, root))


def read_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Usable predictions, one per (model, slide); unusable rows are written apart."""
    good, rejects = P.read_predictions(outputs(spark, root))
    rejects.write.mode("overwrite").parquet(run_dir(spark, "prediction_rejects"))
    return good


def write_predictions_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the latest predictions in the wide layout and read the files back."""
    latest = P.latest_outputs(outputs(spark, root))
    target = target or run_dir(spark, "predictions") + "/predictions.parquet"
    write_predictions(latest, target, n_classes=3)
    return read_wide_predictions(spark, target, n_classes=3)


def predict_label_job(spark: SparkSession, root: str) -> DataFrame:
    return P.predict_label(outputs(spark, root))


def align_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    latest = P.latest_outputs(outputs(spark, root)).where(F.col("y_true").isNotNull())
    return P.align_predictions(latest).select("model", "slide", "y_true", "probs")


def ensemble_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted ensemble of all models on aligned slides, also written wide."""
    latest = P.latest_outputs(outputs(spark, root)).where(F.col("y_true").isNotNull())
    ens = P.ensemble_predictions(P.align_predictions(latest))
    target = run_dir(spark, "ensemble") + "/predictions.parquet"
    n_classes = ens.agg(F.max(F.size("probs"))).first()[0] or 0
    write_predictions(P.ensemble_as_model(ens), target, n_classes=n_classes)
    return ens


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return M.confusion_matrix(scored(spark, root))


def accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    return M.accuracy(scored(spark, root))


def per_class_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    return M.per_class_accuracy(scored(spark, root))


def f1_score_job(spark: SparkSession, root: str) -> DataFrame:
    return M.f1_score(scored(spark, root))


def roc_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_curve(scored(spark, root))


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_auc(scored(spark, root))


def average_precision_job(spark: SparkSession, root: str) -> DataFrame:
    return M.average_precision(scored(spark, root))


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return M.classification_metrics(scored(spark, root))


def compare_models_job(spark: SparkSession, root: str) -> DataFrame:
    return M.compare_models(scored(spark, root))


def metric_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return M.metric_distribution(M.classification_metrics(scored(spark, root)))


def ensemble_vs_members(preds: DataFrame) -> DataFrame:
    """Metrics of every member and of their unweighted ensemble, one row each."""
    ens = P.ensemble_as_model(P.ensemble_predictions(P.align_predictions(preds)))
    return M.classification_metrics(preds.unionByName(ens))


def ensemble_vs_members_job(spark: SparkSession, root: str) -> DataFrame:
    return ensemble_vs_members(scored(spark, root))


def patient_diagnosis_job(spark: SparkSession, root: str) -> DataFrame:
    return R.patient_diagnosis(outputs(spark, root), read_table(spark, root, "cohort_labels"))


def subgroup_report_job(spark: SparkSession, root: str) -> DataFrame:
    return R.subgroup_report(outputs(spark, root), read_table(spark, root, "cohort_labels"))


def rank_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_runs(read_table(spark, root, "epoch_log"), read_table(spark, root, "model_files"), MODELS_ROOT)


def calibrate_models_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Can a model's probabilities be taken at their word, as they are and with one temperature?

    The calibrated predictions of all slides are written below ``out``.
    """
    usable = materialize(P.read_predictions(outputs(spark, root))[0].select("model", "slide", "y_true", "probs"), spark, "usable_predictions")
    fitting = usable.where("y_true IS NOT NULL")
    temperatures = C.fit_temperatures(fitting)
    sure = usable.join(F.broadcast(temperatures), "model").withColumn("probs", C.calibrated(F.col("probs"), 1 / F.col("temperature")))
    sure.drop("temperature").write.parquet((out or run_dir(spark, "calibrated")) + "/predictions")
    return C.calibration_report(fitting, temperatures)
