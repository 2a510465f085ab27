"""Which network suits a cohort? Train each on the same split and compare them on held-out slides."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators.experiments import aggregate_folds, plan_runs
from bagspark.operators.metrics import classification_metrics
from bagspark.operators.scoring import load_models
from bagspark.operators.training import DEFAULT_BATCH, DEFAULT_LR, DEFAULT_PATIENCE, RunConfig
from bagspark.operators.transformer_training import load_transformers
from bagspark.plans.cohort import num_labelled_slides
from bagspark.plans.commands import prepare_training_bags, preset_widths
from bagspark.plans.training import CLASSES, holdout_roles, make_trainer, save_predictions, save_weights
from bagspark.session import materialize, run_dir, ship_package
from bagspark.sources.catalog import read_table
from bagspark.sources.stores import read_saved_weights

ARCHS = ("attention_mil", "transmil", "bistro_transformer")
RESULT = "arch string, preset string, slide string, lr double, batch_size int, y_true int, probs array<double>"
METRICS = "arch string, preset string, n long, accuracy double, auc double, f1 double, error string"


def best_settings(folds: DataFrame, labels: DataFrame, archs: Sequence[str] = ARCHS) -> dict[str, tuple[float, int]]:
    """Learning rate and batch size per architecture: those of its most accurate parameter set.

    Both are kept within the limits of ``plan_runs``. Of equally accurate sets the one with the
    smallest key counts. An architecture without a finished set gets the defaults.
    """
    scored = aggregate_folds(folds).where("mean_acc IS NOT NULL").select("param_key", "mean_acc")
    planned = plan_runs(folds, num_labelled_slides(labels)).where(F.col("model").isin([*archs])).join(scored, "param_key")
    best = planned.groupBy("model").agg(F.min_by(F.struct("lr", "batch_size"), F.struct(-F.col("mean_acc"), "param_key")).alias("best"))
    found = {r.model: r.best for r in best.collect()}
    return {a: (found[a].lr or DEFAULT_LR, found[a].batch_size or DEFAULT_BATCH) if a in found else (DEFAULT_LR, DEFAULT_BATCH) for a in archs}


def compare_architectures(
    spark: SparkSession,
    features: DataFrame,
    labels: DataFrame,
    folds: DataFrame,
    archs: Sequence[str] = ARCHS,
    classes: Sequence[str] = CLASSES,
    n_in: int = 64,
    epochs: int = 300,
    patience: int = DEFAULT_PATIENCE,
    out: str | None = None,
) -> DataFrame:
    """Train one model per architecture and preset; returns their predictions on the validation slides.

    All share one patient-level split. Rates and batch sizes come from the sweep results in
    ``folds`` (see ``best_settings``). Models train side by side, each is saved as a complete
    folder ``<out>/<preset>/<arch>``, and the predictions are those of the saved model. The
    metrics go to ``<out>/metrics``; a model that can't be trained has its error there and costs
    the others nothing. If none can be trained, the first error is raised.
    """
    out = out or run_dir(spark, "architectures")
    ship_package(spark)
    roles = materialize(holdout_roles(labels, classes), spark, "training_roles")
    settings = best_settings(folds, labels, archs)
    bags = prepare_training_bags(spark, features, f"{out}/bags", n_in)

    def train(arch: str, preset: str, width: int) -> DataFrame:
        lr, batch_size = settings[arch]
        trainer, folder = make_trainer(bags, roles, classes, preset, width, arch), f"{out}/{preset}"
        states = trainer.fit([RunConfig(arch, lr, batch_size)], epochs, patience)
        save_weights(spark, trainer, states, folder)
        saved = read_saved_weights(spark, folder, arch).withColumnRenamed("run", "model")
        preds = trainer.predictions(states, load_models(saved)[0] + load_transformers(saved))
        return save_predictions(spark, states, preds, folder).select(
            F.lit(arch).alias("arch"), F.lit(preset).alias("preset"), "slide",
            F.lit(lr).alias("lr"), F.lit(batch_size).alias("batch_size"), "y_true", "probs",
        )

    jobs = [(arch, preset, width) for preset, width in preset_widths(bags) for arch in archs]
    found, failed = [spark.createDataFrame([], RESULT)], {}
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        running = {job[:2]: pool.submit(inheritable_thread_target(spark)(train), *job) for job in jobs}
    for job, result in running.items():
        if error := result.exception():
            failed[job] = error
        else:
            found.append(result.result())
    if jobs and len(failed) == len(jobs):
        raise next(iter(failed.values()))
    rows = materialize(reduce(DataFrame.unionByName, found), spark, "architectures")
    name = F.split("model", "/")
    scores = classification_metrics(rows.select(F.concat_ws("/", "arch", "preset").alias("model"), "slide", "y_true", "probs"))
    errors = spark.createDataFrame([(*job, None, None, None, None, f"{type(e).__name__}: {e}"[:500]) for job, e in failed.items()], METRICS)
    compared = scores.select(name[0].alias("arch"), name[1].alias("preset"), "n", "accuracy", "auc", "f1", F.lit(None).cast("string").alias("error"))
    compared.unionByName(errors).write.mode("overwrite").parquet(f"{out}/metrics")
    return rows


def compare_architectures_job(spark: SparkSession, root: str) -> DataFrame:
    """Attention MIL, TransMIL and the transformer on the project's bags."""
    return compare_architectures(spark, *(read_table(spark, root, name) for name in ("tile_features", "cohort_labels", "trial_folds")))
