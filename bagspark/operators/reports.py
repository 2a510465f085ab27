"""Reports that decide something: a patient's diagnosis, a model's weak spots, the ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.functions import argmax
from bagspark.operators.history import clean_history
from bagspark.operators.predictions import latest_outputs, scored_outputs, unusable_probs
from bagspark.sources.stores import model_store

#: Diagnoses by class code.
CLASSES = ("ADC", "LCC", "SCC")

#: Means this close count as equal, so that the order of summing can't decide.
TOLERANCE = 1e-9


def latest_value(labels: DataFrame, column: str) -> DataFrame:
    """``slide`` and its latest-received non-null ``column``; ties go to the smallest."""
    known = labels.where(F.col("slide").isNotNull() & F.col(column).isNotNull())
    newest = F.max("received_at").over(Window.partitionBy("slide"))
    latest = known.withColumn("_newest", newest).where("received_at = _newest")
    return latest.groupBy("slide").agg(F.min(column).alias(column))


def mean_by_class(probs: DataFrame, key: str) -> DataFrame:
    """``key``, the number of rows ``n`` and the mean of ``probs`` for each class."""
    classes = probs.select(key, F.posexplode("probs").alias("k", "p")).groupBy(key, "k").agg(F.avg("p").alias("p"), F.count("*").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("k", "p")))
    return classes.groupBy(key).agg(F.max("n").alias("n"), ordered.alias("_by")).select(key, "n", F.transform("_by", lambda x: x["p"]).alias("probs"))


def patient_diagnosis(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """One diagnosis per patient from all its slides and all models, beside the recorded one.

    A slide's probabilities are the mean over its models, a patient's the mean over its
    slides. A slide listed under several patients belongs to the smallest. The recorded
    diagnosis is null when the patient's slides disagree.
    """
    listed = labels.where(F.col("slide").isNotNull())
    owner = listed.groupBy("slide").agg(F.min("patient").alias("patient"))
    usable = latest_outputs(outputs).where(~unusable_probs(F.col("probs")))
    slides = mean_by_class(usable, "slide").drop("n").join(owner, "slide")
    patients = mean_by_class(slides, "patient").withColumnRenamed("n", "n_slides")

    code = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("label"))
    recorded = latest_value(labels, "label").join(owner, "slide").withColumn("code", (code - 1).cast("int")).where("code >= 0")
    truth = recorded.groupBy("patient").agg(F.when(F.min("code") == F.max("code"), F.min("code")).alias("y_true"))
    close = F.transform("probs", lambda p: p >= F.array_max("probs") - TOLERANCE)
    best = (F.array_position(close, True) - 1).cast("int")
    return patients.withColumn("y_pred", best).join(truth, "patient", "left").select("patient", "n_slides", "probs", "y_pred", "y_true")


def subgroup_report(outputs: DataFrame, labels: DataFrame, factors: tuple[str, ...] = ("site", "stage"), z: float = 1.96) -> DataFrame:
    """Accuracy per model and subgroup with its Wilson interval, against the model's overall.

    ``worse`` marks subgroups whose whole interval lies below the overall accuracy. Slides
    without a value form a group of their own.
    """
    right = scored_outputs(outputs).select("model", "slide", (argmax(F.col("probs")) == F.col("y_true")).cast("int").alias("right"))
    for factor in factors:
        right = right.join(latest_value(labels, factor), "slide", "left")
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in factors])
    groups = right.select("model", "right", F.explode(values).alias("g")).groupBy("model", "g.factor", "g.value").agg(F.count("*").alias("n"), F.sum("right").alias("hits"))
    whole = Window.partitionBy("model", "factor")
    p, n = F.col("accuracy"), F.col("n")
    middle, around, norm = p + z**2 / (2 * n), z * F.sqrt(p * (1 - p) / n + z**2 / (4 * n * n)), 1 + z**2 / n
    report = groups.withColumns({"accuracy": F.col("hits") / n, "overall": F.sum("hits").over(whole) / F.sum("n").over(whole)})
    report = report.withColumns({"low": (middle - around) / norm, "high": (middle + around) / norm})
    return report.select("model", "factor", "value", "n", "accuracy", "low", "high", "overall", (F.col("high") < F.col("overall")).alias("worse"))


def rank_runs(log: DataFrame, files: DataFrame, root: str, members: int = 3) -> DataFrame:
    """Every training run with its state, and the usable ones ranked by validation loss.

    A run is known from its log, its model folder or both. The ``members`` best of each
    preset can form the ensemble.
    """
    known = F.col("valid_loss").isNotNull()
    best = F.min(F.when(known, F.struct(F.col("valid_loss").alias("loss"), "epoch")))
    logged = clean_history(log).groupBy("run").agg(best.alias("best"), F.lit(True).alias("logged"))
    weights = F.concat(F.lit(root), F.col("run"), F.lit("/models/best_valid.pth"))
    folders = model_store(files, root).select(F.col("model").alias("run"), "complete")
    empty = files.where("length = 0").select("path").distinct().withColumn("empty", F.lit(True))
    folders = folders.join(empty, weights == F.col("path"), "left").drop("path")
    runs = logged.join(folders, "run", "full")
    status = (
        F.when(F.col("complete").isNull(), "no_folder")
        .when(~F.col("complete"), "incomplete")
        .when(F.col("empty"), "empty_weights")
        .when(F.col("logged").isNull(), "no_log")
        .when(F.col("best").isNull(), "no_loss")
        .otherwise("usable")
    )
    preset = F.when(F.col("run").contains("-"), F.substring_index("run", "-", -1))
    runs = runs.select("run", preset.alias("preset"), status.alias("status"), F.col("best.epoch").alias("best_epoch"), F.col("best.loss").alias("best_loss"))
    usable = F.col("status") == "usable"
    place = F.row_number().over(Window.partitionBy("preset", usable).orderBy("best_loss", "run"))
    ranked = runs.withColumn("place", F.when(usable, place))
    return ranked.withColumn("member", F.coalesce(F.col("place") <= members, F.lit(False)))


def suggest_labels(scored: DataFrame) -> DataFrame:
    """Add ``suggested``, the class that a slide seems to have instead of ``y_true``, or null.

    ``scored`` has (preset, slide, y_true, probs). A class's bar is its mean probability over
    the preset's slides recorded as that class (Northcutt et al. 2021). Of the classes that
    reach their bar the likeliest counts, the lowest on ties.
    """
    long = scored.select("preset", "slide", "y_true", F.posexplode("probs").alias("class", "p"))
    bars = long.where("class = y_true").groupBy("preset", "class").agg(F.avg("p").alias("bar"))
    likeliest = F.max_by("class", F.struct("p", -F.col("class"))).cast("int").alias("_class")
    best = long.join(bars, ["preset", "class"]).where("p >= bar").groupBy("preset", "slide").agg(likeliest)
    other = F.when(F.col("_class") != F.col("y_true"), F.col("_class"))
    return scored.join(best, ["preset", "slide"], "left").withColumn("suggested", other).drop("_class")
