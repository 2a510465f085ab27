"""Make models' probabilities mean what they say, by one temperature per model.

A temperature T turns probabilities p into q, with q proportional to p ** (1 / T). The best one
makes the recorded classes most likely (Guo et al. 2017). The loss is convex in 1 / T, so its
slope tells on which side of a value the best one lies. Each pass over the predictions tries
several values for all models at once and keeps the interval where the slope changes sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.functions import argmax

#: Probabilities below this count as this.
FLOOR = 0.001
COLDEST, HOTTEST = 0.1, 10.0

#: Values tried in a pass, and passes: together they settle 1 / T to about ten digits.
TRIED, PASSES = 32, 7


def calibrated(probs: Column, power: Column) -> Column:
    """``probs`` raised to ``power`` and scaled to sum to 1."""
    raised = F.transform(probs, lambda p: F.pow(F.greatest(p, F.lit(FLOOR)) / F.greatest(F.array_max(probs), F.lit(FLOOR)), power))
    return F.transform(raised, lambda q: q / F.aggregate(raised, F.lit(0.0), lambda a, x: a + x))


def loss_slope(probs: Column, y_true: Column, power: Column) -> Column:
    """The slope of ``-ln q[y_true]`` by ``power``."""
    logs = F.transform(probs, lambda p: F.ln(F.greatest(p, F.lit(FLOOR))))
    mean = F.aggregate(F.zip_with(calibrated(probs, power), logs, lambda q, x: q * x), F.lit(0.0), lambda a, x: a + x)
    return mean - F.get(logs, y_true)


def fit_temperatures(preds: DataFrame) -> DataFrame:
    """``model`` and ``temperature`` from predictions (``model``, ``y_true``, ``probs``).

    Temperatures lie between 0.1 and 10; a model for which all are equal gets 1. The driver
    holds one interval per model.
    """
    spark = preds.sparkSession
    low, high = 1 / HOTTEST, 1 / COLDEST
    ends = preds.groupBy("model").agg(*[F.avg(loss_slope(F.col("probs"), F.col("y_true"), F.lit(b))).alias(k) for k, b in (("low", low), ("high", high))]).collect()
    flat = lambda r: abs(r.low) < 1e-12 and abs(r.high) < 1e-12
    found = {r.model: 1.0 if flat(r) else low if r.low >= 0 else high for r in ends if flat(r) or r.low >= 0 or r.high <= 0}
    between = {r.model: (low, high) for r in ends if r.model not in found}
    for _ in range(PASSES if between else 0):
        tried = [(m, a + (b - a) * i / (TRIED + 1)) for m, (a, b) in between.items() for i in range(1, TRIED + 1)]
        powers = spark.createDataFrame(tried, "model string, power double").groupBy("model").agg(F.sort_array(F.collect_list("power")).alias("powers"))
        each = preds.join(F.broadcast(powers), "model").select("model", "y_true", "probs", F.explode("powers").alias("power"))
        slopes = each.groupBy("model", "power").agg(F.avg(loss_slope(F.col("probs"), F.col("y_true"), F.col("power"))).alias("slope")).collect()
        for r in slopes:
            a, b = between[r.model]
            between[r.model] = (max(a, r.power), b) if r.slope < 0 else (a, min(b, r.power))
    found |= {m: (a + b) / 2 for m, (a, b) in between.items()}
    return spark.createDataFrame([(m, 1 / b) for m, b in found.items()], "model string, temperature double")


def calibration_report(preds: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Per model: how sure it is and how often it is right, before and after calibration."""
    named = preds.join(F.broadcast(temperatures), "model")
    after, before = calibrated(F.col("probs"), 1 / F.col("temperature")), calibrated(F.col("probs"), F.lit(1.0))
    loss = lambda q: F.avg(-F.ln(F.get(q, F.col("y_true"))))
    right = (argmax(F.col("probs")) == F.col("y_true")).cast("double")
    return named.groupBy("model", "temperature").agg(
        F.count("*").alias("n"), F.avg(right).alias("accuracy"),
        F.avg(F.array_max(before)).alias("confidence_before"), F.avg(F.array_max(after)).alias("confidence_after"),
        loss(before).alias("loss_before"), loss(after).alias("loss_after"),
    ).select("model", "n", "temperature", "accuracy", "confidence_before", "confidence_after", "loss_before", "loss_after")
