"""Find, for every slide, the most similar slides of other patients with a known diagnosis.

A slide is the mean of its tile vectors. Slides and cases are dealt out in blocks, and every
block of slides meets every block of cases in a task of its own. So no similar case is missed,
and neither side has to fit in one place.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.operators.bags import bag_health, current_tiles
from bagspark.operators.networks import AttentionWeights
from bagspark.operators.scoring import StoredModel, bag_softmax_current
from bagspark.session import materialize, ship_package

#: Slides, and cases, that meet in one task.
BLOCK = 4096

FOUND = "preset string, slide string, case_slide string, similarity double"


def slide_vectors(features: DataFrame) -> DataFrame:
    """``preset``, ``slide``, ``width``, ``v``: the mean tile vector of every valid bag, scaled to length 1.

    A mean is attention that favours no tile. Bags whose mean is zero are left out.
    """
    current = current_tiles(features, keep_bucket=True)
    health = materialize(bag_health(current).where("reason IS NULL AND width > 0"), features.sparkSession, "valid_bags")
    kinds = [tuple(r) for r in health.select("preset", "width").distinct().collect()]
    if not kinds:
        return features.sparkSession.createDataFrame([], "preset string, slide string, width int, v array<double>")
    even = lambda n: AttentionWeights(np.zeros((1, n)), np.zeros(1), np.zeros((1, n)), np.zeros(1))
    means, _ = bag_softmax_current(current, [StoredModel(f"{p}/{n}", "mean", p, n, ["any"], even(n)) for p, n in kinds])
    length = F.sqrt(F.aggregate("z", F.lit(0.0), lambda a, x: a + x * x))
    return means.where(length > 0).select("preset", "slide", F.size("z").alias("width"), F.transform("z", lambda x: x / length).alias("v"))


def closest(k: int):
    """Kernel over one block of slides and one of cases: each slide's ``k`` most similar cases."""

    def run(slides: pd.DataFrame, cases: pd.DataFrame) -> pd.DataFrame:
        if slides.empty or cases.empty:
            return pd.DataFrame({"preset": [], "slide": [], "case_slide": [], "similarity": []})
        cases = cases.sort_values("slide").reset_index(drop=True)
        likeness = np.stack(slides["v"]) @ np.stack(cases["v"]).T
        own, found = defaultdict(list), []
        for i, (slide, patients) in enumerate(zip(cases["slide"], cases["patients"])):
            for key in (("slide", slide), *(("patient", p) for p in patients)):
                own[key].append(i)
        names = cases["slide"].to_numpy()
        for preset, slide, patients, row in zip(slides["preset"], slides["slide"], slides["patients"], likeness):
            for key in (("slide", slide), *(("patient", p) for p in patients)):
                row[own.get(key, [])] = -np.inf
            for i in np.argsort(-row, kind="stable")[:k]:  # equal ones by slide id
                if np.isfinite(row[i]):
                    found.append((preset, slide, names[i], float(row[i])))
        return pd.DataFrame(found, columns=["preset", "slide", "case_slide", "similarity"])

    return run


def similar_cases(vectors: DataFrame, patients: DataFrame, diagnoses: DataFrame, k: int = 5) -> DataFrame:
    """``preset``, ``slide``, ``place``, ``case_slide``, ``diagnosis``, ``similarity`` (cosine).

    ``vectors`` comes from ``slide_vectors``; ``patients`` has a row for each (slide, patient)
    and ``diagnoses`` the cases' ``label``. Only slides of the same preset and width are
    compared, and never two of one patient.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    owners = patients.where("slide IS NOT NULL").groupBy("slide").agg(F.collect_set("patient").alias("patients"))
    known = vectors.join(owners, "slide", "left").withColumn("patients", F.coalesce("patients", F.array().cast("array<string>")))
    known = materialize(known, spark, "slide_vectors")
    cases = known.join(diagnoses.select("slide"), "slide", "left_semi")
    cases = cases.toDF(*cases.columns)  # columns of its own, so that it can meet ``known``
    across, down = (1 + table.count() // BLOCK for table in (known, cases))
    block = lambda n: F.pmod(F.xxhash64("slide"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["preset", "width", "a", "b"]
    left = known.withColumn("a", block(across)).withColumn("b", every(down)).groupBy(*key)
    right = cases.withColumn("b", block(down)).withColumn("a", every(across)).groupBy(*key)
    found = left.cogroup(right).applyInPandas(closest(k), FOUND)
    order = Window.partitionBy("preset", "slide").orderBy(F.desc("similarity"), "case_slide")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    named = diagnoses.select(F.col("slide").alias("case_slide"), F.col("label").alias("diagnosis"))
    return best.join(named, "case_slide").select("preset", "slide", "place", "case_slide", "diagnosis", "similarity")
