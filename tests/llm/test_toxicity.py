"""The toxicity tagger: its probabilities by brute force, and what it finds in made-up texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from bagspark.llm.toxicity import Chain, ToxicityModel, fit_toxicity, tag_marginals, tag_toxicity


@pytest.mark.parametrize("length", [1, 4, 8])
def test_probabilities_sum_over_all_taggings(length):
    draw = np.random.default_rng(length)
    weight = draw.normal(size=length) * (draw.random(length) < 0.5)
    weight[0] = 1.5
    model = ToxicityModel({}, -1.0, (0.3, -0.7, 1.1))
    step = {(0, 0): 0.0, (0, 1): 0.3, (1, 0): -0.7, (1, 1): 1.1}
    toxic, total = np.zeros(length), 0.0
    for tags in product((0, 1), repeat=length):
        path = (0, *tags, 0)
        likelihood = np.exp(sum(map(step.get, zip(path, path[1:]))) + np.dot(tags, weight - 1))
        toxic, total = toxic + likelihood * np.array(tags), total + likelihood
    at = np.flatnonzero(weight)
    np.testing.assert_allclose(Chain(model).probabilities(at, weight[at], length), (toxic / total)[at])
    score = np.full((1, length + 2), -np.inf)
    score[0, 1:-1] = weight - 1
    np.testing.assert_allclose(tag_marginals(score, np.array(model.steps))[0][0, 1:-1], toxic / total)


def test_invented_insults_are_found_where_they_stand(spark):
    draw = random.Random(6)
    plain = lambda n=40: ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]
    # Made up: every fifth text has invented insults; one clean text has many near copies.
    rows = []
    for i in range(900):
        words = plain()
        if i % 5 == 0:
            words[draw.randrange(40)] = f"Grumbulous{draw.choice('xyz')}!"
        rows.append((i, " ".join(words), "x", int(i % 5 == 0)))
    copied = plain()
    rows += [(1000 + i, " ".join([*copied, *plain(1)]), "x", 1) for i in range(100)]
    odd = [(2000, None, "x", 0), (2001, " \n", "x", 0), (2002, "calm " * 30_000, "x", 0), (2003, "calm " * 30_000 + "grumbulousq calm", "x", 1)]
    docs = spark.createDataFrame([*rows, *odd, rows[0]], "doc_id long, text string, score string, toxic int").repartition(4)
    labels = docs.where("doc_id < 2000 and doc_id % 3 > 0").select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int"))
    model = fit_toxicity(docs.drop("toxic"), labels)
    got = tag_toxicity(docs, model).where("doc_id < 1000 or doc_id >= 2000").collect()
    assert len(got) == 905
    for r in got:
        assert r.predicted == r.toxic == len(r.spans) == int(r.score >= 0.5) and 0 <= r.score <= 1
        assert all(r.text[s.start : s.end].lower().startswith("grumbulous") for s in r.spans)
    assert {r.score for r in got if r.doc_id in (2000, 2001)} == {0.0}
    clean = fit_toxicity(docs, labels.where("toxic = 0"))
    assert tag_toxicity(docs, clean).agg(F.max("score")).first()[0] < 0.01
    assert tag_toxicity(docs.where("false"), fit_toxicity(docs.where("false"), labels)).count() == 0
