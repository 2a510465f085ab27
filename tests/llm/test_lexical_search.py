"""Ranked search against brute force over all documents and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from bagspark.llm import lexical_search
from bagspark.llm.lexical_search import rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_ranks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_PAIRS", 20)
    monkeypatch.setattr(lexical_search, "SCORES", 100)
    draw = random.Random(3)
    # Made up: texts of few words, so that many scores are equal, with copies and odd ones.
    known = "the mill River École ÉCOLE straße 12 x7  y ok".split(" ")
    texts = [" ".join(draw.choices(known, k=draw.randint(1, 12))) for _ in range(150)]
    texts += texts[:40] + [None, "", " .,;", "mill-the_mill" * 500, "ſ İ K"]
    docs = [*enumerate(texts), (7, "river river"), (None, "mill mill")]
    items = [(1, "The mill, the river"), (2, "école"), (2, "12 x7"), (3, None), (4, "..."), (5, "unheard of"), (None, "ok STRASSE straße"), (1, "The mill, the river")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, n int").repartition(4)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    got = sorted(map(tuple, rank_documents(table, asked, k=5).collect()), key=str)

    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    own, want = defaultdict(set), []
    for i, text in items:
        own[i].update(terms(text))
    for i, asked_terms in own.items():
        scores = []
        for doc, c in counted:
            room = 10 + 90 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * room)) for t in asked_terms)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        want += [(i, n, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:5], 1)]
    assert got == sorted(want, key=str)
    assert rank_documents(table.where("false"), asked).count() == rank_documents(table, asked.where("false")).count() == 0
