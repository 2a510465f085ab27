"""The Merkle manifest against a tree built in one piece."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bagspark.llm.manifest import merkle_manifest

FIELDS = ["doc_id", "lang", "n_chars", "text"]
DOCS = "doc_id long, lang string, n_chars long, text string, root string, node long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def beside(tree: list[list[str]], at: int) -> str:
    return "".join("".join(level[(at >> n) ^ 1 : ((at >> n) ^ 1) + 1]) for n, level in enumerate(tree[:-1]))


@pytest.mark.parametrize("block", [2, 8, 256])
def test_manifest_equals_one_big_tree(spark, block):
    # Made up: trees of one to 70 leaves, nulls, an empty text, a repeated row and a repeated id.
    sizes = {None: 3, "": 1, "de": 70, "en": 17, "é": 2}
    rows = [(100 * k + i, lang, None if i == 2 else i, "" if i == 1 else f"text {i} é", "x", i) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[-1], (205, "de", 9, None, "x", 0), (None, "de", 1, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    now = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = merkle_manifest(docs, FIELDS, now=now, block=block).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = defaultdict(list)
    for r in rows:
        leaves[r[1]].append((r[0] is not None, r[0] or 0, digest("".join(map(field, r[:4]))), r))
    order = sorted(leaves, key=lambda k: (k is not None, (k or "").encode()))
    trees = [levels([leaf for _, _, leaf, _ in sorted(leaves[k], key=lambda x: x[:3])]) for k in order]
    top = levels([t[-1][0] for t in trees])
    want = []
    for n, k in enumerate(order):
        for i, (_, _, leaf, r) in enumerate(sorted(leaves[k], key=lambda x: x[:3])):
            same = r[0] is None or r[0] % 3 != 0 or r[2] is None
            want.append((str(r[0]), leaf, trees[n][-1][0], top[-1][0], beside(trees[n], i) + beside(top, n), same))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof, r.verified) for r in got) == sorted(want)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_one_row_and_no_row(spark):
    docs = spark.createDataFrame([(1, "en", 4, "text", "x", 0)], DOCS)
    (row,) = merkle_manifest(docs, FIELDS).collect()
    assert row.leaf == row.subroot == row.root == digest("1:12:en1:44:text") and row.proof == "" and row.verified
    assert merkle_manifest(docs.where("false"), FIELDS).count() == 0
