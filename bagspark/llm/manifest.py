"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each of them.

Every row is a leaf. Two neighbouring nodes, or a last one alone, are hashed to the node above
them. Each tree (a language, say) has its own root, and the trees' roots form one tree again,
whose root stands for the whole dataset.

Leaves are dealt out in blocks of neighbours. A block's leaves are first reduced to its top
node; the few top nodes are reduced the same way. Then each block meets the nodes outside it
that its leaves' proofs need, and one task finishes its subtree, the proofs and their check.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagspark.session import materialize, ship_package

#: Leaves of one block, a power of two.
BLOCK = 256

#: What is hashed around a node on its way up, level by level: one of the two is empty.
PATH = "array<struct<before:string,after:string>>"


def field(value: Column) -> Column:
    """A value as it is hashed: its length in bytes and its text, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: list[Column]) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(nodes: list[str], size: int, block: int) -> list[list[str]]:
    """The levels of a block from its own nodes to its top, in a tree that has ``size`` such nodes."""
    levels = [nodes]
    for _ in range(min(block.bit_length() - 1, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def path_within(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What is hashed before and after a node's digest on the way to the top of its block."""
    path = []
    for level in levels[:-1]:
        beside = level[at ^ 1] if at ^ 1 < len(level) else ""
        path.append((beside, "") if at & 1 else ("", beside))
        at >>= 1
    return path


def fold(start: str, path: list[tuple[str, str]]) -> str:
    """The top node that a digest leads to along its path."""
    for before, after in path:
        start = digest(before + start + after)
    return start


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place in the order of ``order`` from 0 on, as column ``name``.

    Spark deals the rows out in ranges. Only the ranges' sizes are summed in one task.
    """
    spark = rows.sparkSession
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranged = materialize(ranged, spark, "manifest_order").withColumn("_range", F.shiftright("_at", 33))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = materialize(ranges.select("_range", F.coalesce(before, F.lit(0)).alias("_before")), spark, "manifest_ranges")
    place = F.col("_before") + F.col("_at") - F.shiftleft("_range", 33)
    return ranged.join(offsets, "_range").withColumn(name, place).drop("_range", "_at", "_before")


def tops(nodes: DataFrame, block: int) -> DataFrame:
    """The top node of every block of ``nodes`` (``tree``, ``node``, ``size``, ``digest``), as nodes of the level above."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        size, node = int(rows["size"].iloc[0]), int(rows["node"].iloc[0]) // block
        top = subtree(rows["digest"].tolist(), size, block)[-1][0]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "node": [node], "size": [-(-size // block)], "digest": [top]})

    own = nodes.select("tree", "node", "size", "digest").groupBy("tree", F.expr(f"node div {block}"))
    return materialize(own.applyInPandas(reduce, "tree long, node long, size long, digest string"), nodes.sparkSession, "manifest_tops")


def exchange(nodes: DataFrame, outer: DataFrame, block: int, finish: Callable[[pd.DataFrame, list[list[str]], pd.Series], pd.DataFrame], schema: str) -> DataFrame:
    """Bring each block of ``nodes`` together with its row of ``outer`` and ``finish`` it."""

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        return finish(rows, subtree(rows["digest"].tolist(), int(rows["size"].iloc[0]), block), above.iloc[0])

    own = nodes.groupBy("tree", F.expr(f"node div {block}"))
    return own.cogroup(outer.groupBy("tree", "node")).applyInPandas(join, schema)


def paths(nodes: DataFrame, block: int) -> DataFrame:
    """``tree``, ``node``, ``top`` and ``path``: every node's way to the top of its tree."""
    above = tops(nodes, block)
    if (above.agg(F.max("size")).first()[0] or 1) > 1:
        outer = paths(above, block)
    else:
        outer = above.select("tree", "node", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))

    def finish(rows: pd.DataFrame, levels: list[list[str]], above: pd.Series) -> pd.DataFrame:
        rest = [(p["before"], p["after"]) for p in above["path"]]
        own = [[{"before": b, "after": a} for b, a in path_within(levels, i) + rest] for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "node": rows["node"], "top": above["top"], "path": own})

    found = exchange(nodes, outer, block, finish, f"tree long, node long, top string, path {PATH}")
    return materialize(found, nodes.sparkSession, "manifest_paths")


def merkle_manifest(docs: DataFrame, fields: list[str], tree: str = "lang", doc_id: str = "doc_id", now: dict[str, Column] | None = None, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root``, ``verified`` of every row.

    A leaf is the hash of a row's ``fields``. Leaves with the same value of ``tree``, null
    included, form a tree in order of ``doc_id``, null first; rows with equal ids go by their
    leaves. The trees' tops (``subroot``) in order of ``tree`` give the ``root``. ``proof``
    joins the digests beside a leaf's way to the root, 64 letters each, from the leaf upwards.

    ``now`` gives columns as they are today where they may have changed since the manifest was
    made: ``folded_root`` is what today's leaf leads to along the proof, and ``verified`` tells
    whether that is still the root. An empty table has no rows and no root.
    """
    spark = docs.sparkSession
    ship_package(spark)
    now = now or {}
    leaf = leaf_digest([F.col(c) for c in fields])
    changed = F.lit(False)
    for name, value in now.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    today = F.when(changed, leaf_digest([now.get(c, F.col(c)) for c in fields]))  # null: as it was
    leaves = docs.select(F.col(doc_id).alias("doc_id"), F.col(tree).alias("of"), leaf.alias("digest"), today.alias("today"))
    leaves = numbered(materialize(leaves, spark, "manifest_leaves"), ["of", "doc_id", "digest"], "place")
    trees = leaves.groupBy("of").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = materialize(numbered(trees, ["first"], "tree").withColumnRenamed("of", "tree_of"), spark, "manifest_trees")
    nodes = leaves.join(trees, F.col("of").eqNullSafe(F.col("tree_of"))).select(
        "tree", (F.col("place") - F.col("first")).alias("node"), "size", "digest", "today", F.col("doc_id").cast("string").alias("id")
    )
    nodes = materialize(nodes, spark, "manifest_nodes")

    inner = paths(tops(nodes, block), block)
    n_trees = trees.count()
    subroots = inner.where("node = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("node"), F.lit(n_trees).cast("long").alias("size"), F.col("top").alias("digest"))
    roots = paths(subroots, block).select(F.col("node").alias("tree"), F.col("top").alias("root"), F.col("path").alias("on"))
    outer = inner.join(roots, "tree").select("tree", "node", "top", "root", F.concat("path", "on").alias("path"))

    def finish(rows: pd.DataFrame, levels: list[list[str]], above: pd.Series) -> pd.DataFrame:
        rest = [(p["before"], p["after"]) for p in above["path"]]
        outside, beyond = "".join(b + a for b, a in rest), {}
        proofs, folded = [], []
        for i, (old, new) in enumerate(zip(rows["digest"], rows["today"])):
            own = path_within(levels, i)
            top = fold(new or old, own)
            if top not in beyond:
                beyond[top] = fold(top, rest)
            proofs.append("".join(b + a for b, a in own) + outside)
            folded.append(beyond[top])
        found = {"id": rows["id"], "leaf": rows["digest"], "subroot": above["top"], "root": above["root"], "proof": proofs, "folded_root": folded}
        return pd.DataFrame(found)

    found = exchange(nodes, outer, block, finish, "id string, leaf string, subroot string, root string, proof string, folded_root string")
    own_id = F.col("id").cast(docs.schema[doc_id].dataType).alias("doc_id")
    return found.select(own_id, "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
