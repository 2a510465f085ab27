"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.session import materialize


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(smallest, "a")
    out = joined.where("b > a") if larger else joined
    out = out.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.unionByName(smallest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that has a link.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links do not
    matter. Large-star and small-star steps alternate until every node hangs on its root,
    which takes about as many rounds as the logarithm of the longest path. Each round is
    written to the shared folder, so a lost executor costs one round. A node with very many
    links is pre-aggregated to its smallest neighbour, and the join back can be split.
    """
    spark = links.sparkSession
    state = None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = materialize(_to_smallest(_to_smallest(links, larger=True), larger=False), spark, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
