"""Ranks and running sums that do not funnel a whole group through one task.

A window ``partitionBy(g).orderBy(o)`` sorts every row of group ``g`` in one task. When a
group is large (one label stratum, one model's scores) that task becomes the bottleneck.
Both helpers here split each group into ordered buckets (a prefix of the order key), count
or sum per bucket with partial aggregation, turn the small per-bucket totals into offsets,
and finish with a window inside each bucket. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_rank(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    name: str = "rank",
    count_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = row_number within ``groups`` by ``order`` (from 1).

    ``bucket`` must be monotone in ``order``: rows of a lower bucket always come first.
    With ``count_name`` the group's row count is added as well.
    """
    groups = list(groups)
    tmp = df.withColumn("_bucket", bucket)
    per_bucket = tmp.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if count_name:
        offsets = offsets.withColumn(count_name, F.sum("_n").over(Window.partitionBy(*groups)))
    offsets = offsets.drop("_n")
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (
        tmp.join(offsets, [*groups, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_bucket", "_offset")
    )


def running_sums(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    values: Sequence[str],
    buckets: int = 128,
    descending: bool = True,
) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over rows whose ``score`` is at or before this one.

    Rows must be one per (groups, score); ``descending`` walks from high to low. Buckets end
    at quantiles of the group's scores, so they hold about the same number of rows wherever
    the scores lie.
    """
    groups = list(groups)
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    edges = df.groupBy(*groups).agg(F.percentile_approx(score, shares).alias("_edges"))
    below = F.size(F.filter("_edges", lambda e: e < F.col(score)))
    tmp = df.join(edges, groups).withColumn("_bucket", below).drop("_edges")
    per_bucket = tmp.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*groups).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    sorder = F.col(score).desc() if descending else F.col(score).asc()
    within = Window.partitionBy(*groups, "_bucket").orderBy(sorder).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = tmp.join(offsets, [*groups, "_bucket"])
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_o_{v}") + F.sum(v).over(within))
    return out.drop("_bucket", *[f"_o_{v}" for v in values])
