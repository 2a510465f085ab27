"""Exact search for the vectors with the largest inner product, over a pivot-distance index.

Every vector gets one more component that makes all vectors equally long. The largest inner
product then belongs to the smallest distance, for which the triangle inequality holds: a
vector at distance d from a pivot can't be nearer to a query at distance e from that pivot
than |d - e|. The index keeps vectors by nearest pivot and distance; a query looks at the
annulus nearest to its own distance first and goes outward until no better vector can follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bagspark.session import materialize, ship_package

#: Queries that are sent to the tasks at once; more queries go in several blocks.
QUERY_BLOCK = 4096

#: Vectors in one annulus of the index.
RING = 1024

#: Above this, sums of products leave the range in which doubles are exact.
EXACT = 2.0**53


def whole_numbers(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of whole numbers as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) and len(flat) else np.zeros((len(column), 1), np.int64)


def products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, without rounding."""
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Distances to the pivots once a last component has made all vectors ``longest`` long."""
    v, p = vectors.astype(float), pivots.astype(float)
    norms, own = (v**2).sum(1), (p**2).sum(1)
    last = np.sqrt(np.maximum(longest**2 - norms, 0))[:, None] * np.sqrt(np.maximum(longest**2 - own, 0))
    return np.sqrt(np.maximum(2 * longest**2 - 2 * (v @ p.T + last), 0))


def query_distances(queries: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Distances of queries, whose last component is 0, to the pivots."""
    q, p = queries.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((q**2).sum(1)[:, None] + longest**2 - 2 * q @ p.T, 0))


class Search:
    """The best ``k`` vectors found so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, pivots: np.ndarray, longest: float, k: int, exact: bool):
        self.ids, self.queries, self.least, self.k, self.exact = ids, queries, least.astype(float), k, exact
        self.reach = (queries.astype(float) ** 2).sum(1) + longest**2
        self.slack = 1e-9 * (self.reach + 1) + 1e-3  # distances are rounded, scores are not
        self.to_pivot = query_distances(queries, pivots, longest)
        self.found: list[list[tuple[int, int]]] = [[] for _ in ids]

    def radius(self) -> np.ndarray:
        """How far a vector may be that still equals a query's ``k``-th best score."""
        return np.sqrt(np.maximum(self.reach - 2 * self.least, 0) + self.slack) + 1e-6 * np.sqrt(self.reach)

    def look(self, pivot: int, distance: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search some vectors of one pivot, given in any order."""
        order = np.argsort(distance, kind="stable")  # a task may read the index's files in any order
        distance, ids, vectors = distance[order], ids[order], vectors[order]
        rings = [slice(i, i + RING) for i in range(0, len(ids), RING)]
        low, high = (np.array([distance[r][end] for r in rings]) for end in (0, -1))
        own = self.to_pivot[:, pivot, None]
        gap = np.maximum(np.maximum(low - own, own - high), 0)
        order = np.argsort(gap, axis=1, kind="stable")
        for step in range(len(rings)):
            ring = order[:, step]
            near = gap[np.arange(len(ring)), ring] <= self.radius()
            if not near.any():
                break
            for r in np.unique(ring[near]):
                self.score(np.flatnonzero(near & (ring == r)), ids[rings[r]], vectors[rings[r]])

    def score(self, some: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.queries[some], vectors, self.exact)
        hit = (scores >= self.least[some, None]) & (ids != self.ids[some, None])
        for row in np.flatnonzero(hit.any(1)):
            q, at = some[row], np.flatnonzero(hit[row])
            best = sorted([*self.found[q], *zip((-scores[row, at]).tolist(), ids[at].tolist())])[: self.k]
            self.found[q] = best
            if len(best) == self.k:
                self.least[q] = max(self.least[q], -best[-1][0])


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, pivots: int = 64, sample: int = 4096, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best other vectors of each query.

    Components become ``floor(scale * x)`` and the score is their exact inner product; ties
    go to the smaller id. Queries are the rows for which ``is_query`` holds, candidates all
    rows with another id. Rows without an id, and vectors that are null or have a null or
    non-finite component, take no part; shorter vectors are filled up with zeros. Rows that
    share an id are candidates each; as queries they are asked once, with the least vector.

    ``pivots`` and a first bound for every query's scores come from ``sample`` vectors with
    the smallest hashes; they decide how much is looked at, not what is found.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), whole_numbers(F.col(embedding), scale).alias("v"), is_query.alias("query"))
    usable = materialize(usable.where("vec_id is not null and v is not null"), spark, "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, norm = usable.agg(F.max(F.size("v")), F.max(square)).first()
    longest, exact = float(norm or 0) ** 0.5, (norm or 0) < EXACT
    usable = usable.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("v"))))

    some = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "v").toArrow()
    some_ids, some_vectors = some["vec_id"].to_numpy(), matrix(some["v"].combine_chunks())
    centres = spark.sparkContext.broadcast(some_vectors[:pivots])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distance = pivot_distances(matrix(batch.column(1)), centres.value, longest)
                nearest = distance.argmin(1)
                yield pa.RecordBatch.from_arrays([pa.array(nearest), pa.array(distance.min(1)), *batch.columns], ["pivot", "distance", "vec_id", "v"])

    index = usable.select("vec_id", "v").mapInArrow(place, "pivot long, distance double, vec_id long, v array<long>")
    index = materialize(index.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id"), spark, "vector_index")

    queries = usable.where("query").groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks = 1 + queries.count() // QUERY_BLOCK
    found = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        ids, asked = block["vec_id"].to_numpy(), matrix(block["v"].combine_chunks())
        least = np.full(len(ids), -np.inf)
        if len(some_ids) > k and len(ids):
            scores = products(asked, some_vectors, exact).astype(float)
            scores[some_ids == ids[:, None]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k]
        shared = spark.sparkContext.broadcast((ids, asked, least))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = Search(*shared.value, centres.value, longest, k, exact)
            for batch in batches:
                pivot, distance, own, v = (*(c.to_numpy() for c in batch.columns[:3]), matrix(batch.column(3)))
                for part in np.split(np.arange(len(pivot)), np.flatnonzero(np.diff(pivot)) + 1):
                    if len(part) and len(state.ids):
                        state.look(pivot[part[0]], distance[part], own[part], v[part])
            rows = [(int(q), i, -s) for q, best in zip(state.ids, state.found) for s, i in best]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

        part = materialize(index.mapInArrow(search, "query_id long, vec_id long, score long"), spark, "vector_hits")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
