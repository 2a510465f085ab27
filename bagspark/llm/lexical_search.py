"""Rank all documents for each of a set of short texts by the terms they share.

The search runs in reverse: the short texts (items) are indexed, and the documents stream
through that index. Each task keeps the best documents of every item in a heap of fixed size;
in the end the tasks' heaps are merged. So documents are never indexed or shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagspark.session import materialize, ship_package

#: Letters, digits and all characters beyond ASCII make up terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: The same for UTF-8 bytes: A-Z become a-z, and everything between terms becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Pairs of an item and one of its terms that are sent to the tasks at once. More items go in several blocks.
BLOCK_PAIRS = 1_000_000

#: Scores that a task works out at once.
SCORES = 1 << 19


def item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id`` and ``term``: each item's distinct terms. Rows that share an id are one item."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)))
    return items.select(F.col(item_id).cast("long").alias("item_id"), F.explode(found).alias("term")).distinct()


def term_counts(texts: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, the number ``n`` of a text's terms, and which of ``terms`` it holds how many times."""
    numbers = texts.sparkSession.sparkContext.broadcast({t.encode(): i for i, t in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            n, found = [], []
            for text in batch.column(1):
                own = (text.as_py() or b"").translate(LETTERS).split()
                counts = Counter(map(number, own))
                counts.pop(None, None)
                n.append(len(own))
                found.append(counts)
            lists = (pa.array([list(part(c)) for c in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Index:
    """For each term its weight and the items that have it, with the best documents of every item."""

    def __init__(self, weights: np.ndarray, postings: list[np.ndarray], items: int, k: int):
        self.weights, self.postings, self.k = weights, postings, k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)

    def add(self, ids: np.ndarray, room: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        """Score documents. ``doc`` is the row in ``ids`` that holds ``term``; ``room`` grows with a document's length."""
        points = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * room[doc]))
        scores = np.zeros((len(ids), len(self.heaps)), np.int64)
        order = np.argsort(term, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
            if len(some):
                scores[doc[some][:, None], self.postings[term[some[0]]]] += points[some, None]
        least = self.least
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k])
        for row, item in np.argwhere(scores >= least).tolist():
            entry, heap = (int(scores[row, item]), -int(ids[row])), self.heaps[item]
            if len(heap) < self.k:
                heappush(heap, entry)
            else:
                heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[item] = max(heap[0][0], 1)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents of each item.

    A document scores by how often it has an item's terms, by how rare these are among all
    documents, and by how short it is; all in whole numbers, so that the order never depends
    on rounding. Equal scores go by the smaller id, and documents that share no term with an
    item are not listed. Null texts have no terms. Rows that share an ``item_id`` are one
    item; documents that share an id are ranked each; a document without an id counts in the
    statistics but is not listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pairs = materialize(item_terms(items, item_id, item_text), spark, "item_terms")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    blocks, found = 1 + pairs.count() // BLOCK_PAIRS, None
    for b in range(blocks):
        block = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).orderBy("item_id", "term").toArrow().to_pydict()
        hits = materialize(_best_of_tasks(texts, block["item_id"], block["term"], k), spark, "item_hits")
        found = hits if found is None else found.unionByName(hits)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _best_of_tasks(texts: DataFrame, item: list[int | None], term: list[str], k: int) -> DataFrame:
    """The ``k`` best documents that each task has for every item of one block."""
    spark = texts.sparkSession
    items, terms = [*dict.fromkeys(item)], [*dict.fromkeys(term)]
    counted = materialize(term_counts(texts, terms), spark, "term_counts")
    having = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    n_docs, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(terms))
    df[having["term"]] = having["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    item_number, term_number = ({x: i for i, x in enumerate(known)} for known in (items, terms))
    postings: list[list[int]] = [[] for _ in terms]
    for i, t in zip(item, term):
        postings[term_number[t]].append(item_number[i])
    shared = spark.sparkContext.broadcast((weights, [np.array(p) for p in postings], items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, postings, items = shared.value
        index, step = Index(weights, postings, len(items), k), max(SCORES // max(len(items), 1), 1)
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            ids, n, held, times = batch.columns
            doc = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            room = 10 + 90 * n.to_numpy() * n_docs // max(n_terms, 1)
            index.add(ids.to_numpy(), room, doc, held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64))
        rows = [(items[i], -doc, score) for i, heap in enumerate(index.heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")
