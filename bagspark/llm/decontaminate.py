"""Find documents that contain benchmark passages, whole or in reordered pieces.

Documents and benchmark items are compared by greedy string tiling: the longest stretch of
words that both share is marked in both, then the next longest among what is unmarked, and
so on. An item counts as leaked when the marked stretches cover enough of it. Rolling
Karp-Rabin hashes of short word runs tell where such stretches can begin, so that nearly
all documents are passed over after one look.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.session import ship_package

WORDS = regex.compile(r"[\p{L}\p{M}\p{N}]+")
BASE = np.uint64(0x9E3779B97F4A7C15)

#: Benchmark text that is sent to the tasks at once; a larger benchmark goes in several blocks.
BLOCK_CHARS = 32_000_000


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text, without punctuation."""
    return WORDS.findall(text.lower()) if text else []


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by position of its first word."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        out = out * BASE + codes[k : k + len(out)]
    return out


def tile(doc: list[int], item: list[int], starts: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Tiles ``(doc position, item position, length)`` of at least ``least`` words.

    ``starts`` are the position pairs where ``least`` words agree. In each round the longest
    matches among unmarked words are marked, earlier ones first; a match that a round has
    partly covered is looked at anew in the next one.
    """
    in_doc, in_item, tiles = bytearray(len(doc)), bytearray(len(item)), []
    while starts:
        found = defaultdict(list)
        for i, j in starts:
            # A match that can be extended to the left is seen from its first word.
            if i and j and doc[i - 1] == item[j - 1] and not in_doc[i - 1] and not in_item[j - 1]:
                continue
            n = 0
            while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and not in_doc[i + n] and not in_item[j + n]:
                n += 1
            if n >= least:
                found[n].append((i, j))
        if not found:
            break
        longest = max(found)
        for i, j in found[longest]:
            if not any(in_doc[i : i + longest]) and not any(in_item[j : j + longest]):
                in_doc[i : i + longest] = in_item[j : j + longest] = b"\1" * longest
                tiles.append((i, j, longest))
        starts = [(i, j) for i, j in starts if not any(in_doc[i : i + least]) and not any(in_item[j : j + least])]
    return tiles


class Benchmark:
    """Items to look for, with the places of all their word runs by hash."""

    def __init__(self, items: list[tuple[int, str]], least: int, coverage: float):
        self.least, self.coverage, self.codes = least, coverage, {}
        self.items = []
        places = defaultdict(list)
        for item_id, text in items:
            codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)]
            if len(codes) >= least:  # shorter ones can't be told from ordinary language
                for j, h in enumerate(run_hashes(np.array(codes, np.uint64), least).tolist()):
                    places[h].append((len(self.items), j))
                self.items.append((item_id, codes))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.uint64)
        self.reach = max((len(codes) for _, codes in self.items), default=0)

    def distinct_places(self, numbers: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """``hits`` without those that can add no tile.

        An item has room for a limited number of tiles, and each hides fewer places than an
        item has words. So of places with the same words around them, as far as an item
        reaches, only the first ones can be of use. This bounds the work on texts that repeat
        the same words many times.
        """
        room = self.reach // self.least + 1
        if len(hits) <= room:
            return hits
        upto = np.zeros(len(numbers) + 2 * self.reach + 1, np.uint64)  # sums of word codes times their place's power
        power = np.cumprod(np.r_[np.uint64(1), np.full(len(upto) - 2, BASE | np.uint64(1))], dtype=np.uint64)
        padded = np.r_[np.zeros(self.reach, np.uint64), numbers, np.zeros(self.reach, np.uint64)]
        upto[1:] = np.cumsum((padded + np.uint64(1)) * power, dtype=np.uint64)
        around = (upto[hits + 2 * self.reach] - upto[hits]) * power[len(power) - 1 - hits]
        order = np.argsort(around, kind="stable")
        first = np.r_[True, np.diff(around[order]) != 0]
        nth = np.arange(len(hits)) - np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
        return np.sort(hits[order[nth // self.reach < room]])

    def leaks(self, text: str | None) -> list[dict]:
        """Items that the text covers, with the words covered and the number of tiles."""
        codes = list(map(self.codes.get, words_of(text)))
        numbers = np.array([c or 0 for c in codes], np.uint64)
        starts, hashes = defaultdict(list), run_hashes(numbers, self.least)
        if not len(hashes) or not len(self.seeds):
            return []
        at = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        for i in self.distinct_places(numbers, np.flatnonzero(self.seeds[at] == hashes)).tolist():
            for k, j in self.places[int(hashes[i])]:
                starts[k].append((i, j))
        found = []
        for k, pairs in sorted(starts.items()):
            item_id, item = self.items[k]
            if len({j for _, j in pairs}) * self.least < self.coverage * len(item):
                continue  # too few places agree to cover enough, however they are tiled
            tiles = tile(codes, item, pairs, self.least)
            covered = sum(n for _, _, n in tiles)
            if covered >= self.coverage * len(item):
                found.append({"item_id": item_id, "item_words": len(item), "covered_words": covered, "tiles": len(tiles)})
        return found


LEAK = pa.struct([("item_id", pa.int64()), ("item_words", pa.int64()), ("covered_words", pa.int64()), ("tiles", pa.int64())])


_BENCHMARKS: dict[str, Benchmark] = {}


def _leak_column(name: str, shared, least: int, coverage: float):
    """A function of texts that looks for one block of the benchmark, which each worker indexes once."""

    @F.arrow_udf("array<struct<item_id:long,item_words:long,covered_words:long,tiles:long>>")
    def column(texts: pa.Array) -> pa.Array:
        if name not in _BENCHMARKS:
            _BENCHMARKS.clear()
            _BENCHMARKS[name] = Benchmark(shared.value, least, coverage)
        look = _BENCHMARKS[name]
        return pa.array([look.leaks(t.as_py()) for t in texts], pa.list_(LEAK))

    return column


def leaks(spark: SparkSession, text: Column, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> Column:
    """The benchmark items that ``text`` leaks, as an array of structs; never null.

    ``benchmark`` has ``item_id`` and ``text``. It is sent to the tasks in blocks of bounded
    size, so a benchmark of any size works. Items of fewer than ``least`` words are not looked for.
    """
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n = 1 + chars // BLOCK_CHARS
    found = []
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in block])
        name = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}-{least}-{coverage}"
        found.append(_leak_column(name, shared, least, coverage)(text))
    return found[0] if n == 1 else F.flatten(F.array(*found))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and each benchmark item it leaks, with the share covered.

    Null and empty texts leak nothing. Rows that repeat a document give repeated results.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.explode(leaks(docs.sparkSession, F.col(text), benchmark, least, coverage)).alias("leak"))
    return found.select("doc_id", "leak.*").withColumn("coverage", F.col("covered_words") / F.col("item_words"))
