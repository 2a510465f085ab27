"""Find near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are looked up in an inverted index over their bytes by position. Fingerprints
that differ in at most three bits share at least five of eight bytes, hence four of the
first seven; the index has a posting list for every choice of four. Within a list, the
shared bytes of pairs are tallied, pairs with fewer than five are left out, and the rest
are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.llm.components import connected_components
from bagspark.session import materialize, ship_package

SEED = 42

#: Posting lists longer than this are cut into finer ones before pairs are compared.
LONGEST_LIST = 4096

#: In lists up to this long all pairs are compared at once; in longer ones, neighbour by neighbour.
SHORT_LIST = 6


def fingerprint_bytes(text: bytes | None, shingle: int) -> bytes:
    """The 64-bit fingerprint, high byte first; all zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * counts > len(hashes)).tobytes()


def fingerprint(spark: SparkSession, text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text's word shingles as a long; null and empty texts give zero."""
    ship_package(spark)

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        found = b"".join(fingerprint_bytes(t.as_py(), shingle) for t in texts)
        return pa.array(np.frombuffer(found, ">i8").astype(np.int64))

    return column(text.cast("binary"))


def linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough bytes by position and then differ in at most ``max_bits`` bits."""
    differ = a ^ b
    shared = sum(((differ >> np.uint64(8 * i)) & np.uint64(255)) == 0 for i in range(8))
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one list, one fewer than it has members at most."""
    found, left = [], prints
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            x = waiting.pop()
            near = linked(np.full(len(left), x), left, max_bits)
            if near.any():
                found.append((np.full(near.sum(), x), left[near]))
                waiting.extend(left[near])
                left = left[~near]
    return found


def finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with one part more of the bits it leaves open, for each of ``parts`` parts."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[k::parts]) for k in range(parts) if free[k::parts]]


def byte_masks(max_bits: int) -> list[int]:
    """For every choice of bytes that near fingerprints must share, the mask of its bits."""
    chosen = combinations(range(7), 7 - max_bits)
    return [sum(255 << 8 * i for i in positions) for positions in chosen]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _link_lists(max_bits: int):
    """Kernel over rows (mask, print) sorted by list: links found, and rows of lists to refine."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Rows cut where a list ends; a list over the limit comes in pieces marked as long."""
        masks = prints = np.zeros(0, np.uint64)
        too_long = None
        for batch in batches:
            masks = np.concatenate([masks, batch.column(0).to_numpy().view(np.uint64)])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            key = masks & prints
            if too_long is not None:
                same = (masks == too_long[0]) & (key == too_long[1])
                n = len(same) if same.all() else int(same.argmin())
                yield masks[:n], prints[:n], True
                masks, prints, key = masks[n:], prints[n:], key[n:]
            if not len(masks):
                continue
            too_long = None
            last = int(((masks == masks[-1]) & (key == key[-1])).argmax())
            yield masks[:last], prints[:last], False
            masks, prints = masks[last:], prints[last:]
            if len(masks) > LONGEST_LIST:
                too_long = masks[0], masks[0] & prints[0]
                yield masks, prints, True
                masks = prints = np.zeros(0, np.uint64)
        yield masks, prints, False

    def refine(masks: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        finer = np.array(finer_masks(int(masks[0]), max_bits + 1), np.uint64)
        return rows(np.tile(prints, len(finer)), None, np.repeat(finer, len(prints)))

    def rows(a: np.ndarray, b: np.ndarray | None, mask: np.ndarray | None) -> pa.RecordBatch:
        whole = [pa.nulls(len(a), pa.int64()) if x is None else pa.array(x.view(np.int64)) for x in (a, b, mask)]
        return pa.RecordBatch.from_arrays(whole, ["a", "b", "mask"])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for masks, prints, long in lists(batches):
            if not len(prints):
                continue
            if long:
                yield refine(masks, prints)
                continue
            key = masks & prints
            starts = np.flatnonzero(np.r_[True, (masks[1:] != masks[:-1]) | (key[1:] != key[:-1])])
            sizes = np.diff(np.r_[starts, len(prints)])
            size = np.repeat(sizes, sizes)
            place = np.arange(len(prints)) - np.repeat(starts, sizes)
            found = []
            for step in range(1, SHORT_LIST):
                first = np.flatnonzero((size <= SHORT_LIST) & (place + step < size))
                a, b = prints[first], prints[first + step]
                near = linked(a, b, max_bits)
                found.append((a[near], b[near]))
            for start, n in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
                if n > LONGEST_LIST:
                    yield refine(masks[start : start + n], prints[start : start + n])
                else:
                    found += spanning_links(prints[start : start + n], max_bits)
            a, b = (np.concatenate(x) for x in zip(*found))
            yield rows(a, b, None)

    return kernel


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct longs in ``fingerprint``. Not every near pair is listed, but
    whatever near pairs connect is connected. A posting list too long for one comparison is
    refined: its members agree on the bytes of the list, so near ones also agree on one of
    ``max_bits + 1`` parts of the bits left; this repeats until every list is short.
    """
    spark = prints.sparkSession
    masks = F.array(*[F.lit(_signed(m)) for m in byte_masks(max_bits)])
    postings = prints.select(F.explode(masks).alias("mask"), F.col("fingerprint").alias("print"))
    links = None
    while True:
        dealt = postings.repartition("mask", F.col("mask").bitwiseAND(F.col("print")))
        ordered = dealt.sortWithinPartitions("mask", F.col("mask").bitwiseAND(F.col("print")))
        found = materialize(ordered.mapInArrow(_link_lists(max_bits), "a long, b long, mask long"), spark, "simhash_links")
        near = found.where("b is not null").select("a", "b")
        links = near if links is None else links.unionByName(near)
        postings = found.where("b is null").select("mask", F.col("a").alias("print"))
        if postings.isEmpty():
            return links


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row of ``docs``.

    Texts are lower-cased (A-Z) and cut at ASCII white space; shingles are ``shingle``
    words. ``component_id`` is the smallest id among all documents that can be reached
    over links of at most ``max_bits`` differing bits. Exact copies share a fingerprint and
    are handled as one. Null and empty texts have fingerprint zero and link like any other;
    rows repeating an id are kept, a null id is never a component's id unless it is alone.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must lie between 0 and 6")
    spark = docs.sparkSession
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(spark, F.col(text), shingle).alias("fingerprint"))
    prints = materialize(prints, spark, "simhash_prints")
    first = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), spark, "simhash_distinct")
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
