"""Score documents with a smoothed language model of word triples, learned from the same table.

A word's probability after two others mixes the counts of triples, pairs and single words:

    P(w | u, v) = (c(u, v, w) + a * c(v, w) + b * P(w)) / (c(u, v) + a * c(v) + b)

The numerator needs only counts of ``w`` and what stood before it. The denominator needs only
counts of ``v`` and what stood before that, so it is charged to the place of ``v``. So a text's
words can be dealt out by word: whoever holds all places of a word holds all that its terms
need. The model is never gathered in one place; each task builds the part of the trie for its
own words.

A part of the trie has three levels: words, the words seen before them, and the words before
those. The lower two are Elias-Fano sequences, whose upper bits point from an entry of the
level above to its range, with quantised values for each entry. Their arrays are memory-mapped.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.session import materialize, ship_package

#: The token that ends every text, and what stands before its first word.
END, START = xxhash.xxh64_intdigest(b"<end>", 1), 1

#: Word hashes a worker remembers.
REMEMBERED = 250_000

#: Bytes of text that are encoded at once, and tokens that one task scores at once.
TEXT_BLOCK, PART_TOKENS = 8_000_000, 3_000_000

#: A word with at least this share of all tokens is spread over all parts.
FREQUENT = 1e-3


class WordHashes(dict):
    """64-bit hashes of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


HASHES = WordHashes()


def encode(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text (A-Z lower-cased, cut at ASCII white space), then the end."""
    words = (text or b"").lower().split()
    codes = np.empty(len(words) + 1, np.uint64)
    codes[:-1] = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    codes[-1] = END
    return codes


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that has no name and goes when it is closed."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as f:
        array.tofile(f)
        f.flush()
        return np.memmap(f, array.dtype, "r", shape=array.shape)


class EliasFano:
    """A rising sequence of 64-bit numbers: lower halves as they are, upper halves in unary."""

    def __init__(self, upper: np.ndarray, lower: np.ndarray, buckets: int):
        bits = np.zeros(-(-(len(upper) + buckets + 1) // 64) * 64, np.uint8)
        bits[upper + np.arange(len(upper))] = 1
        self.lower = mapped(lower.astype(np.uint32))
        self.words = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        ones = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.zeros_before = mapped(np.arange(len(ones)) * 64 - np.r_[0, ones[:-1]])

    def bucket_start(self, bucket: np.ndarray) -> np.ndarray:
        """Position of the first number whose upper half is at least ``bucket``."""
        k = np.maximum(bucket.astype(np.int64) - 1, 0)
        at = np.searchsorted(self.zeros_before, k, "right") - 1
        left, free, place = k - self.zeros_before[at], ~self.words[at], at * 64
        for step in (32, 16, 8, 4, 2, 1):  # to the zero with that number within its word
            below = np.bitwise_count(free & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = left >= below
            left -= np.where(beyond, below, 0)
            free = np.where(beyond, free >> np.uint64(step), free)
            place += np.where(beyond, step, 0)
        return np.where(bucket == 0, 0, place - k)

    def successor(self, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Position of each pair of halves within its bucket, or -1 where it is missing."""
        low, end = self.bucket_start(upper), self.bucket_start(upper + 1)
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.lower[np.minimum(middle, len(self.lower) - 1)] < lower)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        hit = (low < end) & (self.lower[np.minimum(low, len(self.lower) - 1)] == lower) if len(self.lower) else np.zeros(len(low), bool)
        return np.where(hit, low, -1)


class Quantised:
    """Values from 0 up, kept in 16 bits each."""

    def __init__(self, value: np.ndarray):
        self.step = float(value.max(initial=0)) / 65535 or 1.0
        self.codes = mapped(np.rint(value / self.step).astype(np.uint16))

    def at(self, place: np.ndarray) -> np.ndarray:
        """The values at some places; 0 where the place is -1."""
        return np.where(place >= 0, self.codes[place] * self.step, 0.0) if len(self.codes) else np.zeros(len(place))


class Trie:
    """Words, the words seen before them, and the words before those.

    ``keys`` are learned pairs (word in the upper half, the word before it in the lower),
    ``second`` the words before these and ``times`` how often. ``expected`` is the prior count
    of each word, ``as_context`` what its pairs' counts are added to in a denominator.
    """

    def __init__(self, keys: np.ndarray, second: np.ndarray, times: np.ndarray, expected: np.ndarray, as_context: np.ndarray, pair_weight: float):
        order = np.lexsort((second, keys))
        keys, second, times = keys[order], second[order], times[order]
        new_pair = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        triple = np.flatnonzero(new_pair | np.r_[True, second[1:] != second[:-1]][: len(keys)])
        pair = np.flatnonzero(new_pair)
        seen, seen_pair = (np.add.reduceat(times, first, dtype=np.int64) if len(first) else times for first in (triple, pair))
        word, above = (keys[pair] >> np.uint64(32)).astype(np.uint32), np.cumsum(new_pair)[triple] - 1
        by_pair = pair_weight * seen_pair
        self.pairs = EliasFano(word, keys[pair].astype(np.uint32), len(expected))
        self.triples = EliasFano(above.astype(np.uint32), second[triple], len(pair))
        self.pair_value = Quantised(np.log10(1 + by_pair / expected[word]))
        self.triple_value = Quantised(np.log10(1 + (seen + by_pair[above]) / expected[word[above]]))
        self.context_value = Quantised(np.log10(1 + seen_pair / as_context[word]))

    def values(self, word: np.ndarray, before: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the words before it add to a word's numerator, and to the next word's denominator."""
        pair = self.pairs.successor(word, before)
        triple = np.where(pair >= 0, self.triples.successor(np.maximum(pair, 0), second), -1)
        return np.where(triple >= 0, self.triple_value.at(triple), self.pair_value.at(pair)), self.context_value.at(pair)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, list[np.ndarray]]]:
    """Ids, learn flags and encoded texts of rows ``(id, learn, text)``, learned ones first."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy()
        cut = np.flatnonzero(np.diff(np.cumsum(size) // TEXT_BLOCK)) + 1
        for rows in np.split(np.arange(len(batch)), np.union1d(cut, np.arange(60_000, len(batch), 60_000)).astype(int)):
            learn = batch.column(1).to_numpy(zero_copy_only=False)[rows].astype(bool)
            rows = rows[np.argsort(~learn, kind="stable")]
            if len(rows):
                yield batch.column(0).take(pa.array(rows)).to_pylist(), np.sort(~learn) == 0, [encode(batch.column(2)[int(i)].as_py()) for i in rows]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, learn, texts in text_blocks(batches):
        codes, n = np.unique(np.concatenate([*texts[: learn.sum()], np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["word", "n"])


DEALT = "part long, block string, ids array<long>, n_tokens array<long>, learned int, words binary, entries binary, before binary, second binary, doc binary, times binary"


def _deal(parts: int, frequent: np.ndarray):
    """Kernel that deals out the places of words: a row for each part and block of texts."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int64()), ("block", pa.string()), ("ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("learned", pa.int32()), *((k, pa.binary()) for k in ("words", "entries", "before", "second", "doc", "times"))])
        for ids, learn, texts in text_blocks(batches):
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            codes = np.concatenate(texts)
            before = np.r_[np.uint64(START), codes[:-1]]
            before[np.cumsum(lengths)[:-1]] = START
            before = before.astype(np.uint32)
            second = np.r_[np.uint32(START), before[:-1]]
            second[np.cumsum(lengths)[:-1]] = START
            doc = np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)
            block = xxhash.xxh128_hexdigest(codes.tobytes() + repr((ids, int(learn.sum()))).encode())
            known, word = np.unique(codes, return_inverse=True)
            part = np.where(np.isin(known, frequent)[word], before % np.uint32(parts), ((known >> np.uint64(33)) % np.uint64(parts))[word].astype(np.uint32))
            order = np.lexsort((second, (word.astype(np.uint64) << np.uint64(32)) | before))
            order = order[np.argsort(part[order].astype(np.min_scalar_type(parts)), kind="stable")]
            part, word, before, second, doc = (x[order] for x in (part, word, before, second, doc))
            new = np.flatnonzero(np.r_[True, np.any([x[1:] != x[:-1] for x in (part, word, before, second, doc)], axis=0)])
            times = np.diff(np.r_[new, len(doc)]).astype(np.uint32)
            part, word, before, second, doc = (x[new] for x in (part, word, before, second, doc))
            rows = [{"part": int(xxhash.xxh64_intdigest(block) % parts), "block": block, "ids": ids, "n_tokens": lengths.tolist()}]
            for some in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                first = np.flatnonzero(np.r_[True, np.diff(word[some]) != 0])
                entries = np.diff(np.r_[first, len(some)]).astype(np.uint32)
                rows.append({"part": int(part[some[0]]), "block": block, "learned": int(learn.sum()), "words": known[word[some[first]]].tobytes(), "entries": entries.tobytes(), "before": before[some].tobytes(), "second": second[some].tobytes(), "doc": doc[some].tobytes(), "times": times[some].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return kernel


SUMS = "block string, ids array<long>, n_tokens array<long>, doc binary, known binary, base binary, score binary"


def _score(total: int, distinct: int, unseen: float, frequent: dict[int, int], prior: float, pair_weight: float):
    """Kernel over all rows of one part: build its trie, then add up its terms by document."""
    schema = pa.schema([("block", pa.string()), ("ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), *((k, pa.binary()) for k in ("doc", "known", "base", "score"))])

    def kernel(rows: pa.Table) -> pa.Table:
        heads = rows.filter(pc.is_valid(rows["ids"])).select(["block", "ids", "n_tokens"]).to_pylist()
        rows = rows.filter(pc.is_null(rows["ids"]))
        if not len(rows):
            return pa.Table.from_pylist(heads, schema)
        HASHES.clear()  # this stage needs its memory
        names, learned = rows["block"].to_pylist(), rows["learned"].to_pylist()
        codes, entries, before, second, docs, times = (
            [np.frombuffer(x.as_py(), kind) for x in rows[name]]
            for name, kind in (("words", np.uint64), ("entries", np.uint32), ("before", np.uint32), ("second", np.uint32), ("doc", np.uint16), ("times", np.uint32))
        )
        del rows
        known = np.unique(np.concatenate(codes))
        words = [np.repeat(np.searchsorted(known, c).astype(np.uint32), n) for c, n in zip(codes, entries)]

        count, pairs, behind, seen = np.zeros(len(known)), [], [], []
        for word, own, far, doc, n, limit in zip(words, before, second, docs, times, learned):
            some = doc < limit
            count += np.bincount(word[some], n[some], len(known))
            pairs.append((word[some].astype(np.uint64) << np.uint64(32)) | own[some])
            behind.append(far[some])
            seen.append(n[some])
        for i in np.flatnonzero(np.isin(known, np.array([*frequent], np.uint64))):
            count[i] = frequent[int(known[i])]
        share = np.where(count > 0, (1 - unseen) * count / max(total, 1), unseen)
        as_context = pair_weight * count + prior
        trie = Trie(np.concatenate(pairs), np.concatenate(behind), np.concatenate(seen), prior * share, as_context, pair_weight)
        del pairs, behind, seen

        goes_on = known != END
        own_score = np.log10(prior * share) - goes_on * np.log10(as_context)
        own_base, is_known = np.log10(count + 0.1), count > 0
        out = heads
        for block, word, own, far, doc, n in zip(names, words, before, second, docs, times):
            held = np.flatnonzero(np.bincount(doc))
            value, context = trie.values(word, own, far)
            terms = is_known[word], own_base[word], own_score[word] + value - goes_on[word] * context
            sums = (np.bincount(doc, n * x)[held] for x in terms)
            out.append({"block": block, "doc": held.astype(np.uint16).tobytes(), **{k: x.tobytes() for k, x in zip(("known", "base", "score"), sums)}})
        return pa.Table.from_pylist(out, schema)

    return kernel


def _add_up(rows: pa.Table) -> pa.Table:
    """Kernel over all rows of one block of texts: sums over the parts, by document."""
    head = rows.filter(pc.is_valid(rows["ids"]))
    ids, n_tokens = head["ids"][0].as_py(), head["n_tokens"][0].as_py()
    copies = len(head)  # equal blocks of texts share their name, and so their sums
    sums = np.zeros((3, len(ids)))
    for row in rows.filter(pc.is_null(rows["ids"])).to_pylist():
        doc = np.frombuffer(row["doc"], np.uint16)
        for total, name in zip(sums, ("known", "base", "score")):
            total[doc] += np.frombuffer(row[name], np.float64)
    known, base, score = np.tile(sums / copies, copies)
    return pa.table({"id": pa.array(ids * copies, pa.int64()), "n_tokens": pa.array(n_tokens * copies, pa.int64()), "n_known": np.rint(known).astype(np.int64), "base": base, "score": score})


def score_documents(docs: DataFrame, learn: Column, prior: float = 10.0, pair_weight: float = 0.01, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the whole texts of the rows for which ``learn`` holds, and scores
    all rows. ``score`` is a text's log10 probability; words never seen in training count as
    one word, whose share is that of words seen once. ``base_score`` is that of single words
    with 0.1 added to every count. ``pair_weight`` and ``prior`` are the ``a`` and ``b`` of the
    mixture above. Null and empty texts consist of the end token. Rows that
    repeat an id are scored each; where nothing is learned, every text is sure.

    Words are told apart by 64-bit hashes, and the words before them by 32 bits of these.
    """
    spark = docs.sparkSession
    ship_package(spark)
    learn = F.coalesce(learn, F.lit(False))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), learn.alias("learn"), F.col(text).cast("binary").alias("text"))
    words = texts.where("learn").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words, spark, "word_counts")
    total, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    # No more than 1 / FREQUENT words can be this frequent.
    frequent = {r.word % 2**64: r.n for r in words.where(F.col("n") >= max(1.0, FREQUENT * total)).collect()} if total > PART_TOKENS else {}
    unseen = max(once, 1) / (total + 1)
    parts = 1 + total // PART_TOKENS

    dealt = texts.mapInArrow(_deal(parts, np.array([*frequent], np.uint64)), DEALT)
    summed = dealt.groupBy("part").applyInArrow(_score(total, distinct, unseen, frequent, prior, pair_weight), SUMS)
    scored = summed.groupBy("block").applyInArrow(_add_up, "id long, n_tokens long, n_known long, base double, score double")
    starts = words.where(F.col("word") == END - 2**64 * (END >> 63)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    after_start = -float(np.log10(starts + pair_weight * starts + prior))
    norm = float(np.log10(total + 0.1 * (distinct + 1)))
    return scored.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + after_start).alias("score"),
    )
