"""Tell the language of texts from how well each language's word pieces spell their words.

Every language gives the pieces of one published vocabulary its own probabilities. A word's
probability in a language is the sum over all ways to cut it into pieces, found by a
forward pass over its letters; the probabilities are learned by expectation-maximisation
over the same cuts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.session import materialize, ship_package

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")

#: Letters after which the sums over segmentations are scaled, so that none underflows.
STRETCH = 16

#: Words with more letters teach a language nothing.
LONGEST_LEARNED = 64

#: Word scores a worker remembers before it starts afresh.
REMEMBERED = 300_000

#: Probability of a letter that the vocabulary lacks, alike in every language.
UNSEEN = 1e-7

BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(model_file: str) -> list[str]:
    """The letter pieces of a ``sentencepiece`` vocabulary; a leading ``▁`` starts a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({p for p in pieces if LETTERS.fullmatch(p.removeprefix("▁") or "a")})


class PieceTable:
    """Finds which stretches of words are pieces, for many words at a time."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * int(BASE) + ord(c)) & (2**64 - 1)
            hashes[i] = h
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.powers = np.array([pow(int(BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)

    def cuts(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, end, rows, pieces)``: the words with a piece from start to end, by end.

        All words have the same length. A letter that is no piece is reported as piece -1.
        """
        letters = np.array([[ord(c) for c in w] for w in words], np.uint64)
        n, length = letters.shape
        upto = np.zeros((length + 1, n), np.uint64)
        for t in range(length):
            upto[t + 1] = upto[t] * BASE + letters[:, t]
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                h = upto[end] - upto[start] * self.powers[end - start]
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                piece = np.where(self.hashes[at] == h, self.order[at], -1)
                rows = np.arange(n) if end - start == 1 else np.flatnonzero(piece >= 0)
                if len(rows):
                    yield start, end, rows, piece[rows]


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of words of equal length, in blocks that keep the tables of a pass small."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        yield from (same[i : i + 8192] for i in range(0, len(same), 8192) if len(same))


def word_scores(words: list[str], table: PieceTable, probs: np.ndarray) -> np.ndarray:
    """Natural log probability of each word in each language, summed over all segmentations.

    ``probs`` has a row per piece, and one more at the end for letters without a piece.
    """
    out = np.zeros((len(words), probs.shape[1]))
    for block in by_length(words):
        some = [words[i] for i in block]
        forward = np.zeros((len(some[0]) + 1, len(some), probs.shape[1]))
        forward[0], scaled = 1, 0
        for start, end, rows, piece in table.cuts(some):
            if end - scaled > STRETCH:  # all sums that longer ones build on are scaled alike
                scaled, top = end - 1, forward[end - 1].copy()
                forward[max(0, end - table.longest) : end] /= top
                out[block] += np.log(top)
            forward[end, rows] += forward[start, rows] * probs[piece]
        out[block] += np.log(forward[-1])
    return out


def expected_pieces(words: list[str], n: np.ndarray, table: PieceTable, probs: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``n`` copies of each word of one language."""
    counts = np.zeros(len(probs))
    for block in by_length(words):
        some, length = [words[i] for i in block], len(words[block[0]])
        cuts = list(table.cuts(some))
        forward, backward = np.zeros((2, length + 1, len(some)))
        forward[0] = backward[length] = 1
        for start, end, rows, piece in cuts:
            forward[end, rows] += forward[start, rows] * probs[piece]
        for start, end, rows, piece in sorted(cuts, key=lambda c: -c[0]):
            backward[start, rows] += backward[end, rows] * probs[piece]
        weight = n[block] / forward[length]
        for start, end, rows, piece in cuts:
            share = forward[start, rows] * probs[piece] * backward[end, rows] * weight[rows]
            counts += np.bincount(np.where(piece < 0, len(probs) - 1, piece), share, len(probs))
    return counts


def letter_words(text: str) -> list[str]:
    """The lower-case words of a text, each marked as a word start."""
    return ["▁" + w for w in LETTERS.findall(text.lower())]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the vocabulary's pieces and each piece's probability in each language."""

    languages: list[str]
    pieces: list[str]
    probs: np.ndarray


def fit_languages(docs: DataFrame, pieces: list[str], sample: int = 400, rounds: int = 3, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn piece probabilities from about ``sample`` labelled texts of each language.

    The texts are chosen by their hash, so that a rerun learns the same. Copies count once.
    Rows without a text or a language are left out. The driver holds one number for each
    piece and language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, sample / sizes[k])])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for name, words in zip(*(c.to_pylist() for c in batch.columns)):
                found.update((name, w) for w in letter_words(words) if len(w) <= LONGEST_LEARNED)
            keys = list(found)
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    words = chosen.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = materialize(words, spark, "language_words")
    probs = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    probs[-1] = UNSEEN
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((languages, pieces, probs))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, known_pieces, current = shared.value
            table, total = PieceTable(known_pieces), np.zeros_like(current)
            for batch in batches:
                name, n = np.array(batch.column(0).to_pylist()), batch.column(2).to_numpy()
                spelled = batch.column(1).to_pylist()
                for k in map(names.index, sorted(set(name))):
                    own = np.flatnonzero(name == names[k])
                    total[:, k] += expected_pieces([spelled[i] for i in own], n[own], table, current[:, k])
            piece, k = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(total[piece, k])], ["piece", "k", "n"])

        expected = words.mapInArrow(expect, "piece long, k long, n double").groupBy("piece", "k").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full_like(probs, 0.01)
        counts[expected["piece"], expected["k"]] += expected["n"]
        probs = counts / counts[:-1].sum(0)
        probs[-1] = UNSEEN
    return LanguageModel(languages, pieces, probs)


class Identifier:
    """Scores texts with a model, remembering the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.table = model, PieceTable(model.pieces)
        self.forget()

    def forget(self) -> None:
        self.at: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and its share of probability."""
        found = [letter_words(t) if t and self.model.languages else [] for t in texts]
        if len(self.at) > REMEMBERED:
            self.forget()
        if new := list(dict.fromkeys(w for words in found for w in words if w not in self.at)):
            self.at.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, word_scores(new, self.table, self.model.probs)])
        return [self.best(words) for words in found]

    def best(self, words: list[str]) -> tuple[str, float]:
        if not words:
            return UNDETERMINED, 0.0
        total = self.scores[np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))].sum(0)
        return self.model.languages[int(total.argmax())], float(1 / np.exp(total - total.max()).sum())


_IDENTIFIERS: dict[object, Identifier] = {}


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, the share of probability that language has.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when
    the model knows no language. Equal languages go to the first by name.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    name = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    @F.arrow_udf("lang_pred string, score double")
    def column(texts: pa.Array) -> pa.Array:
        if name not in _IDENTIFIERS:
            _IDENTIFIERS.clear()
            _IDENTIFIERS[name] = Identifier(shared.value)
        found, known = [], _IDENTIFIERS[name]
        for at in range(0, len(texts), 256):
            found += known.identify(texts[at : at + 256].to_pylist())
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return column(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; every row is kept, columns of these names are replaced."""
    found = docs.withColumn("_language", language(docs.sparkSession, F.col(text), model))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
