"""Classify documents as fit for training or not, without a label for each of them.

Several rough labellers object to documents, each for its own reason. How far each can be
trusted is estimated by expectation-maximisation from how their objections go together over
all documents. The resulting probabilities then train a linear scorer over hashed features of
words, which also judges documents that no labeller spoke about.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.session import ship_package

#: The labellers, by the bit that their objection sets: shouting, runs of symbols, tables of
#: single words, repetition, and abusive words.
LABELLERS = ("shouting", "symbols", "table", "repetition", "abuse")

#: Share of a document's words from which the first four labellers object.
TOO_MUCH = 0.15

#: The largest share of fit documents that a labeller is taken to object to.
FALSE_ALARMS = 0.01

#: Words whose features a worker remembers.
REMEMBERED = 300_000

PUNCTUATION = ".,;:!?\"'()[]{}*%$#&|<>-"


def features(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its first four and six letters, which its forms share."""
    plain = word.strip(PUNCTUATION).lower()
    return tuple(xxhash.xxh32_intdigest(x) for x in {plain, plain[:4] + "-", plain[:6] + "-"}) if len(plain) > 3 else ()


def is_symbolic(word: str) -> bool:
    """Whether a word ends in a run of symbols or exclamation marks."""
    return len(word) > 2 and not word[-1].isalnum() and word[-1] == word[-2] != "."


class Words(dict):
    """For each word, those of its features that have a weight, and the labellers it concerns as bits."""

    def __init__(self, weights: dict[int, float], abusive: frozenset[int]):
        super().__init__()
        self.weights, self.abusive = weights, abusive

    def __missing__(self, word: str) -> tuple[tuple[int, ...], int]:
        if len(self) >= REMEMBERED:
            self.clear()
        own = features(word)
        shouted = len(word) > 1 and word.isupper()
        kind = shouted | (not shouted and is_symbolic(word)) << 1 | (word == "|") << 2 | (not self.abusive.isdisjoint(own)) << 4
        self[word] = found = (tuple(f for f in own if f in self.weights), kind)
        return found


def objections(words: list[str], known: Words) -> int:
    """The labellers that object to a text, as bits."""
    if not words:
        return 0
    kinds = Counter(known[w][1] for w in words)
    share = [sum(n for k, n in kinds.items() if k >> bit & 1) / len(words) for bit in range(5)]
    share[3] = sum(map(eq, words, words[1:])) / len(words)
    return sum(1 << bit for bit in range(4) if share[bit] > TOO_MUCH) | (share[4] > 0) << 4


@dataclass(frozen=True)
class QualityModel:
    """Weights by hashed feature, the features of abusive words, and the labellers' accuracies."""

    weights: dict[int, float] = field(default_factory=dict)
    bias: float = 3.0
    abusive: frozenset[int] = frozenset()
    #: P(objects | unfit) and P(objects | fit) by labeller.
    accuracies: tuple[tuple[float, float], ...] = ()


def objection_features(votes: int) -> list[int]:
    """Hashed features that stand for the labellers' objections."""
    return [xxhash.xxh32_intdigest(f"objection {name}") for bit, name in enumerate(LABELLERS) if votes >> bit & 1]


def estimate_accuracies(patterns: dict[int, float], known: dict[tuple[int, bool], float], rounds: int = 30) -> tuple[np.ndarray, dict[int, float]]:
    """Each labeller's accuracies, and the probability of being unfit for each pattern.

    ``patterns`` counts all documents by objections. ``known`` counts documents whose state
    is known by objections and state (true: unfit); together they weigh as much as all
    documents. A labeller objects to few fit documents (``FALSE_ALARMS``), or else one that
    is alone in its objections would be taken for noise.
    """
    weight = sum(patterns.values()) / max(sum(known.values()), 1)
    bits = lambda votes: np.array([votes >> k & 1 for k in range(len(LABELLERS))])
    rates, prior = np.array([[0.3] * len(LABELLERS), [0.01] * len(LABELLERS)]), 0.1
    chance = {}
    for _ in range(rounds):
        total, objected = np.array([1.0, 1.0]), np.array([[0.1], [0.01]]) * np.ones(len(LABELLERS))
        for votes in {*patterns, *(v for v, _ in known)}:
            x = bits(votes)
            like = np.array([prior, 1 - prior]) * np.prod(np.where(x, rates, 1 - rates), axis=1)
            chance[votes] = float(like[0] / like.sum())
            n = np.array([chance[votes], 1 - chance[votes]]) * patterns.get(votes, 0)
            n += weight * np.array([known.get((votes, True), 0), known.get((votes, False), 0)])
            total += n
            objected += n[:, None] * x
        rates, prior = np.clip(objected / total[:, None], 1e-6, [[1 - 1e-6], [FALSE_ALARMS]]), total[0] / total.sum()
    return rates, chance


def abusive_features(texts: list[np.ndarray], toxic: np.ndarray, precision: float = 0.97, chance: float = 0.01) -> frozenset[int]:
    """Features that mark toxic documents: hardly in others, and in too many for a coincidence.

    ``chance`` is that of taking any feature for abusive if none were.
    """
    bad, good = Counter(), Counter()
    for own, is_toxic in zip(texts, toxic):
        (bad if is_toxic else good).update(own.tolist())
    if not bad or toxic.all():
        return frozenset()
    least = max(np.log(chance / len({*bad, *good})) / np.log(toxic.mean()), 0.01 * toxic.sum())
    return frozenset(f for f, n in bad.items() if n >= least and n >= precision * (n + good[f]))


def distinct_texts(texts: list[np.ndarray], sketch: int = 16, common: int = 200) -> list[int]:
    """Positions of texts that are no near copies of an earlier one.

    Near copies share half of their smallest feature hashes. Features of over ``common``
    distinct texts say nothing about copies.
    """
    having, keep = defaultdict(list), []
    for i, own in enumerate(texts):
        smallest = [f for f in own[:sketch].tolist() if len(having[f]) <= common]
        near = Counter(j for f in smallest for j in having[f])
        if not near or 2 * max(near.values()) < len(smallest):
            keep.append(i)
            for f in smallest:
                having[f].append(i)
    return keep


def train_scorer(texts: list[np.ndarray], unfit: np.ndarray, least: int = 10, rounds: int = 200, sparsity: float = 4e-3) -> tuple[dict[int, float], float]:
    """Logistic regression on hashed features; positive scores mean fit.

    An L1 penalty leaves a word without a weight unless it settles ``least`` documents; the
    labellers' objections go free.
    """
    if not texts:
        return {}, QualityModel.bias
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    names, column, n = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    free = np.isin(names, objection_features(2 ** len(LABELLERS) - 1))
    often = free | (n >= least)
    penalty = np.where(free, 0, max(sparsity, least / len(texts)))[often]
    keep = often[column]
    row, column = row[keep], (np.cumsum(often) - 1)[column[keep]]
    weights, bias, names = np.zeros(often.sum()), 0.0, names[often]
    memory, bias_memory = np.full(len(weights), 1e-8), 1e-8
    for _ in range(rounds):
        score = bias + np.bincount(row, weights[column], len(texts))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - (1 - unfit)) / len(texts)
        slope = np.bincount(column, error[row], len(weights))
        memory += slope**2
        bias_memory += error.sum() ** 2
        rate = 0.5 / np.sqrt(memory)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        bias -= 0.5 * error.sum() / bias_memory**0.5
    return {int(k): float(w) for k, w in zip(names, weights) if w}, float(bias)


_WORDS: dict[str, Words] = {}


def _known_words(name: str, weights: dict[int, float], abusive: frozenset[int]) -> Words:
    """This worker's memory of words for one model, kept from task to task."""
    if name not in _WORDS:
        _WORDS.clear()
        _WORDS[name] = Words(weights, abusive)
    return _WORDS[name]


def _objection_column(spark: SparkSession, text: Column, abusive: frozenset[int]) -> Column:
    shared = spark.sparkContext.broadcast(abusive)
    name = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    @F.arrow_udf("int")
    def column(texts: pa.Array) -> pa.Array:
        known = _known_words(name, {}, shared.value)
        return pa.array([objections((t.as_py() or "").split(), known) for t in texts], pa.int32())

    return column(text)


def text_features(texts: pa.Array) -> pa.Array:
    known: dict[str, tuple[int, ...]] = defaultdict(tuple)
    out = []  # the features of each text's words, each once and in order
    for text in texts:
        words = {*(text.as_py() or "").split()}
        known.update((w, features(w)) for w in words if w not in known)
        out.append(sorted({f for w in words for f in known[w]}))
    return pa.array(out, pa.list_(pa.int64()))


def fit_quality(docs: DataFrame, labels: DataFrame | None = None, sample: int = 6000, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn a model from all of ``docs`` and, if given, some ``labels``.

    ``labels`` has ``doc_id``, ``quality`` (0: unfit) and ``toxic`` (1: toxic); nulls count
    as fit. Abusive words are learned from about ``sample`` labelled documents, and so is the
    scorer, from what the labellers make of them; near copies in the sample count once. The
    labellers' accuracies rest on all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if labels is None:
        pool = own.withColumns({"unfit": F.lit(None).cast("boolean"), "toxic": F.lit(False)})
        n = own.count()
        some = pool.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n, 1))) < sample)
    else:
        toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
        labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        n = labels.count()
        chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n, 1))) < sample)
        unfit = toxic | F.coalesce(F.col("quality") == 0, F.lit(False))
        chosen = chosen.select("doc_id", unfit.alias("unfit"), toxic.alias("toxic"))
        some = own.join(F.broadcast(chosen), "doc_id")  # about ``sample`` rows of two flags
    some = some.withColumns({"features": F.arrow_udf(text_features, "array<long>")("text"), "shape": _objection_column(spark, F.col("text"), frozenset())})
    rows = some.select("doc_id", "unfit", "toxic", "features", "shape").orderBy("doc_id").toArrow()

    texts = [f.values.to_numpy().astype(np.uint32) for f in rows["features"]]
    keep = distinct_texts(texts)
    texts = [texts[i] for i in keep]
    toxic_rows, unfit_rows, shape = (rows[c].take(pa.array(keep, pa.int64())).to_pylist() for c in ("toxic", "unfit", "shape"))
    abusive = abusive_features(texts, np.array(toxic_rows, bool))
    votes = [s | (not abusive.isdisjoint(t.tolist())) << 4 for s, t in zip(shape, texts)]

    counted = own.select(_objection_column(spark, F.col("text"), abusive).alias("votes")).groupBy("votes").count()
    patterns = {r.votes: float(r["count"]) for r in counted.collect()}
    known = Counter((v, u) for v, u in zip(votes, unfit_rows) if u is not None)
    rates, chance = estimate_accuracies(patterns, known)
    weights, bias = train_scorer([np.r_[t, np.array(objection_features(v), np.uint32)] for t, v in zip(texts, votes)], np.array([chance[v] for v in votes]))
    return QualityModel(weights, bias, abusive, tuple(map(tuple, rates.T.tolist())))


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The probability that a text is fit for training; texts without words score 0."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    name = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        own = shared.value
        known, out = _known_words(name, own.weights, own.abusive), []
        for text in texts:
            words = (text.as_py() or "").split()
            seen = {f for w in {*words} for f in known[w][0]}
            seen.update(objection_features(objections(words, known)))
            score = own.bias + sum(own.weights.get(f, 0.0) for f in seen)
            out.append(float(1 / (1 + np.exp(-np.clip(score, -500, 500)))) if words else 0.0)
        return pa.array(out, pa.float64())

    return column(text)


def classify_quality(docs: DataFrame, model: QualityModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` and ``keep`` (a score of ``least`` or more).

    No row is left out. Null texts and texts without words score 0 and are not to keep.
    Columns of these two names that are already there are replaced.
    """
    scored = docs.withColumn("quality_score", quality_score(docs.sparkSession, F.col(text), model))
    return scored.withColumn("keep", F.col("quality_score") >= least)
