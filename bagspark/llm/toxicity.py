"""Find toxic passages with a linear-chain conditional random field.

Labels say which documents are toxic, not where. Word forms that toxic documents have and
others hardly ever do label the words of the training texts; the field then learns how far
each form speaks for a toxic word and how toxic words follow each other. A document's score
comes from its words' probabilities given the whole text, which the forward-backward
algorithm finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.session import materialize, ship_package

#: Words that a training text is cut into at a time.
STRETCH = 40

#: Documents that a word form must be in to be judged.
LEAST_DOCUMENTS = 5

#: Words whose weights a worker remembers.
REMEMBERED = 300_000

#: Neighbours of a telling word that are looked at with it.
AROUND = 2

PUNCTUATION = ".,;:!?\"'()[]{}*%$#&|<>-"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])


def forms(word: str) -> list[int]:
    """Hashes of a word and of its first four, five and six letters."""
    plain = word.strip(PUNCTUATION).lower()
    return [xxhash.xxh32_intdigest(x) for x in {plain, *(plain[:n] + "-" for n in (4, 5, 6))}] if len(plain) > 3 else []


def sketches(text: str | None, n: int = 4) -> list[int]:
    """The smallest hash of a text's three-word runs under each of ``n`` hash functions."""
    words = (text or "").encode().split()
    runs = np.array([xxhash.xxh32_intdigest(b" ".join(words[i : i + 3])) for i in range(max(len(words) - 2, 1))], np.uint32)
    mixed = ((runs ^ np.uint32(xxhash.xxh32_intdigest(bytes([k])))) * np.uint32(0x9E3779B1) for k in range(n))
    return [int(((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)).min()) for h in mixed]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word forms, and of the steps from tag to tag (0: clean, 1: toxic)."""

    weights: dict[int, float] = field(default_factory=dict)
    bias: float = -50.0
    #: Weights of the steps 0 to 1, 1 to 0 and 1 to 1; the step 0 to 0 weighs nothing.
    steps: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def step(self, weight: float) -> np.ndarray:
        """What a word whose forms weigh ``weight`` multiplies the odds of the tags by, from tag to tag."""
        into, out, on = self.steps
        return np.exp([[0.0, into + self.bias + weight], [out, on + self.bias + weight]])


class Chain:
    """Tag probabilities in texts most of whose words have no weight.

    Runs of such words multiply the odds by a power of one matrix, so they are stepped over
    at once. Before and after a text all is clean.
    """

    def __init__(self, model: ToxicityModel):
        self.model, plain = model, model.step(0.0)
        values = np.sort(np.linalg.eigvals(plain).real)
        self.ratio = float(values[0] / values[1])
        self.limit = (plain / values[1] - self.ratio * np.eye(2)) / (1 - self.ratio)
        self.rest = float(self.limit[1, 1])  # of a word far from any with a weight

    def skip(self, n: int) -> np.ndarray:
        """The effect of ``n`` words without a weight."""
        return self.limit + self.ratio**n * (np.eye(2) - self.limit)

    def probabilities(self, at: np.ndarray, weight: np.ndarray, length: int) -> np.ndarray:
        """The probability of being toxic for the words at positions ``at`` of a text.

        All words of the text that have a weight must be among them.
        """
        gaps = np.diff(np.r_[-1, at, length]) - 1
        steps = [self.model.step(w) for w in weight]
        ahead, behind = np.array([1.0, 0.0]), self.skip(int(gaps[-1])) @ np.exp([0.0, self.model.steps[1]])
        forward, backward = [], [behind]
        for gap, step in zip(gaps, steps):
            ahead = ahead @ self.skip(int(gap)) @ step
            ahead = ahead / ahead.sum()
            forward.append(ahead)
        for gap, step in zip(gaps[-2:0:-1], steps[:0:-1]):
            behind = self.skip(int(gap)) @ step @ behind
            behind = behind / behind.sum()
            backward.append(behind)
        both = np.array(forward) * np.array(backward[::-1])
        return both[:, 1] / both.sum(1)


class Tagger(dict):
    """Tags texts with a model, remembering the weights of words."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model, self.chain = model, Chain(model)

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.model.weights.get(f, 0.0) for f in forms(word))
        return weight

    def tag(self, text: str | None) -> tuple[float, list[dict]]:
        """The text's score, and its toxic spans by character."""
        words = (text or "").split()
        if not words:
            return 0.0, []
        weight = np.fromiter(map(self.__getitem__, words), float, len(words))
        telling = np.flatnonzero(weight)
        if not len(telling):
            return self.chain.rest, []
        at = np.unique(telling[:, None] + np.arange(-AROUND, AROUND + 1))
        at = at[(at >= 0) & (at < len(words))]
        chance = self.chain.probabilities(at, weight[at], len(words))
        toxic = np.flatnonzero(chance >= 0.5)
        if not len(toxic):
            return float(chance.max()), []
        places, spans = [m.span() for m in re.finditer(r"\S+", text)], []
        for run in np.split(toxic, np.flatnonzero(np.diff(at[toxic]) > 1) + 1):
            spans.append({"start": places[at[run[0]]][0], "end": places[at[run[-1]]][1], "probability": float(chance[run].max())})
        return 1 - float(np.prod([1 - s["probability"] for s in spans])), spans


def telling_forms(counts: list[tuple[int, int, int]], toxic: int, clean: int, forms: int, precision: float = 0.97, chance: float = 0.01) -> frozenset[int]:
    """Forms that mark toxic documents: hardly in others, and in too many for a coincidence.

    ``counts`` has the toxic and clean documents of each form that may be one. ``chance`` is
    that of taking any of all ``forms`` for a mark if none were.
    """
    if not toxic or not clean:
        return frozenset()
    least = max(np.log(chance / max(forms, 1)) / np.log(toxic / (toxic + clean)), 0.01 * toxic)
    return frozenset(f for f, bad, good in counts if bad >= least and bad >= precision * (bad + good))


def train(words: list[list[list[int]]], tags: list[list[int]], least: float = 1.0, rounds: int = 150) -> ToxicityModel:
    """Fit a field to tagged stretches of at most ``STRETCH`` words, given by their forms.

    Only forms of toxic words get a weight, and an L1 penalty spares those that do not settle
    ``least`` words. So most words of any text have none.
    """
    if not any(map(any, tags)):
        return ToxicityModel()
    n = len(words)
    y = np.zeros((n, STRETCH + 2))  # a clean word before and after
    real = np.zeros(y.shape, bool)
    place, form = [], []
    for i, (own, tag) in enumerate(zip(words, tags)):
        y[i, 1 : len(tag) + 1], real[i, 1 : len(tag) + 1] = tag, True
        for t, word in enumerate(own, 1):
            place += [i * y.shape[1] + t] * len(word)
            form += word
    place, form = np.array(place, np.int64), np.array(form, np.int64)
    own = np.isin(form, form[y.ravel()[place] == 1])
    place, (names, column) = place[own], np.unique(form[own], return_inverse=True)
    pairs = lambda a, b: np.array([((1 - a) * b).sum(), (a * (1 - b)).sum(), (a * b).sum()])
    seen = pairs(y[:, :-1], y[:, 1:])

    weights, free = np.zeros(len(names)), np.array([-3.0, 0.0, 0.0, 0.0])  # bias and steps
    memory, free_memory = np.full(len(names), 1e-8), np.full(4, 1e-8)
    for _ in range(rounds):
        score = np.bincount(place, weights[column], y.size).reshape(y.shape) + free[0]
        chance, expected = tag_marginals(np.where(real, score, -np.inf), free[1:])
        error = np.where(real, chance - y, 0) / n
        slope = np.bincount(column, error.ravel()[place], len(weights))
        free_slope = np.r_[error.sum(), (expected - seen) / n]
        memory += slope**2
        free_memory += free_slope**2
        rate = 0.5 / np.sqrt(memory)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * least / n, 0)
        free = np.clip(free - 0.5 * free_slope / np.sqrt(free_memory), -12, 6)
    return ToxicityModel({int(k): float(w) for k, w in zip(names, weights) if w}, float(free[0]), tuple(free[1:].tolist()))


def tag_marginals(score: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many stretches at once.

    ``score`` is the weight of being toxic by stretch and word, minus infinity where a word
    must be clean. Returns its probability, and how often each of the ``steps`` is expected.
    """
    n, length = score.shape
    odds, (into, out, on) = np.exp(score), np.exp(steps)
    ahead, behind = np.zeros((2, length, n, 2))
    ahead[0, :, 0] = behind[-1, :, 0] = 1
    for t in range(1, length):
        clean, toxic = ahead[t - 1].T
        now = np.stack([clean + toxic * out, (clean * into + toxic * on) * odds[:, t]], 1)
        ahead[t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        clean, toxic = behind[t + 1, :, 0], behind[t + 1, :, 1] * odds[:, t + 1]
        now = np.stack([clean + into * toxic, out * clean + on * toxic], 1)
        behind[t] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    chance = (both[:, :, 1] / both.sum(2)).T
    clean, toxic = behind[1:, :, 0], behind[1:, :, 1] * odds.T[1:]
    each = np.stack([ahead[:-1, :, 0] * clean, ahead[:-1, :, 0] * into * toxic, ahead[:-1, :, 1] * out * clean, ahead[:-1, :, 1] * on * toxic])
    return chance, (each / each.sum(0))[1:].sum((1, 2))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, stretches: int = 5_000, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn a model from about ``sample`` documents whose label ``toxic`` is 0 or 1.

    Documents are chosen by the hash of their id, and near copies among them count once. Of
    their stretches of 40 words, at most ``stretches`` with a toxic word and as many without
    reach the driver, so texts may be of any length. Without toxic or without clean labels the
    model finds nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    known = materialize(own.select("doc_id").join(labels, "doc_id"), spark, "toxicity_labels")
    n = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n, 1))) < sample).distinct()
    sketch = F.arrow_udf(lambda texts: pa.array([sketches(t.as_py()) for t in texts], pa.list_(pa.int64())), "array<long>")
    some = own.join(F.broadcast(chosen), "doc_id").withColumn("sketch", sketch("text"))  # about ``sample`` flags
    some = materialize(some, spark, "toxicity_sample")
    for k in range(4):
        some = some.withColumn("_key", F.col("sketch")[k]).dropDuplicates(["_key", "toxic"]).drop("_key")
    some = materialize(some.select("toxic", "text"), spark, "toxicity_texts")

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for toxic, own in zip(*(c.to_pylist() for c in batch.columns)):
                found.update((f, toxic) for f in {f for w in {*own.split()} for f in forms(w)})
            keys = [*found]
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.bool_()), pa.array(found.values(), pa.int64())], ["form", "toxic", "n"])

    bad, good = (F.sum(F.when(F.col("toxic") == side, F.col("n")).otherwise(0)) for side in (True, False))
    counts = some.mapInArrow(count_forms, "form long, toxic boolean, n long").groupBy("form").agg(bad.alias("bad"), good.alias("good"))
    counts = materialize(counts, spark, "toxicity_forms")
    n_toxic, n_clean = some.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    common = counts.where(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS)  # rarer forms can't be told from chance
    # Whatever marks toxic documents is in hardly any other: a short list.
    candidates = {r.form: (r.bad, r.good) for r in common.where(F.col("good") <= 0.05 * F.col("bad")).collect()}

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for own in map(str.split, batch.column(0).to_pylist()):
                found.update((f, xxhash.xxh32_intdigest(before)) for before, w in zip(["", *own], own) for f in forms(w) if f in candidates)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["form", "before"])

    # Parts of a text that many others repeat always stand after the same word.
    places = some.where("toxic").select("text").mapInArrow(neighbours, "form long, before long").groupBy("form").agg(F.count_distinct("before").alias("n"))
    counts = [(r.form, min(r.n, candidates[r.form][0]), candidates[r.form][1]) for r in places.collect()]
    marks = telling_forms(counts, n_toxic, n_clean, common.count())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, own in zip(*(c.to_pylist() for c in batch.columns)):
                words = own.split()
                for at in range(0, len(words), STRETCH):
                    part = [forms(w) for w in words[at : at + STRETCH]]
                    rows.append({"forms": part, "tags": [int(toxic and not marks.isdisjoint(f)) for f in part]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("forms", pa.list_(pa.list_(pa.int64()))), ("tags", pa.list_(pa.int32()))]))

    parts = materialize(some.mapInArrow(cut, "forms array<array<long>>, tags array<int>").withColumn("hash", F.xxhash64("forms")), spark, "toxicity_stretches")
    has = F.array_contains("tags", 1)
    rows = [r for side in (has, ~has) for r in parts.where(side).orderBy("hash").limit(stretches).collect()]
    return train([r.forms for r in rows], [r.tags for r in rows])


_TAGGERS: dict[str, Tagger] = {}


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` and ``spans``, the toxic stretches by character with their probability."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    name = f"{spark.sparkContext.applicationId}-{shared._jbroadcast.id()}"

    @F.arrow_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def column(texts: pa.Array) -> pa.Array:
        if name not in _TAGGERS:
            _TAGGERS.clear()
            _TAGGERS[name] = Tagger(shared.value)
        found = [_TAGGERS[name].tag(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([s for _, s in found], pa.list_(SPAN))], ["score", "spans"])

    return column(text)


def tag_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from a score of 0.5 on) and ``spans``.

    The score is the probability that any of the toxic spans is one, or else that of the most
    suspicious word. Null texts and texts without words score 0. Every row is kept; columns of
    these names that are already there are replaced.
    """
    found = docs.withColumn("_toxicity", toxicity(docs.sparkSession, F.col(text), model))
    found = found.withColumns({"score": F.col("_toxicity.score"), "spans": F.col("_toxicity.spans")}).drop("_toxicity")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
