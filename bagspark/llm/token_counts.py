"""Count the tokens of texts under a published byte-pair vocabulary, without making ids.

The vocabulary is a ``tokenizers`` JSON file with word ends. Its own rules normalise texts
and cut them into words; each word's bytes are merged pair by pair, and the words' token
counts add up. No token spans white space, so every stretch between white space has
a count of its own, which tasks remember.
"""

from __future__ import annotations

import heapq
import json

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bagspark.session import ship_package

#: Word counts a worker remembers; the memory is emptied when it is full.
REMEMBERED = 400_000

#: Characters that Python's ``split`` takes for white space and the vocabulary does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def merges_needed(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many adjacent pairs byte-pair merging joins in one word.

    A heap holds the adjacent pairs by rank and then position; links to the left and
    right neighbour keep the word's remaining symbols in order. The best pair is popped
    again and again; entries whose symbols have changed meanwhile are skipped.
    """
    n = len(symbols)
    right = list(range(1, n + 1))
    left = list(range(-1, n - 1))
    symbols = [*symbols]
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merged = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = right[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue
        merged += 1
        symbols[i] += symbols[j]
        symbols[j] = ""
        right[i] = k = right[j]
        if k < n:
            left[k] = i
            pair = (symbols[i], symbols[k])
            if (rank := ranks.get(pair)) is not None:
                heapq.heappush(heap, (rank, i, pair))
        if (h := left[i]) >= 0:
            pair = (symbols[h], symbols[i])
            if (rank := ranks.get(pair)) is not None:
                heapq.heappush(heap, (rank, h, pair))
    return merged


class TokenCounter(dict):
    """Token counts by stretch of text between white space, worked out when first asked for."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.words: dict[str, int] = {}
        library = Tokenizer.from_str(vocabulary)
        self.normalizer, self.cutter = library.normalizer, library.pre_tokenizer
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, stretch: str) -> int:
        parts = [stretch] if self.special is None else self.special.split(stretch)
        n = len(parts) - 1  # a special string is one token wherever it stands
        for part in filter(None, parts):
            n += sum(self.word(word) for word, _ in self.cutter.pre_tokenize_str(self.normalizer.normalize_str(part)))
        if len(self) >= REMEMBERED:
            self.clear()
        self[stretch] = n
        return n

    def word(self, word: str) -> int:
        """The tokens of a word, whose bytes are given as one printable character each."""
        n = self.words.get(word)
        if n is None:
            symbols = [*word]
            symbols[-1] += self.word_end
            n = len(symbols) - merges_needed(symbols, self.ranks)
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        stretches = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        return sum(map(self.__getitem__, stretches))


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(shared) -> TokenCounter:
    """This worker's counter for a broadcast vocabulary, kept from task to task."""
    key = hash(shared.value)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(shared.value)
    return _COUNTERS[key]


def token_count(spark: SparkSession, text: Column, vocabulary_file: str) -> Column:
    """The number of tokens of ``text``; null and empty texts have none.

    ``vocabulary_file`` is read here and sent to the tasks; it is a few megabytes for any
    corpus.
    """
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every row is kept, repeated ones too. Null texts count as empty: no bytes, no tokens.
    Columns of these three names that are already there are replaced.
    """
    n_bytes = F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long")
    counted = docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count(docs.sparkSession, F.col(text), vocabulary_file)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
