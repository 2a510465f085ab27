"""Make a training corpus from raw documents, stage by stage.

Each stage takes what its predecessor kept and is written before the next one reads it, so a
failure costs one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.llm.decontaminate import leaks
from bagspark.llm.language_id import UNDETERMINED, fit_languages, language, read_pieces
from bagspark.llm.quality import fit_quality, quality_score
from bagspark.llm.queries import read, tokenizer_file
from bagspark.llm.simhash import near_duplicates
from bagspark.llm.source_mixing import letter_share, mix_sources
from bagspark.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, no letters, or an even doubt."""
    model = fit_languages(docs, read_pieces(tokenizer_file("piece_bpe_32k.model")))
    found = language(spark, F.col("text"), model)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= 0.5))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and abusive documents."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_score(spark, F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id stand for one document and stay or go together; so do rows
    without an id, which stay.
    """
    extra = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return docs.where(F.size(leaks(spark, F.col("text"), read(spark, sf_dir, "benchmark"))) == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with ``copies`` to train on of each."""
    return mix_sources(docs, letter_share(F.col("text"))).where(F.col("copies") > 0)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, f"corpus_{name}")
    return docs
