"""Jobs that apply the corpus operators to a folder of tables.

Each function takes a session and a folder with ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages`` as Parquet, and returns its result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.llm.decontaminate import contaminated
from bagspark.llm.html_extract import extract_text
from bagspark.llm.language_id import fit_languages, identify_languages, read_pieces
from bagspark.llm.lexical_search import rank_documents
from bagspark.llm.manifest import merkle_manifest
from bagspark.llm.ngram_lm import score_documents
from bagspark.llm.quality import classify_quality, fit_quality
from bagspark.llm.simhash import near_duplicates
from bagspark.llm.source_mixing import letter_share, mix_sources
from bagspark.llm.token_counts import count_tokens
from bagspark.llm.topk_search import top_k
from bagspark.llm.toxicity import fit_toxicity, tag_toxicity


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def remainder(doc_id: str, n: int) -> Column:
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``n``."""
    return F.crc32(F.col(doc_id).cast("string")) % n


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens does every document have, and which exceed a context of 2,048?"""
    counted = count_tokens(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How likely is every document under a model of nine tenths of them?"""
    held_out = F.coalesce(remainder("doc_id", 10) == 0, F.lit(False))
    scored = score_documents(read(spark, tables, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Which language is every document in, learned from two thirds of the labelled ones?"""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)))
    model = fit_languages(docs.where(~F.col("held_out")), read_pieces(tokenizer_file("piece_bpe_32k.model")))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain which benchmark items?"""
    return contaminated(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(read(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are fit for training?"""
    docs = read(spark, tables, "documents")
    return classify_quality(docs, fit_quality(docs, read(spark, tables, "labels"))).select("doc_id", "quality_score", "keep")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words does a mix of all sources take from every document?"""
    mixed = mix_sources(read(spark, tables, "documents"), letter_share(F.col("text")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near duplicates of each other?"""
    return near_duplicates(read(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic is every document, learned from four fifths of the labels?"""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    model = fit_toxicity(docs, read(spark, tables, "labels").where(~held_out))
    return tag_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Which ten documents share most with each benchmark item?"""
    return rank_documents(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Does the manifest of all documents notice a wrong length in one of seven?"""
    docs = read(spark, tables, "documents")
    tampered = F.when(remainder("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], now={"n_chars": tampered})
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
