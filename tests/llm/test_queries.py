"""Which rows the corpus jobs learn from, and that they score every document once."""

from __future__ import annotations

import zlib

import pytest

from bagspark.llm import queries


@pytest.mark.parametrize(
    "job,parts,held", [(queries.document_likelihood, 10, 0), (queries.document_languages, 3, 1), (queries.document_toxicity, 5, 0)]
)
def test_held_out_rows_are_told_by_their_id(spark, data_dir, job, parts, held):
    folder = f"{data_dir}/sf0.001"
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    got = [(r.doc_id, r.held_out) for r in job(spark, folder).select("doc_id", "held_out").collect()]
    assert sorted(got) == sorted((i, zlib.crc32(str(i).encode()) % parts == held) for i in ids)
