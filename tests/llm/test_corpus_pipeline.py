"""The corpus pipeline on a small table: what each stage drops, and what it keeps."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_each_stage_drops_its_own(spark, tmp_path):
    draw = random.Random(8)
    common = "the of and to in that is was for with".split()
    invented = ["".join(draw.choices("aeioulnrstkm", k=7)) for _ in range(5000)]
    prose = lambda n=80: " ".join(draw.choice(common if draw.random() < 0.4 else invented) for _ in range(n))
    # Made up: good documents, then junk, a near copy, a leak, a text without letters and none.
    texts = [prose() for _ in range(200)]
    item = prose(20)
    texts += [prose().upper() for _ in range(20)] + [texts[5] + " the", f"{prose()} {item} {prose()}", "1 2 3", None]
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 220, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = left.columns
    for name, stage in STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == columns
        left = spark.createDataFrame(left.collect(), left.schema)
        kept[name] = {r.doc_id for r in left.collect()}
    everything = set(range(len(texts)))
    assert everything - kept["language"] == {222, 223}
    assert kept["language"] - kept["quality"] == set(range(200, 220))
    assert kept["quality"] - kept["near_duplicates"] == {220}
    assert kept["near_duplicates"] - kept["decontamination"] == {221}
    mixed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= kept["decontamination"] and all(1 <= r.copies <= 3 for r in mixed)
