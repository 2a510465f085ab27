"""Split files: lists of slide ids under ``train`` and ``validation`` (or ``test``).

The file is JSON Lines. Each line holds one list for one side, e.g.
``{"train": ["s1", "s2", ...]}``; a large cohort is written as several lines per side,
each list bounded by ``chunk`` ids, so no single task or row holds the whole cohort.
Reading the file back yields one row per listed slide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bagspark.session import is_nonempty_dataset

SIDES = ("train", "validation", "test")
DEFAULT_CHUNK = 10_000


def write_split_file(
    spark: SparkSession,
    splits: DataFrame,
    path: str,
    read_only: bool = False,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Save (slide, split) as a split file and return what the file holds.

    With ``read_only`` an existing file is left unchanged and read instead.
    """
    if read_only and is_nonempty_dataset(spark, path):
        return read_split_file(spark, path)
    n = splits.count()
    n_chunks = max(1, -(-n // chunk))
    chunked = splits.withColumn("_chunk", F.pmod(F.xxhash64("slide"), F.lit(n_chunks)))
    lines = chunked.groupBy("split", "_chunk").agg(F.sort_array(F.collect_list("slide")).alias("slides"))
    sides = [s for s in SIDES]
    out = lines.select(
        *[F.when(F.col("split") == s, F.col("slides")).alias(s) for s in sides]
    )
    out.write.mode("overwrite").option("ignoreNullFields", "true").json(path)
    return read_split_file(spark, path)


def read_split_file(spark: SparkSession, path: str) -> DataFrame:
    """One (slide, split) row per listed slide."""
    schema = T.StructType([T.StructField(s, T.ArrayType(T.StringType())) for s in SIDES])
    raw = spark.read.schema(schema).json(path)
    long = raw.unpivot([], list(SIDES), "split", "slides").where(F.col("slides").isNotNull())
    return long.select(F.explode("slides").alias("slide"), "split")
