"""Read and write label tables (CSV or Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagspark.operators.annotations import REQUIRED_COLUMNS, check_columns


def read_annotations(
    spark: SparkSession,
    path: str,
    slide_col: str | None = None,
    required: tuple[str, ...] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Load a label table and fail naming every missing required column.

    CSV is read with a header and no type inference, so ids keep leading zeros. Any
    other suffix is read as Parquet. ``slide_col`` is required only when named.
    """
    if path.lower().endswith(".csv"):
        df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    else:
        df = spark.read.parquet(path)
    return annotations_checked(df, slide_col, required)


def annotations_checked(
    df: DataFrame, slide_col: str | None = None, required: tuple[str, ...] = REQUIRED_COLUMNS
) -> DataFrame:
    """``df`` unchanged when its required columns are present."""
    return check_columns(df, list(required) + ([slide_col] if slide_col else []))


def write_annotations(df: DataFrame, path: str) -> str:
    """Write a cleaned label table: CSV when ``path`` ends in .csv, else Parquet."""
    if path.lower().endswith(".csv"):
        df.write.mode("overwrite").option("header", "true").csv(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path
