"""Annotation operators: normalise, filter and encode the label table.

An annotation row says which patient a slide belongs to and what the label is. The
table arrives dirty: repeated rows, later corrections, null slides or labels and slides
listed under two patients. Labels are compared exactly, case and spaces included.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("patient", "label")


class MissingColumnsError(ValueError):
    """Raised when a label table lacks required columns; ``missing`` names them all."""

    def __init__(self, missing: set[str]):
        self.missing = set(missing)
        super().__init__(f"missing required columns: {sorted(self.missing)}")


def missing_columns(df: DataFrame, required: Iterable[str]) -> set[str]:
    """The set of ``required`` column names that ``df`` lacks."""
    return set(required) - set(df.columns)


def check_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing column."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def normalize_annotations(
    df: DataFrame,
    patient_col: str = "patient",
    label_col: str = "label",
    slide_col: str | None = None,
) -> DataFrame:
    """Rename to ``patient``, ``slide`` and ``label`` and keep every other column.

    The slide is the named column, else an existing ``slide`` column, else the patient.
    The three key columns become strings, so ids such as ``001`` keep their zeros.
    """
    required = [patient_col, label_col] + ([slide_col] if slide_col else [])
    check_columns(df, required)
    if slide_col is None and "slide" in df.columns:
        slide_col = "slide"
    slide = F.col(slide_col) if slide_col else F.col(patient_col)
    used = {patient_col, label_col} | ({slide_col} if slide_col else set())
    rest = [c for c in df.columns if c not in used and c not in ("patient", "slide", "label")]
    return df.select(
        F.col(patient_col).cast("string").alias("patient"),
        slide.cast("string").alias("slide"),
        F.col(label_col).cast("string").alias("label"),
        *rest,
    )


def filter_labels(df: DataFrame, labels: Sequence[str] | dict | None) -> DataFrame:
    """Keep rows whose label equals a listed value; an empty list keeps every row.

    A dict keeps rows whose label is one of its values.
    """
    if isinstance(labels, dict):
        labels = list(labels.values())
    if not labels:
        return df
    return df.where(F.col("label").isin(list(labels)))


def distinct_labels(df: DataFrame) -> DataFrame:
    """Distinct non-null labels as strings."""
    return df.where(F.col("label").isNotNull()).select(F.col("label").cast("string")).distinct()


def distinct_slides(df: DataFrame) -> DataFrame:
    """Distinct non-null slide ids as strings."""
    return df.where(F.col("slide").isNotNull()).select(F.col("slide").cast("string")).distinct()


def encode_labels(df: DataFrame) -> DataFrame:
    """Number the distinct labels 0, 1, 2, ... in sorted order: the label map.

    Labels sort numerically when every one parses as a number, else in binary string
    order. The ordering window runs over the distinct labels only, whose count is the
    number of classes.
    """
    labels = distinct_labels(df).withColumn("_num", F.col("label").try_cast("double"))
    all_numeric = labels.select(F.coalesce(F.bool_and(F.col("_num").isNotNull()), F.lit(False))).scalar()
    order = Window.orderBy(F.when(all_numeric, F.col("_num")).asc_nulls_last(), F.col("label"))
    return labels.select(
        "label",
        (F.row_number().over(order) - 1).cast("int").alias("class_idx"),
    ).withColumn("code", F.col("class_idx").cast("double"))


def usable_annotations(df: DataFrame) -> DataFrame:
    """Rows with both a slide and a label."""
    return df.where(F.col("slide").isNotNull() & F.col("label").isNotNull())


def slide_labels(df: DataFrame) -> DataFrame:
    """One label per slide: that of its latest-received row with a slide and a label.

    Ties in ``received_at`` go to the smallest label. The window is keyed by slide, so
    no group is larger than the rows sent for one slide.
    """
    w = Window.partitionBy("slide").orderBy(F.col("received_at").desc(), F.col("label").asc())
    return (
        usable_annotations(df)
        .select("slide", "label", "received_at")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("slide", "label")
    )


def current_annotations(df: DataFrame) -> DataFrame:
    """Clean annotations: one current row per (patient, slide).

    A null slide takes the patient as slide. Per (patient, slide) the latest
    ``received_at`` wins, ties to the smallest label with nulls last, so exact repeated
    rows collapse to one. Rows with a null label are kept.
    """
    filled = df.withColumn("slide", F.coalesce(F.col("slide"), F.col("patient")))
    w = Window.partitionBy("patient", "slide").orderBy(
        F.col("received_at").desc(), F.col("label").asc_nulls_last()
    )
    return filled.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def label_conflicts(df: DataFrame) -> DataFrame:
    """Annotation rows that cannot be used as they stand, one row per problem.

    ``null_slide`` is reported per patient with a null-slide row. A listed slide is
    reported with the first problem that applies: ``no_label`` (all its labels null),
    ``many_patients`` (listed by several patients) or ``label_changed`` (its non-null
    labels differ). ``patient`` is the smallest patient listing the slide.
    """
    null_slide = (
        df.where(F.col("slide").isNull())
        .groupBy("patient")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(None).cast("string").alias("slide"),
            "patient",
            F.lit("null_slide").alias("problem"),
            "n_rows",
        )
    )
    per_slide = (
        df.where(F.col("slide").isNotNull())
        .groupBy("slide")
        .agg(
            F.min("patient").alias("patient"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("label").alias("_n_labelled"),
            F.count_distinct("patient").alias("_n_patients"),
            F.count_distinct("label").alias("_n_labels"),
        )
        .withColumn(
            "problem",
            F.when(F.col("_n_labelled") == 0, "no_label")
            .when(F.col("_n_patients") > 1, "many_patients")
            .when(F.col("_n_labels") > 1, "label_changed"),
        )
        .where(F.col("problem").isNotNull())
        .select("slide", "patient", "problem", "n_rows")
    )
    return per_slide.unionByName(null_slide)
