"""Jobs over the annotation table: read, clean, encode, validate and split the cohort.

Each job takes a Spark session and a project root holding the Parquet tables, and
returns a DataFrame. Jobs that must leave a file behind write it under the shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.operators import annotations as ann
from bagspark.operators import splits
from bagspark.session import run_dir
from bagspark.sources.annotations import annotations_checked, write_annotations
from bagspark.sources.catalog import read_table
from bagspark.sources.split_files import write_split_file

ANNOTATION_COLUMNS = ["patient", "slide", "label", "site", "stage", "received_at"]


def cohort(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cohort_labels")


def read_annotations_job(spark: SparkSession, root: str) -> DataFrame:
    """The label table as received, after checking patient and label are present."""
    return annotations_checked(cohort(spark, root)).select(*ANNOTATION_COLUMNS)


def normalize_annotations_job(spark: SparkSession, root: str) -> DataFrame:
    """Rename to patient, slide and label, write the result and read it back."""
    df = ann.normalize_annotations(cohort(spark, root), "patient", "label", "slide")
    out = write_annotations(df.select(*ANNOTATION_COLUMNS), run_dir(spark, "annotations") + "/annotations.parquet")
    return spark.read.parquet(out)


def ingest_annotations_job(spark: SparkSession, root: str) -> DataFrame:
    """Check, normalise and deduplicate the label table, then write the cleaned copy."""
    raw = annotations_checked(cohort(spark, root))
    clean = ann.current_annotations(ann.normalize_annotations(raw, "patient", "label", "slide"))
    out = write_annotations(clean.select(*ANNOTATION_COLUMNS), run_dir(spark, "ingest") + "/annotations.parquet")
    return spark.read.parquet(out)


def filter_labels_job(spark: SparkSession, root: str, labels=("ADC", "SCC")) -> DataFrame:
    return ann.filter_labels(cohort(spark, root), list(labels)).select(*ANNOTATION_COLUMNS)


def distinct_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return ann.distinct_labels(cohort(spark, root))


def distinct_slides_job(spark: SparkSession, root: str) -> DataFrame:
    return ann.distinct_slides(cohort(spark, root))


def encode_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return ann.encode_labels(cohort(spark, root))


def label_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Problem rows of the label table, also written apart as a quarantine table."""
    bad = ann.label_conflicts(cohort(spark, root))
    path = run_dir(spark, "label_conflicts")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    return splits.stratified_split(cohort(spark, root))


def three_way_split_job(spark: SparkSession, root: str) -> DataFrame:
    return splits.three_way_split(cohort(spark, root))


def kfold_split_job(spark: SparkSession, root: str) -> DataFrame:
    return splits.kfold_split(cohort(spark, root), k=3)


def cohort_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return splits.cohort_summary(cohort(spark, root))


def create_split_run(
    spark: SparkSession, root: str, split_path: str | None = None, read_only: bool = True
) -> DataFrame:
    """Split command: write a patient-level train/validation split file.

    An existing file is kept when ``read_only``; the returned rows are
    (slide, patient, split) for every listed slide.
    """
    labels = cohort(spark, root)
    assigned = splits.slide_split(labels)
    path = split_path or run_dir(spark, "split") + "/split.json"
    listed = write_split_file(spark, assigned.select("slide", "split"), path, read_only=read_only)
    return listed.join(splits.slide_owners(labels), "slide", "left").select("slide", "patient", "split")


def split_file_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the split file, then call again read-only: the file is kept and read back."""
    labels = cohort(spark, root)
    path = run_dir(spark, "split_file") + "/split.json"
    write_split_file(spark, splits.slide_split(labels).select("slide", "split"), path)
    return write_split_file(spark, splits.slide_split(labels).select("slide", "split"), path, read_only=True)


def num_labelled_slides(labels: DataFrame):
    """Distinct labelled slides as a scalar subquery column."""
    return ann.usable_annotations(labels).select(F.count_distinct("slide")).scalar()
