"""The project catalog: one Parquet dataset per table under a project root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of a project root and what each holds.
TABLES = {
    "cohort_labels": "annotations as received: patient, slide, label, extra columns",
    "slide_files": "slide folder listing: path, length, modification_time",
    "slide_headers": "slide header properties: path, slide, properties map",
    "tile_files": "pretiled folder listing: path, length, modification_time",
    "tile_features": "tile feature vectors (the bags), one row per extraction",
    "tile_pixels": "decoded tiles as row-major RGB bytes",
    "model_outputs": "stored model predictions: model, slide, y_true, probs",
    "epoch_log": "training history per run and epoch",
    "model_files": "model folder listing: path, length, modification_time",
    "trial_folds": "parameter sweep results per fold",
    "model_tensors": "stored attention-model weights, row-major",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the project at ``root``."""
    return spark.read.parquet(table_path(root, name))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every file below ``folder`` as (path, length, modification_time).

    Uses the binaryFile source with the content column pruned, so no file is opened.
    The source skips empty files and names starting with ``_`` or ``.``.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
