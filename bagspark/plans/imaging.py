"""Jobs over decoded tiles: tissue masks, stain normalisation and tile embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagspark.operators import imaging as IM
from bagspark.sources.catalog import read_table


def tissue_mask_job(spark: SparkSession, root: str) -> DataFrame:
    return IM.tissue_mask(read_table(spark, root, "tile_pixels"))


def normalize_stain_job(spark: SparkSession, root: str) -> DataFrame:
    """Masked Reinhard normalisation of every usable tile to the cohort's tissue colour."""
    return IM.normalize_stain(read_table(spark, root, "tile_pixels"))


def extract_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Embed every usable tile with the built-in colour and texture encoder."""
    return IM.extract_features(read_table(spark, root, "tile_pixels"))
