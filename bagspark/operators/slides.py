"""Slide operators: catalogue slide files, read header properties, derive geometry.

Slide files are classified by suffix, ignoring case. The slide id is the file name
without folders and without the whole image suffix; dots inside ids are kept
(``RX-01-00012.A1.svs`` is slide ``RX-01-00012.A1``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions import file_name, parse_decimal, parse_number, round_half_up

MPP_KEY = "openslide.mpp-x"
POWER_KEY = "openslide.objective-power"

#: Slide image suffixes read as slides (case ignored); OME-TIFF needs both parts.
SLIDE_SUFFIX = r"(?i)^(.*?)(\.ome\.tiff?|\.svs|\.tiff?|\.png)$"
#: Suffixes that name a slide file when reconciling ids across sources.
SLIDE_STEM_SUFFIX = r"(?i)^(.*?)(\.ome\.tiff?|\.svs|\.tiff?|\.png|\.ndpi)$"

#: Resolution presets: name, tile size in pixels, magnification, default microns per pixel.
PRESETS = [
    ("Ultra_Low", 2000, "5x", 2.0),
    ("Low", 1000, "10x", 1.0),
    ("High", 299, "20x", 0.5),
    ("Ultra", 224, "40x", 0.25),
]


def slide_catalog(files: DataFrame) -> DataFrame:
    """Slide files with slide id, format and whether PNG conversion is needed.

    Only non-empty files with a slide suffix are kept. ``any_png`` is true on every row
    when at least one slide is a PNG; it is a scalar subquery, not a global window.
    """
    name = file_name(F.col("path"))
    slides = files.where(F.col("length") > 0).withColumn("_name", name).where(
        F.col("_name").rlike(SLIDE_SUFFIX)
    )
    suffix = F.lower(F.regexp_extract("_name", SLIDE_SUFFIX, 2))
    fmt = (
        F.when(suffix.startswith(".ome."), "ome_tiff")
        .when(suffix == ".png", "png")
        .when(suffix.isin(".tif", ".tiff"), "tiff")
        .otherwise("svs")
    )
    out = slides.select(
        "path",
        F.regexp_extract("_name", SLIDE_SUFFIX, 1).alias("slide"),
        fmt.alias("format"),
        "length",
    ).withColumn("needs_conversion", F.col("format") == "png")
    any_png = out.select(F.coalesce(F.bool_or("needs_conversion"), F.lit(False))).scalar()
    return out.withColumn("any_png", any_png)


def slide_stems(files: DataFrame) -> DataFrame:
    """path, slide, length for files named like slides (NDPI included)."""
    name = file_name(F.col("path"))
    return (
        files.withColumn("_name", name)
        .where(F.col("_name").rlike(SLIDE_STEM_SUFFIX))
        .select("path", F.regexp_extract("_name", SLIDE_STEM_SUFFIX, 1).alias("slide"), "length")
    )


def mpp_of(properties) -> F.Column:
    return parse_decimal(F.try_element_at(properties, F.lit(MPP_KEY)))


def slide_properties(headers: DataFrame) -> DataFrame:
    """Header properties per slide file with microns per pixel parsed (null if unusable)."""
    props = F.col("properties")
    return headers.select(
        "path",
        "slide",
        mpp_of(props).alias("mpp"),
        F.try_element_at(props, F.lit(POWER_KEY)).alias("objective_power"),
        F.when(props.isNotNull(), F.size(props)).cast("int").alias("n_properties"),
    )


def magnification_of(properties) -> F.Column:
    """Objective power if present and non-empty, else 10 / mpp, else null (mpp 0 too)."""
    power = F.try_element_at(properties, F.lit(POWER_KEY))
    mpp = mpp_of(properties)
    has_power = power.isNotNull() & (F.trim(power) != "")
    return F.when(has_power, parse_number(power)).otherwise(
        F.when(mpp != 0, F.lit(10.0) / mpp)
    )


def slide_magnification(headers: DataFrame) -> DataFrame:
    """path, slide, magnification for every header row."""
    return headers.select("path", "slide", magnification_of(F.col("properties")).alias("magnification"))


def average_mpp(headers: DataFrame, digits: int = 2) -> DataFrame:
    """The cohort's mean MPP, skipping null and zero, rounded half up; one row."""
    mpp = F.nullif(mpp_of(F.col("properties")), F.lit(0.0))
    raw = headers.agg(F.avg(mpp).alias("raw_mpp"), F.count(mpp).alias("n"))
    return raw.select(round_half_up(F.col("raw_mpp"), digits).alias("avg_mpp"), "raw_mpp", "n")


def lowest_magnification(headers: DataFrame) -> DataFrame:
    """The lowest known magnification in the cohort and how many slides have one."""
    mag = magnification_of(F.col("properties"))
    return headers.agg(F.min(mag).alias("lowest"), F.count(mag).alias("n"))


def presets_frame(spark: SparkSession) -> DataFrame:
    """The four resolution presets as a small fixed table."""
    return spark.createDataFrame(
        PRESETS, "preset string, tile_px int, magnification string, default_mpp double"
    )


def tile_geometry(spark: SparkSession, headers: DataFrame | None) -> DataFrame:
    """Per preset: tile pixels, magnification, the MPP used and ``tile_um``.

    The MPP is the cohort average when the cohort has one, else the preset's default.
    """
    presets = presets_frame(spark)
    if headers is None:
        cohort = F.lit(None).cast("double")
    else:
        cohort = average_mpp(headers).select("avg_mpp").scalar()
    mpp = F.coalesce(cohort, F.col("default_mpp"))
    return presets.select(
        "preset",
        "tile_px",
        "magnification",
        mpp.alias("mpp"),
        F.floor(F.col("tile_px") * mpp).cast("int").alias("tile_um"),
    )


def slide_reconcile(
    labels: DataFrame, files: DataFrame, headers: DataFrame, features: DataFrame
) -> DataFrame:
    """One inventory row per slide id found in any source.

    has_label: a row with a non-null label; has_file: a non-empty slide file; has_header:
    a readable header; n_bags: distinct presets with feature vectors. Each source is
    reduced to one row per slide before the full outer joins.
    """
    lab = (
        labels.where(F.col("slide").isNotNull())
        .groupBy("slide")
        .agg(F.bool_or(F.col("label").isNotNull()).alias("has_label"))
    )
    fil = slide_stems(files).groupBy("slide").agg(F.bool_or(F.col("length") > 0).alias("has_file"))
    hdr = headers.groupBy("slide").agg(F.bool_or(F.col("properties").isNotNull()).alias("has_header"))
    bag = features.groupBy("slide").agg(F.count_distinct("preset").alias("n_bags"))
    joined = lab.join(fil, "slide", "full").join(hdr, "slide", "full").join(bag, "slide", "full")
    return joined.select(
        "slide",
        F.coalesce("has_label", F.lit(False)).alias("has_label"),
        F.coalesce("has_file", F.lit(False)).alias("has_file"),
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        F.coalesce("n_bags", F.lit(0)).cast("long").alias("n_bags"),
    )
