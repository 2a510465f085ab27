"""Mix document sources to target shares of words, drawing better documents first.

Each source gets a target number of words by weight. A source whose target exceeds its size
is repeated whole; what is left over is filled by weighted sampling without replacement
(Efraimidis and Spirakis): every document draws an exponential key, shortened by its quality
weight, and the documents with the smallest keys are taken until the words run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bagspark.session import materialize

#: Most times that a source may be repeated.
MOST_REPEATS = 3

#: Key intervals per doubling of the key; an interval holds at most 0.1% of a source.
INTERVALS = 256


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of letters and spaces in the text, 0.05 at least."""
    marks = F.char_length(F.regexp_replace(text, r"[\p{L} \n]+", ""))
    return F.greatest(F.coalesce(1 - marks / F.greatest(F.char_length(text), F.lit(1)), F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, pattern: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``; one row per source) with each source's ``target``.

    Sources in code point order, null last, weigh ``pattern`` over and over. They share the
    words of all sources by weight, but none gets more than ``most`` times its size; the
    excess is shared among the others again.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, pattern))
    weighed = sizes.withColumns({"weight": F.get(weights, F.pmod(place, F.lit(len(pattern)))), "most": most * F.col("source_size")})
    weighed = materialize(weighed, sizes.sparkSession, "source_weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:  # every round fills at least one source more
        over = F.col("weight") * F.lit(level) >= F.col("most")
        now = weighed.agg(F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight"))), F.count(F.when(over, 1))).first()
        if now[2] == full or not now[1]:
            break
        full, level = now[2], (total - (now[0] or 0)) / now[1]
    return weighed.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), F.col("most")).cast("double")).drop("weight", "most")


def mix_sources(docs: DataFrame, quality: Column, pattern: tuple[int, ...] = (1, 2, 3), seed: int = 17, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with how many words of every document the mix takes.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (``size`` times
    ``copies``); columns of these names that are already there are replaced. ``quality`` is a
    positive weight. Whole documents are taken; a source ends within half a document of its
    target. A null source is a source like any other, and empty texts have size 0. Keys
    depend on the id, the text and ``seed`` only, so reruns agree; rows that repeat both are
    taken together.

    No source is sorted whole: words are summed by key interval, and only the one interval
    in which a source's words run out is put in order.
    """
    spark = docs.sparkSession
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    keyed = docs.drop("source_size", "target", "copies", "taken").withColumns({"size": word_count(F.col(text)), "_key": -F.log(chance) / F.greatest(quality, F.lit(1e-6))})
    keyed = keyed.withColumn("_interval", F.floor(F.log2("_key") * INTERVALS))
    sized = keyed.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), "size", F.col("_key").alias("key"), F.col("_interval").alias("interval"))
    sized = materialize(sized, spark, "source_sizes")
    intervals = materialize(sized.groupBy("source", "interval").agg(F.sum("size").alias("words")), spark, "source_intervals")
    targets = source_targets(intervals.groupBy("source").agg(F.sum("words").alias("source_size")), pattern)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", whole).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = materialize(targets, spark, "source_targets")

    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = targets.select(F.col("source").alias("of"), "rest")
    last = intervals.withColumn("before", before).join(rest, F.col("source").eqNullSafe(F.col("of"))).where("before < rest and before + words >= rest")
    last = last.select("of", F.col("interval").alias("last"), "before", "rest")
    edge = sized.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("interval") == F.col("last")))
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    inside = edge.withColumn("upto", F.col("before") + upto).where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
    cuts = inside.groupBy("of").agg(F.max("key").alias("cut"))
    cuts = last.join(cuts.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of")), "left").select("of", "last", "cut")
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in ("source", "epochs", "last", "cut")], "source_size", "target")
    plan = materialize(plan, spark, "source_plan")  # Spark then knows its size, a row per source

    drawn = (F.col("_interval") < F.col("_last")) | ((F.col("_interval") == F.col("_last")) & (F.col("_key") <= F.col("_cut")))
    copies = (F.col("_epochs") + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int")
    mixed = keyed.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn("copies", copies)
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).drop("_source", "_epochs", "_last", "_cut", "_key", "_interval")
