"""Mixing sources to target weights without sorting documents.

Each source gets a budget of words.  Its documents are taken whole, all of them
as often as the budget covers the source fully, and for the rest those whose
hash lies below a threshold.  The threshold comes from a histogram of words by
source and hash bucket; only the bucket in which the budget runs out is counted
again in finer buckets.  A larger budget keeps every document of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.words import word_count
from marketframe.sources.storage import fresh_path, write_table

#: Bits of the hash that each of the two histograms tells apart.
BITS = 10
MOST_COPIES = 3
#: Sources up to which their plan is broadcast, so that documents need not be shuffled by source.
MOST_SOURCES = 100_000


def _bucket(level: int) -> Column:
    """The level-th group of BITS bits of the hash, from the top."""
    return F.shiftrightunsigned(F.shiftleft("hash", BITS * level), 64 - BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Words to take from every source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    in code point order, null last, get the ``weights`` in turn, and share the
    total by them.  No target exceeds three times its source; what is over is
    shared among the others by weight, until none exceeds.  The windows see one
    row per source.
    """
    ranked = sizes.withColumn("nr", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("nr") - 1, F.lit(len(weights))))
    weighted = ranked.withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    scarce_first = Window.orderBy(F.col("most") / F.col("weight"), "nr")
    before = scarce_first.rowsBetween(Window.unboundedPreceding, -1)
    after = scarce_first.rowsBetween(0, Window.unboundedFollowing)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = weighted.withColumn("share", share).withColumn("place", F.row_number().over(scarce_first))
    # the first source that its cap does not bind sets the words per weight of all such
    unbound = F.when(F.col("most") > F.col("share") * F.col("weight"), F.struct("place", "share"))
    level = F.min(unbound).over(everything)["share"]
    return shared.select("source", "source_size", F.coalesce(F.least("most", level * F.col("weight")), "most").alias("target"))


def _per_source(plan: DataFrame) -> DataFrame:
    """A table of one row per source, written, and broadcast in joins unless it is large."""
    plan = write_table(plan, fresh_path(plan.sparkSession, "sources"))
    return F.broadcast(plan) if plan.count() <= MOST_SOURCES else plan


def _with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on ``source``, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _cut(sums: DataFrame, *keep: str) -> DataFrame:
    """Per source, the first bucket that the budget ``rest`` does not cover whole."""
    upto = Window.partitionBy("source").orderBy("bucket")
    left = F.col("rest") - F.sum("words").over(upto)
    return (
        sums.withColumn("left", left)
        .where("left < 0")
        .groupBy("source", *keep)
        .agg(F.min(F.struct("bucket", (F.col("left") + F.col("words")).alias("rest"), "words")).alias("cut"))
    )


def sample_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``copies`` of every document, and the hash ``threshold`` below which one more is taken.

    ``sized`` has ``source``, ``size`` and ``hash``.  The bucket of the finer
    histogram in which the budget ends is taken if that comes nearer to it.
    """
    filled = F.col("source_size") > 0
    goals = targets.withColumn("copies", F.when(filled, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    goals = goals.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    first = sized.groupBy("source", _bucket(0).alias("bucket")).agg(F.sum("size").alias("words"))
    coarse = _cut(_with_source(first, goals.select("source", "rest"))).select(
        "source", F.col("cut.bucket").alias("high"), F.col("cut.rest").alias("rest")
    )
    inside = _with_source(sized, _per_source(coarse)).where(_bucket(0) == F.col("high"))
    second = inside.groupBy("source", "high", "rest", _bucket(1).alias("bucket")).agg(F.sum("size").alias("words"))
    fine = _cut(second, "high").select(
        F.col("source").alias("_source"),
        (F.shiftleft("high", BITS) + F.col("cut.bucket") + (2 * F.col("cut.rest") > F.col("cut.words")).cast("int")).alias("threshold"),
    )
    return goals.join(fine, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("hash"))


def _times() -> Column:
    """How often a document with ``hash`` is taken, by the plan of its source."""
    return F.col("copies") + (F.shiftrightunsigned("hash", 64 - 2 * BITS) < F.col("threshold")).cast("int")


def mix_report(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id``, ``size`` (words of the text, 0 if null),
    ``source_size``, ``target`` and ``taken`` (repeats counted), one row per row
    of ``docs``.  The choice depends on doc_id alone, so reruns agree; rows
    sharing a doc_id are taken together.
    """
    sized = write_table(_sized(docs), fresh_path(docs.sparkSession, "sizes"))
    plan = sample_thresholds(sized, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    return _with_source(sized, _per_source(plan)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it.

    Documents without words fill no budget; they come as often as their hash says.
    """
    sized = write_table(_sized(docs).drop("doc_id"), fresh_path(docs.sparkSession, "sizes"))
    plan = sample_thresholds(sized, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    plan = _per_source(plan.select(F.col("source").alias("_of"), "copies", "threshold"))
    hashed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id").alias("hash"))
    times = hashed.join(plan, F.col("doc.source").eqNullSafe(F.col("_of"))).withColumn("times", _times())
    return times.where("times > 0").select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def mix_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document when all sources are mixed by weights 1, 2, 3."""
    return mix_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
