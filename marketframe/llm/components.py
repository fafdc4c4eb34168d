"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.sources.storage import fresh_path, write_table


def _low_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one root that hangs on nothing."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
        edges.select("v", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") == 1))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Gives every node of ``edges`` (u, v) the smallest node it is linked with.

    Returns ``node`` and ``root``; a root itself is not listed, nor are nodes
    without an edge to another node.  Each step hangs every node's larger
    neighbours, then its smaller ones, on its smallest neighbour, so the number
    of steps grows with the logarithm of the longest chain.  Steps are written
    to the checkpoint folder; none holds more edges than the input had.
    """
    spark = edges.sparkSession
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = write_table(edges, fresh_path(spark, "links"))
    while not _all_stars(edges):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _low_neighbour(both).withColumn("low", F.least("u", "low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = write_table(large, fresh_path(spark, "links"))
        low = _low_neighbour(large)
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = write_table(small.unionAll(low.select("u", "low")).distinct(), fresh_path(spark, "links"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
