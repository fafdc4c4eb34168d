"""Total orders and row positions.

Spark has no row index.  A position is built the way a distributed sort
works: range-partition and sort the rows (Spark samples the keys, so one hot
key spreads over many tasks), tag each row with its partition and its index
inside the partition, write that table once, count rows per partition (one
row per partition, a proven size bound), and add the partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.sources.storage import fresh_path, write_table

#: Columns of a sorted table: a number that ascends in the sort order, and the
#: sort partition, which the number holds above bit 33.
ID, PART = "__mf_id", "__mf_part"
_PART_BITS = 33


def sorted_rows(df: DataFrame, order: list[Column], path: str | None = None) -> DataFrame:
    """Writes ``df`` in a total ``order`` and returns the table with ``ID`` and ``PART``.

    Spark samples the order columns to cut the rows into sort partitions of
    about equal size, so one frequent key spreads over many of them.
    """
    tagged = df.orderBy(*order).withColumns({ID: F.monotonically_increasing_id(), PART: F.spark_partition_id()})
    return write_table(tagged, path or fresh_path(df.sparkSession, "ordered"))


def number_rows(
    df: DataFrame,
    order: list[Column],
    out: str = "pos",
    path: str | None = None,
) -> DataFrame:
    """Returns ``df`` with ``out``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column), so that the
    positions do not depend on the input's partitioning.  The sorted rows are
    written once, to ``path`` or a fresh folder under the checkpoint folder,
    in that order; positions are then computed from the written table.
    """
    stored = sorted_rows(df, order, path)
    counts = stored.groupBy(PART).agg(F.count(F.lit(1)).alias("__mf_n"))
    # One row per partition of the sort: a small, bounded table.
    offsets = counts.select(
        PART,
        F.coalesce(
            F.sum("__mf_n").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__mf_offset"),
    )
    index = F.col(ID) - F.shiftleft(F.col(PART).cast("long"), _PART_BITS)
    numbered = stored.join(F.broadcast(offsets), PART)
    return numbered.withColumn(out, (F.col("__mf_offset") + index + 1).cast("long")).drop(ID, PART, "__mf_offset")
