"""Ordered grouping and positional pairing.

``group_values`` turns (key, value, position) rows into one row per key with
the values in position order.  Plain ``collect_list`` promises no order and
drops NULLs; collecting (position, value) structs and sorting them fixes
both.  The work runs in two map-side-combined steps: values are first
collected and sorted per (key, position block), then the sorted blocks are
concatenated per key, so sorting a large group is spread over many tasks.

``zip_by_position`` pairs element i of one sequence with element i of
another.  Positions come from a distributed numbering, so the sequences can
be of any size and their order columns need not be dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.ordering import number_rows

DEFAULT_BLOCK = 1 << 16


def group_values(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    values_out: str = "values",
    first_out: str = "first_pos",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """One row per distinct ``key`` (NULL is a key of its own).

    ``values_out`` holds the key's values in ascending ``order``, duplicates
    and NULL values kept; ``first_out`` is the smallest ``order`` of the key,
    which gives the keys their first-seen order.  ``order`` must be unique.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    parts = df.groupBy(F.col(key).alias(key), blk.alias("__mf_blk")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("p"), F.col(value).alias("v")))).alias("__mf_items"),
        F.min(order).alias("__mf_first"),
    )
    grouped = parts.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("__mf_first").alias("p"), F.col("__mf_items").alias("items")))).alias("__mf_parts"),
        F.min("__mf_first").alias(first_out),
    )
    values = F.flatten(F.transform(F.col("__mf_parts"), lambda part: F.transform(part["items"], lambda it: it["v"])))
    return grouped.select(key, values.alias(values_out), first_out)


def zip_by_position(
    keys: DataFrame,
    values: DataFrame,
    key_order: str,
    value_order: str,
    pos_out: str = "pos",
) -> DataFrame:
    """Pairs the i-th row of ``keys`` with the i-th row of ``values``.

    Rows are numbered 1, 2, 3, ... in ascending ``key_order`` and
    ``value_order`` (each unique); only positions present in both come back,
    so the result is as long as the shorter sequence.  The order columns are
    replaced by the position ``pos_out``.
    """
    k = number_rows(keys, [F.col(key_order).asc()], out="__mf_i").drop(key_order)
    v = number_rows(values, [F.col(value_order).asc()], out="__mf_i").drop(value_order)
    paired = k.join(v, "__mf_i", "inner")
    return paired.withColumnRenamed("__mf_i", pos_out)
