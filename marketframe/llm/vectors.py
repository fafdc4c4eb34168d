"""Vector tables: sound rows, matrices inside tasks, and searches dealt into blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries and rows that meet in one task at a time.
QUERIES, ROWS = 2_048, 16_384


def is_sound(vector: str) -> Column:
    """Whether a vector is there and holds neither nulls nor NaN nor infinities."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def most_components(vectors: DataFrame, vector: str = "embedding") -> int:
    """The length of the longest vector, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(vector))).first()[0] or 0)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < np.diff(ends)[:, None]] = column.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    return out


def lowest(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` lowest values, ties by smaller id."""
    if len(values) <= k:
        return np.arange(len(values))
    most = np.partition(values, k - 1)[k - 1]
    below, tied = np.flatnonzero(values < most), np.flatnonzero(values == most)
    return np.concatenate([below, tied[np.argsort(ids[tied], kind="stable")[: k - len(below)]]])


def meet_in_cells(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
    """Runs ``search`` on the queries and the rows of every cell.

    Both tables have ``cell`` and ``row``.  The number of cells must not grow
    with the rows, since their sizes are broadcast.  A cell may hold any share
    of the rows or queries: its rows are dealt into blocks and its queries into
    groups, and every group meets every block in a task of its own.
    """
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("blocks"))
    asked = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("groups"))
    grid, key = F.broadcast(sizes.join(asked, "cell")), ["cell", "group", "block"]

    def deal(table: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        # both sides need keys of the same types, or equal keys go to different partitions
        dealt = table.join(grid, "cell").withColumn(own, F.pmod(F.xxhash64("row"), n_own).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).drop("blocks", "groups")

    left = deal(queries, "group", "groups", "block", "blocks")
    right = deal(rows, "block", "blocks", "group", "groups")
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, result)
