"""Hard negatives: rows of another label that are close to an anchor, but not too close.

An anchor's positives are the rows of its label with the highest inner
products.  Its negatives for a positive are the highest products of other labels
within a window set by the positive's product.  One more component gives all
vectors the same length, and then a window of products is a ring of distances
around the anchor.  A metric tree tells which leaves a ring can meet, and those
are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.metric_tree import MetricTree
from marketframe.llm.vectors import ROWS, as_matrix, is_sound, lowest, meet_in_cells, most_components
from marketframe.sources.storage import fresh_path, write_table

#: Rows on which the tree is grown and windows are narrowed before the search.
SAMPLE = 16_384

ASKED = "ask long, row long, label long, vector array<double>, same boolean, low double, high double, cells array<int>"
HITS = "ask long, found_id long, score long"


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a last component that gives all of them the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _fitting(scores: np.ndarray, ask: dict[str, np.ndarray], i: int, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Places of the rows that answer question ``i``."""
    fits = (scores >= ask["low"][i]) & (scores <= ask["high"][i]) & (rows != ask["row"][i])
    return np.flatnonzero(fits & ((labels == ask["label"][i]) == ask["same"][i]))


def _numbers(table: pa.Table | pa.RecordBatch, *names: str) -> dict[str, np.ndarray]:
    return {x: table.column(x).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(x).to_numpy() for x in names}


class WindowSearch:
    """Highest inner products within windows, over one table of labelled vectors.

    ``rows`` has ``row``, ``vec_id``, ``label`` and ``vector``.  The tree is grown
    on ``sample`` rows; its distances then cover all rows.
    """

    def __init__(self, rows: DataFrame, leaf_rows: int = ROWS, sample: int = SAMPLE) -> None:
        spark = rows.sparkSession
        width = most_components(rows, "vector")
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        n_rows, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
        picked = rows.orderBy(F.xxhash64("row")).limit(sample).select("row", "label", "vector").toArrow()
        known = as_matrix(picked["vector"], width)
        tree = MetricTree(_lifted(known, longest or 0.0), leaf_rows * len(known) / max(n_rows, 1))
        self.width, self.longest, self.tree = width, longest or 0.0, tree
        self.known = spark.sparkContext.broadcast((known, picked["row"].to_numpy(), picked["label"].to_numpy()))
        lifted = lambda column, longest=self.longest: _lifted(as_matrix(column, width), longest)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = pa.array(tree.leaves(lifted(batch.column("vector"))).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "cell"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = tree.ranges(lifted(batch.column("vector")), batch.column("cell").to_numpy())
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["node", "split", "child", "low", "high"])

        placed = rows.select("row", "vec_id", "label", "vector").mapInArrow(place, "row long, vec_id long, label long, vector array<double>, cell int")
        self.rows = write_table(placed, fresh_path(spark, "leaves"))
        if tree.nodes:  # at most WAYS rows for each split point
            ranges = self.rows.select("vector", "cell").mapInArrow(measure, "node long, split long, child long, low double, high double")
            tree.widen(list(map(tuple, ranges.groupBy("node", "split", "child").agg(F.min("low"), F.max("high")).collect())))

    def _routes(self, k: int):
        """Narrows each window by the sample and finds the leaves it meets."""
        tree, width, longest, known = self.tree, self.width, self.longest, self.known

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors, rows, labels = known.value
            for batch in batches:
                ask, asked = _numbers(batch, "row", "label", "same", "low", "high"), as_matrix(batch.column("vector"), width)
                low, products = ask["low"].copy(), asked @ vectors.T
                for i, scores in enumerate(products):
                    fits = scores[_fitting(scores, ask, i, rows, labels)]
                    if len(fits) >= k:
                        low[i] = max(low[i], np.partition(fits, -k)[-k])
                both = (asked**2).sum(axis=1) + longest**2
                near, far = (np.sqrt(np.maximum(both - 2 * x, 0)) for x in (ask["high"], low))
                reached = tree.reached(np.column_stack([asked, np.zeros(len(asked))]), near, far)
                cells = pa.array([np.flatnonzero(x).astype(np.int32) for x in reached], pa.list_(pa.int32()))
                columns = [pa.array(low) if x == "low" else batch.column(x) for x in batch.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, cells], [*batch.schema.names, "cells"])

        return route

    def highest(self, asked: DataFrame, k: int) -> DataFrame:
        """The ``k`` highest products in the window of each question, ties by smaller vec_id.

        ``asked`` has ``ask`` (unique), ``row``, ``label`` and ``vector`` of the
        anchor, ``same`` (whether its own label is searched, or all others) and
        the window ``low`` to ``high``.  Returns ``ask``, ``rank``, ``found_id``
        and ``score``.
        """
        width = self.width
        names = [x.split()[0] for x in ASKED.split(", ")]
        routed = write_table(asked.select(*names[:-1]).mapInArrow(self._routes(k), ASKED), fresh_path(asked.sparkSession, "questions"))

        def search(questions: pa.Table, rows: pa.Table) -> pa.Table:
            hits: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
            if len(questions) and len(rows):
                ask, own = _numbers(questions, "ask", "row", "label", "same", "low", "high"), _numbers(rows, "row", "vec_id", "label")
                asked, vectors = as_matrix(questions["vector"], width), as_matrix(rows["vector"], width)
                for first in range(0, len(asked), 256):
                    for i, scores in enumerate(asked[first : first + 256] @ vectors.T, first):
                        fits = _fitting(scores, ask, i, own["row"], own["label"])
                        best = fits[lowest(-scores[fits], own["vec_id"][fits], k)]
                        hits.append([np.full(len(best), ask["ask"][i]), own["vec_id"][best], scores[best].astype(np.int64)])
            return pa.table(dict(zip(("ask", "found_id", "score"), map(np.concatenate, zip(*hits)))))

        found = meet_in_cells(routed.withColumn("cell", F.explode("cells")).drop("cells"), self.rows, search, HITS)
        order = Window.partitionBy("ask").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    leaf_rows: int = ROWS,
    sample: int = SAMPLE,
) -> DataFrame:
    """Hard negatives for every positive of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; anchors are the rows
    whose vec_id is divisible by ``every``.  A component x counts as
    floor(``scale`` * x), and scores are inner products.  Negatives score between
    the two percentages in ``window`` of the positive's score, both included, so a
    positive below zero has none.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go to the smaller vec_id.
    Rows take no part if vec_id, label or vector is null, or the vector holds a
    null, NaN or infinity.  A repeated row is a row of its own, also to its
    copies.  Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_sound("embedding"))
    rows = sound.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")
    )
    rows = write_table(rows, fresh_path(spark, "vectors"))
    search = WindowSearch(rows, leaf_rows, sample)
    anchors = rows.where(F.col("vec_id") % every == 0)
    unlimited = {"same": F.lit(True), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    found = search.highest(anchors.withColumn("ask", F.col("row")).withColumns(unlimited), positives)
    pairs = found.select(F.col("ask").alias("row"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = write_table(pairs.withColumn("ask", F.monotonically_increasing_id()), fresh_path(spark, "positives"))
    asked = anchors.join(pairs.where("positive_score >= 0"), "row").withColumns(
        {
            "same": F.lit(False),
            "low": F.expr(f"(positive_score * {window[0]} + 99) div 100").cast("double"),
            "high": F.expr(f"positive_score * {window[1]} div 100").cast("double"),
        }
    )
    named = asked.select("ask", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score")
    return named.join(search.highest(asked, negatives), "ask").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
