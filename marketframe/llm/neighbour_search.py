"""Approximate nearest neighbours by cross-polytope hashing.

Every table turns the unit vectors by a pseudo-rotation, random signs and fast
Hadamard transforms in turn, and files each under the signed axis it comes
nearest to.  A query looks into the cells of all tables in the order in which it
points to their axes.  How many it looks into is measured: for some queries the
true neighbours are searched among all rows, and the number is set so that the
wanted share of them is found.  All rows of these cells are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.vectors import as_matrix, is_sound, lowest, meet_in_cells, most_components
from marketframe.sources.storage import fresh_path, write_table

TABLES, TURNS = 4, 3
#: Share of true neighbours to find, and queries on which it is measured.
RECALL, MEASURED = 0.96, 256


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Rows times the Hadamard matrix of their length, a power of two, in n log n steps."""
    n, half = vectors.shape[1], 1
    while half < n:
        pairs = vectors.reshape(len(vectors), n // (2 * half), 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(vectors), n)
        half *= 2
    return vectors / np.sqrt(n)


class CrossPolytopes:
    """Hash tables with one cell for each direction of each axis."""

    def __init__(self, width: int, tables: int = TABLES, seed: int = 1) -> None:
        self.width = 1 << (width - 1).bit_length()
        self.cells_each = 2 * self.width
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, TURNS, self.width))

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector points to the cells of all tables."""
        found = []
        for signs in self.signs:
            turned = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            for sign in signs:
                turned = hadamard(turned * sign)
            found += [turned, -turned]
        return np.concatenate(found, axis=1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every vector in each table."""
        by_table = self.directions(vectors).reshape(len(vectors), len(self.signs), self.cells_each)
        return by_table.argmax(axis=2) + np.arange(len(self.signs)) * self.cells_each


def _exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _nearest(query: np.ndarray, squares: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the ``k`` nearest vectors, whose squared distances are known roughly."""
    close = np.arange(len(squares))
    if len(squares) > k:
        margin = 1e-9 * (1 + (query**2).sum() + np.abs(squares).max(initial=0, where=np.isfinite(squares)))
        close = np.flatnonzero(squares <= np.partition(squares, k - 1)[k - 1] + margin)
    close = close[np.isfinite(squares[close])]
    distances = _exact(query, vectors[close])
    best = lowest(distances, ids[close], k)
    return close[best], distances[best]


def _rough_squares(asked: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances by products; infinite from a row to itself."""
    squares = (asked**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * (asked @ vectors.T)
    squares[own[:, None] == rows] = np.inf
    return squares


def _probes_needed(rows: DataFrame, asked: DataFrame, hashes: CrossPolytopes, width: int, k: int, recall: float) -> int:
    """How many cells queries must look into to find the share ``recall`` of their true neighbours."""
    table = asked.orderBy(F.xxhash64("row")).limit(MEASURED).select("row", "embedding").toArrow()
    if not len(table):
        return 1
    known = rows.sparkSession.sparkContext.broadcast((as_matrix(table["embedding"], width), table["row"].to_numpy()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, own = known.value
        ranks = np.argsort(np.argsort(-hashes.directions(_padded(queries, hashes.width)), axis=1, kind="stable"), axis=1)
        for batch in batches:
            vectors, ids = as_matrix(batch.column("embedding"), width), batch.column("vec_id").to_numpy()
            cells = np.array(batch.column("cells").to_pylist())
            found = []
            for i, squares in enumerate(_rough_squares(queries, own, vectors, batch.column("row").to_numpy())):
                places, distances = _nearest(queries[i], squares, vectors, ids, k)
                found += zip([i] * len(places), ids[places].tolist(), distances.tolist(), ranks[i][cells[places]].min(axis=1).tolist())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["ask", "vec_id", "distance", "needed"])

    found = rows.mapInArrow(measure, "ask long, vec_id long, distance double, needed long")
    order = Window.partitionBy("ask").orderBy("distance", "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    needed = sorted(x["needed"] for x in best.select("needed").collect())  # k for each measured query
    return needed[int(np.ceil(recall * len(needed))) - 1] + 1 if needed else 1


def _padded(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, recall: float = RECALL, tables: int = TABLES) -> DataFrame:
    """The ``k`` nearest rows found for every ``every``-th vector, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows whose vec_id
    is divisible by ``every``, each compared with every row but itself.  About the
    share ``recall`` of the true neighbours is found.  A query always looks into
    enough cells to find ``k`` rows, or all there are.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the distance; ties go
    to the smaller vec_id.  Rows take no part if vec_id or vector is null, or the
    vector is zero or holds a null, NaN or infinity.  A repeated row is a row of
    its own, also to its copies.  Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    sound = vectors.where(F.col("vec_id").isNotNull() & is_sound("embedding") & F.exists("embedding", lambda x: x != 0))
    width = most_components(sound)
    hashes = CrossPolytopes(width, tables)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = hashes.cells(_padded(as_matrix(batch.column("embedding"), width), hashes.width)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    embedding = f"embedding {sound.schema['embedding'].dataType.simpleString()}"
    numbered = sound.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding")
    rows = write_table(numbered.mapInArrow(file, f"row long, vec_id long, {embedding}, cells array<int>"), fresh_path(spark, "hashed"))
    queries = rows.where(F.col("vec_id") % every == 0).drop("cells")
    probes = _probes_needed(rows, queries, hashes, width, k, recall)
    filed = rows.select("row", "vec_id", "embedding", F.explode("cells").alias("cell"))
    sizes = np.zeros(tables * hashes.cells_each, np.int64)
    for cell, count in filed.groupBy("cell").count().collect():  # two for each axis and table at most
        sizes[cell] = count

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-hashes.directions(_padded(as_matrix(batch.column("embedding"), width), hashes.width)), axis=1, kind="stable")
            in_table = order[:, :, None] // hashes.cells_each == np.arange(tables)
            held = np.cumsum(sizes[order][:, :, None] * in_table, axis=1).max(axis=2)  # different rows at least
            enough = (held < min(k + 1, sizes.sum() // tables)).sum(axis=1) + 1
            cells = [x[: max(probes, n)].astype(np.int32) for x, n in zip(order, enough)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    routed = write_table(queries.mapInArrow(probe, f"row long, vec_id long, {embedding}, cells array<int>"), fresh_path(spark, "probes"))

    def search(asked: pa.Table, filed: pa.Table) -> pa.Table:
        hits: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0)]]
        if len(asked) and len(filed):
            queries, own, names = as_matrix(asked["embedding"], width), asked["row"].to_numpy(), asked["vec_id"].to_numpy()
            vectors, rows, ids = as_matrix(filed["embedding"], width), filed["row"].to_numpy(), filed["vec_id"].to_numpy()
            for first in range(0, len(queries), 256):
                part = slice(first, first + 256)
                for i, squares in enumerate(_rough_squares(queries[part], own[part], vectors, rows), first):
                    places, distances = _nearest(queries[i], squares, vectors, ids, k)
                    hits.append([np.full(len(places), own[i]), np.full(len(places), names[i]), rows[places], ids[places], distances])
        return pa.table(dict(zip(("asked", "query_id", "row", "vec_id", "score"), map(np.concatenate, zip(*hits)))))

    found = meet_in_cells(
        routed.withColumn("cell", F.explode("cells")).drop("cells"), filed, search, "asked long, query_id long, row long, vec_id long, score double"
    ).dropDuplicates(["asked", "row"])  # several tables may find the same row
    order = Window.partitionBy("asked").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every 100th embedding."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
