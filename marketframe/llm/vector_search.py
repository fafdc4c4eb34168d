"""Exact search for the largest inner products.

Vectors are grouped into buckets of similar length.  A first look at the
longest vectors gives every query a score to beat.  That score turns into a
cosine threshold for each bucket: above 1 the whole bucket is skipped, a high
one lets a single coordinate rule out most vectors, and otherwise all products
of the bucket are taken.  What is left is verified by exact integer products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.sources.storage import fresh_path, write_table

#: Rows of a block of candidates or queries, and of the first look.
CANDIDATES, QUERIES, SEEDS = 16_384, 2_048, 1_024
#: Cosine threshold from which one coordinate is worth checking first.
HIGH_COSINE = 0.7
#: Buckets per factor e of length.
BUCKETS_PER_E = 8

HITS = "row long, query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    lengths = np.diff(ends)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.values.to_numpy()[ends[0] : ends[-1]]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        return np.concatenate([above, tied[np.argsort(ids[tied], kind="stable")[: k - len(above)]]])
    return np.arange(len(scores))


def _search_bucket(query: np.ndarray, floor: float, length: float, vectors: np.ndarray, longest: float) -> np.ndarray | None:
    """Places in a bucket that may score ``floor``; None for all of them."""
    cosine = floor / (length * longest) if length * longest else -1.0
    if cosine > 1 + 1e-9:
        return np.zeros(0, np.int64)
    if cosine < HIGH_COSINE:
        return None
    # a unit vector with this cosine to the query lies within `slack` of query * cosine in each coordinate
    at = int(np.abs(query).argmax())
    share = query[at] / length
    slack = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - share**2))
    low = share * cosine - slack if share > 0 else -np.inf
    high = share * cosine + slack if share < 0 else np.inf
    unit = vectors[:, at] / np.maximum(np.sqrt((vectors**2).sum(axis=1)), 1e-12)
    return np.flatnonzero((unit >= low - 1e-9) & (unit <= high + 1e-9))


def _search_block(table: pa.Table, k: int) -> pa.Table:
    """The best k candidates of one block for each query of one block."""
    width = max(1, int(np.diff(table["vector"].combine_chunks().offsets.to_numpy()).max(initial=1)))
    is_query = table["is_query"].to_numpy()
    queries, found = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
    vectors, rows, ids = _matrix(found["vector"], width), found["row"].to_numpy(), found["vec_id"].to_numpy()
    buckets = found["bucket"].to_numpy()
    asked, floors, names, own = _matrix(queries["vector"], width), queries["floor"].to_numpy(), queries["vec_id"].to_numpy(), queries["row"].to_numpy()
    lengths = np.sqrt((asked**2).sum(axis=1))
    hits: list[list[np.ndarray]] = []
    for bucket in np.unique(buckets):
        places = np.flatnonzero(buckets == bucket)
        inside = vectors[places]
        longest = float(np.sqrt((inside**2).sum(axis=1).max()))
        picks = [_search_bucket(q, f, n, inside, longest) for q, f, n in zip(asked, floors, lengths)]
        whole = [i for i, pick in enumerate(picks) if pick is None]
        products = dict(zip(whole, asked[whole] @ inside.T)) if whole else {}
        for i, pick in enumerate(picks):
            chosen = places if pick is None else places[pick]
            scores = products[i] if pick is None else inside[pick] @ asked[i]
            good = (scores >= floors[i]) & (rows[chosen] != own[i])
            scores, chosen = scores[good], chosen[good]
            best = _best(scores, ids[chosen], k)
            hits.append([np.full(len(best), own[i]), np.full(len(best), names[i]), ids[chosen[best]], scores[best].astype(np.int64)])
    columns = [np.concatenate(x) for x in zip(*hits)] if hits else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("row", "query_id", "vec_id", "score"), columns)))


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Rows with whole finite vectors, each component x as floor(scale * x)."""
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    return rows.withColumn("length", length).withColumn("row", F.monotonically_increasing_id())


def largest_products(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every ``every``-th vector with all others.

    ``vectors`` has ``vec_id`` and ``embedding``.  Queries are the rows whose
    vec_id is divisible by ``every``; each is compared with every row but
    itself, also with other rows of the same vec_id.  Ties go to the smaller
    vec_id.  Vectors that are null or hold a null, NaN or infinity take no part;
    of vectors of different sizes the shorter counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    bucket = F.floor(F.log(F.greatest(F.col("length"), F.lit(1e-9))) * BUCKETS_PER_E).cast("int")
    table = write_table(quantized(vectors).withColumn("bucket", bucket), fresh_path(spark, "vectors"))
    is_query = F.col("vec_id") % every == 0
    total, asked = table.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    n_blocks, n_groups = -(-total // CANDIDATES) or 1, -(-asked // QUERIES) or 1
    seeds = np.array([x["vector"] for x in table.orderBy(F.desc("length"), "row").limit(SEEDS).select("vector").collect()], object)
    width = max(map(len, seeds), default=1)
    first = np.array([[*x, *[0.0] * (width - len(x))] for x in seeds]).reshape(len(seeds), width)

    def with_floor(batches):
        for batch in batches:
            asked = _matrix(pa.chunked_array([batch.column("vector")]), max(width, int(pa.compute.max(pa.compute.list_value_length(batch.column("vector"))).as_py() or 1)))
            scores = asked[:, :width] @ first.T  # one of these may be the query itself
            floor = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(first) > k else np.full(len(asked), -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor)], [*batch.schema.names, "floor"])

    rows = table.select("row", "vec_id", "vector", "bucket")
    queries = rows.where(is_query).mapInArrow(with_floor, "row long, vec_id long, vector array<double>, bucket int, floor double")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (
        queries.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(n_groups)).cast("int")).withColumn("block", each(n_blocks)).withColumn("is_query", F.lit(True))
    ).unionByName(
        rows.withColumn("floor", F.lit(0.0)).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int"))
        .withColumn("group", each(n_groups)).withColumn("is_query", F.lit(False))
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, k)

    hits = pairs.groupBy("group", "block").applyInArrow(search, HITS)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_products_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all vectors."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
