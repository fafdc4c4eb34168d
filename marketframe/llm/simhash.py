"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint: the bitwise majority of the hashes
of its word shingles.  Documents whose fingerprints differ in few bits are
linked.  All distinct fingerprints are compared exactly, tile against tile,
with exclusive-or and bit counts in numpy.  A tile holds fingerprints with one
number of set bits; two fingerprints differ in at least as many bits as their
numbers of set bits do, so tile pairs further apart than the allowed distance
are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.sources.storage import fresh_path, write_table

SEED = 42
LANES = np.uint64(0x0101010101010101)

#: Pairs of fingerprints that one numpy call compares.
PAIRS_A_CALL = 1 << 18


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)  # a byte counts to 255
    rows.ravel()[: len(hashes)] = hashes
    votes = np.array([((rows >> np.uint64(bit)) & LANES).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=0) for bit in range(8)])
    return int.from_bytes(np.packbits((votes * 2 > len(hashes)).T, axis=1, bitorder="little").tobytes(), "little")


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text, as an unsigned number; 0 without any word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())]
    return majority_bits(np.array(hashes, np.uint64))


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "mark"])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``mark``, the fingerprint as a signed number, of every document."""
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, mark long")


def _link_tiles(table: pa.Table, distance: int) -> pa.Table:
    """Links each fingerprint of a tile pair to the smallest of those it reaches there."""
    marks = table["mark"].to_numpy()
    side = table["side"].to_numpy()
    order = np.argsort(side, kind="stable")
    marks, split = marks[order], int((side == 0).sum())
    left, start = marks[:split].view(np.uint64), split
    if split == len(marks):  # a tile against itself
        start = 0
    right = marks[start:].view(np.uint64)
    labels = np.arange(len(marks))
    rows = max(1, PAIRS_A_CALL // max(1, len(right)))
    for i in range(0, len(left), rows):
        near = np.bitwise_count(left[i : i + rows, None] ^ right[None, :]) <= distance
        a, b = np.divmod(np.flatnonzero(near), len(right))
        a, b = labels[a + i], labels[b + start]
        apart = a != b
        if apart.any():
            _join_labels(labels, a[apart], b[apart])
    roots = np.full(len(marks), np.iinfo(np.int64).max)
    np.minimum.at(roots, labels, marks)
    roots = roots[labels]
    linked = roots != marks
    return pa.table({"u": marks[linked], "v": roots[linked]})


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked labels their smallest common one, in place."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for x, y in np.unique(np.stack([a, b]), axis=1).T.tolist():
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    new = np.arange(len(labels))
    for x in list(parent):
        new[x] = root(x)
    labels[:] = new[labels]


def near_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links (u, v) that join all fingerprints at most ``distance`` bits apart.

    ``marks`` holds distinct fingerprints in ``mark``.  Chains of links connect
    exactly the fingerprints that pairs would connect; no tile pair returns
    more links than it has fingerprints.
    """
    sizes = {x["ones"]: x["count"] for x in marks.groupBy(F.bit_count("mark").alias("ones")).count().collect()}
    tile_rows = max(256, round(12 * sum(sizes.values()) ** 0.5))
    cuts = F.array(*[F.lit(-(-sizes.get(n, 0) // tile_rows)) for n in range(65)])
    tile = lambda ones, cut: ones * (1 << 24) + cut
    tiles = marks.select("mark", F.bit_count("mark").alias("ones")).select(
        "mark", "ones", tile(F.col("ones"), F.pmod(F.xxhash64("mark"), F.get(cuts, F.col("ones"))).cast("int")).cast("long").alias("own")
    )
    near = F.sequence(F.greatest(F.lit(0), F.col("ones") - distance), F.least(F.lit(64), F.col("ones") + distance))
    partners = F.flatten(
        F.transform(near, lambda n: F.transform(F.filter(F.sequence(F.lit(0), F.get(cuts, n)), lambda c: c < F.get(cuts, n)), lambda c: tile(n, c).cast("long")))
    )
    pairs = tiles.select("mark", "own", F.explode(partners).alias("other")).select(
        "mark",
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )

    def link(table: pa.Table) -> pa.Table:
        return _link_tiles(table, distance)

    return pairs.groupBy("first", "second").applyInArrow(link, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Groups documents whose fingerprints are linked at ``distance`` bits or fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest doc_id reachable
    over links, itself included.  Texts that are null, empty or blank have the
    fingerprint zero and are linked like any other.  Rows without doc_id take
    part; a group of only such rows has a null component_id.
    """
    spark = docs.sparkSession
    marked = write_table(fingerprints(docs, shingle_words), fresh_path(spark, "fingerprints"))
    marks = marked.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(marks.select("mark"), distance)).withColumnRenamed("node", "mark")
    grouped = marks.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(lowest, "root").select("mark", "component_id")
    return marked.join(grouped, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Keeps one document, that with the smallest doc_id, of each group.

    Of rows with the same doc_id one stays; rows without doc_id stay.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).unionAll(unnamed)


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles and four bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
