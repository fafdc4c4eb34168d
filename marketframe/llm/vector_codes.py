"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest of 64 entries is found with 64-bit masks.  For every component the
entries' coordinates are sorted, and each place in that order keeps the mask of
all entries before it.  A first look at entries with similar coordinates gives a
radius.  In each component, the entries within that radius are the difference of
two masks; what is left after combining all components are the only candidates,
and their distances decide.  Everything is computed in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.vectors import as_matrix, is_sound, most_components
from marketframe.sources.storage import fresh_path, write_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Different labels up to which their totals are broadcast.
MOST_LABELS = 100_000

SUMS = "part int, entry int, count long, sums array<long>"


def whole_parts(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, shaped (vector, part, position)."""
    return np.floor(as_matrix(column, width) * scale).astype(np.int64).reshape(len(column), PARTS, width // PARTS)


class Codebook:
    """At most 64 entries of whole numbers for one part, with masks by sorted coordinate."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entries]) ** 2).sum(axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point, ties by smaller number, and its squared distance."""
        best, least = np.zeros(len(points), np.int64), self._distances(points, np.zeros(len(points), np.int64))
        last = len(self.entries) - 1
        for i in range(points.shape[1]):  # a good radius: entries next to the point in one component
            at = np.searchsorted(self.sorted[:, i], points[:, i])
            for place in (np.minimum(at, last), np.maximum(at - 1, 0)):
                least = np.minimum(least, self._distances(points, self.order[place, i]))
        radius = np.ceil(np.sqrt(least.astype(float))).astype(np.int64)
        candidates = np.full(len(points), np.uint64(2**64 - 1))
        for i in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, i], points[:, i] - radius, side="left")
            high = np.searchsorted(self.sorted[:, i], points[:, i] + radius, side="right")
            candidates &= self.before[high, i] & ~self.before[low, i]
        least = np.full(len(points), np.iinfo(np.int64).max)
        left = np.flatnonzero(candidates)
        while len(left):  # candidates by ascending number, so the first of equals stays
            masks = candidates[left]
            entry = np.bitwise_count((masks - np.uint64(1)) & ~masks).astype(np.int64)
            found = self._distances(points[left], entry)
            closer = found < least[left]
            best[left[closer]], least[left[closer]] = entry[closer], found[closer]
            candidates[left] = masks & (masks - np.uint64(1))
            left = left[candidates[left] != 0]
        return best, least


def _assigned(parts: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    found = [book.nearest(parts[:, i]) for i, book in enumerate(books)]
    return np.stack([x[0] for x in found], 1), np.stack([x[1] for x in found], 1)


def _updated(vectors: DataFrame, books: list[Codebook], width: int, scale: int) -> list[Codebook]:
    """Codebooks whose entries are the rounded-down means of what is nearest to them."""
    entries_each = len(books[0].entries)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = width // PARTS
        sums, counts = np.zeros((PARTS * entries_each, size), np.int64), np.zeros(PARTS * entries_each, np.int64)
        for batch in batches:
            parts = whole_parts(batch.column(0), width, scale)
            cells = (_assigned(parts, books)[0] + np.arange(PARTS) * entries_each).ravel()
            np.add.at(sums, cells, parts.reshape(-1, size))
            counts += np.bincount(cells, minlength=len(counts))
        used = np.flatnonzero(counts)
        columns = [pa.array((used // entries_each).astype(np.int32)), pa.array((used % entries_each).astype(np.int32)), pa.array(counts[used])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(list(sums[used]), pa.list_(pa.int64()))], ["part", "entry", "count", "sums"])

    each = [F.sum(F.get("sums", F.lit(i))).alias(f"sum{i}") for i in range(width // PARTS)]
    totals = vectors.select("embedding").mapInArrow(add_up, SUMS).groupBy("part", "entry").agg(F.sum("count"), *each)
    entries = [book.entries.copy() for book in books]
    for part, entry, count, *sums in totals.collect():  # one row per entry at most
        entries[part][entry] = [x // count for x in sums]
    return [Codebook(x) for x in entries]


def fit_codebooks(vectors: DataFrame, width: int, rounds: int = ROUNDS, scale: int = SCALE) -> list[Codebook]:
    """One codebook per part, started from the vectors with the smallest vec_ids."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    start = whole_parts(first["embedding"].combine_chunks(), width, scale)
    books = [Codebook(start[:, i]) for i in range(PARTS)]
    for _ in range(rounds if len(start) else 0):
        books = _updated(vectors, books, width, scale)
    return books


def codebooks_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components in order, as decimal text with commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Codes of all vectors under codebooks learned from them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  A component x counts
    as floor(``scale`` * x); vectors are cut into 16 equal parts, with up to 64
    codebook entries each.  Every round assigns all parts to their nearest
    entries and moves the entries to the means, rounded down; unused ones stay.

    Returns ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared
    distances summed over parts), ``label_error`` (errors summed over equal
    labels, nulls together) and ``codebooks_sha256``.  Rows without a vec_id, or
    with a vector that is null or holds a null, NaN or infinity, are dropped;
    repeated rows all count.  Vectors that are shorter than the longest, or not
    divisible into 16 parts, are filled up with zeros.
    """
    sound = vectors.where(F.col("vec_id").isNotNull() & is_sound("embedding")).select("vec_id", "embedding", "label")
    width = -(-most_components(sound) // PARTS) * PARTS
    books = fit_codebooks(sound, width, rounds, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = _assigned(whole_parts(batch.column("embedding"), width, scale), books)
            text = [x.tobytes().hex() for x in codes.astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = f"label {vectors.schema['label'].dataType.simpleString()}"
    coded = sound.select(F.col("vec_id").cast("long"), "embedding", "label").mapInArrow(encode, f"vec_id long, {label}, code string, error long")
    coded = write_table(coded, fresh_path(vectors.sparkSession, "codes"))
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    totals = write_table(totals, fresh_path(vectors.sparkSession, "label_errors"))
    if totals.count() <= MOST_LABELS:
        totals = F.broadcast(totals)
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def encode_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with codebooks learned from them."""
    return encode_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
