"""Removing long passages that occur more than once, with suffix arrays.

A passage of ``size`` bytes that also starts elsewhere is removed everywhere.
Whole texts never meet in one task.  Instead:

1. Every window of ``size`` bytes picks an anchor, the substring of fixed
   length in it with the smallest hash.  Equal windows pick equal anchors, so
   only anchors that occur twice or more can belong to repeated windows.
2. Each occurrence of such an anchor brings the bytes around it that its
   windows may cover.  Equal surroundings are merged first.
3. The surroundings of one anchor form one sequence, with a suffix array.  A
   window is repeated if its suffix shares ``size`` bytes with a neighbour.
   Bytes between which no two surroundings part act as one symbol.
4. An anchor with very many different surroundings is split: its windows are
   dealt into ranges, each with a longer common core and shorter surroundings.

Texts are told apart by their MD5 digest, so copies are searched once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.suffix_array import shared_prefixes, suffix_array
from marketframe.sources.storage import fresh_path

#: Window starts that share an anchor, at first and after each split.
RANGES = (128, 32, 8, 2, 1)
#: Different surroundings up to which an anchor is searched without a split.
MOST_CONTEXTS = 2000
#: Bytes of a text hashed at once.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 4096), _powers(pow(_BASE, -1, 1 << 64), BLOCK + 4096)


def _sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = least(values[:-step], values[step:])
        reach += step
    return values


def anchors(text: bytes, size: int, starts: int = RANGES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors that the windows of ``text`` pick."""
    length = size - starts + 1
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first in range(0, len(text) - size + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + size - 1, len(text) - first), first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _DOWN[: len(data)])])
        found = (sums[length:] - sums[:-length]) * _UP[: len(data) - length + 1]
        found ^= found >> np.uint64(31)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        found ^= found >> np.uint64(29)
        lowest = _sliding(found, starts, np.minimum)
        edge = np.zeros(starts - 1, np.uint64)
        picked = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), starts, np.maximum) == found)
        places.append(picked + first)
        hashes.append(found[picked])
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    places, keep = np.unique(places, return_index=True)  # neighbouring blocks may pick the same one
    return places, hashes[keep]


def _anchor_batches(size: int):
    """For each text its different anchors and, for each of them, all places."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, places, ends, n_names = [], [], [], [np.zeros(1, np.int64)], [0]
            for text in (x.as_buffer().to_pybytes() for x in batch.column(0)):
                found, hashes = anchors(text, size)
                order = np.argsort(hashes, kind="stable")
                own, counts = np.unique(hashes, return_counts=True)
                keys.append(hashlib.md5(text).digest())
                names.append(own.view(np.int64))
                places.append(found[order])
                ends.append(counts)
                n_names.append(len(own))
            if not keys:
                continue
            outer = pa.array(np.cumsum(n_names), pa.int32())
            inner = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(ends)), pa.int32()), pa.array(np.concatenate(places)))
            columns = [pa.ListArray.from_arrays(outer, inner), pa.ListArray.from_arrays(outer, pa.array(np.concatenate(names)))]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *columns], ["text_key", "places", "anchors"])

    return find


def _shared_bytes(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def _cuts(sides: list[bytes]) -> list[int]:
    """Depths at which any two of the strings part or end."""
    ordered = sorted(sides)
    return sorted({_shared_bytes(a, b) for a, b in zip(ordered, ordered[1:])} - {0})


def repeated_starts(contexts: list[tuple[bytes, bytes, int]], starts: int) -> list[list[tuple[int, int]]]:
    """Which windows around one core are repeated, for each of its contexts.

    A context is the bytes left of the core, those right of it, and how often
    it occurs.  The window that takes d bytes of the left side takes
    ``starts`` - 1 - d of the right one.  Returns ranges (lowest d, highest d).
    """
    far = starts - 1
    if len(contexts) == 1 or far == 0:
        total = sum(n for _, _, n in contexts)
        return [[(max(0, far - len(right)), min(far, len(left)))] if total > 1 else [] for left, right, _ in contexts]
    lefts = [left[::-1] for left, _, _ in contexts]
    left_cuts, right_cuts = _cuts(lefts), _cuts([right for _, right, _ in contexts])
    names: dict[tuple[int, bytes], int] = {}
    name = lambda side, part: names.setdefault((side, part), len(names) + 1)
    symbols, weights, cores = [], [], []
    for (_, right, _), left in zip(contexts, lefts):
        depths = [0, *(x for x in left_cuts if x <= len(left))]
        parts = [(name(a, left[a:b]), b - a) for a, b in zip(depths, depths[1:])][::-1]
        cores.append((len(symbols) + len(parts), depths))
        parts.append((0, 0))
        depths = [0, *(x for x in right_cuts if x <= len(right))]
        parts += [(name(-1 - a, right[a:b]), b - a) for a, b in zip(depths, depths[1:])]
        parts.append((-len(cores), 0))  # an end of its own
        symbols += [x[0] for x in parts]
        weights += [x[1] for x in parts]
    shared = shared_prefixes(symbols, suffix_array(symbols))
    upto = [0, *accumulate(weights)]
    result = []
    for (left, right, times), (core, depths) in zip(contexts, cores):
        ranges, least = [], max(0, far - len(right))
        if times > 1:
            ranges = [(least, min(far, len(left)))]
        else:
            for i, depth in enumerate(depths):
                at = core - i
                if shared[at] <= i:
                    continue  # no other context has these bytes and the core
                right_side = upto[at + shared[at]] - upto[core]
                low = max(least, far - right_side, depths[i - 1] + 1 if i else 0)
                if low <= min(far, depth):
                    ranges.append((low, min(far, depth)))
        result.append(_merged(ranges))
    return result


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending ranges of whole numbers without empty ones, joined where they touch."""
    joined: list[tuple[int, int]] = []
    for low, high in ranges:
        if low > high:
            continue
        if joined and low <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(high, joined[-1][1]))
        else:
            joined.append((low, high))
    return joined


def _repeat_batches(starts: int):
    """Searches rows (core, context, left, right, times) that come sorted by core."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, core = [], None
        found: list[tuple[bytes, int, int]] = []

        def close() -> None:
            ranges = repeated_starts([x[1:] for x in group], starts)
            found.extend((x[0], low, high) for x, own in zip(group, ranges) for low, high in own)

        def flush() -> pa.RecordBatch:
            columns = [list(x) for x in zip(*found)] or [[], [], []]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())], ["context", "low", "high"]
            )

        for batch in batches:
            for one, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if one != core and group:
                    close()
                    group = []
                core = one
                group.append(tuple(row))
            yield flush()
        if group:
            close()
            yield flush()

    return search


def _context_batches(size: int, starts: int):
    """Cores and surroundings of the repeated anchors of each text."""
    length = size - starts + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                key, places, text = (batch.column(k)[i].as_py() for k in range(3))
                found = defaultdict(list)
                for p in places:
                    core = xxhash.xxh3_128_digest(text[p : p + length])
                    found[key, core, text[max(0, p - starts + 1) : p], text[p + length : p + length + starts - 1]].append(p)
                yield _contexts(found)

    return cut


def _contexts(found: dict[tuple[bytes, bytes, bytes, bytes], list[int]]) -> pa.RecordBatch:
    """One row per text, core and surroundings, with all places where they stand.

    A text that repeats a line many times has the same surroundings at most of
    its places, so this keeps the tables near the number of different ones.
    """
    keys, cores, lefts, rights = zip(*found)
    ids = [xxhash.xxh3_128_digest(b"%b%d,%b%b" % (core, len(left), left, right)) for core, left, right in zip(cores, lefts, rights)]
    columns = [pa.array(x, pa.binary()) for x in (keys, cores, ids, lefts, rights)]
    places = pa.array(found.values(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([*columns, places], ["text_key", "core", "context", "left", "right", "places"])


CONTEXT = "text_key binary, core binary, context binary, left binary, right binary, places array<long>"


def _split_batches(starts: int, part: int):
    """Deals the windows of each context into ranges of ``part`` starts with longer cores."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(list)
            for key, core, left, right, places in zip(*(batch.column(x).to_pylist() for x in ("text_key", "core", "left", "right", "places"))):
                for low in range(0, starts, part):
                    rest = starts - low - part  # bytes right of the old core that all these windows take
                    if low > len(left) or rest > len(right):
                        continue
                    near = left[len(left) - low :]
                    longer = xxhash.xxh3_128_digest(b"%b%d,%b%b" % (core, low, near, right[:rest]))
                    outer = left[max(0, len(left) - low - part + 1) : len(left) - low]
                    found[key, longer, outer, right[rest : rest + part - 1]].extend(place - low for place in places)
            if found:
                yield _contexts(found)

    return split


def repeated_spans(docs: DataFrame, size: int = 400) -> DataFrame:
    """Spans of every distinct text that are covered by repeated strings of ``size`` bytes.

    Returns ``text_key`` (MD5 of the text) and ``spans``, an unordered array of
    (start, end) in bytes; texts without such a span are not listed.
    """
    spark = docs.sparkSession

    def save(df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        df.write.option("compression", "zstd").parquet(path)  # mostly text, which is read once or twice
        return spark.read.parquet(path)

    texts = docs.select(F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text")).where(F.length("text") >= size)
    listed = texts.mapInArrow(_anchor_batches(size), "text_key binary, places array<array<long>>, anchors array<long>")
    merged = save(listed.groupBy("text_key").agg(F.count("*").alias("copies"), F.any_value("places").alias("places"), F.any_value("anchors").alias("anchors")), "anchors")
    each = merged.select("text_key", "copies", F.explode(F.arrays_zip("places", "anchors")).alias("at"))
    each = each.select("text_key", "copies", F.col("at.places").alias("places"), F.col("at.anchors").alias("anchor"))
    twice = each.groupBy("anchor").agg(F.sum(F.col("copies") * F.size("places")).alias("n")).where("n > 1").select("anchor")
    suspect = each.join(twice, "anchor", "left_semi").groupBy("text_key").agg(F.flatten(F.collect_list("places")).alias("places"))
    keyed = texts.select(F.unhex(F.md5("text")).alias("text_key"), "text").join(suspect, "text_key").dropDuplicates(["text_key"])
    found = keyed.select("text_key", "places", "text").mapInArrow(_context_batches(size, RANGES[0]), CONTEXT)
    copies, spans = merged.where("copies > 1").select("text_key", "copies"), None
    for starts, part in zip(RANGES, (*RANGES[1:], 0)):
        found = save(found, "contexts")
        crowded = save(found.groupBy("core", "context").count().groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > MOST_CONTEXTS).select("core"), "cores")
        few = found.join(crowded, "core", "left_anti") if part else found
        few = few.join(copies, "text_key", "left").groupBy("core", "context").agg(
            F.any_value("left").alias("left"), F.any_value("right").alias("right"), F.sum(F.coalesce("copies", F.lit(1)) * F.size("places")).alias("times")
        )
        ordered = few.select("core", "context", "left", "right", "times").repartition("core").sortWithinPartitions("core")
        ranges = ordered.mapInArrow(_repeat_batches(starts), "context binary, low int, high int")
        span = lambda place: F.struct((place - F.col("high")).alias("start"), (place - F.col("low") + size).alias("end"))
        own = found.select("text_key", "context", "places").join(ranges, "context").select("text_key", F.transform("places", span).alias("spans"))
        spans = own if spans is None else spans.unionAll(own)
        if not part or crowded.isEmpty():
            break
        found = found.join(crowded, "core", "left_semi").mapInArrow(_split_batches(starts, part), CONTEXT)
    return spans.groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes of ``spans``, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def _keyed(docs: DataFrame) -> Column:
    return F.unhex(F.md5(F.encode(F.coalesce(docs["text"], F.lit("")), "utf-8")))


def _with_cuts(docs: DataFrame, size: int) -> DataFrame:
    """Rows of ``docs`` as ``doc``, with ``spans`` to cut out of the text, or null."""
    row = docs.select(F.struct(*docs.columns).alias("doc"), _keyed(docs).alias("text_key"))
    return row.join(repeated_spans(docs, size), "text_key", "left")


def _cut_row(text: pa.Scalar, spans: pa.Scalar) -> tuple[bytes, bytes, int]:
    """A text, what stays of it, and the number of runs removed."""
    data = (text.as_py() or "").encode()
    pairs = [(x["start"], x["end"]) for x in spans.as_py() or []]
    return data, *cut_spans(data, pairs)


def repeat_report(docs: DataFrame, size: int = 400) -> DataFrame:
    """What is removed from every document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_sha256`` of the bytes that stay, one row per row of
    ``docs``.  A null text counts as empty.
    """
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, kept, runs = _cut_row(text, spans)
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            found = [pa.array(x) for x in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], names)

    joined = _with_cuts(docs.select(F.col("doc_id").cast("long"), "text"), size).select("doc.doc_id", "doc.text", "spans")
    return joined.mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, size: int = 400) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; no row is dropped.

    Characters of which a cut leaves only some bytes are removed with it.
    """

    whole = _with_cuts(docs, size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = batch.column(0), batch.column(1)
            texts = [_cut_row(text, own)[1].decode("utf-8", "ignore") if own.is_valid else text.as_py() for text, own in zip(rows.field("text"), spans)]
            columns = [pa.array(texts, pa.string()) if x.name == "text" else rows.field(x.name) for x in rows.type]
            yield pa.RecordBatch.from_arrays(columns, [x.name for x in rows.type])

    return whole.select("doc", "spans").mapInArrow(cut, docs.schema)


def repeat_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that repeat."""
    return repeat_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
