"""Token ids of a corpus in compact, indexed files.

The ids of all documents form one stream.  Blocks of the stream are stored in
patched frame-of-reference form: the smallest id of the block is subtracted,
the differences are packed at a width that fits most of them, and the few larger
ones lose their upper bits to an exception list.  An index of block starts lets
a reader unpack any range of ids on its own.

Files are Parquet tables with one row per segment, a run of whole documents:

* ``part``, ``segment``: where the segment stands in the corpus;
* ``doc_id``, ``n_tokens``: its documents in order, with their numbers of ids;
* ``blocks``: the packed blocks, one after the other;
* ``block_starts``: the byte at which each block begins.

A block is a header of five little-endian numbers (ids u4, smallest id u4, width
u1, number of exceptions u4, bytes of packed differences u4), the packed
differences (lowest bit first), the places of the exceptions (u4), and their
upper bits (u4).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.encoding import append_id, ids_crc32, slices, text_encoder, tokenizer_path
from marketframe.sources.storage import fresh_path

BLOCK_IDS = 65_536
#: Share of a block's ids that fits the packed width; the others are exceptions.
PERCENTILE = 98
HEADER = np.dtype([("ids", "<u4"), ("least", "<u4"), ("width", "u1"), ("exceptions", "<u4"), ("packed", "<u4")])

SEGMENT = "doc_id array<bigint>, n_tokens array<bigint>, blocks binary, block_starts array<bigint>"
NAMES = ["doc_id", "n_tokens", "blocks", "block_starts"]


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at least one id."""
    least = ids.min()
    rest = (ids - least).astype("<u4")
    width = int(np.percentile(rest, PERCENTILE, method="higher")).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    packed = np.packbits(bits, bitorder="little").tobytes()
    header = np.array([(len(ids), least, width, len(odd), len(packed))], HEADER)
    upper = rest[odd] >> np.uint32(width) if len(odd) else rest[:0]
    return b"".join([header.tobytes(), packed, odd.astype("<u4").tobytes(), upper.astype("<u4").tobytes()])


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    n, least, width, n_odd, size = np.frombuffer(data, HEADER, 1, start)[0].tolist()
    at = start + HEADER.itemsize
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
    whole = np.zeros((n, 4), np.uint8)
    if width:
        short = np.packbits(bits, axis=1, bitorder="little")
        whole[:, : short.shape[1]] = short
    ids = whole.view("<u4").ravel()
    odd = np.frombuffer(data, "<u4", n_odd, at + size)
    ids[odd] |= np.frombuffer(data, "<u4", n_odd, at + size + 4 * n_odd) << np.uint32(width) if n_odd else ids[odd]
    return ids + np.uint32(least)


def pack(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """All blocks of a run of ids, and the byte at which each begins."""
    blocks = [pack_block(ids[i : i + block_ids]) for i in range(0, len(ids), block_ids)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])]).tolist() if blocks else []


def read_ids(blocks: bytes, starts: list[int], first: int, n: int, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """Ids ``first`` to ``first + n`` of a segment, unpacking only the blocks that hold them."""
    if n == 0:
        return np.zeros(0, np.uint32)
    low, high = first // block_ids, (first + n - 1) // block_ids
    found = np.concatenate([unpack_block(blocks, starts[i]) for i in range(low, high + 1)])
    return found[first - low * block_ids :][:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Writes the ids of all texts, in ascending doc_id order, and returns the files' table.

    Each document ends with ``end_id``.  A null text counts as empty; rows
    without doc_id come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, counts = append_id(*encoder.encode(batch.column(1).slice(a, b - a)), end_id)
                blocks, starts = pack(ids)
                row = [batch.column(0).slice(a, b - a).to_pylist(), counts.tolist(), blocks, starts]
                kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], NAMES)

    spark = docs.sparkSession
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    number = F.monotonically_increasing_id()  # the partition in the upper bits, the row in the lower 33
    segments = ordered.mapInArrow(encode, SEGMENT).select(
        F.shiftright(number, 33).cast("int").alias("part"), number.bitwiseAND(F.lit((1 << 33) - 1)).alias("segment"), "*"
    )
    segments.write.parquet(path)
    return spark.read.parquet(path)


def document_index(files: DataFrame) -> DataFrame:
    """Place, length and checksum of every document, read back from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, doc_ids, counts, blocks, starts = (batch.column(k)[i].as_py() for k in range(5))
                firsts = np.cumsum(counts) - counts
                ids = read_ids(blocks, starts, 0, int(sum(counts)))
                sums = [ids_crc32(ids[a : a + n]) for a, n in zip(firsts.tolist(), counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(firsts + start, pa.int64()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("part", "segment", size.alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))  # one row per written partition
    parts = parts.select("part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    starts = sizes.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0))).join(parts, "part").select("part", "segment", (F.col("base") + F.col("within")).alias("start"))
    return files.join(starts, ["part", "segment"]).select("start", *NAMES).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token files of all documents and reads every document back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return document_index(write_token_files(docs, fresh_path(spark, "tokens"), tokenizer_path("byte_bpe_50k.json")))
