"""Exact token counts of whole texts, huge ones included.

A huge document is encoded in overlapping chunks, so that memory is bounded by
the chunk.  Two neighbouring encodings are spliced where both have a token
boundary in front of a space between two visible characters: a byte-pair
tokenizer cuts texts there whatever stands around, so from that point on both
encodings agree with that of the whole text.  Without such a point in the
overlap, the overlap is widened until there is one or the text ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.encoding import TextEncoder, slices, text_encoder, tokenizer_path

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

#: A space at which the text is always cut; the lookarounds read no further.
STABLE = re.compile(r"(?<=\S) (?=\S)")


def _common_boundary(text: str, left, left_start: int, right, right_start: int, end: int) -> tuple[int, int, int] | None:
    """A stable boundary of both encodings in the overlap, and its token in each.

    ``left`` encodes the text from ``left_start`` to ``end``, ``right`` from
    ``right_start`` on.  The last character is left out, since what follows it
    is unknown to ``left``.
    """
    for found in STABLE.finditer(text, right_start + 1, end - 1):
        at = found.start()
        a, b = left.char_to_token(at - left_start), right.char_to_token(at - right_start)
        if a is None or b is None:
            continue
        if left.token_to_chars(a)[0] == at - left_start and right.token_to_chars(b)[0] == at - right_start:
            return at, a, b
    return None


def count_huge(encoder: TextEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, never encoding much more than ``chunk`` characters at once.

    Only a stretch without any stable boundary is encoded in one piece, however
    long it is.
    """
    encode = lambda start, end: encoder.tokenizer.encode(text[start:end], add_special_tokens=False)
    start, end = 0, min(chunk, len(text))
    left, first, total = encode(start, end), 0, 0  # `first`: the token of `left` that is not yet counted
    width = overlap
    while end < len(text):
        right_start = max(start, end - width)
        right_end = min(len(text), right_start + max(chunk, 2 * width))
        right = encode(right_start, right_end)
        shared = _common_boundary(text, left, start, right, right_start, end)
        if shared and shared[1] >= first:
            total += shared[1] - first
            start, end, left, first, width = right_start, right_end, right, shared[2], overlap
        elif right_start > start:
            width *= 2
        else:  # no stable boundary in all of `left`: carry on with a longer one
            left, end, width = encode(start, right_end), right_end, overlap
            chunk = max(chunk, 2 * (end - start))
    return total + len(left) - first


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of every document's text under the tokenizer file ``tokenizer``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per row of ``docs``.  A null text
    counts as empty.  Texts of more than ``chunk`` characters are counted in
    overlapping chunks.  Texts holding one of the tokenizer's special strings
    are encoded whole, since those may join or part what stands around them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            huge = np.flatnonzero(pc.utf8_length(texts).to_numpy(zero_copy_only=False) > chunk)
            huge = [i for i in huge.tolist() if not any(word in texts[i].as_py() for word in encoder.special)]
            short = np.setdiff1d(np.arange(len(texts)), huge)
            n_tokens = np.zeros(len(texts), np.int64)
            rest = texts.take(pa.array(short, pa.int64()))
            for a, b in slices(rest):
                n_tokens[short[a:b]] = encoder.encode(rest.slice(a, b - a))[1]
            for i in huge:
                n_tokens[i] = count_huge(encoder, texts[i].as_py(), chunk)
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = narrow.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of all documents under the byte-level tokenizer, against a limit of 1024."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
