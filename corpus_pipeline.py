"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and
returns a DataFrame, which is written as Parquet and read back as the next
step's ``docs``.  All but the last keep the columns of ``documents``:

1. quality rules drop documents that are too short, repetitive or full of symbols;
2. near-duplicate removal keeps one document of each group;
3. passages of about 50 words or more that occur again are cut out;
4. sources are mixed to their target weights, which may repeat documents;
5. what is left is tokenized and packed into sequences of 2048 ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm.encoding import tokenizer_path
from marketframe.llm.mixing import mix_sources
from marketframe.llm.packing import pack_documents
from marketframe.llm.quality import keep_good
from marketframe.llm.simhash import drop_near_duplicates
from marketframe.llm.substring_dedup import remove_repeats
from marketframe.sources.storage import fresh_path, write_table

#: Bytes of a repeated passage: 50 words of running text are longer in all but rare cases.
PASSAGE_BYTES = 250

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeats(docs, PASSAGE_BYTES)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), fresh_path(spark, name))
    return docs
