"""Ingest daily-bar CSV files as they land in a folder.

Each micro-batch parses its new files with the fixed price schema; lines
whose numeric fields do not parse go to the quarantine partition, the rest
are appended to the typed price table.  Files can arrive in any order and
hold bars of any dates; the table is one row per data line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions.columns import null_nan
from marketframe.sources.files import CORRUPT, TYPED_CSV_OPTIONS
from marketframe.sources.schemas import PRICE_SCHEMA
from marketframe.streaming.ingest import BATCH, run_until_caught_up, trigger_options, write_batch


def start_price_ingest(
    spark: SparkSession,
    incoming: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Starts the ingest of CSV files from ``incoming`` into ``table``.

    ``table`` holds two partitions per micro-batch: ``quarantined=false``
    (typed rows) and ``quarantined=true`` (raw bad lines with their file).
    """
    with_corrupt = T.StructType([*PRICE_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    reader = (
        spark.readStream.options(**TYPED_CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(with_corrupt)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(incoming).select(
        *[
            null_nan(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in PRICE_SCHEMA.fields
        ],
        F.col(CORRUPT),
        F.input_file_name().alias("source_file"),
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("quarantined", F.col(CORRUPT).isNotNull())
        write_batch(flagged, table, batch_id, ("quarantined",))

    return (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def ingest_available(spark: SparkSession, incoming: str, table: str, checkpoint: str, files_per_batch: int | None = None):
    """Processes every file that has arrived, then stops."""
    return run_until_caught_up(start_price_ingest(spark, incoming, table, checkpoint, files_per_batch))


def price_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed price table written so far."""
    rows = spark.read.parquet(table).where(F.col("quarantined").cast("string") == F.lit("false"))
    return rows.select(*[f.name for f in PRICE_SCHEMA.fields])


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.parquet(table).where(F.col("quarantined").cast("string") == F.lit("true"))
    return rows.select("source_file", F.col(CORRUPT).alias("line"), BATCH)
