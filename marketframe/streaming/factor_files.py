"""Normalise monthly factor files as they land in a folder.

The file source hands every new file to exactly one micro-batch, whole, so
each batch can number its files' lines and apply the first-N-lines rule of
the batch reader.  Accepted rows go to the factor table, rejected files to
the rejects table, both partitioned by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.plans.factors import MONTHLY_LINES, TABLE_COLUMNS, normalise
from marketframe.sources.factor_files import factor_lines_from_text
from marketframe.streaming.ingest import run_until_caught_up, trigger_options, write_batch


def start_factor_ingest(
    spark: SparkSession,
    incoming: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    n: int = MONTHLY_LINES,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Starts normalising factor CSV files from ``incoming`` into ``out``.

    ``out/table`` receives accepted rows and ``out/rejected`` one row per
    rejected file.
    """
    reader = spark.readStream.format("text").option("pathGlobFilter", "*.[cC][sS][vV]")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.load(incoming).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block_start"),
        "value",
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        counted = factor_lines_from_text(batch, n).persist()  # three passes follow: the verdicts and two tables
        try:
            result = normalise(counted)
            write_batch(result.table, f"{out}/table", batch_id)
            write_batch(result.rejected, f"{out}/rejected", batch_id)
        finally:
            counted.unpersist()

    return (
        lines.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def ingest_available(spark: SparkSession, incoming: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    return run_until_caught_up(start_factor_ingest(spark, incoming, out, checkpoint, files_per_batch))


TABLE_SCHEMA = "dataset STRING, line_no BIGINT, Date DATE, mkt_rf DOUBLE, smb DOUBLE, hml DOUBLE, rf DOUBLE, batch BIGINT"
REJECTED_SCHEMA = (
    "dataset STRING, n_lines BIGINT, n_bad_lines BIGINT, first_bad_line BIGINT, reason STRING, batch BIGINT"
)


def factor_table(spark: SparkSession, out: str) -> DataFrame:
    """The factor table of every file processed so far."""
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{out}/table").select(*TABLE_COLUMNS)


def rejected_files(spark: SparkSession, out: str) -> DataFrame:
    """One row per rejected file, with the batch that processed it."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{out}/rejected")
