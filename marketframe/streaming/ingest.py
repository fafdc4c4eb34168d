"""Shared pieces of the streaming jobs.

Every job here treats a folder as a stream of files with Structured
Streaming's file source, whose checkpointed log records which files each
micro-batch took: after a stop, the query resumes with the files that
arrived meanwhile and never reads a file twice.  Micro-batches are written
with ``foreachBatch`` into partitions named by the batch id, replacing only
those partitions, so a batch replayed after a failure rewrites its own
output instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Writes one micro-batch's rows, replacing what an earlier try of the batch wrote."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Waits for an available-now query to finish and re-raises its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def trigger_options(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}
