"""Answer zero-rate requests as they arrive, against stored curves.

The curves are fixed: their clean points and statistics are computed once
and written, and every micro-batch joins its requests with those tables.
A re-sent request is dropped by a streaming deduplication keyed on
request_id, whose state lives in the checkpoint; there is no watermark, so a
request that arrives late, with an old timestamp, is still answered.  (For
a large id space, run the session with the RocksDB state store provider.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.curves import bracket, interpolate
from marketframe.plans.rates import usable_curves
from marketframe.sources.storage import write_table
from marketframe.streaming.ingest import run_until_caught_up, trigger_options, write_batch

REQUEST_SCHEMA = "request_id BIGINT, curve_id BIGINT, maturity BIGINT, requested_at TIMESTAMP"
ANSWER_COLUMNS = ["request_id", "curve_id", "maturity", "zero_rate"]


def store_curves(points: DataFrame, out: str) -> None:
    """Writes the interpolation tables of fixed curves once."""
    per_x, usable = usable_curves(points)
    write_table(per_x, f"{out}/points")
    write_table(usable, f"{out}/stats")


def start_rate_answers(
    spark: SparkSession,
    incoming: str,
    curves: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Starts answering request files landing in ``incoming``; answers go to ``out``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(incoming).dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        per_x = spark.read.parquet(f"{curves}/points")
        stats = spark.read.parquet(f"{curves}/stats")
        b = bracket(batch.select("request_id", "curve_id", "maturity"), per_x, stats, "curve_id", "maturity", "days", ("rate",))
        rate = interpolate(F.col("x0"), F.col("rate0"), F.col("x1"), F.col("rate1"), F.col("maturity")) / 100.0
        answers = b.select(
            "request_id", "curve_id", "maturity", F.when(F.col("x1").isNotNull(), rate).alias("zero_rate")
        )
        write_batch(answers, out, batch_id)

    return (
        requests.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def answer_available(spark: SparkSession, incoming: str, curves: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    return run_until_caught_up(start_rate_answers(spark, incoming, curves, out, checkpoint, files_per_batch))


ANSWER_SCHEMA = "request_id BIGINT, curve_id BIGINT, maturity BIGINT, zero_rate DOUBLE, batch BIGINT"


def answers(spark: SparkSession, out: str) -> DataFrame:
    """Every answer written so far, one row per request."""
    return spark.read.schema(ANSWER_SCHEMA).parquet(out).select(*ANSWER_COLUMNS)
