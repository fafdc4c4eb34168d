"""Keep the panel feature table current while price rows keep arriving.

A late row changes its neighbours: the return of the bar before it and the
lagged and forward-filled volume features of the bars after it.  So each
micro-batch

1. appends its rows to a price history partitioned by ticker bucket (a hash
   of the ticker) and batch;
2. recomputes the features of the buckets it touched from their whole
   history, with the same job as the batch feature table;
3. replaces exactly those buckets of the feature table.

The feature table never holds a stale copy of a row, rows are never dropped
for being late, and a replayed batch rewrites the same partitions.  The
number of touched buckets is at most ``buckets``, which bounds the one list
Spark's driver handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.plans.prices import COUNTRY, HI, LO, panel_features
from marketframe.sources.schemas import PRICE_DDL
from marketframe.streaming.ingest import BATCH, run_until_caught_up, trigger_options

PRICE_SCHEMA = PRICE_DDL
FEATURE_COLUMNS = ["row_nr", "Ticker", "Date", "Return", "Volume", "ChangeVol", "LagVol", "ChangeLagVol"]
BUCKET = "bucket"


def ticker_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("Ticker")), F.lit(buckets)).cast("int")


def start_feature_refresh(
    spark: SparkSession,
    incoming: str,
    history: str,
    out: str,
    checkpoint: str,
    buckets: int = 64,
    country: str = COUNTRY,
    lo: str = LO,
    hi: str = HI,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Starts refreshing the feature table ``out`` from price files in ``incoming``."""
    reader = spark.readStream.schema(PRICE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(incoming).withColumn(BUCKET, ticker_bucket(buckets))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, BATCH)
            .parquet(history)
        )
        touched = [r[BUCKET] for r in batch.select(BUCKET).distinct().collect()]
        if not touched:
            return
        past = spark.read.parquet(history).where(F.col(BUCKET).isin(touched)).drop(BATCH)
        features = panel_features(past, country, lo, hi).withColumn(BUCKET, ticker_bucket(buckets))
        (
            features.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(out)
        )

    return (
        rows.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def refresh_available(spark: SparkSession, incoming: str, history: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    return run_until_caught_up(start_feature_refresh(spark, incoming, history, out, checkpoint, files_per_batch=files_per_batch))


FEATURE_SCHEMA = (
    "row_nr BIGINT, Ticker STRING, Date STRING, Return DOUBLE, Volume BIGINT, ChangeVol DOUBLE, "
    "LagVol BIGINT, ChangeLagVol DOUBLE, bucket INT"
)


def feature_table(spark: SparkSession, out: str) -> DataFrame:
    """The current feature table."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(out).select(*FEATURE_COLUMNS)
