"""Zero-curve files: one CSV per curve, filed by currency and date.

A curve file is ``<root>/<currency>/<yyyyMMdd>_<curve_id>.zero_rate.csv``
with the header ``days,rate`` and one line per point, the rate in percent.
The loader reads every such file of the tree in one scan and takes the
currency, curve date and curve id from each line's file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import decoded_path
from marketframe.sources.files import TYPED_CSV_OPTIONS
from marketframe.sources.storage import write_result

POINT_SCHEMA = "days BIGINT, rate DOUBLE"
FILE_PATTERN = "*.zero_rate.csv"

# <currency>/<yyyyMMdd>_<curve id>.zero_rate.csv at the end of a path.
_PATH = r"([^/]+)/([0-9]{8})_([0-9]+)\.zero_rate\.csv$"


def read_curve_files(spark: SparkSession, root: str) -> DataFrame:
    """All curve points under ``root``: curve_id, curve_date, currency, days, rate.

    One row per data line, repeats kept, the rate left in percent.  A file
    name that is not ``<yyyyMMdd>_<digits>`` (or names no real date) gives
    NULL path fields instead of failing the load.
    """
    raw = (
        spark.read.options(**TYPED_CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", FILE_PATTERN)
        .schema(POINT_SCHEMA)
        .csv(root)
    )
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, _PATH, 3).try_cast("long").alias("curve_id"),
        F.try_to_date(F.regexp_extract(path, _PATH, 2), "yyyyMMdd").alias("curve_date"),
        F.nullif(decoded_path(F.regexp_extract(path, _PATH, 1)), F.lit("")).alias("currency"),
        "days",
        "rate",
    )


def load_curve_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reads the curve file tree and writes it as one curve table."""
    return write_result(read_curve_files(spark, root), "curve_table", out)
