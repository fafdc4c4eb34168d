"""Text lines of files with their position in the file.

CSV and text scans have no row index, and a large file is split over many
tasks.  A line's position is built from the scan itself: each line carries
its file and the start of the split that holds it, the lines of one split
are contiguous in one task and in file order, so counting lines per split
(a small table, one row per split) and summing those counts per file gives
every line its number without a window over whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the files as ``value``, with ``file`` and ``block_start``."""
    return spark.read.text(paths).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block_start"),
        "value",
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Lines with ``file``, ``line_pos`` (1-based in the file) and ``value``.

    ``text`` is a text scan with the columns of ``read_text_lines``, taken at
    the scan.
    """
    tagged = text.withColumn("__mf_id", F.monotonically_increasing_id())
    per_split = tagged.groupBy("file", "block_start").agg(
        F.count(F.lit(1)).alias("__mf_n"), F.min("__mf_id").alias("__mf_first")
    )
    offsets = per_split.select(
        "file",
        "block_start",
        "__mf_first",
        F.coalesce(
            F.sum("__mf_n").over(
                Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__mf_offset"),
    )
    # One row per split: lines stay in the task that reads them.
    numbered = tagged.join(F.broadcast(offsets), ["file", "block_start"])
    pos = F.col("__mf_offset") + (F.col("__mf_id") - F.col("__mf_first")) + 1
    return numbered.select("file", pos.cast("long").alias("line_pos"), "value")


def first_data_lines(text: DataFrame, n: int, header_lines: int = 1) -> DataFrame:
    """The first ``n`` lines after the header of every file, with ``line_no`` from 1."""
    numbered = number_lines(text)
    kept = numbered.where((F.col("line_pos") > header_lines) & (F.col("line_pos") <= header_lines + n))
    return kept.select("file", (F.col("line_pos") - header_lines).alias("line_no"), "value")
