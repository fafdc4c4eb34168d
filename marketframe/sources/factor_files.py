"""Monthly factor CSV files as delivered.

A factor file starts with the header ``,Mkt-RF,SMB,HML,RF`` (its first name
blank), then monthly lines, then whatever the publisher appends.  Only the
first N data lines count, in file order, so the reader numbers the lines of
each file from the scan itself (see ``marketframe.sources.lines``) and cuts
before parsing.  The cells are then parsed from the line text with Spark's
CSV parser, so quoted commas stay inside their cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import decoded_path
from marketframe.plans.factors import MONTHLY_LINES, FactorTable, normalise, write_factor_table
from marketframe.sources.inferred_csv import column_type, is_missing, typed
from marketframe.sources.lines import first_data_lines, number_lines, read_text_lines
from marketframe.sources.storage import fresh_path, write_table

LINE_SCHEMA = "period STRING, mkt_rf STRING, smb STRING, hml STRING, rf STRING"
HEADER_LINES = 1


def dataset_name(file: F.Column) -> F.Column:
    """File name without its directory and its '.csv' extension."""
    # On a whole path the pattern would be tried from every character, for every line.
    return F.regexp_extract(F.substring_index(file, "/", -1), r"^([^/]+?)(\.[cC][sS][vV])?$", 1)


def factor_lines_from_text(lines: DataFrame, n: int = MONTHLY_LINES) -> DataFrame:
    """The first n data lines of each file, parsed into the five text cells."""
    data = first_data_lines(lines, n, HEADER_LINES)
    cells = F.from_csv(F.col("value"), LINE_SCHEMA, {"quote": '"', "escape": '"', "nullValue": ""})
    return data.select(
        decoded_path(dataset_name(F.col("file"))).alias("dataset"),
        "line_no",
        cells.alias("c"),
    ).select("dataset", "line_no", "c.*")


def read_factor_csv(spark: SparkSession, paths: str | list[str], n: int = MONTHLY_LINES) -> FactorTable:
    """Factor files to the normalised factor table and the rejected files."""
    return normalise(factor_lines_from_text(read_text_lines(spark, paths), n))


def read_factor_csv_job(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """Reads factor files, writes the table and the rejects, returns the table."""
    result = read_factor_csv(spark, paths)
    return write_factor_table(result, out or fresh_path(spark, "factor_csv")).table


@dataclass
class TypedFactorFiles:
    """The column types of every file, and the files' first lines with those types.

    ``tables`` has one table for each combination of column types that occurs,
    named by it, such as ``BIGINT-DOUBLE-DOUBLE-DOUBLE-DOUBLE``.
    """

    schemas: DataFrame
    tables: dict[str, DataFrame]


COLUMNS = 5


def read_factor_files_inferred(spark: SparkSession, paths: str | list[str], n: int = MONTHLY_LINES, out: str | None = None) -> TypedFactorFiles:
    """Factor files read with the column types that their first ``n`` data lines show.

    Later lines never change a type.  Spaces around a number don't matter, and a
    cell of spaces only is text.  ``schemas`` has one row per file and column:
    ``dataset``, ``column_no`` from 1, ``column_name`` (Date for the blank one),
    ``column_type`` and ``n_missing``.  Tables are written under ``out``.
    """
    out = out or fresh_path(spark, "factor_types")
    names = [f"c{i}" for i in range(1, COLUMNS + 1)]
    cells = F.from_csv("value", ", ".join(f"{x} STRING" for x in names), {"quote": '"', "escape": '"', "nullValue": ""})
    lines = number_lines(read_text_lines(spark, paths)).where(F.col("line_pos") <= HEADER_LINES + n)
    lines = lines.select(decoded_path(dataset_name(F.col("file"))).alias("dataset"), "line_pos", cells.alias("cells"))
    lines = write_table(lines.select("dataset", "line_pos", "cells.*"), f"{out}/lines")
    each = lines.select("dataset", "line_pos", F.posexplode(F.array(*names)).alias("column_no", "cell"))
    header = F.col("line_pos") <= HEADER_LINES
    data = F.when(~header, F.coalesce("cell", F.lit("")))
    schemas = each.groupBy("dataset", (F.col("column_no") + 1).alias("column_no")).agg(
        F.coalesce(F.max(F.when(header, F.col("cell"))), F.lit("Date")).alias("column_name"),
        column_type(data, padded=True).alias("column_type"),
        F.count(F.when(data.isNotNull() & is_missing(data), 1)).alias("n_missing"),
    )
    schemas = write_table(schemas, f"{out}/schemas")
    in_order = F.array_sort(F.collect_list(F.struct("column_no", "column_type")))
    shapes = schemas.groupBy("dataset").agg(F.array_join(F.transform(in_order, lambda x: x["column_type"]), "-").alias("shape"))
    shaped = lines.where(~header).join(shapes, "dataset")
    tables = {}
    for (shape,) in shapes.select("shape").distinct().collect():  # three types in each of five columns
        values = [typed(F.col(x) if kind == "STRING" else F.trim(x), kind).alias(x) for x, kind in zip(names, shape.split("-"))]
        own = shaped.where(F.col("shape") == shape).select("dataset", (F.col("line_pos") - HEADER_LINES).alias("line_no"), *values)
        tables[shape] = write_table(own, f"{out}/tables/{shape}")
    return TypedFactorFiles(schemas, tables)
