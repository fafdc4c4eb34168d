"""Monthly factor files: market, size and value factors, normalised.

A factor dataset is one monthly three-factor CSV file.  Only its first
``N = 1188`` data lines count (99 years of months); whatever follows, such as
a yearly section or a note, is never read.  A dataset is accepted when every
counted line has a ``yyyyMM`` period and four cells that are empty or plain
decimal numbers; otherwise it is rejected as a whole and reported.  Accepted
lines are dated by month, and the market, size and value factors turned from
percent into fractions; the risk-free rate stays in percent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import (
    from_percent,
    is_decimal_or_empty,
    is_year_month,
    trimmed_decimal,
    year_month,
)
from marketframe.sources.storage import fresh_path, write_table

MONTHLY_LINES = 1188
# Line numbers per ranking block of a dataset with irregular numbering.
LINE_BLOCK = 1 << 16
CELLS = ("mkt_rf", "smb", "hml", "rf")
SCALED = ("mkt_rf", "smb", "hml")
TABLE_COLUMNS = ["dataset", "line_no", "Date", *CELLS]


@dataclass
class FactorTable:
    """Accepted factor rows and the datasets that were rejected, with why."""

    table: DataFrame
    rejected: DataFrame


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/factor_lines.parquet")


def first_lines(lines: DataFrame, n: int = MONTHLY_LINES, block: int = LINE_BLOCK) -> DataFrame:
    """The n lines with the smallest line_no of every dataset.

    Line numbers normally run 1, 2, 3, ... and the answer is simply
    ``line_no <= n``, which reaches the scan.  Two small map-side-combined
    aggregations over one scan check that per dataset, when this is called.
    Datasets whose numbers have gaps, copies or start elsewhere are ranked
    instead, and only they pay for it (see ``_ranked_first_lines``; ``block`` is
    its ranking block).
    """
    no = F.col("line_no")
    in_range = (no >= 1) & (no <= n)
    # One scan, one shuffle: per (dataset, number in 1..n) the copies of each
    # number (at most n groups per dataset), and per dataset the bounds.
    counted = lines.select("dataset", no, F.when(in_range, no).alias("__mf_in"))
    sets = counted.groupingSets([["dataset", "__mf_in"], ["dataset"]], "dataset", "__mf_in").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_no").alias("low"),
        F.max("line_no").alias("high"),
        F.grouping("__mf_in").alias("__mf_whole"),
    )
    number = (F.col("__mf_whole") == 0) & F.col("__mf_in").isNotNull()
    whole = F.col("__mf_whole") == 1
    shape = sets.groupBy("dataset").agg(
        F.count(F.when(number, 1)).alias("k"),
        F.max(F.when(number, F.col("__mf_in"))).alias("top"),
        F.max(F.when(number, F.col("copies"))).alias("copies"),
        F.min(F.when(whole, F.col("low"))).alias("low"),
        F.max(F.when(whole, F.col("high"))).alias("high"),
    )
    # k distinct numbers in 1..top, without copies, are exactly 1..k; they are
    # the first n lines when k = n or when no line lies beyond n.
    regular = (
        (F.col("low") >= 1)
        & (F.coalesce(F.col("copies"), F.lit(2)) == 1)
        & (F.col("k") == F.col("top"))
        & ((F.col("k") == n) | (F.col("high") <= n))
    )
    flags = shape.select("dataset", F.coalesce(regular, F.lit(False)).alias("regular"))
    if flags.where(~F.col("regular")).isEmpty():
        return lines.where(in_range)
    simple = lines.join(flags.where("regular"), "dataset", "left_semi").where(in_range)
    odd = lines.join(flags.where(~F.col("regular")), "dataset", "left_semi")
    return simple.unionByName(_ranked_first_lines(odd, n, block))


def _ranked_first_lines(lines: DataFrame, n: int, block: int = LINE_BLOCK) -> DataFrame:
    """The n smallest distinct line numbers of every dataset, by ranking.

    Lines are counted per (dataset, block of ``block`` line numbers) by a
    map-side-combined aggregation; a per-dataset window over those counts,
    one row per block, gives how many lines come before each block.  Only
    blocks starting before the n-th line are ranked, each by its own window
    of at most ``block`` lines, so no task holds a whole dataset.
    """
    no = F.col("line_no")
    distinct = lines.dropDuplicates(["dataset", "line_no"]).withColumn(
        "__mf_blk", F.floor(no / F.lit(block)).cast("long")
    )
    counts = distinct.groupBy("dataset", "__mf_blk").agg(F.count(F.lit(1)).alias("__mf_n"))
    by_block = Window.partitionBy("dataset").orderBy("__mf_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        "dataset",
        "__mf_blk",
        F.coalesce(F.sum("__mf_n").over(by_block), F.lit(0)).alias("__mf_before"),
    ).where(F.col("__mf_before") < F.lit(n))
    in_block = Window.partitionBy("dataset", "__mf_blk").orderBy(no)
    rank = F.col("__mf_before") + F.row_number().over(in_block)
    return (
        distinct.join(before, ["dataset", "__mf_blk"])
        .withColumn("__mf_rank", rank)
        .where(F.col("__mf_rank") <= F.lit(n))
        .drop("__mf_blk", "__mf_before", "__mf_rank")
    )


def normalise(taken: DataFrame) -> FactorTable:
    """Accepts or rejects each dataset of already-taken lines and normalises.

    ``taken`` has dataset, line_no, period and the four text cells.
    """
    valid = is_year_month("period")
    for c in CELLS:
        valid = valid & is_decimal_or_empty(c)
    verdict = taken.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~valid, 1)).alias("n_bad_lines"),
        F.min(F.when(~valid, F.col("line_no"))).alias("first_bad_line"),
    )
    good = verdict.where(F.col("n_bad_lines") == 0).select("dataset")
    accepted = taken.join(good, "dataset", "left_semi")
    table = accepted.select(
        "dataset",
        F.col("line_no").cast("long").alias("line_no"),
        year_month("period").alias("Date"),
        *[
            (from_percent(trimmed_decimal(c)) if c in SCALED else trimmed_decimal(c)).alias(c)
            for c in CELLS
        ],
    )
    rejected = verdict.where(F.col("n_bad_lines") > 0).select(
        "dataset",
        "n_lines",
        "n_bad_lines",
        "first_bad_line",
        F.lit("a counted line is not a yyyyMM month with numeric cells").alias("reason"),
    )
    return FactorTable(table, rejected)


def factor_table(lines: DataFrame, n: int = MONTHLY_LINES) -> FactorTable:
    """The normalised factor table of raw factor lines.

    The counted lines are found and written once; both result tables read them
    from there.
    """
    return normalise(write_table(first_lines(lines, n), fresh_path(lines.sparkSession, "counted_lines")))


def write_factor_table(result: FactorTable, out: str) -> FactorTable:
    """Writes the table and the rejects under ``out``; returns both read back."""
    return FactorTable(
        write_table(result.table, f"{out}/table"),
        write_table(result.rejected, f"{out}/rejected"),
    )


def factor_table_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the factor table and its rejected datasets; returns the table."""
    result = factor_table(load_lines(spark, data_dir))
    return write_factor_table(result, out or fresh_path(spark, "factor_table")).table


# Reference SQL (DuckDB) over a view ``factor_lines``.

_SQL_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$'"


def _sql_cell_ok(c: str) -> str:
    return f"(trim({c}) IS NULL OR trim({c}) = '' OR regexp_matches(trim({c}), {_SQL_NUM}))"


def _sql_cell(c: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({c}), {_SQL_NUM}) THEN CAST(trim({c}) AS DOUBLE) END)"


FACTOR_TABLE_SQL = f"""
WITH taken AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY line_no) AS rk
    FROM (SELECT DISTINCT * FROM factor_lines)
  ) WHERE rk <= {MONTHLY_LINES}
), checked AS (
  SELECT *, (coalesce(regexp_matches(trim(period), '^[0-9]{{6}}$')
             AND substr(trim(period), 5, 2) BETWEEN '01' AND '12', false)
        AND {' AND '.join(_sql_cell_ok(c) for c in CELLS)}) AS ok
  FROM taken
), good AS (
  SELECT dataset FROM checked GROUP BY dataset HAVING bool_and(ok)
)
SELECT dataset, CAST(line_no AS BIGINT) AS line_no,
  make_date(CAST(substr(trim(period), 1, 4) AS INTEGER), CAST(substr(trim(period), 5, 2) AS INTEGER), 1) AS Date,
  {_sql_cell('mkt_rf')} / 100 AS mkt_rf, {_sql_cell('smb')} / 100 AS smb,
  {_sql_cell('hml')} / 100 AS hml, {_sql_cell('rf')} AS rf
FROM checked WHERE dataset IN (SELECT dataset FROM good)"""


def factor_months(lines: DataFrame) -> DataFrame:
    """Every factor line's period as the first day of its month (NULL when not yyyyMM)."""
    return lines.select("dataset", "line_no", "period", year_month("period").alias("Date"))


def factor_fractions(lines: DataFrame) -> DataFrame:
    """Every factor line's cells as numbers: the three factors as fractions, rf in percent."""
    return lines.select(
        "dataset",
        "line_no",
        *[(from_percent(trimmed_decimal(c)) if c in SCALED else trimmed_decimal(c)).alias(c) for c in CELLS],
    )


def factor_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_months(load_lines(spark, data_dir))


def factor_fractions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_fractions(load_lines(spark, data_dir))


FACTOR_MONTHS_SQL = """
SELECT dataset, line_no, period,
  CASE WHEN coalesce(regexp_matches(trim(period), '^[0-9]{6}$') AND substr(trim(period), 5, 2) BETWEEN '01' AND '12', false)
  THEN make_date(CAST(substr(trim(period), 1, 4) AS INTEGER), CAST(substr(trim(period), 5, 2) AS INTEGER), 1) END AS Date
FROM factor_lines"""

FACTOR_FRACTIONS_SQL = f"""
SELECT dataset, line_no,
  {_sql_cell('mkt_rf')} / 100 AS mkt_rf, {_sql_cell('smb')} / 100 AS smb,
  {_sql_cell('hml')} / 100 AS hml, {_sql_cell('rf')} AS rf
FROM factor_lines"""
