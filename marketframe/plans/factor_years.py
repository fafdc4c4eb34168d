"""Yearly factors of the factor files, checked against the months of the same year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import from_percent, is_year_month, trimmed_decimal
from marketframe.plans.factors import CELLS, SCALED, load_lines
from marketframe.sources.storage import write_result


def factor_years(lines: DataFrame) -> DataFrame:
    """One row per dataset and year that has a yearly line.

    The factors are fractions and the risk-free rate is in percent, as in the
    monthly table.  Beside them stand the market factor and the risk-free rate
    compounded from the year's twelve months, null if a month lacks either.  Of
    lines that repeat a year or month, the first counts.
    """
    period = F.trim("period")
    yearly = period.rlike(r"^[0-9]{4}\z")
    cells = F.struct(*[trimmed_decimal(c).alias(c) for c in CELLS])
    dated = lines.where(yearly | is_year_month("period")).select("dataset", period.alias("period"), "line_no", cells.alias("cells"))
    first = dated.groupBy("dataset", "period").agg(F.min_by("cells", "line_no").alias("cells"))

    is_year = F.length("period") == 4
    market, free = from_percent("cells.mkt_rf"), from_percent("cells.rf")
    complete = ~is_year & market.isNotNull() & free.isNotNull()
    years = first.groupBy("dataset", F.substring("period", 1, 4).cast("int").alias("year")).agg(
        F.max(F.when(is_year, F.col("cells"))).alias("own"),
        F.count(F.when(complete, 1)).alias("n_months"),
        F.product(F.when(complete, 1 + market + free)).alias("with_market"),
        F.product(F.when(complete, 1 + free)).alias("risk_free"),
    )

    def of_whole_year(x: Column) -> Column:
        return F.when(F.col("n_months") == 12, F.when(F.abs(x) < 1e-12, 0.0).otherwise(x))

    return years.where("own is not null").select(
        "dataset",
        "year",
        *[(from_percent(f"own.{c}") if c in SCALED else F.col(f"own.{c}")).alias(c) for c in CELLS],
        "n_months",
        of_whole_year(F.col("with_market") - F.col("risk_free")).alias("mkt_rf_compounded"),
        of_whole_year(100 * (F.col("risk_free") - 1)).alias("rf_compounded"),
    )


def factor_years_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the table of yearly factors, and returns it."""
    return write_result(factor_years(load_lines(spark, data_dir)), "factor_years", out)
