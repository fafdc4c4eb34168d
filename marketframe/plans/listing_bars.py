"""One trusted bar per listing and trading day, and how complete they are.

A delivered price line names only a symbol; ``bar_listings`` says which listing
it was downloaded for.  Lines repeat, and late corrections repeat an earlier day
with new values at the end of the file.  A line's day is the calendar date twelve
hours after its clock reading, whatever the offset: midnight written in UTC then
still falls on the exchange's day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import null_nan
from marketframe.plans.prices import load_prices
from marketframe.sources.storage import fresh_path, write_table

VALUES = ["Open", "High", "Low", "Close", "Volume", "Dividends", "Splits"]

# A date alone, or a date and time with an offset.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATED = _DATE + r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][+-][0-9]{2}:[0-9]{2})?\z"
_MONDAY = "1900-01-01"


@dataclass
class CurrentBars:
    """The trusted bars, and the lines that cannot be used, each with its reason."""

    bars: DataFrame
    unusable: DataFrame


def trading_day(date: str = "Date") -> Column:
    """The day a line's date text belongs to; NULL for any other text or an impossible date."""
    day = F.when(F.col(date).rlike(_DATED), F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd"))
    # text without a time gives no hour, which counts as midnight
    afternoon = F.coalesce(F.substring(date, 12, 2) >= F.lit("12"), F.lit(False))
    return F.date_add(day, afternoon.cast("int"))


def listing_lines(prices: DataFrame, bar_listings: DataFrame, *columns: str) -> DataFrame:
    """Every price line with its ``listing_id`` and ``day``, NULL where it has none, and ``columns``."""
    lines = prices.select("row_nr", trading_day().alias("day"), *columns)
    return lines.join(bar_listings.select("row_nr", "listing_id"), "row_nr", "left")


def current_bars(prices: DataFrame, bar_listings: DataFrame, out: str | None = None) -> CurrentBars:
    """Writes the latest usable line of every listing and day, and the unusable lines.

    A line is usable if it has a listing, a day and a finite close above zero.
    All lines are written once, with the ``reason`` where they are not usable,
    under ``out`` or a fresh folder.  The bars are then one aggregation over the
    usable ones, combined before the shuffle, whose groups are single days.
    """
    spark = prices.sparkSession
    out = out or fresh_path(spark, "current_bars")
    close = F.col("Close")
    reason = (
        F.when(F.col("listing_id").isNull(), "no listing")
        .when(F.col("day").isNull(), "no day")
        .when(close.isNull(), "no close")
        .when((close <= 0) | (close == float("inf")), "close is not a positive number")
    )
    values = [F.col(c) if c == "Volume" else null_nan(c).alias(c) for c in VALUES]
    lines = listing_lines(prices.select("row_nr", "Date", *values), bar_listings, "Date", *VALUES).withColumn("reason", reason)
    lines = write_table(lines, f"{out}/lines")
    latest = [F.max_by(c, "row_nr").alias(c) for c in VALUES]
    bars = lines.where("reason is null").groupBy("listing_id", "day").agg(F.max("row_nr").alias("row_nr"), *latest)
    return CurrentBars(write_table(bars, f"{out}/bars"), lines.where("reason is not null"))


def weekdays_until(day: Column) -> Column:
    """How many Mondays to Fridays there are from a fixed Monday to ``day``, both included."""
    n = F.datediff(day, F.lit(_MONDAY).cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))


def is_trading_day(day: Column) -> Column:
    """Monday to Friday, other than 1 January and 25 December."""
    return (F.weekday(day) < 5) & ~F.date_format(day, "MM-dd").isin("01-01", "12-25")


def trading_days_between(first: Column, last: Column) -> Column:
    """The number of trading days from ``first`` to ``last``, both included; 0 for an empty period.

    Weekdays are counted by arithmetic, and the two holidays once a year.
    """
    holidays = F.flatten(
        F.transform(F.sequence(F.year(first), F.year(last)), lambda y: F.array(F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(25))))
    )
    closed = F.size(F.filter(holidays, lambda day: (day >= first) & (day <= last) & (F.weekday(day) < 5)))
    return F.when(first <= last, weekdays_until(last) - weekdays_until(F.date_sub(first, 1)) - closed).otherwise(0).cast("long")


def bars_coverage(listings: DataFrame, prices: DataFrame, bar_listings: DataFrame) -> DataFrame:
    """Trading days expected, found and missing for every listing.

    Days are expected from ``listed_on`` to ``delisted_on`` or, while that is
    null, the latest day of the panel.  ``stray_days`` are days with a bar that
    aren't expected.  Any line counts as a bar of its listing and day, and a day
    counts once.
    """
    latest = prices.agg(F.max(trading_day())).first()[0]
    period = listings.select("listing_id", "ticker", "listed_on", F.coalesce("delisted_on", F.lit(latest).cast("date")).alias("until"))
    held = listing_lines(prices, bar_listings).where("listing_id is not null and day is not null").select("listing_id", "day").distinct()
    day = F.col("day")
    expected = is_trading_day(day) & day.between(F.col("listed_on"), F.col("until"))
    found = held.join(period.select("listing_id", "listed_on", "until"), "listing_id").groupBy("listing_id").agg(
        F.count(F.when(expected, 1)).alias("found_days"), F.count("*").alias("n_days")
    )
    days = trading_days_between(F.col("listed_on"), F.col("until"))
    counted = period.withColumn("expected_days", days).join(found, "listing_id", "left").fillna(0, ["found_days", "n_days"])
    return counted.select(
        "listing_id",
        "ticker",
        "expected_days",
        "found_days",
        (F.col("expected_days") - F.col("found_days")).alias("missing_days"),
        (F.col("n_days") - F.col("found_days")).alias("stray_days"),
        F.when(F.col("expected_days") > 0, F.col("found_days") / F.col("expected_days")).alias("coverage"),
    )


# Jobs of (spark, data folder).


def load_bar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/bar_listings.parquet")


def load_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(load_prices(spark, data_dir), load_bar_listings(spark, data_dir)).bars


def current_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the table of current bars and the unusable lines; returns the table."""
    return load_current_bars(spark, data_dir)


def bars_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    return bars_coverage(listings, load_prices(spark, data_dir), load_bar_listings(spark, data_dir))
