"""Does a change in volume foretell returns?

Every day, the listings of each country are sorted into five portfolios by the
change in their volume, and the portfolios' next returns are averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import change, log_ratio
from marketframe.operators.ordering import number_rows
from marketframe.plans.listing_bars import load_current_bars

PORTFOLIOS = 5


def listing_features(bars: DataFrame) -> DataFrame:
    """Every bar with its forward log return and relative volume change within its listing.

    A listing has one bar a day at most, so its series fits one task.  A missing
    volume counts as the last known one.
    """
    series = Window.partitionBy("listing_id").orderBy("day")
    known = lambda row: F.last("Volume", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, row))
    nearby = bars.select("listing_id", "day", "Close", F.lead("Close").over(series).alias("next"), known(0).alias("now"), known(-1).alias("before"))
    return nearby.select("listing_id", "day", log_ratio("next", "Close").alias("Return"), change("now", "before").alias("ChangeVol"))


def volume_change_portfolios(bars: DataFrame, listings: DataFrame, portfolios: int = PORTFOLIOS) -> DataFrame:
    """Bars and mean next return of each portfolio, per country and day.

    Portfolio 1 holds the largest falls in volume.  Only bars whose return and
    volume change are both finite take part, and days with fewer of them than
    portfolios are left out.  Ranks come from one sort of all bars, cut into
    partitions of equal size, so a country may hold most of them.
    """
    finite = lambda name: F.abs(name) < float("inf")
    taking_part = listing_features(bars).where(finite("Return") & finite("ChangeVol"))
    placed = taking_part.join(listings.select("listing_id", "country"), "listing_id")
    ranked = number_rows(placed, [F.col(c).asc() for c in ("country", "day", "ChangeVol", "listing_id")])
    groups = ranked.groupBy("country", "day").agg(F.min("pos").alias("first"), F.count("*").alias("n")).where(F.col("n") >= portfolios)
    portfolio = F.expr(f"((pos - first + 1) * {portfolios} + n - 1) div n").cast("int").alias("portfolio")
    mean = F.avg("Return")
    return (
        ranked.join(groups, ["country", "day"])
        .groupBy("country", "day", portfolio)
        .agg(F.count("*").alias("n_bars"), F.when(F.abs(mean) < 1e-12, 0.0).otherwise(mean).alias("mean_return"))
    )


def volume_change_portfolios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_change_portfolios(load_current_bars(spark, data_dir), spark.read.parquet(f"{data_dir}/listings.parquet"))
