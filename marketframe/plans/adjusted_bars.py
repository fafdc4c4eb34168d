"""Closes, volumes and returns per listing, corrected for splits and dividends.

Raw closes fall by half on the day of a two-for-one split, and by the dividend on
the day a share trades without it.  Neither is a loss to the holder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.plans.listing_bars import load_current_bars
from marketframe.sources.storage import write_result

#: Returns below this size are rounding errors and count as 0.
LEAST_RETURN = 1e-12


def holder_returns(bars: DataFrame) -> DataFrame:
    """Current bars with ``next_day``, ``Return``, ``adj_close`` and ``adj_volume``.

    ``Return`` is the log return of a holder up to the listing's next bar, null on
    the last one: each share becomes as many as the split says, each worth the
    next close and paid the dividend.  A split that isn't a positive number counts
    as 1, a dividend that isn't a number from 0 on as 0.

    A listing has one bar a day at most, so its series fits one task; all columns
    come from one sort, latest day first.
    """
    infinity = float("inf")
    split = F.when((F.col("Splits") > 0) & (F.col("Splits") < infinity), F.col("Splits")).otherwise(1.0)
    dividend = F.when((F.col("Dividends") >= 0) & (F.col("Dividends") < infinity), F.col("Dividends")).otherwise(0.0)
    latest_first = Window.partitionBy("listing_id").orderBy(F.desc("day"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)

    def product_of_later(factor: str) -> Column:
        return F.coalesce(F.product(factor).over(later), F.lit(1.0))

    paid = bars.withColumns({"__mf_split": split, "__mf_value": split * (F.col("Close") + dividend)})
    paid = paid.withColumn("__mf_kept", F.col("Close") / F.col("__mf_value"))
    gain = F.ln(F.lag("__mf_value").over(latest_first) / F.col("Close"))
    return paid.select(
        *bars.columns,
        F.lag("day").over(latest_first).alias("next_day"),
        F.when(F.abs(gain) < LEAST_RETURN, 0.0).otherwise(gain).alias("Return"),
        (F.col("Close") * product_of_later("__mf_kept")).alias("adj_close"),
        (F.col("Volume") * product_of_later("__mf_split")).alias("adj_volume"),
    )


def adjusted_bars(bars: DataFrame) -> DataFrame:
    """Every current bar with its adjusted close and volume and its forward log return."""
    return holder_returns(bars).select("listing_id", "day", "Close", "adj_close", "adj_volume", "Return")


def adjusted_bars_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the table of adjusted bars, and returns it."""
    return write_result(adjusted_bars(load_current_bars(spark, data_dir)), "adjusted_bars", out)
