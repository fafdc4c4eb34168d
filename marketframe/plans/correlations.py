"""Which listings move together: correlations of daily returns within a country."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.plans.adjusted_bars import adjusted_bars_job

#: Fewest common days of a pair.
LEAST_DAYS = 20
#: Listings of a block, on average. A task compares the series of two blocks, about
#: 20 MB each for ten years of days. Each series is sent once per block of its country.
BLOCK = 512
#: Series compared with one other at a time, so that the work stays in the CPU's cache.
TILE = 64
#: Returns that differ by less than this are equal but for rounding.
SAME_RETURN = 1e-12
_PAIRS = "country string, listing_a long, listing_b long, n_days long, correlation double"


def _series_table(listings: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Returns by listing and day, NaN where there is none."""
    table = np.full((len(listings), len(days)), np.nan)
    for row, (dates, values) in zip(table, zip(listings["days"], listings["returns"])):
        row[np.searchsorted(days, dates)] = values
    return table


def _correlations(x: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of one series with each row of ``others``; NaN if either doesn't move."""
    held = ~np.isnan(x)
    x, others = x[held], others[:, held]
    common = ~np.isnan(others)
    n = common.sum(axis=1)

    def deviations(values: np.ndarray) -> np.ndarray:
        spread = np.where(common, values, -np.inf).max(axis=1, initial=-np.inf) - np.where(common, values, np.inf).min(axis=1, initial=np.inf)
        mean = np.where(common, values, 0).sum(axis=1) / np.maximum(n, 1)
        from_mean = np.where(common, values - mean[:, None], 0)
        from_mean[spread < SAME_RETURN] = np.nan
        return from_mean / np.sqrt((from_mean**2).sum(axis=1))[:, None]

    return n, (deviations(np.broadcast_to(x, others.shape)) * deviations(others)).sum(axis=1)


def deal_into_blocks(series: DataFrame, listings: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each listing's series once for every pair of blocks of its country that holds it."""
    blocks = listings.groupBy("country").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("listing_id"), F.col("blocks"))
    dealt = series.join(blocks, "country").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(
        "country",
        F.least("own", "other").alias("left"),
        F.greatest("own", "other").alias("right"),
        "own",
        "listing_id",
        F.col("series.day").alias("days"),
        F.col("series.Return").alias("returns"),
    )


def return_correlations(returns: DataFrame, listings: DataFrame, least_days: int = LEAST_DAYS, block: int = BLOCK) -> DataFrame:
    """Correlation of every two listings of a country over the days on which both have a return.

    ``returns`` has ``listing_id``, ``day`` and ``Return``, one row a day at most.
    Pairs with fewer than ``least_days`` common days are left out.  The correlation
    is null if one of the two returns never changes on the common days.

    Joining the bars by day would make a row for each pair and day.  Instead each
    listing's series becomes one row, and the listings of a country are dealt into
    blocks; a task gets the series of two blocks and compares them as matrices.
    So a series is sent once per block of its country, not once per listing.
    """
    known = returns.where(F.abs("Return") < float("inf"))
    dated = F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "Return")))
    series = known.groupBy("listing_id").agg(dated.alias("series")).where(F.size("series") >= least_days)
    series = series.join(listings.select("listing_id", "country"), "listing_id").where("country is not null")

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = pd.concat(list(parts), ignore_index=True)
        days = np.unique(np.concatenate(both["days"].to_list()))
        first, second = int(both["left"].iloc[0]), int(both["right"].iloc[0])
        one, two = both[both["own"] == first], both[both["own"] == second]
        others, ids = _series_table(two, days), two["listing_id"].to_numpy()
        for listing, x in zip(one["listing_id"], _series_table(one, days)):
            # within a block, each pair is met twice and kept once
            mine = ids > listing if first == second else ids != listing
            theirs = others[mine]
            with np.errstate(invalid="ignore", divide="ignore"):
                tiles = [_correlations(x, theirs[i : i + TILE]) for i in range(0, max(len(theirs), 1), TILE)]
            n, r = (np.concatenate(part) for part in zip(*tiles))
            r = np.where(np.abs(r) < 1e-9, 0, np.clip(r, -1, 1))
            pairs = {
                "country": both["country"].iloc[0],
                "listing_a": np.minimum(ids[mine], listing),
                "listing_b": np.maximum(ids[mine], listing),
                "n_days": n,
                "correlation": pd.array(r, dtype="Float64"),
            }
            yield pd.DataFrame(pairs)[n >= least_days]

    return deal_into_blocks(series, listings, block).groupBy("country", "left", "right").applyInPandas(compare, _PAIRS)


def return_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_correlations(adjusted_bars_job(spark, data_dir), spark.read.parquet(f"{data_dir}/listings.parquet"))
