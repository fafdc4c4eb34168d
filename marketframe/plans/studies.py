"""Measures over complete price series, and the summary of the feature study."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.whole_series import Summary, whole_series_transform
from marketframe.plans.prices import ALL_COUNTRY_FEATURES_SQL, TICKER_SERIES, all_country_features, load_prices


def close_summary(closes: pd.Series) -> Summary:
    """Number, mean, squared distances from the mean, least and greatest of the finite closes."""
    known = closes[np.isfinite(closes)]
    if known.empty:
        return [0.0, 0.0, 0.0, np.inf, -np.inf]
    mean = known.mean()
    return [float(len(known)), mean, ((known - mean) ** 2).sum(), known.min(), known.max()]


def merged_summary(a: Summary, b: Summary) -> Summary:
    """The summary of two neighbouring runs of closes together."""
    n = a[0] + b[0]
    if not n:
        return a
    gap = b[1] - a[1]
    return [n, a[1] + gap * b[0] / n, a[2] + b[2] + gap * gap * a[0] * b[0] / n, min(a[3], b[3]), max(a[4], b[4])]


def drawdown_and_z(closes: pd.Series, before: Summary | None, whole: Summary) -> pd.DataFrame:
    """Distance from the greatest close so far, and the standardised close."""
    known = closes.where(np.isfinite(closes))
    top = known.cummax().clip(lower=before[4] if before else -np.inf)
    n, mean, squares, least, greatest = whole
    z = known * np.nan
    if least < greatest:
        z = (known - mean) / np.sqrt(squares / (n - 1))
        z = z.mask(z.abs() < 1e-9, 0.0)
    return pd.DataFrame({"drawdown": (known / top - 1).where(top > 0), "z_close": z})


def close_measures(prices: DataFrame) -> DataFrame:
    """Every bar's drawdown and standardised close within its ticker's whole series."""
    bars = prices.select("row_nr", "Ticker", "Date", "Close")
    found = whole_series_transform(
        bars, "Close", "drawdown double, z_close double", close_summary, merged_summary, drawdown_and_z, TICKER_SERIES
    )
    return found.select("row_nr", "Ticker", "drawdown", "z_close")


def feature_summary(features: DataFrame) -> DataFrame:
    """Bars per country and ticker, with mean, deviation and infinities of each feature."""

    def near_zero(x: Column) -> Column:
        return F.when(F.abs(x) < 1e-12, 0.0).otherwise(x)

    columns = [F.count("*").alias("n_bars")]
    for feature, name in (("Return", "return"), ("ChangeVol", "change_vol"), ("ChangeLagVol", "change_lag_vol")):
        infinite = F.abs(feature) == float("inf")
        finite = F.when(~infinite, F.col(feature))
        columns += [
            near_zero(F.avg(finite)).alias(f"{name}_mean"),
            near_zero(F.stddev_samp(finite)).alias(f"{name}_std"),
            F.count(F.when(infinite, 1)).alias(f"{name}_infinite"),
        ]
    return features.groupBy("Country", "Ticker").agg(*columns)


def close_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_measures(load_prices(spark, data_dir))


def feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_summary(all_country_features(load_prices(spark, data_dir)))


# Reference SQL (DuckDB) over a view ``prices``.

CLOSE_MEASURES_SQL = """
WITH bars AS (SELECT row_nr, Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS c FROM prices),
s AS (
  SELECT *, max(c) OVER (PARTITION BY Ticker ORDER BY Date NULLS LAST, row_nr) AS top,
    avg(c) OVER t AS m, stddev_samp(c) OVER t AS sd, min(c) OVER t AS lo, max(c) OVER t AS hi
  FROM bars WINDOW t AS (PARTITION BY Ticker))
SELECT row_nr, Ticker,
  CASE WHEN Ticker IS NOT NULL AND top > 0 THEN c / top - 1 END AS drawdown,
  CASE WHEN Ticker IS NOT NULL AND lo < hi THEN (c - m) / sd END AS z_close
FROM s"""

FEATURE_SUMMARY_SQL = f"""
WITH f AS ({ALL_COUNTRY_FEATURES_SQL})
SELECT Country, Ticker, count(*) AS n_bars,
  avg(Return) FILTER (isfinite(Return)) AS return_mean,
  stddev_samp(Return) FILTER (isfinite(Return)) AS return_std,
  count(*) FILTER (isinf(Return)) AS return_infinite,
  avg(ChangeVol) FILTER (isfinite(ChangeVol)) AS change_vol_mean,
  stddev_samp(ChangeVol) FILTER (isfinite(ChangeVol)) AS change_vol_std,
  count(*) FILTER (isinf(ChangeVol)) AS change_vol_infinite,
  avg(ChangeLagVol) FILTER (isfinite(ChangeLagVol)) AS change_lag_vol_mean,
  stddev_samp(ChangeLagVol) FILTER (isfinite(ChangeLagVol)) AS change_lag_vol_std,
  count(*) FILTER (isinf(ChangeLagVol)) AS change_lag_vol_infinite
FROM f GROUP BY Country, Ticker"""
