"""Single-operator jobs over the whole price panel.

Each job applies one building block of the feature study to every bar of
every ticker: the study's column set, a market filter, the period filter,
the next close, the previous volume, the volume changes, one ticker's
time-keyed series and the intraday log return.  They share the series
rules of ``marketframe.plans.prices``: a ticker's bars, all markets
together, in date-text order then line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import log_ratio, null_nan, offset_timestamp
from marketframe.operators.series import lag_features, lead_value
from marketframe.plans.prices import (
    COUNTRY,
    HI,
    LO,
    PRICE_COLUMNS,
    TICKER_SERIES,
    in_period,
    load_prices,
    ticker_features,
)
from marketframe.sources.files import read_file


def study_columns(prices: DataFrame) -> DataFrame:
    """The study's columns, in its order."""
    return prices.select(*PRICE_COLUMNS)


def market_bars(prices: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Bars of one market, the name compared exactly."""
    return study_columns(prices).where(F.col("Country") == F.lit(country))


def market_period_bars(prices: DataFrame, country: str = COUNTRY, lo: str = LO, hi: str = HI) -> DataFrame:
    """Bars of one market between two date texts, both included."""
    return market_bars(prices, country).where(in_period(lo, hi))


def next_close(prices: DataFrame) -> DataFrame:
    """Every bar with the close of the next bar of its ticker."""
    bars = prices.select("row_nr", "Ticker", "Date", null_nan("Close").alias("Close"))
    return lead_value(bars, "Close", "NextClose", TICKER_SERIES)


def _volume_lags(prices: DataFrame, **outputs) -> DataFrame:
    bars = prices.select("row_nr", "Ticker", "Date", "Volume")
    return lag_features(bars, "Volume", TICKER_SERIES, **outputs)


def previous_volume(prices: DataFrame) -> DataFrame:
    """Every bar with the volume of the previous bar of its ticker."""
    return _volume_lags(prices, lag_out="LagVol", change_out=None, lag_change_out=None)


def volume_change(prices: DataFrame) -> DataFrame:
    """Every bar's forward-filled relative volume change within its ticker."""
    return _volume_lags(prices, lag_out=None, change_out="ChangeVol", lag_change_out=None)


def lagged_volume_change(prices: DataFrame) -> DataFrame:
    """Every bar's relative change of the lagged volume within its ticker."""
    return _volume_lags(prices, lag_out=None, change_out=None, lag_change_out="ChangeLagVol")


def ticker_time_series(prices: DataFrame, ticker: str = "QVZ") -> DataFrame:
    """One ticker's study features keyed by the bar's instant (``ts`` first)."""
    feats = ticker_features(prices, ticker)
    return feats.select(offset_timestamp("Date").alias("ts"), *feats.columns)


def intraday_log_return(prices: DataFrame) -> DataFrame:
    """ln(Close / Open) of every bar, with the IEEE rules of log_ratio."""
    return prices.select(
        "row_nr",
        "Ticker",
        "Date",
        null_nan("Open").alias("Open"),
        null_nan("Close").alias("Close"),
        log_ratio("Close", "Open").alias("LogReturn"),
    )


# Jobs of (spark, data folder).


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file(spark, f"{data_dir}/prices.parquet")


def study_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_columns(load_prices(spark, data_dir))


def market_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_bars(load_prices(spark, data_dir))


def market_period_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_period_bars(load_prices(spark, data_dir))


def next_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_close(load_prices(spark, data_dir))


def previous_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_volume(load_prices(spark, data_dir))


def volume_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_change(load_prices(spark, data_dir))


def lagged_volume_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged_volume_change(load_prices(spark, data_dir))


def ticker_time_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_time_series(load_prices(spark, data_dir))


def intraday_log_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday_log_return(load_prices(spark, data_dir))


# Reference SQL (DuckDB) over a view ``prices``.

_W = "PARTITION BY Ticker ORDER BY Date ASC NULLS LAST, row_nr"
_CLOSE = "CASE WHEN isnan(Close) THEN NULL ELSE Close END"


def _sql_ratio(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL "
        f"WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) "
        f"WHEN ({a}) > 0 THEN 'inf'::DOUBLE WHEN ({a}) < 0 THEN '-inf'::DOUBLE END)"
    )


def _sql_keyed(expr: str) -> str:
    return f"CASE WHEN Ticker IS NOT NULL THEN {expr} END"


_SQL_FILLED = f"""WITH f AS (
  SELECT row_nr, Ticker, Date, Volume,
    last_value(Volume IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g0,
    last_value(Volume IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS g1,
    last_value(Volume IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS g2,
    lag(Volume) OVER w AS lv
  FROM prices WINDOW w AS ({_W})
)"""

STUDY_COLUMNS_SQL = "SELECT row_nr, Date, Close, Volume, Ticker, Country FROM prices"
MARKET_BARS_SQL = f"{STUDY_COLUMNS_SQL} WHERE Country = '{COUNTRY}'"
MARKET_PERIOD_BARS_SQL = f"{MARKET_BARS_SQL} AND Date >= '{LO}' AND Date <= '{HI}'"
PARQUET_SCAN_SQL = "SELECT * FROM prices"
NEXT_CLOSE_SQL = f"""SELECT row_nr, Ticker, Date, {_CLOSE} AS Close,
  {_sql_keyed(f"lead({_CLOSE}) OVER ({_W})")} AS NextClose FROM prices"""
PREVIOUS_VOLUME_SQL = f"SELECT row_nr, Ticker, Date, Volume, {_sql_keyed(f'lag(Volume) OVER ({_W})')} AS LagVol FROM prices"
VOLUME_CHANGE_SQL = f"""{_SQL_FILLED}
SELECT row_nr, Ticker, Date, Volume, {_sql_keyed(_sql_ratio('g0', 'g1') + ' - 1')} AS ChangeVol FROM f"""
LAGGED_VOLUME_CHANGE_SQL = f"""{_SQL_FILLED}
SELECT row_nr, Ticker, Date, Volume, {_sql_keyed(_sql_ratio('g1', 'g2') + ' - 1')} AS ChangeLagVol FROM f"""
INTRADAY_LOG_RETURN_SQL = f"""WITH b AS (
  SELECT row_nr, Ticker, Date, CASE WHEN isnan(Open) THEN NULL ELSE Open END AS Open, {_CLOSE} AS Close FROM prices
)
SELECT row_nr, Ticker, Date, Open, Close,
  CASE WHEN {_sql_ratio('Close', 'Open')} IS NULL OR {_sql_ratio('Close', 'Open')} < 0 THEN NULL
       WHEN {_sql_ratio('Close', 'Open')} = 0 THEN '-inf'::DOUBLE
       ELSE ln({_sql_ratio('Close', 'Open')}) END AS LogReturn
FROM b"""
