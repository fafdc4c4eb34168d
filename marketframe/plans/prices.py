"""Jobs over the daily price panel.

The panel's series are tickers: all rows of one symbol, every country
together, ordered by the bar's date text (binary order, NULLs last) and then
by line number.  The forward return of a bar looks at the next bar of the
whole series, before any country or date restriction; the volume features
are taken afterwards, over the kept bars only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import null_nan, offset_timestamp, utc_offset_minutes
from marketframe.operators.ordering import number_rows
from marketframe.operators.series import (
    SeriesOrder,
    forward_log_return,
    group_transform,
    lag_features,
    sort_series,
)
from marketframe.sources.storage import write_result

# The study's defaults: US listings from the first bar of 2000 to the first of 2006.
COUNTRY = "usa"
LO = "2000-01-01 00:00:00-05:00"
HI = "2006-01-01 00:00:00-05:00"

TICKER_SERIES = SeriesOrder(by=("Ticker",), order="Date", tiebreak="row_nr")

PRICE_COLUMNS = ["row_nr", "Date", "Close", "Volume", "Ticker", "Country"]


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/prices.parquet")


def series_bars(prices: DataFrame, lo: str | None = None) -> DataFrame:
    """The bars and columns that returns from ``lo`` on need; a NaN close counts as missing.

    A return looks only forward, so bars dated before ``lo`` are never needed,
    neither as kept bars nor as the next bar of one; NULL dates sort last and
    stay.  An upper bound cannot be applied early: the last kept bar takes its
    return from the first bar after the range.
    """
    bars = prices.select(*PRICE_COLUMNS).withColumn("Close", null_nan("Close"))
    return bars if lo is None else bars.where(F.col("Date").isNull() | (F.col("Date") >= F.lit(lo)))


def panel_returns(prices: DataFrame) -> DataFrame:
    """Every bar with its forward log return, per ticker, before any filter."""
    return forward_log_return(series_bars(prices), "Close", "Return", TICKER_SERIES)


def in_period(lo: str, hi: str):
    """Date text between lo and hi, both included, compared as text."""
    d = F.col("Date")
    return d.isNotNull() & (d >= F.lit(lo)) & (d <= F.lit(hi))


def country_period_returns(
    prices: DataFrame, country: str = COUNTRY, lo: str = LO, hi: str = HI
) -> DataFrame:
    """Bars of one country and date range with the returns of the whole panel."""
    returns = forward_log_return(series_bars(prices, lo), "Close", "Return", TICKER_SERIES)
    return returns.where((F.col("Country") == F.lit(country)) & in_period(lo, hi))


FEATURE_COLUMNS = ["Return", "Volume", "ChangeVol", "LagVol", "ChangeLagVol"]


def _features(prices: DataFrame, lo: str, hi: str, by: tuple[str, ...], country: str | None = None) -> DataFrame:
    """Returns over whole tickers, then volume features over the kept bars of each series.

    The panel is sorted once for both.
    """
    returns = forward_log_return(sort_series(series_bars(prices, lo), TICKER_SERIES), spec=TICKER_SERIES)
    market = F.col("Country").isNotNull() if country is None else F.col("Country") == F.lit(country)
    kept = returns.where(F.col("Ticker").isNotNull() & market & in_period(lo, hi))
    return lag_features(kept, "Volume", TICKER_SERIES.with_by(*by))


def ticker_features(
    prices: DataFrame, ticker: str, country: str = COUNTRY, lo: str = LO, hi: str = HI
) -> DataFrame:
    """One ticker's bars in a country and period with return and volume features.

    The ticker filter reaches the Parquet scan: a return never looks outside
    its own ticker.
    """
    one = prices.where(F.col("Ticker") == F.lit(ticker))
    return _features(one, lo, hi, ("Ticker",), country).select("row_nr", "Date", *FEATURE_COLUMNS)


def panel_features(
    prices: DataFrame, country: str = COUNTRY, lo: str = LO, hi: str = HI
) -> DataFrame:
    """The ticker features for every ticker of one country at once."""
    return _features(prices, lo, hi, ("Ticker",), country).select("row_nr", "Ticker", "Date", *FEATURE_COLUMNS)


def all_country_features(prices: DataFrame, lo: str = LO, hi: str = HI) -> DataFrame:
    """The ticker features for every country and ticker in the period.

    Returns still come from the whole ticker; the volume features run per
    (country, ticker).  Country names are taken exactly as written.
    """
    return _features(prices, lo, hi, ("Country", "Ticker")).select(
        "row_nr", "Country", "Ticker", "Date", *FEATURE_COLUMNS
    )


def parse_price_dates(prices: DataFrame) -> DataFrame:
    """Each bar's date text as an instant, with its UTC offset in minutes."""
    return prices.select(
        "row_nr",
        "Date",
        offset_timestamp("Date").alias("ts"),
        utc_offset_minutes("Date").alias("utc_offset_minutes"),
    )


def sort_panel(prices: DataFrame, path: str | None = None) -> DataFrame:
    """The whole panel by ticker then date text, NULLs last, ties by line.

    ``pos`` is each bar's 1-based position in that order.  The sorted panel is
    written once, to ``path`` or a fresh folder; ``pos`` is added when it is read,
    from the number of rows in the sort partitions before a row's own.
    """
    order = [
        F.col("Ticker").asc_nulls_last(),
        F.col("Date").asc_nulls_last(),
        F.col("row_nr").asc(),
    ]
    return number_rows(prices.select("row_nr", "Ticker", "Date"), order, path=path)


def smoothed(close):
    """Median of each price and up to two neighbours on either side, missing ones left out."""
    return close.rolling(5, center=True, min_periods=1).median()


def transformed_closes(prices: DataFrame, fn=smoothed, lookback: int = 2, lookahead: int = 2) -> DataFrame:
    """A user's length-preserving function applied to every ticker's closes.

    ``lookback`` and ``lookahead`` state how many earlier and later bars the
    function's result at a bar depends on.
    """
    bars = prices.select("row_nr", "Ticker", "Date", null_nan("Close").alias("Close"))
    out = group_transform(bars, fn, "Close", "value", "double", TICKER_SERIES, lookback=lookback, lookahead=lookahead)
    return out.select("row_nr", "Ticker", "Date", "Close", "value")


# Jobs of (spark, data folder), reading the folder's prices table.


def panel_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_returns(load_prices(spark, data_dir))


def country_period_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_period_returns(load_prices(spark, data_dir))


def ticker_features_job(spark: SparkSession, data_dir: str, ticker: str = "QVZ") -> DataFrame:
    return ticker_features(load_prices(spark, data_dir), ticker)


def panel_features_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the usa feature table and returns it."""
    return write_result(panel_features(load_prices(spark, data_dir)), "panel_features", out)


def all_country_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_country_features(load_prices(spark, data_dir))


def parse_price_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_price_dates(load_prices(spark, data_dir))


def sort_panel_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return sort_panel(load_prices(spark, data_dir), out)


def group_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transformed_closes(load_prices(spark, data_dir))


# Reference SQL (DuckDB) for the price jobs, over a view ``prices``.  The
# queries state the same rules with plain window functions; tests compare
# the jobs with them.


def _sql_ratio(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL "
        f"WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) "
        f"WHEN ({a}) > 0 THEN 'inf'::DOUBLE WHEN ({a}) < 0 THEN '-inf'::DOUBLE END)"
    )


def _sql_log_ratio(a: str, b: str) -> str:
    r = _sql_ratio(a, b)
    return f"(CASE WHEN {r} IS NULL OR {r} < 0 THEN NULL WHEN {r} = 0 THEN '-inf'::DOUBLE ELSE ln({r}) END)"


_SQL_RETURNS = f"""
base AS (
  SELECT row_nr, Date, CASE WHEN isnan(Close) THEN NULL ELSE Close END AS Close, Volume, Ticker, Country
  FROM prices
), nxt AS (
  SELECT *, CASE WHEN Ticker IS NOT NULL THEN
    lead(Close) OVER (PARTITION BY Ticker ORDER BY Date ASC NULLS LAST, row_nr) END AS nx
  FROM base
), ret AS (
  SELECT row_nr, Date, Close, Volume, Ticker, Country, {_sql_log_ratio('nx', 'Close')} AS Return FROM nxt
)"""

PANEL_RETURNS_SQL = f"WITH {_SQL_RETURNS} SELECT * FROM ret"

COUNTRY_PERIOD_RETURNS_SQL = f"""WITH {_SQL_RETURNS}
SELECT * FROM ret
WHERE Country = '{COUNTRY}' AND Date >= '{LO}' AND Date <= '{HI}'"""


def _sql_features(kept_filter: str, by: str, columns: str) -> str:
    return f"""WITH {_SQL_RETURNS}, kept AS (
  SELECT * FROM ret WHERE Ticker IS NOT NULL AND {kept_filter}
    AND Date >= '{LO}' AND Date <= '{HI}'
), f AS (
  SELECT *,
    lag(Volume) OVER w AS LagVol,
    last_value(Volume IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g0,
    last_value(Volume IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS g1,
    last_value(Volume IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS g2
  FROM kept
  WINDOW w AS (PARTITION BY {by} ORDER BY Date ASC NULLS LAST, row_nr)
)
SELECT {columns}, Return, Volume,
  {_sql_ratio('g0', 'g1')} - 1 AS ChangeVol,
  LagVol,
  {_sql_ratio('g1', 'g2')} - 1 AS ChangeLagVol
FROM f"""


PANEL_FEATURES_SQL = _sql_features(f"Country = '{COUNTRY}'", "Ticker", "row_nr, Ticker, Date")
ALL_COUNTRY_FEATURES_SQL = _sql_features("Country IS NOT NULL", "Country, Ticker", "row_nr, Country, Ticker, Date")
TICKER_FEATURES_SQL = _sql_features(
    f"Country = '{COUNTRY}' AND Ticker = 'QVZ'", "Ticker", "row_nr, Date"
)

PARSE_PRICE_DATES_SQL = """
SELECT row_nr, Date,
  CASE WHEN regexp_full_match(Date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}')
       THEN timezone('UTC', CAST(try_strptime(Date, '%Y-%m-%d %H:%M:%S%z') AS TIMESTAMPTZ)) END AS ts,
  CASE WHEN regexp_full_match(Date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}')
        AND try_strptime(Date, '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
       THEN CAST((CASE WHEN substr(Date, 20, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(Date, 21, 2) AS INTEGER) * 60 + CAST(substr(Date, 24, 2) AS INTEGER)) AS INTEGER) END
    AS utc_offset_minutes
FROM prices"""

SORT_PANEL_SQL = """
SELECT row_nr, Ticker, Date,
  CAST(row_number() OVER (ORDER BY Ticker ASC NULLS LAST, Date ASC NULLS LAST, row_nr) AS BIGINT) AS pos
FROM prices"""

GROUP_TRANSFORM_SQL = """WITH bars AS (
  SELECT row_nr, Ticker, Date, CASE WHEN isnan(Close) THEN NULL ELSE Close END AS Close FROM prices)
SELECT row_nr, Ticker, Date, Close, CASE WHEN Ticker IS NOT NULL THEN median(Close) OVER (
  PARTITION BY Ticker ORDER BY Date NULLS LAST, row_nr ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) END AS value
FROM bars"""
