import math
import random
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.operators.series import forward_log_return, group_transform, lag_features, sort_series
from marketframe.plans import prices as P

PRICE_SCHEMA = (
    "row_nr long, Date string, Open double, High double, Low double, Close double, Volume long, "
    "Dividends double, Splits double, Ticker string, Country string"
)

OFF = " 00:00:00-05:00"

# One usa ticker around the study's bounds, made up for the test: both
# inclusive bounds, a return taken from an excluded bar, a volume gap and
# zero divisors.
GOLDEN = [
    # date, close, volume, kept, Return, ChangeVol, LagVol, ChangeLagVol
    ("1999-12-31", 5.0, 50, False, None, None, None, None),
    ("2000-01-01", 10.0, 100, True, math.log(2), None, None, None),
    ("2000-01-04", 20.0, 150, True, 0.0, 0.5, 100, None),
    ("2000-01-05", 20.0, None, True, -math.log(2), 0.0, 150, 0.5),
    ("2000-01-06", 10.0, 75, True, 0.0, -0.5, None, 0.0),
    ("2000-01-07", 10.0, 0, True, 0.0, -1.0, 75, -0.5),
    ("2000-01-10", 10.0, 0, True, 0.0, None, 0, -1.0),
    ("2006-01-01", 10.0, 30, True, math.log(4), math.inf, 0, None),
    ("2006-01-03", 40.0, 60, False, None, None, None, None),
]


def golden_rows():
    rows = []
    for i, (d, c, v, *_rest) in enumerate(GOLDEN):
        rows.append((i + 1, d + OFF, c, c, c, c, v, 0.0, 0.0, "AAA", "usa"))
    n = len(rows)
    # A second ticker, a bar of AAA in another market, and a bar without ticker.
    rows.append((n + 1, "2000-01-03" + OFF, 7.0, 7.0, 7.0, 7.0, 10, 0.0, 0.0, "BBB", "usa"))
    rows.append((n + 2, "2000-01-04" + OFF, 8.0, 8.0, 8.0, 8.0, 20, 0.0, 0.0, "BBB", "usa"))
    rows.append((n + 3, "1999-06-01" + OFF, 9.0, 9.0, 9.0, 9.0, 5, 0.0, 0.0, "AAA", "canada"))
    rows.append((n + 4, "2000-01-05" + OFF, 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, None, "usa"))
    return rows


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) < 1e-12


@contextmanager
def sort_partitions(spark, n):
    """Cuts sorted tables into up to ``n`` partitions, however small they are."""
    settings = {"spark.sql.shuffle.partitions": str(n), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("partitions", [1, 4, 12])
def test_ticker_features_golden(spark, partitions):
    rows = golden_rows()
    random.Random(3).shuffle(rows)
    prices = spark.createDataFrame(rows, PRICE_SCHEMA).repartition(3)
    with sort_partitions(spark, partitions):
        got = {r["row_nr"]: r for r in P.ticker_features(prices, "AAA").collect()}
    kept = [i + 1 for i, g in enumerate(GOLDEN) if g[3]]
    assert sorted(got) == kept
    for i, (_d, _c, v, keep, ret, cv, lv, clv) in enumerate(GOLDEN):
        if not keep:
            continue
        r = got[i + 1]
        assert _close(r["Return"], ret), (i, r)
        assert _close(r["ChangeVol"], cv), (i, r)
        assert r["LagVol"] == lv, (i, r)
        assert _close(r["ChangeLagVol"], clv), (i, r)
        assert r["Volume"] == v


def test_panel_features_equal_per_ticker_runs(spark):
    prices = spark.createDataFrame(golden_rows(), PRICE_SCHEMA)
    panel = {r["row_nr"]: r for r in P.panel_features(prices).collect()}
    for t in ["AAA", "BBB"]:
        for r in P.ticker_features(prices, t).collect():
            p = panel[r["row_nr"]]
            for c in ["Return", "ChangeVol", "LagVol", "ChangeLagVol", "Volume"]:
                assert _close(p[c], r[c]) if isinstance(r[c], float) or r[c] is None else p[c] == r[c]


def test_null_ticker_gets_no_return(spark):
    prices = spark.createDataFrame(golden_rows(), PRICE_SCHEMA)
    r = P.panel_returns(prices).where("Ticker IS NULL").collect()
    assert len(r) == 1 and r[0]["Return"] is None


# Brute force: pandas over each whole series, as the study does it.


def _pandas_features(pdf: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    out = []
    for _, g in pdf.sort_values(["Date", "row_nr"], na_position="last").groupby(by, dropna=True, sort=False):
        g = g.copy()
        with np.errstate(all="ignore"):
            filled = g["Volume"].astype("float64").ffill()
            prev = filled.shift(1)
            g["ChangeVol"] = filled / prev - 1
            g["LagVol"] = g["Volume"].shift(1)
            g["ChangeLagVol"] = g["ChangeVol"].shift(1)
        out.append(g)
    return pd.concat(out) if out else pdf.iloc[0:0]


def _as_value(x):
    if x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA:
        return None
    return float(x)


series_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.sampled_from(["2000-01-03", "2000-01-10", "2000-01", "2000-02-01", "2001", None]),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    min_size=1,
    max_size=40,
)

# Into how many partitions the panel is sorted: with many, a series spans several.
partition_counts = st.sampled_from([1, 2, 3, 7])


@settings(max_examples=16, deadline=None)
@given(series_rows, partition_counts)
def test_volume_features_match_pandas(spark, rows, partitions):
    data = [(i + 1, d, v, t) for i, (t, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_nr long, Date string, Volume long, Ticker string")
    with sort_partitions(spark, partitions):
        got = {r["row_nr"]: r for r in lag_features(df, "Volume").collect()}
    pdf = pd.DataFrame(data, columns=["row_nr", "Date", "Volume", "Ticker"]).astype({"Volume": "Int64"})
    pdf["Volume"] = pdf["Volume"].astype("float64")
    exp = _pandas_features(pdf, ["Ticker"])
    assert sorted(got) == sorted(exp["row_nr"].tolist())
    for rec in exp.itertuples(index=False):
        g = got[rec.row_nr]
        ev = [_as_value(rec.ChangeVol), _as_value(rec.LagVol), _as_value(rec.ChangeLagVol)]
        gv = [_as_value(g["ChangeVol"]), _as_value(g["LagVol"]), _as_value(g["ChangeLagVol"])]
        for a, b in zip(gv, ev):
            assert _close(a, b), (rec, g)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "B", None]),
            st.sampled_from(["2000-01-03", "2000-01-10", "2000-02-01", "2000", None]),
            st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, -1.0])),
        ),
        min_size=1,
        max_size=30,
    ),
    partition_counts,
)
def test_forward_return_matches_pandas(spark, rows, partitions):
    data = [(i + 1, d, c, t) for i, (t, d, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_nr long, Date string, Close double, Ticker string")
    with sort_partitions(spark, partitions):
        got = {r["row_nr"]: r["Return"] for r in forward_log_return(df).collect()}
    pdf = pd.DataFrame(data, columns=["row_nr", "Date", "Close", "Ticker"])
    pdf["Close"] = pdf["Close"].astype("float64")
    pdf = pdf.sort_values(["Ticker", "Date", "row_nr"], na_position="last")
    ahead, returns = {}, []
    for ticker, close in zip(pdf["Ticker"][::-1], pdf["Close"][::-1]):
        following = np.nan if pd.isna(ticker) else ahead.get(ticker, np.nan)
        with np.errstate(all="ignore"):
            returns.append(np.log(np.float64(following) / np.float64(close)))
        ahead[ticker] = close
    pdf["Return"] = returns[::-1]
    assert len(got) == len(data)
    for rec in pdf.itertuples(index=False):
        assert _close(got[rec.row_nr], _as_value(rec.Return)), rec


def test_group_transform_sees_its_neighbours_across_pieces(spark):
    prices = spark.createDataFrame(golden_rows(), PRICE_SCHEMA)
    bars = prices.select("row_nr", "Ticker", "Date", "Close")
    highest = lambda x: x.rolling(2, min_periods=1).max()
    out = group_transform(bars, highest, "Close", "value", lookback=1, lookahead=0, chunk_rows=2)
    last = {}
    for r in sorted(out.collect(), key=lambda r: (r["Ticker"] or "", r["Date"] or "~", r["row_nr"])):
        if r["Ticker"] is None:
            continue
        seen = [x for x in (last.get(r["Ticker"]), r["Close"]) if x is not None]
        assert _close(r["value"], max(seen, default=None))
        last[r["Ticker"]] = r["Close"]


def test_group_transform_needs_a_stated_reach(spark):
    df = spark.createDataFrame([(1, "d", 1.0, "A")], "row_nr long, Date string, Close double, Ticker string")
    with pytest.raises(ValueError):
        group_transform(df, lambda x: x.cumsum(), "Close", "v")


def test_group_transform_context_must_fit(spark):
    df = spark.createDataFrame([(1, "d", 1.0, "A")], "row_nr long, Date string, Close double, Ticker string")
    with pytest.raises(ValueError):
        group_transform(df, lambda x: x, "Close", "v", lookback=5, lookahead=0, chunk_rows=5)


@settings(max_examples=10, deadline=None)
@given(series_rows, partition_counts)
def test_unfilled_changes_match_pandas(spark, rows, partitions):
    data = [(i + 1, d, v, t) for i, (t, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_nr long, Date string, Volume long, Ticker string")
    with sort_partitions(spark, partitions):
        out = lag_features(df, "Volume", lag_out="Lag", change_out="Chg", lag_change_out="LagChg", fill=False)
        got = {r["row_nr"]: r for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["row_nr", "Date", "Volume", "Ticker"])
    pdf["Volume"] = pdf["Volume"].astype("float64")
    for _, g in pdf.sort_values(["Date", "row_nr"], na_position="last").groupby("Ticker", sort=False):
        with np.errstate(all="ignore"):
            chg = g["Volume"].pct_change(fill_method=None)
            lag = g["Volume"].shift(1)
            lag_chg = lag.pct_change(fill_method=None)
        for rn, c, lg, lc in zip(g["row_nr"], chg, lag, lag_chg):
            r = got[rn]
            assert _close(_as_value(r["Chg"]), _as_value(c)), (rn, r, c)
            assert _close(_as_value(r["Lag"]), _as_value(lg)), (rn, r, lg)
            assert _close(_as_value(r["LagChg"]), _as_value(lc)), (rn, r, lc)


def test_a_hot_ticker_is_cut_by_sort_partition(spark):
    # One ticker holds nearly all rows, on three dates, scattered over the file.
    rows = [(i, f"2000-01-0{3 + i % 3}", 1, "cold" if i % 100 == 0 else "HOT") for i in range(1, 4001)]
    df = spark.createDataFrame(rows, "row_nr long, Date string, Volume long, Ticker string").repartition(5)
    with sort_partitions(spark, 8):
        pieces = sort_series(df).groupBy("Ticker", "__mf_part").count().collect()
    # What crosses pieces is one row each: at most one per series and one per partition.
    assert len(pieces) <= 2 + 8
    assert max(r["count"] for r in pieces) < 1500
    assert sum(r["count"] for r in pieces) == 4000


def test_rows_without_a_series_get_no_lags(spark):
    df = spark.createDataFrame([(1, "d", 5, None), (2, "d", 6, None), (3, "d", 7, "A")], "row_nr long, Date string, Volume long, Ticker string")
    assert all(r[c] is None for r in lag_features(df, "Volume").collect() for c in ("LagVol", "ChangeVol", "ChangeLagVol"))
