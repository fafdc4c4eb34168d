"""Adjusted bars, and the correlations and forecasts built on them, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marketframe.plans import adjusted_bars, correlations, forecasts
from test_listing_bars import Panel, near, rows

START = dt.date(2003, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def panel(folder):
    return Panel(folder)


def usable(x, lowest):
    return x is not None and math.isfinite(x) and (x > 0 or x == lowest)


def adjusted(series):
    """Adjusted close, adjusted volume and return of one listing's bars, last bar first."""
    close, shares, following = series[-1]["Close"], 1.0, None
    for x in reversed(series):
        gain = None
        if following:
            split = following["Splits"] if usable(following["Splits"], None) else 1.0
            paid = following["Dividends"] if usable(following["Dividends"], 0) else 0.0
            gain = math.log(split * (following["Close"] + paid) / x["Close"])
            close, shares = close / math.exp(gain), shares * split
        yield x["day"], x["Close"], close, None if x["Volume"] is None else x["Volume"] * shares, gain
        following = x


def test_adjusted_bars(spark, folder, panel):
    want = [(listing, *x) for listing, series in panel.series.items() for x in adjusted(series)]
    near(rows(adjusted_bars.adjusted_bars_job(spark, folder)), want, rel=1e-9, abs=1e-11)


def test_splits_and_dividends(spark):
    strange = [(None, None), (math.inf, -1.0), (0.0, math.inf), (-2.0, math.nan), (math.nan, 0.0)]
    data = [(1, START, 20.0, 5, 0.0, 7.0), (1, dt.date(2003, 1, 2), 10.0, 8, 1.0, 2.0), (1, dt.date(2003, 1, 6), 11.0, 9, 0.0, 0.0)]
    data += [(2, START + dt.timedelta(i), 10.0, None, paid, split) for i, (split, paid) in enumerate(strange)]
    bars = spark.createDataFrame(data, "listing_id long, day date, Close double, Volume long, Dividends double, Splits double")
    found = adjusted_bars.adjusted_bars(bars).orderBy("listing_id", "day").collect()
    assert [x["adj_close"] for x in found[:3]] == pytest.approx([100 / 11, 10, 11])
    assert [x["adj_volume"] for x in found[:3]] == [10, 8, 9]
    assert [x["Return"] for x in found[:3]] == [pytest.approx(math.log(1.1)), pytest.approx(math.log(1.1)), None]
    assert [(x["adj_close"], x["adj_volume"], x["Return"]) for x in found[3:]] == [(10, None, 0)] * 4 + [(10, None, None)]


def correlated(returns, countries, least):
    by_country = defaultdict(list)
    for listing in sorted(returns):
        if countries.get(listing) is not None:
            by_country[countries[listing]].append(listing)
    for country, ids in by_country.items():
        for i, a in enumerate(ids):
            for b in ids[i + 1 :]:
                days = returns[a].keys() & returns[b].keys()
                if len(days) >= least:
                    x, y = (np.array([returns[c][d] for d in sorted(days)]) for c in (a, b))
                    moves = np.ptp(x) > 1e-12 and np.ptp(y) > 1e-12
                    yield country, a, b, len(days), float(np.corrcoef(x, y)[0, 1]) if moves else None


def test_return_correlations(spark, folder, panel):
    returns = {i: {x[0]: x[-1] for x in adjusted(series) if x[-1] is not None} for i, series in panel.series.items()}
    want = list(correlated(returns, {x["listing_id"]: x["country"] for x in panel.listings}, correlations.LEAST_DAYS))
    near(rows(correlations.return_correlations_job(spark, folder)), want, abs=1e-8)


def test_correlations_do_not_depend_on_the_blocks(spark):
    draw = random.Random(3)
    returns = {i: {START + dt.timedelta(d): draw.gauss(5, 1) for d in range(40) if draw.random() < 0.7} for i in range(12)}
    returns[12] = dict(returns[0])
    returns[13] = dict.fromkeys(returns[1], 0.25)
    returns[14] = {START: 0.5}
    countries = {i: None if i == 5 else "ab"[i % 5 == 1] for i in returns if i != 7}
    data = spark.createDataFrame([(i, d, x) for i, days in returns.items() for d, x in days.items()] + [(2, dt.date(2001, 1, 1), None)], "listing_id long, day date, Return double")
    listings = spark.createDataFrame(list(countries.items()), "listing_id long, country string")
    want = list(correlated(returns, countries, 15))
    assert (0, 12, 1.0) in [(a, b, pytest.approx(r)) for _, a, b, _, r in want if r is not None]
    for block in (1, 4, 100):
        near(rows(correlations.return_correlations(data, listings, 15, block)), want, abs=1e-9)


def bars_of(spark, listings, days, close_of):
    """Made-up bars from 2003 on; ``close_of`` gives the next close from the last one and two volumes."""
    draw, data = random.Random(5), []
    for listing in range(listings):
        close, before = 10.0, 1000
        for i in range(days):
            volume = draw.randint(100, 100_000)
            data.append((listing, START + dt.timedelta(i), close, volume, 0.0, 0.0))
            close, before = close_of(close, volume, before, draw), volume
    return spark.createDataFrame(data, "listing_id long, day date, Close double, Volume long, Dividends double, Splits double")


def test_forecasts_find_a_return_that_follows_volume(spark):
    bars = bars_of(spark, 3, 1000, lambda close, volume, before, _: close * (volume / before) ** 0.01)
    result = forecasts.forecast_returns(bars)
    errors = result.errors.first()
    assert errors["n_bars"] > 500 and errors["error"] < 0.01 * errors["baseline"]
    # bars of later days change no forecast
    cut = dt.date(2005, 3, 1)
    later = bars.selectExpr("listing_id", "day", f"if(day > '{cut}', Close * 3, Close) Close", f"if(day > '{cut}', 7, Volume) Volume", "Dividends", "Splits")
    early = lambda found: {(x["listing_id"], x["day"]): x["forecast"] for x in found.forecasts.collect() if x["day"] <= cut}
    assert early(forecasts.forecast_returns(later)) == pytest.approx(early(result))


def test_forecasts_of_chance_are_no_worse_than_the_mean(spark):
    bars = bars_of(spark, 3, 1000, lambda close, volume, before, draw: close * math.exp(draw.gauss(0, 0.02)))
    errors = forecasts.forecast_returns(bars).errors.first()
    assert errors["error"] <= 1.05 * errors["baseline"]


def test_forecasts_without_anything_to_learn(spark):
    bars = bars_of(spark, 1, 1, lambda *_: 1.0).selectExpr("listing_id", "date'2005-05-02' day", "Close", "Volume", "Dividends", "Splits")
    result = forecasts.forecast_returns(bars)
    assert [(x["Return"], x["forecast"]) for x in result.forecasts.collect()] == [(None, 0.0)] and result.model is None


def test_correlations_send_a_series_once_in_a_country_of_some_hundred_listings(spark):
    listings = spark.range(300).selectExpr("id AS listing_id", "'usa' AS country")
    series = listings.selectExpr("*", "array(named_struct('day', 1, 'Return', 0.5D)) AS series")
    assert correlations.deal_into_blocks(series, listings).count() == 300
    assert correlations.deal_into_blocks(series, listings, 100).count() == 900
