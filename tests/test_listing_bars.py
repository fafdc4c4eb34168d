"""Current bars and what builds on them, against plain Python."""

import datetime as dt
import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketframe.plans import factor_model, factors, listing_bars, portfolios

DATED = re.compile(r"(\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)([+-]\d\d:\d\d)", re.ASCII)


def day_of(text):
    try:
        if text and len(text) == 10:
            return dt.datetime.strptime(text, "%Y-%m-%d").date()
        date, time, _ = DATED.fullmatch(text or "").groups()
        return (dt.datetime.strptime(date + time, "%Y-%m-%d %H:%M:%S") + dt.timedelta(hours=12)).date()
    except (AttributeError, ValueError):
        return None


class Panel:
    """A folder's price lines with listing and day, and the latest usable one of each."""

    def __init__(self, folder):
        read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        listed = {x["row_nr"]: x["listing_id"] for x in read("bar_listings")}
        self.listings, self.factor_lines = read("listings"), read("factor_lines")
        self.lines = [x | {"listing_id": listed.get(x["row_nr"]), "day": day_of(x["Date"])} for x in read("prices")]
        self.bars = {}
        for x in sorted(self.lines, key=lambda x: x["row_nr"]):
            close = x["Close"]
            if x["listing_id"] is not None and x["day"] and close is not None and math.isfinite(close) and close > 0:
                self.bars[x["listing_id"], x["day"]] = x
        self.series = defaultdict(list)
        for (listing, _), x in sorted(self.bars.items()):
            self.series[listing].append(x)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def panel(folder):
    return Panel(folder)


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def near(found, want, **tolerance):
    assert len(found) == len(want)
    for a, b in zip(sorted(found, key=repr), sorted(want, key=repr)):
        assert a == tuple(pytest.approx(x, **tolerance) if isinstance(x, float) else x for x in b)


def test_current_bars(spark, folder, panel):
    found = listing_bars.current_bars(listing_bars.load_prices(spark, folder), listing_bars.load_bar_listings(spark, folder))
    value = lambda x: None if x is None or x != x else x
    want = [(*key, x["row_nr"], *[value(x[c]) for c in listing_bars.VALUES]) for key, x in panel.bars.items()]
    assert rows(found.bars) == sorted(want, key=repr)
    used = lambda x: x["listing_id"] is not None and x["day"] and value(x["Close"]) is not None and 0 < x["Close"] < math.inf
    assert {x["row_nr"] for x in found.unusable.collect()} == {x["row_nr"] for x in panel.lines if not used(x)}
    assert found.unusable.where("reason is null").isEmpty()


def test_days_follow_the_clock_not_the_offset(spark):
    texts = {
        "2003-07-01": dt.date(2003, 7, 1),
        "2003-06-30 15:00:00+00:00": dt.date(2003, 7, 1),
        "2003-07-01 00:00:00+09:00": dt.date(2003, 7, 1),
        "2003-06-30 11:59:59-05:00": dt.date(2003, 6, 30),
        "2003-12-31 12:00:00+00:00": dt.date(2004, 1, 1),
    }
    texts |= dict.fromkeys(["2003-02-29", "2003-07-01 25:00:00+00:00", "2003-07-01 00:00:00", " 2003-07-01", "2003-07-01\n", "2003-7-1", "", None])
    dates = spark.createDataFrame(list(enumerate(texts)), "i int, Date string")
    assert [x["day"] for x in dates.select("i", listing_bars.trading_day().alias("day")).orderBy("i").collect()] == list(texts.values())


def test_coverage(spark, folder, panel):
    latest, held = max(x["day"] for x in panel.lines if x["day"]), defaultdict(set)
    for x in panel.lines:
        if x["listing_id"] is not None and x["day"]:
            held[x["listing_id"]].add(x["day"])
    want = []
    for x in panel.listings:
        period = range(x["listed_on"].toordinal(), (x["delisted_on"] or latest).toordinal() + 1)
        days = {d for d in map(dt.date.fromordinal, period) if d.weekday() < 5 and (d.month, d.day) not in ((1, 1), (12, 25))}
        found = len(days & held[x["listing_id"]])
        stray = len(held[x["listing_id"]] - days)
        want.append((x["listing_id"], x["ticker"], len(days), found, len(days) - found, stray, found / len(days) if days else None))
    near(rows(listing_bars.bars_coverage_job(spark, folder)), want)


def monthly(panel, factor_rows):
    """Joined returns as a dictionary of (listing, month)."""
    ends, found = {}, {}
    for listing, series in panel.series.items():
        for x in series:
            ends[listing, x["day"].year * 12 + x["day"].month - 1] = x["Close"]
    months = {x["Date"].year * 12 + x["Date"].month - 1: x for x in factor_rows}
    for (listing, month), close in ends.items():
        if (before := ends.get((listing, month - 1))) and (factor := months.get(month)):
            gain = close / before - 1
            excess = None if factor["rf"] is None else gain - factor["rf"] / 100
            found[listing, dt.date(month // 12, month % 12 + 1, 1)] = (gain, excess, *[factor[c] for c in factor_model.FACTORS])
    return found


def test_factor_returns_and_loadings(spark, folder, panel):
    table = [x.asDict() for x in factors.factor_table(factors.load_lines(spark, folder)).table.collect()]
    first = min((x["dataset"] for x in table), default=None)
    want = monthly(panel, [x for x in table if x["dataset"] == first])
    tickers = {x["listing_id"]: x["ticker"] for x in panel.listings}
    returns = factor_model.factor_returns_job(spark, folder)
    near(rows(returns), [(i, tickers.get(i), month, *x) for (i, month), x in want.items()])
    by_listing, loadings = defaultdict(list), []
    for (i, _), x in want.items():
        by_listing[i].append(x[1:])
    for i, found in by_listing.items():
        data = np.array([x for x in found if None not in x]).reshape(-1, 4)
        y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
        answer = (None,) * 5
        if len(data) >= 5 and np.linalg.matrix_rank(x) == 4:
            b = np.linalg.lstsq(x, y, rcond=None)[0]
            answer = (*b.tolist(), float(1 - ((y - x @ b) ** 2).sum() / ((y - y.mean()) ** 2).sum()))
        loadings.append((i, tickers.get(i), len(data), *answer))
    near(rows(factor_model.factor_loadings(returns)), loadings, rel=1e-6, abs=1e-9)


def test_loadings_that_months_do_not_determine(spark):
    def months(listing, factors, returns):
        return [(listing, "T", i, 0.0, y, *x) for i, (x, y) in enumerate(zip(factors, returns))]

    plain = [(0.01, 0.02, 0.0), (0.03, -0.01, 0.01), (-0.02, 0.0, 0.02), (0.0, 0.01, -0.03), (0.02, 0.03, 0.01), (0.01, -0.02, 0.02)]
    line = [0.5 + 1.1 * a - 0.3 * b + 2 * c for a, b, c in plain]
    data = months(1, plain, line) + months(2, plain, [x + 1e6 for x in line]) + months(3, [(a, b, a - 2 * b) for a, b, _ in plain], line)
    data += months(4, [(a, 0.07, c) for a, _, c in plain], line) + months(5, plain[:4], line) + months(6, plain, [0.25] * 6) + months(7, plain[:5] + [(None, 0.0, 0.0)], line)
    returns = spark.createDataFrame(data, "listing_id long, ticker string, month int, stock_return double, excess_return double, mkt_rf double, smb double, hml double")
    found = {x[0]: tuple(x)[2:] for x in factor_model.factor_loadings(returns.repartition(4)).collect()}
    betas = pytest.approx((1.1, -0.3, 2.0), rel=1e-6)
    assert (found[1][0], found[1][1], found[1][2:5], found[1][5]) == (6, pytest.approx(0.5), betas, pytest.approx(1))
    assert (found[2][1], found[2][2:5]) == (pytest.approx(1e6 + 0.5), pytest.approx((1.1, -0.3, 2.0), rel=1e-4))
    assert found[3] == found[4] == (6, *[None] * 5) and found[5] == (4, *[None] * 5)
    assert found[6] == (6, pytest.approx(0.25), *[pytest.approx(0, abs=1e-12)] * 3, None)
    assert found[7][0] == 5 and found[7][2:5] == betas


def test_volume_change_portfolios(spark, folder, panel):
    countries, days = {x["listing_id"]: x["country"] for x in panel.listings}, defaultdict(list)
    for listing, series in panel.series.items():
        known = None
        for x, following in zip(series, [*series[1:], None]):
            before, known = known, x["Volume"] if x["Volume"] is not None else known
            if before and known is not None and following and listing in countries:
                days[countries[listing], x["day"]].append((known / before - 1, listing, math.log(following["Close"] / x["Close"])))
    want = []
    for key, bars in days.items():
        held = defaultdict(list)
        for rank, (_, _, gain) in enumerate(sorted(bars), 1):
            held[-(-5 * rank // len(bars))].append(gain)
        if len(bars) >= 5:
            want += [(*key, portfolio, len(x), sum(x) / len(x)) for portfolio, x in held.items()]
    near(rows(portfolios.volume_change_portfolios_job(spark, folder)), want, abs=1e-12)
