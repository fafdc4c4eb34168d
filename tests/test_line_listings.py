"""Attribution of price lines and yearly factors, against plain Python."""

import math
import re
from collections import defaultdict

import pytest

from marketframe.plans import factor_years, line_listings
from test_listing_bars import Panel, near, rows

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def panel(folder):
    return Panel(folder)


def plain(text):
    text = text.strip(" ").translate(LOWER)
    return "usa" if text == "united states" else text


def test_line_listings(spark, folder, panel):
    by_name, want = defaultdict(list), []
    for x in panel.listings:
        by_name[plain(x["ticker"]), plain(x["country"])].append(x)
    for x in panel.lines:
        possible, delivered = [], x["listing_id"]
        if x["Ticker"] is not None and x["Country"] is not None and x["day"]:
            named = by_name[plain(x["Ticker"]), plain(x["Country"])]
            possible = [y["listing_id"] for y in named if y["listed_on"] <= x["day"] and (y["delisted_on"] is None or x["day"] <= y["delisted_on"])]
        if delivered is not None:
            status = "confirmed" if delivered in possible else "unconfirmed"
        else:
            status = ("unknown", "filled")[len(possible)] if len(possible) < 2 else "ambiguous"
        listing = possible[0] if status == "filled" else delivered
        want.append((x["row_nr"], len(possible), listing, status))
    assert rows(line_listings.line_listings_job(spark, folder)) == sorted(want, key=repr)


def test_listings_that_share_a_symbol(spark):
    listings = spark.createDataFrame(
        [(1, " abc", "USA", "2000-01-01", "2000-01-10"), (2, "ABC", "usa", "2000-01-10", None), (3, "ABC", "usa", "2000-02-01", "2000-01-01")],
        "listing_id long, ticker string, country string, listed_on string, delisted_on string",
    ).selectExpr("listing_id", "ticker", "country", "date(listed_on) listed_on", "date(delisted_on) delisted_on")
    days = ["1999-12-31", "2000-01-01", "2000-01-10", "2000-01-11", "2030-01-01", None]
    prices = spark.createDataFrame([(i, day, "Abc ", "United States") for i, day in enumerate(days)], "row_nr long, Date string, Ticker string, Country string")
    found = line_listings.line_listings(prices, listings, spark.createDataFrame([], "row_nr long, listing_id long"))
    assert [tuple(x) for x in found.orderBy("row_nr").collect()] == [
        (0, 0, None, "unknown"), (1, 1, 1, "filled"), (2, 2, None, "ambiguous"), (3, 1, 2, "filled"), (4, 1, 2, "filled"), (5, 0, None, "unknown")
    ]


def number(text):
    text = (text or "").strip(" ")
    return float(text) if NUMBER.fullmatch(text) else None


def test_factor_years(spark, folder, panel):
    years, months = {}, {}
    for x in sorted(panel.factor_lines, key=lambda x: x["line_no"]):
        period = (x["period"] or "").strip(" ")
        cells = [number(x[c]) for c in ("mkt_rf", "smb", "hml", "rf")]
        if re.fullmatch("[0-9]{4}", period):
            years.setdefault((x["dataset"], int(period)), cells)
        elif re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", period):
            months.setdefault((x["dataset"], int(period[:4])), {}).setdefault(period, cells)
    want = []
    for key, (market, size, value, free) in years.items():
        held = [(m / 100, r / 100) for m, _, _, r in months.get(key, {}).values() if m is not None and r is not None]
        compounded = (None, None)
        if len(held) == 12:
            risk_free = math.prod(1 + r for _, r in held)
            compounded = (math.prod(1 + m + r for m, r in held) - risk_free, 100 * (risk_free - 1))
        want.append((*key, *[None if x is None else x / 100 for x in (market, size, value)], free, len(held), *compounded))
    assert want
    near(rows(factor_years.factor_years_job(spark, folder)), want, rel=1e-9, abs=1e-11)
