"""Single-operator bar jobs checked against plain Python."""

import datetime as dt
import re

from marketframe.plans import bars as B
from marketframe.plans import prices as P

OFFSET_TEXT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}")


def _instant(text):
    if text is None or not OFFSET_TEXT.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_time_series_is_the_ticker_features_keyed_by_instant(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        prices = P.load_prices(spark, folder)
        series = B.ticker_time_series(prices, "QVZ")
        assert series.columns[0] == "ts"
        got = {r["row_nr"]: r.asDict() for r in series.collect()}
        want = {r["row_nr"]: r.asDict() for r in P.ticker_features(prices, "QVZ").collect()}
        assert got.keys() == want.keys() and got
        for row_nr, row in got.items():
            ts = row.pop("ts")
            assert row == want[row_nr] or _same_with_nan(row, want[row_nr])
            # The session runs in UTC, so a timestamp reads back as UTC wall time.
            assert ts == _instant(row["Date"]), (row["Date"], ts)


def _same_with_nan(a, b):
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v

    return {k: norm(v) for k, v in a.items()} == {k: norm(v) for k, v in b.items()}
