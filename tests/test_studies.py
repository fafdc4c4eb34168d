"""Whole-series measures, the feature summary and request answers."""

import datetime
import statistics

import pytest
from pyspark.errors import PythonException

from marketframe.operators.whole_series import complete_series_transform, whole_series_transform
from marketframe.plans import rates, studies
from marketframe.plans.prices import TICKER_SERIES
from oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql, key",
    [
        (studies.close_measures_job, studies.CLOSE_MEASURES_SQL, ["row_nr"]),
        (studies.feature_summary_job, studies.FEATURE_SUMMARY_SQL, ["Country", "Ticker"]),
    ],
)
def test_studies_match_reference_sql(spark, data_root, folder, job, sql, key):
    data = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data), duckdb_result(sql, data), key, tol=1e-8)


def test_measures_do_not_depend_on_the_pieces(spark):
    rows = [(i, "A", f"d{i}", x) for i, x in enumerate([10.0, 20.0, None, 15.0])] + [(9, None, "d", 1.0)]
    bars = spark.createDataFrame(rows, "row_nr long, Ticker string, Date string, Close double")
    for piece_rows in (1, 2, 100):
        found = whole_series_transform(
            bars, "Close", "drawdown double, z_close double", studies.close_summary, studies.merged_summary,
            studies.drawdown_and_z, TICKER_SERIES, piece_rows,
        )
        got = {r["row_nr"]: (r["drawdown"], r["z_close"]) for r in found.collect()}
        assert got == {0: (0, -1), 1: (0, 1), 2: (None, None), 3: (-0.25, 0), 9: (None, None)}


def test_any_function_of_a_complete_series(spark):
    rows = [(i, "AB"[i % 2], f"d{9 - i}", float(i * i % 7)) for i in range(10)] + [(10, None, "d", 1.0), (11, "A", None, None)]
    bars = spark.createDataFrame(rows, "row_nr long, Ticker string, Date string, Close double").repartition(3)
    from_median = complete_series_transform(bars, lambda x: x - x.median(), "Close", "gap", spec=TICKER_SERIES)
    medians = {t: statistics.median(x[3] for x in rows if x[1] == t and x[3] is not None) for t in "AB"}
    want = {i: None if t is None or close is None else close - medians[t] for i, t, _, close in rows}
    assert {x["row_nr"]: x["gap"] for x in from_median.collect()} == want
    places = complete_series_transform(bars, lambda x: x.index.to_series(), "Close", "place", "long", TICKER_SERIES)
    by_ticker = {t: [x[0] for x in sorted((x for x in rows if x[1] == t), key=lambda x: (x[2] is None, x[2]))] for t in "AB"}
    assert {x["row_nr"]: x["place"] for x in places.where("Ticker is not null").collect()} == {i: n for x in by_ticker.values() for n, i in enumerate(x)}
    with pytest.raises(PythonException):
        complete_series_transform(bars, lambda x: x[:1], "Close", "gap", spec=TICKER_SERIES).collect()


def test_requests_are_either_answered_or_explained(spark, odd_dir):
    asked, points = rates.load_requests(spark, odd_dir), rates.load_points(spark, odd_dir)
    answered = [r[0] for r in rates.zero_rates(asked, points).where("zero_rate is not null").select("request_id").collect()]
    refused = [r[0] for r in rates.unanswerable_requests(asked, points).select("request_id").collect()]
    assert sorted(answered + refused) == sorted(r[0] for r in asked.select("request_id").distinct().collect())
    with pytest.raises(rates.UnanswerableRequestError):
        rates.zero_rates(asked, points, strict=True)


def test_the_latest_curve_on_the_day_of_arrival_answers(spark):
    curves = [(1, "20200101", "USD", 1.0), (2, "20200105", "USD", 2.0), (3, "20200105", "USD", 3.0), (4, "20201340", "USD", 4.0)]
    points = spark.createDataFrame([(*c[:3], d, c[3]) for c in curves for d in (0, 100)], "curve_id long, curve_date string, currency string, days long, rate double")
    days = [("USD", 4, 50), ("USD", 5, 50), ("USD", 9, 500), ("EUR", 5, 50)]
    rows = [(i, c, m, datetime.datetime(2020, 1, d, 23)) for i, (c, d, m) in enumerate(days)] + [(4, "USD", 50, datetime.datetime(2019, 12, 31))]
    asked = spark.createDataFrame(rows + rows[:1], "request_id long, currency string, maturity long, requested_at timestamp_ntz")
    got = {r["request_id"]: (r["curve_id"], r["zero_rate"]) for r in rates.zero_rates_by_request_time(asked, points).collect()}
    assert got == {0: (1, 0.01), 1: (3, 0.03), 2: (3, None), 3: (None, None), 4: (None, None)}


def test_a_nan_rate_is_no_point(spark):
    rows = [(1, "20200101", "USD", days, rate) for days, rate in ((1, 1.0), (9, float("nan")), (9, float("nan")), (30, 2.0), (60, float("nan")))]
    points = spark.createDataFrame(rows, "curve_id long, curve_date string, currency string, days long, rate double")
    found = rates.curve_quality(points).first()
    assert (found["n_rows"], found["n_incomplete"], found["n_points"], found["max_days"], found["n_repeated"]) == (5, 3, 2, 30, 0)
    assert rates.zero_rate_at(points, 1, 40).first()["zero_rate"] is None
