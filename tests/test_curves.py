import math

from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.plans import rates as R

# Five points of a real-looking curve (days, rate in percent).
FIVE = [(7, 0.136752), (16, 0.149258), (44, 0.217175), (3544, 2.327751), (3635, 2.347729)]


def _points(spark, pts, curve_id=1):
    rows = [(curve_id, "20150105", "USD", d, r) for d, r in pts]
    return spark.createDataFrame(rows, "curve_id long, curve_date string, currency string, days long, rate double")


def _requests(spark, items):
    rows = [(i + 1, c, m) for i, (c, m) in enumerate(items)]
    return spark.createDataFrame(rows, "request_id long, curve_id long, maturity long")


def test_interpolation_golden_values(spark):
    pts = _points(spark, FIVE)
    mats = [30, 8, 16, 3635, 7, 3636, 44, None]
    req = _requests(spark, [(1, m) for m in mats])
    got = {r["maturity"]: r["zero_rate"] for r in R.zero_rates(req, pts).collect()}
    assert abs(got[30] - 0.001832165) < 1e-12
    assert abs(got[8] - 0.001381415555556) < 1e-12
    assert got[16] == 0.149258 / 100
    assert got[3635] == 2.347729 / 100
    assert got[44] == 0.217175 / 100
    assert got[7] is None and got[3636] is None and got[None] is None


def test_hand_formula_at_30_days(spark):
    # The hand computation: 0.149258 + (0.217175 - 0.149258) / (44 - 16) * (30 - 16), in percent.
    expected = (0.149258 + ((0.217175 - 0.149258) / (44 - 16)) * (30 - 16)) / 100
    got = R.zero_rate_at(_points(spark, FIVE), 1, 30).collect()
    assert len(got) == 1 and abs(got[0]["zero_rate"] - expected) < 1e-15


def test_one_row_even_for_unknown_curve(spark):
    got = R.zero_rate_at(_points(spark, FIVE), 99, 30).collect()
    assert [tuple(r) for r in got] == [(99, 30, None)]


def test_insertion_index_examples(spark):
    pts = _points(spark, [(7, 1.0), (16, None), (44, 2.0), (72, 3.0), (72, 4.0)])
    req = _requests(spark, [(1, 30), (1, 7), (1, 6), (1, 73), (1, 16), (2, 30), (1, None)])
    got = {r["request_id"]: r["insertion_index"] for r in R.curve_insertion_index(req, pts).collect()}
    assert got == {1: 2, 2: 0, 3: 0, 4: 4, 5: 1, 6: None, 7: None}


def test_conflicts_repeats_and_single_points(spark):
    rows = [
        (1, 10, 1.0), (1, 10, 1.0), (1, 20, 2.0),  # a repeated point counts once
        (2, 10, 1.0), (2, 10, 1.5), (2, 20, 2.0),  # two rates at 10 days
        (3, 10, 1.0),  # a single point
        (4, None, 1.0), (4, 10, None),  # no complete point
    ]
    pts = spark.createDataFrame(
        [(c, "20000101", "EUR", d, r) for c, d, r in rows],
        "curve_id long, curve_date string, currency string, days long, rate double",
    )
    req = _requests(spark, [(1, 15), (2, 15), (3, 10), (4, 10), (5, 15)])
    got = {r["curve_id"]: r["zero_rate"] for r in R.zero_rates(req, pts).collect()}
    assert abs(got[1] - 0.015) < 1e-15
    assert got[2] is None and got[3] is None and got[4] is None and got[5] is None
    q = {r["curve_id"]: r for r in R.curve_quality(pts).collect()}
    assert (q[1]["n_rows"], q[1]["n_points"], q[1]["n_repeated"], q[1]["n_conflicts"], q[1]["usable"]) == (3, 2, 1, 0, True)
    assert (q[2]["n_conflicts"], q[2]["usable"]) == (1, False)
    assert (q[3]["n_points"], q[3]["usable"]) == (1, False)
    assert (q[4]["n_incomplete"], q[4]["n_points"], q[4]["min_days"], q[4]["usable"]) == (2, 0, None, False)


def test_resent_requests_give_one_row(spark):
    pts = _points(spark, FIVE)
    req = spark.createDataFrame([(1, 1, 30), (1, 1, 30), (2, 1, 8)], "request_id long, curve_id long, maturity long")
    assert R.zero_rates(req, pts).count() == 2


def _brute(points, m):
    clean = sorted({(d, r) for d, r in points if d is not None and r is not None})
    by_day = {}
    for d, r in clean:
        by_day.setdefault(d, set()).add(r)
    if m is None or any(len(v) > 1 for v in by_day.values()) or len(by_day) < 2:
        return None
    days = sorted(by_day)
    if not (days[0] < m <= days[-1]):
        return None
    x1 = min(d for d in days if d >= m)
    x0 = max(d for d in days if d < m)
    y0, y1 = next(iter(by_day[x0])), next(iter(by_day[x1]))
    if m == x1:
        return y1 / 100
    return (y0 + (y1 - y0) / (x1 - x0) * (m - x0)) / 100


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3),
            st.one_of(st.none(), st.integers(-5, 60), st.integers(1000, 5000)),
            st.one_of(st.none(), st.sampled_from([0.5, -0.25, 1.0, 2.0])),
        ),
        min_size=0,
        max_size=30,
    ),
    st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(-10, 5100))), min_size=1, max_size=20),
)
def test_zero_rates_match_brute_force(spark, points, requests):
    pts = spark.createDataFrame(
        [(c, "20000101", "EUR", d, r) for c, d, r in points] or [(9, "x", "x", None, None)],
        "curve_id long, curve_date string, currency string, days long, rate double",
    )
    req = _requests(spark, requests)
    got = {r["request_id"]: r["zero_rate"] for r in R.zero_rates(req, pts).collect()}
    for i, (c, m) in enumerate(requests):
        exp = _brute([(d, r) for cc, d, r in points if cc == c], m)
        g = got[i + 1]
        assert (g is None and exp is None) or (g is not None and exp is not None and math.isclose(g, exp, rel_tol=1e-12, abs_tol=1e-15)), (c, m, g, exp)


def test_narrow_rank_bands_give_the_same_answers(spark, monkeypatch):
    from marketframe.operators import curves

    pts = _points(spark, [(d, d / 10.0) for d in (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)])
    mats = list(range(-1, 92))
    req = _requests(spark, [(1, m) for m in mats])
    wide_rates = {r["maturity"]: r["zero_rate"] for r in R.zero_rates(req, pts).collect()}
    wide_index = {r["maturity"]: r["insertion_index"] for r in R.curve_insertion_index(req, pts).collect()}
    monkeypatch.setattr(curves, "RANK_BAND", 3)
    narrow_rates = {r["maturity"]: r["zero_rate"] for r in R.zero_rates(req, pts).collect()}
    narrow_index = {r["maturity"]: r["insertion_index"] for r in R.curve_insertion_index(req, pts).collect()}
    assert narrow_rates == wide_rates and narrow_index == wide_index
    days = [1, 2, 3, 5, 8, 13, 21, 34, 55, 89]
    assert narrow_index == {m: sum(d < m for d in days) for m in mats}
    assert narrow_rates[89] == 8.9 / 100 and narrow_rates[1] is None and narrow_rates[90] is None
