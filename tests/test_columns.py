import datetime
import math

from pyspark.sql import functions as F

from marketframe.functions import columns as C


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_log_ratio_follows_ieee_rules(spark):
    # Closes 10, 0, 0, 5, -5: each return looks at the next close.
    rows = [(10.0, 0.0), (0.0, 0.0), (0.0, 5.0), (5.0, -5.0), (-5.0, None)]
    got = _one(spark, rows, "c double, nxt double", C.log_ratio("nxt", "c"))
    assert got[0] == -math.inf
    assert got[1] is None
    assert got[2] == math.inf
    assert got[3] is None
    assert got[4] is None


def test_ratio_and_change(spark):
    rows = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (float("nan"), 1.0), (None, 1.0), (1.0, None)]
    got = _one(spark, rows, "a double, b double", C.ratio("a", "b"))
    assert got[:4] == [math.inf, -math.inf, None, 1.5]
    assert got[4:] == [None, None, None]
    got = _one(spark, [(30, 0), (0, 0), (150, 100)], "a long, b long", C.change("a", "b"))
    assert got == [math.inf, None, 0.5]


def test_ln_of_infinity_and_zero(spark):
    got = _one(spark, [(1.0, 0.0), (0.0, 1.0)], "a double, b double", C.log_ratio("a", "b"))
    assert got == [math.inf, -math.inf]


def test_year_month(spark):
    rows = [("193101",), (" 193112 ",), ("193113",), ("19310",), ("  1931",), (None,), ("abcdef",)]
    got = _one(spark, rows, "p string", C.year_month("p"))
    assert got[:2] == [datetime.date(1931, 1, 1), datetime.date(1931, 12, 1)]
    assert got[2:] == [None] * 5
    ok = _one(spark, rows, "p string", C.is_year_month("p"))
    assert ok == [True, True, False, False, False, False, False]


def test_decimal_cells(spark):
    rows = [("   1.50",), ("  -2.00",), ("",), (None,), ("  .5",), ("1,5",), ("x",), ("1e3",)]
    vals = _one(spark, rows, "c string", C.trimmed_decimal("c"))
    assert vals[:5] == [1.5, -2.0, None, None, 0.5]
    ok = _one(spark, rows, "c string", C.is_decimal_or_empty("c"))
    assert ok == [True, True, True, True, True, False, False, False]
    frac = _one(spark, rows[:2], "c string", C.from_percent(C.trimmed_decimal("c")))
    assert frac == [0.015, -0.02]


def test_offset_timestamps_are_instants(spark):
    rows = [
        ("2003-07-01 00:00:00-04:00",),
        ("2003-07-01 04:00:00+00:00",),
        ("2003-07-01 06:00:00+02:00",),
        ("2003-07-01",),
        (None,),
        ("2003-07-01 00:00:00",),
    ]
    df = spark.createDataFrame(rows, "d string").select(
        F.unix_micros(C.offset_timestamp("d")).alias("us"), C.utc_offset_minutes("d").alias("off")
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0][0] == got[1][0] == got[2][0]
    assert [g[1] for g in got[:3]] == [-240, 0, 120]
    assert got[3:] == [(None, None)] * 3


def test_null_nan_keeps_infinities(spark):
    got = _one(spark, [(float("nan"),), (math.inf,), (1.0,)], "x double", C.null_nan("x"))
    assert got == [None, math.inf, 1.0]
