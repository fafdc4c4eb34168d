import glob
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from marketframe.sources.schemas import PRICE_SCHEMA
from marketframe.streaming import factor_files as factor_stream
from marketframe.streaming import features as feature_stream
from marketframe.streaming import price_files as price_stream
from marketframe.streaming import rate_requests as rate_stream
from marketframe.plans import prices as P

HEADER = ",".join(f.name for f in PRICE_SCHEMA.fields)


def _bar(i, date, close, volume, ticker="QVZ", country="usa"):
    v = "" if volume is None else str(volume)
    return f"{i},{date} 00:00:00-05:00,{close},{close},{close},{close},{v},0.0,0.0,{ticker},{country}"


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


def test_price_ingest_resumes_without_repeats(spark, scratch):
    incoming, table, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(incoming)
    # Bar files made up for the test; the second run finds two new files, one
    # with a correction for an old date and one line that does not parse.
    _write(f"{incoming}/a.csv", [_bar(1, "2000-01-03", 1.0, 10), _bar(2, "2000-01-04", 2.0, 20)])
    price_stream.ingest_available(spark, incoming, table, ck)
    assert price_stream.price_table(spark, table).count() == 2
    _write(f"{incoming}/b.csv", [_bar(3, "1999-12-31", 0.5, 5)])
    _write(f"{incoming}/c.csv", [_bar(4, "2000-01-05", 3.0, None), "5,2000-01-06,x,x,x,x,1,0,0,QVZ,usa"])
    price_stream.ingest_available(spark, incoming, table, ck, files_per_batch=1)
    price_stream.ingest_available(spark, incoming, table, ck)
    rows = sorted(r["row_nr"] for r in price_stream.price_table(spark, table).collect())
    assert rows == [1, 2, 3, 4]
    assert [r["line"][:2] for r in price_stream.quarantined_lines(spark, table).collect()] == ["5,"]


FACTOR_FILE = """,Mkt-RF,SMB,HML,RF
193101,   1.50,  -2.00,   0.25,   0.10
193102,  -4.00,   0.50,   1.00,   0.20
 note,,,,
"""


def test_factor_stream_processes_each_file_once(spark, scratch):
    incoming, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(incoming)
    with open(f"{incoming}/one.csv", "w") as f:
        f.write(FACTOR_FILE)
    factor_stream.ingest_available(spark, incoming, out, ck)
    with open(f"{incoming}/two.csv", "w") as f:
        f.write(FACTOR_FILE.replace("193101", "193201").replace("193102", "193202"))
    with open(f"{incoming}/bad.csv", "w") as f:
        f.write(FACTOR_FILE.replace("193102", "19312"))
    factor_stream.ingest_available(spark, incoming, out, ck, files_per_batch=1)
    factor_stream.ingest_available(spark, incoming, out, ck)
    # The note line is one of the first 1188 lines, so every file is rejected, once.
    assert factor_stream.factor_table(spark, out).count() == 0
    rejected = sorted(r["dataset"] for r in factor_stream.rejected_files(spark, out).collect())
    assert rejected == ["bad", "one", "two"]


def test_factor_stream_first_lines_only(spark, scratch):
    incoming, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(incoming)
    with open(f"{incoming}/one.csv", "w") as f:
        f.write(FACTOR_FILE)
    factor_stream.run_until_caught_up(factor_stream.start_factor_ingest(spark, incoming, out, ck, n=2))
    rows = sorted((r["dataset"], r["line_no"], r["mkt_rf"]) for r in factor_stream.factor_table(spark, out).collect())
    assert rows == [("one", 1, 0.015), ("one", 2, -0.04)]
    assert factor_stream.rejected_files(spark, out).count() == 0


def test_factor_stream_parses_each_line_once(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/one.csv", "w") as f:
        f.write(FACTOR_FILE)
    plans, write = [], factor_stream.write_batch
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()

    def noted(df, *where):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *where)

    monkeypatch.setattr(factor_stream, "write_batch", noted)
    factor_stream.ingest_available(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    # Both tables read the lines that were parsed and kept for this batch, which are let go afterwards.
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_rate_stream_answers_each_request_once(spark, scratch):
    incoming, curves, out, ck = f"{scratch}/in", f"{scratch}/curves", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(incoming)
    points = spark.createDataFrame(
        [(1, "20150105", "USD", 7, 0.136752), (1, "20150105", "USD", 16, 0.149258), (1, "20150105", "USD", 44, 0.217175)],
        "curve_id long, curve_date string, currency string, days long, rate double",
    )
    rate_stream.store_curves(points, curves)

    def drop(name, rows):
        t = pa.table(
            {
                "request_id": pa.array([r[0] for r in rows], pa.int64()),
                "curve_id": pa.array([r[1] for r in rows], pa.int64()),
                "maturity": pa.array([r[2] for r in rows], pa.int64()),
                "requested_at": pa.array([r[3] for r in rows], pa.timestamp("us")),
            }
        )
        pq.write_table(t, f"{incoming}/{name}.parquet")

    import datetime as dt

    t0 = dt.datetime(2020, 1, 1)
    drop("a", [(1, 1, 30, t0), (2, 1, 8, t0), (2, 1, 8, t0)])
    rate_stream.answer_available(spark, incoming, curves, out, ck)
    # A re-sent request and one that arrives late with an older timestamp.
    drop("b", [(1, 1, 30, t0), (3, 1, 44, t0 - dt.timedelta(days=30)), (4, 9, 30, t0)])
    rate_stream.answer_available(spark, incoming, curves, out, ck)
    got = {r["request_id"]: r["zero_rate"] for r in rate_stream.answers(spark, out).collect()}
    assert rate_stream.answers(spark, out).count() == 4
    assert abs(got[1] - 0.001832165) < 1e-12 and abs(got[3] - 0.00217175) < 1e-15 and got[4] is None


def test_feature_stream_updates_rows_for_late_bars(spark, scratch):
    incoming, history, out, ck = f"{scratch}/in", f"{scratch}/h", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(incoming)
    schema = PRICE_SCHEMA

    def drop(name, rows):
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("append").parquet(incoming)

    def bar(i, d, c, v, t="QVZ", country="usa"):
        return (i, f"{d} 00:00:00-05:00", c, c, c, c, v, 0.0, 0.0, t, country)

    first = [bar(1, "2000-01-03", 10.0, 100), bar(2, "2000-01-05", 20.0, 200), bar(3, "2000-01-04", 5.0, 50, "ABC")]
    drop("a", first)
    feature_stream.refresh_available(spark, incoming, history, out, ck)
    # A late bar between two written bars, and one from another market.
    late = [bar(4, "2000-01-04", 40.0, None), bar(5, "2000-01-06", 10.0, 10, country="canada")]
    drop("b", late)
    feature_stream.refresh_available(spark, incoming, history, out, ck)
    got = {r["row_nr"]: r for r in feature_stream.feature_table(spark, out).collect()}
    prices = spark.createDataFrame(first + late, schema)
    want = {r["row_nr"]: r for r in P.panel_features(prices).collect()}
    assert sorted(got) == sorted(want) == [1, 2, 3, 4]
    for k in want:
        assert tuple(got[k]) == tuple(want[k])


def test_feature_stream_follows_changes_across_years(spark, scratch):
    """Made-up bars with gaps, missing volumes and other markets, in deliveries of random order."""
    draw = random.Random(11)
    bars = []
    for i in range(159):
        date = None if draw.random() < 0.04 else f"{draw.choice([1999, 2000, 2001, 2003, 2004])}-0{draw.randint(1, 4)}-1{draw.randint(0, 9)} 00:00:00-05:00"
        close, volume = draw.choice([None, 0.0, 5.0, 7.0, 9.0]), draw.choice([None, None, 0, 10, 20, 30])
        bars.append((i, date, close, close, close, close, volume, 0.0, 0.0, draw.choice(["QVZ", "ABC", "X", None]), draw.choice(["usa", "usa", "canada"])))
    paths = [f"{scratch}/{name}" for name in ("in", "history", "out", "checkpoint")]
    draw.shuffle(bars)
    written = set()
    for first, last in ((0, 120), (120, 158), (158, 159)):
        spark.createDataFrame(bars[first:last], PRICE_SCHEMA).coalesce(1).write.mode("append").parquet(paths[0])
        feature_stream.refresh_available(spark, *paths)
        want = P.panel_features(spark.createDataFrame(bars[:last], PRICE_SCHEMA)).select(*feature_stream.FEATURE_COLUMNS)
        got = feature_stream.feature_table(spark, paths[2])
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
        before, written = written, set(glob.glob(f"{paths[2]}/**/*.parquet", recursive=True))
    assert before & written, "one bar must not rewrite the whole table"
