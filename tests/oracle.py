"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["prices", "listings", "exchanges", "zero_points", "maturities", "factor_lines"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _same(a, b, tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        a, b = pd.Timestamp(a), pd.Timestamp(b)
        if a.tzinfo is not None:
            a = a.tz_convert("UTC").tz_localize(None)
        if b.tzinfo is not None:
            b = b.tz_convert("UTC").tz_localize(None)
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    return a == b


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(None if (v is pd.NA or v is pd.NaT) else v for v in rec))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows, matched on ``key``, floats within ``tol``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    kidx = [cols.index(k) for k in key]

    def keyed(rows):
        d = {}
        for r in rows:
            k = tuple(r[i] for i in kidx)
            assert k not in d, f"duplicate key {k}"
            d[k] = r
        return d

    g, e = keyed(_rows(got)), keyed(_rows(expected))
    assert set(g) == set(e), (sorted(set(g) ^ set(e), key=str)[:5])
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c, a, b in zip(cols, gr, er):
            if not _same(a, b, tol):
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
