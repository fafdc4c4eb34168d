"""The physical plans have the shape the jobs are designed for."""

import re

from marketframe.operators.series import sort_series
from marketframe.plans import prices as P
from marketframe.plans import rates as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ticker_filter_and_columns_reach_the_scan(spark, sf001, monkeypatch):
    sorted_plans = []

    def noted(bars, spec):
        sorted_plans.append(_plan(bars))
        return sort_series(bars, spec)

    monkeypatch.setattr(P, "sort_series", noted)
    P.ticker_features(P.load_prices(spark, sf001), "QVZ")
    (plan,) = sorted_plans
    assert "EqualTo(Ticker,QVZ)" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("Open" not in s and "Dividends" not in s for s in schemas)


def test_features_stay_in_the_jvm_and_split_hot_tickers(spark, sf001):
    prices = P.load_prices(spark, sf001)
    for features in (P.panel_features(prices), P.all_country_features(prices)):
        plan = _plan(features)
        assert not any(node in plan for node in PYTHON_NODES)
        # Prices are read once, by the sort; what follows reads the sorted table.
        assert "prices.parquet" not in plan
        # Rows are shuffled by piece (ticker and sort partition); only the
        # one-row-per-piece tables, which an aggregate makes, go by series alone.
        exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
        assert any("__mf_part" in e for e in exchanges)
        whole_series = re.findall(r"Exchange hashpartitioning\((?![^)]*__mf_part)[^)]*\)[^\n]*\n([^\n]*(?:\n[^\n]*){0,3})", plan)
        assert whole_series and all("Aggregate" in below for below in whole_series), plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_curve_lookup_is_an_equi_join_on_curve_and_bucket(spark, sf001):
    plan = _plan(R.zero_rates(R.load_requests(spark, sf001), R.load_points(spark, sf001)))
    assert "__mf_bucket" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_group_transform_is_the_only_python_step(spark, sf001):
    plan = _plan(P.transformed_closes(P.load_prices(spark, sf001)))
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_factor_lines_are_ranked_in_blocks_never_per_whole_dataset(spark, odd_dir):
    from marketframe.plans import factors as FT

    # Only datasets with irregular numbers are ranked, so leave a gap in all of them.
    lines = FT.load_lines(spark, odd_dir)
    plan = _plan(FT.first_lines(lines.where("line_no <> 2")))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs
    assert all("__mf_blk" in s for s in specs), specs
