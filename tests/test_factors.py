"""Taking the first lines of factor datasets, against a brute-force version."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketframe.plans import factors as FT

SCHEMA = "dataset string, line_no bigint, period string, mkt_rf string, smb string, hml string, rf string"

# Datasets with regular numbering (1..k), gaps, negative numbers and copies.
line_sets = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-6, 40)),
    min_size=0,
    max_size=60,
)


def _expected(rows, n):
    out = set()
    for ds in {d for d, _ in rows}:
        nos = sorted({no for d, no in rows if d == ds})[:n]
        out |= {(ds, no) for no in nos}
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=line_sets, n=st.integers(1, 12), block=st.sampled_from([1, 3, 8, 1 << 16]), regular=st.booleans())
def test_first_lines_match_brute_force(spark, rows, n, block, regular):
    if regular:
        rows = rows + [("r", i) for i in range(1, 15)]
    data = [(d, no, "200001", "1", "1", "1", "1") for d, no in rows]
    lines = spark.createDataFrame(data, SCHEMA)
    got = FT.first_lines(lines, n, block).select("dataset", "line_no").collect()
    assert len(got) == len(set(got))
    assert {(r["dataset"], r["line_no"]) for r in got} == _expected(rows, n)


def test_ranked_first_lines_spread_over_blocks(spark):
    # One dataset with sparse numbering: its first three lines sit in three blocks.
    data = [("d", no, "200001", "1", "1", "1", "1") for no in (5, 5, 17, 40, 41, 90)]
    lines = spark.createDataFrame(data, SCHEMA)
    got = FT._ranked_first_lines(lines, 3, block=10).select("line_no").collect()
    assert sorted(r["line_no"] for r in got) == [5, 17, 40]


def test_copies_and_gaps_never_pass_for_regular_numbering(spark):
    # Each dataset fools a check that counts lines without their copies.
    cases = {
        "copy_and_gap": [1, 2, 2, 4],
        "copies_only": [2, 2, 2, 4],
        "copied_regular": [1, 1, 2, 3],
        "tail_beyond_n": [1, 2, 9],
        "from_zero": [0, 1, 2],
    }
    data = [(d, no, "200001", "1", "1", "1", "1") for d, nos in cases.items() for no in nos]
    lines = spark.createDataFrame(data, SCHEMA)
    got = FT.first_lines(lines, 4, block=2).select("dataset", "line_no").collect()
    assert len(got) == len(set(got))
    rows = [(d, no) for d, nos in cases.items() for no in nos]
    assert {(r["dataset"], r["line_no"]) for r in got} == _expected(rows, 4)


def test_results_read_the_counted_lines_not_the_input(spark, sf0001):
    found = FT.factor_table(FT.load_lines(spark, sf0001))
    for table in (found.table, found.rejected):
        assert table.inputFiles() and all("counted_lines" in x for x in table.inputFiles())
