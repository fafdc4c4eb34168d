"""Row positions in a total order, against sorting in plain Python."""

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.operators.ordering import number_rows

# Keys where one value dominates (a hot key), with NULLs among them.
keys = st.lists(
    st.one_of(st.just("hot"), st.sampled_from(["a", "b", "z"]), st.none()),
    min_size=0,
    max_size=80,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys, st.integers(1, 6))
def test_positions_follow_the_order(spark, scratch, ks, parts):
    rows = [(i, k) for i, k in enumerate(ks)]
    df = spark.createDataFrame(rows, "id long, k string").repartition(parts)
    order = [F.col("k").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["pos"] for r in number_rows(df, order, path=f"{scratch}/{uuid.uuid4().hex}").collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}
