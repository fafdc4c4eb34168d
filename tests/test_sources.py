import datetime
import os

import pyarrow as pa
import pyarrow.csv as pcsv
import pyarrow.feather as pf
import pyarrow.parquet as pq
import pytest

from marketframe.sources import curve_files, factor_files

# A small security master, made up for the test: padded and lower-case text,
# a comma inside a name, a missing group and a missing delisting date.
LISTINGS = pa.table(
    {
        "listing_id": pa.array([1, 2, 3], pa.int64()),
        "ticker": [" QVZ", "abc", "QVZ"],
        "company": ["Alpha, Inc.", 'Beta "B" Ltd', "Gamma"],
        "country": ["usa", "usa", "canada"],
        "exchange_code": pa.array([30001, 30002, 30003], pa.int64()),
        "exchange_group": ["AMER_MAIN", None, " AMER_MAIN "],
        "listed_on": pa.array([datetime.date(2001, 1, 2), datetime.date(2002, 3, 4), datetime.date(2003, 5, 6)]),
        "delisted_on": pa.array([None, datetime.date(2004, 1, 1), None], pa.date32()),
    }
)


@pytest.fixture()
def table_files(scratch):
    pcsv.write_csv(LISTINGS, f"{scratch}/t.csv", pcsv.WriteOptions(quoting_style="needed"))
    pcsv.write_csv(LISTINGS, f"{scratch}/t.CSV", pcsv.WriteOptions(quoting_style="needed"))
    pq.write_table(LISTINGS, f"{scratch}/t.parquet")
    pf.write_feather(LISTINGS, f"{scratch}/t.feather", version=2, chunksize=1)
    pf.write_feather(LISTINGS, f"{scratch}/t.FEATHER", version=2)
    pcsv.write_csv(LISTINGS, f"{scratch}/t.txt")
    pcsv.write_csv(LISTINGS, f"{scratch}/t.csv.gz")
    return scratch


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# A monthly factor file made up for the test: two monthly lines, then a
# yearly section that must never be read.
FACTOR_FILE = """,Mkt-RF,SMB,HML,RF
193101,   1.50,  -2.00,   0.25,   0.10
193102,  -4.00,   0.50,   1.00,   0.20
,,,,
 Annual section,,,,
,Mkt-RF,SMB,HML,RF
  1931,   9.00,   1.00,   2.00,   1.20
"""


def test_factor_csv_first_lines(spark, scratch):
    with open(f"{scratch}/ff.csv", "w") as f:
        f.write(FACTOR_FILE)
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write(FACTOR_FILE.replace("193102", "1931-2"))
    result = factor_files.read_factor_csv(spark, scratch, n=2)
    rows = [tuple(r) for r in result.table.orderBy("dataset", "line_no").collect()]
    assert rows == [
        ("ff", 1, datetime.date(1931, 1, 1), 0.015, -0.02, 0.0025, 0.10),
        ("ff", 2, datetime.date(1931, 2, 1), -0.04, 0.005, 0.01, 0.20),
    ]
    rejected = result.rejected.collect()
    assert [r["dataset"] for r in rejected] == ["bad"] and rejected[0]["first_bad_line"] == 2
    # With three lines the empty line counts and rejects the file.
    assert factor_files.read_factor_csv(spark, f"{scratch}/ff.csv", n=3).table.count() == 0


def test_factor_lines_keep_file_order_across_splits(spark, scratch):
    body = "".join(f"{1926 + i // 12:04d}{i % 12 + 1:02d},1.00,2.00,3.00,0.10\n" for i in range(3000))
    with open(f"{scratch}/big.csv", "w") as f:
        f.write(",Mkt-RF,SMB,HML,RF\n" + body + "note, not a month,,,\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = factor_files.read_text_lines(spark, f"{scratch}/big.csv")
        assert lines.rdd.getNumPartitions() > 4
        table = factor_files.read_factor_csv(spark, f"{scratch}/big.csv", n=2999).table
        got = table.orderBy("line_no").select("line_no", "Date").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 2999
    assert all(r["line_no"] == i + 1 for i, r in enumerate(got))
    assert got[-1]["Date"] == datetime.date(1926 + 2998 // 12, 2998 % 12 + 1, 1)


def test_curve_file_tree(spark, scratch):
    os.makedirs(f"{scratch}/USD")
    os.makedirs(f"{scratch}/EUR")
    with open(f"{scratch}/USD/20150105_12.zero_rate.csv", "w") as f:
        f.write("days,rate\n7,0.136752\n16,0.149258\n16,0.149258\n,0.5\n")
    with open(f"{scratch}/EUR/20150106_3.zero_rate.csv", "w") as f:
        f.write("days,rate\n30,-0.25\n")
    def key(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    rows = sorted((tuple(r) for r in curve_files.read_curve_files(spark, scratch).collect()), key=key)
    d5, d6 = datetime.date(2015, 1, 5), datetime.date(2015, 1, 6)
    expected = [
        (12, d5, "USD", 7, 0.136752),
        (12, d5, "USD", 16, 0.149258),
        (12, d5, "USD", 16, 0.149258),
        (12, d5, "USD", None, 0.5),
        (3, d6, "EUR", 30, -0.25),
    ]
    assert rows == sorted(expected, key=key)


def test_curve_files_with_odd_names_load_with_null_path_fields(spark, scratch):
    os.makedirs(f"{scratch}/USD")
    # Made-up names: a month 13 and a name without date and curve id.
    with open(f"{scratch}/USD/20151340_5.zero_rate.csv", "w") as f:
        f.write("days,rate\n7,0.1\n")
    with open(f"{scratch}/USD/latest.zero_rate.csv", "w") as f:
        f.write("days,rate\n9,0.2\n")
    got = {r["days"]: r for r in curve_files.read_curve_files(spark, scratch).collect()}
    assert (got[7]["curve_id"], got[7]["curve_date"], got[7]["currency"]) == (5, None, "USD")
    assert (got[9]["curve_id"], got[9]["curve_date"], got[9]["currency"]) == (None, None, None)
    assert got[9]["rate"] == 0.2


def test_names_on_disk_are_kept(spark, scratch):
    os.makedirs(f"{scratch}/factors")
    for name in ("a+b", "a b", "50%"):
        with open(f"{scratch}/factors/{name}.csv", "w") as f:
            f.write(FACTOR_FILE)
    table = factor_files.read_factor_csv(spark, f"{scratch}/factors", n=2).table
    assert {r["dataset"] for r in table.collect()} == {"a+b", "a b", "50%"}
    os.makedirs(f"{scratch}/curves/US D")
    with open(f"{scratch}/curves/US D/20150105_12.zero_rate.csv", "w") as f:
        f.write("days,rate\n7,0.1\n")
    assert [r["currency"] for r in curve_files.read_curve_files(spark, f"{scratch}/curves").collect()] == ["US D"]
