"""Types inferred from CSV text, and moves between curves, against plain Python."""

import csv
import io
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from marketframe.plans import rates
from marketframe.sources.factor_files import read_factor_files_inferred
from marketframe.sources.inferred_csv import MISSING, read_csv_inferred


def write(folder, name, rows):
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as f:
        f.write(text.getvalue())


def test_missing_tokens_keep_number_columns_numbers(spark, scratch):
    header = ["id", "whole", "big", "real", "text", "date", "none"]
    rows = [[i, token, token, token, token, token, token] for i, token in enumerate(MISSING)]
    values = [["100", "-7", "9" * 25, "1.5e-3", "Na", "2003-07-01", "NA"], ["101", "+12", "3", "-inf", " padded ", "NULL", ""], ["102", "0", "1", ".5", "12", "x", "nan"]]
    write(scratch, "a", [header, *rows, values[0]])
    write(scratch, "b", [header, *values[1:]])
    found = read_csv_inferred(spark, scratch)
    assert [x for _, x in found.dtypes] == ["bigint", "bigint", "double", "double", "string", "string", "double"]
    got = {x[0]: tuple(x)[1:] for x in found.collect()}
    assert all(got[i] == (None,) * 6 for i in range(len(MISSING)))
    assert got[100] == (-7, 1e25, 0.0015, "Na", "2003-07-01", None)
    assert got[101] == (12, 3.0, -math.inf, " padded ", None, None)
    assert got[102] == (0, 1.0, 0.5, "12", "x", None)


def test_only_the_first_lines_of_a_factor_file_decide_its_types(spark, scratch):
    header, month = ["", "Mkt-RF", "SMB", "HML", "RF"], lambda i: [f"{192607 + i}", " 1.50", "-2", "NA", " "]
    write(scratch, "cut", [header, *map(month, range(3)), ["Annual factors"], ["1927", "x", "x", "x", "x"]])
    write(scratch, "plain", [header, ["192607", "1", " 2 ", "3.5", "4"], ["192608", "", "nan", "4.", " NA"]])
    write(scratch, "empty", [header])
    found = read_factor_files_inferred(spark, scratch, n=3)
    schemas = defaultdict(dict)
    for x in found.schemas.collect():
        schemas[x["dataset"]][x["column_no"]] = (x["column_name"], x["column_type"], x["n_missing"])
    names = ["Date", "Mkt-RF", "SMB", "HML", "RF"]
    of = lambda kinds, missing: dict(enumerate(zip(names, kinds.split(), missing), 1))
    assert schemas["cut"] == of("BIGINT DOUBLE BIGINT DOUBLE STRING", [0, 0, 0, 3, 0])
    assert schemas["plain"] == of("BIGINT BIGINT BIGINT DOUBLE STRING", [0, 1, 1, 0, 0])
    assert schemas["empty"] == of("DOUBLE DOUBLE DOUBLE DOUBLE DOUBLE", [0] * 5)
    table = found.tables["BIGINT-DOUBLE-BIGINT-DOUBLE-STRING"]
    assert sorted(map(tuple, table.collect())) == [("cut", i, 192606 + i, 1.5, -2, None, " ") for i in (1, 2, 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curve_moves(spark, data_root, folder):
    curves, points = {}, defaultdict(lambda: defaultdict(set))
    for x in pq.read_table(f"{data_root}/{folder}/zero_points.parquet").to_pylist():
        name, old = (x["currency"], x["curve_date"]), curves.get(x["curve_id"], (x["currency"], x["curve_date"]))
        curves[x["curve_id"]] = (min(name[0], old[0]), min(name[1], old[1]))
        if x["days"] is not None and x["rate"] is not None:
            points[x["curve_id"]][x["days"]].add(x["rate"])

    def rate(curve, tenor):
        own = points[curve]
        below, above = [x for x in own if x < tenor], [x for x in own if x >= tenor]
        if any(len(x) > 1 for x in own.values()) or not below or not above:
            return None
        (a, b), value = (max(below), min(above)), {x: min(y) for x, y in own.items()}
        return (value[a] + (value[b] - value[a]) / (b - a) * (tenor - a)) / 100

    newest, want = {}, {}
    for curve, name in sorted(curves.items()):
        newest[name] = curve
    previous = {}
    for (currency, date), curve in sorted(newest.items()):
        for tenor in rates.STANDARD_TENORS:
            now = rate(curve, tenor)
            before, last = previous.get((currency, tenor), (None, None))
            move = None if now is None or last is None else 10_000 * (now - last)
            want[currency, date, tenor] = (before, now, move)
            previous[currency, tenor] = (date, now)
    found = {tuple(x)[:3]: tuple(x)[3:] for x in rates.curve_moves_job(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == want.keys()
    assert all(found[key] == (x[0], *[None if y is None else pytest.approx(y, abs=1e-8) for y in x[1:]]) for key, x in want.items())


def test_texts_that_look_like_numbers(spark, scratch):
    texts = ["1_000", "0x10", "1,5", "12d", "1e5f", "--1", "٣"]
    assert not any(re.fullmatch(r"[0-9.]+", x) for x in texts)
    write(scratch, "a", [[f"c{i}" for i in range(len(texts))], texts])
    assert [x for _, x in read_csv_inferred(spark, scratch).dtypes] == ["string"] * len(texts)
