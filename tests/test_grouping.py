from marketframe.operators.grouping import group_values, zip_by_position

# The exercise's two lists, exchange codes and their groups, matched by position.
EXCHANGE_CODES = [
    10001, 10017, 10018, 10019, 10024, 10029, 10032, 10033,
    10034, 10035, 10036, 10037, 10038,
    10039, 10040, 10041, 10042,
    10020, 10046, 10055, 10116, 10199, 10227, 10244,
    10127, 10216, 10223, 10226, 10275, 10280,
    10058, 10086, 10057, 10056, 10065, 10084, 10085,
]
EXCHANGE_GROUP = [
    "NYSE", "VSE", "EURONEXT", "SWISS", "XETRA", "SCANDI", "MADRID", "SCANDI",
    "EURONEXT", "LONDON", "EURONEXT", "EURONEXT", "EURONEXT",
    "SCANDI", "EURONEXT", "SCANDI", "SWISS",
    "EM_EU", "EM_EU", "EM_EU", "EM_EU", "EM_EU", "EM_EU", "EM_EU",
    "ME", "ME", "ME", "ME", "ME", "ME",
    "ASX", "ASX", "ASX", "ASX", "ASX", "ASX", "ASX",
]
# The exercise's expected grouping, in first-seen order.
EXPECTED = {
    "NYSE": [10001],
    "VSE": [10017],
    "EURONEXT": [10018, 10034, 10036, 10037, 10038, 10040],
    "SWISS": [10019, 10042],
    "XETRA": [10024],
    "SCANDI": [10029, 10033, 10039, 10041],
    "MADRID": [10032],
    "LONDON": [10035],
    "EM_EU": [10020, 10046, 10055, 10116, 10199, 10227, 10244],
    "ME": [10127, 10216, 10223, 10226, 10275, 10280],
    "ASX": [10058, 10086, 10057, 10056, 10065, 10084, 10085],
}


def _exchanges(spark):
    rows = [(i + 1, g, c, "x") for i, (g, c) in enumerate(zip(EXCHANGE_GROUP, EXCHANGE_CODES))]
    return spark.createDataFrame(rows, "pos long, exchange_group string, exchange_code long, country string")


def _grouped(spark, keys, values, block=1 << 16):
    rows = [(i + 1, k, v) for i, (k, v) in enumerate(zip(keys, values))]
    df = spark.createDataFrame(rows, "pos long, k string, v long").repartition(3)
    return {r["k"]: list(r["values"]) for r in group_values(df, "k", "v", "pos", block=block).collect()}


def test_order_duplicates_and_nulls(spark):
    assert _grouped(spark, ["b", "a", "b", "b"], [9, 1, 4, 9]) == {"b": [9, 4, 9], "a": [1]}
    assert _grouped(spark, ["a", None, "a"], [None, 2, 3]) == {"a": [None, 3], None: [2]}
    # Small blocks: the sorted blocks are concatenated in order.
    assert _grouped(spark, ["k"] * 7, [7, 6, 5, 4, 3, 2, 1], block=2) == {"k": [7, 6, 5, 4, 3, 2, 1]}


def test_empty_input(spark):
    df = spark.createDataFrame([], "pos long, k string, v long")
    assert group_values(df, "k", "v", "pos").count() == 0


def test_zip_of_equal_lengths_returns_every_pair(spark):
    ex = _exchanges(spark)
    z = zip_by_position(ex.select("pos", "exchange_group"), ex.select("pos", "exchange_code"), "pos", "pos")
    assert z.count() == len(EXCHANGE_CODES)
    regrouped = group_values(z, "exchange_group", "exchange_code", "pos").collect()
    assert {r["exchange_group"]: list(r["values"]) for r in regrouped} == EXPECTED
