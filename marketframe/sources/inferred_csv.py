"""Column types inferred from text, with the usual missing-value tokens.

Spark's own inference turns a number column into text if one field says ``NA``.
Here a field that is exactly a missing-value token is missing in every column, and
the other fields decide.  What a column has seen so far is two flags, so the
states of any number of files and splits combine in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.files import CSV_OPTIONS

#: Fields that mean "missing", compared exactly, and the empty field.
MISSING = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

WHOLE = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(MISSING)


def column_type(cell: Column, padded: bool = False) -> Column:
    """Aggregates cells to BIGINT, DOUBLE or STRING; ``padded`` ignores spaces around numbers.

    BIGINT needs whole numbers without a decimal point that fit it, DOUBLE any
    numbers, infinities included.  A column with only missing cells is DOUBLE.
    """
    known, value = ~is_missing(cell), F.trim(cell) if padded else cell
    is_whole = value.rlike(WHOLE) & value.try_cast("long").isNotNull()
    whole, number = (F.bool_and(F.when(known, x)) for x in (is_whole, value.rlike(NUMBER)))
    return F.when(whole, "BIGINT").when(F.coalesce(number, F.lit(True)), "DOUBLE").otherwise("STRING")


def typed(cell: Column, name: str) -> Column:
    """A text cell as a value of the inferred type ``name``."""
    return F.when(~is_missing(cell), cell).cast(name)


def read_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files with a header, typed by all their fields without a given schema.

    The files are scanned once for the types of all columns, and again when the
    result is used.  Files whose header differs from the first one's are refused.
    Dates stay text, and text keeps its case and spaces.
    """
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in names)
    text = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)
    cells = [F.col(f"`{name.replace('`', '``')}`") for name in names]
    types = text.agg(*[column_type(cell).alias(f"type{i}") for i, cell in enumerate(cells)]).first()
    return text.select(*[typed(cell, found).alias(name) for cell, found, name in zip(cells, types, names)])
