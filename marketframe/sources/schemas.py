"""Fixed schemas of the delivered market files."""

from pyspark.sql import types as T

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

# A daily-bar file: line number, bar date text, OHLC, volume, corporate actions, symbol, market.
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("row_nr", _L),
        T.StructField("Date", _S),
        T.StructField("Open", _D),
        T.StructField("High", _D),
        T.StructField("Low", _D),
        T.StructField("Close", _D),
        T.StructField("Volume", _L),
        T.StructField("Dividends", _D),
        T.StructField("Splits", _D),
        T.StructField("Ticker", _S),
        T.StructField("Country", _S),
    ]
)

PRICE_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PRICE_SCHEMA.fields)
