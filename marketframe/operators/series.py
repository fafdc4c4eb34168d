"""Order-dependent operators on panels of time series.

A panel is a long table of many series (one per ticker, or per country and
ticker).  Series order is an order column (the bar's date text, NULLs last)
followed by a unique integer tiebreak (the file line number).

A plain ``Window.partitionBy("Ticker")`` puts a whole ticker into one task,
and one symbol shared by many listings can hold a large share of the panel.
So the panel is range-sorted and written once, which cuts it into sort
partitions of about equal size whatever the series are, and the operators work
on *pieces*, the rows of one series in one sort partition:

1. a window inside each piece computes what the piece can see alone;
2. the values at the piece's border go into a table of one row per piece, where
   a small window per series carries them to the neighbouring pieces.

That table has at most one row per series and one per sort partition, so it
does not grow with the length of a series.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import change, log_ratio
from marketframe.operators.ordering import ID, PART, number_rows, sorted_rows


@dataclass(frozen=True)
class SeriesOrder:
    """How rows form ordered series.

    by: columns naming a series; rows with a NULL in any of them belong to no
        series and get NULL results.
    order: the order column; NULLs sort after every value.
    tiebreak: a unique, non-null integer column that orders equal ``order``
        values (a line number).
    """

    by: tuple[str, ...] = ("Ticker",)
    order: str = "Date"
    tiebreak: str = "row_nr"

    def with_by(self, *by: str) -> SeriesOrder:
        return SeriesOrder(tuple(by), self.order, self.tiebreak)

    def sort_columns(self) -> list[Column]:
        return [
            *[F.col(b).asc_nulls_last() for b in self.by],
            F.col(self.order).asc_nulls_last(),
            F.col(self.tiebreak).asc(),
        ]


def in_series(spec: SeriesOrder) -> Column:
    """Whether a row belongs to a series."""
    cond = F.lit(True)
    for b in spec.by:
        cond = cond & F.col(b).isNotNull()
    return cond


def sort_series(df: DataFrame, spec: SeriesOrder = SeriesOrder()) -> DataFrame:
    """Sorts and writes ``df`` once for all series operators that follow.

    The result carries two helper columns, which the operators keep.  It also
    serves series that divide those of ``spec`` further, such as (country,
    ticker) after ticker, and any selection of its rows.
    """
    return sorted_rows(df, spec.sort_columns())


def _pieces(df: DataFrame, spec: SeriesOrder):
    """The sorted rows, the keys of a piece, the window inside it and that across pieces."""
    rows = df if ID in df.columns else sort_series(df, spec)
    piece = [*spec.by, PART]
    return rows, piece, Window.partitionBy(*piece).orderBy(ID), Window.partitionBy(*spec.by).orderBy(PART)


def lead_value(df: DataFrame, value: str, out: str, spec: SeriesOrder = SeriesOrder()) -> DataFrame:
    """Adds ``out``: the ``value`` of the next row of the same series.

    The last row of a series gets NULL, as do rows without a series.
    """
    rows, piece, inside, across = _pieces(df, spec)
    heads = rows.groupBy(*piece).agg(F.min_by(value, ID).alias("__mf_head"))
    following = heads.select(*piece, F.lead("__mf_head").over(across).alias("__mf_after"))
    local = rows.withColumns(
        {"__mf_next": F.lead(value).over(inside), "__mf_end": F.lead(ID).over(inside).isNull()}
    )
    ahead = F.when(F.col("__mf_end"), F.col("__mf_after")).otherwise(F.col("__mf_next"))
    return local.join(following, piece, "left").select(*df.columns, F.when(in_series(spec), ahead).alias(out))


def forward_log_return(
    df: DataFrame, price: str = "Close", out: str = "Return", spec: SeriesOrder = SeriesOrder()
) -> DataFrame:
    """Adds ``out`` = ln(next price / price) within each series.

    The return is stored on the earlier row; the last row of a series and rows
    without a series get NULL.  IEEE rules of log_ratio apply.
    """
    ahead = lead_value(df, price, "__mf_next_price", spec)
    return ahead.withColumn(out, log_ratio("__mf_next_price", price)).drop("__mf_next_price")


def lag_features(
    df: DataFrame,
    value: str,
    spec: SeriesOrder = SeriesOrder(),
    lag_out: str | None = "LagVol",
    change_out: str | None = "ChangeVol",
    lag_change_out: str | None = "ChangeLagVol",
    fill: bool = True,
) -> DataFrame:
    """Adds the lagged value and the two relative changes within each series.

    lag_out        the previous row's value (never filled), same type as ``value``;
    change_out     F / F' - 1, the relative change of this row over the previous;
    lag_change_out the previous row's change_out, the change of the lagged series.

    With ``fill`` (the default) F is the last non-NULL value up to this row and
    F' that of the previous row, so a gap gives a change of 0 and the next row
    compares with the last known value; without it F and F' are the row's and
    the previous row's own values.  The first row of a series has all three
    NULL, as do rows without a series.  Division follows the IEEE rules of
    ``ratio``.  A name given as None leaves that column out.
    """
    rows, piece, inside, across = _pieces(df, spec)
    val = F.col(value)

    def known_until(row: int) -> Column:
        return F.last(val, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, row))

    local = rows.withColumns(
        {
            "__mf_i": F.row_number().over(inside),
            "__mf_lag": F.lag(val).over(inside),
            "__mf_lag2": F.lag(val, 2).over(inside),
            "__mf_known": known_until(0),
            "__mf_known1": known_until(-1),
            "__mf_known2": known_until(-2),
        }
    )
    last_row = F.struct(val.alias("__mf_own"), *[f"__mf_{c}" for c in ("i", "lag", "known", "known1")])
    tails = local.groupBy(*piece).agg(F.max_by(last_row, ID).alias("__mf_tail")).select(*piece, "__mf_tail.*")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    # What the rows before a piece end with: the last known value, and the last row's own.
    tails = tails.withColumns(
        {"__mf_before": F.last("__mf_known", ignorenulls=True).over(earlier), "__mf_row1": F.lag("__mf_own").over(across)}
    )
    # The same one row further back.
    second_known = F.coalesce("__mf_known1", "__mf_before")
    second_row = F.when(F.col("__mf_i") >= 2, F.col("__mf_lag")).otherwise(F.col("__mf_row1"))
    carried = tails.select(
        *piece,
        "__mf_before",
        "__mf_row1",
        F.lag(second_known).over(across).alias("__mf_before2"),
        F.lag(second_row).over(across).alias("__mf_row2"),
    )
    i, before, row1 = F.col("__mf_i"), F.col("__mf_before"), F.col("__mf_row1")
    lag1 = F.when(i == 1, row1).otherwise(F.col("__mf_lag"))
    if fill:
        cur = F.coalesce("__mf_known", before)
        prev = F.coalesce("__mf_known1", before)
        prev2 = F.when(i == 1, F.col("__mf_before2")).otherwise(F.coalesce("__mf_known2", before))
    else:
        cur, prev = val, lag1
        prev2 = F.when(i == 1, F.col("__mf_row2")).when(i == 2, row1).otherwise(F.col("__mf_lag2"))
    outputs = {lag_out: lag1, change_out: change(cur, prev), lag_change_out: change(prev, prev2)}
    return local.join(carried, piece, "left").select(
        *df.columns, *[F.when(in_series(spec), found).alias(name) for name, found in outputs.items() if name]
    )


def group_transform(
    df: DataFrame,
    fn: Callable,
    value: str,
    out: str,
    out_type: str = "double",
    spec: SeriesOrder = SeriesOrder(),
    lookback: int | None = None,
    lookahead: int | None = None,
    chunk_rows: int = 100_000,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Applies a length-preserving pandas function to every ordered series.

    ``fn`` takes the pandas Series of ``value`` for consecutive rows of one
    series, in series order, and returns a Series of the same length.  Its
    result at a row may depend on at most ``lookback`` earlier and
    ``lookahead`` later rows of the series (``x.shift(-1)`` needs
    ``lookahead=1``), which is what lets the series be cut into pieces of
    ``chunk_rows`` rows: every piece also receives that many neighbouring rows
    as context and keeps only its own results.  No task ever holds a whole
    series.  Both numbers must be given: a function over the whole series, such
    as a running sum, has no such reach and would give wrong values in pieces.

    ``positions`` is ``df`` numbered in series order (see
    ``marketframe.operators.ordering.number_rows``) with a ``pos`` column; it
    is computed when not given.
    """
    if lookback is None or lookahead is None:
        raise ValueError("state how many rows the function looks back and ahead")
    if lookback >= chunk_rows or lookahead >= chunk_rows:
        raise ValueError("lookback and lookahead must be smaller than chunk_rows")
    numbered = positions if positions is not None else number_rows(df, spec.sort_columns())
    p0 = F.col("pos") - 1
    home = F.floor(p0 / chunk_rows).cast("long")
    pieces = F.array_distinct(
        F.array(
            F.floor((p0 - lookahead) / chunk_rows).cast("long"),
            home,
            F.floor((p0 + lookback) / chunk_rows).cast("long"),
        )
    )
    by = list(spec.by)
    carried = [c for c in numbered.columns if c not in (*by, "pos")]
    spread = numbered.where(in_series(spec)).select(
        *by,
        "pos",
        *carried,
        home.alias("__mf_home"),
        F.explode(pieces).alias("__mf_piece"),
    )
    fields = [numbered.schema[c] for c in (*by, "pos", *carried)]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{out}` {out_type}"
    names = [f.name for f in fields]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="stable").reset_index(drop=True)
        result = pd.Series(fn(pdf[value].copy())).reset_index(drop=True)
        mine = (pdf["__mf_home"] == pdf["__mf_piece"]).to_numpy()
        kept = pdf.loc[mine, names].reset_index(drop=True)
        kept[out] = result[mine].reset_index(drop=True)
        return kept

    # Every row leaves the Python step once, from its home piece, with its
    # columns, so no join back to the numbered rows is needed.
    results = spread.groupBy(*by, "__mf_piece").applyInPandas(apply, schema=out_schema)
    keyless = numbered.where(~in_series(spec)).withColumn(out, F.lit(None).cast(out_type))
    return results.unionByName(keyless).select(*numbered.columns, out)
