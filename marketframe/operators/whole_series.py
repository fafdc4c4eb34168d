"""Functions over complete series.

``complete_series_transform`` takes any function of a series and hands it all
values at once.  ``whole_series_transform`` computes in pieces what can be
summarised, for series that are too long for that.

A running or standardised value depends on the whole series, which may be too
long for one task.  The caller says how to summarise a piece, how to merge two
neighbouring summaries, and how to compute a piece's results from the summary
of everything before it and that of the whole series.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.ordering import ID, number_rows
from marketframe.operators.series import SeriesOrder, in_series, sort_series

Summary = list[float]


def whole_series_transform(
    df: DataFrame,
    value: str,
    outputs: str,
    summarise: Callable[[pd.Series], Summary],
    merge: Callable[[Summary, Summary], Summary],
    apply: Callable[[pd.Series, Summary | None, Summary], pd.DataFrame],
    spec: SeriesOrder = SeriesOrder(),
    piece_rows: int = 100_000,
) -> DataFrame:
    """Adds the columns ``outputs`` (``name type, ...``) to every row of ``df``.

    ``apply`` takes the ``value`` of consecutive rows, the summary of all
    earlier rows of the series (None for the first piece) and that of the whole
    series, and returns a row of results for each value.  A task holds
    ``piece_rows`` rows, or one summary per piece of a series.  Rows without a
    series get nulls.
    """
    by, columns = list(spec.by), df.columns
    numbered = number_rows(df, spec.sort_columns())
    in_series = F.forall(F.array(*[F.col(c).isNotNull() for c in by]), lambda x: x)
    pieces = numbered.where(in_series).withColumn("__mf_piece", F.floor((F.col("pos") - 1) / piece_rows).cast("long"))
    key = [*by, "__mf_piece"]
    key_types = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in key)
    row_types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def summary_of(name: tuple, piece: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*name, summarise(piece.sort_values("pos")[value].reset_index(drop=True))]], columns=[*key, "summary"])

    def carried(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("__mf_piece")
        before, total = [], None
        for summary in series["summary"]:
            before.append(total)
            total = list(summary) if total is None else merge(total, list(summary))
        return series[key].assign(before=before, whole=[total] * len(series))

    def results(piece: pd.DataFrame, summaries: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("pos").reset_index(drop=True)
        before, whole = summaries["before"].iloc[0], summaries["whole"].iloc[0]
        found = apply(piece[value], None if before is None else list(before), list(whole))
        return pd.concat([piece[columns], found.reset_index(drop=True)], axis=1)

    narrow = pieces.select(*key, "pos", value)
    summaries = narrow.groupBy(*key).applyInPandas(summary_of, f"{key_types}, summary array<double>")
    carry = summaries.groupBy(*by).applyInPandas(carried, f"{key_types}, before array<double>, whole array<double>")
    done = pieces.groupBy(*key).cogroup(carry.groupBy(*key)).applyInPandas(results, f"{row_types}, {outputs}")
    return done.unionByName(numbered.where(~in_series).select(*columns), allowMissingColumns=True)


def complete_series_transform(
    df: DataFrame, fn: Callable[[pd.Series], pd.Series], value: str, out: str, out_type: str = "double", spec: SeriesOrder = SeriesOrder()
) -> DataFrame:
    """Adds ``out``: the results of any length-preserving function of a complete series.

    ``fn`` takes all of a series' ``value`` in order and returns a result for each,
    such as its rank or distance from the median.  One task holds the values of one
    series, without the other columns; where that is too much, use
    ``whole_series_transform``.  Rows without a series get nulls.
    """
    rows = sort_series(df, spec)

    def results(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(ID)
        found = fn(series[value].reset_index(drop=True))
        if len(found) != len(series):
            raise ValueError(f"the function returned {len(found)} results for {len(series)} values")
        return pd.DataFrame({ID: series[ID].to_numpy(), out: pd.Series(found).to_numpy()})

    narrow = rows.where(in_series(spec)).select(*spec.by, ID, value)
    found = narrow.groupBy(*spec.by).applyInPandas(results, f"{ID} long, `{out}` {out_type}")
    return rows.join(found, ID, "left").select(*df.columns, out)
