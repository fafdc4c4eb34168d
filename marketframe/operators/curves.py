"""Lookups into tables of curves: insertion points, brackets, interpolation.

A curve is a set of points (x, y) sharing a curve key.  A request asks for a
curve at one x.  Spark has no range join, and a plain equi-join on the curve
key would test every request against every point of its curve, so requests
find their bracketing segment through an equi-join on (curve, bucket):

* each curve gets its own bucket width, ``ceil(span / points)``, so a curve
  is cut into about as many buckets as it has points however its points are
  spread;
* each segment (x0, x1] between consecutive points is listed under every
  bucket it touches (on average about two);
* a request computes its bucket from its curve's width and joins on
  (curve, bucket) with the residual condition x0 < x <= x1.

Nothing is collected per curve and no table is broadcast unless Spark's
adaptive execution measures it to be small.  A curve requested very often
is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import null_nan


def clean_points(points: DataFrame, curve: str = "curve_id", x: str = "days", y: str = "rate") -> DataFrame:
    """Distinct complete points (curve, x, y): NULL (or NaN) x or y dropped, repeats once."""
    return (
        points.select(curve, x, null_nan(y).alias(y))
        .where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .distinct()
    )


def point_stats(points: DataFrame, curve: str = "curve_id", x: str = "days", y: str = "rate") -> tuple[DataFrame, DataFrame]:
    """Per-x values and per-curve statistics of clean points.

    Returns ``(per_x, stats)``: per_x has one row per (curve, x) with its
    value and ``n_values`` (distinct y seen there); stats has one row per
    curve with ``n_points``, ``n_conflicts`` (x values with two or more y),
    ``min_x`` and ``max_x``.
    """
    clean = clean_points(points, curve, x, y)
    per_x = clean.groupBy(curve, x).agg(
        F.count(F.lit(1)).alias("n_values"), F.min(y).alias(y)
    )
    stats = per_x.groupBy(curve).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("n_values") > 1, 1)).alias("n_conflicts"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )
    return per_x, stats


def bucket_width(min_x: Column, max_x: Column, n_points: Column) -> Column:
    """Bucket width of a curve: about one point per bucket, at least 1."""
    span = (max_x - min_x + 1).cast("double")
    return F.greatest(F.ceil(span / n_points.cast("double")), F.lit(1)).cast("long")


def _bucket(at: Column, min_x: Column, width: Column) -> Column:
    return F.floor((at - min_x).cast("double") / width).cast("long")


# Width in x of the bands points are ranked in (at most this many points each).
RANK_BAND = 4096


def _ranked_points(per_x: DataFrame, curve: str, x: str, payload: tuple[str, ...]) -> DataFrame:
    """Each point with its rank k0 in the curve and the next point (x1, <p>1)."""
    band = F.floor(F.col(x) / F.lit(RANK_BAND)).cast("long")
    pts = per_x.select(curve, x, *payload, band.alias("__mf_band"))
    w1 = Window.partitionBy(curve, "__mf_band").orderBy(F.col(x).asc())
    local = pts.select(
        curve,
        "__mf_band",
        F.col(x).alias("x0"),
        F.row_number().over(w1).cast("long").alias("__mf_k"),
        F.lead(F.col(x)).over(w1).alias("__mf_x1"),
        *[F.col(p).alias(f"{p}0") for p in payload],
        *[F.lead(F.col(p)).over(w1).alias(f"__mf_{p}1") for p in payload],
    )
    heads = pts.groupBy(curve, "__mf_band").agg(
        F.count(F.lit(1)).alias("__mf_n"),
        F.min(F.struct(F.col(x).alias("x"), *[F.col(p).alias(p) for p in payload])).alias("__mf_head"),
    )
    w2 = Window.partitionBy(curve).orderBy("__mf_band")
    carried = heads.select(
        curve,
        "__mf_band",
        F.coalesce(F.sum("__mf_n").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__mf_before"),
        F.lead("__mf_head").over(w2).alias("__mf_next"),
    )
    j = local.join(carried, [curve, "__mf_band"])
    last_in_band = F.col("__mf_x1").isNull()
    return j.select(
        curve,
        "x0",
        (F.col("__mf_before") + F.col("__mf_k")).alias("k0"),
        F.when(last_in_band, F.col("__mf_next.x")).otherwise(F.col("__mf_x1")).alias("x1"),
        *[f"{p}0" for p in payload],
        *[
            F.when(last_in_band, F.col(f"__mf_next.{p}")).otherwise(F.col(f"__mf_{p}1")).alias(f"{p}1")
            for p in payload
        ],
    )


def segments(
    per_x: DataFrame,
    stats: DataFrame,
    curve: str = "curve_id",
    x: str = "days",
    payload: tuple[str, ...] = ("rate",),
) -> DataFrame:
    """Segments (x0, x1] between consecutive points, listed per bucket touched.

    Columns: curve, bucket, x0, x1, k0 (1-based rank of x0 in its curve), and
    ``<p>0``, ``<p>1`` for every payload column.  ``per_x`` holds distinct
    integer x per curve, so a band of ``RANK_BAND`` consecutive x values holds
    at most that many points: ranks and next points are taken per (curve,
    band) by a window, and carried across bands by a per-curve window over
    one summary row per band.  No task sorts a whole curve.
    """
    ranked = _ranked_points(per_x, curve, x, payload)
    ranked = ranked.where(F.col("x1").isNotNull())
    sized = ranked.join(stats.select(curve, "min_x", "max_x", "n_points"), curve)
    width = bucket_width(F.col("min_x"), F.col("max_x"), F.col("n_points"))
    first = _bucket(F.col("x0") + 1, F.col("min_x"), width)
    last = _bucket(F.col("x1"), F.col("min_x"), width)
    return sized.select(
        curve,
        F.explode(F.sequence(first, last)).alias("bucket"),
        "x0",
        "x1",
        "k0",
        *[f"{p}0" for p in payload],
        *[f"{p}1" for p in payload],
    )


def bracket(
    requests: DataFrame,
    per_x: DataFrame,
    stats: DataFrame,
    curve: str = "curve_id",
    at: str = "maturity",
    x: str = "days",
    payload: tuple[str, ...] = ("rate",),
) -> DataFrame:
    """Adds to every request the segment x0 < at <= x1 of its curve.

    Adds columns x0, x1, k0, ``<p>0``, ``<p>1`` (NULL when ``at`` is NULL,
    the curve is unknown or ``at`` lies outside (first x, last x]) and the
    curve's ``n_points``, ``min_x`` and ``max_x`` (NULL for unknown curves).
    Every request row stays exactly once.
    """
    segs = segments(per_x, stats, curve, x, payload)
    with_stats = requests.join(stats.select(curve, "n_points", "min_x", "max_x"), curve, "left")
    width = bucket_width(F.col("min_x"), F.col("max_x"), F.col("n_points"))
    m = F.col(at)
    inside = (F.col("n_points") >= 2) & (m > F.col("min_x")) & (m <= F.col("max_x"))
    keyed = with_stats.withColumn("__mf_bucket", F.when(inside, _bucket(m, F.col("min_x"), width)))
    s = segs.alias("__mf_s")
    joined = keyed.alias("__mf_r").join(
        s,
        (F.col(f"__mf_r.{curve}") == F.col(f"__mf_s.{curve}"))
        & (F.col("__mf_r.__mf_bucket") == F.col("__mf_s.bucket"))
        & (F.col("__mf_s.x0") < F.col(f"__mf_r.{at}"))
        & (F.col(f"__mf_r.{at}") <= F.col("__mf_s.x1")),
        "left",
    )
    request_cols = [F.col(f"__mf_r.{c}") for c in keyed.columns if c != "__mf_bucket"]
    seg_cols = [F.col(f"__mf_s.{c}") for c in ["x0", "x1", "k0", *[f"{p}0" for p in payload], *[f"{p}1" for p in payload]]]
    return joined.select(*request_cols, *seg_cols)


def interpolate(x0: Column, y0: Column, x1: Column, y1: Column, at: Column) -> Column:
    """Linear interpolation y0 + (y1 - y0) / (x1 - x0) * (at - x0).

    ``at`` equal to x1 gives y1 exactly.
    """
    slope = (y1 - y0) / (x1 - x0).cast("double")
    return F.when(at == x1, y1).otherwise(y0 + slope * (at - x0).cast("double"))


def insertion_index(n_points: Column, min_x: Column, max_x: Column, k0: Column, at: Column) -> Column:
    """How many points lie strictly below ``at``: the left insertion point.

    ``k0`` is the rank of the segment start found by ``bracket``.  NULL for a
    NULL ``at`` or an unknown curve (NULL ``n_points``).
    """
    return (
        F.when(at.isNull() | n_points.isNull(), F.lit(None).cast("long"))
        .when(at <= min_x, F.lit(0).cast("long"))
        .when(at > max_x, n_points.cast("long"))
        .otherwise(k0)
    )
