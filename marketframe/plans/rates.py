"""Zero-rate jobs: answer maturity requests against stored curves.

Curve rules shared by every job here:

* a curve's points are its rows with non-NULL days and rate, a point given
  twice counting once;
* a curve with two different rates at one days value, or with fewer than
  two points, answers nothing (NULL);
* the domain is (first days, last days]: a maturity m in it takes the point
  with the largest days < m and the one with the smallest days >= m, and the
  rate is interpolated linearly between them, then divided by 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import null_nan
from marketframe.operators.curves import bracket, insertion_index, interpolate, point_stats
from marketframe.sources.storage import write_result

# Standard tenors in days for the rate grid: 1w, 2w, 1m, 3m, 6m, 1y, 2y, 5y, 10y, 20y.
STANDARD_TENORS = (7, 14, 30, 91, 182, 365, 730, 1825, 3650, 7300)


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/zero_points.parquet")


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/maturities.parquet")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; a re-sent request repeats the whole row."""
    return requests.select("request_id", "curve_id", "maturity").dropDuplicates(["request_id"])


def usable_curves(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-days points and statistics of the curves that can be interpolated."""
    per_x, stats = point_stats(points, "curve_id", "days", "rate")
    usable = stats.where((F.col("n_conflicts") == 0) & (F.col("n_points") >= 2))
    return per_x, usable


def rate_brackets(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Requests (curve_id, maturity, ...) with x0, y0, x1, y1 and zero_rate."""
    per_x, usable = usable_curves(points)
    b = bracket(requests, per_x, usable, "curve_id", "maturity", "days", ("rate",))
    rate = interpolate(F.col("x0"), F.col("rate0"), F.col("x1"), F.col("rate1"), F.col("maturity")) / 100.0
    return b.withColumns(
        {"y0": F.col("rate0"), "y1": F.col("rate1"), "zero_rate": F.when(F.col("x1").isNotNull(), rate)}
    )


class UnanswerableRequestError(ValueError):
    """A strict run met a request that has no zero rate."""


def unanswerable_requests(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Every distinct request without a zero rate, and the first reason that applies."""
    _, stats = point_stats(points, "curve_id", "days", "rate")
    curves = points.select("curve_id").distinct().withColumn("known", F.lit(True)).join(stats, "curve_id", "left")
    m = F.col("maturity")
    reason = (
        F.when(m.isNull(), "no maturity")
        .when(F.col("known").isNull(), "unknown curve")
        .when(F.col("n_points").isNull(), "no points")
        .when(F.col("n_conflicts") > 0, "conflicting rates")
        .when(m <= F.col("min_x"), "not after first point")
        .when(m > F.col("max_x"), "past last point")
    )
    asked = distinct_requests(requests).join(curves, "curve_id", "left")
    return asked.select("request_id", "curve_id", "maturity", reason.alias("reason")).where("reason is not null")


def zero_rates(requests: DataFrame, points: DataFrame, strict: bool = False) -> DataFrame:
    """The zero rate, as a fraction, of every distinct maturity request.

    Requests that cannot be answered have a null rate.  With ``strict`` they
    are looked for first, and one raises UnanswerableRequestError.
    """
    if strict and (found := unanswerable_requests(requests, points).first()):
        raise UnanswerableRequestError(f"request {found['request_id']} of curve {found['curve_id']}: {found['reason']}")
    return rate_brackets(distinct_requests(requests), points).select(
        "request_id", "curve_id", "maturity", "zero_rate"
    )


def curve_brackets(requests: DataFrame, points: DataFrame) -> DataFrame:
    """The two curve points each request's interpolation uses (rates in percent)."""
    return rate_brackets(distinct_requests(requests), points).select(
        "request_id", "curve_id", "maturity", "x0", "y0", "x1", "y1"
    )


def zero_rate_at(points: DataFrame, curve_id: int, maturity: int) -> DataFrame:
    """The zero rate of one curve at one maturity: exactly one row."""
    spark = points.sparkSession
    one = points.where(F.col("curve_id") == F.lit(curve_id))
    request = spark.range(1).select(
        F.lit(curve_id).cast("long").alias("curve_id"), F.lit(maturity).cast("long").alias("maturity")
    )
    return rate_brackets(request, one).select("curve_id", "maturity", "zero_rate")


def curve_insertion_index(requests: DataFrame, points: DataFrame) -> DataFrame:
    """For each request, how many distinct days of its curve lie below the maturity.

    Rates play no part.  A NULL maturity or a curve_id with no rows gives NULL.
    """
    days = points.select("curve_id", "days").distinct()
    per_x = days.where(F.col("days").isNotNull())
    stats = days.groupBy("curve_id").agg(
        F.count("days").alias("n_points"),
        F.count(F.when(F.lit(False), 1)).alias("n_conflicts"),
        F.min("days").alias("min_x"),
        F.max("days").alias("max_x"),
    )
    b = bracket(distinct_requests(requests), per_x, stats, "curve_id", "maturity", "days", ())
    idx = F.when(F.col("n_points") == 0, F.when(F.col("maturity").isNotNull(), F.lit(0).cast("long"))).otherwise(
        insertion_index(F.col("n_points"), F.col("min_x"), F.col("max_x"), F.col("k0"), F.col("maturity"))
    )
    return b.select("request_id", "curve_id", "maturity", idx.alias("insertion_index"))


def curve_table(points: DataFrame) -> DataFrame:
    """One row per curve_id with its date and currency."""
    return points.groupBy("curve_id").agg(
        F.min("curve_date").alias("curve_date"), F.min("currency").alias("currency")
    )


def zero_rate_grid(points: DataFrame, tenors: tuple[int, ...] = STANDARD_TENORS) -> DataFrame:
    """Every curve read off at fixed tenors: one row per curve and tenor."""
    grid = curve_table(points).select(
        "curve_id",
        "curve_date",
        "currency",
        F.explode(F.array(*[F.lit(t).cast("long") for t in tenors])).alias("maturity"),
    )
    return rate_brackets(grid, points).select(
        "curve_id", "curve_date", "currency", F.col("maturity").alias("tenor_days"), "zero_rate"
    )


def curve_moves(points: DataFrame, tenors: tuple[int, ...] = STANDARD_TENORS) -> DataFrame:
    """How far the rates of each currency moved between neighbouring curve dates, in basis points.

    Of several curves of one currency and date the one with the greatest curve_id
    counts, even if it can't be used.  A rate that is missing on either date
    leaves the move null: moves are never taken over more than one step.  Only
    the curves that count are interpolated, and a currency's series has one row
    per date.
    """
    chosen = curve_table(points).groupBy("currency", "curve_date").agg(F.max("curve_id").alias("curve_id"))
    grid = zero_rate_grid(points.join(chosen.select("curve_id"), "curve_id", "left_semi"), tenors)
    by_date = Window.partitionBy("currency", "tenor_days").orderBy("curve_date")
    moves = grid.withColumn("before", F.lag(F.struct("curve_date", "zero_rate")).over(by_date))
    move = 10_000 * (F.col("zero_rate") - F.col("before.zero_rate"))
    return moves.select(
        "currency",
        "curve_date",
        "tenor_days",
        F.col("before.curve_date").alias("previous_date"),
        "zero_rate",
        F.when(F.abs(move) < 1e-8, 0.0).otherwise(move).alias("move_bp"),
    )


def zero_rates_by_request_time(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Zero rates of requests that name a currency, not a curve.

    Each is read off the latest curve of its currency dated on or before the
    day it arrived; of several curves of one date, the greatest curve_id.  The
    curve in force is looked up per currency and day, so the window holds
    calendar days, however many requests there are.
    """
    asked = requests.dropDuplicates(["request_id"]).withColumn("day", F.to_date("requested_at"))
    day = F.when(F.col("curve_date").rlike("^[0-9]{8}$"), F.try_to_date("curve_date", "yyyyMMdd"))
    dated = curve_table(points).withColumn("day", day).where("day is not null")
    newest = dated.groupBy("currency", "day").agg(F.max(F.struct("curve_id", "curve_date")).alias("curve"))
    days = asked.select("currency", "day").distinct().join(newest, ["currency", "day"], "full")
    until_now = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    in_force = days.select("currency", "day", F.last("curve", ignorenulls=True).over(until_now).alias("curve"))
    chosen = asked.join(in_force, ["currency", "day"], "left").select("request_id", "currency", "maturity", "curve.*")
    return rate_brackets(chosen, points).select("request_id", "currency", "maturity", "curve_id", "curve_date", "zero_rate")


def curve_quality(points: DataFrame) -> DataFrame:
    """Validation counts per curve and whether it can be interpolated; a NaN rate is missing.

    Three map-side-combined aggregations: per (curve, days, rate), per
    (curve, days), per curve; repeated rows collapse before any shuffle.
    """
    points = points.withColumn("rate", null_nan("rate"))
    complete = F.col("days").isNotNull() & F.col("rate").isNotNull()
    pairs = points.groupBy("curve_id", "days", "rate").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("curve_date").alias("curve_date"),
        F.min("currency").alias("currency"),
    )
    per_days = pairs.groupBy("curve_id", "days").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~complete, F.col("n")).otherwise(0)).alias("n_incomplete"),
        F.sum(F.when(complete, F.col("n")).otherwise(0)).alias("n_complete"),
        F.count(F.when(complete, 1)).alias("n_rates"),
        F.min("curve_date").alias("curve_date"),
        F.min("currency").alias("currency"),
    )
    has_point = F.col("n_rates") > 0
    q = per_days.groupBy("curve_id").agg(
        F.min("curve_date").alias("curve_date"),
        F.min("currency").alias("currency"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_incomplete").cast("long").alias("n_incomplete"),
        F.count(F.when(has_point, 1)).cast("long").alias("n_points"),
        F.min(F.when(has_point, F.col("days"))).alias("min_days"),
        F.max(F.when(has_point, F.col("days"))).alias("max_days"),
        (F.sum("n_complete") - F.sum("n_rates")).cast("long").alias("n_repeated"),
        F.count(F.when(F.col("n_rates") >= 2, 1)).cast("long").alias("n_conflicts"),
    )
    return q.withColumn("usable", (F.col("n_conflicts") == 0) & (F.col("n_points") >= 2))


# Jobs of (spark, data folder).


def zero_rates_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Answers every request and writes the answered requests."""
    answers = zero_rates(load_requests(spark, data_dir), load_points(spark, data_dir))
    return write_result(answers, "zero_rates", out)


def unanswerable_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unanswerable_requests(load_requests(spark, data_dir), load_points(spark, data_dir))


def zero_rates_by_request_time_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Answers the requests that name a currency and writes them."""
    requests = spark.read.parquet(f"{data_dir}/rate_requests.parquet")
    return write_result(zero_rates_by_request_time(requests, load_points(spark, data_dir)), "rates_by_time", out)


def curve_brackets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_brackets(load_requests(spark, data_dir), load_points(spark, data_dir))


def curve_insertion_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_insertion_index(load_requests(spark, data_dir), load_points(spark, data_dir))


def zero_rate_at_maturity_job(
    spark: SparkSession, data_dir: str, curve_id: int = 1, maturity: int = 30
) -> DataFrame:
    return zero_rate_at(load_points(spark, data_dir), curve_id, maturity)


def zero_rate_grid_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reads every curve off at the standard tenors and writes the grid."""
    return write_result(zero_rate_grid(load_points(spark, data_dir)), "zero_rate_grid", out)


def curve_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_moves(load_points(spark, data_dir))


def curve_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_quality(load_points(spark, data_dir))


# Reference SQL (DuckDB) over views ``zero_points`` and ``maturities``.

_SQL_CURVES = """
pts AS (
  SELECT DISTINCT curve_id, days, rate FROM zero_points
  WHERE days IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
), conflicted AS (
  SELECT DISTINCT curve_id FROM pts GROUP BY curve_id, days HAVING count(*) > 1
), good AS (
  SELECT * FROM pts WHERE curve_id NOT IN (SELECT curve_id FROM conflicted)
)"""


def _sql_rates(req: str, select: str) -> str:
    return f"""WITH req AS ({req}), {_SQL_CURVES},
lo AS (
  SELECT r.rid, max(g.days) AS x0 FROM req r JOIN good g
    ON g.curve_id = r.curve_id AND g.days < r.maturity GROUP BY r.rid
), hi AS (
  SELECT r.rid, min(g.days) AS x1 FROM req r JOIN good g
    ON g.curve_id = r.curve_id AND g.days >= r.maturity GROUP BY r.rid
), b AS (
  SELECT r.*,
    CASE WHEN lo.x0 IS NOT NULL AND hi.x1 IS NOT NULL THEN lo.x0 END AS x0,
    CASE WHEN lo.x0 IS NOT NULL AND hi.x1 IS NOT NULL THEN g0.rate END AS y0,
    CASE WHEN lo.x0 IS NOT NULL AND hi.x1 IS NOT NULL THEN hi.x1 END AS x1,
    CASE WHEN lo.x0 IS NOT NULL AND hi.x1 IS NOT NULL THEN g1.rate END AS y1
  FROM req r LEFT JOIN lo USING (rid) LEFT JOIN hi USING (rid)
  LEFT JOIN good g0 ON g0.curve_id = r.curve_id AND g0.days = lo.x0
  LEFT JOIN good g1 ON g1.curve_id = r.curve_id AND g1.days = hi.x1
), z AS (
  SELECT *, CASE WHEN x1 IS NULL THEN NULL WHEN maturity = x1 THEN y1 / 100
    ELSE (y0 + (y1 - y0) / CAST(x1 - x0 AS DOUBLE) * CAST(maturity - x0 AS DOUBLE)) / 100 END AS zero_rate
  FROM b
)
SELECT {select} FROM z"""


_SQL_REQUESTS = "SELECT DISTINCT request_id AS rid, request_id, curve_id, maturity FROM maturities"

ZERO_RATES_SQL = _sql_rates(_SQL_REQUESTS, "request_id, curve_id, maturity, zero_rate")
CURVE_BRACKETS_SQL = _sql_rates(_SQL_REQUESTS, "request_id, curve_id, maturity, x0, y0, x1, y1")
ZERO_RATE_AT_MATURITY_SQL = _sql_rates(
    "SELECT 1 AS rid, CAST(1 AS BIGINT) AS curve_id, CAST(30 AS BIGINT) AS maturity",
    "curve_id, maturity, zero_rate",
)
ZERO_RATE_GRID_SQL = _sql_rates(
    f"""SELECT row_number() OVER () AS rid, c.curve_id, c.curve_date, c.currency, t.maturity FROM
      (SELECT curve_id, min(curve_date) AS curve_date, min(currency) AS currency FROM zero_points GROUP BY 1) c,
      (SELECT CAST(unnest([{', '.join(str(t) for t in STANDARD_TENORS)}]) AS BIGINT) AS maturity) t""",
    "curve_id, curve_date, currency, maturity AS tenor_days, zero_rate",
)

CURVE_INSERTION_INDEX_SQL = """
WITH req AS (SELECT DISTINCT request_id, curve_id, maturity FROM maturities),
d AS (SELECT DISTINCT curve_id, days FROM zero_points WHERE days IS NOT NULL),
known AS (SELECT DISTINCT curve_id FROM zero_points)
SELECT r.request_id, r.curve_id, r.maturity,
  CASE WHEN r.maturity IS NULL OR k.curve_id IS NULL THEN NULL ELSE
    CAST((SELECT count(*) FROM d WHERE d.curve_id = r.curve_id AND d.days < r.maturity) AS BIGINT)
  END AS insertion_index
FROM req r LEFT JOIN known k ON k.curve_id = r.curve_id"""

CURVE_QUALITY_SQL = """
WITH c AS (
  SELECT curve_id, min(curve_date) AS curve_date, min(currency) AS currency,
    count(*) AS n_rows,
    count(*) FILTER (WHERE days IS NULL OR rate IS NULL OR isnan(rate)) AS n_incomplete
  FROM zero_points GROUP BY curve_id
), ok AS (
  SELECT * FROM zero_points WHERE days IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
), p AS (
  SELECT curve_id, count(DISTINCT days) AS n_points, min(days) AS min_days, max(days) AS max_days,
    count(*) - count(DISTINCT (days, rate)) AS n_repeated
  FROM ok GROUP BY curve_id
), k AS (
  SELECT curve_id, count(*) AS n_conflicts FROM
    (SELECT curve_id, days FROM ok GROUP BY curve_id, days HAVING count(DISTINCT rate) >= 2)
  GROUP BY curve_id
)
SELECT c.curve_id, c.curve_date, c.currency,
  CAST(c.n_rows AS BIGINT) AS n_rows, CAST(c.n_incomplete AS BIGINT) AS n_incomplete,
  CAST(coalesce(p.n_points, 0) AS BIGINT) AS n_points, p.min_days, p.max_days,
  CAST(coalesce(p.n_repeated, 0) AS BIGINT) AS n_repeated,
  CAST(coalesce(k.n_conflicts, 0) AS BIGINT) AS n_conflicts,
  coalesce(k.n_conflicts, 0) = 0 AND coalesce(p.n_points, 0) >= 2 AS usable
FROM c LEFT JOIN p USING (curve_id) LEFT JOIN k USING (curve_id)"""
