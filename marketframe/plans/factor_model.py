"""Monthly returns of listings against the market, size and value factors.

``factor_returns`` joins each listing's monthly returns to the factors of one
dataset; ``factor_loadings`` regresses the one on the other for every listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.plans.factors import factor_table, load_lines, write_factor_table
from marketframe.plans.listing_bars import load_current_bars
from marketframe.sources.storage import fresh_path, write_result

FACTORS = ("mkt_rf", "smb", "hml")
#: Fewest months for a regression.
LEAST_MONTHS = 5
#: Share of a factor's variance that the factors before it must leave unexplained.
LEAST_LEFT = 1e-10


def month_end_closes(bars: DataFrame) -> DataFrame:
    """The close of every listing's last day in each calendar month, with the month's first day."""
    month = F.trunc("day", "month").alias("month")
    return bars.groupBy("listing_id", month).agg(F.max_by("Close", "day").alias("close"))


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Simple returns between the month-end closes of neighbouring calendar months.

    A month without bars leaves both itself and the month after it out.
    """
    by_month = Window.partitionBy("listing_id").orderBy("month")
    before = F.lag(F.struct("month", "close")).over(by_month)
    closes = month_end_closes(bars).withColumn("before", before)
    return closes.where(F.col("before.month") == F.add_months("month", -1)).select(
        "listing_id", "month", (F.col("close") / F.col("before.close") - 1).alias("stock_return")
    )


def factor_returns(bars: DataFrame, listings: DataFrame, factors: DataFrame, dataset: str | None = None) -> DataFrame:
    """Monthly returns of every listing with the factors of ``dataset``.

    ``bars`` are current bars and ``factors`` an accepted factor table.  Without
    ``dataset``, the one whose name comes first is taken.  ``excess_return`` is the
    return less the risk-free rate, and null where that is missing.
    """
    if dataset is None:
        dataset = factors.agg(F.min("dataset")).first()[0]
    # a factor table holds the first 1,188 lines of a dataset at most, so its months are broadcast
    months = factors.where(F.col("dataset") == F.lit(dataset)).select(F.col("Date").alias("month"), *FACTORS, "rf")
    joined = monthly_returns(bars).join(F.broadcast(months), "month").join(listings.select("listing_id", "ticker"), "listing_id", "left")
    excess = (F.col("stock_return") - F.col("rf") / 100).alias("excess_return")
    return joined.select("listing_id", "ticker", "month", "stock_return", excess, *FACTORS)


def _solved(table: DataFrame, matrix: dict[tuple[int, int], Column], right: list[Column]) -> DataFrame:
    """Adds ``b0``, ``b1``, ...: the solution of a symmetric system with ones on its diagonal.

    All are null if a pivot comes to no more than LEAST_LEFT, so if one column
    is a combination of those before it.
    """
    size = len(right)
    table = table.withColumns({f"m{i}{j}": matrix[i, j] for i in range(size) for j in range(i, size)} | {f"r{i}": x for i, x in enumerate(right)})
    for k in range(size):
        pivot = F.when(F.col(f"m{k}{k}") > LEAST_LEFT, F.col(f"m{k}{k}"))
        table = table.withColumn(f"p{k}", pivot)
        share = {i: F.col(f"m{k}{i}") / F.col(f"p{k}") for i in range(k + 1, size)}
        changed = {f"m{i}{j}": F.col(f"m{i}{j}") - share[i] * F.col(f"m{k}{j}") for i in share for j in range(i, size)}
        table = table.withColumns(changed | {f"r{i}": F.col(f"r{i}") - share[i] * F.col(f"r{k}") for i in share})
    for k in reversed(range(size)):
        rest = F.col(f"r{k}")
        for j in range(k + 1, size):
            rest = rest - F.col(f"m{k}{j}") * F.col(f"b{j}")
        table = table.withColumn(f"b{k}", rest / F.col(f"p{k}"))
    return table


def factor_loadings(returns: DataFrame) -> DataFrame:
    """Least-squares regression of each listing's excess return on the three factors.

    ``returns`` comes from ``factor_returns``; only months without nulls count.
    The sums are variances and covariances, which Spark combines from partial
    ones around their means, so no precision is lost to large averages and no
    listing has to be in one task.  They are solved as correlations.

    Coefficients and ``r_squared`` are null with fewer than 5 months, or if the
    months don't determine them; ``r_squared`` also if the excess return never
    changes.
    """
    target = "excess_return"
    complete = F.col(target).isNotNull()
    for name in FACTORS:
        complete = complete & F.col(name).isNotNull()
    value = {name: F.when(complete, F.col(name)) for name in (target, *FACTORS)}
    pairs = [(a, b) for i, a in enumerate(FACTORS) for b in (*FACTORS[i + 1 :], target)]
    sums = returns.groupBy("listing_id", "ticker").agg(
        F.count(F.when(complete, 1)).alias("n_months"),
        *[F.avg(x).alias(f"avg_{name}") for name, x in value.items()],
        *[F.var_pop(x).alias(f"var_{name}") for name, x in value.items()],
        *[F.covar_pop(value[a], value[b]).alias(f"cov_{a}_{b}") for a, b in pairs],
    )
    size = {name: F.sqrt(F.when(F.col(f"var_{name}") > 0, F.col(f"var_{name}"))) for name in FACTORS}
    matrix = {(i, j): F.col(f"cov_{a}_{b}") / (size[a] * size[b]) for i, a in enumerate(FACTORS) for j, b in enumerate(FACTORS) if i < j}
    matrix |= {(i, i): size[name] / size[name] for i, name in enumerate(FACTORS)}
    solved = _solved(sums, matrix, [F.col(f"cov_{name}_{target}") / size[name] for name in FACTORS])
    beta = {name: F.col(f"b{i}") / size[name] for i, name in enumerate(FACTORS)}
    solved = solved.withColumns({f"beta_{name}": F.when(F.col("n_months") >= LEAST_MONTHS, x) for name, x in beta.items()})
    alpha, explained = F.col(f"avg_{target}"), F.lit(0.0)
    for name in FACTORS:
        alpha = alpha - F.col(f"beta_{name}") * F.col(f"avg_{name}")
        explained = explained + F.col(f"beta_{name}") * F.col(f"cov_{name}_{target}")
    total = F.when(F.col(f"var_{target}") > 0, F.col(f"var_{target}"))
    return solved.select(
        "listing_id",
        "ticker",
        "n_months",
        alpha.alias("alpha"),
        F.col("beta_mkt_rf").alias("beta_mkt"),
        "beta_smb",
        "beta_hml",
        (explained / total).alias("r_squared"),
    )


# Jobs of (spark, data folder).


def factor_returns_job(spark: SparkSession, data_dir: str, dataset: str | None = None, out: str | None = None) -> DataFrame:
    """Writes monthly returns joined to the factors, and returns them."""
    factors = write_factor_table(factor_table(load_lines(spark, data_dir)), fresh_path(spark, "factor_table")).table
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    returns = factor_returns(load_current_bars(spark, data_dir), listings, factors, dataset)
    return write_result(returns, "factor_returns", out)


def factor_loadings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_loadings(factor_returns_job(spark, data_dir))
