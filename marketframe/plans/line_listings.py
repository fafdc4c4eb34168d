"""Which listing a delivered price line means.

A price line names a symbol and a market, and several listings can share both,
one after the other or at once.  The trading period tells most of them apart.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.plans.listing_bars import listing_lines, load_bar_listings
from marketframe.plans.prices import load_prices
from marketframe.sources.storage import write_result

KEY = ["symbol", "market"]


def plain_name(name: str) -> Column:
    """A symbol or market without spaces at its ends, and with A-Z in lower case."""
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)


def _names(symbol: str, country: str) -> list[Column]:
    market = plain_name(country)
    return [plain_name(symbol).alias("symbol"), F.when(market == "united states", "usa").otherwise(market).alias("market")]


def candidates_by_day(asked: DataFrame, listings: DataFrame) -> DataFrame:
    """How many listings trade under a symbol in a market, on each day asked about.

    ``asked`` has symbol, market and day, ``listings`` also their period.  A listing
    adds one on its first day and takes it away after its last; running totals over
    these changes give the number on any day, and the total of the identifiers is
    the identifier wherever the number is one.  All rows of a day are added up first,
    so a symbol has one row a day, however many lines or listings share it.
    """
    number = F.col("listing_id").cast("decimal(38,0)")
    lasting = listings.where("listed_on is not null and (delisted_on is null or delisted_on >= listed_on)")
    begun = lasting.select(*KEY, F.col("listed_on").alias("day"), F.lit(1).alias("n"), number.alias("ids"))
    ended = lasting.where("delisted_on is not null").select(*KEY, F.date_add("delisted_on", 1).alias("day"), F.lit(-1).alias("n"), (-number).alias("ids"))
    days = asked.select(*KEY, "day", F.lit(0).alias("n"), F.lit(0).cast("decimal(38,0)").alias("ids"))
    changes = begun.unionByName(ended).unionByName(days).groupBy(*KEY, "day").agg(F.sum("n").alias("n"), F.sum("ids").alias("ids"))
    until = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("n").over(until)
    return changes.select(*KEY, "day", n.alias("n_candidates"), F.when(n == 1, F.sum("ids").over(until)).cast("long").alias("only"))


def line_listings(prices: DataFrame, listings: DataFrame, bar_listings: DataFrame) -> DataFrame:
    """The listing of every price line: the delivered one, or the only one that it can mean.

    ``status`` says whether symbol, market and period confirm the delivered listing
    (``confirmed``, ``unconfirmed``), and without one, whether they name one listing
    (``filled``), several (``ambiguous``) or none (``unknown``).
    """
    named = listings.select("listing_id", "listed_on", "delisted_on", *_names("ticker", "country"))
    lines = listing_lines(prices, bar_listings, *_names("Ticker", "Country"))
    found = lines.join(candidates_by_day(lines.where("day is not null"), named), [*KEY, "day"], "left")
    delivered = named.select("listing_id", F.struct(*KEY, "listed_on", "delisted_on").alias("own"))
    own, day = F.col("own"), F.col("day")
    confirmed = (
        (own["symbol"] == F.col("symbol"))
        & (own["market"] == F.col("market"))
        & (own["listed_on"] <= day)
        & (own["delisted_on"].isNull() | (own["delisted_on"] >= day))
    )
    n = F.coalesce("n_candidates", F.lit(0)).cast("long")
    status = (
        F.when(F.col("listing_id").isNotNull(), F.when(confirmed, "confirmed").otherwise("unconfirmed"))
        .when(n == 1, "filled")
        .when(n > 1, "ambiguous")
        .otherwise("unknown")
    )
    return found.join(delivered, "listing_id", "left").select(
        "row_nr", n.alias("n_candidates"), F.coalesce("listing_id", "only").alias("listing_id"), status.alias("status")
    )


def line_listings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the completed attribution of all price lines, and returns it."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    found = line_listings(load_prices(spark, data_dir), listings, load_bar_listings(spark, data_dir))
    return write_result(found, "line_listings", out)
