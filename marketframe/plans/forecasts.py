"""Forecasts of the next return from volume, judged on bars the model has not seen."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import change
from marketframe.plans.adjusted_bars import holder_returns
from marketframe.plans.listing_bars import load_current_bars
from marketframe.plans.prices import COUNTRY
from marketframe.sources.storage import fresh_path, write_table

LEARNING = (dt.date(2000, 1, 1), dt.date(2004, 12, 31))
JUDGED = (dt.date(2005, 1, 1), dt.date(2006, 1, 1))
INPUTS = ["volume_level", "lag_level", "volume_change", "lag_change"]
#: Shrinks the weights a little, so that inputs which say the same don't blow each other up.
SHRINKAGE = 1e-4


@dataclass
class Forecasts:
    """Forecasts of the judged bars, and their mean squared error beside that of the mean return.

    ``model`` is None if there was nothing to learn from.
    """

    forecasts: DataFrame
    errors: DataFrame
    model: PipelineModel | None


def volume_inputs(bars: DataFrame) -> DataFrame:
    """Adds the study's volume features of every bar, as logarithms with 0 for what is missing or infinite.

    All of them look back only, so later bars never change an input.
    """
    series = Window.partitionBy("listing_id").orderBy("day")

    def known(row: int) -> Column:
        return F.last("Volume", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, row))

    def plain(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), x).otherwise(0.0)

    level = F.log1p(F.greatest("Volume", F.lit(0)))
    now = bars.withColumns({"volume_level": level, "volume_change": F.log1p(change(known(0), known(-1)))})
    before = {"lag_level": F.lag("volume_level").over(series), "lag_change": F.lag("volume_change").over(series)}
    return now.withColumns(before).withColumns({name: plain(F.col(name)) for name in INPUTS})


def _squared_error(forecast: Column) -> Column:
    return F.avg(F.pow(F.col("Return") - forecast, 2))


def forecast_returns(bars: DataFrame, learning: tuple[dt.date, dt.date] = LEARNING, judged: tuple[dt.date, dt.date] = JUDGED, out: str | None = None) -> Forecasts:
    """Learns the next return from volume within one period and forecasts it for another.

    ``bars`` are current bars.  A bar is learnt from if it and the next bar of its
    listing lie in ``learning``.  A fifth of these bars tests a first model; only if
    that is better than their mean return is a model of all of them used, else every
    forecast is the mean.  Forecasts stay within the returns seen while learning;
    without any they are 0.  Model, forecasts and errors are written under ``out``
    or a fresh folder.
    """
    out = out or fresh_path(bars.sparkSession, "forecasts")
    columns = ["listing_id", "day", "next_day", "Return", *INPUTS]
    known = volume_inputs(holder_returns(bars)).select(*columns).where(F.col("day").between(*learning) | F.col("day").between(*judged))
    known = write_table(known, f"{out}/inputs")
    learnt = known.where(F.col("day").between(*learning) & (F.col("next_day") <= F.lit(learning[1])) & (F.abs("Return") < float("inf")))
    regression = LinearRegression(featuresCol="inputs", labelCol="Return", predictionCol="raw", regParam=SHRINKAGE)
    steps = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), regression])

    seen = learnt.agg(F.avg("Return").alias("mean"), F.min("Return").alias("low"), F.max("Return").alias("high")).first()
    mean, model, forecast = seen["mean"] or 0.0, None, F.lit(seen["mean"] or 0.0)
    rows = known.where(F.col("day").between(*judged))
    if seen["mean"] is not None:
        within = F.greatest(F.lit(seen["low"]), F.least(F.lit(seen["high"]), F.nanvl("raw", F.lit(mean))))
        tested = F.pmod(F.xxhash64("listing_id", "day"), F.lit(5)) == 0
        training = learnt.where(~tested)
        better = False
        if not training.isEmpty():
            trial = steps.fit(training).transform(learnt.where(tested))
            better = trial.agg((_squared_error(within) < _squared_error(F.lit(mean))).alias("better")).first()["better"]
        model = steps.fit(learnt)
        model.write().save(f"{out}/model")
        if better:
            rows, forecast = model.transform(rows), within
    forecasts = write_table(rows.select("listing_id", "day", "Return", forecast.alias("forecast")), f"{out}/forecasts")
    finite = forecasts.where(F.abs("Return") < float("inf"))
    errors = finite.agg(F.count("*").alias("n_bars"), _squared_error(F.col("forecast")).alias("error"), _squared_error(F.lit(mean)).alias("baseline"))
    return Forecasts(forecasts, write_table(errors, f"{out}/errors"), model)


def forecast_returns_job(spark: SparkSession, data_dir: str, country: str = COUNTRY) -> DataFrame:
    """Writes model, forecasts and errors for the listings of one country; returns the forecasts."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").where(F.col("country") == F.lit(country))
    bars = load_current_bars(spark, data_dir).join(listings.select("listing_id"), "listing_id", "left_semi")
    return forecast_returns(bars).forecasts
