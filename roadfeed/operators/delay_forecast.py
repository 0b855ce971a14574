"""Forecasting each region's total delay one hour ahead.

Features of an hour come only from what was known when it began: the region's
last snapshot, its mean delay over the last hour, three hours, day and all
time, the same hour a day earlier, and its city's weather in the hour before.
Windows run over hourly rows, never over incidents.

Delays are compared with the region's usual level, the median of its earlier
hours, on a log scale: quiet and busy regions then share one linear model, and a
few very long jams don't dominate it.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
KNOWN = ["last_delay", "past_hour", "past_3_hours", "past_day", "past_all", "day_before"]
FEATURES = [*KNOWN, "temp", "precip_intensity", "hour_sine", "hour_cosine", "weekend"]
RIDGE = 0.1


def _hour(at: Column) -> Column:
    return F.unix_seconds(at) - F.pmod(F.unix_seconds(at), F.lit(HOUR))


def hourly_delay(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``region, hour, actual, final``: the mean total delay of an hour's snapshots and that of its last one.

    ``rows`` are the published incident rows of the snapshots ``kept``; hours are epoch seconds.
    """
    totals = rows.groupBy("region", "date").agg(F.sum("delay").alias("total"))
    snapshots = kept.select("region", F.col("snapshot").alias("date")).join(totals, ["region", "date"], "left")
    total = F.coalesce("total", F.lit(0)).cast("double")
    return snapshots.groupBy("region", _hour(F.col("date")).alias("hour")).agg(
        F.avg(total).alias("actual"), F.max_by(total, "date").alias("final")
    )


def _against(delay: Column, usual: Column) -> Column:
    return F.log1p(F.greatest(delay, F.lit(0.0))) - F.log1p(usual)


def with_features(hourly: DataFrame, cities: DataFrame, current: DataFrame) -> DataFrame:
    """``hourly`` with the ``usual`` delay, ``FEATURES`` and the label ``change``.

    A delay that is not known counts as the usual one, which is zero in a region's first hour.
    """
    order = Window.partitionBy("region").orderBy("hour")
    mean = lambda hours: F.avg("actual").over(order.rangeBetween(-hours * HOUR if hours else Window.unboundedPreceding, -HOUR))
    past = hourly.select(
        "*", F.lag("final").over(order).alias("last_delay"), mean(1).alias("past_hour"), mean(3).alias("past_3_hours"),
        mean(24).alias("past_day"), mean(0).alias("past_all"),
        F.avg("actual").over(order.rangeBetween(-24 * HOUR, -24 * HOUR)).alias("day_before"),
        F.greatest(
            F.coalesce(F.percentile_approx("actual", 0.5).over(order.rangeBetween(Window.unboundedPreceding, -HOUR)), F.lit(0.0)), F.lit(0.0)
        ).alias("usual"),
    )
    weather = current.groupBy("city", (_hour(F.col("minute")) + HOUR).alias("hour")).agg(
        F.avg("temp").alias("temp"), F.avg("precip_intensity").alias("precip_intensity")
    )
    joined = past.join(weather.join(cities, "city").drop("city"), ["region", "hour"], "left")
    days = F.floor(F.col("hour") / (24 * HOUR))  # day 0 was a Thursday
    turn = F.pmod("hour", F.lit(24 * HOUR)) * (2 * math.pi / (24 * HOUR))
    return joined.withColumns({
        **{name: _against(F.coalesce(name, "usual"), F.col("usual")) for name in KNOWN},
        "temp": F.coalesce("temp", F.lit(0.0)), "precip_intensity": F.coalesce("precip_intensity", F.lit(0.0)),
        "hour_sine": F.sin(turn), "hour_cosine": F.cos(turn), "weekend": F.pmod(days + 3, F.lit(7)).isin(5, 6).cast("double"),
        "change": _against(F.col("actual"), F.col("usual")),
    })


def fit(examples: DataFrame) -> PipelineModel:
    """A linear model of how an hour's delay differs from the usual."""
    line = LinearRegression(labelCol="change", regParam=RIDGE)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), line]).fit(examples)


def forecast(model: PipelineModel | None, hours: DataFrame) -> DataFrame:
    """``region, hour, actual, predicted``; without a model the usual delay is the forecast."""
    scaled = F.expm1(F.col("prediction") + F.log1p("usual"))
    predicted = F.col("usual") if model is None else F.greatest(scaled, F.lit(0.0))
    return (hours if model is None else model.transform(hours)).select(
        "region", F.timestamp_seconds("hour").alias("hour"), "actual", predicted.alias("predicted")
    )
