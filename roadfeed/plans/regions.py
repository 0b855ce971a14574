"""Jobs that report per polling region, and the cascades of incidents across regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.operators import cities as C
from roadfeed.operators import delay_forecast as D
from roadfeed.operators import regions as R
from roadfeed.operators import roads
from roadfeed.operators import weather as W
from roadfeed.operators import weather_analytics as WA
from roadfeed.operators.cascades import cascades
from roadfeed.plans.incidents import incident_rows, parsed_incidents, rows_and_kept
from roadfeed.session import run_folder, written
from roadfeed.sources import tables


def region_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day: request outcomes, covered slots and why responses were rejected."""
    checked = parsed_incidents(spark, root).select(
        "envelope_id", "region", "fetched_at", "status", "accepted", "reason", "snapshot"
    )
    return R.daily_health(written(checked, "checked_envelopes"))


def region_cities(spark: SparkSession, root: str) -> DataFrame:
    """The city nearest to the centre of each region."""
    sites = C.valid_cities(tables.cities(spark, root)).withColumnRenamed("city_name", "name")
    return written(R.nearest_cities(tables.boxes(spark, root), sites), "region_cities")


def forecasts_of(spark: SparkSession, root: str, cities: DataFrame) -> DataFrame:
    """Kept forecasts of some cities; no other bodies are parsed."""
    envelopes = tables.forecast_envelopes(spark, root).join(cities.select("city").distinct(), "city", "left_semi")
    return W.kept_forecasts(W.parse_forecasts(envelopes))


def region_situation_board(spark: SparkSession, root: str) -> DataFrame:
    """Each region's current incidents, delay, worst incident, weather and alerts in force."""
    rows, kept = rows_and_kept(spark, root)
    cities = region_cities(spark, root)
    forecasts = forecasts_of(spark, root, cities)
    alerts = WA.alerts_dedup(W.alerts(forecasts))
    return R.situation(tables.boxes(spark, root), rows, kept, cities, W.current(forecasts), alerts)


def weather_traffic_impact(spark: SparkSession, root: str) -> DataFrame:
    """How incidents of each category and their delay change with rain, snow or sleet."""
    rows, kept = rows_and_kept(spark, root)
    cities = region_cities(spark, root)
    return R.weather_impact(rows, kept, cities, W.current(forecasts_of(spark, root, cities)))


def incident_cascades(spark: SparkSession, root: str, radius_km: float = 2.0) -> DataFrame:
    """Which incidents followed from an earlier one nearby, back to the one that started it."""
    return cascades(incident_rows(spark, root), radius_km)


def recurring_congestion(spark: SparkSession, root: str) -> DataFrame:
    """The roads that are delayed at the same local weekday and hour, week after week."""
    rows, kept = rows_and_kept(spark, root)
    cities = region_cities(spark, root)
    zones = roads.region_zones(tables.boxes(spark, root), cities, W.current(forecasts_of(spark, root, cities)))
    return roads.recurring_congestion(rows, kept, written(zones, "region_zones"))


def roadworks_impact(spark: SparkSession, root: str, radius_km: float = 5.0) -> DataFrame:
    """How much each road works or closure raised the delay around it, against the day before."""
    rows, kept = rows_and_kept(spark, root)
    return roads.works_impact(rows, kept, radius_km)


def region_delay_forecast(spark: SparkSession, root: str, out: str | None = None, test_days: int = 7) -> DataFrame:
    """Each region's delay in the hours of the last days, as forecast an hour ahead.

    The model learns from the days before.  It is saved in ``out``/model, and its mean
    absolute error with that of each region's earlier mean in ``out``/error.
    """
    out = out or run_folder(spark, "delay_forecast")
    rows, kept = rows_and_kept(spark, root)
    cities = region_cities(spark, root)
    hours = written(D.with_features(D.hourly_delay(rows, kept), cities, W.current(forecasts_of(spark, root, cities))), "delay_hours")
    day = 24 * D.HOUR
    first = ((hours.agg(F.max("hour")).first()[0] or 0) // day - test_days + 1) * day
    before = hours.where(F.col("hour") < first)
    examples = before.where("usual > 0")  # hours whose region has a past
    model = None if examples.isEmpty() else D.fit(examples)
    if model:
        model.save(f"{out}/model")
    found = written(D.forecast(model, hours.where(F.col("hour") >= first)), "delay_forecasts")
    means = before.groupBy("region").agg(F.avg("actual").alias("mean"))
    found.join(means, "region", "left").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("error"),
        F.avg(F.abs(F.coalesce("mean", F.lit(0.0)) - F.col("actual"))).alias("error_of_mean"),
    ).write.parquet(f"{out}/error")
    return found
