"""Weather jobs over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.time import utc_day
from roadfeed.operators import cities as C
from roadfeed.operators import envelopes as E
from roadfeed.operators import weather as W
from roadfeed.operators import weather_analytics as WA
from roadfeed.plans.incidents import incident_rows, rows_and_kept
from roadfeed.session import run_folder, written
from roadfeed.sinks.tables import checked, quarantine, strict
from roadfeed.sources import tables


def parsed_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast envelopes with parsed bodies, reject reasons and observation minutes."""
    return W.parse_forecasts(tables.forecast_envelopes(spark, root))


def kept_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The parsed forecasts kept per (city, minute)."""
    return W.kept_forecasts(parsed_forecasts(spark, root))


def forecast_rejects(
    spark: SparkSession, root: str, rejects_path: str | None = None, strict_mode: bool = False
) -> DataFrame:
    """Each distinct forecast envelope with its acceptance and first failing reason.

    Rejected ones are also written to the table at ``rejects_path``; in strict mode the
    first of them fails the job.
    """
    parsed = parsed_forecasts(spark, root)
    parsed = checked(strict(parsed) if strict_mode else parsed, E.FORECAST, "city")
    quarantine(parsed, E.FORECAST, "city", rejects_path or run_folder(spark, "forecast_rejects"))
    return W.rejects(parsed)


def forecast_replace_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The accepted forecast each (city, minute) object finally holds."""
    return W.replace_by_key(parsed_forecasts(spark, root))


def weather_current(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen observation fields of every kept forecast, plus city and minute."""
    return W.current(kept_forecasts(spark, root))


def weather_current_compat(spark: SparkSession, root: str) -> DataFrame:
    """The observation fields in the earlier published format."""
    return W.current(kept_forecasts(spark, root), compat=True)


def weather_point(spark: SparkSession, root: str) -> DataFrame:
    """The point of every kept forecast, corrected and in the earlier text form."""
    return W.points(kept_forecasts(spark, root))


def epoch_minute(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Each kept observation's minute, in UTC and as wall-clock text in a chosen zone."""
    return W.epoch_minutes(kept_forecasts(spark, root), tz)


def json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of each kept forecast as JSON Lines in position order."""
    return W.json_lines(kept_forecasts(spark, root))


def alert_routing(spark: SparkSession, root: str) -> DataFrame:
    """Which records each kept forecast yields: current, and alerts when it has any."""
    return W.routing(kept_forecasts(spark, root))


def weather_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The published fields of every alert of every kept forecast."""
    return W.alerts(kept_forecasts(spark, root)).drop("envelope_id", "expires_epoch")


def alert_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Each alert's expiry as epoch seconds and as a timestamp."""
    return W.alerts(kept_forecasts(spark, root)).select(
        "city", "minute", "alert_pos", "expires_epoch", "expires"
    )


# ---------------------------------------------------------------- analytics


def weather_hourly_city(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, wind and precipitation figures per city and hour."""
    return WA.hourly_city(weather_current(spark, root))


def weather_daily_local(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature extremes per city by its own local calendar day."""
    return WA.daily_local(weather_current(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Observations more than three standard deviations from their city's mean."""
    temperatures = weather_current(spark, root).select("city", "minute", "temp")
    return WA.temperature_anomalies(written(temperatures, "temperatures"))  # read twice, parsed once


def weather_rolling_24h(spark: SparkSession, root: str) -> DataFrame:
    """The trailing 24-hour mean temperature of every observation."""
    return WA.rolling_24h(weather_current(spark, root))


def weather_hourly_fill(spark: SparkSession, root: str) -> DataFrame:
    """One value per city and hour, the last observation carried forward."""
    return WA.hourly_fill(weather_current(spark, root))


def alerts_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per city and alert, with first and last forecast carrying it."""
    return WA.alerts_dedup(W.alerts(kept_forecasts(spark, root)))


def alert_active_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per city, maximal intervals during which at least one alert was in force."""
    return WA.active_intervals(WA.alerts_dedup(W.alerts(kept_forecasts(spark, root))))


def forecast_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How old the reported conditions are when fetched, per city and day."""
    return WA.freshness(W.accepted_once(parsed_forecasts(spark, root)))


def incident_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each incident row with the latest weather of its nearest city within 90 minutes."""
    sites = C.valid_cities(tables.cities(spark, root)).select(
        F.col("city_name").alias("name"), "lon", "lat"
    )
    return WA.weather_asof(incident_rows(spark, root), sites, weather_current(spark, root))


def incidents_under_rain(spark: SparkSession, root: str) -> DataFrame:
    """Per region and hour, incidents and whether any city inside the box reported rain."""
    rows, kept = rows_and_kept(spark, root)
    return WA.under_rain(
        rows, kept, weather_current(spark, root), tables.cities(spark, root), tables.boxes(spark, root)
    )


def clearance_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and evaluate a model of how long an incident lasts, from what is
    known when it is first seen (category, magnitude, road, position, time of
    day and week, first delay, and the nearest city's weather then)."""
    from roadfeed.operators import incident_analytics as A
    from roadfeed.operators.ml import clearance_model

    rows, kept = rows_and_kept(spark, root)
    state = A.current_state(rows, kept).where(F.col("state") == "cleared")
    first = (
        rows.where(F.col("incedent_id").isNotNull())
        .groupBy("region", "incedent_id")
        .agg(F.min(F.struct("date", "cluster_pos", "incident_pos", "category", "magnitude", "road",
                            F.col("location.coordinates")[0].alias("lon"),
                            F.col("location.coordinates")[1].alias("lat"), "delay")).alias("f"))
    )
    sites = C.valid_cities(tables.cities(spark, root)).select(F.col("city_name").alias("name"), "lon", "lat")
    wx = WA.weather_asof(rows, sites, weather_current(spark, root)).select(
        "region", "date", "cluster_pos", "incident_pos", "temp", "precip_intensity"
    )
    ex = (
        first.join(state.select("region", "incedent_id", "first_seen", "cleared_at"), ["region", "incedent_id"])
        .select(
            "region", "incedent_id", F.col("f.date").alias("date"), F.col("f.cluster_pos").alias("cluster_pos"),
            F.col("f.incident_pos").alias("incident_pos"), "f.category", "f.magnitude", "f.road", "f.lon", "f.lat",
            F.col("f.delay").cast("double").alias("first_delay"),
            F.pmod(F.floor(F.unix_seconds("f.date") / 3600), F.lit(24)).cast("double").alias("hour_of_day"),
            F.dayofweek(utc_day(F.col("f.date"))).cast("double").alias("day_of_week"),
            ((F.unix_seconds("cleared_at") - F.unix_seconds("first_seen")) / 60.0).alias("duration_minutes"),
        )
        .join(wx, ["region", "date", "cluster_pos", "incident_pos"], "left")
    )
    return clearance_model(written(ex, "clearance_examples"))  # read by every fitting pass
