"""Jobs that send the feeds' requests and land the responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.text import incident_object_key, weather_object_key
from roadfeed.operators import incidents as I
from roadfeed.operators import weather as W
from roadfeed.plans import exports
from roadfeed.plans.cities import request_columns
from roadfeed.session import run_folder, work_root
from roadfeed.sources import fetch

INCIDENT_KEY, FORECAST_KEY = "ROADFEED_INCIDENT_KEY", "ROADFEED_FORECAST_KEY"


def fetch_incidents(spark: SparkSession, root: str, landing: str | None = None,
                    transport: Callable[[], fetch.Transport] | None = None, **options) -> DataFrame:
    """One request per polling region; returns the incident envelopes landed in ``landing``.

    The API key comes from ``ROADFEED_INCIDENT_KEY`` on the executors.
    """
    requests = request_columns(spark, root).where("feed = 'incident'")
    envelopes = fetch.fetch(requests, "incident", INCIDENT_KEY, transport, **options).drop("path", "attempts")
    return fetch.land(envelopes, landing or run_folder(spark, "incident_landing"))


def fetch_forecasts(spark: SparkSession, root: str, landing: str | None = None,
                    transport: Callable[[], fetch.Transport] | None = None, **options) -> DataFrame:
    """One request per city with usable coordinates; returns the forecast envelopes landed in ``landing``.

    The API key comes from ``ROADFEED_FORECAST_KEY`` on the executors.
    """
    requests = request_columns(spark, root).where("feed = 'forecast'")
    envelopes = fetch.fetch(requests, "forecast", FORECAST_KEY, transport, **options).drop("path", "attempts")
    return fetch.land(envelopes, landing or run_folder(spark, "forecast_landing"))


def request_report(parsed: DataFrame, feed: str, *more: str) -> DataFrame:
    """What was asked, how often and with which result, for fetched and parsed envelopes of a feed."""
    if feed == "incident":
        target, place, key = "region", "/s3/(.*)/7/-1/json$", incident_object_key(F.col("region"), F.col("snapshot"))
    else:
        target, place, key = "city", "([^/]*)$", weather_object_key(F.col("city"), F.lit("current"), F.col("minute"))
    return parsed.select(
        *more, F.lit(feed).alias("feed"), F.col(target).alias("target"), F.regexp_extract("path", place, 1).alias("place"),
        "attempts", "status", "envelope_id", F.when(F.col("accepted"), key).alias("object_key"),
    )


def polling_run(spark: SparkSession, root: str, out_root: str | None = None,
                transport: Callable[[], fetch.Transport] | None = None, **options) -> DataFrame:
    """One scheduled run of both feeds: send every request, land the responses, write their objects.

    Returns one row per request: ``feed, target, place, attempts, status, envelope_id,
    object_key``.  ``place`` is the box or the coordinates asked for; ``object_key`` names
    the object that an accepted response belongs to.  Coordinates of one city share an
    object, which holds the last response.
    """
    work_root(spark)
    out_root = out_root or exports.objects_root(spark, root)
    requests = request_columns(spark, root)

    def landed(feed: str, key: str) -> DataFrame:
        envelopes = fetch.fetch(requests.where(F.col("feed") == feed), feed, key, transport, **options)
        return fetch.land(envelopes, run_folder(spark, f"{feed}_landing"))

    fetch.require_keys(spark, [INCIDENT_KEY, FORECAST_KEY], transport)
    incidents = I.parse_incidents(landed("incident", INCIDENT_KEY))
    exports.export_incident_snapshots(I.kept_envelopes(incidents), out_root, run_folder(spark, "polling_incident_report"))
    forecasts = W.parse_forecasts(landed("forecast", FORECAST_KEY))
    exports.export_weather_objects(W.kept_forecasts(forecasts), out_root, run_folder(spark, "polling_weather_report"))
    return request_report(incidents, "incident").unionByName(request_report(forecasts, "forecast"))
