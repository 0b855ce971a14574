"""Small envelope tables built in tests from hand-written bodies.

All bodies, dates and keys here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from roadfeed.sources.tables import FORECAST_ENVELOPE_SCHEMA, INCIDENT_ENVELOPE_SCHEMA

T0 = dt.datetime(2020, 1, 6, 14, 35, 45, tzinfo=dt.timezone.utc)


def incidents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (envelope_id, region, fetched_at, status, http_date, body-or-dict)."""
    out = []
    for eid, region, fetched, status, date, body in rows:
        if isinstance(body, (dict, list)):
            body = json.dumps(body)
        out.append((eid, region, fetched, status, None, date, body))
    return spark.createDataFrame(out, INCIDENT_ENVELOPE_SCHEMA)


def forecasts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (envelope_id, city, fetched_at, status, body-or-dict)."""
    out = []
    for eid, city, fetched, status, body in rows:
        if isinstance(body, (dict, list)):
            body = json.dumps(body)
        out.append((eid, city, fetched, status, None, body))
    return spark.createDataFrame(out, FORECAST_ENVELOPE_SCHEMA)


# The documented worked example: one cluster with a full and a sparse
# incident, an entry outside any cluster, and an empty cluster.
WORKED_INCIDENT_BODY = {"tm": {"@id": "m1", "poi": [
    {"id": "cluster", "cpoi": [
        {"id": "a", "p": {"x": -74.25, "y": 40.5}, "ic": 6, "ty": 3, "d": "slow, then stopped",
         "ed": "2020-01-06T16:00:00", "c": "crash", "f": "1st Ave", "t": "2nd Ave", "l": 850, "dl": 0,
         "r": "I-95"},
        {"id": "b", "p": {"x": -73.5, "y": 41.0}, "ic": 13, "ty": 4}]},
    {"id": "alone", "p": {"x": -80.0, "y": 35.0}, "ic": 1, "ty": 1},
    {"id": "empty", "cpoi": []}]}}
WORKED_DATE = "Mon, 06 Jan 2020 14:35:42 GMT"

WORKED_FORECAST_BODY = {
    "latitude": 40.75, "longitude": -74.25, "timezone": "America/New_York",
    "currently": {"time": 1578321342, "summary": "Light Rain", "nearestStormDistance": 0, "visibility": 6.5,
                  "temperature": 41.5, "apparentTemperature": 37.25, "windSpeed": 8.5, "windGust": 14.0,
                  "uvIndex": 1, "cloudCover": 0.75, "precipType": "rain", "precipProbability": 0.5,
                  "precipIntensity": 0.125, "precipIntensityError": 0.25},
    "alerts": {"latitude": 40.75, "longitude": -74.25, "time": 1578321342, "expires": 1578324942,
               "title": "Flood Watch", "description": "Low roads may flood.", "uri": "https://example.org/a/1"},
}
