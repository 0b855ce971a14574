"""Text expressions: city slugs, object keys, request paths, error redaction."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadfeed.functions.time import utc_text

REDACTED = "REDACTED"
KEY_PLACEHOLDER = "{KEY}"

# Incident errors carry the key as the URL query parameter ``key``; forecast
# errors carry it as the path segment after ``/forecast/``.
INCIDENT_KEY_PATTERN = r"([?&]key=)[^&\s]*"
FORECAST_KEY_PATTERN = r"(/forecast/)[^/]*"

INCIDENT_OBJECT_DIR = "/traffic/incident_details/"
WEATHER_OBJECT_DIR = "traffic/weather/"


def slug(city: Column) -> Column:
    """Path segment of a city: every U+0020 space becomes ``_``, nothing else changes."""
    return F.translate(city, " ", "_")


def incident_object_key(region: Column, minute: Column) -> Column:
    return F.concat(region, F.lit(INCIDENT_OBJECT_DIR), utc_text(minute), F.lit(".csv.gz"))


def weather_object_key(city: Column, kind: Column, minute: Column) -> Column:
    return F.concat(
        F.lit(WEATHER_OBJECT_DIR), slug(city), F.lit("/"), kind, F.lit("/"),
        utc_text(minute), F.lit(".json.gz"),
    )


def incident_request_path(base: str, bbox: Column) -> Column:
    """Incident feed request: style ``s3``, zoom ``7``, the box passed as is."""
    return F.concat(F.lit(base), F.lit("/4/incidentDetails/s3/"), bbox, F.lit("/7/-1/json"))


INCIDENT_REQUEST_PARAMS = "projection=EPSG4326&expandCluster=true&key=" + KEY_PLACEHOLDER


def plain_number(x: Column) -> Column:
    """Shortest decimal text that gives the number back, never with an exponent."""
    text = x.cast("string")
    spelled = F.regexp_replace(text.cast("decimal(38,20)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), spelled).otherwise(text)


def forecast_request_path(base: str, lat: Column, lon: Column) -> Column:
    """Forecast request: ``{base}/{KEY}/{lat},{lon}``, latitude first."""
    return F.concat(
        F.lit(base), F.lit("/" + KEY_PLACEHOLDER + "/"),
        plain_number(lat), F.lit(","), plain_number(lon),
    )


def redact(error: Column, pattern: str) -> Column:
    return F.regexp_replace(error, pattern, F.lit("$1" + REDACTED))


def redact_incident_error(error: Column) -> Column:
    return redact(error, INCIDENT_KEY_PATTERN)


def redact_forecast_error(error: Column) -> Column:
    return redact(error, FORECAST_KEY_PATTERN)


def _normalise_name(s: str | None) -> str | None:
    if s is None:
        return None
    folded = unicodedata.normalize("NFC", s).casefold()  # folding can take composed characters apart
    return " ".join(unicodedata.normalize("NFC", folded).split())


@F.pandas_udf(StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    """Case-folded, in Unicode NFC, trimmed, inner white-space runs made one space.

    Spark has no Unicode normalisation function, so this small vectorised
    helper runs in Python; it touches only the (small) city list.
    """
    return names.map(_normalise_name)
