"""Feed health: request outcomes and wrong-typed values in accepted bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions.time import utc_day
from roadfeed.operators import weather as W
from roadfeed.operators.incidents import INCIDENT_PLACE, field


def status_summary(parsed: DataFrame, feed: str, target: str) -> DataFrame:
    """Requests and outcomes per target and UTC day of fetch, each envelope once.

    ``parsed`` carries ``accepted`` (from the feed's validation).  The
    per-envelope facts are reduced to one row per id on narrow columns, then
    summed with map-side partial aggregation.
    """
    s = F.col("status")
    once = parsed.select("envelope_id", target, "fetched_at", "status", "accepted").dropDuplicates(
        ["envelope_id"]
    )

    def n(cond: Column) -> Column:
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    return once.groupBy(F.col(target).alias("target"), utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        n(s == 200).alias("n_ok"),
        n(s.between(400, 499)).alias("n_client_error"),
        n(s.between(500, 599)).alias("n_server_error"),
        n(s.isNull()).alias("n_timeout"),
        n((s == 200) & ~F.col("accepted")).alias("n_rejected"),
    ).select(F.lit(feed).alias("feed"), "*")


def _wrong(x: Column, kind: str) -> Column:
    present = x.isNotNull() & ~J.is_json_null(x)
    if kind == "text":
        ok = J.is_text(x)
    elif kind == "number":
        ok = J.is_number(x)
    else:
        ok = J.integral(x).isNotNull()
    return present & ~ok


INCIDENT_FIELD_TYPES = [
    ("id", "text"), ("d", "text"), ("ed", "text"), ("c", "text"), ("f", "text"), ("t", "text"),
    ("r", "text"), ("p.x", "number"), ("p.y", "number"), ("ic", "number"), ("ty", "number"),
    ("l", "integral"), ("dl", "integral"),
]

FORECAST_FIELD_TYPES = [
    ("timezone", "text"), ("currently.summary", "text"), ("currently.precipType", "text"),
    ("latitude", "number"), ("longitude", "number"),
    ("currently.nearestStormDistance", "number"), ("currently.visibility", "number"),
    ("currently.temperature", "number"), ("currently.apparentTemperature", "number"),
    ("currently.windSpeed", "number"), ("currently.windGust", "number"),
    ("currently.cloudCover", "number"), ("currently.precipProbability", "number"),
    ("currently.precipIntensity", "number"),
    ("currently.time", "integral"), ("currently.uvIndex", "integral"),
]


def _wrong_fields(get, fields: list[tuple[str, str]]) -> Column:
    return F.array_compact(F.array(*[F.when(_wrong(get(p), k), F.lit(p)) for p, k in fields]))


def incident_type_warnings(incidents: DataFrame) -> DataFrame:
    """``incidents`` has the envelope id, both positions and the cast element ``inc``;
    repeated landings are removed once only the few wrong fields are left."""
    def get(path: str) -> Column:
        return field(F.col("inc"), path)

    return (
        incidents.select(*INCIDENT_PLACE, F.explode(_wrong_fields(get, INCIDENT_FIELD_TYPES)).alias("field"))
        .distinct()
        .groupBy("envelope_id", "field")
        .agg(F.count(F.lit(1)).alias("n_values"))
        .select(F.lit("incident").alias("feed"), "envelope_id", "field", "n_values")
    )


def forecast_type_warnings(parsed: DataFrame) -> DataFrame:
    wrong = _wrong_fields(lambda p: J.node(F.col("v"), f"$.{p}"), FORECAST_FIELD_TYPES)
    return (
        W.accepted_once(parsed.select("envelope_id", "accepted", wrong.alias("fields")))
        .select("envelope_id", F.explode("fields").alias("field"))
        .groupBy("envelope_id", "field")
        .agg(F.count(F.lit(1)).alias("n_values"))
        .select(F.lit("forecast").alias("feed"), "envelope_id", "field", "n_values")
    )
