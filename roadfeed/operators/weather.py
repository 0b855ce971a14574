"""Forecast feed: validate responses, keep the last per city-minute, project.

A forecast body has top-level ``latitude``, ``longitude``, ``timezone``,
``currently`` (the current conditions) and optionally ``alerts`` (one object
or an array).  The flow mirrors the incident feed:

    parse_forecasts    body -> VARIANT, reject reason, observation minute (map-side)
    replace_by_key     one accepted forecast per (city, minute)
    current            the sixteen published observation fields
    alerts             one row per alert of a kept forecast

Keys are (city, minute), so even the busiest city spreads over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions import json as J
from roadfeed.functions.geo import latitude_first_json, point
from roadfeed.functions.text import weather_object_key
from roadfeed.functions.time import epoch_minute, epoch_timestamp, utc_text, wall_clock
from roadfeed.operators.envelopes import complete_json

TOP_REQUIRED = ["latitude", "longitude", "timezone"]
CURRENT_REQUIRED = [
    "time", "summary", "nearestStormDistance", "visibility", "temperature", "apparentTemperature",
    "windSpeed", "windGust", "uvIndex", "cloudCover", "precipProbability", "precipIntensity",
]

# Published observation fields: (output name, key under ``currently``, reader).
MEASURES = [
    ("nearest_storm_distance", "nearestStormDistance", J.number),
    ("visibility", "visibility", J.number),
    ("temp", "temperature", J.number),
    ("apparent_temp", "apparentTemperature", J.number),
    ("wind_speed", "windSpeed", J.number),
    ("wind_gust", "windGust", J.number),
    ("uv_index", "uvIndex", J.integral),
    ("cloud_cover", "cloudCover", J.number),
    ("precip_type", "precipType", J.string_only),
    ("precip_prob", "precipProbability", J.number),
    ("precip_intensity", "precipIntensity", J.number),
    ("precip_intensity_error", "precipIntensityError", J.number),
]
COMPAT_NULL_FIELDS = {"precip_type", "precip_intensity_error"}

CURRENT_COLUMNS = (
    ["city", "minute", "ts", "timezone", "location", "summary"] + [m[0] for m in MEASURES]
)


def reject_reason(v: Column, body: Column, status: Column) -> Column:
    cur = J.node(v, "$.currently")
    top_ok = F.lit(True)
    for k in TOP_REQUIRED:
        top_ok = top_ok & J.has(v, f"$.{k}")
    cur_ok = F.lit(True)
    for k in CURRENT_REQUIRED:
        cur_ok = cur_ok & J.has(cur, f"$.{k}")
    return (
        F.when(~F.coalesce(status == 200, F.lit(False)), F.lit("status"))
        .when(~(complete_json(body, v) & J.is_object(v)), F.lit("not_json"))
        .when(~(top_ok & J.is_object(cur)), F.lit("missing_key"))
        .when(~cur_ok, F.lit("missing_key"))
    )


def parse_forecasts(env: DataFrame) -> DataFrame:
    """Adds ``v``, ``reason``, ``accepted``, ``ts`` (integral currently.time) and ``minute``."""
    J.accept_repeated_keys(env.sparkSession)
    return (
        env.withColumn("v", J.parse(F.col("body")))
        .withColumn("reason", reject_reason(F.col("v"), F.col("body"), F.col("status")))
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("ts", J.integral(J.node(F.col("v"), "$.currently.time")))
        .withColumn("minute", epoch_minute(F.col("ts")))
        .drop("body")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.select("envelope_id", "city", "accepted", "reason").dropDuplicates(["envelope_id"])


def accepted_once(parsed: DataFrame) -> DataFrame:
    """Accepted forecasts, each envelope_id once.

    Select the columns needed first: this shuffles them.  The filter comes after
    the shuffle, as below it the body would be parsed again."""
    return parsed.dropDuplicates(["envelope_id"]).where("accepted")


def replace_by_key(parsed: DataFrame) -> DataFrame:
    """The accepted forecast each (city, minute) object finally holds; narrow aggregation."""
    ok = F.col("accepted") & F.col("ts").isNotNull()
    return (
        parsed.groupBy("city", "minute")
        .agg(
            F.max(F.when(ok, F.struct("fetched_at", "envelope_id"))).alias("k"),
            F.size(F.collect_set(F.when(ok, F.col("envelope_id")))).cast("bigint").alias("n_candidates"),
        )
        .where(F.col("k").isNotNull())
        .select("city", "minute", "k.envelope_id", "k.fetched_at", "n_candidates")
    )


def kept_forecasts(parsed: DataFrame) -> DataFrame:
    """Full parsed rows of the forecasts chosen by :func:`replace_by_key`."""
    ok = F.col("accepted") & F.col("ts").isNotNull()
    w = Window.partitionBy("city", "minute").orderBy(
        ok.desc(), F.col("fetched_at").desc(), F.col("envelope_id").desc()
    )
    return (
        parsed.withColumn("__rn", F.row_number().over(w))
        .where((F.col("__rn") == 1) & ok)
        .drop("__rn")
    )


def _top(name: str) -> Column:
    return J.node(F.col("v"), f"$.{name}")


def _cur(name: str) -> Column:
    return J.node(F.col("v"), f"$.currently.{name}")


def body_point() -> Column:
    return point(J.number(_top("longitude")), J.number(_top("latitude")))


def current(kept: DataFrame, compat: bool = False) -> DataFrame:
    """The observation fields of every kept forecast (see :func:`observation`)."""
    return kept.select("city", "minute", *observation(compat))


def observation(compat: bool = False) -> list[Column]:
    """The published fields of a parsed forecast.

    ``compat`` produces the earlier published format: ``precip_type`` and
    ``precip_intensity_error`` always null and the point as latitude-first
    JSON text.
    """
    if compat:
        loc = latitude_first_json(J.number(_top("latitude")), J.number(_top("longitude")))
    else:
        loc = body_point()
    measures = []
    for name, key, reader in MEASURES:
        col = reader(_cur(key))
        if compat and name in COMPAT_NULL_FIELDS:
            col = F.lit(None).cast("string" if name == "precip_type" else "double")
        measures.append(col.alias(name))
    return [
        F.col("ts"),
        J.string_only(_top("timezone")).alias("timezone"),
        loc.alias("location"),
        J.string_only(_cur("summary")).alias("summary"),
        *measures,
    ]


def points(kept: DataFrame) -> DataFrame:
    lat, lon = J.number(_top("latitude")), J.number(_top("longitude"))
    return kept.select(
        "envelope_id", point(lon, lat).alias("location"), latitude_first_json(lat, lon).alias("compat_text")
    )


def local_minute(ts: Column, tz: str) -> Column:
    """The wall-clock minute of epoch seconds in a zone, as if it were UTC."""
    return epoch_minute(F.unix_seconds(wall_clock(epoch_timestamp(ts), tz)))


def epoch_minutes(kept: DataFrame, tz: str = "UTC") -> DataFrame:
    return kept.select(
        "envelope_id",
        "ts",
        F.col("minute").alias("minute_utc"),
        utc_text(local_minute(F.col("ts"), tz)).alias("minute_text"),
    )


def _alerts_node() -> Column:
    return J.node(F.col("v"), "$.alerts")


def alert_array(a: Column) -> Column:
    """Alerts as ARRAY<VARIANT>: an object becomes a one-element array; NULL otherwise."""
    return F.when(J.is_object(a), F.array(a)).otherwise(J.as_array(a))


def live_alerts(v: Column) -> Column:
    """The non-null alerts of a forecast body, in position order."""
    return F.filter(alert_array(J.node(v, "$.alerts")), lambda x: ~J.is_json_null(x))


def alert_count(v: Column) -> Column:
    """How many alerts a forecast body carries, as many as :func:`alerts` has rows for it."""
    return F.coalesce(F.size(live_alerts(v)), F.lit(0)).cast("int")


def routing(kept: DataFrame, compat: bool = False) -> DataFrame:
    n = F.lit(0) if compat else alert_count(F.col("v"))
    return kept.select(
        "city",
        "minute",
        n.cast("int").alias("n_alerts"),
        (n > 0).alias("has_alerts"),
        F.when(n > 0, F.lit("current,alerts")).otherwise(F.lit("current")).alias("kinds"),
    )


def overruled_alerts(parsed: DataFrame) -> DataFrame:
    """Keys whose kept forecast has no alerts while another accepted one of the same key has some."""
    forecasts = parsed.select(
        "city", "minute", "fetched_at", "envelope_id", (alert_count(F.col("v")) > 0).alias("alerted"),
        (F.col("accepted") & F.col("ts").isNotNull()).alias("ok"),
    )
    told = F.when(F.col("ok"), F.struct("fetched_at", "envelope_id", "alerted"))
    keys = forecasts.groupBy("city", "minute").agg(F.max(told).alias("kept"), F.bool_or(F.col("ok") & F.col("alerted")).alias("ever"))
    return keys.where(F.col("ever") & ~F.col("kept.alerted")).select(
        "city", "minute", weather_object_key(F.col("city"), F.lit("alerts"), F.col("minute")).alias("object_key"), "kept.envelope_id"
    )


def json_lines(kept: DataFrame) -> DataFrame:
    """Alerts as JSON Lines in position order ('0', '1', ..., '10' after '2')."""
    arr = alert_array(_alerts_node())
    return kept.where(F.size(arr) > 0).select(
        "envelope_id",
        F.array_join(F.transform(arr, lambda x: F.to_json(x)), "\n").alias("jsonl"),
        F.size(arr).cast("int").alias("n_lines"),
    )


def _present(x: Column) -> Column:
    return x.isNotNull() & ~J.is_json_null(x)


def alert_fields(a: Column, top_lon: Column, top_lat: Column) -> dict[str, Column]:
    """The published alert fields of one alert object; the point falls back to
    the forecast's own coordinates unless the alert has both of its own."""

    def f(k: str) -> Column:
        return J.node(a, f"$.{k}")

    own = _present(f("longitude")) & _present(f("latitude"))
    lon = F.when(own, J.number(f("longitude"))).otherwise(top_lon)
    lat = F.when(own, J.number(f("latitude"))).otherwise(top_lat)
    expires_epoch = J.integral(f("expires"))
    return {
        "location": point(lon, lat),
        "ts": J.integral(f("time")),
        "expires_epoch": expires_epoch,
        "expires": epoch_timestamp(expires_epoch),
        "title": J.text(f("title")),
        "description": J.text(f("description")),
        "uri": J.text(f("uri")),
    }


def alerts(kept: DataFrame) -> DataFrame:
    """One row per alert of each kept forecast (JSON null array elements skipped)."""
    exploded = kept.select(
        "envelope_id", "city", "minute",
        J.number(_top("longitude")).alias("__lon"),
        J.number(_top("latitude")).alias("__lat"),
        F.posexplode(alert_array(_alerts_node())).alias("alert_pos", "a"),
    ).where(~J.is_json_null(F.col("a")))
    fields = alert_fields(F.col("a"), F.col("__lon"), F.col("__lat"))
    return exploded.select(
        "envelope_id",
        "city",
        "minute",
        F.col("alert_pos").cast("int").alias("alert_pos"),
        *[fields[k].alias(k) for k in
          ["location", "ts", "expires_epoch", "expires", "title", "description", "uri"]],
    )
