"""Operators shared by both feeds: body decoding, landing checks, error redaction.

An envelope is one landed API response: request context plus the raw body.
Envelope ids can be landed more than once (exact copies), so every per-envelope
result is reduced to one row per ``envelope_id`` -- always on narrow columns,
after the body has been parsed map-side, so the shuffle never carries bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions import text as T
from roadfeed.operators.scan import running_max_before

INCIDENT = "incident"
FORECAST = "forecast"

END = "end of the landed body"


def _one_value(body: Column) -> Column:
    """The body is one value with nothing but white space around it.

    Put into a list in front of a mark, it must leave the mark in second place.
    """
    listed = F.concat(F.lit("["), body, F.lit(f',"{END}"]'))
    return F.coalesce(F.get_json_object(listed, "$[1]") == END, F.lit(False))


def complete_json(body: Column, v: Column) -> Column:
    """The body is one complete JSON value; the parser behind ``v`` stops after the first."""
    return v.isNotNull() & _one_value(body)


def body_state(body: Column, v: Column) -> Column:
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(~complete_json(body, v), F.lit("not_json"))
        .when(J.is_object(v), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def decode_bodies(env: DataFrame, feed: str) -> DataFrame:
    """Classify each distinct envelope's body: null, not_json, object or other."""
    J.accept_repeated_keys(env.sparkSession)
    v = F.col("v")
    parsed = env.withColumn("v", J.parse(F.col("body"))).withColumn("state", body_state(F.col("body"), v))
    return (
        parsed.select(
            F.lit(feed).alias("feed"),
            "envelope_id",
            F.col("state").alias("body_state"),
            F.when(F.col("state") == "object", F.size(F.try_variant_get(v, "$", "map<string,variant>"))).cast("int").alias("top_keys"),
            F.char_length("body").cast("int").alias("body_chars"),
        )
        .dropDuplicates(["feed", "envelope_id"])
    )


def envelope_duplicates(env: DataFrame, feed: str) -> DataFrame:
    """Envelope ids landed more than once, and whether all copies are equal.

    Copies are compared through a hash of the whole row, computed map-side,
    so only (id, hash) pairs are shuffled.  Hashes pass over NULLs, so each
    column goes in with a flag; two NULLs are equal.
    """
    cols = [c for name in env.columns for c in (F.col(name), F.col(name).isNull())]
    return (
        env.select("envelope_id", F.xxhash64(*cols).alias("h"), F.hash(*cols).alias("h2"))
        .groupBy("envelope_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            (F.countDistinct("h", "h2") == 1).alias("identical"),
        )
        .where(F.col("n_copies") > 1)
        .select(F.lit(feed).alias("feed"), "envelope_id", "n_copies", "identical")
    )


def redacted_error(feed: str, error: Column) -> Column:
    return T.redact_incident_error(error) if feed == INCIDENT else T.redact_forecast_error(error)


def error_redaction(env: DataFrame, feed: str) -> DataFrame:
    red = redacted_error(feed, F.col("error"))
    return (
        env.where(F.col("error").isNotNull())
        .select(
            F.lit(feed).alias("feed"),
            "envelope_id",
            red.alias("error_redacted"),
            F.col("error").rlike(
                T.INCIDENT_KEY_PATTERN if feed == INCIDENT else T.FORECAST_KEY_PATTERN
            ).alias("had_key"),
        )
        .dropDuplicates(["feed", "envelope_id"])
    )


def late_envelopes(env: DataFrame, feed: str, threshold_seconds: int = 3600) -> DataFrame:
    """Envelopes whose fetch time is far behind the newest fetch landed before them.

    Landing order is ascending ``envelope_id``; the running maximum of
    ``fetched_at`` over earlier ids is a distributed prefix scan over the
    narrow (id, fetched_at) projection.
    """
    distinct = env.select("envelope_id", "fetched_at").dropDuplicates(["envelope_id"])
    scanned = running_max_before(distinct, "envelope_id", "fetched_at", "prev_max")
    lateness = F.floor(
        (F.unix_micros("prev_max") - F.unix_micros("fetched_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return (
        scanned.select("envelope_id", "fetched_at", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > threshold_seconds)
        .select(F.lit(feed).alias("feed"), "envelope_id", "fetched_at", "lateness_seconds")
    )
