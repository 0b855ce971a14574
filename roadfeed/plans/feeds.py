"""Jobs over both envelope feeds: decoding, landing checks, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.text import incident_object_key, weather_object_key
from roadfeed.operators import body_schema as S
from roadfeed.operators import envelopes as E
from roadfeed.operators import health as H
from roadfeed.operators import incidents as I
from roadfeed.operators import weather as W
from roadfeed.plans.incidents import parsed_incidents
from roadfeed.plans.weather import parsed_forecasts
from roadfeed.sources import tables


def _both(spark: SparkSession, root: str, fn) -> DataFrame:
    return fn(tables.incident_envelopes(spark, root), E.INCIDENT).unionByName(
        fn(tables.forecast_envelopes(spark, root), E.FORECAST)
    )


def response_decode(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed body of both feeds: null, not JSON, object or other."""
    return _both(spark, root, E.decode_bodies)


def envelope_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Envelope ids landed more than once per feed, and whether the copies agree."""
    return _both(spark, root, E.envelope_duplicates)


def error_text_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Every stored error message with the API key replaced."""
    return _both(spark, root, E.error_redaction)


def late_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes that landed more than an hour behind a newer fetch landed before them."""
    return _both(spark, root, E.late_envelopes)


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests and outcomes per feed, target and UTC day."""
    return H.status_summary(parsed_incidents(spark, root), E.INCIDENT, "region").unionByName(
        H.status_summary(parsed_forecasts(spark, root), E.FORECAST, "city")
    )


def body_type_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted envelope and field, values of the wrong JSON type."""
    inc = I.incidents(I.accepted_bodies(parsed_incidents(spark, root)))
    return H.incident_type_warnings(inc).unionByName(H.forecast_type_warnings(parsed_forecasts(spark, root)))


def object_keys(spark: SparkSession, root: str) -> DataFrame:
    """Storage object names of every kept incident snapshot and kept weather record."""
    inc = I.replace_by_key(parsed_incidents(spark, root)).select(
        F.lit("incident").alias("feed"),
        F.col("region").alias("owner"),
        F.lit("incidents").alias("kind"),
        F.col("snapshot").alias("minute"),
        incident_object_key(F.col("region"), F.col("snapshot")).alias("object_key"),
    )
    kept = W.kept_forecasts(parsed_forecasts(spark, root))
    kinds = kept.select(
        "city", "minute",
        F.explode(
            F.when(W.alert_count(F.col("v")) > 0, F.array(F.lit("current"), F.lit("alerts")))
            .otherwise(F.array(F.lit("current")))
        ).alias("kind"),
    )
    fc = kinds.select(
        F.lit("forecast").alias("feed"),
        F.col("city").alias("owner"),
        "kind",
        "minute",
        weather_object_key(F.col("city"), F.col("kind"), F.col("minute")).alias("object_key"),
    )
    return inc.unionByName(fc)


def feed_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """Every key and value type that either feed has sent in a successful response, and since when."""
    return S.value_types(tables.incident_envelopes(spark, root), E.INCIDENT).unionByName(
        S.value_types(tables.forecast_envelopes(spark, root), E.FORECAST)
    )
