"""Declared schemas and readers of the feed tables.

Envelope tables are read with an explicit schema (no inference) so a file
with an unexpected column type fails fast instead of silently re-typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INCIDENT_ENVELOPE_SCHEMA = (
    "envelope_id bigint, region string, fetched_at timestamp, status int, "
    "error string, http_date string, body string"
)
FORECAST_ENVELOPE_SCHEMA = (
    "envelope_id bigint, city string, fetched_at timestamp, status int, error string, body string"
)
CITY_SCHEMA = "city_name string, lon double, lat double"
BOX_SCHEMA = "region string, bbox string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def incident_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "incident_envelopes", INCIDENT_ENVELOPE_SCHEMA)


def forecast_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "forecast_envelopes", FORECAST_ENVELOPE_SCHEMA)


def cities(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "cities", CITY_SCHEMA)


def boxes(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "boxes", BOX_SCHEMA)


def cities_jdbc(spark: SparkSession, url: str, table: str = "cities", properties: dict | None = None) -> DataFrame:
    """The city list from a relational database: the three columns the weather
    fan-out needs, read over JDBC (the projection is pushed to the database)."""
    return spark.read.jdbc(url, table, properties=properties or {}).select(
        "city_name", F.col("lon").cast("double"), F.col("lat").cast("double")
    )
