"""Jobs over the city list and polling regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadfeed.operators import cities as C
from roadfeed.plans.weather import parsed_forecasts
from roadfeed.sources import tables

# Service roots of the two feeds, as they appear in logged request URLs.
INCIDENT_SERVICE_ROOT = "https://traffic.example/traffic/services"
FORECAST_SERVICE_ROOT = "https://forecast.example/forecast"


def city_scan(spark: SparkSession, root: str) -> DataFrame:
    """The city list as stored: every row, the three columns, nothing filtered or trimmed."""
    return C.scan(tables.cities(spark, root))


def city_slug(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct city name with the path segment used in weather object names."""
    return C.slugs(tables.cities(spark, root))


def city_coordinate_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct city rows whose coordinates cannot be requested, with the first problem found."""
    return C.coordinate_problems(tables.cities(spark, root))


def city_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of city rows whose names differ only in case, white space or Unicode form."""
    return C.name_duplicates(tables.cities(spark, root))


def request_columns(
    spark: SparkSession,
    root: str,
    base_t: str = INCIDENT_SERVICE_ROOT,
    base_f: str = FORECAST_SERVICE_ROOT,
) -> DataFrame:
    """The request each polling region and each requestable city sends, key left as a placeholder."""
    return C.requests(tables.boxes(spark, root), tables.cities(spark, root), base_t, base_f)


def city_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted forecast paired with the city rows it was requested for, with a coordinate check."""
    return C.fanout(parsed_forecasts(spark, root), tables.cities(spark, root))
