"""City list: scan, slugs, coordinate checks, name clean-up, request fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions import text as T
from roadfeed.functions.geo import valid_coordinate
from roadfeed.operators import weather as W


def scan(cities: DataFrame) -> DataFrame:
    """Every row with its three columns unchanged: no filter, dedup or trimming."""
    return cities.select("city_name", "lon", "lat")


def slugs(cities: DataFrame) -> DataFrame:
    return cities.select("city_name").distinct().select("city_name", T.slug(F.col("city_name")).alias("slug"))


def coordinate_problems(cities: DataFrame) -> DataFrame:
    lon, lat = F.col("lon"), F.col("lat")
    problem = (
        F.when(lon.isNull() | lat.isNull(), F.lit("null_coordinate"))
        .when(F.isnan(lat) | ~lat.between(-90.0, 90.0), F.lit("lat_out_of_range"))
        .when(F.isnan(lon) | ~lon.between(-180.0, 180.0), F.lit("lon_out_of_range"))
    )
    return (
        cities.select("city_name", "lon", "lat")
        .distinct()
        .select("city_name", "lon", "lat", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def valid_cities(cities: DataFrame) -> DataFrame:
    """Distinct city names with requestable coordinates; a name with several
    coordinate pairs uses its smallest (lon, lat)."""
    return (
        cities.where(valid_coordinate(F.col("lon"), F.col("lat")))
        .groupBy("city_name")
        .agg(F.min(F.struct("lon", "lat")).alias("c"))
        .select("city_name", F.col("c.lon").alias("lon"), F.col("c.lat").alias("lat"))
    )


def name_duplicates(cities: DataFrame) -> DataFrame:
    """City rows whose names differ only in case, white space or Unicode form.

    Normalisation runs on the distinct names only (a vectorised UDF over a
    small projection); the grouping itself is a native aggregation.
    """
    names = cities.select("city_name").distinct()
    norm = names.select("city_name", T.normalised_name(F.col("city_name")).alias("norm_name"))
    return (
        cities.join(norm, "city_name")
        .groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("city_name").alias("n_variants"),
            F.countDistinct("lon", "lat").alias("n_coords"),
        )
        .where(F.col("n_rows") > 1)
    )


def requests(boxes: DataFrame, cities: DataFrame, base_t: str, base_f: str) -> DataFrame:
    """The request of every polling region and every city; the key stays ``{KEY}``."""
    incident = boxes.select(
        F.lit("incident").alias("feed"),
        F.col("region").alias("target"),
        T.incident_request_path(base_t, F.col("bbox")).alias("path"),
        F.lit(T.INCIDENT_REQUEST_PARAMS).alias("params"),
    )
    forecast = (
        cities.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("city_name", "lon", "lat")
        .distinct()
        .select(
            F.lit("forecast").alias("feed"),
            F.col("city_name").alias("target"),
            T.forecast_request_path(base_f, F.col("lat"), F.col("lon")).alias("path"),
            F.lit(None).cast("string").alias("params"),
        )
    )
    return incident.unionByName(forecast)


def fanout(parsed: DataFrame, cities: DataFrame) -> DataFrame:
    """Pair each accepted forecast with the city rows it was requested for.

    The distinct city rows are the small side; Spark broadcasts them when its
    size estimate is under the broadcast threshold and otherwise plans a
    sort-merge join, where AQE splits the busiest city's skewed partition.
    """
    env = W.accepted_once(parsed.select(
        "envelope_id",
        "city",
        "accepted",
        J.number(J.node(F.col("v"), "$.latitude")).alias("body_lat"),
        J.number(J.node(F.col("v"), "$.longitude")).alias("body_lon"),
    ))
    city_rows = cities.select(
        F.col("city_name").alias("city"), F.col("lon").alias("city_lon"), F.col("lat").alias("city_lat")
    ).distinct()
    match = F.when(
        F.col("body_lat").isNull() | F.col("body_lon").isNull()
        | F.col("city_lat").isNull() | F.col("city_lon").isNull(),
        F.lit(None).cast("boolean"),
    ).otherwise((F.col("body_lat") == F.col("city_lat")) & (F.col("body_lon") == F.col("city_lon")))
    return env.join(city_rows, "city", "left").select(
        "envelope_id", "city", "city_lon", "city_lat", match.alias("coord_match")
    )
