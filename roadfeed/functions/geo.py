"""GeoJSON-shaped points and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

POINT_TYPE = "struct<type:string,coordinates:array<double>>"


def point(lon: Column, lat: Column) -> Column:
    """``{type: 'Point', coordinates: [lon, lat]}``, longitude first as in GeoJSON."""
    return F.struct(
        F.lit("Point").alias("type"),
        F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"),
    )


def point_json(p: Column) -> Column:
    return F.to_json(p)


def _py_float(x: Column) -> Column:
    """Python ``repr`` of a float for ordinary magnitudes; ``None`` for NULL."""
    return F.coalesce(x.cast("string"), F.lit("None"))


def point_python_text(lon: Column, lat: Column) -> Column:
    """The earlier single-quoted rendering ``{'type': 'Point', 'coordinates': [x, y]}``."""
    return F.format_string(
        "{'type': 'Point', 'coordinates': [%s, %s]}",
        _py_float(lon.cast("double")),
        _py_float(lat.cast("double")),
    )


def latitude_first_json(lat: Column, lon: Column) -> Column:
    """The earlier weather point text: sorted keys, coordinates ``[lat, lon]``."""
    return F.to_json(
        F.struct(
            F.array(lat.cast("double"), lon.cast("double")).alias("coordinates"),
            F.lit("Point").alias("type"),
        )
    )


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def valid_coordinate(lon: Column, lat: Column) -> Column:
    """Both present, finite and in range (NaN is out of range)."""
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
