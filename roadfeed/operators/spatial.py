"""Spatial joins without cross products.

Both joins bucket space into grid cells and join on cell keys:

* ``points_in_boxes``: each box is exploded into the few cells it overlaps,
  points are keyed by their cell, and containment is checked after an
  equi-join.
* ``nearest``: points look for sites in the eight cells around them; those
  without one close enough retry with larger cells, so every answer is exact
  and a point never probes more than eight cells a round.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.geo import EARTH_RADIUS_KM, haversine_km
from roadfeed.session import work_root

BOX_CELL_DEGREES = 1.0


def parse_bbox(bbox: Column) -> list[Column]:
    """``min_lat,min_lon,max_lat,max_lon`` text to four doubles."""
    parts = F.split(bbox, ",")
    return [F.trim(parts[i]).cast("double") for i in range(4)]


def boxes_with_bounds(boxes: DataFrame) -> DataFrame:
    b = parse_bbox(F.col("bbox"))
    return boxes.select(
        "region", b[0].alias("min_lat"), b[1].alias("min_lon"), b[2].alias("max_lat"), b[3].alias("max_lon")
    )


def points_in_boxes(points: DataFrame, boxes: DataFrame, cell: float = BOX_CELL_DEGREES) -> DataFrame:
    """Pairs (point row, region) with the point's ``lon``/``lat`` inside the box, boundary included."""
    b = boxes_with_bounds(boxes)
    cells = b.select(
        "region", "min_lat", "min_lon", "max_lat", "max_lon",
        F.explode(
            F.sequence(F.floor(F.col("min_lon") / cell), F.floor(F.col("max_lon") / cell))
        ).alias("cx"),
    ).select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("min_lat") / cell), F.floor(F.col("max_lat") / cell))
        ).alias("cy"),
    )
    keyed = points.withColumn("cx", F.floor(F.col("lon") / cell)).withColumn("cy", F.floor(F.col("lat") / cell))
    return (
        keyed.join(cells, ["cx", "cy"])
        .where(
            F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
            & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
        )
        .drop("cx", "cy", "min_lat", "min_lon", "max_lat", "max_lon")
    )


def _axes(lon: Column, lat: Column) -> list[Column]:
    """The place as a point of the unit sphere, where neither poles nor the date line need care."""
    across = F.cos(F.radians(lat))
    return [across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat))]


def reach_km(size: float) -> float:
    """The great-circle distance whose straight line is half a cell of ``size``."""
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, size / 4))


def size_for(km: float) -> float:
    """The cell size whose reach is ``km``, a trifle more for rounding."""
    return 4 * math.sin(km / (2 * EARTH_RADIUS_KM)) * (1 + 1e-6)


def cell(lon: Column, lat: Column, size: float) -> Column:
    """The cube of edge ``size`` (in sphere radii) that holds the place."""
    return F.struct(*[F.floor(x / size).alias(n) for x, n in zip(_axes(lon, lat), "xyz")])


def corner(lon: Column, lat: Column, size: float) -> Column:
    """The lowest of the eight cells that hold everything within :func:`reach_km` of the place."""
    return F.struct(*[F.floor(x / size - 0.5).alias(n) for x, n in zip(_axes(lon, lat), "xyz")])


def cells_from(low: Column) -> Column:
    """The eight cells that start at a :func:`corner`."""
    return F.array(*[
        F.struct(*[(low[n] + step).alias(n) for n, step in zip("xyz", steps)])
        for steps in itertools.product((0, 1), repeat=3)
    ])


def nearest_around(points: DataFrame, sites: DataFrame, size: float) -> DataFrame:
    """For each distinct point the nearest site of the eight cells around it, null if they hold none.

    The sites around a corner are listed once, and each point is compared with the list
    in its own row: no task holds or sorts the pairs of points and sites.  The outer join
    keeps Spark from sending all points to the few tasks that hold the lists.
    """
    lon, lat = F.col("lon"), F.col("lat")
    placed = points.select("lon", "lat", corner(lon, lat, size).alias("low"))
    there = sites.select(F.struct("name", "lon", "lat").alias("site"), cell(lon, lat, size).alias("cell"))
    near = placed.select("low").distinct().select("low", F.explode(cells_from(F.col("low"))).alias("cell"))
    around = near.join(there, "cell").groupBy("low").agg(F.collect_list("site").alias("around"))
    distances = F.transform("around", lambda s: F.struct(
        haversine_km(lon, lat, s["lon"], s["lat"]).alias("distance_km"), s["name"].alias("name")))
    best = placed.join(around, "low", "left").select("lon", "lat", F.array_min(distances).alias("b"))
    return best.select("lon", "lat", "b.name", "b.distance_km")


def nearest(points: DataFrame, sites: DataFrame, size: float = 1 / 32) -> DataFrame:
    """For each distinct point (``lon``, ``lat``, not null) the nearest site.

    ``sites`` has ``name``, ``lon``, ``lat`` (valid coordinates).  Returns
    ``lon, lat, name, distance_km``; ties go to the smallest name.

    Every point is compared with the sites of the eight cells around it, which hold
    all sites within half a cell.  A point whose best distance is below that is
    settled; the others retry with cells four times as large.
    """
    work_root(points.sparkSession)
    pending = points.select("lon", "lat").where("lon is not null and lat is not null").distinct().checkpoint()
    settled: DataFrame | None = None
    while True:
        best = nearest_around(pending, sites, size)
        everywhere = size >= 4  # half a cell spans the sphere
        near = F.col("name").isNotNull() if everywhere else F.col("distance_km") < reach_km(size) * (1 - 1e-9)
        done = best.where(near).checkpoint()
        settled = done if settled is None else settled.unionByName(done)
        if everywhere:
            return settled
        pending = pending.join(done, ["lon", "lat"], "left_anti").checkpoint()
        if pending.isEmpty():
            return settled
        size *= 4
