"""Cascades: incidents traced back to the earlier incident nearby that set them off.

The trigger of an incident is the nearest other one that was already under way when
it began.  Candidates meet in a cell of space and an hour of time, so only incidents
that are close and simultaneous are compared.

Triggers form trees.  All incidents climb theirs together, each round doubling the
steps taken, so a chain of n incidents takes about log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.geo import haversine_km
from roadfeed.operators.spatial import cell, cells_from, corner, size_for
from roadfeed.session import written


def first_positions(rows: DataFrame) -> DataFrame:
    """Each incident with its first and last sighting and its position at the first;
    incidents without both coordinates there are left out."""
    lon, lat = F.col("location.coordinates")[0], F.col("location.coordinates")[1]
    first = F.min(F.struct("date", "cluster_pos", "incident_pos", lon.alias("lon"), lat.alias("lat")))
    return (
        rows.where(F.col("incedent_id").isNotNull())
        .groupBy(F.struct("region", "incedent_id").alias("id"))
        .agg(first.alias("f"), F.max("date").alias("last_seen"))
        .select("id", F.col("f.date").alias("first_seen"), "last_seen", "f.lon", "f.lat")
        .where("lon is not null and lat is not null")
    )


def triggers(incidents: DataFrame, radius_km: float) -> DataFrame:
    """``id, trigger`` for every incident that has a trigger."""
    size = size_for(radius_km)
    lon, lat = F.col("lon"), F.col("lat")

    def hour(c: str):
        return F.floor(F.unix_seconds(c) / 3600)

    under_way = incidents.select(
        F.col("id").alias("trigger"), F.col("first_seen").alias("began"), F.col("last_seen").alias("ended"),
        lon.alias("t_lon"), lat.alias("t_lat"), cell(lon, lat, size).alias("cell"),
        F.explode(F.sequence(hour("first_seen"), hour("last_seen"))).alias("hour"),
    )
    new = incidents.select(
        "id", "first_seen", "lon", "lat", hour("first_seen").alias("hour"),
        F.explode(cells_from(corner(lon, lat, size))).alias("cell"),
    )
    return (
        new.join(under_way, ["cell", "hour"])
        .where(
            (F.col("began") < F.col("first_seen")) & (F.col("first_seen") <= F.col("ended"))
            & (F.col("id.incedent_id") != F.col("trigger.incedent_id"))
        )
        .select("id", F.struct(haversine_km(lon, lat, F.col("t_lon"), F.col("t_lat")).alias("km"), "trigger").alias("t"))
        .where(F.col("t.km") <= radius_km)
        .groupBy("id").agg(F.min("t").alias("t"))
        .select("id", "t.trigger")
    )


def roots(links: DataFrame) -> DataFrame:
    """``id, trigger, root, depth`` for ``links`` (``id``, ``trigger``, null for a root)."""
    climbed = links.select(
        "id", "trigger", F.coalesce("trigger", "id").alias("root"),
        F.col("trigger").isNotNull().cast("int").alias("depth"), F.col("trigger").isNull().alias("done"),
    )
    while not climbed.where("not done").isEmpty():
        ahead = climbed.select(
            F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
            F.col("done").alias("arrives"),
        )
        moved = climbed.where("not done").join(ahead, "root").select(
            "id", "trigger", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("arrives").alias("done"),
        )
        climbed = written(climbed.where("done").unionByName(moved), "cascade_round")
    return climbed.drop("done")


def cascades(rows: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Trigger, root, depth and cascade size of every incident with a position."""
    incidents = written(first_positions(rows), "incident_positions")
    links = incidents.select("id").join(triggers(incidents, radius_km), "id", "left")
    found = roots(written(links, "incident_triggers"))
    sizes = found.groupBy("root").agg(F.count(F.lit(1)).alias("cascade_size"))
    return found.join(sizes, "root").select(
        "id.region", "id.incedent_id",
        F.col("trigger.region").alias("trigger_region"), F.col("trigger.incedent_id").alias("trigger_id"),
        F.col("root.region").alias("root_region"), F.col("root.incedent_id").alias("root_id"),
        "depth", "cascade_size",
    )
