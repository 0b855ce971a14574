"""Incident jobs over a folder of feed tables.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions.time import utc_hour
from roadfeed.operators import envelopes as E
from roadfeed.operators import incident_analytics as A
from roadfeed.operators import incidents as I
from roadfeed.operators.graph import connected_components
from roadfeed.operators.ml import kmeans_per_group
from roadfeed.operators.spatial import boxes_with_bounds
from roadfeed.session import run_folder, written
from roadfeed.sinks.tables import checked, quarantine, strict
from roadfeed.sources import tables


def parsed_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident envelopes with decomposed bodies, reject reasons and snapshot minutes."""
    return I.parse_incidents(tables.incident_envelopes(spark, root))


def incident_envelope_rejects(
    spark: SparkSession, root: str, rejects_path: str | None = None, strict_mode: bool = False
) -> DataFrame:
    """Each distinct incident envelope with its acceptance and first failing reason.

    Rejected ones are also written to the table at ``rejects_path``; in strict mode the
    first of them fails the job.
    """
    parsed = parsed_incidents(spark, root)
    parsed = checked(strict(parsed) if strict_mode else parsed, E.INCIDENT, "region")
    quarantine(parsed, E.INCIDENT, "region", rejects_path or run_folder(spark, "incident_rejects"))
    return I.rejects(parsed)


def http_date_minute(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot minute named by each envelope's Date header."""
    return I.snapshot_minutes(tables.incident_envelopes(spark, root))


def incident_replace_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The accepted response each (region, snapshot minute) object finally holds."""
    return I.replace_by_key(parsed_incidents(spark, root))


def cluster_filter(spark: SparkSession, root: str) -> DataFrame:
    """The cluster entries of accepted responses with their incident counts."""
    return I.cluster_rows(I.accepted_bodies(parsed_incidents(spark, root)))


def incident_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident of every cluster of every accepted response."""
    return I.flatten(I.accepted_bodies(parsed_incidents(spark, root)))


def category_decode(spark: SparkSession, root: str) -> DataFrame:
    """The category label of every flattened incident."""
    return I.decoded(I.accepted_bodies(parsed_incidents(spark, root)), "category")


def magnitude_decode(spark: SparkSession, root: str) -> DataFrame:
    """The magnitude label of every flattened incident."""
    return I.decoded(I.accepted_bodies(parsed_incidents(spark, root)), "magnitude")


def incident_point(spark: SparkSession, root: str) -> DataFrame:
    """The GeoJSON-shaped point of every flattened incident, as a struct and as JSON text."""
    return I.points(I.accepted_bodies(parsed_incidents(spark, root)))


def incident_optional_fields(spark: SparkSession, root: str) -> DataFrame:
    """How often each optional incident key is absent, null, empty or a value."""
    return I.optional_field_profile(I.accepted_bodies(parsed_incidents(spark, root)))


def kept_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The parsed responses kept per (region, snapshot minute)."""
    return I.kept_envelopes(parsed_incidents(spark, root))


def incident_rows(spark: SparkSession, root: str) -> DataFrame:
    """The published incident columns of every kept snapshot (the flagship query)."""
    return I.incident_rows(kept_incidents(spark, root))


# ---------------------------------------------------------------- analytics


def snapshot_entries(spark: SparkSession, root: str) -> DataFrame:
    """All entries of the kept snapshots, written once."""
    return written(I.snapshot_entries(kept_incidents(spark, root)), "snapshot_entries")


def rows_and_kept(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The published rows and the kept snapshots (``region``, ``snapshot``).

    The bodies are parsed once; both results read the narrow rows written by that pass.
    """
    entries = snapshot_entries(spark, root)
    kept = entries.select("region", F.col("date").alias("snapshot")).distinct()
    return entries.where(F.col("incident_pos").isNotNull()).drop("fetched_at", "envelope_id"), kept


def incident_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per incident: first and last sighting, sightings, worst delay and latest labels."""
    return A.lifecycle(incident_rows(spark, root))


def daily_region_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots, rows and distinct incidents per region and UTC day."""
    rows, kept = rows_and_kept(spark, root)
    return A.daily_region_counts(rows, kept)


def category_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents per region, hour and category."""
    return A.category_mix_hourly(incident_rows(spark, root))


def road_delay_daily(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, rows, mean and worst delay per road and day."""
    return A.road_delay_daily(incident_rows(spark, root))


def top_roads_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """The ten roads with the worst delay on each day."""
    return A.top_roads_by_delay(A.road_delay_daily(incident_rows(spark, root)))


def incident_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents per 0.1-degree cell and day."""
    return A.grid_density(incident_rows(spark, root))


def duplicate_incidents_in_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Incidents listed more than once in one snapshot, and whether the copies agree."""
    return A.duplicates_in_snapshot(incident_rows(spark, root))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Covered five-minute slots per region and day."""
    parsed = parsed_incidents(spark, root)
    return A.coverage(I.replace_by_key(parsed), tables.incident_envelopes(spark, root))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of uncovered five-minute slots per region."""
    return A.gaps(I.replace_by_key(parsed_incidents(spark, root)))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Incidents added, removed or changed between consecutive kept snapshots of a region."""
    rows, kept = rows_and_kept(spark, root)
    return A.snapshot_diff(rows, kept)


def incident_state(spark: SparkSession, root: str) -> DataFrame:
    """The final state of every incident after all kept snapshots (batch form)."""
    rows, kept = rows_and_kept(spark, root)
    return A.current_state(rows, kept)


def eta_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """For cleared incidents, the last estimated end against the last sighting."""
    return A.eta_accuracy(incident_state(spark, root))


def incident_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    rows, kept = rows_and_kept(spark, root)
    return A.history_versions(rows, A.current_state(rows, kept))


def incident_outside_box(spark: SparkSession, root: str) -> DataFrame:
    """Incidents whose position lies outside their region's bounding box."""
    inc = I.incidents(I.accepted_bodies(parsed_incidents(spark, root)))
    pts = inc.select(
        "region",
        "envelope_id",
        J.text(I.field(F.col("inc"), "id")).alias("incident_id"),
        J.number(I.field(F.col("inc"), "p.x")).alias("x"),
        J.number(I.field(F.col("inc"), "p.y")).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    b = boxes_with_bounds(tables.boxes(spark, root))
    outside = (F.col("y") < F.col("min_lat")) | (F.col("y") > F.col("max_lat")) | (
        F.col("x") < F.col("min_lon")
    ) | (F.col("x") > F.col("max_lon"))
    return (
        pts.join(b, "region")
        .where(outside)
        .groupBy("region", "incident_id", "x", "y")
        .agg(F.countDistinct("envelope_id").alias("n_envelopes"))
    )


def street_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of streets linked by incidents running from one to another."""
    rows = incident_rows(spark, root).where(
        F.col("from_street").isNotNull() & F.col("to_street").isNotNull()
    )
    edges = rows.select(F.col("from_street").alias("src"), F.col("to_street").alias("dst")).distinct()
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("street"), "component", "size")


def congestion_cell_components(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, connected areas of adjacent cells holding heavy jams."""
    rows = incident_rows(spark, root)
    lon, lat = F.col("location.coordinates")[0], F.col("location.coordinates")[1]
    hot = (
        rows.where(
            (F.col("category") == "Jam") & (F.col("delay") >= 300) & lon.isNotNull() & lat.isNotNull()
        )
        .select(
            utc_hour(F.col("date")).alias("hour"),
            F.floor(lon * F.lit(100.0)).cast("int").alias("cell_x"),
            F.floor(lat * F.lit(100.0)).cast("int").alias("cell_y"),
        )
        .distinct()
    )
    vid = F.struct("hour", "cell_x", "cell_y")
    offs = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    neighbours = hot.select(
        "hour", "cell_x", "cell_y", F.explode(offs).alias("dx")
    ).select("*", F.explode(offs).alias("dy"))
    edges = (
        neighbours.select(
            vid.alias("src"),
            "hour",
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
        )
        .join(hot, ["hour", "cell_x", "cell_y"])
        .select("src", vid.alias("dst"))
    )
    comp = connected_components(hot.select(vid.alias("id")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_cells"))
    return comp.join(sizes, "component").select(
        F.col("id.hour").alias("hour"),
        F.col("id.cell_x").alias("cell_x"),
        F.col("id.cell_y").alias("cell_y"),
        F.concat_ws(":", F.col("component.cell_x").cast("string"), F.col("component.cell_y").cast("string"))
        .alias("component"),
        "n_cells",
    )


def delay_length_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the least-squares line of delay against queue length."""
    return A.delay_length_regression(incident_rows(spark, root))


def approx_distinct_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents per region and day from mergeable HLL sketches."""
    rows, kept = rows_and_kept(spark, root)
    return A.approx_distinct_incidents(rows, kept)


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of delay per category (bounded rank error)."""
    return A.approx_delay_quantiles(incident_rows(spark, root))


def approx_top_roads(spark: SparkSession, root: str) -> DataFrame:
    """The twenty roads with most incident rows."""
    return A.top_roads_by_rows(incident_rows(spark, root))


def incident_hotspot_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k hotspot centres per region from the distinct incidents' positions."""
    rows = incident_rows(spark, root)
    lon, lat = F.col("location.coordinates")[0], F.col("location.coordinates")[1]
    pts = (
        rows.where(F.col("incedent_id").isNotNull() & lon.isNotNull() & lat.isNotNull())
        .groupBy("region", F.col("incedent_id").alias("pid"))
        .agg(F.min(F.struct("date", lon.alias("lon"), lat.alias("lat"))).alias("p"))
        .select("region", "pid", "p.lon", "p.lat")
    )
    return kmeans_per_group(pts, "region", k=k)
