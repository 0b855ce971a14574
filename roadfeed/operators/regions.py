"""Figures per polling region: feed health, the current situation, weather against traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions.time import utc_day
from roadfeed.operators import incident_analytics as A
from roadfeed.operators.health import status_summary
from roadfeed.operators.incidents import REJECT_REASONS, replace_by_key
from roadfeed.operators.spatial import boxes_with_bounds, nearest
from roadfeed.operators.weather_analytics import latest_observations


def _or_zero(count: str) -> Column:
    return F.coalesce(F.col(count), F.lit(0).cast("bigint"))


def daily_health(checked: DataFrame) -> DataFrame:
    """Request outcomes, covered slots and reject reasons per region and UTC day of fetch.

    ``checked`` holds the envelopes with ``accepted``, ``reason`` and ``snapshot``; repeated
    landings count once.  Requests without status 200 are counted by status, not by reason.
    """
    day = utc_day(F.col("fetched_at")).alias("day")
    outcomes = status_summary(checked, "incident", "region").drop("feed", "n_rejected").withColumnRenamed(
        "target", "region")
    once = checked.select("envelope_id", "region", "fetched_at", "reason").dropDuplicates(["envelope_id"])
    reasons = once.groupBy("region", day).agg(
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REJECT_REASONS if r != "status"],
    )
    coverage = A.coverage(replace_by_key(checked), checked)
    return outcomes.join(coverage, ["region", "day"]).join(reasons, ["region", "day"])


def nearest_cities(boxes: DataFrame, sites: DataFrame) -> DataFrame:
    """``region, city``: the site (``name``, ``lon``, ``lat``) nearest to the centre of each region's box."""
    centres = boxes_with_bounds(boxes).select(
        "region",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("lat"),
    )
    return centres.join(nearest(centres, sites), ["lon", "lat"]).select("region", F.col("name").alias("city"))


def situation(
    boxes: DataFrame, rows: DataFrame, kept: DataFrame, cities: DataFrame, current: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Each region's latest snapshot with its incidents and the weather of its city.

    ``cities`` comes from :func:`nearest_cities`, ``alerts`` holds one row per city and
    alert.  A region without snapshot has nulls only; counts are zero where there is
    nothing to count, but alerts are null where no city is known.
    """
    latest = kept.groupBy("region").agg(F.max("snapshot").alias("snapshot"))
    listed = A.one_per_snapshot(rows.join(latest.withColumnRenamed("snapshot", "date"), ["region", "date"]))
    incidents = listed.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.sum("delay").alias("total_delay"),
        F.min(F.when(F.col("delay").isNotNull(), F.struct(-F.col("delay"), "incedent_id"))).alias("worst"),
    )
    places = latest.join(cities, "region").select("region", "city", F.col("snapshot").alias("date"))
    weather = places.join(latest_observations(places.select("city", "date"), current), ["city", "date"], "left")
    now = F.unix_seconds("date")
    in_force = (
        places.join(alerts.select("city", "ts", "expires"), "city")
        .where((F.col("ts") <= now) & (F.col("date") < F.col("expires")))
        .groupBy("region").agg(F.count(F.lit(1)).alias("n_alerts"))
    )
    seen = F.col("snapshot").isNotNull()
    return (
        boxes.select("region").join(latest, "region", "left").join(incidents, "region", "left")
        .join(weather.drop("date"), "region", "left").join(in_force, "region", "left")
        .select(
            "region", "snapshot",
            F.when(seen, _or_zero("n_incidents")).alias("n_incidents"),
            F.when(seen, _or_zero("total_delay")).alias("total_delay"),
            F.col("worst.incedent_id").alias("worst_incident"),
            "city", "o.temp", "o.summary",
            F.when(F.col("city").isNotNull(), _or_zero("n_alerts")).alias("n_alerts"),
        )
    )


def weather_impact(rows: DataFrame, kept: DataFrame, cities: DataFrame, current: DataFrame) -> DataFrame:
    """Incidents and delay per region, kind of precipitation and category.

    Snapshots without an observation of the region's city in the 90 minutes before are
    left out.  ``ratio`` compares with the region's dry snapshots.
    """
    snapshots = kept.select("region", F.col("snapshot").alias("date")).join(cities, "region")
    seen = snapshots.join(latest_observations(snapshots.select("city", "date"), current), ["city", "date"]).select(
        "region", "date", F.coalesce("o.precip_type", F.lit("none")).alias("condition")
    )
    conditions = seen.groupBy("region", "condition").agg(F.count(F.lit(1)).alias("n_snapshots"))
    figures = rows.join(seen, ["region", "date"]).groupBy("region", "condition", "category").agg(
        F.countDistinct("date", "incedent_id").alias("n"), F.avg("delay").alias("avg_delay")
    )
    # a region's few conditions, each with all categories seen in the region
    categories = figures.groupBy("region").agg(F.collect_set("category").alias("categories"))
    pairs = conditions.join(categories, "region").withColumn("category", F.explode("categories"))
    dry = F.max(F.when(F.col("condition") == "none", F.col("avg_incidents"))).over(
        Window.partitionBy("region", "category"))
    return (
        pairs.join(figures, ["region", "condition", "category"], "left")
        .withColumn("avg_incidents", _or_zero("n") / F.col("n_snapshots"))
        .select(
            "region", "condition", "category", "n_snapshots", "avg_incidents", "avg_delay",
            F.when(dry > 0, F.col("avg_incidents") / dry).alias("ratio"),
        )
    )
