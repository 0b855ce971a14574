"""Roads over weeks: congestion that comes back at the same hour, the effect of road
works on the roads around them, and surges of a region's delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.functions.geo import haversine_km
from roadfeed.functions.time import wall_clock
from roadfeed.operators import incident_analytics as A
from roadfeed.operators.cascades import first_positions
from roadfeed.operators.spatial import cell, cells_from, corner, size_for
from roadfeed.operators.weather_analytics import known_zones

HOUR = 3600
DAY = 24 * HOUR
WORKS = ["Lane Closed", "Road Closed", "Road Works"]


# ------------------------------------------------------- recurring congestion


def region_zones(boxes: DataFrame, cities: DataFrame, current: DataFrame) -> DataFrame:
    """``region, zone``: the time zone that the region's city last reported, UTC where there is none."""
    valid = current.select("city", "minute", "timezone").join(F.broadcast(known_zones(current.sparkSession)), "timezone", "left_semi")
    latest = valid.groupBy("city").agg(F.max_by("timezone", "minute").alias("zone"))
    zones = cities.join(latest, "city").select("region", "zone")
    return boxes.select("region").distinct().join(zones, "region", "left").select("region", F.coalesce("zone", F.lit("UTC")).alias("zone"))


def _slot(at: Column) -> list[Column]:
    """Local day number, weekday (1 is Monday) and hour of a wall-clock time."""
    day = F.floor(F.unix_seconds(at) / DAY)  # day 0 was a Thursday
    return [
        day.alias("day"), (F.pmod(day + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
        F.floor(F.pmod(F.unix_seconds(at), F.lit(DAY)) / HOUR).cast("int").alias("hour"),
    ]


def recurring_congestion(rows: DataFrame, kept: DataFrame, zones: DataFrame, least_dates: int = 2) -> DataFrame:
    """Roads delayed on ``least_dates`` or more local dates in the same weekday and hour.

    ``share`` is the part of the slot's dates with a snapshot on which the road was delayed.
    An hour that a clock change repeats counts once per date.
    """
    slot = ["region", "weekday", "hour"]
    local = wall_clock(F.col("date"), F.col("zone"))
    covered = kept.select("region", F.col("snapshot").alias("date")).join(zones, "region").select("region", *_slot(local)).distinct()
    dates = covered.groupBy(*slot).agg(F.count(F.lit(1)).alias("n_dates"))
    delayed = rows.where(F.col("road").isNotNull() & (F.col("delay") > 0)).select("region", "date", "road", "delay")
    daily = delayed.join(zones, "region").select("region", "road", "delay", *_slot(local)).groupBy(*slot, "road", "day").agg(
        F.sum("delay").alias("total"), F.count(F.lit(1)).alias("n")
    )
    found = daily.groupBy(*slot, "road").agg(
        F.count(F.lit(1)).alias("n_congested"), (F.sum("total") / F.sum("n")).alias("avg_delay")
    ).where(F.col("n_congested") >= least_dates)
    return found.join(dates, slot).select(
        "region", "road", "weekday", "hour", "n_dates", "n_congested", (F.col("n_congested") / F.col("n_dates")).alias("share"), "avg_delay"
    )


# ---------------------------------------------------------- impact of works


def _snapshot_counts(kept: DataFrame) -> DataFrame:
    """Each snapshot's number within its region, and how many the day before it has."""
    at = Window.partitionBy("region").orderBy(F.unix_seconds("snapshot"))
    return kept.select(
        "region", F.col("snapshot").alias("date"), F.row_number().over(at).alias("number"),
        F.count(F.lit(1)).over(at.rangeBetween(-DAY, -1)).alias("n_before"),
    )


def _hour(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / HOUR)


def _delay_between(start: Column, end: Column, hour: Column) -> Column:
    """Delay of an hour's ``seen`` dates from ``start`` to before ``end`` (epoch seconds)."""
    inside = F.filter("seen", lambda s: (s["at"] >= start) & (s["at"] < end))
    part = F.aggregate(inside, F.lit(0).cast("bigint"), lambda a, s: a + s["delay"])
    whole = (start <= hour * HOUR) & (end >= (hour + 1) * HOUR)
    return F.when(whole, F.col("hourly")).when((end <= hour * HOUR) | (start >= (hour + 1) * HOUR), 0).otherwise(part)


def works_impact(rows: DataFrame, kept: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Mean delay within ``radius_km`` of each road works while they last, and in the 24 hours before.

    Rows are first summed by incident, place and hour.  These sums meet the works in a
    cell of space and an hour of time, so a works sees only what is near it; single
    dates are looked at only in the hours where a period starts or ends.
    """
    works = A.lifecycle(rows).where(F.col("category").isin(WORKS)).select("region", "incedent_id", "category")
    places = first_positions(rows).select("id.*", "first_seen", "last_seen", "lon", "lat")
    works = works.join(places, ["region", "incedent_id"])
    counts = _snapshot_counts(kept)
    first = counts.select("region", F.col("date").alias("first_seen"), F.col("number").alias("first_number"), "n_before")
    last = counts.select("region", F.col("date").alias("last_seen"), F.col("number").alias("last_number"))
    works = works.join(first, ["region", "first_seen"]).join(last, ["region", "last_seen"]).withColumn(
        "n_during", (F.col("last_number") - F.col("first_number") + 1).cast("bigint")
    )

    size = size_for(radius_km)
    lon, lat = F.col("location.coordinates")[0], F.col("location.coordinates")[1]
    delayed = rows.where((F.col("delay") != 0) & lon.isNotNull() & lat.isNotNull())
    dates = delayed.groupBy("region", F.col("incedent_id").alias("other"), lon.alias("o_lon"), lat.alias("o_lat"), "date").agg(F.sum("delay").alias("delay"))
    hourly = dates.groupBy("region", "other", "o_lon", "o_lat", _hour(F.col("date")).alias("hour")).agg(
        F.sum("delay").alias("hourly"), F.collect_list(F.struct(F.unix_seconds("date").alias("at"), "delay")).alias("seen")
    ).withColumn("cell", cell(F.col("o_lon"), F.col("o_lat"), size))
    began, ended = F.unix_seconds("first_seen"), F.unix_seconds("last_seen")
    around = works.select(
        "region", "incedent_id", "lon", "lat", began.alias("began"), ended.alias("ended"),
        F.explode(cells_from(corner(F.col("lon"), F.col("lat"), size))).alias("cell"),
    ).withColumn("hour", F.explode(F.sequence(F.floor((F.col("began") - DAY) / HOUR), F.floor(F.col("ended") / HOUR))))
    near = around.join(hourly, ["region", "cell", "hour"]).where(
        ~F.col("incedent_id").eqNullSafe(F.col("other")) & (haversine_km(F.col("lon"), F.col("lat"), F.col("o_lon"), F.col("o_lat")) <= radius_km)
    )
    sums = near.groupBy("region", "incedent_id").agg(
        F.sum(_delay_between(F.col("began"), F.col("ended") + 1, F.col("hour"))).alias("during"),
        F.sum(_delay_between(F.col("began") - DAY, F.col("began"), F.col("hour"))).alias("before"),
    )
    mean = lambda total, n: F.when(F.col(n) > 0, F.coalesce(F.col(total), F.lit(0)) / F.col(n))
    return works.join(sums, ["region", "incedent_id"], "left").select(
        "region", "incedent_id", "category", "first_seen", "last_seen", "n_during", "n_before",
        mean("during", "n_during").alias("avg_during"), mean("before", "n_before").alias("avg_before"),
    ).withColumn("ratio", F.when(F.col("avg_before") != 0, F.col("avg_during") / F.col("avg_before")))


# ------------------------------------------------------------- delay surges


def delay_surges(totals: DataFrame, factor: float = 2.0, window_days: int = 7) -> DataFrame:
    """Runs of snapshots whose total delay is above ``factor`` times the region's usual one.

    ``totals`` has one row per kept snapshot: ``region, date, total``.  Usual is the mean
    over the region's snapshots of the ``window_days`` before.
    """
    before = Window.partitionBy("region").orderBy(F.unix_seconds("date"))
    order = Window.partitionBy("region").orderBy("date")
    usual = F.avg("total").over(before.rangeBetween(-window_days * DAY, -1))
    levels = totals.select("region", "date", "total", usual.alias("usual"), F.lead("date").over(order).alias("next"))
    surging = F.coalesce(F.col("total") > factor * F.col("usual"), F.lit(False))
    calm = F.count_if(~F.col("surging")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return levels.withColumn("surging", surging).withColumn("calm", calm).where("surging").groupBy("region", "calm").agg(
        F.min("date").alias("surge_start"), F.max_by("next", "date").alias("surge_end"), F.count(F.lit(1)).alias("n_snapshots"),
        F.max("total").alias("peak_delay"), F.min_by("usual", "date").alias("usual_delay"),
    ).drop("calm")
