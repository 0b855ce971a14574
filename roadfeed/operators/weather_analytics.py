"""Analytics over kept observations (``current``) and alerts.

The busiest city can hold a large share of all observations, so per-city
statistics are aggregated map-side and joined back instead of computed in a
per-city window, and time-ordered windows are partitioned by (city, day) or
run over hourly rows whose count is bounded by the time span.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions.time import epoch_timestamp, utc_day, utc_hour, wall_clock, whole_seconds
from roadfeed.operators.spatial import nearest, points_in_boxes
from roadfeed.session import work_root

DAY = 86400


def hourly_city(current: DataFrame) -> DataFrame:
    return current.groupBy("city", utc_hour(F.col("minute")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("wind_speed").alias("avg_wind"),
        F.max("wind_gust").alias("max_gust"),
        F.max("precip_intensity").alias("max_precip"),
    )


def known_zones(spark) -> DataFrame:
    """IANA zone names (a few hundred rows: a proven bound, safe to broadcast)."""
    names = sorted(zoneinfo.available_timezones() & set(spark._jvm.java.time.ZoneId.getAvailableZoneIds()))
    return spark.createDataFrame([(z,) for z in names], "timezone string")


def daily_local(current: DataFrame) -> DataFrame:
    zones = F.broadcast(known_zones(current.sparkSession))
    valid = current.where(F.col("temp").isNotNull()).join(zones, "timezone", "left_semi")
    local = wall_clock(epoch_timestamp(F.col("ts")), F.col("timezone"))
    return valid.groupBy("city", utc_day(local).alias("local_day")).agg(
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"), F.count(F.lit(1)).alias("n_obs")
    )


def temperature_anomalies(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    obs = current.where(F.col("temp").isNotNull())
    stats = obs.groupBy("city").agg(F.avg("temp").alias("mean"), F.stddev_pop("temp").alias("sd"))
    z = (F.col("temp") - F.col("mean")) / F.col("sd")
    return (
        obs.join(stats, "city")
        .where(F.col("sd") > 0)
        .select("city", "minute", "temp", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def rolling_24h(current: DataFrame) -> DataFrame:
    """Trailing 24-hour mean temperature per observation.

    Each row is placed in its own UTC day and, as context, in the next day;
    the range window then runs per (city, day), so no partition holds more
    than two days of one city.
    """
    base = current.select("city", "minute", "temp", F.unix_seconds("minute").alias("__s"))
    own_day = F.floor(F.col("__s") / DAY)
    placed = base.withColumn("__day", F.explode(F.array(own_day, own_day + 1))).withColumn(
        "__own", F.col("__day") == own_day
    )
    w = Window.partitionBy("city", "__day").orderBy("__s").rangeBetween(-(DAY - 1), 0)
    return (
        placed.select(
            "city", "minute", "__own",
            F.avg("temp").over(w).alias("avg_temp_24h"),
            F.count("temp").over(w).alias("n_obs_24h"),
        )
        .where("__own")
        .drop("__own")
    )


def hourly_fill(current: DataFrame) -> DataFrame:
    """One value per city and hour, carrying the last observation forward.

    Observations are first reduced to the latest per (city, hour); the
    each is then repeated until the hour before the city's next one.
    """
    per_hour = current.groupBy("city", utc_hour(F.col("minute")).alias("hour")).agg(
        F.max(F.struct("minute", "temp", "summary")).alias("obs")
    )
    one = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    held = per_hour.withColumn("until", F.coalesce(following - one, F.col("hour")))
    return held.select(
        "city", "obs", F.col("hour").alias("seen"), F.explode(F.sequence("hour", "until", one)).alias("hour")
    ).select(
        "city", "hour", F.col("obs.minute").alias("obs_minute"), F.col("obs.temp").alias("temp"),
        F.col("obs.summary").alias("summary"), (F.col("hour") > F.col("seen")).alias("filled"),
    )


def alerts_dedup(alerts: DataFrame) -> DataFrame:
    return (
        alerts.where(F.col("uri").isNotNull())
        .groupBy("city", "uri")
        .agg(
            F.min("minute").alias("first_seen"),
            F.max("minute").alias("last_seen"),
            F.countDistinct("minute").alias("n_forecasts"),
            F.max(F.struct("minute", (-F.col("alert_pos")).alias("np"), "title", "ts", "expires")).alias("r"),
        )
        .select("city", "uri", "r.title", "r.ts", "r.expires", "first_seen", "last_seen", "n_forecasts")
    )


def active_intervals(dedup: DataFrame) -> DataFrame:
    """Merge each city's overlapping or touching alert periods [ts, expires)."""
    iv = dedup.where(
        F.col("ts").isNotNull() & F.col("expires").isNotNull()
        & (F.col("expires") > epoch_timestamp(F.col("ts")))
    ).select("city", epoch_timestamp(F.col("ts")).alias("start"), F.col("expires").alias("end"))
    w = Window.partitionBy("city").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = iv.withColumn("__new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0))
    islands = islands.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("city", "__island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n_alerts")
    ).drop("__island")


def freshness(accepted: DataFrame) -> DataFrame:
    lag = whole_seconds(F.col("fetched_at")) - F.col("ts")
    return (
        accepted.where(F.col("ts").isNotNull())
        .groupBy("city", utc_day(F.col("fetched_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.min(lag).alias("min_lag_seconds"),
        )
    )


def weather_asof(rows: DataFrame, sites: DataFrame, current: DataFrame, window_minutes: int = 90) -> DataFrame:
    """Latest observation of the nearest city within ``window_minutes`` before each incident row.

    Nearest cities are found once per distinct incident position; the as-of
    lookup runs once per distinct (city, snapshot) and is joined back to the rows.
    """
    lon = F.col("location.coordinates")[0]
    lat = F.col("location.coordinates")[1]
    # The narrow point table is landed once: the nearest-site rounds, the
    # final union and the join back would otherwise each recompute the rows.
    base = (
        rows.where(lon.isNotNull() & lat.isNotNull())
        .select("region", "date", "cluster_pos", "incident_pos", lon.alias("lon"), lat.alias("lat"))
        .checkpoint()
    )
    near = nearest(base, sites).withColumnRenamed("name", "city")
    with_city = base.join(near, ["lon", "lat"])
    matched = latest_observations(with_city.select("city", "date"), current, window_minutes)
    return with_city.join(matched, ["city", "date"], "left").select(
        "region", "date", "cluster_pos", "incident_pos", "city", "distance_km",
        F.col("o.minute").alias("obs_minute"), F.col("o.temp").alias("temp"),
        F.col("o.summary").alias("summary"), F.col("o.precip_intensity").alias("precip_intensity"),
    )


def latest_observations(wanted: DataFrame, current: DataFrame, window_minutes: int = 90) -> DataFrame:
    """For each distinct (``city``, ``date``) the city's latest observation ``o`` within
    ``window_minutes`` before ``date``; pairs without one are left out.

    Dates and observations of a city and day are put in one order, in which the latest
    observation is carried along, so they are never paired with each other.  An
    observation shortly before midnight also counts for the next day.
    """
    span = window_minutes * 60
    asked = wanted.where(F.col("city").isNotNull()).distinct().select(
        "city", F.col("date").alias("at"), F.floor(F.unix_seconds("date") / DAY).alias("day"), F.lit(True).alias("asked")
    )
    seconds = F.unix_seconds("minute")
    seen = current.select(
        "city", F.col("minute").alias("at"),
        F.explode(F.sequence(F.floor(seconds / DAY), F.floor((seconds + span) / DAY))).alias("day"),
        F.struct("minute", "temp", "summary", "precip_intensity", "precip_type").alias("o"),
    )
    so_far = Window.partitionBy("city", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        asked.unionByName(seen, allowMissingColumns=True)
        .select("city", F.col("at").alias("date"), "asked", F.max("o").over(so_far).alias("o"))
        .where(F.col("asked") & (F.col("o.minute") >= F.col("date") - F.expr(f"INTERVAL {window_minutes} MINUTES")))
        .select("city", "date", "o")
    )


def under_rain(rows: DataFrame, kept: DataFrame, current: DataFrame, cities: DataFrame, boxes: DataFrame) -> DataFrame:
    inside = (
        points_in_boxes(cities.select(F.col("city_name").alias("city"), "lon", "lat").distinct(), boxes)
        .select("region", "city")
        .distinct()
    )
    hours = kept.select("region", utc_hour(F.col("snapshot")).alias("hour")).distinct()
    incidents = rows.groupBy("region", utc_hour(F.col("date")).alias("hour")).agg(
        F.countDistinct("incedent_id").alias("n_incidents")
    )
    obs = (
        current.select("city", utc_hour(F.col("minute")).alias("hour"), "precip_intensity")
        .join(inside, "city")
        .groupBy("region", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.max(F.coalesce(F.col("precip_intensity") > 0, F.lit(False))).alias("any_rain"),
        )
    )
    z = F.lit(0).cast("bigint")
    n_obs = F.coalesce(F.col("n_obs"), z)
    return (
        hours.join(incidents, ["region", "hour"], "left")
        .join(obs, ["region", "hour"], "left")
        .select(
            "region", "hour", F.coalesce("n_incidents", z).alias("n_incidents"), n_obs.alias("n_obs"),
            F.when(n_obs > 0, F.col("any_rain")).alias("rain"),
        )
    )
