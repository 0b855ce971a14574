"""Streams derived from the envelope feeds.

* envelope dedup: built-in streaming deduplication on (feed, envelope_id)
  into an append-only file sink (exactly-once through the checkpoint).
* first sightings and alert dedup: streaming aggregations whose updated keys
  are appended to a table; the aggregates (a minimum over an ordered struct)
  do not depend on arrival order, and readers take the minimum again.
* category windows and road sessions: recomputed, per micro-batch, only for
  the windows or roads whose kept snapshots changed, so late responses update
  them.  Roads have a narrow table of their own events; no text is read again.
* delay surges: each snapshot's total delay goes to a narrow table; readers take the
  newest total of each and find the surges, so late responses correct them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions import json as J
from roadfeed.functions.time import utc_day, utc_floor
from roadfeed.operators import incidents as I
from roadfeed.operators import weather as W
from roadfeed.operators.roads import delay_surges
from roadfeed.session import run_folder, written
from roadfeed.sinks import changes
from roadfeed.sources import tables
from roadfeed.streaming.incidents import KEYS, ORDER, envelope_stream, rows_of, run_incident_stream

LANDED_ONCE_SCHEMA = "feed string, envelope_id bigint, target string, fetched_at timestamp, status int"
WINDOW_SECONDS = 15 * 60
SESSION_GAP_SECONDS = 30 * 60


def _start(query_writer, once: bool = True):
    q = query_writer.trigger(availableNow=True).start() if once else query_writer.start()
    if once:
        q.awaitTermination()
    return q


# ----------------------------------------------------------- envelope dedup


def dedup_envelopes(spark: SparkSession, incident_source: str, forecast_source: str, work: str, once: bool = True):
    """Start (or resume) the stream passing each envelope id of both feeds once."""
    inc = envelope_stream(spark, incident_source, tables.INCIDENT_ENVELOPE_SCHEMA).select(
        F.lit("incident").alias("feed"), "envelope_id", F.col("region").alias("target"), "fetched_at", "status"
    )
    fc = envelope_stream(spark, forecast_source, tables.FORECAST_ENVELOPE_SCHEMA).select(
        F.lit("forecast").alias("feed"), "envelope_id", F.col("city").alias("target"), "fetched_at", "status"
    )
    deduped = inc.unionByName(fc).dropDuplicates(["feed", "envelope_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", f"{work}/envelopes")
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
    )
    return _start(writer, once)


def stream_envelope_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One streamed run of envelope deduplication; returns the deduplicated envelopes."""
    work = run_folder(spark, "envelope_dedup")
    dedup_envelopes(
        spark, tables.table_path(root, "incident_envelopes"), tables.table_path(root, "forecast_envelopes"), work
    )
    return spark.read.schema(LANDED_ONCE_SCHEMA).parquet(f"{work}/envelopes")  # without any envelope there is no file


# ---------------------------------------------------- keyed minimum streams


def _append_batches(path: str, keys: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        changes.append(batch, path, changes.bucket(keys))

    return handle


def first_sightings(spark: SparkSession, source: str, work: str, once: bool = True):
    """Start (or resume) the stream recording each incident's first sighting."""
    parsed = I.parse_incidents(envelope_stream(spark, source, tables.INCIDENT_ENVELOPE_SCHEMA))
    # Rejected envelopes contribute no clusters (no filter below the explode).
    flat = I.incidents(parsed.withColumn("clusters", F.when(F.col("accepted"), F.col("clusters")))).select(
        "region", "envelope_id", "snapshot",
        J.text(I.field(F.col("inc"), "id")).alias("incident_id"),
    ).where(F.col("incident_id").isNotNull())
    agg = flat.groupBy("region", "incident_id").agg(
        F.min(F.struct("snapshot", (-F.col("envelope_id")).alias("neg_id"))).alias("m")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_append_batches(f"{work}/first_seen", ["region", "incident_id"]))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    return _start(writer, once)


def stream_new_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One streamed run of first sightings; returns one row per incident."""
    work = run_folder(spark, "new_incidents")
    first_sightings(spark, tables.table_path(root, "incident_envelopes"), work)
    seen = changes.read(spark, f"{work}/first_seen")
    if seen is None:
        return spark.createDataFrame([], "region string, incident_id string, first_seen timestamp, first_envelope_id bigint")
    return seen.groupBy("region", "incident_id").agg(F.min("m").alias("m")).select(
        "region", "incident_id", F.col("m.snapshot").alias("first_seen"), (-F.col("m.neg_id")).alias("first_envelope_id")
    )


def first_alerts(spark: SparkSession, source: str, work: str, once: bool = True):
    """Start (or resume) the stream recording each city's alerts once."""
    parsed = W.parse_forecasts(envelope_stream(spark, source, tables.FORECAST_ENVELOPE_SCHEMA))
    ok = F.col("accepted") & F.col("ts").isNotNull()
    alerts = W.alerts(parsed.withColumn("v", F.when(ok, F.col("v")))).where(F.col("uri").isNotNull())
    agg = alerts.groupBy("city", "uri").agg(
        F.min(F.struct("minute", "envelope_id", "alert_pos", "title", "expires")).alias("m")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_append_batches(f"{work}/alerts", ["city", "uri"]))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    return _start(writer, once)


def stream_alert_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One streamed run of alert deduplication; returns one row per city and alert."""
    work = run_folder(spark, "alert_dedup")
    first_alerts(spark, tables.table_path(root, "forecast_envelopes"), work)
    seen = changes.read(spark, f"{work}/alerts")
    if seen is None:
        return spark.createDataFrame([], "city string, uri string, title string, expires timestamp, first_seen timestamp")
    return seen.groupBy("city", "uri").agg(F.min("m").alias("m")).select(
        "city", "uri", "m.title", "m.expires", F.col("m.minute").alias("first_seen")
    )


# ------------------------------------------- outputs over kept snapshots


def category_windows_for(rows: DataFrame) -> DataFrame:
    """Distinct incidents per 15-minute window and category of the given rows."""
    return (
        rows.withColumn("window_start", utc_floor(F.col("date"), WINDOW_SECONDS))
        .groupBy("window_start", "category")
        .agg(F.countDistinct("region", "incedent_id").alias("n_incidents"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_end"),
            "category",
            "n_incidents",
        )
    )


def category_window_updater(out_path: str):
    """Recompute the windows whose kept snapshots changed."""

    def update(spark: SparkSession, winners: DataFrame, replaced: DataFrame | None, state_path: str) -> None:
        start = utc_floor(F.col("snapshot"), WINDOW_SECONDS).alias("window_start")
        windows = winners.select(start).distinct()
        kept = winners.select(*KEYS, *ORDER, "rows")
        stored = changes.read(spark, state_path, winners, F.col("day"))
        if stored is not None:
            near = stored.select(*kept.columns, start).join(windows, "window_start", "left_semi").drop("window_start")
            kept = changes.newest(near.unionByName(kept), KEYS, ORDER)
        changes.replace_groups(category_windows_for(rows_of(kept)), windows, ["window_start"], out_path)

    return update


def stream_category_windows(spark: SparkSession, root: str) -> DataFrame:
    """One streamed run of category windows; returns the windows."""
    work = run_folder(spark, "category_windows")
    run_incident_stream(
        spark, tables.table_path(root, "incident_envelopes"), work, f"{work}/objects",
        on_change=category_window_updater(f"{work}/windows"),
    )
    windows = changes.groups(spark, f"{work}/windows", ["window_start"])
    if windows is None:
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, category string, n_incidents bigint"
        )
    return windows


def sessions_for(rows: DataFrame) -> DataFrame:
    """Congestion sessions per road: events are distinct (road, date) with
    delay > 0; a gap over 30 minutes starts a new session."""
    events = (
        rows.where(F.col("road").isNotNull() & (F.col("delay") > 0))
        .groupBy("road", "date")
        .agg(F.max("delay").alias("max_delay"))
    )
    w = Window.partitionBy("road").orderBy("date")
    gap = F.unix_seconds("date") - F.unix_seconds(F.lag("date").over(w))
    marked = events.withColumn("__new", F.when(gap.isNull() | (gap > SESSION_GAP_SECONDS), 1).otherwise(0))
    marked = marked.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("road", "__sid").agg(
        F.min("date").alias("session_start"),
        F.max("date").alias("session_end"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max("max_delay").alias("max_delay"),
    ).drop("__sid")


EVENT_KEYS = ["road", "region", "date"]


def _delays(snapshots: DataFrame) -> DataFrame:
    """The worst delay of each road in each snapshot."""
    rows = snapshots.select(*ORDER, F.explode("rows").alias("r")).select(*ORDER, "r.road", "r.region", "r.date", "r.delay")
    delayed = rows.where(F.col("road").isNotNull() & (F.col("delay") > 0))
    return delayed.groupBy(*EVENT_KEYS, *ORDER).agg(F.max("delay").alias("delay"))


def road_session_updater(events_path: str, out_path: str):
    """Recompute the sessions of every road whose events changed.

    The delays of each road lie in a table of their own, in parts by road, so a batch
    reads the parts of its roads and never a snapshot.  A road that a newer response no
    longer lists gets an event without delay there.
    """

    def update(spark: SparkSession, winners: DataFrame, replaced: DataFrame | None, state_path: str) -> None:
        events, road = _delays(winners), changes.bucket(["road"])
        if replaced is not None:
            newer = winners.select("region", F.col("snapshot").alias("date"), *ORDER)
            gone = _delays(replaced).select(*EVENT_KEYS).join(newer, ["region", "date"])
            gone = gone.join(events.select(*EVENT_KEYS), EVENT_KEYS, "left_anti")
            events = events.unionByName(gone.withColumn("delay", F.lit(None).cast("bigint")), allowMissingColumns=True)
        events = written(events, "road_events")
        changes.append(events, events_path, road)
        roads, known = events.select("road").distinct(), changes.read(spark, events_path, events, road)
        if known is None:  # no road was ever delayed
            return
        theirs = changes.newest(known.join(roads, "road", "left_semi"), EVENT_KEYS, ORDER)
        changes.replace_groups(sessions_for(theirs), roads, ["road"], out_path)

    return update


def stream_road_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One streamed run of road congestion sessions; returns the sessions."""
    work = run_folder(spark, "road_sessions")
    run_incident_stream(
        spark, tables.table_path(root, "incident_envelopes"), work, f"{work}/objects",
        on_change=road_session_updater(f"{work}/road_events", f"{work}/sessions"),
    )
    sessions = changes.groups(spark, f"{work}/sessions", ["road"])
    if sessions is None:
        return spark.createDataFrame(
            [], "road string, session_start timestamp, session_end timestamp, n_snapshots bigint, max_delay bigint"
        )
    return sessions


def delay_total_updater(path: str):
    """Add the total delay of every snapshot that changed."""

    def update(spark: SparkSession, winners: DataFrame, replaced: DataFrame | None, state_path: str) -> None:
        total = F.aggregate("rows", F.lit(0).cast("bigint"), lambda a, r: a + F.coalesce(r["delay"], F.lit(0)))
        totals = winners.select("region", F.col("snapshot").alias("date"), *ORDER, total.alias("total"))
        changes.append(totals, path, utc_day(F.col("date")))

    return update


def current_surges(spark: SparkSession, path: str, factor: float = 2.0, window_days: int = 7) -> DataFrame:
    """The surges in the totals that :func:`delay_total_updater` keeps at ``path``."""
    totals = changes.read(spark, path)
    if totals is None:
        totals = spark.createDataFrame([], "region string, date timestamp, fetched_at timestamp, envelope_id bigint, total bigint")
    return delay_surges(changes.newest(totals, ["region", "date"], ORDER), factor, window_days)


def stream_delay_surges(spark: SparkSession, root: str) -> DataFrame:
    """One streamed run of total delays; returns the surges."""
    work = run_folder(spark, "delay_surges")
    run_incident_stream(
        spark, tables.table_path(root, "incident_envelopes"), work, f"{work}/objects",
        on_change=delay_total_updater(f"{work}/delay_totals"),
    )
    return current_surges(spark, f"{work}/delay_totals")
