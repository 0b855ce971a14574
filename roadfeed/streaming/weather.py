"""Streaming weather job: forecast envelopes as they land, to current and
alert objects and the kept-observation table.

Same design as :mod:`roadfeed.streaming.incidents`, keyed by (city,
observation minute).  The city list is a static table joined per batch for
the fan-out check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions.text import weather_object_key
from roadfeed.functions.time import utc_day
from roadfeed.operators import cities as C
from roadfeed.operators import envelopes as E
from roadfeed.operators import weather as W
from roadfeed.session import run_folder, work_root, written
from roadfeed.sinks import changes, objects, render
from roadfeed.sources import tables
from roadfeed.streaming.incidents import ORDER, beating, envelope_stream, keep_rejects

KEYS = ["city", "minute"]


def forecast_candidates(parsed: DataFrame) -> DataFrame:
    """The batch's best accepted forecast per (city, minute) with its objects' contents."""
    kept = W.kept_forecasts(parsed)
    cur = W.current(kept)
    lines = render.alert_lines(F.col("v"))
    fields = [c for c in cur.columns if c not in KEYS]
    return kept.select(
        "city", "minute", "fetched_at", "envelope_id", "v",
        utc_day(F.col("minute")).alias("day"),
    ).join(cur, KEYS).select(
        "city", "minute", "day", "fetched_at", "envelope_id",
        F.struct(*[F.col(c) for c in fields]).alias("current"),
        render.current_json(F.col("v"), J.integral(J.node(F.col("v"), "$.currently.time"))).alias("current_content"),
        (W.alert_count(F.col("v")) > 0).alias("has_alerts"),
        F.array_join(lines, "\n").alias("alerts_content"),
        F.size(lines).alias("n_alert_lines"),
    )


class WeatherSink:
    """``foreachBatch`` handler keeping current and alerts objects and the kept forecasts current.

    An alerts object whose key goes to a forecast without alerts is removed if this sink
    wrote it.  Objects of earlier runs are left to their owner: the kept forecasts say, in
    ``has_alerts``, which of them are out of date (see :func:`left_over_alerts`).
    """

    def __init__(self, out_root: str, state_path: str, rejects_path: str, cities: DataFrame | None):
        self.out_root = out_root
        self.state_path = state_path
        self.rejects_path = rejects_path
        self.cities = cities
        self.run = uuid.uuid4().hex

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = W.parse_forecasts(batch)
        keep_rejects(parsed, E.FORECAST, "city", self.rejects_path)
        if self.cities is not None:
            changes.append(C.fanout(parsed, self.cities), f"{self.state_path}_fanout", F.lit(batch_id))
        winners, replaced = beating(spark, written(forecast_candidates(parsed), "candidates"), KEYS, self.state_path)
        current = winners.select(
            "city", "minute", F.lit("current").alias("kind"), F.col("current_content").alias("content")
        )
        alerts = winners.where("has_alerts").select(
            "city", "minute", F.lit("alerts").alias("kind"), F.col("alerts_content").alias("content")
        )
        objs = current.unionByName(alerts).withColumn(
            "object_key", weather_object_key(F.col("city"), F.col("kind"), F.col("minute"))
        )
        objects.export(objs, self.out_root, run_folder(spark, "stream_report"))
        if replaced is not None:
            mine = replaced.where(F.col("has_alerts") & (F.col("run") == self.run)).select(*KEYS)
            stale = mine.join(winners.where(~F.col("has_alerts")).select(*KEYS), KEYS, "left_semi")
            key = weather_object_key(F.col("city"), F.lit("alerts"), F.col("minute")).alias("object_key")
            objects.remove_own(stale.select(key), self.out_root)
        kept = winners.select(*KEYS, "day", *ORDER, "current", "has_alerts", F.lit(self.run).alias("run"))
        changes.append(kept, self.state_path, F.col("day"))


def left_over_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """``city, minute, object_key`` of alerts objects that an earlier run wrote and a later forecast overruled."""
    kept = changes.read(spark, state_path)
    last = F.max_by(F.struct("has_alerts", "run"), F.struct(*ORDER)).alias("last")
    runs = F.collect_set(F.when(F.col("has_alerts"), F.col("run"))).alias("runs")
    stale = kept.groupBy(*KEYS).agg(last, runs).where(~F.col("last.has_alerts") & F.exists("runs", lambda r: r != F.col("last.run")))
    return stale.select(*KEYS, weather_object_key(F.col("city"), F.lit("alerts"), F.col("minute")).alias("object_key"))


def kept_current(spark: SparkSession, state_path: str) -> DataFrame:
    """Current observations of the newest forecast of each key."""
    kept = changes.read(spark, state_path)
    if kept is None:  # nothing was accepted yet
        kept = forecast_candidates(W.parse_forecasts(spark.createDataFrame([], tables.FORECAST_ENVELOPE_SCHEMA)))
    return current_of(changes.newest(kept.select(*KEYS, *ORDER, "current"), KEYS, ORDER))


def current_of(state_table: DataFrame) -> DataFrame:
    """Current observations of a kept-forecast state table."""
    return state_table.select("city", "minute", "current.*")


def run_weather_stream(
    spark: SparkSession, source: str, cities: DataFrame | None, work: str, out_root: str,
    files_per_trigger: int | None = None, once: bool = True,
):
    """Start (or resume) the weather stream; ``once`` processes everything available and stops."""
    work_root(spark)
    stream = envelope_stream(spark, source, tables.FORECAST_ENVELOPE_SCHEMA, files_per_trigger)
    sink = WeatherSink(out_root, f"{work}/kept_forecasts", f"{work}/rejects", cities)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 hour")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def weather_stream(spark: SparkSession, root: str) -> DataFrame:
    """One streamed run over all landed forecast envelopes; returns the current observations."""
    work = run_folder(spark, "weather_stream")
    run_weather_stream(
        spark, tables.table_path(root, "forecast_envelopes"), tables.cities(spark, root), work, f"{work}/objects"
    )
    return kept_current(spark, f"{work}/kept_forecasts")


def weather_alert_objects_cleanup(spark: SparkSession, root: str, out_root: str | None = None, batches: int = 3) -> DataFrame:
    """Write the weather objects batch by batch and remove each alerts object that a later
    forecast without alerts overrules; one row per key where that can happen.

    A batch holds the envelope ids with one remainder, so forecasts of one key are spread
    over the batches.  However they are spread, the same objects are left.
    """
    work = run_folder(spark, "alert_cleanup")
    forecasts = tables.forecast_envelopes(spark, root)
    sink = WeatherSink(out_root or f"{work}/objects", f"{work}/kept_forecasts", f"{work}/rejects", None)
    for batch in range(batches):
        sink(forecasts.where(F.pmod("envelope_id", F.lit(batches)) == batch), batch)
    return W.overruled_alerts(W.parse_forecasts(forecasts))
