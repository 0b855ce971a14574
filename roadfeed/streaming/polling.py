"""Both feeds polled on their schedules by one restartable stream.

The stream's source is the schedule itself: its offsets are poll times and its rows the
polls that are due.  Each micro-batch sends the requests of its polls from the executors,
lands the responses, and gives them to the sinks of the incident and weather streams.
After a stop the checkpoint names the first poll not done yet; requests whose responses
were landed before the stop are not sent again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from roadfeed.functions.time import utc_day
from roadfeed.operators import incidents as I
from roadfeed.operators import weather as W
from roadfeed.plans.cities import request_columns
from roadfeed.plans.fetching import FORECAST_KEY, INCIDENT_KEY, request_report
from roadfeed.session import run_folder, work_root
from roadfeed.sinks import changes
from roadfeed.sources import fetch, tables
from roadfeed.streaming.incidents import IncidentSnapshotSink
from roadfeed.streaming.weather import WeatherSink

MINUTES = 5  # between polls of the incident feed; the forecast feed is polled on the hour
FIRST, END = "2026-11-02T00:00:00", "2026-11-03T00:00:00"
FEEDS = {  # feed: its key's name, its envelopes' columns
    "incident": (INCIDENT_KEY, tables.INCIDENT_ENVELOPE_SCHEMA),
    "forecast": (FORECAST_KEY, tables.FORECAST_ENVELOPE_SCHEMA),
}


class _DuePolls(SimpleDataSourceStreamReader):
    def __init__(self, options):
        read = lambda name: datetime.fromisoformat(options[name]).replace(tzinfo=timezone.utc)
        self.first, self.end = read("first"), read("end")

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def _at(self, poll: int) -> datetime:
        return self.first + timedelta(minutes=MINUTES * poll)

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        until = min(self.end, datetime.now(timezone.utc) + timedelta(microseconds=1))
        due = max(start["polls"], -((self.first - until) // timedelta(minutes=MINUTES)))
        return self.readBetweenOffsets(start, {"polls": due}), {"polls": due}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(self._at(poll),) for poll in range(start["polls"], end["polls"])])


class PollSchedule(DataSource):
    """Poll times from ``first`` (inclusive) to ``end`` (exclusive), as they become due."""

    @classmethod
    def name(cls) -> str:
        return "poll_schedule"

    def schema(self) -> str:
        return "poll_at timestamp"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _DuePolls(self.options)


class PollingSink:
    """``foreachBatch`` handler that polls the feeds at the times of each batch."""

    def __init__(self, requests: DataFrame, work: str, out_root: str, transport: Callable[[], fetch.Transport] | None, **options):
        self.requests, self.work, self.transport, self.options = requests, work, transport, options
        self.sinks = {
            "incident": IncidentSnapshotSink(out_root, f"{work}/kept_snapshots", f"{work}/rejects/incident"),
            "forecast": WeatherSink(out_root, f"{work}/kept_forecasts", f"{work}/rejects/forecast", None),
        }

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = [row.poll_at for row in batch.collect()]  # poll times only
        fetch.require_keys(spark, [key for key, _ in FEEDS.values()], self.transport)
        for feed, (key, columns) in FEEDS.items():
            polls = [t for t in times if feed == "incident" or t.minute == 0]
            if not polls:
                continue
            landing, day = f"{self.work}/landing/{feed}", utc_day(F.col("poll_at"))
            due = self.requests.where(F.col("feed") == feed).withColumn("poll_at", F.explode(F.array(*map(F.lit, polls))))
            landed = changes.read(spark, landing, due, day)
            unsent = due if landed is None else due.join(landed, ["poll_at", "path"], "left_anti")
            changes.append(fetch.fetch(unsent, feed, key, self.transport, **self.options), landing, day)
            landed = changes.read(spark, landing, due, day)
            if landed is not None:
                names = [c.split()[0] for c in columns.split(", ")]
                self.sinks[feed](landed.where(F.col("poll_at").isin(polls)).select(*names), batch_id)


def run_polling_stream(spark: SparkSession, root: str, work: str, out_root: str, first: str = FIRST, end: str = END,
                       transport: Callable[[], fetch.Transport] | None = None, once: bool = True, **options):
    """Start (or resume) polling; ``once`` does all polls that are due and stops."""
    work_root(spark)
    spark.dataSource.register(PollSchedule)
    polls = spark.readStream.format("poll_schedule").option("first", first).option("end", end).load()
    sink = PollingSink(request_columns(spark, root), work, out_root, transport, **options)
    writer = polls.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
    return query


def polled_requests(spark: SparkSession, work: str) -> DataFrame:
    """One row per poll and request: ``poll_at, feed, target, place, attempts, status, object_key``."""
    found = []
    for feed, parse in (("incident", I.parse_incidents), ("forecast", W.parse_forecasts)):
        landed = changes.read(spark, f"{work}/landing/{feed}")
        if landed is None:
            landed = spark.createDataFrame([], f"{FEEDS[feed][1]}, path string, attempts int, poll_at timestamp")
        found.append(request_report(parse(landed), feed, "poll_at").drop("envelope_id"))
    return found[0].unionByName(found[1])


def polling_stream(spark: SparkSession, root: str, first: str = FIRST, end: str = END,
                   transport: Callable[[], fetch.Transport] | None = None, **options) -> DataFrame:
    """Poll both feeds for a span of time in one streamed run; returns every request sent."""
    work = run_folder(spark, "polling_stream")
    run_polling_stream(spark, root, work, f"{work}/objects", first, end, transport, **options)
    return polled_requests(spark, work)
