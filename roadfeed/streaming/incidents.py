"""Streaming incident job: envelopes as they land, to snapshot objects and rows.

``readStream`` over the landed envelope files feeds ``foreachBatch``; each
micro-batch validates its envelopes, quarantines rejects, and merges the
batch's best response per (region, snapshot minute) into the kept-snapshot table (see :mod:`roadfeed.sinks.changes`).  Only keys whose winner
changed get their object rewritten, so a late response replaces an object
exactly when it is the latest by (fetched_at, envelope_id).  Progress lives
in the query checkpoint; after a stop, the next run resumes where it left
off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.text import incident_object_key
from roadfeed.functions.time import utc_day
from roadfeed.operators import envelopes as E
from roadfeed.operators import incidents as I
from roadfeed.session import run_folder, work_root, written
from roadfeed.sinks import changes, objects, render
from roadfeed.sinks.tables import is_file
from roadfeed.sources.tables import INCIDENT_ENVELOPE_SCHEMA, table_path

KEYS = ["region", "snapshot"]
ORDER = ["fetched_at", "envelope_id"]


def envelope_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed envelope files.  ``source`` is a folder the landing job
    appends files to, whatever its name, or a single table file (read as one batch)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, source):  # a stream reads folders only
        parent, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent).option("pathGlobFilter", name)
        source = parent
    return reader.parquet(source)


def snapshot_candidates(parsed: DataFrame) -> DataFrame:
    """The batch's best accepted response per key, with its rows and object content."""
    kept = I.kept_envelopes(parsed)
    keys = ["region", "snapshot"]
    return (
        kept.select("region", "snapshot", "fetched_at")
        .join(render.incident_snapshot_records(kept), keys)
        .join(render.incident_csv_objects(kept), keys)
        .select(
            "region",
            "snapshot",
            utc_day(F.col("snapshot")).alias("day"),
            "fetched_at",
            "envelope_id",
            "rows",
            incident_object_key(F.col("region"), F.col("snapshot")).alias("object_key"),
            "content",
            "n_rows",
        )
    )


def beating(spark: SparkSession, candidates: DataFrame, keys: list[str], path: str) -> tuple[DataFrame, DataFrame | None]:
    """The candidates that are newer than what the table at ``path`` holds for their key,
    and the stored rows that they replace (None before the first change)."""
    stored = changes.read(spark, path, candidates, F.col("day"))
    if stored is None:
        return candidates, None
    stored = written(changes.newest(stored.join(candidates.select(*keys), keys, "left_semi"), keys, ORDER), "stored")
    held = stored.select(*keys, F.struct(*ORDER).alias("held"))
    newer = F.col("held").isNull() | (F.struct(*ORDER) > F.col("held"))
    winners = written(candidates.join(held, keys, "left").where(newer).drop("held"), "winners")
    return winners, stored.join(winners.select(*keys), keys, "left_semi")


def keep_rejects(parsed: DataFrame, feed: str, target: str, path: str) -> None:
    """Add the batch's rejected envelopes; a repeated batch adds equal rows again."""
    rejected = parsed.select(
        "envelope_id", target, "fetched_at", "status", "reason", E.redacted_error(feed, F.col("error")).alias("error")
    ).dropDuplicates(["envelope_id"]).where(F.col("reason").isNotNull())
    changes.append(rejected, path, utc_day(F.col("fetched_at")))


class IncidentSnapshotSink:
    """``foreachBatch`` handler keeping objects and the kept-snapshot table current.

    ``on_change(spark, winners, replaced, state_path)`` updates what depends on the kept
    snapshots.  The table changes last, so a batch stopped before that is done in full
    when it is repeated.
    """

    def __init__(self, out_root: str, state_path: str, rejects_path: str, on_change=None):
        self.out_root = out_root
        self.state_path = state_path
        self.rejects_path = rejects_path
        self.on_change = on_change

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = I.parse_incidents(batch)
        keep_rejects(parsed, E.INCIDENT, "region", self.rejects_path)
        candidates = written(snapshot_candidates(parsed), "candidates")
        winners, replaced = beating(spark, candidates, KEYS, self.state_path)
        objects.export(
            winners.select("region", "snapshot", "object_key", "content"), self.out_root, run_folder(spark, "stream_report")
        )
        winners = winners.drop("object_key", "content")
        if self.on_change is not None:
            self.on_change(spark, winners, replaced, self.state_path)
        changes.append(winners, self.state_path, F.col("day"))


def kept_rows(spark: SparkSession, state_path: str) -> DataFrame:
    """Published incident rows of the newest response of each key."""
    kept = changes.read(spark, state_path)
    if kept is None:  # nothing was accepted yet
        kept = snapshot_candidates(I.parse_incidents(spark.createDataFrame([], INCIDENT_ENVELOPE_SCHEMA)))
    return rows_of(changes.newest(kept.select(*KEYS, *ORDER, "rows"), KEYS, ORDER))


def rows_of(state_table: DataFrame) -> DataFrame:
    """Published incident rows of a kept-snapshot table."""
    return state_table.select(F.explode("rows").alias("r")).select("r.*")


def run_incident_stream(
    spark: SparkSession,
    source: str,
    work: str,
    out_root: str,
    files_per_trigger: int | None = None,
    once: bool = True,
    on_change=None,
):
    """Start (or resume) the stream.  ``once`` processes everything available
    and stops; otherwise micro-batches run every five minutes."""
    work_root(spark)
    stream = envelope_stream(spark, source, INCIDENT_ENVELOPE_SCHEMA, files_per_trigger)
    sink = IncidentSnapshotSink(out_root, f"{work}/kept_snapshots", f"{work}/rejects", on_change)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 minutes")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def incident_stream(spark: SparkSession, root: str) -> DataFrame:
    """One run over all landed incident envelopes; returns the published rows."""
    work = run_folder(spark, "incident_stream")
    run_incident_stream(spark, table_path(root, "incident_envelopes"), work, f"{work}/objects")
    return kept_rows(spark, f"{work}/kept_snapshots")
