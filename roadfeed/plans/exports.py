"""Jobs that write objects and tables: snapshot exports, backfills, the
warehouse load, day compaction and the bronze ingest.

Objects of a job go under a folder of the session's work root that is stable
for a given input folder, so rerunning a job replaces its objects in place.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.text import incident_object_key, weather_object_key
from roadfeed.operators import cities as C
from roadfeed.operators import envelopes as E
from roadfeed.operators import incidents as I
from roadfeed.operators import weather as W
from roadfeed.plans.incidents import rows_and_kept, snapshot_entries
from roadfeed.session import job_folder, run_folder, work_root
from roadfeed.sinks import merge, objects, render
from roadfeed.sinks.audit import audit
from roadfeed.sinks.tables import path_exists, quarantine, strict
from roadfeed.sources import tables

INCIDENT_CSV_SCHEMA = (
    "traffic_model_id string, incedent_id string, date timestamp, location string, category string, "
    "magnitude string, description string, estimated_end string, cause string, from_street string, "
    "to_street string, length bigint, delay bigint, road string"
)
INCIDENT_OBJECT_GLOB = "*/traffic/incident_details"

# Default window for the registered backfill and compaction runs.
DEFAULT_FROM = "2026-10-25T00:00:00"
DEFAULT_TO = "2026-10-26T00:00:00"
DEFAULT_DAY = "2026-10-25"


def _digest(root: str) -> str:
    return hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]


def objects_root(spark: SparkSession, root: str) -> str:
    """The stable object folder of a given input folder under the session's work root."""
    return job_folder(spark, f"objects/{_digest(root)}")


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def due_objects(incident_envelopes: DataFrame, forecast_envelopes: DataFrame) -> DataFrame:
    """``object_key, content`` of every object that the exports of both feeds write."""
    snapshots = incident_objects(I.kept_envelopes(I.parse_incidents(incident_envelopes)))
    forecasts = weather_objects(W.kept_forecasts(W.parse_forecasts(forecast_envelopes)))
    return snapshots.select("object_key", "content").unionByName(forecasts.select("object_key", "content"))


def archive_audit(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The objects at ``store`` that are missing, left over, unreadable or outdated by the landed responses."""
    return audit(due_objects(tables.incident_envelopes(spark, root), tables.forecast_envelopes(spark, root)), store)


# ------------------------------------------------------------------ incidents


def incident_objects(kept: DataFrame) -> DataFrame:
    """The name and content of each kept snapshot's object."""
    return render.incident_csv_objects(kept).select(
        "region",
        "snapshot",
        incident_object_key(F.col("region"), F.col("snapshot")).alias("object_key"),
        "content",
        "n_rows",
    )


def export_incident_snapshots(kept: DataFrame, out_root: str, report_path: str) -> DataFrame:
    """One gzip CSV object per kept snapshot, header-only when it holds no incidents."""
    return objects.export(incident_objects(kept), out_root, report_path).select("region", "snapshot", "object_key", "n_rows")


def incident_csv_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write one gzip CSV object per kept snapshot and return one report row per object."""
    kept = I.kept_envelopes(I.parse_incidents(tables.incident_envelopes(spark, root)))
    return export_incident_snapshots(
        kept, out_root or objects_root(spark, root), run_folder(spark, "incident_export_report")
    )


def incident_snapshot_job(
    spark: SparkSession, root: str, out_root: str | None = None, strict_mode: bool = False
) -> DataFrame:
    """The five-minute incident job over everything landed: validate, quarantine
    rejects, keep the last accepted response per (region, minute), write one
    CSV object per kept snapshot, and return the published rows."""
    out_root = out_root or objects_root(spark, root)
    work_root(spark)
    parsed = I.parse_incidents(tables.incident_envelopes(spark, root))
    if strict_mode:
        parsed = strict(parsed)
    quarantine(parsed, E.INCIDENT, "region", f"{out_root}/_rejects/incident")
    kept = I.kept_envelopes(parsed).checkpoint()
    export_incident_snapshots(kept, out_root, run_folder(spark, "incident_job_report"))
    return I.incident_rows(kept)


def incident_backfill(
    spark: SparkSession, root: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO,
    out_root: str | None = None,
) -> DataFrame:
    """Rewrite exactly the snapshot objects with snapshot in [start, end)."""
    kept = I.kept_envelopes(I.parse_incidents(tables.incident_envelopes(spark, root)))
    in_range = kept.where((F.col("snapshot") >= F.lit(_ts(start))) & (F.col("snapshot") < F.lit(_ts(end))))
    rep = export_incident_snapshots(
        in_range, out_root or objects_root(spark, root), run_folder(spark, "incident_backfill_report")
    )
    return rep.select("region", "snapshot", "n_rows")


def text_objects(reader: DataFrameReader) -> DataFrameReader:
    """Settings for reading written objects: UTC, and a malformed record fails the read."""
    return (
        reader.option("mode", "FAILFAST")
        .option("timeZone", "UTC")
        # Object names hold colons, which the checksumming local filesystem
        # cannot open; these options only change how file:// paths are read.
        .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .option("fs.file.impl.disable.cache", "true")
    )


def read_incident_objects(spark: SparkSession, out_root: str, day: str | None = None) -> DataFrame:
    """Read written snapshot objects with the fixed schema, their region and object key."""
    reader = (
        text_objects(spark.read.schema(INCIDENT_CSV_SCHEMA))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
    )
    if day is not None:
        reader = reader.option("pathGlobFilter", f"{day}T*.csv.gz")
    df = reader.csv(f"{out_root.rstrip('/')}/{INCIDENT_OBJECT_GLOB}")
    region = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/traffic/incident_details/[^/]+$", 1)
    key = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+/traffic/incident_details/[^/]+)$", 1)
    return df.select(region.alias("region"), F.url_decode(key).alias("object_key"), *[F.col(c) for c in df.columns])


def warehouse_load(spark: SparkSession, out_root: str, table: str, location: str) -> tuple[DataFrame, int]:
    """Append every written snapshot object to a catalog table; returns the
    table and the number of rows appended."""
    df = read_incident_objects(spark, out_root).drop("object_key")
    obs = Observation("warehouse_load")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows_loaded"))
    observed.write.mode("append").option("path", location).saveAsTable(table)
    return spark.table(table), obs.get["rows_loaded"]


def _load_run(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    out_root = run_folder(spark, "warehouse_objects")
    files = incident_csv_export(spark, root, out_root).count()  # the report is written already
    name = f"incident_snapshots_{uuid.uuid4().hex[:12]}"
    table, rows = warehouse_load(spark, out_root, name, run_folder(spark, "warehouse_table"))
    return table, {"rows_loaded": rows, "files_loaded": files}


def incident_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot objects, load them into a fresh catalog table and return its rows."""
    table, _ = _load_run(spark, root)
    cols = ["region"] + [c.split()[0] for c in INCIDENT_CSV_SCHEMA.split(", ")]
    return table.select(*cols)


def load_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Write and load the snapshot objects, and report rows appended and objects read."""
    _, report = _load_run(spark, root)
    return spark.createDataFrame([(report["rows_loaded"], report["files_loaded"])], "rows_loaded bigint, files_loaded bigint")


def snapshot_compaction(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Rewrite one day of snapshot objects as a columnar table partitioned by
    day and region; the whole day is replaced, also where a region has no rows now."""
    out_root = objects_root(spark, root)
    start = _ts(f"{day}T00:00:00")
    incident_backfill(spark, root, start.isoformat()[:19], (start + timedelta(days=1)).isoformat()[:19], out_root)
    columns = ["date", "incedent_id", "category", "magnitude", "location", "description", "delay", "length", "road"]
    rows = read_incident_objects(spark, out_root, day).select("region", *columns)
    path = f"{job_folder(spark, f'compacted/{_digest(root)}')}/day={day}"
    rows.write.mode("overwrite").partitionBy("region").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select("region", F.lit(day).cast("date").alias("day"), *columns)


# -------------------------------------------------------------------- weather


def weather_objects(kept: DataFrame) -> DataFrame:
    """The name and content of a current object per kept forecast, and of an alerts
    object (JSON Lines) for those that carry alerts."""
    current = kept.select(
        "city",
        F.lit("current").alias("kind"),
        "minute",
        render.current_json(F.col("v"), F.col("ts")).alias("content"),
        F.lit(1).alias("n_records"),
    )
    lines = render.alert_lines(F.col("v"))
    alerts = kept.where(W.alert_count(F.col("v")) > 0).select(
        "city",
        F.lit("alerts").alias("kind"),
        "minute",
        F.array_join(lines, "\n").alias("content"),
        F.size(lines).alias("n_records"),
    )
    return current.unionByName(alerts).withColumn(
        "object_key", weather_object_key(F.col("city"), F.col("kind"), F.col("minute"))
    )


def export_weather_objects(kept: DataFrame, out_root: str, report_path: str) -> DataFrame:
    """Write the objects of kept forecasts and return one report row per object."""
    rep = objects.export(weather_objects(kept), out_root, report_path)
    return rep.select("city", "kind", "minute", "object_key", F.col("n_records").cast("int").alias("n_records"))


def weather_json_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write current and alert objects for every kept forecast and return one report row per object."""
    kept = W.kept_forecasts(W.parse_forecasts(tables.forecast_envelopes(spark, root)))
    return export_weather_objects(
        kept, out_root or objects_root(spark, root), run_folder(spark, "weather_export_report")
    )


def weather_snapshot_job(
    spark: SparkSession, root: str, out_root: str | None = None, strict_mode: bool = False
) -> DataFrame:
    """The hourly weather job over everything landed: check each accepted
    response against the city it was requested for, quarantine rejects, keep
    the last forecast per (city, minute), write current and alert objects and
    return the current observations."""
    out_root = out_root or objects_root(spark, root)
    work_root(spark)
    parsed = W.parse_forecasts(tables.forecast_envelopes(spark, root))
    if strict_mode:
        parsed = strict(parsed)
    quarantine(parsed, E.FORECAST, "city", f"{out_root}/_rejects/forecast")
    C.fanout(parsed, tables.cities(spark, root)).write.mode("overwrite").parquet(
        f"{out_root}/_fanout"
    )
    kept = W.kept_forecasts(parsed).checkpoint()
    export_weather_objects(kept, out_root, run_folder(spark, "weather_job_report"))
    return W.current(kept)


def weather_backfill(
    spark: SparkSession, root: str, start: str = DEFAULT_FROM, end: str = DEFAULT_TO,
    out_root: str | None = None,
) -> DataFrame:
    """Rewrite exactly the weather objects whose minute lies in [start, end) and report them."""
    kept = W.kept_forecasts(W.parse_forecasts(tables.forecast_envelopes(spark, root)))
    in_range = kept.where((F.col("minute") >= F.lit(_ts(start))) & (F.col("minute") < F.lit(_ts(end))))
    rep = export_weather_objects(
        in_range, out_root or objects_root(spark, root), run_folder(spark, "weather_backfill_report")
    )
    return rep.select("city", "kind", "minute", "n_records")


# --------------------------------------------------------------------- bronze


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """One bronze row per feed and envelope id: target, fetch facts, acceptance, body size, redacted error."""
    inc = I.parse_incidents(tables.incident_envelopes(spark, root).withColumn("__bytes", F.octet_length("body")))
    fc = W.parse_forecasts(tables.forecast_envelopes(spark, root).withColumn("__bytes", F.octet_length("body")))

    def shape(df: DataFrame, feed: str, target: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"),
            "envelope_id",
            F.col(target).alias("target"),
            "fetched_at",
            "status",
            "accepted",
            F.col("__bytes").cast("bigint").alias("body_bytes"),
            E.redacted_error(feed, F.col("error")).alias("error"),
        ).dropDuplicates(["envelope_id"])

    return shape(inc, E.INCIDENT, "region").unionByName(shape(fc, E.FORECAST, "city"))


def ingest(spark: SparkSession, new_rows: DataFrame, table_path: str) -> DataFrame:
    """Append envelopes whose (feed, envelope_id) is not yet in the bronze table."""
    if path_exists(spark, table_path):
        existing = spark.read.parquet(table_path).select("feed", "envelope_id")
        new_rows = new_rows.join(existing, ["feed", "envelope_id"], "left_anti")
    new_rows.write.mode("append").partitionBy("feed").parquet(table_path)
    return spark.read.parquet(table_path)


def envelope_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append envelopes not yet in the bronze table of this input and return the table."""
    table_path = job_folder(spark, f"bronze/{_digest(root)}")
    out = ingest(spark, bronze_rows(spark, root), table_path)
    return out.select("feed", "envelope_id", "target", "fetched_at", "status", "accepted", "body_bytes", "error")


# --------------------------------------------------------------- keyed tables


def incident_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every kept snapshot into a fresh keyed incident table and return it."""
    table = run_folder(spark, "incident_table")
    rows, kept = rows_and_kept(spark, root)
    merge.merge_incidents(spark, rows, kept, table)
    return merge.incident_table(spark, table)


def weather_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every kept observation into a fresh latest-per-city table and return it."""
    table = run_folder(spark, "latest_weather")
    kept = W.kept_forecasts(W.parse_forecasts(tables.forecast_envelopes(spark, root)))
    merge.merge_latest_weather(spark, W.current(kept), table)
    return merge.latest_weather_table(spark, table)


def incident_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Merge every kept snapshot into a fresh version history and return the versions."""
    table = run_folder(spark, "incident_history")
    merge.merge_history(spark, snapshot_entries(spark, root), table)
    return merge.history_table(spark, table).select(
        "region", "incedent_id", "valid_from", "valid_to", "category", "magnitude", "description", "road"
    )


def incident_history_merge(spark: SparkSession, root: str, batches: tuple[int, ...] = (2, 0, 1)) -> DataFrame:
    """Merge all responses into a fresh version history, batch by batch, and return the versions.

    A batch holds the envelope ids with one remainder, so older snapshots keep arriving
    after newer ones; ``batches`` gives the remainders in their order.
    """
    table = run_folder(spark, "merged_history")
    envelopes = tables.incident_envelopes(spark, root)
    for remainder in batches:
        part = envelopes.where(F.pmod("envelope_id", F.lit(len(batches))) == remainder)
        merge.merge_history_responses(spark, part, table)
    return merge.history_table(spark, table).select(
        "region", "incedent_id", "valid_from", "valid_to", "category", "magnitude", "description", "road"
    )
