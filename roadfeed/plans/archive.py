"""The earlier archive format: writing it for its readers, and importing existing archives.

Earlier objects differ from today's in three ways: incident locations are single-quoted
text, weather objects hold a reduced observation and no alerts, and weather objects are
named by the local time of one zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.text import incident_object_key, weather_object_key
from roadfeed.functions.time import epoch_timestamp
from roadfeed.operators import weather as W
from roadfeed.plans.exports import INCIDENT_CSV_SCHEMA
from roadfeed.plans.incidents import kept_incidents
from roadfeed.plans.weather import kept_forecasts
from roadfeed.session import run_folder
from roadfeed.sinks import changes, objects, render
from roadfeed.sinks.objects import contents, stored_keys
from roadfeed.sinks.tables import path_exists

ZONE = "America/New_York"
OBSERVATION_SCHEMA = "ts: bigint, location: string, summary: string, temp: double"
# A CSV record up to its line end; a quoted field may hold line breaks.
CSV_RECORD = r'((?:[^"\r\n]++|"[^"]*+(?:"|\z))*+)(?:\r\n|\r|\n|\z)'
CSV_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC", "multiLine": "true", "escape": '"'}
IMPORTED = ["feed", "object_key", "record_no", "observed_at", "longitude", "latitude", "label", "value"]


def original_archive_export(
    spark: SparkSession, root: str, out_root: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Write both feeds' objects in the earlier format; one report row per object.

    Weather names follow the clock of ``zone``.  When it is set back, two observations
    can share a name; the one fetched last is kept.
    """
    incidents = render.incident_csv_objects(kept_incidents(spark, root), compat=True).select(
        F.lit("incident").alias("feed"),
        incident_object_key(F.col("region"), F.col("snapshot")).alias("object_key"),
        "envelope_id", F.col("n_rows").alias("n_records"), "content",
    )
    named = kept_forecasts(spark, root).select(
        weather_object_key(F.col("city"), F.lit("current"), W.local_minute(F.col("ts"), zone)).alias("object_key"),
        F.struct(
            "fetched_at", "envelope_id",
            F.to_json(F.struct(*W.observation(compat=True)), render.JSON_OPTIONS).alias("content"),
        ).alias("o"),
    )
    forecasts = named.groupBy("object_key").agg(F.max("o").alias("o")).select(
        F.lit("forecast").alias("feed"), "object_key", "o.envelope_id",
        F.lit(1).cast("bigint").alias("n_records"), "o.content",
    )
    out_root = out_root or run_folder(spark, "archive")
    return objects.export(incidents.unionByName(forecasts), out_root, run_folder(spark, "archive_report")).drop("n_bytes")


def _coordinate(location: Column, place: int) -> Column:
    """One coordinate of a point written in either text form; null for ``None`` and ``null``."""
    return F.regexp_extract(location, r"\[\s*([^,\s]+)\s*,\s*([^\]\s]+)\s*\]", place).try_cast("double")


def _failing(value: Column, message: str) -> Column:
    return F.coalesce(value, F.raise_error(F.concat(F.lit(message), F.col("object_key"))))


def archive_records(spark: SparkSession, archive: str) -> tuple[DataFrame, DataFrame]:
    """``object_key, held`` of an archive's incident and weather objects; a malformed record fails the read.

    ``held`` has an object's records in order.  Tasks list and read the objects, as an
    archive has a small one for every response: far more files than a table should have.
    """
    if not path_exists(spark, archive):
        raise FileNotFoundError(archive)
    keys = stored_keys(spark, archive)

    def texts(pattern: str) -> DataFrame:
        # Dealt like the parts of the table, and in a given number, as few bytes of keys stand for many objects.
        found = keys.where(F.col("object_key").rlike(pattern))
        return contents(found.repartition(changes.BUCKETS, changes.bucket(["object_key"])), archive)

    lines = F.filter(F.regexp_extract_all("content", F.lit(CSV_RECORD), F.lit(1)), lambda x: x != "")
    headed = F.lower(F.replace(F.get("lines", F.lit(0)), F.lit('"'), F.lit(""))) == render.INCIDENT_HEADER.lower()
    below = _failing(F.when(headed, F.slice("lines", F.lit(2), F.size("lines"))), "other columns in ")
    rows = F.transform(below, lambda x: F.from_csv(x, INCIDENT_CSV_SCHEMA, CSV_OPTIONS))
    incidents = texts(r"^[^/]+/traffic/incident_details/[^/._][^/]*$").select("object_key", lines.alias("lines")).select(
        "object_key",
        F.transform(rows, lambda r, n: F.struct(
            F.lit("incident").alias("feed"), n.cast("int").alias("record_no"), r["date"].alias("observed_at"),
            _coordinate(r["location"], 1).alias("longitude"), _coordinate(r["location"], 2).alias("latitude"),
            r["category"].alias("label"), r["delay"].cast("double").alias("value"),
        )).alias("held"),
    )
    written_lines = F.filter(F.split("content", r"\r\n|\r|\n"), lambda x: F.trim(x) != "")
    found = F.flatten(F.transform(written_lines, lambda x: _failing(
        F.from_json(x, f"array<struct<{OBSERVATION_SCHEMA}>>", {"mode": "FAILFAST"}), "no record in ")))
    forecasts = texts(r"^traffic/weather/[^/]+/current/[^/._][^/]*$").select(
        "object_key",
        F.transform(found, lambda r, n: F.struct(
            F.lit("forecast").alias("feed"), n.cast("int").alias("record_no"), epoch_timestamp(r["ts"]).alias("observed_at"),
            _coordinate(r["location"], 2).alias("longitude"), _coordinate(r["location"], 1).alias("latitude"),
            r["summary"].alias("label"), r["temp"].alias("value"),
        )).alias("held"),
    )
    return incidents, forecasts


def import_archive(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Import an archive into ``table``/incidents and ``table``/weather and return both.

    Records replace those of the same object, so importing it again adds nothing.
    """
    out = []
    for name, records in zip(("incidents", "weather"), archive_records(spark, archive)):
        changes.replace_held(records, ["object_key"], f"{table}/{name}")
        found = changes.groups(spark, f"{table}/{name}", ["object_key"])
        out.append((records.select("object_key", F.inline("held")) if found is None else found).select(*IMPORTED))
    return out[0].unionByName(out[1])


def original_archive_import(spark: SparkSession, root: str) -> DataFrame:
    """Write an archive in the earlier format and import it from its objects alone."""
    archive = run_folder(spark, "archive")
    original_archive_export(spark, root, archive)
    return import_archive(spark, archive, run_folder(spark, "archive_tables"))
