"""Keyed tables merged batch by batch.

Each table stores, per key, values that combine with a commutative,
idempotent reduction (min, max, max of an ordered struct), so merging
batches in any order -- or merging the same batch twice -- gives the same
table as one merge of everything.  A merge appends its batch's values and
reads nothing but the parts its keys fall in (see :mod:`roadfeed.sinks.changes`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.functions.time import utc_day
from roadfeed.operators import incident_analytics as A
from roadfeed.operators import incidents as I
from roadfeed.session import written
from roadfeed.sinks import changes


def _last(*fields: str) -> Column:
    return F.struct(
        F.col("date"), (-F.col("cluster_pos")).alias("ncp"), (-F.col("incident_pos")).alias("nip"),
        *[F.col(f) for f in fields],
    )


INCIDENT_KEYS = ["region", "incedent_id"]


def _sightings(rows: DataFrame, first: Column, last: Column, values: Column) -> DataFrame:
    return rows.groupBy(*INCIDENT_KEYS).agg(
        F.min(first).alias("first_seen"), F.max(last).alias("last_seen"), F.max(values).alias("last")
    )


def merge_incidents(spark: SparkSession, rows: DataFrame, kept: DataFrame, table: str) -> None:
    """Merge a batch of kept snapshots (``kept``) and their rows into the
    incident table at ``table`` (two parts: incidents and the regions' snapshots)."""
    batch = _sightings(
        rows.where(F.col("incedent_id").isNotNull()), F.col("date"), F.col("date"), _last("category", "magnitude", "delay")
    )
    changes.append(batch, f"{table}/incidents", changes.bucket(INCIDENT_KEYS))
    changes.append(kept.select("region", "snapshot").distinct(), f"{table}/snapshots", utc_day(F.col("snapshot")))


def incident_table(spark: SparkSession, table: str) -> DataFrame:
    """The incident table: state 'active' when the incident is in its region's
    latest snapshot, else 'cleared' at the region's next snapshot after it."""
    seen, snaps = changes.read(spark, f"{table}/incidents"), changes.read(spark, f"{table}/snapshots")
    if seen is None:
        return spark.createDataFrame(
            [], "region string, incedent_id string, state string, first_seen timestamp, last_seen timestamp, "
            "cleared_at timestamp, category string, magnitude string, delay bigint"
        )
    w = Window.partitionBy("region").orderBy("snapshot")
    nxt = snaps.distinct().select(
        "region", F.col("snapshot").alias("last_seen"), F.lead("snapshot").over(w).alias("cleared_at")
    )
    inc = _sightings(seen, F.col("first_seen"), F.col("last_seen"), F.col("last"))
    return inc.join(nxt, ["region", "last_seen"], "left").select(
        "region",
        "incedent_id",
        F.when(F.col("cleared_at").isNull(), F.lit("active")).otherwise(F.lit("cleared")).alias("state"),
        "first_seen",
        "last_seen",
        "cleared_at",
        "last.category",
        "last.magnitude",
        "last.delay",
    )


LATEST_FIELDS = ["minute", "ts", "summary", "temp", "wind_speed", "precip_intensity"]
LATEST_SCHEMA = (
    "city string, minute timestamp, ts bigint, summary string, temp double, wind_speed double, precip_intensity double"
)


def merge_latest_weather(spark: SparkSession, current: DataFrame, table: str) -> None:
    """Keep per city the observation with the greatest minute; older
    observations arriving later never overwrite a newer one."""
    batch = current.groupBy("city").agg(F.max(F.struct(*LATEST_FIELDS)).alias("r"))
    changes.append(batch, table, changes.bucket(["city"]))


def latest_weather_table(spark: SparkSession, table: str) -> DataFrame:
    rows = changes.read(spark, table)
    if rows is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return rows.groupBy("city").agg(F.max("r").alias("r")).select("city", *[F.col(f"r.{c}").alias(c) for c in LATEST_FIELDS])


HISTORY_ATTRS = ["category", "magnitude", "description", "road"]
HISTORY_SCHEMA = (
    "region string, incedent_id string, valid_from timestamp, valid_to timestamp, category string, magnitude string, "
    "description string, road string"
)
SNAPSHOT_KEYS = ["region", "date"]
RESPONSE_ORDER = ["fetched_at", "envelope_id"]


def merge_history(spark: SparkSession, entries: DataFrame, table: str) -> None:
    """Merge a batch of snapshot entries (see ``operators.incidents``) into the history at ``table``.

    The table keeps what each (region, snapshot) held by its newest response, and the
    versions of each incident, both in parts by region.  A batch appends its snapshots and
    recomputes the versions of exactly the incidents that it can affect: those it lists,
    those of the responses it replaces, and those last seen in the snapshot before one of
    its own, which may clear them earlier.  Batches of any order give the history of one
    merge of everything; merging a batch again changes nothing.
    """
    points_path, region = f"{table}/points", changes.bucket(["region"])
    points = A.one_per_snapshot(entries).groupBy(*SNAPSHOT_KEYS).agg(
        F.collect_list(F.struct("incedent_id", *HISTORY_ATTRS)).alias("incidents")
    )
    responses = entries.select(*SNAPSHOT_KEYS, *RESPONSE_ORDER).distinct()
    batch = written(responses.join(points, SNAPSHOT_KEYS, "left"), "history_batch")
    earlier = changes.read(spark, points_path, batch, region)
    changes.append(batch, points_path, region)
    regions = batch.select("region").distinct()
    kept = written(
        changes.newest(changes.read(spark, points_path, batch, region).join(regions, "region", "left_semi"), SNAPSHOT_KEYS, RESPONSE_ORDER),
        "history_points",
    )
    sequence = A.snapshot_sequence(kept.select("region", F.col("date").alias("snapshot")))
    mine = batch.select(*SNAPSHOT_KEYS)
    before = sequence.join(mine, SNAPSHOT_KEYS, "left_semi").select("region", F.col("prev_date").alias("date"))
    listed = kept.join(mine.union(before).distinct(), SNAPSHOT_KEYS, "left_semi").select("region", "incidents")
    listed = listed.unionByName(batch.select("region", "incidents"))
    if earlier is not None:
        listed = listed.unionByName(earlier.join(mine, SNAPSHOT_KEYS, "left_semi").select("region", "incidents"))
    touched = written(listed.select("region", F.explode("incidents.incedent_id").alias("incedent_id")).distinct(), "history_touched")

    theirs = kept.select(*SNAPSHOT_KEYS, F.inline("incidents")).join(touched, INCIDENT_KEYS, "left_semi").withColumns(
        {"cluster_pos": F.lit(0), "incident_pos": F.lit(0)}
    )
    clearing = theirs.groupBy(*INCIDENT_KEYS).agg(F.max("date").alias("date")).join(
        sequence.select(*SNAPSHOT_KEYS, F.col("next_date").alias("cleared_at")), SNAPSHOT_KEYS, "left"
    )
    changes.replace_groups(A.history_versions(theirs, clearing), touched, INCIDENT_KEYS, f"{table}/versions", region)


def history_table(spark: SparkSession, table: str) -> DataFrame:
    found = changes.groups(spark, f"{table}/versions", INCIDENT_KEYS)
    return spark.createDataFrame([], HISTORY_SCHEMA) if found is None else found


def merge_history_responses(spark: SparkSession, envelopes: DataFrame, table: str) -> None:
    """Merge landed incident envelopes, in batches of any order, into the history at ``table``."""
    kept = I.kept_envelopes(I.parse_incidents(envelopes))
    merge_history(spark, written(I.snapshot_entries(kept), "history_entries"), table)
