"""Keyed tables: batch order and replays do not change the result."""

from pyspark.sql import functions as F

from roadfeed.operators import incident_analytics as A
from roadfeed.plans import incidents as PI
from roadfeed.plans import weather as PW
from roadfeed.sinks import merge


def test_incident_table_order_independent(spark, medium, scratch):
    rows, kept = PI.rows_and_kept(spark, medium)
    cut = F.lit("2026-10-28").cast("timestamp")
    late_rows, late_kept = rows.where(F.col("date") >= cut), kept.where(F.col("snapshot") >= cut)
    early_rows, early_kept = rows.where(F.col("date") < cut), kept.where(F.col("snapshot") < cut)
    merge.merge_incidents(spark, late_rows, late_kept, scratch)
    merge.merge_incidents(spark, early_rows, early_kept, scratch)
    merge.merge_incidents(spark, late_rows, late_kept, scratch)
    got = merge.incident_table(spark, scratch).toPandas()
    exp = A.current_state(rows, kept).drop("last_estimated_end").toPandas()[list(got.columns)]
    key = ["region", "incedent_id"]
    assert got.sort_values(key).reset_index(drop=True).equals(exp.sort_values(key).reset_index(drop=True))


def test_latest_weather_never_goes_back(spark, medium, scratch):
    cur = PW.weather_current(spark, medium)
    cut = F.lit("2026-10-30").cast("timestamp")
    merge.merge_latest_weather(spark, cur.where(F.col("minute") >= cut), scratch)
    merge.merge_latest_weather(spark, cur.where(F.col("minute") < cut), scratch)
    got = {r.city: r.minute for r in merge.latest_weather_table(spark, scratch).collect()}
    exp = {r.city: r.m for r in cur.groupBy("city").agg(F.max("minute").alias("m")).collect()}
    assert got == exp


def test_history_merge_any_order_equals_batch(spark, medium, scratch):
    rows, kept = PI.rows_and_kept(spark, medium)
    entries = PI.snapshot_entries(spark, medium)
    cuts = [F.lit(d).cast("timestamp") for d in ("2026-10-24", "2026-11-01")]
    parts = [
        entries.where(F.col("date") >= cuts[1]), entries.where(F.col("date") < cuts[0]),
        entries.where((F.col("date") >= cuts[0]) & (F.col("date") < cuts[1])),
    ]
    for part in parts + parts[:1]:
        merge.merge_history(spark, part, scratch)
    got = merge.history_table(spark, scratch).toPandas()
    exp = A.history_versions(rows, A.current_state(rows, kept)).toPandas()[list(got.columns)]
    key = ["region", "incedent_id", "valid_from"]
    assert got.sort_values(key).reset_index(drop=True).equals(exp.sort_values(key).reset_index(drop=True))
