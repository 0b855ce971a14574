"""Object exports: exact CSV bytes, header-only objects, reruns, backfills, loads."""

import csv
import gzip
import io
import json
import os

from pyspark.sql import functions as F

import brute
import envelopes as E
from roadfeed.operators import incidents as I
from roadfeed.plans import exports as X
from roadfeed.sinks import objects


def _python_csv(rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(["traffic_model_id", "incedent_id", "date", "location", "category", "magnitude", "description",
                "estimated_end", "cause", "from_street", "to_street", "length", "delay", "road"])
    for r in rows:
        loc = json.dumps({"type": "Point", "coordinates": [r["x"], r["y"]]}, separators=(",", ":"))
        w.writerow([r["traffic_model_id"], r["incedent_id"], r["date"].strftime("%Y-%m-%dT%H:%M:%S"), loc,
                    r["category"], r["magnitude"], r["description"], r["estimated_end"], r["cause"],
                    r["from_street"], r["to_street"], r["length"], r["delay"], r["road"]])
    return buf.getvalue()


def test_csv_objects_equal_python_csv(spark, odd, scratch):
    rep = X.incident_csv_export(spark, odd, scratch).collect()
    by_key = {}
    for r in brute.incident_rows(odd):
        by_key.setdefault((r["region"], r["date"]), []).append(r)
    kept = brute.incident_replace_by_key(odd)
    assert len(rep) == len(kept)
    for r in rep:
        key = (r.region, r.snapshot.astimezone(kept and next(iter(kept))[1].tzinfo))
        rows = sorted(by_key.get(key, []), key=lambda x: (x["cluster_pos"], x["incident_pos"]))
        text = objects.read_object(scratch, r.object_key)
        assert text == _python_csv(rows)
        assert r.n_rows == len(rows)
        with open(os.path.join(scratch, r.object_key), "rb") as f:
            assert f.read(2) == b"\x1f\x8b"


def test_header_only_object_and_rerun_identical(spark, scratch):
    env = E.incidents(spark, [(1, "r1", E.T0, 200, E.WORKED_DATE, {"tm": {"@id": "m", "poi": []}}),
                              (2, "r1", E.T0, 200, "Mon, 06 Jan 2020 14:40:01 GMT", E.WORKED_INCIDENT_BODY)])
    kept = I.kept_envelopes(I.parse_incidents(env))
    X.export_incident_snapshots(kept, scratch, scratch + "/_r1")
    key = "r1/traffic/incident_details/2020-01-06T14:35:00.csv.gz"
    assert objects.read_object(scratch, key) == (
        "traffic_model_id,incedent_id,date,location,category,magnitude,description,estimated_end,cause,"
        "from_street,to_street,length,delay,road\r\n")
    other = "r1/traffic/incident_details/2020-01-06T14:40:00.csv.gz"
    first = open(os.path.join(scratch, other), "rb").read()
    X.export_incident_snapshots(kept, scratch, scratch + "/_r2")
    assert open(os.path.join(scratch, other), "rb").read() == first
    assert objects.read_object(scratch, other).count("\r\n") == 3


def test_backfill_rewrites_only_its_range(spark, medium, scratch):
    X.incident_csv_export(spark, medium, scratch)
    keys = objects.list_objects(spark, scratch, "")
    before = {k: os.stat(os.path.join(scratch, k)).st_mtime_ns for k in keys}
    rep = X.incident_backfill(spark, medium, "2026-10-25T00:00:00", "2026-10-26T00:00:00", scratch).collect()
    after = {k: os.stat(os.path.join(scratch, k)).st_mtime_ns for k in keys}
    changed = {k for k in keys if before[k] != after[k]}
    assert changed and all("2026-10-25T" in k for k in changed)
    assert len(changed) == len(rep)


def test_warehouse_load_round_trip(spark, odd):
    table, report = X._load_run(spark, odd)
    rows = brute.incident_rows(odd)
    assert report["rows_loaded"] == len(rows) == table.count()
    assert report["files_loaded"] == len(brute.incident_replace_by_key(odd))
    empty_text = sum(1 for r in rows if r["description"] == "")
    assert table.where(F.col("description").isNull()).count() == sum(1 for r in rows if r["description"] is None) + empty_text


def test_weather_objects_parse(spark, odd, scratch):
    rep = X.weather_json_export(spark, odd, scratch).collect()
    kinds = {r.kind for r in rep}
    assert kinds == {"current", "alerts"}
    for r in rep[:50]:
        text = gzip.decompress(open(os.path.join(scratch, r.object_key), "rb").read()).decode()
        lines = text.split("\n")
        assert len(lines) == r.n_records
        objs = [json.loads(x) for x in lines]
        if r.kind == "current":
            assert set(objs[0]) >= {"ts", "timezone", "location", "precip_type", "precip_intensity_error"}
            assert json.loads(objs[0]["location"])["type"] == "Point"


def test_compaction_replaces_only_its_day(spark, medium):
    day1 = X.snapshot_compaction(spark, medium, "2026-10-25").count()
    day2 = X.snapshot_compaction(spark, medium, "2026-10-26").count()
    again = X.snapshot_compaction(spark, medium, "2026-10-25").count()
    assert day1 == again and day1 > 0 and day2 > 0
    rows = brute.incident_rows(medium)
    assert day1 == sum(1 for r in rows if r["date"].strftime("%Y-%m-%d") == "2026-10-25")


def test_quarantine_and_strict_mode(spark, scratch):
    import pytest

    from roadfeed.operators import incidents as I
    from roadfeed.sinks.tables import quarantine, strict

    # made-up envelopes: one good, one failed request whose error text holds a made-up key
    env = spark.createDataFrame(
        [(1, "r", E.T0, 200, None, E.WORKED_DATE, json.dumps(E.WORKED_INCIDENT_BODY)),
         (2, "r", E.T0, 503, "503 Server Error for url: https://h/x?key=abc123", None, None)],
        "envelope_id bigint, region string, fetched_at timestamp, status int, error string, http_date string, body string",
    )
    parsed = I.parse_incidents(env)
    q = quarantine(parsed, "incident", "region", f"{scratch}/rejects").collect()
    assert [(r.envelope_id, r.reason) for r in q] == [(2, "status")]
    assert "abc123" not in q[0].error and "REDACTED" in q[0].error
    with pytest.raises(Exception, match="rejected envelope 2"):
        strict(parsed).count()


def test_bronze_ingest_is_idempotent(spark, odd, scratch):
    rows = X.bronze_rows(spark, odd)
    first = X.ingest(spark, rows, f"{scratch}/bronze").count()
    second = X.ingest(spark, rows, f"{scratch}/bronze").count()
    ids = X.ingest(spark, X.bronze_rows(spark, odd), f"{scratch}/bronze")
    assert first == second == ids.count() == ids.select("feed", "envelope_id").distinct().count()
    assert ids.where(F.col("error").contains("key=") & ~F.col("error").contains("key=REDACTED")).count() == 0


def test_backfills_rerun_identically_and_leave_the_rest(spark, medium, scratch):
    X.weather_json_export(spark, medium, scratch)
    X.incident_csv_export(spark, medium, scratch)
    keys = objects.list_objects(spark, scratch, "")
    keys = [k for k in keys if k.endswith(".gz")]

    def snapshot():
        return {k: (os.stat(os.path.join(scratch, k)).st_mtime_ns, open(os.path.join(scratch, k), "rb").read())
                for k in keys}

    before = snapshot()
    X.weather_backfill(spark, medium, "2026-10-25T00:00:00", "2026-10-26T00:00:00", scratch).count()
    X.incident_backfill(spark, medium, "2026-10-25T00:00:00", "2026-10-26T00:00:00", scratch).count()
    once = snapshot()
    X.weather_backfill(spark, medium, "2026-10-25T00:00:00", "2026-10-26T00:00:00", scratch).count()
    X.incident_backfill(spark, medium, "2026-10-25T00:00:00", "2026-10-26T00:00:00", scratch).count()
    twice = snapshot()
    for k in keys:
        in_range = "/2026-10-25T" in k
        assert once[k][1] == before[k][1] == twice[k][1]
        if not in_range:
            assert before[k][0] == once[k][0] == twice[k][0]
