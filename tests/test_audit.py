"""The archive audit finds each kind of damage and nothing else."""

import gzip
import json
import os

from roadfeed.plans import exports
from roadfeed.sinks import objects


def test_audit(spark, odd, scratch):
    store = f"{scratch}/store"
    assert exports.incident_csv_export(spark, odd, store).count() and exports.weather_json_export(spark, odd, store).count()
    assert exports.archive_audit(spark, odd, store).count() == 0
    keys = objects.list_objects(spark, store)
    incident, forecast = [k for k in keys if k.endswith(".csv.gz")], [k for k in keys if "/current/" in k]
    # Damage made up for the test.
    os.remove(f"{store}/{incident[0]}")
    with open(f"{store}/{incident[1]}", "wb") as out:
        out.write(b"\x1f\x8bno gzip")
    objects.write_object(store, forecast[0], "{")
    objects.write_object(store, forecast[1], '{"temp": 1}')
    text = gzip.decompress(open(f"{store}/{forecast[2]}", "rb").read()).decode()
    objects.write_object(store, forecast[2], json.dumps(json.loads(text), separators=(" , ", " : ")))  # the same record, spelled otherwise
    extra = incident[2].rsplit("/", 1)[0] + "/1999-01-01T00:00:00.csv.gz"
    objects.write_object(store, extra, "a,b\r\n1,2\r\n3,4\r\n")
    before = {k: os.stat(f"{store}/{k}").st_mtime_ns for k in objects.list_objects(spark, store)}
    found = {r.object_key: (r.feed, r.problem, r.n_stored) for r in exports.archive_audit(spark, odd, store).collect()}
    assert found == {
        incident[0]: ("incident", "missing", None), incident[1]: ("incident", "unreadable", None),
        forecast[0]: ("forecast", "unreadable", None), forecast[1]: ("forecast", "outdated", 1), extra: ("incident", "left_over", 2),
    }
    assert before == {k: os.stat(f"{store}/{k}").st_mtime_ns for k in objects.list_objects(spark, store)}


def test_an_archive_that_does_not_exist_misses_everything(spark, odd, scratch):
    due = exports.archive_audit(spark, odd, f"{scratch}/none")
    assert {r.problem for r in due.select("problem").distinct().collect()} == {"missing"}
