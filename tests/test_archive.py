"""The earlier archive format, and histories merged from responses in any order."""

import json

import pytest

from roadfeed.operators import incident_analytics as A
from roadfeed.plans import archive
from roadfeed.plans import exports as X
from roadfeed.plans import incidents as PI
from roadfeed.plans import weather as PW
from roadfeed.sinks import merge, objects, render
from tests import envelopes as E


def test_archive_round_trip(spark, odd, scratch):
    report = archive.original_archive_export(spark, odd, f"{scratch}/archive").collect()
    assert sorted(r.object_key for r in report) == objects.list_objects(spark, f"{scratch}/archive")
    got = archive.import_archive(spark, f"{scratch}/archive", f"{scratch}/tables")
    got = archive.import_archive(spark, f"{scratch}/archive", f"{scratch}/tables").collect()  # again: adds nothing
    assert len(got) == sum(r.n_records for r in report)
    expected = []
    rows = sorted(PI.incident_rows(spark, odd).collect(), key=lambda r: (r.cluster_pos, r.incident_pos))
    numbers = {}
    for r in rows:
        key = f"{r.region}/traffic/incident_details/{r.date:%Y-%m-%dT%H:%M:%S}.csv.gz"
        numbers[key] = numbers.get(key, -1) + 1
        delay = None if r.delay is None else float(r.delay)
        expected.append((key, numbers[key], r.date, *r.location.coordinates, r.category, delay))
    incidents = [tuple(r)[1:] for r in got if r.feed == "incident"]
    assert sorted(incidents, key=str) == sorted(expected, key=str)
    current = {(r.ts, *r.location.coordinates, r.summary, r.temp) for r in PW.weather_current(spark, odd).collect()}
    weather = [r for r in got if r.feed == "forecast"]
    assert weather and all(
        (int(r.observed_at.timestamp()), r.longitude, r.latitude, r.label, r.value) in current for r in weather)


def test_archive_text_forms(spark, scratch):
    incidents = E.incidents(spark, [(1, "r1", E.T0, 200, E.WORKED_DATE, E.WORKED_INCIDENT_BODY)])
    forecasts = E.forecasts(spark, [(2, "New York", E.T0, 200, E.WORKED_FORECAST_BODY)])
    incidents.write.parquet(f"{scratch}/incident_envelopes.parquet")
    forecasts.write.parquet(f"{scratch}/forecast_envelopes.parquet")
    keys = {r.feed: r.object_key for r in archive.original_archive_export(spark, scratch, f"{scratch}/out").collect()}
    # 14:35 in UTC is 09:35 in New York
    assert keys["forecast"] == "traffic/weather/New_York/current/2020-01-06T09:35:00.json.gz"
    assert "\"{'type': 'Point', 'coordinates': [-74.25, 40.5]}\"" in objects.read_object(f"{scratch}/out", keys["incident"])
    observation = json.loads(objects.read_object(f"{scratch}/out", keys["forecast"]))
    assert observation["location"] == '{"coordinates":[40.75,-74.25],"type":"Point"}' and observation["precip_type"] is None


def test_import_of_changed_and_malformed_objects(spark, scratch):
    # made-up objects: a quoted line break, an object that loses its only record, a damaged row
    header = render.INCIDENT_HEADER + "\r\n"
    row = "m,{},2020-01-06T14:35:00,\"{{'type': 'Point', 'coordinates': [-74.25, 40.5]}}\",Jam,Minor,\"a \"\"b\"\",\r\nc\",,,,,850,{},I-95\r\n"
    key = "r1/traffic/incident_details/2020-01-06T14:{}:00.csv.gz"
    objects.write_object(f"{scratch}/in", key.format(35), header + row.format("i1", 60) + row.format("i2", ""))
    objects.write_object(f"{scratch}/in", key.format(40), header + row.format("i1", 60))
    imported = lambda: sorted(
        (r.object_key[-15:-10], r.record_no, r.longitude, r.label, r.value)
        for r in archive.import_archive(spark, f"{scratch}/in", f"{scratch}/tables").collect())
    first = [("14:35", 0, -74.25, "Jam", 60.0), ("14:35", 1, -74.25, "Jam", None)]
    assert imported() == [*first, ("14:40", 0, -74.25, "Jam", 60.0)]
    objects.write_object(f"{scratch}/in", key.format(40), header)
    assert imported() == first
    for damaged in (header + "m,i1,2020\r\n", header + row.format("i1", "soon"), "a,b\r\n1,2\r\n"):
        objects.write_object(f"{scratch}/in", key.format(40), damaged)
        with pytest.raises(Exception, match="MALFORMED|other columns"):
            imported()


def versions_of(df):
    return sorted(map(tuple, df.select("region", "incedent_id", "valid_from", "valid_to", "category", "road").collect()), key=str)


def test_history_from_responses_in_any_order(spark, odd):
    rows, kept = PI.rows_and_kept(spark, odd)
    expected = versions_of(A.history_versions(rows, A.current_state(rows, kept)))
    assert versions_of(X.incident_history_merge(spark, odd)) == expected != []


def test_an_empty_response_withdraws_the_one_it_replaces(spark, scratch):
    full = E.incidents(spark, [(1, "r1", E.T0, 200, E.WORKED_DATE, E.WORKED_INCIDENT_BODY)])
    empty = E.incidents(spark, [(2, "r1", E.T0, 200, E.WORKED_DATE, {"tm": {"@id": "m1", "poi": []}})])
    merge.merge_history_responses(spark, full, scratch)
    assert merge.history_table(spark, scratch).count() == 2
    for batch in (empty, full):  # the replaced response stays withdrawn when it arrives again
        merge.merge_history_responses(spark, batch, scratch)
        assert merge.history_table(spark, scratch).count() == 0
