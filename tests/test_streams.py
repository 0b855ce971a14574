"""Streaming jobs equal their batch counterparts for any split and restart."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq

import envelopes as E
import pytest
from roadfeed.plans import incidents as PI
from roadfeed.plans import weather as PW
from roadfeed.sinks import changes, objects
from roadfeed.sources import tables
from roadfeed.streaming import derived as D
from roadfeed.streaming import incidents as SI
from roadfeed.streaming import weather as SW


def _split(root, name, folder, parts):
    t = pq.read_table(f"{root}/{name}.parquet").sort_by("envelope_id")
    n = t.num_rows
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def _land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        shutil.copy(p, landing)


def _sorted(df, key):
    return df.sort_values(key).reset_index(drop=True)


def test_incident_stream_with_restart_equals_batch(spark, medium, scratch):
    parts = _split(medium, "incident_envelopes", scratch, 5)
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    changes = []

    def note(spark_, winners, replaced, state_path):
        changes.append(winners.count())

    _land(parts[:2], landing)
    SI.run_incident_stream(spark, landing, work, f"{work}/objects", files_per_trigger=1, on_change=note)
    _land(parts[2:], landing)
    SI.run_incident_stream(spark, landing, work, f"{work}/objects", files_per_trigger=2, on_change=note)
    got = SI.kept_rows(spark, f"{work}/kept_snapshots").toPandas()
    exp = PI.incident_rows(spark, medium).toPandas()
    key = ["region", "date", "cluster_pos", "incident_pos"]
    assert len(changes) == 4
    assert _sorted(got, key).drop(columns=["location"]).equals(_sorted(exp, key).drop(columns=["location"]))
    # a replayed landing of old files changes nothing
    _land(parts[:1], f"{scratch}/again")
    SI.run_incident_stream(spark, f"{scratch}/again", work + "_replay", f"{work}/objects")


def test_weather_stream_equals_batch(spark, medium, scratch):
    parts = _split(medium, "forecast_envelopes", scratch, 3)
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    _land(parts, landing)
    SW.run_weather_stream(spark, landing, tables.cities(spark, medium), work, f"{work}/objects", files_per_trigger=1)
    got = SW.kept_current(spark, f"{work}/kept_forecasts").toPandas()
    exp = PW.weather_current(spark, medium).toPandas()
    key = ["city", "minute"]
    assert _sorted(got, key).drop(columns=["location"]).equals(_sorted(exp, key).drop(columns=["location"]))


def test_windows_and_sessions_equal_batch(spark, medium):
    rows = PI.incident_rows(spark, medium)
    for stream, batch, key in [
        (D.stream_category_windows(spark, medium), D.category_windows_for(rows), ["window_start", "category"]),
        (D.stream_road_sessions(spark, medium), D.sessions_for(rows), ["road", "session_start"]),
    ]:
        a = stream.toPandas()
        b = batch.toPandas()[list(a.columns)]
        assert _sorted(a, key).equals(_sorted(b, key))


def test_envelope_dedup_stream(spark, odd):
    got = D.stream_envelope_dedup(spark, odd)
    assert got.count() == got.select("feed", "envelope_id").distinct().count()
    n = tables.incident_envelopes(spark, odd).select("envelope_id").distinct().count() + \
        tables.forecast_envelopes(spark, odd).select("envelope_id").distinct().count()
    assert got.count() == n


def test_streams_read_tables_that_are_folders(spark, scratch):
    """A table of several files is a folder whose name ends like a file's."""
    incidents = [(i, "r1", E.T0, 200, E.WORKED_DATE, E.WORKED_INCIDENT_BODY) for i in (1, 2, 1)]
    forecasts = [(i, "Rye", E.T0, 200, E.WORKED_FORECAST_BODY) for i in (1, 3, 3)]
    for n in range(3):
        E.incidents(spark, incidents[n:n + 1]).write.mode("append").parquet(f"{scratch}/incident_envelopes.parquet")
        E.forecasts(spark, forecasts[n:n + 1]).write.mode("append").parquet(f"{scratch}/forecast_envelopes.parquet")
    once = D.stream_envelope_dedup(spark, scratch)
    assert sorted((r.feed, r.envelope_id, r.target) for r in once.collect()) == [
        ("forecast", 1, "Rye"), ("forecast", 3, "Rye"), ("incident", 1, "r1"), ("incident", 2, "r1")]
    assert sorted(r.incident_id for r in D.stream_new_incidents(spark, scratch).collect()) == ["a", "b"]
    assert D.stream_alert_dedup(spark, scratch).count() == 1


def test_envelope_dedup_without_envelopes(spark, scratch):
    for name in ("incident_envelopes", "forecast_envelopes"):
        os.makedirs(f"{scratch}/{name}.parquet")
    assert D.stream_envelope_dedup(spark, scratch).collect() == []


def test_relanded_file_changes_nothing(spark, odd, scratch):
    parts = _split(odd, "incident_envelopes", scratch, 2)
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    _land(parts, landing)
    SI.run_incident_stream(spark, landing, work, f"{work}/objects")
    before = SI.kept_rows(spark, f"{work}/kept_snapshots").toPandas()
    # the same envelopes land again under a new file name
    shutil.copy(parts[0], os.path.join(landing, "part-again.parquet"))
    SI.run_incident_stream(spark, landing, work, f"{work}/objects")
    after = SI.kept_rows(spark, f"{work}/kept_snapshots").toPandas()
    key = ["region", "date", "cluster_pos", "incident_pos"]
    assert len(before) == len(after) == len(PI.incident_rows(spark, odd).collect())
    assert _sorted(before, key).drop(columns=["location"]).equals(_sorted(after, key).drop(columns=["location"]))


def _windows(spark, work):
    return changes.groups(spark, f"{work}/windows", ["window_start"]).count()


def test_stop_before_the_derived_update_and_an_emptied_snapshot(spark, scratch):
    """A replayed batch still updates the windows; a later empty response clears them."""
    update = D.category_window_updater(f"{scratch}/windows")
    stops = [True]

    def stop_once(*changed):
        if stops and stops.pop():
            raise RuntimeError("stopped")
        update(*changed)

    sink = SI.IncidentSnapshotSink(f"{scratch}/objects", f"{scratch}/kept", f"{scratch}/rejects", stop_once)
    full = E.incidents(spark, [(1, "r", E.T0, 200, E.WORKED_DATE, E.WORKED_INCIDENT_BODY)])
    with pytest.raises(RuntimeError, match="stopped"):
        sink(full, 0)
    sink(full, 0)
    assert _windows(spark, scratch) == 2
    # made up for the test: the same minute answered again, now without any incident in its cluster
    body = {"tm": {"@id": "m2", "poi": [{"id": "c", "cpoi": []}]}}
    later = E.incidents(spark, [(2, "r", E.T0 + dt.timedelta(seconds=5), 200, E.WORKED_DATE, body)])
    sink(later, 1)
    assert SI.kept_rows(spark, f"{scratch}/kept").count() == 0
    assert _windows(spark, scratch) == 0


def test_sessions_follow_late_and_replaced_snapshots(spark, scratch):
    """Batches of any order leave the sessions of the rows that are kept in the end."""
    update = D.road_session_updater(f"{scratch}/events", f"{scratch}/sessions")
    sink = SI.IncidentSnapshotSink(f"{scratch}/objects", f"{scratch}/kept", f"{scratch}/rejects", update)

    def body(*delays):  # made-up incidents, one per road
        incidents = [{"id": f"i{r}", "p": {"x": 1, "y": 2}, "ic": 6, "ty": 1, "r": r, "dl": d} for r, d in delays]
        return {"tm": {"@id": "m", "poi": [{"id": "c", "cpoi": incidents}]}}

    def answer(i, minute, second, *delays):
        date = f"Mon, 19 Oct 2026 {10 + minute // 60}:{minute % 60:02d}:00 GMT"
        return (i, "r", E.T0 + dt.timedelta(minutes=minute, seconds=second), 200, date, body(*delays))

    batches = [
        [answer(1, 0, 0, ("A1", 60), ("B2", 5)), answer(2, 50, 0, ("A1", 70))],
        [answer(3, 25, 0, ("A1", 90))],  # late: joins the two sessions of A1
        [answer(4, 0, 9, ("A1", 10))],  # replaces the first: B2 was never delayed
        [answer(1, 0, 0, ("A1", 60), ("B2", 5))],  # landed again: changes nothing
    ]
    for n, batch in enumerate(batches):
        sink(E.incidents(spark, batch), n)
        got = changes.groups(spark, f"{scratch}/sessions", ["road"])
        want = D.sessions_for(SI.kept_rows(spark, f"{scratch}/kept"))
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert [(r.road, r.n_snapshots, r.max_delay) for r in got.collect()] == [("A1", 3, 90)]


def test_alerts_objects_exist_exactly_where_alerts_are_kept(spark, odd, scratch):
    listed = SW.weather_alert_objects_cleanup(spark, odd, scratch)
    routed = PW.alert_routing(spark, odd).where("has_alerts").count()
    keys = objects.list_objects(spark, scratch)
    alerts = {k for k in keys if "/alerts/" in k}
    assert len(alerts) == routed
    assert not alerts & {r.object_key for r in listed.collect()}


def test_overruled_alerts_are_removed_by_the_run_that_wrote_them(spark, scratch):
    def forecast(i, second, alerts):  # made-up alerts
        return (i, "Rye", E.T0 + dt.timedelta(seconds=second), 200, {**E.WORKED_FORECAST_BODY, "alerts": alerts})

    new_sink = lambda: SW.WeatherSink(f"{scratch}/objects", f"{scratch}/kept", f"{scratch}/rejects", None)
    kinds = lambda: [k.split("/")[3] for k in objects.list_objects(spark, f"{scratch}/objects")]
    sink = new_sink()
    sink(E.forecasts(spark, [forecast(1, 0, [{"title": "Storm"}])]), 0)
    assert kinds() == ["alerts", "current"]
    sink(E.forecasts(spark, [forecast(2, 5, [None])]), 1)
    assert kinds() == ["current"] and SW.left_over_alerts(spark, f"{scratch}/kept").count() == 0
    sink(E.forecasts(spark, [forecast(3, 9, {"title": "Storm"})]), 2)
    new_sink()(E.forecasts(spark, [forecast(4, 12, [])]), 3)
    assert kinds() == ["alerts", "current"]  # not this run's own, so it is listed instead
    assert [r.object_key for r in SW.left_over_alerts(spark, f"{scratch}/kept").collect()] == [
        k for k in objects.list_objects(spark, f"{scratch}/objects") if "/alerts/" in k
    ]
