"""Executor-side fetch through an injected transport (no network)."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from roadfeed.operators import cities as C
from roadfeed.operators.weather import CURRENT_REQUIRED
from roadfeed.plans import fetching
from roadfeed.sources import fetch
from roadfeed.sources.fetch import Response
from roadfeed.streaming import polling


def _flaky_factory():
    # A made-up service: the first call per URL fails with 503, the second answers;
    # one box always times out.  The key below is made up for the test.
    calls = {}
    os.environ["ROADFEED_TEST_KEY"] = "sekret123"

    def send(url: str) -> Response:
        calls[url] = calls.get(url, 0) + 1
        if "TIMEOUT" in url:
            return Response(None, None, None, f"Request failed for url: {url}: timed out")
        if calls[url] == 1:
            return Response(503, None, "Mon, 06 Jan 2020 14:35:42 GMT", f"503 Server Error for url: {url}")
        return Response(200, '{"tm": {"@id": "m", "poi": []}}', "Mon, 06 Jan 2020 14:35:42 GMT")

    return send


def test_fetch_retries_and_never_lands_the_key(spark, scratch):
    boxes = spark.createDataFrame([("r1", "1,2,3,4"), ("r2", "TIMEOUT")], "region string, bbox string")
    cities = spark.createDataFrame([], "city_name string, lon double, lat double")
    reqs = C.requests(boxes, cities, "https://t.example", "https://f.example").where("feed = 'incident'")
    env = fetch.fetch(reqs, "incident", "ROADFEED_TEST_KEY", _flaky_factory, concurrency=2, retries=2,
                      backoff_seconds=0.0)
    landed = fetch.land(env, f"{scratch}/landing").collect()
    by = {r.region: r for r in landed}
    assert by["r1"].status == 200 and by["r1"].http_date.startswith("Mon,")
    assert by["r2"].status is None and "REDACTED" in by["r2"].error
    for r in landed:
        assert "sekret123" not in (r.error or "") and "sekret123" not in (r.body or "")
    assert len({r.envelope_id for r in landed}) == 2


def test_forecast_requests_are_latitude_first(spark):
    cities = spark.createDataFrame([("A", -87.7281, 41.8012), ("B", None, 1.0)], "city_name string, lon double, lat double")
    boxes = spark.createDataFrame([], "region string, bbox string")
    r = C.requests(boxes, cities, "https://t.example", "https://f.example").collect()
    assert [(x.target, x.path, x.params) for x in r] == [("A", "https://f.example/{KEY}/41.8012,-87.7281", None)]
    assert C.requests(spark.createDataFrame([("r", "1,2,3,4")], "region string, bbox string"), cities,
                      "https://t.example", "https://f.example").where(F.col("feed") == "incident").first().params \
        == "projection=EPSG4326&expandCluster=true&key={KEY}"


def test_ids_grow_and_never_repeat():
    from datetime import datetime, timezone

    now = datetime(2026, 10, 19, tzinfo=timezone.utc)
    makers = [fetch.landing_ids(task) for task in range(4)]
    ids = [[new(now) for _ in range(25_000)] for new in makers]
    assert len(set().union(*ids)) == 100_000 and all(x == sorted(x) for x in ids) and max(map(max, ids)) < 2**63


def test_nothing_is_sent_without_a_key(spark):
    requests = spark.createDataFrame([("r", "https://t.example", None)], "target string, path string, params string")
    with pytest.raises(Exception, match="no request is sent"):
        fetch.fetch(requests, "incident", "ROADFEED_UNSET_KEY", _flaky_factory, concurrency=1).collect()


def _two_feeds():
    # A made-up service and made-up keys: every place answers on its second request, "0,0" and "down" never.
    calls = {}
    os.environ[fetching.INCIDENT_KEY] = os.environ[fetching.FORECAST_KEY] = "sekret123"
    weather = {"latitude": 1, "longitude": 2, "timezone": "UTC", "currently": dict.fromkeys(CURRENT_REQUIRED, 1_577_836_800)}

    def send(url: str) -> Response:
        calls[url] = calls.get(url, 0) + 1
        if calls[url] == 1 or url.endswith("/0.0,0.0") or "/down/" in url:
            return Response(503, None, None, f"503 Server Error for url: {url}")
        body = {"tm": {"@id": "m", "poi": []}} if "incidentDetails" in url else weather
        return Response(200, json.dumps(body), "Wed, 01 Jan 2020 00:00:42 GMT")

    return send


def test_polling_run_reports_every_request(spark, scratch):
    root, out = f"{scratch}/tables", f"{scratch}/objects"
    spark.createDataFrame([("r1", "1,2,3,4"), ("r2", "down")], "region string, bbox string").write.parquet(f"{root}/boxes.parquet")
    cities = [("New Town", 2.0, 1.0), ("New Town", 2.5, 1.0), ("Nowhere", 0.0, 0.0), ("Unplaced", None, 1.0)]
    spark.createDataFrame(cities, "city_name string, lon double, lat double").write.parquet(f"{root}/cities.parquet")
    rows = fetching.polling_run(spark, root, out, _two_feeds, backoff_seconds=0.0).collect()
    region, city = "r1/traffic/incident_details/2020-01-01T00:00:00.csv.gz", "traffic/weather/New_Town/current/2020-01-01T00:00:00.json.gz"
    assert {(r.feed, r.target, r.place): (r.attempts, r.status, r.object_key) for r in rows} == {
        ("incident", "r1", "1,2,3,4"): (2, 200, region), ("incident", "r2", "down"): (3, 503, None),
        ("forecast", "New Town", "1.0,2.0"): (2, 200, city), ("forecast", "New Town", "1.0,2.5"): (2, 200, city),
        ("forecast", "Nowhere", "0.0,0.0"): (3, 503, None),
    }
    assert len({r.envelope_id for r in rows}) == len(rows) == 5
    assert all(os.path.exists(f"{out}/{key}") for key in (region, city))


def test_polling_stream_resumes_where_it_stopped(spark, scratch):
    """No poll is skipped or sent twice, whether a run ends or breaks off."""
    root, work, sent = f"{scratch}/tables", f"{scratch}/work", f"{scratch}/sent"
    os.makedirs(sent)
    spark.createDataFrame([("r1", "1,2,3,4")], "region string, bbox string").write.parquet(f"{root}/boxes.parquet")
    spark.createDataFrame([("Rye", 2.0, 1.0)], "city_name string, lon double, lat double").write.parquet(f"{root}/cities.parquet")

    def service():  # notes each request in a file of its own; retries would be noted as well
        answer = _two_feeds()

        def send(url, poll_at):
            answer(url)
            with open(f"{sent}/{int('incidentDetails' not in url)}-{poll_at:%H%M}-{uuid.uuid4().hex}", "w"):
                return answer(url)

        return send

    poll = lambda end: polling.run_polling_stream(
        spark, root, work, f"{scratch}/objects", "2026-11-02T10:50:00", end, service, backoff_seconds=0.0, retries=0
    )
    poll("2026-11-02T10:55:00")
    stop, polling.WeatherSink.__call__ = polling.WeatherSink.__call__, lambda *a: 1 / 0
    with pytest.raises(Exception, match="division by zero"):
        poll("2026-11-02T11:05:00")
    polling.WeatherSink.__call__ = stop
    poll("2026-11-02T11:05:00")
    poll("2026-11-02T11:05:00")
    assert sorted(name[:6] for name in os.listdir(sent)) == ["0-1050", "0-1055", "0-1100", "1-1100"]
    rows = polling.polled_requests(spark, work).collect()
    assert sorted((r.feed, f"{r.poll_at:%H%M}") for r in rows) == [("forecast", "1100"), ("incident", "1050"), ("incident", "1055"), ("incident", "1100")]


def test_no_request_is_sent_without_both_keys(spark):
    with pytest.raises(Exception, match="NO_SUCH_KEY not set"):
        fetch.require_keys(spark, ["PATH", "NO_SUCH_KEY"])
