"""What bodies hold: repeated keys, JSON nulls, paths and types."""

import datetime as dt
import json

import envelopes as E
from pyspark.sql import functions as F

from roadfeed.functions import text
from roadfeed.operators import body_schema, envelopes, incidents, weather
from roadfeed.sinks.objects import filesystem
from roadfeed.sinks.tables import qualified


def test_bodies_that_repeat_a_key_are_accepted(spark):
    """The last value of a repeated key counts."""
    first = json.dumps(E.WORKED_INCIDENT_BODY)
    body = first[:-1] + ', "tm": {"@id": "later", "poi": []}, "x": {"a": 1, "a": 2}}'
    env = E.incidents(spark, [(1, "r", E.T0, 200, E.WORKED_DATE, body)])
    [row] = incidents.parse_incidents(env).collect()
    assert (row.accepted, row.traffic_model_id, row.clusters) == (True, "later", [])
    [state] = envelopes.decode_bodies(env, "incident").collect()
    assert (state.body_state, state.top_keys) == ("object", 2)
    forecast = json.dumps(E.WORKED_FORECAST_BODY)[:-1] + ', "timezone": "UTC"}'
    [now] = weather.current(weather.parse_forecasts(E.forecasts(spark, [(1, "c", E.T0, 200, forecast)]))).collect()
    assert now.timezone == "UTC"


def test_json_nulls_are_no_alerts(spark):
    bodies = [{**E.WORKED_FORECAST_BODY, "alerts": a} for a in ([None], [], None, [None, {"title": "t"}], {"title": "t"}, 5)]
    parsed = weather.parse_forecasts(E.forecasts(spark, [(i, f"c{i}", E.T0, 200, b) for i, b in enumerate(bodies)]))
    assert [r.n_alerts for r in weather.routing(parsed).orderBy("city").collect()] == [0, 0, 0, 1, 1, 0]


def test_paths_and_types(spark):
    later = E.T0 + dt.timedelta(hours=1)
    rows = [
        (1, "c", E.T0, 200, '{"a": [1, 2.5, null], "b": {"x": true, "x": "s"}}'), (1, "c", E.T0, 200, '{"a": [1, 2.5, null], "b": {"x": true, "x": "s"}}'),
        (2, "c", later, 200, '{"a": [7]}'), (3, "c", later, 200, "[1]"), (4, "c", later, 500, '{"z": 1}'), (5, "c", later, 200, '{"z": 1'), (6, "c", later, 200, None),
    ]
    found = body_schema.value_types(E.forecasts(spark, rows), "forecast").select("path", "type", "n_values", "n_envelopes", F.col("first_seen") < F.col("last_seen"))
    assert sorted(map(tuple, found.collect())) == [
        ("$", "object", 2, 2, True), ("$.a", "array", 2, 2, True), ("$.a[]", "null", 1, 1, False), ("$.a[]", "number", 3, 2, True),
        ("$.b", "object", 1, 1, False), ("$.b.x", "string", 1, 1, False),
    ]


def test_city_names_are_case_folded(spark):
    names = spark.createDataFrame([("Straße",), (" STRASSE ",), ("ΣΑΣ",), ("σας",), (None,)], "n string")
    assert [r[0] for r in names.select(text.normalised_name("n")).collect()] == ["strasse", "strasse", "σασ", "σασ", None]


def test_object_roots_name_their_storage(spark):
    """A path without a scheme gets that of Spark's storage, so tasks don't take their own disk."""
    assert [qualified(spark, p) for p in ("/a/b", "file:/a/b")] == ["file:/a/b"] * 2
    assert [filesystem(p)[1] for p in ("/tmp", "file:/tmp", "file:///tmp")] == ["/tmp"] * 3
    storage, path = filesystem("s3a://bucket/feeds?region=eu-west-1")
    assert (storage.type_name, path) == ("s3", "bucket/feeds")
