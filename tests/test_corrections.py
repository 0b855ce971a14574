"""Hand-written cases with their expected rows."""

from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.functions.text import plain_number
from roadfeed.functions.time import epoch_minute
from roadfeed.operators import envelopes as E
from roadfeed.operators import spatial
from roadfeed.operators.incident_analytics import ATTRS, duplicates_in_snapshot
from roadfeed.operators.weather_analytics import known_zones


def test_body_states(spark):
    want = {
        '{"a": 1}': "object", " [1, 2] ": "other", "429 Too Many Requests": "not_json", '{"a":1} {"b":2}': "not_json", "429": "other", '"a\\"b"': "other",
        '"a" b': "not_json", '{"a": "} x"}': "object", '{"a": [1]} x': "not_json", "-1.5e3": "other", "null": "other", "": "not_json", "[1] 2]": "not_json",
        '{"a":1},{"b":2}': "not_json", '1] 2, [3': "not_json", '{"a":1': "not_json", '{"a":1,"a":2}': "object", '[{"a":1,"a":2}]': "other",
        '{"a":1,"a":2} x': "not_json", "{'a':1}": "not_json", '{"a":"1\n2"}': "not_json", '{"a":"it\'s \\\\","a":"\\""}': "object", "[1,]": "not_json",
    }
    rows = spark.createDataFrame([(b,) for b in want], "body string")
    got = rows.select("body", E.body_state(F.col("body"), J.parse(F.col("body")))).collect()
    assert dict(map(tuple, got)) == want


def test_repeated_keys_count_once(spark):
    bodies = ['{"a":1,"a":2,"b":{"c":3}}', '{"a":1,"b":2}', "{}", "[]"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "envelope_id long, body string")
    assert {r.envelope_id: r.top_keys for r in E.decode_bodies(rows, "incident").collect()} == {0: 2, 1: 2, 2: 0, 3: None}


def test_copies_differ_when_a_value_moves_to_another_column(spark):
    env = spark.createDataFrame([(1, "Main", None), (1, None, "Main"), (2, None, "x"), (2, None, "x")], "envelope_id long, a string, b string")
    assert {r.envelope_id: r.identical for r in E.envelope_duplicates(env, "incident").collect()} == {1: False, 2: True}


def test_moved_attribute_makes_incident_copies_differ(spark):
    base = spark.range(2).select(F.lit("r").alias("region"), F.lit(0).alias("date"), F.lit("i").alias("incedent_id"), "id")
    first, second = ATTRS[-2:]
    rows = base.select(
        "region", "date", "incedent_id", *[F.lit(None).cast("string").alias(a) for a in ATTRS[:-2]],
        F.when(F.col("id") == 0, "x").alias(first), F.when(F.col("id") == 1, "x").alias(second),
    )
    assert [r.identical for r in duplicates_in_snapshot(rows).collect()] == [False]


def test_huge_epoch_gives_null(spark):
    got = spark.createDataFrame([(10**16,), (-(10**17),), (61,)], "s long").select(epoch_minute(F.col("s")).cast("long")).collect()
    assert [r[0] for r in got] == [None, None, 60]


def test_zone_names_without_a_region_count(spark):
    names = {r.timezone for r in known_zones(spark).collect()}
    assert {"Singapore", "Japan", "CET", "UTC", "Europe/Berlin"} <= names and "Nowhere" not in names


def test_numbers_without_exponent(spark):
    numbers = [0.0005, -0.00012345, 12.5, 0.0, 1e-9, 179.999]
    got = spark.createDataFrame([(x,) for x in numbers], "x double").select(plain_number(F.col("x"))).collect()
    assert [r[0] for r in got] == ["0.0005", "-0.00012345", "12.5", "0.0", "0.000000001", "179.999"]


def test_nearest_site_on_the_date_line(spark):
    points = spark.createDataFrame([(-179.5, 0.0), (179.6, 0.0)], "lon double, lat double")
    sites = spark.createDataFrame([("line", 180.0, 0.0), ("far", 100.0, 0.0)], "name string, lon double, lat double")
    assert {r.name for r in spatial.nearest(points, sites).collect()} == {"line"}
