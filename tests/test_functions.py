"""Column expressions on hand-written values."""

import datetime as dt

from pyspark.sql import functions as F

from roadfeed.functions import codes, geo
from roadfeed.functions import json as J
from roadfeed.functions import text as T
from roadfeed.functions import time as TM
from roadfeed.sinks.render import csv_field


def _one(spark, col, body):
    df = spark.createDataFrame([(body,)], "body string").select(J.parse(F.col("body")).alias("v"))
    return df.select(col(F.col("v")).alias("x")).first()["x"]


def test_category_codes(spark):
    cases = {"6": "Jam", "6.0": "Jam", "0": "Unknown", "12": "Detour", "1.0": "Accident",
             '"6"': "Invalid Category", "true": "Invalid Category", "13": "Invalid Category",
             "-1": "Invalid Category", "1.5": "Invalid Category", "null": "Invalid Category",
             "[6]": "Invalid Category", '{"a":6}': "Invalid Category"}
    for code, label in cases.items():
        got = _one(spark, lambda v: codes.category(J.node(v, "$.ic")), '{"ic": %s}' % code)
        assert got == label, code
    assert _one(spark, lambda v: codes.category(J.node(v, "$.ic")), "{}") == "Invalid Category"


def test_magnitude_codes(spark):
    for code, label in {"0": "Unknown", "4": "Undefined", "3.0": "Major", "5": "Invalid Magnitude",
                        "-1": "Invalid Magnitude", '"3"': "Invalid Magnitude"}.items():
        assert _one(spark, lambda v: codes.magnitude(J.node(v, "$.ty")), '{"ty": %s}' % code) == label


def test_typed_readers(spark):
    body = '{"a": 2.0, "b": 2.5, "c": "41.5", "d": null, "e": true, "f": 7}'
    assert _one(spark, lambda v: J.integral(J.node(v, "$.a")), body) == 2
    assert _one(spark, lambda v: J.integral(J.node(v, "$.b")), body) is None
    assert _one(spark, lambda v: J.number(J.node(v, "$.c")), body) is None
    assert _one(spark, lambda v: J.number(J.node(v, "$.b")), body) == 2.5
    assert _one(spark, lambda v: J.text(J.node(v, "$.d")), body) is None
    assert _one(spark, lambda v: J.text(J.node(v, "$.f")), body) == "7"
    assert _one(spark, lambda v: J.text(J.node(v, "$.e")), body) == "true"
    assert _one(spark, lambda v: J.has(v, "$.d"), body) is True
    assert _one(spark, lambda v: J.has(v, "$.zz"), body) is False


def test_http_dates(spark):
    rows = [("Mon, 06 Jan 2020 14:35:42 GMT",), ("Mon, 06 Jan 2020 14:35:59 UTC",),
            ("Tue, 31 Feb 2026 01:00:00 GMT",), ("2026-10-19T01:00:00Z",), ("Sun, 06 Jan 2020 14:35:42 GMT",),
            ("Mon, 06 Jan 2020 14:35:42 CET",)]
    df = spark.createDataFrame(rows, "d string").select("d", TM.http_date_minute(F.col("d")).alias("m"),
                                                         TM.utc_text(TM.http_date_minute(F.col("d"))).alias("t"))
    got = {r["d"]: r["t"] for r in df.collect()}
    assert got["Mon, 06 Jan 2020 14:35:42 GMT"] == "2020-01-06T14:35:00"
    assert got["Mon, 06 Jan 2020 14:35:59 UTC"] == "2020-01-06T14:35:00"
    assert got["Tue, 31 Feb 2026 01:00:00 GMT"] is None
    assert got["2026-10-19T01:00:00Z"] is None
    # the weekday name is not checked against the date
    assert got["Sun, 06 Jan 2020 14:35:42 GMT"] == "2020-01-06T14:35:00"
    assert got["Mon, 06 Jan 2020 14:35:42 CET"] is None


def test_time_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("Mon, 06 Jan 2020 23:59:42 GMT",)], "d string")
        r = df.select(TM.utc_text(TM.http_date_minute(F.col("d"))).alias("t"),
                      TM.utc_day(TM.http_date_minute(F.col("d"))).alias("day")).first()
        assert r["t"] == "2020-01-06T23:59:00"
        assert r["day"] == dt.date(2020, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_minute_in_zone_shares_text_when_clocks_go_back(spark):
    df = spark.createDataFrame([(1572759000,), (1572762600,)], "ts long")
    texts = [r["t"] for r in df.select(
        TM.utc_text(TM.epoch_minute(F.unix_seconds(TM.wall_clock(F.timestamp_seconds("ts"), "America/New_York"))))
        .alias("t")).collect()]
    assert texts == ["2019-11-03T01:30:00", "2019-11-03T01:30:00"]


def test_slug_and_keys(spark):
    df = spark.createDataFrame([("St. Louis",), ("Salt Lake City",), (" two  spaces ",), ("Île-de-X",)], "c string")
    got = [r["s"] for r in df.select(T.slug(F.col("c")).alias("s")).collect()]
    assert got == ["St._Louis", "Salt_Lake_City", "_two__spaces_", "Île-de-X"]
    key = df.limit(1).select(T.weather_object_key(F.col("c"), F.lit("current"),
                                                  F.lit(dt.datetime(2020, 1, 6, 14, 35, tzinfo=dt.timezone.utc)))).first()[0]
    assert key == "traffic/weather/St._Louis/current/2020-01-06T14:35:00.json.gz"


def test_redaction(spark):
    # made-up error texts with made-up keys
    inc = "429 Client Error for url: https://h/x/json?projection=EPSG4326&key=abc123&z=1 tail"
    fc = "500 Server Error for url: https://h/forecast/deadbeef/20.1,-139.8"
    df = spark.createDataFrame([(inc, fc)], "i string, f string")
    r = df.select(T.redact_incident_error(F.col("i")).alias("i"), T.redact_forecast_error(F.col("f")).alias("f")).first()
    assert r["i"] == "429 Client Error for url: https://h/x/json?projection=EPSG4326&key=REDACTED&z=1 tail"
    assert r["f"] == "500 Server Error for url: https://h/forecast/REDACTED/20.1,-139.8"
    assert "abc123" not in r["i"] and "deadbeef" not in r["f"]


def test_csv_quoting(spark):
    vals = ["plain", "a,b", 'say "hi"', "two\nlines", "  padded  ", "", None, "é"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r["q"] for r in df.select(csv_field(F.col("s")).alias("q")).collect()]
    assert got == ["plain", '"a,b"', '"say ""hi"""', '"two\nlines"', "  padded  ", "", "", "é"]


def test_haversine(spark):
    d = spark.range(1).select(geo.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert abs(d - 111.19492664455873) < 1e-6


def test_prefix_scan_across_ranges(spark):
    import random

    from roadfeed.operators.scan import running_max_before

    rng = random.Random(3)
    ids = rng.sample(range(10**12, 10**12 + 10**6), 500)
    rows = [(i, rng.randint(0, 10**6)) for i in ids]
    df = spark.createDataFrame(rows, "id long, v long")
    for ranges in (1, 3, 7, 1024):
        got = {r.id: r.best for r in running_max_before(df, "id", "v", "best", ranges=ranges).collect()}
        best, exp = None, {}
        for i, v in sorted(rows):
            exp[i] = best
            best = v if best is None else max(best, v)
        assert got == exp, ranges
