"""Delay forecasts: features look back only, and a learned pattern beats the mean."""

import math

from pyspark.sql import functions as F

from roadfeed.operators import delay_forecast as D

START = 1_577_836_800
CITIES = "region string, city string"


def _features(spark, hourly):
    table = spark.createDataFrame(hourly, "region string, hour long, actual double, final double")
    weather = spark.createDataFrame([("c", START + 30 * 60, 50.0, 0.1)], "city string, at long, temp double, precip_intensity double")
    current = weather.select("city", F.timestamp_seconds("at").alias("minute"), "temp", "precip_intensity")
    return D.with_features(table, spark.createDataFrame([("r", "c")], CITIES), current)


def test_hourly_delay_counts_empty_snapshots(spark):
    at = lambda minutes: F.timestamp_seconds(F.lit(START) + F.col(minutes) * 60)
    rows = spark.createDataFrame([("r", 0, 10), ("r", 0, 20), ("r", 5, None), ("r", 70, 7)], "region string, m int, delay long").select("region", at("m").alias("date"), "delay")
    kept = spark.createDataFrame([("r", 0), ("r", 5), ("r", 10), ("r", 70)], "region string, m int").select("region", at("m").alias("snapshot"))
    assert {tuple(r) for r in D.hourly_delay(rows, kept).collect()} == {("r", START, 10.0, 0.0), ("r", START + 3600, 7.0, 7.0)}


def test_features_do_not_see_their_own_or_later_hours(spark):
    hours = [("r", START + 3600 * h, float(h * h % 7), float(h)) for h in range(30)]
    changed = hours[:20] + [(r, h, 1e6, 1e6) for r, h, _, _ in hours[20:]]
    seen = lambda rows: {r.hour: r.asDict() for r in _features(spark, rows).select("hour", "usual", *D.FEATURES).collect()}
    first, second = seen(hours), seen(changed)
    assert all(first[h] == second[h] for h in sorted(first)[:21])
    assert [h for h, f in first.items() if f["temp"]] == [START + 3600]  # weather counts from the next hour on


def test_forecast_beats_the_mean(spark):
    hours = [("r", START + 3600 * h, d, d) for h in range(400) for d in [1000 * math.exp(math.sin(h / 24 * 2 * math.pi))]]
    features = _features(spark, hours).where("usual > 0")
    edge = START + 3600 * 300
    found = D.forecast(D.fit(features.where(F.col("hour") < edge)), features.where(F.col("hour") >= edge)).collect()
    mean = sum(d for _, h, d, _ in hours if h < edge) / 300
    assert len(found) == 100 and all(r.predicted >= 0 for r in found)
    assert sum(abs(r.predicted - r.actual) for r in found) < 0.5 * sum(abs(mean - r.actual) for r in found)


def test_without_a_past_the_usual_delay_is_forecast(spark):
    found = D.forecast(None, _features(spark, [("r", START, 5.0, 5.0), ("r", START + 3600, 9.0, 9.0)])).collect()
    assert sorted(r.predicted for r in found) == [0.0, 5.0]
