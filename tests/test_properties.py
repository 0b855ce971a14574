"""Randomised bodies: every field may take any JSON type; Spark must follow the
same rules as the brute-force version.  All generated data is made up."""

import datetime as dt
import json
import math
import random

import brute
from roadfeed.operators import incidents as I
from roadfeed.sources.tables import INCIDENT_ENVELOPE_SCHEMA

VALUES = [None, 0, 1, 6, 6.0, 12, 13, -1, 1.5, 2.0, "6", "", "  x ", "é,\"q\"\nline", True, False, [1], {"a": 1},
          1e3, 123456789012]


def _value(rng):
    return rng.choice(VALUES)


def _incident(rng):
    inc = {}
    for key in ["id", "ic", "ty", "d", "ed", "c", "f", "t", "l", "dl", "r", "cpoi"]:
        if rng.random() < 0.8:
            inc[key] = _value(rng)
    if rng.random() < 0.9:
        p = {}
        for k in ["x", "y"]:
            if rng.random() < 0.9:
                p[k] = rng.choice([None, -87.5, 41, "1.0", 2.25])
        inc["p"] = p if rng.random() < 0.95 else rng.choice([None, [1, 2], "p"])
    return inc


def _body(rng):
    poi = []
    for _ in range(rng.randint(0, 4)):
        r = rng.random()
        if r < 0.6:
            poi.append({"id": _value(rng), "cpoi": [_incident(rng) for _ in range(rng.randint(0, 3))]})
        elif r < 0.7:
            poi.append({"id": "c", "cpoi": rng.choice([None, {}, "x"])})
        elif r < 0.9:
            poi.append(_incident(rng))
        else:
            poi.append(_value(rng))
    tm = {"@id": _value(rng), "poi": poi}
    if rng.random() < 0.05:
        del tm["@id"]
    return {"tm": tm}


def test_random_bodies_follow_the_rules(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 10, 19, 12, 0, tzinfo=dt.timezone.utc)
    rows = []
    for n in range(400):
        body = json.dumps(_body(rng))
        date = t0 + dt.timedelta(minutes=n)
        rows.append((n, f"r{n % 3}", date, 200, None, date.strftime("%a, %d %b %Y %H:%M:%S GMT"), body))
    env = spark.createDataFrame(rows, INCIDENT_ENVELOPE_SCHEMA)
    py = [dict(zip(["envelope_id", "region", "fetched_at", "status", "error", "http_date", "body"], r)) for r in rows]

    got_reasons = {r.envelope_id: r.reason for r in I.rejects(I.parse_incidents(env)).collect()}
    assert got_reasons == {r["envelope_id"]: brute.incident_reason(r) for r in py}

    exp = {}
    for r in py:
        if brute.incident_reason(r) is not None:
            continue
        for cp, ip, model, inc in brute.flatten(r):
            exp[(r["envelope_id"], cp, ip)] = (
                model, brute.text(inc["id"]),
                brute.decode(inc["ic"], brute.CATEGORY, "Invalid Category"),
                brute.decode(inc["ty"], brute.MAGNITUDE, "Invalid Magnitude"),
                brute.text(inc.get("d")), brute.integral(inc.get("l")), brute.integral(inc.get("dl")),
                float(inc["p"]["x"]) if brute.is_num(inc["p"]["x"]) else None,
            )
    kept = I.kept_envelopes(I.parse_incidents(env)).select("envelope_id", "region", "snapshot")
    rows_df = I.incident_rows(I.kept_envelopes(I.parse_incidents(env)))
    got = {}
    ids = {(k.region, k.snapshot): k.envelope_id for k in kept.collect()}
    for g in rows_df.collect():
        x = g.location.coordinates[0]
        got[(ids[(g.region, g.date)], g.cluster_pos, g.incident_pos)] = (
            g.traffic_model_id, g.incedent_id, g.category, g.magnitude, g.description, g.length, g.delay,
            None if x is None or (isinstance(x, float) and math.isnan(x)) else x,
        )
    assert got == exp


FORECAST_KEYS = ["time", "summary", "nearestStormDistance", "visibility", "temperature", "apparentTemperature",
                 "windSpeed", "windGust", "uvIndex", "cloudCover", "precipType", "precipProbability",
                 "precipIntensity", "precipIntensityError"]


def _forecast(rng, n):
    cur = {}
    for k in FORECAST_KEYS:
        if rng.random() < 0.93:
            cur[k] = _value(rng)
    if rng.random() < 0.9:
        cur["time"] = 1792368000 + 60 * n + rng.choice([0, 59, 0.0, 30])
    body = {"currently": cur}
    for k in ["latitude", "longitude", "timezone"]:
        if rng.random() < 0.95:
            body[k] = rng.choice([41.5, -87.25, "UTC", None, 3])
    if rng.random() < 0.3:
        body["alerts"] = rng.choice([None, [], {"title": "t", "uri": "u"}, [{"uri": "a"}, None, 5]])
    return body


def test_random_forecasts_follow_the_rules(spark):
    from roadfeed.operators import weather as W
    from roadfeed.sources.tables import FORECAST_ENVELOPE_SCHEMA

    rng = random.Random(11)
    t0 = dt.datetime(2026, 10, 19, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(n, f"c{n % 4}", t0 + dt.timedelta(seconds=n), 200, None, json.dumps(_forecast(rng, n // 2)))
            for n in range(400)]
    env = spark.createDataFrame(rows, FORECAST_ENVELOPE_SCHEMA)
    py = [dict(zip(["envelope_id", "city", "fetched_at", "status", "error", "body"], r)) for r in rows]
    parsed = W.parse_forecasts(env)
    assert {r.envelope_id: r.reason for r in W.rejects(parsed).collect()} == {
        r["envelope_id"]: brute.forecast_reason(r) for r in py}

    best = {}
    for r in py:
        if brute.forecast_reason(r) is not None:
            continue
        o = json.loads(r["body"])
        t = brute.integral(o["currently"]["time"])
        if t is None:
            continue
        key = (r["city"], t - t % 60)
        if key not in best or (r["fetched_at"], r["envelope_id"]) > (best[key]["fetched_at"], best[key]["envelope_id"]):
            best[key] = r
    got = {(g.city, int(g.minute.timestamp())): g for g in W.current(W.kept_forecasts(parsed)).collect()}
    assert set(got) == set(best)
    for key, r in best.items():
        c = json.loads(r["body"])["currently"]
        g = got[key]
        assert g.temp == brute.number(c["temperature"])
        assert g.uv_index == brute.integral(c["uvIndex"])
        assert g.summary == (c["summary"] if isinstance(c["summary"], str) else None)
        assert g.precip_type == (c.get("precipType") if isinstance(c.get("precipType"), str) else None)
        assert g.precip_intensity_error == brute.number(c.get("precipIntensityError"))
