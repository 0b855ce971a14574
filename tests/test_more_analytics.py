"""More jobs against plain-Python computations over the same tables."""

import datetime as dt
import json
import statistics
import unicodedata
import zoneinfo
from collections import defaultdict

import brute
from roadfeed.plans import cities as PC
from roadfeed.plans import feeds as PF
from roadfeed.plans import incidents as PI
from roadfeed.plans import weather as PW


def _naive(t):
    return t.replace(tzinfo=None) if t is not None else None


def test_snapshot_diff(spark, odd):
    per = defaultdict(dict)
    for r in sorted(brute.incident_rows(odd), key=lambda r: (r["cluster_pos"], r["incident_pos"])):
        if r["incedent_id"] is not None:
            per[(r["region"], r["date"])].setdefault(
                r["incedent_id"], (r["category"], r["magnitude"], r["delay"], r["description"], r["road"]))
    snaps = defaultdict(list)
    for (region, snap) in brute.incident_replace_by_key(odd):
        snaps[region].append(snap)
    exp = set()
    for region, ss in snaps.items():
        prev = None
        for s in sorted(ss):
            now, before = per.get((region, s), {}), per.get((region, prev), {}) if prev else {}
            for i in now.keys() | before.keys():
                if i not in before:
                    exp.add((region, _naive(s), _naive(prev), i, "added"))
                elif i not in now:
                    exp.add((region, _naive(s), _naive(prev), i, "removed"))
                elif now[i] != before[i]:
                    exp.add((region, _naive(s), _naive(prev), i, "changed"))
            prev = s
    got = {(r.region, _naive(r.date), _naive(r.prev_date), r.incedent_id, r.change)
           for r in PI.snapshot_diff(spark, odd).collect()}
    assert got == exp


def _kind_wrong(x, kind):
    if x is brute._ABSENT or x is None:
        return False
    if kind == "text":
        return not isinstance(x, str)
    if kind == "number":
        return not brute.is_num(x)
    return brute.integral(x) is None


def test_body_type_warnings(spark, odd):
    from roadfeed.operators.health import FORECAST_FIELD_TYPES, INCIDENT_FIELD_TYPES

    def get(o, path):
        for p in path.split("."):
            if not isinstance(o, dict) or p not in o:
                return brute._ABSENT
            o = o[p]
        return o

    exp = defaultdict(int)
    for r in brute.accepted_incidents(odd):
        for _, _, _, inc in brute.flatten(r):
            for path, kind in INCIDENT_FIELD_TYPES:
                if _kind_wrong(get(inc, path), kind):
                    exp[("incident", r["envelope_id"], path)] += 1
    for r in brute.distinct_by_id(brute.rows(odd, "forecast_envelopes")):
        if brute.forecast_reason(r) is None:
            o = json.loads(r["body"])
            for path, kind in FORECAST_FIELD_TYPES:
                if _kind_wrong(get(o, path), kind):
                    exp[("forecast", r["envelope_id"], path)] += 1
    got = {(r.feed, r.envelope_id, r.field): r.n_values for r in PF.body_type_warnings(spark, odd).collect()}
    assert got == dict(exp)


def test_outside_box(spark, odd):
    boxes = {r["region"]: [float(x) for x in r["bbox"].split(",")] for r in brute.rows(odd, "boxes")}
    exp = defaultdict(set)
    for r in brute.accepted_incidents(odd):
        if r["region"] not in boxes:
            continue
        lo_lat, lo_lon, hi_lat, hi_lon = boxes[r["region"]]
        for _, _, _, inc in brute.flatten(r):
            x, y = inc["p"]["x"], inc["p"]["y"]
            if brute.is_num(x) and brute.is_num(y) and (y < lo_lat or y > hi_lat or x < lo_lon or x > hi_lon):
                exp[(r["region"], brute.text(inc["id"]), float(x), float(y))].add(r["envelope_id"])
    got = {(r.region, r.incident_id, r.x, r.y): r.n_envelopes for r in PI.incident_outside_box(spark, odd).collect()}
    assert got == {k: len(v) for k, v in exp.items()}


def test_fetch_status_summary(spark, odd):
    exp = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for feed, table, target, reason in [("incident", "incident_envelopes", "region", brute.incident_reason),
                                        ("forecast", "forecast_envelopes", "city", brute.forecast_reason)]:
        for r in brute.distinct_by_id(brute.rows(odd, table)):
            s = r["status"]
            e = exp[(feed, r[target], r["fetched_at"].date())]
            e[0] += 1
            e[1] += s == 200
            e[2] += s is not None and 400 <= s <= 499
            e[3] += s is not None and 500 <= s <= 599
            e[4] += s is None
            e[5] += s == 200 and reason(r) is not None
    got = {(r.feed, r.target, r.day): [r.n_requests, r.n_ok, r.n_client_error, r.n_server_error, r.n_timeout,
                                       r.n_rejected] for r in PF.fetch_status_summary(spark, odd).collect()}
    assert got == dict(exp)


def test_city_name_duplicates(spark, data_dir):
    # made-up city list: case, spacing and Unicode-form variants of one name
    rows = [("Saint Étienne", 1.0, 2.0), ("saint  étienne ", 1.0, 2.0), ("SAINT ÉTIENNE", 1.5, 2.0),
            ("Saint Étienne", 1.0, 2.0), ("Other", None, 1.0), ("Other", 3.0, 4.0)]
    df = spark.createDataFrame(rows, "city_name string, lon double, lat double")
    from roadfeed.operators import cities as C

    got = {r.norm_name: (r.n_rows, r.n_variants, r.n_coords) for r in C.name_duplicates(df).collect()}
    assert got == {"saint étienne": (4, 3, 2), "other": (2, 1, 1)}
    assert unicodedata.normalize("NFC", "É") == "É"
    assert PC.city_name_duplicates(spark, f"{data_dir}/odd").count() >= 1


def test_daily_local_and_anomalies(spark, medium):
    cur = brute.weather_current(medium)
    exp = defaultdict(list)
    by_city = defaultdict(list)
    for (city, m), c in cur.items():
        if c["temp"] is None:
            continue
        by_city[city].append((m, c["temp"]))
        if c["timezone"] in zoneinfo.available_timezones():
            day = dt.datetime.fromtimestamp(c["ts"], zoneinfo.ZoneInfo(c["timezone"])).date()
            exp[(city, day)].append(c["temp"])
    got = {(r.city, r.local_day): (r.min_temp, r.max_temp, r.n_obs) for r in PW.weather_daily_local(spark, medium).collect()}
    assert got == {k: (min(v), max(v), len(v)) for k, v in exp.items()}
    flagged = set()
    for city, obs in by_city.items():
        temps = [t for _, t in obs]
        mean, sd = statistics.fmean(temps), statistics.pstdev(temps)
        if sd > 0:
            flagged |= {(city, m) for m, t in obs if abs((t - mean) / sd) > 3}
    got = {(r.city, int(r.minute.timestamp())) for r in PW.temperature_anomalies(spark, medium).collect()}
    assert got == flagged
