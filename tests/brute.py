"""Plain-Python brute-force versions of the feed rules, used as test expectations.

They read the same parquet tables with pyarrow and follow the documented
rules directly with Python's json module, one envelope at a time.  Only for
small test tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

CATEGORY = ["Unknown", "Accident", "Fog", "Dangerous Conditions", "Rain", "Ice", "Jam",
            "Lane Closed", "Road Closed", "Road Works", "Wind", "Flooding", "Detour"]
MAGNITUDE = ["Unknown", "Minor", "Moderate", "Major", "Undefined"]
_DATE = re.compile(r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) (?:GMT|UTC)$")
_ABSENT = object()


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_by_id(rs):
    seen = {}
    for r in rs:
        seen.setdefault(r["envelope_id"], r)
    return list(seen.values())


def loads(body):
    if body is None:
        return _ABSENT
    try:
        return json.loads(body)
    except ValueError:
        return _ABSENT


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def parse_http_date(text):
    if text is None:
        return None
    m = _DATE.match(text)
    if not m:
        return None
    try:
        t = datetime.strptime(m.group(1), "%d %b %Y %H:%M:%S")
    except ValueError:
        return None
    return t.replace(tzinfo=timezone.utc)


def minute(t):
    return None if t is None else t.replace(second=0, microsecond=0)


def incident_reason(r):
    if r["status"] != 200:
        return "status"
    o = loads(r["body"])
    if not isinstance(o, dict):
        return "not_json"
    tm = o.get("tm", _ABSENT)
    if not isinstance(tm, dict):
        return "no_tm"
    if "@id" not in tm or not isinstance(tm.get("poi"), list):
        return "no_poi"
    for e in tm["poi"]:
        if isinstance(e, dict) and "cpoi" in e and not isinstance(e["cpoi"], list):
            return "null_cpoi"
    for e in tm["poi"]:
        if isinstance(e, dict) and "cpoi" in e:
            for i in e["cpoi"]:
                if not isinstance(i, dict) or not all(k in i for k in ("id", "p", "ic", "ty")):
                    return "missing_key"
                if not isinstance(i["p"], dict) or "x" not in i["p"] or "y" not in i["p"]:
                    return "missing_key"
    if parse_http_date(r["http_date"]) is None:
        return "bad_date"
    return None


def canonical(x):
    """A JSON value with integral floats written as integers (6.0 as 6), the
    canonical number form of a parsed value."""
    if isinstance(x, float) and x.is_integer() and abs(x) < 1e18:
        return int(x)
    if isinstance(x, list):
        return [canonical(v) for v in x]
    if isinstance(x, dict):
        return {k: canonical(v) for k, v in x.items()}
    return x


def text(x):
    if x is _ABSENT or x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(canonical(x), separators=(",", ":"))


def integral(x):
    if is_num(x) and math.isfinite(x) and float(x) == math.floor(x):
        return int(x)
    return None


def decode(x, labels, invalid):
    if is_num(x) and float(x) == math.floor(x) and 0 <= x < len(labels):
        return labels[int(x)]
    return invalid


def incident_rejects(root):
    return {r["envelope_id"]: incident_reason(r) for r in distinct_by_id(rows(root, "incident_envelopes"))}


def accepted_incidents(root):
    return [r for r in distinct_by_id(rows(root, "incident_envelopes")) if incident_reason(r) is None]


def incident_replace_by_key(root):
    best = {}
    cands = {}
    for r in accepted_incidents(root):
        key = (r["region"], minute(parse_http_date(r["http_date"])))
        cands.setdefault(key, set()).add(r["envelope_id"])
        cur = best.get(key)
        if cur is None or (r["fetched_at"], r["envelope_id"]) > (cur["fetched_at"], cur["envelope_id"]):
            best[key] = r
    return {k: (v, len(cands[k])) for k, v in best.items()}


def flatten(r):
    o = json.loads(r["body"])
    model = text(o["tm"]["@id"])
    for cp, e in enumerate(o["tm"]["poi"]):
        if isinstance(e, dict) and "cpoi" in e:
            for ip, i in enumerate(e["cpoi"]):
                yield cp, ip, model, i


def incident_rows(root):
    out = []
    for (region, snap), (r, _) in incident_replace_by_key(root).items():
        for cp, ip, model, i in flatten(r):
            p = i["p"]
            out.append({
                "region": region, "traffic_model_id": model, "incedent_id": text(i["id"]),
                "date": snap,
                "x": float(p["x"]) if is_num(p["x"]) else None,
                "y": float(p["y"]) if is_num(p["y"]) else None,
                "category": decode(i["ic"], CATEGORY, "Invalid Category"),
                "magnitude": decode(i["ty"], MAGNITUDE, "Invalid Magnitude"),
                "description": text(i.get("d")), "estimated_end": text(i.get("ed")),
                "cause": text(i.get("c")), "from_street": text(i.get("f")),
                "to_street": text(i.get("t")), "length": integral(i.get("l")),
                "delay": integral(i.get("dl")), "road": text(i.get("r")),
                "cluster_pos": cp, "incident_pos": ip,
            })
    return out


FORECAST_REQUIRED = ["time", "summary", "nearestStormDistance", "visibility", "temperature",
                     "apparentTemperature", "windSpeed", "windGust", "uvIndex", "cloudCover",
                     "precipProbability", "precipIntensity"]


def forecast_reason(r):
    if r["status"] != 200:
        return "status"
    o = loads(r["body"])
    if not isinstance(o, dict):
        return "not_json"
    if not all(k in o for k in ("latitude", "longitude", "timezone")):
        return "missing_key"
    if not isinstance(o.get("currently"), dict):
        return "missing_key"
    if not all(k in o["currently"] for k in FORECAST_REQUIRED):
        return "missing_key"
    return None


def forecast_replace_by_key(root):
    best, cands = {}, {}
    for r in distinct_by_id(rows(root, "forecast_envelopes")):
        if forecast_reason(r) is not None:
            continue
        t = integral(json.loads(r["body"])["currently"]["time"])
        if t is None:
            continue
        key = (r["city"], t - t % 60)
        cands.setdefault(key, set()).add(r["envelope_id"])
        cur = best.get(key)
        if cur is None or (r["fetched_at"], r["envelope_id"]) > (cur["fetched_at"], cur["envelope_id"]):
            best[key] = r
    return {k: (v, len(cands[k])) for k, v in best.items()}


def number(x):
    return float(x) if is_num(x) else None


def weather_current(root):
    out = {}
    for (city, m), (r, _) in forecast_replace_by_key(root).items():
        o = json.loads(r["body"])
        c = o["currently"]
        out[(city, m)] = {
            "ts": integral(c["time"]), "timezone": text(o["timezone"]) if isinstance(o["timezone"], str) else None,
            "lon": number(o["longitude"]), "lat": number(o["latitude"]),
            "summary": c["summary"] if isinstance(c["summary"], str) else None,
            "nearest_storm_distance": number(c["nearestStormDistance"]),
            "visibility": number(c["visibility"]), "temp": number(c["temperature"]),
            "apparent_temp": number(c["apparentTemperature"]), "wind_speed": number(c["windSpeed"]),
            "wind_gust": number(c["windGust"]), "uv_index": integral(c["uvIndex"]),
            "cloud_cover": number(c["cloudCover"]),
            "precip_type": c.get("precipType") if isinstance(c.get("precipType"), str) else None,
            "precip_prob": number(c["precipProbability"]),
            "precip_intensity": number(c["precipIntensity"]),
            "precip_intensity_error": number(c.get("precipIntensityError")),
            "alerts": o.get("alerts", _ABSENT),
        }
    return out
