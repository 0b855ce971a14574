"""Region reports and cascades against plain loops over the rows they are made from."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from roadfeed.operators import cascades
from roadfeed.plans import incidents as PI
from roadfeed.plans import regions as P
from roadfeed.plans import weather as PW
from roadfeed.sources import tables

MINUTES_90 = dt.timedelta(minutes=90)


def km(a, b):
    (x1, y1), (x2, y2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def facts(spark, odd):
    """Incident rows, kept snapshots, weather and each region's city, collected."""
    sites = {}
    for c in tables.cities(spark, odd).collect():
        if c.lon is not None and c.lat is not None and abs(c.lon) <= 180 and abs(c.lat) <= 90:
            sites[c.city_name] = min(sites.get(c.city_name, (c.lon, c.lat)), (c.lon, c.lat))
    city = {}
    for b in tables.boxes(spark, odd).collect():
        y1, x1, y2, x2 = map(float, b.bbox.split(","))
        city[b.region] = min((km(((x1 + x2) / 2, (y1 + y2) / 2), p), n) for n, p in sites.items())[1]
    weather = defaultdict(list)
    for w in PW.weather_current(spark, odd).collect():
        weather[w.city].append(w)

    def observed(region, when):
        found = [w for w in weather[city[region]] if when - MINUTES_90 <= w.minute <= when]
        return max(found, key=lambda w: w.minute, default=None)

    kept = PI.incident_replace_by_key(spark, odd).collect()
    return PI.incident_rows(spark, odd).collect(), kept, city, observed


def test_health_adds_up(spark, odd):
    rows = P.region_daily_health(spark, odd).collect()
    coverage = {(r.region, r.day): (r.n_covered, r.coverage) for r in PI.snapshot_coverage(spark, odd).collect()}
    assert {(r.region, r.day): (r.n_covered, r.coverage) for r in rows} == coverage and len(rows) == len(coverage)
    reasons = ["n_accepted", "n_not_json", "n_no_tm", "n_no_poi", "n_null_cpoi", "n_missing_key", "n_bad_date"]
    assert all(r.n_ok == sum(r[c] for c in reasons) for r in rows)
    checked = PI.parsed_incidents(spark, odd).select("envelope_id", "accepted").distinct().collect()
    assert sum(r.n_requests for r in rows) == len(checked)
    assert sum(r.n_accepted for r in rows) == sum(r.accepted for r in checked) > 0


def test_situation(spark, odd, facts):
    rows, kept, city, observed = facts
    alerts = PW.alerts_dedup(spark, odd).collect()
    board = {r.region: r for r in P.region_situation_board(spark, odd).collect()}
    assert set(board) == set(city)
    for region, got in board.items():
        snapshot = max((k.snapshot for k in kept if k.region == region), default=None)
        if snapshot is None:
            assert list(got)[1:] == [None] * 8
            continue
        first = {}
        for r in sorted((r for r in rows if r.region == region and r.date == snapshot),
                        key=lambda r: (r.cluster_pos, r.incident_pos)):
            if r.incedent_id is not None:
                first.setdefault(r.incedent_id, r.delay)
        delays = {i: d for i, d in first.items() if d is not None}
        w = observed(region, snapshot)
        now = snapshot.timestamp()
        assert list(got)[1:] == [
            snapshot, len(first), sum(delays.values()), min(delays, key=lambda i: (-delays[i], i), default=None),
            city[region], w and w.temp, w and w.summary,
            sum(a.city == city[region] and a.ts is not None and a.expires is not None
                and a.ts <= now < a.expires.timestamp() for a in alerts),
        ]


def test_weather_impact(spark, odd, facts):
    rows, kept, city, observed = facts
    condition = {}
    for k in kept:
        if k.region in city and (w := observed(k.region, k.snapshot)):
            condition[k.region, k.snapshot] = w.precip_type or "none"
    expected = {}
    for region in city:
        mine = [r for r in rows if (r.region, r.date) in condition and r.region == region]
        for c in {c for (r, _), c in condition.items() if r == region}:
            n = sum(x == c and r == region for (r, _), x in condition.items())
            for category in {r.category for r in mine}:
                here = [r for r in mine if r.category == category and condition[region, r.date] == c]
                ids = {(r.date, r.incedent_id) for r in here if r.incedent_id is not None}
                delays = [r.delay for r in here if r.delay is not None]
                expected[region, c, category] = (n, len(ids) / n, sum(delays) / len(delays) if delays else None)
    got = P.weather_traffic_impact(spark, odd).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        n, avg, delay = expected[r.region, r.condition, r.category]
        dry = expected.get((r.region, "none", r.category), (0, 0))[1]
        assert (r.n_snapshots, r.avg_incidents) == (n, pytest.approx(avg))
        assert r.avg_delay == (None if delay is None else pytest.approx(delay))
        assert r.ratio == (pytest.approx(avg / dry) if dry else None)


def test_cascades(spark, small):
    first, last = {}, {}
    for r in PI.incident_rows(spark, small).collect():
        if r.incedent_id is not None:
            key, xy = (r.region, r.incedent_id), tuple(r.location.coordinates)
            first[key] = min(first.get(key, (r.date, r.cluster_pos, r.incident_pos, xy)),
                             (r.date, r.cluster_pos, r.incident_pos, xy), key=lambda f: f[:3])
            last[key] = max(last.get(key, r.date), r.date)
    placed = {k: f for k, f in first.items() if None not in f[3]}
    trigger = {}
    for b, (began, _, _, xy) in placed.items():
        near = [(km(xy, f[3]), a) for a, f in placed.items()
                if a[1] != b[1] and f[0] < began <= last[a] and abs(xy[1] - f[3][1]) < 0.2 and km(xy, f[3]) <= 20]
        trigger[b] = min(near)[1] if near else None
    got = P.incident_cascades(spark, small, radius_km=20).collect()
    assert len(got) == len(placed) and any(r.depth > 1 for r in got)
    sizes = defaultdict(int)
    for r in got:
        me, steps = (r.region, r.incedent_id), 0
        assert (r.trigger_region, r.trigger_id) == (trigger[me] or (None, None))
        while trigger[me]:
            me, steps = trigger[me], steps + 1
        assert ((r.root_region, r.root_id), r.depth) == (me, steps)
        sizes[me] += 1
    assert all(r.cascade_size == sizes[r.root_region, r.root_id] for r in got)


def test_long_chains_reach_their_root(spark):
    links = spark.createDataFrame([(i, i - 1 if i else None) for i in range(300)], "id int, trigger int")
    assert {(r.id, r.root, r.depth) for r in cascades.roots(links).collect()} == {(i, 0, i) for i in range(300)}
