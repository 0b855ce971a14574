"""Recurring congestion, impact of works and delay surges against plain loops."""

import datetime as dt
import zoneinfo
from collections import defaultdict

import pytest
from test_regions import km
from test_streams import _land, _split

from roadfeed.operators import roads
from roadfeed.plans import incidents as PI
from roadfeed.plans import regions as P
from roadfeed.plans import weather as PW
from roadfeed.sources import tables
from roadfeed.streaming import derived as D
from roadfeed.streaming import incidents as SI

DAY = dt.timedelta(days=1)


def utc(t):
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def test_recurring_congestion(spark, medium):
    zone, latest = {}, {}
    for w in PW.weather_current(spark, medium).select("city", "minute", "timezone").collect():
        if w.timezone in zoneinfo.available_timezones() and w.minute >= latest.get(w.city, w.minute):
            latest[w.city], zone[w.city] = w.minute, w.timezone
    city = {r.region: r.city for r in P.region_cities(spark, medium).collect()}
    regions = {b.region for b in tables.boxes(spark, medium).collect()}

    def slot(region, date):
        local = utc(date).astimezone(zoneinfo.ZoneInfo(zone.get(city.get(region), "UTC")))
        return (region, local.isoweekday(), local.hour), local.date()

    dates, congested, delays = defaultdict(set), defaultdict(set), defaultdict(list)
    for k in PI.incident_replace_by_key(spark, medium).collect():
        key, day = slot(k.region, k.snapshot)
        dates[key].add(day)
    for r in PI.incident_rows(spark, medium).select("region", "date", "road", "delay").collect():
        if r.region in regions and r.road is not None and (r.delay or 0) > 0:
            key, day = slot(r.region, r.date)
            congested[key, r.road].add(day)
            delays[key, r.road].append(r.delay)
    want = {(*key, road): (len(dates[key]), len(days), sum(delays[key, road]) / len(delays[key, road]))
            for (key, road), days in congested.items() if len(days) > 1}
    got = P.recurring_congestion(spark, medium).collect()
    assert len(got) == len(want) > 0
    for r in got:
        n, c, delay = want[r.region, r.weekday, r.hour, r.road]
        assert (r.n_dates, r.n_congested, r.share, r.avg_delay) == (n, c, pytest.approx(c / n), pytest.approx(delay))


def test_repeated_hour_counts_once(spark):
    """Made-up snapshots before and after clocks go back in New York, and a week later."""
    at = [dt.datetime(2026, 11, 1, 5, 30), dt.datetime(2026, 11, 1, 6, 30), dt.datetime(2026, 11, 8, 6, 30)]
    kept = spark.createDataFrame([("r", utc(t)) for t in at], "region string, snapshot timestamp")
    rows = spark.createDataFrame([("r", utc(t), "I-1", 60) for t in at], "region string, date timestamp, road string, delay bigint")
    zones = spark.createDataFrame([("r", "America/New_York")], "region string, zone string")
    assert [tuple(r) for r in roads.recurring_congestion(rows, kept, zones).collect()] == [("r", "I-1", 7, 1, 2, 2, 1.0, 60.0)]


@pytest.mark.parametrize("radius", [5.0, 20.0])
def test_works_impact(spark, small, radius):
    rows = [r for r in PI.incident_rows(spark, small).collect()]
    kept = defaultdict(list)
    for k in PI.incident_replace_by_key(spark, small).collect():
        kept[k.region].append(k.snapshot)
    first, nearby = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.date, r.cluster_pos, r.incident_pos)):
        first.setdefault((r.region, r.incedent_id), tuple(r.location.coordinates))
        if r.delay and None not in r.location.coordinates:
            nearby[r.region].append(r)
    works = [w for w in PI.incident_lifecycle(spark, small).collect()
             if w.category in ("Lane Closed", "Road Closed", "Road Works") and None not in first[w.region, w.incedent_id]]
    got = {(r.region, r.incedent_id): r for r in P.roadworks_impact(spark, small, radius).collect()}
    assert len(got) == len(works) > 0
    changed = 0
    for w in works:
        xy = first[w.region, w.incedent_id]
        near = [(r.date, r.delay) for r in nearby[w.region]
                if w.first_seen - DAY <= r.date <= w.last_seen and r.incedent_id != w.incedent_id and km(xy, tuple(r.location.coordinates)) <= radius]
        during = [t for t in kept[w.region] if w.first_seen <= t <= w.last_seen]
        before = [t for t in kept[w.region] if w.first_seen - DAY <= t < w.first_seen]
        a = sum(d for t, d in near if t >= w.first_seen) / len(during)
        b = sum(d for t, d in near if t < w.first_seen) / len(before) if before else None
        r = got[w.region, w.incedent_id]
        assert (r.n_during, r.n_before, r.avg_during) == (len(during), len(before), pytest.approx(a))
        assert r.avg_before == (None if b is None else pytest.approx(b)) and r.ratio == (pytest.approx(a / b) if b else None)
        changed += bool(b)
    assert changed


def plain_surges(totals, factor, days):
    """totals: region -> sorted (date, total)."""
    found = []
    for region, seen in totals.items():
        run = None
        for i, (date, total) in enumerate(seen):
            past = [x for t, x in seen[:i] if t >= date - days * DAY]
            usual = sum(past) / len(past) if past else None
            if usual is not None and total > factor * usual:
                run = run or [region, date, None, 0, total, pytest.approx(usual)]
                run[3], run[4] = run[3] + 1, max(run[4], total)
            elif run:
                found, run = [*found, (*run[:2], date, *run[3:])], None
        found += [tuple(run)] if run else []
    return sorted(found, key=lambda r: r[:2])


def test_surges_follow_late_envelopes_and_a_restart(spark, medium, scratch):
    parts = _split(medium, "incident_envelopes", scratch, 3)
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    for some in (parts[1:], parts[:1]):  # the oldest land last
        _land(some, landing)
        SI.run_incident_stream(spark, landing, work, f"{work}/objects", on_change=D.delay_total_updater(f"{work}/totals"))
    sums = defaultdict(int)
    for r in PI.incident_rows(spark, medium).select("region", "date", "delay").collect():
        sums[r.region, r.date] += r.delay or 0
    totals = defaultdict(list)
    for k in sorted(PI.incident_replace_by_key(spark, medium).collect(), key=lambda k: k.snapshot):
        totals[k.region].append((k.snapshot, sums[k.region, k.snapshot]))
    got = D.current_surges(spark, f"{work}/totals").select("region", "surge_start", "surge_end", "n_snapshots", "peak_delay", "usual_delay")
    want = plain_surges(totals, 2, 7)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == want and want
