"""Analytics against plain-Python computations over the same incident rows."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import brute
from roadfeed.operators import incident_analytics as A
from roadfeed.operators import cities as C
from roadfeed.operators.spatial import nearest, nearest_around
from roadfeed.operators.weather_analytics import latest_observations
from roadfeed.plans import incidents as PI
from roadfeed.plans import weather as PW
from roadfeed.sources import tables


def _rows(root):
    return brute.incident_rows(root)


def test_lifecycle(spark, odd):
    exp = {}
    for r in _rows(odd):
        if r["incedent_id"] is None:
            continue
        k = (r["region"], r["incedent_id"])
        e = exp.setdefault(k, {"dates": set(), "delays": [], "last": None})
        e["dates"].add(r["date"])
        if r["delay"] is not None:
            e["delays"].append(r["delay"])
        cand = (r["date"], -r["cluster_pos"], -r["incident_pos"])
        if e["last"] is None or cand > e["last"][0]:
            e["last"] = (cand, r["category"], r["magnitude"])
    got = PI.incident_lifecycle(spark, odd).collect()
    assert len(got) == len(exp)
    for g in got:
        e = exp[(g.region, g.incedent_id)]
        assert g.n_snapshots == len(e["dates"])
        assert g.max_delay == (max(e["delays"]) if e["delays"] else None)
        assert (g.category, g.magnitude) == e["last"][1:]


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_street_components_match_union_find(spark, medium):
    edges = [(r["from_street"], r["to_street"]) for r in _rows(medium)
             if r["from_street"] is not None and r["to_street"] is not None]
    exp = _components(edges)
    got = {r.street: (r.component, r.size) for r in PI.street_components(spark, medium).collect()}
    assert got == exp


def test_congestion_cells_match_union_find(spark, medium):
    hot = set()
    for r in _rows(medium):
        if r["category"] == "Jam" and r["delay"] is not None and r["delay"] >= 300 and r["x"] is not None:
            hot.add((r["date"].replace(minute=0, second=0, tzinfo=None), math.floor(r["x"] * 100),
                     math.floor(r["y"] * 100)))
    edges = [(a, a) for a in hot]
    for h, x, y in hot:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                if (h, x + dx, y + dy) in hot:
                    edges.append(((h, x, y), (h, x + dx, y + dy)))
    exp = _components(edges)
    got = PI.congestion_cell_components(spark, medium).collect()
    assert len(got) == len(hot)
    for g in got:
        comp, size = exp[(g.hour.replace(tzinfo=None), g.cell_x, g.cell_y)]
        assert g.component == f"{comp[1]}:{comp[2]}" and g.n_cells == size


def test_nearest_city_is_exact(spark, medium):
    sites = C.valid_cities(tables.cities(spark, medium)).select(F.col("city_name").alias("name"), "lon", "lat")
    pts = spark.createDataFrame(
        [(-87.6, 41.8), (-139.7, 20.7), (0.0, 0.0), (179.9, -10.0), (-100.0, 60.0)], "lon double, lat double")
    got = {(r.lon, r.lat): (r.name, r.distance_km) for r in nearest(pts, sites).collect()}
    s = [(r.name, r.lon, r.lat) for r in sites.collect()]

    def hav(lon1, lat1, lon2, lat2):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))

    for (lon, lat), (name, dist) in got.items():
        best = min(s, key=lambda c: (hav(lon, lat, c[1], c[2]), c[0]))
        assert name == best[0]
        assert abs(dist - hav(lon, lat, best[1], best[2])) < 1e-6
    assert len(got) == 5


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_many_sites_around_many_points_are_never_sorted(spark):
    places = spark.range(300).select((F.col("id") % 20 / 100).alias("lon"), (F.col("id") / 1000).alias("lat"))
    sites = places.select(F.format_string("s%.3f", "lat").alias("name"), "lon", "lat")
    around = nearest_around(places, sites, 1 / 32)
    plan = _plan(around)
    assert "SortAggregate" not in plan and "LeftOuter" in plan
    assert {(r.name, r.distance_km) for r in around.collect()} == {(r.name, 0.0) for r in sites.collect()}


def test_latest_observations_without_pairs(spark):
    at = lambda text: dt.datetime.fromisoformat(f"{text}+00:00")
    seen = [("A", "2026-10-19T23:10", 1.0), ("A", "2026-10-19T23:50", 2.0), ("A", "2026-10-20T00:30", 3.0), ("B", "2026-10-20T00:00", 4.0)]
    current = spark.createDataFrame(
        [(c, at(m), t, "Clear", 0.0, None) for c, m, t in seen],
        "city string, minute timestamp, temp double, summary string, precip_intensity double, precip_type string")
    dates = {("A", "2026-10-19T23:09"): None, ("A", "2026-10-19T23:10"): 1.0, ("A", "2026-10-20T00:29"): 2.0,
             ("A", "2026-10-20T02:00"): 3.0, ("A", "2026-10-20T02:01"): None, ("B", "2026-10-20T01:30"): 4.0, (None, "2026-10-20T00:00"): None}
    wanted = spark.createDataFrame([(c, at(d)) for c, d in dates] * 2, "city string, date timestamp")
    found = latest_observations(wanted, current)
    assert "Join" not in _plan(found)
    assert sorted((r.city, r.date.astimezone(dt.timezone.utc), r.o.temp) for r in found.collect()) == sorted(
        (c, at(d), t) for (c, d), t in dates.items() if t is not None)


def test_regression_matches_numpy(spark, medium):
    by_cat = defaultdict(list)
    for r in _rows(medium):
        if r["length"] is not None and r["delay"] is not None:
            by_cat[r["category"]].append((r["length"], r["delay"]))
    got = {r.category: r for r in PI.delay_length_regression(spark, medium).collect()}
    for cat, pts in by_cat.items():
        x = np.array([p[0] for p in pts], float)
        y = np.array([p[1] for p in pts], float)
        if len(pts) < 2 or x.std() == 0:
            assert cat not in got
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert abs(got[cat].slope - slope) < 1e-6 * max(1, abs(slope))
        assert abs(got[cat].intercept - intercept) < 1e-6 * max(1, abs(intercept))


def test_sketches_within_bounds(spark, medium):
    rows = _rows(medium)
    exact = defaultdict(set)
    for r in rows:
        if r["incedent_id"] is not None:
            exact[(r["region"], r["date"].date())].add(r["incedent_id"])
    for g in PI.approx_distinct_incidents(spark, medium).collect():
        n = len(exact.get((g.region, g.day), set()))
        if n < 50:
            assert g.n_incidents_est == n
        else:
            assert abs(g.n_incidents_est - n) <= 0.05 * n
    delays = defaultdict(list)
    for r in rows:
        if r["delay"] is not None:
            delays[r["category"]].append(r["delay"])
    for g in PI.approx_delay_quantiles(spark, medium).collect():
        d = sorted(delays[g.category])
        n = len(d)
        assert g.n == n and g.p50 <= g.p90 <= g.p99
        for q, v in [(0.5, g.p50), (0.9, g.p90), (0.99, g.p99)]:
            lo, hi = d.index(v) + 1, n - d[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_gaps_law_and_coverage(spark, medium):
    for g in PI.snapshot_gaps(spark, medium).collect():
        assert g.n_missing * 300 == (g.gap_end - g.gap_start).total_seconds()
    for c in PI.snapshot_coverage(spark, medium).collect():
        assert 0 <= c.n_covered <= 288 and abs(c.coverage - c.n_covered / 288) < 1e-12


def test_weather_rolling_and_fill(spark, medium):
    cur = PW.weather_current(spark, medium).toPandas()
    roll = PW.weather_rolling_24h(spark, medium).toPandas().set_index(["city", "minute"])
    for (city, minute), row in roll.sample(40, random_state=1).iterrows():
        c = cur[(cur.city == city) & (cur.minute > minute - np.timedelta64(24, "h")) & (cur.minute <= minute)]
        t = c.temp.dropna()
        assert row.n_obs_24h == len(t)
        if len(t):
            assert abs(row.avg_temp_24h - t.mean()) < 1e-9
    fill = PW.weather_hourly_fill(spark, medium).toPandas()
    assert fill.groupby(["city", "hour"]).size().max() == 1
    assert (fill.obs_minute < fill.hour + np.timedelta64(1, "h")).all()


def test_components_join_a_zigzag_chain(spark):
    """0-n-1-(n-1)-2-...: the order in which a smallest label travels slowest."""
    from roadfeed.operators.graph import connected_components

    n = 600
    order = [x for i in range(n // 2) for x in (i, n - 1 - i)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(spark.range(n + 1), edges).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in got} == {(0, n), (n, 1)}


def test_components_on_long_chains(spark):
    import random

    from roadfeed.operators.graph import connected_components

    rng = random.Random(5)
    names = [f"s{i:04d}" for i in range(300)]
    order = names[:]
    rng.shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(149)]          # one long chain
    edges += [(rng.choice(names[150:]), rng.choice(names[150:])) for _ in range(60)]
    exp = _components(edges + [(n, n) for n in names])
    vertices = spark.createDataFrame([(n,) for n in names], "id string")
    got = {r.id: r.component for r in connected_components(
        vertices, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {n: exp[n][0] for n in names}


def test_hotspots_cover_every_incident_once(spark, medium):
    exp = defaultdict(set)
    for r in _rows(medium):
        if r["incedent_id"] is not None and r["x"] is not None and r["y"] is not None:
            exp[r["region"]].add(r["incedent_id"])
    got = defaultdict(int)
    for c in PI.incident_hotspot_kmeans(spark, medium).collect():
        got[c.region] += c.n_points
        assert 1 <= c.iterations <= 50
    assert dict(got) == {k: len(v) for k, v in exp.items()}


def test_clearance_model_beats_the_mean(spark, medium):
    m = PW.clearance_time_model(spark, medium).first()
    assert m.n_train > 0 and m.n_test > 0
    assert m.rmse_minutes < m.baseline_rmse_minutes


def test_top_roads_within_bounds(spark, medium):
    counts = defaultdict(int)
    for r in _rows(medium):
        if r["road"] is not None:
            counts[r["road"]] += 1
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    got = {r.road: r.count_est for r in PI.approx_top_roads(spark, medium).collect()}
    assert len(got) <= 20
    for road, est in got.items():
        assert abs(est - counts[road]) <= 0.001 * n
        assert counts[road] >= kth - 0.002 * n
    for road, c in counts.items():
        if c > kth + 0.002 * n:
            assert road in got
