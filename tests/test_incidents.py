"""Incident flow against the brute-force rules, the worked example and laws."""

import math

import pytest
from pyspark.sql import functions as F

import brute
import envelopes as E
from roadfeed.operators import incidents as I
from roadfeed.plans import incidents as P


@pytest.mark.parametrize("which", ["odd", "small", "medium"])
def test_rejects_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    exp = brute.incident_rejects(root)
    got = {r.envelope_id: r.reason for r in P.incident_envelope_rejects(spark, root).collect()}
    assert got == exp


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_replace_by_key_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    exp = {(k[0], k[1].replace(tzinfo=None)): (v[0]["envelope_id"], v[1])
           for k, v in brute.incident_replace_by_key(root).items()}
    got = {(r.region, r.snapshot.replace(tzinfo=None)): (r.envelope_id, r.n_candidates)
           for r in P.incident_replace_by_key(spark, root).collect()}
    assert got == exp


def _nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_rows_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    exp = {(e["region"], e["date"].replace(tzinfo=None), e["cluster_pos"], e["incident_pos"]): e
           for e in brute.incident_rows(root)}
    got = P.incident_rows(spark, root).collect()
    assert len(got) == len(exp)
    for g in got:
        e = exp[(g.region, g.date.replace(tzinfo=None), g.cluster_pos, g.incident_pos)]
        for k in ["traffic_model_id", "incedent_id", "category", "magnitude", "description", "estimated_end",
                  "cause", "from_street", "to_street", "length", "delay", "road"]:
            assert _nn(getattr(g, k)) == e[k], k
        assert list(g.location.coordinates) == [e["x"], e["y"]]
        assert g.location.type == "Point"


def test_worked_example(spark):
    env = E.incidents(spark, [(1, "r1", E.T0, 200, E.WORKED_DATE, E.WORKED_INCIDENT_BODY)])
    rows = I.incident_rows(I.kept_envelopes(I.parse_incidents(env))).orderBy("cluster_pos", "incident_pos").collect()
    assert [r.incedent_id for r in rows] == ["a", "b"]
    a, b = rows
    assert (a.category, a.magnitude, a.description, a.length, a.delay, a.road) == (
        "Jam", "Major", "slow, then stopped", 850, 0, "I-95")
    assert (b.category, b.magnitude, b.description, b.length, b.delay) == (
        "Invalid Category", "Undefined", None, None, None)
    assert a.date.replace(tzinfo=None).isoformat() == "2020-01-06T14:35:00"
    clusters = I.cluster_rows(I.accepted_bodies(I.parse_incidents(env))).orderBy("cluster_pos").collect()
    assert [(c.cluster_pos, c.cluster_id, c.n_incidents) for c in clusters] == [(0, "cluster", 2), (2, "empty", 0)]


def test_reject_reasons_in_order(spark):
    # made-up responses, one per failing check
    good_inc = {"id": "x", "p": {"x": 1, "y": 2}, "ic": 1, "ty": 1}
    rows = [
        (1, "r", E.T0, 500, E.WORKED_DATE, None),
        (2, "r", E.T0, 200, E.WORKED_DATE, '{"tm": {"@id": "m", "poi": [}'),
        (3, "r", E.T0, 200, E.WORKED_DATE, {"nope": 1}),
        (4, "r", E.T0, 200, E.WORKED_DATE, {"tm": {"@id": "m", "poi": None}}),
        (5, "r", E.T0, 200, E.WORKED_DATE, {"tm": {"@id": "m", "poi": [{"cpoi": None}]}}),
        (6, "r", E.T0, 200, E.WORKED_DATE, {"tm": {"@id": "m", "poi": [{"cpoi": [{"id": "x", "p": {"x": 1}, "ic": 1, "ty": 1}]}]}}),
        (7, "r", E.T0, 200, "Tue, 31 Feb 2026 01:00:00 GMT", {"tm": {"@id": "m", "poi": []}}),
        (8, "r", E.T0, 200, E.WORKED_DATE, {"tm": {"@id": None, "poi": [{"cpoi": [good_inc]}, {"id": 3}], "extra": 1}}),
        (9, "r", E.T0, None, None, None),
        (10, "r", E.T0, 200, E.WORKED_DATE, {"tm": {"poi": []}}),
        (11, "r", E.T0, 200, E.WORKED_DATE, '{"tm": {"@id": "m", "poi": []}} trailing'),
        (12, "r", E.T0, 200, E.WORKED_DATE, [1, 2]),
    ]
    got = {r.envelope_id: r.reason for r in I.rejects(I.parse_incidents(E.incidents(spark, rows))).collect()}
    assert got == {1: "status", 2: "not_json", 3: "no_tm", 4: "no_poi", 5: "null_cpoi", 6: "missing_key",
                   7: "bad_date", 8: None, 9: "status", 10: "no_poi", 11: "not_json", 12: "not_json"}


def test_later_response_replaces_even_when_empty(spark):
    # two made-up responses in the same minute; the later one has no incidents
    t1 = E.T0
    t2 = E.T0.replace(second=50)
    env = E.incidents(spark, [
        (1, "r", t1, 200, "Mon, 06 Jan 2020 14:35:10 GMT", E.WORKED_INCIDENT_BODY),
        (2, "r", t2, 200, "Mon, 06 Jan 2020 14:35:49 GMT", {"tm": {"@id": "m2", "poi": []}}),
        (2, "r", t2, 200, "Mon, 06 Jan 2020 14:35:49 GMT", {"tm": {"@id": "m2", "poi": []}}),
        (3, "r", t2.replace(second=55), 500, "Mon, 06 Jan 2020 14:35:55 GMT", None),
    ])
    parsed = I.parse_incidents(env)
    kept = I.replace_by_key(parsed).collect()
    assert [(k.envelope_id, k.n_candidates) for k in kept] == [(2, 2)]
    assert I.incident_rows(I.kept_envelopes(parsed)).count() == 0


def test_flatten_law_and_split_law(spark, odd):
    parsed = P.parsed_incidents(spark, odd)
    acc = I.accepted_bodies(parsed)
    total = I.cluster_rows(acc).agg(F.sum("n_incidents")).first()[0]
    assert I.flatten(acc).count() == total
    rej = I.rejects(parsed)
    assert rej.count() == parsed.select("envelope_id").distinct().count()
    prof = {r.field: r for r in I.optional_field_profile(acc).collect()}
    assert sorted(prof) == sorted(I.OPTIONAL_KEYS)
    for r in prof.values():
        assert r.n_absent + r.n_null + r.n_empty + r.n_value == total


def test_one_shuffle_and_one_parse(spark, small):
    df = P.incident_rows(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("parseJson") == 1
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "error" not in scan.split("ReadSchema")[-1].split("\n")[0]


def test_rendering_reuses_the_snapshot_partitioning(spark, small):
    from roadfeed.sinks import render

    kept = I.kept_envelopes(P.parsed_incidents(spark, small))
    for df in (render.incident_csv_objects(kept), render.incident_snapshot_records(kept)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.count("parseJson") == 1


def test_rejects_are_written_and_strict_mode_fails(spark, small, scratch):
    from roadfeed.plans import incidents

    rejected = incidents.incident_envelope_rejects(spark, small, f"{scratch}/rejects").where("not accepted").count()
    assert rejected == spark.read.parquet(f"{scratch}/rejects").count() > 0
    with pytest.raises(Exception, match="rejected envelope"):
        incidents.incident_envelope_rejects(spark, small, f"{scratch}/strict", strict_mode=True)


def test_removing_repeated_landings_shuffles_no_bodies(spark, small):
    from roadfeed.plans import cities, feeds

    per_incident = [P.cluster_filter, P.incident_flatten, P.category_decode, P.magnitude_decode, P.incident_point,
                    P.incident_optional_fields, P.incident_outside_box]
    for query in [*per_incident, cities.city_fanout, feeds.body_type_warnings]:
        plan = query(spark, small)._jdf.queryExecution()
        assert plan.executedPlan().toString().count("parseJson") == (2 if query is feeds.body_type_warnings else 1)
        tree = plan.sparkPlan().toString() + plan.executedPlan().toString()
        aggregates = [line for line in tree.splitlines() if "Aggregate(" in line]
        assert aggregates and not any("first(clusters" in line or "first(v#" in line for line in aggregates)


def test_rows_and_snapshots_come_from_one_pass(spark, odd):
    rows, kept = P.rows_and_kept(spark, odd)
    assert rows.exceptAll(P.incident_rows(spark, odd)).isEmpty() and rows.count() == P.incident_rows(spark, odd).count()
    chosen = P.incident_replace_by_key(spark, odd).select("region", "snapshot")
    assert kept.exceptAll(chosen).isEmpty() and chosen.exceptAll(kept).isEmpty()
    for query in (P.snapshot_diff, P.daily_region_incident_counts, P.eta_accuracy, P.approx_distinct_incidents):
        assert "parseJson" not in query(spark, odd)._jdf.queryExecution().executedPlan().toString()
