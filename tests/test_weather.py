"""Forecast flow against the brute-force rules and the worked example."""

import datetime as dt
import json
import math

import pytest

import brute
import envelopes as E
from roadfeed.operators import weather as W
from roadfeed.plans import weather as P


def _nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_rejects_and_current_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    exp = {r["envelope_id"]: brute.forecast_reason(r)
           for r in brute.distinct_by_id(brute.rows(root, "forecast_envelopes"))}
    got = {r.envelope_id: r.reason for r in P.forecast_rejects(spark, root).collect()}
    assert got == exp
    exp = brute.weather_current(root)
    got = P.weather_current(spark, root).collect()
    assert len(got) == len(exp)
    for g in got:
        e = exp[(g.city, int(g.minute.timestamp()))]
        for k in ["ts", "timezone", "summary", "nearest_storm_distance", "visibility", "temp", "apparent_temp",
                  "wind_speed", "wind_gust", "uv_index", "cloud_cover", "precip_type", "precip_prob",
                  "precip_intensity", "precip_intensity_error"]:
            assert _nn(getattr(g, k)) == e[k], k
        assert list(g.location.coordinates) == [e["lon"], e["lat"]]


def test_worked_example_both_modes(spark):
    env = E.forecasts(spark, [(1, "New York", E.T0, 200, E.WORKED_FORECAST_BODY)])
    kept = W.kept_forecasts(W.parse_forecasts(env))
    cur = W.current(kept).first()
    assert (cur.precip_type, cur.precip_intensity_error, cur.uv_index, cur.nearest_storm_distance) == ("rain", 0.25, 1, 0.0)
    assert list(cur.location.coordinates) == [-74.25, 40.75]
    compat = W.current(kept, compat=True).first()
    assert compat.precip_type is None and compat.precip_intensity_error is None
    assert json.loads(compat.location) == {"coordinates": [40.75, -74.25], "type": "Point"}
    alerts = W.alerts(kept).collect()
    assert len(alerts) == 1
    assert alerts[0].expires.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2020, 1, 6, 15, 35, 42)
    routing = W.routing(kept).first()
    assert (routing.n_alerts, routing.has_alerts, routing.kinds) == (1, True, "current,alerts")
    assert W.routing(kept, compat=True).first().kinds == "current"


def test_missing_storm_distance_rejects_but_null_is_kept(spark):
    # made-up forecasts
    body_absent = json.loads(json.dumps(E.WORKED_FORECAST_BODY))
    del body_absent["currently"]["nearestStormDistance"]
    body_null = json.loads(json.dumps(E.WORKED_FORECAST_BODY))
    body_null["currently"]["nearestStormDistance"] = None
    env = E.forecasts(spark, [(1, "A", E.T0, 200, body_absent), (2, "B", E.T0, 200, body_null)])
    got = {r.envelope_id: r.reason for r in W.rejects(W.parse_forecasts(env)).collect()}
    assert got == {1: "missing_key", 2: None}
