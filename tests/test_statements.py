"""Spark jobs against the independent DuckDB statements."""

import pytest

import sqlcheck
from roadfeed.plans import cities as PC
from roadfeed.plans import exports as X
from roadfeed.plans import feeds as PF
from roadfeed.plans import incidents as PI
from roadfeed.plans import statements as S
from roadfeed.plans import weather as PW
from roadfeed.streaming import derived as D

PAIRS = [
    (PC.city_scan, S.CITY_ROWS_SQL),
    (PC.city_slug, S.CITY_SLUGS_SQL),
    (PC.city_coordinate_check, S.CITY_COORDINATE_PROBLEMS_SQL),
    (PI.http_date_minute, S.SNAPSHOT_MINUTES_SQL),
    (PF.error_text_redaction, S.REDACTED_ERRORS_SQL),
    (PF.envelope_duplicates, S.DUPLICATE_LANDINGS_SQL),
    (PF.late_envelopes, S.LATE_LANDINGS_SQL),
    (PF.response_decode, S.BODY_STATES_SQL),
    (PW.forecast_rejects, S.FORECAST_REJECTS_SQL),
    (PI.incident_envelope_rejects, S.INCIDENT_REJECTS_SQL),
    (PI.incident_replace_by_key, S.INCIDENT_KEPT_SQL),
    (PI.cluster_filter, S.CLUSTER_ENTRIES_SQL),
    (PI.incident_flatten, S.FLAT_INCIDENTS_SQL),
    (PI.category_decode, S.CATEGORY_LABELS_SQL),
    (PI.magnitude_decode, S.MAGNITUDE_LABELS_SQL),
    (PI.incident_rows, S.INCIDENT_ROWS_SQL),
    (PI.daily_region_incident_counts, S.DAILY_REGION_COUNTS_SQL),
    (PI.category_mix_hourly, S.CATEGORY_MIX_HOURLY_SQL),
    (PI.road_delay_daily, S.ROAD_DELAY_DAILY_SQL),
    (PI.top_roads_by_delay, S.TOP_ROADS_BY_DELAY_SQL),
    (PI.incident_grid_density, S.GRID_DENSITY_SQL),
    (PI.incident_lifecycle, S.INCIDENT_LIFECYCLE_SQL),
    (PI.snapshot_coverage, S.SNAPSHOT_COVERAGE_SQL),
    (PW.forecast_replace_by_key, S.KEPT_FORECASTS_SQL),
    (PW.weather_current, S.CURRENT_CONDITIONS_SQL),
    (PW.weather_hourly_city, S.HOURLY_CITY_WEATHER_SQL),
    (PW.forecast_freshness, S.FORECAST_FRESHNESS_SQL),
    (PI.incident_optional_fields, S.OPTIONAL_FIELD_PROFILE_SQL),
    (PI.duplicate_incidents_in_snapshot, S.IN_SNAPSHOT_DUPLICATES_SQL),
    (PI.snapshot_gaps, S.SNAPSHOT_GAPS_SQL),
    (PI.snapshot_diff, S.SNAPSHOT_CHANGES_SQL),
    (PI.eta_accuracy, S.ETA_ERRORS_SQL),
    (X.incident_current_upsert, S.INCIDENT_STATE_SQL),
    (PW.temperature_anomalies, S.TEMPERATURE_OUTLIERS_SQL),
    (PW.weather_rolling_24h, S.ROLLING_DAY_TEMPERATURE_SQL),
    (PW.epoch_minute, S.OBSERVATION_MINUTES_SQL),
    (PW.alert_routing, S.ALERT_ROUTES_SQL),
    (PC.city_fanout, S.FANOUT_SQL),
    (PF.fetch_status_summary, S.STATUS_SUMMARY_SQL),
    (X.incident_csv_export, S.SNAPSHOT_OBJECTS_SQL),
    (X.incident_backfill, S.BACKFILL_SNAPSHOTS_SQL),
    (X.load_row_count, S.LOADED_ROW_COUNT_SQL),
    (X.weather_json_export, S.WEATHER_OBJECTS_SQL),
    (X.weather_backfill, S.WEATHER_BACKFILL_SQL),
    (D.stream_envelope_dedup, S.LANDED_ONCE_SQL),
    (D.stream_category_windows, S.CATEGORY_WINDOWS_SQL),
    (D.stream_road_sessions, S.ROAD_SESSIONS_SQL),
    (D.stream_new_incidents, S.FIRST_SIGHTINGS_SQL),
    (PW.weather_alerts, S.KEPT_ALERTS_SQL),
    (PW.alert_expiry, S.ALERT_EXPIRIES_SQL),
    (PW.alerts_dedup, S.ALERTS_ONCE_SQL),
    (PW.alert_active_intervals, S.ALERT_PERIODS_SQL),
    (D.stream_alert_dedup, S.FIRST_ALERTS_SQL),
    (X.weather_latest_upsert, S.LATEST_OBSERVATIONS_SQL),
    (PF.object_keys, S.OBJECT_NAMES_SQL),
    (X.incident_history_scd2, S.VERSION_HISTORY_SQL),
    (PW.weather_hourly_fill, S.HOURLY_FILLED_WEATHER_SQL),
    (PI.incident_outside_box, S.OUTSIDE_BOX_SQL),
    (PC.request_columns, S.REQUESTS_SQL),
    (X.envelope_ingest, S.BRONZE_ROWS_SQL),
    (X.incident_warehouse_load, S.WAREHOUSE_ROWS_SQL),
    (X.snapshot_compaction, S.DAY_PARTITION_SQL),
    (PI.incident_point, S.INCIDENT_POINTS_SQL),
    (PW.weather_point, S.FORECAST_POINTS_SQL),
    (PW.weather_current_compat, S.CURRENT_CONDITIONS_COMPAT_SQL),
    (PW.weather_daily_local, S.LOCAL_DAY_TEMPERATURES_SQL),
    (PW.incidents_under_rain, S.RAIN_BY_REGION_HOUR_SQL),
    (PW.incident_weather_asof, S.NEAREST_CITY_WEATHER_SQL),
    (PF.body_type_warnings, S.TYPE_WARNINGS_SQL),
    (PI.street_components, S.STREET_GROUPS_SQL),
    (PI.congestion_cell_components, S.HOT_CELL_AREAS_SQL),
    (PI.delay_length_regression, S.LENGTH_DELAY_FIT_SQL),
    (PC.city_name_duplicates, S.CITY_NAME_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_equals_statement(spark, odd, job, sql):
    n_spark, n_duck, only_spark, only_duck = sqlcheck.compare(job(spark, odd), odd, sql)
    assert (only_spark, only_duck) == ([], [])
    assert n_spark == n_duck
