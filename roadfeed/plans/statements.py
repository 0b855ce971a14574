"""Independent SQL statements of what some jobs return, for DuckDB.

They read the feed tables registered as views under their own names and work
from the raw JSON text with DuckDB's JSON functions, so they share no code
with the Spark jobs; tests compare the two.  Each constant is named for what
it computes.
"""

from roadfeed.functions.codes import CATEGORY_LABELS, MAGNITUDE_LABELS

# The code tables as DuckDB list literals (index = code + 1).
_CATEGORY_LIST = "[" + ", ".join(f"'{v}'" for _, v in sorted(CATEGORY_LABELS.items())) + "]"
_MAGNITUDE_LIST = "[" + ", ".join(f"'{v}'" for _, v in sorted(MAGNITUDE_LABELS.items())) + "]"

# A Date header "Ddd, DD Mon YYYY HH:MM:SS GMT|UTC" read in UTC; NULL otherwise.
_HTTP_DATE = (
    "try_strptime(regexp_extract({c}, '^[A-Za-z]{{3}}, (\\d{{2}} [A-Za-z]{{3}} \\d{{4}} "
    "\\d{{2}}:\\d{{2}}:\\d{{2}}) (GMT|UTC)$', 1), '%d %b %Y %H:%M:%S')"
)

CITY_ROWS_SQL = "SELECT city_name, lon, lat FROM cities"

CITY_SLUGS_SQL = "SELECT DISTINCT city_name, replace(city_name, ' ', '_') AS slug FROM cities"

CITY_COORDINATE_PROBLEMS_SQL = """
SELECT city_name, lon, lat, problem FROM (
  SELECT city_name, lon, lat,
    CASE WHEN lon IS NULL OR lat IS NULL THEN 'null_coordinate'
         WHEN isnan(lat) OR lat < -90 OR lat > 90 THEN 'lat_out_of_range'
         WHEN isnan(lon) OR lon < -180 OR lon > 180 THEN 'lon_out_of_range' END AS problem
  FROM (SELECT DISTINCT city_name, lon, lat FROM cities)
) WHERE problem IS NOT NULL
"""

SNAPSHOT_MINUTES_SQL = f"""
SELECT envelope_id, snapshot, strftime(snapshot, '%Y-%m-%dT%H:%M:%S') AS snapshot_text FROM (
  SELECT DISTINCT envelope_id, date_trunc('minute', {_HTTP_DATE.format(c='http_date')}) AS snapshot
  FROM incident_envelopes WHERE http_date IS NOT NULL
)
"""

REDACTED_ERRORS_SQL = r"""
SELECT DISTINCT 'incident' AS feed, envelope_id,
  regexp_replace(error, '([?&]key=)[^&\s]*', '\1REDACTED', 'g') AS error_redacted,
  regexp_matches(error, '[?&]key=') AS had_key
FROM incident_envelopes WHERE error IS NOT NULL
UNION ALL
SELECT DISTINCT 'forecast', envelope_id,
  regexp_replace(error, '(/forecast/)[^/]*', '\1REDACTED', 'g'),
  regexp_matches(error, '/forecast/')
FROM forecast_envelopes WHERE error IS NOT NULL
"""

DUPLICATE_LANDINGS_SQL = """
SELECT 'incident' AS feed, envelope_id, count(*) AS n_copies,
  count(DISTINCT (region, fetched_at, status, error, http_date, body)) = 1 AS identical
FROM incident_envelopes GROUP BY envelope_id HAVING count(*) > 1
UNION ALL
SELECT 'forecast', envelope_id, count(*),
  count(DISTINCT (city, fetched_at, status, error, body)) = 1
FROM forecast_envelopes GROUP BY envelope_id HAVING count(*) > 1
"""

LATE_LANDINGS_SQL = """
WITH e AS (
  SELECT DISTINCT 'incident' AS feed, envelope_id, fetched_at FROM incident_envelopes
  UNION ALL
  SELECT DISTINCT 'forecast', envelope_id, fetched_at FROM forecast_envelopes
), s AS (
  SELECT feed, envelope_id, fetched_at,
    max(fetched_at) OVER (PARTITION BY feed ORDER BY envelope_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM e
)
SELECT feed, envelope_id, fetched_at,
  CAST(floor((epoch_us(prev_max) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM s WHERE (epoch_us(prev_max) - epoch_us(fetched_at)) / 1000000 >= 3601
"""

BODY_STATES_SQL = """
WITH e AS (
  SELECT DISTINCT 'incident' AS feed, envelope_id, body FROM incident_envelopes
  UNION ALL
  SELECT DISTINCT 'forecast', envelope_id, body FROM forecast_envelopes
)
SELECT feed, envelope_id,
  CASE WHEN body IS NULL THEN 'null' WHEN NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) = 'OBJECT' THEN 'object' ELSE 'other' END AS body_state,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
       THEN CAST(len(list_distinct(json_keys(body))) AS INTEGER) END AS top_keys,
  CAST(length(body) AS INTEGER) AS body_chars
FROM e
"""

_FORECAST_CURRENT_KEYS = [
    "time", "summary", "nearestStormDistance", "visibility", "temperature", "apparentTemperature",
    "windSpeed", "windGust", "uvIndex", "cloudCover", "precipProbability", "precipIntensity",
]

FORECAST_REJECTS_SQL = f"""
WITH e AS (SELECT DISTINCT envelope_id, city, status, body FROM forecast_envelopes),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM e)
SELECT envelope_id, city, reason IS NULL AS accepted, reason FROM (
  SELECT envelope_id, city,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
         WHEN NOT (json_exists(js, '$.latitude') AND json_exists(js, '$.longitude')
                   AND json_exists(js, '$.timezone')
                   AND coalesce(json_type(js, '$.currently'), '') = 'OBJECT') THEN 'missing_key'
         WHEN NOT ({" AND ".join(f"json_exists(js, '$.currently.{k}')" for k in _FORECAST_CURRENT_KEYS)})
              THEN 'missing_key'
    END AS reason
  FROM j
)
"""

_ACCEPTED_INCIDENT_CTE = f"""
WITH e AS (SELECT DISTINCT envelope_id, region, fetched_at, status, http_date, body FROM incident_envelopes),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM e),
r AS (
  SELECT envelope_id, region, fetched_at, status, js,
    date_trunc('minute', {_HTTP_DATE.format(c='http_date')}) AS snapshot,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(js, '$.tm'), '') <> 'OBJECT' THEN 'no_tm'
         WHEN NOT json_exists(js, '$.tm."@id"') OR coalesce(json_type(js, '$.tm.poi'), '') <> 'ARRAY'
              THEN 'no_poi'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(js, '$.tm.poi[*]'),
                lambda p: NOT coalesce(json_exists(p, '$.cpoi'), false)
                          OR coalesce(json_type(p, '$.cpoi'), '') = 'ARRAY')), true) THEN 'null_cpoi'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(js, '$.tm.poi[*]'),
                lambda p: CASE WHEN coalesce(json_exists(p, '$.cpoi'), false) THEN
                  coalesce(list_bool_and(list_transform(json_extract(p, '$.cpoi[*]'),
                    lambda i: coalesce(json_exists(i, '$.id') AND json_exists(i, '$.p') AND json_exists(i, '$.ic')
                      AND json_exists(i, '$.ty') AND json_exists(i, '$.p.x') AND json_exists(i, '$.p.y'), false))), true)
                  ELSE true END)), true) THEN 'missing_key'
         WHEN {_HTTP_DATE.format(c='http_date')} IS NULL THEN 'bad_date'
    END AS reason
  FROM j
)
"""

INCIDENT_REJECTS_SQL = _ACCEPTED_INCIDENT_CTE + """
SELECT envelope_id, region, reason IS NULL AS accepted, reason FROM r
"""

INCIDENT_KEPT_SQL = _ACCEPTED_INCIDENT_CTE + """
SELECT region, snapshot, arg_max(envelope_id, (fetched_at, envelope_id)) AS envelope_id,
  max(fetched_at) AS fetched_at, count(DISTINCT envelope_id) AS n_candidates
FROM r WHERE reason IS NULL GROUP BY region, snapshot
"""

_CLUSTERS_CTE = _ACCEPTED_INCIDENT_CTE + """
, a AS (SELECT envelope_id, js FROM r WHERE reason IS NULL),
c AS (
  SELECT envelope_id, js, unnest(json_extract(js, '$.tm.poi[*]')) AS p,
         generate_subscripts(json_extract(js, '$.tm.poi[*]'), 1) - 1 AS cluster_pos
  FROM a
),
k AS (SELECT * FROM c WHERE json_exists(p, '$.cpoi')),
i AS (
  SELECT envelope_id, js, cluster_pos, unnest(json_extract(p, '$.cpoi[*]')) AS inc,
         generate_subscripts(json_extract(p, '$.cpoi[*]'), 1) - 1 AS incident_pos
  FROM k
)
"""

# JSON strings as is, other values as their JSON text, JSON null as NULL.
_TEXT = ("CASE WHEN json_type({j}, '{p}') = 'VARCHAR' THEN json_extract_string({j}, '{p}') "
         "WHEN json_type({j}, '{p}') = 'NULL' THEN NULL ELSE CAST(json_extract({j}, '{p}') AS VARCHAR) END")

CLUSTER_ENTRIES_SQL = _CLUSTERS_CTE + f"""
SELECT envelope_id, CAST(cluster_pos AS INTEGER) AS cluster_pos,
  {_TEXT.format(j='p', p='$.id')} AS cluster_id,
  CAST(coalesce(json_array_length(p, '$.cpoi'), 0) AS INTEGER) AS n_incidents
FROM k
"""

FLAT_INCIDENTS_SQL = _CLUSTERS_CTE + f"""
SELECT envelope_id, CAST(cluster_pos AS INTEGER) AS cluster_pos, CAST(incident_pos AS INTEGER) AS incident_pos,
  {_TEXT.format(j='inc', p='$.id')} AS incident_id,
  {_TEXT.format(j='js', p='$.tm."@id"')} AS traffic_model_id
FROM i
"""

# A code decodes when it is a JSON number equal to an integer in range.
_CODE = ("CASE WHEN json_type(inc, '$.{k}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
         "AND CAST(json_extract(inc, '$.{k}') AS DOUBLE) = floor(CAST(json_extract(inc, '$.{k}') AS DOUBLE)) "
         "AND CAST(json_extract(inc, '$.{k}') AS DOUBLE) BETWEEN 0 AND {hi} "
         "THEN {labels}[CAST(json_extract(inc, '$.{k}') AS DOUBLE)::INTEGER + 1] ELSE '{invalid}' END")

CATEGORY_LABELS_SQL = _CLUSTERS_CTE + """
SELECT envelope_id, CAST(cluster_pos AS INTEGER) AS cluster_pos, CAST(incident_pos AS INTEGER) AS incident_pos,
  {code} AS category FROM i
""".format(code=_CODE.format(
    k="ic", hi=12, invalid="Invalid Category",
    labels=_CATEGORY_LIST))

MAGNITUDE_LABELS_SQL = _CLUSTERS_CTE + """
SELECT envelope_id, CAST(cluster_pos AS INTEGER) AS cluster_pos, CAST(incident_pos AS INTEGER) AS incident_pos,
  {code} AS magnitude FROM i
""".format(code=_CODE.format(
    k="ty", hi=4, invalid="Invalid Magnitude",
    labels=_MAGNITUDE_LIST))

_NUMBER = ("CASE WHEN json_type({j}, '{p}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
           "THEN CAST(json_extract({j}, '{p}') AS DOUBLE) END")
_INTEGRAL = ("CASE WHEN json_type({j}, '{p}') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract({j}, '{p}') AS BIGINT) "
             "WHEN json_type({j}, '{p}') = 'DOUBLE' AND CAST(json_extract({j}, '{p}') AS DOUBLE) "
             "= floor(CAST(json_extract({j}, '{p}') AS DOUBLE)) THEN CAST(CAST(json_extract({j}, '{p}') AS DOUBLE) AS BIGINT) END")

_KEPT_ROWS_CTE = _ACCEPTED_INCIDENT_CTE + f"""
, kr AS (
  SELECT *, row_number() OVER (PARTITION BY region, snapshot ORDER BY fetched_at DESC, envelope_id DESC) AS rn
  FROM r WHERE reason IS NULL
),
kept AS (SELECT region, snapshot, envelope_id, js FROM kr WHERE rn = 1),
c AS (
  SELECT region, snapshot, js, unnest(json_extract(js, '$.tm.poi[*]')) AS p,
         generate_subscripts(json_extract(js, '$.tm.poi[*]'), 1) - 1 AS cluster_pos
  FROM kept
),
i AS (
  SELECT region, snapshot, js, cluster_pos, unnest(json_extract(p, '$.cpoi[*]')) AS inc,
         generate_subscripts(json_extract(p, '$.cpoi[*]'), 1) - 1 AS incident_pos
  FROM c WHERE json_exists(p, '$.cpoi')
),
rows AS (
  SELECT region,
    {_TEXT.format(j='js', p='$.tm."@id"')} AS traffic_model_id,
    {_TEXT.format(j='inc', p='$.id')} AS incedent_id,
    snapshot AS date,
    {_NUMBER.format(j='inc', p='$.p.x')} AS x,
    {_NUMBER.format(j='inc', p='$.p.y')} AS y,
    {_CODE.format(k='ic', hi=12, invalid='Invalid Category', labels=_CATEGORY_LIST)} AS category,
    {_CODE.format(k='ty', hi=4, invalid='Invalid Magnitude', labels=_MAGNITUDE_LIST)} AS magnitude,
    {_TEXT.format(j='inc', p='$.d')} AS description,
    {_TEXT.format(j='inc', p='$.ed')} AS estimated_end,
    {_TEXT.format(j='inc', p='$.c')} AS cause,
    {_TEXT.format(j='inc', p='$.f')} AS from_street,
    {_TEXT.format(j='inc', p='$.t')} AS to_street,
    {_INTEGRAL.format(j='inc', p='$.l')} AS length,
    {_INTEGRAL.format(j='inc', p='$.dl')} AS delay,
    {_TEXT.format(j='inc', p='$.r')} AS road,
    CAST(cluster_pos AS INTEGER) AS cluster_pos, CAST(incident_pos AS INTEGER) AS incident_pos
  FROM i
)
"""

INCIDENT_ROWS_SQL = _KEPT_ROWS_CTE + """
SELECT region, traffic_model_id, incedent_id, date,
  struct_pack(type := 'Point', coordinates := [x, y]) AS location,
  category, magnitude, description, estimated_end, cause, from_street, to_street, length, delay, road,
  cluster_pos, incident_pos
FROM rows
"""

DAILY_REGION_COUNTS_SQL = _KEPT_ROWS_CTE + """
, s AS (SELECT region, CAST(snapshot AS DATE) AS day, count(*) AS n_snapshots FROM kept GROUP BY ALL),
d AS (SELECT region, CAST(date AS DATE) AS day, count(*) AS n_rows, count(DISTINCT incedent_id) AS n_incidents
      FROM rows GROUP BY ALL)
SELECT s.region, s.day, s.n_snapshots, coalesce(d.n_rows, 0) AS n_rows, coalesce(d.n_incidents, 0) AS n_incidents
FROM s LEFT JOIN d USING (region, day)
"""

CATEGORY_MIX_HOURLY_SQL = _KEPT_ROWS_CTE + """
SELECT region, date_trunc('hour', date) AS hour, category, count(DISTINCT incedent_id) AS n_incidents
FROM rows GROUP BY ALL
"""

ROAD_DELAY_DAILY_SQL = _KEPT_ROWS_CTE + """
SELECT road, CAST(date AS DATE) AS day, count(DISTINCT incedent_id) AS n_incidents, count(*) AS n_rows,
  avg(delay) AS avg_delay, max(delay) AS max_delay
FROM rows WHERE road IS NOT NULL GROUP BY ALL
"""

TOP_ROADS_BY_DELAY_SQL = _KEPT_ROWS_CTE + """
, daily AS (SELECT road, CAST(date AS DATE) AS day, max(delay) AS max_delay FROM rows
            WHERE road IS NOT NULL GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, road, max_delay FROM (
  SELECT day, road, max_delay,
    row_number() OVER (PARTITION BY day ORDER BY max_delay DESC, road ASC) AS rank
  FROM daily WHERE max_delay IS NOT NULL
) WHERE rank <= 10
"""

GRID_DENSITY_SQL = _KEPT_ROWS_CTE + """
SELECT CAST(floor(x * 10.0) AS INTEGER) AS cell_x, CAST(floor(y * 10.0) AS INTEGER) AS cell_y,
  CAST(date AS DATE) AS day, count(DISTINCT (region, incedent_id)) FILTER (WHERE incedent_id IS NOT NULL) AS n_incidents
FROM rows WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""

INCIDENT_LIFECYCLE_SQL = _KEPT_ROWS_CTE + """
SELECT region, incedent_id, min(date) AS first_seen, max(date) AS last_seen,
  count(DISTINCT date) AS n_snapshots, max(delay) AS max_delay,
  arg_max(category, (date, -cluster_pos, -incident_pos)) AS category,
  arg_max(magnitude, (date, -cluster_pos, -incident_pos)) AS magnitude
FROM rows WHERE incedent_id IS NOT NULL GROUP BY ALL
"""

SNAPSHOT_COVERAGE_SQL = _KEPT_ROWS_CTE + """
, days AS (SELECT DISTINCT region, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day FROM incident_envelopes),
cov AS (SELECT region, CAST(slot AS DATE) AS day, count(*) AS n_covered FROM (
          SELECT DISTINCT region, time_bucket(INTERVAL 5 MINUTE, snapshot) AS slot FROM kept) GROUP BY ALL)
SELECT days.region, days.day, CAST(coalesce(n_covered, 0) AS INTEGER) AS n_covered,
  coalesce(n_covered, 0) / 288.0 AS coverage
FROM days LEFT JOIN cov USING (region, day)
"""

_STRING = "CASE WHEN json_type({j}, '{p}') = 'VARCHAR' THEN json_extract_string({j}, '{p}') END"

_KEPT_FORECASTS_CTE = f"""
WITH e AS (SELECT DISTINCT envelope_id, city, fetched_at, status, body FROM forecast_envelopes),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM e),
r AS (
  SELECT envelope_id, city, fetched_at, status, js,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
         WHEN NOT (json_exists(js, '$.latitude') AND json_exists(js, '$.longitude')
                   AND json_exists(js, '$.timezone')
                   AND coalesce(json_type(js, '$.currently'), '') = 'OBJECT') THEN 'missing_key'
         WHEN NOT ({" AND ".join(f"json_exists(js, '$.currently.{k}')" for k in _FORECAST_CURRENT_KEYS)})
              THEN 'missing_key'
    END AS reason,
    CASE WHEN js IS NOT NULL AND json_type(js) = 'OBJECT' THEN {_INTEGRAL.format(j='js', p='$.currently.time')} END AS ts
  FROM j
),
acc AS (SELECT *, to_timestamp(ts - ts % 60) AS minute FROM r WHERE reason IS NULL AND ts IS NOT NULL),
kf AS (
  SELECT *, row_number() OVER (PARTITION BY city, minute ORDER BY fetched_at DESC, envelope_id DESC) AS rn,
    count(*) OVER (PARTITION BY city, minute) AS n_candidates
  FROM acc
),
kept AS (SELECT * FROM kf WHERE rn = 1),
cur AS (
  SELECT city, minute, ts,
    {_STRING.format(j='js', p='$.timezone')} AS timezone,
    {_NUMBER.format(j='js', p='$.longitude')} AS lon,
    {_NUMBER.format(j='js', p='$.latitude')} AS lat,
    {_STRING.format(j='js', p='$.currently.summary')} AS summary,
    {_NUMBER.format(j='js', p='$.currently.nearestStormDistance')} AS nearest_storm_distance,
    {_NUMBER.format(j='js', p='$.currently.visibility')} AS visibility,
    {_NUMBER.format(j='js', p='$.currently.temperature')} AS temp,
    {_NUMBER.format(j='js', p='$.currently.apparentTemperature')} AS apparent_temp,
    {_NUMBER.format(j='js', p='$.currently.windSpeed')} AS wind_speed,
    {_NUMBER.format(j='js', p='$.currently.windGust')} AS wind_gust,
    {_INTEGRAL.format(j='js', p='$.currently.uvIndex')} AS uv_index,
    {_NUMBER.format(j='js', p='$.currently.cloudCover')} AS cloud_cover,
    {_STRING.format(j='js', p='$.currently.precipType')} AS precip_type,
    {_NUMBER.format(j='js', p='$.currently.precipProbability')} AS precip_prob,
    {_NUMBER.format(j='js', p='$.currently.precipIntensity')} AS precip_intensity,
    {_NUMBER.format(j='js', p='$.currently.precipIntensityError')} AS precip_intensity_error
  FROM kept
)
"""

KEPT_FORECASTS_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, minute, envelope_id, fetched_at, n_candidates FROM kept
"""

CURRENT_CONDITIONS_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, minute, ts, timezone, struct_pack(type := 'Point', coordinates := [lon, lat]) AS location,
  summary, nearest_storm_distance, visibility, temp, apparent_temp, wind_speed, wind_gust, uv_index,
  cloud_cover, precip_type, precip_prob, precip_intensity, precip_intensity_error
FROM cur
"""

HOURLY_CITY_WEATHER_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, date_trunc('hour', minute) AS hour, count(*) AS n_obs, avg(temp) AS avg_temp,
  min(temp) AS min_temp, max(temp) AS max_temp, avg(wind_speed) AS avg_wind, max(wind_gust) AS max_gust,
  max(precip_intensity) AS max_precip
FROM cur GROUP BY ALL
"""

FORECAST_FRESHNESS_SQL = _KEPT_FORECASTS_CTE + """
, fresh AS (
  SELECT city, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
    CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) - ts AS lag
  FROM acc
)
SELECT city, day, count(*) AS n, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
  min(lag) AS min_lag_seconds
FROM fresh GROUP BY ALL
"""

_OPTIONAL_KEYS = ["d", "ed", "c", "f", "t", "l", "dl", "r"]

OPTIONAL_FIELD_PROFILE_SQL = _CLUSTERS_CTE + ",\nprof AS (\n" + "\n  UNION ALL\n".join(
    f"""  SELECT '{k}' AS field,
    count(*) FILTER (WHERE NOT json_exists(inc, '$.{k}')) AS n_absent,
    count(*) FILTER (WHERE json_type(inc, '$.{k}') = 'NULL') AS n_null,
    count(*) FILTER (WHERE json_type(inc, '$.{k}') = 'VARCHAR' AND json_extract_string(inc, '$.{k}') = '') AS n_empty,
    count(*) AS n_total
  FROM i""" for k in _OPTIONAL_KEYS) + """
)
SELECT field, n_absent, n_null, n_empty, n_total - n_absent - n_null - n_empty AS n_value FROM prof
"""

IN_SNAPSHOT_DUPLICATES_SQL = _KEPT_ROWS_CTE + """
SELECT region, date, incedent_id, count(*) AS n_copies,
  count(DISTINCT (traffic_model_id, x, y, category, magnitude, description, estimated_end, cause,
                  from_street, to_street, length, delay, road)) = 1 AS identical
FROM rows WHERE incedent_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

SNAPSHOT_GAPS_SQL = _KEPT_ROWS_CTE + """
, slots AS (SELECT DISTINCT region, time_bucket(INTERVAL 5 MINUTE, snapshot) AS slot FROM kept),
seq AS (SELECT region, slot, lead(slot) OVER (PARTITION BY region ORDER BY slot) AS nxt FROM slots)
SELECT region, slot + INTERVAL 5 MINUTE AS gap_start, nxt AS gap_end,
  CAST((epoch(nxt) - epoch(slot)) / 300 - 1 AS INTEGER) AS n_missing
FROM seq WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(slot) > 300
"""

_ONE_PER_SNAPSHOT = """
, one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region, date, incedent_id ORDER BY cluster_pos, incident_pos) AS k
    FROM rows WHERE incedent_id IS NOT NULL
  ) WHERE k = 1
),
sq AS (
  SELECT region, snapshot AS date, lag(snapshot) OVER w AS prev_date, lead(snapshot) OVER w AS next_date
  FROM kept WINDOW w AS (PARTITION BY region ORDER BY snapshot)
)
"""

SNAPSHOT_CHANGES_SQL = _KEPT_ROWS_CTE + _ONE_PER_SNAPSHOT + """
, now AS (SELECT o.*, sq.prev_date FROM one o JOIN sq USING (region, date)),
bef AS (SELECT sq.region, sq.date, sq.prev_date, o.incedent_id, o.category, o.magnitude, o.delay,
               o.description, o.road
        FROM one o JOIN sq ON o.region = sq.region AND o.date = sq.prev_date)
SELECT coalesce(now.region, bef.region) AS region, coalesce(now.date, bef.date) AS date,
  coalesce(now.prev_date, bef.prev_date) AS prev_date, coalesce(now.incedent_id, bef.incedent_id) AS incedent_id,
  CASE WHEN bef.incedent_id IS NULL THEN 'added' WHEN now.incedent_id IS NULL THEN 'removed' ELSE 'changed' END
    AS change
FROM now FULL OUTER JOIN bef
  ON now.region = bef.region AND now.date = bef.date AND now.incedent_id = bef.incedent_id
WHERE bef.incedent_id IS NULL OR now.incedent_id IS NULL
   OR now.category IS DISTINCT FROM bef.category OR now.magnitude IS DISTINCT FROM bef.magnitude
   OR now.delay IS DISTINCT FROM bef.delay OR now.description IS DISTINCT FROM bef.description
   OR now.road IS DISTINCT FROM bef.road
"""

_INCIDENT_STATE = _KEPT_ROWS_CTE + _ONE_PER_SNAPSHOT + """
, agg AS (
  SELECT region, incedent_id, min(date) AS first_seen, max(date) AS last_seen,
    arg_max(category, (date, -cluster_pos, -incident_pos)) AS category,
    arg_max(magnitude, (date, -cluster_pos, -incident_pos)) AS magnitude,
    arg_max(delay, (date, -cluster_pos, -incident_pos)) AS delay,
    arg_max(estimated_end, (date, -cluster_pos, -incident_pos)) AS estimated_end
  FROM rows WHERE incedent_id IS NOT NULL GROUP BY ALL
),
st AS (
  SELECT agg.*, sq.next_date AS cleared_at,
    CASE WHEN sq.next_date IS NULL THEN 'active' ELSE 'cleared' END AS state
  FROM agg JOIN sq ON agg.region = sq.region AND agg.last_seen = sq.date
)
"""

INCIDENT_STATE_SQL = _INCIDENT_STATE + """
SELECT region, incedent_id, state, first_seen, last_seen, cleared_at, category, magnitude, delay FROM st
"""

ETA_ERRORS_SQL = _INCIDENT_STATE + """
SELECT region, incedent_id, est AS estimated_end, last_seen,
  CAST(epoch(est) - epoch(last_seen) AS BIGINT) AS error_seconds
FROM (SELECT *, try_strptime(estimated_end, '%Y-%m-%dT%H:%M:%S') AS est FROM st WHERE state = 'cleared')
WHERE est IS NOT NULL
"""

TEMPERATURE_OUTLIERS_SQL = _KEPT_FORECASTS_CTE + """
, s AS (SELECT city, avg(temp) AS mean, stddev_pop(temp) AS sd FROM cur WHERE temp IS NOT NULL GROUP BY city)
SELECT city, minute, temp, (temp - mean) / sd AS z
FROM cur JOIN s USING (city) WHERE temp IS NOT NULL AND sd > 0 AND abs((temp - mean) / sd) > 3
"""

ROLLING_DAY_TEMPERATURE_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, minute,
  avg(temp) OVER w AS avg_temp_24h, count(temp) OVER w AS n_obs_24h
FROM cur
WINDOW w AS (PARTITION BY city ORDER BY epoch(minute) RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
"""

OBSERVATION_MINUTES_SQL = _KEPT_FORECASTS_CTE + """
SELECT envelope_id, ts, minute AS minute_utc, strftime(minute, '%Y-%m-%dT%H:%M:%S') AS minute_text FROM kept
"""

ALERT_ROUTES_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, minute, CAST(n AS INTEGER) AS n_alerts, n > 0 AS has_alerts,
  CASE WHEN n > 0 THEN 'current,alerts' ELSE 'current' END AS kinds
FROM (
  SELECT city, minute,
    CASE json_type(js, '$.alerts') WHEN 'OBJECT' THEN 1 WHEN 'ARRAY' THEN len(list_filter(json_extract(js, '$.alerts[*]'), lambda a: json_type(a) <> 'NULL'))
         ELSE 0 END AS n
  FROM kept
)
"""

FANOUT_SQL = _KEPT_FORECASTS_CTE + f"""
, c AS (SELECT DISTINCT city_name, lon, lat FROM cities),
a AS (
  SELECT envelope_id, city, {_NUMBER.format(j='js', p='$.latitude')} AS b_lat,
    {_NUMBER.format(j='js', p='$.longitude')} AS b_lon
  FROM r WHERE reason IS NULL
)
SELECT a.envelope_id, a.city, c.lon AS city_lon, c.lat AS city_lat,
  CASE WHEN b_lat IS NULL OR b_lon IS NULL OR c.lat IS NULL OR c.lon IS NULL THEN NULL
       ELSE b_lat = c.lat AND b_lon = c.lon END AS coord_match
FROM a LEFT JOIN c ON a.city = c.city_name
"""

STATUS_SUMMARY_SQL = f"""
SELECT feed, target, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_requests,
  count(*) FILTER (WHERE status = 200) AS n_ok,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_client_error,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_error,
  count(*) FILTER (WHERE status IS NULL) AS n_timeout,
  count(*) FILTER (WHERE status = 200 AND reason IS NOT NULL) AS n_rejected
FROM (
  ({_ACCEPTED_INCIDENT_CTE}
   SELECT 'incident' AS feed, envelope_id, region AS target, fetched_at, status, reason FROM r)
  UNION ALL
  ({_KEPT_FORECASTS_CTE}
   SELECT 'forecast' AS feed, envelope_id, city AS target, fetched_at, status, reason FROM r)
) f
GROUP BY ALL
"""

# Written-object reports: one object per kept snapshot, named by region and minute.
SNAPSHOT_OBJECTS_SQL = _KEPT_ROWS_CTE + """
SELECT kept.region, kept.snapshot,
  kept.region || '/traffic/incident_details/' || strftime(kept.snapshot, '%Y-%m-%dT%H:%M:%S') || '.csv.gz' AS object_key,
  count(rows.region) AS n_rows
FROM kept LEFT JOIN rows ON kept.region = rows.region AND kept.snapshot = rows.date
GROUP BY ALL
"""

BACKFILL_SNAPSHOTS_SQL = _KEPT_ROWS_CTE + """
SELECT kept.region, kept.snapshot, count(rows.region) AS n_rows
FROM kept LEFT JOIN rows ON kept.region = rows.region AND kept.snapshot = rows.date
WHERE kept.snapshot >= TIMESTAMP '2026-10-25 00:00:00' AND kept.snapshot < TIMESTAMP '2026-10-26 00:00:00'
GROUP BY ALL
"""

LOADED_ROW_COUNT_SQL = _KEPT_ROWS_CTE + """
SELECT (SELECT count(*) FROM rows) AS rows_loaded, (SELECT count(*) FROM kept) AS files_loaded
"""

_WEATHER_OBJECTS = _KEPT_FORECASTS_CTE + """
, alerts AS (
  SELECT city, minute,
    CASE json_type(js, '$.alerts') WHEN 'OBJECT' THEN 1 WHEN 'ARRAY' THEN len(list_filter(json_extract(js, '$.alerts[*]'), lambda a: json_type(a) <> 'NULL'))
         ELSE 0 END AS n_alerts,
    CASE json_type(js, '$.alerts') WHEN 'OBJECT' THEN 1
         WHEN 'ARRAY' THEN len(list_filter(json_extract(js, '$.alerts[*]'), lambda a: json_type(a) <> 'NULL'))
         ELSE 0 END AS n_lines
  FROM kept
),
objs AS (
  SELECT city, 'current' AS kind, minute, 1 AS n_records FROM kept
  UNION ALL
  SELECT city, 'alerts', minute, n_lines FROM alerts WHERE n_alerts > 0
)
"""

WEATHER_OBJECTS_SQL = _WEATHER_OBJECTS + """
SELECT city, kind, minute,
  'traffic/weather/' || replace(city, ' ', '_') || '/' || kind || '/' || strftime(minute, '%Y-%m-%dT%H:%M:%S')
    || '.json.gz' AS object_key,
  CAST(n_records AS INTEGER) AS n_records
FROM objs
"""

WEATHER_BACKFILL_SQL = _WEATHER_OBJECTS + """
SELECT city, kind, minute, CAST(n_records AS INTEGER) AS n_records FROM objs
WHERE minute >= TIMESTAMPTZ '2026-10-25 00:00:00+00' AND minute < TIMESTAMPTZ '2026-10-26 00:00:00+00'
"""

LANDED_ONCE_SQL = """
SELECT DISTINCT 'incident' AS feed, envelope_id, region AS target, fetched_at, status FROM incident_envelopes
UNION ALL
SELECT DISTINCT 'forecast', envelope_id, city, fetched_at, status FROM forecast_envelopes
"""

CATEGORY_WINDOWS_SQL = _KEPT_ROWS_CTE + """
SELECT time_bucket(INTERVAL 15 MINUTE, date) AS window_start,
  time_bucket(INTERVAL 15 MINUTE, date) + INTERVAL 15 MINUTE AS window_end, category,
  count(DISTINCT (region, incedent_id)) FILTER (WHERE incedent_id IS NOT NULL) AS n_incidents
FROM rows GROUP BY ALL
"""

ROAD_SESSIONS_SQL = _KEPT_ROWS_CTE + """
, ev AS (SELECT road, date, max(delay) AS max_delay FROM rows WHERE road IS NOT NULL AND delay > 0 GROUP BY ALL),
mk AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL OR epoch(date) - epoch(lag(date) OVER w) > 1800 THEN 1 ELSE 0 END
    AS new_session
  FROM ev WINDOW w AS (PARTITION BY road ORDER BY date)
),
sid AS (SELECT *, sum(new_session) OVER (PARTITION BY road ORDER BY date) AS s FROM mk)
SELECT road, min(date) AS session_start, max(date) AS session_end, count(*) AS n_snapshots,
  max(max_delay) AS max_delay
FROM sid GROUP BY road, s
"""

FIRST_SIGHTINGS_SQL = _CLUSTERS_CTE + f"""
, fs AS (
  SELECT r.region, {_TEXT.format(j='i.inc', p='$.id')} AS incident_id, r.snapshot, i.envelope_id
  FROM i JOIN r USING (envelope_id)
)
SELECT region, incident_id, min(snapshot) AS first_seen,
  arg_max(envelope_id, (-epoch(snapshot), envelope_id)) AS first_envelope_id
FROM fs WHERE incident_id IS NOT NULL GROUP BY ALL
"""

_ALERTS_FROM = """
, al AS (
  SELECT envelope_id, city, minute, js, unnest(lst) AS a, generate_subscripts(lst, 1) - 1 AS alert_pos
  FROM (
    SELECT envelope_id, city, minute, js,
      CASE json_type(js, '$.alerts') WHEN 'OBJECT' THEN [json_extract(js, '$.alerts')]
           WHEN 'ARRAY' THEN json_extract(js, '$.alerts[*]') END AS lst
    FROM {src}
  )
),
alerts AS (
  SELECT envelope_id, city, minute, CAST(alert_pos AS INTEGER) AS alert_pos,
    CASE WHEN coalesce(json_type(a, '$.longitude'), 'NULL') <> 'NULL'
          AND coalesce(json_type(a, '$.latitude'), 'NULL') <> 'NULL'
         THEN {own_lon} ELSE {top_lon} END AS lon,
    CASE WHEN coalesce(json_type(a, '$.longitude'), 'NULL') <> 'NULL'
          AND coalesce(json_type(a, '$.latitude'), 'NULL') <> 'NULL'
         THEN {own_lat} ELSE {top_lat} END AS lat,
    {ts} AS ts, {exp} AS expires_epoch, to_timestamp({exp}) AS expires,
    {title} AS title, {descr} AS description, {uri} AS uri
  FROM al WHERE json_type(a) <> 'NULL'
)
"""


def _alerts_cte(src: str) -> str:
    return _ALERTS_FROM.format(
        src=src,
        own_lon=_NUMBER.format(j="a", p="$.longitude"), own_lat=_NUMBER.format(j="a", p="$.latitude"),
        top_lon=_NUMBER.format(j="js", p="$.longitude"), top_lat=_NUMBER.format(j="js", p="$.latitude"),
        ts=_INTEGRAL.format(j="a", p="$.time"), exp=_INTEGRAL.format(j="a", p="$.expires"),
        title=_TEXT.format(j="a", p="$.title"), descr=_TEXT.format(j="a", p="$.description"),
        uri=_TEXT.format(j="a", p="$.uri"),
    )


KEPT_ALERTS_SQL = _KEPT_FORECASTS_CTE + _alerts_cte("kept") + """
SELECT city, minute, alert_pos, struct_pack(type := 'Point', coordinates := [lon, lat]) AS location,
  ts, expires, title, description, uri
FROM alerts
"""

ALERT_EXPIRIES_SQL = _KEPT_FORECASTS_CTE + _alerts_cte("kept") + """
SELECT city, minute, alert_pos, expires_epoch, expires FROM alerts
"""

_ALERTS_ONCE = _KEPT_FORECASTS_CTE + _alerts_cte("kept") + """
, dd AS (
  SELECT city, uri,
    arg_max(title, (minute, -alert_pos)) AS title, arg_max(ts, (minute, -alert_pos)) AS ts,
    arg_max(expires, (minute, -alert_pos)) AS expires,
    min(minute) AS first_seen, max(minute) AS last_seen, count(DISTINCT minute) AS n_forecasts
  FROM alerts WHERE uri IS NOT NULL GROUP BY ALL
)
"""

ALERTS_ONCE_SQL = _ALERTS_ONCE + """
SELECT city, uri, title, ts, expires, first_seen, last_seen, n_forecasts FROM dd
"""

ALERT_PERIODS_SQL = _ALERTS_ONCE + """
, iv AS (SELECT city, to_timestamp(ts) AS s, expires AS e FROM dd
         WHERE ts IS NOT NULL AND expires IS NOT NULL AND expires > to_timestamp(ts)),
mk AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY city ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      >= s THEN 0 ELSE 1 END AS new_island
  FROM iv
),
isl AS (SELECT *, sum(new_island) OVER (PARTITION BY city ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS k FROM mk)
SELECT city, min(s) AS start, max(e) AS "end", count(*) AS n_alerts FROM isl GROUP BY city, k
"""

FIRST_ALERTS_SQL = _KEPT_FORECASTS_CTE.replace(
    "kept AS (SELECT * FROM kf WHERE rn = 1)", "kept AS (SELECT * FROM acc)") + _alerts_cte("kept") + """
SELECT city, uri, arg_min(title, (minute, envelope_id, alert_pos)) AS title,
  arg_min(expires, (minute, envelope_id, alert_pos)) AS expires, min(minute) AS first_seen
FROM alerts WHERE uri IS NOT NULL GROUP BY ALL
"""

LATEST_OBSERVATIONS_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, max(minute) AS minute, arg_max(ts, minute) AS ts, arg_max(summary, minute) AS summary,
  arg_max(temp, minute) AS temp, arg_max(wind_speed, minute) AS wind_speed,
  arg_max(precip_intensity, minute) AS precip_intensity
FROM cur GROUP BY city
"""

OBJECT_NAMES_SQL = f"""
SELECT * FROM (
  ({_KEPT_ROWS_CTE}
   SELECT 'incident' AS feed, region AS owner, 'incidents' AS kind, snapshot AS minute,
     region || '/traffic/incident_details/' || strftime(snapshot, '%Y-%m-%dT%H:%M:%S') || '.csv.gz' AS object_key
   FROM kept)
  UNION ALL
  ({_WEATHER_OBJECTS}
   SELECT 'forecast' AS feed, city AS owner, kind, minute,
     'traffic/weather/' || replace(city, ' ', '_') || '/' || kind || '/' || strftime(minute, '%Y-%m-%dT%H:%M:%S')
       || '.json.gz' AS object_key
   FROM objs)
)
"""

VERSION_HISTORY_SQL = _INCIDENT_STATE + """
, ch AS (
  SELECT o.region, o.incedent_id, o.date, o.category, o.magnitude, o.description, o.road,
    CASE WHEN lag(o.date) OVER w IS NULL THEN true
         WHEN o.category IS DISTINCT FROM lag(o.category) OVER w OR o.magnitude IS DISTINCT FROM lag(o.magnitude) OVER w
           OR o.description IS DISTINCT FROM lag(o.description) OVER w OR o.road IS DISTINCT FROM lag(o.road) OVER w
         THEN true ELSE false END AS starts
  FROM one o WINDOW w AS (PARTITION BY o.region, o.incedent_id ORDER BY o.date)
),
v AS (SELECT *, lead(date) OVER (PARTITION BY region, incedent_id ORDER BY date) AS nxt FROM ch WHERE starts)
SELECT v.region, v.incedent_id, v.date AS valid_from, coalesce(v.nxt, st.cleared_at) AS valid_to,
  v.category, v.magnitude, v.description, v.road
FROM v JOIN st USING (region, incedent_id)
"""

HOURLY_FILLED_WEATHER_SQL = _KEPT_FORECASTS_CTE + """
, ph AS (SELECT city, date_trunc('hour', minute) AS hour, arg_max(minute, minute) AS om,
           arg_max(temp, minute) AS t, arg_max(summary, minute) AS sm FROM cur GROUP BY ALL),
sp AS (SELECT city, min(hour) AS h0, max(hour) AS h1 FROM ph GROUP BY city),
hrs AS (SELECT city, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM sp),
filled AS (
  SELECT hrs.city, hrs.hour, ph.om IS NULL AS filled,
    last_value(ph.om IGNORE NULLS) OVER w AS obs_minute,
    last_value(CASE WHEN ph.om IS NOT NULL THEN struct_pack(t := ph.t, sm := ph.sm) END IGNORE NULLS) OVER w AS o
  FROM hrs LEFT JOIN ph USING (city, hour)
  WINDOW w AS (PARTITION BY hrs.city ORDER BY hrs.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT city, hour, obs_minute, o.t AS temp, o.sm AS summary, filled FROM filled
"""

OUTSIDE_BOX_SQL = _CLUSTERS_CTE + f"""
, b AS (
  SELECT region, CAST(split_part(bbox, ',', 1) AS DOUBLE) AS min_lat, CAST(split_part(bbox, ',', 2) AS DOUBLE) AS min_lon,
    CAST(split_part(bbox, ',', 3) AS DOUBLE) AS max_lat, CAST(split_part(bbox, ',', 4) AS DOUBLE) AS max_lon
  FROM boxes
),
p AS (
  SELECT r.region, i.envelope_id, {_TEXT.format(j='i.inc', p='$.id')} AS incident_id,
    {_NUMBER.format(j='i.inc', p='$.p.x')} AS x, {_NUMBER.format(j='i.inc', p='$.p.y')} AS y
  FROM i JOIN r USING (envelope_id)
)
SELECT p.region, incident_id, x, y, count(DISTINCT envelope_id) AS n_envelopes
FROM p JOIN b USING (region)
WHERE x IS NOT NULL AND y IS NOT NULL AND (y < min_lat OR y > max_lat OR x < min_lon OR x > max_lon)
GROUP BY ALL
"""

REQUESTS_SQL = """
SELECT 'incident' AS feed, region AS target,
  'https://traffic.example/traffic/services/4/incidentDetails/s3/' || bbox || '/7/-1/json' AS path,
  'projection=EPSG4326&expandCluster=true&key={KEY}' AS params
FROM boxes
UNION ALL
SELECT DISTINCT 'forecast', city_name, 'https://forecast.example/forecast/{KEY}/' || CAST(lat AS VARCHAR) || ','
  || CAST(lon AS VARCHAR), CAST(NULL AS VARCHAR)
FROM cities WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

BRONZE_ROWS_SQL = f"""
SELECT * FROM (
  ({_ACCEPTED_INCIDENT_CTE}
   SELECT DISTINCT 'incident' AS feed, r.envelope_id, r.region AS target, r.fetched_at, r.status,
     r.reason IS NULL AS accepted, CAST(octet_length(encode(e2.body)) AS BIGINT) AS body_bytes,
     regexp_replace(e2.error, '([?&]key=)[^&\\s]*', '\\1REDACTED', 'g') AS error
   FROM r JOIN (SELECT DISTINCT envelope_id, body, error FROM incident_envelopes) e2 USING (envelope_id))
  UNION ALL
  ({_KEPT_FORECASTS_CTE}
   SELECT DISTINCT 'forecast', r.envelope_id, r.city, r.fetched_at, r.status, r.reason IS NULL,
     CAST(octet_length(encode(e2.body)) AS BIGINT),
     regexp_replace(e2.error, '(/forecast/)[^/]*', '\\1REDACTED', 'g')
   FROM r JOIN (SELECT DISTINCT envelope_id, body, error FROM forecast_envelopes) e2 USING (envelope_id))
)
"""

WAREHOUSE_ROWS_SQL = _KEPT_ROWS_CTE + """
SELECT region, traffic_model_id, nullif(incedent_id, '') AS incedent_id, date,
  to_json(struct_pack(type := 'Point', coordinates := [x, y]))::VARCHAR AS location,
  nullif(category, '') AS category, nullif(magnitude, '') AS magnitude, nullif(description, '') AS description,
  nullif(estimated_end, '') AS estimated_end, nullif(cause, '') AS cause, nullif(from_street, '') AS from_street,
  nullif(to_street, '') AS to_street, length, delay, nullif(road, '') AS road
FROM rows
"""

DAY_PARTITION_SQL = _KEPT_ROWS_CTE + """
SELECT region, CAST(date AS DATE) AS day, date, nullif(incedent_id, '') AS incedent_id,
  nullif(category, '') AS category, nullif(magnitude, '') AS magnitude,
  to_json(struct_pack(type := 'Point', coordinates := [x, y]))::VARCHAR AS location,
  nullif(description, '') AS description, delay, length, nullif(road, '') AS road
FROM rows WHERE CAST(date AS DATE) = DATE '2026-10-25'
"""

INCIDENT_POINTS_SQL = _CLUSTERS_CTE + f"""
, pt AS (
  SELECT envelope_id, CAST(cluster_pos AS INTEGER) AS cluster_pos, CAST(incident_pos AS INTEGER) AS incident_pos,
    struct_pack(type := 'Point', coordinates := [{_NUMBER.format(j='inc', p='$.p.x')},
                                                 {_NUMBER.format(j='inc', p='$.p.y')}]) AS location
  FROM i
)
SELECT envelope_id, cluster_pos, incident_pos, location, to_json(location)::VARCHAR AS location_json FROM pt
"""

FORECAST_POINTS_SQL = _KEPT_FORECASTS_CTE + """
SELECT k.envelope_id, struct_pack(type := 'Point', coordinates := [c.lon, c.lat]) AS location,
  to_json(struct_pack(coordinates := [c.lat, c.lon], type := 'Point'))::VARCHAR AS compat_text
FROM kept k JOIN cur c USING (city, minute)
"""

CURRENT_CONDITIONS_COMPAT_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, minute, ts, timezone,
  to_json(struct_pack(coordinates := [lat, lon], type := 'Point'))::VARCHAR AS location,
  summary, nearest_storm_distance, visibility, temp, apparent_temp, wind_speed, wind_gust, uv_index,
  cloud_cover, CAST(NULL AS VARCHAR) AS precip_type, precip_prob, precip_intensity,
  CAST(NULL AS DOUBLE) AS precip_intensity_error
FROM cur
"""

LOCAL_DAY_TEMPERATURES_SQL = _KEPT_FORECASTS_CTE + """
SELECT city, CAST(timezone(timezone, to_timestamp(ts)) AS DATE) AS local_day, min(temp) AS min_temp,
  max(temp) AS max_temp, count(*) AS n_obs
FROM cur
WHERE temp IS NOT NULL AND timezone IN (SELECT name FROM pg_timezone_names())
GROUP BY ALL
"""

RAIN_BY_REGION_HOUR_SQL = _KEPT_ROWS_CTE + """
, b AS (
  SELECT region, CAST(split_part(bbox, ',', 1) AS DOUBLE) AS min_lat, CAST(split_part(bbox, ',', 2) AS DOUBLE) AS min_lon,
    CAST(split_part(bbox, ',', 3) AS DOUBLE) AS max_lat, CAST(split_part(bbox, ',', 4) AS DOUBLE) AS max_lon
  FROM boxes
),
inside AS (
  SELECT DISTINCT b.region, c.city_name AS city FROM b JOIN cities c
    ON c.lon BETWEEN b.min_lon AND b.max_lon AND c.lat BETWEEN b.min_lat AND b.max_lat
),
hrs AS (SELECT DISTINCT region, date_trunc('hour', snapshot) AS hour FROM kept),
inc AS (SELECT region, date_trunc('hour', date) AS hour, count(DISTINCT incedent_id) AS n_incidents
        FROM rows GROUP BY ALL),
wx AS (
  SELECT * FROM (
""" + "\n".join("    " + line for line in _KEPT_FORECASTS_CTE.strip().splitlines()) + """
    SELECT inside.region, date_trunc('hour', cur.minute) AS hour, count(*) AS n_obs,
      bool_or(coalesce(cur.precip_intensity > 0, false)) AS any_rain
    FROM cur JOIN inside USING (city) GROUP BY ALL
  )
)
SELECT hrs.region, hrs.hour, coalesce(n_incidents, 0) AS n_incidents, coalesce(n_obs, 0) AS n_obs,
  CASE WHEN coalesce(n_obs, 0) > 0 THEN any_rain END AS rain
FROM hrs LEFT JOIN inc USING (region, hour) LEFT JOIN wx USING (region, hour)
"""

NEAREST_CITY_WEATHER_SQL = _KEPT_ROWS_CTE + """
, sites AS (
  SELECT city_name AS name, arg_min(lon, (lon, lat)) AS slon, arg_min(lat, (lon, lat)) AS slat FROM cities
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  GROUP BY city_name
),
pts AS (SELECT DISTINCT x, y FROM rows WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (
  SELECT x, y, name, 12742.0 * asin(least(1.0, sqrt(
      pow(sin((radians(slat) - radians(y)) / 2), 2)
      + cos(radians(y)) * cos(radians(slat)) * pow(sin((radians(slon) - radians(x)) / 2), 2)))) AS dist
  FROM pts CROSS JOIN sites
),
near AS (SELECT x, y, arg_min(name, (dist, name)) AS city, min(dist) AS distance_km FROM d GROUP BY x, y),
wx AS (
  SELECT * FROM (
""" + "\n".join("    " + line for line in _KEPT_FORECASTS_CTE.strip().splitlines()) + """
    SELECT city, minute, temp, summary, precip_intensity FROM cur
  )
),
m AS (SELECT r.region, r.date, r.cluster_pos, r.incident_pos, n.city, n.distance_km
      FROM rows r JOIN near n USING (x, y)),
o AS (
  SELECT m.region, m.date, m.cluster_pos, m.incident_pos, max(wx.minute) AS obs_minute,
    arg_max(wx.temp, wx.minute) AS temp, arg_max(wx.summary, wx.minute) AS summary,
    arg_max(wx.precip_intensity, wx.minute) AS precip_intensity
  FROM m JOIN wx ON wx.city = m.city AND wx.minute <= m.date AND wx.minute >= m.date - INTERVAL 90 MINUTE
  GROUP BY ALL
)
SELECT m.region, m.date, m.cluster_pos, m.incident_pos, m.city, m.distance_km, o.obs_minute, o.temp, o.summary,
  o.precip_intensity
FROM m LEFT JOIN o USING (region, date, cluster_pos, incident_pos)
"""


def _wrong_type(j: str, path: str, kind: str) -> str:
    t = f"json_type({j}, '{path}')"
    present = f"{t} IS NOT NULL AND {t} <> 'NULL'"
    if kind == "text":
        ok = f"{t} = 'VARCHAR'"
    elif kind == "number":
        ok = f"{t} IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    else:
        v = f"CAST(json_extract({j}, '{path}') AS DOUBLE)"
        ok = f"({t} IN ('UBIGINT', 'BIGINT') OR ({t} = 'DOUBLE' AND {v} = floor({v})))"
    return f"({present} AND NOT {ok})"


# JSON types each field should have: incident keys, then forecast keys.
_INCIDENT_FIELD_KINDS = [
    ("id", "text"), ("d", "text"), ("ed", "text"), ("c", "text"), ("f", "text"), ("t", "text"), ("r", "text"),
    ("p.x", "number"), ("p.y", "number"), ("ic", "number"), ("ty", "number"), ("l", "integral"), ("dl", "integral"),
]
_FORECAST_FIELD_KINDS = [
    ("timezone", "text"), ("currently.summary", "text"), ("currently.precipType", "text"),
    ("latitude", "number"), ("longitude", "number"), ("currently.nearestStormDistance", "number"),
    ("currently.visibility", "number"), ("currently.temperature", "number"),
    ("currently.apparentTemperature", "number"), ("currently.windSpeed", "number"),
    ("currently.windGust", "number"), ("currently.cloudCover", "number"),
    ("currently.precipProbability", "number"), ("currently.precipIntensity", "number"),
    ("currently.time", "integral"), ("currently.uvIndex", "integral"),
]

TYPE_WARNINGS_SQL = f"""
SELECT * FROM (
  ({_CLUSTERS_CTE}
   SELECT 'incident' AS feed, envelope_id, field, count(*) AS n_values FROM (
{chr(10).join(("     UNION ALL " if n else "     ") + f"SELECT envelope_id, '{p}' AS field FROM i WHERE {_wrong_type('inc', '$.' + p, k)}" for n, (p, k) in enumerate(_INCIDENT_FIELD_KINDS))}
   ) GROUP BY ALL)
  UNION ALL
  ({_KEPT_FORECASTS_CTE}
   SELECT 'forecast' AS feed, envelope_id, field, count(*) AS n_values FROM (
{chr(10).join(("     UNION ALL " if n else "     ") + f"SELECT envelope_id, '{p}' AS field FROM r WHERE reason IS NULL AND {_wrong_type('js', '$.' + p, k)}" for n, (p, k) in enumerate(_FORECAST_FIELD_KINDS))}
   ) GROUP BY ALL)
)
"""

STREET_GROUPS_SQL = _KEPT_ROWS_CTE.replace("WITH e AS", "WITH RECURSIVE e AS", 1) + """
, links AS (
  SELECT from_street AS a, to_street AS b FROM rows WHERE from_street IS NOT NULL AND to_street IS NOT NULL
  UNION SELECT to_street, from_street FROM rows WHERE from_street IS NOT NULL AND to_street IS NOT NULL
),
reach(s, t) AS (
  SELECT a, a FROM links
  UNION SELECT reach.s, links.b FROM reach JOIN links ON reach.t = links.a
)
SELECT s AS street, min(t) AS component, count(DISTINCT t) AS size FROM reach GROUP BY s
"""

HOT_CELL_AREAS_SQL = _KEPT_ROWS_CTE.replace("WITH e AS", "WITH RECURSIVE e AS", 1) + """
, hot AS (
  SELECT DISTINCT date_trunc('hour', date) AS hour, CAST(floor(x * 100.0) AS INTEGER) AS cx,
    CAST(floor(y * 100.0) AS INTEGER) AS cy
  FROM rows WHERE category = 'Jam' AND delay >= 300 AND x IS NOT NULL AND y IS NOT NULL
),
links AS (
  SELECT h1.hour, h1.cx AS ax, h1.cy AS ay, h2.cx AS bx, h2.cy AS by_ FROM hot h1 JOIN hot h2
    ON h1.hour = h2.hour AND abs(h1.cx - h2.cx) <= 1 AND abs(h1.cy - h2.cy) <= 1
),
reach(hour, sx, sy, tx, ty) AS (
  SELECT hour, cx, cy, cx, cy FROM hot
  UNION SELECT reach.hour, reach.sx, reach.sy, links.bx, links.by_ FROM reach
    JOIN links ON reach.hour = links.hour AND reach.tx = links.ax AND reach.ty = links.ay
)
SELECT hour, cell_x, cell_y, m.tx || ':' || m.ty AS component, n_cells FROM (
  SELECT hour, sx AS cell_x, sy AS cell_y, min(struct_pack(tx := tx, ty := ty)) AS m,
    count(DISTINCT (tx, ty)) AS n_cells
  FROM reach GROUP BY hour, sx, sy
)
"""

LENGTH_DELAY_FIT_SQL = _KEPT_ROWS_CTE + """
SELECT category, count(*) AS n, regr_intercept(delay, length) AS intercept, regr_slope(delay, length) AS slope,
  CASE WHEN var_pop(delay) > 0 THEN regr_r2(delay, length) END AS r2
FROM rows WHERE length IS NOT NULL AND delay IS NOT NULL
GROUP BY category HAVING count(*) >= 2 AND var_pop(length) > 0
"""

# The characters Python's str.split() treats as white space, as an RE2 class.
_WHITE_SPACE = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]+"
)

CITY_NAME_GROUPS_SQL = f"""
WITH n AS (
  SELECT city_name, lon, lat,
    trim(regexp_replace(replace(replace(lower(nfc_normalize(city_name)), 'ß', 'ss'), 'ς', 'σ'), '{_WHITE_SPACE}', ' ', 'g')) AS norm_name
  FROM cities
)
SELECT norm_name, count(*) AS n_rows, count(DISTINCT city_name) AS n_variants,
  count(DISTINCT (lon, lat)) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS n_coords
FROM n GROUP BY norm_name HAVING count(*) > 1
"""
