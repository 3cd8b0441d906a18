"""DuckDB SQL reference implementations of the `ingest` queries that do not require HTML parsing."""

from flightspark.plans.inputs_sql import LEGS, SNAPSHOTS, WEATHER_COLUMNS, utc_subquery

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_element_sql(place: int, kind: str = "DOUBLE") -> str:
    return f"TRY_CAST(if(json_type(v->{place}) IN ({_JSON_TYPES[kind]}), v->>{place}, NULL) AS {kind})"


EXTRACT_SIGHTINGS = rf"""
SELECT snapshot_id, (n - 1)::INT AS vector_no, observed_at,
       md5(epoch_us(observed_at)::VARCHAR)::UUID::VARCHAR AS request_id, {_json_element_sql(0, "VARCHAR")} AS icao24,
       upper(regexp_replace({_json_element_sql(1, "VARCHAR")}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS callsign,
       {_json_element_sql(5)} AS longitude, {_json_element_sql(6)} AS latitude, {_json_element_sql(7)} AS baro_altitude, {_json_element_sql(13)} AS geo_altitude,
       {_json_element_sql(8, "BOOLEAN")} AS on_ground, {_json_element_sql(9)} AS velocity, {_json_element_sql(11)} AS vertical_rate
FROM (SELECT snapshot_id, observed_at, unnest(states) AS v, generate_subscripts(states, 1) AS n
      FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.states[*]') AS states
            FROM {SNAPSHOTS} WHERE status_code = '200'))
WHERE callsign LIKE 'AFR%' AND longitude IS NOT NULL AND latitude IS NOT NULL"""

SOURCE_ERROR_COUNTS = f"""
WITH errors AS (
    SELECT observed_at, 1 AS n,
           if(regexp_full_match(status_code, '401|429|auth_error|[5-9][0-9][0-9]'), status_code, 'network_error')
               AS error_kind
    FROM {SNAPSHOTS} WHERE status_code <> '200'
    UNION ALL
    SELECT observed_at, 0, unnest(['401', '429', '500', 'network_error', 'auth_error']) FROM {SNAPSHOTS})
SELECT observed_at, error_kind, sum(n)::BIGINT AS errors,
       observed_at IN (SELECT observed_at FROM {SNAPSHOTS} WHERE status_code = '429') AS quota_exceeded
FROM errors GROUP BY observed_at, error_kind"""

READ_WEATHER = f"""
SELECT response_id, snapshot_id, fetched_at, latitude, longitude,
       TRY_CAST(c->>'temp_c' AS DOUBLE) AS temperature, TRY_CAST(c->>'wind_kph' AS DOUBLE) AS wind_speed,
       TRY_CAST(c->>'gust_kph' AS DOUBLE) AS gust_speed, TRY_CAST(c->>'vis_km' AS DOUBLE) AS visibility,
       TRY_CAST(c->>'cloud' AS DOUBLE) AS cloud_coverage, TRY_CAST(c->>'precip_mm' AS DOUBLE) AS rain,
       c->>'$.condition.text' AS global_condition
FROM (SELECT DISTINCT *, CASE WHEN status_code = 200 THEN TRY_CAST(body AS JSON)->'current' END AS c
      FROM {utc_subquery("weather_responses", "fetched_at")})"""

ENRICH_WEATHER = f"""
SELECT snapshot_id, vector_no, callsign, latitude, longitude, response_id, {WEATHER_COLUMNS}
FROM ({EXTRACT_SIGHTINGS}) LEFT JOIN ({READ_WEATHER}) USING (snapshot_id, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY snapshot_id, vector_no ORDER BY fetched_at DESC, response_id DESC) = 1"""

ENRICH_WEATHER_ASOF = f"""
WITH readings AS (SELECT * FROM ({READ_WEATHER}) WHERE global_condition IS NOT NULL OR concat({WEATHER_COLUMNS}) <> '')
SELECT s.snapshot_id, vector_no, observed_at, response_id, epoch(observed_at - fetched_at) AS age_seconds, {WEATHER_COLUMNS}
FROM ({EXTRACT_SIGHTINGS}) s LEFT JOIN readings r
  ON floor(s.latitude) = floor(r.latitude) AND floor(s.longitude) = floor(r.longitude)
 AND fetched_at BETWEEN observed_at - INTERVAL 30 MINUTE AND observed_at
QUALIFY row_number() OVER (PARTITION BY s.snapshot_id, vector_no ORDER BY fetched_at DESC, response_id DESC) = 1"""

LATEST_LEG = f"""
SELECT * FROM {LEGS}
QUALIFY row_number() OVER (
    PARTITION BY callsign, icao24 ORDER BY flight_date DESC, departure_scheduled DESC, unique_key DESC) = 1"""

TRIAGE_SIGHTINGS = f"""
SELECT snapshot_id, vector_no, observed_at, s.callsign, s.icao24, r.callsign IS NOT NULL AS known_route,
       NOT coalesce(airline_name <> '' AND origin_code <> '' AND destination_code <> '', false) AS incomplete_route,
       coalesce(last_update < observed_at - INTERVAL 10 MINUTE, true) AS needs_refresh,
       if(incomplete_route OR needs_refresh, 'scrape', 'direct') AS path,
       if(path = 'direct', l.unique_key, NULL) AS unique_key, if(path = 'direct', l.flight_date, NULL) AS flight_date,
       if(path = 'direct', l.departure_scheduled, NULL) AS departure_scheduled
FROM ({EXTRACT_SIGHTINGS}) s LEFT JOIN flight_static r ON r.callsign = s.callsign
LEFT JOIN ({LATEST_LEG}) l ON l.callsign = s.callsign AND l.icao24 = s.icao24"""
