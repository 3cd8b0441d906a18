"""DuckDB SQL reference queries that define the expected final results of `streams` over the full input."""

from flightspark.plans.ingest_sql import EXTRACT_SIGHTINGS, READ_WEATHER
from flightspark.plans.inputs_sql import LOADS, POSITIONS, WEATHER_COLUMNS
from flightspark.plans.monitoring_sql import EVALUATE_ALERTS

LEG_CHANGES = f"""
WITH RECURSIVE observations AS (
    SELECT *, row_number() OVER (PARTITION BY callsign, icao24 ORDER BY observed_at, load_id) AS n
    FROM (SELECT load_id, observed_at, unnest(dynamic_row) FROM {LOADS})
    WHERE unique_key <> '' AND callsign <> '' AND icao24 <> '' AND status <> ''),
walk AS (
    SELECT DISTINCT callsign, icao24, 0::BIGINT AS n, NULL::VARCHAR AS kind,
           NULL::STRUCT(k VARCHAR, status VARCHAR, off VARCHAR, back VARCHAR, updated TIMESTAMP) AS closed,
           closed AS held
    FROM observations
    UNION ALL
    SELECT o.callsign, o.icao24, o.n,
           CASE WHEN observed_at <= w.held.updated + INTERVAL 10 MINUTE THEN NULL
                WHEN w.held.k = unique_key THEN 'refreshed' ELSE 'opened' END AS effect,
           CASE WHEN w.held.status IN ('departing', 'en route') AND observed_at > w.held.updated + INTERVAL 90 MINUTE
                THEN w.held END,
           if(effect IS NULL, w.held, {{
               'k': unique_key, 'status': status,
               'off': coalesce(if(effect = 'refreshed', w.held.off, NULL), departure_actual),
               'back': coalesce(if(effect = 'refreshed', w.held.back, NULL), arrival_actual), 'updated': observed_at}})
    FROM walk w JOIN observations o ON o.callsign = w.callsign AND o.icao24 = w.icao24 AND o.n = w.n + 1),
steps AS (FROM walk JOIN observations USING (callsign, icao24, n))
SELECT load_id, kind AS change_kind, observed_at, callsign, icao24, held.k AS unique_key, held.status AS status,
       held.off AS departure_actual, held.back AS arrival_actual
FROM steps WHERE kind IS NOT NULL
UNION ALL
SELECT load_id, 'closed', observed_at, callsign, icao24, closed.k, 'arrived', closed.off, closed.back
FROM steps WHERE closed IS NOT NULL"""

LOAD_WINDOWS = f"""
WITH windows AS (
    SELECT min(observed_at) AS first_load,
           unnest(range(time_bucket(INTERVAL 2 MINUTE, min(observed_at)), max(observed_at) + INTERVAL 10 MINUTE,
                        INTERVAL 2 MINUTE)) AS window_end
    FROM {LOADS})
SELECT window_end, count(static_row) AS static_rows, count(dynamic_row) AS dynamic_rows, count(live_row) AS live_rows,
       static_rows + dynamic_rows + live_rows = 0 AS stalled
FROM windows LEFT JOIN {LOADS} ON observed_at > window_end - INTERVAL 10 MINUTE AND observed_at <= window_end
WHERE window_end >= first_load GROUP BY window_end"""

ALERT_CHANGES = f"""
SELECT site, rule_name, step_ts,
       lag(state, 1, 'normal') OVER (PARTITION BY site, rule_name ORDER BY step_ts) AS previous_state, state, value
FROM ({EVALUATE_ALERTS}) QUALIFY state <> previous_state"""

WEATHER_PAIRS = f"""
SELECT s.snapshot_id, vector_no, response_id, observed_at, callsign, {WEATHER_COLUMNS}
FROM ({EXTRACT_SIGHTINGS}) s LEFT JOIN ({READ_WEATHER}) r
  ON r.snapshot_id = s.snapshot_id AND r.latitude = s.latitude AND r.longitude = s.longitude
 AND fetched_at BETWEEN observed_at AND observed_at + INTERVAL 2 MINUTE"""

LAST_POSITIONS = f"""
SELECT icao24, indice, observed_at, callsign, unique_key, longitude, latitude, geo_altitude, on_ground, velocity,
       count(*) OVER (PARTITION BY icao24) AS positions_seen
FROM {POSITIONS} WHERE longitude IS NOT NULL AND latitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY observed_at DESC, indice DESC) = 1"""
