"""DuckDB SQL reference queries that define the expected results of `serving`."""

from flightspark.plans.inputs_sql import (
    AIRPORTS,
    COUNTRIES,
    CURRENT_LEGS,
    CURRENT_POSITIONS,
    POSITIONS,
    REPAIRED_LEGS,
)

_TIMES = """departure_scheduled_ts, departure_actual_ts, arrival_scheduled_ts, arrival_actual_ts,
       departure_difference, arrival_difference, last_update"""
_SORT_NO = "row_number() OVER (ORDER BY request_id DESC, indice) AS sort_no"

NORMALIZE_LEGS = (
    f"SELECT unique_key, callsign, icao24, status, {_TIMES} FROM {REPAIRED_LEGS}"
)

SCHEDULE_REPAIR_AUDIT = f"""
SELECT unique_key, epoch(arrival_actual_ts - departure_actual_ts) / 3600 AS duration_hours,
       coalesce(duration_hours < 0 OR duration_hours > 24, false) AS suspicious,
       CASE WHEN fix1 THEN 'shifted_J-1_global' || if(fix2, ' (scheduled+actual)', '')
                           || if(fix4, ' + J+1_arr_sched', '') || if(fix5, ' + J+1_arr_actual', '')
            WHEN fix3 THEN 'shifted_J+1_departure_actual'
            WHEN fix4 THEN 'shifted_J+1_arrival_scheduled'
            WHEN fix5 THEN 'shifted_J+1_arrival_actual'
            ELSE 'initial' END || if(suspicious, ' [SUSPICIOUS_DURATION]', '') AS adjustment
FROM {REPAIRED_LEGS}"""

DYNAMIC_FLIGHTS = f"""
SELECT unique_key, callsign, icao24, status, {_TIMES}, timeline,
       row_number() OVER (ORDER BY last_update DESC NULLS LAST, unique_key) AS sort_no
FROM {REPAIRED_LEGS} WHERE timeline IS NOT NULL"""

STATIC_FLIGHTS = f"""
SELECT callsign, airline_name, origin_code, destination_code, row_number() OVER (ORDER BY callsign) AS sort_no
FROM flight_static SEMI JOIN {CURRENT_LEGS} USING (callsign)
WHERE callsign <> '' AND origin_code ILIKE 'qx_' AND airline_name ILIKE '%aurelune%'"""

LIVE_HISTORY = f"""
SELECT * EXCLUDE (observed_at) FROM live_data ANTI JOIN {CURRENT_LEGS} USING (unique_key, callsign, icao24)"""

LIVE_CURRENT = f"SELECT * EXCLUDE (observed_at) FROM {CURRENT_POSITIONS}"

LIVE_POSITION = f"""
SELECT {_SORT_NO}, request_id, callsign, icao24, longitude, latitude, baro_altitude, geo_altitude,
       on_ground, velocity, vertical_rate, unique_key
FROM {CURRENT_POSITIONS}"""

LIVE_WEATHER = f"""
SELECT indice, request_id, callsign, icao24, longitude, latitude, wind_speed, gust_speed, visibility,
       cloud_coverage, rain, global_condition, unique_key
FROM {CURRENT_POSITIONS} WHERE callsign = 'AFR100'"""

LIVE_LIGHT = f"""
SELECT {_SORT_NO}, request_id, callsign, icao24, longitude, latitude, global_condition, unique_key,
       least(count(*) OVER (), 100) AS result_count
FROM {CURRENT_POSITIONS} QUALIFY sort_no <= 100"""

MERGED_FLIGHT = f"""
WITH listed AS (
    SELECT *, if(leg_class = 'done', 'history', 'live') AS part,
           row_number() OVER (PARTITION BY callsign, leg_class ORDER BY last_update DESC NULLS FIRST, unique_key) AS n
    FROM {REPAIRED_LEGS} WHERE timeline IS NOT NULL),
tracks AS (SELECT callsign, unique_key, list(indice ORDER BY request_id, indice) AS ids FROM live_data GROUP BY ALL)
SELECT callsign, airline_name, origin_code, destination_code, coalesce(part, 'none') AS section,
       coalesce(n, 0)::INT AS leg_no, unique_key, status, {_TIMES}, coalesce(ids, []) AS position_ids
FROM flight_static LEFT JOIN listed USING (callsign) LEFT JOIN tracks USING (callsign, unique_key)"""

SEARCH_AIRPORTS = f"SELECT * FROM {AIRPORTS} WHERE airport_name ILIKE '%inter_ational%' AND country_code ILIKE 'qv'"

SEARCH_COUNTRIES = f"SELECT * FROM {COUNTRIES} WHERE length(country_code) = 2 AND country_name ILIKE '%land%'"

QUERY_STORE = f"""
SELECT request_name, unique_key, callsign, airline_name, count(*) AS positions,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM (SELECT unique_key, r.callsign, airline_name, observed_at, unnest([
          if(p.flight_date BETWEEN '2026-03-08' AND '2026-03-14' AND geo_altitude BETWEEN 0 AND 3000, 'range', NULL),
          if(origin_code IN ('QXA', 'QXB', 'QXE'), 'list', NULL),
          if(global_condition ILIKE '%RA_N%', 'pattern', NULL),
          if(airline_name IN ('L''Orivelle Aérienne', 'x'' OR ''1''=''1'), 'quoted', NULL)]) AS request_name
      FROM {POSITIONS} p JOIN flight_dynamic l USING (unique_key) JOIN flight_static r ON r.callsign = l.callsign)
WHERE request_name IS NOT NULL GROUP BY ALL"""

EXPORT_POSITIONS_CSV = f"SELECT * FROM {POSITIONS}"
