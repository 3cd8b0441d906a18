"""DuckDB SQL reference queries that define the exact expected results of `reports`."""

from flightspark.plans.inputs_sql import (
    AIRPORTS,
    ARRIVALS,
    COUNTRIES,
    POSITIONS,
    REPAIRED_LEGS,
)

ROUTE_PUNCTUALITY = f"""
SELECT airline_name, origin_code, destination_code, count(*) AS flights, count(DISTINCT callsign) AS callsigns,
       avg(arrival_difference) AS mean_delay, median(arrival_difference) AS median_delay,
       max(arrival_difference) AS max_delay, avg((arrival_difference <= 15)::INT) AS on_time_share
FROM {ARRIVALS} JOIN flight_static USING (callsign) GROUP BY ALL"""

AIRPORT_DELAY_BOARD = f"""
WITH places AS (
    SELECT airport_code AS destination_code, airport_name, min(country_name) AS country_name
    FROM {AIRPORTS} LEFT JOIN {COUNTRIES} USING (country_code) GROUP BY ALL)
SELECT destination_code AS airport_code, arrival_actual_ts::DATE AS arrival_date, airport_name, country_name,
       count(*) AS arrivals, count(*) FILTER (arrival_difference > 15) AS late_arrivals,
       avg(arrival_difference) AS mean_delay
FROM {ARRIVALS} JOIN flight_static USING (callsign) LEFT JOIN places USING (destination_code)
WHERE destination_code IS NOT NULL GROUP BY ALL"""

DELAY_BY_WEATHER = f"""
WITH last_report AS (
    FROM live_data WHERE global_condition IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY observed_at DESC, indice DESC) = 1)
SELECT global_condition, count(*) AS flights, avg(arrival_difference) AS mean_arrival_delay,
       avg((arrival_difference > 15)::INT) AS late_share,
       avg(wind_speed) FILTER (NOT isnan(wind_speed)) AS mean_wind_speed
FROM {ARRIVALS} JOIN last_report USING (unique_key) GROUP BY ALL"""

KNOCK_ON_DELAY_CHAINS = f"""
WITH RECURSIVE linked AS (
    SELECT unique_key, icao24, arrival_difference,
           CASE WHEN lag(arrival_difference) OVER w > 15 AND departure_difference > 15
                 AND epoch(departure_actual_ts - lag(arrival_actual_ts) OVER w) BETWEEN 0 AND 90 * 60
                THEN lag(unique_key) OVER w END AS inherits_from
    FROM {ARRIVALS} WHERE departure_actual_ts IS NOT NULL
    WINDOW w AS (PARTITION BY icao24 ORDER BY departure_actual_ts, unique_key)),
chains AS (
    SELECT unique_key, icao24, unique_key AS root_key, 0 AS depth, arrival_difference AS root_delay
    FROM linked WHERE inherits_from IS NULL
    UNION ALL
    SELECT l.unique_key, l.icao24, root_key, depth + 1, root_delay
    FROM linked l JOIN chains c ON l.inherits_from = c.unique_key)
SELECT * FROM chains"""

LEG_TRACKS = f"""
WITH points AS (
    SELECT *, epoch(observed_at - lag(observed_at) OVER (PARTITION BY unique_key ORDER BY observed_at)) / 60 AS gap
    FROM (FROM {POSITIONS} WHERE longitude IS NOT NULL AND latitude IS NOT NULL
          QUALIFY indice = min(indice) OVER (PARTITION BY unique_key, observed_at)))
SELECT unique_key, count(indice) AS points, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       max(gap) AS max_gap_minutes,
       coalesce(list(longitude ORDER BY observed_at) FILTER (indice IS NOT NULL), []) AS longitudes,
       coalesce(list(latitude ORDER BY observed_at) FILTER (indice IS NOT NULL), []) AS latitudes
FROM flight_dynamic LEFT JOIN points USING (unique_key) GROUP BY unique_key"""

MIDNIGHT_SPLIT_LEGS = f"""
WITH tracked AS (
    SELECT l.*, min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS n
    FROM flight_dynamic l JOIN {POSITIONS} p ON p.unique_key = l.unique_key GROUP BY ALL)
SELECT a.unique_key AS first_key, b.unique_key AS second_key, callsign, icao24,
       epoch(b.first_seen - a.last_seen) / 60 AS gap_minutes, a.n + b.n AS positions, b.status AS final_status
FROM tracked a JOIN tracked b USING (callsign, icao24, departure_scheduled)
WHERE b.flight_date = a.flight_date + 1 AND gap_minutes BETWEEN 0 AND 90"""

LEG_COVERAGE_REPORT = f"""
SELECT l.flight_date, leg_class, count(DISTINCT l.unique_key) AS legs, count(indice) AS positions,
       count(*) FILTER (p.callsign <> l.callsign OR p.icao24 <> l.icao24) AS mismatched_positions,
       count(*) FILTER (indice IS NULL) AS untracked_legs
FROM {REPAIRED_LEGS} l LEFT JOIN live_data p ON p.unique_key = l.unique_key GROUP BY ALL"""

CALLSIGN_DIFFERENCE = """
SELECT * FROM (
    SELECT 'store' AS scope, callsign, 'positions_only' AS side
    FROM (SELECT callsign FROM live_data EXCEPT SELECT callsign FROM flight_static)
    UNION ALL SELECT 'store', *, 'routes_only'
    FROM (SELECT callsign FROM flight_static EXCEPT SELECT callsign FROM live_data)
    UNION ALL SELECT 'pending', *, 'positions_only'
    FROM (SELECT live_row.callsign FROM pending_loads EXCEPT SELECT static_row.callsign FROM pending_loads)
    UNION ALL SELECT 'pending', *, 'routes_only'
    FROM (SELECT static_row.callsign FROM pending_loads EXCEPT SELECT live_row.callsign FROM pending_loads))
WHERE callsign IS NOT NULL"""
