"""DuckDB SQL reference implementations of the `loading` queries."""

from flightspark.plans.ingest_sql import EXTRACT_SIGHTINGS, LATEST_LEG
from flightspark.plans.inputs_sql import (
    AIRPORTS,
    AS_OF,
    COUNTRIES,
    LEGS,
    LOADS,
    REPAIRED_LEGS,
    repaired_legs_sql,
)

_UNIDENTIFIED = "flight_date IS NULL OR coalesce(departure_scheduled, '') = '' OR coalesce(unique_key, '') = ''"

_JUDGED = f"""
WITH loads AS (SELECT *, row_number() OVER (ORDER BY observed_at, scraped DESC, load_id) AS n FROM {LOADS}),
routes AS (
    SELECT *, CASE WHEN callsign IS NULL THEN 'null_value'
        WHEN length(callsign) > 10 OR length(airline_name) > 100 OR length(origin_code) > 3
             OR length(destination_code) > 3 THEN 'too_long' ELSE 'accepted' END AS outcome
    FROM (SELECT load_id, observed_at, n, unnest(static_row) FROM loads WHERE static_row IS NOT NULL)),
legs AS (
    SELECT *, CASE WHEN {_UNIDENTIFIED} THEN 'skipped'
        WHEN callsign IS NULL OR icao24 IS NULL OR status IS NULL THEN 'null_value'
        WHEN length(callsign) > 10 OR length(icao24) > 10 OR length(status) > 15 THEN 'too_long'
        WHEN callsign IN (SELECT callsign FROM flight_static)
          OR EXISTS (FROM routes r WHERE r.outcome = 'accepted' AND r.callsign = l.callsign AND r.n <= l.n)
        THEN 'accepted' ELSE 'no_parent' END AS outcome
    FROM (SELECT load_id, observed_at, n, unnest(dynamic_row) FROM loads WHERE dynamic_row IS NOT NULL) l),
positions AS (
    SELECT *, CASE WHEN {_UNIDENTIFIED} THEN 'skipped'
        WHEN callsign IS NULL OR icao24 IS NULL OR request_id IS NULL THEN 'null_value'
        WHEN length(callsign) > 10 OR length(icao24) > 10 OR length(global_condition) > 100 THEN 'too_long'
        WHEN unique_key IN (SELECT unique_key FROM flight_dynamic)
          OR EXISTS (FROM legs l WHERE l.outcome = 'accepted' AND l.unique_key = p.unique_key AND l.n <= p.n)
        THEN 'accepted' ELSE 'no_parent' END AS outcome
    FROM (SELECT load_id, observed_at, n, unnest(live_row) FROM loads WHERE live_row IS NOT NULL) p),
judged AS (
    SELECT load_id, observed_at, n, 'static' AS target, outcome, callsign AS key FROM routes
    UNION ALL SELECT load_id, observed_at, n, 'dynamic', outcome, unique_key FROM legs
    UNION ALL SELECT load_id, observed_at, n, 'live', outcome, 'load ' || load_id FROM positions)"""

INITIALIZE_STORE = """
SELECT table_name, flight_date, count(*) AS row_count, count(DISTINCT callsign) AS callsigns
FROM (SELECT 'flight_dynamic' AS table_name, flight_date, callsign FROM flight_dynamic
      UNION ALL SELECT 'live_data', flight_date, callsign FROM live_data)
GROUP BY ALL
UNION ALL SELECT 'flight_static', NULL, count(*), count(DISTINCT callsign) FROM flight_static"""

LOAD_AIRPORTS = f"SELECT * FROM {AIRPORTS}"

LOAD_COUNTRIES = f"SELECT * FROM {COUNTRIES}"

ENFORCE_CONSTRAINTS = f"{_JUDGED} SELECT load_id, target, outcome FROM judged"

UPSERT_ROUTES = f"""{_JUDGED}
SELECT callsign,
       coalesce(arg_max(airline_name, n) FILTER (airline_name <> 'Unknown Airline'), first(airline_name ORDER BY n))
           AS airline_name,
       arg_max(origin_code, n) AS origin_code, arg_max(destination_code, n) AS destination_code,
       first(commercial_flight ORDER BY n) AS commercial_flight
FROM (SELECT *, 0 AS n FROM flight_static UNION ALL BY NAME SELECT * FROM routes WHERE outcome = 'accepted')
GROUP BY callsign"""

UPSERT_LEGS = f"""{_JUDGED}
SELECT unique_key, first(callsign ORDER BY n) AS callsign, first(icao24 ORDER BY n) AS icao24,
       first(flight_date ORDER BY n) AS flight_date, first(departure_scheduled ORDER BY n) AS departure_scheduled,
       arg_max(departure_actual, n) AS departure_actual, first(arrival_scheduled ORDER BY n) AS arrival_scheduled,
       arg_max(arrival_actual, n) AS arrival_actual, last(status ORDER BY n) AS status,
       last(last_update ORDER BY n) AS last_update
FROM (SELECT *, 0 AS n FROM {LEGS}
      UNION ALL BY NAME SELECT *, observed_at AS last_update FROM legs WHERE outcome = 'accepted')
GROUP BY unique_key"""

APPEND_POSITIONS = f"""{_JUDGED}
SELECT load_id, (SELECT coalesce(max(indice), 0) FROM live_data) + row_number() OVER (ORDER BY n) AS indice,
       * EXCLUDE (load_id, observed_at, n, outcome), observed_at
FROM positions WHERE outcome = 'accepted'"""

LOAD_PENDING_ROWS = f"""{_JUDGED},
stored AS (
    SELECT 'static' AS target, callsign AS key FROM flight_static
    UNION ALL SELECT 'dynamic', unique_key FROM flight_dynamic UNION ALL SELECT 'live', indice::VARCHAR FROM live_data),
effects AS (
    SELECT observed_at, j.target,
           CASE WHEN outcome = 'skipped' THEN 'skipped' WHEN outcome <> 'accepted' THEN 'rejected'
                WHEN s.key IS NULL AND n = min(n) OVER (PARTITION BY j.target, j.key, outcome) THEN 'inserted'
                ELSE 'updated' END AS effect
    FROM judged j LEFT JOIN stored s ON s.target = j.target AND s.key = j.key),
counts AS (
    SELECT observed_at, target, count(effect) AS attempted, count(*) FILTER (effect = 'skipped') AS skipped,
           count(*) FILTER (effect = 'rejected') AS rejected, count(*) FILTER (effect = 'inserted') AS inserted,
           count(*) FILTER (effect = 'updated') AS updated
    FROM (SELECT DISTINCT observed_at, unnest(['static', 'dynamic', 'live']) AS target FROM loads)
    LEFT JOIN effects USING (observed_at, target) GROUP BY ALL)
SELECT *, (sum(inserted) OVER (PARTITION BY target ORDER BY observed_at)
           + (SELECT count(*) FROM stored WHERE stored.target = counts.target))::BIGINT AS table_rows
FROM counts"""

REPLAY_QUARANTINE = f"""{_JUDGED},
loaded AS ({UPSERT_LEGS}),
replayed_legs AS (
    SELECT load_id, 'dynamic' AS target, observed_at, n, unique_key, l.status,
           CASE WHEN l.callsign NOT IN (SELECT callsign FROM ({UPSERT_ROUTES})) THEN 'no_parent'
                WHEN last_update >= observed_at THEN 'superseded' ELSE 'recovered' END AS result
    FROM legs l LEFT JOIN loaded USING (unique_key) WHERE outcome = 'no_parent'),
final_legs AS (
    SELECT unique_key, last(status ORDER BY n) AS leg_status, last(last_update ORDER BY n) AS leg_last_update
    FROM (SELECT unique_key, status, last_update, 0 AS n FROM loaded
          UNION ALL SELECT unique_key, status, observed_at, n FROM replayed_legs WHERE result = 'recovered')
    GROUP BY unique_key),
final_positions AS (
    SELECT unique_key, count(*) AS stored
    FROM (SELECT unique_key FROM live_data
          UNION ALL SELECT unique_key FROM positions WHERE outcome IN ('accepted', 'no_parent'))
    SEMI JOIN final_legs USING (unique_key) GROUP BY unique_key),
replayed AS (
    SELECT load_id, target, observed_at, unique_key, result AS outcome FROM replayed_legs
    UNION ALL
    SELECT load_id, 'live', observed_at, unique_key,
           if(unique_key IN (SELECT unique_key FROM final_legs), 'recovered', 'no_parent')
    FROM positions WHERE outcome = 'no_parent')
SELECT replayed.*, leg_status, leg_last_update, coalesce(stored, 0) AS leg_positions
FROM replayed LEFT JOIN final_legs USING (unique_key) LEFT JOIN final_positions USING (unique_key)"""

_LOADED_LEGS = f"(SELECT *, (SELECT coalesce(max(observed_at), {AS_OF}) FROM {LOADS}) AS moment FROM ({UPSERT_LEGS}))"

REFRESH_DELAYS_AFTER_LOAD = f"""
SELECT unique_key,
       CASE WHEN o.timeline IS NULL THEN 'added' WHEN n.timeline IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.timeline AS old_timeline, n.timeline, n.departure_difference, n.arrival_difference
FROM (FROM {REPAIRED_LEGS} WHERE timeline IS NOT NULL) o
FULL JOIN (FROM {repaired_legs_sql(_LOADED_LEGS, "moment")} WHERE timeline IS NOT NULL) n USING (unique_key)
WHERE (o.timeline, o.departure_difference, o.arrival_difference)
      IS DISTINCT FROM (n.timeline, n.departure_difference, n.arrival_difference)"""

CLOSE_TIMED_OUT_LEGS = f"""
WITH overdue AS (
    SELECT unique_key FROM ({LATEST_LEG}) JOIN ({EXTRACT_SIGHTINGS}) USING (callsign, icao24)
    WHERE status IN ('departing', 'en route') AND observed_at > last_update + INTERVAL 90 MINUTE)
SELECT * REPLACE (if(closed, 'arrived', status) AS status)
FROM (SELECT *, unique_key IN (FROM overdue) AS closed FROM {LEGS})"""

RESET_TRACKING = f"""
SELECT * REPLACE (if(was_open, 'arrived', status) AS status), 0::BIGINT AS positions_left
FROM (SELECT *, status IN ('departing', 'en route') AS was_open FROM {LEGS})"""

CASCADE_DELETE = """
SELECT r.callsign, r.commercial_flight IS FALSE AS deleted,
       count(DISTINCT l.unique_key) FILTER (r.commercial_flight IS FALSE) AS legs_removed,
       count(indice) FILTER (r.commercial_flight IS FALSE) AS positions_removed,
       count(DISTINCT l.unique_key) FILTER (r.commercial_flight IS NOT FALSE) AS legs_left,
       count(indice) FILTER (r.commercial_flight IS NOT FALSE) AS positions_left
FROM flight_static r LEFT JOIN flight_dynamic l ON l.callsign = r.callsign
LEFT JOIN live_data p ON p.unique_key = l.unique_key
GROUP BY 1, 2"""

EXTRACT_SEED_SUBSET = """
WITH chosen AS (FROM flight_dynamic ORDER BY last_update DESC NULLS LAST, unique_key LIMIT 5)
SELECT 'flight_dynamic' AS table_name, unique_key AS row_key, callsign FROM chosen
UNION ALL SELECT 'flight_static', callsign, callsign FROM flight_static SEMI JOIN chosen USING (callsign)
UNION ALL SELECT 'live_data', indice::VARCHAR, callsign FROM live_data SEMI JOIN chosen USING (unique_key)"""
