"""DuckDB SQL equivalents of the `model` plans that do not need a trained random forest."""

from flightspark.plans.inputs_sql import ARRIVALS, CURRENT_LEGS, utc_subquery

_MEASURES = ["longitude", "latitude", "geo_altitude", "velocity"]
_NUMBERS = [*_MEASURES, "departure_difference"]
_LIVE = f"live_data JOIN {CURRENT_LEGS} USING (unique_key, callsign, icao24)"
_CALLS = f"(SELECT DISTINCT ON (call_id) * FROM {utc_subquery('scoring_calls', 'called_at')})"


def _format_columns(columns: list[str], template: str) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in columns)


def _category_code_sql(column: str) -> str:
    codes_sql = f"(SELECT v, rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT {column} AS v FROM train))"
    return f"coalesce((SELECT code FROM {codes_sql} WHERE v = r.{column}), -1)"


TRAINING_SET = f"""
SELECT indice, p.callsign, p.icao24, {_format_columns(_MEASURES, "nullif({}, 'NaN')::FLOAT")}, global_condition,
       departure_difference::FLOAT AS departure_difference, arrival_difference::FLOAT AS arrival_difference
FROM live_data p JOIN {ARRIVALS} USING (unique_key) WHERE departure_difference IS NOT NULL"""

SCORING_FEATURES = f"""
SELECT indice, unique_key, callsign, icao24, {_format_columns(_MEASURES, "coalesce(nullif({}, 'NaN'), 0)")},
       coalesce(global_condition, '0') AS global_condition, coalesce(departure_difference, 0) AS departure_difference
FROM {_LIVE}"""

ENCODE_FEATURES = f"""
WITH train AS ({TRAINING_SET})
SELECT indice, dataset, {_format_columns(_NUMBERS, "coalesce(nullif(r.{0}, 'NaN'), (SELECT avg({0}) FROM train), 0)")},
       {_category_code_sql("callsign")} AS callsign_code, {_category_code_sql("icao24")} AS icao24_code,
       {_category_code_sql("global_condition")} AS condition_code
FROM (SELECT *, 'train' AS dataset FROM train UNION ALL BY NAME
      SELECT indice, callsign, icao24, global_condition, {", ".join(_NUMBERS)}, 'score' AS dataset FROM {_LIVE}) r"""

BASELINE_REGRESSION_METRICS = f"""
WITH errors AS (
    SELECT callsign, arrival_difference::DOUBLE AS y,
           y - (departure_difference::DOUBLE - if(departure_difference > 720, 1440, 0)) AS e
    FROM ({TRAINING_SET}))
SELECT scope, callsign, count(*) AS row_count,
       CASE WHEN count(DISTINCT y) > 1 THEN 1 - avg(e * e) / var_pop(y) ELSE (avg(e * e) = 0)::DOUBLE END AS r2,
       avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, max(abs(e)) AS max_error
FROM (SELECT 'callsign' AS scope, * FROM errors UNION ALL SELECT 'all', '', y, e FROM errors) GROUP BY ALL"""

PROMOTE_CHALLENGERS = f"""
WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY run_ts, run_id) AS n
    FROM {utc_subquery("model_runs", "run_ts")}),
walk AS (
    SELECT DISTINCT model_name, 0::BIGINT AS n, false AS promoted, 0 AS versions,
           {{'id': NULL::BIGINT, 'r2': -1::DOUBLE, 'mae': 0::DOUBLE}} AS faced, faced AS champion
    FROM runs
    UNION ALL
    SELECT r.model_name, r.n, coalesce(NOT isnan(r.r2) AND r.r2 > w.champion.r2 AND latency_ms < 200, false) AS wins,
           w.versions + wins::INT, w.champion, if(wins, {{'id': run_id, 'r2': r.r2, 'mae': mae}}, w.champion)
    FROM walk w JOIN runs r ON r.model_name = w.model_name AND r.n = w.n + 1)
SELECT run_id, model_name, run_ts, r2, faced.id AS champion_run_id, faced.r2 AS champion_r2,
       faced.mae AS champion_mae, promoted, if(promoted, versions, NULL) AS version,
       promoted AND versions = max(versions) OVER (PARTITION BY model_name) AS is_production
FROM walk JOIN runs USING (model_name, n)"""

RESOLVE_SERVED_MODEL = f"""
WITH RECURSIVE registry AS ({PROMOTE_CHALLENGERS}),
calls AS (
    SELECT *, row_number() OVER (PARTITION BY server_name, model_name ORDER BY called_at, call_id) AS n,
           (SELECT max(version) FROM registry r WHERE r.model_name = c.model_name AND run_ts <= called_at) AS newest
    FROM {_CALLS} c),
served AS (
    SELECT DISTINCT server_name, model_name, 0::BIGINT AS n, false AS refreshed, NULL::INT AS version,
           NULL::TIMESTAMP AS loaded_at
    FROM calls
    UNION ALL
    SELECT c.server_name, c.model_name, c.n,
           newest IS NOT NULL AND (s.version IS NULL OR called_at > s.loaded_at + INTERVAL 300 SECOND) AS loads,
           if(loads, newest, s.version), if(loads, called_at, s.loaded_at)
    FROM served s JOIN calls c ON c.server_name = s.server_name AND c.model_name = s.model_name AND c.n = s.n + 1)
SELECT call_id, called_at, server_name, model_name, version, refreshed, coalesce(newest > version, false) AS outdated
FROM served JOIN calls USING (server_name, model_name, n)"""

PREDICTION_COUNTS = f"""
SELECT c.model_name, coalesce('v' || version, 'unknown') AS model_version, count(*) AS calls,
       sum(len(predictions))::BIGINT AS predicted_rows
FROM {_CALLS} c JOIN ({RESOLVE_SERVED_MODEL}) USING (call_id) WHERE len(predictions) > 0 GROUP BY ALL"""

PREDICTION_HISTOGRAM = f"""
SELECT model_name, le, count(*) FILTER (p <= replace(le, '+', '')::DOUBLE) AS bucket_count,
       count(*) AS total_count, sum(p) AS total_sum
FROM (SELECT *, unnest(['-15', '0', '15', '30', '60', '120', '240', '+Inf']) AS le
      FROM (SELECT model_name, unnest(predictions) AS p FROM {_CALLS}))
WHERE isfinite(p) GROUP BY model_name, le"""
