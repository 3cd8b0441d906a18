"""DuckDB SQL equivalents of the `monitoring` plans."""

from flightspark.plans.inputs_sql import utc_subquery
from flightspark.plans.model_sql import PROMOTE_CHALLENGERS


def _series_key_sql(keep: str = "true") -> str:
    entries = f"list_sort(list_filter(map_entries(labels), lambda e: e.value <> '' AND {keep}))"
    return f"coalesce(array_to_string(list_transform({entries}, lambda e: e.key || '=' || e.value), ','), '')"


def _clean_samples_sql(samples_sql: str) -> str:
    return f"""(
    FROM (SELECT *, {_series_key_sql()} AS series, coalesce(labels['site'], '') AS site
          FROM ({samples_sql}) WHERE isfinite(value))
    QUALIFY row_number() OVER (PARTITION BY metric, series, ts ORDER BY sample_id, collector) = 1)"""


_FIRST_COLLECTOR = (
    f"SELECT *, 1 AS collector FROM {utc_subquery('metric_samples', 'ts')}"
)
_SECOND_COLLECTOR = (
    f"SELECT *, 2 AS collector FROM {utc_subquery('platform_samples', 'ts')}"
)
_CLEAN = _clean_samples_sql(_FIRST_COLLECTOR)
_PLATFORM = _clean_samples_sql(_SECOND_COLLECTOR)

_GRID = f"""(
    SELECT site, step_ts FROM (
        SELECT site, min(ts) AS first_ts,
               unnest(generate_series(time_bucket(INTERVAL 2 MINUTE, min(ts)), max(ts), INTERVAL 2 MINUTE)) AS step_ts
        FROM {_CLEAN} GROUP BY site)
    WHERE step_ts >= first_ts)"""


def _windowed_samples_sql(minutes: int, predicate: str, clean: str = _CLEAN) -> str:
    """Build SQL that explodes each cleaned sample into one row per step whose `minutes`-long window contains it."""
    return f"""(
    SELECT *, lag(value) OVER w AS previous, lag(ts) OVER w AS previous_ts,
           if(value < previous, value, value - previous) AS gain
    FROM (SELECT *, unnest(range(time_bucket(INTERVAL 2 MINUTE, ts), ts + INTERVAL {minutes} MINUTE,
                                 INTERVAL 2 MINUTE)) AS step_ts
          FROM {clean} WHERE {predicate})
    WHERE step_ts >= ts WINDOW w AS (PARTITION BY metric, series, step_ts ORDER BY ts))"""


def _latest_samples_sql(predicate: str = "true", clean: str = _CLEAN) -> str:
    return f"""(
    SELECT metric, series, step_ts, site, any_value(labels) AS labels, arg_max(value, ts) AS value, max(ts) AS sample_ts
    FROM {_windowed_samples_sql(5, predicate, clean)} GROUP BY ALL)"""


def _rates_sql(minutes: int, predicate: str, clean: str = _CLEAN) -> str:
    return f"""(
    SELECT *, span / (samples - 1) / 2 AS half_gap,
           if(10 * (samples - 1) * before >= 11 * span, half_gap, before) AS full_head,
           if(raw > 0 AND opening >= 0, least(full_head, span * opening / raw), full_head) AS head,
           if(10 * (samples - 1) * behind >= 11 * span, half_gap, behind) AS tail,
           raw * (span + head + tail) / span AS increase, increase / {minutes * 60} AS rate
    FROM (SELECT metric, series, step_ts, site, any_value(labels) AS labels, count(*) AS samples,
                 sum(gain ORDER BY ts) AS raw, arg_min(value, ts) AS opening,
                 epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
                 epoch_us(min(ts) + INTERVAL {minutes} MINUTE) - epoch_us(step_ts) AS before,
                 epoch_us(step_ts) - epoch_us(max(ts)) AS behind
          FROM {_windowed_samples_sql(minutes, predicate, clean)} GROUP BY metric, series, step_ts, site HAVING count(*) > 1))"""


def _threshold_band_sql(
    value: str, lower: float, upper: float, colours: tuple[str, str] = ("green", "red")
) -> str:
    return (
        f"CASE WHEN {value} < {lower} THEN '{colours[0]}' WHEN {value} < {upper} THEN 'yellow' "
        f"WHEN {value} >= {upper} THEN '{colours[1]}' END"
    )


_LOADED_ROWS = "metric = 'etl_loaded_rows_run'"
_RUNS = "metric LIKE 'airflow_dagrun_duration_%'"

METRIC_LATEST = f"SELECT * EXCLUDE (labels) FROM {_latest_samples_sql()}"

METRIC_INCREASE_RATE = f"""
SELECT metric, series, step_ts, site, samples, increase, rate
FROM {_rates_sql(5, "regexp_matches(metric, '_(total|count|sum|bucket)$')")}"""

METRIC_OR_DEFAULT = f"""
SELECT metric, series, step_ts, coalesce(l.value, 0) AS value, l.value IS NULL AS defaulted
FROM (SELECT DISTINCT metric, series, site FROM {_CLEAN}) JOIN {_GRID} USING (site)
LEFT JOIN {_latest_samples_sql()} l USING (metric, series, step_ts)"""

SERIES_SUMMARY = f"""
SELECT metric, series, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, sum(value) AS sum_value, arg_max(value, ts) AS latest_value
FROM {_CLEAN} GROUP BY ALL"""

METRIC_STATE_TIMELINE = f"""
SELECT metric, series, min(ts) AS start_ts,
       coalesce(lead(min(ts)) OVER (PARTITION BY metric, series ORDER BY min(ts)), max(ts)) AS end_ts,
       value, count(*) AS samples
FROM (SELECT *, row_number() OVER (PARTITION BY metric, series ORDER BY ts)
                - row_number() OVER (PARTITION BY metric, series, value ORDER BY ts) AS island
      FROM {_CLEAN}
      WHERE metric = 'etl_api_errors_run' OR (starts_with(metric, 'ml_model_') AND labels['status'] = 'production'))
GROUP BY metric, series, value, island"""

FEED_ERROR_STATUS = f"""
SELECT site, coalesce(labels['api_name'], '') AS api_name, step_ts, max(value) AS value
FROM {_latest_samples_sql("metric = 'etl_api_errors_run'")} GROUP BY ALL"""

HOST_CPU_USAGE = f"""
SELECT site, step_ts, count(*) AS cores, 100 - 100 * avg(rate) AS cpu_percent, {_threshold_band_sql("cpu_percent", 75, 90)} AS band
FROM (SELECT site, step_ts, series, arg_max(gain / epoch(ts - previous_ts), ts) AS rate
      FROM {_windowed_samples_sql(5, "metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'")}
      GROUP BY ALL HAVING count(*) > 1)
GROUP BY site, step_ts"""

RESOURCE_RATIOS = f"""
WITH latest AS {_latest_samples_sql("metric LIKE 'node_memory%' OR labels['datname'] = 'tracking'")}
SELECT 'memory' AS panel, a.site, series, step_ts, 100 * (1 - a.value / nullif(t.value, 0)) AS ratio_percent,
       {_threshold_band_sql("ratio_percent", 75, 90)} AS band
FROM latest a JOIN latest t USING (series, step_ts)
WHERE a.metric = 'node_memory_MemAvailable_bytes' AND t.metric = 'node_memory_MemTotal_bytes'
UNION ALL
SELECT 'cache_hit', site, '', step_ts, 100 * hit / nullif(hit + miss, 0) AS ratio,
       {_threshold_band_sql("ratio", 70, 90, ("red", "green"))}
FROM (SELECT site, step_ts, sum(value) FILTER (metric = 'pg_stat_database_blks_hit') AS hit,
             sum(value) FILTER (metric = 'pg_stat_database_blks_read') AS miss
      FROM latest GROUP BY ALL)
WHERE hit + miss IS NOT NULL"""

CONTAINER_USAGE = f"""
SELECT * FROM (SELECT site, labels['name'] AS container, step_ts, 100 * sum(rate) AS cpu_percent
               FROM {_rates_sql(5, "metric = 'container_cpu_usage_seconds_total'")} GROUP BY ALL)
FULL JOIN (SELECT site, labels['name'] AS container, step_ts, sum(value) / 1048576 AS memory_mb
           FROM {_latest_samples_sql("metric = 'container_memory_working_set_bytes'")} GROUP BY ALL)
USING (site, container, step_ts)
WHERE container IN ('api', 'postgres', 'scheduler', 'worker', 'mlflow', 'redis', 'selenium')"""

API_REQUEST_RATE = f"""
SELECT site, coalesce(labels['handler'], '') AS handler, coalesce(labels['method'], '') AS method, step_ts,
       sum(rate) AS requests_per_second,
       sum(if(labels['status'] LIKE '5%', rate, 0)) / nullif(sum(rate), 0) AS error_share
FROM {_rates_sql(5, "metric = 'http_requests_total'")} GROUP BY ALL"""

API_LATENCY_P95 = f"""
WITH buckets AS (
    SELECT site, step_ts, {_series_key_sql("e.key <> 'le'")} AS histogram,
           CASE WHEN labels['le'] = '+Inf' THEN 'Infinity'::DOUBLE
                WHEN isfinite(TRY_CAST(labels['le'] AS DOUBLE)) THEN TRY_CAST(labels['le'] AS DOUBLE) END AS le,
           sum(rate) AS rate
    FROM {_rates_sql(5, "metric = 'http_request_duration_seconds_bucket'")} WHERE le IS NOT NULL GROUP BY ALL),
histograms AS (
    SELECT site, step_ts, histogram, [0::DOUBLE] || list(le ORDER BY le) AS b,
           [0::DOUBLE] || list(raised ORDER BY le) AS r, 0.95::DOUBLE * max(raised) AS target
    FROM (SELECT *, max(rate) OVER (PARTITION BY site, step_ts, histogram ORDER BY le) AS raised FROM buckets)
    GROUP BY ALL HAVING isinf(max(le)) AND count(*) > 1 AND max(raised) > 0)
SELECT site, step_ts, count(*) AS histograms,
       1000 * avg(b[i - 1] + if(isinf(b[i]), 0, (b[i] - b[i - 1]) * ((target - r[i - 1]) / (r[i] - r[i - 1]))))
           AS p95_ms,
       {_threshold_band_sql("p95_ms", 200, 500)} AS band
FROM (SELECT *, 1 + len(list_filter(r, lambda x: x < target)) AS i FROM histograms) GROUP BY site, step_ts"""

SCHEDULER_RUN_STATS = f"""
SELECT site, step_ts, total / nullif(runs, 0) AS mean_seconds, {_threshold_band_sql("mean_seconds", 120, 180)} AS band,
       successes, failures
FROM (SELECT site, step_ts, sum(value) FILTER (metric = 'airflow_dagrun_duration_success_etl_sum') AS total,
             sum(value) FILTER (metric = 'airflow_dagrun_duration_success_etl_count') AS runs
      FROM {_latest_samples_sql(_RUNS)} GROUP BY ALL)
LEFT JOIN (SELECT site, step_ts,
                  sum(increase) FILTER (metric = 'airflow_dagrun_duration_success_etl_count') AS successes,
                  sum(increase) FILTER (metric = 'airflow_dagrun_duration_failed_etl_count') AS failures
           FROM {_rates_sql(180, _RUNS)} GROUP BY ALL) USING (site, step_ts)
WHERE runs IS NOT NULL"""

TRAINING_RUN_STATS = f"""
SELECT site, step_ts, total / nullif(runs, 0) AS mean_seconds, {_threshold_band_sql("round(mean_seconds, 6)", 60, 120)} AS band,
       successes, failures
FROM (SELECT site, step_ts, sum(value) FILTER (metric = 'airflow_dagrun_duration_success_model_sum') AS total,
             sum(value) FILTER (metric = 'airflow_dagrun_duration_success_model_count') AS runs,
             sum(value) FILTER (metric = 'airflow_dagrun_duration_failed_model_count') AS failed_runs
      FROM {_latest_samples_sql(_RUNS, _PLATFORM)} GROUP BY ALL)
LEFT JOIN (SELECT site, step_ts,
                  sum(increase) FILTER (metric = 'airflow_dagrun_duration_success_model_count') AS successes,
                  sum(increase) FILTER (metric = 'airflow_dagrun_duration_failed_model_count') AS failures
           FROM {_rates_sql(1440, "metric LIKE '%model_count'", _PLATFORM)} GROUP BY ALL) USING (site, step_ts)
WHERE coalesce(runs, failed_runs) IS NOT NULL"""

DATABASE_SIZE = f"""
SELECT site, series, step_ts, value / 1048576 AS size_mb, {_threshold_band_sql("size_mb", 5000, 10000)} AS band
FROM {_latest_samples_sql("metric = 'pg_database_size_bytes' AND labels['datname'] = 'tracking'", _PLATFORM)}"""

PLATFORM_CAPACITY = f"""
SELECT *, {_threshold_band_sql("starving_tasks", 10, 20)} AS starving_band
FROM (SELECT site, step_ts, sum(value) FILTER (metric = 'airflow_executor_running_tasks') AS running_tasks,
             sum(value) FILTER (metric = 'airflow_executor_queued_tasks') AS queued_tasks,
             sum(value) FILTER (metric = 'airflow_executor_open_slots') AS open_slots,
             sum(value) FILTER (metric = 'airflow_pool_running_slots_selenium_pool') AS pool_running,
             sum(value) FILTER (metric = 'airflow_pool_open_slots_selenium_pool') AS pool_open,
             sum(value) FILTER (metric = 'airflow_pool_starving_tasks_selenium_pool') AS starving_tasks,
             sum(value) FILTER (metric = 'pg_stat_database_numbackends' AND labels['datname'] = 'tracking')
                 AS connections,
             max(value) FILTER (metric = 'node_load1') AS host_load
      FROM {_latest_samples_sql(clean=_clean_samples_sql(f"{_FIRST_COLLECTOR} UNION ALL {_SECOND_COLLECTOR}"))} GROUP BY ALL)
WHERE coalesce(running_tasks, queued_tasks, open_slots, pool_running, pool_open, starving_tasks, connections,
               host_load) IS NOT NULL"""

INGEST_THROUGHPUT = f"""
SELECT site, coalesce(labels['table'], '') AS target, step_ts, 60 * sum(rate) AS rows_per_minute
FROM {_rates_sql(60, _LOADED_ROWS)} GROUP BY ALL"""

SCRAPE_EFFICIENCY = f"""
SELECT site, step_ts, sum(increase) FILTER (labels['table'] = 'static') AS static_increase,
       sum(increase) FILTER (labels['table'] = 'dynamic') AS dynamic_increase,
       sum(increase) FILTER (labels['table'] = 'live') AS live_increase,
       (static_increase + dynamic_increase) / 2 / nullif(live_increase, 0) AS ratio,
       {_threshold_band_sql("round(ratio, 6)", 0.15, 0.5)} AS band
FROM {_rates_sql(60, _LOADED_ROWS)} WHERE labels['table'] IN ('static', 'dynamic', 'live') GROUP BY site, step_ts"""

TRIAGE_SHARE = f"""
SELECT *, 100 * value / nullif(sum(value) OVER (PARTITION BY site, step_ts), 0) AS share_percent
FROM (SELECT site, step_ts, coalesce(labels['type'], '') AS path, sum(value) AS value
      FROM {_latest_samples_sql("metric = 'etl_triage_run'")} GROUP BY ALL)"""

MODEL_SCORECARD = f"""
SELECT site, status, r2, mae, sqrt(if(mse >= 0, mse, NULL)) AS rmse, max_error,
       {_threshold_band_sql("r2", 0.8, 0.95, ("red", "green"))} AS r2_band, {_threshold_band_sql("mae", 15, 30)} AS mae_band,
       {_threshold_band_sql("rmse", 15, 30)} AS rmse_band
FROM (SELECT site, labels['status'] AS status,
             first(value ORDER BY ts DESC, sample_id) FILTER (metric = 'ml_model_r2_score') AS r2,
             first(value ORDER BY ts DESC, sample_id) FILTER (metric = 'ml_model_mae') AS mae,
             first(value ORDER BY ts DESC, sample_id) FILTER (metric = 'ml_model_mse') AS mse,
             first(value ORDER BY ts DESC, sample_id) FILTER (metric = 'ml_model_max_error') AS max_error
      FROM {_CLEAN} WHERE labels['status'] IN ('production', 'challenger') GROUP BY ALL)
WHERE coalesce(r2, mae, mse, max_error) IS NOT NULL"""

_REPORTED_SCORES = f"""
SELECT d.run_id * 10 + unnest(range(10)) AS sample_id,
       'ml_model_' || unnest(flatten(list_transform(
           ['r2_score', 'mae', 'mse', 'max_error', 'inference_latency_ms'], lambda name: [name, name]))) AS metric,
       d.model_name, unnest(repeat(['production', 'challenger'], 5)) AS status, d.run_ts AS ts,
       unnest(if(p.run_id IS NULL,
           [0, c.r2, 0, c.mae, 0, c.mse, 0, c.max_error, 0, c.latency_ms],
           [p.r2, c.r2, p.mae, c.mae, p.mse, c.mse, p.max_error, c.max_error, p.latency_ms, c.latency_ms])) AS value
FROM ({PROMOTE_CHALLENGERS}) d JOIN model_runs c ON c.run_id = d.run_id
LEFT JOIN model_runs p ON p.run_id = if(promoted, d.run_id, champion_run_id)"""

MODEL_SCORE_HISTORY = f"SELECT * FROM ({_REPORTED_SCORES}) WHERE isfinite(value)"

EVALUATE_ALERTS = f"""
WITH RECURSIVE gauges AS (
    SELECT site, step_ts, min(value) FILTER (metric = 'airflow_scheduler_heartbeat') AS beats,
           max(value) FILTER (metric = 'airflow_pool_starving_tasks_selenium_pool') AS starving,
           min(value) FILTER (metric = 'ml_model_r2_score' AND labels['status'] = 'production') AS r2,
           max(value) FILTER (metric = 'ml_model_mae' AND labels['status'] = 'production') AS mae
    FROM {_latest_samples_sql("metric LIKE 'airflow%' OR metric LIKE 'ml%'")} GROUP BY ALL),
loading AS (SELECT site, step_ts, sum(rate) AS loaded FROM {_rates_sql(10, _LOADED_ROWS)} GROUP BY ALL),
checks AS MATERIALIZED (
    SELECT site, step_ts, n, unnest([
        {{'rule_name': 'heartbeat_lost', 'value': coalesce(beats, 0), 'breach': coalesce(beats, 0) < 1, 'keeps': true}},
        {{'rule_name': 'pool_starving', 'value': starving, 'breach': starving > 20, 'keeps': true}},
        {{'rule_name': 'ingest_stalled', 'value': loaded, 'breach': loaded = 0, 'keeps': true}},
        {{'rule_name': 'r2_low', 'value': r2, 'breach': r2 < 0.8, 'keeps': false}},
        {{'rule_name': 'r2_imperfect', 'value': r2, 'breach': r2 < 1, 'keeps': false}},
        {{'rule_name': 'mae_high', 'value': mae, 'breach': mae > 15, 'keeps': false}}], recursive := true)
    FROM (SELECT *, row_number() OVER (PARTITION BY site ORDER BY step_ts) AS n FROM {_GRID})
    LEFT JOIN gauges USING (site, step_ts) LEFT JOIN loading USING (site, step_ts)),
states AS (
    SELECT DISTINCT site, rule_name, 0::BIGINT AS n, 'normal' AS state, 0 AS streak FROM checks
    UNION ALL
    SELECT c.site, c.rule_name, c.n,
           CASE WHEN value IS NULL THEN 'no_data'
                WHEN breach THEN if(s.state IN ('firing', 'recovering') OR s.streak >= 3, 'firing', 'pending')
                WHEN keeps AND s.state = 'firing' THEN 'recovering' ELSE 'normal' END,
           if(breach, s.streak + 1, 0)
    FROM states s JOIN checks c ON c.site = s.site AND c.rule_name = s.rule_name AND c.n = s.n + 1)
SELECT site, rule_name, step_ts, value, state FROM checks JOIN states USING (site, rule_name, n)"""
