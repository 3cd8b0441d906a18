"""Per-site dashboard panel queries. Each panel takes raw metric samples."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flightspark.functions.times import HOUR
from flightspark.monitoring.gauges import LOADED_ROWS, MODEL_SCORES, TRIAGED
from flightspark.monitoring.rates import (
    histogram_quantile,
    compute_increases,
    compute_instant_rates,
)
from flightspark.monitoring.series import (
    label,
    get_latest_values,
    union_collector_samples,
    select_series,
    series_name,
)
from flightspark.operators.rows import alias_columns, union_by_name

SITE_STEP_KEYS = ["site", "step_ts"]


class ColorThresholds(NamedTuple):
    """Color bands: `base` for low values, yellow starting at `yellow_from`, and `top` starting at `top_from`."""

    base: str
    yellow_from: float
    top: str
    top_from: float

    def of(self, value: Column) -> Column:
        """Return the color for `value`, or null if `value` is null."""
        return (
            when(value >= self.top_from, self.top)
            .when(value >= self.yellow_from, "yellow")
            .when(value.isNotNull(), self.base)
        )


# Warning thresholds for the panels.
USAGE_PERCENT_THRESHOLDS = ColorThresholds("green", 75, "red", 90)
CACHE_HIT_PERCENT_THRESHOLDS = ColorThresholds("red", 70, "green", 90)
LATENCY_MS_THRESHOLDS = ColorThresholds("green", 200, "red", 500)
INGEST_RUN_SECONDS_THRESHOLDS = ColorThresholds("green", 120, "red", 180)
TRAINING_RUN_SECONDS_THRESHOLDS = ColorThresholds("green", 60, "red", 120)
SCRAPES_PER_POSITION_THRESHOLDS = ColorThresholds("green", 0.15, "red", 0.5)
R2_THRESHOLDS = ColorThresholds("red", 0.8, "green", 0.95)
ERROR_MINUTES_THRESHOLDS = ColorThresholds("green", 15, "red", 30)
DATABASE_MB_THRESHOLDS = ColorThresholds("green", 5_000, "red", 10_000)
STARVING_TASKS_THRESHOLDS = ColorThresholds("green", 10, "red", 20)

# Maps each capacity panel column to the gauge that is summed across a site's series.
CAPACITY_GAUGES = {
    "running_tasks": "airflow_executor_running_tasks",
    "queued_tasks": "airflow_executor_queued_tasks",
    "open_slots": "airflow_executor_open_slots",
    "pool_running": "airflow_pool_running_slots_selenium_pool",
    "pool_open": "airflow_pool_open_slots_selenium_pool",
    "starving_tasks": "airflow_pool_starving_tasks_selenium_pool",
}
SERVICE_CONTAINERS = "api|postgres|scheduler|worker|mlflow|redis|selenium"
DATABASE = "tracking"
BYTES_PER_MB = 2**20


def aggregate_gauge(
    samples: DataFrame,
    metric: str,
    agg_func: Callable[[str], Column] = F.sum,
    by: Sequence[str] = (),
    label_filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate the latest values of `metric`, grouped by site, step and the labels in `by`."""
    series_df = select_series(
        samples, metric, label_filters, **{name: label(name) for name in by}
    )
    return (
        get_latest_values(series_df)
        .groupBy("site", *by, "step_ts")
        .agg(agg_func("value").alias("value"))
    )


def host_cpu_usage(samples: DataFrame) -> DataFrame:
    """Compute host CPU utilization for each site from the per-core idle time rate."""
    idle_rates = compute_instant_rates(
        select_series(samples, "node_cpu_seconds_total", equal={"mode": "idle"})
    )
    usage = idle_rates.groupBy(*SITE_STEP_KEYS).agg(
        count("*").alias("cores"), (100 - 100 * avg("rate")).alias("cpu_percent")
    )
    return usage.withColumn("band", USAGE_PERCENT_THRESHOLDS.of(col("cpu_percent")))


def resource_ratios(samples: DataFrame, database: str = DATABASE) -> DataFrame:
    """Compute per-host memory usage and the database cache hit ratio, as percentages."""
    mem_available = "node_memory_MemAvailable_bytes"
    mem_total = "node_memory_MemTotal_bytes"
    blocks_hit = "pg_stat_database_blks_hit"
    blocks_read = "pg_stat_database_blks_read"
    is_memory_metric = col("metric").isin(mem_available, mem_total)
    metric_filter = is_memory_metric | (
        col("metric").isin(blocks_hit, blocks_read) & (label("datname") == database)
    )
    operands_df = (
        get_latest_values(select_series(samples, metric_filter))
        .groupBy(
            when(is_memory_metric, "memory").otherwise("cache_hit").alias("panel"),
            "site",
            when(is_memory_metric, col("series")).otherwise("").alias("series"),
            "step_ts",
        )
        .agg(
            _sum_for_metrics("value", mem_available, blocks_hit).alias("part"),
            _sum_for_metrics("value", mem_total, blocks_read).alias("other"),
        )
        .dropna(subset=["part", "other"])
    )
    is_memory = col("panel") == "memory"
    part = col("part")
    other = col("other")
    ratio = col("ratio_percent")
    percent = when(is_memory, 100 * (1 - try_divide(part, other))).otherwise(
        try_divide(100 * part, part + other)
    )
    band = when(is_memory, USAGE_PERCENT_THRESHOLDS.of(ratio)).otherwise(
        CACHE_HIT_PERCENT_THRESHOLDS.of(ratio)
    )
    return (
        operands_df.withColumn("ratio_percent", percent)
        .withColumn("band", band)
        .drop("part", "other")
    )


def database_size(samples: DataFrame, database: str = DATABASE) -> DataFrame:
    """Return the database size in megabytes. Each of a site's series (e.g. a standby) is reported separately."""
    sizes = get_latest_values(
        select_series(samples, "pg_database_size_bytes", equal={"datname": database})
    )
    size_mb = col("value") / BYTES_PER_MB
    return sizes.select(
        "site",
        "series",
        "step_ts",
        size_mb.alias("size_mb"),
        DATABASE_MB_THRESHOLDS.of(size_mb).alias("band"),
    )


def platform_capacity(
    collectors: Sequence[DataFrame], database: str = DATABASE
) -> DataFrame:
    """Compute per-site utilization: tasks, browser slots, database connections and maximum host load.

    Samples from all `collectors` are unioned and deduplicated by ID, series and timestamp, preferring earlier collectors.
    """
    connections_metric = "pg_stat_database_numbackends"
    load_metric = "node_load1"
    metric_filter = col("metric").isin(*CAPACITY_GAUGES.values(), load_metric)
    metric_filter |= (col("metric") == connections_metric) & (
        label("datname") == database
    )
    latest_df = get_latest_values(
        select_series(union_collector_samples(collectors), metric_filter)
    )
    sums = {
        name: _sum_for_metrics("value", metric)
        for name, metric in CAPACITY_GAUGES.items()
    }
    return latest_df.groupBy(*SITE_STEP_KEYS).agg(
        *alias_columns(sums),
        STARVING_TASKS_THRESHOLDS.of(sums["starving_tasks"]).alias("starving_band"),
        _sum_for_metrics("value", connections_metric).alias("connections"),
        F.max(when(col("metric") == load_metric, col("value"))).alias("host_load"),
    )


def container_usage(
    samples: DataFrame, name_pattern: str = SERVICE_CONTAINERS
) -> DataFrame:
    """Compute CPU and memory usage for containers whose name fully matches the regex `name_pattern`."""
    cpu, memory = (
        select_series(
            samples, metric, matching={"name": name_pattern}, container=label("name")
        )
        for metric in (
            "container_cpu_usage_seconds_total",
            "container_memory_working_set_bytes",
        )
    )
    return (
        union_by_name(compute_increases(cpu), get_latest_values(memory))
        .groupBy("site", "container", "step_ts")
        .agg(
            (100 * F.sum("rate")).alias("cpu_percent"),
            (F.sum("value") / BYTES_PER_MB).alias("memory_mb"),
        )
    )


def api_request_rate(samples: DataFrame) -> DataFrame:
    """Compute requests per second and the fraction of 5xx responses for each endpoint."""
    requests = select_series(
        samples,
        "http_requests_total",
        **{name: label(name) for name in ("handler", "method", "status")},
    )
    errors_per_second = zeroifnull(
        F.sum(when(col("status").startswith("5"), col("rate")))
    )
    return (
        compute_increases(requests)
        .groupBy("site", "handler", "method", "step_ts")
        .agg(
            F.sum("rate").alias("requests_per_second"),
            try_divide(errors_per_second, F.sum("rate")).alias("error_share"),
        )
    )


def api_latency_p95(samples: DataFrame) -> DataFrame:
    """Compute p95 request latency in milliseconds, averaged over a site's endpoints."""
    bucket_cols = {"histogram": series_name(without="le"), "le": label("le")}
    buckets = compute_increases(
        select_series(samples, "http_request_duration_seconds_bucket", **bucket_cols)
    )
    quantiles = histogram_quantile(buckets, [*SITE_STEP_KEYS, "histogram"], 0.95)
    latency = quantiles.groupBy(*SITE_STEP_KEYS).agg(
        count("*").alias("histograms"), (1000 * avg("quantile")).alias("p95_ms")
    )
    return latency.withColumn("band", LATENCY_MS_THRESHOLDS.of(col("p95_ms")))


def scheduler_run_stats(samples: DataFrame) -> DataFrame:
    """Compute the ingestion job's mean run duration, and its success and failure counts over the last three hours."""
    stats = _compute_run_stats(samples, "etl", 3 * HOUR).dropna(subset="runs")
    band = INGEST_RUN_SECONDS_THRESHOLDS.of(col("mean_seconds"))
    return stats.select(
        *SITE_STEP_KEYS, "mean_seconds", band.alias("band"), "successes", "failures"
    )


def training_run_stats(samples: DataFrame) -> DataFrame:
    """Like `scheduler_run_stats`, for the training job over 24 hours. Includes sites with only failed runs."""
    stats = _compute_run_stats(samples, "model", 24 * HOUR).dropna(
        "all", subset=["runs", "failed_runs"]
    )
    band = TRAINING_RUN_SECONDS_THRESHOLDS.of(F.round("mean_seconds", 6))
    return stats.select(
        *SITE_STEP_KEYS, "mean_seconds", band.alias("band"), "successes", "failures"
    )


def ingest_throughput(samples: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Compute rows loaded per minute per table. The per-run gauge is treated as a counter, so a steady load shows 0."""
    increases = compute_increases(
        select_series(samples, LOADED_ROWS, target=label("table")), window
    )
    return increases.groupBy("site", "target", "step_ts").agg(
        (60 * F.sum("rate")).alias("rows_per_minute")
    )


def scrape_efficiency(samples: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Compute pages scraped per stored position. Each scrape loads a route and a leg, so those counts are averaged."""
    targets = ["static", "dynamic", "live"]
    increases = compute_increases(
        select_series(
            samples,
            LOADED_ROWS,
            matching={"table": "|".join(targets)},
            target=label("table"),
        ),
        window,
    )
    sums = {
        f"{target}_increase": F.sum(when(col("target") == target, col("increase")))
        for target in targets
    }
    ratio = try_divide(
        (col("static_increase") + col("dynamic_increase")) / 2, "live_increase"
    )
    band = SCRAPES_PER_POSITION_THRESHOLDS.of(F.round(ratio, 6))
    return (
        increases.groupBy(*SITE_STEP_KEYS)
        .agg(*alias_columns(sums))
        .withColumns({"ratio": ratio, "band": band})
    )


def triage_share(samples: DataFrame) -> DataFrame:
    """Compute the percentage of observations routed to each triage path (scrape or direct)."""
    path_counts = aggregate_gauge(samples, TRIAGED, by=["type"]).select(
        *SITE_STEP_KEYS, col("type").alias("path"), "value"
    )
    total = F.sum("value").over(Window.partitionBy(*SITE_STEP_KEYS))
    return path_counts.withColumn(
        "share_percent", try_divide(100 * col("value"), total)
    )


def model_scorecard(samples: DataFrame) -> DataFrame:
    """Return the latest scores of each site's production and challenger models."""
    score_samples = select_series(
        samples,
        MODEL_SCORES.values(),
        matching={"status": "production|challenger"},
        status=label("status"),
    )
    sort_key = struct("ts", bitwise_not("sample_id").alias("landed_first"), "value")
    latest_aggs = {
        name: F.max(when(col("metric") == metric, sort_key))["value"]
        for name, metric in MODEL_SCORES.items()
    }
    rmse = when(col("mse") >= 0, sqrt("mse"))
    bands = {
        "r2_band": R2_THRESHOLDS.of(col("r2")),
        "mae_band": ERROR_MINUTES_THRESHOLDS.of(col("mae")),
        "rmse_band": ERROR_MINUTES_THRESHOLDS.of(rmse),
    }
    scores = score_samples.groupBy("site", "status").agg(*alias_columns(latest_aggs))
    return scores.select(
        "site",
        "status",
        "r2",
        "mae",
        rmse.alias("rmse"),
        "max_error",
        *alias_columns(bands),
    )


def _compute_run_stats(samples: DataFrame, job: str, window: timedelta) -> DataFrame:
    duration_metric, success_metric, failure_metric = (
        f"airflow_dagrun_duration_{suffix}"
        for suffix in (
            f"success_{job}_sum",
            f"success_{job}_count",
            f"failed_{job}_count",
        )
    )
    totals = get_latest_values(
        select_series(samples, [duration_metric, success_metric, failure_metric])
    )
    increases = compute_increases(
        select_series(samples, [success_metric, failure_metric]), window
    )
    return (
        union_by_name(totals, increases)
        .groupBy(*SITE_STEP_KEYS)
        .agg(
            try_divide(
                _sum_for_metrics("value", duration_metric),
                _sum_for_metrics("value", success_metric),
            ).alias("mean_seconds"),
            _sum_for_metrics("value", success_metric).alias("runs"),
            _sum_for_metrics("value", failure_metric).alias("failed_runs"),
            _sum_for_metrics("increase", success_metric).alias("successes"),
            _sum_for_metrics("increase", failure_metric).alias("failures"),
        )
    )


def _sum_for_metrics(column: str, *metrics: str) -> Column:
    return F.sum(when(col("metric").isin(*metrics), col(column)))
