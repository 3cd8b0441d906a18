"""Metric series, dashboard panels and alerts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightspark.functions.numbers import is_finite
from flightspark.jobs.alerting import ALERT_HISTORY, record_alert_history
from flightspark.jobs.ingest import DETAILED_RUN_LOG
from flightspark.jobs.reporting import publish_gauges
from flightspark.jobs.self_monitoring import JOB_ALERT_HISTORY, monitor_jobs
from flightspark.model.calls import resolve_versions
from flightspark.model.features import training_rows
from flightspark.model.registry import MODEL_NAME
from flightspark.monitoring import gauges, panels, rates, series
from flightspark.monitoring.alerts import RULES, AlertRule
from flightspark.monitoring.series import label, select_series
from flightspark.operators.rows import union_by_name
from flightspark.plans.inputs import (
    AS_OF,
    build_ingested_store,
    open_store,
    read_input_tables,
)
from flightspark.sources.feed import DEFAULT_PREFIX
from flightspark.sources.files import read_repartitioned, read_table
from flightspark.sources.folders import checkpoint
from flightspark.tables import (
    LEGS,
    METRIC_SAMPLES,
    MODEL_RUNS,
    PLATFORM_SAMPLES,
    POSITIONS,
    SCORING_CALLS,
)


def metric_latest(
    spark: SparkSession,
    folder: str,
    *,
    metrics: Iterable[str] | None = None,
    equal: Mapping[str, str] | None = None,
    matching: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each series' latest value per step, optionally filtered by metric name, label value or label pattern."""
    latest_df = series.get_latest_values(
        select_series(
            read_repartitioned(spark, folder, METRIC_SAMPLES), metrics, equal, matching
        )
    )
    return latest_df.select("metric", "series", "step_ts", "site", "value", "sample_ts")


def metric_increase_rate(
    spark: SparkSession,
    folder: str,
    *,
    metrics: Iterable[str] | None = None,
    window: timedelta = rates.RATE_WINDOW,
    step: timedelta = series.STEP,
) -> DataFrame:
    """Compute reset-aware increases and per-second rates over sliding windows for `metrics` (default: all counters)."""
    counters = select_series(
        read_repartitioned(spark, folder, METRIC_SAMPLES), metrics or rates.is_counter()
    )
    return rates.compute_increases(counters, window, step).select(
        "metric", "series", "step_ts", "site", "samples", "increase", "rate"
    )


def metric_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every series to a regular time grid, filling missing steps with 0."""
    return series.fill_missing_steps(
        select_series(read_repartitioned(spark, folder, METRIC_SAMPLES))
    ).drop("site")


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum, mean, sum and latest value of every series."""
    return series.summarize_series(
        select_series(read_repartitioned(spark, folder, METRIC_SAMPLES)).drop("site")
    )


def metric_state_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the production model's metrics and the feed's error flag into periods of constant value."""
    is_production_metric = col("metric").startswith("ml_model_") & (
        label("status") == "production"
    )
    selected_df = select_series(
        _read_metric_samples(spark, folder),
        is_production_metric | (col("metric") == gauges.API_ERRORS),
    )
    return series.find_constant_periods(selected_df.drop("site"))


def feed_error_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error flag of the latest ingest run, per site and external API."""
    return panels.aggregate_gauge(
        _read_metric_samples(spark, folder), gauges.API_ERRORS, F.max, by=["api_name"]
    )


def host_cpu_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return host CPU usage per site."""
    return panels.host_cpu_usage(_read_metric_samples(spark, folder))


def resource_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return memory usage and the database cache hit ratio."""
    return panels.resource_ratios(_read_metric_samples(spark, folder))


def container_usage(
    spark: SparkSession, folder: str, *, containers: str = panels.SERVICE_CONTAINERS
) -> DataFrame:
    """Return CPU and memory usage for the containers whose name matches the `containers` pattern."""
    return panels.container_usage(_read_metric_samples(spark, folder), containers)


def api_request_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests per second and the 5xx error rate for each endpoint."""
    return panels.api_request_rate(_read_metric_samples(spark, folder))


def api_latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Return the p95 request latency per site."""
    return panels.api_latency_p95(_read_metric_samples(spark, folder))


def scheduler_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean ingest run duration, and success and failure counts for the last three hours."""
    return panels.scheduler_run_stats(_read_metric_samples(spark, folder))


def training_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean training run duration, and success and failure counts for the last 24 hours."""
    return panels.training_run_stats(read_table(spark, folder, PLATFORM_SAMPLES))


def database_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of the tracking database in megabytes, with its threshold band."""
    return panels.database_size(read_table(spark, folder, PLATFORM_SAMPLES))


def platform_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Return utilization per site: tasks, Selenium pool slots, database connections and host load."""
    return panels.platform_capacity(
        read_input_tables(spark, folder, METRIC_SAMPLES, PLATFORM_SAMPLES)
    )


def ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows loaded per minute into each table over the trailing hour."""
    return panels.ingest_throughput(_read_metric_samples(spark, folder))


def scrape_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of pages scraped to positions stored over the trailing hour."""
    return panels.scrape_efficiency(_read_metric_samples(spark, folder))


def triage_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of observations routed to each triage path (scrape or direct)."""
    return panels.triage_share(_read_metric_samples(spark, folder))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest evaluation metrics of the production and challenger models."""
    return panels.model_scorecard(_read_metric_samples(spark, folder))


def model_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training run's gauges: its own metrics and those of the production model after the run."""
    samples = gauges.model_gauges(read_table(spark, folder, MODEL_RUNS))
    return samples.filter(is_finite(col("value"))).select(
        "sample_id",
        "metric",
        label("model").alias("model_name"),
        label("status").alias("status"),
        "ts",
        "value",
    )


def evaluate_alerts(
    spark: SparkSession,
    folder: str,
    *,
    rules: Sequence[AlertRule] = RULES,
    out: str | None = None,
) -> DataFrame:
    """Evaluate the alert rules at every step for every site, write the state history and return it."""
    store = open_store(spark, folder, out)
    record_alert_history(store, _read_metric_samples(spark, folder), rules)
    return store.read(ALERT_HISTORY)


def job_gauges(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Publish and return the gauges for ingestion, training data preparation and the scoring service."""
    store = build_ingested_store(spark, folder, DEFAULT_PREFIX, out)
    training_df = training_rows(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of
    )
    gauge_updates = union_by_name(
        gauges.ingest_gauges(store.read(DETAILED_RUN_LOG)),
        gauges.training_gauges(spark, training_df.count(), as_of),
        gauges.model_lookup_gauges(
            resolve_versions(
                *read_input_tables(spark, folder, SCORING_CALLS, MODEL_RUNS)
            )
        ),
    )
    samples = checkpoint(gauges.greatest_settings(gauge_updates))
    publish_gauges(store, samples)
    return samples.select("metric", series.series_name().alias("series"), "ts", "value")


def monitor_own_jobs(
    spark: SparkSession,
    folder: str,
    *,
    model_name: str = MODEL_NAME,
    out: str | None = None,
) -> DataFrame:
    """Run ingestion and model promotion, sample their gauges, and alert on stalled loads and underperforming models."""
    store = build_ingested_store(spark, folder, DEFAULT_PREFIX, out)
    monitor_jobs(store, read_table(spark, folder, MODEL_RUNS), model_name)
    return store.read(JOB_ALERT_HISTORY).drop("site")


def _read_metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_SAMPLES)
