"""Convert this library's job logs to metric samples for dashboard panels and alerts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    first,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from flightspark.functions.numbers import is_finite
from flightspark.functions.times import to_timestamp_column, add_duration
from flightspark.model.promotion import replay_promotions
from flightspark.monitoring.series import series_name, build_step_grid
from flightspark.operators.joins import lookup_join
from flightspark.tables import METRIC_SAMPLES

# Names of the gauges reported by the ingestion, training, scoring and streaming jobs.
EXTRACTED = "etl_extracted_flights_run"
API_ERRORS = "etl_api_errors_run"
TRIAGED = "etl_triage_run"
LOADED_ROWS = "etl_loaded_rows_run"
QUOTA_STATUS = "feed_quota_status"
TRAINING_ROWS = "ml_training_rows_count"
MODEL_LOAD_STATUS = "api_model_load_status"
MODEL_SCORES = {
    "r2": "ml_model_r2_score",
    "mae": "ml_model_mae",
    "mse": "ml_model_mse",
    "max_error": "ml_model_max_error",
}
MODEL_LATENCY = "ml_model_inference_latency_ms"
BATCH_ROWS = "stream_batch_rows"
BATCH_SECONDS = "stream_batch_seconds"
CONSECUTIVE_FAILURES = "stream_failures_in_a_row"

# (metric name, labels, value)
Gauge = tuple[str, Mapping[str, Column | str], Column]


def ingest_gauges(runs: DataFrame, site: str = "") -> DataFrame:
    """Build extracted-count, API-error and quota gauges for each poll in the detailed ingestion run log.

    Successful polls also report triage counts and the number of rows submitted to each table.
    """
    failed = col("source_error")
    gauges = [
        (EXTRACTED, {}, col("extracted")),
        (API_ERRORS, {"api_name": "positions"}, failed),
        (QUOTA_STATUS, {}, col("quota_exceeded")),
    ]
    for triage_type in ("scrape", "direct"):
        gauges.append(
            (TRIAGED, {"type": triage_type}, when(~failed, col(f"{triage_type}_count")))
        )
    for target in ("static", "dynamic", "live"):
        gauges.append(
            (LOADED_ROWS, {"table": target}, when(~failed, col(f"{target}_attempted")))
        )
    return _gauges_to_samples(
        runs, gauges, site, col("observed_at"), unix_micros("observed_at")
    ).dropna(subset="value")


def training_gauges(spark: SparkSession, row_count: int, as_of: datetime) -> DataFrame:
    """Build the row count gauge for a training set prepared at `as_of`."""
    return _build_samples_at(spark, as_of, [(TRAINING_ROWS, {}, lit(row_count))])


def score_gauges(
    spark: SparkSession,
    model_name: str,
    time: datetime,
    **scores: Mapping[str, float | None] | None,
) -> DataFrame:
    """Like `model_gauges`, for a single run with `scores` keyed by status. A status with no model reports 0."""
    gauges = [
        (
            metric,
            {"model": model_name, "status": status},
            lit(0 if values is None else values.get(score)),
        )
        for score, metric in {**MODEL_SCORES, "latency_ms": MODEL_LATENCY}.items()
        for status, values in scores.items()
    ]
    return _build_samples_at(spark, time, gauges)


def model_load_gauges(
    spark: SparkSession, model_name: str, server_name: str, loaded: bool, time: datetime
) -> DataFrame:
    """Like `model_lookup_gauges`, for a single lookup."""
    labels = {"model_name": model_name, "server_name": server_name}
    return _build_samples_at(spark, time, [(MODEL_LOAD_STATUS, labels, lit(loaded))])


def batch_gauges(
    spark: SparkSession, stream: str, progress: StreamingQueryProgress
) -> DataFrame:
    """Build row count and duration gauges from a completed micro-batch's progress, timestamped at its start."""
    values = {
        BATCH_ROWS: progress.numInputRows,
        BATCH_SECONDS: progress.batchDuration / 1000,
        CONSECUTIVE_FAILURES: 0,
    }
    gauges = [
        (metric, {"stream": stream}, lit(value)) for metric, value in values.items()
    ]
    return _build_samples_at(spark, datetime.fromisoformat(progress.timestamp), gauges)


def failure_gauges(
    spark: SparkSession, stream: str, failures: int, time: datetime
) -> DataFrame:
    """Build the gauge for a stream's consecutive failures since its last completed micro-batch."""
    return _build_samples_at(
        spark, time, [(CONSECUTIVE_FAILURES, {"stream": stream}, lit(failures))]
    )


def model_lookup_gauges(resolved_calls: DataFrame, site: str = "") -> DataFrame:
    """Build a load status gauge for each resolved scoring call that triggered a model lookup."""
    labels = {name: col(name) for name in ("model_name", "server_name")}
    lookups = resolved_calls.filter(col("refreshed") | col("version").isNull())
    gauge = MODEL_LOAD_STATUS, labels, col("refreshed")
    return _gauges_to_samples(lookups, [gauge], site, col("called_at"), col("call_id"))


def greatest_settings(updates: DataFrame) -> DataFrame:
    """Deduplicate gauge updates to one sample per series and timestamp, keeping the maximum value."""
    return _with_sample_id(_aggregate_per_timestamp(updates, F.max("value")))


def sample_gauges(updates: DataFrame, until: Column) -> DataFrame:
    """Resample gauge updates at every step up to `until`, as a metrics collector would scrape them.

    Each value is forward-filled until the next update; non-finite values produce no samples.
    For updates with the same timestamp, the highest `sample_id` takes precedence.
    """
    next_update_ts = lead("ts").over(
        Window.partitionBy("metric", "series").orderBy("ts")
    )
    intervals = _aggregate_per_timestamp(
        updates, max_by("value", "sample_id")
    ).withColumns(
        {
            "first_ts": col("ts"),
            "last_ts": least(
                add_duration(next_update_ts, -timedelta.resolution), until
            ),
        }
    )
    return _with_sample_id(
        build_step_grid(intervals.filter(is_finite(col("value")))).withColumn(
            "ts", col("step_ts")
        )
    )


def model_gauges(runs: DataFrame, site: str = "") -> DataFrame:
    """Build score gauges for each training run (`challenger`) and for the model in `production` after that run.

    Until a model has been promoted, the production scores are 0.
    """
    metrics = {**MODEL_SCORES, "latency_ms": MODEL_LATENCY}
    production_run_id = when(col("promoted"), col("run_id")).otherwise(
        col("champion_run_id")
    )
    enriched_runs = runs.join(
        replay_promotions(runs).select(
            "run_id", production_run_id.alias("production_id")
        ),
        "run_id",
    )
    scores = runs.select(
        col("run_id").alias("production_id"), struct(*metrics).alias("production")
    )

    gauges = []
    for score, metric in metrics.items():
        production_score = when(col("production").isNull(), 0).otherwise(
            col("production")[score]
        )
        for status, value in (
            ("production", production_score),
            ("challenger", col(score)),
        ):
            gauges.append(
                (metric, {"model": col("model_name"), "status": status}, value)
            )
    return _gauges_to_samples(
        lookup_join(enriched_runs, scores, ["production_id"]),
        gauges,
        site,
        col("run_ts"),
        col("run_id"),
    )


def _aggregate_per_timestamp(updates: DataFrame, value_agg: Column) -> DataFrame:
    grouped = updates.groupBy("metric", series_name().alias("series"), "ts")
    return grouped.agg(first("labels").alias("labels"), value_agg.alias("value"))


def _with_sample_id(samples: DataFrame) -> DataFrame:
    """Add a deterministic `sample_id` hashed from the metric, series and timestamp."""
    return samples.withColumn("sample_id", xxhash64("metric", "series", "ts")).select(
        *METRIC_SAMPLES.columns
    )


def _build_samples_at(
    spark: SparkSession, time: datetime, gauges: Iterable[Gauge]
) -> DataFrame:
    return _gauges_to_samples(
        spark.range(0, 1, numPartitions=1),
        gauges,
        "",
        to_timestamp_column(time),
        col("id"),
    )


def _gauges_to_samples(
    log_df: DataFrame,
    gauges: Iterable[Gauge],
    site: str,
    time: Column,
    entry_id: Column,
) -> DataFrame:
    sample_structs = [
        struct(
            lit(metric).alias("metric"),
            create_map(
                *(
                    lit(part)
                    for pair in {"site": site, **labels}.items()
                    for part in pair
                )
            ).alias("labels"),
            value.cast("double").alias("value"),
        )
        for metric, labels, value in gauges
    ]
    exploded_df = log_df.select(
        time.alias("ts"),
        entry_id.alias("entry"),
        posexplode(array(*sample_structs)).alias("place", "sample"),
    )
    sample_id = col("entry") * len(sample_structs) + col("place")
    return exploded_df.select(sample_id.alias("sample_id"), "ts", "sample.*").select(
        *METRIC_SAMPLES.columns
    )
