"""Model serving metrics derived from the scoring call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from flightspark.functions.numbers import is_finite
from flightspark.functions.times import period_start_micros, add_duration
from flightspark.model.promotion import replay_promotions
from flightspark.model.registry import MODEL_CACHE_TTL
from flightspark.operators.joins import temporal_join
from flightspark.operators.rows import union_by_name
from flightspark.operators.throttle import throttle
from flightspark.sources.folders import checkpoint

# Upper bounds of the predicted-delay histogram buckets, in minutes.
DELAY_BUCKET_BOUNDS = [-15, 0, 15, 30, 60, 120, 240]


def resolve_versions(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each call with the model `version` that served it and its prediction count as `predicted_rows`.

    A server reloads its model (`refreshed`) only after the cache TTL expires, so it can keep
    serving an `outdated` version for up to one TTL after a promotion.

    Calls are joined to the intervals in which each version was the latest and in which each load was cached.
    Both joins are binned by time, so the cost per call does not grow with the number of releases or refreshes.
    """
    server_keys = ["server_name", "model_name"]
    called_at = col("called_at")
    latest_version = col("newest")
    unique_calls = calls.select(
        *server_keys,
        "called_at",
        "call_id",
        array_size("predictions").alias("predicted_rows"),
    ).distinct()
    promoted = replay_promotions(runs).filter("promoted")
    releases = promoted.select("model_name", "run_ts", col("version").alias("newest"))
    with_latest = temporal_join(
        unique_calls,
        releases,
        ["model_name"],
        time="called_at",
        since="run_ts",
        tie_break="newest",
    )
    with_latest = checkpoint(with_latest.select(*unique_calls.columns, "newest"))

    # Until the first version is promoted, every model lookup fails and no TTL starts.
    served = checkpoint(
        throttle(
            with_latest.filter(latest_version.isNotNull()),
            server_keys,
            "called_at",
            "call_id",
            MODEL_CACHE_TTL,
            "refreshed",
        )
    )
    # Refreshes are more than one TTL apart, so each call matches exactly one within the preceding TTL.
    periods = array(
        *(
            period_start_micros(ts, MODEL_CACHE_TTL)
            for ts in (called_at, add_duration(called_at, MODEL_CACHE_TTL))
        )
    )
    refreshes = served.filter("refreshed").select(
        *server_keys,
        explode(periods).alias("period"),
        called_at.alias("loaded_at"),
        latest_version.alias("version"),
    )
    matched = (
        served.withColumn("period", period_start_micros(called_at, MODEL_CACHE_TTL))
        .join(refreshes, [*server_keys, "period"])
        .filter(
            called_at.between(
                col("loaded_at"), add_duration("loaded_at", MODEL_CACHE_TTL)
            )
        )
    )
    resolved = union_by_name(
        matched.withColumn("outdated", latest_version > col("version")),
        with_latest.filter(latest_version.isNull()),
    )
    return resolved.fillna(False, ["refreshed", "outdated"]).select(
        "call_id",
        "called_at",
        *server_keys,
        "version",
        "refreshed",
        "outdated",
        "predicted_rows",
    )


def count_predictions(resolved_calls: DataFrame) -> DataFrame:
    """Count calls and predictions per model and served version, excluding calls with no predictions."""
    model_version = coalesce(
        concat(lit("v"), col("version").cast("string")), lit("unknown")
    )
    return (
        resolved_calls.filter(col("predicted_rows") > 0)
        .groupBy("model_name", model_version.alias("model_version"))
        .agg(
            F.count("*").alias("calls"), F.sum("predicted_rows").alias("predicted_rows")
        )
    )


def explode_predictions(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and explode them to one row per `prediction`, as in the scoring job's log."""
    return calls.dropDuplicates(["call_id"]).select(
        "call_id", "model_name", explode("predictions").alias("prediction")
    )


def prediction_histogram(predictions: DataFrame) -> DataFrame:
    """Build a cumulative histogram of finite predictions per model, with their total count and sum."""
    value = col("prediction")
    counts = {
        **{str(bound): count_if(value <= bound) for bound in DELAY_BUCKET_BOUNDS},
        "+Inf": F.count("*"),
    }
    buckets = array(
        *(
            struct(lit(le).alias("le"), count.alias("bucket_count"))
            for le, count in counts.items()
        )
    )
    return (
        predictions.filter(is_finite(value))
        .groupBy("model_name")
        .agg(
            buckets.alias("buckets"),
            F.count("*").alias("total_count"),
            F.sum(value).alias("total_sum"),
        )
        .select("model_name", inline("buckets"), "total_count", "total_sum")
    )
