"""Select, deduplicate and resample metric time series.

`select_series` converts raw samples into rows with `sample_id`, `ts` and `value`. All other columns
identify the series, and the operators in this module use them as grouping keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_entries,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from flightspark.functions.numbers import is_finite
from flightspark.functions.times import (
    HOUR,
    ceil_to_multiple,
    floor_to_multiple,
    to_micros,
    period_start_micros,
)
from flightspark.operators.joins import lookup_join
from flightspark.operators.ordering import with_preceding_aggregates
from flightspark.operators.rows import alias_columns, union_by_name
from flightspark.sources.folders import checkpoint

STEP = timedelta(minutes=2)
# A series with no sample for this long is stale and has no value.
LOOKBACK = timedelta(minutes=5)

STEPS_PER_BLOCK = 720
# Latest values are computed in segments of this many steps, to distribute a dense series across many tasks.
STEPS_PER_SEGMENT = 30
ROWS_PER_TASK = 250_000


def label(name: str) -> Column:
    """Return the value of a raw sample's label, or an empty string if it is missing."""
    return coalesce(col("labels")[name], lit(""))


def series_name(without: str | None = None) -> Column:
    """Format a raw sample's non-empty labels as sorted `name=value` pairs, excluding the label `without` if given."""

    def format_label(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        return when(
            (value != "") & ~name.eqNullSafe(without), concat(name, lit("="), value)
        )

    return array_join(transform(sort_array(map_entries("labels")), format_label), ",")


def select_series(
    samples_df: DataFrame,
    metrics: str | Iterable[str] | Column | None = None,
    equal: Mapping[str, str] | None = None,
    matching: Mapping[str, str] | None = None,
    **extra_cols: Column,
) -> DataFrame:
    """Return the finite samples of the selected series, with `metric`, `series`, `site` and any `extra_cols`.

    `metrics` is a name, several names or a predicate on the raw samples. `equal` maps labels to
    required values, and `matching` maps labels to regular expressions that must match the entire value.
    """
    if isinstance(metrics, Column):
        samples_df = samples_df.filter(metrics)
    elif metrics is not None:
        samples_df = samples_df.filter(
            col("metric").isin([metrics] if isinstance(metrics, str) else list(metrics))
        )
    for name, value in (equal or {}).items():
        samples_df = samples_df.filter(label(name) == value)
    for name, pattern in (matching or {}).items():
        samples_df = samples_df.filter(label(name).rlike(rf"(?s)\A(?:{pattern})\z"))
    series_cols = alias_columns(
        {"series": series_name(), "site": label("site"), **extra_cols}
    )
    return samples_df.filter(is_finite(col("value"))).select(
        "metric", *series_cols, "sample_id", "ts", "value"
    )


def union_collector_samples(collector_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union raw samples from several collectors, reassigning IDs to preserve order and break ties by collector."""
    base_id = col("sample_id").cast("decimal(19)") * len(collector_dfs)
    return union_by_name(
        *(
            df.withColumn("sample_id", base_id + index)
            for index, df in enumerate(collector_dfs)
        )
    )


def series_columns(samples_df: DataFrame) -> list[str]:
    """Return the names of the columns that identify a series."""
    return [
        name for name in samples_df.columns if name not in ("sample_id", "ts", "value")
    ]


def count_samples(samples_df: DataFrame) -> int:
    """Return the sample count. Streaming DataFrames cannot be counted, so they return 0 and are treated as small."""
    return 0 if samples_df.isStreaming else samples_df.count()


def dealt_out(rows: DataFrame, size: int, keys: Sequence[str]) -> DataFrame:
    """Repartition `rows` by `keys` into enough partitions to process `size` rows.

    Samples compress very well because their long series names repeat. Spark sizes partitions by compressed
    bytes, which would leave each task with gigabytes to sort.
    """
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(size / ROWS_PER_TASK), default_parallelism), *keys
    )


def deduplicate_samples(samples_df: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the value of the first sample ingested."""
    return samples_df.groupBy(*series_columns(samples_df), "ts").agg(
        min_by("value", "sample_id").alias("value")
    )


def steps_between(start: Column, end: Column, step: timedelta) -> Column:
    """Return the steps from `start` to `end` inclusive, all in epoch microseconds, or null if there are none."""
    first_step = ceil_to_multiple(start, to_micros(step))
    last_step = floor_to_multiple(end, to_micros(step))
    return when(
        first_step <= last_step,
        sequence(first_step, last_step, lit(to_micros(step)).cast("long")),
    )


def get_latest_values(
    samples_df: DataFrame, step: timedelta = STEP, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each series' latest `value` and its `sample_ts` at every `step_ts` within `lookback` of a sample.

    Each sample is exploded to the few steps it covers, then one aggregation both deduplicates and picks the latest.
    """
    segment_keys = [*series_columns(samples_df), "_stretch"]
    segment_duration = STEPS_PER_SEGMENT * step
    sample_time = unix_micros("ts")
    segment_start = col("_stretch")
    valid_until = sample_time + (to_micros(lookback) - 1)
    segments = steps_between(
        floor_to_multiple(sample_time, to_micros(segment_duration)),
        valid_until,
        segment_duration,
    )
    partitioned_df = dealt_out(
        samples_df.withColumn("_stretch", explode(segments)),
        count_samples(samples_df),
        segment_keys,
    )
    covered_steps = steps_between(
        greatest(sample_time, segment_start),
        least(valid_until, segment_start + (to_micros(segment_duration) - 1)),
        step,
    )
    latest = F.max(struct("ts", (-1 - col("sample_id")).alias("landed_first"), "value"))
    return (
        partitioned_df.withColumn("step", explode(covered_steps))
        .groupBy(*segment_keys, timestamp_micros("step").alias("step_ts"))
        .agg(latest["value"].alias("value"), latest["ts"].alias("sample_ts"))
        .drop("_stretch")
    )


def get_site_time_ranges(samples_df: DataFrame) -> DataFrame:
    """Return the first and last sample timestamp for each site."""
    return samples_df.groupBy("site").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def build_step_grid(time_ranges_df: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Explode each row into one row per `step_ts` from its `first_ts` to its `last_ts`.

    Each range is first split into blocks and repartitioned across the cluster, because the fan-out is large.
    """
    block_duration = STEPS_PER_BLOCK * step
    range_start = unix_micros("first_ts")
    range_end = unix_micros("last_ts")
    blocks_df = time_ranges_df.withColumn(
        "block",
        explode(
            steps_between(
                floor_to_multiple(range_start, to_micros(block_duration)),
                range_end,
                block_duration,
            )
        ),
    )
    steps = steps_between(
        greatest(range_start, "block"),
        least(range_end, col("block") + (to_micros(block_duration) - 1)),
        step,
    )
    return (
        blocks_df.repartition(
            time_ranges_df.sparkSession.sparkContext.defaultParallelism
        )
        .withColumn("step", explode(steps))
        .withColumn("step_ts", timestamp_micros("step"))
        .drop("first_ts", "last_ts", "block", "step")
    )


def fill_missing_steps(
    samples_df: DataFrame, default: float = 0.0, step: timedelta = STEP
) -> DataFrame:
    """Resample each series over its site's time range, filling gaps with `default` and flagging them as `defaulted`."""
    series_cols = series_columns(samples_df)
    time_ranges_df = checkpoint(
        lookup_join(
            samples_df.select(*series_cols).distinct(),
            get_site_time_ranges(samples_df),
            ["site"],
        )
    )
    num_steps = (
        floor((unix_micros("last_ts") - unix_micros("first_ts")) / to_micros(step)) + 1
    )
    grid_size = time_ranges_df.agg(zeroifnull(F.sum(num_steps))).first()[0]
    join_keys = [*series_cols, "step_ts"]
    grid_df, latest_df = (
        dealt_out(df, grid_size, join_keys)
        for df in (
            build_step_grid(time_ranges_df, step),
            get_latest_values(samples_df, step),
        )
    )
    # `latest_df` has about as many rows as the grid, regardless of Spark's size estimate, so never broadcast it.
    return grid_df.join(latest_df.hint("merge"), join_keys, "left").select(
        *series_cols,
        "step_ts",
        coalesce("value", lit(default)).alias("value"),
        col("value").isNull().alias("defaulted"),
    )


def summarize_series(samples_df: DataFrame) -> DataFrame:
    """Compute the sample count, time range, minimum, maximum, mean, sum and latest value of each series."""
    return (
        deduplicate_samples(samples_df)
        .groupBy(*series_columns(samples_df))
        .agg(
            count("*").alias("samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            F.sum("value").alias("sum_value"),
            max_by("value", "ts").alias("latest_value"),
        )
    )


def find_constant_periods(samples_df: DataFrame) -> DataFrame:
    """Run-length encode each series. Each period ends where the next starts; the final one ends at the last sample."""
    series_cols = series_columns(samples_df)
    hour_start = period_start_micros("ts", HOUR)
    deduplicated_df = checkpoint(deduplicate_samples(samples_df))
    indexed_df = with_preceding_aggregates(
        deduplicated_df,
        series_cols,
        ["ts"],
        hour_start,
        maxima={"previous": struct("ts", "value")},
        sums={"place": lit(1)},
    )
    period_starts_df = indexed_df.filter(
        ~col("previous.value").eqNullSafe(col("value"))
    ).drop("previous")
    series_ends_df = deduplicated_df.groupBy(*series_cols).agg(
        F.max("ts").alias("ts"), count("*").alias("place")
    )
    boundaries_df = with_preceding_aggregates(
        union_by_name(period_starts_df, series_ends_df),
        series_cols,
        ["place"],
        hour_start,
        maxima={"start": struct("place", "ts", "value")},
    )
    return boundaries_df.dropna(subset="start").select(
        *series_cols,
        col("start.ts").alias("start_ts"),
        col("ts").alias("end_ts"),
        "start.value",
        (col("place") - col("start.place")).alias("samples"),
    )
