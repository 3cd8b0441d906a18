"""Skew-resistant lookup and temporal joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_set,
    explode,
    explode_outer,
    last,
    lead,
    length,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from flightspark.functions.times import (
    HOUR,
    older_than,
    period_start_micros,
    add_duration,
)
from flightspark.operators.rows import union_by_name

# Sentinel later than any timestamp, in epoch microseconds.
MAX_TIME_MICROS = 2**58


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `df` to `lookup_df`, which must have at most one row per key. Unmatched rows get nulls.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    Skew handling only applies to joins that read two shuffles directly, which a table just aggregated
    by `keys` would prevent. Using a single struct as the join key forces a separate shuffle on that side.
    """
    keyed_df = (
        lookup_df.dropna(subset=list(keys))
        .withColumn("_key", struct(*keys))
        .drop(*keys)
    )
    return df.join(keyed_df, struct(*keys) == col("_key"), "left").drop("_key")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`."""
    return df.join(other_df.select(*keys).distinct(), list(keys), "left_semi").select(
        *df.columns
    )


def temporal_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    since: str,
    tie_break: str,
) -> DataFrame:
    """Left join each row to the latest change for its key at or before its `time`. Unmatched rows get nulls."""
    event_time = unix_micros(time)
    candidates_df = binned_interval_join(
        df, changes, keys, time=time, since=since, tie_break=tie_break
    )
    effective_df = candidates_df.filter(
        col("_bits").isNull()
        | ((event_time >= col("_start")) & (event_time < col("_end")))
    )
    return effective_df.drop("_bits", "_start", "_end")


def binned_interval_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    since: str,
    tie_break: str,
) -> DataFrame:
    """Return candidate matches for `temporal_join` using a time-binned join on the intervals between changes.

    Each interval is assigned to bins whose width is the next power of 16 above its length, so it spans at most two
    bins and a bin holds at most 17 intervals. Each row probes one bin per width, which bounds the work per row
    regardless of the number of changes.
    """
    start = col("_start")
    end = col("_end")
    event_time = unix_micros(time)

    def get_bin_index(micros: Column) -> Column:
        return call_function("shiftright", micros, col("_bits"))

    next_start = lead("_start", default=MAX_TIME_MICROS).over(
        Window.partitionBy(*keys).orderBy(since, tie_break)
    )
    intervals_df = (
        changes.withColumn("_start", unix_micros(since))
        .withColumn("_end", next_start)
        .filter(start < end)
    )
    intervals_df = intervals_df.withColumn("_bits", 4 * length(F.hex(end - start)))
    bin_widths_df = intervals_df.groupBy(*keys).agg(
        F.min(start).alias("_first"), collect_set("_bits").alias("_widths")
    )
    probe_bits = explode_outer(when(event_time >= col("_first"), col("_widths")))
    probes_df = lookup_join(df, bin_widths_df, keys).withColumn("_bits", probe_bits)
    binned_intervals_df = intervals_df.withColumn(
        "_bin", explode(sequence(get_bin_index(start), get_bin_index(end - 1)))
    )
    joined_df = probes_df.withColumn("_bin", get_bin_index(event_time)).join(
        binned_intervals_df, [*keys, "_bits", "_bin"], "left"
    )
    return joined_df.drop("_first", "_widths", "_bin")


def as_of_join(
    df: DataFrame,
    readings_df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    reading_time: str,
    tie_break: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add a `reading` struct to each row with the latest reading for its key at most `tolerance` before it.

    To avoid a many-to-many join, both sides are unioned and aggregated to one row per key and timestamp, then readings
    are forward-filled per key and time bucket. A reading near the end of a bucket is also copied into the next.
    """
    bucket_duration = max(4 * tolerance, HOUR)
    value_cols = [
        name
        for name in readings_df.columns
        if name not in (*keys, reading_time, tie_break)
    ]
    buckets = array_distinct(
        array(
            period_start_micros(reading_time, bucket_duration),
            period_start_micros(add_duration(reading_time, tolerance), bucket_duration),
        )
    )
    bucketed_readings_df = readings_df.select(
        *keys,
        col(reading_time).alias(time),
        explode(buckets).alias("_span"),
        struct(reading_time, tie_break, *value_cols).alias("reading"),
    )
    probes_df = df.select(
        *keys,
        time,
        period_start_micros(time, bucket_duration).alias("_span"),
        lit(True).alias("_asked"),
    )
    timeline_df = (
        union_by_name(bucketed_readings_df, probes_df)
        .groupBy(*keys, "_span", time)
        .agg(F.max("reading").alias("reading"), F.max("_asked").alias("_asked"))
    )
    fill_window = (
        Window.partitionBy(*keys, "_span")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_df = (
        timeline_df.withColumn(
            "reading", last("reading", ignorenulls=True).over(fill_window)
        )
        .filter(
            col("_asked") & ~older_than(col("reading")[reading_time], tolerance, time)
        )
        .select(*keys, time, "reading")
    )
    return lookup_join(df, matches_df, [*keys, time])
