"""Counter increases and rates over sliding windows, and histogram quantiles.

Counters are monotonic until their process restarts, so a decrease is treated as a reset and the new value is the delta.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from flightspark.functions.numbers import parse_number
from flightspark.functions.times import (
    DAY,
    SECOND,
    ceil_to_multiple,
    floor_to_multiple,
    to_micros,
)
from flightspark.monitoring.series import (
    STEP,
    deduplicate_samples,
    count_samples,
    dealt_out,
    series_columns,
    steps_between,
)

RATE_WINDOW = timedelta(minutes=5)
# Windows of up to this many steps produce roughly one output row per sample.
MAX_SHORT_WINDOW_STEPS = 3

# Metric name suffixes that identify counters.
COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")


def is_counter() -> Column:
    """Return whether a raw sample belongs to a counter, based on its metric name suffix."""
    return col("metric").rlike(rf"(?:{'|'.join(COUNTER_SUFFIXES)})\z")


def compute_increases(
    samples_df: DataFrame, window: timedelta = RATE_WINDOW, step: timedelta = STEP
) -> DataFrame:
    """Compute `increase` and per-second `rate` per series and step, for trailing windows with at least two samples.

    The increase between the first and last sample is extrapolated to each window boundary within 1.1 average
    sample intervals, and by half an interval otherwise. It is never extrapolated back past a counter value of zero.
    """
    sampled_duration = col("last_at") - col("first_at")
    num_intervals = col("samples") - 1
    raw_increase = col("gain")
    first_value = col("first_value")
    to_start, to_end = (
        when(
            10 * num_intervals * gap >= 11 * sampled_duration,
            sampled_duration / num_intervals / 2,
        ).otherwise(gap)
        for gap in (
            col("first_at") - col("step") + to_micros(window),
            col("step") - col("last_at"),
        )
    )
    to_start = when(
        (raw_increase > 0) & (first_value >= 0),
        least(to_start, sampled_duration * first_value / raw_increase),
    ).otherwise(to_start)
    return (
        _aggregate_windows(samples_df, window, step)
        .select(
            *series_columns(samples_df),
            "step_ts",
            "samples",
            (
                raw_increase * (sampled_duration + to_start + to_end) / sampled_duration
            ).alias("increase"),
        )
        .withColumn("rate", col("increase") / window.total_seconds())
    )


def compute_instant_rates(
    samples_df: DataFrame, window: timedelta = RATE_WINDOW, step: timedelta = STEP
) -> DataFrame:
    """Compute the per-second `rate` per series and step from the last two samples in the trailing `window`."""
    rate = col("last_slope") * to_micros(SECOND)
    return _aggregate_windows(samples_df, window, step).select(
        *series_columns(samples_df), "step_ts", rate.alias("rate")
    )


def histogram_quantile(
    buckets_df: DataFrame, keys: list[str], quantile: float
) -> DataFrame:
    """Estimate a `quantile` for each histogram from the upper bound `le` and `rate` of its cumulative buckets.

    `keys` identify a histogram. The estimate is linearly interpolated within the bucket containing the rank; for
    the +Inf bucket it is the highest finite bound. Empty or incomplete histograms produce no row.
    """
    upper_bound, cumulative_rate, prev_bound, prev_cumulative_rate, rank = map(
        col, ("bound", "reached", "lower", "below", "rank")
    )
    histogram_window = Window.partitionBy(*keys)
    bound_window = histogram_window.orderBy(upper_bound)
    total = when(
        F.max(upper_bound).over(histogram_window) == math.inf,
        F.max("rate").over(histogram_window),
    )
    # Buckets whose labels parse to the same bound all get their summed rate; only the first can contain the rank.
    rank_buckets_df = (
        buckets_df.withColumn(
            "bound",
            when(col("le") == "+Inf", math.inf).otherwise(parse_number(col("le"))),
        )
        .filter(upper_bound.isNotNull())
        .withColumn(
            "rate",
            F.sum("rate").over(
                bound_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
        )
        .withColumns(
            {"reached": F.max("rate").over(bound_window), "rank": quantile * total}
        )
        .withColumns(
            {
                "lower": lag(upper_bound).over(bound_window),
                "below": lag(cumulative_rate, default=0.0).over(bound_window),
            }
        )
        .filter((rank > 0) & (prev_cumulative_rate < rank) & (rank <= cumulative_rate))
    )
    lower_bound = zeroifnull(prev_bound)
    interpolated = lower_bound + (upper_bound - lower_bound) * try_divide(
        rank - prev_cumulative_rate, cumulative_rate - prev_cumulative_rate
    )
    estimate = when(upper_bound == math.inf, prev_bound).otherwise(interpolated)
    return rank_buckets_df.select(*keys, estimate.alias("quantile")).filter(
        col("quantile").isNotNull()
    )


def _counter_delta(previous: Column, current: Column) -> Column:
    return when(current < previous, current).otherwise(zeroifnull(current - previous))


def _sizes(
    samples_df: DataFrame, window: timedelta, step: timedelta
) -> tuple[int, int]:
    """Return the sample count and estimated window count. With a long `window`, few samples can produce many windows."""
    steps_per_window = math.ceil(window / step)
    if steps_per_window <= MAX_SHORT_WINDOW_STEPS:
        num_samples = count_samples(samples_df)
        return num_samples, num_samples
    block_hash = xxhash64(
        *series_columns(samples_df),
        floor_to_multiple(unix_micros("ts"), to_micros(window)),
    )
    num_samples, num_blocks = samples_df.agg(
        count("*"), approx_count_distinct(block_hash)
    ).first()
    return num_samples, num_blocks * steps_per_window


def _aggregate_panes(
    samples_df: DataFrame, pane_micros: int, num_samples: int
) -> DataFrame:
    """Pre-aggregate each series to one row per pane of `pane_micros` ending at `end`, regardless of sample density."""
    pane_keys = [*series_columns(samples_df), "end"]
    sample_time = col("at")
    value = col("value")
    pane_window = Window.partitionBy(*pane_keys).orderBy("at")
    return (
        deduplicate_samples(
            dealt_out(
                samples_df.withColumn(
                    "end", ceil_to_multiple(unix_micros("ts"), pane_micros)
                ),
                num_samples,
                pane_keys,
            )
        )
        .withColumn("at", unix_micros("ts"))
        .withColumns(
            {
                "gain": _counter_delta(lag(value).over(pane_window), value),
                "waited": sample_time - lag(sample_time).over(pane_window),
            }
        )
        .groupBy(*pane_keys)
        .agg(
            count("*").alias("samples"),
            F.min(sample_time).alias("first_at"),
            F.max(sample_time).alias("last_at"),
            min_by(value, sample_time).alias("first_value"),
            max_by(value, sample_time).alias("last_value"),
            F.sum("gain").alias("gain"),
            max_by(col("gain") / col("waited"), sample_time).alias("last_slope"),
        )
    )


def _aggregate_windows(
    samples_df: DataFrame, window: timedelta, step: timedelta
) -> DataFrame:
    """Roll up the `_aggregate_panes` columns per series and step, for windows with at least two samples.

    Time is split into window-sized blocks, so each window is a suffix of one block plus a prefix of the next.
    With prefix and suffix sums per block, a window can be computed from its first and last pane alone.
    Those sums exclude deltas outside the window, so a very large one causes no precision loss there. Each pane
    is exploded only to the steps whose window it starts or ends, so the cost does not grow with `window`.
    Each series is partitioned into time segments (`stretch`) that overlap the previous segment by one `window`.
    """
    series_cols = series_columns(samples_df)
    window_micros = to_micros(window)
    segment_micros = to_micros(max(8 * window, DAY))
    pane_end = col("end")
    segment_window = Window.partitionBy(*series_cols, "stretch").orderBy(pane_end)
    cumulative_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    block_window = Window.partitionBy(*series_cols, "stretch", "block")
    prefix_window, suffix_window = (
        block_window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        for order in (pane_end, pane_end.desc())
    )
    later_panes_window = suffix_window.rowsBetween(Window.unboundedPreceding, -1)
    intra_block_delta = when(
        col("previous_end") > col("block") - window_micros, col("link")
    ).otherwise(0.0)
    inter_pane_slope = col("link") / (
        col("first_at") - lag("last_at").over(segment_window)
    )
    num_samples, num_windows = _sizes(samples_df, window, step)
    panes_df = (
        _aggregate_panes(
            samples_df, math.gcd(window_micros, to_micros(step)), num_samples
        )
        .withColumn(
            "stretch",
            explode(
                array_distinct(
                    array(
                        floor_to_multiple(pane_end, segment_micros),
                        floor_to_multiple(pane_end + window_micros, segment_micros),
                    )
                )
            ),
        )
        .transform(dealt_out, max(num_samples, num_windows), [*series_cols, "stretch"])
        .withColumn(
            "link",
            _counter_delta(lag("last_value").over(segment_window), col("first_value")),
        )
        .withColumns(
            {
                "counted": F.sum("samples").over(cumulative_window),
                "block": ceil_to_multiple(pane_end, window_micros),
                "last_slope": coalesce("last_slope", inter_pane_slope),
                "previous_end": lag(pane_end).over(segment_window),
                "next_end": lead(pane_end).over(segment_window),
            }
        )
        .withColumns(
            {
                "in_block": F.sum(intra_block_delta + col("gain")).over(prefix_window),
                "into_block": first("link").over(prefix_window),
                "to_block_end": col("gain")
                + zeroifnull(F.sum(col("link") + col("gain")).over(later_panes_window)),
            }
        )
    )
    raw_increase = (
        when(F.min("block") > col("step"), max_by("in_block", pane_end))
        .when(F.max("block") <= col("step"), min_by("to_block_end", pane_end))
        .otherwise(
            min_by("to_block_end", pane_end)
            + max_by(col("into_block") + col("in_block"), pane_end)
        )
    )

    # A pane belongs to the windows of all steps from `range_start` to `range_end`.
    range_start = greatest(pane_end, "stretch")
    range_end = least(
        pane_end + (window_micros - 1), col("stretch") + (segment_micros - 1)
    )
    last_pane_until = least(range_end, col("next_end") - 1)
    first_pane_from = greatest(
        range_start, col("previous_end") + window_micros, last_pane_until + 1
    )
    last_pane_steps = steps_between(range_start, last_pane_until, step)
    first_pane_steps = steps_between(first_pane_from, range_end, step)
    return (
        panes_df.withColumn(
            "step",
            explode(
                concat(
                    coalesce(last_pane_steps, array()),
                    coalesce(first_pane_steps, array()),
                )
            ),
        )
        .groupBy(*series_cols, "stretch", "step")
        .agg(
            (F.max("counted") - F.min("counted") + min_by("samples", pane_end)).alias(
                "samples"
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            min_by("first_value", pane_end).alias("first_value"),
            raw_increase.alias("gain"),
            max_by("last_slope", pane_end).alias("last_slope"),
        )
        .filter(col("samples") >= 2)
        .withColumn("step_ts", timestamp_micros("step"))
    )
