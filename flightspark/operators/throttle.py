"""Throttle events: select an event only if more than a given gap has elapsed since the last selected one.

This models which calls reload a cache with a TTL. Each decision depends on the previous one, so a naive
implementation scans all events of a key in one task. Here time is bucketed into spans. The first selected
event of a span must be near its start, so each span is first reduced to *hops*: if timestamp `entry` is the
first selected, `exit` is the last. Traversing the hops, recursively over longer spans, gives the last
selected timestamp of every span, after which each span is processed independently.

Timestamps and hops remain sorted rows throughout, so a burst of any size can spill and memory stays bounded.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from flightspark.functions.times import floor_to_multiple, to_micros
from flightspark.operators.joins import lookup_join
from flightspark.sources.folders import checkpoint

# Number of times the span length doubles at each recursion level, starting from the gap.
DOUBLINGS_PER_LEVEL = (5, 6)


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    gap: timedelta,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`: true for each key's first event and for each event more than `gap` after the last flagged one.

    Among events with the same timestamp, only the one with the smallest `tie_break_col` can be flagged.
    Events with a null key or timestamp are never flagged.
    """
    by_timestamp = events.dropna(subset=[*keys, time_col]).groupBy(
        *keys, unix_micros(time_col).alias("entry")
    )
    hops = by_timestamp.agg(F.min(tie_break_col).alias("_first")).withColumn(
        "exit", col("entry")
    )
    selected = _select_path_hops(
        hops, keys, to_micros(gap), to_micros(gap) + 1, DOUBLINGS_PER_LEVEL
    )
    return (
        lookup_join(
            events,
            selected.select(*keys, timestamp_micros("entry").alias(time_col), "_first"),
            [*keys, time_col],
        )
        .withColumn(flag_col, col(tie_break_col).eqNullSafe(col("_first")))
        .drop("_first")
    )


def _select_path_hops(
    hops: DataFrame,
    keys: Sequence[str],
    gap: int,
    hop_width: int,
    doublings: Sequence[int],
) -> DataFrame:
    """Return the hops on each key's path, where the next hop is the first more than `gap` after the previous exit.

    Each input hop covers a span of length `hop_width`.
    """
    if not doublings:
        return _traverse_hops(
            hops.withColumn("last_exit", lit(None).cast("long")), keys, gap
        )
    span_keys = [*keys, "start"]
    span_width = hop_width << doublings[0]
    # Checkpoint because each level reads its hops before and after recursing, which would double the plan of all lower levels.
    merged = hops = (
        checkpoint(hops)
        .withColumn("start", floor_to_multiple(col("entry"), span_width))
        .repartition(*span_keys)
    )
    for doubling in range(doublings[0]):
        merged = _merge_half_spans(merged, span_keys, gap, hop_width << doubling)
    path_hops = _select_path_hops(
        _select_entry_hops(merged, span_keys, gap).select(*keys, "entry", "exit"),
        keys,
        gap,
        span_width,
        doublings[1:],
    )
    # A span is longer than the gap, so its last selected event can only suppress events in the next span.
    previous_exits = path_hops.select(
        *keys, floor_to_multiple(col("exit"), span_width) + span_width, "exit"
    ).toDF(*span_keys, "last_exit")
    return _traverse_hops(hops.join(previous_exits, span_keys, "left"), span_keys, gap)


def _merge_half_spans(
    hops: DataFrame, span_keys: Sequence[str], gap: int, half_width: int
) -> DataFrame:
    """Merge pairs of `half_width` intervals: a hop in the first half takes the exit of its successor in the second."""
    in_second_half = pmod("entry", lit(2 * half_width)) >= half_width
    match_time = when(in_second_half, col("entry")).otherwise(col("exit") + gap)
    descending_window = Window.partitionBy(
        *span_keys, floor_to_multiple(col("entry"), 2 * half_width)
    ).orderBy(match_time.desc(), in_second_half)
    successor_exit = last(when(in_second_half, col("exit")), ignorenulls=True)
    return hops.withColumn(
        "exit",
        coalesce(
            successor_exit.over(
                descending_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "exit",
        ),
    )


def _select_entry_hops(
    hops: DataFrame, span_keys: Sequence[str], gap: int
) -> DataFrame:
    """Return the hops that can be selected first in a span, keeping the latest of consecutive hops with the same exit."""
    entry_window = Window.partitionBy(*span_keys).orderBy("entry")
    suppression_cutoff = col("start") + gap
    can_be_first = coalesce(
        lag("entry").over(entry_window) < suppression_cutoff, lit(True)
    )
    is_latest = (col("entry") >= suppression_cutoff) | ~lead("exit").over(
        entry_window
    ).eqNullSafe(col("exit"))
    return hops.withColumn("way_in", can_be_first & is_latest).filter("way_in")


def _traverse_hops(hops: DataFrame, group_keys: Sequence[str], gap: int) -> DataFrame:
    """Select each group's hops sequentially, resuming from `last_exit` if set. Tasks hold one batch at a time."""

    def select_hops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suppressed_until = 0
        for batch in batches:
            last_exits, entries, exits = (
                memoryview(batch[name].to_numpy())
                for name in ("last_exit", "entry", "exit")
            )
            selected_indices = []
            group_starts = np.flatnonzero(batch["place"].to_numpy() == 1).tolist()
            # Rows before the first group start continue the previous batch's group. Binary search skips suppressed rows.
            for segment, (index, end) in enumerate(
                pairwise([0, *group_starts, len(batch)])
            ):
                if segment > 0:
                    suppressed_until = last_exits[index] + gap
                while (
                    index := bisect_right(entries, suppressed_until, index, end)
                ) < end:
                    selected_indices.append(index)
                    suppressed_until = exits[index] + gap
            yield batch.take(pa.array(selected_indices, pa.int64()))

    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("entry"))
    numbered = hops.withColumns(
        {
            "place": row_number,
            "last_exit": coalesce("last_exit", col("entry") - gap - 1),
        }
    )
    return numbered.sortWithinPartitions(*group_keys, "entry").mapInArrow(
        select_hops, numbered.schema
    )
