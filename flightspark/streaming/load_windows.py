"""Count rows sent to the load step over sliding windows to detect stalled ingestion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from flightspark.functions.times import add_duration
from flightspark.monitoring.series import STEP, build_step_grid
from flightspark.operators.rows import union_by_name
from flightspark.sources.store import Store, Transaction
from flightspark.streaming.batches import start_transactional_stream
from flightspark.tables import BOOLEAN, TIMESTAMP, LOAD_FIELDS, LONG, Table, record

WINDOW_DURATION = timedelta(minutes=10)

_COUNT_FIELDS = {f"{field}s": LONG for field in LOAD_FIELDS}
COUNTED_LOADS = Table(
    "counted_loads",
    record(load_id=LONG, observed_at=TIMESTAMP, **_COUNT_FIELDS),
    dated_by="observed_at",
)
LOAD_WINDOWS = Table(
    "load_windows", record(window_end=TIMESTAMP, **_COUNT_FIELDS, stalled=BOOLEAN)
)


def start_load_windows(
    store: Store, pending_loads: DataFrame, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Update `LOAD_WINDOWS` from a stream of pending loads, including windows with no rows."""
    flags = (
        col(field).isNotNull().cast("long").alias(f"{field}s") for field in LOAD_FIELDS
    )
    return start_transactional_stream(
        pending_loads.select("load_id", "observed_at", *flags),
        store,
        "load_windows",
        _apply_batch,
        trigger_interval,
    )


def _apply_batch(change: Transaction, batch: DataFrame, _) -> None:
    new_loads = change.append(
        COUNTED_LOADS, change.unseen(COUNTED_LOADS, batch, ["load_id"]).distinct()
    )
    # Spark windows are [start, end). Shift by one microsecond to make them (start, end].
    shifted_ts = add_duration("observed_at", -timedelta(microseconds=1))
    window = F.window(
        shifted_ts,
        f"{WINDOW_DURATION.total_seconds()} seconds",
        f"{STEP.total_seconds()} seconds",
    )
    new_counts = new_loads.select(window["end"].alias("window_end"), *_COUNT_FIELDS)

    counts = union_by_name(change.read(LOAD_WINDOWS), new_counts)
    time_range = counts.agg(
        F.min("window_end").alias("first_ts"), F.max("window_end").alias("last_ts")
    )
    all_windows = build_step_grid(time_range).select(col("step_ts").alias("window_end"))
    totals = (
        union_by_name(counts, all_windows)
        .groupBy("window_end")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_FIELDS))
    )
    change.replace(
        LOAD_WINDOWS, totals.withColumn("stalled", greatest(*_COUNT_FIELDS) == 0)
    )
