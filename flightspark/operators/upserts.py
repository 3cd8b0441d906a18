"""Upsert changes into a keyed table, with the same result as applying them sequentially in `turn` order.

The existing row is treated as the earliest version of its key. A single aggregation takes each column from
the key's first version or from the last version allowed to update it, so hot keys are partially aggregated
before the shuffle. The upsert is idempotent and independent of how the changes are batched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    last,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from flightspark.functions.flights import ARRIVED
from flightspark.operators.rows import alias_columns, union_by_name

# Placeholder for an airline that could not be identified. It never overwrites a stored name.
UNKNOWN_AIRLINE = "Unknown Airline"


def upsert(
    target: DataFrame, changes: DataFrame, key: str, updates: Mapping[str, Column]
) -> DataFrame:
    """Return `target` with `changes` applied. New keys are inserted as is.

    For an existing key, each column in `updates` is set to the value of its expression unless that is
    null; all other columns are left unchanged.
    """
    versions = union_by_name(target, changes.select(*target.columns, "turn"))
    # Wrap `turn` in a struct so the existing row's null value sorts first instead of being ignored.
    version_order = struct("turn")
    aggregated = versions.groupBy(key).agg(
        min_by(struct(*target.columns), version_order).alias("_first"),
        *(
            max_by(value, when(value.isNotNull(), col("turn"))).alias(name)
            for name, value in updates.items()
        ),
    )
    first_values = {name: col("_first")[name] for name in target.columns}
    return aggregated.select(
        *alias_columns(
            {
                **first_values,
                **{name: coalesce(name, first_values[name]) for name in updates},
            }
        )
    )


def route_updates(route: Column) -> dict[str, Column]:
    """Return the update expressions for an existing route. A null result preserves the stored value."""
    return {
        "airline_name": nullif(route["airline_name"], lit(UNKNOWN_AIRLINE)),
        "origin_code": route["origin_code"],
        "destination_code": route["destination_code"],
    }


def upsert_routes(routes: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted route rows. Missing values never overwrite, and `commercial_flight` is set only on insert."""
    return upsert(routes, changes, "callsign", route_updates(struct(*routes.columns)))


def upsert_legs(legs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted leg rows. Status and actual times are updated; the schedule is set only on insert."""
    updates = {
        name: col(name)
        for name in ("status", "departure_actual", "arrival_actual", "last_update")
    }
    return upsert(
        legs,
        changes.withColumn("last_update", col("observed_at")),
        "unique_key",
        updates,
    )


def get_legs_as_of_polls(
    lookup_keys: DataFrame, legs: DataFrame, changes: DataFrame, closings: DataFrame
) -> DataFrame:
    """For each `unique_key` and `observed_at` in `lookup_keys`, return a `leg` struct with the state after that poll.

    `legs` is the table state before all `changes` and `closings`. Within a poll, closings apply before changes.
    """
    poll_keys = ["unique_key", "observed_at"]
    actual_time_cols = ("departure_actual", "arrival_actual")
    leg_struct = struct(*legs.columns).alias("leg")
    timestamped_changes = changes.withColumn("last_update", col("observed_at"))
    events = union_by_name(
        legs.select("unique_key", leg_struct),
        timestamped_changes.select(
            *poll_keys, "turn", "status", "last_update", *actual_time_cols, leg_struct
        ),
        closings.select(*poll_keys, lit(ARRIVED).alias("closed_as")),
        lookup_keys.select(*poll_keys, lit(True).alias("asked")),
    )
    polls = events.groupBy(*poll_keys).agg(
        min_by("leg", when(col("leg").isNotNull(), struct("turn"))).alias("leg"),
        coalesce(max_by("status", "turn"), F.max("closed_as")).alias("status"),
        *(
            max_by(name, when(col(name).isNotNull(), col("turn"))).alias(name)
            for name in actual_time_cols
        ),
        *(F.max(name).alias(name) for name in ("last_update", "asked")),
    )
    cumulative_window = (
        Window.partitionBy("unique_key")
        .orderBy("observed_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_version = first("leg", ignorenulls=True).over(cumulative_window)
    fields = {name: first_version[name] for name in legs.columns}
    for name in ("status", "last_update", *actual_time_cols):
        fields[name] = coalesce(
            last(name, ignorenulls=True).over(cumulative_window), first_version[name]
        )
    return (
        polls.select(*poll_keys, "asked", struct(*alias_columns(fields)).alias("leg"))
        .filter("asked")
        .drop("asked")
    )


def mark_arrived(legs: DataFrame, condition: Column) -> DataFrame:
    """Set the status to `arrived` for legs matching `condition`. Other columns, including `last_update`, are unchanged."""
    return legs.withColumn("status", when(condition, ARRIVED).otherwise(col("status")))
