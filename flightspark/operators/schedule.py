"""Derive timestamps, delays and a flight list classification from a leg's date and clock times.

A leg has one date, the day its page was fetched, and four clock times. Flights cross midnight, so some times
belong to the previous or next day. All transformations here are row-wise and need no shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, lit, when

from flightspark.functions.flights import ARRIVED, EN_ROUTE, is_open
from flightspark.functions.times import (
    DAY,
    HOUR,
    combine_date_time,
    elapsed,
    to_timestamp_column,
    older_than,
    add_duration,
)
from flightspark.operators.rows import with_columns_no_pushdown

# A departed flight cannot be scheduled further ahead than this; if it is, it belongs to the previous day.
SCHEDULE_HORIZON = timedelta(hours=6)
# An overdue open leg with no update for this long is no longer listed as current.
STALE_AFTER = timedelta(hours=2)
# Arrival delays, in minutes, outside this range indicate a wrongly inferred date rather than a real delay.
PLAUSIBLE_DELAY_RANGE = (-60, 300)

CLOCK_COLUMNS = [
    "departure_scheduled",
    "departure_actual",
    "arrival_scheduled",
    "arrival_actual",
]
TIMESTAMP_COLUMNS = [f"{name}_ts" for name in CLOCK_COLUMNS]
DELAY_COLUMNS = ["departure_difference", "arrival_difference"]
NORMALIZED_COLUMNS = [
    "unique_key",
    "callsign",
    "icao24",
    "status",
    *TIMESTAMP_COLUMNS,
    *DELAY_COLUMNS,
    "last_update",
]


def repair_schedule(
    legs: DataFrame, as_of: datetime | Column, early_tolerance: timedelta = timedelta(0)
) -> DataFrame:
    """Add the four repaired timestamps, both delays in minutes, and a flag for each repair applied.

    An actual departure before the scheduled one is treated as a midnight rollover, so five minutes
    early becomes 1,435 minutes late. Departures early by at most `early_tolerance` are left unchanged.
    """
    scheduled_departure, actual_departure, scheduled_arrival, actual_arrival = (
        TIMESTAMP_COLUMNS
    )
    scheduled_columns = [scheduled_departure, scheduled_arrival]
    actual_columns = [actual_departure, actual_arrival]
    horizon = add_duration(to_timestamp_column(as_of), SCHEDULE_HORIZON)
    has_departed = col("status").isin(EN_ROUTE, ARRIVED)
    is_previous_day = col("schedule_moved_back")
    # Each rule is (flag column, condition, timestamp columns to shift, offset).
    repair_rules = [
        (
            "schedule_moved_back",
            has_departed & (col(scheduled_departure) > horizon),
            scheduled_columns,
            -DAY,
        ),
        (
            "actuals_moved_back",
            is_previous_day & (greatest(*actual_columns) > horizon),
            actual_columns,
            -DAY,
        ),
        (
            "departure_rolled",
            ~is_previous_day
            & older_than(actual_departure, early_tolerance, scheduled_departure),
            [actual_departure],
            DAY,
        ),
        (
            "scheduled_arrival_rolled",
            col(scheduled_arrival) < col(scheduled_departure),
            [scheduled_arrival],
            DAY,
        ),
        (
            "actual_arrival_rolled",
            col(actual_arrival) < col(actual_departure),
            [actual_arrival],
            DAY,
        ),
    ]

    legs = with_columns_no_pushdown(
        legs,
        {
            f"{name}_ts": combine_date_time(col("flight_date"), col(name))
            for name in CLOCK_COLUMNS
        },
    )
    for flag, condition, columns, offset in repair_rules:
        shifted = {
            name: when(condition, add_duration(name, offset)).otherwise(col(name))
            for name in columns
        }
        legs = legs.withColumns({flag: _null_to_false(condition), **shifted})
    delays = {
        "departure_difference": elapsed(scheduled_departure, actual_departure),
        "arrival_difference": elapsed(scheduled_arrival, actual_arrival),
    }
    return with_columns_no_pushdown(
        legs, {**{name: col(name) for name in TIMESTAMP_COLUMNS}, **delays}
    )


def normalize_legs(
    legs: DataFrame, as_of: datetime, early_tolerance: timedelta = timedelta(0)
) -> DataFrame:
    """Replace each leg's date and clock times with repaired timestamps and delays."""
    return repair_schedule(legs, as_of, early_tolerance).select(*NORMALIZED_COLUMNS)


def classify_legs(legs: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Repair the legs and add a `leg_class` column.

    An arrived leg is `done`, or `no_delay` if its arrival delay is unknown. An open leg is `current`,
    or `stale` if it is overdue and has had no update within `STALE_AFTER`. Any other status is `other`.
    """
    as_of_ts = to_timestamp_column(as_of)
    has_arrived = col("status") == ARRIVED
    is_open_leg = is_open(col("status"))
    is_overdue = col("arrival_actual_ts").isNull() & (
        col("arrival_scheduled_ts") < as_of_ts
    )
    leg_class = (
        when(has_arrived & col("arrival_difference").isNotNull(), "done")
        .when(has_arrived, "no_delay")
        .when(
            is_open_leg & is_overdue & older_than("last_update", STALE_AFTER, as_of_ts),
            "stale",
        )
        .when(is_open_leg, "current")
        .otherwise("other")
    )
    return repair_schedule(legs, as_of).withColumn("leg_class", leg_class)


def done_legs(legs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the repaired legs that have landed with a known arrival delay."""
    return classify_legs(legs.filter(col("status") == ARRIVED), as_of).filter(
        col("leg_class") == "done"
    )


def current_legs(legs: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Return the repaired legs that are in progress at `as_of`."""
    return classify_legs(legs.filter(is_open(col("status"))), as_of).filter(
        col("leg_class") == "current"
    )


def filter_plausible_arrivals(legs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the `done` legs with an arrival delay in `PLAUSIBLE_DELAY_RANGE`, used for training and delay reports."""
    return done_legs(legs, as_of).filter(
        col("arrival_difference").between(*PLAUSIBLE_DELAY_RANGE)
    )


def audit_repairs(legs: DataFrame, as_of: datetime) -> DataFrame:
    """Return each leg's flight duration, a flag for durations outside 0-24 hours, and a label for the repairs applied."""
    duration_hours = elapsed("departure_actual_ts", "arrival_actual_ts", HOUR)
    is_suspicious = _null_to_false(~duration_hours.between(0, 24))
    previous_day_label = concat_ws(
        " ",
        lit("shifted_J-1_global"),
        when(col("actuals_moved_back"), "(scheduled+actual)"),
        when(col("scheduled_arrival_rolled"), "+ J+1_arr_sched"),
        when(col("actual_arrival_rolled"), "+ J+1_arr_actual"),
    )
    label = (
        when(col("schedule_moved_back"), previous_day_label)
        .when(col("departure_rolled"), "shifted_J+1_departure_actual")
        .when(col("scheduled_arrival_rolled"), "shifted_J+1_arrival_scheduled")
        .when(col("actual_arrival_rolled"), "shifted_J+1_arrival_actual")
        .otherwise("initial")
    )
    return repair_schedule(legs, as_of).select(
        "unique_key",
        duration_hours.alias("duration_hours"),
        is_suspicious.alias("suspicious"),
        concat_ws(" ", label, when(is_suspicious, "[SUSPICIOUS_DURATION]")).alias(
            "adjustment"
        ),
    )


def _null_to_false(condition: Column) -> Column:
    """Coalesce a null condition, such as a comparison with a missing timestamp, to false."""
    return coalesce(condition, lit(False))
