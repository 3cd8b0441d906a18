"""Maintain a materialized flight list that stays up to date as legs change and time passes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from flightspark.operators.schedule import DELAY_COLUMNS, TIMESTAMP_COLUMNS
from flightspark.operators.serving import filter_legs_by_timeline
from flightspark.sources.folders import checkpoint
from flightspark.sources.store import Store, collect_days
from flightspark.tables import DATE, DOUBLE, TIMESTAMP, LEGS, STRING, Table, record

FLIGHT_LIST = Table(
    "flight_list",
    record(
        unique_key=STRING,
        callsign=STRING,
        icao24=STRING,
        flight_date=DATE,
        status=STRING,
        **dict.fromkeys(TIMESTAMP_COLUMNS, TIMESTAMP),
        **dict.fromkeys(DELAY_COLUMNS, DOUBLE),
        last_update=TIMESTAMP,
        timeline=STRING,
    ),
    dated_by="flight_date",
)


def publish_flight_list(store: Store, as_of: datetime) -> None:
    """Recompute the flight list at `as_of` and overwrite the whole table."""
    with store.transaction() as txn:
        txn.replace(FLIGHT_LIST, filter_legs_by_timeline(txn.read(LEGS), as_of))


def refresh_flight_list(store: Store, as_of: datetime) -> DataFrame:
    """Refresh the flight list to match a full recomputation, overwriting only the date partitions that changed.

    Returns the legs that were added or removed, or whose timeline or delays changed. All legs are
    compared, because the passage of time alone can make a leg stale or change how its timestamps are corrected.
    """
    old, new = col("old"), col("new")
    with store.transaction() as txn:
        old_df, new_df = (
            flights.select("unique_key", struct(*FLIGHT_LIST.columns).alias(side))
            for side, flights in (
                ("old", txn.read(FLIGHT_LIST)),
                ("new", filter_legs_by_timeline(txn.read(LEGS), as_of)),
            )
        )
        diff_df = checkpoint(
            old_df.join(new_df, "unique_key", "full").filter(~old.eqNullSafe(new))
        )
        changed_days = collect_days(
            FLIGHT_LIST,
            diff_df.select(
                coalesce("new.flight_date", "old.flight_date").alias("flight_date")
            ),
        )
        txn.replace_days(
            FLIGHT_LIST,
            changed_days,
            filter_legs_by_timeline(txn.read(LEGS, changed_days), as_of),
        )

    old_values, new_values = (
        struct(*(side[name].alias(name) for name in ("timeline", *DELAY_COLUMNS)))
        for side in (old, new)
    )
    return diff_df.filter(old_values != new_values).select(
        "unique_key",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        old["timeline"].alias("old_timeline"),
        *(f"new.{name}" for name in ("timeline", *DELAY_COLUMNS)),
    )
