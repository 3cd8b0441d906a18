"""Look up the stored legs relevant to a batch without a full table scan.

A leg's key usually contains its flight date, which identifies the partition to read. `LEG_INDEX` holds a copy of the
legs that cannot be found that way: the latest leg per aircraft, and legs whose key has a different date or no date.
The index is built on first use and maintained by `overwrite_leg_partitions`, which rewrites only the buckets of
changed callsigns. Any other write to the legs table invalidates the index and causes a rebuild.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from flightspark.operators.joins import semi_join
from flightspark.operators.rows import last_per_key
from flightspark.operators.triage import LEG_ORDER_COLUMNS
from flightspark.sources.store import (
    NUM_BUCKETS,
    Transaction,
    collect_buckets,
    collect_days,
)
from flightspark.tables import AIRCRAFT_KEY, LEGS, Table

LEG_INDEX = Table("leg_index", LEGS.schema, hashed_by="callsign")
INDEXED_VERSION_KEY = "leg_index.edition"


def index_legs(change: Transaction) -> None:
    """Build the index if it is missing or stale."""
    if not _is_index_current(change):
        change.replace(LEG_INDEX, _build_index_entries(change.read(LEGS)))
        change.marks[INDEXED_VERSION_KEY] = change.edition(LEGS)


def lookup_legs_by_aircraft(change: Transaction, aircraft: DataFrame) -> DataFrame:
    """Return the indexed legs for the given `aircraft`, which include the latest leg of each."""
    index_legs(change)
    return semi_join(
        change.read_buckets(LEG_INDEX, collect_buckets(LEG_INDEX, aircraft)),
        aircraft,
        AIRCRAFT_KEY,
    )


def lookup_candidate_legs(change: Transaction, keys: DataFrame) -> DataFrame:
    """Return stored legs, including at least the latest per aircraft and all whose `unique_key` is in `keys`."""
    if not _is_index_current(change):
        return change.read(LEGS)
    days = collect_days(
        LEGS, keys.select(_extract_key_date().alias("flight_date")).dropna()
    )
    return _read_partitions_with_index(change, days, range(NUM_BUCKETS))


def overwrite_leg_partitions(
    change: Transaction,
    days: Collection[date],
    legs: DataFrame,
    changed_legs: DataFrame,
) -> None:
    """Overwrite the partitions for `days` with `legs`. If any leg of an aircraft is deleted, all of its legs must be.

    `changed_legs` must contain the `callsign` of every inserted, updated or deleted leg.
    """
    index_was_current = _is_index_current(change)
    change.replace_days(LEGS, days, legs)
    if index_was_current and days:
        buckets = collect_buckets(LEG_INDEX, changed_legs)
        change.replace_buckets(
            LEG_INDEX,
            buckets,
            _build_index_entries(_read_partitions_with_index(change, days, buckets)),
        )
        change.marks[INDEXED_VERSION_KEY] = change.edition(LEGS)


def _is_index_current(change: Transaction) -> bool:
    return change.marks.get(INDEXED_VERSION_KEY) == change.edition(LEGS)


def _read_partitions_with_index(
    change: Transaction, days: Collection[date], buckets: Collection[int]
) -> DataFrame:
    legs_on_other_days = change.read_buckets(LEG_INDEX, buckets).filter(
        ~col("flight_date").isin(list(days))
    )
    return change.read(LEGS, days).unionByName(legs_on_other_days)


def _build_index_entries(legs: DataFrame) -> DataFrame:
    mismatched_key = when(
        ~_extract_key_date().eqNullSafe(col("flight_date")), col("unique_key")
    )
    return last_per_key(
        legs.withColumn("odd_key", mismatched_key),
        [*AIRCRAFT_KEY, "odd_key"],
        LEG_ORDER_COLUMNS,
    )


def _extract_key_date() -> Column:
    return regexp_extract("unique_key", r"_(2\d{3}-\d\d-\d\d)_[^_]*\z", 1).try_cast(
        "date"
    )
