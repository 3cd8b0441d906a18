"""Maintenance jobs for the tracking tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from flightspark.functions.flights import is_open
from flightspark.jobs.leg_index import lookup_legs_by_aircraft, overwrite_leg_partitions
from flightspark.jobs.load import TRACED_POSITIONS, last_indice
from flightspark.operators.joins import semi_join
from flightspark.operators.ordering import apply_limit
from flightspark.operators.triage import find_timed_out_legs
from flightspark.operators.upserts import mark_arrived
from flightspark.sources.folders import StagingArea, checkpoint
from flightspark.sources.store import Store, collect_buckets, collect_days
from flightspark.tables import AIRCRAFT_KEY, LEGS, POSITIONS, ROUTES, Table

SEED_LEG_COUNT = 5


def close_timed_out_legs(store: Store, sightings: DataFrame) -> DataFrame:
    """Mark open legs as arrived when their aircraft reappears after the inactivity timeout, and return their keys."""
    with StagingArea(store.spark) as staging, store.transaction() as txn:
        sightings = staging.stage(sightings.select(*AIRCRAFT_KEY, "observed_at"))
        timed_out_legs = checkpoint(
            find_timed_out_legs(lookup_legs_by_aircraft(txn, sightings), sightings)
        )
        days = collect_days(LEGS, timed_out_legs)
        flagged_legs = txn.read(LEGS, days).join(
            timed_out_legs.select("unique_key", lit(True).alias("closed")),
            "unique_key",
            "left",
        )
        overwrite_leg_partitions(
            txn, days, mark_arrived(flagged_legs, col("closed")), timed_out_legs
        )
    return timed_out_legs.select("unique_key")


def reset_tracking(store: Store, clear_positions: bool = False) -> None:
    """Reset tracking after an outage: close all open legs and optionally truncate the positions table."""
    is_leg_open = is_open(col("status"))
    with store.transaction() as txn:
        days = collect_days(LEGS, txn.read(LEGS).filter(is_leg_open))
        legs = txn.read(LEGS, days)
        overwrite_leg_partitions(
            txn, days, mark_arrived(legs, is_leg_open), legs.filter(is_leg_open)
        )
        if clear_positions:
            last_indice(txn)
            txn.clear(POSITIONS)


def delete_routes(store: Store, callsigns: DataFrame | Iterable[str]) -> None:
    """Delete the routes with the given `callsigns`, cascading to their legs and positions.

    Only the partitions that contain deleted rows are rewritten.
    """
    if not isinstance(callsigns, DataFrame):
        callsigns = store.spark.createDataFrame(
            [(callsign,) for callsign in callsigns], "callsign string"
        )
    with StagingArea(store.spark) as staging, store.transaction() as txn:
        last_indice(txn)
        callsigns = staging.stage(callsigns.select("callsign").distinct())
        legs_to_delete = staging.stage(
            txn.read(LEGS)
            .join(callsigns, "callsign", "left_semi")
            .select("unique_key", "flight_date")
        )
        leg_keys = legs_to_delete.select("unique_key")
        positions_to_delete = txn.read(POSITIONS).join(
            leg_keys, "unique_key", "left_semi"
        )
        days = collect_days(POSITIONS, positions_to_delete)
        remaining_positions = txn.read(TRACED_POSITIONS, days).join(
            leg_keys, "unique_key", "left_anti"
        )
        txn.replace_days(TRACED_POSITIONS, days, remaining_positions)
        days = collect_days(LEGS, legs_to_delete)
        overwrite_leg_partitions(
            txn,
            days,
            txn.read(LEGS, days).join(leg_keys, "unique_key", "left_anti"),
            callsigns,
        )
        buckets = collect_buckets(ROUTES, callsigns)
        remaining_routes = txn.read_buckets(ROUTES, buckets).join(
            callsigns, "callsign", "left_anti"
        )
        txn.replace_buckets(ROUTES, buckets, remaining_routes)


def extract_seed_subset(
    routes: DataFrame,
    legs: DataFrame,
    positions: DataFrame,
    seed_store: Store,
    num_legs: int = SEED_LEG_COUNT,
) -> None:
    """Populate `seed_store` with the `num_legs` most recently updated legs and their routes and positions."""
    with seed_store.transaction() as txn:
        txn.replace(
            LEGS,
            apply_limit(
                legs.orderBy(desc_nulls_last("last_update"), "unique_key"), num_legs
            ),
        )
        seed_legs = txn.read(LEGS)
        txn.replace(ROUTES, semi_join(routes, seed_legs, ["callsign"]))
        txn.replace(POSITIONS, semi_join(positions, seed_legs, ["unique_key"]))


def compact(
    store: Store, table: Table = TRACED_POSITIONS, days: Collection[date] | None = None
) -> None:
    """Compact the small files left by appends, in the whole table or only the given `days`. The data is unchanged."""
    with store.transaction() as txn:
        if days is None:
            txn.replace(table, txn.read(table))
        else:
            txn.replace_days(table, days, txn.read(table, days))
