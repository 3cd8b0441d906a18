"""Queries that initialize, load and maintain the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from flightspark.functions.flights import is_open
from flightspark.jobs import flight_list, load, maintenance, recovery, setup
from flightspark.operators.joins import lookup_join, semi_join
from flightspark.operators.reports import route_leg_and_position_counts
from flightspark.operators.rows import union_by_name
from flightspark.plans.ingest import extract_sightings
from flightspark.plans.inputs import (
    AS_OF,
    read_airport_fields,
    read_country_fields,
    last_poll,
    open_store,
    read_input_tables,
)
from flightspark.sources.files import read_table
from flightspark.tables import (
    AIRPORTS,
    COUNTRIES,
    LEGS,
    PENDING_LOADS,
    POSITIONS,
    ROUTES,
    TRACKING_TABLES,
)


def initialize_store(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Copy the three tracking tables into a store and return their row counts."""
    store = open_store(spark, folder, out)
    setup.initialize_store(store, folder)
    return setup.describe_store(store)


def load_airports(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Load the raw airport records and return the airports table."""
    store = open_store(spark, folder, out)
    setup.load_airports(store, read_airport_fields(spark, folder))
    return store.read(AIRPORTS)


def load_countries(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Load the raw country records and return the countries table."""
    store = open_store(spark, folder, out)
    setup.load_countries(store, read_country_fields(spark, folder))
    return store.read(COUNTRIES)


def enforce_constraints(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Validate the pending rows and return each row's outcome. Rejected rows are quarantined."""
    validated = load.check_pending_rows(
        open_store(spark, folder, out, ROUTES, LEGS),
        read_table(spark, folder, PENDING_LOADS),
    )
    return validated.select("load_id", "target", "outcome")


def upsert_routes(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Upsert the pending route rows and return the routes table."""
    store = open_store(spark, folder, out, ROUTES)
    load.load_routes(store, read_table(spark, folder, PENDING_LOADS))
    return store.read(ROUTES)


def upsert_legs(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Upsert the pending route and leg rows and return the legs table."""
    store = open_store(spark, folder, out, ROUTES, LEGS)
    load.load_routes_and_legs(store, read_table(spark, folder, PENDING_LOADS))
    return store.read(LEGS)


def append_positions(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Load the pending rows and return the appended positions with their sequential IDs."""
    store = open_store(spark, folder, out, *TRACKING_TABLES)
    load.load_pending_rows(store, read_table(spark, folder, PENDING_LOADS))
    return (
        store.read(load.TRACED_POSITIONS)
        .filter(col("load_id").isNotNull())
        .select("load_id", *POSITIONS.columns)
    )


def load_pending_rows(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Load the pending rows and return the load log, with outcome counts per poll and table."""
    store = open_store(spark, folder, out, *TRACKING_TABLES)
    load.load_pending_rows(store, read_table(spark, folder, PENDING_LOADS))
    return store.read(load.LOAD_LOG)


def replay_quarantine(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Load the pending rows, replay the orphaned ones, and return each one's outcome and its leg's final state."""
    store = open_store(spark, folder, out, *TRACKING_TABLES)
    load.load_pending_rows(store, read_table(spark, folder, PENDING_LOADS))
    recovery.replay_quarantine(store)
    replayed = union_by_name(
        store.read(recovery.REPLAY_LOG),
        recovery.get_orphaned_rows(store.read(load.QUARANTINE)),
    )
    legs, positions = (
        semi_join(store.read(table), replayed, ["unique_key"])
        for table in (LEGS, POSITIONS)
    )
    position_counts = positions.groupBy("unique_key").count()
    leg_states = legs.select("unique_key", "status", "last_update").join(
        position_counts, "unique_key", "left"
    )
    return lookup_join(replayed, leg_states, ["unique_key"]).select(
        "load_id",
        "target",
        "observed_at",
        "unique_key",
        "outcome",
        col("status").alias("leg_status"),
        col("last_update").alias("leg_last_update"),
        zeroifnull("count").alias("leg_positions"),
    )


def refresh_delays_after_load(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Publish the flight list, load the pending legs, refresh the list as of the last poll and return the changes."""
    store = open_store(spark, folder, out, ROUTES, LEGS)
    pending = read_table(spark, folder, PENDING_LOADS)
    flight_list.publish_flight_list(store, as_of)
    load.load_routes_and_legs(store, pending)
    return flight_list.refresh_flight_list(store, last_poll(pending) or as_of)


def close_timed_out_legs(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Close the timed-out legs of aircraft that were seen again, and return all legs with a `closed` flag."""
    store = open_store(spark, folder, out, LEGS)
    closed_legs = maintenance.close_timed_out_legs(
        store, extract_sightings(spark, folder)
    )
    return (
        store.read(LEGS)
        .join(closed_legs.withColumn("closed", lit(True)), "unique_key", "left")
        .fillna({"closed": False})
    )


def reset_tracking(
    spark: SparkSession,
    folder: str,
    *,
    clear_positions: bool = True,
    out: str | None = None,
) -> DataFrame:
    """Close all open legs and optionally clear positions; return all legs with `was_open` and `positions_left`."""
    store = open_store(spark, folder, out, LEGS, POSITIONS)
    previously_open = (
        store.read(LEGS)
        .filter(is_open(col("status")))
        .select("unique_key", lit(True).alias("was_open"))
    )
    maintenance.reset_tracking(store, clear_positions)
    position_counts = (
        store.read(POSITIONS)
        .groupBy("unique_key")
        .agg(count("*").alias("positions_left"))
    )
    legs = (
        store.read(LEGS)
        .join(previously_open, "unique_key", "left")
        .join(position_counts, "unique_key", "left")
    )
    return legs.fillna({"was_open": False, "positions_left": 0})


def cascade_delete(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Delete non-commercial routes with their legs and positions; return removed and remaining counts per route."""
    store = open_store(spark, folder, out, *TRACKING_TABLES)
    counts_before = route_leg_and_position_counts(*map(store.read, TRACKING_TABLES))
    maintenance.delete_routes(store, store.read(ROUTES, {"commercial_flight": False}))
    counts_after = route_leg_and_position_counts(
        *map(store.read, TRACKING_TABLES)
    ).toDF("callsign", "legs_left", "positions_left")
    return counts_before.join(counts_after, "callsign", "left").select(
        "callsign",
        col("legs_left").isNull().alias("deleted"),
        *(
            (col(name) - zeroifnull(f"{name}_left")).alias(f"{name}_removed")
            for name in ("legs", "positions")
        ),
        *(zeroifnull(name).alias(name) for name in ("legs_left", "positions_left")),
    )


def extract_seed_subset(
    spark: SparkSession,
    folder: str,
    *,
    size: int = maintenance.SEED_LEG_COUNT,
    out: str | None = None,
) -> DataFrame:
    """Write the most recently updated legs with their routes and positions as seed data, and return the row keys."""
    seed_store = open_store(spark, folder, out)
    maintenance.extract_seed_subset(
        *read_input_tables(spark, folder, *TRACKING_TABLES), seed_store, size
    )
    return union_by_name(
        *(
            seed_store.read(table).select(
                lit(table.name).alias("table_name"),
                col(table.columns[0]).cast("string").alias("row_key"),
                "callsign",
            )
            for table in TRACKING_TABLES
        )
    )
