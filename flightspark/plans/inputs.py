"""Shared input helpers for the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from flightspark.functions.times import from_micros
from flightspark.jobs.ingest import ingest_from_landing
from flightspark.jobs.setup import initialize_store
from flightspark.model.registry import Registry
from flightspark.session import enable_skew_join_optimization
from flightspark.sources import geography
from flightspark.sources.feed import Prefixes
from flightspark.sources.files import read_repartitioned, read_table
from flightspark.sources.folders import new_temp_path
from flightspark.sources.store import Store
from flightspark.tables import (
    AIRPORT_RECORDS,
    AIRPORTS,
    COUNTRIES,
    COUNTRY_RECORDS,
    LEGS,
    POSITIONS,
    SNAPSHOTS,
    TRACKING_TABLES,
    Table,
)

# Default as-of timestamp at which the queries evaluate legs.
AS_OF = datetime(2026, 3, 15, 2, tzinfo=UTC)


def read_input_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> list[DataFrame]:
    """Read `tables` from a data folder and return them in the order given."""
    enable_skew_join_optimization(spark)
    return [read_table(spark, folder, table) for table in tables]


def open_store(
    spark: SparkSession, folder: str, output_path: str | None, *tables: Table
) -> Store:
    """Open the store at `output_path`, or a new one, initialized from the data folder's `tables` without copying."""
    enable_skew_join_optimization(spark)
    store = Store(spark, output_path or new_temp_path(spark, "store"))
    initialize_store(store, folder, tables, copy=False)
    return store


def build_ingested_store(
    spark: SparkSession, folder: str, prefixes: Prefixes, output_path: str | None
) -> Store:
    """Open a store with the data folder's tracking tables and ingest all landed polls into it."""
    store = open_store(spark, folder, output_path, *TRACKING_TABLES)
    ingest_from_landing(
        store, read_repartitioned(spark, folder, SNAPSHOTS), folder, prefixes
    )
    return store


def open_registry(
    spark: SparkSession, folder: str, output_path: str | None
) -> tuple[Store, Registry]:
    """Return a store with the data folder's legs and positions, and the model registry under its root."""
    store = open_store(spark, folder, output_path, LEGS, POSITIONS)
    return store, Registry(spark, f"{store.root}/registry")


def last_poll(pending: DataFrame) -> datetime | None:
    """Return the timestamp of the latest poll with pending loads, or None if there are none."""
    latest_micros = pending.agg(unix_micros(F.max("observed_at"))).first()[0]
    return None if latest_micros is None else from_micros(latest_micros)


def read_airport_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data folder's raw airport CSV records and parse them into fields."""
    return geography.parse_csv_records(
        read_table(spark, folder, AIRPORT_RECORDS), geography.AIRPORT_CSV_COLUMNS
    )


def read_country_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data folder's raw country CSV records and parse them into fields."""
    return geography.parse_csv_records(
        read_table(spark, folder, COUNTRY_RECORDS), geography.COUNTRY_CSV_COLUMNS
    )


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the airports table from a store, or build it by validating and deduplicating a data folder's records."""
    if (store := Store(spark, folder)).has(AIRPORTS):
        return store.read(AIRPORTS)
    return geography.deduplicate_airports(
        geography.validate_airports(read_airport_fields(spark, folder))
    )


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the countries table from a store, or build it by validating and deduplicating a data folder's records."""
    if (store := Store(spark, folder)).has(COUNTRIES):
        return store.read(COUNTRIES)
    return geography.deduplicate_countries(
        geography.validate_countries(read_country_fields(spark, folder))
    )
