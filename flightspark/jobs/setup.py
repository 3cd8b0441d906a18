"""Initialize a tracking store and load its airport and country tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_json

from flightspark.operators.rows import union_by_name
from flightspark.session import side_jobs
from flightspark.sources import geography
from flightspark.sources.dumps import read_dump
from flightspark.sources.files import table_path
from flightspark.sources.folders import HadoopFolder
from flightspark.sources.store import Store
from flightspark.tables import (
    AIRPORTS,
    COUNTRIES,
    LONG,
    STRING,
    TRACKING_TABLES,
    Table,
    record,
)

REJECTED_RECORDS = Table(
    "rejected_records",
    record(table_name=STRING, record_no=LONG, reject_reason=STRING, fields=STRING),
)


def initialize_store(
    store: Store,
    source_dir: str,
    tables: Iterable[Table] = TRACKING_TABLES,
    copy: bool = True,
) -> None:
    """Create any missing `tables` from a data directory or another store, raising on a schema mismatch.

    If `copy` is true, rows are copied into the store and partitioned by day. Otherwise the store reads the
    source files in place and writes only changes, which is useful for tables that are too large to copy.
    """
    source = Store(store.spark, source_dir)
    with store.transaction() as txn, side_jobs(store.spark) as submit:
        for table in tables:
            if txn.has(table):
                continue
            if source.has(table):
                txn.share(table, source)
            else:
                table.check(store.spark.read.parquet(table_path(source_dir, table)))
                txn.attach(table, table_path(source_dir, table))
            if copy:
                submit(txn.replace, table, txn.read(table))


def import_dumps(store: Store, dump_dir: str) -> None:
    """Create any missing tracking tables from database dumps named `<table>.csv` or `<table>`.

    Each dump is a file, or a directory of files parsed in parallel. A table must not have a dump under both names.
    """
    with store.transaction() as txn:
        for table in TRACKING_TABLES:
            if not txn.has(table):
                names = HadoopFolder(store.spark, dump_dir).names(
                    f"{{{table.name},{table.name}.csv}}"
                ) or [f"{table.name}.csv"]
                if len(names) > 1:
                    raise ValueError(f"{dump_dir} has two dumps of {table.name}")
                txn.replace(
                    table, read_dump(store.spark, f"{dump_dir}/{names[0]}", table)
                )


def describe_store(store: Store) -> DataFrame:
    """Return row and distinct callsign counts for each tracking table, grouped by flight date where available."""
    counts = (
        count("*").alias("row_count"),
        count_distinct("callsign").alias("callsigns"),
    )
    table_stats = (
        store.read(table)
        .groupBy([table.dated_by] if table.dated_by else [])
        .agg(lit(table.name).alias("table_name"), *counts)
        for table in TRACKING_TABLES
    )
    return union_by_name(*table_stats).select(
        "table_name", "flight_date", "row_count", "callsigns"
    )


def load_airports(store: Store, raw_df: DataFrame) -> None:
    """Insert airports whose code is not already stored, and quarantine rejected records."""
    validated_df = geography.validate_airports(raw_df)
    _insert_if_absent(
        store, AIRPORTS, geography.deduplicate_airports(validated_df), validated_df
    )


def load_countries(store: Store, raw_df: DataFrame) -> None:
    """Insert countries whose name is not already stored, and quarantine rejected records."""
    validated_df = geography.validate_countries(raw_df)
    _insert_if_absent(
        store, COUNTRIES, geography.deduplicate_countries(validated_df), validated_df
    )


def _insert_if_absent(
    store: Store, table: Table, deduplicated_df: DataFrame, validated_df: DataFrame
) -> None:
    fields_json = to_json(
        struct(*validated_df.drop("record_no", "reject_reason").columns)
    )
    rejected_df = validated_df.filter(col("reject_reason").isNotNull()).select(
        lit(table.name).alias("table_name"),
        "record_no",
        "reject_reason",
        fields_json.alias("fields"),
    )
    with store.transaction() as txn:
        txn.append(table, txn.unseen(table, deduplicated_df, table.columns[:1]))
        txn.append(
            REJECTED_RECORDS,
            txn.unseen(REJECTED_RECORDS, rejected_df, rejected_df.columns),
        )
