"""Batch and streaming Parquet readers with explicit schemas."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightspark.functions.times import DAY
from flightspark.sources.folders import HadoopFolder
from flightspark.sources.store import Store
from flightspark.tables import Table

# Matches files at the table root. They are outside any day partition, so they are always read.
_UNPARTITIONED_GLOB = "[^_.]*.parquet"


def table_path(folder: str, table: Table) -> str:
    """Return the path of `table` in a data folder: `<name>.parquet`, either a file or a folder of files."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `table` with its declared schema from the store at `folder`, falling back to plain Parquet files."""
    if (store := Store(spark, folder)).has(table):
        return store.read(table)
    return (
        spark.read.schema(table.schema)
        .parquet(table_path(folder, table))
        .select(*table.columns)
    )


def read_landing_days(
    spark: SparkSession, folder: str, table: Table, days: Collection[date]
) -> DataFrame:
    """Read the partitions of `table` that cover the polls on the given UTC `days`. May include additional rows.

    Files may land in partitions such as `day=2026-03-15` under the table path, named for the poll date or the next day.
    Other partitions are never listed, so the cost per poll does not grow with the table's history.
    """
    return _read_day_partitions(
        spark,
        folder,
        table,
        {f"day={day + offset * DAY}" for day in days for offset in (0, 1)},
    )


def read_landing_since(
    spark: SparkSession, folder: str, table: Table, since: date | None
) -> DataFrame:
    """Read `table` like `read_table`, pruning day partitions before `since` if it is set."""
    return (
        read_table(spark, folder, table)
        if since is None
        else _read_day_partitions(spark, folder, table, _build_day_globs_since(since))
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int | None = None,
    since: date | None = None,
) -> DataFrame:
    """Stream the files of `table` from a data folder, oldest first, using its declared schema.

    Every trigger lists all source files; `since` excludes earlier day partitions from that listing.
    It can change between restarts because the checkpoint tracks each file by its path.
    """
    if not HadoopFolder(spark, folder).names(f"{table.name}.parquet"):
        raise FileNotFoundError(f"nothing to follow at {table_path(folder, table)}")
    # Landing day folders must not add a column, so partition discovery is only enabled for tables with `dated_by`.
    reader = spark.readStream.schema(table.schema).option(
        "recursiveFileLookup", table.dated_by is None
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if since is not None and _is_partitioned_by_day(spark, folder, table):
        source_globs = ",".join([_UNPARTITIONED_GLOB, *_build_day_globs_since(since)])
        return reader.parquet(
            f"{table_path(folder, table)}/{{{source_globs}}}", recursiveFileLookup=True
        )
    # A stream's path must be a folder or a glob. The braces make it a glob, so a single file works too.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table.name}}}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `table` and apply `ensure_parallelism`, using its first column as the partition key."""
    return ensure_parallelism(read_table(spark, folder, table), table.columns[0])


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Ensure a file scan has enough partitions for expensive per-row work, such as parsing.

    Text compresses well, so a few input splits can hold a lot of data. If there are fewer splits than
    cores, repartition by `partition_key`; otherwise return `df` unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(df, partition_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def repartition_across_cores(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition `df` by `partition_key` into one partition per core.

    Files land in time order, so a time range is concentrated in a few splits regardless of the scan's size.
    """
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, partition_key
    )


def _is_partitioned_by_day(spark: SparkSession, folder: str, table: Table) -> bool:
    return HadoopFolder(spark, table_path(folder, table)).last_name("day=*") is not None


def _read_day_partitions(
    spark: SparkSession, folder: str, table: Table, patterns: Collection[str]
) -> DataFrame:
    if not _is_partitioned_by_day(spark, folder, table):
        return read_table(spark, folder, table)
    table_folder = HadoopFolder(spark, table_path(folder, table))
    paths = [
        f"{table_folder.path}/{pattern}"
        for pattern in sorted({_UNPARTITIONED_GLOB, *patterns})
        if table_folder.last_name(pattern)
    ]
    return (
        spark.read.schema(table.schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else table.rows(spark)
    )


def _build_day_globs_since(since: date) -> list[str]:
    """Build globs for day partitions on or after `since`. A later date is greater at the first differing digit."""
    partition_name = f"day={since}"
    return [
        partition_name,
        *(
            f"{partition_name[:i]}[{int(char) + 1}-9]*"
            for i, char in enumerate(partition_name)
            if "0" <= char < "9"
        ),
    ]
