"""A directory of Parquet tables with atomic multi-table commits.

Spark's overwrite deletes a table before the new one is complete, and cannot span tables. Here every
write goes to a new directory, and a job commits by publishing one small manifest that lists the directories of
each table. A job that stops before committing has no visible effect, so readers never see a partially written
table or an orphaned row. Large tables are partitioned by date or bucketed by a hash of their key, and an
update rewrites only the affected partitions. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from functools import reduce
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_micros, xxhash64

from flightspark.functions.times import DAY, from_micros, utc_date
from flightspark.sources.folders import HadoopFolder
from flightspark.tables import DATE, METRIC_SAMPLES, STORED_TABLES, Table

# Number of partitions in a bucketed table. Changing this requires rewriting those tables in every store.
NUM_BUCKETS = 16


@dataclass(frozen=True)
class TablePart:
    """Parquet files holding either one `partition` of a table, or any partitions not `superseded` by later parts."""

    path: str
    partition: str | None = None
    superseded: list[str] = field(default_factory=list)


class Store:
    """Transactional store for the tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFolder(spark, root).qualified()

    def keeper(self, table: Table) -> Store:
        """Return the store that owns a table. Metric samples use a nested store to avoid write conflicts with jobs."""
        return (
            Store(self.spark, f"{self.root}/gauges")
            if table.name == METRIC_SAMPLES.name
            else self
        )

    def has(self, table: Table) -> bool:
        """Return whether the table has been committed."""
        return Transaction(self.keeper(table)).has(table)

    def read(
        self, table: Table | str, filters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Read the committed rows of a table; the result is empty if it was never written.

        `filters` maps columns to the values they must equal. The values are literals, never interpreted as SQL.
        """
        if isinstance(table, str):
            if table not in STORED_TABLES:
                raise ValueError(
                    f"unknown table {table!r}; expected one of {sorted(STORED_TABLES)}"
                )
            table = STORED_TABLES[table]
        filters = filters or {}
        day = filters.get(table.dated_by)
        df = Transaction(self.keeper(table)).read(
            table, days=[day] if type(day) is date else None
        )
        for column, value in filters.items():
            df = df.filter(col(column).eqNullSafe(lit(value)))
        return df

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted writes, excluding those of a job still running.

        The store never deletes them itself: a long-running read, or a store cloned from this one, may still need them.
        """
        return (
            Transaction(self).unused_folders()
            + Transaction(self.keeper(METRIC_SAMPLES)).unused_folders()
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction, and commit its writes atomically if the block exits without an error."""
        txn = Transaction(self)
        yield txn
        txn.publish()


class Transaction:
    """The latest committed snapshot of a store, plus this transaction's pending writes.

    `marks` holds small metadata values, such as a stream's last batch ID, that are committed with the tables.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self._root = store.root
        self._manifests = HadoopFolder(store.spark, f"{store.root}/_manifests")
        latest = self._manifests.last_name("*.json")
        self._version = int(latest.removesuffix(".json")) if latest else 0
        self._published = (
            self._manifests.read_text(latest)
            if latest
            else json.dumps({"tables": {}, "marks": {}})
        )
        manifest = json.loads(self._published)
        self._parts = {
            name: [TablePart(*part.values()) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        self.marks: dict[str, Any] = manifest["marks"]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._parts

    def edition(self, table: Table) -> str:
        """Return a fingerprint that changes with every write to the table, for detecting stale derived data."""
        return sha256(repr(self._parts.get(table.name)).encode()).hexdigest()

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read a table, optionally only the given `days` or from `since` on. Later writes do not affect the result."""
        parts = self._parts.get(table.name, [])
        if since is not None:
            parts = [
                part
                for part in parts
                if part.partition is None or part.partition >= str(since)
            ]
        df = self._scan(table, parts, days)
        return df if since is None else df.filter(_partition_expr(table) >= since)

    def days(self, table: Table) -> set[date]:
        """Return the partition dates of a date-partitioned table. Uses only metadata, so attached files are ignored."""
        return {
            date.fromisoformat(part.partition)
            for part in self._parts.get(table.name, [])
            if part.partition
        }

    def read_buckets(self, table: Table, buckets: Collection[int]) -> DataFrame:
        """Read the given `buckets` of a bucketed table."""
        return self._scan(table, self._parts.get(table.name, []), buckets)

    def size(self, table: Table) -> int:
        """Return a table's row count. It is computed on first use and then updated incrementally by every write."""
        if _row_count_key(table) not in self.marks:
            self.marks[_row_count_key(table)] = self.read(table).count()
        return self.marks[_row_count_key(table)]

    def read_around(
        self, table: Table, timestamps_df: DataFrame, margin: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read the rows whose `dated_by` timestamp may be within `margin` of a value in one-column `timestamps_df`."""
        (ts_col,) = timestamps_df.columns
        bounds_df = timestamps_df.groupBy(utc_date(ts_col)).agg(
            unix_micros(F.min(ts_col)), unix_micros(F.max(ts_col))
        )
        ranges = [
            (from_micros(min_ts) - margin, from_micros(max_ts) + margin)
            for _, min_ts, max_ts in bounds_df.collect()
        ]
        if not ranges:
            return self.read(table, days=[])
        days = {
            min(start + n * DAY, end).date()
            for start, end in ranges
            for n in range((end - start).days + 2)
        }
        return self.read(table, days).filter(
            col(table.dated_by).between(min(ranges)[0], max(ranges)[1])
        )

    def unseen(self, table: Table, df: DataFrame, keys: list[str]) -> DataFrame:
        """Anti-join `df` against the table on `keys`. Duplicates share a timestamp, so only that time range is read."""
        if not self.has(table):
            return df
        existing_df = (
            self.read_around(table, df.select(table.dated_by))
            if table.dated_by
            else self.read(table)
        )
        return df.join(existing_df.select(*keys), keys, "left_anti")

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a table without copying. They are only read, and must remain in place."""
        self._parts[table.name] = [
            TablePart(HadoopFolder(self.spark, path).qualified())
        ]
        self.marks.pop(_row_count_key(table), None)

    def share(self, table: Table, source: Store) -> None:
        """Shallow-clone a table from another store. Later writes to either table do not affect the other."""
        self._parts[table.name] = Transaction(source)._parts[table.name]
        self.marks.pop(_row_count_key(table), None)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table, and return the appended rows as read back from storage."""
        new_parts = self._write(table, df)
        self._parts[table.name] = self._parts.get(table.name, []) + new_parts
        return self._scan(table, new_parts)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._parts[table.name] = self._write(
            table, df, instead_of=self.marks.get(_row_count_key(table), 0)
        )

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._parts[table.name] = []
        if _row_count_key(table) in self.marks:
            self.marks[_row_count_key(table)] = 0

    def replace_days(self, table: Table, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the partitions for `days` with `df`; other partitions are not rewritten."""
        self._replace_partitions(table, days, df)

    def replace_buckets(
        self, table: Table, buckets: Collection[int], df: DataFrame
    ) -> None:
        """Overwrite the given `buckets` with the rows of `df` that hash to them; other buckets are not rewritten."""
        self._replace_partitions(
            table, buckets, df.filter(_partition_filter(table, buckets))
        )

    def unused_folders(self) -> list[str]:
        """List the directories written for this version or an earlier one that no table references."""
        unused_paths = []
        for table, parts in self._parts.items():
            referenced_paths = {
                part.path.rpartition("/")[0] if part.partition else part.path
                for part in parts
            }
            for name in HadoopFolder(self.spark, f"{self._root}/{table}").names(
                "[0-9]*-*"
            ):
                path = f"{self._root}/{table}/{name}"
                version = int(name.split("-")[0])
                if version <= self._version and path not in referenced_paths:
                    unused_paths.append(path)
        return unused_paths

    def publish(self) -> None:
        """Commit the pending writes. Fails if another job has committed since this transaction began."""
        tables = {
            name: [asdict(part) for part in parts]
            for name, parts in self._parts.items()
        }
        manifest = json.dumps({"tables": tables, "marks": self.marks})
        if manifest != self._published:
            self._manifests.publish_text(f"{self._version + 1:012d}.json", manifest)

    def _replace_partitions(
        self, table: Table, partitions: Collection[date | int], df: DataFrame
    ) -> None:
        if not partitions:
            return
        parts = self._parts.get(table.name, [])
        replaced_partitions = set(map(str, partitions))
        retained_parts = [
            (
                part
                if part.partition
                else replace(
                    part, superseded=sorted(replaced_partitions.union(part.superseded))
                )
            )
            for part in parts
            if part.partition not in replaced_partitions
        ]
        retained_parts = [
            part
            for part in retained_parts
            if not table.hashed_by or len(part.superseded) < NUM_BUCKETS
        ]
        removed_count = (
            self._scan(table, parts, partitions).count()
            if _row_count_key(table) in self.marks
            else 0
        )
        self._parts[table.name] = retained_parts + self._write(
            table, df, instead_of=removed_count
        )

    def _write(
        self, table: Table, df: DataFrame, instead_of: int = 0
    ) -> list[TablePart]:
        """Write `df`, which replaces `instead_of` existing rows. A tracked row count is updated in the same pass."""
        df = df.select(*table.columns)
        table.check(df)
        path = f"{self._root}/{table.name}/{self._version + 1:012d}-{uuid4().hex[:12]}"
        partition_col = (
            "day" if table.dated_by else "bucket" if table.hashed_by else None
        )
        if partition_col:
            # Rebalancing coalesces small partitions into few tasks and splits a skewed one across many.
            df = df.withColumn(partition_col, _partition_expr(table)).hint(
                "rebalance", partition_col
            )
        # Observe after the last shuffle so that retried tasks are not double-counted.
        observation = Observation() if _row_count_key(table) in self.marks else None
        df = df.observe(observation, count("*").alias("rows")) if observation else df
        if partition_col:
            df.sortWithinPartitions(partition_col, *table.sorted_by).write.partitionBy(
                partition_col
            ).parquet(path)
            parts = [
                TablePart(f"{path}/{name}", name.split("=")[1])
                for name in HadoopFolder(self.spark, path).names("*=*")
            ]
        else:
            df.write.parquet(path)
            parts = [TablePart(path)]
        if observation:
            self.marks[_row_count_key(table)] += observation.get["rows"] - instead_of
        return parts

    def _scan(
        self,
        table: Table,
        parts: list[TablePart],
        partitions: Collection[date | int] | None = None,
    ) -> DataFrame:
        if partitions is not None:
            matching_parts = [
                part
                for part in parts
                if part.partition in (None, *map(str, partitions))
            ]
            return self._scan(table, matching_parts).filter(
                _partition_filter(table, partitions)
            )
        reader = self.spark.read.schema(table.schema)
        scans = [
            reader.parquet(part.path).filter(~_partition_filter(table, part.superseded))
            for part in parts
            if part.superseded
        ]
        if unfiltered_paths := [part.path for part in parts if not part.superseded]:
            scans.append(reader.parquet(*unfiltered_paths))
        return reduce(DataFrame.unionByName, scans) if scans else table.rows(self.spark)


def collect_days(table: Table, *dfs: DataFrame) -> list[date]:
    """Collect the partition dates of `table` for the rows in `dfs`. The result is small: at most one entry per day."""
    return _collect_partitions(table, dfs)


def collect_buckets(table: Table, *dfs: DataFrame) -> list[int]:
    """Collect the buckets of a bucketed `table` that the rows in `dfs` hash to."""
    return _collect_partitions(table, dfs)


def _collect_partitions(table: Table, dfs: Collection[DataFrame]) -> list:
    partitions_df = reduce(
        DataFrame.union, (df.select(_partition_expr(table)) for df in dfs)
    )
    return sorted(partition for (partition,) in partitions_df.distinct().collect())


def _partition_expr(table: Table) -> Column:
    if table.hashed_by:
        return pmod(xxhash64(table.hashed_by), lit(NUM_BUCKETS))
    return (
        col(table.dated_by)
        if table.schema[table.dated_by].dataType == DATE
        else utc_date(table.dated_by)
    )


def _partition_filter(table: Table, partitions: Collection[date | int | str]) -> Column:
    data_type = "long" if table.hashed_by else "date"
    return _partition_expr(table).isin(
        [lit(str(partition)).cast(data_type) for partition in partitions]
    )


def _row_count_key(table: Table) -> str:
    return f"{table.name}.rows"
