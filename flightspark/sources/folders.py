"""Hadoop file system helpers, and staging of intermediate data in the cluster's shared directory."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class HadoopFolder:
    """Hadoop FileSystem wrapper for the file operations that DataFrame readers and writers lack."""

    spark: SparkSession
    path: str

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        return fs.makeQualified(path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob `pattern`."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob `pattern`, or None if there is no match."""
        statuses = self._glob(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def read_text(self, name: str) -> str:
        """Return the content of a small text file."""
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file. The file must not already exist."""
        temp_path = f"{self.path}/_draft-{uuid4().hex}"
        fs, path = _resolve_hadoop_path(self.spark, temp_path)
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(name, temp_path)

    def publish(self, name: str, temp_path: str) -> None:
        """Rename the completed file or directory at `temp_path` to `name` in this directory. Fails if `name` exists."""
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        if fs.exists(path) or not fs.rename(
            _resolve_hadoop_path(self.spark, temp_path)[1], path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _glob(self, pattern: str):
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        return fs.globStatus(path) or []


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="flightspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the partitions of `df` to shared storage, so that they survive executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` as Parquet to a new `path` with the given writer `options`, and read it back."""
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StagingArea:
    """Temporary directory for the intermediate tables of one job run, deleted on exit.

    Staging truncates lineage like a checkpoint. It also provides size statistics, so Spark can
    broadcast a small batch and avoid shuffling a large stored table.
    The directory is created under `within`, which defaults to the shared directory.
    """

    def __init__(self, spark: SparkSession, within: str | None = None):
        self.spark = spark
        self._own_folder = f"{within or shared_folder(spark)}/scratch-{uuid4().hex}"

    def new_path(self) -> str:
        """Return a new unique path in the staging directory."""
        return f"{self._own_folder}/{uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back. The result is valid until the staging area is closed."""
        return materialize_parquet(df, self.new_path())

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_) -> None:
        fs, path = _resolve_hadoop_path(self.spark, self._own_folder)
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
