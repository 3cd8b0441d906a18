"""Shard files written directly by Spark tasks and committed through staging files and a manifest.

Each task attempt writes uniquely named staging files and reports them as rows. Spark keeps the output of only
one attempt per task, so only that attempt's files are renamed to their final names. The manifest is published last,
and readers only read files listed in it. Executor loss and speculative execution cannot drop or duplicate data.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from flightspark.llm.corpus import Workspace
from flightspark.llm.tasks import Columns, map_batches
from flightspark.sources.folders import HadoopFolder

MANIFEST = "manifest"


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow filesystem and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads. Local files are memory-mapped."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)


def create_staging_file(staging_dir: str) -> tuple[str, pa.NativeFile]:
    """Create a file in `staging_dir` that is unique to this task attempt and return its name and output stream."""
    filesystem, path = resolve_location(staging_dir)
    filesystem.create_dir(path)
    name = uuid4().hex
    return name, filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**16
    )


def write_shards(
    spark: SparkSession,
    folder: str,
    write_files: Callable[[str], DataFrame],
    enrich_manifest: Callable[[DataFrame], DataFrame] = lambda files_df: files_df,
) -> DataFrame:
    """Write and commit shards to `folder`, which must not have a manifest yet, and return the manifest.

    `write_files` receives the staging directory to pass to `create_staging_file` and returns one row per file:
    its staging name (`draft`), its final name (`file`) and any other manifest columns. `enrich_manifest` adds
    metadata that depends on other files to those rows.
    """
    target = HadoopFolder(spark, folder)
    if target.names(MANIFEST):
        raise FileExistsError(f"{folder} has already been written")
    location = target.qualified()
    with Workspace(spark, within=location) as workspace:
        staging_dir = workspace.new_path()
        manifest_path = workspace.new_path()
        staged_files_df = enrich_manifest(workspace.stage(write_files(staging_dir)))

        def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            (filesystem, src_dir), (_, dst_dir) = resolve_location(
                staging_dir
            ), resolve_location(location)
            for batch in batches:
                for staging_name, final_name in zip(
                    batch["draft"].to_pylist(), batch["file"].to_pylist()
                ):
                    src_info, dst_info = filesystem.get_file_info(
                        [f"{src_dir}/{staging_name}", f"{dst_dir}/{final_name}"]
                    )
                    renamed_by_earlier_attempt = (
                        dst_info.is_file and not src_info.is_file
                    )
                    if not renamed_by_earlier_attempt:
                        filesystem.move(src_info.path, dst_info.path)
                yield batch.columns

        map_batches(staged_files_df, commit_files, staged_files_df.schema.toDDL()).drop(
            "draft"
        ).write.parquet(manifest_path)
        target.publish(MANIFEST, manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of `folder`, which has one row per committed file."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_shards(
    spark: SparkSession,
    folder: str,
    read_file: Callable[[pa.NativeFile, dict], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `read_file` to each committed file in `folder` and its manifest row, using roughly one task per file."""
    manifest_df = read_manifest(spark, folder)
    location = HadoopFolder(spark, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{location}/{entry['file']}") as source:
                if source.size() != entry["bytes"]:
                    raise ValueError(
                        f"{entry['file']} has {source.size()} bytes; {entry['bytes']} were written"
                    )
                yield from read_file(source, entry)

    return map_batches(
        manifest_df.repartitionByRange(max(1, manifest_df.count()), "file"),
        read_partition,
        schema,
    )
