"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batch slices."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightspark.llm.arrays import run_bounds
from flightspark.sources.folders import HadoopFolder, new_temp_path

MEGABYTE = 2**20
# Arrays built from this much text fit in the CPU cache, which doubles the speed of most word-level operations.
SMALL_SLICE_BYTES = MEGABYTE // 4

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per Spark application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    folder = HadoopFolder(spark, new_temp_path(spark, "library"))
    folder.publish_bytes(f"{package_dir.name}-tasks.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified()}/{package_dir.name}-tasks.zip")
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Return memory freed by Arrow and NumPy to the OS on entry and exit.

    Both allocators otherwise retain freed memory, and Python workers are reused across tasks. In a multi-stage job,
    every worker would keep holding each allocator's peak usage, even while idle.
    """
    _release_memory()
    try:
        yield
    finally:
        _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each of the lazily computed `results` as a record batch, releasing unused memory after the last one."""
    with releasing_memory():
        yield from (
            pa.record_batch(list(columns), schema=schema) for columns in results
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the record batches of each partition. It must yield lists of columns in `schema` order."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from record_batches(func(batches), output_schema)

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SMALL_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty slices with at most `slice_bytes` of `text`, excluding each slice's first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_bounds(cumulative_bytes // slice_bytes)):
            yield batch.slice(start, end - start)


def map_batch_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SMALL_SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `docs` produced by `slice_batches`."""
    return map_batches(
        docs, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )
