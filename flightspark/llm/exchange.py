"""Shuffle per-word entries of a corpus as packed binary cells, which is much cheaper than one row per entry.

*Entries* are the rows of a uint64 matrix whose first column is the hash key. The hash range is partitioned into
*buckets*, and a *cell* holds the serialized entries of one block for one bucket. Spark shuffles and groups the cells.
Both the map and reduce sides process one block at a time, so a hot key never has to fit in memory.

A block is split into at most `FAN_OUT` cells, so cells do not shrink as the corpus grows. With more buckets than that,
the shuffle takes multiple hops: a cell is first sent to a range of buckets, then merged with others and repartitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, spark_partition_id

from flightspark.llm.arrays import mix64, run_bounds
from flightspark.llm.tasks import (
    MEGABYTE,
    Columns,
    arrow_schema,
    map_batches,
    record_batches,
)

BLOCK_BYTES = 16 * MEGABYTE
ENTRIES_PER_BUCKET = 2**19
FAN_OUT = 2**14
CELLS_SCHEMA = "bucket long, cell binary"

# Computes the hash that determines each entry's bucket, when not partitioning by key.
Partitioner = Callable[[np.ndarray], np.ndarray]
BucketFunction = Callable[[int, Iterator[np.ndarray]], Iterable[Columns]]


def bucket_count(df: DataFrame, num_entries: int) -> int:
    """Return the number of buckets needed for each bucket to fit in memory and for every core to be used."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_entries // ENTRIES_PER_BUCKET,
    )


def stack_entries(*columns: np.ndarray) -> np.ndarray:
    """Stack 64-bit columns into a matrix of entries."""
    return np.stack([column.view(np.uint64) for column in columns], axis=1)


def iter_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate `chunks` into non-empty blocks of about `BLOCK_BYTES`."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            block = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield block
    if buffered_bytes:
        yield np.concatenate(buffer)


def sort_by_key(entries: np.ndarray) -> np.ndarray:
    """Return `entries` sorted by key."""
    return entries.take(np.argsort(entries[:, 0]), axis=0)


def pack(entries: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Serialize `entries` into one cell per range in `bounds` (default: a single cell), in a zero-copy Arrow buffer.

    A cell stores its column count, then the delta-encoded keys and other columns, byte-shuffled to compress better.
    """
    bounds = np.array([0, len(entries)]) if bounds is None else bounds
    num_cols = entries.shape[1]
    offsets = (8 * num_cols * bounds + np.arange(len(bounds))).astype(np.int32)
    buffer = np.full(offsets[-1], num_cols, np.uint8)
    for (row_start, row_end), (byte_start, byte_end) in zip(
        pairwise(bounds.tolist()), pairwise(offsets.tolist())
    ):
        encoded = entries[row_start:row_end].copy()
        encoded[1:, 0] -= entries[row_start : row_end - 1, 0]
        buffer[byte_start + 1 : byte_end].reshape(8 * num_cols, -1)[:] = encoded.view(
            np.uint8
        ).T
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(buffer)],
    )


def unpack(cell: pa.BinaryScalar) -> np.ndarray:
    """Deserialize a cell into its entries."""
    buffer = np.frombuffer(cell.as_buffer(), np.uint8)
    entries = buffer[1:].reshape(8 * int(buffer[0]), -1).T.copy().view(np.uint64)
    entries[:, 0] = np.cumsum(entries[:, 0])
    return entries


def scatter(
    entries: np.ndarray,
    num_buckets: int,
    partitioner: Partitioner | None = None,
    hop: int = 0,
) -> Columns:
    """Partition a block of entries, already sorted by key, into cells. Return columns matching `CELLS_SCHEMA`."""
    stride = _hop_strides(num_buckets)[hop]
    targets = (
        ((partitioner(entries) if partitioner else entries[:, 0]) >> 32)
        * np.uint64(num_buckets)
        >> 32
    ) // stride
    if partitioner:
        order = np.argsort((targets % FAN_OUT).astype(np.uint16), kind="stable")
        entries = entries.take(order, axis=0)
        targets = targets[order]
    bounds = run_bounds(targets)
    return [targets[bounds[:-1]].view(np.int64) * stride, pack(entries, bounds)]


def pack_passthrough(entries: np.ndarray, num_buckets: int) -> Columns:
    """Pack `entries` that need no co-location into one cell, which reaches the reducer under a negative bucket id."""
    return [[-1 - int(mix64(entries[0]).sum()) % num_buckets], pack(entries)]


def gather(
    cells: DataFrame,
    num_buckets: int,
    func: BucketFunction,
    schema: str,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Apply `func` to each bucket's id and blocks of entries. `num_buckets` and `partitioner` are as in `scatter`."""
    return _apply_to_groups(
        _relay_cells(cells, num_buckets, partitioner).groupBy("bucket"), func, schema
    )


def cogroup_buckets(
    lookup_cells: DataFrame,
    cells: DataFrame,
    num_buckets: int,
    func: Callable[[int, np.ndarray | None, Iterator[np.ndarray]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `gather`, but `func` also receives all of the bucket's entries from `lookup_cells`, or None if it has none."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            zip(batch["bucket"].to_pylist(), batch["side"].to_pylist(), batch["cell"])
            for batch in batches
        )
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            lookup_entries = None
            for side, side_rows in groupby(bucket_rows, itemgetter(1)):
                chunks = (unpack(cell) for _, _, cell in side_rows)
                if side == 0:
                    lookup_entries = np.concatenate(list(chunks))
                else:
                    yield from func(bucket, lookup_entries, iter_blocks(chunks))

    lookup_df, streamed_df = (
        _relay_cells(df, num_buckets).withColumn("side", lit(side))
        for side, df in enumerate([lookup_cells, cells])
    )
    return map_batches(
        lookup_df.union(streamed_df)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "side"),
        process_partition,
        schema,
    )


def _hop_strides(num_buckets: int) -> list[int]:
    """Return the number of buckets that a cell covers at each hop."""
    strides = [1]
    while strides[0] * FAN_OUT < num_buckets:
        strides.insert(0, strides[0] * FAN_OUT)
    return strides


def _relay_cells(
    cells: DataFrame, num_buckets: int, partitioner: Partitioner | None = None
) -> DataFrame:
    """Repartition cells until each covers a single bucket.

    Each bucket range is salted by source partition id (`lane`), with as many salt values as the range has buckets.
    """

    def repartition_blocks(
        hop: int, bucket: int, blocks: Iterator[np.ndarray]
    ) -> Iterator[Columns]:
        for block in blocks:
            yield (
                scatter(sort_by_key(block), num_buckets, partitioner, hop)
                if bucket >= 0
                else [[bucket], pack(block)]
            )

    for hop, stride in enumerate(_hop_strides(num_buckets)[:-1], 1):
        salted_groups = cells.withColumn("lane", spark_partition_id() % stride).groupBy(
            "bucket", "lane"
        )
        cells = _apply_to_groups(
            salted_groups, partial(repartition_blocks, hop), CELLS_SCHEMA
        )
    return cells


def _apply_to_groups(
    groups: GroupedData, func: BucketFunction, schema: str
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (unpack(cell) for batch in batches for cell in batch["cell"])
        yield from record_batches(
            func(key[0].as_py(), iter_blocks(chunks)), output_schema
        )

    return groups.applyInArrow(process_group, schema)
