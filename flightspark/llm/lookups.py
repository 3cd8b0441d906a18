"""Join each document's keys to a lookup table of any size and sum the matched values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from flightspark.llm import exchange
from flightspark.llm.arrays import mix64
from flightspark.llm.corpus import materialize_result
from flightspark.llm.tasks import MEGABYTE, Columns, map_batches, slice_batches

HEAD_KEYS = 500_000
HEAD_KEY_BYTES = 64
FILTER_WORDS = 2**21
# Documents are processed in this many sequential waves, so only one wave's keys are on disk at a time.
WAVES = 2

_BIT_SHIFTS = (46, 52, 58)


class ExtractedKeys(NamedTuple):
    """Key occurrences in a batch of texts, with their text indices (`owners`) and per-text metrics (`measures`)."""

    owners: np.ndarray
    keys: pa.Array
    measures: Sequence[np.ndarray]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes, used to skip lookups for most keys that are absent from a table.

    It has no false negatives. Its size is capped at `FILTER_WORDS` words; more keys only raise the false positive rate.
    """

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter from a materialized DataFrame with a single column of hashes."""
        keys = keys.toDF("key")
        words = np.zeros(
            min(1 << (keys.count() // 2).bit_length(), FILTER_WORDS), np.int64
        )
        positions = (
            shiftright("key", shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
        )
        first, second, third = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        mask = first.bitwiseOR(second).bitwiseOR(third)
        indices, word_masks = (
            keys.groupBy(col("key").bitwiseAND(len(words) - 1))
            .agg(bit_or(mask))
            .toArrow()
            .columns
        )
        words[indices.to_numpy()] = word_masks.to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        mask = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return self.words[keys & (len(self.words) - 1)] & mask == mask


def sum_over_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], ExtractedKeys],
    metric_cols: Sequence[str],
    table: DataFrame,
    max_hot_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Return each document's `metric_cols` and the sum of each value column of `table` over the document's keys.

    Document ids must be unique. `table` must be materialized, with a unique `key`, its usage count `uses`, and numeric
    value columns. Unmatched keys contribute zero.

    Documents are pre-aggregated to key frequencies. Up to `max_hot_keys` of the most frequent keys are broadcast and
    joined map-side, so hot keys are never shuffled; the remaining keys go through a shuffle join.
    The result does not depend on `max_hot_keys`.
    """
    value_cols = [name for name in table.columns if name not in ("key", "uses")]
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(
        _select_hot_keys(table, max_hot_keys).drop("uses").toArrow()
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hot_index = pd.Index(hot_broadcast.value["key"].to_numpy())
        # Keys missing from the broadcast table get index -1, which selects the appended zero.
        hot_values = [
            np.append(hot_broadcast.value[name].to_numpy(), 0.0) for name in value_cols
        ]
        for batch in slice_batches(batches, 2 * MEGABYTE):
            extracted = extract_keys(batch["text"])
            encoded = extracted.keys.dictionary_encode()
            pairs, frequency = np.unique(
                extracted.owners << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            doc_idx, key_idx = pairs >> 32, pairs & 0xFFFFFFFF
            hot_rows = hot_index.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )[key_idx]
            sums = [
                np.bincount(doc_idx, column[hot_rows] * frequency, len(batch))
                for column in hot_values
            ]
            partial_sums = (
                np.column_stack([*extracted.measures, *sums]).astype(float).tolist()
            )
            yield [
                batch["doc_id"],
                batch["doc_id"],
                np.zeros(len(batch), np.int64),
                partial_sums,
            ]
            misses = np.flatnonzero(hot_rows < 0)
            probe_ids = batch["doc_id"].take(doc_idx[misses])
            probe_keys = encoded.dictionary.take(key_idx[misses])
            yield [probe_ids, probe_keys, frequency[misses], pa.nulls(len(misses))]

    # Map-side results pass through the join as one row per document, with frequency 0 and the document id as the
    # join key to avoid skew.
    key_type = table.schema["key"].dataType.simpleString()
    probes = map_batches(
        docs,
        pre_aggregate,
        f"doc_id long, key {key_type}, frequency long, settled array<double>",
    )
    totals = {
        name: F.sum(col("settled")[index])
        for index, name in enumerate([*metric_cols, *value_cols])
    }
    for name in value_cols:
        totals[name] += zeroifnull(F.sum(col("frequency") * col(name)))
    joined = probes.join(table, "key", "left")
    return joined.groupBy("doc_id").agg(
        *(total.alias(name) for name, total in totals.items())
    )


def sum_over_hashes(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], ExtractedKeys],
    metric_cols: Sequence[str],
    table: DataFrame,
    max_hot_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Like `sum_over_keys`, but for high-cardinality 64-bit hash keys, where most lookups miss the broadcast table.

    Misses are shuffled in packed cells (see `exchange`) and joined to the rest of the table. Their per-document sums
    are shuffled back the same way.
    """
    value_cols = [name for name in table.columns if name not in ("key", "uses")]
    is_hot = is_most_frequent(table, max_hot_keys)
    columns = ["key", *(col(name).cast("double") for name in value_cols)]
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(
        _to_entries(table.where(is_hot).select(*columns).toArrow())
    )
    num_buckets = exchange.bucket_count(docs, table.count())

    def scatter_table(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in exchange.iter_blocks(map(_to_entries, batches)):
            yield exchange.scatter(exchange.sort_by_key(block), num_buckets)

    # A partial sum is an entry of document id, metrics and values. Those from the broadcast table bypass the join.
    def scatter_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hot_table = _LookupTable(hot_broadcast.value)
        partial_sums = []

        def probe_hot_table(batch: pa.RecordBatch) -> np.ndarray:
            extracted = extract_keys(batch["text"])
            ids = batch["doc_id"].to_numpy()
            sums, misses = hot_table.add_up(
                extracted.keys.to_numpy(), extracted.owners, len(batch)
            )
            partial_sums.append(
                exchange.stack_entries(
                    ids, *(metric.astype(float) for metric in extracted.measures), *sums
                )
            )
            return exchange.stack_entries(
                extracted.keys.to_numpy()[misses], ids[extracted.owners[misses]]
            )

        for block in exchange.iter_blocks(map(probe_hot_table, slice_batches(batches))):
            yield exchange.scatter(exchange.sort_by_key(block), num_buckets)
            yield exchange.pack_passthrough(np.concatenate(partial_sums), num_buckets)
            partial_sums.clear()
        if partial_sums:
            yield exchange.pack_passthrough(np.concatenate(partial_sums), num_buckets)

    def join_bucket(
        bucket: int, table_entries: np.ndarray | None, blocks: Iterator[np.ndarray]
    ) -> Iterator[Columns]:
        cold_table = None if table_entries is None else _LookupTable(table_entries)

        def probe_cold_table(block: np.ndarray) -> np.ndarray:
            doc_idx, ids = pd.factorize(block[:, 1])
            sums, _ = cold_table.add_up(block[:, 0], doc_idx, len(ids))
            return exchange.stack_entries(
                ids, *np.zeros((len(metric_cols), len(ids))), *sums
            )

        for sums in (
            blocks
            if bucket < 0
            else map(probe_cold_table, blocks if cold_table else ())
        ):
            yield exchange.scatter(
                exchange.sort_by_key(sums), num_buckets, _partition_by_document
            )

    def sum_by_document(_: int, blocks: Iterator[np.ndarray]) -> Iterator[Columns]:
        for block in blocks:
            doc_idx, ids = pd.factorize(block[:, 0].view(np.int64))
            yield [
                ids,
                *(
                    np.bincount(doc_idx, column)
                    for column in block[:, 1:].view(float).T
                ),
            ]

    table_cells = map_batches(
        table.where(~is_hot).select(*columns), scatter_table, exchange.CELLS_SCHEMA
    )
    schema = ", ".join(
        ["doc_id long", *(f"{name} double" for name in (*metric_cols, *value_cols))]
    )

    def run_wave(wave: int) -> DataFrame:
        probe_cells = map_batches(
            docs.where(pmod(xxhash64("doc_id"), lit(WAVES)) == wave),
            scatter_probes,
            exchange.CELLS_SCHEMA,
        )
        sum_cells = exchange.cogroup_buckets(
            table_cells, probe_cells, num_buckets, join_bucket, exchange.CELLS_SCHEMA
        )
        sums = exchange.gather(
            sum_cells, num_buckets, sum_by_document, schema, _partition_by_document
        ).groupBy("doc_id")
        return materialize_result(
            sums.agg(
                *(F.sum(name).alias(name) for name in (*metric_cols, *value_cols))
            ),
            "sums",
        )

    return reduce(DataFrame.union, map(run_wave, range(WAVES)))


class _LookupTable:
    """An in-memory index over entries that hold a unique key followed by the bit patterns of its float values."""

    def __init__(self, entries: np.ndarray):
        self._keys = pd.Index(entries[:, 0])
        # Missing keys get index -1, which selects the appended zeros.
        self._values = [
            np.append(column, 0.0) for column in entries[:, 1:].view(float).T
        ]

    def add_up(
        self, keys: np.ndarray, doc_idx: np.ndarray, size: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each value column's sums over `keys` for `size` documents, and the indices of unmatched keys."""
        rows = self._keys.get_indexer(keys.view(np.uint64))
        return [
            np.bincount(doc_idx, column[rows], size) for column in self._values
        ], np.flatnonzero(rows < 0)


def _partition_by_document(sums: np.ndarray) -> np.ndarray:
    return mix64(sums[:, 0])


def _to_entries(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return exchange.stack_entries(*(column.to_numpy() for column in rows.columns))


def _select_hot_keys(table: DataFrame, size: int) -> DataFrame:
    return table.where(
        is_most_frequent(table, size)
        & (octet_length(col("key").cast("string")) <= HEAD_KEY_BYTES)
    )


def is_most_frequent(table: DataFrame, size: int) -> Column:
    """Return a predicate matching at most `size` rows with the highest `uses`, from a histogram of up to 512 bins."""
    log_bin = floor(8 * log2("uses"))
    cutoff = -1
    for current_bin, num_keys in sorted(
        table.groupBy(log_bin).count().collect(), reverse=True
    ):
        size -= num_keys
        if size < 0:
            cutoff = current_bin
            break
    return log_bin > cutoff
