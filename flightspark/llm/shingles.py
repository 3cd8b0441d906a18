"""Represent documents as sets of word shingles and find the shingles shared between documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from flightspark.llm import exchange
from flightspark.llm.arrays import GOLDEN_RATIO_64, mix64, run_bounds
from flightspark.llm.tasks import Columns, map_batches, map_batch_slices, slice_batches
from flightspark.llm.texts import WHITESPACE_LOWER_TABLE, Words, hash_with_text_index

# Minimum document frequency of a common shingle. Also caps the entries per shingle that a block sends to its bucket.
COMMON_SHINGLE_THRESHOLD = 32


def summarize_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return the `size` and `digest` of each document's shingle set. Equal sets have the same digest."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        text_indexes, shingles = _distinct_shingles(batch["text"], shingle_size)
        bounds = np.searchsorted(text_indexes, np.arange(len(batch) + 1))
        mixed_hashes = mix64(shingles)
        digest_halves = [
            np.diff(np.cumsum(np.insert(hashes, 0, 0))[bounds])
            for hashes in (mixed_hashes, mix64(mixed_hashes))
        ]
        return [
            batch["doc_id"],
            np.diff(bounds),
            [digest.tobytes() for digest in np.column_stack(digest_halves)],
        ]

    return map_batch_slices(
        docs, summarize_batch, "doc_id long, size long, digest binary"
    )


def find_shared_grams(
    docs: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return `doc_id`, `gram` and `weight` rows for all shingles that occur in more than one document.

    Shingles that occur in exactly the same documents contribute to the same overlaps. Unless they are common, they
    are merged into one gram, weighted by the number of shingles. `total_shingles` is the sum of all shingle set sizes.
    """
    num_buckets = exchange.bucket_count(docs, total_shingles)

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        text_indexes, shingles = _distinct_shingles(batch["text"], shingle_size)
        return exchange.stack_entries(
            shingles, batch["doc_id"].to_numpy()[text_indexes]
        )

    def scatter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in exchange.iter_blocks(map(build_postings, slice_batches(batches))):
            capped_entries, overflow_entries = _split_common_entries(block)
            yield exchange.scatter(capped_entries, num_buckets)
            if len(overflow_entries):
                yield exchange.pack_passthrough(overflow_entries, num_buckets)

    # Sort for a deterministic row order, so that a retried task selects the same overflow entries.
    cells_df = map_batches(
        docs.sortWithinPartitions("doc_id"), scatter_postings, exchange.CELLS_SCHEMA
    )
    grams_df = exchange.gather(
        cells_df, num_buckets, _assign_gram_ids, "gram long, doc_id long"
    )
    return grams_df.groupBy("doc_id", "gram").agg(count("*").alias("weight"))


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles.

    A text with fewer than `shingle_size` words has a single shingle, or none if it has no words.
    """
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    is_complete = words.places >= np.repeat(
        np.minimum(words.counts, shingle_size) - 1, words.counts
    )
    text_indexes = words.owners[is_complete]
    shingles = words.ngrams(shingle_size)[is_complete]
    is_first = ~pd.Index(hash_with_text_index(shingles, text_indexes)).duplicated()
    return text_indexes[is_first], shingles[is_first]


def _split_common_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split entries into the first `COMMON_SHINGLE_THRESHOLD` per shingle and the overflow, both sorted by key."""
    entries = exchange.sort_by_key(entries)
    is_overflow = np.zeros(len(entries), bool)
    is_overflow[COMMON_SHINGLE_THRESHOLD:] = (
        entries[COMMON_SHINGLE_THRESHOLD:, 0] == entries[:-COMMON_SHINGLE_THRESHOLD, 0]
    )
    return entries.compress(~is_overflow, axis=0), entries.compress(is_overflow, axis=0)


def _assign_gram_ids(bucket: int, blocks: Iterator[np.ndarray]) -> Iterator[Columns]:
    """Assign each shared shingle a gram ID: its own hash if it is common, otherwise a hash of its document IDs."""
    buffered_entries = np.empty((0, 2), np.uint64)
    for block in blocks:
        if bucket >= 0:
            buffered_entries, block = _split_common_entries(
                np.concatenate([buffered_entries, block])
            )
        yield list(block.view(np.int64).T)
    shingles, doc_ids = buffered_entries.T
    bounds = run_bounds(shingles)
    doc_counts = np.diff(bounds)
    gram_ids = np.where(
        doc_counts < COMMON_SHINGLE_THRESHOLD,
        np.add.reduceat(mix64(doc_ids + GOLDEN_RATIO_64), bounds[:-1]),
        shingles[bounds[:-1]],
    )
    is_shared = np.repeat(doc_counts > 1, doc_counts)
    yield [
        np.repeat(gram_ids, doc_counts)[is_shared].view(np.int64),
        doc_ids[is_shared].view(np.int64),
    ]
