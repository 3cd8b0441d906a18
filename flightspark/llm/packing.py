"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
)

from flightspark.llm.arrays import lengths_to_bounds, owners, places
from flightspark.llm.bins import BinPattern, plan_bins
from flightspark.llm.corpus import Workspace, documents
from flightspark.llm.tasks import Columns, map_batches, slice_batches
from flightspark.llm.tokens import SLICE_BYTES, Encoder
from flightspark.operators.ordering import number_rows

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize `docs`, split them into pieces and assign each piece a `sequence_id` and an `offset` in that sequence.

    See `split_into_pieces` for the other columns and `place_pieces` for the algorithm. Every row is packed, including
    duplicates and rows with a null id. A null or empty text yields one piece containing only `end_id`.
    A very long text is tokenized whole before it is split, which takes a few dozen times its size in memory.
    """
    return place_pieces(
        split_into_pieces(docs, tokenizer, end_id, capacity, with_ids), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Split each document's token ids, terminated by `end_id`, into pieces. All but the first have `capacity` ids.

    Each piece has its `doc_id`, its index `piece`, its `start` offset in the document's token ids, its `length`, the
    checksum `ids_crc32` of its ids as little-endian uint32 values and, if `with_ids` is set, the `ids`.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(tokenizer, end_id)
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, doc_bounds = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(doc_bounds) // capacity)
            doc_idx = owners(lengths_to_bounds(piece_counts))
            piece_idx = places(lengths_to_bounds(piece_counts))
            piece_bounds = np.append(
                0,
                doc_bounds[doc_idx + 1]
                - capacity * (piece_counts[doc_idx] - 1 - piece_idx),
            )
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(piece_bounds)
            ]
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                piece_bounds[:-1] - doc_bounds[doc_idx],
                np.diff(piece_bounds),
                checksums,
            ]
            yield (
                [*columns, pa.ListArray.from_arrays(piece_bounds, ids)]
                if with_ids
                else columns
            )

    return map_batches(
        documents(docs),
        tokenize_and_split,
        f"{PIECES_SCHEMA}, ids array<int>" if with_ids else PIECES_SCHEMA,
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, a `piece` and a `length` from 1 to `capacity`.

    Pieces of equal length are interchangeable, so bin packing is planned for the whole corpus from its length histogram
    (`bins.plan_bins`), which has at most `capacity` rows. Pieces are numbered by length with a range-partitioned sort,
    which spreads a skewed length across many tasks, and each is joined to the planned slot with the same number.
    """
    with Workspace(pieces.sparkSession) as workspace:
        pieces = workspace.stage(pieces.drop("sequence_id", "offset"))
        histogram = dict(pieces.groupBy("length").count().collect())
        rows = pieces.select(struct("*").alias("row"))
        numbered = number_rows(
            rows, ["row.length", "row.doc_id", "row.piece"], "number", start=0
        )
    slots = _build_slots(pieces.sparkSession, plan_bins(histogram, capacity))
    slot_idx = col("number") - col("first_number")
    join_condition = (
        (col("row.length") == col("length"))
        & (slot_idx >= 0)
        & (slot_idx < col("bins") * col("copies"))
    )
    return numbered.join(broadcast(slots), join_condition).select(
        "row.*",
        (col("first_sequence") + call_function("div", slot_idx, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_idx % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Group pieces packed `with_ids` into each sequence's `input_ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_slots(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Return one row per length per pattern. Each length produces only a few patterns, regardless of corpus size."""
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.content:
            slots.append((length, sequence_id, offset, pattern.bins, copies))
            offset += length * copies
        sequence_id += pattern.bins
    names = "length", "first_sequence", "first_offset", "bins", "copies"
    columns = dict(
        zip(names, np.array(sorted(slots), np.int64).reshape(-1, len(names)).T)
    )
    columns["first_number"] = lengths_to_bounds(columns["bins"] * columns["copies"])[
        :-1
    ]
    return spark.createDataFrame(pa.table(columns))
