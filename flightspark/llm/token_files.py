"""Store token IDs as Arrow stream files of fixed-length sequences that a training job can memory-map.

Each file contains whole documents, concatenated and packed into rows of the sequence length:

- `input_ids`: a fixed-size list of uint16 token IDs, or uint32 for a large vocabulary;
- `attention_mask`: a fixed-size list of booleans, false only for the padding at the end of the file;
- `doc_ids` and `doc_offsets`: the documents that start in the row and their start offsets.

Files are uncompressed and the manifest records the byte offset of every batch, so any row can be read zero-copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit

from flightspark.llm.arrays import lengths_to_bounds, run_bounds
from flightspark.llm.corpus import documents
from flightspark.llm.shards import (
    MANIFEST,
    resolve_location,
    create_staging_file,
    open_file,
    read_shards,
    write_shards,
)
from flightspark.llm.tasks import Columns, map_batches, slice_batches
from flightspark.llm.tokens import SLICE_BYTES, Encoder, load_tokenizer
from flightspark.operators.ordering import with_preceding_aggregates

_FILES_SCHEMA = (
    "draft string, file string, bytes long, documents long, tokens long, "
    "batch_rows array<long>, batch_offsets array<long>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    file_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize `docs` in `doc_id` order, append `end_id` to each, write to a new `folder` and return the manifest.

    Each task writes one range of document IDs, rolling over to a new file at the first document boundary after
    every `file_tokens` tokens. File names sort in content order, and the manifest records each file's `first_token`.

    No rows are dropped: null IDs sort first, and rows with duplicate IDs are ordered by text.
    Null or empty text encodes to just `end_id`. Empty input produces an empty manifest.
    A very long text is encoded whole, using a few dozen times its size in memory, and is never split across files.
    """
    max_token_id = max(end_id, load_tokenizer(tokenizer_path).vocabulary_size - 1)
    token_dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    sorted_docs = (
        documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write_partition(
        batches: Iterator[pa.RecordBatch], staging_dir: str
    ) -> Iterator[Columns]:
        encoder = Encoder(tokenizer_path, end_id)
        partition_id = TaskContext.get().partitionId()
        writer, token_count = None, 0
        for chunk in slice_batches(batches, SLICE_BYTES):
            token_ids, bounds = encoder.encode(chunk["text"])
            file_indices = (token_count + bounds[:-1]) // file_tokens
            token_count += len(token_ids)
            for start, end in pairwise(run_bounds(file_indices)):
                name = f"tokens-{partition_id:08d}-{file_indices[start]:08d}.arrows"
                if writer and writer.name != name:
                    yield writer.close()
                    writer = None
                writer = writer or _ShardWriter(
                    staging_dir, name, token_dtype, sequence_length
                )
                doc_starts = bounds[start:end] - bounds[start]
                writer.add(
                    chunk["doc_id"][start:end],
                    doc_starts,
                    token_ids[bounds[start] : bounds[end]],
                )
        if writer:
            yield writer.close()

    def write(staging_dir: str) -> DataFrame:
        return map_batches(
            sorted_docs,
            lambda batches: write_partition(batches, staging_dir),
            _FILES_SCHEMA,
        )

    return write_shards(docs.sparkSession, folder, write, _with_token_offsets)


def _with_token_offsets(files: DataFrame) -> DataFrame:
    task_bucket = left("file", lit(len("tokens-00000")))
    sizes = files.select("file", "tokens")
    offsets = with_preceding_aggregates(
        sizes, [], ["file"], task_bucket, sums={"first_token": col("tokens")}
    )
    return files.join(offsets.drop("tokens"), "file")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`) and token `ids` (little-endian uint32 bytes)."""
    return read_shards(
        spark, folder, _read_shard_documents, "doc_id long, start long, ids binary"
    )


class TokenSequences:
    """Random-access view of the sequences in an output folder, for use by a data loader."""

    def __init__(self, folder: str):
        filesystem, path = resolve_location(f"{folder}/{MANIFEST}")
        manifest = (
            pq.read_table(path, filesystem=filesystem).sort_by("file").combine_chunks()
        )
        offsets = manifest["batch_offsets"].combine_chunks()
        self._locations = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._batch_files = offsets.value_parent_indices().to_numpy()
        self._batch_offsets = offsets.flatten().to_numpy()
        self._batch_bounds = lengths_to_bounds(
            manifest["batch_rows"].combine_chunks().flatten().to_numpy()
        )

    def __len__(self) -> int:
        return int(self._batch_bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask. For local files, both are memory-mapped views."""
        if not 0 <= index < len(self):
            raise IndexError(f"there is no sequence {index} among {len(self)}")
        batch_index = np.searchsorted(self._batch_bounds, index, side="right") - 1
        with open_file(self._locations[self._batch_files[batch_index]]) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(self._batch_offsets[batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        row_index = index - self._batch_bounds[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class _ShardWriter:
    """Writer for one shard. A partial row is buffered until more documents arrive, or padded on close."""

    def __init__(
        self, staging_dir: str, name: str, token_dtype: type, sequence_length: int
    ):
        self.name = name
        self._length = sequence_length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(token_dtype), sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        self._draft, self._sink = create_staging_file(staging_dir)
        self._stream = pa.ipc.new_stream(self._sink, self._schema)
        # Arrow writes the schema with the first batch. Write an empty one so the sink position is the next batch's offset.
        self._stream.write_batch(pa.RecordBatch.from_pylist([], self._schema))
        self._ids = np.empty(0, token_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self._documents = self._tokens = 0
        self._batch_rows: list[int] = []
        self._batch_offsets: list[int] = []

    def add(
        self, doc_ids: pa.Array, doc_starts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._documents += len(doc_ids)
        self._tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, doc_starts + len(self._ids)])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        self._write_rows(len(self._ids) // self._length)

    def close(self) -> Columns:
        """Flush and close the file, and return its manifest entry."""
        self._write_rows(-(-len(self._ids) // self._length))
        self._stream.close()
        size = self._sink.tell()
        self._sink.close()
        entry = (
            self._draft,
            self.name,
            size,
            self._documents,
            self._tokens,
            self._batch_rows,
            self._batch_offsets,
        )
        return [[value] for value in entry]

    def _write_rows(self, num_rows: int) -> None:
        if not num_rows:
            return
        num_tokens = num_rows * self._length
        token_ids = self._ids[:num_tokens]
        padding = 0, num_tokens - len(token_ids)
        doc_bounds = np.searchsorted(
            self._starts, np.arange(num_rows + 1) * self._length
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(np.pad(token_ids, padding), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(token_ids), bool), padding), self._length
            ),
            pa.ListArray.from_arrays(doc_bounds, self._doc_ids[: doc_bounds[-1]]),
            pa.ListArray.from_arrays(
                doc_bounds, self._starts[: doc_bounds[-1]] % self._length
            ),
        ]
        self._batch_rows.append(num_rows)
        self._batch_offsets.append(self._sink.tell())
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = (
            self._ids[num_tokens:],
            self._doc_ids[doc_bounds[-1] :],
        )
        self._starts = self._starts[doc_bounds[-1] :] - num_tokens


def _read_shard_documents(source: pa.NativeFile, entry: dict) -> Iterator[Columns]:
    """Yield the documents in one shard, buffering the last one until the next starts or the file ends."""
    token_ids, doc_ids, starts = (
        np.empty(0, "<u4"),
        pa.array([], pa.int64()),
        np.empty(0, np.int64),
    )
    first_token = entry["first_token"]
    for batch in pa.ipc.open_stream(source):
        if not len(batch):
            continue
        offsets = batch["doc_offsets"]
        sequence_length = batch["input_ids"].type.list_size
        batch_starts = (
            offsets.value_parent_indices().to_numpy() * sequence_length
            + offsets.flatten().to_numpy()
        )
        mask = batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
        starts = np.concatenate([starts, batch_starts + len(token_ids)])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        token_ids = np.concatenate(
            [token_ids, batch["input_ids"].flatten().to_numpy()[mask]]
        )
        yield [
            doc_ids[:-1],
            first_token + starts[:-1],
            [token_ids[start:end].tobytes() for start, end in pairwise(starts)],
        ]
        first_token += starts[-1]
        token_ids, doc_ids, starts = (
            token_ids[starts[-1] :],
            doc_ids[-1:],
            np.zeros(1, np.int64),
        )
    yield [doc_ids, first_token + starts, [token_ids.tobytes()]]
