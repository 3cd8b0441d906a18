"""Document quality classifier: a factorization machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from flightspark.llm.arrays import count_per_run, owners
from flightspark.llm.corpus import documents
from flightspark.llm.factorization import (
    FactorizationMachine,
    SparseMatrix,
    fit_factorization_machine,
)
from flightspark.llm.tasks import Columns, map_batch_slices, ship_library, slice_batches
from flightspark.llm.texts import WHITESPACE_LOWER_TABLE, Words, concat_text_bytes
from flightspark.operators.rows import last_per_key

NUM_WORD_FEATURES = 2**15
NUM_METADATA_FEATURES = 2**10
# Statistics are clipped to this many standard deviations from the mean.
OUTLIER_THRESHOLD = 4.0

_CHARACTER_CLASSES = [
    bytes(chr(code) in chars for code in range(256))
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".,",
        set(string.punctuation) - set(".,"),
        "\n",
    )
]
NUM_STATISTICS = 5 + len(_CHARACTER_CLASSES)
_EXAMPLES_SCHEMA = "doc_id long, label int, metadata array<int>, words array<smallint>, counts array<int>, statistics array<double>"


class _Features(NamedTuple):
    """Features for a batch of documents.

    `bounds` holds each document's offsets into the distinct hashed `words` and their `counts`. `statistics` and
    `metadata` have one row per document.
    """

    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    statistics: np.ndarray
    metadata: np.ndarray

    def matrix(self, center: np.ndarray, scale: np.ndarray) -> SparseMatrix:
        """Build the feature matrix from square-root term frequencies, standardized statistics and one-hot metadata."""
        num_docs = len(self.statistics)
        doc_indices = owners(self.bounds)
        term_freqs = (
            self.counts / np.bincount(doc_indices, self.counts, num_docs)[doc_indices]
        )
        z_scores = np.clip(
            (self.statistics - center) / scale, -OUTLIER_THRESHOLD, OUTLIER_THRESHOLD
        )
        non_word_indices = np.hstack(
            [
                np.tile(np.arange(NUM_STATISTICS), (num_docs, 1)),
                NUM_STATISTICS + self.metadata,
            ]
        )
        return SparseMatrix(
            num_docs,
            np.append(
                doc_indices, np.repeat(np.arange(num_docs), non_word_indices.shape[1])
            ),
            np.append(self.words, NUM_WORD_FEATURES + non_word_indices),
            np.append(
                np.sqrt(term_freqs), np.hstack([z_scores, np.ones(self.metadata.shape)])
            ),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier. Model size depends only on the number of features and the rank."""

    machine: FactorizationMachine
    center: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> Column:
        """Return a non-null column with each document's probability of label 1, based on its full `text` and metadata.

        Null text is treated as empty, and identical rows get identical scores. No shuffle is required.
        A very long text uses about 20 times its size in memory.
        """
        ship_library(docs.sparkSession)

        @arrow_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            scores = [
                self.machine.probabilities(
                    _extract_features(batch).matrix(self.center, self.scale)
                )
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *scores]))

        return quality_score(
            coalesce(docs["text"], lit("")), _hash_metadata(docs, self.metadata)
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    *,
    sample_rows: int = 10_000,
    rank: int = 8,
    epochs: int = 3,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on `labels`, which has a `doc_id` and a binary (0 or 1) `label_col` column.

    Up to `sample_rows` labeled documents are sampled by id hash. Features are extracted on the executors, and only
    the features are collected to the driver. `metadata` lists columns of `docs`: numeric columns are bucketed by
    order of magnitude, all others are categorical, and null is its own category.

    Null labels are ignored. Duplicate ids are reduced to their highest label and one deterministically chosen row.
    Unless both classes are present, all documents get the same score, which is 0.5 if there are no examples.
    """
    labels_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_df = labels_df.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        sample_rows
    )
    labeled_docs = documents(
        docs, _hash_metadata(docs, metadata).alias("metadata")
    ).join(broadcast(sampled_df), "doc_id")
    examples = map_batch_slices(labeled_docs, _build_example_columns, _EXAMPLES_SCHEMA)
    fitted = _fit(
        last_per_key(examples, ["doc_id"], ["statistics", "metadata"]),
        rank,
        epochs,
        seed,
    )
    pa.default_memory_pool().release_unused()
    return QualityClassifier(*fitted, tuple(metadata))


def _fit(
    examples: DataFrame, rank: int, epochs: int, seed: int
) -> tuple[FactorizationMachine, np.ndarray, np.ndarray]:
    """Fit a model to the sampled `examples` and return it with the center and scale of their statistics."""
    sample = examples.toArrow().combine_chunks()
    id_order = np.argsort(sample["doc_id"].to_numpy())
    statistics = (
        _to_matrix(sample["statistics"].combine_chunks())
        if len(sample)
        else np.zeros((1, NUM_STATISTICS))
    )
    center = statistics.mean(axis=0)
    scale = np.maximum(statistics.std(axis=0), 0.01)

    def get_batch(indices: np.ndarray) -> SparseMatrix:
        batch = sample.take(id_order[indices]).to_batches()[0]
        words, counts = (
            batch[name].flatten().to_numpy() for name in ("words", "counts")
        )
        non_word_features = _to_matrix(batch["statistics"]), _to_matrix(
            batch["metadata"]
        )
        return _Features(
            batch["words"].offsets.to_numpy(), words, counts, *non_word_features
        ).matrix(center, scale)

    num_features = NUM_WORD_FEATURES + NUM_STATISTICS + NUM_METADATA_FEATURES
    return (
        fit_factorization_machine(
            get_batch,
            sample["label"].to_numpy()[id_order],
            num_features,
            rank,
            epochs,
            seed,
        ),
        center,
        scale,
    )


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        value = (
            floor(log2(F.abs(docs[name].cast("double")) + 1))
            if is_numeric
            else docs[name].cast("string")
        )
        return pmod(xxhash64(lit(name), value), lit(NUM_METADATA_FEATURES))

    return array(*map(hash_column, columns)).cast("array<int>")


def _extract_features(part: pa.RecordBatch) -> _Features:
    words = Words.of(part["text"], WHITESPACE_LOWER_TABLE)
    keys = words.owners * NUM_WORD_FEATURES + (
        words.hashes & (NUM_WORD_FEATURES - 1)
    ).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    doc_indices = keys // NUM_WORD_FEATURES
    hashed_words = keys & (NUM_WORD_FEATURES - 1)
    bounds = np.searchsorted(doc_indices, np.arange(len(part) + 1))

    text_bytes, text_bounds = concat_text_bytes(part["text"])
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(text_bounds), 1)
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (words.places > 0)
    ratios = [
        np.diff(bounds) / n_words,
        np.bincount(doc_indices, counts * (counts - 1), len(part)) / np.square(n_words),
        count_per_run(repeats_previous, words.bounds) / n_words,
    ]
    for char_class in _CHARACTER_CLASSES:
        ratios.append(
            count_per_run(
                np.frombuffer(text_bytes.translate(char_class), bool), text_bounds
            )
            / n_bytes
        )
    statistics = np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.sqrt(ratios)]
    )
    return _Features(
        bounds, hashed_words, counts, statistics, _to_matrix(part["metadata"])
    )


def _build_example_columns(part: pa.RecordBatch) -> Columns:
    features = _extract_features(part)
    list_arrays = (
        pa.ListArray.from_arrays(features.bounds, values)
        for values in (features.words, features.counts)
    )
    return [
        part["doc_id"],
        part["label"],
        part["metadata"],
        *list_arrays,
        features.statistics.tolist(),
    ]


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D NumPy array."""
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))
