"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998) over UTF-8 bytes.

Byte-level models need no vocabulary or tokenizer, so all scripts are handled alike and nothing is out of vocabulary.
Each n-gram is packed into an integer with its first byte in the lowest position. Counting and estimation run in Spark,
and every n-gram is stored in a distributed table. The most frequent n-grams (the head) are also broadcast as sorted
hash arrays for lookup within tasks; the others (the tail) are resolved with a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from flightspark.llm.arrays import mix64
from flightspark.llm.corpus import Workspace, materialize_result
from flightspark.llm.lookups import BloomFilter, is_most_frequent
from flightspark.llm.tasks import (
    SMALL_SLICE_BYTES,
    Columns,
    map_batches,
    map_batch_slices,
)
from flightspark.llm.texts import LOW_BYTE_MASKS, sliding_uint64_view, concat_text_bytes
from flightspark.operators.joins import lookup_join

# Start and end markers. Neither byte occurs in valid UTF-8.
BEGIN, END = b"\xff", b"\xfe"
NUM_SYMBOLS = 255
MAX_ORDER = 7
MAX_HEAD_NGRAMS = 1_000_000
COUNTS_SCHEMA = "language string, ngram long, uses long"


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: pa.ChunkedArray, values: pa.ChunkedArray) -> HashArray:
        """Build the table from unsorted `hashes`. Duplicate hashes must have equal `values`."""
        unique_hashes, first_indices = np.unique(
            hashes.to_numpy().view(np.uint64), return_index=True
        )
        return cls(unique_hashes, values.to_numpy()[first_indices])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        # Sort the lookup keys to improve cache locality across binary searches.
        sort_order = np.argsort(hashes)
        positions = np.empty_like(sort_order)
        positions[sort_order] = np.searchsorted(self.hashes[:-1], hashes[sort_order])
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


@dataclass(frozen=True)
class ModelHead:
    """A model's most frequent n-grams and their contexts, with a Bloom filter (`rest`) of the tail's hashes."""

    own: HashArray
    backoff: HashArray
    rest: BloomFilter

    def surprises(
        self, languages: pa.Array, texts: pa.Array, order: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's sum of -log P over the n-grams the head can resolve, and its unresolved n-grams."""
        sums = np.empty(len(texts))
        pending_lists = []
        row_indices = []
        for language, rows in _group_by_language(languages):
            ngrams, bounds = _extract_ngrams(texts.take(rows), order)
            codes, unique_ngrams = pd.factorize(ngrams, size_hint=2**16)
            surprisal = -np.log(self.probabilities(language, unique_ngrams, order))
            sums[rows] = np.add.reduceat(np.nan_to_num(surprisal)[codes], bounds[:-1])
            pending = np.flatnonzero(np.isnan(surprisal)[codes])
            pending_lists.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(pending, bounds), ngrams[pending].view(np.int64)
                )
            )
            row_indices.append(rows)
        return sums, pa.concat_arrays(pending_lists).take(
            np.argsort(np.concatenate(row_indices))
        )

    def probabilities(
        self, language: str, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return P(last byte | context) for `ngrams` of `order` bytes, or NaN where the tail may be needed."""
        if order == 0:
            return np.full(len(ngrams), 1 / NUM_SYMBOLS)
        codes, suffixes = pd.factorize(ngrams >> 8)
        lower_order_probs = self.probabilities(language, suffixes, order - 1)[codes]
        backoff = self._get(
            self.backoff,
            _hash_ngrams(language, order, ngrams & LOW_BYTE_MASKS[order - 1]),
            1.0,
        )
        return (
            self._get(self.own, _hash_ngrams(language, order, ngrams), 0.0)
            + backoff * lower_order_probs
        )

    def _get(
        self, lookup: HashArray, hashes: np.ndarray, unseen_value: float
    ) -> np.ndarray:
        values = lookup.get(hashes, np.nan)
        missing = np.flatnonzero(np.isnan(values))
        values[missing[~self.rest.may_hold(hashes[missing])]] = unseen_value
        return values


@dataclass(frozen=True)
class ByteModel:
    """P(byte | context) = `own`[context + byte] + `backoff`[context] * P(byte | shorter context).

    `table` stores both values for every n-gram, keyed by the `ngram` and `context` hashes, and stays distributed.
    """

    order: int
    table: DataFrame
    head: ModelHead

    def perplexities(
        self,
        docs: DataFrame,
        languages: Sequence[str],
        extract_columns: Callable[[pa.RecordBatch], Columns],
        schema: str,
        slice_bytes: int = SMALL_SLICE_BYTES,
    ) -> DataFrame:
        """Return the `perplexity` of each row's `text`, along with the `schema` columns from `extract_columns`.

        Perplexity is per byte, including the end marker, and is the geometric mean over the models named in the
        row's `languages` columns. A language without a model has a perplexity of `NUM_SYMBOLS`.
        """
        broadcast_head = docs.sparkSession.sparkContext.broadcast(self.head)
        order = self.order
        language_cols, pending_cols = (
            [f"_{prefix}{i}" for i in range(len(languages))]
            for prefix in ("language", "pending")
        )

        def score_with_head(batch: pa.RecordBatch) -> Columns:
            sums, pending = zip(
                *(
                    broadcast_head.value.surprises(batch[name], batch["text"], order)
                    for name in languages
                )
            )
            num_predictions = len(languages) * (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
            )
            return [
                *extract_columns(batch),
                sum(sums),
                num_predictions,
                *(batch[name] for name in languages),
                *pending,
            ]

        fields = [
            schema,
            "_settled double, _predicted long",
            *(f"{name} string" for name in language_cols),
        ]
        fields += [f"{name} array<long>" for name in pending_cols]
        with Workspace(docs.sparkSession) as workspace:
            head_scores = map_batch_slices(
                docs, score_with_head, ", ".join(fields), slice_bytes
            )
            head_scores = workspace.stage(
                head_scores.withColumn("_row", monotonically_increasing_id())
            )
            pending_by_model = (
                head_scores.select("_row", name, explode(pending))
                for name, pending in zip(language_cols, pending_cols)
            )
            pending_ngrams = reduce(DataFrame.union, pending_by_model).toDF(
                "_row", "language", "asked"
            )
            ngram_probs = workspace.stage(
                self.probabilities(
                    pending_ngrams.select("language", "asked").distinct()
                )
            )
            resolved_ngrams = lookup_join(
                pending_ngrams, ngram_probs, ["language", "asked"]
            )
            tail_scores = resolved_ngrams.groupBy("_row").agg(
                F.sum(-log("probability")).alias("_rest")
            )
            perplexity = exp(
                (col("_settled") + zeroifnull("_rest")) / col("_predicted")
            )
            scored = head_scores.join(tail_scores, "_row", "left").withColumn(
                "perplexity", perplexity
            )
            return materialize_result(
                scored.drop(
                    "_row",
                    "_settled",
                    "_rest",
                    "_predicted",
                    *language_cols,
                    *pending_cols,
                ),
                "perplexities",
            )

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute the `probability` of each distinct (`language`, `asked`) n-gram by joining to the full table."""
        order = self.order

        def hash_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for language, rows in _group_by_language(batch["language"]):
                    language_batch = batch.take(rows)
                    for length in range(1, order + 1):
                        suffix = language_batch["asked"].to_numpy().view(
                            np.uint64
                        ) >> 8 * (order - length)
                        hashes = (
                            _hash_ngrams(language, length, key)
                            for key in (suffix, suffix & LOW_BYTE_MASKS[length - 1])
                        )
                        yield [
                            *language_batch.columns,
                            np.full(len(language_batch), length),
                            *(h.view(np.int64) for h in hashes),
                        ]

        schema = "language string, asked long, order long, ngram long, context long"
        suffixes = map_batches(
            ngrams.select("language", "asked"), hash_suffixes, schema
        )
        suffixes = lookup_join(suffixes, self.table.select("ngram", "own"), ["ngram"])
        suffixes = lookup_join(
            suffixes,
            self.table.groupBy("context").agg(F.max("backoff").alias("backoff")),
            ["context"],
        )
        probability = lit(1 / NUM_SYMBOLS)
        for length in range(1, order + 1):
            discounted_prob, backoff = (
                F.max(when(col("order") == length, col(name)))
                for name in ("own", "backoff")
            )
            probability = (
                coalesce(discounted_prob, lit(0.0))
                + coalesce(backoff, lit(1.0)) * probability
            )
        return suffixes.groupBy("language", "asked").agg(
            probability.alias("probability")
        )


def count_ngrams(languages: pa.Array, texts: pa.Array, order: int) -> Iterator[Columns]:
    """Yield per-language n-gram counts of `texts` in `COUNTS_SCHEMA`, as input for `estimate_model`."""
    for language, rows in _group_by_language(languages):
        ngrams, counts = (
            pa.array(_extract_ngrams(texts.take(rows), order)[0].view(np.int64))
            .value_counts()
            .flatten()
        )
        yield [pa.repeat(language, len(ngrams)), ngrams, counts]


def estimate_model(
    counts: DataFrame, order: int, head_ngrams: int = MAX_HEAD_NGRAMS
) -> ByteModel:
    """Estimate a model from partially aggregated `counts` of n-grams of `order` bytes.

    No n-grams are pruned. At most `head_ngrams` are collected and broadcast; this limit does not affect results.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
    with Workspace(counts.sparkSession) as workspace:
        highest_order_ngrams = workspace.stage(
            counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses"))
        )
        ngrams = highest_order_ngrams.withColumns(
            {"count": col("uses"), "order": lit(order)}
        )
        if order > 1:
            ngrams = ngrams.unionByName(
                workspace.stage(_count_continuations(highest_order_ngrams, order))
            )

        counts_of_counts = array(
            *(count_if(col("count") == frequency) for frequency in range(5))
        )
        order_stats = ngrams.groupBy("language", "order").agg(
            counts_of_counts.alias("seen")
        )
        order_stats = workspace.stage(
            order_stats.withColumn("discounts", _estimate_discounts(col("seen"))).drop(
                "seen"
            )
        )

        context = col("ngram") % F.get(
            lit(LOW_BYTE_MASKS[:MAX_ORDER].astype(np.int64) + 1), col("order") - 1
        )
        context_window = Window.partitionBy("language", "order", "context")
        discounted_count = col("count") - F.get(
            "discounts", (least("count", lit(3)) - 1).cast("int")
        )
        estimates = (
            ngrams.join(order_stats, ["language", "order"])
            .withColumn("context", context)
            .withColumn("own", discounted_count / F.sum("count").over(context_window))
            .withColumn("backoff", 1 - F.sum("own").over(context_window))
            .select("language", "order", "ngram", "context", "own", "backoff", "uses")
        )
        hashed = map_batches(
            estimates,
            _hash_ngram_batches,
            "ngram long, context long, own float, backoff float, uses long",
        )
        table = materialize_result(hashed, "byte-model")
    model = ByteModel(order, table, _collect_head(table, head_ngrams))
    pa.default_memory_pool().release_unused()
    return model


def _count_continuations(ngrams: DataFrame, order: int) -> DataFrame:
    """Return all proper suffixes of the highest-order `ngrams`, with their `uses` and continuation `count`.

    The continuation count is the number of distinct preceding bytes. These are tracked in a 256-bit bitset stored
    as four longs, so a single aggregation covers all orders.
    """
    dropped_bits = 8 * (order - col("order"))
    suffixes = ngrams.withColumn(
        "order", explode(sequence(lit(1), lit(order - 1)))
    ).withColumns(
        {
            "ngram": call_function("shiftright", "ngram", dropped_bits),
            "before": call_function("shiftright", "ngram", dropped_bits - 8)
            .bitwiseAND(255)
            .cast("int"),
        }
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("before") % 64)
    bitset_words = (
        bit_or(when(shiftright("before", 6) == i, bit_mask).otherwise(0))
        for i in range(4)
    )
    count = sum(map(bit_count, bitset_words)).cast("long")
    return suffixes.groupBy("language", "order", "ngram").agg(
        F.sum("uses").alias("uses"), count.alias("count")
    )


def _hash_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for (language, order), rows in batch.to_pandas().groupby(["language", "order"]):
            ngrams, contexts = (
                _hash_ngrams(language, order, rows[name].to_numpy(np.uint64))
                for name in ("ngram", "context")
            )
            values = (rows[name].to_numpy() for name in ("own", "backoff", "uses"))
            yield [ngrams.view(np.int64), contexts.view(np.int64), *values]


def _collect_head(table: DataFrame, max_ngrams: int) -> ModelHead:
    in_head = is_most_frequent(table, max_ngrams)
    tail_filter = BloomFilter.of(
        table.where(~in_head).select(explode(array("ngram", "context")))
    )
    ngrams, discounted_probs, contexts, backoff = (
        table.where(in_head)
        .select("ngram", "own", "context", "backoff")
        .toArrow()
        .columns
    )
    return ModelHead(
        HashArray.of(ngrams, discounted_probs),
        HashArray.of(contexts, backoff),
        tail_filter,
    )


def _estimate_discounts(counts_of_counts: Column) -> Column:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times.

    A discount falls back to half the count if its estimate is undefined or not positive.
    """
    ratio = try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    estimates = {
        count: count
        - (count + 1)
        * ratio
        * try_divide(counts_of_counts[count + 1], counts_of_counts[count])
        for count in (1, 2, 3)
    }
    return array(
        *(
            when(value > 0, value).otherwise(count / 2)
            for count, value in estimates.items()
        )
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker of `texts`, and the offsets of each text's n-grams."""
    content, bounds = concat_text_bytes(texts, BEGIN * (order - 1), END)
    ngrams = sliding_uint64_view(content)[:-order] & LOW_BYTE_MASKS[order]
    is_within_text = np.ones(len(ngrams), bool)
    is_within_text[bounds[1:-1, None] - np.arange(1, order)] = False
    return ngrams[is_within_text], bounds - (order - 1) * np.arange(len(bounds))


def _group_by_language(languages: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = languages.dictionary_encode()
    for code, language in enumerate(encoded.dictionary.to_pylist()):
        yield language, np.flatnonzero(encoded.indices.to_numpy() == code)


def _hash_ngrams(language: str, order: int, ngrams: np.ndarray) -> np.ndarray:
    seed = hashlib.blake2b(f"{order} {language}".encode(), digest_size=8).digest()
    return mix64(ngrams ^ np.frombuffer(seed, "<u8"))
