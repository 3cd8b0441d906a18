"""Score documents with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Text is split on ASCII whitespace, with A-Z lowercased, and terminated with an end token. A *context* is the sequence
of tokens immediately preceding a token; the first token is preceded by an end token. The tree keeps a context if it
is frequent and its next-token distribution diverges enough from that of its *parent*, the context without its
oldest token.

The root assigns a token with count c the probability (c + 0.5) / (N + 0.5 (V + 1)), for N tokens and vocabulary
size V. Every other context uses absolute discounting: it subtracts one from the count of each distinct next token
(`followers` is their number) and redistributes that mass according to its parent:

    P(token | context) = (max(count - 1, 0) + followers * P(token | parent)) / total

A token is scored using its longest context in the tree. In log space this is a sum along the path from the root:
each context adds its backoff weight `escape`, log(followers / total), plus a `lift` if the token followed it more
than once. A context and its next token form an n-gram, which is in turn a context for the token after it. Scoring
therefore only needs to look up one `gain` per n-gram: its lift plus its escape.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    log10,
    shiftleft,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from flightspark.llm import exchange
from flightspark.llm.arrays import GOLDEN_RATIO_64, owners, places, run_bounds
from flightspark.llm.corpus import (
    Workspace,
    documents,
    materialize_result,
    deduplicate_documents,
)
from flightspark.llm.lookups import (
    HEAD_KEYS,
    BloomFilter,
    ExtractedKeys,
    sum_over_hashes,
)
from flightspark.llm.tasks import Columns, map_batches, map_batch_slices, slice_batches
from flightspark.llm.texts import WHITESPACE_LOWER_TABLE, Words

ROOT = 0
END_TOKEN_HASH = GOLDEN_RATIO_64
# Contexts that occur more often than this are salted by next token, spreading them across all buckets to avoid skew.
HOT_CONTEXT_THRESHOLD = exchange.ENTRIES_PER_BUCKET // 8


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    Both tables grow with the corpus and stay distributed. `contexts` is keyed by the hash in `context` and includes
    `depth` and `escape` columns. `table` is keyed by the n-gram hash in `key` and contains every suffix of its n-grams.
    """

    contexts: DataFrame
    table: DataFrame
    tokens: int
    vocabulary: int

    def score(self, docs: DataFrame, head_keys: int = HEAD_KEYS) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and log10 probability.

        `score` uses the full tree and `base_score` uses only the root. A null or empty text consists of just the end
        token, and a very long text needs about 30 times its size in memory. Duplicate and null IDs are handled as
        in `deduplicate_documents`; see `sum_over_hashes` for `head_keys`.
        """
        higher_order_keys_df = self.table.filter(col("known") == 0).select("key")
        ngram_filter = docs.sparkSession.sparkContext.broadcast(
            BloomFilter.of(higher_order_keys_df)
        )
        max_depth = self.contexts.agg(F.max("depth")).first()[0] or 0

        def extract_ngram_keys(texts: pa.Array) -> ExtractedKeys:
            tokens, bounds = _tokens(texts)
            positions = places(bounds)
            candidates = [(np.arange(len(tokens)), tokens)]
            for depth in range(1, max_depth + 1):
                token_indexes, suffixes = candidates[-1]
                ngrams = suffixes ^ _rotate_left(
                    tokens.take(token_indexes - depth, mode="wrap"), depth
                )
                filter_hits = np.flatnonzero(
                    (positions[token_indexes] >= depth - 1)
                    & ngram_filter.value.may_hold(ngrams)
                )
                candidates.append((token_indexes[filter_hits], ngrams[filter_hits]))
            token_indexes, ngrams = map(np.concatenate, zip(*candidates))
            return ExtractedKeys(
                owners(bounds)[token_indexes],
                pa.array(ngrams.view(np.int64)),
                [np.diff(bounds)],
            )

        sums_df = sum_over_hashes(
            deduplicate_documents(docs),
            extract_ngram_keys,
            ["n_tokens"],
            self.table,
            head_keys,
        )
        base_score = col("root_lift") - col("n_tokens") * math.log10(
            2 * self.tokens + self.vocabulary + 1
        )
        return sums_df.select(
            "doc_id",
            col("n_tokens").cast("long"),
            col("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 8,
    min_divergence: float = 0.01,
) -> SuffixTree:
    """Train a suffix tree on all tokens in `docs`. Empty input gives a root-only tree where every token is unknown.

    Every context of up to `max_depth` tokens that occurs at least `min_count` times is tested, regardless of corpus
    size. It passes if its Kullback-Leibler divergence from its parent, in log10 units, is at least `min_divergence`.
    The test uses leave-one-out counts, so that sparse counts do not pass by chance.
    All suffixes of a passing context are also kept.

    The tree is built level by level, since the frequent n-grams at one depth are the contexts of the next.
    """
    if max_depth < 1 or min_count < 2:
        raise ValueError(
            f"cannot test contexts of depth {max_depth} that are seen {min_count} times"
        )
    docs = documents(docs)
    doc_lengths_df = map_batch_slices(
        docs,
        lambda batch: [Words.of(batch["text"], WHITESPACE_LOWER_TABLE).counts + 1],
        "tokens long",
    )
    total_tokens = doc_lengths_df.agg(F.sum("tokens")).first()[0] or 0
    num_buckets = exchange.bucket_count(docs, total_tokens)
    frequency = col("uses")
    root_hash = lit(ROOT).cast("long")
    with Workspace(docs.sparkSession) as workspace:
        root_context_df = docs.sparkSession.range(0, 1, 1, 1).select(
            root_hash.alias("context"), lit(total_tokens).alias("total")
        )
        unigrams_df = workspace.stage(
            _count_next_tokens(docs, root_context_df, 0, num_buckets).select(
                col("token").alias("key"), frequency
            )
        )
        vocab_size = unigrams_df.count()
        ngrams_df = unigrams_df.withColumns(
            {
                "suffix": root_hash,
                "probability": (2 * frequency + 1)
                / (2 * total_tokens + vocab_size + 1),
            }
        )
        levels = []
        for depth in range(1, max_depth + 1):
            levels.append(
                _build_next_level(
                    docs, ngrams_df, depth, min_count, num_buckets, workspace
                )
            )
            ngrams_df = levels[-1].ngrams

        selected_context_dfs = _select_divergent_contexts(
            levels, min_divergence, workspace
        )
        contexts_df = materialize_result(
            reduce(DataFrame.union, selected_context_dfs), "suffix-tree-contexts"
        )
        score_table_df = materialize_result(
            _build_score_table(
                unigrams_df, levels, selected_context_dfs, min_count, workspace
            ),
            "suffix-tree",
        )
    return SuffixTree(contexts_df, score_table_df, total_tokens, vocab_size)


class _Level(NamedTuple):
    """The frequent `contexts` at one depth and the `ngrams` they form with next tokens seen more than once."""

    contexts: DataFrame
    ngrams: DataFrame


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts and the bounds of each text.

    The array is treated as circular, so every text, including the first, is preceded by an end token.
    """
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    return np.insert(
        words.hashes, words.bounds[1:], END_TOKEN_HASH
    ), words.bounds + np.arange(len(texts) + 1)


def _rotate_left(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes << bits | hashes >> 64 - bits


def _extend_ngram_hash(context_col: str, token_col: str) -> Column:
    """Extend a context hash by one token.

    An n-gram's hash is the XOR of its token hashes, each rotated left by one bit per subsequent token.
    """
    return (
        shiftleft(context_col, 1)
        .bitwiseOR(shiftrightunsigned(context_col, 63))
        .bitwiseXOR(col(token_col))
    )


def _build_next_level(
    docs: DataFrame,
    lower_order_df: DataFrame,
    depth: int,
    min_count: int,
    num_buckets: int,
    workspace: Workspace,
) -> _Level:
    """Build the next level from the lower-order n-grams, with `probability`, `lift` and `evidence` per new n-gram."""
    frequency = col("uses")
    num_successors = col("followers")
    total = col("total")
    with Workspace(docs.sparkSession) as temp_workspace:
        frequent_df = (
            lower_order_df.filter(frequency >= min_count)
            .select("key", "suffix", frequency)
            .toDF("context", "parent", "total")
        )
        frequent_df = temp_workspace.stage(frequent_df)
        counts_df = temp_workspace.stage(
            _count_next_tokens(docs, frequent_df, depth, num_buckets)
        )
        num_successors_agg = F.sum(
            when(col("token").isNull(), frequency).otherwise(1)
        ).alias("followers")
        contexts_df = workspace.stage(
            frequent_df.join(
                counts_df.groupBy("context").agg(num_successors_agg), "context"
            )
        )
        repeated_df = counts_df.dropna(subset="token").join(contexts_df, "context")
        parent_probs_df = lower_order_df.select(
            "key", col("probability").alias("inherited")
        )
        ngrams_df = workspace.stage(
            repeated_df.join(
                parent_probs_df, _extend_ngram_hash("parent", "token") == col("key")
            ).drop("key")
        )
    backoff_mass = num_successors * col("inherited")
    return _Level(
        contexts_df.withColumns(
            {"depth": lit(depth), "escape": log10(num_successors / total)}
        ),
        ngrams_df.select(
            "context",
            _extend_ngram_hash("context", "token").alias("key"),
            _extend_ngram_hash("parent", "token").alias("suffix"),
            frequency,
            ((frequency - 1 + backoff_mass) / total).alias("probability"),
            log10(1 + (frequency - 1) / backoff_mass).alias("lift"),
            (frequency * log10(1 + (frequency - 2) / backoff_mass)).alias("evidence"),
        ),
    )


def _count_next_tokens(
    docs: DataFrame, contexts_df: DataFrame, depth: int, num_buckets: int
) -> DataFrame:
    """Count how often (`uses`) each `token` follows each context in `contexts_df`.

    The result may include a few other contexts due to Bloom filter false positives. Except at the root, tokens that
    follow a context only once get no probability of their own, so they are counted together under a null token.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    context_filter = broadcast(BloomFilter.of(contexts_df.select("context")))
    hot_context_filter = broadcast(
        BloomFilter.of(
            contexts_df.filter(col("total") > HOT_CONTEXT_THRESHOLD).select("context")
        )
    )

    # Each entry is (context, token, count).
    def extract_entries(batch: pa.RecordBatch) -> np.ndarray:
        tokens, bounds = _tokens(batch["text"])
        context_hashes = np.full_like(tokens, ROOT)
        for distance in range(depth, 0, -1):
            context_hashes = _rotate_left(context_hashes, 1) ^ np.roll(tokens, distance)
        token_indexes = np.flatnonzero(
            (places(bounds) >= depth - 1)
            & context_filter.value.may_hold(context_hashes)
        )
        return exchange.stack_entries(
            context_hashes[token_indexes],
            tokens[token_indexes],
            np.ones_like(token_indexes),
        )

    def get_partition_keys(entries: np.ndarray) -> np.ndarray:
        return entries[:, 0] ^ entries[:, 1] * hot_context_filter.value.may_hold(
            entries[:, 0]
        )

    def scatter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in exchange.iter_blocks(map(extract_entries, slice_batches(batches))):
            yield exchange.scatter(
                exchange.sort_by_key(_sum_counts(block)),
                num_buckets,
                get_partition_keys,
            )

    def merge_counts(_: int, blocks: Iterator[np.ndarray]) -> Iterator[Columns]:
        totals = np.empty((0, 3), np.uint64)
        for block in blocks:
            totals = _sum_counts(np.concatenate([totals, block]))
        totals = totals.view(np.int64)
        is_singleton = (totals[:, 2] == 1) & (depth > 0)
        yield list(totals[~is_singleton].T)
        singleton_contexts, singleton_counts = np.unique(
            totals[is_singleton, 0], return_counts=True
        )
        yield [
            singleton_contexts,
            pa.nulls(len(singleton_counts), pa.int64()),
            singleton_counts,
        ]

    cells_df = map_batches(docs, scatter_partial_counts, exchange.CELLS_SCHEMA)
    return exchange.gather(
        cells_df,
        num_buckets,
        merge_counts,
        "context long, token long, uses long",
        get_partition_keys,
    )


def _sum_counts(entries: np.ndarray) -> np.ndarray:
    ngrams = _rotate_left(entries[:, 0], 1) ^ entries[:, 1]
    order = np.argsort(ngrams)
    group_starts = run_bounds(ngrams[order])[:-1]
    totals = entries.take(order[group_starts], axis=0)
    totals[:, 2] = np.add.reduceat(entries[:, 2][order], group_starts)
    return totals


def _select_divergent_contexts(
    levels: list[_Level], min_divergence: float, workspace: Workspace
) -> list[DataFrame]:
    """Return, for each level, the contexts that pass the divergence test or are a suffix of one that does."""
    selected_context_dfs: list[DataFrame] = []
    for contexts_df, ngrams_df in reversed(levels):
        evidence_df = ngrams_df.select("context", "evidence")
        if selected_context_dfs:
            evidence_df = evidence_df.union(
                selected_context_dfs[0].select("parent", lit(math.inf))
            )
        candidates_df = contexts_df.join(
            evidence_df.groupBy("context").agg(F.sum("evidence").alias("evidence")),
            "context",
            "left",
        )
        is_divergent = (
            col("escape") + zeroifnull("evidence") / col("total") >= min_divergence
        )
        selected_context_dfs.insert(
            0, workspace.stage(candidates_df.filter(is_divergent).drop("evidence"))
        )
    return selected_context_dfs


def _build_score_table(
    unigrams_df: DataFrame,
    levels: list[_Level],
    selected_context_dfs: list[DataFrame],
    min_count: int,
    workspace: Workspace,
) -> DataFrame:
    """Build the lookup table of `uses` and `gain` per n-gram. Unigrams also have `known` and `root_lift` set."""
    frequency, zero = col("uses"), lit(0)
    scores_df = unigrams_df.withColumns(
        {"known": lit(1), "root_lift": log10(2 * frequency + 1), "gain": zero}
    )
    for level, contexts_df in zip(levels, selected_context_dfs):
        lifts_df = level.ngrams.join(contexts_df, "context", "left_semi").select(
            "key", frequency, col("lift").cast("float")
        )
        scores_df = scores_df.union(
            workspace.stage(lifts_df).select("key", frequency, zero, zero, "lift")
        )
    escapes_df = reduce(DataFrame.union, selected_context_dfs).select(
        "context", "total", zero, zero, "escape"
    )
    # Only frequent n-grams can be contexts, so the rest can skip the aggregation with the escape weights.
    merged = scores_df.filter(frequency >= min_count).union(escapes_df).groupBy("key")
    merged = merged.agg(
        F.max(frequency), F.max("known"), F.sum("root_lift"), F.sum("gain")
    )
    return (
        scores_df.filter(frequency < min_count)
        .union(merged)
        .withColumn("gain", col("gain").cast("float"))
    )
