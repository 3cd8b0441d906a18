"""Group spelling variants by mapping each rare spelling to a much more frequent one at edit distance 1.

Neighbors are found with a search scheme over bidirectional FM-indexes (`fm_index`). A single edit leaves half of a
word unchanged, so one search matches the left half exactly and allows an error in the right, and another the reverse.

A search can only match words that share its exact half. Those halves therefore serve as blocking keys to shard the
vocabulary: each shard has its own index, and each search runs on one shard. When too many words share a key, the
edit window (the range that may contain the error) is halved again. This splits the block on more letters without
losing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    left,
    lit,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flightspark.llm.corpus import Workspace, documents, lower_ascii, materialize_result
from flightspark.llm.fm_index import LEFT, RIGHT, WordIndex
from flightspark.llm.tasks import arrow_schema, ship_library
from flightspark.operators.joins import lookup_join

LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
LETTERS_PER_SHARD = 2**18
SEARCH_BATCH_SIZE = 2**13

_PAIRS_SCHEMA = "word string, near string, near_n long"


def extract_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` characters matching `LETTER_PATTERN`.

    Only A-Z are lowercased. All rows are included, even duplicates and rows with a null ID. Null or empty texts
    produce no words. All words of a text are held in memory at once, which takes a few times the size of the text.
    """
    matches = regexp_extract_all(
        "text", lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    return (
        documents(docs)
        .select("doc_id", explode(matches).alias("word"))
        .withColumn("word", lower_ascii("word"))
    )


def group_spellings(
    occurrences_df: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    letters_per_shard: int = LETTERS_PER_SHARD,
) -> DataFrame:
    """Return one row per `word` that has at least `min_length` code points and occurs at least `min_count` times.

    `n` is the word's count and `n_near` is the number of qualifying words at edit distance 1. `form` is the most
    frequent of those neighbors, with ties broken by code-point order, provided its count `form_n` is at least `ratio`
    times `n`; otherwise both are null. `root` is the last word in the chain of `form` links. Null words are ignored,
    and empty input produces an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, so ratio cannot be {ratio}"
        )
    counts_df = occurrences_df.groupBy("word").agg(count("*").alias("n"))
    with Workspace(occurrences_df.sparkSession) as workspace:
        vocabulary_df = workspace.stage(
            counts_df.filter((F.length("word") >= min_length) & (col("n") >= min_count))
        )
        best_neighbor = F.min(struct(-col("near_n"), "near", "near_n")).alias("best")
        neighbors_df = (
            find_near_words(vocabulary_df, workspace, letters_per_shard)
            .groupBy("word")
            .agg(count("*").alias("n_near"), best_neighbor)
        )
        form = when(col("best.near_n") >= ratio * col("n"), col("best"))
        forms_df = vocabulary_df.join(neighbors_df, "word", "left").select(
            "word",
            form["near"].alias("form"),
            coalesce(form["near"], "word").alias("root"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form["near_n"].alias("form_n"),
        )
        return materialize_result(
            _resolve_roots(workspace.stage(forms_df), ratio, workspace), "spellings"
        )


def find_near_words(
    vocabulary_df: DataFrame,
    workspace: Workspace,
    letters_per_shard: int = LETTERS_PER_SHARD,
) -> DataFrame:
    """Pair each `word` with every neighbor at edit distance 1 (`near`) and that neighbor's count (`near_n`).

    `vocabulary_df` holds distinct words and their counts (`word`, `n`). Neighbors differ by exactly one inserted,
    deleted or substituted code point, so the number of pairs per word is bounded by its length and the alphabet size.
    A search takes one step per letter, regardless of word length. The result is only valid while `workspace` is open.
    `letters_per_shard` controls the size of each index and does not affect the result.
    """
    spark = vocabulary_df.sparkSession
    keyed_df = _assign_blocking_keys(vocabulary_df, letters_per_shard, workspace)
    total_letters = keyed_df.agg(F.sum("length")).first()[0] or 0
    num_shards = max(
        total_letters // letters_per_shard, spark.sparkContext.defaultParallelism
    )
    output_schema = arrow_schema(_PAIRS_SCHEMA)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _search_shard(pa.concat_batches(batches)):
            yield pa.record_batch(columns, schema=output_schema)

    ship_library(spark)
    # Shards are small but CPU-heavy, so repartition explicitly to stop Spark from coalescing them by size.
    sharded_df = keyed_df.withColumn(
        "shard", pmod("family", lit(num_shards))
    ).repartition(num_shards, "shard")
    return sharded_df.groupBy("shard").applyInArrow(search, _PAIRS_SCHEMA)


def _assign_blocking_keys(
    vocabulary_df: DataFrame, letters_per_shard: int, workspace: Workspace
) -> DataFrame:
    """Return one row per word and blocking key (`family`) under which it could match another word.

    A block holds the words of a given `length`, or one letter shorter, that are identical outside the edit window
    from `first` to `last`. With a one-letter window, the block size is bounded by the alphabet size.
    """
    word, length, first, last = (
        col(name) for name in ("word", "length", "first", "last")
    )
    lengths = explode(array(F.length(word), F.length(word) + 1)).alias("length")
    pending_df = vocabulary_df.select("word", "n", lengths).withColumns(
        {"first": lit(0), "last": length - 1}
    )
    midpoint = shiftright(first + last, 1)
    half_windows = array(
        struct(first, midpoint.alias("last")),
        struct((midpoint + 1).alias("first"), last),
    )
    blocking_key = xxhash64(
        length, first, last, left(word, first), right(word, length - last - 1)
    )
    finalized_dfs = []
    while True:
        split_df = pending_df.select(
            "word", "n", "length", inline(half_windows)
        ).filter(first <= last)
        split_df = split_df.withColumn("family", blocking_key)
        block_sizes_df = split_df.groupBy("family").agg(
            F.sum("length").alias("letters")
        )
        sized_df = workspace.stage(
            lookup_join(split_df, block_sizes_df, ["family"]).filter(
                col("letters") > length
            )
        )
        needs_split = (col("letters") > letters_per_shard) & (first < last)
        finalized_dfs.append(sized_df.filter(~needs_split))
        pending_df = sized_df.filter(needs_split)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, finalized_dfs).drop("letters")


def _search_shard(entries: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    """Yield the word pairs at edit distance 1 within a shard.

    When lengths differ, only the longer word is queried. Insertions are derived by reversing the deletion pairs.
    """
    encoded = entries["word"].dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    index = WordIndex(words.to_pylist())
    lengths = pc.utf8_length(words).to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = entries["n"].to_numpy()
    length, first, last = (
        entries[name].to_numpy() for name in ("length", "first", "last")
    )
    directions = np.where(2 * first >= length, RIGHT, LEFT)
    for direction in (LEFT, RIGHT):
        query_rows = np.flatnonzero(
            (lengths[word_ids] == length) & (directions == direction)
        )
        for batch_rows in np.array_split(
            query_rows, len(query_rows) // SEARCH_BATCH_SIZE + 1
        ):
            query_ids, match_ids = index.one_edit_away(
                word_ids[batch_rows], first[batch_rows], last[batch_rows], direction
            )
            is_deletion = lengths[match_ids] < lengths[query_ids]
            query_ids, match_ids = np.append(
                query_ids, match_ids[is_deletion]
            ), np.append(match_ids, query_ids[is_deletion])
            yield [words.take(query_ids), words.take(match_ids), counts[match_ids]]


def _resolve_roots(
    forms_df: DataFrame, ratio: float, workspace: Workspace
) -> DataFrame:
    """Resolve `root` by pointer jumping, doubling the number of hops in each iteration.

    Each hop multiplies the word count by at least `ratio`, which bounds the chain length.
    """
    min_word_count, max_form_count = forms_df.agg(F.min("n"), F.max("form_n")).first()
    hops = 1
    while max_form_count and min_word_count * ratio**hops < max_form_count:
        next_hop_df = forms_df.filter(col("form").isNotNull()).select(
            col("word").alias("root"), col("root").alias("next")
        )
        updated_df = lookup_join(forms_df, next_hop_df, ["root"]).withColumn(
            "root", coalesce("next", "root")
        )
        forms_df = workspace.stage(updated_df.drop("next"))
        hops = 2 * hops
    return forms_df
