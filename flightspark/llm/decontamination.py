"""Detect benchmark passages in documents using winnowing (Schleimer et al., SIGMOD 2003), in pure Spark SQL.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is a fixed number of
consecutive words from a benchmark item; a shorter, non-empty item forms a single window.

A *fingerprint* is the minimum n-gram hash in a sequence of `span` words. It depends only on those words, so any
document containing a window also has the fingerprint of the window's first `span` words. Documents and windows are
joined on fingerprint, and each match is expanded to the surrounding candidate windows, which are then compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flightspark.llm.corpus import (
    lower_ascii,
    materialize_result,
    deduplicate_documents,
)
from flightspark.operators.joins import lookup_join

WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
MAX_BROADCAST_WINDOWS = 5_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
    broadcast_threshold: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return the documents that contain a window from any item in `benchmark` (`item_id`, `text`).

    Each row has the `doc_id`, the sorted `item_ids` as strings, the `spans` of matched words as zero-based
    `first_word` and `last_word` positions, and `n_hit`, the number of matched words.

    If the benchmark has at most `broadcast_threshold` distinct windows, their fingerprints are broadcast and only
    matches are shuffled. Larger benchmarks use a shuffle join that splits skewed passages, with the same result.

    Null text has no words. Items with a null id still match but are omitted from `item_ids`, and duplicate items count
    once. Duplicate and null document ids are handled as in `deduplicate_documents`. All words and hashes of a document
    are held in memory at once, so a very long text uses about 10 times its size.
    """
    if not 1 <= ngram_size <= window_size:
        raise ValueError(
            f"grams of {ngram_size} words do not fit into windows of {window_size}"
        )
    docs = deduplicate_documents(docs)
    windows = materialize_result(
        _build_benchmark_windows(benchmark, window_size, ngram_size),
        "benchmark-windows",
    )
    counts_by_span = dict(windows.groupBy("span").count().collect()) or {window_size: 0}
    use_broadcast = sum(counts_by_span.values()) <= broadcast_threshold
    candidate_dfs = (
        _find_candidate_passages(
            docs, windows, window_size, span, min(ngram_size, span), use_broadcast
        )
        for span in sorted(counts_by_span)
    )
    matches = reduce(DataFrame.union, candidate_dfs).join(
        windows.select("passage", "item_ids"), "passage"
    )

    matches_by_doc = matches.groupBy("doc_id").agg(
        _collect_distinct(sequence("first_word", "last_word")).alias("hit"),
        _collect_distinct(col("item_ids")).alias("item_ids"),
    )
    return matches_by_doc.select(
        "doc_id",
        "item_ids",
        _consecutive_ranges("hit").alias("spans"),
        F.size("hit").cast("long").alias("n_hit"),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, ngram_size: int = 5
) -> DataFrame:
    """Like `find_contamination`, but add `n_words` and include every document. Clean documents have empty arrays."""
    word_counts = deduplicate_documents(docs).select(
        "doc_id", regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    report = lookup_join(
        word_counts,
        find_contamination(docs, benchmark, window_size, ngram_size),
        ["doc_id"],
    )
    array_cols = {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    return report.fillna({"n_hit": 0}).withColumns(array_cols)


def _extract_words() -> Column:
    return regexp_extract_all(lower_ascii("text"), lit(WORD_PATTERN), 0)


def _gram_hashes(ngram_size: int) -> Column:
    """Return the hash of the n-gram starting at each position in `words`."""
    return transform(
        "words",
        lambda word, i: xxhash64(
            word, *(get("words", i + offset) for offset in range(1, ngram_size))
        ),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return each distinct window as a `passage`, with its `item_ids` and the winnowing `span` used to find it.

    Short items need a shorter span. Only a few span sizes are used, since each requires a pass over the documents.
    """
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words().alias("words")
    )
    n_words = F.size("words")
    starts = when(
        n_words > 0, sequence(lit(1), greatest(n_words - window_size + 1, lit(1)))
    )
    exploded_df = items.select("item_id", "words", explode(starts).alias("start"))
    passage = array_join(F.slice("words", col("start"), window_size), " ").alias(
        "passage"
    )
    span = greatest(
        *(
            when(n_words >= size, size)
            for size in (window_size, ngram_size, min(2, ngram_size), 1)
        )
    ).alias("span")
    return exploded_df.groupBy(passage, span).agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_candidate_passages(
    docs: DataFrame,
    windows: DataFrame,
    window_size: int,
    span: int,
    ngram_size: int,
    use_broadcast: bool,
) -> DataFrame:
    """Return the passages of `docs` that have the same fingerprint, at the same offset, as a window with this `span`."""
    hashes_per_span = span - ngram_size + 1
    span_windows = windows.filter(col("span") == span).select(
        split("passage", " ").alias("words")
    )
    span_windows = span_windows.select(
        F.size("words").alias("length"),
        F.slice(_gram_hashes(ngram_size), 1, hashes_per_span).alias("grams"),
    )
    extent = struct(
        (array_position("grams", array_min("grams")) - 1).cast("int").alias("before"),
        "length",
    )
    benchmark_fingerprints = span_windows.groupBy(
        array_min("grams").alias("fingerprint")
    ).agg(collect_set(extent).alias("reaches"))

    context_start = greatest(col("at") - (hashes_per_span - 1), lit(0))
    doc_fingerprints = _winnow(docs, span, ngram_size).select(
        "doc_id",
        "fingerprint",
        "at",
        F.slice("words", context_start + 1, hashes_per_span - 1 + window_size).alias(
            "around"
        ),
    )
    matches = (
        doc_fingerprints.join(broadcast(benchmark_fingerprints), "fingerprint")
        if use_broadcast
        else lookup_join(doc_fingerprints, benchmark_fingerprints, ["fingerprint"])
    )

    def extract_passage(extent: Column) -> Column:
        first = greatest(col("at") - extent["before"], lit(0))
        words = F.slice("around", first - context_start + 1, extent["length"])
        last = first + F.size(words) - 1
        return struct(
            first.alias("first_word"),
            last.alias("last_word"),
            array_join(words, " ").alias("passage"),
        )

    return matches.select("doc_id", inline(transform("reaches", extract_passage)))


def _winnow(docs: DataFrame, span: int, ngram_size: int) -> DataFrame:
    """Return one row per document `fingerprint`, with its word position in `at`. Ties go to the leftmost hash.

    This runs for every word, so the expressions are kept small: the JVM will not JIT-compile an overly long loop.
    """
    hashed_df = docs.select("doc_id", _extract_words().alias("words")).withColumn(
        "grams", _gram_hashes(ngram_size)
    )
    n_words = F.size("words")
    start = col("start")
    hashes_per_span = span - ngram_size + 1
    spans_df = hashed_df.withColumn(
        "start", explode(when(n_words >= span, sequence(lit(0), n_words - span)))
    )
    outgoing_hash, *span_hashes = (
        get("grams", start + offset) for offset in range(-1, hashes_per_span)
    )
    # As the span slides, the fingerprint can change only if the outgoing or incoming hash is the minimum.
    changed_df = spans_df.filter(
        (start == 0)
        | (least(outgoing_hash, span_hashes[-1]) == least(outgoing_hash, *span_hashes))
    )
    return (
        changed_df.withColumn("grams", F.slice("grams", start + 1, hashes_per_span))
        .withColumn("fingerprint", array_min("grams"))
        .withColumn(
            "at", start + array_position("grams", col("fingerprint")).cast("int") - 1
        )
    )


def _collect_distinct(array_col: Column) -> Column:
    """Aggregate an array column into one sorted array of its distinct elements."""
    return sort_array(array_distinct(flatten(collect_set(array_col))))


def _consecutive_ranges(positions_col: str) -> Column:
    """Return the first and last value of each run of consecutive integers in a sorted array."""
    starts = F.filter(
        positions_col, lambda pos, i: ~get(positions_col, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions_col, lambda pos, i: ~get(positions_col, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first_word"), last.alias("last_word")),
    )
