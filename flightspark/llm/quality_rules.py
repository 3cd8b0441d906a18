"""Quality filters for documents that are too short, too repetitive, or perplexity outliers for their language."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flightspark.llm import kneser_ney
from flightspark.llm.arrays import count_per_run, owners
from flightspark.llm.corpus import Workspace, documents, materialize_result
from flightspark.llm.tasks import MEGABYTE, Columns, map_batches, slice_batches
from flightspark.llm.texts import (
    SPACE_BYTE,
    WHITESPACE_TABLE,
    Words,
    hash_spans,
    concat_text_bytes,
    hash_with_text_index,
)
from flightspark.operators.joins import lookup_join, semi_join
from flightspark.operators.rows import first_per_key

SYMBOLS = b"#*$%&|<>"
SLICE_BYTES = 4 * MEGABYTE

_IS_SYMBOL = bytes(code in SYMBOLS for code in range(256))
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, language string, text_hash long"
)
_MODEL_COLUMNS = ["model", "other"]
_PERPLEXITY_COLUMNS = ("perplexity", "lower_band", "upper_band")


class TextMetrics(NamedTuple):
    """Per-text counts for a batch of texts, with words split on ASCII whitespace.

    `word_chars` counts code points in words and `n_symbols` counts characters in `SYMBOLS`. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line. `n_repeat_words` counts words in trigrams that occur more than once.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the perplexity filter.

    A document fails the base rules if it has fewer than `min_words` words or over `max_repeat_percent` repeated words.
    Passing documents with at most `max_symbols_per_word` count as *prose*, which is used to fit the byte n-gram models
    (of order `order`) and the perplexity bands. A language's band extends `fence` interquartile ranges beyond the
    quartiles of its prose's log perplexity, and by at least a factor of `min_ratio`, so a clean corpus loses no rows.

    A language's *evidence* is a confidence weight that rises from 0 at one distinct prose text to 1 at `ample_texts`.
    The `hosts` languages with the most prose serve as fallbacks for low-resource languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    order: int = 5
    fence: float = 3.0
    min_ratio: float = 1.75
    ample_texts: int = 20
    hosts: int = 8

    def base_failed(self, metrics: TextMetrics) -> np.ndarray:
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), language_col: str = "lang"
) -> DataFrame:
    """Return each row's `doc_id`, `TextMetrics`, `base_failed`, `language`, `perplexity`, band and `kept` flag.

    A row is kept if it passes the base rules and its perplexity is between `lower_band` and `upper_band`.
    Each language is split into two folds by text hash, and perplexity is the geometric mean under both folds' models.
    The in-fold model alone would favor texts it was trained on, and the out-of-fold model alone over-penalizes rare
    passages.

    A model trained on only a few texts overfits them, whatever their quality. A language's own perplexity and band are
    therefore weighted by its evidence, and the rest comes from the fallback language with the lowest perplexity.

    Rows with a null `language_col`, or all rows if the column is absent, get the empty string as their language.
    Without any prose there is no band and no row is kept. A null or empty text has zero counts and fails, and a very
    long text takes about thirty times its size in memory. Duplicate rows are all counted and each gets its own result.
    """
    language = (
        col(language_col).cast("string") if language_col in docs.columns else lit(None)
    )
    docs = documents(docs, coalesce(language, lit("")).alias("language")).withColumn(
        "text_hash", xxhash64("text")
    )

    def compute_metric_columns(batch: pa.RecordBatch) -> Columns:
        metrics = compute_text_metrics(batch["text"])
        return [
            batch["doc_id"],
            *metrics,
            rules.base_failed(metrics),
            batch["language"],
            batch["text_hash"],
        ]

    with Workspace(docs.sparkSession) as workspace:
        with workspace.holding_results():
            model = _train_on_prose(_assign_models(docs, "language"), rules)
            scored = model.perplexities(
                _assign_models(docs, "language"),
                _MODEL_COLUMNS,
                compute_metric_columns,
                _METRICS_SCHEMA,
                SLICE_BYTES,
            )
            bands = workspace.stage(_compute_perplexity_bands(scored, rules))
            evaluated = _blend_with_fallback_languages(
                lookup_join(scored, bands, ["language"]), docs, model, bands, rules
            )
        in_band = coalesce(
            col("perplexity").between(col("lower_band"), col("upper_band")), lit(False)
        )
        evaluated = evaluated.withColumn("kept", ~col("base_failed") & in_band)
        return materialize_result(
            evaluated.drop("text_hash", "texts", "evidence"), "quality-verdicts"
        )


def compute_text_metrics(texts: pa.Array) -> TextMetrics:
    """Compute the `TextMetrics` of `texts`."""
    slice_metrics = [
        _compute_slice_metrics(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    return TextMetrics(
        *np.hstack([np.empty((len(TextMetrics._fields), 0), np.int64), *slice_metrics])
    )


def _compute_slice_metrics(texts: pa.Array) -> TextMetrics:
    words = Words.of(texts, WHITESPACE_TABLE)
    content, bounds = concat_text_bytes(texts, after=b"\n")
    byte_values = np.frombuffer(words.content, np.uint8)
    n_skipped_bytes = count_per_run(
        (byte_values == SPACE_BYTE) | (byte_values & 0xC0 == 0x80), bounds
    )
    n_symbols = count_per_run(
        np.frombuffer(content.translate(_IS_SYMBOL), bool), bounds
    )

    line_bounds = np.append(
        0, np.flatnonzero(np.frombuffer(content, np.uint8) == ord("\n")) + 1
    )
    text_line_bounds = np.searchsorted(line_bounds, bounds)
    line_hashes = hash_with_text_index(
        hash_spans(content, line_bounds[:-1], np.diff(line_bounds)),
        owners(text_line_bounds),
    )
    has_word = np.diff(np.searchsorted(words.starts, line_bounds)) > 0
    n_dup_lines = count_per_run(
        pd.Index(line_hashes).duplicated() & has_word, text_line_bounds
    )

    ends_dup_trigram = pd.Index(
        hash_with_text_index(words.ngrams(3), words.owners)
    ).duplicated(keep=False)
    n_repeat_words = count_per_run(
        ends_dup_trigram
        | np.roll(ends_dup_trigram, -1)
        | np.roll(ends_dup_trigram, -2),
        words.bounds,
    )
    return TextMetrics(
        words.counts,
        np.diff(bounds) - n_skipped_bytes,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
    )


def _assign_models(docs: DataFrame, language_col: str) -> DataFrame:
    """Add the names of each text's in-fold (`model`) and out-of-fold (`other`) models for its language."""
    fold = col("text_hash") < 0
    return docs.withColumns(
        {
            "model": concat_ws(" ", fold, language_col),
            "other": concat_ws(" ", ~fold, language_col),
        }
    )


def _train_on_prose(docs: DataFrame, rules: QualityRules) -> kneser_ney.ByteModel:
    def count_prose_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, SLICE_BYTES):
            metrics = compute_text_metrics(batch["text"])
            has_few_symbols = (
                metrics.n_symbols <= rules.max_symbols_per_word * metrics.n_words
            )
            prose = batch.filter(~rules.base_failed(metrics) & has_few_symbols)
            yield from kneser_ney.count_ngrams(
                prose["model"], prose["text"], rules.order
            )

    return kneser_ney.estimate_model(
        map_batches(docs, count_prose_ngrams, kneser_ney.COUNTS_SCHEMA), rules.order
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each `language` with its perplexity band, number of distinct prose `texts` and `evidence` weight."""
    is_prose = ~col("base_failed") & (
        col("n_symbols") <= rules.max_symbols_per_word * col("n_words")
    )
    # Rounding leaves a few thousand distinct values, so exact quartiles need little memory at any row count.
    log_perplexity = when(is_prose, F.round(log("perplexity"), 3)).alias("level")
    histogram = scored.groupBy("language", log_perplexity).agg(
        count("*").alias("rows"),
        count_distinct(when(is_prose, col("text_hash"))).alias("texts"),
    )
    quartiles = percentile("level", [0.25, 0.75], col("rows")).alias("quartiles")
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = greatest(rules.fence * (q3 - q1), lit(math.log(rules.min_ratio)))
    evidence = least(
        greatest(col("texts") - 1, lit(0)) / (rules.ample_texts - 1), lit(1.0)
    )
    return (
        histogram.groupBy("language")
        .agg(quartiles, F.sum("texts").alias("texts"))
        .withColumns(
            {
                "lower_band": exp(q1 - margin),
                "upper_band": exp(q3 + margin),
                "evidence": evidence,
            }
        )
        .drop("quartiles")
    )


def _blend_with_fallback_languages(
    scored: DataFrame,
    docs: DataFrame,
    model: kneser_ney.ByteModel,
    bands: DataFrame,
    rules: QualityRules,
) -> DataFrame:
    """Blend the perplexity and band of each text in a low-resource language with those of its best fallback language."""
    low_resource = bands.where(col("evidence") < 1)
    top_languages = (
        bands.where(col("evidence") > 0)
        .orderBy(desc("texts"), "language")
        .limit(rules.hosts)
    )
    if low_resource.isEmpty() or not (
        fallback_languages := [row.language for row in top_languages.collect()]
    ):
        return scored
    candidates = semi_join(docs, low_resource, ["language"]).withColumn(
        "language", explode(lit(fallback_languages))
    )
    schema = "text_hash long, language string"
    fallback_scores = model.perplexities(
        _assign_models(candidates, "language"),
        _MODEL_COLUMNS,
        lambda batch: [batch["text_hash"], batch["language"]],
        schema,
    )
    order_by = [-col("evidence"), "perplexity", "language"]
    best_fallback = first_per_key(
        lookup_join(fallback_scores, bands, ["language"]), ["text_hash"], order_by
    )
    fallback_weight = zeroifnull((1 - col("evidence")) * col("host.evidence"))

    def blend(name: str) -> Column:
        primary = coalesce(name, f"host.{name}")
        fallback = coalesce(f"host.{name}", name)
        return primary * (fallback / primary) ** fallback_weight

    joined = lookup_join(
        scored,
        best_fallback.select(
            "text_hash", struct("evidence", *_PERPLEXITY_COLUMNS).alias("host")
        ),
        ["text_hash"],
    )
    return joined.withColumns({name: blend(name) for name in _PERPLEXITY_COLUMNS}).drop(
        "host"
    )
