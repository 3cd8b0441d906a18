"""Compute exact token counts without encoding full documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightspark.llm.arrays import owners
from flightspark.llm.corpus import documents, materialize_result, deduplicate_documents
from flightspark.llm.lookups import HEAD_KEYS, ExtractedKeys, sum_over_keys
from flightspark.llm.tasks import MEGABYTE, Columns, map_batches, map_batch_slices
from flightspark.llm.tokens import load_tokenizer, pre_tokens


def count_tokens(
    docs: DataFrame, tokenizer_path: str, head_keys: int = HEAD_KEYS
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` and `n_tokens` under the given tokenizer, without added tokens.

    Each distinct pre-token in the corpus is encoded once to count its pieces. That lookup table is joined to each
    document's pre-token frequencies and the products are summed; see `sum_over_keys` for `head_keys`.

    A null or empty text has 0 bytes and 0 tokens. Duplicate and null IDs are handled as in `deduplicate_documents`.
    Even very long texts are pre-tokenized in one pass, which takes a few dozen times their size in memory.
    """
    docs = deduplicate_documents(docs)
    lookup_df = materialize_result(
        count_pre_token_pieces(docs, tokenizer_path), "pre-tokens"
    ).withColumnRenamed("pre_token", "key")
    sums_df = sum_over_keys(
        docs, _extract_pre_token_keys, ["n_bytes"], lookup_df, head_keys
    )
    return sums_df.select(
        "doc_id",
        col("n_bytes").cast("long"),
        col("pieces").cast("long").alias("n_tokens"),
    )


def count_pre_token_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `pre_token` in `docs` with its frequency (`uses`) and subword token count (`pieces`)."""

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            pre_token_values = batch["pre_token"].to_numpy(zero_copy_only=False)
            yield [
                *batch.columns,
                [len(tokenizer.ids(pre_token)) for pre_token in pre_token_values],
            ]

    partial_counts_df = map_batch_slices(
        documents(docs), _count_pre_tokens, "pre_token string, uses long", 8 * MEGABYTE
    )
    counts_df = partial_counts_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return map_batches(
        counts_df, add_piece_counts, "pre_token string, uses long, pieces long"
    )


def _count_pre_tokens(part: pa.RecordBatch) -> Columns:
    return pre_tokens(part["text"])[0].value_counts().flatten()


def _extract_pre_token_keys(texts: pa.Array) -> ExtractedKeys:
    pre_token_values, bounds = pre_tokens(texts)
    return ExtractedKeys(
        owners(bounds), pre_token_values, [pc.binary_length(texts).to_numpy()]
    )
