"""Shared helpers for normalizing the document table and staging intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from flightspark.sources.folders import StagingArea, new_temp_path, materialize_parquet

SETTINGS = {
    # Document rows are large, so use small batches to limit Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the resulting table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
NUM_FOLDS = 5

_active_workspace: ContextVar[Workspace | None] = ContextVar("holder", default=None)


def configure_session(spark: SparkSession) -> None:
    """Apply the recommended `SETTINGS` without overriding values already set on the session. Called by entry points."""
    for name, value in SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_cols`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Like `documents`, but with one row per id, for operators that group by id.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    """
    return deduplicate_by_id(documents(docs))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each non-null `doc_id`. Text is shuffled only if there are duplicate ids."""
    valid_df = docs.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_df
    sort_key = struct("text", xxhash64(to_json(struct("*"))))
    return (
        valid_df.groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id is non-null and not in `rejected`, keeping all columns.

    The rejected ids are materialized first, so Spark knows their size and shuffles the text only when necessary.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    rejected_ids = materialize_result(rejected.select("doc_id"), "rejected")
    return valid_df.join(
        rejected_ids, valid_df["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A-Z in `text`."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def assign_fold() -> Column:
    """Return a document's holdout fold (0 to 4): the CRC-32 of its id as a string, modulo 5."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


class Workspace(StagingArea):
    """A staging area that can also store the results of operators called within a job."""

    @contextmanager
    def holding_results(self) -> Iterator[None]:
        """Redirect `materialize_result` output to this workspace within the block, so both are cleaned up together."""
        token = _active_workspace.set(self)
        try:
            yield
        finally:
            _active_workspace.reset(token)


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a table that outlives the operator, in the active workspace if any, or else the shared folder."""
    workspace = _active_workspace.get()
    return (
        workspace.stage(df)
        if workspace
        else materialize_parquet(df, new_temp_path(df.sparkSession, purpose))
    )
