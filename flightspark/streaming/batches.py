"""Write a stream's micro-batches to a store with exactly-once semantics.

Rows can arrive hours late and must still be processed, so no job here sets a watermark. Where Spark's state
would then grow unbounded, a job keeps its processed rows in date-partitioned tables. To detect duplicates, a
batch reads only the partitions that its own rows belong to.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store, Transaction

POLL_PERIOD = timedelta(minutes=2)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, int, StagingArea], None],
    every: timedelta | None,
    staged: bool = True,
) -> StreamingQuery:
    """Call `handler` on each micro-batch. `every` is the trigger interval; None processes the backlog and stops.

    If `staged`, the batch is materialized first. That evaluates it once however often `handler` uses it,
    and moves it to the store's session, where adaptive query execution is enabled. A `handler` that needs only
    a small subset of the batch may stage that subset itself instead.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with StagingArea(store.spark) as staging:
            handler(staging.stage(batch) if staged else batch, batch_id, staging)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_transactional_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame, StagingArea], None],
    every: timedelta | None,
    staged: bool = True,
) -> StreamingQuery:
    """Like `start_stream`, with each batch applied in one transaction.

    The batch ID is committed with the batch's writes. On restart Spark replays the last batch, which
    either was never committed or is recognized by its ID and skipped.
    """
    last_batch_key = f"{name}.last_batch"

    def handle_batch(batch: DataFrame, batch_id: int, staging: StagingArea) -> None:
        with store.transaction() as txn:
            if batch_id > txn.marks.get(last_batch_key, -1):
                apply_batch(txn, batch, staging)
                txn.marks[last_batch_key] = batch_id

    return start_stream(stream_df, store, name, handle_batch, every, staged)
