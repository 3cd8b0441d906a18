"""Streaming ingestion from a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightspark.jobs.ingest import (
    APPLIED_SNAPSHOTS,
    IngestHooks,
    hand_on,
    ingest_from_landing,
)
from flightspark.jobs.retries import Retries
from flightspark.jobs.supervision import supervise_ingest
from flightspark.sources.feed import DEFAULT_PREFIX, Prefixes
from flightspark.sources.files import ensure_parallelism
from flightspark.sources.store import Store, collect_days
from flightspark.streaming.batches import start_stream


def start_ingest(
    store: Store,
    snapshots_df: DataFrame,
    landing_dir: str,
    prefixes: Prefixes = DEFAULT_PREFIX,
    every: timedelta | None = None,
    run_downstream: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Ingest a stream of complete poll snapshots. Their pages and weather must already be in `landing_dir`.

    Snapshots that were already applied are skipped, so replaying a batch or file is idempotent.
    If `run_downstream` is given, the stored positions are forwarded and it consumes them before the batch completes.
    """

    def handle_batch(batch: DataFrame, *_) -> None:
        hooks = IngestHooks(after_writes=hand_on) if run_downstream else IngestHooks()
        ingest_from_landing(
            store,
            ensure_parallelism(batch, "snapshot_id"),
            landing_dir,
            prefixes,
            hooks,
        )
        if run_downstream:
            run_downstream()

    return start_stream(snapshots_df, store, "ingest", handle_batch, every)


def start_supervised_ingest(
    store: Store,
    snapshots_df: DataFrame,
    landing_dir: str,
    retry_policy: Retries = Retries(),
    prefixes: Prefixes = DEFAULT_PREFIX,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run `supervise_ingest` for the dates in each batch of `snapshots_df`, which must stream from `landing_dir`."""

    def handle_batch(batch: DataFrame, *_) -> None:
        supervise_ingest(
            store,
            landing_dir,
            retry_policy,
            prefixes,
            days=collect_days(APPLIED_SNAPSHOTS, batch),
        )

    return start_stream(snapshots_df, store, "supervised-ingest", handle_batch, every)
