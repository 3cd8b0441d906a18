"""End-to-end streaming job: ingest polls, predict delays for new positions, and update the live map."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightspark.jobs.ingest import HANDED_ON
from flightspark.jobs.scoring import score
from flightspark.model.features import build_point_in_time_features
from flightspark.model.registry import ModelCache
from flightspark.sources.feed import DEFAULT_PREFIX, Prefixes
from flightspark.sources.store import Store
from flightspark.streaming.ingest import start_ingest
from flightspark.streaming.last_position import LIVE_MAP, last_positions
from flightspark.streaming.scoring import PREDICTIONS
from flightspark.tables import POSITIONS


def start_tracking(
    store: Store,
    snapshots: DataFrame,
    landing_path: str,
    model_cache: ModelCache,
    prefixes: Prefixes = DEFAULT_PREFIX,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run `start_ingest` and update `PREDICTIONS` and `LIVE_MAP` after each micro-batch.

    A position is scored if its leg was active immediately after its own poll; later polls never revise that decision.
    Ingestion stores and enqueues positions in one transaction, and a second transaction dequeues them and writes
    their results. An interruption between the two therefore causes no data loss or duplicates.
    """

    def process_new_positions() -> None:
        with store.transaction() as txn:
            new_positions = txn.read(HANDED_ON)
            features = build_point_in_time_features(new_positions)
            if not features.isEmpty():
                txn.append(PREDICTIONS, score(model_cache.get(), features))
            if txn.has(LIVE_MAP):
                txn.replace(LIVE_MAP, last_positions(new_positions, txn.read(LIVE_MAP)))
            else:
                txn.replace(LIVE_MAP, last_positions(txn.read(POSITIONS)))
            txn.clear(HANDED_ON)

    return start_ingest(
        store, snapshots, landing_path, prefixes, every, process_new_positions
    )
