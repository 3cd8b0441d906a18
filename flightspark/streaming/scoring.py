"""Predict arrival delays from a stream of positions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightspark.jobs.scoring import PREDICTION_FIELDS, score
from flightspark.model.features import FEATURE_COLUMNS, build_scoring_features
from flightspark.model.registry import ModelCache
from flightspark.operators.schedule import current_legs
from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store, Transaction
from flightspark.streaming.batches import start_transactional_stream
from flightspark.tables import Table, record

PREDICTIONS = Table("predictions", record(**PREDICTION_FIELDS), dated_by="observed_at")


def start_scoring(
    store: Store,
    positions: DataFrame,
    read_legs: Callable[[], DataFrame],
    model_cache: ModelCache,
    as_of: datetime | None = None,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Score each streamed position of an active leg and append the result to `PREDICTIONS`.

    Each micro-batch reloads the legs and selects those active at `as_of`, which defaults to the processing time.
    It also gets the model from `model_cache`, so a newly promoted version is picked up without a restart.
    Positions of inactive legs, which make up most of a backlog, are filtered out on read.
    """

    def score_batch(txn: Transaction, batch: DataFrame, staging: StagingArea) -> None:
        legs = read_legs()
        now = as_of or datetime.now(UTC)
        # Add a dummy key: with no keys, Spark would skip the batch and omit its rows from the progress metrics.
        active_keys = (
            current_legs(legs, now)
            .select("unique_key")
            .union(store.spark.sql("SELECT ''"))
        )
        candidates = staging.stage(
            batch.join(staging.stage(active_keys), "unique_key", "left_semi")
        )
        features = build_scoring_features(candidates, legs, now)
        if not features.isEmpty():
            txn.append(PREDICTIONS, score(model_cache.get(), features))

    required_columns = [
        name
        for name in positions.columns
        if name in ("indice", "unique_key", "observed_at", *FEATURE_COLUMNS)
    ]
    return start_transactional_stream(
        positions.select(*required_columns),
        store,
        "scoring",
        score_batch,
        trigger_interval,
        staged=False,
    )
