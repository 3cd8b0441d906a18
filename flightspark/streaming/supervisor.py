"""Supervise a streaming query: restart it from its checkpoint on failure and publish its metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from queue import Empty, SimpleQueue

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from flightspark.jobs.reporting import publish_gauges
from flightspark.jobs.retries import Retries
from flightspark.monitoring import gauges
from flightspark.sources.store import Store

# Spark may drop listener events under load, so check that the query is still active after this long without one.
POLL_TIMEOUT_SECONDS = 5

log = logging.getLogger(__name__)


def supervise(
    store: Store,
    stream_name: str,
    start_query: Callable[[], StreamingQuery],
    retry_policy: Retries = Retries(),
    renew_after: timedelta | None = None,
) -> None:
    """Run the query returned by `start_query` until it drains its backlog or is stopped.

    A failed batch is retried by restarting the query, which is safe because this package's jobs are idempotent.
    `retry_policy` applies per batch; once retries are exhausted, the exception is re-raised. A failed start also counts
    as an attempt, since the outage that failed a batch may outlast the retry delay. Each batch's row count and duration,
    and the number of consecutive failures, are published to the store as gauges for `stream_name`.

    A query's paths are fixed at startup. After running for `renew_after`, it is restarted the next time it is idle
    after a batch, so that `start_query` can refresh them.
    """
    listener = _EventQueueListener()
    consecutive_failures = 0
    store.spark.streams.addListener(listener)
    try:
        while True:
            query, started_at = None, datetime.now(UTC)
            try:
                query = start_query()
                for progress in listener.batches_of(query):
                    consecutive_failures = 0
                    publish_gauges(
                        store, gauges.batch_gauges(store.spark, stream_name, progress)
                    )
                    if (
                        renew_after is not None
                        and datetime.now(UTC) - started_at >= renew_after
                        and _is_idle(query)
                    ):
                        break
                else:
                    query.awaitTermination()
                    return
            except Exception:
                consecutive_failures += 1
                log.warning(
                    "the stream %s has failed %d times in a row",
                    stream_name,
                    consecutive_failures,
                    exc_info=True,
                )
                publish_gauges(
                    store,
                    gauges.failure_gauges(
                        store.spark,
                        stream_name,
                        consecutive_failures,
                        datetime.now(UTC),
                    ),
                )
                if not retry_policy.wait_for_another(consecutive_failures):
                    raise
            finally:
                if query is not None:
                    query.stop()
    finally:
        store.spark.streams.removeListener(listener)


def _is_idle(query: StreamingQuery) -> bool:
    return query.isActive and not query.status["isTriggerActive"]


class _EventQueueListener(StreamingQueryListener):
    """Queues events for the supervisor thread, since work done in a callback blocks all other listeners."""

    def __init__(self):
        self._events: SimpleQueue[tuple[str, StreamingQueryProgress | None]] = (
            SimpleQueue()
        )

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._events.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event) -> None:
        self._events.put((str(event.runId), None))

    def batches_of(self, query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
        """Yield the progress of each completed micro-batch until `query` terminates."""
        while True:
            was_active = query.isActive
            try:
                run_id, progress = self._events.get(timeout=POLL_TIMEOUT_SECONDS)
            except Empty:
                if was_active:
                    continue
                return
            if run_id == query.runId:
                if progress is None:
                    return
                if "addBatch" in progress.durationMs:
                    yield progress
