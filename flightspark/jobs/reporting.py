"""Publish the gauge metrics that jobs set while they run.

Gauges are published in a separate transaction after a job commits its tables, so publishing can fail or the job can
stop in between. A job that derives gauges from a log therefore records the *pending* days along with its tables, and
commits an acknowledgement along with its gauges. Unacknowledged days stay pending and are backfilled by the next run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import date
from itertools import count

from pyspark.sql import DataFrame

from flightspark.monitoring.gauges import greatest_settings
from flightspark.sources.store import Store, Transaction, collect_days
from flightspark.tables import METRIC_SAMPLES, Table

# Reusing this table name lets a store serve as the data directory for any monitoring query.
OWN_SAMPLES = replace(METRIC_SAMPLES, dated_by="ts")
# Maximum number of retries after a commit conflict with another job publishing gauges.
MAX_RIVALS = 10

log = logging.getLogger(__name__)


def publish_gauges(
    store: Store, settings: DataFrame, receipts: Mapping[str, str] | None = None
) -> None:
    """Upsert the gauge values in `settings` into `OWN_SAMPLES`, keyed by gauge and timestamp.

    Other samples are preserved, and jobs may publish concurrently. Errors are logged rather than raised, so that a
    metrics failure never fails a job. `receipts` are metadata entries committed atomically with the samples.
    """
    try:
        samples = greatest_settings(settings)
        days = collect_days(OWN_SAMPLES, settings)
        for retries in count():
            try:
                with store.keeper(OWN_SAMPLES).transaction() as txn:
                    unchanged_samples = txn.read(OWN_SAMPLES, days).join(
                        samples, ["sample_id", "ts"], "left_anti"
                    )
                    txn.replace_days(
                        OWN_SAMPLES, days, unchanged_samples.unionByName(samples)
                    )
                    txn.marks.update(receipts or {})
                return
            except FileExistsError:
                if retries == MAX_RIVALS:
                    raise
    except Exception:
        log.exception("could not publish gauges to %s", store.root)


def mark_gauges_pending(
    store: Store, txn: Transaction, job_log: Table, days: Collection[date]
) -> None:
    """Add the `days` of `job_log` written by `txn` to the days whose gauges are pending."""
    pending_days = sorted(map(str, {*days, *_get_pending_days(store, txn, job_log)}))
    txn.marks[_pending_gauges_key(job_log)] = {
        "edition": txn.edition(job_log),
        "days": pending_days,
    }


def publish_pending_gauges(
    store: Store, job_log: Table, to_gauges: Callable[[DataFrame], DataFrame]
) -> None:
    """Convert any pending days of `job_log` with `to_gauges` and publish them. Errors are logged, not raised."""
    try:
        txn = Transaction(store)
        key = _pending_gauges_key(job_log)
        if days := _get_pending_days(store, txn, job_log):
            publish_gauges(
                store,
                to_gauges(txn.read(job_log, days)),
                {key: txn.marks[key]["edition"]},
            )
    except Exception:
        log.exception("could not read the gauges that are owed to %s", store.root)


def _get_pending_days(store: Store, txn: Transaction, job_log: Table) -> list[date]:
    pending = txn.marks.get(_pending_gauges_key(job_log))
    if pending is None or pending["edition"] == _get_last_published_version(
        store, job_log
    ):
        return []
    return list(map(date.fromisoformat, pending["days"]))


def _get_last_published_version(store: Store, job_log: Table) -> str | None:
    """Return the last published version of the log. Publishing is idempotent, so a read error safely returns None."""
    try:
        return Transaction(store.keeper(OWN_SAMPLES)).marks.get(
            _pending_gauges_key(job_log)
        )
    except Exception:
        log.exception("could not tell which gauges %s has", store.root)
        return None


def _pending_gauges_key(job_log: Table) -> str:
    return f"{job_log.name}.gauges"
