"""Unattended ingest that retries failed polls, continues past unanswered ones, and logs every attempt.

As in the regular ingest, pending polls are applied as one batch, so an attempt on a backlog counts for each of its polls.
A backlog that keeps failing is bisected so that one bad poll does not block earlier ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from flightspark.functions.times import from_micros, utc_date
from flightspark.jobs import ingest
from flightspark.jobs.ingest import (
    APPLIED_SNAPSHOTS,
    POLLS_PER_RUN,
    RUN_LOG,
    SCRAPE_LIST,
    IngestRunResult,
    IngestHooks,
)
from flightspark.jobs.leg_index import index_legs
from flightspark.jobs.load import compute_load_stats, last_indice, table_sizes
from flightspark.jobs.reporting import OWN_SAMPLES
from flightspark.jobs.retries import Retries
from flightspark.monitoring.gauges import LOADED_ROWS
from flightspark.monitoring.series import label
from flightspark.operators.joins import lookup_join
from flightspark.operators.rows import alias_columns, union_by_name
from flightspark.session import side_jobs
from flightspark.sources.feed import DEFAULT_PREFIX, Prefixes, is_request_successful
from flightspark.sources.files import (
    read_landing_days,
    read_landing_since,
    ensure_parallelism,
)
from flightspark.sources.store import Store, Transaction
from flightspark.tables import TIMESTAMP, INT, LONG, SNAPSHOTS, STRING, Table, record

SUCCESS, INTERRUPTED, SOURCE_ERROR = "success", "interrupted", "source_error"
ROW_COUNT_COLUMNS = {
    "static": "route_rows",
    "dynamic": "leg_rows",
    "live": "position_rows",
}

ATTEMPT_LOG = Table(
    "ingest_attempts",
    record(
        observed_at=TIMESTAMP,
        attempt=INT,
        outcome=STRING,
        error=STRING,
        **dict.fromkeys(ROW_COUNT_COLUMNS.values(), LONG),
    ),
    dated_by="observed_at",
)
SCRAPE_LISTS = replace(SCRAPE_LIST, name="scrape_lists", dated_by="observed_at")
TIMED_OUT_LEGS = Table(
    "timed_out_legs",
    record(observed_at=TIMESTAMP, unique_key=STRING, callsign=STRING, icao24=STRING),
    dated_by="observed_at",
)

log = logging.getLogger(__name__)


class FaultInjection(RuntimeError):
    """A deliberately injected failure, used to verify that the ingest recovers."""


class _Backlog(NamedTuple):
    """Landed `snapshots` and their pending poll timestamps in microseconds, split into `answered` and `lost` (no response)."""

    snapshots: DataFrame
    answered: list[int]
    lost: list[int]

    def until(self, cutoff: int) -> _Backlog:
        answered, lost = (
            [poll for poll in polls if poll <= cutoff]
            for polls in (self.answered, self.lost)
        )
        return _Backlog(
            self.snapshots.filter(unix_micros("observed_at") <= cutoff), answered, lost
        )

    def halves(self) -> tuple[_Backlog, _Backlog]:
        """Split the backlog at the midpoint of its answered polls. The halves must be applied in order."""
        first = self.until(self.answered[len(self.answered) // 2 - 1])
        return first, _Backlog(
            self.snapshots,
            self.answered[len(first.answered) :],
            self.lost[len(first.lost) :],
        )


def supervise_ingest(
    store: Store,
    landing_dir: str,
    retry_policy: Retries = Retries(),
    prefixes: Prefixes = DEFAULT_PREFIX,
    *,
    drill: bool = False,
    days: Collection[date] | None = None,
    since: date | None = None,
    polls_per_run: int = POLLS_PER_RUN,
) -> None:
    """Ingest pending polls from `landing_dir`, optionally limited to specific `days` or those landed `since` a date.

    A poll with no feed response is rechecked according to `retry_policy` and then abandoned; later polls still run.
    Any other failure leaves the tables unchanged and is retried under the same policy. If it persists, the backlog is
    bisected recursively and each part is tried once, oldest first. This recovers a backlog that was merely too large.
    Otherwise the error from the first poll that fails on its own is raised: earlier polls are committed and later ones
    stay pending. Every attempt is logged, except failures to read the landed snapshots, which are not yet tied to a poll.
    If `drill` is true, a fault is injected into the first attempt at the first answered poll, between its legs and positions.

    `SCRAPE_LISTS`, `TIMED_OUT_LEGS` and a poll's success record are committed atomically with its rows.
    """

    def fetch_backlog() -> _Backlog:
        return retry_policy.run(
            "look for polls",
            lambda: _fetch_backlog(store, landing_dir, days, since, polls_per_run),
        )

    def run_attempt(batch: _Backlog) -> None:
        nonlocal drill
        inject_fault = drill and bool(batch.answered)
        drill = drill and not inject_fault
        try:
            _attempt_ingest(store, batch, landing_dir, prefixes, inject_fault)
        except Exception as error:
            _log_failure(store, batch, batch.answered, INTERRUPTED, repr(error))
            raise

    ingest.report_polls(store)
    while (backlog := fetch_backlog()).answered or backlog.lost:
        cutoff = (
            backlog.answered[0]
            if drill and backlog.answered
            else max(backlog.answered + backlog.lost)
        )
        backlog = _wait_for_responses(
            store,
            backlog.until(cutoff),
            lambda: fetch_backlog().until(cutoff),
            retry_policy,
        )
        _process_with_bisection(backlog, run_attempt, retry_policy)


def build_attempt_report(store: Store) -> DataFrame:
    """Return all attempts, adding the poll's scrape, closed leg and reported position counts to successful ones."""
    loaded_samples = store.read(OWN_SAMPLES).filter(
        (col("metric") == LOADED_ROWS) & (label("table") == "live")
    )
    poll_events = union_by_name(
        store.read(SCRAPE_LISTS).select("observed_at", "snapshot_id"),
        store.read(TIMED_OUT_LEGS).select("observed_at", "unique_key"),
        loaded_samples.select(col("ts").alias("observed_at"), "value"),
    )
    poll_stats = poll_events.groupBy("observed_at").agg(
        count("snapshot_id").alias("scraped"),
        count("unique_key").alias("closed"),
        F.max("value").alias("loaded"),
    )
    metrics = {
        "scrape_count": zeroifnull("scraped"),
        "closed_legs": zeroifnull("closed"),
        "reported_positions": col("loaded").cast("long"),
    }
    success_metrics = {
        name: when(col("outcome") == SUCCESS, metric)
        for name, metric in metrics.items()
    }
    attempts = lookup_join(store.read(ATTEMPT_LOG), poll_stats, ["observed_at"])
    return attempts.select(
        "observed_at",
        "attempt",
        "outcome",
        *alias_columns(success_metrics),
        *ROW_COUNT_COLUMNS.values(),
    )


def _fetch_backlog(
    store: Store,
    landing_dir: str,
    days: Collection[date] | None,
    since: date | None,
    max_polls: int,
) -> _Backlog:
    """Return the earliest pending polls. A poll also counts as answered if a previously ingested part of it was."""
    if days is None:
        snapshots = read_landing_since(store.spark, landing_dir, SNAPSHOTS, since)
    else:
        snapshots = read_landing_days(store.spark, landing_dir, SNAPSHOTS, days).filter(
            utc_date("observed_at").isin(list(days))
        )
    read_txn = Transaction(store)
    pending = read_txn.unseen(APPLIED_SNAPSHOTS, snapshots, ["snapshot_id"])
    previous_runs = read_txn.read_around(RUN_LOG, pending.select("observed_at"))
    poll_parts = union_by_name(
        pending.select(
            "observed_at", is_request_successful().alias("answered"), "snapshot_id"
        ),
        previous_runs.select("observed_at", (~col("source_error")).alias("answered")),
    )
    polls = poll_parts.groupBy(unix_micros("observed_at").alias("poll")).agg(
        bool_or("answered").alias("answered"), count("snapshot_id").alias("waiting")
    )
    earliest = (
        polls.filter(col("waiting") > 0).orderBy("poll").limit(max_polls).collect()
    )
    answered, lost = (
        [row.poll for row in earliest if bool(row.answered) == is_answered]
        for is_answered in (True, False)
    )
    return _Backlog(snapshots, answered, lost)


def _wait_for_responses(
    store: Store,
    backlog: _Backlog,
    refetch: Callable[[], _Backlog],
    retry_policy: Retries,
) -> _Backlog:
    failures = 0
    while backlog.lost:
        _log_failure(
            store, backlog, backlog.lost, SOURCE_ERROR, "the feed has not answered"
        )
        failures += 1
        if not retry_policy.wait_for_another(failures):
            break
        backlog = refetch()
    return backlog


def _process_with_bisection(
    backlog: _Backlog, run_attempt: Callable[[_Backlog], None], retry_policy: Retries
) -> None:
    """Apply a backlog, bisecting it on failure. Isolating one bad poll out of n takes about 2 log2(n) attempts."""
    try:
        retry_policy.run(
            f"ingest {len(backlog.answered)} polls", lambda: run_attempt(backlog)
        )
    except Exception:
        if len(backlog.answered) < 2:
            raise
        for half in backlog.halves():
            _process_with_bisection(half, run_attempt, Retries(0))


def _attempt_ingest(
    store: Store,
    backlog: _Backlog,
    landing_dir: str,
    prefixes: Prefixes,
    inject_fault: bool,
) -> None:
    """Run one ingest attempt. Lost polls are included so they get run log entries and gauges and are not retried."""
    # Commit state derived from the full history first, so that a retry does not have to rescan it.
    with store.transaction() as txn, side_jobs(store.spark) as submit:
        submit(index_legs, txn)
        submit(last_indice, txn)
        sizes = table_sizes(txn)

    def before_positions() -> None:
        if inject_fault:
            raise FaultInjection("interrupted between legs and positions")

    def after_writes(txn: Transaction, result: IngestRunResult) -> None:
        load_stats = compute_load_stats(
            result.stored, sizes, result.snapshots, result.judged
        )
        answered_stats = load_stats.filter(
            unix_micros("observed_at").isin(backlog.answered)
        )
        row_counts = {
            name: F.max(when(col("target") == target, col("table_rows")))
            for target, name in ROW_COUNT_COLUMNS.items()
        }
        with side_jobs(store.spark) as submit:
            submit(txn.append, SCRAPE_LISTS, result.loads.filter("scraped"))
            submit(txn.append, TIMED_OUT_LEGS, result.closings)
            _log_attempts(
                txn,
                answered_stats.groupBy("observed_at").agg(*alias_columns(row_counts)),
                backlog.answered,
                SUCCESS,
            )

    response_reader = ingest.make_response_reader(store.spark, landing_dir)
    num_polls = len(backlog.answered + backlog.lost)
    snapshots = ensure_parallelism(backlog.snapshots, "snapshot_id")
    ingest.ingest_batch(
        store,
        snapshots,
        response_reader,
        prefixes,
        num_polls,
        IngestHooks(before_positions, after_writes),
    )


def _log_failure(
    store: Store, backlog: _Backlog, polls: list[int], outcome: str, error: str
) -> None:
    """Log a failed attempt for the `polls` still pending. Best effort, since the original fault may also break this write."""
    try:
        with store.transaction() as txn:
            pending = txn.unseen(APPLIED_SNAPSHOTS, backlog.snapshots, ["snapshot_id"])
            failed = (
                pending.filter(unix_micros("observed_at").isin(polls))
                .select("observed_at")
                .distinct()
            )
            _log_attempts(txn, failed.withColumn("error", lit(error)), polls, outcome)
    except Exception:
        log.exception("could not log a failed attempt in %s", store.root)


def _log_attempts(
    txn: Transaction, attempts: DataFrame, polls: list[int], outcome: str
) -> None:
    previous_counts = (
        txn.read(ATTEMPT_LOG, {from_micros(poll).date() for poll in polls})
        .groupBy("observed_at")
        .count()
    )
    numbered = lookup_join(attempts, previous_counts, ["observed_at"]).withColumns(
        {"attempt": (zeroifnull("count") + 1).cast("int"), "outcome": lit(outcome)}
    )
    txn.append(ATTEMPT_LOG, ATTEMPT_LOG.padded(numbered))
