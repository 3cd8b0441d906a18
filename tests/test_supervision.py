"""Tests for retries of supervised ingest polls and streaming micro-batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from flightspark.jobs import ingest, load, reporting, retries
from flightspark.jobs.retries import AT_ONCE, Retries
from flightspark.jobs.setup import initialize_store
from flightspark.jobs.supervision import (
    ATTEMPT_LOG,
    SCRAPE_LISTS,
    TIMED_OUT_LEGS,
    build_attempt_report,
    supervise_ingest,
)
from flightspark.monitoring.gauges import BATCH_ROWS, EXTRACTED, CONSECUTIVE_FAILURES
from flightspark.sources.files import read_stream
from flightspark.streaming.batches import start_transactional_stream
from flightspark.streaming.supervisor import supervise
from flightspark.tables import (
    LEGS,
    METRIC_SAMPLES,
    PAGES,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_snapshot
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    write_landing_file,
    leg,
    make_route,
    values,
)


@pytest.fixture
def folder(store, tmp_path) -> str:
    tables = {
        ROUTES: [make_route("AFR1")],
        LEGS: [leg("flying")],
        POSITIONS: [],
        PAGES: [],
        WEATHER_RESPONSES: [],
    }
    for table, rows in tables.items():
        write_landing_file(tmp_path, table, rows)
    initialize_store(store, str(tmp_path), copy=False)
    return str(tmp_path)


@pytest.fixture
def pauses(monkeypatch) -> list:
    """Record retry delays in seconds without sleeping. If the list ends with a callable, pop and call it instead."""
    delays = []

    def fake_sleep(seconds: float) -> None:
        delays.pop()() if delays and callable(delays[-1]) else delays.append(seconds)

    monkeypatch.setattr(retries, "sleep", fake_sleep)
    return delays


def test_poll_succeeds_when_response_arrives_during_retry_delay(
    store, folder, tmp_path, pauses
):
    write_landing_file(tmp_path, SNAPSHOTS, [make_snapshot(100, status="500")])
    pauses.append(
        lambda: write_landing_file(
            tmp_path, SNAPSHOTS, [{**make_snapshot(100, "aaa"), "snapshot_id": 101}]
        )
    )
    supervise_ingest(store, folder)
    write_landing_file(
        tmp_path, SNAPSHOTS, [{**make_snapshot(100, status="500"), "snapshot_id": 102}]
    )
    supervise_ingest(store, folder)

    assert values(build_attempt_report(store), "attempt", "outcome") == [
        (1, "source_error"),
        (2, "success"),
        (3, "success"),
    ]
    assert values(store.read(SCRAPE_LISTS), "snapshot_id", "callsign", "icao24") == [
        (101, "AFR1", "aaa")
    ]
    assert values(store.read(TIMED_OUT_LEGS), "observed_at", "unique_key") == [
        (at(100), "flying")
    ]
    assert pauses == []


def test_persistent_load_failure_raises_but_reporting_failure_does_not(
    store, folder, tmp_path, pauses, monkeypatch
):
    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    write_landing_file(tmp_path, SNAPSHOTS, [make_snapshot(2, "aaa")])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(load, "write_legs", inject_failure)
        supervise_ingest(store, folder)
    assert pauses == [30] and store.read(POSITIONS).isEmpty()

    monkeypatch.setattr(reporting, "greatest_settings", inject_failure)
    supervise_ingest(store, folder)
    failure = ("interrupted", "RuntimeError('stopped for the test')", None)
    attempts = values(
        store.read(ATTEMPT_LOG), "attempt", "outcome", "error", "position_rows"
    )
    assert attempts == [(1, *failure), (2, *failure), (3, "success", None, 1)]


def get_attempt_outcomes(store, *minutes: int) -> list[list[str]]:
    attempts = values(store.read(ATTEMPT_LOG), "observed_at", "attempt", "outcome")
    return [
        [outcome for observed_at, _, outcome in attempts if observed_at == at(minute)]
        for minute in minutes
    ]


def get_extracted_counts(store) -> list[tuple]:
    return values(store.read(METRIC_SAMPLES, {"metric": EXTRACTED}), "ts", "value")


def test_next_day_run_backfills_missing_gauges(
    spark, store, folder, tmp_path, monkeypatch
):
    def run_ingest(minute: int) -> None:
        ingest.ingest_from_landing(
            store, make_df(spark, SNAPSHOTS, [make_snapshot(minute, "aaa")]), folder
        )

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "report_polls", lambda _: None)
        run_ingest(2)
    assert get_extracted_counts(store) == []
    run_ingest(1440)
    assert get_extracted_counts(store) == [(at(2), 1), (at(1440), 1)]

    existing_files = set(store.read(METRIC_SAMPLES).inputFiles())
    run_ingest(2880)
    assert existing_files < set(
        store.read(METRIC_SAMPLES).inputFiles()
    ), "days that were reported are not written again"


def corrupt_manifest(root):
    """Add an unparseable latest manifest to a store and return a function that repairs it."""
    valid_path = max(root.glob("_manifests/*.json"))
    corrupt_path = valid_path.with_stem(f"{int(valid_path.stem) + 1:012d}")
    corrupt_path.write_text("not JSON")
    return lambda: corrupt_path.write_text(valid_path.read_text())


def test_corrupt_gauge_store_does_not_fail_polls_and_idle_run_backfills_gauges(
    store, folder, tmp_path
):
    write_landing_file(tmp_path, SNAPSHOTS, [make_snapshot(2, "aaa")])
    supervise_ingest(store, folder)
    repair_manifest = corrupt_manifest(tmp_path / "store/gauges")
    write_landing_file(tmp_path, SNAPSHOTS, [make_snapshot(4, "aaa")])
    supervise_ingest(store, folder)
    assert get_attempt_outcomes(store, 2, 4) == [["success"]] * 2

    repair_manifest()
    supervise_ingest(store, folder)
    assert get_extracted_counts(store) == [(at(2), 1), (at(4), 1)]
    existing_files = set(tmp_path.rglob("*"))
    supervise_ingest(store, folder)
    assert set(tmp_path.rglob("*")) == existing_files


def test_retries_snapshot_read_failure(store, folder, tmp_path, pauses):
    snapshot_file = write_landing_file(tmp_path, SNAPSHOTS, [make_snapshot(2, "aaa")])
    original_bytes = snapshot_file.read_bytes()
    # Truncate the file to simulate a copy in progress.
    snapshot_file.write_bytes(original_bytes[:-20])
    with pytest.raises(Exception, match=snapshot_file.name):
        supervise_ingest(store, folder, Retries(2))
    assert pauses == [30, 30]

    pauses.append(lambda: snapshot_file.write_bytes(original_bytes))
    supervise_ingest(store, folder)
    assert values(store.read(ATTEMPT_LOG), "attempt", "outcome", "position_rows") == [
        (1, "success", 1)
    ]


def test_retries_initial_store_read_failure(store, folder, tmp_path, pauses):
    write_landing_file(tmp_path, SNAPSHOTS, [])
    pauses.append(corrupt_manifest(tmp_path / "store"))
    supervise_ingest(store, folder)
    assert pauses == []


def test_empty_input_logs_no_attempt(store, folder, tmp_path):
    write_landing_file(tmp_path, SNAPSHOTS, [])
    supervise_ingest(store, folder, drill=True)
    assert build_attempt_report(store).isEmpty()


def copy_routes(
    spark, store, landing_dir, failing_attempts: set[int], retry_policy: Retries
) -> None:
    """Copy three routes in three micro-batches, raising after the write on each attempt in `failing_attempts`."""
    attempt_counter = iter(range(1, 100))
    for i in range(3):
        write_landing_file(landing_dir, ROUTES, [make_route(f"AFR{i}")])

    def append_batch(txn, batch_df, _):
        txn.append(ROUTES, batch_df)
        if next(attempt_counter) in failing_attempts:
            raise RuntimeError("stopped for the test")

    routes_df = read_stream(spark, str(landing_dir), ROUTES, files_per_batch=1)
    supervise(
        store,
        "copy",
        lambda: start_transactional_stream(
            routes_df, store, "copy", append_batch, every=None
        ),
        retry_policy,
    )


def test_retried_batches_are_applied_exactly_once(spark, store, tmp_path, pauses):
    copy_routes(spark, store, tmp_path, {1, 3}, Retries(1, timedelta(seconds=7)))

    assert_same_rows(store.read(ROUTES), [make_route(f"AFR{i}") for i in range(3)])
    assert pauses == [7, 7]
    samples = values(store.read(METRIC_SAMPLES), "ts", "metric", "value")
    assert [
        value for _, metric, value in samples if metric == CONSECUTIVE_FAILURES
    ] == [1, 0, 1, 0, 0]
    assert [value for _, metric, value in samples if metric == BATCH_ROWS] == [1, 1, 1]


def test_batch_failure_raises_when_retries_are_exhausted(spark, store, tmp_path):
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        copy_routes(spark, store, tmp_path, {2, 3}, AT_ONCE)
    assert store.read(ROUTES).count() == 1 and spark.streams.active == []


def start_copy_stream(
    spark, store, landing_dir, trigger_interval: timedelta | None = None
):
    routes_df = read_stream(spark, str(landing_dir), ROUTES)
    return start_transactional_stream(
        routes_df,
        store,
        "copy",
        lambda txn, batch_df, _: txn.append(ROUTES, batch_df),
        trigger_interval,
    )


def test_retries_stream_startup_failure(spark, store, tmp_path, pauses):
    with pytest.raises(FileNotFoundError):
        supervise(store, "copy", lambda: start_copy_stream(spark, store, tmp_path))
    assert pauses == [30]

    pauses.append(lambda: write_landing_file(tmp_path, ROUTES, [make_route("AFR1")]))
    supervise(store, "copy", lambda: start_copy_stream(spark, store, tmp_path))
    assert_same_rows(store.read(ROUTES), [make_route("AFR1")])


def test_scheduled_restart_processes_rows_exactly_once_without_using_retries(
    spark, store, tmp_path
):
    trigger_intervals = [timedelta(days=365), timedelta(days=365), None]

    def start_stream():
        write_landing_file(
            tmp_path, ROUTES, [make_route(f"AFR{len(trigger_intervals)}")]
        )
        return start_copy_stream(spark, store, tmp_path, trigger_intervals.pop(0))

    supervise(store, "copy", start_stream, Retries(0), renew_after=timedelta(0))
    assert_same_rows(store.read(ROUTES), [make_route(f"AFR{i}") for i in (1, 2, 3)])
    assert spark.streams.active == []


def test_retry_policy_rejects_negative_retries():
    with pytest.raises(ValueError):
        Retries(-1)
