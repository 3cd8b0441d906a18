"""Tests for limiting poll discovery to landing partitions within the lookback window."""

from datetime import date, datetime, timedelta

import pytest

from flightspark.cli import main
from flightspark.jobs.ingest import APPLIED_SNAPSHOTS, get_lookback_start_date
from flightspark.jobs.setup import initialize_store
from flightspark.sources.files import read_landing_since, read_stream
from flightspark.streaming.batches import start_transactional_stream
from flightspark.tables import (
    LEGS,
    PAGES,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_snapshot
from tests.support import at, make_df, write_landing_file, leg, make_route, values

# Chosen so that each digit position is the first to differ in some pair of adjacent dates.
DAYS = [
    date.fromisoformat(day)
    for day in "1999-12-31 2019-09-29 2026-03-09 2026-03-10 2026-03-15 2026-03-16 2026-03-31 2026-04-01 2026-09-30 "
    "2026-10-01 2027-01-01 2030-01-01 2100-01-01".split()
]


def test_reads_only_partitions_since_start_date_and_unpartitioned_files(
    spark, tmp_path
):
    unpartitioned_file = write_landing_file(tmp_path, ROUTES, [make_route("undated")])
    files_by_day = {
        day: write_landing_file(tmp_path, ROUTES, [make_route(str(day))], day)
        for day in DAYS
    }
    for since in (*DAYS, date(2026, 3, 19), date(2999, 12, 31)):
        expected = [
            unpartitioned_file,
            *(file for day, file in files_by_day.items() if day >= since),
        ]
        routes_df = read_landing_since(spark, str(tmp_path), ROUTES, since)
        assert sorted(routes_df.inputFiles()) == sorted(
            f"file://{file}" for file in expected
        )


def test_stream_processes_each_file_once_when_start_date_changes(
    spark, store, tmp_path
):
    def run_copy_stream(since: date | None) -> list[str]:
        routes_df = read_stream(spark, str(tmp_path), ROUTES, since=since)
        start_transactional_stream(
            routes_df,
            store,
            "copy",
            lambda txn, batch_df, _: txn.append(ROUTES, batch_df),
            None,
        ).awaitTermination()
        return [callsign for (callsign,) in values(store.read(ROUTES), "callsign")]

    write_landing_file(tmp_path, ROUTES, [make_route("A")])
    assert run_copy_stream(date(2026, 3, 31)) == ["A"]
    for callsign, day in {
        "B": None,
        "C": date(2026, 3, 31),
        "D": date(2026, 4, 1),
        "E": date(2026, 3, 30),
    }.items():
        write_landing_file(tmp_path, ROUTES, [make_route(callsign)], day)
    assert run_copy_stream(date(2026, 3, 31)) == ["A", "B", "C", "D"]
    assert run_copy_stream(None) == ["A", "B", "C", "D", "E"]


def test_lookback_start_date_uses_latest_applied_poll_and_ignores_future_polls(
    spark, store
):
    assert get_lookback_start_date(store, 2) is None
    polls = [
        dict(snapshot_id=1, observed_at=ts)
        for ts in (at(days=-9), at(0), datetime(2999, 1, 1))
    ]
    with store.transaction() as txn:
        txn.append(APPLIED_SNAPSHOTS, make_df(spark, APPLIED_SNAPSHOTS, polls))
    assert [get_lookback_start_date(store, days) for days in (0, 2, None)] == [
        date(2026, 3, 15),
        date(2026, 3, 13),
        None,
    ]
    with pytest.raises(ValueError):
        get_lookback_start_date(store, -1)


def test_poll_outside_window_is_skipped_until_run_without_lookback(
    spark, store, tmp_path
):
    def write_polls(*minutes: int) -> None:
        for minute in minutes:
            write_landing_file(
                tmp_path, SNAPSHOTS, [make_snapshot(minute, "aaa")], at(minute).date()
            )

    def run_and_get_applied_ids(command: str) -> list[int]:
        main([*command.split(), "--data", str(tmp_path), "--store", store.root], spark)
        return [
            snapshot_id
            for (snapshot_id,) in values(store.read(APPLIED_SNAPSHOTS), "snapshot_id")
        ]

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
    day = timedelta(days=1) // timedelta(minutes=1)

    write_polls(-9 * day, 0)
    assert run_and_get_applied_ids("stream ingest --lookback 1") == [-9 * day, 0]
    write_polls(-2 * day, -day, 30 * day)
    assert run_and_get_applied_ids("stream ingest --lookback 1") == [
        -9 * day,
        -day,
        0,
        30 * day,
    ]
    assert run_and_get_applied_ids(
        "supervise --lookback 31"
    ) == run_and_get_applied_ids("ingest --lookback 31")
    assert -2 * day not in run_and_get_applied_ids("stream ingest --lookback 31")
    assert run_and_get_applied_ids("ingest") == [-9 * day, -2 * day, -day, 0, 30 * day]
