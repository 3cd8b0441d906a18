"""Tests that reads in frequently run jobs scale with the batch rather than the stored history."""

from datetime import date

import pytest

from flightspark.jobs import ingest, load, maintenance
from flightspark.jobs.leg_index import LEG_INDEX, index_legs, lookup_candidate_legs
from flightspark.jobs.setup import initialize_store
from flightspark.operators.triage import get_latest_legs
from flightspark.plans.streams import stream_ingest, stream_leg_state
from flightspark.sources.store import Transaction
from flightspark.streaming.leg_state import LEG_CHANGES
from flightspark.tables import (
    LEGS,
    PAGES,
    PENDING_LOADS,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_flight_page, make_snapshot
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_df,
    write_landing_file,
    leg,
    make_position,
    make_route,
    collect_rows,
)


def dated_leg(day: int, callsign: str = "AFR1", **fields) -> dict:
    key = f"{callsign}_aaa_2026-03-{day:02d}_01:00"
    return leg(
        key, **{"callsign": callsign, "flight_date": date(2026, 3, day), **fields}
    )


def make_pending_load(load_id: int, minute: float, leg_row: dict) -> dict:
    return dict(
        load_id=load_id,
        observed_at=at(minute),
        scraped=True,
        dynamic_row=leg_row,
        live_row=make_position(0, leg_row),
    )


@pytest.fixture
def whole_reads(monkeypatch) -> list[str]:
    """Record the names of tables read without a date partition filter."""
    table_names, original_read = [], Transaction.read

    def spy_read(txn, table, days=None, since=None):
        if days is None and since is None:
            table_names.append(table.name)
        return original_read(txn, table, days, since)

    monkeypatch.setattr(Transaction, "read", spy_read)
    return table_names


@pytest.fixture
def history(store, tmp_path):
    legs = [
        *map(dated_leg, range(1, 9)),
        dated_leg(9, flight_date=date(2026, 3, 2)),
        dated_leg(3, "AFR2"),
    ]
    for table, rows in {
        ROUTES: [make_route("AFR1"), make_route("AFR2")],
        LEGS: legs,
        POSITIONS: [make_position(1, legs[0])],
    }.items():
        write_landing_file(tmp_path, table, rows)
    initialize_store(store, str(tmp_path))


def test_leg_index_stays_consistent_and_prunes_partitions(spark, store, history):
    with store.transaction() as txn:
        index_legs(txn)
    keys = [dated_leg(day)["unique_key"] for day in (5, 9)]
    for job in (
        lambda: load.load_pending_rows(
            store,
            make_df(spark, PENDING_LOADS, [make_pending_load(1, 0, dated_leg(15))]),
        ),
        lambda: maintenance.close_timed_out_legs(
            store,
            make_df(spark, POSITIONS, [make_position(0, leg(""), observed_at=at(91))]),
        ),
        lambda: maintenance.reset_tracking(store),
        lambda: maintenance.delete_routes(store, ["AFR2"]),
    ):
        job()
        candidates_df = lookup_candidate_legs(
            Transaction(store),
            make_df(spark, LEGS, ({"unique_key": key} for key in keys)),
        )
        assert {
            file.split("/")[-2]
            for file in candidates_df.inputFiles()
            if f"/{LEGS.name}/" in file
        } == {"day=2026-03-05"}
        assert set(keys) < set(index_by_key(candidates_df, "unique_key"))
        assert_same_rows(
            get_latest_legs(candidates_df), get_latest_legs(store.read(LEGS))
        )


def test_second_load_avoids_full_table_scans(spark, store, history, whole_reads):
    for load_id in (1, 2):
        whole_reads.clear()
        load.load_pending_rows(
            store,
            make_df(
                spark,
                PENDING_LOADS,
                [make_pending_load(load_id, load_id, dated_leg(10 + load_id))],
            ),
        )
    assert whole_reads == []
    log = index_by_key(store.read(load.LOAD_LOG), "observed_at", "target")
    assert [
        log[at(2), target]["table_rows"] for target in ("static", "dynamic", "live")
    ] == [2, 12, 3]


def sightings(spark, minute: float):
    observation = dict(
        snapshot_id=1,
        vector_no=0,
        observed_at=at(minute),
        callsign="AFR1",
        icao24="aaa",
    )
    return make_df(spark, ingest.SCRAPE_LIST, [observation])


def loads(spark, minute: int):
    return make_df(
        spark, PENDING_LOADS, [make_pending_load(minute, minute, dated_leg(5))]
    )


@pytest.mark.parametrize(
    ("job", "batch"),
    [
        (ingest.plan_scrapes, sightings),
        (maintenance.close_timed_out_legs, sightings),
        (load.load_routes_and_legs, loads),
        (load.check_pending_rows, loads),
    ],
)
def test_second_run_avoids_full_table_scans(
    spark, store, history, whole_reads, job, batch
):
    for minute in (1, 91):
        whole_reads.clear()
        result = job(store, batch(spark, minute))
    assert whole_reads == [] and (result is None or not result.isEmpty())


def test_all_writers_maintain_table_row_counts(spark, store, history, whole_reads):
    with store.transaction() as txn:
        assert load.table_sizes(txn) == {"static": 2, "dynamic": 10, "live": 1}
    landing_dfs = (
        make_df(spark, SNAPSHOTS, [make_snapshot(2, "aaa")]),
        PAGES.rows(spark),
        WEATHER_RESPONSES.rows(spark),
    )
    for job in (
        lambda: ingest.ingest(store, *landing_dfs),
        lambda: load.load_routes_and_legs(
            store,
            make_df(spark, PENDING_LOADS, [make_pending_load(1, 4, dated_leg(15))]),
        ),
        lambda: maintenance.compact(store),
        lambda: maintenance.delete_routes(store, ["AFR2"]),
        lambda: maintenance.reset_tracking(store, clear_positions=True),
    ):
        job()
        whole_reads.clear()
        row_counts = list(load.table_sizes(Transaction(store)).values())
        assert whole_reads == [] and row_counts == [
            store.read(table).count() for table in (ROUTES, LEGS, POSITIONS)
        ]


@pytest.mark.parametrize("copy", [True, False])
def test_route_upsert_rewrites_only_changed_bucket(spark, store, tmp_path, copy):
    routes = [make_route(f"AFR{number}") for number in range(200)]
    write_landing_file(tmp_path, ROUTES, routes)
    initialize_store(store, str(tmp_path), [ROUTES], copy=copy)

    def upsert_and_count_new_files(rows: list[dict]) -> int:
        files_before = set(tmp_path.rglob("*.parquet"))
        changes = (
            dict(load_id=n, observed_at=at(0), scraped=True, static_row=row)
            for n, row in enumerate(rows)
        )
        load.load_routes(store, make_df(spark, PENDING_LOADS, changes))
        return len(set(tmp_path.rglob("*.parquet")) - files_before)

    assert (
        upsert_and_count_new_files(
            [*routes, make_route("AFR3", airline_name=None, commercial_flight=False)]
        )
        == 0
    )
    routes[7] = make_route("AFR7", origin_code="NEW")
    assert upsert_and_count_new_files(routes) == 1
    assert upsert_and_count_new_files([make_route("AFR999", origin_code=None)]) == 1
    assert upsert_and_count_new_files([make_route("AFR999", origin_code=None)]) == 0
    assert_same_rows(
        store.read(ROUTES), [*routes, make_route("AFR999", origin_code=None)]
    )


def test_changed_leg_rewrites_one_index_bucket(spark, store, history):
    load.load_routes_and_legs(store, loads(spark, 1))
    files_before = set(store.read(LEG_INDEX).inputFiles())
    load.load_routes_and_legs(
        store, make_df(spark, PENDING_LOADS, [make_pending_load(2, 2, dated_leg(15))])
    )
    assert (
        len(files_before) == 2
        and len(files_before & set(store.read(LEG_INDEX).inputFiles())) == 1
    )


def test_ingest_prunes_old_partitions_and_joins_late_poll_to_its_page(
    spark, store, history, tmp_path
):
    def write_poll(minute: int, icao24: str, page_day: date) -> None:
        page = dict(
            fetch_id=minute,
            snapshot_id=minute,
            fetched_at=at(minute),
            callsign="AFR1",
            icao24=icao24,
        )
        write_landing_file(
            tmp_path, PAGES, [{**page, "html": make_flight_page()}], page_day
        )
        write_landing_file(
            tmp_path, SNAPSHOTS, [make_snapshot(minute, icao24)], at(minute).date()
        )

    for table in (PAGES, WEATHER_RESPONSES):
        # Corrupt the file so that the job fails if it reads this partition.
        write_landing_file(tmp_path, table, [], date(2026, 3, 12)).write_bytes(
            b"not Parquet"
        )
    write_poll(0, "bbb", date(2026, 3, 15))
    stream_ingest(spark, str(tmp_path), out=store.root)
    # A late-arriving poll from just before midnight five days ago, whose page landed after midnight.
    write_poll(-5 * 1440 - 121, "ccc", date(2026, 3, 10))
    stored_df = stream_ingest(spark, str(tmp_path), out=store.root)
    assert set(index_by_key(stored_df, "unique_key")) == {
        "AFR1_bbb_2026-03-15_01:00",
        "AFR1_ccc_2026-03-09_01:00",
    }


def test_on_time_observations_avoid_full_change_log_scan(spark, tmp_path, whole_reads):
    # Both thresholds are exclusive: no refresh at exactly 10 minutes and no timeout at exactly 90.
    for minutes in ([0, 10], [90, 180.5]):
        write_landing_file(
            tmp_path,
            PENDING_LOADS,
            [make_pending_load(int(minute), minute, leg("one")) for minute in minutes],
        )
        whole_reads.clear()
        changes_df = stream_leg_state(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert (
        whole_reads.index(LEG_CHANGES.name) == len(whole_reads) - 1
    ), "only the result reads all changes"
    assert sorted(
        (row["load_id"], row["change_kind"]) for row in collect_rows(changes_df)
    ) == [
        (0, "opened"),
        (90, "refreshed"),
        (180, "closed"),
        (180, "refreshed"),
    ]
