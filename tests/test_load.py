"""Tests for the load and maintenance jobs on small datasets with conflicting records."""

import random
from datetime import date

import pytest

from flightspark.jobs import flight_list, load, maintenance
from flightspark.jobs.setup import initialize_store
from flightspark.operators.serving import filter_legs_by_timeline
from flightspark.plans import loading_sql
from flightspark.sources.files import read_table
from flightspark.tables import (
    TIMESTAMP,
    LEGS,
    PENDING_LOADS,
    POSITIONS,
    ROUTES,
    STRING,
    TRACKING_TABLES,
    Table,
    record,
)
from tests.support import (
    T0,
    assert_same_rows,
    at,
    index_by_key,
    connect,
    make_df,
    write_landing_file,
    leg,
    make_position,
    make_route,
    collect_rows,
)

OLD_LEG = leg("old", flight_date=date(2026, 3, 1), last_update=at(-200))
INITIAL_TABLES = {
    ROUTES: [
        make_route("AFR1", commercial_flight=None),
        make_route("AFR2", airline_name=None),
    ],
    LEGS: [
        OLD_LEG,
        leg("open", last_update=at(-90)),
        leg("elsewhere", callsign="AFR2", last_update=None),
    ],
    POSITIONS: [
        make_position(7, OLD_LEG, callsign="AFR2"),
        make_position(9, leg("elsewhere"), flight_date=date(2026, 3, 2)),
    ],
}


def generate_conflicting_loads(count: int) -> list[dict]:
    """Generate loads in load_id order that repeatedly update a few keys, often with null, empty or overlong values."""
    choice = random.Random(5).choice

    def weighted_choice(common_value, *rare_values):
        return choice([common_value] * 8 + list(rare_values))

    loads = []
    for load_id in range(count):
        callsign = weighted_choice(
            choice(["AFR1", "AFR2", f"AFR{load_id // 9}"]),
            None,
            "AFR1 ",
            "AFR" + "9" * 8,
        )
        leg_row = leg(
            weighted_choice(choice(["old", "open", f"key {load_id // 7}"]), None, ""),
            callsign=callsign,
            icao24=weighted_choice(choice("abc"), None),
            flight_date=weighted_choice(date(2026, 3, choice([14, 15])), None),
            departure_actual=choice([None, f"01:{load_id % 60:02d}:00"]),
            arrival_scheduled=choice([None, "04:00:00"]),
            status=weighted_choice(
                choice(["en route", "arrived", "unknown"]), None, "é" * 15, "é" * 16
            ),
        )
        airline = choice([None, "", "Unknown Airline", f"Air {load_id}"])
        rows = {
            "static_row": make_route(
                callsign,
                airline_name=airline,
                origin_code=choice([None, "", "CCC", "LONG"]),
                commercial_flight=choice([None, False]),
            ),
            "dynamic_row": leg_row,
            "live_row": make_position(
                0,
                leg_row,
                request_id=weighted_choice("poll", None),
                global_condition=weighted_choice("Fog", "x" * 101),
            ),
        }
        metadata = {
            "load_id": load_id,
            "observed_at": at(2 * (load_id // 10)),
            "scraped": choice([True, False]),
        }
        loads.append(
            {
                **metadata,
                **{name: choice([row, row, None]) for name, row in rows.items()},
            }
        )
    return loads


@pytest.fixture
def folder(store, tmp_path) -> str:
    for table, rows in {
        **INITIAL_TABLES,
        PENDING_LOADS: generate_conflicting_loads(300) + generate_conflicting_loads(20),
    }.items():
        write_landing_file(tmp_path, table, rows)
    initialize_store(store, str(tmp_path), copy=False)
    return str(tmp_path)


def test_incremental_load_is_atomic_and_idempotent(spark, store, folder, monkeypatch):
    pending_df = read_table(spark, folder, PENDING_LOADS)
    load.load_pending_rows(store, pending_df.filter("load_id < 120"))
    rows_before_failure = [collect_rows(store.read(table)) for table in TRACKING_TABLES]

    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(load, "write_legs", inject_failure)
        load.load_pending_rows(store, pending_df)
    for table, rows in zip(TRACKING_TABLES, rows_before_failure):
        assert_same_rows(store.read(table), rows)

    for _ in range(2):
        load.load_pending_rows(store, pending_df)
    rejected_sql = (
        f"SELECT * FROM ({loading_sql.ENFORCE_CONSTRAINTS}) WHERE outcome <> 'accepted'"
    )
    for result, statement in [
        (store.read(ROUTES), loading_sql.UPSERT_ROUTES),
        (store.read(LEGS), loading_sql.UPSERT_LEGS),
        (
            store.read(load.TRACED_POSITIONS).filter("indice > 9"),
            loading_sql.APPEND_POSITIONS,
        ),
        (store.read(load.LOAD_LOG), loading_sql.LOAD_PENDING_ROWS),
        (store.read(load.QUARANTINE), rejected_sql),
    ]:
        expected = connect(folder).sql(statement).to_arrow_table()
        assert_same_rows(result.select(*expected.column_names), expected)


def test_rejected_rows_are_quarantined_once_with_full_payload(spark, store, folder):
    pending_df = read_table(spark, folder, PENDING_LOADS)
    for _ in range(2):
        load.check_pending_rows(store, pending_df)

    loads_by_id = {row["load_id"]: row for row in collect_rows(pending_df)}
    rejected = index_by_key(store.read(load.QUARANTINE), "load_id", "target")
    assert {row["outcome"] for row in rejected.values()} == {
        "skipped",
        "null_value",
        "too_long",
        "no_parent",
    }
    assert all(
        row[f"{target}_row"] == loads_by_id[load_id][f"{target}_row"]
        for (load_id, target), row in rejected.items()
    )


def test_closes_only_latest_leg_inactive_for_over_90_minutes(spark, store, folder):
    def close_legs_at(observed_at):
        sightings_table = Table(
            "sightings", record(callsign=STRING, icao24=STRING, observed_at=TIMESTAMP)
        )
        sightings_df = make_df(
            spark,
            sightings_table,
            (
                dict(callsign=callsign, icao24="aaa", observed_at=observed_at)
                for callsign in ("AFR1", "AFR2")
            ),
        )
        return list(
            index_by_key(
                maintenance.close_timed_out_legs(store, sightings_df), "unique_key"
            )
        )

    assert close_legs_at(T0) == []
    assert close_legs_at(at(microseconds=1)) == ["open"]
    assert close_legs_at(at(500)) == []
    assert_same_rows(
        store.read(LEGS),
        [
            OLD_LEG,
            {**INITIAL_TABLES[LEGS][1], "status": "arrived"},
            INITIAL_TABLES[LEGS][2],
        ],
    )


def test_reset_clears_positions_only_on_request_and_never_reuses_ids(store, folder):
    maintenance.reset_tracking(store)
    assert_same_rows(
        store.read(LEGS), [{**row, "status": "arrived"} for row in INITIAL_TABLES[LEGS]]
    )
    assert store.read(POSITIONS).count() == 2

    maintenance.reset_tracking(store, clear_positions=True)
    assert (
        store.read(POSITIONS).isEmpty()
        and store.read(POSITIONS).schema == POSITIONS.schema
    )
    with store.transaction() as txn:
        assert load.last_indice(txn) == 9


def test_route_deletion_cascades_to_legs_and_positions(store, folder):
    maintenance.delete_routes(store, ["AFR1", "never stored"])
    maintenance.compact(store, days=[date(2026, 3, 2)])

    remaining_keys = [
        list(index_by_key(store.read(table), table.columns[0]))
        for table in TRACKING_TABLES
    ]
    assert remaining_keys == [["AFR2"], ["elsewhere"], [9]]


def test_flight_list_refresh_matches_full_recompute(spark, store, folder):
    flight_list.publish_flight_list(store, T0)
    for _ in range(2):
        load.load_routes_and_legs(store, read_table(spark, folder, PENDING_LOADS))

    changes_df = flight_list.refresh_flight_list(store, at(58))

    assert_same_rows(
        changes_df,
        connect(folder).sql(loading_sql.REFRESH_DELAYS_AFTER_LOAD).to_arrow_table(),
    )
    assert_same_rows(
        store.read(flight_list.FLIGHT_LIST),
        filter_legs_by_timeline(store.read(LEGS), at(58)).select(
            *flight_list.FLIGHT_LIST.columns
        ),
    )
    assert flight_list.refresh_flight_list(store, at(58)).isEmpty()
