"""Tests for serving view options and nested flight documents."""

import json
from pathlib import Path

import pytest

from flightspark.operators import documents, serving
from flightspark.plans import serving as plans
from flightspark.tables import LEGS, POSITIONS, ROUTES
from tests.support import (
    T0,
    at,
    index_by_key,
    make_df,
    write_landing_file,
    leg,
    make_position,
    make_route,
    collect_rows,
)

ACTIVE_LEG = leg("flying", last_update=at(-1))
OTHER_CALLSIGN_LEG = leg("other", callsign="AFR2", last_update=None)
ARRIVED_LEGS = [
    leg(
        f"landed {n}",
        status="arrived",
        arrival_actual="03:10:00",
        last_update=at(-10 * n),
    )
    for n in (1, 2, 3)
]


@pytest.fixture(scope="module")
def legs(spark):
    return make_df(
        spark,
        LEGS,
        [ACTIVE_LEG, OTHER_CALLSIGN_LEG, *ARRIVED_LEGS, leg("lost", status="unknown")],
    )


@pytest.fixture(scope="module")
def positions(spark):
    rows = [
        make_position(1, ACTIVE_LEG, request_id="b"),
        make_position(2, ACTIVE_LEG, request_id="a", velocity=float("nan")),
        make_position(3, ACTIVE_LEG, request_id="b"),
        make_position(4, ACTIVE_LEG, request_id="c", icao24="someone"),
        make_position(5, OTHER_CALLSIGN_LEG, request_id="c"),
        make_position(6, ARRIVED_LEGS[0]),
    ]
    return make_df(spark, POSITIONS, rows)


@pytest.fixture(scope="module")
def routes(spark):
    return make_df(
        spark,
        ROUTES,
        [make_route("AFR1"), make_route("AFR2", origin_code=None), make_route("AFR3")],
    )


def collect_column(df, column):
    return [row[column] for row in collect_rows(df)]


def test_list_flights_applies_timeline_callsign_and_limit(legs):
    def get_keys(**options):
        return collect_column(
            serving.list_flights(legs, T0, **options).orderBy("sort_no"), "unique_key"
        )

    assert get_keys() == ["flying", "landed 1", "landed 2", "landed 3", "other"]
    assert get_keys(timeline="live") == ["flying", "other"]
    assert get_keys(timeline="historical", limit=2) == ["landed 1", "landed 2"]
    assert get_keys(callsign="AFR2", limit=1) == ["other"]
    assert get_keys(callsign="afr2") == []


@pytest.mark.parametrize(
    "options", [{"timeline": "future"}, {"limit": 0}, {"limit": -3}]
)
def test_list_flights_rejects_invalid_options(legs, options):
    with pytest.raises(ValueError):
        serving.list_flights(legs, T0, **options)


def test_positions_are_split_into_current_and_past_and_sorted(positions, legs):
    assert collect_column(
        serving.select_position_view(
            serving.get_current_positions(positions, legs, T0)
        ),
        "indice",
    ) == [5, 1, 3, 2]
    assert collect_column(
        serving.select_position_view(serving.get_past_positions(positions, legs, T0)),
        "indice",
    ) == [6, 4]
    assert serving.get_past_positions(positions, legs.limit(0), T0).count() == 6


def test_result_count_equals_rows_in_page(positions, legs):
    current_positions = serving.get_current_positions(positions, legs, T0, "AFR1")
    assert collect_column(
        serving.select_position_page(current_positions, "light", 2), "result_count"
    ) == [2, 2]
    assert collect_column(
        serving.select_position_page(current_positions, "light", 9), "sort_no"
    ) == [1, 2, 3]
    with pytest.raises(ValueError):
        serving.select_position_page(current_positions, "light", 0)


def test_route_search_returns_only_routes_with_active_legs(routes, legs):
    assert collect_column(serving.search_routes(routes, legs, T0), "callsign") == [
        "AFR1",
        "AFR2",
    ]
    assert collect_column(
        serving.search_routes(routes, legs, T0, origin_code="%", airline_name="ST A"),
        "callsign",
    ) == ["AFR1"]


def test_with_result_count_adds_row_count_to_view(legs):
    assert collect_column(
        serving.with_result_count(serving.list_flights(legs, T0, limit=2)),
        "result_count",
    ) == [2, 2]
    assert (
        collect_column(
            serving.with_result_count(serving.list_flights(legs, T0)), "result_count"
        )
        == [5] * 5
    )


def test_document_has_one_record_per_leg(routes, legs, positions):
    records = index_by_key(
        documents.build_flight_records(routes, legs, positions, T0),
        "callsign",
        "section",
        "leg_no",
    )

    assert {
        key: [point["indice"] for point in record["live_data"]]
        for key, record in records.items()
    } == {
        ("AFR1", "history", 1): [6],
        ("AFR1", "history", 2): [],
        ("AFR1", "history", 3): [],
        ("AFR1", "live", 1): [2, 1, 3, 4],
        ("AFR2", "live", 1): [5],
        ("AFR3", "none", 0): [],
    }
    assert records["AFR1", "live", 1]["live_data"][0]["velocity"] is None


def test_export_does_not_truncate_long_tracks_or_callsigns_with_many_legs(
    spark, tmp_path
):
    afr2_legs = [leg(f"leg {number}", callsign="AFR2") for number in range(500)]
    write_landing_file(tmp_path, ROUTES, [make_route("AFR1"), make_route("AFR2")])
    write_landing_file(tmp_path, LEGS, [ACTIVE_LEG, *afr2_legs])
    write_landing_file(
        tmp_path,
        POSITIONS,
        [
            make_position(n, ACTIVE_LEG, request_id=f"{5000 - n:04d}")
            for n in range(5000)
        ],
    )

    summary_rows = collect_rows(
        plans.merged_flight(spark, str(tmp_path), out=str(tmp_path / "out"))
    )

    files = Path(tmp_path / "out").glob("*/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    exported_ids = {
        record["unique_key"]: [point["indice"] for point in record["live_data"]]
        for record in records
    }
    assert len(records) == 501 and len({tuple(record) for record in records}) == 1
    assert exported_ids["flying"] == list(reversed(range(5000)))
    assert exported_ids == {
        row["unique_key"]: row["position_ids"] for row in summary_rows
    }

    assert collect_column(
        plans.merged_flight(spark, str(tmp_path), callsign="AFR1"), "unique_key"
    ) == ["flying"]
    with pytest.raises(documents.CallsignNotFound):
        plans.merged_flight(spark, str(tmp_path), callsign="AFR9")
