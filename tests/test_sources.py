"""Tests for the feed, weather and geography sources, and for exports. Malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest

from flightspark.jobs import setup
from flightspark.plans import serving as plans
from flightspark.sources import exports, geography
from flightspark.sources.dumps import read_dump
from flightspark.sources.feed import count_source_errors, extract_sightings
from flightspark.sources.weather import read_weather
from flightspark.tables import (
    AIRPORT_RECORDS,
    AIRPORTS,
    COUNTRIES,
    LEGS,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_FIELDS,
    WEATHER_RESPONSES,
    SchemaMismatch,
)
from tests.landings import make_state_vector
from tests.support import (
    T0,
    assert_same_rows,
    at,
    index_by_key,
    make_df,
    leg,
    make_position,
    make_route,
    collect_rows,
)


def snapshots(spark, *bodies):
    rows = [
        dict(snapshot_id=i, observed_at=T0, status_code="200", body=body)
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, SNAPSHOTS, rows + rows)


def test_malformed_vectors_and_bodies_do_not_affect_valid_records(spark):
    valid_vector = make_state_vector("abc", "\tafr1  ", longitude=0, latitude=0)
    vectors = [
        None,
        7,
        {"a": 1},
        ["abc", "AFR2"],
        valid_vector,
        valid_vector[:7],
        [*valid_vector[:9], "n/a"],
        make_state_vector("abc", "AFR3", longitude=None),
    ]
    body = json.dumps({"states": [valid_vector], "time": 1})
    invalid_bodies = [
        None,
        "",
        "[]",
        "{}",
        '{"states": null}',
        '{"states": 3}',
        body.replace('"', "'"),
    ]
    invalid_bodies += [
        body[:-1],
        body[:-3],
        body + " and more",
        body + body,
        f"[{body}]",
    ]

    sightings = index_by_key(
        extract_sightings(
            snapshots(spark, json.dumps({"states": vectors}), *invalid_bodies)
        ),
        "snapshot_id",
        "vector_no",
    )

    assert {
        key: (row["callsign"], row["longitude"], row["velocity"])
        for key, row in sightings.items()
    } == {
        (0, 4): ("AFR1", 0, 200.5),
        (0, 5): ("AFR1", 0, None),
        (0, 6): ("AFR1", 0, None),
    }


@pytest.mark.parametrize(
    ("prefixes", "expected"),
    [
        ("dlh", {"DLH2"}),
        (["afr", "Dlh"], {"AFR1", "DLH2"}),
        (None, {"AFR1", "DLH2", "KLM3", ""}),
        ([], {"AFR1", "DLH2", "KLM3", ""}),
    ],
)
def test_filters_sightings_by_callsign_prefix(spark, prefixes, expected):
    body = json.dumps(
        {
            "states": [
                make_state_vector("abc", callsign)
                for callsign in ("AFR1", "dlh2", "KLM3", None)
            ]
        }
    )
    assert (
        set(
            index_by_key(
                extract_sightings(snapshots(spark, body), prefixes), "callsign"
            )
        )
        == expected
    )


def test_counts_source_errors_by_kind(spark):
    codes = ["200", "404", "503", "5030", "429", "timeout"]
    rows = [
        dict(snapshot_id=i, observed_at=T0, status_code=code)
        for i, code in enumerate(codes)
    ]
    counts = index_by_key(
        count_source_errors(make_df(spark, SNAPSHOTS, rows + rows)), "error_kind"
    )
    assert {kind: row["errors"] for kind, row in counts.items()} == {
        "401": 0,
        "429": 1,
        "500": 0,
        "503": 1,
        "network_error": 3,
        "auth_error": 0,
    }
    assert all(row["quota_exceeded"] for row in counts.values())


def test_weather_fields_are_parsed_independently(spark):
    payload = json.dumps(
        {
            "current": {
                "temp_c": "n/a",
                "cloud": 75,
                "vis_km": [1],
                "condition": {"text": ' Fog, "é"\n'},
            },
            "more": 1,
        }
    )
    responses = [
        (200, payload),
        (200, '{"current": {"condition": "Fog", "cloud": 5}}'),
        (500, payload),
        (None, payload),
        (200, payload[:-4]),
        (200, None),
    ]
    rows = [
        dict(response_id=i, status_code=code, body=body)
        for i, (code, body) in enumerate(responses)
    ]

    readings = index_by_key(
        read_weather(make_df(spark, WEATHER_RESPONSES, rows + rows)), "response_id"
    )

    non_null_fields = [
        {
            name: readings[i][name]
            for name in WEATHER_FIELDS
            if readings[i][name] is not None
        }
        for i in range(6)
    ]
    assert non_null_fields == [
        {"cloud_coverage": 75, "global_condition": ' Fog, "é"\n'},
        {"cloud_coverage": 5},
        {},
        {},
        {},
        {},
    ]


AIRPORT_CSV_LINES = [
    "code;name;latitude;longitude;country_code;zone_code",
    "AAA;Refused first;north;2;XX;Z",
    'AAA;"Semi; ""quoted""\nand broken";1.5;-2;XX;Z',
    "AAA;Second;3;4;XX;Z",
    "#b ; Padded ;;;;",
    "CCC;Short;1;2",
    "DDD;Long;1;2;XX;Z;more",
    ";No code;1;2;XX;Z",
    "EEE;Long country;1;2;TOOLONG;Z",
]


@pytest.mark.parametrize("from_file", [False, True])
def test_airport_load_is_idempotent_and_stores_rejected_records(
    spark, store, tmp_path, from_file
):
    (tmp_path / "airports.csv").write_text("\n".join(AIRPORT_CSV_LINES))
    records_df = make_df(
        spark,
        AIRPORT_RECORDS,
        (
            {"record_no": 10 + n, "record_text": text}
            for n, text in enumerate(AIRPORT_CSV_LINES)
        ),
    )
    if from_file:
        parsed_df = geography.read_delimited(
            spark, str(tmp_path / "airports.csv"), geography.AIRPORT_CSV_COLUMNS
        )
    else:
        parsed_df = geography.parse_csv_records(
            records_df, geography.AIRPORT_CSV_COLUMNS
        )

    for _ in range(2):
        setup.load_airports(store, parsed_df)

    assert sorted(
        tuple(row.values()) for row in collect_rows(store.read(AIRPORTS))
    ) == [
        ("#b ", " Padded ", None, None, None),
        ("AAA", 'Semi; "quoted"\nand broken', 1.5, -2.0, "XX"),
    ]
    reasons = [
        row["reject_reason"]
        for row in collect_rows(store.read(setup.REJECTED_RECORDS).orderBy("record_no"))
    ]
    assert reasons == [
        "bad_number",
        "wrong_field_count",
        "wrong_field_count",
        "null_value",
        "too_long",
    ]


def test_country_load_does_not_overwrite_existing_rows(spark, store, tmp_path):
    def load_csv(filename, *countries):
        lines = [
            ";".join(["", country, "", "", code, *[""] * 47])
            for country, code in [("name", "code"), *countries]
        ]
        (tmp_path / filename).write_text("\n".join([*lines, "XXX;Short;;;SH"]))
        setup.load_countries(
            store,
            geography.read_delimited(
                spark, str(tmp_path / filename), geography.COUNTRY_CSV_COLUMNS
            ),
        )

    load_csv(
        "first.csv",
        ("Aland", "ZZ"),
        ("Aland", "AA"),
        ("Aland", ""),
        ("aland", ""),
        ("", "NO"),
    )
    load_csv("second.csv", ("Aland", "00"), ("Bland", "BB"))

    assert {
        name: row["country_code"]
        for name, row in index_by_key(store.read(COUNTRIES), "country_name").items()
    } == {
        "Aland": "AA",
        "aland": None,
        "Bland": "BB",
    }


def test_imports_database_dumps_into_store(spark, store, tmp_path):
    dumps = {
        ROUTES: (ROUTES.columns[::-1], 't,BBB,,"",AFR1'),
        LEGS: (
            LEGS.columns,
            "key,AFR1,aaa,2026-03-15,01:00:00,,03:00:00,,en route,2026-03-15 03:00:00+01",
        ),
        POSITIONS: (
            POSITIONS.columns[:-1],
            "7,poll,AFR1,aaa,2026-03-15,01:00:00,1.5,,,,f,,,,,,,,,,key",
        ),
    }
    for table, (header, line) in dumps.items():
        (tmp_path / f"{table.name}.csv").write_text(f"{','.join(header)}\n{line}\n")

    setup.import_dumps(store, str(tmp_path))

    assert collect_rows(store.read(ROUTES)) == [
        make_route("AFR1", airline_name="", origin_code=None)
    ]
    assert collect_rows(store.read(LEGS)) == [leg("key")]
    (row,) = collect_rows(store.read(POSITIONS))
    assert (row["indice"], row["longitude"], row["on_ground"], row["observed_at"]) == (
        7,
        1.5,
        False,
        None,
    )
    with pytest.raises(SchemaMismatch):
        read_dump(spark, str(tmp_path / "flight_static.csv"), LEGS)


def test_imports_dump_from_directory_of_part_files(spark, store, tmp_path):
    for table in (LEGS, POSITIONS):
        (tmp_path / f"{table.name}.csv").write_text(f"{','.join(table.columns)}\n")
    dump_dir = tmp_path / ROUTES.name
    dump_dir.mkdir()
    for n in range(3):
        (dump_dir / f"{n}.csv").write_text(
            ",".join(ROUTES.columns) + f'\nAFR{n},"two\nlines",,BBB,t\n'
        )

    setup.import_dumps(store, str(tmp_path))

    expected = [
        make_route(f"AFR{n}", airline_name="two\nlines", origin_code=None)
        for n in range(3)
    ]
    assert (
        sorted(collect_rows(store.read(ROUTES)), key=lambda row: row["callsign"])
        == expected
    )
    assert read_dump(spark, str(dump_dir), ROUTES).rdd.getNumPartitions() > 1


def test_read_dump_rejects_inconsistent_headers(spark, tmp_path):
    for name, columns in {
        "one": "origin_code,destination_code",
        "two": "destination_code,origin_code",
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            f"callsign,airline_name,{columns},commercial_flight\n{name},,AAA,BBB,t\n"
        )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_dump(spark, str(tmp_path), ROUTES).collect()


def test_csv_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '""',
        '"',
        "a,b",
        "\\N",
        "back\\",
        '\\"',
        " padded\t",
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
        "Мгла 🌫",
        "#",
        "null",
        "\0",
    ]
    numbers = [0.1 + 0.2, 5e-324, -0.0, float("nan"), float("-inf"), None]
    rows = [
        make_position(
            n,
            leg("key"),
            global_condition=text,
            request_id=text,
            velocity=numbers[n % len(numbers)],
            observed_at=at(microseconds=n),
        )
        for n, text in enumerate(texts)
    ]
    positions_df = make_df(spark, POSITIONS, rows)

    exports.export_csv(positions_df.limit(3), str(tmp_path))
    exports.export_csv(positions_df, str(tmp_path))

    reloaded_df = exports.read_csv_export(spark, str(tmp_path), POSITIONS.schema)
    assert repr(collect_rows(reloaded_df.orderBy("indice"))) == repr(
        collect_rows(positions_df)
    )
    assert {
        file.read_bytes().split(b"\n")[0].decode() for file in tmp_path.glob("*/*.csv")
    } == {",".join(POSITIONS.columns)}


def test_json_export_preserves_null_fields_and_microseconds(spark, data):
    flights_df = plans.dynamic_flights(spark, data).drop("timeline", "sort_no")
    exported_df = plans.export_legs_json(spark, data)

    assert_same_rows(exported_df.drop("record"), flights_df)
    for row in collect_rows(exported_df):
        record = json.loads(row.pop("record"))
        assert list(record) == flights_df.columns
        assert record == {
            name: (
                f"{value:%Y-%m-%dT%H:%M:%S.%f}Z"
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
        }
