"""Table-driven tests for column expressions."""

import re
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, explode, lit

from flightspark.functions import flights, numbers, text, times
from tests.support import collect_rows


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type="string"):
        input_df = spark.range(1).select(
            explode(array(*(lit(value).cast(data_type) for value in values))).alias(
                "value"
            )
        )
        return dict(
            zip(
                values,
                (
                    row["result"]
                    for row in collect_rows(
                        input_df.select(function(col("value")).alias("result"))
                    )
                ),
            )
        )

    return apply


TEXT_CASES = {
    flights.clean_callsign: {" afr12\t\n": "AFR12", "a b": "A B", None: ""},
    flights.clean_airport_code: {
        " cdg ": "CDG",
        "LFPG": None,
        "C1G": None,
        "ÉCD": None,
        "": None,
        None: None,
    },
    flights.classify_status: {
        "Taxiing for takeoff": "departing",
        "EN\nROUTE": "en route",
        "Arriving shortly": "en route",
        "Arrived 5 minutes ago": "arrived",
        "Just landed": "arrived",
        "Has landed": "unknown",
        None: "unknown",
    },
    times.parse_clock: {
        "2:30PM CET": "14:30:00",
        "2:30 PM": "02:30:00",
        "2:30pm": "02:30:00",
        "12:05AM": "00:05:00",
        "12:05PM": "12:05:00",
        "at 0:00, then 9:15": "00:00:00",
        "123:45": "23:45:00",
        "24:00": None,
        "13:00PM": None,
        "0:30AM": None,
        "10:60 or 10:00": None,
        "soon": None,
        None: None,
    },
    text.clean_text: {"\xa0 a\xa0b\n c\t": "a b\n c", " ": "", None: None},
    numbers.parse_number: {
        "-1.5": -1.5,
        ".5": 0.5,
        "1e3": 1000.0,
        "1,5": None,
        "NaN": None,
        "1d": None,
        "": None,
    },
    numbers.json_number: {
        "0": 0.0,
        "2.5E1": 25.0,
        "true": None,
        "n/a": None,
        "Infinity": None,
        None: None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(evaluate, function):
    assert evaluate(function, TEXT_CASES[function]) == TEXT_CASES[function]


def test_combine_date_time_returns_null_for_invalid_times(evaluate):
    cases = {
        "02:30:59": datetime(2026, 3, 8, 2, 30, 59),
        "24:00:00": None,
        "2:30:00": None,
        "02:30:00\n": None,
        None: None,
    }
    assert (
        evaluate(
            lambda time_col: times.combine_date_time(lit(date(2026, 3, 8)), time_col),
            cases,
        )
        == cases
    )


def test_date_functions_use_24_hour_utc_days(evaluate):
    timestamps = [
        datetime(2026, 3, 8, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    assert list(evaluate(times.utc_date, timestamps, "timestamp").values()) == [
        date(2026, 3, 8),
        date(1969, 12, 31),
    ]
    assert evaluate(
        lambda ts: times.add_duration(ts, timedelta(days=1)), timestamps, "timestamp"
    )[timestamps[0]] == datetime(2026, 3, 9, 1)


def test_search_patterns(evaluate):
    values = ["Air One", "air\none", "Airé", "50%", "a\\b", None]

    def find_matches(matcher, pattern):
        return [
            value
            for value, is_match in evaluate(
                lambda value: matcher(value, pattern), values
            ).items()
            if is_match
        ]

    assert find_matches(text.matches_whole, "AIR_ONE") == ["Air One", "air\none"]
    assert (
        find_matches(text.matches_whole, "air")
        == find_matches(text.matches_part, "aire")
        == []
    )
    assert find_matches(text.matches_part, "É") == ["Airé"]
    assert find_matches(text.matches_part, "\\%") == ["50%"]
    assert find_matches(text.matches_part, "a\\") == ["a\\b"]
    assert find_matches(text.matches_whole, "") == values


def test_generates_leg_keys_and_poll_request_ids(evaluate):
    def build_leg_key(icao24):
        return flights.leg_key(
            lit("AFR1"), icao24, lit(date(2026, 3, 5)), lit("07:05:00")
        )

    assert evaluate(build_leg_key, ["abc", None]) == {
        "abc": "AFR1_abc_2026-03-05_07:05",
        None: None,
    }
    poll_times = [
        datetime(2026, 3, 15, 2, 0, 0, microsecond, tzinfo=UTC)
        for microsecond in (0, 1)
    ]
    ids = set(evaluate(flights.poll_request_id, poll_times, "timestamp").values())
    assert len(ids) == 2 and all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", request_id)
        for request_id in ids
    )


def test_rounds_to_two_decimal_places(evaluate):
    cases = {1.015: 1.01, 0.545: 0.55, 0.125: 0.12, -2.678: -2.68}
    assert evaluate(numbers.to_hundredths, cases, "double") == cases
