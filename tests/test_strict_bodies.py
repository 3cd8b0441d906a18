"""Tests for strict parsing of response bodies, using synthetic, deliberately malformed payloads."""

import json

from flightspark.sources.feed import extract_sightings
from flightspark.sources.weather import read_weather
from flightspark.tables import SNAPSHOTS, WEATHER_RESPONSES
from tests.landings import make_state_vector
from tests.support import T0, make_df

MALFORMED_JSON_SUFFIXES = ["}", "} junk", ',"a":1', "]}", '],"a":[1', ",{}"]


def test_weather_parsing_requires_valid_json_and_field_types(spark):
    def make_body(temperature, condition):
        return json.dumps(
            {"current": {"temp_c": temperature, "condition": {"text": condition}}}
        )

    cases = {
        make_body(1.5, "Fog") + " \n": (1.5, "Fog"),
        make_body("72F", '{"text": [1]}'): (None, '{"text": [1]}'),
        make_body("2.5", {"en": "Fog"}): (2.5, None),
        make_body(3, ["Fog"]): (3, None),
        **{
            make_body(1.5, "Fog") + suffix: (None, None)
            for suffix in MALFORMED_JSON_SUFFIXES
        },
    }
    responses = (
        dict(response_id=i, status_code=200, body=body) for i, body in enumerate(cases)
    )
    readings_df = read_weather(make_df(spark, WEATHER_RESPONSES, responses)).orderBy(
        "response_id"
    )
    assert readings_df.select("temperature", "global_condition").collect() == list(
        cases.values()
    )


def test_snapshot_parsing_requires_valid_json_and_numeric_coordinates(spark):
    valid_vector = make_state_vector("abc", "AFR1")
    invalid_vector = make_state_vector("abc", "AFR1")
    invalid_vector[5:7] = "1d", "2f"
    bodies = [
        json.dumps({"states": [invalid_vector, valid_vector]}) + suffix
        for suffix in ["", *MALFORMED_JSON_SUFFIXES]
    ]
    snapshots = (
        dict(snapshot_id=n, observed_at=T0, status_code="200", body=body)
        for n, body in enumerate(bodies)
    )
    assert extract_sightings(make_df(spark, SNAPSHOTS, snapshots)).select(
        "snapshot_id", "vector_no"
    ).collect() == [(0, 1)]


def test_state_vector_type_mismatch_nulls_only_affected_field(spark):
    defaults = dict(icao24="abc", baro_altitude=900, on_ground=False, velocity=200.5)
    field_indices = dict(icao24=0, baro_altitude=7, on_ground=8, velocity=9)
    cases = [("icao24", value, None) for value in ({"a": 1}, ["abc"], 123456, True)]
    cases += [("on_ground", value, None) for value in ("y", "true", 1, [True])]
    cases += [
        ("velocity", value, None)
        for value in ("200.5", True, [1], float("nan"), float("inf"))
    ]
    cases += [
        ("baro_altitude", value, float(value))
        for value in (-3, 0.1, 1e-7, 10**25, 1.2345678901234567e300)
    ]
    vectors = [make_state_vector("abc", "AFR1") for _ in cases]
    for vector, (name, value, _) in zip(vectors, cases):
        vector[field_indices[name]] = value
    vectors += [
        json.dumps(vectors[0]),
        make_state_vector("abc", ["AFR1"]),
        make_state_vector("abc", "AFR1", longitude="1.5"),
    ]
    snapshot = dict(
        snapshot_id=1,
        observed_at=T0,
        status_code="200",
        body=json.dumps({"states": vectors}),
    )

    sightings_df = (
        extract_sightings(make_df(spark, SNAPSHOTS, [snapshot]))
        .orderBy("vector_no")
        .select(*defaults)
    )

    assert [row.asDict() for row in sightings_df.collect()] == [
        {**defaults, name: expected} for name, _, expected in cases
    ]
