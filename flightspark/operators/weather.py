"""Enrich sightings with weather readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from flightspark.functions.times import SECOND, elapsed
from flightspark.operators.joins import lookup_join, as_of_join
from flightspark.operators.rows import last_per_key
from flightspark.tables import WEATHER_FIELDS

# Join keys: each weather response applies to one coordinate in one snapshot.
POINT_KEYS = ["snapshot_id", "latitude", "longitude"]

MAX_READING_AGE = timedelta(minutes=30)


def with_point_weather(sightings: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the latest response for each sighting's exact coordinates, even if it failed, or nulls if there is none."""
    latest_readings = last_per_key(readings, POINT_KEYS, ["fetched_at", "response_id"])
    return lookup_join(sightings, latest_readings.drop("fetched_at"), POINT_KEYS)


def with_nearby_weather(
    sightings: DataFrame, readings: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Add the latest non-empty reading in each sighting's one-degree grid cell, and its `age_seconds`.

    This avoids one request per position. A reading is valid for `max_age` after it is fetched.
    """
    cell_columns = {"cell_row": floor("latitude"), "cell_column": floor("longitude")}
    valid_readings = (
        readings.dropna("all", subset=list(WEATHER_FIELDS))
        .withColumns(cell_columns)
        .drop(*POINT_KEYS)
    )
    joined = as_of_join(
        sightings.withColumns(cell_columns),
        valid_readings,
        list(cell_columns),
        time="observed_at",
        reading_time="fetched_at",
        tie_break="response_id",
        tolerance=max_age,
    )
    return joined.select(
        *sightings.columns,
        "reading.response_id",
        elapsed("reading.fetched_at", "observed_at", SECOND).alias("age_seconds"),
        *(f"reading.{name}" for name in WEATHER_FIELDS),
    )
