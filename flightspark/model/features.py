"""Build training and scoring features for the delay model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from flightspark.functions.numbers import nan_to_null
from flightspark.operators.schedule import (
    DELAY_COLUMNS,
    current_legs,
    filter_plausible_arrivals,
)

# Model inputs in feature vector order, and the label column.
NUMERIC_FEATURES = [
    "longitude",
    "latitude",
    "geo_altitude",
    "velocity",
    "departure_difference",
]
CATEGORICAL_FEATURES = ["callsign", "icao24", "global_condition"]
LABEL = "arrival_difference"

# The same inputs in the training table's column order.
FEATURE_COLUMNS = [
    "callsign",
    "icao24",
    "longitude",
    "latitude",
    "geo_altitude",
    "velocity",
    "global_condition",
    "departure_difference",
]

TEST_FRACTION = 0.2
SEED = 42
MINUTES_PER_DAY = 1440


def training_rows(positions: DataFrame, legs: DataFrame, as_of: datetime) -> DataFrame:
    """Return one labelled row per position of each landed leg with both delays known.

    Numeric features and the label are cast to 32-bit floats.
    `indice` and `unique_key` are not features; they identify the row and its leg for the train/test split.
    """
    labels = (
        filter_plausible_arrivals(legs, as_of)
        .dropna(subset="departure_difference")
        .select("unique_key", *DELAY_COLUMNS)
    )
    return (
        positions.join(labels, "unique_key")
        .select("indice", "unique_key", *FEATURE_COLUMNS, LABEL)
        .withColumns(
            {
                name: nan_to_null(col(name)).cast("float")
                for name in (*NUMERIC_FEATURES, LABEL)
            }
        )
    )


def live_rows(positions: DataFrame, legs: DataFrame, as_of: datetime) -> DataFrame:
    """Return features for every position of the legs in progress, without imputing missing values."""
    join_keys = ["unique_key", "callsign", "icao24"]
    active_legs = current_legs(legs, as_of).select(*join_keys, "departure_difference")
    return positions.join(active_legs, join_keys).select(
        "indice", "unique_key", "observed_at", *FEATURE_COLUMNS
    )


def build_scoring_features(
    positions: DataFrame, legs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return live features ready for scoring, with missing values filled with zero ("0" for categorical features).

    To impute with the training means instead, pass the output of `live_rows` to the model.
    """
    return _fill_missing_with_zero(live_rows(positions, legs, as_of))


def build_point_in_time_features(positions: DataFrame) -> DataFrame:
    """Like `build_scoring_features`, for positions with a `leg` struct, each evaluated as of its own `observed_at`."""
    matched = positions.filter(
        (col("leg.callsign") == col("callsign")) & (col("leg.icao24") == col("icao24"))
    )
    leg_columns = matched.select("leg.*").columns
    flattened = matched.select(
        "leg.*",
        *(name for name in matched.columns if name not in (*leg_columns, "leg")),
    )
    active_positions = current_legs(flattened, col("observed_at"))
    return _fill_missing_with_zero(
        active_positions.select("indice", "unique_key", "observed_at", *FEATURE_COLUMNS)
    )


def corrected_departure_delay() -> Column:
    """Return `departure_difference`, treating a delay over 12 hours as an early departure misread as next-day."""
    minutes = col("departure_difference").cast("double")
    return when(minutes > MINUTES_PER_DAY / 2, minutes - MINUTES_PER_DAY).otherwise(
        minutes
    )


def assign_train_test_split(
    key_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign each distinct value of `key_col` to `train` or `test`.

    The assignment is a hash of the value, so unlike `randomSplit` it is deterministic across
    row order, partitioning and task retries.
    """
    num_buckets = 2**32
    bucket = pmod(xxhash64(lit(seed), col(key_col)), lit(num_buckets))
    return when(bucket < int(test_fraction * num_buckets), "test").otherwise("train")


def _fill_missing_with_zero(df: DataFrame) -> DataFrame:
    return df.fillna(0.0, NUMERIC_FEATURES).fillna("0", CATEGORICAL_FEATURES)
