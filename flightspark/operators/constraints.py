"""Validate rows against the tracking tables' constraints, with the same outcome as loading them sequentially.

A *load* holds the rows from one observation: a `static_row`, a `dynamic_row` and a `live_row`, any of which
may be null. Its `turn` is a struct that starts with `observed_at` and sorts in load order. A row may
reference a parent accepted in the same or an earlier `turn`, so the foreign key check only needs the
parent's earliest `turn`, and all loads can be validated in one batch.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from flightspark.functions.text import is_blank
from flightspark.operators.joins import lookup_join, semi_join
from flightspark.operators.rows import union_by_name
from flightspark.sources.folders import StagingArea
from flightspark.tables import LOAD_FIELDS

TARGETS = ["static", "dynamic", "live"]
ACCEPTED = "accepted"
SKIPPED = "skipped"
NO_PARENT = "no_parent"

# A leg or position missing any of these is skipped rather than treated as an error.
LEG_IDENTIFIERS = ["flight_date", "departure_scheduled", "unique_key"]
REQUIRED_FIELDS = ["callsign", "icao24", "status", "request_id"]
# Maximum length of each field, in characters.
MAX_LENGTHS = {
    "callsign": 10,
    "icao24": 10,
    "airline_name": 100,
    "origin_code": 3,
    "destination_code": 3,
    "status": 15,
    "global_condition": 100,
}


def assign_load_order(pending_df: DataFrame) -> DataFrame:
    """Deduplicate pending loads and add the `turn` sort key, which orders by poll time, then scraped loads first."""
    load_order = struct("observed_at", (~col("scraped")).alias("direct"), "load_id")
    return pending_df.dropDuplicates(["load_id"]).withColumn("turn", load_order)


def rejection_reason(row: Column, target: str) -> Column:
    """Return why a row for `target` fails the field-level checks, or null if it passes. Stored data is not consulted."""
    fields = LOAD_FIELDS[f"{target}_row"].fieldNames()
    checks = {
        SKIPPED: [
            is_blank(row[name].cast("string"))
            for name in LEG_IDENTIFIERS
            if name in fields
        ],
        "null_value": [
            row[name].isNull() for name in REQUIRED_FIELDS if name in fields
        ],
        "too_long": [
            length(row[name]) > max_length
            for name, max_length in MAX_LENGTHS.items()
            if name in fields
        ],
    }
    return coalesce(
        *(
            when(reduce(or_, failures), outcome)
            for outcome, failures in checks.items()
            if failures
        )
    )


def validate_routes(loads_df: DataFrame) -> DataFrame:
    """Validate the route rows of `loads_df`, adding `target` and `outcome`."""
    return _extract_target_rows(loads_df, "static").withColumn(
        "outcome", coalesce("outcome", lit(ACCEPTED))
    )


def validate_legs(
    loads_df: DataFrame, routes_df: DataFrame, validated_routes_df: DataFrame
) -> DataFrame:
    """Validate the leg rows of `loads_df`, adding `target` and `outcome`. The parent route must exist."""
    return _validate_child_rows(
        loads_df,
        "dynamic",
        "callsign",
        routes_df,
        filter_accepted(validated_routes_df, "static"),
    )


def validate_positions(
    loads_df: DataFrame, legs_df: DataFrame, validated_legs_df: DataFrame
) -> DataFrame:
    """Validate the position rows of `loads_df`, adding `target` and `outcome`. The parent leg must exist."""
    return _validate_child_rows(
        loads_df,
        "live",
        "unique_key",
        legs_df,
        filter_accepted(validated_legs_df, "dynamic"),
    )


def validate_loads(
    loads_df: DataFrame, routes_df: DataFrame, legs_df: DataFrame, staging: StagingArea
) -> DataFrame:
    """Validate loads against the stored routes and legs, returning one row per non-null row struct."""
    validated_routes_df = validate_routes(loads_df)
    validated_legs_df = staging.stage(
        validate_legs(loads_df, routes_df, validated_routes_df)
    )
    return union_by_name(
        validated_routes_df,
        validated_legs_df,
        validate_positions(loads_df, legs_df, validated_legs_df),
    )


def filter_accepted(validated_df: DataFrame, target: str) -> DataFrame:
    """Return the accepted rows for `target`, with the row struct flattened alongside the load's metadata columns."""
    metadata_cols = [
        name
        for name in validated_df.columns
        if name not in (*LOAD_FIELDS, "target", "outcome")
    ]
    accepted_df = validated_df.filter(
        (col("target") == target) & (col("outcome") == ACCEPTED)
    )
    return accepted_df.select(*metadata_cols, f"{target}_row.*")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that were not accepted."""
    return validated_df.filter(col("outcome") != ACCEPTED)


def get_key_creation_order(
    stored_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return `first_turn` per key: its earliest `turn` in `changes_df`, or null if it is already in `stored_df`."""
    combined_df = union_by_name(stored_df.select(key), changes_df.select(key, "turn"))
    return combined_df.groupBy(key).agg(
        when(count("turn") == count("*"), F.min("turn")).alias("first_turn")
    )


def with_parent_check(
    children_df: DataFrame, stored_df: DataFrame, new_parents_df: DataFrame, key: str
) -> DataFrame:
    """Add the parent's `first_turn` and a `has_parent` flag for whether it exists as of the child's `turn`."""
    parents_df = get_key_creation_order(stored_df, new_parents_df, key).withColumn(
        "has_parent", lit(True)
    )
    parent_exists = coalesce(col("first_turn") <= col("turn"), "has_parent", lit(False))
    return lookup_join(children_df, parents_df, [key]).withColumn(
        "has_parent", parent_exists
    )


def _extract_target_rows(loads_df: DataFrame, target: str) -> DataFrame:
    row_col = f"{target}_row"
    target_df = loads_df.filter(col(row_col).isNotNull()).drop(
        *(name for name in LOAD_FIELDS if name != row_col)
    )
    return target_df.withColumns(
        {"target": lit(target), "outcome": rejection_reason(col(row_col), target)}
    )


def _validate_child_rows(
    loads_df: DataFrame,
    target: str,
    key: str,
    stored_df: DataFrame,
    new_parents_df: DataFrame,
) -> DataFrame:
    children_df = _extract_target_rows(loads_df, target).withColumn(
        key, col(f"{target}_row.{key}")
    )
    outcome = coalesce(
        "outcome", when(col("has_parent"), ACCEPTED).otherwise(NO_PARENT)
    )
    checked_df = with_parent_check(
        children_df,
        semi_join(stored_df.select(key), children_df, [key]),
        new_parents_df,
        key,
    )
    return checked_df.withColumn("outcome", outcome).drop(
        key, "first_turn", "has_parent"
    )
