"""Reports on delays, tracks and traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightspark.operators import reports
from flightspark.operators.rows import union_by_name
from flightspark.plans.inputs import (
    AS_OF,
    read_airports,
    read_countries,
    read_input_tables,
)
from flightspark.sources.files import read_table
from flightspark.tables import LEGS, PENDING_LOADS, POSITIONS, ROUTES


def route_punctuality(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate arrival delays by airline and city pair."""
    return reports.route_punctuality(
        *read_input_tables(spark, folder, ROUTES, LEGS), as_of
    )


def approx_delay_quantiles(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute approximate arrival delay quantiles per airline."""
    return reports.delay_quantiles(
        *read_input_tables(spark, folder, ROUTES, LEGS), as_of
    )


def airport_delay_board(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate daily arrivals and delays by destination airport."""
    routes, legs = read_input_tables(spark, folder, ROUTES, LEGS)
    return reports.airport_delay_board(
        routes, legs, read_airports(spark, folder), read_countries(spark, folder), as_of
    )


def delay_by_weather(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate arrival delays by each flight's last reported weather condition."""
    return reports.delay_by_weather(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of
    )


def knock_on_delay_chains(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Trace each landed leg's delay back to the earlier leg of the same aircraft where it originated."""
    return reports.knock_on_delay_chains(read_table(spark, folder, LEGS), as_of)


def leg_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each leg's time-ordered track and its longest gap between positions."""
    return reports.leg_tracks(*read_input_tables(spark, folder, POSITIONS, LEGS))


def midnight_split_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find flights stored as two legs because they were tracked across midnight."""
    return reports.midnight_split_legs(
        *read_input_tables(spark, folder, POSITIONS, LEGS)
    )


def leg_coverage_report(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count all legs and positions per day and class, including those excluded from every flight list."""
    return reports.leg_coverage(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of
    )


def approx_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of aircraft, callsigns and polls per day, and of aircraft over the trailing week."""
    return reports.daily_traffic(read_table(spark, folder, POSITIONS))


def callsign_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symmetric difference of position and route callsigns, for the store and for the pending loads."""
    positions, routes, pending_loads = read_input_tables(
        spark, folder, POSITIONS, ROUTES, PENDING_LOADS
    )
    inputs_by_scope = {
        "store": (positions, routes),
        "pending": (
            pending_loads.select("live_row.*"),
            pending_loads.select("static_row.*"),
        ),
    }
    return union_by_name(
        *(
            reports.callsign_difference(*input_dfs).select(
                lit(scope).alias("scope"), "*"
            )
            for scope, input_dfs in inputs_by_scope.items()
        )
    )
