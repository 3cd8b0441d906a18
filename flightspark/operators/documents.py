"""Build callsign documents: one record per historical or live leg, with its route and full track."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    lit,
    sort_array,
    struct,
    when,
)

from flightspark.functions.numbers import nan_to_null
from flightspark.operators.joins import lookup_join
from flightspark.operators.ordering import number_rows_per_key
from flightspark.operators.rows import union_by_name
from flightspark.operators.schedule import DELAY_COLUMNS, TIMESTAMP_COLUMNS
from flightspark.operators.serving import filter_legs_by_timeline
from flightspark.sources.folders import checkpoint
from flightspark.tables import DOUBLE, POSITION_FIELDS

ROUTE_COLUMNS = ["callsign", "airline_name", "origin_code", "destination_code"]
LEG_COLUMNS = [
    "unique_key",
    "status",
    *TIMESTAMP_COLUMNS,
    *DELAY_COLUMNS,
    "last_update",
]
SECTIONS = ["history", "live"]

# Positions are joined to legs on callsign and unique key, regardless of aircraft.
LEG_JOIN_KEYS = ["callsign", "unique_key"]
TRACK_ORDER = ["request_id", "indice"]


class CallsignNotFound(LookupError):
    """Raised when no route is stored for the callsign."""


def join_route_legs(routes_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Return one row per route and leg, with `leg_no` numbering each `section` from the most recent update.

    A route with no leg in `legs_df` gets a single row in the section `none`.
    """
    numbered_df = number_rows_per_key(
        legs_df,
        ["callsign", "section"],
        [desc_nulls_first("last_update"), "unique_key"],
        "leg_no",
    )
    route_details_df = routes_df.select(*ROUTE_COLUMNS)
    # Keep legs on the left side of the join, where Spark can split the partitions of a skewed callsign.
    matched_df = lookup_join(
        numbered_df, route_details_df.withColumn("_known", lit(True)), ["callsign"]
    ).filter("_known")
    unmatched_routes_df = route_details_df.join(
        legs_df.select("callsign").distinct(), "callsign", "left_anti"
    )
    return union_by_name(
        matched_df,
        unmatched_routes_df.withColumns({"section": lit("none"), "leg_no": lit(0)}),
    ).select(*ROUTE_COLUMNS, "section", col("leg_no").cast("int"), *LEG_COLUMNS)


def build_flight_records(
    routes_df: DataFrame,
    legs_df: DataFrame,
    positions_df: DataFrame,
    as_of: datetime,
    callsign: str | None = None,
) -> DataFrame:
    """Return the rows of `join_route_legs`, with each leg's positions as the sorted array `live_data`.

    A callsign is never aggregated into a single row, so high-volume callsigns have the same shape as any other.
    If `callsign` is given, only its rows are read, and `CallsignNotFound` is raised if it has no route.
    """
    if callsign is not None:
        routes_df, legs_df, positions_df = (
            df.filter(col("callsign") == callsign)
            for df in (routes_df, legs_df, positions_df)
        )
        if routes_df.isEmpty():
            raise CallsignNotFound(f"callsign {callsign!r} not found")
    section = when(col("timeline") == "live", "live").otherwise("history")
    timeline_legs_df = checkpoint(
        filter_legs_by_timeline(legs_df, as_of).select(
            "callsign", section.alias("section"), *LEG_COLUMNS
        )
    )
    route_legs_df = join_route_legs(routes_df, timeline_legs_df)
    cleaned_double_cols = {
        name: nan_to_null(col(name))
        for name, data_type in POSITION_FIELDS.items()
        if data_type == DOUBLE
    }
    position_struct = struct(
        *TRACK_ORDER, *(name for name in POSITION_FIELDS if name not in TRACK_ORDER)
    )
    leg_positions_df = positions_df.join(
        timeline_legs_df.select(*LEG_JOIN_KEYS), LEG_JOIN_KEYS, "left_semi"
    ).withColumns(cleaned_double_cols)
    # Partial aggregation does not reduce shuffle size for `collect_list`, so repartition first and build each list once.
    tracks_df = (
        leg_positions_df.repartition(*LEG_JOIN_KEYS)
        .groupBy(*LEG_JOIN_KEYS)
        .agg(sort_array(collect_list(position_struct)).alias("live_data"))
    )
    track = coalesce("live_data", array()).alias("live_data")
    return route_legs_df.join(tracks_df.hint("merge"), LEG_JOIN_KEYS, "left").select(
        *route_legs_df.columns, track
    )
