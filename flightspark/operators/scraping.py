"""Parse route and leg records from the fields extracted from flight pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, struct, when

from flightspark.functions.flights import (
    ARRIVED,
    EN_ROUTE,
    classify_status,
    clean_airport_code,
    leg_key,
)
from flightspark.functions.text import is_blank
from flightspark.functions.times import (
    normalize_display_time,
    parse_clock,
    extract_display_time,
    utc_date,
)
from flightspark.operators.rows import with_columns_no_pushdown, alias_columns
from flightspark.operators.schedule import CLOCK_COLUMNS
from flightspark.operators.triage import with_latest_leg
from flightspark.tables import LEG_FIELDS

ACTUAL_TIME_COLUMNS = ["departure_actual", "arrival_actual"]


def with_page_route(page_fields: DataFrame) -> DataFrame:
    """Add the struct `page_route`. A flight is commercial if its page lists an airline or an airport."""
    has_details = col("has_details")
    airline = when(has_details, col("airline_text"))
    origin, destination = (
        when(has_details, clean_airport_code(col(f"{prefix}_text")))
        for prefix in ("origin", "destination")
    )
    route_columns = {
        "callsign": col("callsign"),
        "airline_name": airline,
        "origin_code": origin,
        "destination_code": destination,
        "commercial_flight": ~is_blank(airline)
        | origin.isNotNull()
        | destination.isNotNull(),
    }
    return page_fields.withColumn("page_route", struct(*alias_columns(route_columns)))


def with_page_leg(page_fields: DataFrame) -> DataFrame:
    """Add the struct `page_leg`; it is null if `icao24`, the summary or the scheduled departure is missing.

    The flight date is the UTC date of the fetch. Until the flight has arrived, the page's "actual"
    arrival is an estimate and is set to null.
    """
    # A single step would search each string many times, in a generated method too large for the JVM to compile.
    extracted_times = with_columns_no_pushdown(
        page_fields,
        {name: extract_display_time(col(f"{name}_text")) for name in CLOCK_COLUMNS},
    )
    normalized_times = {
        name: normalize_display_time(col(name)) for name in CLOCK_COLUMNS
    }
    parsed_columns = {
        **normalized_times,
        "status": classify_status(col("status_text")),
        "flight_date": utc_date("fetched_at"),
    }
    leg = {name: col(name) for name in LEG_FIELDS}
    leg["unique_key"] = leg_key(
        leg["callsign"], leg["icao24"], leg["flight_date"], leg["departure_scheduled"]
    )
    leg["arrival_actual"] = when(leg["status"] == ARRIVED, leg["arrival_actual"])
    has_required_fields = (
        col("has_summary")
        & leg["icao24"].isNotNull()
        & leg["departure_scheduled"].isNotNull()
    )
    return with_columns_no_pushdown(extracted_times, parsed_columns).select(
        *page_fields.columns,
        when(has_required_fields, struct(*alias_columns(leg))).alias("page_leg"),
    )


def build_leg_struct(page_leg: Column, continued_leg: Column) -> Column:
    """Build the leg to load for a page. `continued_leg` is the aircraft's latest leg if its key matches, else null.

    A continued leg keeps its date and times; only its status and missing actual times come from the page.
    """
    leg = {name: page_leg[name] for name in LEG_FIELDS}
    leg["departure_actual"] = initial_actual_departure(page_leg)
    preserved_columns = {
        name: continued_leg[name]
        for name in ("flight_date", "departure_scheduled", "arrival_scheduled")
    }
    filled_actuals = {
        name: coalesce(continued_leg[name], page_leg[name])
        for name in ACTUAL_TIME_COLUMNS
    }
    for name, value in {**preserved_columns, **filled_actuals}.items():
        leg[name] = when(continued_leg.isNotNull(), value).otherwise(leg[name])
    return when(page_leg.isNotNull(), struct(*alias_columns(leg)))


def initial_actual_departure(page_leg: Column) -> Column:
    """Return the actual departure for a page that does not continue a leg; null until the flight has departed."""
    return when(
        page_leg["status"].isin(EN_ROUTE, ARRIVED), page_leg["departure_actual"]
    )


def build_route_rows(page_fields: DataFrame) -> DataFrame:
    """Build one route row per page."""
    return with_page_route(page_fields).select("fetch_id", "page_route.*")


def build_leg_rows(page_fields: DataFrame, legs: DataFrame) -> DataFrame:
    """Build one leg row per page that describes a leg, merged with the latest stored leg when the keys match."""
    pages = (
        with_page_leg(page_fields)
        .filter(col("page_leg").isNotNull())
        .select("fetch_id", "callsign", "icao24", "page_leg")
    )
    continued_leg = when(
        col("latest.unique_key") == col("page_leg.unique_key"), col("latest")
    )
    merged_legs = with_latest_leg(pages, legs).select(
        "fetch_id", build_leg_struct(col("page_leg"), continued_leg).alias("leg")
    )
    return merged_legs.select("fetch_id", "leg.*")


def count_parsed_pages(page_fields: DataFrame) -> DataFrame:
    """Count fetches, fetch timeouts and pages that produced a route or a leg, per callsign.

    Each missing block counts as one timeout; a page that never loaded counts as one in total.
    """
    missing_blocks = (~col("has_summary")).cast("long") + (~col("has_details")).cast(
        "long"
    )
    has_leg = (
        col("has_summary") & parse_clock(col("departure_scheduled_text")).isNotNull()
    )
    return (
        with_page_route(page_fields)
        .groupBy("callsign")
        .agg(
            count("*").alias("fetches"),
            F.sum(when(col("loaded"), missing_blocks).otherwise(1)).alias("timeouts"),
            count_if("has_details").alias("static_parsed"),
            count_if(has_leg).alias("dynamic_parsed"),
            max_by(
                "page_route.commercial_flight", struct("fetched_at", "fetch_id")
            ).alias("last_commercial"),
        )
    )
