"""Use the stored tables to determine which sightings need their flight page scraped again.

Scraping is the most expensive part of ingestion. A sighting takes the `direct` path and is assigned to its
aircraft's latest leg if that leg is fresh and the route is complete; otherwise it takes the `scrape` path.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from flightspark.functions.flights import is_open
from flightspark.functions.text import is_blank
from flightspark.functions.times import older_than
from flightspark.operators.joins import lookup_join
from flightspark.operators.rows import last_per_key
from flightspark.sources.feed import SIGHTING_KEY
from flightspark.tables import AIRCRAFT_KEY, LEGS

REFRESH_AFTER = timedelta(minutes=10)
CLOSE_AFTER = timedelta(minutes=90)

# An aircraft's latest leg is determined by this sort order, not by `last_update`.
LEG_ORDER_COLUMNS = ["flight_date", "departure_scheduled", "unique_key"]
ROUTE_DETAIL_COLUMNS = ["airline_name", "origin_code", "destination_code"]


def get_latest_legs(legs: DataFrame) -> DataFrame:
    """Return the latest leg for each callsign and aircraft."""
    return last_per_key(legs, AIRCRAFT_KEY, LEG_ORDER_COLUMNS)


def with_latest_leg(df: DataFrame, legs: DataFrame) -> DataFrame:
    """Add a `latest` struct with the latest leg for the row's callsign and aircraft, or null if there is none."""
    return lookup_join(
        df,
        get_latest_legs(legs).select(
            *AIRCRAFT_KEY, struct(*LEGS.columns).alias("latest")
        ),
        AIRCRAFT_KEY,
    )


def with_route(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add a `route` struct with the airline and airports for the row's callsign, or null if there is no route."""
    return lookup_join(
        df,
        routes.select("callsign", struct(*ROUTE_DETAIL_COLUMNS).alias("route")),
        ["callsign"],
    )


def is_incomplete(route: Column) -> Column:
    """Return whether a route is missing or has a blank airline or airport. Never null."""
    airline_blank, origin_blank, destination_blank = (
        is_blank(route[name]) for name in ROUTE_DETAIL_COLUMNS
    )
    return airline_blank | origin_blank | destination_blank


def needs_refresh(leg: Column, now: Column) -> Column:
    """Return whether a leg is missing, was never updated or is older than `REFRESH_AFTER` at `now`. Never null."""
    return coalesce(older_than(leg["last_update"], REFRESH_AFTER, now), lit(True))


def has_timed_out(leg: Column, now: Column) -> Column:
    """Return whether an open leg has had no update for over `CLOSE_AFTER` and is presumed landed. Never null."""
    return coalesce(
        is_open(leg["status"]) & older_than(leg["last_update"], CLOSE_AFTER, now),
        lit(False),
    )


def triage_sightings(
    sightings: DataFrame, routes: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return each sighting's `path` and the flags that determine it, plus the assigned leg for direct sightings."""
    route = col("route")
    latest_leg = col("latest")
    route_incomplete = is_incomplete(route)
    leg_outdated = needs_refresh(latest_leg, col("observed_at"))
    is_direct = ~route_incomplete & ~leg_outdated
    return with_latest_leg(with_route(sightings, routes), legs).select(
        *SIGHTING_KEY,
        "observed_at",
        *AIRCRAFT_KEY,
        route.isNotNull().alias("known_route"),
        route_incomplete.alias("incomplete_route"),
        leg_outdated.alias("needs_refresh"),
        when(is_direct, "direct").otherwise("scrape").alias("path"),
        *(
            when(is_direct, latest_leg[name]).alias(name)
            for name in ("unique_key", "flight_date", "departure_scheduled")
        ),
    )


def find_timed_out_legs(legs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the key, callsign and date of each latest leg that had timed out when its aircraft was last seen."""
    last_seen = sightings.groupBy(*AIRCRAFT_KEY).agg(
        F.max("observed_at").alias("observed_at")
    )
    timed_out = with_latest_leg(last_seen, legs).filter(
        has_timed_out(col("latest"), col("observed_at"))
    )
    return timed_out.select("latest.unique_key", "callsign", "latest.flight_date")
