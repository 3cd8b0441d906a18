"""User-facing views: flight lists, tracks and searches.

In all views, missing or empty filters are ignored, filters are combined with AND, and the limit is optional.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count, desc, desc_nulls_last, when

from flightspark.functions.text import matches_part, matches_whole
from flightspark.operators.joins import semi_join
from flightspark.operators.ordering import apply_limit, rank_rows
from flightspark.operators.schedule import (
    NORMALIZED_COLUMNS,
    classify_legs,
    current_legs,
    done_legs,
)
from flightspark.tables import MOVEMENT_FIELDS, POSITION_FIELDS

# A position belongs to a current leg only if all three join keys match.
LEG_JOIN_KEYS = ["unique_key", "callsign", "icao24"]

_BASE_POSITION_COLUMNS = ["request_id", "callsign", "icao24", "longitude", "latitude"]
POSITION_VIEWS = {
    "all": list(POSITION_FIELDS),
    "position": ["request_id", "callsign", "icao24", *MOVEMENT_FIELDS, "unique_key"],
    "weather": [
        *_BASE_POSITION_COLUMNS,
        "wind_speed",
        "gust_speed",
        "visibility",
        "cloud_coverage",
        "rain",
        "global_condition",
        "unique_key",
    ],
    "light": [*_BASE_POSITION_COLUMNS, "global_condition", "unique_key"],
}


def filter_legs_by_timeline(
    legs: DataFrame, as_of: datetime, timeline: str = "all"
) -> DataFrame:
    """Return the repaired legs in `timeline`: `live` (current), `historical` (done) or `all` (both)."""
    selectors = {"live": current_legs, "historical": done_legs, "all": classify_legs}
    if timeline not in selectors:
        raise ValueError(
            f"timeline must be one of {sorted(selectors)}, not {timeline!r}"
        )
    selected_legs = selectors[timeline](legs, as_of).filter(
        col("leg_class").isin("done", "current")
    )
    return selected_legs.withColumn(
        "timeline", when(col("leg_class") == "done", "historical").otherwise("live")
    )


def list_flights(
    legs: DataFrame,
    as_of: datetime,
    timeline: str = "all",
    callsign: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the flights in `timeline` with their delays, ranked by most recent update."""
    flights = filter_legs_by_timeline(
        _filter_by_callsign(legs, callsign), as_of, timeline
    ).select(*NORMALIZED_COLUMNS, "timeline")
    return rank_rows(flights, [desc_nulls_last("last_update"), "unique_key"], limit)


def search_routes(
    routes: DataFrame,
    legs: DataFrame,
    as_of: datetime,
    origin_code: str | None = None,
    destination_code: str | None = None,
    airline_name: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the routes that match the filters and have a current leg, ranked by callsign."""
    matching_routes = routes.filter(
        (col("callsign") != "")
        & matches_whole(col("origin_code"), origin_code)
        & matches_whole(col("destination_code"), destination_code)
        & matches_part(col("airline_name"), airline_name)
    )
    active_routes = semi_join(
        matching_routes.drop("commercial_flight"),
        current_legs(legs, as_of),
        ["callsign"],
    )
    return rank_rows(active_routes, ["callsign"], limit)


def get_current_positions(
    positions: DataFrame, legs: DataFrame, as_of: datetime, callsign: str | None = None
) -> DataFrame:
    """Return the positions that belong to a current leg."""
    return _join_current_legs(positions, legs, as_of, callsign, "left_semi")


def get_past_positions(
    positions: DataFrame, legs: DataFrame, as_of: datetime, callsign: str | None = None
) -> DataFrame:
    """Return the positions that do not belong to a current leg; the complement of `get_current_positions`."""
    return _join_current_legs(positions, legs, as_of, callsign, "left_anti")


def select_position_view(
    positions: DataFrame, view: str = "all", limit: int | None = None
) -> DataFrame:
    """Select `indice` and the columns of one of `POSITION_VIEWS`, sorted by descending `request_id`, then `indice`."""
    return apply_limit(
        positions.select("indice", *POSITION_VIEWS[view]).orderBy(
            *_position_sort_order()
        ),
        limit,
    )


def select_numbered_position_view(
    positions: DataFrame, view: str = "all", limit: int | None = None
) -> DataFrame:
    """Like `select_position_view`, but with the row number `sort_no` instead of `indice`."""
    columns = POSITION_VIEWS[view]
    return rank_rows(
        positions.select("indice", *columns), _position_sort_order(), limit
    ).select("sort_no", *columns)


def select_position_page(positions: DataFrame, view: str, limit: int) -> DataFrame:
    """Return the first `limit` rows of `select_numbered_position_view`, with the page's row count as `result_count`."""
    page = select_numbered_position_view(positions, view, int(limit))
    return page.withColumn("result_count", count("*").over(Window.partitionBy()))


def with_result_count(df: DataFrame) -> DataFrame:
    """Add the total row count as `result_count`. Suitable for DataFrames of any size."""
    return df.withColumn("result_count", df.agg(count("*")).scalar())


def search_airports(
    airports: DataFrame,
    airport_code: str | None = None,
    airport_name: str | None = None,
    country_code: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filter airports by a full match on the codes and a partial match on the name."""
    condition = (
        matches_whole(col("airport_code"), airport_code)
        & matches_part(col("airport_name"), airport_name)
        & matches_whole(col("country_code"), country_code)
    )
    return apply_limit(airports.filter(condition), limit)


def search_countries(
    countries: DataFrame,
    country_code: str | None = None,
    country_name: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filter countries by a full match on the code and a partial match on the name."""
    condition = matches_whole(col("country_code"), country_code) & matches_part(
        col("country_name"), country_name
    )
    return apply_limit(countries.filter(condition), limit)


def _filter_by_callsign(df: DataFrame, callsign: str | None) -> DataFrame:
    return df.filter(col("callsign") == callsign) if callsign else df


def _join_current_legs(
    positions: DataFrame,
    legs: DataFrame,
    as_of: datetime,
    callsign: str | None,
    how: str,
) -> DataFrame:
    current_leg_keys = current_legs(_filter_by_callsign(legs, callsign), as_of).select(
        *LEG_JOIN_KEYS
    )
    return (
        _filter_by_callsign(positions, callsign)
        .join(current_leg_keys, LEG_JOIN_KEYS, how)
        .select(*positions.columns)
    )


def _position_sort_order() -> list[Column]:
    """Return sort keys that group positions by poll. Poll IDs are random; use `leg_tracks` for chronological order."""
    return [desc("request_id"), asc("indice")]
