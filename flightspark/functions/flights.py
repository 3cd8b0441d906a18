"""Column expressions for callsigns, airport codes, flight status and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    md5,
    regexp_replace,
    regexp_substr,
    substring,
    translate,
    unix_micros,
    upper,
    when,
)

from flightspark.functions.text import starts_with_any, strip

DEPARTING = "departing"
EN_ROUTE = "en route"
ARRIVED = "arrived"
UNKNOWN = "unknown"

# Prefixes of a flight page's status text, keyed by flight phase.
STATUS_PREFIXES = {
    DEPARTING: ("expected", "scheduled", "taxiing"),
    EN_ROUTE: ("en route", "arriving", "ready"),
    ARRIVED: ("just landed", "landed", "arrived"),
}


def is_open(status: Column) -> Column:
    """Return whether a leg with this status is still active (departing or en route)."""
    return status.isin(DEPARTING, EN_ROUTE)


def classify_status(status_text: Column) -> Column:
    """Map a flight page's status text to a flight phase, defaulting to `unknown`."""
    normalized_text = lower(translate(status_text, "\n", " "))
    phase_exprs = (
        when(starts_with_any(normalized_text, prefixes), phase)
        for phase, prefixes in STATUS_PREFIXES.items()
    )
    return coalesce(*phase_exprs, lit(UNKNOWN))


def clean_callsign(callsign: Column) -> Column:
    """Strip and uppercase a transponder callsign; null becomes an empty string."""
    return upper(strip(coalesce(callsign, lit(""))))


def clean_airport_code(text: Column) -> Column:
    """Strip and uppercase `text`, returning null unless the result is a three-letter code."""
    return regexp_substr(upper(strip(text)), lit(r"\A[A-Z]{3}\z"))


def leg_key(
    callsign: Column, icao24: Column, flight_date: Column, departure_scheduled: Column
) -> Column:
    """Build a leg's composite key, `callsign_icao24_date_HH:mm`; null if any component is null."""
    separator = lit("_")
    return concat(
        callsign,
        separator,
        icao24,
        separator,
        flight_date.cast("string"),
        separator,
        substring(departure_scheduled, 1, 5),
    )


def poll_request_id(observed_at: Column) -> Column:
    """Return a UUID-formatted poll ID. It is a hash of `observed_at`, so it is deterministic across reruns."""
    digest = md5(unix_micros(observed_at).cast("string"))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
