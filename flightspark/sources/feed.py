"""The position feed: landed snapshots become sightings, and failed requests become error counts.

A snapshot is one answer of the feed. A poll is all snapshots with one `observed_at`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    posexplode,
    schema_of_variant,
    struct,
    substring_index,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from flightspark.functions.flights import clean_callsign, poll_request_id
from flightspark.functions.numbers import finite_or_null
from flightspark.functions.text import starts_with_any
from flightspark.operators.rows import with_columns_no_pushdown
from flightspark.sources.payloads import parse_json_body
from flightspark.tables import DOUBLE, BOOLEAN, MOVEMENT_FIELDS, STRING, record

Prefixes = str | Iterable[str] | None

DEFAULT_PREFIX = "AFR"
SIGHTING_KEY = ["snapshot_id", "vector_no"]

# A vector mixes types. As a variant it keeps the type of every value, and a bad one cannot spoil the others.
SNAPSHOT_BODY_SCHEMA = record(states=ArrayType(VariantType()))
# How the names of the variant types begin that count as text, a flag or a number.
JSON_TYPES = {
    STRING: ["STRING"],
    BOOLEAN: ["BOOLEAN"],
    DOUBLE: ["BIGINT", "DECIMAL", "DOUBLE"],
}

# Where each value stands in a state vector.
STATE_VECTOR_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "vertical_rate": 11,
    "geo_altitude": 13,
}

# The kinds of failure that every poll reports, even with a count of 0.
ERROR_KINDS = ["401", "429", "500", "network_error", "auth_error"]
QUOTA_EXCEEDED_STATUS = "429"


def is_request_successful() -> Column:
    """Whether a snapshot's request succeeded."""
    return col("status_code") == "200"


def extract_sightings(
    snapshots: DataFrame, prefixes: Prefixes = DEFAULT_PREFIX
) -> DataFrame:
    """One typed row per state vector that has both coordinates and a callsign with one of `prefixes`.

    A slot that is missing or holds a JSON value of another type, such as a number in quotes, is null.
    `prefixes` is one prefix or several, in any case; without any, every callsign is kept. Snapshots
    that landed twice are merged after parsing, so only the kept sightings are shuffled, never the bodies.
    """
    vector = posexplode(parse_json_body(col("body"), SNAPSHOT_BODY_SCHEMA)["states"])
    vectors = (
        snapshots.filter(is_request_successful())
        .withColumn("request_id", poll_request_id(col("observed_at")))
        .select(
            "snapshot_id",
            vector.alias("vector_no", "vector"),
            "observed_at",
            "request_id",
        )
    )
    # Each step mentions its input twice. As columns of their own, the inputs are still worked out only once.
    kinds = {"icao24": STRING, "callsign": STRING, **MOVEMENT_FIELDS}
    slots = {
        name: try_variant_get("vector", f"$[{STATE_VECTOR_INDEXES[name]}]", "variant")
        for name in kinds
    }
    typed = vectors.withColumns(slots).withColumns(
        {name: _cast_variant(col(name), kind) for name, kind in kinds.items()}
    )
    cleaned = {
        name: finite_or_null(col(name)) if kind == DOUBLE else col(name)
        for name, kind in kinds.items()
    }
    sightings = with_columns_no_pushdown(
        typed, {**cleaned, "callsign": clean_callsign(col("callsign"))}
    ).drop("vector")
    if wanted := [prefixes] if isinstance(prefixes, str) else list(prefixes or ()):
        sightings = sightings.filter(
            starts_with_any(col("callsign"), map(str.upper, wanted))
        )
    return sightings.dropna(subset=["longitude", "latitude"]).dropDuplicates(
        SIGHTING_KEY
    )


def count_source_errors(snapshots: DataFrame) -> DataFrame:
    """Failed requests per poll and kind, and whether the poll ran into the feed's quota.

    Every server error code is a kind of its own; any other unlisted status is a network error.
    """
    status = col("status_code")
    kind = when(
        status.isin(ERROR_KINDS) | status.rlike(r"\A[5-9]\d\d\z"), status
    ).otherwise("network_error")
    counts = snapshots.groupBy(
        "observed_at", when(~is_request_successful(), kind).alias("kind")
    ).agg(count_distinct("snapshot_id").alias("errors"))
    met = collect_list(when(col("kind").isNotNull(), struct("kind", "errors")))
    polls = counts.groupBy("observed_at").agg(map_from_entries(met).alias("met"))
    return polls.withColumn(
        "error_kind", explode(array_union(lit(ERROR_KINDS), map_keys("met")))
    ).select(
        "observed_at",
        "error_kind",
        zeroifnull(col("met")[col("error_kind")]).alias("errors"),
        map_contains_key("met", QUOTA_EXCEEDED_STATUS).alias("quota_exceeded"),
    )


def _cast_variant(value: Column, kind: DataType) -> Column:
    fits = substring_index(schema_of_variant(value), "(", 1).isin(JSON_TYPES[kind])
    return when(fits, value.try_cast(kind))
