"""Join a stream of sightings to the stream of weather responses fetched for them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from flightspark.functions.times import add_duration
from flightspark.operators.rows import union_by_name
from flightspark.operators.weather import POINT_KEYS
from flightspark.sources.feed import (
    DEFAULT_PREFIX,
    SIGHTING_KEY,
    Prefixes,
    extract_sightings,
)
from flightspark.sources.files import ensure_parallelism
from flightspark.sources.store import Store, Transaction
from flightspark.sources.weather import read_weather
from flightspark.streaming.batches import POLL_PERIOD, start_transactional_stream
from flightspark.tables import (
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    WEATHER_FIELDS,
    Table,
    record,
)

_JOIN_KEY_FIELDS = dict(snapshot_id=LONG, latitude=DOUBLE, longitude=DOUBLE)
SEEN_SIGHTINGS = Table(
    "seen_sightings",
    record(**_JOIN_KEY_FIELDS, vector_no=INT, observed_at=TIMESTAMP, callsign=STRING),
    dated_by="observed_at",
)
SEEN_WEATHER_RESPONSES = Table(
    "seen_answers",
    record(
        **_JOIN_KEY_FIELDS, response_id=LONG, fetched_at=TIMESTAMP, **WEATHER_FIELDS
    ),
    dated_by="fetched_at",
)
WEATHER_PAIRS = Table(
    "weather_pairs",
    record(
        snapshot_id=LONG,
        vector_no=INT,
        response_id=LONG,
        observed_at=TIMESTAMP,
        callsign=STRING,
        **WEATHER_FIELDS,
    ),
    dated_by="observed_at",
)


def start_weather_pairs(
    store: Store,
    snapshots: DataFrame,
    responses: DataFrame,
    prefixes: Prefixes = DEFAULT_PREFIX,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each matching sighting and weather response to `WEATHER_PAIRS` as soon as both have arrived.

    A response matches a sighting if it has the same join key and was fetched within one polling period after it.
    """

    def join_batch(txn: Transaction, batch: DataFrame, _) -> None:
        snapshots, responses = (
            ensure_parallelism(
                batch.dropna(subset=side).select(f"{side}.*"), f"{side}_id"
            )
            for side in ("snapshot", "response")
        )
        sightings = txn.unseen(
            SEEN_SIGHTINGS, extract_sightings(snapshots, prefixes), SIGHTING_KEY
        )
        weather = txn.unseen(
            SEEN_WEATHER_RESPONSES, read_weather(responses), ["response_id"]
        )

        fetch_times = responses.select("fetched_at")
        poll_times = snapshots.select("observed_at")
        existing_sightings = txn.read_around(SEEN_SIGHTINGS, fetch_times, POLL_PERIOD)
        new_sightings = txn.append(SEEN_SIGHTINGS, sightings)
        new_weather = txn.append(SEEN_WEATHER_RESPONSES, weather)
        all_weather = txn.read_around(SEEN_WEATHER_RESPONSES, poll_times, POLL_PERIOD)
        txn.append(
            WEATHER_PAIRS,
            union_by_name(
                _pairs(new_sightings, all_weather),
                _pairs(existing_sightings, new_weather),
            ),
        )

    combined_stream = union_by_name(
        snapshots.select(struct("*").alias("snapshot")),
        responses.select(struct("*").alias("response")),
    )
    return start_transactional_stream(
        combined_stream, store, "weather_pairs", join_batch, trigger_interval
    )


def read_sightings_with_weather(store: Store) -> DataFrame:
    """Return the pairs matched so far, plus one row with null weather columns for each unmatched sighting."""
    with store.transaction() as txn:
        pairs = txn.read(WEATHER_PAIRS)
        return pairs.unionByName(
            WEATHER_PAIRS.padded(
                txn.read(SEEN_SIGHTINGS).join(pairs, SIGHTING_KEY, "left_anti")
            )
        )


def _pairs(sightings: DataFrame, weather: DataFrame) -> DataFrame:
    within_poll_period = col("fetched_at").between(
        col("observed_at"), add_duration("observed_at", POLL_PERIOD)
    )
    return sightings.join(weather, POINT_KEYS).filter(within_poll_period)
