"""Streaming jobs that run until all available files in the data folder have been processed.

Rerunning with the same `out` resumes from the checkpoint and processes only new files.
A failed batch is retried once, with no backoff.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from flightspark.jobs.load import TRACED_POSITIONS
from flightspark.jobs.retries import AT_ONCE
from flightspark.jobs.scoring import has_rows_to_score, create_monitored_model_cache
from flightspark.jobs.training import train
from flightspark.plans.inputs import AS_OF, open_registry, open_store
from flightspark.sources.feed import DEFAULT_PREFIX, SIGHTING_KEY, Prefixes
from flightspark.sources.files import read_stream
from flightspark.streaming.alerts import NOTIFICATIONS, start_alerts
from flightspark.streaming.ingest import start_ingest
from flightspark.streaming.last_position import LIVE_MAP, start_live_map
from flightspark.streaming.leg_state import LEG_CHANGES, start_leg_state
from flightspark.streaming.load_windows import LOAD_WINDOWS, start_load_windows
from flightspark.streaming.scoring import PREDICTIONS, start_scoring
from flightspark.streaming.supervisor import supervise
from flightspark.streaming.tracking import start_tracking
from flightspark.streaming.weather_pairs import (
    read_sightings_with_weather,
    start_weather_pairs,
)
from flightspark.tables import (
    LEGS,
    METRIC_SAMPLES,
    PENDING_LOADS,
    POSITION_FIELDS,
    POSITIONS,
    SNAPSHOTS,
    TRACKING_TABLES,
    WEATHER_RESPONSES,
)


def stream_ingest(
    spark: SparkSession,
    folder: str,
    *,
    prefixes: Prefixes = DEFAULT_PREFIX,
    out: str | None = None,
) -> DataFrame:
    """Ingest the poll stream and return the stored positions with their source sighting keys."""
    store = open_store(spark, folder, out, *TRACKING_TABLES)
    snapshots = read_stream(spark, folder, SNAPSHOTS)
    supervise(
        store,
        "ingest",
        lambda: start_ingest(store, snapshots, folder, prefixes),
        AT_ONCE,
    )
    ingest_path = when(col("scraped"), "scrape").otherwise("direct")
    ingested_positions = store.read(TRACED_POSITIONS).filter(
        col("snapshot_id").isNotNull()
    )
    return ingested_positions.select(
        *SIGHTING_KEY,
        "observed_at",
        ingest_path.alias("path"),
        "indice",
        *POSITION_FIELDS,
    )


def stream_leg_state(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Return the open, refresh and timeout events for each aircraft's leg in the pending loads stream."""
    store = open_store(spark, folder, out)
    supervise(
        store,
        "leg-state",
        lambda: start_leg_state(store, read_stream(spark, folder, PENDING_LOADS)),
        AT_ONCE,
    )
    return store.read(LEG_CHANGES)


def stream_load_windows(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Count rows in the pending loads stream per ten-minute sliding window and flag stalled ingestion."""
    store = open_store(spark, folder, out)
    loads = read_stream(spark, folder, PENDING_LOADS)
    supervise(store, "load-windows", lambda: start_load_windows(store, loads), AT_ONCE)
    return store.read(LOAD_WINDOWS)


def stream_alert_changes(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Return all alert state transitions in the metric samples stream."""
    store = open_store(spark, folder, out)
    supervise(
        store,
        "alerts",
        lambda: start_alerts(store, read_stream(spark, folder, METRIC_SAMPLES)),
        AT_ONCE,
    )
    return store.read(NOTIFICATIONS)


def stream_weather_join(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Left join streamed sightings to subsequent weather responses; unmatched sightings have null weather columns."""
    store = open_store(spark, folder, out)
    snapshots, responses = (
        read_stream(spark, folder, table) for table in (SNAPSHOTS, WEATHER_RESPONSES)
    )
    supervise(
        store,
        "weather-pairs",
        lambda: start_weather_pairs(store, snapshots, responses),
        AT_ONCE,
    )
    return read_sightings_with_weather(store)


def stream_last_position(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Return the last known position of each aircraft in the position stream."""
    store = open_store(spark, folder, out)
    supervise(
        store,
        "live-map",
        lambda: start_live_map(store, read_stream(spark, folder, POSITIONS)),
        AT_ONCE,
    )
    return store.read(LIVE_MAP)


def stream_scoring(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Predict arrival delays for the position stream, training an initial model if none is in production.

    Raises `ModelUnavailable` if there are positions to score but no training data or saved model.
    """
    store, registry = open_registry(spark, folder, out)
    model_cache = create_monitored_model_cache(store, registry, "scoring")
    if not (
        registry.champion() or train(store, registry, as_of, force=True)
    ) and has_rows_to_score(store, as_of):
        model_cache.get()
    positions = read_stream(spark, folder, POSITIONS)
    read_legs = partial(store.read, LEGS)
    supervise(
        store,
        "scoring",
        lambda: start_scoring(store, positions, read_legs, model_cache, as_of),
        AT_ONCE,
    )
    return store.read(PREDICTIONS).select(
        "indice", "unique_key", "observed_at", "predicted_delay", "model_version"
    )


def stream_track_and_predict(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Ingest the poll stream and return the stored positions with their predictions and a live map flag.

    If no model is in production, an initial model is trained on the history up to `as_of`.
    """
    store, registry = open_registry(
        spark, folder, open_store(spark, folder, out, *TRACKING_TABLES).root
    )
    if registry.champion() is None:
        train(store, registry, as_of, force=True)
    snapshots = read_stream(spark, folder, SNAPSHOTS)
    model_cache = create_monitored_model_cache(store, registry, "tracking")
    supervise(
        store,
        "tracking",
        lambda: start_tracking(store, snapshots, folder, model_cache),
        AT_ONCE,
    )

    ingested_positions = store.read(TRACED_POSITIONS).filter(
        col("snapshot_id").isNotNull()
    )
    prediction_columns = ["departure_difference", "predicted_delay", "model_version"]
    predictions = store.read(PREDICTIONS).select(
        "indice", lit(True).alias("scored"), *prediction_columns
    )
    map_positions = store.read(LIVE_MAP).select("indice", lit(True).alias("on_map"))
    joined = ingested_positions.join(predictions, "indice", "left").join(
        map_positions, "indice", "left"
    )
    return joined.fillna(False, ["scored", "on_map"]).select(
        *SIGHTING_KEY,
        "observed_at",
        "callsign",
        "icao24",
        "unique_key",
        "scored",
        *prediction_columns,
        "on_map",
    )
