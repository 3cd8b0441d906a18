"""The live map: the last known position of every aircraft."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from flightspark.sources.store import Store, Transaction
from flightspark.streaming.batches import start_transactional_stream
from flightspark.tables import DOUBLE, BOOLEAN, TIMESTAMP, LONG, STRING, Table, record

_LIVE_MAP_FIELDS = dict(
    indice=LONG,
    observed_at=TIMESTAMP,
    callsign=STRING,
    unique_key=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    geo_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
)
LIVE_MAP = Table(
    "live_map", record(icao24=STRING, **_LIVE_MAP_FIELDS, positions_seen=LONG)
)


def last_positions(
    positions_df: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Return each aircraft's latest position and position count, ignoring rows without coordinates.

    Accepts batch or streaming input. `previous_df` is an earlier result of this function to merge in.
    """
    valid_df = positions_df.filter(
        col("longitude").isNotNull() & col("latitude").isNotNull()
    )
    projected_df = valid_df.select(
        "icao24", *_LIVE_MAP_FIELDS, lit(1).alias("positions_seen")
    )
    latest_position = max_by(
        struct(*_LIVE_MAP_FIELDS), struct("observed_at", "indice")
    ).alias("newest")
    by_aircraft = (
        projected_df if previous_df is None else projected_df.unionByName(previous_df)
    ).groupBy("icao24")
    aggregated_df = by_aircraft.agg(
        latest_position, F.sum("positions_seen").alias("positions_seen")
    )
    return aggregated_df.select("icao24", "newest.*", "positions_seen")


def start_live_map(
    store: Store, positions_df: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `LIVE_MAP` up to date from a stream of positions. Spark's state is one row per aircraft."""

    def upsert(txn: Transaction, updates_df: DataFrame, _) -> None:
        txn.replace(
            LIVE_MAP,
            txn.read(LIVE_MAP)
            .join(updates_df, "icao24", "left_anti")
            .unionByName(updates_df),
        )

    return start_transactional_stream(
        last_positions(positions_df), store, "live_map", upsert, every
    )
