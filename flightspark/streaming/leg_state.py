"""Track each aircraft's flight leg state from a stream of observations as legs open, refresh and time out."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    first,
    inline,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flightspark.functions.flights import ARRIVED
from flightspark.operators.joins import lookup_join, semi_join
from flightspark.operators.rows import last_per_key, alias_columns, union_by_name
from flightspark.operators.scraping import ACTUAL_TIME_COLUMNS
from flightspark.operators.throttle import throttle
from flightspark.operators.triage import REFRESH_AFTER, has_timed_out
from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store, Transaction, collect_days
from flightspark.streaming.batches import start_transactional_stream
from flightspark.tables import (
    AIRCRAFT_KEY,
    TIME_STRING,
    TIMESTAMP,
    LONG,
    STRING,
    Table,
    record,
)

_LEG_STATE_FIELDS = dict(
    callsign=STRING,
    icao24=STRING,
    unique_key=STRING,
    status=STRING,
    departure_actual=TIME_STRING,
    arrival_actual=TIME_STRING,
)
OBSERVATIONS = Table(
    "leg_observations",
    record(load_id=LONG, observed_at=TIMESTAMP, **_LEG_STATE_FIELDS),
    dated_by="observed_at",
)
LEG_CHANGES = Table(
    "leg_changes",
    record(
        load_id=LONG, change_kind=STRING, observed_at=TIMESTAMP, **_LEG_STATE_FIELDS
    ),
    dated_by="observed_at",
)
# The latest change for each aircraft, excluding `closed` events.
CURRENT_LEG_STATE = Table("held_legs", OBSERVATIONS.schema)


def extract_leg_observations(pending_df: DataFrame) -> DataFrame:
    """Extract leg rows from pending loads, keeping those with a non-empty key, callsign, aircraft and status."""
    df = pending_df.select(
        "load_id", "observed_at", *(f"dynamic_row.{name}" for name in _LEG_STATE_FIELDS)
    )
    for name in (*AIRCRAFT_KEY, "unique_key", "status"):
        df = df.filter(col(name) != "")
    return df


def compute_leg_changes(observations_df: DataFrame) -> DataFrame:
    """Compute each aircraft's leg change events from deduplicated observations, with the leg state after each.

    An observation is accepted only if the current leg is due for a refresh. It emits `refreshed` if it has the
    same key as that leg, and `opened` otherwise. If the current leg had timed out, `closed` is emitted for it first.
    """
    # Throttling accepts at most one observation per ten minutes, so the windows below stay small for any aircraft.
    accepted_df = throttle(
        observations_df, AIRCRAFT_KEY, "observed_at", "load_id", REFRESH_AFTER, "counts"
    ).filter("counts")
    aircraft_window = Window.partitionBy(*AIRCRAFT_KEY).orderBy("observed_at")
    leg_window = Window.partitionBy(*AIRCRAFT_KEY, "leg_no").orderBy("observed_at")
    is_new_leg = ~col("unique_key").eqNullSafe(lag("unique_key").over(aircraft_window))
    actual_times = {
        name: first(name, ignorenulls=True).over(leg_window)
        for name in ACTUAL_TIME_COLUMNS
    }
    states_df = (
        accepted_df.withColumn("opens", is_new_leg)
        .withColumn("leg_no", count_if("opens").over(aircraft_window))
        .withColumn(
            "leg",
            struct(
                "unique_key",
                "status",
                *alias_columns(actual_times),
                col("observed_at").alias("last_update"),
            ),
        )
        .withColumn("before", lag("leg").over(aircraft_window))
    )

    previous_state = col("before")
    close_event = struct(
        lit("closed").alias("change_kind"),
        previous_state.withField("status", lit(ARRIVED)).alias("leg"),
    )
    update_event = struct(
        when(col("opens"), "opened").otherwise("refreshed").alias("change_kind"), "leg"
    )
    events = when(
        has_timed_out(previous_state, col("observed_at")),
        array(close_event, update_event),
    ).otherwise(array(update_event))
    return (
        states_df.select("load_id", "observed_at", *AIRCRAFT_KEY, inline(events))
        .select("*", "leg.*")
        .select(*LEG_CHANGES.columns)
    )


def start_leg_state(
    store: Store, pending_df: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append the changes from a stream of pending loads to `LEG_CHANGES`.

    Each batch resumes from `CURRENT_LEG_STATE`, and reads stored changes only for a late-arriving observation.
    In that case only the affected aircraft is replayed from that timestamp, and its later changes are overwritten.
    """
    return start_transactional_stream(
        extract_leg_observations(pending_df), store, "leg_state", _apply_batch, every
    )


def _apply_batch(change: Transaction, batch: DataFrame, scratch: StagingArea) -> None:
    new_df = change.append(
        OBSERVATIONS, change.unseen(OBSERVATIONS, batch, ["load_id"]).distinct()
    )
    if not change.has(LEG_CHANGES):
        change.replace(
            CURRENT_LEG_STATE,
            _get_latest_leg_state(
                change.append(LEG_CHANGES, compute_leg_changes(new_df))
            ),
        )
        return
    if not change.has(CURRENT_LEG_STATE):
        change.replace(
            CURRENT_LEG_STATE, _get_latest_leg_state(change.read(LEG_CHANGES))
        )
    if not (days := collect_days(OBSERVATIONS, new_df)):
        return
    replay_starts_df = scratch.stage(
        new_df.groupBy(*AIRCRAFT_KEY).agg(F.min("observed_at").alias("rewind_to"))
    )
    in_replay_range = coalesce(col("observed_at") >= col("rewind_to"), lit(False))

    state_df = replay_starts_df.join(change.read(CURRENT_LEG_STATE), AIRCRAFT_KEY)
    stale_state_df = state_df.filter(in_replay_range)
    state_df = state_df.filter(~in_replay_range)
    if not stale_state_df.isEmpty():
        history_df = scratch.stage(
            lookup_join(
                semi_join(change.read(LEG_CHANGES), stale_state_df, AIRCRAFT_KEY),
                replay_starts_df,
                AIRCRAFT_KEY,
            )
        )
        state_df = union_by_name(
            state_df, _get_latest_leg_state(history_df.filter(~in_replay_range))
        )
        affected_days = collect_days(LEG_CHANGES, history_df.filter(in_replay_range))
        retained_df = lookup_join(
            change.read(LEG_CHANGES, affected_days), replay_starts_df, AIRCRAFT_KEY
        ).filter(~in_replay_range)
        change.replace_days(LEG_CHANGES, affected_days, retained_df)

    # Replaying the stored leg as the first observation reopens it and restores its state.
    observations_df = lookup_join(
        change.read(OBSERVATIONS, since=days[0]), replay_starts_df, AIRCRAFT_KEY
    ).filter(in_replay_range)
    recomputed_df = scratch.stage(
        compute_leg_changes(
            scratch.stage(
                union_by_name(state_df, observations_df).select(*OBSERVATIONS.columns)
            )
        )
    )
    change.append(
        LEG_CHANGES,
        lookup_join(recomputed_df, replay_starts_df, AIRCRAFT_KEY).filter(
            in_replay_range
        ),
    )
    unchanged_df = change.read(CURRENT_LEG_STATE).join(
        replay_starts_df, AIRCRAFT_KEY, "left_anti"
    )
    change.replace(
        CURRENT_LEG_STATE,
        union_by_name(unchanged_df, _get_latest_leg_state(recomputed_df)),
    )


def _get_latest_leg_state(changes_df: DataFrame) -> DataFrame:
    return last_per_key(
        changes_df.filter(col("change_kind") != "closed"), AIRCRAFT_KEY, ["observed_at"]
    )
