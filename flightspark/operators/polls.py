"""Compute the rows to load for a batch of consecutive polls, without running a Spark job per poll.

Each poll is triaged against the state written by earlier polls. There are only two such dependencies:

* An aircraft's own history determines when its leg needs a refresh. This is a fold over its
  *visits* (one per poll that observed it), so group size is bounded by the number of polls in the batch.
* Aircraft affect one another only through the route of their callsign, which a page can complete or
  blank, and through a leg key that two of them share.

The second is resolved by fixed-point iteration: assume which visits are scraped, derive the effects
across aircraft, replay every aircraft, and repeat until no decision that affects other aircraft changes.
A poll depends only on earlier ones, so each iteration finalizes at least one more poll and the result is exact;
a few iterations usually suffice. A callsign is never collected into one task, however many aircraft use it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    first,
    inline,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from flightspark.functions.flights import ARRIVED
from flightspark.operators.constraints import rejection_reason, with_parent_check
from flightspark.operators.joins import lookup_join, semi_join
from flightspark.operators.rows import last_per_key, alias_columns, union_by_name
from flightspark.operators.scraping import (
    ACTUAL_TIME_COLUMNS,
    build_leg_struct,
    initial_actual_departure,
    with_page_leg,
    with_page_route,
)
from flightspark.operators.triage import (
    LEG_ORDER_COLUMNS,
    ROUTE_DETAIL_COLUMNS,
    has_timed_out,
    is_incomplete,
    needs_refresh,
    with_latest_leg,
    with_route,
)
from flightspark.operators.upserts import route_updates
from flightspark.operators.weather import with_point_weather
from flightspark.sources.feed import SIGHTING_KEY
from flightspark.sources.folders import StagingArea
from flightspark.tables import AIRCRAFT_KEY, POSITION_FIELDS

VISIT_KEYS = [*AIRCRAFT_KEY, "observed_at"]
# The fields of an aircraft's latest leg that triage needs.
LATEST_LEG_FIELDS = [*LEG_ORDER_COLUMNS, "status", "last_update"]


class ReplayResult(NamedTuple):
    """`loads` has one row per sighting; `closings` identifies each leg that a poll closed after a timeout."""

    loads: DataFrame
    closings: DataFrame


def attach_responses(
    sightings: DataFrame, page_fields: DataFrame, weather_readings: DataFrame
) -> DataFrame:
    """Enrich each sighting with weather, the sort key `turn`, and the route and leg it would produce if scraped."""
    page_keys = ["snapshot_id", *AIRCRAFT_KEY]
    parsed_pages = with_page_leg(with_page_route(page_fields)).select(
        *page_keys,
        "fetched_at",
        "fetch_id",
        when(col("page_route.commercial_flight"), col("page_route")).alias(
            "page_route"
        ),
        "page_leg",
    )
    latest_pages = last_per_key(
        parsed_pages, page_keys, ["fetched_at", "fetch_id"]
    ).drop("fetched_at", "fetch_id")
    enriched = lookup_join(
        with_point_weather(sightings, weather_readings).drop("response_id"),
        latest_pages,
        page_keys,
    )
    return enriched.withColumn("turn", struct("observed_at", *SIGHTING_KEY))


def select_affected_legs(legs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Select, in one scan, the stored legs that a page references and each observed aircraft's latest leg."""
    page_leg_keys = sightings.select(
        "page_leg.unique_key", col("page_leg.unique_key").alias("named_as")
    ).distinct()
    aircraft = sightings.select(*AIRCRAFT_KEY, lit(True).alias("is_seen")).distinct()
    flagged = lookup_join(
        lookup_join(legs, page_leg_keys, ["unique_key"]), aircraft, AIRCRAFT_KEY
    )
    matched_legs = flagged.filter(col("is_seen") | col("named_as").isNotNull())
    return last_per_key(
        matched_legs, [*AIRCRAFT_KEY, "named_as"], LEG_ORDER_COLUMNS
    ).select(*legs.columns)


def replay_polls(
    sightings: DataFrame, routes: DataFrame, legs: DataFrame, staging: StagingArea
) -> ReplayResult:
    """Triage the output of `attach_responses` as if the polls were applied sequentially to `routes` and `legs`."""
    candidates = staging.stage(_build_candidate_writes(sightings, routes, legs))
    shared_candidates = candidates.filter("shared")
    visits = _resolve_scrape_decisions(
        _build_visits(sightings, candidates, routes, legs),
        None if shared_candidates.isEmpty() else shared_candidates,
        staging,
    )
    timed_out = visits.filter(has_timed_out(col("held"), col("observed_at")))
    return ReplayResult(
        _build_loads(sightings, candidates, visits),
        timed_out.select("held.unique_key", "held.flight_date", *VISIT_KEYS),
    )


def _build_candidate_writes(
    sightings: DataFrame, routes: DataFrame, legs: DataFrame
) -> DataFrame:
    """For each sighting with a page, return the route and leg data that would pass load validation.

    This is independent of triage: until a callsign has a route all its sightings are scraped, so the
    route is created by its first valid page. `stored` is the existing leg with the candidate's key, and
    `shared` flags keys used by more than one aircraft.
    """
    route = col("page_route")
    leg = col("page_leg")
    pages = sightings.filter(route.isNotNull() | leg.isNotNull()).select(
        *VISIT_KEYS,
        "turn",
        when(rejection_reason(route, "static").isNull(), route).alias("page_route"),
        when(rejection_reason(leg, "dynamic").isNull(), leg).alias("page_leg"),
        leg["unique_key"].alias("unique_key"),
    )
    pages_with_route = with_parent_check(
        pages, routes, pages.filter(route.isNotNull()), "callsign"
    ).filter("has_parent")

    stored_legs = legs.select(
        "unique_key", *AIRCRAFT_KEY, struct(*legs.columns).alias("stored")
    )
    aircraft = struct(*AIRCRAFT_KEY)
    key_usage = (
        union_by_name(stored_legs, pages.select("unique_key", *AIRCRAFT_KEY))
        .groupBy("unique_key")
        .agg(
            F.max("stored").alias("stored"),
            (F.min(aircraft) != F.max(aircraft)).alias("shared"),
        )
    )
    creates_route = col("turn") == col("first_turn")
    route_details = {
        name: when(creates_route, route[name]).otherwise(value)
        for name, value in route_updates(route).items()
    }
    return lookup_join(pages_with_route, key_usage, ["unique_key"]).select(
        *VISIT_KEYS,
        "turn",
        *alias_columns(route_details),
        "unique_key",
        "page_leg",
        "stored",
        (leg.isNotNull() & col("shared")).alias("shared"),
    )


def _build_visits(
    sightings: DataFrame, candidates: DataFrame, routes: DataFrame, legs: DataFrame
) -> DataFrame:
    """Aggregate sightings to one row per aircraft and poll.

    Each of `ROUTE_DETAIL_COLUMNS` holds the last `value` that scraping the visit would write to the route, with its
    `turn`. `write` is the candidate write to the aircraft's own legs. `route` and `latest` are the pre-batch state.
    """
    route_details = {
        name: F.max(
            when(col(name).isNotNull(), struct("turn", col(name).alias("value")))
        )
        for name in ROUTE_DETAIL_COLUMNS
    }
    unshared_write = when(
        col("page_leg").isNotNull() & ~col("shared"), _leg_write_struct()
    )
    visits = (
        union_by_name(candidates, sightings.dropna(subset="icao24").select(*VISIT_KEYS))
        .groupBy(*VISIT_KEYS)
        .agg(
            *alias_columns(route_details),
            F.max(unshared_write).alias("write"),
            F.max("shared").alias("shared"),
        )
    )
    enriched = with_latest_leg(with_route(visits, routes), legs)
    return enriched.withColumn(
        "latest", struct(*(f"latest.{name}" for name in LATEST_LEG_FIELDS))
    )


def _leg_write_struct() -> Column:
    """Encode a candidate leg as a struct whose maximum per poll is the last write to the highest-ranking leg."""
    rank_columns = (
        coalesce(f"stored.{name}", f"page_leg.{name}").alias(name)
        for name in LEG_ORDER_COLUMNS
    )
    # A row that continues a stored leg inherits its scheduled departure, and is skipped if that is empty.
    is_same_aircraft = (col("stored.callsign") == col("callsign")) & (
        col("stored.icao24") == col("icao24")
    )
    is_skipped = is_same_aircraft & (col("stored.departure_scheduled") == "")
    return when(is_skipped, None).otherwise(
        struct(*rank_columns, "turn", "page_leg.status")
    )


def _resolve_scrape_decisions(
    visits: DataFrame, shared_candidates: DataFrame | None, staging: StagingArea
) -> DataFrame:
    """Iterate to convergence on whether each visit is `scraped` and on `held`, the aircraft's latest leg before it."""
    converged = []
    visits = visits.withColumn("scraped", lit(True))
    while True:
        shared_writes = (
            None
            if shared_candidates is None
            else _get_shared_key_writes(shared_candidates, visits)
        )
        visits = staging.stage(
            _replay_aircraft(_with_route_state(visits), shared_writes)
        )
        changed = visits.filter("upset")
        if changed.isEmpty():
            return union_by_name(visits, *converged).select(
                *VISIT_KEYS, "scraped", "held"
            )
        if shared_candidates is None:
            # Without shared keys, callsigns are independent, so only those that changed need another iteration.
            converged.append(
                visits.join(
                    changed.select("callsign").distinct(), "callsign", "left_anti"
                )
            )
            visits = semi_join(visits, changed, ["callsign"])


def _with_route_state(visits: DataFrame) -> DataFrame:
    """Flag visits whose route is `incomplete` at the start of their poll, given the current `scraped` decisions.

    `decisive` marks the polls in which scrape decisions affect the route: those where it is
    incomplete, and those with a page that would blank its airline.
    """
    polls = visits.groupBy("callsign", "observed_at").agg(
        first("route").alias("route"),
        F.max(col("airline_name.value") == "").alias("blanks"),
        *(
            F.max(when(col("scraped"), col(name)))["value"].alias(name)
            for name in ROUTE_DETAIL_COLUMNS
        ),
    )
    preceding_window = (
        Window.partitionBy("callsign")
        .orderBy("observed_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_details = {
        name: coalesce(
            last(name, ignorenulls=True).over(preceding_window), f"route.{name}"
        )
        for name in ROUTE_DETAIL_COLUMNS
    }
    route_states = polls.withColumn(
        "incomplete", is_incomplete(struct(*alias_columns(prior_details)))
    ).select(
        "callsign",
        "observed_at",
        "incomplete",
        (col("incomplete") | col("blanks")).alias("decisive"),
    )
    return lookup_join(
        visits.drop("incomplete", "decisive"), route_states, ["callsign", "observed_at"]
    )


def _get_shared_key_writes(
    shared_candidates: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the scraped writes to shared leg keys, keyed by poll and by the aircraft that owns the leg."""
    writer = struct(*AIRCRAFT_KEY)
    polls = (
        semi_join(shared_candidates, visits.filter("scraped"), VISIT_KEYS)
        .groupBy("unique_key", "observed_at")
        .agg(
            F.max(_leg_write_struct()).alias("write"),
            min_by(writer, "turn").alias("writer"),
            first("stored").alias("stored"),
        )
    )
    first_writer = first("writer").over(
        Window.partitionBy("unique_key").orderBy("observed_at")
    )
    owner_columns = (
        coalesce(f"stored.{name}", first_writer[name]).alias(name)
        for name in AIRCRAFT_KEY
    )
    return (
        polls.select(*owner_columns, "observed_at", "write")
        .groupBy(*VISIT_KEYS)
        .agg(F.max("write").alias("write"))
    )


def _replay_aircraft(visits: DataFrame, shared_writes: DataFrame | None) -> DataFrame:
    """Replay each aircraft's visits and the `shared_writes` to its legs in chronological order.

    Returns the visits with `held`, a recomputed `scraped`, and `upset`, which flags changes that affect other aircraft.
    """
    passthrough_columns = [
        "observed_at",
        "write",
        "route",
        "latest",
        "shared",
        *ROUTE_DETAIL_COLUMNS,
    ]
    events = visits.withColumn("foreign", lit(False))
    if shared_writes is not None:
        events = union_by_name(events, shared_writes.withColumn("foreign", lit(True)))
    event_struct = struct(
        "observed_at",
        "foreign",
        "incomplete",
        "decisive",
        "scraped",
        *passthrough_columns[1:],
    )
    timelines = events.groupBy(*AIRCRAFT_KEY).agg(
        sort_array(collect_list(event_struct)).alias("event"),
        first("latest", ignorenulls=True).alias("latest"),
    )
    leg_states = aggregate(
        "event",
        array("latest"),
        lambda acc, event: array_append(acc, _apply_event(element_at(acc, -1), event)),
    )
    steps = timelines.withColumn("held", leg_states).select(
        *AIRCRAFT_KEY, inline(arrays_zip("event", "held"))
    )

    visit = col("event")
    scraped = _should_scrape(col("held"), visit)
    affects_others = visit["shared"] | (
        visit["decisive"]
        & coalesce(*(visit[name] for name in ROUTE_DETAIL_COLUMNS)).isNotNull()
    )
    return steps.filter(~visit["foreign"]).select(
        *AIRCRAFT_KEY,
        *(f"event.{name}" for name in passthrough_columns),
        "held",
        scraped.alias("scraped"),
        (affects_others & (scraped != visit["scraped"])).alias("upset"),
    )


def _should_scrape(latest_leg: Column, visit: Column) -> Column:
    return visit["incomplete"] | needs_refresh(latest_leg, visit["observed_at"])


def _apply_event(latest_leg: Column, event: Column) -> Column:
    """Return an aircraft's latest leg after applying `event`."""
    event_time = event["observed_at"]
    write = event["write"]
    write_rank, latest_rank = (
        struct(*(leg[name].alias(name) for name in LEG_ORDER_COLUMNS))
        for leg in (write, latest_leg)
    )
    updated_leg = struct(
        *(write[name].alias(name) for name in (*LEG_ORDER_COLUMNS, "status")),
        event_time.alias("last_update"),
    )
    return (
        when(
            write.isNotNull()
            & (write_rank >= latest_rank)
            & (event["foreign"] | _should_scrape(latest_leg, event)),
            updated_leg,
        )
        .when(
            ~event["foreign"] & has_timed_out(latest_leg, event_time),
            latest_leg.withField("status", lit(ARRIVED)),
        )
        .otherwise(latest_leg)
    )


def _build_loads(
    sightings: DataFrame, candidates: DataFrame, visits: DataFrame
) -> DataFrame:
    """Build the route, leg and position to load for each sighting. Sightings without `icao24` are always scraped."""
    triaged = lookup_join(
        sightings,
        lookup_join(visits, _find_continued_legs(candidates, visits), VISIT_KEYS),
        VISIT_KEYS,
    ).fillna({"scraped": True})
    scraped = col("scraped")
    page_leg = col("page_leg")
    continued_leg = when(
        page_leg["unique_key"] == col("held.unique_key"), col("continued")
    )
    loads = triaged.withColumns(
        {
            "static_row": when(scraped, col("page_route")),
            "dynamic_row": when(scraped, build_leg_struct(page_leg, continued_leg)),
            "turn": struct("observed_at", (~scraped).alias("direct"), *SIGHTING_KEY),
        }
    )
    leg_columns = {
        name: when(scraped, col(f"dynamic_row.{name}")).otherwise(col(f"held.{name}"))
        for name in LEG_ORDER_COLUMNS
    }
    position = struct(
        *(leg_columns.get(name, col(name)).alias(name) for name in POSITION_FIELDS)
    )
    live_row = when(~scraped | page_leg.isNotNull(), position).alias("live_row")
    return loads.select(
        *SIGHTING_KEY,
        *VISIT_KEYS,
        "scraped",
        "turn",
        "static_row",
        "dynamic_row",
        live_row,
    )


def _find_continued_legs(candidates: DataFrame, visits: DataFrame) -> DataFrame:
    """For each scraped visit whose page continues the latest leg, return that leg's date and times before the poll."""
    leg_writes = candidates.filter(col("page_leg").isNotNull()).join(
        visits.filter("scraped"), VISIT_KEYS
    )
    page_leg = col("page_leg")
    is_continuation = col("unique_key").eqNullSafe(col("held.unique_key"))
    overwrites = {
        "departure_actual": initial_actual_departure(page_leg),
        "arrival_actual": page_leg["arrival_actual"],
    }

    # After a poll, a null time becomes `set_<time>`; a non-null time becomes `reset_<time>` unless that is null.
    time_updates = {}
    for name in ACTUAL_TIME_COLUMNS:
        candidate_time = when(is_continuation, page_leg[name]).otherwise(
            overwrites[name]
        )
        time_updates[f"set_{name}"] = max_by(
            candidate_time, when(candidate_time.isNotNull(), col("turn"))
        )
        time_updates[f"reset_{name}"] = max_by(
            when(~is_continuation, candidate_time),
            when(is_continuation | candidate_time.isNotNull(), col("turn")),
        )
    polls = leg_writes.groupBy("unique_key", "observed_at").agg(
        first("stored").alias("stored"),
        min_by("page_leg", "turn").alias("opening"),
        F.max(when(is_continuation, struct(*AIRCRAFT_KEY))).alias("holder"),
        *alias_columns(time_updates),
    )

    preceding_window = (
        Window.partitionBy("unique_key")
        .orderBy("observed_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored = col("stored")
    prior_times = {
        name: when(stored.isNotNull(), stored[name]).otherwise(
            first("opening").over(preceding_window)[name]
        )
        for name in ("flight_date", "departure_scheduled", "arrival_scheduled")
    }
    for name in ACTUAL_TIME_COLUMNS:
        last_reset = last(f"reset_{name}", ignorenulls=True).over(preceding_window)
        prior_times[name] = coalesce(
            last_reset,
            stored[name],
            first(f"set_{name}", ignorenulls=True).over(preceding_window),
        )
    return polls.select(
        "holder.*",
        "observed_at",
        struct(*alias_columns(prior_times)).alias("continued"),
    )
