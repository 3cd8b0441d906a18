"""Ingestion job: transform landed polls, pages and weather responses into routes, legs and positions."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    unix_micros,
)

from flightspark.functions.times import DAY, utc_date
from flightspark.jobs.leg_index import (
    index_legs,
    lookup_legs_by_aircraft,
    lookup_candidate_legs,
)
from flightspark.jobs.load import (
    ExistingParents,
    read_existing_routes,
    write_validated_rows,
)
from flightspark.jobs.reporting import mark_gauges_pending, publish_pending_gauges
from flightspark.monitoring.gauges import ingest_gauges
from flightspark.operators.constraints import ACCEPTED, filter_accepted, validate_loads
from flightspark.operators.joins import lookup_join
from flightspark.operators.ordering import apply_limit
from flightspark.operators.polls import (
    attach_responses,
    select_affected_legs,
    replay_polls,
)
from flightspark.operators.rows import alias_columns, union_by_name
from flightspark.operators.triage import triage_sightings
from flightspark.operators.upserts import get_legs_as_of_polls
from flightspark.session import side_jobs
from flightspark.sources.feed import (
    DEFAULT_PREFIX,
    QUOTA_EXCEEDED_STATUS,
    Prefixes,
    extract_sightings,
    is_request_successful,
)
from flightspark.sources.files import (
    repartition_across_cores,
    read_landing_days,
    ensure_parallelism,
)
from flightspark.sources.folders import StagingArea, checkpoint
from flightspark.sources.pages import parse_pages
from flightspark.sources.store import Store, Transaction
from flightspark.sources.weather import parse_weather
from flightspark.tables import (
    AIRCRAFT_KEY,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LEGS,
    LONG,
    PAGES,
    POSITIONS,
    STRING,
    WEATHER_RESPONSES,
    Table,
    record,
)

RUN_LOG = Table(
    "ingest_runs",
    record(
        observed_at=TIMESTAMP,
        source_error=BOOLEAN,
        extracted=LONG,
        scrape_count=LONG,
        direct_count=LONG,
        closed_legs=LONG,
        static_attempted=LONG,
        static_written=LONG,
        dynamic_attempted=LONG,
        dynamic_written=LONG,
        live_written=LONG,
    ),
    dated_by="observed_at",
)
# The run log extended with the additional metrics that are published as gauges.
DETAILED_RUN_LOG = RUN_LOG.widened(live_attempted=LONG, quota_exceeded=BOOLEAN)
# Positions queued for a downstream job, each with the state of its leg immediately after its poll.
HANDED_ON = Table("handed_on", POSITIONS.widened(leg=LEGS.schema).schema)
APPLIED_SNAPSHOTS = Table(
    "applied_snapshots",
    record(snapshot_id=LONG, observed_at=TIMESTAMP),
    dated_by="observed_at",
)
SCRAPE_LIST = Table(
    "scrape_list",
    record(
        snapshot_id=LONG,
        vector_no=INT,
        observed_at=TIMESTAMP,
        callsign=STRING,
        icao24=STRING,
    ),
)

# Maximum polls per transaction (eight hours of data). A larger backlog is split across several runs.
POLLS_PER_RUN = 240

# Returns the candidate pages and weather responses for the polls on the given days.
ResponseReader = Callable[[Collection[date]], tuple[DataFrame, DataFrame]]


class IngestRunResult(NamedTuple):
    """The DataFrames of one run, from the input `snapshots` to the written `positions`."""

    snapshots: DataFrame
    stored: ExistingParents
    loads: DataFrame
    closings: DataFrame
    judged: DataFrame
    positions: DataFrame


class IngestHooks(NamedTuple):
    """Callbacks that other jobs add to a run. They execute inside its transaction, so an error rolls back the run."""

    before_positions: Callable[[], None] = lambda: None
    after_writes: Callable[[Transaction, IngestRunResult], None] = (
        lambda change, applied: None
    )


def ingest(
    store: Store,
    snapshots: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    prefixes: Prefixes = DEFAULT_PREFIX,
    polls_per_run: int = POLLS_PER_RUN,
) -> None:
    """Apply the unprocessed `snapshots` to the store in chronological poll order.

    The result is equivalent to triaging, scraping and loading each poll sequentially.
    Snapshots are marked as applied in the same transaction as their rows, so none is applied twice. A late-arriving
    snapshot is applied when it lands, and its counts are added to its poll's `RUN_LOG` row and gauges.
    """
    while (
        ingest_batch(
            store, snapshots, lambda _: (pages, responses), prefixes, polls_per_run
        )
        == polls_per_run
    ):
        pass


def ingest_from_landing(
    store: Store,
    snapshots: DataFrame,
    landing: str,
    prefixes: Prefixes = DEFAULT_PREFIX,
    hooks: IngestHooks = IngestHooks(),
) -> None:
    """Like `ingest`, but read pages and weather from the `landing` directory. Each run reads only the days it needs."""
    while (
        ingest_batch(
            store,
            snapshots,
            make_response_reader(store.spark, landing),
            prefixes,
            hooks=hooks,
        )
        == POLLS_PER_RUN
    ):
        pass


def get_lookback_start_date(store: Store, lookback: int | None) -> date | None:
    """Return the first landing date to scan, `lookback` days before the latest applied date, or None to scan all dates.

    The date is based on the store rather than the wall clock, so no poll is skipped after an outage of any length.
    Future-dated polls are ignored. A snapshot that lands in an earlier partition is only picked up by a run with a
    longer or no `lookback`.
    """
    if lookback is None:
        return None
    if lookback < 0:
        raise ValueError(f"cannot look back {lookback} days")
    today = datetime.now(UTC).date()
    applied_days = [
        day for day in Transaction(store).days(APPLIED_SNAPSHOTS) if day <= today
    ]
    return max(applied_days) - lookback * DAY if applied_days else None


def make_response_reader(spark: SparkSession, landing: str) -> ResponseReader:
    """Create a `ResponseReader` for the `landing` directory."""

    def read(table: Table, days: Collection[date]) -> DataFrame:
        return ensure_parallelism(
            read_landing_days(spark, landing, table, days), table.columns[0]
        )

    return lambda days: (read(PAGES, days), read(WEATHER_RESPONSES, days))


def ingest_batch(
    store: Store,
    snapshots: DataFrame,
    read_responses: ResponseReader,
    prefixes: Prefixes = DEFAULT_PREFIX,
    max_polls: int = POLLS_PER_RUN,
    hooks: IngestHooks = IngestHooks(),
) -> int:
    """Apply the earliest pending polls in one transaction, publish their gauges, and return the number applied."""
    with StagingArea(store.spark) as staging, store.transaction() as txn:
        pending = txn.unseen(APPLIED_SNAPSHOTS, snapshots, ["snapshot_id"])
        summary = _summarize_next_polls(pending, max_polls)
        if not summary.polls:
            report_polls(store)
            return 0
        # IDs increase in arrival order, so this range filter lets the scans skip the files of other polls.
        in_id_range = col("snapshot_id").between(summary.first_id, summary.last_id)
        batch = pending.filter(
            in_id_range & (unix_micros("observed_at") <= summary.last_poll)
        )
        pages, responses = (
            df.filter(in_id_range) for df in read_responses(summary.days)
        )
        bodies, pages, responses = (
            _repartition_for_parsing(df, summary.polls)
            for df in (batch, pages, responses)
        )
        sightings = attach_responses(
            extract_sightings(bodies, prefixes),
            parse_pages(pages),
            parse_weather(responses),
        )
        _apply_polls(txn, batch, summary.days, sightings, staging, hooks)
        mark_gauges_pending(store, txn, DETAILED_RUN_LOG, summary.days)
    report_polls(store)
    return summary.polls


def report_polls(store: Store) -> None:
    """Publish pending gauges for all applied polls, including any that an earlier run failed to publish."""
    publish_pending_gauges(store, DETAILED_RUN_LOG, ingest_gauges)


def hand_on(change: Transaction, applied: IngestRunResult) -> None:
    """Ingest hook that appends the written positions to `HANDED_ON` for a downstream job."""
    accepted_legs = filter_accepted(applied.judged, "dynamic")
    leg_states = get_legs_as_of_polls(
        applied.positions, applied.stored.legs, accepted_legs, applied.closings
    )
    change.append(
        HANDED_ON,
        lookup_join(applied.positions, leg_states, ["unique_key", "observed_at"]),
    )


def plan_scrapes(store: Store, sightings: DataFrame) -> DataFrame:
    """Triage `sightings` against the store and write those that need scraping to the page fetcher's work list."""
    with StagingArea(store.spark) as staging, store.transaction() as txn, side_jobs(
        store.spark
    ) as submit:
        index_future = submit(index_legs, txn)
        sightings = staging.stage(sightings.select(*SCRAPE_LIST.columns))
        routes = read_existing_routes(txn, sightings)
        index_future.result()
        triaged = checkpoint(
            triage_sightings(sightings, routes, lookup_legs_by_aircraft(txn, sightings))
        )
        txn.replace(SCRAPE_LIST, triaged.filter(col("path") == "scrape"))
    return triaged


def _summarize_next_polls(snapshots: DataFrame, max_polls: int) -> Row:
    """Return the next batch's poll count, dates, last poll time and snapshot ID range."""
    polls = snapshots.groupBy("observed_at").agg(
        F.min("snapshot_id").alias("low"), F.max("snapshot_id").alias("high")
    )
    earliest = apply_limit(polls.orderBy("observed_at"), max_polls)
    return earliest.agg(
        count("*").alias("polls"),
        collect_set(utc_date("observed_at")).alias("days"),
        unix_micros(F.max("observed_at")).alias("last_poll"),
        F.min("low").alias("first_id"),
        F.max("high").alias("last_id"),
    ).first()


def _repartition_for_parsing(df: DataFrame, polls: int) -> DataFrame:
    """Repartition when there are fewer `polls` than cores, so that one task does not have to parse an entire poll."""
    return (
        repartition_across_cores(df, df.columns[0])
        if polls < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def _apply_polls(
    change: Transaction,
    snapshots: DataFrame,
    days: list[date],
    sightings: DataFrame,
    staging: StagingArea,
    hooks: IngestHooks,
) -> None:
    with side_jobs(change.spark) as submit:
        submit(
            change.append,
            APPLIED_SNAPSHOTS,
            snapshots.select(*APPLIED_SNAPSHOTS.columns).distinct(),
        )
        index_future = submit(index_legs, change)
        sightings = staging.stage(sightings)
        routes_future = submit(
            lambda: staging.stage(read_existing_routes(change, sightings))
        )
        index_future.result()
        legs = staging.stage(
            select_affected_legs(
                lookup_candidate_legs(change, sightings.select("page_leg.unique_key")),
                sightings,
            )
        )
        existing = ExistingParents(routes_future.result(), legs)
        replay = replay_polls(sightings, *existing, staging)
        closings_future = submit(staging.stage, replay.closings)
        loads = staging.stage(replay.loads)
        validated = staging.stage(
            validate_loads(loads.drop(*AIRCRAFT_KEY), *existing, staging)
        )
        submit(
            _write_run_log,
            change,
            days,
            _compute_run_metrics(snapshots, loads, closings_future.result(), validated),
        )
        positions = write_validated_rows(
            change,
            validated,
            existing,
            closings_future.result(),
            hooks.before_positions,
        )
        hooks.after_writes(
            change,
            IngestRunResult(
                snapshots,
                existing,
                loads,
                closings_future.result(),
                validated,
                positions,
            ),
        )


def _write_run_log(change: Transaction, days: list[date], runs: DataFrame) -> None:
    totals = (
        F.sum(field.name).alias(field.name)
        for field in DETAILED_RUN_LOG.schema
        if field.dataType == LONG
    )
    flags = {
        "source_error": bool_and("source_error"),
        "quota_exceeded": bool_or("quota_exceeded"),
    }
    by_poll = (
        change.read(DETAILED_RUN_LOG, days).unionByName(runs).groupBy("observed_at")
    )
    change.replace_days(
        DETAILED_RUN_LOG, days, by_poll.agg(*alias_columns(flags), *totals)
    )


def _compute_run_metrics(
    snapshots: DataFrame, loads: DataFrame, closings: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return one `DETAILED_RUN_LOG` row per poll, including failed and empty polls."""
    events = union_by_name(
        snapshots.select(
            "observed_at", "status_code", is_request_successful().alias("answered")
        ),
        loads.select("observed_at", "scraped"),
        closings.select("observed_at", "unique_key"),
        validated.select("observed_at", "target", "outcome"),
    )
    target = col("target")
    is_accepted = col("outcome") == ACCEPTED
    metrics = {
        "source_error": count_if("answered") == 0,
        "extracted": count("scraped"),
        "scrape_count": count_if("scraped"),
        "direct_count": count_if(~col("scraped")),
        "closed_legs": count("unique_key"),
        "static_attempted": count_if(target == "static"),
        "static_written": count_if((target == "static") & is_accepted),
        "dynamic_attempted": count_if(target == "dynamic"),
        "dynamic_written": count_if((target == "dynamic") & is_accepted),
        "live_written": count_if((target == "live") & is_accepted),
        "live_attempted": count_if(target == "live"),
        "quota_exceeded": count_if(col("status_code") == QUOTA_EXCEEDED_STATUS) > 0,
    }
    return events.groupBy("observed_at").agg(*alias_columns(metrics))
