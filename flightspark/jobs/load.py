"""Load step: validate pending rows and write them to the tracking tables, parent tables first."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, count_if, explode, lit, when

from flightspark.functions.times import DAY, period_start_micros
from flightspark.jobs.leg_index import (
    index_legs,
    lookup_candidate_legs,
    overwrite_leg_partitions,
)
from flightspark.operators import upserts
from flightspark.operators.constraints import (
    ACCEPTED,
    SKIPPED,
    TARGETS,
    filter_accepted,
    get_key_creation_order,
    assign_load_order,
    validate_legs,
    validate_loads,
    validate_routes,
    filter_rejected,
)
from flightspark.operators.joins import semi_join
from flightspark.operators.ordering import with_preceding_aggregates, number_rows
from flightspark.operators.rows import union_by_name
from flightspark.session import side_jobs
from flightspark.sources.folders import StagingArea, checkpoint
from flightspark.sources.store import Store, Transaction, collect_buckets, collect_days
from flightspark.tables import (
    BOOLEAN,
    TIMESTAMP,
    INT,
    LEGS,
    LOAD_FIELDS,
    LONG,
    POSITIONS,
    ROUTES,
    STRING,
    TRACKING_TABLES,
    Table,
    record,
)

# Lineage columns that identify a row's source: a pending load or an ingested sighting.
ORIGIN_FIELDS = dict(load_id=LONG, snapshot_id=LONG, vector_no=INT, scraped=BOOLEAN)
COUNTS = ["attempted", "skipped", "rejected", "inserted", "updated"]

# The positions table with lineage columns, which are null for the rows it was initialized with.
TRACED_POSITIONS = POSITIONS.widened(**ORIGIN_FIELDS)
QUARANTINE = Table(
    "quarantine",
    record(
        **ORIGIN_FIELDS,
        observed_at=TIMESTAMP,
        target=STRING,
        outcome=STRING,
        **LOAD_FIELDS,
    ),
    dated_by="observed_at",
)
APPLIED_LOADS = Table(
    "applied_loads", record(load_id=LONG, observed_at=TIMESTAMP), dated_by="observed_at"
)
APPLIED_LEG_LOADS = Table(
    "applied_leg_loads", APPLIED_LOADS.schema, dated_by="observed_at"
)
LOAD_LOG = Table(
    "load_log",
    record(
        observed_at=TIMESTAMP,
        target=STRING,
        **dict.fromkeys(COUNTS, LONG),
        table_rows=LONG,
    ),
)

LAST_INDICE = "last_indice"


class ExistingParents(NamedTuple):
    """The stored `routes` and `legs` relevant to a batch, as they were before the batch was applied."""

    routes: DataFrame
    legs: DataFrame


def load_pending_rows(store: Store, pending: DataFrame) -> None:
    """Apply the unprocessed pending loads and record their statistics in `LOAD_LOG`."""
    with StagingArea(store.spark) as staging, store.transaction() as txn, side_jobs(
        store.spark
    ) as submit:
        loads = staging.stage(
            assign_load_order(txn.unseen(APPLIED_LOADS, pending, ["load_id"]))
        )
        if loads.isEmpty():
            return
        submit(txn.append, APPLIED_LOADS, loads)
        sizes_future = submit(table_sizes, txn)
        existing = read_existing_parents(txn, loads, staging)
        validated = staging.stage(validate_loads(loads, *existing, staging))
        submit(
            txn.append,
            LOAD_LOG,
            compute_load_stats(existing, sizes_future.result(), loads, validated),
        )
        write_validated_rows(txn, validated, existing)


def load_routes(store: Store, pending: DataFrame) -> None:
    """Upsert only the routes from the pending loads."""
    with StagingArea(store.spark) as staging, store.transaction() as txn:
        validated = staging.stage(
            validate_routes(assign_load_order(pending.dropna(subset="static_row")))
        )
        upsert_routes(
            txn,
            validated,
            read_existing_routes(txn, validated.select("static_row.callsign")),
        )


def load_routes_and_legs(store: Store, pending: DataFrame) -> None:
    """Upsert routes and then legs from the pending loads that this job has not yet processed."""
    updates = pending.drop("live_row").dropna(
        "all", subset=["static_row", "dynamic_row"]
    )
    with StagingArea(store.spark) as staging, store.transaction() as txn, side_jobs(
        store.spark
    ) as submit:
        loads = staging.stage(
            assign_load_order(txn.unseen(APPLIED_LEG_LOADS, updates, ["load_id"]))
        )
        submit(txn.append, APPLIED_LEG_LOADS, loads)
        existing = read_existing_parents(txn, loads, staging)
        validated_routes = validate_routes(loads)
        validated_legs_future = submit(
            staging.stage, validate_legs(loads, existing.routes, validated_routes)
        )
        upsert_routes(txn, validated_routes, existing.routes)
        write_legs(txn, validated_legs_future.result(), existing.legs)
        index_legs(txn)


def check_pending_rows(store: Store, pending: DataFrame) -> DataFrame:
    """Validate pending loads without applying them. Each rejected row is quarantined only once."""
    with StagingArea(store.spark) as staging, store.transaction() as txn, side_jobs(
        store.spark
    ) as submit:
        loads = staging.stage(assign_load_order(pending))
        existing = read_existing_parents(txn, loads, staging)
        submit(index_legs, txn)
        validated = checkpoint(validate_loads(loads, *existing, staging))
        quarantine(txn, validated)
    return validated


def read_existing_routes(change: Transaction, df: DataFrame) -> DataFrame:
    """Return the stored routes for the callsigns in `df`, reading only the matching buckets."""
    return semi_join(
        change.read_buckets(
            ROUTES, collect_buckets(ROUTES, df.dropna(subset="callsign"))
        ),
        df,
        ["callsign"],
    )


def read_existing_parents(
    change: Transaction, loads: DataFrame, staging: StagingArea
) -> ExistingParents:
    """Return the stored routes and legs referenced by `loads`."""

    def extract_keys(key: str, *struct_cols: str) -> DataFrame:
        return loads.select(
            explode(
                array(*(f"{col}.{key}" for col in struct_cols if col in loads.columns))
            ).alias(key)
        )

    callsigns = extract_keys("callsign", "static_row", "dynamic_row")
    leg_keys = extract_keys("unique_key", "dynamic_row", "live_row")
    with side_jobs(change.spark) as submit:
        routes_future = submit(
            lambda: staging.stage(read_existing_routes(change, callsigns))
        )
        legs = lookup_candidate_legs(change, leg_keys).select(
            "unique_key", "callsign", "flight_date", "last_update"
        )
        legs = staging.stage(semi_join(legs, leg_keys, ["unique_key"]))
    return ExistingParents(routes_future.result(), legs)


def table_sizes(change: Transaction) -> dict[str, int]:
    """Return the row count of each target table."""
    return {
        target: change.size(table) for target, table in zip(TARGETS, TRACKING_TABLES)
    }


def write_validated_rows(
    change: Transaction,
    judged: DataFrame,
    existing: ExistingParents,
    closings: DataFrame | None = None,
    before_positions: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Write accepted routes, legs and positions in that order, quarantine rejected rows, and return the positions."""
    with side_jobs(change.spark) as submit:
        positions_future = submit(number_positions, change, judged)
        submit(quarantine, change, judged)
        upsert_routes(change, judged, existing.routes)
        write_legs(change, judged, existing.legs, closings)
        submit(index_legs, change)
        before_positions()
        return change.append(TRACED_POSITIONS, positions_future.result())


def upsert_routes(
    change: Transaction, judged: DataFrame, existing_routes: DataFrame
) -> None:
    """Upsert the accepted route rows, rewriting only the buckets with new or changed routes.

    `existing_routes` must include every stored route that the rows reference.
    """
    accepted = filter_accepted(judged, "static")
    buckets = collect_buckets(
        ROUTES,
        upserts.upsert_routes(existing_routes, accepted).subtract(existing_routes),
    )
    change.replace_buckets(
        ROUTES,
        buckets,
        upserts.upsert_routes(change.read_buckets(ROUTES, buckets), accepted),
    )


def write_legs(
    change: Transaction,
    judged: DataFrame,
    existing_legs: DataFrame,
    closings: DataFrame | None = None,
) -> None:
    """Upsert the accepted leg rows, rewriting only the affected flight date partitions.

    `existing_legs` must include every stored leg that the rows reference, since its date may differ from the row's.
    A leg in `closings` was closed at `observed_at` and stays closed unless it is updated at or after that time.
    """
    accepted = filter_accepted(judged, "dynamic")
    affected_dfs = [
        accepted,
        semi_join(existing_legs, accepted, ["unique_key"]),
        *([] if closings is None else [closings]),
    ]
    days = collect_days(LEGS, *affected_dfs)
    legs = upserts.upsert_legs(change.read(LEGS, days), accepted)
    if closings is not None:
        latest_closings = closings.groupBy("unique_key").agg(
            F.max("observed_at").alias("closed_at")
        )
        legs = upserts.mark_arrived(
            legs.join(latest_closings, "unique_key", "left"),
            F.col("closed_at") > F.col("last_update"),
        )
    overwrite_leg_partitions(
        change,
        days,
        legs,
        union_by_name(*(df.select("callsign") for df in affected_dfs)),
    )


def number_positions(change: Transaction, judged: DataFrame) -> DataFrame:
    """Assign each accepted position a sequential `indice` in load order, continuing from the high-water mark."""
    accepted = filter_accepted(judged, "live")
    max_id = last_indice(change)
    change.marks[LAST_INDICE] = max_id + accepted.count()
    return TRACED_POSITIONS.padded(
        number_rows(accepted, ["observed_at", "turn"], "indice", start=max_id + 1)
    )


def last_indice(change: Transaction) -> int:
    """Return the highest `indice` assigned so far. The positions table is scanned only to initialize this value."""
    if LAST_INDICE not in change.marks:
        change.marks[LAST_INDICE] = (
            change.read(POSITIONS).agg(F.max("indice")).first()[0] or 0
        )
    return change.marks[LAST_INDICE]


def quarantine(change: Transaction, judged: DataFrame) -> None:
    """Append the full rejected rows and their outcome to `QUARANTINE`, skipping pending rows that are already there."""
    rejected = filter_rejected(judged)
    if "load_id" in rejected.columns:
        rejected = change.unseen(QUARANTINE, rejected, ["load_id", "target"])
    change.append(QUARANTINE, QUARANTINE.padded(rejected))


def compute_load_stats(
    existing: ExistingParents,
    initial_sizes: dict[str, int],
    polls: DataFrame,
    judged: DataFrame,
) -> DataFrame:
    """Return outcome counts and the running table size, starting from `initial_sizes`, for each poll and target."""
    outcome = F.col("outcome")
    event_dfs = [
        polls.select("observed_at")
        .distinct()
        .withColumn("target", explode(lit(TARGETS))),
        judged.select(
            "observed_at",
            "target",
            "outcome",
            ((F.col("target") == "live") & (outcome == ACCEPTED)).alias("new"),
        ),
    ]
    for target, key, existing_df in (
        ("static", "callsign", existing.routes),
        ("dynamic", "unique_key", existing.legs),
    ):
        accepted = filter_accepted(judged, target)
        new_keys = get_key_creation_order(
            semi_join(existing_df, accepted, [key]), accepted, key
        ).dropna(subset="first_turn")
        event_dfs.append(
            new_keys.select(
                "first_turn.observed_at",
                lit(target).alias("target"),
                lit(True).alias("new"),
            )
        )
    counts = (
        union_by_name(*event_dfs)
        .groupBy("observed_at", "target")
        .agg(
            count(outcome).alias("attempted"),
            count_if(outcome == SKIPPED).alias("skipped"),
            count_if(~outcome.isin(SKIPPED, ACCEPTED)).alias("rejected"),
            count_if("new").alias("inserted"),
            (count_if(outcome == ACCEPTED) - count_if("new")).alias("updated"),
        )
    )
    running_totals = with_preceding_aggregates(
        counts,
        ["target"],
        ["observed_at"],
        period_start_micros("observed_at", DAY),
        sums={"earlier": F.col("inserted")},
    )
    initial_size = coalesce(
        *(
            when(F.col("target") == target, row_count)
            for target, row_count in initial_sizes.items()
        )
    )
    return running_totals.withColumn(
        "table_rows", initial_size + F.col("earlier") + F.col("inserted")
    )
