"""Recovery job: load quarantined legs and positions whose parent route or leg has since arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from flightspark.jobs import load
from flightspark.jobs.load import (
    APPLIED_LOADS,
    ORIGIN_FIELDS,
    QUARANTINE,
    TRACED_POSITIONS,
    ExistingParents,
)
from flightspark.operators.constraints import ACCEPTED, NO_PARENT
from flightspark.operators.joins import lookup_join
from flightspark.operators.rows import union_by_name
from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store, Transaction, collect_days
from flightspark.tables import TIMESTAMP, POSITIONS, STRING, Table, record

RECOVERED, SUPERSEDED = "recovered", "superseded"

# Audit log of the rows removed from quarantine, with the reason for each.
REPLAY_LOG = Table(
    "quarantine_replays",
    record(
        **ORIGIN_FIELDS,
        observed_at=TIMESTAMP,
        target=STRING,
        unique_key=STRING,
        outcome=STRING,
    ),
    dated_by="observed_at",
)


def replay_quarantine(store: Store) -> None:
    """Reprocess rows quarantined only for a missing parent: all legs first, then all positions, each in load order.

    Rows whose parent is still missing stay quarantined. If a leg was updated at or after a row's poll, the leg is left
    unchanged and the row is dropped as superseded. The tables, the quarantine and `REPLAY_LOG` are updated atomically,
    so an interruption or a rerun cannot lose or duplicate rows. Rows from loads that were validated but not yet
    applied are left for the load job.
    """
    load_order = struct(
        "observed_at",
        (~col("scraped")).alias("direct"),
        "load_id",
        "snapshot_id",
        "vector_no",
    )
    with StagingArea(store.spark) as staging, store.transaction() as txn:
        orphans = get_orphaned_rows(txn.read(QUARANTINE)).withColumn("turn", load_order)
        unapplied_load_ids = txn.unseen(APPLIED_LOADS, orphans, ["load_id"]).select(
            "load_id"
        )
        orphans = staging.stage(
            orphans.join(unapplied_load_ids, "load_id", "left_anti")
        )
        existing = load.read_existing_parents(txn, orphans, staging)
        legs = staging.stage(_resolve_orphaned_legs(orphans, existing))
        resolved = staging.stage(
            union_by_name(
                legs,
                _resolve_orphaned_positions(
                    txn, orphans, union_by_name(existing.legs, legs)
                ),
            )
        )
        if not (days := collect_days(QUARANTINE, resolved)):
            return

        recovered = resolved.filter(col("outcome") == RECOVERED).withColumn(
            "outcome", lit(ACCEPTED)
        )
        load.write_legs(txn, recovered.drop("unique_key"), existing.legs)
        txn.append(
            TRACED_POSITIONS, load.number_positions(txn, recovered.drop("unique_key"))
        )
        remaining = (
            txn.read(QUARANTINE, days)
            .withColumn("turn", load_order)
            .join(resolved, ["turn", "target"], "left_anti")
        )
        txn.replace_days(QUARANTINE, days, remaining)
        txn.append(REPLAY_LOG, resolved)


def get_orphaned_rows(quarantined: DataFrame) -> DataFrame:
    """Return the `quarantined` rows rejected only for a missing parent, each with the `unique_key` of its leg."""
    leg_key = coalesce("dynamic_row.unique_key", "live_row.unique_key")
    return quarantined.filter(col("outcome") == NO_PARENT).withColumn(
        "unique_key", leg_key
    )


def _resolve_orphaned_legs(orphans: DataFrame, existing: ExistingParents) -> DataFrame:
    orphaned_legs = orphans.filter(col("target") == "dynamic")
    legs_with_route = orphaned_legs.join(
        existing.routes, col("dynamic_row.callsign") == col("callsign"), "left_semi"
    )
    outcome = when(col("last_update") >= col("observed_at"), SUPERSEDED).otherwise(
        RECOVERED
    )
    joined = lookup_join(
        legs_with_route,
        existing.legs.select("unique_key", "last_update"),
        ["unique_key"],
    )
    return joined.withColumn("outcome", outcome).drop("last_update")


def _resolve_orphaned_positions(
    txn: Transaction, orphans: DataFrame, legs: DataFrame
) -> DataFrame:
    """Mark positions whose leg now exists as recovered, or as superseded if loaded after a validation-only run."""
    positions_with_leg = orphans.filter(col("target") == "live").join(
        legs.select("unique_key"), "unique_key", "left_semi"
    )
    existing_positions = txn.read(
        TRACED_POSITIONS,
        collect_days(POSITIONS, positions_with_leg.select("live_row.flight_date")),
    )
    joined = positions_with_leg.join(
        existing_positions.select("load_id", "indice"), "load_id", "left"
    )
    outcome = when(col("indice").isNull(), RECOVERED).otherwise(SUPERSEDED)
    return joined.withColumn("outcome", outcome).drop("indice")
