"""Tests comparing the ingest job with a reference implementation that processes polls and rows sequentially."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from flightspark.jobs import load
from flightspark.jobs.ingest import RUN_LOG, SCRAPE_LIST, ingest, plan_scrapes
from flightspark.jobs.load import QUARANTINE, TRACED_POSITIONS
from flightspark.jobs.setup import initialize_store
from flightspark.plans.inputs import read_input_tables
from flightspark.plans.streams import stream_ingest
from flightspark.tables import (
    LEGS,
    PAGES,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_state_vector, generate_conflicting_polls
from tests.one_by_one import ReferenceTracker
from tests.support import (
    T0,
    assert_same_rows,
    make_df,
    write_landing_file,
    leg,
    make_route,
    collect_rows,
    read_stored_rows,
)

LANDING_TABLES = (SNAPSHOTS, PAGES, WEATHER_RESPONSES)


def run_reference_tracker(data_dir) -> ReferenceTracker:
    return ReferenceTracker(
        *(
            read_stored_rows(data_dir, table)
            for table in (ROUTES, LEGS, *LANDING_TABLES)
        )
    )


def assert_ingested(store, data_dir, tracker: ReferenceTracker) -> None:
    assert_same_rows(store.read(RUN_LOG), tracker.runs)
    assert_same_rows(store.read(ROUTES), tracker.routes.values())
    assert_same_rows(store.read(LEGS), tracker.legs.values())
    quarantine_columns = tracker.refusals[0] if tracker.refusals else QUARANTINE.columns
    assert_same_rows(
        store.read(QUARANTINE).select(*quarantine_columns), tracker.refusals
    )

    existing_ids = [row["indice"] for row in read_stored_rows(data_dir, POSITIONS)]
    positions_df = store.read(TRACED_POSITIONS).withColumn(
        "path", when(col("scraped"), "scrape").otherwise("direct")
    )
    appended_df = positions_df.filter(
        col("indice") > max(existing_ids, default=0)
    ).orderBy("indice")
    assert collect_rows(appended_df.select(*tracker.positions[0])) == tracker.positions
    assert positions_df.select("indice").distinct().count() == len(existing_ids) + len(
        tracker.positions
    )


@pytest.mark.parametrize(
    ("seed", "shared_keys", "polls_per_run"), [(1, False, 14), (2, True, 100)]
)
def test_ingest_matches_reference_for_conflicting_aircraft_updates(
    spark, store, tmp_path, seed, shared_keys, polls_per_run
):
    for table, rows in generate_conflicting_polls(seed, shared_keys).items():
        write_landing_file(tmp_path, table, rows)
    initialize_store(store, str(tmp_path))

    ingest(
        store,
        *read_input_tables(spark, str(tmp_path), *LANDING_TABLES),
        polls_per_run=polls_per_run
    )

    assert_ingested(store, tmp_path, run_reference_tracker(tmp_path))


def test_stream_recovers_from_partial_write_and_skips_duplicate_snapshots(
    spark, store, tmp_path, monkeypatch
):
    landing_data = generate_conflicting_polls(3, shared_keys=False)
    snapshots = landing_data.pop(SNAPSHOTS)
    for table, rows in {**landing_data, SNAPSHOTS: snapshots[:8]}.items():
        write_landing_file(tmp_path, table, rows)
    stream_ingest(spark, str(tmp_path), out=store.root)
    initial_reference = run_reference_tracker(tmp_path)

    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    write_landing_file(tmp_path, SNAPSHOTS, snapshots[4:14])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(load, "number_positions", inject_failure)
        stream_ingest(spark, str(tmp_path), out=store.root)
    assert_ingested(store, tmp_path, initial_reference)

    result = stream_ingest(spark, str(tmp_path), out=store.root)
    final_reference = run_reference_tracker(tmp_path)
    assert_ingested(store, tmp_path, final_reference)
    assert_same_rows(result.drop("indice", "request_id"), final_reference.positions)


def test_late_arriving_snapshot_is_ingested(spark, store, tmp_path):
    for table, rows in {
        ROUTES: [make_route("AFR1")],
        LEGS: [leg("fresh")],
        POSITIONS: [],
    }.items():
        write_landing_file(tmp_path, table, rows)
    initialize_store(store, str(tmp_path), copy=False)
    failed_snapshot = dict(snapshot_id=2, observed_at=T0, status_code="500")
    late_snapshot = dict(
        snapshot_id=1,
        observed_at=T0,
        status_code="200",
        body=json.dumps({"states": [make_state_vector("aaa", "AFR1")]}),
    )

    for snapshots in ([failed_snapshot], [failed_snapshot, late_snapshot]):
        ingest(
            store,
            make_df(spark, SNAPSHOTS, snapshots),
            PAGES.rows(spark),
            WEATHER_RESPONSES.rows(spark),
        )

    (run,) = collect_rows(store.read(RUN_LOG))
    assert (run["source_error"], run["direct_count"], run["live_written"]) == (
        False,
        1,
        1,
    )
    assert [
        (row["indice"], row["unique_key"])
        for row in collect_rows(store.read(POSITIONS))
    ] == [(1, "fresh")]
