"""Tests that streaming results match batch results despite late data, duplicates and restarts."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from flightspark.plans import streams, streams_sql
from flightspark.sources.files import read_stream
from flightspark.sources.store import Transaction
from flightspark.streaming.batches import start_transactional_stream
from flightspark.streaming.last_position import LIVE_MAP, start_live_map
from flightspark.tables import (
    METRIC_SAMPLES,
    PENDING_LOADS,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_state_vector
from tests.samples import generate_flapping_samples
from tests.support import (
    assert_same_rows,
    at,
    connect,
    write_landing_file,
    leg,
    make_position,
    make_route,
    collect_rows,
    read_stored_rows,
)


def make_out_of_order_batches(
    rows: list[dict], time_col: str, num_batches: int = 3
) -> list[list[dict]]:
    """Split `rows` into `num_batches` batches by event time, randomly delaying some rows and duplicating some."""
    rng = random.Random(7)
    batches = [[] for _ in range(num_batches)]
    for i, row in enumerate(sorted(rows, key=lambda row: row[time_col])):
        on_time_index = i * num_batches // len(rows)
        batches[
            rng.choice([on_time_index] * 40 + list(range(on_time_index, num_batches)))
        ].append(row)
        if rng.random() < 0.05:
            batches[-1].append(row)
    return batches


def assert_resumes(spark, landing_dir, run_query, reference_sql, batches) -> None:
    """Restart the query after each batch and assert that it matches `reference_sql` over all input so far."""
    for batch in batches:
        for table, rows in batch.items():
            write_landing_file(landing_dir, table, rows)
        assert_same_rows(
            run_query(spark, str(landing_dir), out=str(landing_dir / "out")),
            connect(landing_dir).sql(reference_sql).to_arrow_table(),
        )


def test_leg_state_matches_batch_result(spark, tmp_path):
    choice = random.Random(3).choice
    loads = []
    minute = 0
    for load_id in range(900):
        minute += choice([0, 0, 2, 2, 2, 10] * 8 + [95])
        observed_leg = leg(
            choice(["one", "one", "one", "two", ""]),
            icao24=choice(["a", "a", "b", "c", f"brief {load_id // 100}", None]),
            status=choice(["departing", "en route", "arrived"]),
            departure_actual=choice([None, None, f"{load_id % 24:02d}:00:00"]),
        )
        loads.append(
            dict(
                load_id=load_id * 37 % 1000,
                observed_at=at(minute),
                scraped=True,
                dynamic_row=choice([observed_leg] * 9 + [None]),
            )
        )
    batches = [
        {PENDING_LOADS: rows}
        for rows in [*make_out_of_order_batches(loads, "observed_at"), loads[:5]]
    ]
    assert_resumes(
        spark, tmp_path, streams.stream_leg_state, streams_sql.LEG_CHANGES, batches
    )


def test_load_windows_match_batch_result(spark, small_data, tmp_path):
    batches = [
        {PENDING_LOADS: rows}
        for rows in make_out_of_order_batches(
            read_stored_rows(small_data, PENDING_LOADS), "observed_at"
        )
    ]
    assert_resumes(
        spark,
        tmp_path,
        streams.stream_load_windows,
        streams_sql.LOAD_WINDOWS,
        [batches[i] for i in (2, 0, 1)],
    )


def test_alert_changes_match_batch_result(spark, tmp_path):
    samples = sorted(generate_flapping_samples(2), key=lambda sample: sample["ts"])
    late_samples = [
        sample
        for sample in samples[::9]
        if at(-100) < sample["ts"] < at(-60) and ("site", "north") in sample["labels"]
    ]
    on_time_samples = [sample for sample in samples if sample not in late_samples]
    batches = [
        on_time_samples[40:500],
        on_time_samples[:40],
        on_time_samples[500:],
        late_samples + samples[-5:],
    ]
    assert_resumes(
        spark,
        tmp_path,
        streams.stream_alert_changes,
        streams_sql.ALERT_CHANGES,
        [{METRIC_SAMPLES: rows} for rows in batches],
    )


def test_weather_join_is_independent_of_arrival_order(spark, small_data, tmp_path):
    snapshot_batches = make_out_of_order_batches(
        read_stored_rows(small_data, SNAPSHOTS), "observed_at"
    )
    response_batches = make_out_of_order_batches(
        read_stored_rows(small_data, WEATHER_RESPONSES), "fetched_at"
    )
    batches = [
        {SNAPSHOTS: snapshots, WEATHER_RESPONSES: responses}
        for snapshots, responses in zip(snapshot_batches, reversed(response_batches))
    ]
    assert_resumes(
        spark, tmp_path, streams.stream_weather_join, streams_sql.WEATHER_PAIRS, batches
    )


def test_weather_join_matches_across_midnight_and_at_window_boundary(spark, tmp_path):
    def make_snapshot(snapshot_id: int) -> dict:
        body = json.dumps({"states": [make_state_vector("abc", "AFR1")]})
        return dict(
            snapshot_id=snapshot_id, observed_at=at(-121), status_code="200", body=body
        )

    def make_responses(snapshot_id: int) -> list[dict]:
        fetch_times = [at(-121, microseconds=-1), at(-119), at(-119, microseconds=1)]
        join_keys = dict(snapshot_id=snapshot_id, latitude=2.5, longitude=1.5)
        return [
            dict(join_keys, response_id=10 * snapshot_id + n, fetched_at=ts)
            for n, ts in enumerate(fetch_times)
        ]

    batches = [
        {SNAPSHOTS: [make_snapshot(1)], WEATHER_RESPONSES: make_responses(2)},
        {WEATHER_RESPONSES: make_responses(1)[1:]},
        {SNAPSHOTS: [make_snapshot(2)]},
    ]
    assert_resumes(
        spark, tmp_path, streams.stream_weather_join, streams_sql.WEATHER_PAIRS, batches
    )


def test_running_stream_processes_new_files(spark, store, tmp_path):
    write_landing_file(tmp_path, POSITIONS, [make_position(1, leg("key"))])
    query = start_live_map(
        store,
        read_stream(spark, str(tmp_path), POSITIONS),
        every=timedelta(seconds=0.5),
    )
    try:
        query.processAllAvailable()
        write_landing_file(
            tmp_path, POSITIONS, [make_position(2, leg("key"), observed_at=at(-60))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        (row["indice"], row["positions_seen"])
        for row in collect_rows(store.read(LIVE_MAP))
    ] == [(1, 2)]


def test_last_position_matches_batch_result(spark, small_data, tmp_path):
    positions = read_stored_rows(small_data, POSITIONS)
    batches = [{POSITIONS: positions[40:]}, {POSITIONS: positions[:40]}]
    assert_resumes(
        spark,
        tmp_path,
        streams.stream_last_position,
        streams_sql.LAST_POSITIONS,
        batches,
    )


def test_read_stream_raises_on_missing_landing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), ROUTES)


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, store, tmp_path, monkeypatch, published
):
    routes = [make_route("AFR1"), make_route("AFR2")]
    for row in routes:
        write_landing_file(tmp_path, ROUTES, [row])
    original_publish = Transaction.publish

    def inject_failure(txn):
        if published:
            original_publish(txn)
        raise RuntimeError("stopped for the test")

    def append_batch(txn, batch_df, _):
        txn.append(ROUTES, batch_df)

    def run_stream():
        routes_df = read_stream(spark, str(tmp_path), ROUTES, files_per_batch=1)
        start_transactional_stream(
            routes_df, store, "copy", append_batch, every=None
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "publish", inject_failure)
        run_stream()
    run_stream()

    assert_same_rows(store.read(ROUTES), routes)
