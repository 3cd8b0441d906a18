"""Integration tests for the streaming and self-monitoring jobs, each of which combines several other jobs."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flightspark.jobs import reporting, scoring, training
from flightspark.jobs.alerting import ALERT_HISTORY
from flightspark.jobs.load import TRACED_POSITIONS
from flightspark.jobs.self_monitoring import JOB_ALERT_HISTORY, SAMPLED_GAUGES
from flightspark.model.forest import ForestSettings
from flightspark.model.registry import ModelUnavailable
from flightspark.monitoring.gauges import training_gauges
from flightspark.monitoring.series import series_name
from flightspark.operators.upserts import get_legs_as_of_polls
from flightspark.plans import monitoring
from flightspark.plans.inputs import AS_OF, build_ingested_store, open_registry
from flightspark.plans.streams import stream_track_and_predict
from flightspark.session import side_jobs
from flightspark.streaming import tracking
from flightspark.streaming.last_position import LIVE_MAP, last_positions
from flightspark.tables import (
    TIMESTAMP,
    LEGS,
    LONG,
    METRIC_SAMPLES,
    MODEL_RUNS,
    PAGES,
    POSITIONS,
    ROUTES,
    SCORING_CALLS,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_snapshot
from tests.samples import assign_sample_ids, make_series
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_df,
    write_landing_file,
    leg,
    make_position,
    make_route,
    collect_rows,
)


@pytest.fixture
def folder(tmp_path) -> str:
    """Create a landing directory where aircraft `aaa` is en route and `bbb` has arrived, both 20 minutes late."""
    en_route_leg = leg("flying", departure_actual="01:20:00")
    arrived_leg = leg(
        "landed",
        icao24="bbb",
        status="arrived",
        departure_actual="01:20:00",
        arrival_actual="03:20:00",
    )
    model_runs = [(1, -7, None), (2, 3, 0.9), (3, 21, 0.5)]
    rows_by_table = {
        ROUTES: [make_route("AFR1")],
        LEGS: [en_route_leg, arrived_leg],
        POSITIONS: [
            make_position(i, arrived_leg, observed_at=at(30)) for i in range(40)
        ],
        SNAPSHOTS: [make_snapshot(2, "aaa", "bbb"), make_snapshot(4, status="429")],
        PAGES: [],
        WEATHER_RESPONSES: [],
        MODEL_RUNS: [
            dict(
                run_id=run_id,
                model_name="arrival_delay",
                run_ts=at(minute),
                r2=r2,
                mae=5,
                latency_ms=1,
            )
            for run_id, minute, r2 in model_runs
        ],
        SCORING_CALLS: [
            dict(
                call_id=n, called_at=at(n), server_name="s", model_name="arrival_delay"
            )
            for n in (2, 3, 8)
        ],
    }
    for table, rows in rows_by_table.items():
        write_landing_file(tmp_path, table, rows)
    return str(tmp_path)


def test_stored_positions_are_scored_exactly_once_after_restart(
    spark, store, folder, tmp_path, monkeypatch
):
    training.train(
        *open_registry(spark, folder, store.root),
        AS_OF,
        ForestSettings(trees=1),
        force=True
    )

    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(tracking, "last_positions", inject_failure)
        stream_track_and_predict(spark, folder, out=store.root)
    assert store.read(POSITIONS).count() == 42

    stream_track_and_predict(spark, folder, out=store.root)
    write_landing_file(
        tmp_path, SNAPSHOTS, [make_snapshot(2, "aaa", "bbb"), make_snapshot(6, "aaa")]
    )
    predictions_df = stream_track_and_predict(spark, folder, out=store.root).drop(
        "observed_at", "callsign", "icao24"
    )
    assert sorted(predictions_df.collect()) == [
        (2, 0, "flying", True, 20, 20, "v1", False),
        (2, 1, "landed", False, None, None, None, False),
        (6, 0, "flying", True, 20, 20, "v1", True),
    ]
    assert_same_rows(store.read(LIVE_MAP), last_positions(store.read(TRACED_POSITIONS)))


def test_returns_leg_state_as_of_each_poll(spark):
    events_table = LEGS.widened(observed_at=TIMESTAMP, turn=LONG)
    upserts = [
        leg(
            "old",
            observed_at=at(4),
            turn=1,
            status="departing",
            departure_actual="01:05:00",
            arrival_scheduled=None,
        ),
        leg("old", observed_at=at(4), turn=2),
        leg("new", observed_at=at(4), turn=3, arrival_scheduled="09:00:00"),
        leg("new", observed_at=at(8), turn=4, status="arrived"),
    ]
    close_events = [dict(unique_key="old", observed_at=at(minute)) for minute in (2, 4)]
    lookups = [
        dict(unique_key=key, observed_at=at(minute))
        for key, minute in [("old", 0), ("new", 6)]
    ] + close_events
    stored_legs_df = make_df(spark, LEGS, [leg("old", last_update=at(-99))])

    states_df = get_legs_as_of_polls(
        make_df(spark, events_table, lookups),
        stored_legs_df,
        *(make_df(spark, events_table, rows) for rows in (upserts, close_events))
    )

    actual_df = states_df.orderBy("observed_at").select(
        "leg.status", "leg.departure_actual", "leg.arrival_scheduled", "leg.last_update"
    )
    assert [tuple(row.values()) for row in collect_rows(actual_df)] == [
        ("en route", None, "03:00:00", at(-99)),
        ("arrived", None, "03:00:00", at(-99)),
        ("en route", "01:05:00", "03:00:00", at(4)),
        ("en route", None, "09:00:00", at(4)),
    ]


def test_job_gauges_are_published_idempotently(spark, store, folder):
    for _ in range(2):
        gauges_df = monitoring.job_gauges(spark, folder, out=store.root)
    server_series = "model_name=arrival_delay,server_name=s"
    assert {
        key: row["value"]
        for key, row in index_by_key(gauges_df, "metric", "series", "ts").items()
    } == {
        ("etl_extracted_flights_run", "", at(2)): 2,
        ("etl_extracted_flights_run", "", at(4)): 0,
        ("etl_api_errors_run", "api_name=positions", at(2)): 0,
        ("etl_api_errors_run", "api_name=positions", at(4)): 1,
        ("feed_quota_status", "", at(2)): 0,
        ("feed_quota_status", "", at(4)): 1,
        ("etl_triage_run", "type=scrape", at(2)): 0,
        ("etl_triage_run", "type=direct", at(2)): 2,
        ("etl_loaded_rows_run", "table=static", at(2)): 0,
        ("etl_loaded_rows_run", "table=dynamic", at(2)): 0,
        ("etl_loaded_rows_run", "table=live", at(2)): 2,
        ("ml_training_rows_count", "", at(0)): 40,
        ("api_model_load_status", server_series, at(2)): 0,
        ("api_model_load_status", server_series, at(3)): 1,
    }
    assert store.read(METRIC_SAMPLES).count() == 14
    assert (
        monitoring.series_summary(spark, store.root).agg(F.sum("samples")).first()[0]
        == 14
    )


def get_published_metrics(store) -> dict:
    samples_df = store.read(METRIC_SAMPLES).withColumn("series", series_name())
    return {
        key: row["value"]
        for key, row in index_by_key(samples_df, "metric", "series", "ts").items()
    }


def test_jobs_publish_metrics_at_runtime(spark, store, folder):
    build_ingested_store(spark, folder, "AFR", store.root)
    _, registry = open_registry(spark, folder, store.root)
    with pytest.raises(ModelUnavailable):
        scoring.predict(store, registry, AS_OF, server_name="s")
    training_run = training.train(
        store, registry, AS_OF, ForestSettings(trees=1), force=True
    )
    scoring.predict(store, registry, AS_OF, server_name="s")

    metrics = get_published_metrics(store)
    replayed_df = monitoring.job_gauges(spark, folder, out=store.root).filter(
        "metric RLIKE '^(etl|feed)'"
    )
    assert {
        key: metrics[key] for key in metrics if key[0].startswith(("etl", "feed"))
    } == {
        key: row["value"]
        for key, row in index_by_key(replayed_df, "metric", "series", "ts").items()
    }
    assert (
        metrics["ml_training_rows_count", "", at(0)] == training_run.training_rows == 41
    )
    assert [
        metrics[key] for key in sorted(metrics) if key[0] == "api_model_load_status"
    ] == [0, 1]
    assert [metrics[key] for key in metrics if key[0] == "ml_model_r2_score"] == [
        training_run.r2
    ] * 2


def test_gauges_are_published_concurrently_during_open_transaction(spark, store):
    with store.transaction() as txn, side_jobs(spark) as submit_job:
        txn.replace(ROUTES, make_df(spark, ROUTES, [make_route("AFR1")]))
        for minute in range(4):
            submit_job(
                reporting.publish_gauges,
                store,
                training_gauges(spark, minute, at(minute)),
            )
    assert (
        sorted(get_published_metrics(store).values()) == [0, 1, 2, 3]
        and store.read(ROUTES).count() == 1
    )


def test_monitoring_jobs_share_a_store_without_losing_rows(
    spark, store, folder, tmp_path
):
    write_landing_file(
        tmp_path,
        METRIC_SAMPLES,
        assign_sample_ids(
            make_series("ml_model_mae", {0: 20, 2: 20}, status="production")
        ),
    )
    outputs_by_job = {
        monitoring.job_gauges: [METRIC_SAMPLES],
        monitoring.evaluate_alerts: [ALERT_HISTORY],
        monitoring.monitor_own_jobs: [SAMPLED_GAUGES, JOB_ALERT_HISTORY],
    }
    expected_by_table = {}
    for job in [*outputs_by_job, *outputs_by_job]:
        job(spark, folder, out=store.root)
        for table in outputs_by_job[job]:
            assert expected_by_table.setdefault(
                table.name, (table, collect_rows(store.read(table)))
            )[1]
        for table, expected_rows in expected_by_table.values():
            assert_same_rows(store.read(table), expected_rows)


def test_publish_failure_is_logged_without_raising(spark, store, caplog):
    reporting.publish_gauges(store, spark.range(1))
    assert "could not publish" in caplog.text


def test_job_gauges_trigger_and_resolve_alerts(spark, folder):
    alert_states = index_by_key(
        monitoring.monitor_own_jobs(spark, folder), "rule_name", "step_ts"
    )

    def get_state_history(rule_name: str) -> list[str]:
        return [
            alert_states[rule_name, at(minute)]["state"] for minute in range(-6, 21, 2)
        ]

    assert len(alert_states) == 4 * 14
    assert (
        get_state_history("r2_low") == ["pending"] * 3 + ["firing"] * 2 + ["normal"] * 9
    )
    assert get_state_history("r2_imperfect") == ["pending"] * 3 + ["firing"] * 11
    assert get_state_history("mae_high") == ["normal"] * 14
    assert (
        get_state_history("ingest_stalled")
        == ["no_data"] * 5 + ["pending"] * 3 + ["firing"] * 6
    )
