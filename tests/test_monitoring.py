"""Tests for metric series, rates and alerts, using hand-computed cases and flapping series."""

from datetime import timedelta

import pytest

from flightspark.jobs.ingest import DETAILED_RUN_LOG
from flightspark.monitoring import gauges, panels
from flightspark.monitoring.alerts import AlertRule, evaluate_alerts, rules_from_json
from flightspark.monitoring.rates import compute_increases, compute_instant_rates
from flightspark.monitoring.series import get_latest_values, select_series
from flightspark.plans import monitoring, monitoring_sql
from flightspark.tables import METRIC_SAMPLES
from tests.samples import assign_sample_ids, generate_flapping_samples, make_series
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    connect,
    make_df,
    write_landing_file,
    collect_rows,
)


def make_samples_df(spark, *all_series):
    return make_df(
        spark,
        METRIC_SAMPLES,
        assign_sample_ids([sample for series in all_series for sample in series]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "metric_latest",
        "metric_increase_rate",
        "metric_or_default",
        "metric_state_timeline",
        "api_latency_p95",
        "ingest_throughput",
        "evaluate_alerts",
    ],
)
def test_flapping_series_match_sql(spark, tmp_path, name):
    write_landing_file(tmp_path, METRIC_SAMPLES, generate_flapping_samples())
    expected = (
        connect(tmp_path).sql(getattr(monitoring_sql, name.upper())).to_arrow_table()
    )
    assert_same_rows(getattr(monitoring, name)(spark, str(tmp_path)), expected)


def test_sample_becomes_stale_at_five_minutes(spark):
    samples = make_samples_df(
        spark, make_series("up", {1: 1.0, 10: 2.0}, b="2", a1="3", a="1", empty="")
    )
    latest = index_by_key(get_latest_values(select_series(samples)), "step_ts")
    assert {step: row["value"] for step, row in latest.items()} == {
        at(2): 1,
        at(4): 1,
        at(10): 2,
        at(12): 2,
        at(14): 2,
    }
    assert latest[at(2)]["series"] == "a=1,a1=3,b=2"


def test_selects_series_by_metric_name_label_value_and_anchored_regex(spark):
    samples = make_samples_df(
        spark,
        *(
            make_series(metric, {0: 1.0}, name=name)
            for metric in ("up", "down")
            for name in ("api", "api-docs", None)
        ),
    )

    def get_selected_series(*args, **kwargs):
        return sorted(
            row["series"]
            for row in collect_rows(select_series(samples, *args, **kwargs))
        )

    assert get_selected_series("up", matching={"name": "api|redis"}) == ["name=api"]
    assert get_selected_series(["up", "down"], equal={"name": ""}) == ["", ""]


def test_increase_handles_counter_reset_and_clamps_extrapolation_at_zero(spark):
    samples = make_samples_df(
        spark,
        make_series("resets", {6: 100.0, 7: 110.0, 8: 5.0, 9: 15.0}),
        make_series("young", {8: 1.0, 9: 11.0, 10: 21.0}),
    )
    rows = index_by_key(compute_increases(select_series(samples)), "metric", "step_ts")
    assert rows["resets", at(10)]["increase"] == pytest.approx(25 * 5 / 3)
    assert rows["resets", at(12)]["increase"] == pytest.approx(10 * (1 + 0.5 + 0.5))
    assert rows["young", at(10)]["increase"] == pytest.approx(21)
    assert ("young", at(8)) not in rows
    assert index_by_key(
        compute_instant_rates(select_series(samples, "resets")), "step_ts"
    )[at(8)]["rate"] == pytest.approx(5 / 60)


def test_linear_counter_has_constant_rate_with_custom_window_and_step(spark):
    samples = make_samples_df(
        spark,
        make_series("steady", {minute: 6000.0 + 120 * minute for minute in range(300)}),
    )
    rows = collect_rows(
        compute_increases(
            select_series(samples), timedelta(minutes=11), timedelta(minutes=7)
        )
    )
    full_windows = [row for row in rows if at(11) <= row["step_ts"] < at(298)]
    assert len(full_windows) == 41
    assert all(
        row["samples"] == 11 and row["rate"] == pytest.approx(2) for row in full_windows
    )


def test_configured_alert_rule_state_transitions(spark):
    rules = rules_from_json(
        '[{"name": "hot", "metric": "heat", "comparison": "above", "threshold": 5, "hold": 120, "keep_firing": 240}]'
    )
    heat_by_minute = dict(zip(range(0, 22, 2), [9, 0, 9, 9, 0, 0, 9, 0, 0, 0, 9])) | {
        30: 9
    }
    states = collect_rows(
        evaluate_alerts(
            make_samples_df(spark, make_series("heat", heat_by_minute)), rules
        ).orderBy("step_ts")
    )
    assert [row["state"] for row in states] == (
        "pending normal pending firing recovering recovering firing recovering recovering normal "
        "pending firing firing no_data no_data pending"
    ).split()
    with pytest.raises(ValueError):
        AlertRule("odd", "heat", "near", 5)


@pytest.mark.parametrize("window", [timedelta(minutes=5), timedelta(hours=3)])
def test_outlier_only_affects_windows_containing_it(spark, window):
    baseline = {minute: 100 + 0.7 * minute for minute in range(500)}
    samples = make_samples_df(
        spark,
        make_series("calm", baseline),
        make_series("spiked", {**baseline, 101: 1e18}),
    )
    rows = index_by_key(
        compute_increases(select_series(samples), window), "metric", "step_ts"
    )
    unaffected_steps = [
        step
        for metric, step in rows
        if metric == "calm" and not at(101) <= step < at(101) + window
    ]
    assert len(unaffected_steps) > 200 and rows["spiked", at(400)][
        "rate"
    ] == pytest.approx(0.7 / 60)
    assert [rows["spiked", step]["increase"] for step in unaffected_steps] == [
        rows["calm", step]["increase"] for step in unaffected_steps
    ]


def test_panels_use_gauges_from_ingest_log(spark):
    successful_run = dict(
        observed_at=at(0),
        source_error=False,
        extracted=4,
        scrape_count=1,
        direct_count=3,
    )
    failed_run = dict(
        observed_at=at(2),
        source_error=True,
        extracted=0,
        scrape_count=0,
        direct_count=0,
    )
    samples = gauges.ingest_gauges(
        make_df(spark, DETAILED_RUN_LOG, [successful_run, failed_run]), site="north"
    )

    shares = index_by_key(panels.triage_share(samples), "site", "step_ts", "path")
    assert [
        shares["north", at(minute), "direct"]["share_percent"] for minute in (0, 2)
    ] == [75, 75]
    errors = index_by_key(panels.aggregate_gauge(samples, gauges.API_ERRORS), "step_ts")
    assert [errors[at(minute)]["value"] for minute in (0, 2)] == [0, 1]


def test_panels_for_database_size_and_training_runs(spark):
    samples = make_samples_df(
        spark,
        make_series("pg_database_size_bytes", {0: 5000.0 * 2**20}, datname="tracking"),
        make_series(
            "pg_database_size_bytes",
            {0: 10_000.0 * 2**20},
            datname="tracking",
            role="standby",
        ),
        make_series("pg_database_size_bytes", {0: 1.0}, datname="Tracking"),
        make_series("airflow_dagrun_duration_success_model_sum", {0: 260.0}),
        make_series("airflow_dagrun_duration_success_model_count", {-600: 1.0, 0: 2.0}),
        make_series(
            "airflow_dagrun_duration_failed_model_count", {0: 3.0}, site="unlucky"
        ),
    )
    sizes = [
        row
        for row in collect_rows(panels.database_size(samples))
        if row["step_ts"] == at(0)
    ]
    assert sorted((row["size_mb"], row["band"]) for row in sizes) == [
        (5000, "yellow"),
        (10_000, "red"),
    ]
    runs = index_by_key(panels.training_run_stats(samples), "site", "step_ts")
    assert list(runs["", at(0)].values())[2:] == [130, "red", pytest.approx(1.5), None]
    assert list(runs["unlucky", at(0)].values())[2:] == [None] * 4


def test_capacity_merges_collectors_and_prefers_first_on_duplicates(spark):
    starving_tasks_metric = "airflow_pool_starving_tasks_selenium_pool"
    primary_df = make_samples_df(
        spark,
        make_series(starving_tasks_metric, {0: 4.0}),
        make_series(starving_tasks_metric, {0: 6.0}, worker="b"),
    )
    secondary_df = make_samples_df(
        spark,
        make_series(starving_tasks_metric, {0: 99.0}),
        *(make_series("node_load1", {0: n}, node=str(n)) for n in (1, 3)),
    )
    row = index_by_key(panels.platform_capacity([primary_df, secondary_df]), "step_ts")[
        at(4)
    ]
    assert (
        row["starving_tasks"],
        row["starving_band"],
        row["host_load"],
        row["connections"],
    ) == (10, "yellow", 3, None)
