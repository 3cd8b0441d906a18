"""Edge case tests for reports, dashboard panels and scoring call logs, with hand-computed expected results."""

import math
from datetime import date

import pytest

from flightspark.plans import loading, model, monitoring, reports, serving, streams
from flightspark.tables import (
    AIRPORT_RECORDS,
    COUNTRY_RECORDS,
    LEGS,
    METRIC_SAMPLES,
    MODEL_RUNS,
    PENDING_LOADS,
    POSITIONS,
    ROUTES,
    SCORING_CALLS,
)
from tests.samples import assign_sample_ids, make_series
from tests.support import (
    at,
    index_by_key,
    write_landing_file,
    leg,
    make_position,
    make_route,
    values,
)

# Fictional country names and codes used as test data.
COUNTRIES = {
    "Northland": "ZZ",
    "Lowland": "ZZ",
    "Lánd": "YY",
    "Highland": "",
    "Inland": "XXX",
}


def records(*lines: str) -> list[dict]:
    return [
        dict(record_no=record_no, record_text=line)
        for record_no, line in enumerate(["header", *lines])
    ]


@pytest.fixture(scope="module")
def flights(tmp_path_factory) -> str:
    """Write five arrived legs delayed by -60, 15, 16, 300 and 301 minutes, and a flight seen on three consecutive days."""
    data_dir = tmp_path_factory.mktemp("flights")
    arrivals = ["02:00", "03:15", "03:16", "08:00", "08:01"]
    arrived_legs = [
        leg(time, icao24=time, status="arrived", arrival_actual=f"{time}:00")
        for time in arrivals
    ]
    split_legs = [
        leg(f"day {day}", flight_date=date(2026, 3, day), status="unknown")
        for day in (1, 2, 3)
    ]
    positions = [
        make_position(
            1,
            arrived_legs[1],
            observed_at=at(7),
            longitude=3,
            global_condition="Fog",
            wind_speed=math.nan,
        ),
        make_position(2, arrived_legs[1], longitude=1, global_condition="Sun"),
        make_position(3, arrived_legs[1], longitude=2),
        make_position(
            4, arrived_legs[1], observed_at=at(9), latitude=None, icao24="other"
        ),
        make_position(5, arrived_legs[2], global_condition="Sun"),
        make_position(6, arrived_legs[2], global_condition="Fog", wind_speed=8),
        *(
            make_position(7 + n, split_legs[n], observed_at=at(minute))
            for n, minute in enumerate([0, 90, 180.5])
        ),
    ]
    loads = [
        dict(load_id=1, observed_at=at(0), scraped=True, static_row=make_route("AFR1")),
        dict(
            load_id=2,
            observed_at=at(10.5),
            scraped=False,
            live_row=make_position(0, leg("key", callsign="AFR1 ")),
        ),
    ]
    tables = {
        ROUTES: [make_route("AFR1"), make_route("AFR2")],
        LEGS: arrived_legs + split_legs,
        POSITIONS: positions,
        PENDING_LOADS: loads * 2,
        AIRPORT_RECORDS: records(
            "bbb;Other Field;1;2;YY;EU", "BBB;Bay Field;1;2;ZZ;EU"
        ),
        COUNTRY_RECORDS: records(
            *(f"ISO;{name};;;{code}" + ";" * 47 for name, code in COUNTRIES.items())
        ),
    }
    for table, rows in tables.items():
        write_landing_file(data_dir, table, rows)
    return str(data_dir)


def test_punctuality_uses_inclusive_bounds_and_interpolated_median(spark, flights):
    result = reports.route_punctuality(spark, flights)
    assert values(result, "flights", "mean_delay", "median_delay", "on_time_share") == [
        (4, 67.75, 15.5, 0.5)
    ]


def test_duplicate_country_codes_do_not_fan_out_arrivals(spark, flights):
    board_df = reports.airport_delay_board(spark, flights)
    assert board_df.collect() == [
        ("BBB", date(2026, 3, 15), "Bay Field", "Lowland", 4, 2, 67.75)
    ]


def test_country_search_is_case_insensitive_and_accent_sensitive(spark, flights):
    matches_df = serving.search_countries(
        spark, flights, country_code="__", country_name="LAND"
    )
    assert values(matches_df, "country_name", "country_code") == [
        ("Lowland", "ZZ"),
        ("Northland", "ZZ"),
    ]


def test_seed_subset_selects_latest_legs_and_breaks_ties_by_smallest_key(
    spark, tmp_path
):
    legs = [
        leg("a", callsign="AFR2", last_update=None),
        *map(leg, "bcdef"),
        leg("z", last_update=at(1)),
    ]
    write_landing_file(tmp_path, ROUTES, [make_route("AFR1"), make_route("AFR2")])
    write_landing_file(tmp_path, LEGS, legs)
    write_landing_file(
        tmp_path, POSITIONS, [make_position(i, legs[i]) for i in (0, 4, 5)]
    )
    assert values(
        loading.extract_seed_subset(spark, str(tmp_path)), "table_name", "row_key"
    ) == [
        *(("flight_dynamic", key) for key in "bcdez"),
        ("flight_static", "AFR1"),
        ("live_data", "4"),
    ]


def test_track_points_are_sorted_and_deduplicated_by_timestamp(spark, flights):
    tracks = index_by_key(reports.leg_tracks(spark, flights), "unique_key")
    assert [
        (tracks[key]["longitudes"], tracks[key]["max_gap_minutes"])
        for key in ("03:15", "03:16", "08:00")
    ] == [
        ([1, 3], 7),
        ([1], None),
        ([], None),
    ]


def test_delay_by_weather_uses_latest_reported_condition(spark, flights):
    assert reports.delay_by_weather(spark, flights).collect() == [
        ("Fog", 2, 15.5, 0.5, 8)
    ]


def test_legs_exactly_90_minutes_apart_are_one_flight(spark, flights):
    assert values(
        reports.midnight_split_legs(spark, flights), "first_key", "gap_minutes"
    ) == [("day 1", 90)]


def test_coverage_counts_untracked_legs_and_mismatched_positions(spark, flights):
    result = reports.leg_coverage_report(spark, flights)
    assert values(
        result,
        "leg_class",
        "legs",
        "positions",
        "mismatched_positions",
        "untracked_legs",
    ) == [
        ("done", 5, 6, 1, 3),
        *[("other", 1, 1, 0, 0)] * 3,
    ]


def test_callsigns_are_compared_exactly(spark, flights):
    assert values(
        reports.callsign_difference(spark, flights), "scope", "callsign", "side"
    ) == [
        ("pending", "AFR1", "routes_only"),
        ("pending", "AFR1 ", "positions_only"),
        ("store", "AFR2", "routes_only"),
    ]


def test_load_expires_from_sliding_window_after_exactly_ten_minutes(spark, flights):
    windows = values(
        streams.stream_load_windows(spark, flights),
        "window_end",
        "static_rows",
        "live_rows",
        "stalled",
    )
    assert windows == [
        (at(end), int(end < 10), int(end > 10), end == 10) for end in range(0, 21, 2)
    ]


@pytest.fixture(scope="module")
def calls(tmp_path_factory) -> str:
    """Write model versions released at minutes 1 and 2, with scoring calls before, between and after them."""
    data_dir = tmp_path_factory.mktemp("calls")
    predictions_by_minute = {
        0: [15, 15.5],
        1: [],
        6: [-15, math.nan],
        6.5: [241],
        7: None,
    }
    write_landing_file(
        data_dir,
        MODEL_RUNS,
        (
            dict(run_id=n, model_name="m", run_ts=at(n), r2=n / 10, latency_ms=1)
            for n in (1, 2)
        ),
    )
    rows = [
        dict(
            call_id=call_id,
            called_at=at(minute),
            server_name="s",
            model_name="m",
            predictions=predictions,
        )
        for call_id, (minute, predictions) in enumerate(predictions_by_minute.items())
    ]
    write_landing_file(data_dir, SCORING_CALLS, rows * 2)
    return str(data_dir)


def test_served_model_is_cached_for_exactly_five_minutes(spark, calls):
    assert values(
        model.resolve_served_model(spark, calls),
        "call_id",
        "version",
        "refreshed",
        "outdated",
    ) == [
        (0, None, False, False),
        (1, 1, True, False),
        (2, 1, False, True),
        (3, 2, True, False),
        (4, 2, False, False),
    ]
    counts = values(
        model.prediction_counts(spark, calls),
        "model_version",
        "calls",
        "predicted_rows",
    )
    assert counts == [("unknown", 1, 2), ("v1", 1, 2), ("v2", 1, 1)]


def test_prediction_histogram_upper_bounds_are_inclusive(spark, calls):
    buckets = dict(
        values(model.prediction_histogram(spark, calls), "le", "bucket_count")
    )
    assert buckets == {
        "-15": 1,
        "0": 1,
        "15": 2,
        "30": 3,
        "60": 3,
        "120": 3,
        "240": 3,
        "+Inf": 4,
    }


def test_production_score_changes_only_on_promotion(spark, tmp_path):
    scores = enumerate([math.nan, 0.9, 0.5])
    write_landing_file(
        tmp_path,
        MODEL_RUNS,
        (
            dict(run_id=n, model_name="m", run_ts=at(n), r2=r2, latency_ms=1)
            for n, r2 in scores
        ),
    )
    history_df = monitoring.model_score_history(spark, str(tmp_path)).filter(
        "metric = 'ml_model_r2_score'"
    )
    assert values(history_df, "status", "ts", "value") == [
        ("challenger", at(1), 0.9),
        ("challenger", at(2), 0.5),
        ("production", at(0), 0),
        ("production", at(1), 0.9),
        ("production", at(2), 0.9),
    ]


@pytest.fixture(scope="module")
def metrics(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("metrics")
    bucket_metric = "http_request_duration_seconds_bucket"
    all_series = [
        make_series(
            "etl_api_errors_run", {0: 0, 1: 0, 2: math.nan, 9: 1, 10: 1}, site="errors"
        ),
        make_series("etl_api_errors_run", {0: 7}, site="errors"),
        *(
            make_series(bucket_metric, {1: 1000, 2: 1000 + n}, le=le)
            for le, n in {"0.1": 90, "0.4": 100, "+Inf": 100}.items()
        ),
        make_series(
            bucket_metric, {1: 1000, 2: 1100}, le="9", handler="without an open bucket"
        ),
        *(
            make_series(
                "node_cpu_seconds_total", {1: 0, 2: idle}, mode="idle", cpu=str(idle)
            )
            for idle in (0, 30)
        ),
        *(
            make_series(f"node_memory_Mem{name}_bytes", {2: size})
            for name, size in {"Available": 1, "Total": 4}.items()
        ),
        *(
            make_series(f"pg_stat_database_blks_{name}", {2: 0}, datname="tracking")
            for name in ("hit", "read")
        ),
        *(
            make_series("container_memory_working_set_bytes", {2: 2**21}, name=name)
            for name in ("api", "api-docs")
        ),
        *(
            make_series("etl_loaded_rows_run", {1: 500, 2: 540}, table=table)
            for table in ("static", "dynamic")
        ),
        make_series("etl_loaded_rows_run", {1: 5, 2: 5}, table="live"),
        *(
            make_series(
                "http_requests_total", {1: 1000, 2: 1000 + n}, status=f"{code}xx"
            )
            for code, n in [(2, 90), (5, 30)]
        ),
        make_series("ml_model_r2_score", {0: 0.5, 1: 0.95}, status="production"),
        *(
            make_series(f"ml_model_{name}", {1: n}, status="production")
            for name, n in {"mae": 15, "mse": 900}.items()
        ),
        *(
            make_series(f"ml_model_{name}", {1: n}, status="challenger")
            for name, n in {"r2_score": 0.8, "mse": -1}.items()
        ),
    ]
    write_landing_file(data_dir, METRIC_SAMPLES, assign_sample_ids(sum(all_series, [])))
    return str(data_dir)


def values_at_minute_two(df, *columns) -> list[tuple]:
    return [row[1:] for row in values(df, "step_ts", *columns) if row[0] == at(2)]


def test_summary_resampling_and_state_timeline_for_single_series(spark, metrics):
    def query_error_series(query, *columns):
        return values(query(spark, metrics).filter("series = 'site=errors'"), *columns)

    assert query_error_series(
        monitoring.series_summary, "samples", "max_value", "mean_value", "latest_value"
    ) == [(4, 1, 0.5, 1)]
    assert query_error_series(
        monitoring.metric_or_default, "step_ts", "value", "defaulted"
    ) == [
        (at(minute), int(minute == 10), minute in (6, 8)) for minute in range(0, 11, 2)
    ]
    periods = query_error_series(
        monitoring.metric_state_timeline, "start_ts", "end_ts", "value", "samples"
    )
    assert periods == [(at(0), at(9), 0, 2), (at(9), at(10), 1, 2)]


def test_p95_latency_is_interpolated_and_requires_inf_bucket(spark, metrics):
    latency = values_at_minute_two(
        monitoring.api_latency_p95(spark, metrics), "histograms", "p95_ms", "band"
    )
    assert latency == [(1, pytest.approx(250), "yellow")]


def test_resource_usage_handles_warning_threshold_and_zero_denominator(spark, metrics):
    assert values_at_minute_two(
        monitoring.host_cpu_usage(spark, metrics), "cpu_percent", "band"
    ) == [(75, "yellow")]
    assert values_at_minute_two(
        monitoring.resource_ratios(spark, metrics), "panel", "ratio_percent", "band"
    ) == [
        ("cache_hit", None, None),
        ("memory", 75, "yellow"),
    ]
    assert values_at_minute_two(
        monitoring.container_usage(spark, metrics), "container", "memory_mb"
    ) == [("api", 2)]


def test_constant_row_count_yields_zero_throughput_and_null_efficiency(spark, metrics):
    throughput = values_at_minute_two(
        monitoring.ingest_throughput(spark, metrics), "target", "rows_per_minute"
    )
    assert throughput == [("dynamic", 1), ("live", 0), ("static", 1)]
    assert values_at_minute_two(
        monitoring.scrape_efficiency(spark, metrics), "static_increase", "ratio"
    ) == [(60, None)]


def test_request_rate_is_summed_across_statuses(spark, metrics):
    rates = values_at_minute_two(
        monitoring.api_request_rate(spark, metrics),
        "requests_per_second",
        "error_share",
    )
    assert rates == [pytest.approx((0.6, 0.25))]


def test_scorecard_handles_warning_thresholds_and_negative_mse(spark, metrics):
    scorecard_df = monitoring.model_scorecard(spark, metrics)
    assert values(
        scorecard_df, "status", "r2", "rmse", "r2_band", "mae_band", "rmse_band"
    ) == [
        ("challenger", 0.8, None, "yellow", None, None),
        ("production", 0.95, 30, "green", "yellow", "red"),
    ]
