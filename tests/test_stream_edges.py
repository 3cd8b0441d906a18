"""Tests for time boundaries in streaming queries, with hand-computed expected results."""

import json

from flightspark.plans import streams
from flightspark.tables import (
    METRIC_SAMPLES,
    PENDING_LOADS,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_state_vector
from tests.samples import assign_sample_ids, make_series
from tests.support import at, write_landing_file, leg, values


def test_leg_refreshes_only_after_10_minutes_and_times_out_only_after_90(
    spark, tmp_path
):
    legs_by_minute = {
        0: leg("one"),
        10: leg("one", departure_actual="01:01:00"),
        10.5: leg("one", departure_actual="01:05:00"),
        100.5: leg("one", departure_actual="01:10:00"),
        191: leg("two"),
    }
    loads = [
        dict(load_id=i, observed_at=at(minute), scraped=True, dynamic_row=row)
        for i, (minute, row) in enumerate(legs_by_minute.items())
    ]
    write_landing_file(tmp_path, PENDING_LOADS, loads * 2)
    changes_df = streams.stream_leg_state(spark, str(tmp_path))
    assert values(
        changes_df, "load_id", "change_kind", "unique_key", "status", "departure_actual"
    ) == [
        (0, "opened", "one", "en route", None),
        (2, "refreshed", "one", "en route", "01:05:00"),
        (3, "refreshed", "one", "en route", "01:05:00"),
        (4, "closed", "one", "arrived", "01:05:00"),
        (4, "opened", "two", "en route", None),
    ]


def test_alert_fires_on_fourth_breach_and_clears_at_threshold(spark, tmp_path):
    starving_tasks = {0: 21, 2: 21, 4: 21, 6: 21, 8: 20, 10: 20}
    write_landing_file(
        tmp_path,
        METRIC_SAMPLES,
        assign_sample_ids(
            make_series("airflow_pool_starving_tasks_selenium_pool", starving_tasks)
        ),
    )
    changes_df = streams.stream_alert_changes(spark, str(tmp_path)).filter(
        "rule_name = 'pool_starving'"
    )
    assert values(changes_df, "step_ts", "previous_state", "state", "value") == [
        (at(0), "normal", "pending", 21),
        (at(6), "pending", "firing", 21),
        (at(8), "firing", "recovering", 20),
        (at(10), "recovering", "normal", 20),
    ]


def test_weather_join_uses_inclusive_two_minute_window(spark, tmp_path):
    snapshot = dict(
        observed_at=at(0),
        status_code="200",
        body=json.dumps({"states": [make_state_vector("abc", "AFR1")]}),
    )
    join_keys = dict(snapshot_id=1, latitude=2.5, longitude=1.5)
    fetch_times = [at(0, microseconds=-1), at(0), at(2), at(2, microseconds=1)]
    write_landing_file(
        tmp_path, SNAPSHOTS, [dict(snapshot, snapshot_id=i) for i in (1, 2)]
    )
    write_landing_file(
        tmp_path,
        WEATHER_RESPONSES,
        [
            dict(join_keys, response_id=n, fetched_at=ts)
            for n, ts in enumerate(fetch_times)
        ],
    )
    joined_df = streams.stream_weather_join(spark, str(tmp_path))
    assert values(joined_df, "snapshot_id", "response_id") == [
        (1, 1),
        (1, 2),
        (2, None),
    ]
