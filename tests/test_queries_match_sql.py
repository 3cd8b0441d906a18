"""Tests that every query expressible in SQL matches its reference SQL."""

import pytest

from flightspark.plans import (
    ingest_sql,
    loading_sql,
    model_sql,
    monitoring_sql,
    reports_sql,
    serving_sql,
    streams_sql,
)
from flightspark.plans.catalog import QUERIES
from tests.support import assert_same_rows, connect

REFERENCE_SQL = {
    **{
        name: getattr(module, name.upper())
        for module in (
            ingest_sql,
            loading_sql,
            serving_sql,
            reports_sql,
            model_sql,
            monitoring_sql,
        )
        for name in QUERIES
        if hasattr(module, name.upper())
    },
    "stream_leg_state": streams_sql.LEG_CHANGES,
    "stream_load_windows": streams_sql.LOAD_WINDOWS,
    "stream_alert_changes": streams_sql.ALERT_CHANGES,
    "stream_weather_join": streams_sql.WEATHER_PAIRS,
    "stream_last_position": streams_sql.LAST_POSITIONS,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, data, name):
    expected = connect(data).sql(REFERENCE_SQL[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data), expected)
