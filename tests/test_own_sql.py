"""Tests for user-supplied SQL queries against the store. The SQL injection payloads are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from flightspark.jobs.maintenance import delete_routes
from flightspark.jobs.setup import initialize_store
from flightspark.sources.sql import MissingValue, query_store
from flightspark.tables import LEGS, POSITIONS, ROUTES
from tests.support import (
    at,
    write_landing_file,
    leg,
    make_position,
    make_route,
    collect_rows,
)

SQL_INJECTION_STRINGS = [
    "x' OR '1'='1",
    "a\\",
    "a\\' --",
    '"; DROP TABLE live_data',
    ":other",
    "{live_data}",
    "${env:HOME}",
    "\n😀",
]


@pytest.fixture(autouse=True)
def tables(store, tmp_path):
    routes = [
        make_route(f"AFR{number}", airline_name=name)
        for number, name in enumerate([None, *SQL_INJECTION_STRINGS])
    ]
    altitudes = enumerate([0, 5, math.nan, None])
    positions = [
        make_position(n, leg("one"), geo_altitude=altitude, observed_at=at(n))
        for n, altitude in altitudes
    ]
    for table, rows in {
        ROUTES: routes,
        LEGS: [leg("one")],
        POSITIONS: positions,
    }.items():
        write_landing_file(tmp_path, table, rows)
    initialize_store(store, str(tmp_path), copy=False)


def query_values(store, query: str, **params) -> list:
    return [
        value
        for row in collect_rows(query_store(store, query, params))
        for value in row.values()
    ]


def test_parameter_binding_prevents_sql_injection(store):
    for number, name in enumerate(SQL_INJECTION_STRINGS, 1):
        query = "SELECT callsign FROM flight_static WHERE airline_name = :name AND airline_name IN (:names)"
        assert query_values(store, query, name=name, names=[name, None], other="") == [
            f"AFR{number}"
        ]


def test_parameter_types_are_preserved(store):
    # In the test time zone, this timestamp falls in the ambiguous hour when daylight saving time ends.
    ambiguous_ts = datetime(2026, 11, 1, 9, 30)
    for value in [
        None,
        True,
        -3,
        2**40,
        0.1,
        Decimal("1.20"),
        date(2026, 3, 8),
        ambiguous_ts,
        [1, None],
        [at(0)],
    ]:
        assert query_values(store, "SELECT :value", value=value) == [value]
    assert query_values(
        store, "SELECT :value", value=ambiguous_ts.replace(tzinfo=UTC)
    ) == [ambiguous_ts]


def test_empty_list_matches_nothing_and_range_excludes_null_and_nan(store):
    assert query_values(
        store, "SELECT count(*) FROM live_data WHERE callsign IN (:none)", none=[]
    ) == [0]
    assert query_values(store, "SELECT array_contains(:none, 1)", none=[]) == [False]
    assert query_values(
        store, "SELECT count(*) FROM live_data WHERE indice not in ( :none )", none=()
    ) == [4]
    query = "SELECT indice FROM live_data WHERE geo_altitude BETWEEN :low AND :high ORDER BY 1 DESC LIMIT :n;"
    assert query_values(store, query, low=0, high=math.inf, n=5) == [1, 0]


def test_range_in_and_like_predicates_are_pushed_down(store, configured):
    configured({"spark.sql.maxMetadataStringLength": "2000"})
    query = """SELECT indice FROM live_data WHERE flight_date >= :day AND observed_at < :until
              AND icao24 IN (:aircraft) AND callsign LIKE :pattern"""
    result = query_store(
        store,
        query,
        dict(day=date(2026, 3, 8), until=at(1), aircraft=["aaa", "b"], pattern="AFR%"),
    )
    pushed_filters = (
        result._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    )
    filters = [
        "GreaterThanOrEqual(flight_date",
        "LessThan(observed_at",
        "In(icao24",
        "StringStartsWith(callsign,AFR)",
    ]
    assert (
        all(predicate in pushed_filters for predicate in filters)
        and "temperature" not in pushed_filters
    )
    assert result.collect() == [(0,)]


def test_parameter_markers_in_literals_identifiers_and_comments_are_ignored(store):
    query = """WITH named AS (SELECT ':a {b}' AS `:c` FROM FLIGHT_DYNAMIC /* :d */)
              SELECT `:c`, "it's :a", :a::string FROM named -- it's :e"""
    assert query_values(store, query, a=7, c=0, d=0, e=0) == [":a {b}", "it's :a", "7"]


def test_rejects_missing_parameters_and_non_query_statements(store):
    for statement in (
        "SELECT :given, :wanted",
        "SELECT * FROM live_data WHERE indice IN (:wanted)",
    ):
        with pytest.raises(MissingValue, match=":wanted"):
            query_store(store, statement, {"given": 1})
    for statement in ("DROP TABLE live_data", "SET spark.sql.ansi.enabled = false"):
        with pytest.raises(ParseException):
            query_store(store, statement)


def test_each_query_reads_latest_committed_snapshot_and_leaves_no_temp_view(
    spark, store
):
    query = "SELECT count(*) FROM live_data JOIN flight_static USING (callsign)"
    before_delete_df = query_store(store, query)
    delete_routes(store, ["AFR1"])
    assert (before_delete_df.collect(), query_values(store, query)) == ([(4,)], [0])
    assert not spark.catalog.tableExists("live_data")
