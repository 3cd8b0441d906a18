"""End-to-end CLI tests, from initializing a store to querying it."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from flightspark.cli import main
from flightspark.plans.catalog import QUERIES
from flightspark.tables import (
    LEGS,
    PAGES,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_RESPONSES,
)
from tests.landings import make_snapshot
from tests.support import (
    index_by_key,
    write_landing_file,
    leg,
    make_position,
    make_route,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def root(run, tmp_path):
    legs = [leg("first"), leg("second", callsign="AFR2")]
    for table, rows in {
        ROUTES: [make_route("AFR1"), make_route("AFR2")],
        LEGS: legs,
        POSITIONS: [make_position(1, legs[0])],
    }.items():
        write_landing_file(tmp_path, table, rows)
    assert "live_data" in run(
        "init", "--data", tmp_path, "--store", tmp_path / "store", "--in-place"
    )
    return tmp_path / "store"


def test_queries_reflect_job_writes(spark, run, root, tmp_path):
    run("delete-routes", "AFR2", "--store", root)
    run(
        "query",
        "dynamic_flights",
        "--data",
        root,
        "--set",
        "as_of=2026-03-15T03:30+01:00",
        "--set",
        "limit=5",
        "--out",
        tmp_path / "flights",
    )
    assert list(
        index_by_key(spark.read.parquet(str(tmp_path / "flights")), "unique_key")
    ) == ["first"]

    document = json.loads(
        run("flight", "AFR1", "--store", root, "--as-of", "2026-03-15T02:30")
    )
    assert document["live_data"][0]["indice"] == 1

    (tmp_path / "airports.csv").write_text(
        "code;name;latitude;longitude;country;zone\nAAA;Test Field;1;2;XX;Z\n"
    )
    run("load-geography", "--store", root, "--airports", tmp_path / "airports.csv")
    assert "Test Field" in run(
        "query",
        "search_airports",
        "--data",
        root,
        "--set",
        "airport_name=field",
        "--set",
        "country_code=",
    )


def test_custom_sql_accepts_string_and_json_parameters(run, root):
    query = "SELECT :greeting || unique_key FROM flight_dynamic WHERE callsign IN (:callsigns) AND flight_date > :day"
    value_args = [
        "--value",
        "greeting=it's ",
        "--value",
        'callsigns=["AFR2"]',
        "--value",
        "day=2026-03-01",
    ]
    output = run("sql", query, "--store", root, *value_args)
    assert "it's second" in output and "first" not in output


def test_custom_model_is_registered_served_and_verified(run, root, tmp_path):
    PipelineModel(
        [SQLTransformer(statement="SELECT *, 12.5 AS prediction FROM __THIS__")]
    ).save(str(tmp_path / "own"))
    assert "false" in run("register", tmp_path / "own", "--store", root, "--standby")
    assert "true" in run("promote", 1, "--store", root)
    assert "12.5" in run("predict", "--store", root, "--as-of", "2026-03-15T02:30")
    assert "|v1" in run("verify", "--store", root, "--as-of", "2026-03-15T02:30")


def test_supervised_ingest_runs_in_batch_and_streaming_modes(run, root, tmp_path):
    for table, rows in {
        SNAPSHOTS: [make_snapshot(2, status="500")],
        PAGES: [],
        WEATHER_RESPONSES: [],
    }.items():
        write_landing_file(tmp_path, table, rows)
    options = ["--store", root, "--data", tmp_path, "--retries", 2, "--retry-delay", 0]
    run("stream", "supervised-ingest", *options)
    assert run("supervise", *options).count("source_error") == 3
    assert "outcome" in run("replay", "--store", root)


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["flight", "AFR9"], "not found"),
        (["predict"], "train one first"),
        (["promote", 3], "no saved version 3"),
        (["sql", "SELECT :colour"], "no value was given for :colour"),
    ],
)
def test_expected_failures_exit_with_error_message(run, root, capsys, words, message):
    with pytest.raises(SystemExit) as exc_info:
        run(*words, "--store", root)
    assert exc_info.value.code == 1 and message in capsys.readouterr().err


def test_every_query_is_listed_and_rejects_unknown_parameters(run, capsys):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    for name in QUERIES:
        with pytest.raises(SystemExit):
            run("query", name, "--data", "unread", "--set", "colour=red")
        assert "no parameter 'colour'" in capsys.readouterr().err
