"""Command-line interface: `python -m flightspark <command>`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import Any, get_args, get_type_hints

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flightspark.functions.times import DAY, as_utc
from flightspark.jobs import (
    alerting,
    flight_list,
    ingest,
    load,
    maintenance,
    recovery,
    scoring,
    setup,
    supervision,
    training,
    verification,
)
from flightspark.jobs.retries import Retries
from flightspark.model.pipelines import UnsuitableModel
from flightspark.model.registry import VERSIONS, ModelUnavailable, Registry
from flightspark.monitoring.alerts import RULES, rules_from_json
from flightspark.operators.documents import CallsignNotFound, build_flight_records
from flightspark.operators.rows import union_by_name
from flightspark.plans.catalog import QUERIES
from flightspark.session import build_session
from flightspark.sources import exports, geography
from flightspark.sources.feed import DEFAULT_PREFIX
from flightspark.sources.files import (
    read_landing_since,
    read_stream,
    read_table,
    ensure_parallelism,
)
from flightspark.sources.sql import MissingValue, query_store
from flightspark.sources.store import Store
from flightspark.streaming.alerts import start_alerts
from flightspark.streaming.batches import POLL_PERIOD
from flightspark.streaming.ingest import start_ingest, start_supervised_ingest
from flightspark.streaming.last_position import start_live_map
from flightspark.streaming.leg_state import LEG_CHANGES, OBSERVATIONS, start_leg_state
from flightspark.streaming.load_windows import start_load_windows
from flightspark.streaming.scoring import PREDICTIONS, start_scoring
from flightspark.streaming.supervisor import supervise
from flightspark.streaming.tracking import start_tracking
from flightspark.streaming.weather_pairs import (
    SEEN_WEATHER_RESPONSES,
    SEEN_SIGHTINGS,
    WEATHER_PAIRS,
    start_weather_pairs,
)
from flightspark.tables import (
    LEGS,
    METRIC_SAMPLES,
    PENDING_LOADS,
    POSITIONS,
    SNAPSHOTS,
    STORED_TABLES,
    TRACKING_TABLES,
    WEATHER_RESPONSES,
    SchemaMismatch,
)

Arguments = argparse.Namespace

STREAMS = "ingest supervised-ingest leg-state load-windows weather-pairs live-map alerts scoring tracking".split()
# Date-partitioned tables that jobs append to, with their full schemas.
APPENDED_TABLES = {
    table.name: table
    for table in (
        *(
            load.TRACED_POSITIONS,
            load.QUARANTINE,
            load.APPLIED_LOADS,
            load.APPLIED_LEG_LOADS,
            ingest.APPLIED_SNAPSHOTS,
        ),
        *(
            supervision.ATTEMPT_LOG,
            supervision.SCRAPE_LISTS,
            supervision.TIMED_OUT_LEGS,
            recovery.REPLAY_LOG,
        ),
        *(
            PREDICTIONS,
            OBSERVATIONS,
            LEG_CHANGES,
            SEEN_SIGHTINGS,
            SEEN_WEATHER_RESPONSES,
            WEATHER_PAIRS,
        ),
    )
}


def _instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _day_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a number of days")
    return int(text)


def _named_value(assignment: str) -> tuple[str, Any]:
    name, _, text = assignment.partition("=")
    try:
        return name, json.loads(text)
    except json.JSONDecodeError:
        return name, text


# Parsers for `--set NAME=VALUE`, keyed by parameter type. Values of any other type remain strings.
SETTING_PARSERS: dict[type, Callable[[str], Any]] = {
    datetime: _instant,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    int: int,
    bool: lambda text: text.lower() == "true",
}

OPTIONS: dict[str, dict[str, Any]] = {
    "--data": dict(
        required=True, help="folder with one <table>.parquet per input table"
    ),
    "--store": dict(required=True, help="folder of the store"),
    "--registry": dict(help="folder of the model registry (default: <store>/registry)"),
    "--as-of": dict(
        type=_instant,
        help="ISO instant at which legs are judged, UTC if it has no zone (default: now)",
    ),
    "--prefix": dict(
        nargs="*",
        default=[DEFAULT_PREFIX],
        help="callsign prefixes to keep; give none to keep all",
    ),
    "--rules": dict(
        type=lambda path: rules_from_json(Path(path).read_text()),
        default=RULES,
        help="alert rules as JSON",
    ),
    "--in-place": dict(
        action="store_true",
        help="read the tables where they lie instead of copying them",
    ),
    "--airports": dict(help="the airport file"),
    "--countries": dict(help="the country file"),
    "--follow": dict(
        action="store_true",
        help="run every two minutes instead of stopping after the backlog",
    ),
    "--files-per-batch": dict(
        type=int, help="take at most this many landed files at a time"
    ),
    "--lookback": dict(
        type=_day_count,
        metavar="DAYS",
        help="seek polls only from so many days before the newest applied one",
    ),
    "--retries": dict(
        type=int,
        default=Retries.count,
        help="how often a failed attempt is repeated (default: 1)",
    ),
    "--retry-delay": dict(
        type=SETTING_PARSERS[timedelta],
        default=Retries.delay,
        help="seconds to wait (default: 30)",
    ),
    "--drill": dict(
        action="store_true",
        help="interrupt the first answered poll once, to rehearse the recovery",
    ),
    "--r2": dict(type=float, help="the score that a trained challenger has to beat"),
    "--standby": dict(
        action="store_true", help="save the version without putting it into production"
    ),
    "--value": dict(
        type=_named_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="JSON or plain text for :NAME",
    ),
    "--cutoff": dict(
        type=_instant,
        nargs="+",
        help="train once per cutoff, on the legs last updated by then",
    ),
    "--force": dict(
        action="store_true", help="promote the new model whatever its scores"
    ),
    "--clear-positions": dict(
        action="store_true", help="also empty the position table"
    ),
    "--table": dict(choices=APPENDED_TABLES, default=POSITIONS.name),
    "--format": dict(choices=["csv", "json"], default="csv"),
    "--set": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    ),
    "--out": dict(
        help="write the result as Parquet to this new folder instead of showing its first rows"
    ),
    "query": dict(
        choices=QUERIES, metavar="query", help="one of the names that `queries` lists"
    ),
    "job": dict(choices=STREAMS),
    "table": dict(choices=STORED_TABLES),
    "dumps": dict(
        help="folder with a <table>.csv, or a folder <table> of CSV files, per tracking table"
    ),
    "destination": dict(help="folder for the exports"),
    "text": dict(help="a query over the stored tables, with :NAME for each value"),
    "pipeline": dict(
        help="folder of a saved MLlib PipelineModel that adds `prediction` to the eight features"
    ),
    "version": dict(type=int),
    "callsign": dict(),
    "callsigns": dict(nargs="+"),
    "days": dict(type=date.fromisoformat, nargs="+"),
}


def init(store: Store, arguments: Arguments) -> DataFrame:
    """Create any missing tracking tables from a data directory."""
    setup.initialize_store(store, arguments.data, copy=not arguments.in_place)
    return setup.describe_store(store)


def import_dumps(store: Store, arguments: Arguments) -> DataFrame:
    """Create any missing tracking tables from CSV database dumps."""
    setup.import_dumps(store, arguments.dumps)
    return setup.describe_store(store)


def load_geography(store: Store, arguments: Arguments) -> None:
    """Load the airport and country files."""
    if arguments.airports:
        setup.load_airports(
            store,
            geography.read_delimited(
                store.spark, arguments.airports, geography.AIRPORT_CSV_COLUMNS
            ),
        )
    if arguments.countries:
        setup.load_countries(
            store,
            geography.read_delimited(
                store.spark, arguments.countries, geography.COUNTRY_CSV_COLUMNS
            ),
        )


def run_ingest(store: Store, arguments: Arguments) -> DataFrame:
    """Ingest unprocessed poll snapshots from the landing directory."""
    since = ingest.get_lookback_start_date(store, arguments.lookback)
    snapshots = ensure_parallelism(
        read_landing_since(store.spark, arguments.data, SNAPSHOTS, since), "snapshot_id"
    )
    ingest.ingest_from_landing(store, snapshots, arguments.data, arguments.prefix)
    return store.read(ingest.RUN_LOG).orderBy(desc("observed_at"))


def supervise_ingest(store: Store, arguments: Arguments) -> DataFrame:
    """Run ingestion unattended: retry failed polls, skip unrecoverable ones, and log every attempt."""
    retry_policy = _get_retry_policy(arguments)
    since = ingest.get_lookback_start_date(store, arguments.lookback)
    supervision.supervise_ingest(
        store,
        arguments.data,
        retry_policy,
        arguments.prefix,
        drill=arguments.drill,
        since=since,
    )
    return supervision.build_attempt_report(store).orderBy(
        desc("observed_at"), desc("attempt")
    )


def run_load(store: Store, arguments: Arguments) -> DataFrame:
    """Validate and write the pending loads that have not been applied yet."""
    load.load_pending_rows(
        store, read_table(store.spark, arguments.data, PENDING_LOADS)
    )
    return store.read(load.LOAD_LOG).orderBy(desc("observed_at"), "target")


def replay(store: Store, _: Arguments) -> DataFrame:
    """Replay quarantined legs and positions whose parent route or leg now exists."""
    recovery.replay_quarantine(store)
    return store.read(recovery.REPLAY_LOG).groupBy("target", "outcome").count()


def stream(store: Store, arguments: Arguments) -> None:
    """Run a streaming job over incoming files in a data directory, restarting it if a batch fails."""

    def read_landing_stream(table, since: date | None = None) -> DataFrame:
        return read_stream(
            store.spark, arguments.data, table, arguments.files_per_batch, since
        )

    def read_snapshots() -> DataFrame:
        return read_landing_stream(
            SNAPSHOTS, ingest.get_lookback_start_date(store, arguments.lookback)
        )

    trigger_interval = POLL_PERIOD if arguments.follow else None
    read_legs = partial(read_table, store.spark, arguments.data, LEGS)
    model_cache = scoring.create_monitored_model_cache(
        store, _registry(store, arguments), arguments.job
    )
    retry_policy = _get_retry_policy(arguments)
    query_factories = {
        "ingest": lambda: start_ingest(
            store, read_snapshots(), arguments.data, arguments.prefix, trigger_interval
        ),
        "supervised-ingest": lambda: start_supervised_ingest(
            store,
            read_snapshots(),
            arguments.data,
            retry_policy,
            arguments.prefix,
            trigger_interval,
        ),
        "leg-state": lambda: start_leg_state(
            store, read_landing_stream(PENDING_LOADS), trigger_interval
        ),
        "load-windows": lambda: start_load_windows(
            store, read_landing_stream(PENDING_LOADS), trigger_interval
        ),
        "weather-pairs": lambda: start_weather_pairs(
            store,
            read_landing_stream(SNAPSHOTS),
            read_landing_stream(WEATHER_RESPONSES),
            arguments.prefix,
            trigger_interval,
        ),
        "live-map": lambda: start_live_map(
            store, read_landing_stream(POSITIONS), trigger_interval
        ),
        "alerts": lambda: start_alerts(
            store,
            read_landing_stream(METRIC_SAMPLES),
            arguments.rules,
            trigger_interval,
        ),
        "scoring": lambda: start_scoring(
            store,
            read_landing_stream(POSITIONS),
            read_legs,
            model_cache,
            arguments.as_of,
            trigger_interval,
        ),
        "tracking": lambda: start_tracking(
            store,
            read_snapshots(),
            arguments.data,
            model_cache,
            arguments.prefix,
            trigger_interval,
        ),
    }
    has_rolling_lookback = arguments.follow and arguments.lookback is not None
    supervise(
        store,
        arguments.job,
        query_factories[arguments.job],
        retry_policy,
        renew_after=DAY if has_rolling_lookback else None,
    )


def train(store: Store, arguments: Arguments) -> DataFrame:
    """Train the delay model and promote it if it beats the champion."""
    registry = _registry(store, arguments)
    if arguments.cutoff:
        training.retrain(store, registry, _resolve_as_of(arguments), arguments.cutoff)
    else:
        training.train(
            store, registry, _resolve_as_of(arguments), force=arguments.force
        )
    return registry.runs().drop("folder").orderBy(desc("run_id"))


def register(store: Store, arguments: Arguments) -> DataFrame:
    """Register a custom delay model as the next version and promote it to production."""
    registry = _registry(store, arguments)
    registry.register(
        PipelineModel.load(arguments.pipeline),
        r2=arguments.r2,
        promote=not arguments.standby,
    )
    return _list_model_versions(registry)


def promote(store: Store, arguments: Arguments) -> DataFrame:
    """Promote a registered delay model version to production, or roll back to an earlier one."""
    registry = _registry(store, arguments)
    registry.promote(arguments.version)
    return _list_model_versions(registry)


def predict(store: Store, arguments: Arguments) -> DataFrame:
    """Predict the arrival delay at every position of each active flight."""
    predictions = scoring.predict(
        store, _registry(store, arguments), _resolve_as_of(arguments)
    )
    return predictions.select(
        "indice", "unique_key", "predicted_delay", "model_version"
    )


def verify(store: Store, arguments: Arguments) -> DataFrame:
    """Evaluate stored predictions against the actual delays of landed flights."""
    predictions = union_by_name(
        _registry(store, arguments).recorded(scoring.CALL_LOG), store.read(PREDICTIONS)
    )
    verification.verify_predictions(store, predictions, _resolve_as_of(arguments))
    return verification.accuracy_by_version(store.read(verification.OUTCOMES))


def alerts(store: Store, arguments: Arguments) -> DataFrame:
    """Evaluate the alert rules over the metric samples in a data directory."""
    alerting.record_alert_history(
        store, read_table(store.spark, arguments.data, METRIC_SAMPLES), arguments.rules
    )
    return store.read(alerting.ALERT_HISTORY).orderBy(
        desc("step_ts"), "site", "rule_name"
    )


def refresh(store: Store, arguments: Arguments) -> DataFrame:
    """Refresh the published flight list and show what changed."""
    return flight_list.refresh_flight_list(store, _resolve_as_of(arguments))


def flight(store: Store, arguments: Arguments) -> None:
    """Print a callsign's document as JSON, one leg per line. Use the `merged_flight` query to export large ones."""
    records = build_flight_records(
        *map(store.read, TRACKING_TABLES), _resolve_as_of(arguments), arguments.callsign
    )
    for (line,) in exports.to_json_records(
        records.orderBy("section", "leg_no")
    ).toLocalIterator():
        print(line)


def sql(store: Store, arguments: Arguments) -> DataFrame:
    """Run a parameterized SQL query against the stored tables."""
    return query_store(store, arguments.text, dict(arguments.value))


def export(store: Store, arguments: Arguments) -> None:
    """Export a stored table and print the output directory."""
    export_table = (
        exports.export_csv if arguments.format == "csv" else exports.export_json
    )
    print(export_table(store.read(arguments.table), arguments.destination))


def reset(store: Store, arguments: Arguments) -> None:
    """Close every open leg after an outage."""
    maintenance.reset_tracking(store, arguments.clear_positions)


def delete_routes(store: Store, arguments: Arguments) -> None:
    """Delete routes with their legs and positions."""
    maintenance.delete_routes(store, arguments.callsigns)


def compact(store: Store, arguments: Arguments) -> None:
    """Compact small files in the given date partitions of a table."""
    maintenance.compact(store, APPENDED_TABLES[arguments.table], arguments.days)


def unused(store: Store, _: Arguments) -> None:
    """List directories left by superseded or aborted writes, for a retention job to delete."""
    for folder in store.unused_folders():
        print(folder)


RETRY_OPTIONS = ["--retries", "--retry-delay"]
STREAM_OPTIONS = ["--follow", "--files-per-batch", "--lookback", *RETRY_OPTIONS]
# Commands that operate on a store, mapped to their handler and their options other than `--store`.
COMMANDS: dict[
    str, tuple[Callable[[Store, Arguments], DataFrame | None], list[str]]
] = {
    "init": (init, ["--data", "--in-place"]),
    "import": (import_dumps, ["dumps"]),
    "load-geography": (load_geography, ["--airports", "--countries"]),
    "ingest": (run_ingest, ["--data", "--prefix", "--lookback"]),
    "supervise": (
        supervise_ingest,
        ["--data", "--prefix", "--lookback", *RETRY_OPTIONS, "--drill"],
    ),
    "load": (run_load, ["--data"]),
    "replay": (replay, []),
    "stream": (
        stream,
        [
            "job",
            "--data",
            *STREAM_OPTIONS,
            "--prefix",
            "--rules",
            "--registry",
            "--as-of",
        ],
    ),
    "train": (train, ["--registry", "--as-of", "--cutoff", "--force"]),
    "register": (register, ["pipeline", "--registry", "--r2", "--standby"]),
    "promote": (promote, ["version", "--registry"]),
    "predict": (predict, ["--registry", "--as-of", "--out"]),
    "verify": (verify, ["--registry", "--as-of"]),
    "alerts": (alerts, ["--data", "--rules"]),
    "refresh": (refresh, ["--as-of", "--out"]),
    "flight": (flight, ["callsign", "--as-of"]),
    "sql": (sql, ["text", "--value", "--out"]),
    "export": (export, ["table", "destination", "--format"]),
    "reset": (reset, ["--clear-positions"]),
    "delete-routes": (delete_routes, ["callsigns"]),
    "compact": (compact, ["days", "--table"]),
    "unused": (unused, []),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="flightspark", description="Flight tracking and delay analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL (default: as configured for Spark)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    command_specs = {
        name: (handler.__doc__, ["--store", *options])
        for name, (handler, options) in COMMANDS.items()
    }
    command_specs["query"] = (
        "Run a ready-made query over a data folder or a store.",
        ["query", "--data", "--set", "--out"],
    )
    command_specs["queries"] = ("List the ready-made queries.", [])
    for name, (description, options) in command_specs.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single command, creating a Spark session if none is provided."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flightspark").setLevel(logging.INFO)
    try:
        settings = (
            _parse_query_settings(QUERIES[arguments.query], arguments.set)
            if arguments.command == "query"
            else {}
        )
    except ValueError as error:
        parser.error(str(error))
    spark = spark or build_session(arguments.master)
    try:
        if arguments.command == "query":
            result = QUERIES[arguments.query](spark, arguments.data, **settings)
        else:
            result = COMMANDS[arguments.command][0](
                Store(spark, arguments.store), arguments
            )
    except (
        CallsignNotFound,
        MissingValue,
        ModelUnavailable,
        SchemaMismatch,
        UnsuitableModel,
    ) as error:
        parser.exit(1, f"flightspark: {error}\n")
    if getattr(arguments, "out", None):
        result.write.parquet(arguments.out)
    elif result is not None:
        result.show(truncate=False)


def _parse_query_settings(
    query: Callable, assignments: Sequence[str]
) -> dict[str, Any]:
    type_hints, settings = get_type_hints(query), {}
    allowed_params = inspect.getfullargspec(query).kwonlyargs
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in allowed_params:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it takes {allowed_params}"
            )
        param_types = get_args(type_hints[name]) or (type_hints[name],)
        settings[name] = SETTING_PARSERS.get(param_types[0], str)(text)
    return settings


def _registry(store: Store, arguments: Arguments) -> Registry:
    return Registry(store.spark, arguments.registry or f"{store.root}/registry")


def _list_model_versions(registry: Registry) -> DataFrame:
    return (
        registry.store.read(VERSIONS)
        .drop("folder")
        .orderBy("model_name", desc("version"))
    )


def _get_retry_policy(arguments: Arguments) -> Retries:
    return Retries(arguments.retries, arguments.retry_delay)


def _resolve_as_of(arguments: Arguments) -> datetime:
    return arguments.as_of or datetime.now(UTC)
