"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flightspark.tables import Table

T0 = datetime(2026, 3, 15, 2)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from `T0`. Tests use naive datetimes interpreted as UTC."""
    return T0 + timedelta(minutes=minutes, **timedelta_kwargs)


def leg(unique_key: str, **fields) -> dict:
    """Build a flight leg that is en route at `T0`, with `fields` overriding the defaults."""
    defaults = dict(
        callsign="AFR1",
        icao24="aaa",
        flight_date=date(2026, 3, 15),
        departure_scheduled="01:00:00",
        departure_actual=None,
        arrival_scheduled="03:00:00",
        arrival_actual=None,
        status="en route",
        last_update=T0,
    )
    return {"unique_key": unique_key, **defaults, **fields}


def make_route(callsign: str, **fields) -> dict:
    """Build a complete commercial route, with `fields` overriding the defaults."""
    defaults = dict(
        airline_name="Test Air",
        origin_code="AAA",
        destination_code="BBB",
        commercial_flight=True,
    )
    return {"callsign": callsign, **defaults, **fields}


def make_position(indice: int, parent_leg: Mapping, **fields) -> dict:
    """Build a position for `parent_leg`, with `fields` overriding the defaults."""
    leg_fields = {
        name: parent_leg[name]
        for name in (
            "callsign",
            "icao24",
            "flight_date",
            "departure_scheduled",
            "unique_key",
        )
    }
    defaults = dict(request_id="poll", longitude=1.0, latitude=2.0, observed_at=T0)
    return {"indice": indice, **leg_fields, **defaults, **fields}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of `table`; missing fields are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_landing_file(
    data_dir: Path, table: Table, rows: Iterable[Mapping], day: date | None = None
) -> Path:
    """Append `rows` to a table in `data_dir` as a new Parquet file, in the `day` partition if given."""
    output_dir = data_dir / f"{table.name}.parquet" / (f"day={day}" if day else "")
    output_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(output_dir.iterdir())):04d}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), output_dir / f"_{filename}")
    return (output_dir / f"_{filename}").rename(output_dir / filename)


def read_stored_rows(data_dir: str | Path, table: Table) -> list[dict]:
    """Read a table's rows from `data_dir` without using Spark."""
    return collect_rows(pq.read_table(f"{data_dir}/{table.name}.parquet"))


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Collect a result as a list of dicts, normalizing timestamps to naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return _normalize_value(
        result.to_pylist() if isinstance(result, pa.Table) else list(result)
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected `columns` as a sorted list of tuples."""
    return sorted(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def index_by_key(result, *keys: str) -> dict:
    """Index rows by the given key columns, asserting that each key is unique."""
    rows = collect_rows(result)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"repeated {keys}"
    return rows_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{len(actual)} and {len(expected)} rows; (got, expected) {mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, Mapping):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    return [repr(value) for value in values if not isinstance(value, float)], [
        f"{value:.6g}" for value in values if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
