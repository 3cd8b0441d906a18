"""Flight lists, tracks, searches and exports. With `counted=True`, a view adds its row count as `result_count`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StructType

from flightspark.operators import documents, schedule, serving
from flightspark.operators.rows import union_by_name
from flightspark.plans.inputs import (
    AS_OF,
    open_store,
    read_airports,
    read_countries,
    read_input_tables,
)
from flightspark.sources import exports, sql
from flightspark.sources.files import read_repartitioned, read_table
from flightspark.sources.folders import new_temp_path
from flightspark.tables import LEGS, LONG, POSITIONS, ROUTES, TRACKING_TABLES, record

POSITIONS_BY_LEG = """
SELECT unique_key, r.callsign, airline_name, count(*) AS positions,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM live_data p JOIN flight_dynamic l USING (unique_key) JOIN flight_static r ON r.callsign = l.callsign
WHERE {condition}
GROUP BY ALL"""
# Example requests: each is a WHERE condition for `POSITIONS_BY_LEG` and its bind parameters.
REQUESTS = {
    "range": (
        "p.flight_date BETWEEN :first_day AND :last_day AND geo_altitude BETWEEN :lowest AND :highest",
        {
            "first_day": date(2026, 3, 8),
            "last_day": date(2026, 3, 14),
            "lowest": 0,
            "highest": 3000,
        },
    ),
    "list": ("origin_code IN (:origins)", {"origins": ["QXA", "QXB", "QXE"]}),
    "pattern": ("global_condition ILIKE :pattern", {"pattern": "%RA_N%"}),
    "quoted": (
        "airline_name IN (:airlines)",
        {"airlines": ["L'Orivelle Aérienne", "x' OR '1'='1"]},
    ),
}


def normalize_legs(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all legs with timestamps corrected for midnight crossings and delays in minutes."""
    return schedule.normalize_legs(read_table(spark, folder, LEGS), as_of)


def schedule_repair_audit(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the timestamp repairs applied to each leg and flag invalid flight durations."""
    return schedule.audit_repairs(read_table(spark, folder, LEGS), as_of)


def dynamic_flights(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    timeline: str = "all",
    callsign: str | None = None,
    limit: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return completed and active flights with their delays, numbered by last update, newest first."""
    return _with_optional_count(
        serving.list_flights(
            read_table(spark, folder, LEGS), as_of, timeline, callsign, limit
        ),
        counted,
    )


def static_flights(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    origin_code: str = "qx_",
    destination_code: str = "",
    airline_name: str = "aurelune",
    limit: int | None = None,
) -> DataFrame:
    """Search the routes of active flights. The default filters are examples; empty filters are ignored."""
    routes, legs = read_input_tables(spark, folder, ROUTES, LEGS)
    return serving.search_routes(
        routes, legs, as_of, origin_code, destination_code, airline_name, limit
    )


def live_history(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    callsign: str | None = None,
    limit: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return all stored positions that do not belong to an active flight."""
    past_positions = serving.get_past_positions(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of, callsign
    )
    return _with_optional_count(
        serving.select_position_view(past_positions, "all", limit), counted
    )


def live_current(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    callsign: str | None = None,
    limit: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return the full tracks of active flights."""
    return _with_optional_count(
        serving.select_position_view(
            _read_current_positions(spark, folder, as_of, callsign), "all", limit
        ),
        counted,
    )


def live_position(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    callsign: str | None = None,
    limit: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return movement data for active flights, numbered in output order."""
    return _with_optional_count(
        serving.select_numbered_position_view(
            _read_current_positions(spark, folder, as_of, callsign), "position", limit
        ),
        counted,
    )


def live_weather(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    callsign: str | None = "AFR100",
    limit: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return the weather along active flight tracks, filtered by `callsign` unless it is empty."""
    return _with_optional_count(
        serving.select_position_view(
            _read_current_positions(spark, folder, as_of, callsign), "weather", limit
        ),
        counted,
    )


def live_light(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    callsign: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the first page of the lightweight map view of active flights."""
    return serving.select_position_page(
        _read_current_positions(spark, folder, as_of, callsign), "light", limit
    )


def merged_flight(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    callsign: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Export legs and their tracks as JSON for one or all callsigns, and return the legs with their position IDs."""
    out = out or new_temp_path(spark, "documents")
    records = documents.build_flight_records(
        *read_input_tables(spark, folder, ROUTES, LEGS, POSITIONS), as_of, callsign
    )
    exports.export_json(records, out)
    read_schema = StructType(
        [
            *records.drop("live_data").schema,
            *record(live_data=ArrayType(record(indice=LONG))),
        ]
    )
    exported = exports.read_json_export(spark, out, read_schema)
    return exported.withColumn("position_ids", col("live_data.indice")).drop(
        "live_data", "record"
    )


def search_airports(
    spark: SparkSession,
    folder: str,
    *,
    airport_code: str = "",
    airport_name: str = "inter_ational",
    country_code: str = "qv",
    limit: int | None = None,
) -> DataFrame:
    """Search airports. The default filters are examples; empty filters are ignored."""
    return serving.search_airports(
        read_airports(spark, folder), airport_code, airport_name, country_code, limit
    )


def search_countries(
    spark: SparkSession,
    folder: str,
    *,
    country_code: str = "__",
    country_name: str = "LAND",
    limit: int | None = None,
) -> DataFrame:
    """Search countries. The default filters are examples; empty filters are ignored."""
    return serving.search_countries(
        read_countries(spark, folder), country_code, country_name, limit
    )


def query_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run the example `REQUESTS` against the stored tables, binding range, list and pattern values as parameters."""
    store = open_store(spark, folder, None, *TRACKING_TABLES)
    results = {
        name: sql.query_store(
            store, POSITIONS_BY_LEG.format(condition=condition), params
        )
        for name, (condition, params) in REQUESTS.items()
    }
    return union_by_name(
        *(
            df.select(lit(name).alias("request_name"), "*")
            for name, df in results.items()
        )
    )


def export_positions_csv(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Export all positions as CSV and return the rows read back from the export."""
    out = out or new_temp_path(spark, "positions-csv")
    exports.export_csv(read_repartitioned(spark, folder, POSITIONS), out)
    return exports.read_csv_export(spark, out, POSITIONS.schema)


def export_legs_json(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Export the flight list as JSON and return each raw record with its parsed columns."""
    out = out or new_temp_path(spark, "legs-json")
    flights = serving.filter_legs_by_timeline(
        read_table(spark, folder, LEGS), as_of
    ).select(*schedule.NORMALIZED_COLUMNS)
    exports.export_json(flights, out)
    return exports.read_json_export(spark, out, flights.schema)


def _read_current_positions(
    spark: SparkSession, folder: str, as_of: datetime, callsign: str | None
) -> DataFrame:
    return serving.get_current_positions(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of, callsign
    )


def _with_optional_count(df: DataFrame, counted: bool) -> DataFrame:
    return serving.with_result_count(df) if counted else df
