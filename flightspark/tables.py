"""Schema definitions for the tracking tables and their raw input data.

A *route* is what is flown under a callsign, a *leg* is one flight of one aircraft, and a *position*
is one aircraft in one poll of the feed. Times of day are stored as `HH:mm:ss` strings.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIME_STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaMismatch(ValueError):
    """Raised when input columns or types do not match the table's declared schema."""


def record(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    The store partitions rows by the UTC date of the `dated_by` column and sorts each file by
    `sorted_by`, so that lookups can skip most of the data. A table without date partitions can instead be
    bucketed by a hash of the `hashed_by` column.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    hashed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def widened(self, **fields: DataType) -> Table:
        """Return a copy with additional columns, which are read as null from files that lack them."""
        return replace(
            self, schema=StructType(self.schema.fields + record(**fields).fields)
        )

    def rows(self, spark: SparkSession, *records: Mapping[str, Any]) -> DataFrame:
        """Create a small DataFrame with this schema from zero or more literal records. Missing values are null."""
        structs = [
            struct(
                *(
                    lit(row.get(f.name)).cast(f.dataType).alias(f.name)
                    for f in self.schema
                )
            )
            for row in records
        ]
        return (
            spark.range(0, 1, numPartitions=1)
            .select(inline(array(*structs).cast(ArrayType(self.schema))))
            .limit(len(records))
        )

    def padded(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df`, filling missing columns with nulls."""
        existing_columns = set(df.columns)
        return df.select(
            *(
                (
                    f.name
                    if f.name in existing_columns
                    else lit(None).cast(f.dataType).alias(f.name)
                )
                for f in self.schema
            )
        )

    def check(self, df: DataFrame) -> None:
        """Raise `SchemaMismatch` unless `df` has exactly the declared columns and types."""
        expected = {field.simpleString() for field in self.schema}
        actual = {field.simpleString() for field in df.schema}
        if expected != actual:
            raise SchemaMismatch(
                f"{self.name}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )


ROUTE_FIELDS = dict(
    callsign=STRING,
    airline_name=STRING,
    origin_code=STRING,
    destination_code=STRING,
    commercial_flight=BOOLEAN,
)
LEG_FIELDS = dict(
    unique_key=STRING,
    callsign=STRING,
    icao24=STRING,
    flight_date=DATE,
    departure_scheduled=TIME_STRING,
    departure_actual=TIME_STRING,
    arrival_scheduled=TIME_STRING,
    arrival_actual=TIME_STRING,
    status=STRING,
)
MOVEMENT_FIELDS = dict(
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    geo_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    vertical_rate=DOUBLE,
)
WEATHER_FIELDS = dict(
    temperature=DOUBLE,
    wind_speed=DOUBLE,
    gust_speed=DOUBLE,
    visibility=DOUBLE,
    cloud_coverage=DOUBLE,
    rain=DOUBLE,
    global_condition=STRING,
)
POSITION_FIELDS = dict(
    request_id=STRING,
    callsign=STRING,
    icao24=STRING,
    flight_date=DATE,
    departure_scheduled=TIME_STRING,
    **MOVEMENT_FIELDS,
    **WEATHER_FIELDS,
    unique_key=STRING,
)
LOAD_FIELDS = dict(
    static_row=record(**ROUTE_FIELDS),
    dynamic_row=record(**LEG_FIELDS),
    live_row=record(**POSITION_FIELDS),
)

# The columns that identify an aircraft flying under a callsign.
AIRCRAFT_KEY = ["callsign", "icao24"]

ROUTES = Table("flight_static", record(**ROUTE_FIELDS), hashed_by="callsign")
LEGS = Table(
    "flight_dynamic",
    record(**LEG_FIELDS, last_update=TIMESTAMP),
    dated_by="flight_date",
    sorted_by=("callsign",),
)
POSITIONS = Table(
    "live_data",
    record(indice=LONG, **POSITION_FIELDS, observed_at=TIMESTAMP),
    dated_by="flight_date",
    sorted_by=("callsign",),
)
AIRPORTS = Table(
    "airports",
    record(
        airport_code=STRING,
        airport_name=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        country_code=STRING,
    ),
)
COUNTRIES = Table("countries", record(country_name=STRING, country_code=STRING))

# In dependency order: parent tables before child tables.
TRACKING_TABLES = (ROUTES, LEGS, POSITIONS)
STORED_TABLES = {table.name: table for table in (*TRACKING_TABLES, AIRPORTS, COUNTRIES)}

SNAPSHOTS = Table(
    "state_snapshots",
    record(snapshot_id=LONG, observed_at=TIMESTAMP, status_code=STRING, body=STRING),
)
WEATHER_RESPONSES = Table(
    "weather_responses",
    record(
        response_id=LONG,
        snapshot_id=LONG,
        fetched_at=TIMESTAMP,
        latitude=DOUBLE,
        longitude=DOUBLE,
        status_code=INT,
        body=STRING,
    ),
)
PAGES = Table(
    "flight_pages",
    record(
        fetch_id=LONG,
        snapshot_id=LONG,
        fetched_at=TIMESTAMP,
        callsign=STRING,
        icao24=STRING,
        html=STRING,
    ),
)
PENDING_LOADS = Table(
    "pending_loads",
    record(load_id=LONG, observed_at=TIMESTAMP, scraped=BOOLEAN, **LOAD_FIELDS),
)
AIRPORT_RECORDS = Table("airport_csv", record(record_no=LONG, record_text=STRING))
COUNTRY_RECORDS = Table("country_csv", record(record_no=LONG, record_text=STRING))
METRIC_SAMPLES = Table(
    "metric_samples",
    record(
        sample_id=LONG,
        metric=STRING,
        labels=MapType(STRING, STRING),
        ts=TIMESTAMP,
        value=DOUBLE,
    ),
)
PLATFORM_SAMPLES = Table("platform_samples", METRIC_SAMPLES.schema)
MODEL_RUNS = Table(
    "model_runs",
    record(
        run_id=LONG,
        model_name=STRING,
        run_ts=TIMESTAMP,
        r2=DOUBLE,
        mae=DOUBLE,
        mse=DOUBLE,
        max_error=DOUBLE,
        latency_ms=DOUBLE,
    ),
)
SCORING_CALLS = Table(
    "scoring_calls",
    record(
        call_id=LONG,
        called_at=TIMESTAMP,
        server_name=STRING,
        model_name=STRING,
        predictions=ArrayType(DOUBLE),
    ),
)
