"""Readers for the airport and country files: `;`-delimited CSV with a header, with columns mapped by position.

The input is either a file or a table of raw records. Both readers return the declared columns,
`record_no`, and `malformed`, which holds the raw text of any record with the wrong number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    inline_outer,
    length,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from flightspark.functions.numbers import parse_number
from flightspark.operators.rows import first_per_key
from flightspark.tables import AIRPORTS, STRING, record

AIRPORT_CSV_COLUMNS = [
    "airport_code",
    "airport_name",
    "latitude",
    "longitude",
    "country_code",
    "zone_code",
]
# Of a country's 52 fields, only the English name and the two-letter code are used.
COUNTRY_CSV_COLUMNS = [
    {2: "country_name", 5: "country_code"}.get(pos, f"field_{pos}")
    for pos in range(1, 53)
]

MAX_AIRPORT_CODE_LENGTH = 10
MAX_COUNTRY_CODE_LENGTH = 5

_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "multiLine": "true",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_csv_records(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse a table of raw CSV records into `columns`, skipping the first record as the header."""
    header_record_no = raw_df.agg(F.min("record_no")).scalar()
    fields = from_csv("record_text", _schema(columns).simpleString(), _CSV_OPTIONS)
    return raw_df.filter(col("record_no") > header_record_no).select(
        "record_no", inline_outer(array(fields))
    )


def read_delimited(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read one CSV file into `columns`. `record_no` increases monotonically in file order."""
    parsed_df = (
        spark.read.schema(_schema(columns))
        .options(header=True, **_CSV_OPTIONS)
        .csv(path)
    )
    # Prevent column pruning: Spark only checks a record's field count when it parses every field.
    return parsed_df.select(
        monotonically_increasing_id().alias("record_no"), inline(array(struct("*")))
    )


def validate_airports(parsed_df: DataFrame) -> DataFrame:
    """Add `reject_reason` to airport records; it is null for valid records."""
    reason = (
        when(col("malformed").isNotNull(), "wrong_field_count")
        .when(col("airport_code").isNull(), "null_value")
        .when(
            (length("airport_code") > MAX_AIRPORT_CODE_LENGTH)
            | (length("country_code") > MAX_COUNTRY_CODE_LENGTH),
            "too_long",
        )
        .when(
            _is_invalid_number("latitude") | _is_invalid_number("longitude"),
            "bad_number",
        )
    )
    return parsed_df.withColumn("reject_reason", reason)


def validate_countries(parsed_df: DataFrame) -> DataFrame:
    """Add `reject_reason` to country records; it is null for valid records."""
    reason = (
        when(col("malformed").isNotNull(), "wrong_field_count")
        .when(col("country_name").isNull(), "null_value")
        .when(length("country_code") > MAX_COUNTRY_CODE_LENGTH, "too_long")
    )
    return parsed_df.withColumn("reject_reason", reason)


def deduplicate_airports(validated_df: DataFrame) -> DataFrame:
    """Return the first valid record for each airport code, with its coordinates parsed as numbers."""
    coordinates = {name: parse_number(col(name)) for name in ("latitude", "longitude")}
    valid_df = validated_df.filter(col("reject_reason").isNull()).withColumns(
        coordinates
    )
    airports_df = valid_df.select(*AIRPORTS.columns, "record_no")
    return first_per_key(airports_df, ["airport_code"], ["record_no"]).drop("record_no")


def deduplicate_countries(validated_df: DataFrame) -> DataFrame:
    """Return one row per country name, with the minimum code among its valid records."""
    valid_df = validated_df.filter(col("reject_reason").isNull())
    return valid_df.groupBy("country_name").agg(
        F.min("country_code").alias("country_code")
    )


def _schema(columns: list[str]) -> StructType:
    return record(**dict.fromkeys(columns, STRING), malformed=STRING)


def _is_invalid_number(name: str) -> Column:
    return col(name).isNotNull() & parse_number(col(name)).isNull()
