"""Parse raw weather responses into typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, when

from flightspark.functions.numbers import json_number
from flightspark.operators.rows import with_columns_no_pushdown, alias_columns
from flightspark.sources.payloads import parse_json_body
from flightspark.tables import STRING, record

# Maps each numeric output column to its field in the response.
RESPONSE_FIELDS = {
    "temperature": "temp_c",
    "wind_speed": "wind_kph",
    "gust_speed": "gust_kph",
    "visibility": "vis_km",
    "cloud_coverage": "cloud",
    "rain": "precip_mm",
}

# Fields are first read as strings, so that a type mismatch in one does not affect the others.
RESPONSE_BODY_SCHEMA = record(
    current=record(**dict.fromkeys(RESPONSE_FIELDS.values(), STRING), condition=STRING)
)
CONDITION_SCHEMA = record(text=STRING)


def read_weather(responses_df: DataFrame) -> DataFrame:
    """Return one row per response with its seven weather values, all null if it failed or is malformed."""
    return parse_weather(responses_df).dropDuplicates(["response_id"])


def parse_weather(responses_df: DataFrame) -> DataFrame:
    """Parse responses without the deduplication shuffle of `read_weather`, for callers that tolerate duplicates."""
    success_body = when(col("status_code") == 200, col("body"))
    parsed_df = with_columns_no_pushdown(
        responses_df,
        {"current": parse_json_body(success_body, RESPONSE_BODY_SCHEMA)["current"]},
    )
    current = col("current")
    return parsed_df.select(
        "response_id",
        "snapshot_id",
        "fetched_at",
        "latitude",
        "longitude",
        *alias_columns(
            {
                column: json_number(current[field])
                for column, field in RESPONSE_FIELDS.items()
            }
        ),
        _extract_condition_text(current["condition"]).alias("global_condition"),
    )


def _extract_condition_text(condition: Column) -> Column:
    """Extract the `text` field. Return null for an object or array, which would otherwise be read as raw JSON."""
    nested_values = [
        from_json(condition, f"text {data_type}")["text"]
        for data_type in ("map<string, string>", "array<string>")
    ]
    is_nested = condition.rlike(r'"text"\s*:\s*[\[{]') & (
        nested_values[0].isNotNull() | nested_values[1].isNotNull()
    )
    return when(~is_nested, from_json(condition, CONDITION_SCHEMA)["text"])
