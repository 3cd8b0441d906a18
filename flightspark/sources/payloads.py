"""Strict parsing of JSON response bodies."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, get, lit, size
from pyspark.sql.types import ArrayType, StructField, StructType

from flightspark.tables import BOOLEAN, STRING, record

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_malformed",
    "allowSingleQuotes": "false",
}
# Randomized so that it cannot collide with a field name in a response body.
_END_MARKER = f"end_{uuid4().hex}"


def parse_json_body(body: Column, schema: StructType) -> Column:
    """Parse `body` with `schema`, returning null unless the entire body is one valid JSON document.

    `from_json` alone returns partial results for a truncated body and ignores trailing content. To detect both,
    the body is wrapped in an array whose second and last element must be an end marker.
    Any trailing content then makes the array invalid, closes it early or adds elements.
    """
    envelope = concat(
        lit(f'{{"{_END_MARKER}":['), body, lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    array_type = ArrayType(StructType([*schema, StructField(_END_MARKER, BOOLEAN)]))
    parsed = from_json(
        envelope,
        record(**{_END_MARKER: array_type}, _malformed=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def is_well_formed(result: Column) -> Column:
        return (
            result["_malformed"].isNull()
            & (size(result[_END_MARKER]) == 2)
            & get(result[_END_MARKER], 1)[_END_MARKER]
        )

    # Filtering a single-element array validates and returns the result without parsing it twice.
    return get(get(F.filter(array(parsed), is_well_formed), 0)[_END_MARKER], 0)
