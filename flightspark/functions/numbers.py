"""Column expressions for parsing and cleaning numeric values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, rint, when

DECIMAL_NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, which gives misleading comparison results."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def json_number(text: Column) -> Column:
    """Parse the text of a JSON value as a finite number, returning null if it is not one."""
    return finite_or_null(parse_number(text))


def parse_number(text: Column) -> Column:
    """Parse `text` as a decimal number, or return null if invalid. A plain cast would also accept `NaN` or `1d`."""
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def to_hundredths(value: Column) -> Column:
    """Round `value` to two decimal places using half-even rounding."""
    return rint(value * 100) / 100
