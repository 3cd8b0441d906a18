"""Parameterized ad hoc SQL queries over the stored tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from flightspark.functions.times import EPOCH, as_utc, to_micros
from flightspark.sources.store import Store, Transaction
from flightspark.tables import STORED_TABLES

_COLLECTION_TYPES = (list, tuple, set, frozenset)
# Quoted text and comments are matched only so that placeholder-like text inside them is left unchanged.
_PARAMETER_PATTERN = re.compile(
    r"""
    \br'[^']*' | \br"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/
    | \bIN \s* \( \s* :(?P<members>\w+) \s* \)
    | (?<![\w:]) :(?P<name>\w+)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)


class MissingValue(ValueError):
    """Raised when a query references a parameter for which no value was given."""


def query_store(
    store: Store, query: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query against the latest committed snapshot of `STORED_TABLES`. Non-query statements are rejected.

    Each `:name` in `query` is bound from `params` to a string, number, boolean, date, datetime (UTC if naive),
    None, or a list of those. In `IN (:name)` a list is expanded to allow predicate pushdown, and an empty list
    matches nothing. Anywhere else a list is bound as an array. Values are never interpreted as SQL.
    """
    query, bound_args = _bind_parameters(query.rstrip().removesuffix(";"), params or {})
    snapshot = Transaction(store)
    tables = {
        name: snapshot.read(table)
        for name, table in STORED_TABLES.items()
        if name in query.lower()
    }
    # CTEs, unlike temp views, are scoped to this query, so concurrent queries do not conflict.
    with_clause = (
        "WITH " + ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        if tables
        else ""
    )
    body = query.replace("{", "{{").replace("}", "}}") if tables else query
    try:
        return store.spark.sql(f"{with_clause} ({body}\n)", bound_args, **tables)
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise MissingValue(
            f"no value was given for :{error.getMessageParameters()['name']}"
        ) from None


def _bind_parameters(
    query: str, params: Mapping[str, Any]
) -> tuple[str, dict[str, Any]]:
    """Return `query` rewritten with one placeholder per scalar value, and the arguments for those placeholders."""
    bound_args: dict[str, Any] = {}

    def bind_value(value: Any) -> str:
        if isinstance(value, _COLLECTION_TYPES):
            return f"array({', '.join(map(bind_value, value))})"
        # Spark binds a timestamp by its local time, which is ambiguous in the hour when daylight saving time ends.
        if isinstance(value, datetime):
            return f"timestamp_micros({bind_value(to_micros(as_utc(value) - EPOCH))})"
        name = f"_bound_{len(bound_args)}"
        bound_args[name] = value
        return f":{name}"

    def replace_placeholder(match: re.Match) -> str:
        if match["name"] in params:
            return bind_value(params[match["name"]])
        if match["members"] in params:
            value = params[match["members"]]
            in_list = ", ".join(
                map(
                    bind_value,
                    value if isinstance(value, _COLLECTION_TYPES) else [value],
                )
            )
            return f"IN ({in_list or 'SELECT NULL WHERE false'})"
        return match[0]

    return _PARAMETER_PATTERN.sub(replace_placeholder, query), bound_args
