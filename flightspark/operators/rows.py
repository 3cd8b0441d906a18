"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, max_by, min_by, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but block predicate pushdown into expensive expressions that later filters use.

    Spark pushes a filter below a projection by inlining the expression behind each column it
    references, once per reference. It cannot do so with the output of a generator. Filters on the other
    columns still reach the scan. The generator only passes the values through, since subexpression
    elimination applies to projections but not to generators.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, *alias_columns(columns)).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the smallest `order_by` value."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the largest `order_by` value."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], agg_func
) -> DataFrame:
    """Deduplicate with an aggregate rather than a window, so each task shuffles one row per key regardless of skew."""
    value_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )
