"""Limits, row numbers and running totals that avoid shuffling an entire table or key into a single partition."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    zeroifnull,
)

from flightspark.operators.joins import lookup_join
from flightspark.sources.folders import checkpoint

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
ROW_INDEX_BITS = 33

Order = Sequence[Column | str]


def apply_limit(df: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` rows, or all rows if `limit` is None. Raise `ValueError` if it is below 1."""
    if limit is None:
        return df
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    return df.limit(limit)


def rank_rows(df: DataFrame, order_by: Order, limit: int | None = None) -> DataFrame:
    """Sort by `order_by`, apply an optional `limit`, and add the 1-based row number as `sort_no`.

    `limit` is intended for page-sized results, which go to a single task. For larger results, filter on `sort_no`.
    """
    if limit is None:
        return number_rows(df, order_by, "sort_no")
    top_df = apply_limit(df.orderBy(*order_by), limit)
    return top_df.withColumn(
        "sort_no", row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from `start`. `order_by` must define a total order with no ties.

    Rows are sorted into range partitions and numbered within each. Only the partition sizes are
    collected to the driver, to compute offsets. The checkpoint pins the sampled range bounds.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=start,
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        output_col, offset + col("_id").bitwiseAND(2**ROW_INDEX_BITS - 1)
    ).drop("_id")


def number_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number the rows of each non-null key from `start`. Skewed keys are spread across several range partitions."""
    numbered_df = number_rows(df, [*keys, *order_by], output_col)
    key_offsets_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    return (
        lookup_join(numbered_df, key_offsets_df, keys)
        .withColumn(output_col, col(output_col) - col("_first") + start)
        .drop("_first")
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    bucket: Column,
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `maxima` and `sums` over the preceding rows of each key, excluding the current row.

    A key's first row gets null maxima and sums of 0. To get the previous row, take the maximum of a
    struct that starts with the `order_by` columns. Keys must not be null.

    `bucket` splits a key's rows into consecutive ranges, such as days, and must be non-decreasing in
    `order_by` order. Each bucket is its own window partition, and the totals of earlier buckets are
    carried over from a second window with just one row per bucket.
    """
    maxima, sums = maxima or {}, sums or {}
    agg_funcs = {**dict.fromkeys(maxima, F.max), **dict.fromkeys(sums, F.sum)}
    input_cols = {**maxima, **sums}
    bucket_keys = [*keys, "_span"]
    intra_bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inter_bucket_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    df = df.withColumn("_span", bucket)
    bucket_totals_df = df.groupBy(*bucket_keys).agg(
        *(
            agg_func(input_cols[name]).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    preceding_totals = struct(
        *(
            agg_func(name).over(inter_bucket_window).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    joined_df = df.join(
        bucket_totals_df.select(*bucket_keys, preceding_totals.alias("_before")),
        bucket_keys,
    )

    output_cols = {}
    for name, agg_func in agg_funcs.items():
        preceding_agg = col("_before")[name]
        local_agg = agg_func(input_cols[name]).over(intra_bucket_window)
        output_cols[name] = (
            greatest(preceding_agg, local_agg)
            if name in maxima
            else zeroifnull(preceding_agg) + zeroifnull(local_agg)
        )
    return joined_df.withColumns(output_cols).drop("_span", "_before")
