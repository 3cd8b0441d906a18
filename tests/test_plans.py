"""Tests for physical plan properties that affect query scalability."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, when

from flightspark.operators.joins import lookup_join, temporal_join, binned_interval_join
from flightspark.plans.catalog import QUERIES


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_if_large(configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_callsign_filter_is_pushed_down_and_columns_are_pruned(spark, data):
    scans = re.findall(
        "FileScan .*",
        get_physical_plan(QUERIES["live_weather"](spark, data, callsign="AFR7")),
    )
    assert len(scans) == 2
    assert all(
        "EqualTo(callsign,AFR7)" in scan and "temperature" not in scan for scan in scans
    )
    assert any("In(status" in scan for scan in scans)


@pytest.mark.parametrize(
    ("name", "costly", "times"),
    [("live_current", "RLIKE", 4)],
)
def test_filters_do_not_duplicate_parsing_expressions(spark, data, name, costly, times):
    assert get_physical_plan(QUERIES[name](spark, data)).count(f"{costly}(") == times


def test_lookup_join_against_aggregate_splits_skewed_partitions(spark, configured):
    configured(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 90_000, numPartitions=8).select(
        join_key.alias("key"), md5(col("id").cast("string")).alias("payload")
    )

    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), count("*"), F.max("payload")
    )

    assert joined_df.collect()[0][:2] == (30_000, 90_000)
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("changes", [10, 20_000])
def test_temporal_join_finds_effective_record_with_bounded_candidates(spark, changes):
    def make_timestamped_df(
        num_rows: int, micros_expr: str, time_col: str
    ) -> DataFrame:
        columns = (
            "'one' AS key",
            f"timestamp_micros({micros_expr}) AS {time_col}",
            f"id AS {time_col}_id",
        )
        return spark.range(num_rows).selectExpr(*columns)

    # Changes occur in pairs at square-number timestamps, so validity intervals vary in length, including zero.
    history_df = make_timestamped_df(2 * changes, "(id div 2) * (id div 2)", "since")
    events_df = make_timestamped_df(500, "id * id * id - 2", "time")
    join_kwargs = dict(
        changes=history_df,
        keys=["key"],
        time="time",
        since="since",
        tie_break="since_id",
    )
    actual = temporal_join(
        events_df.union(events_df.limit(1).withColumn("key", lit("other"))),
        **join_kwargs,
    ).collect()

    expected = {
        ("one", n): 2 * min(math.isqrt(n**3 - 2), changes - 1) + 1 if n > 1 else None
        for n in range(500)
    }
    assert {(row.key, row.time_id): row.since_id for row in actual} == {
        **expected,
        ("other", 0): None,
    }
    assert len(actual) == 501
    assert (
        binned_interval_join(events_df, **join_kwargs)
        .groupBy("time_id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 34
    )
