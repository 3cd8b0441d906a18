"""Tests that training on large datasets avoids sort-merge joins and row-by-row shuffling and multiplication."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, pmod, xxhash64

from flightspark.jobs import training
from flightspark.model import forest, growing
from flightspark.session import HASH_JOIN_THRESHOLD_KEY, hash_joins
from flightspark.tables import LEGS, POSITIONS
from tests.support import at, make_df, leg, make_position, values


def make_arrived_flights(spark):
    arrival = dict(
        status="arrived", departure_actual="01:05:00", arrival_actual="03:10:00"
    )
    legs = [leg(f"leg{i}", callsign=f"AFR{i}", **arrival) for i in range(5)]
    positions = [
        make_position(i, legs[i % 5], global_condition="Clear") for i in range(400)
    ]
    return make_df(spark, POSITIONS, positions), make_df(spark, LEGS, legs)


def get_executed_plans(spark) -> dict[int, str]:
    """Return the final physical plan of each query in the session, keyed by execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = [executions.apply(i) for i in range(executions.size())]
    return {
        execution.executionId(): execution.physicalPlanDescription().split(
            "== Initial Plan =="
        )[0]
        for execution in executions
    }


def test_training_uses_shuffled_hash_joins_when_broadcast_is_disabled(
    spark, tmp_path, configured, monkeypatch
):
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", 0)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    previous_plans = get_executed_plans(spark)

    challenger = training.train_challenger(
        *make_arrived_flights(spark),
        at(120),
        str(tmp_path),
        forest.ForestSettings(1, 1),
    )

    operators = "CollectMetrics", "MapInArrow", "ArrowEvalPython"
    plans = [
        plan
        for execution_id, plan in get_executed_plans(spark).items()
        if execution_id not in previous_plans
    ]
    position_plans = [
        plan for plan in plans if any(operator in plan for operator in operators)
    ]
    assert not any("SortMergeJoin" in plan for plan in position_plans)
    for operator in operators:
        assert any(
            operator in plan and "ShuffledHashJoin" in plan for plan in position_plans
        )
    assert (
        challenger.scores["mae"] == 0
        and spark.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is None
    )


def test_hash_joins_preserves_configured_threshold(spark, configured):
    configured({HASH_JOIN_THRESHOLD_KEY: "0"})
    with hash_joins(spark):
        assert spark.conf.get(HASH_JOIN_THRESHOLD_KEY) == "0"
    assert spark.conf.get(HASH_JOIN_THRESHOLD_KEY) == "0"


def test_training_set_dictionary_encodes_only_low_cardinality_columns(spark, tmp_path):
    positions_df, legs_df = make_arrived_flights(spark)
    training.write_training_set(
        positions_df.coalesce(1), legs_df, at(120), str(tmp_path / "set")
    )

    columns = (
        pq.read_metadata(next((tmp_path / "set").glob("*.parquet")))
        .row_group(0)
        .to_dict()["columns"]
    )
    dict_encoded = {
        column["path_in_schema"]
        for column in columns
        if "DICTIONARY" in "".join(column["encodings"])
    }
    assert dict_encoded == {
        "global_condition",
        "departure_difference",
        "arrival_difference",
    }


def test_rows_are_shuffled_as_partial_blocks_and_ordered_deterministically(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(growing, "ROWS_PER_DEAL", 300)
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    # Include null keys and duplicate keys with different values.
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "nullif(id % 400, 7) key", "id % 7 a", "id % 3 b", "-id / 4 label"
    )
    df = df.withColumn("block", pmod(xxhash64("key"), lit(3)))
    thresholds = {"a": np.arange(6) + 0.5, "b": np.arange(2) + 0.5}
    expected = defaultdict(list)
    for row in df.orderBy(asc_nulls_last("key"), "a", "b", "label").collect():
        expected[row.block].append((row.a, row.b, row.label))

    blocks = growing._build_blocks(df, "key", thresholds, "label").collect()

    assert (
        growing._build_partial_blocks(df, "key", thresholds, "label").count()
        == 2 * 2 * 3
    )
    assert {
        n: list(zip(binned[::2], binned[1::2], np.frombuffer(labels)))
        for n, binned, labels in blocks
    } == expected


def test_weights_with_same_bin_and_label_are_summed_without_overflow():
    weights = np.full((1000, 8), growing._POISSON.max())

    _, _, weight_sums = growing._aggregate_bin_label_runs(
        np.zeros(1000, np.uint8), np.ones(1000), weights.view(np.uint64).T
    )

    assert (
        len(weight_sums) < 40
        and weight_sums.sum(axis=0).tolist() == weights.sum(axis=0).tolist()
    )


@pytest.mark.parametrize("kinds", [1, 5, 100_000])
@pytest.mark.parametrize("depth", [0, 3])
def test_shared_node_histograms_match_row_sums_for_any_label_cardinality(
    depth, kinds, monkeypatch
):
    monkeypatch.setattr(growing, "MIN_SHARED_DRAWS", 0)
    monkeypatch.setattr(growing, "ROWS_PER_BLOCK", 1500)
    rng = np.random.default_rng(kinds)
    first_node = 2**depth
    # Trees in each of the three groups share splits. Each group spans multiple words of packed bootstrap weights.
    tree_groups = [0, 1] * 6 + [2] * 7 + [0]
    split_features, split_bins = (
        rng.integers(3, size=(3, first_node), dtype=np.uint8)[tree_groups]
        for _ in range(2)
    )
    level = growing._LevelPlan(
        split_features,
        split_bins,
        np.tile(np.arange(2 * first_node) % 2 == 1, (20, 1)),
        (3, 4),
        seed=7,
    )
    binned, labels = (
        rng.integers(4, size=(2, 1500, 3), dtype=np.uint8),
        rng.integers(kinds, size=(2, 1500)) - 2.0,
    )
    blocks = [
        dict(block=n, binned=binned[n].tobytes(), labels=labels[n].tobytes())
        for n in range(2)
    ]

    histograms = list(growing._compute_shard_histograms(level, range(20), blocks))

    binned, labels = binned.reshape(-1, 3), labels.ravel()
    for tree, histogram in zip(range(20), histograms, strict=True):
        node = np.ones(3000, int)
        for _ in range(depth):
            node = 2 * node + (
                binned[np.arange(3000), split_features[tree, node]]
                > split_bins[tree, node]
            )
        weights = (
            np.concatenate(
                [growing._draw_bootstrap_weights(1500, 7, tree, n) for n in range(2)]
            )
            * level.counted[tree, node]
        )
        bin_indices = (node - first_node) // 2 * 4 + binned.T
        expected = [
            [
                np.bincount(indices, weights * labels**n, histogram.shape[-1])
                for indices in bin_indices
            ]
            for n in range(3)
        ]
        assert np.array_equal(histogram, expected)


def test_histograms_are_zero_when_level_has_no_counted_nodes():
    level = growing._LevelPlan(
        *np.zeros((2, 9, 2), np.uint8), np.zeros((9, 4), bool), (1, 4), seed=7
    )
    block = dict(block=0, binned=bytes(5), labels=np.ones(5).tobytes())
    assert not np.any(list(growing._compute_shard_histograms(level, range(9), [block])))


@pytest.mark.parametrize("count", [0, 1, 2, 30])
def test_delay_bin_equals_number_of_edges_below_delay(spark, count):
    edges = [float(edge) for edge in range(count)]
    delays_df = spark.range(-2, 64).withColumn("departure_difference", col("id") / 2)
    expected = [
        (row_id, sum(row_id / 2 > edge for edge in edges)) for row_id in range(-2, 64)
    ]
    assert values(forest._with_delay_bin(delays_df, edges), "*") == expected
