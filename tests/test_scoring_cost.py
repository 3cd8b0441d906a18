"""Tests that scoring selects the positions of active flights without shuffling the full position history."""

from hashlib import sha256

import pytest

from flightspark.jobs import scoring
from flightspark.jobs.setup import initialize_store
from flightspark.model.features import build_scoring_features
from flightspark.sources.folders import StagingArea
from flightspark.tables import LEGS, POSITIONS
from tests.support import (
    assert_same_rows,
    at,
    write_landing_file,
    leg,
    make_position,
    values,
)


@pytest.fixture
def history(store, tmp_path):
    arrived_legs = [
        leg(sha256(str(number).encode()).hexdigest(), status="arrived")
        for number in range(3000)
    ]
    legs = [leg("flying"), *arrived_legs]
    write_landing_file(tmp_path, LEGS, legs)
    write_landing_file(
        tmp_path,
        POSITIONS,
        [make_position(number, flight_leg) for number, flight_leg in enumerate(legs)],
    )
    initialize_store(store, str(tmp_path), [LEGS, POSITIONS], copy=False)


def test_positions_are_not_shuffled_with_large_leg_history(
    spark, store, history, configured, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    with StagingArea(spark) as staging:
        features_df = scoring.get_rows_to_score(store, at(0), staging)
        features_df.explain()
        _, join_node, child_plan = capsys.readouterr().out.partition(
            "BroadcastHashJoin"
        )
        assert join_node and "hashpartitioning" not in child_plan
        assert values(features_df, "indice") == [(0,)]
        assert_same_rows(
            features_df,
            build_scoring_features(store.read(POSITIONS), store.read(LEGS), at(0)),
        )
