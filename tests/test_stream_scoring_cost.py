"""Tests that the scoring stream stages only the positions of active flights, not its entire backlog."""

import pytest

from flightspark.model.pipelines import build_baseline_model
from flightspark.model.registry import ModelCache, Registry
from flightspark.sources.files import read_stream
from flightspark.sources.folders import StagingArea
from flightspark.streaming.scoring import PREDICTIONS, start_scoring
from flightspark.tables import LEGS, POSITIONS
from tests.support import at, make_df, write_landing_file, leg, make_position, values


@pytest.mark.parametrize(("status", "scored"), [("en route", [(0,)]), ("arrived", [])])
def test_arrived_flight_positions_are_read_once_and_never_staged(
    spark, store, tmp_path, monkeypatch, status, scored
):
    legs = [leg("last", status=status), leg("landed", status="arrived")]
    write_landing_file(
        tmp_path, POSITIONS, [make_position(i, legs[i > 0]) for i in range(50)]
    )
    registry = Registry(spark, str(tmp_path / "registry"))
    registry.register(build_baseline_model())
    staged_counts = []
    original_stage = StagingArea.stage

    def stage_and_count(staging, df):
        staged_df = original_stage(staging, df)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(StagingArea, "stage", stage_and_count)
    positions_df = read_stream(spark, str(tmp_path), POSITIONS)
    query = start_scoring(
        store,
        positions_df,
        lambda: make_df(spark, LEGS, legs),
        ModelCache(registry),
        at(0),
    )
    query.awaitTermination()

    assert values(store.read(PREDICTIONS), "indice") == scored
    assert max(staged_counts) <= 2
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 50
