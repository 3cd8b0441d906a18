"""Tests that measuring a new model's latency does not require a second pass over the test set."""

from pyspark.sql.functions import udf

from flightspark.jobs import training
from flightspark.model.forest import ForestSettings
from flightspark.model.trees import Trees
from flightspark.sources.files import read_table
from flightspark.tables import LEGS, POSITIONS
from tests.support import at, make_df, leg, make_position


def test_each_held_out_row_is_scored_once(spark, tmp_path, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)
    predict_udf = udf(lambda _: scored_count.add(1) or 7.0, "double")
    monkeypatch.setattr(
        Trees, "prediction", lambda self, inputs: predict_udf(inputs[0])
    )
    arrived_leg = leg(
        "landed",
        status="arrived",
        departure_actual="01:05:00",
        arrival_actual="03:10:00",
    )
    positions_df = make_df(
        spark, POSITIONS, [make_position(i, arrived_leg) for i in range(50)]
    )

    challenger = training.train_challenger(
        positions_df,
        make_df(spark, LEGS, [arrived_leg]),
        at(120),
        str(tmp_path),
        ForestSettings(1, 1),
    )

    assert (
        scored_count.value
        == challenger.data.test_count
        == read_table(spark, str(tmp_path), training.RESIDUALS).count()
    )
    assert challenger.scores["mae"] == 3 and challenger.scores["latency_ms"] > 0
