"""Tests for batch inference with a saved random forest."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from flightspark.model.trees import Trees


@pytest.mark.parametrize("depth", [0, 6])
def test_batch_predictions_match_mllib_exactly(spark, tmp_path, depth):
    assemble = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform
    train_df = spark.range(900).selectExpr(
        "id % 7 AS a", "id % 23 AS b", "if(id % 7 = 0, 9, sin(id)) AS label"
    )
    model = RandomForestRegressor(numTrees=9, maxDepth=depth, seed=1).fit(
        assemble(train_df)
    )
    model.write().save(str(tmp_path / "forest"))

    # Half-integer feature values fall exactly on the split thresholds.
    scored_df = model.transform(
        assemble(
            spark.range(2000).selectExpr("id % 19 / 2 - 1 AS a", "id % 53 / 2 - 1 AS b")
        )
    )
    predictions = scored_df.select(
        "prediction", Trees.read(spark, str(tmp_path / "forest")).prediction(["a", "b"])
    ).collect()

    assert [actual for _, actual in predictions] == [
        expected for expected, _ in predictions
    ]
