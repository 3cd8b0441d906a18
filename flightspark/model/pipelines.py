"""Wrap delay models as MLlib pipelines so that every model type is saved, loaded and applied the same way.

A delay model is a `Transformer` that adds a numeric `prediction` column to a DataFrame with the eight feature columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from flightspark.model.features import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    MINUTES_PER_DAY,
    NUMERIC_FEATURES,
)
from flightspark.model.forest import DelayModel
from flightspark.tables import DOUBLE, STRING, Table, record

FEATURES = Table(
    "features",
    record(
        **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
        **dict.fromkeys(CATEGORICAL_FEATURES, STRING),
    ),
)


class UnsuitableModel(ValueError):
    """Raised when a model cannot be saved or does not produce a delay prediction from the features."""


class ForestStage(Transformer, MLWritable, MLReadable):
    """Pipeline stage that wraps `DelayModel` and is saved with its feature means, category codes and bin edges."""

    def __init__(self, model: DelayModel):
        super().__init__()
        self.model = model

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


def build_baseline_model() -> Transformer:
    """Return the `evaluation.predict_baseline` logic as a model that can be deployed to production."""
    day_rollover_sql = (
        f"if(departure_difference > {MINUTES_PER_DAY // 2}, {MINUTES_PER_DAY}, 0)"
    )
    return SQLTransformer(
        statement=f"SELECT *, departure_difference - {day_rollover_sql} AS prediction FROM __THIS__"
    )


def with_prediction(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the model's `prediction` to `df`. The model runs on a copy of the features, so it cannot alter input columns."""
    features_df = df.select(*FEATURE_COLUMNS, struct("*").alias("_scored_row"))
    return model.transform(features_df).select(
        "_scored_row.*", col("prediction").cast("double")
    )


def save_pipeline(spark: SparkSession, model: Transformer, folder: str) -> None:
    """Validate a model and save it to a new `folder`. Raise `UnsuitableModel` if validation fails."""
    pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
    if unwritable_stages := [
        type(stage).__name__
        for stage in pipeline.stages
        if not isinstance(stage, MLWritable)
    ]:
        raise UnsuitableModel(
            f"cannot save {', '.join(unwritable_stages)}: every stage must be MLWritable"
        )
    try:
        with_prediction(pipeline, FEATURES.rows(spark))
    except (AnalysisException, IllegalArgumentException) as error:
        raise UnsuitableModel(
            f"a model must keep its input columns and add a numeric `prediction` from {FEATURE_COLUMNS}"
        ) from error
    pipeline.write().save(folder)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.model.save(path)


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestStage:
        return ForestStage(DelayModel.load(self.sparkSession, path))
