"""Regression metrics and a baseline for the delay model. Metrics expect labelled rows with a `prediction` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, sqrt, var_pop, when

from flightspark.model.features import LABEL, corrected_departure_delay


def residual() -> Column:
    """Return the label minus the prediction."""
    return col(LABEL).cast("double") - col("prediction")


def regression_scores() -> list[Column]:
    """Return aggregates that compute all metrics in one pass. With constant labels, `r2` is 1 for a perfect fit, else 0."""
    mse = avg(residual() * residual())
    r2 = (
        when(F.min(LABEL) < F.max(LABEL), 1 - mse / var_pop(LABEL))
        .when(mse == 0, 1.0)
        .otherwise(0.0)
    )
    return [
        count("*").alias("row_count"),
        r2.alias("r2"),
        avg(F.abs(residual())).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        F.max(F.abs(residual())).alias("max_error"),
    ]


def compute_residuals(predictions: DataFrame) -> DataFrame:
    """Return the label, prediction and residual for each row."""
    return predictions.select(
        "indice", col(LABEL).cast("double"), "prediction", residual().alias("residual")
    )


def scores_by_callsign(predictions: DataFrame) -> DataFrame:
    """Compute metrics per callsign, plus an overall row with scope `all` and an empty callsign."""
    scope = when(grouping("callsign") == 1, "all").otherwise("callsign")
    scores = predictions.rollup("callsign").agg(
        scope.alias("scope"), *regression_scores()
    )
    return scores.fillna({"callsign": ""}).select(
        "scope", *scores.drop("scope").columns
    )


def scores_by_leg(predictions: DataFrame) -> DataFrame:
    """Compute the position count, label, mean prediction and mean absolute error per leg and `split`."""
    return predictions.groupBy("unique_key", "split").agg(
        count("*").alias("positions"),
        F.max(LABEL).cast("double").alias(LABEL),
        avg("prediction").alias("mean_prediction"),
        avg(F.abs(residual())).alias("mae"),
    )


def predict_baseline(df: DataFrame) -> DataFrame:
    """Add a naive baseline `prediction`: the arrival delay equals the departure delay."""
    return df.withColumn("prediction", corrected_departure_delay())
