"""Verification job: evaluate in-flight predictions against actual arrival delays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
    when,
)

from flightspark.jobs.leg_index import lookup_candidate_legs
from flightspark.model.features import LABEL, corrected_departure_delay
from flightspark.operators.joins import lookup_join, semi_join
from flightspark.operators.schedule import PLAUSIBLE_DELAY_RANGE, classify_legs
from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store, collect_days
from flightspark.tables import DOUBLE, TIMESTAMP, LONG, STRING, Table, record

LANDED = "landed"
OUTLIER = "outlier"
WAITING = "waiting"
LOST = "lost"

# One row per leg. `observed_at` and `model_version` come from the leg's latest prediction.
OUTCOMES = Table(
    "prediction_outcomes",
    record(
        unique_key=STRING,
        predictions=LONG,
        mean_prediction=DOUBLE,
        last_prediction=DOUBLE,
        outcome=STRING,
        arrival_difference=DOUBLE,
        mae=DOUBLE,
        baseline_error=DOUBLE,
        model_version=STRING,
        observed_at=TIMESTAMP,
    ),
    dated_by="observed_at",
)


def verify_predictions(store: Store, predictions: DataFrame, as_of: datetime) -> None:
    """Upsert `OUTCOMES` for the legs in `predictions`, as written by the scoring jobs.

    A leg's outcome is `landed`, `outlier` (landed with an implausible delay), `waiting` (still in flight) or `lost`.
    The first two are final and are re-evaluated only if the leg gets new predictions. `predictions` may omit legs,
    such as old ones, but must contain every prediction for each leg it includes.
    """
    with StagingArea(store.spark) as staging, store.transaction() as txn:
        existing = txn.read(OUTCOMES, collect_days(OUTCOMES, predictions))
        finalized = existing.filter(col("outcome").isin(LANDED, OUTLIER))
        prediction_counts = predictions.groupBy("unique_key").agg(
            count("*").alias("predictions")
        )
        pending = staging.stage(
            prediction_counts.join(
                finalized, ["unique_key", "predictions"], "left_anti"
            )
        )
        legs = semi_join(lookup_candidate_legs(txn, pending), pending, ["unique_key"])
        updates = staging.stage(
            evaluate_predictions(
                semi_join(predictions, pending, ["unique_key"]), legs, as_of
            )
        )

        affected_days = collect_days(
            OUTCOMES, updates, semi_join(existing, pending, ["unique_key"])
        )
        unchanged = txn.read(OUTCOMES, affected_days).join(
            pending, "unique_key", "left_anti"
        )
        txn.replace_days(OUTCOMES, affected_days, unchanged.unionByName(updates))


def evaluate_predictions(
    predictions: DataFrame, legs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one `OUTCOMES` row for each leg in `predictions`.

    For a landed leg, `mae` is the mean absolute error of its predictions. `baseline_error` is the absolute error of
    assuming that the arrival delay equals the departure delay known at the time of the latest prediction.
    """
    predicted = col("predicted_delay")
    actual = col(LABEL)
    is_done = col("leg_class") == "done"
    arrivals = classify_legs(legs, as_of).select(
        "unique_key", "leg_class", when(is_done, actual).alias(LABEL)
    )
    prediction_struct = struct(
        "observed_at",
        "indice",
        "model_version",
        predicted,
        corrected_departure_delay().alias("baseline"),
    )
    by_leg = lookup_join(predictions, arrivals, ["unique_key"]).groupBy(
        "unique_key", "leg_class", LABEL
    )
    # Guard against rounding error: clamp the mean to [min, max], and keep the MAE at or above the error of the mean.
    mean = least(greatest(avg(predicted), F.min(predicted)), F.max(predicted))
    leg_stats = by_leg.agg(
        count("*").alias("predictions"),
        mean.alias("mean_prediction"),
        greatest(avg(F.abs(predicted - actual)), F.abs(mean - actual)).alias("mae"),
        F.max(prediction_struct).alias("last"),
    )
    is_landed = actual.between(*PLAUSIBLE_DELAY_RANGE)
    outcome = (
        when(is_landed, LANDED)
        .when(is_done, OUTLIER)
        .when(col("leg_class") == "current", WAITING)
        .otherwise(LOST)
    )
    output_columns = {
        "last_prediction": col("last.predicted_delay"),
        "outcome": outcome,
        "mae": when(is_landed, col("mae")),
        "baseline_error": when(is_landed, F.abs(col("last.baseline") - actual)),
        "model_version": col("last.model_version"),
        "observed_at": col("last.observed_at"),
    }
    return leg_stats.withColumns(output_columns).select(*OUTCOMES.columns)


def accuracy_by_version(outcomes: DataFrame) -> DataFrame:
    """Return leg counts by outcome for each model version, with the model and baseline MAE over landed legs."""
    return outcomes.groupBy("model_version").agg(
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (LANDED, OUTLIER, WAITING, LOST)
        ),
        avg("mae").alias("mae"),
        avg("baseline_error").alias("baseline_mae"),
    )
