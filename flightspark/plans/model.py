"""Feature preparation, training, evaluation and scoring for the arrival-delay model."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from flightspark.functions.times import DAY
from flightspark.jobs import load, scoring, training, verification
from flightspark.model import calls, evaluation, features, pipelines
from flightspark.model.encoding import CODE_COLUMNS, Encoder
from flightspark.model.forest import DelayModel
from flightspark.model.promotion import MAX_LATENCY_MS
from flightspark.model.registry import MODEL_NAME, RUN_LOG, Registry
from flightspark.operators.rows import union_by_name
from flightspark.plans.inputs import (
    AS_OF,
    last_poll,
    open_registry,
    open_store,
    read_input_tables,
)
from flightspark.sources.files import read_table
from flightspark.sources.folders import new_temp_path
from flightspark.sources.store import Store
from flightspark.tables import (
    LEGS,
    MODEL_RUNS,
    PENDING_LOADS,
    POSITIONS,
    ROUTES,
    SCORING_CALLS,
    Table,
)


def training_set(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Write the labelled training table from the positions of landed flights, then read it back and return it."""
    return _write_training_set(spark, folder, as_of, out).rows.drop("unique_key")


def split_train_test(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign training rows to deterministic 80/20 train/test splits, one by position and one by flight."""
    return features.training_rows(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of
    ).select(
        "indice",
        "unique_key",
        features.assign_train_test_split("indice").alias("row_split"),
        features.assign_train_test_split("unique_key").alias("flight_split"),
    )


def scoring_features(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the eight model features for every position of the active flights."""
    return features.build_scoring_features(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of
    ).drop("observed_at")


def encode_features(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Fit and save imputation means and category codes on the training set, then encode it and the live positions."""
    live_df = features.live_rows(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of
    )
    datasets = {
        "train": _write_training_set(spark, folder, as_of).rows,
        "score": live_df,
    }
    encoder = Encoder.fit(datasets["train"], out or new_temp_path(spark, "encoder"))
    combined_df = union_by_name(
        *(df.withColumn("dataset", lit(name)) for name, df in datasets.items())
    )
    return encoder.transform(combined_df).select(
        "indice", "dataset", *features.NUMERIC_FEATURES, *CODE_COLUMNS.values()
    )


def baseline_regression_metrics(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the baseline (arrival delay equals departure delay) per callsign and overall."""
    labelled_df = features.training_rows(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of
    )
    return evaluation.scores_by_callsign(evaluation.predict_baseline(labelled_df))


def train_delay_model(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Train a challenger, compare it with the champion of earlier runs, and return its run (empty if skipped)."""
    store, registry = open_registry(spark, folder, out)
    registry.import_history(read_table(spark, folder, MODEL_RUNS))
    run = training.train(store, registry, as_of)
    metric_columns = ["r2", "mae", "mse", "max_error", "latency_ms"]
    return RUN_LOG.rows(spark, *([asdict(run)] if run else [])).select(
        "model_name",
        "training_rows",
        "test_rows",
        *metric_columns,
        "champion_r2",
        "promoted",
        "version",
    )


def retrain_and_promote(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    cutoffs: Iterable[datetime] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Retrain at each cutoff, by default on each of the last three days, and return the log of those runs."""
    store, registry = open_registry(spark, folder, out)
    training.retrain(
        store, registry, as_of, cutoffs or [as_of - days * DAY for days in (2, 1, 0)]
    )
    runs = registry.runs().dropna(subset="cutoff")
    return runs.select(
        "cutoff",
        "training_rows",
        "r2",
        "latency_ms",
        "champion_r2",
        "promoted",
        "version",
    )


def predict_delays(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Promote a newly trained model to production, load it and score the active flights.

    Raises `ModelUnavailable` if there are positions to score, but neither training data nor a saved model.
    """
    predictions = _train_and_predict(*open_registry(spark, folder, out), as_of)
    return predictions.select(
        "indice",
        "unique_key",
        "departure_difference",
        "predicted_delay",
        "model_version",
    )


def replace_served_model(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Score the active flights with the random forest, with a supplied replacement model, and again after a rollback.

    Raises `ModelUnavailable` under the same conditions as `predict_delays`.
    """
    store, registry = open_registry(spark, folder, out)
    predictions_by_stage = {"forest": _train_and_predict(store, registry, as_of)}
    original_champion = registry.champion()
    registry.register(pipelines.build_baseline_model())
    predictions_by_stage["supplied"] = scoring.predict(store, registry, as_of)
    if original_champion:
        registry.promote(original_champion.version)
    predictions_by_stage["restored"] = scoring.predict(store, registry, as_of)

    prediction_struct = struct("predicted_delay", "model_version")
    combined_df = union_by_name(
        *(
            df.withColumn(stage, prediction_struct)
            for stage, df in predictions_by_stage.items()
        )
    )
    return combined_df.groupBy("indice", "unique_key", "departure_difference").agg(
        *(
            F.max(f"{stage}.predicted_delay").alias(f"{stage}_delay")
            for stage in predictions_by_stage
        ),
        array(
            *(F.max(f"{stage}.model_version") for stage in predictions_by_stage)
        ).alias("served_versions"),
    )


def verify_predictions(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Score the active flights, load the pending legs, and compare the predictions with the actual arrivals."""
    return _get_prediction_outcomes(spark, folder, as_of, out).drop(
        "model_version", "observed_at"
    )


def prediction_accuracy(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Aggregate the outcomes of `verify_predictions` by model version, reporting model and baseline error."""
    return verification.accuracy_by_version(
        _get_prediction_outcomes(spark, folder, as_of, out)
    )


def delay_model_residuals(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the residuals of a newly trained model on the test set."""
    return _read_challenger_table(
        spark, _train_challenger(spark, folder, as_of), training.RESIDUALS
    )


def feature_importance(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the eight features by their importance in a newly trained model."""
    return _read_challenger_table(
        spark, _train_challenger(spark, folder, as_of), training.IMPORTANCES
    )


def inference_latency(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure a newly trained model's per-row latency on the full test set and check it against the promotion limit."""
    challenger = _train_challenger(spark, folder, as_of)
    run_record = {
        "model_name": MODEL_NAME,
        "test_rows": challenger.data.test_count,
        **challenger.scores,
    }
    runs = RUN_LOG.rows(spark, run_record).dropna(subset="latency_ms")
    return runs.select(
        "model_name",
        "test_rows",
        "latency_ms",
        (col("latency_ms") < MAX_LATENCY_MS).alias("within_limit"),
    )


def train_by_flight_holdout(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Train with whole flights held out to prevent label leakage, and return the error metrics per leg."""
    split_df = _write_training_set(spark, folder, as_of).rows.withColumn(
        "split", features.assign_train_test_split("unique_key")
    )
    train_df = split_df.filter(col("split") == "train")
    if train_df.isEmpty():
        return evaluation.scores_by_leg(
            split_df.withColumn("prediction", lit(None).cast("double"))
        )
    return evaluation.scores_by_leg(
        DelayModel.fit(train_df, new_temp_path(spark, "model")).transform(split_df)
    )


def promote_challengers(
    spark: SparkSession, folder: str, *, out: str | None = None
) -> DataFrame:
    """Replay champion/challenger promotion over all training runs, and write the resulting registry."""
    return Registry(spark, out or new_temp_path(spark, "registry")).import_history(
        read_table(spark, folder, MODEL_RUNS)
    )


def resolve_served_model(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the model version that served each historical scoring call."""
    return calls.resolve_versions(
        *read_input_tables(spark, folder, SCORING_CALLS, MODEL_RUNS)
    ).drop("predicted_rows")


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the scoring calls that returned predictions, by model and served version."""
    return calls.count_predictions(
        calls.resolve_versions(
            *read_input_tables(spark, folder, SCORING_CALLS, MODEL_RUNS)
        )
    )


def prediction_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cumulative histogram of each model's predicted delays."""
    return calls.prediction_histogram(
        calls.explode_predictions(read_table(spark, folder, SCORING_CALLS))
    )


def _train_and_predict(store: Store, registry: Registry, as_of: datetime) -> DataFrame:
    should_score = training.train(
        store, registry, as_of, force=True
    ) or scoring.has_rows_to_score(store, as_of)
    return (
        scoring.predict(store, registry, as_of)
        if should_score
        else scoring.CALL_LOG.rows(store.spark)
    )


def _get_prediction_outcomes(
    spark: SparkSession, folder: str, as_of: datetime, out: str | None
) -> DataFrame:
    """Score the active flights, load the pending legs, and return the prediction outcomes.

    Scoring is skipped if the store already has predictions or applied leg loads, since its legs may have landed by now.
    """
    store, registry = open_registry(
        spark, folder, open_store(spark, folder, out, ROUTES).root
    )
    if registry.recorded(scoring.CALL_LOG).isEmpty() and not store.has(
        load.APPLIED_LEG_LOADS
    ):
        _train_and_predict(store, registry, as_of)
    pending_loads = read_table(spark, folder, PENDING_LOADS)
    load.load_routes_and_legs(store, pending_loads)
    verification.verify_predictions(
        store, registry.recorded(scoring.CALL_LOG), last_poll(pending_loads) or as_of
    )
    return store.read(verification.OUTCOMES)


def _write_training_set(
    spark: SparkSession, folder: str, as_of: datetime, out: str | None = None
) -> training.TrainingSet:
    path = out or new_temp_path(spark, "training-set")
    return training.write_training_set(
        *read_input_tables(spark, folder, POSITIONS, LEGS), as_of, path
    )


def _train_challenger(
    spark: SparkSession, folder: str, as_of: datetime
) -> training.Challenger:
    return training.train_challenger(
        *read_input_tables(spark, folder, POSITIONS, LEGS),
        as_of,
        new_temp_path(spark, "challenger"),
    )


def _read_challenger_table(
    spark: SparkSession, challenger: training.Challenger, table: Table
) -> DataFrame:
    return (
        read_table(spark, challenger.folder, table)
        if challenger.model
        else table.rows(spark)
    )
