"""Scoring job: predict the arrival delay for every position of each active flight."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flightspark.functions.numbers import to_hundredths
from flightspark.functions.times import to_timestamp_column
from flightspark.jobs.reporting import publish_gauges
from flightspark.model.features import build_scoring_features
from flightspark.model.pipelines import with_prediction
from flightspark.model.registry import MODEL_NAME, ModelCache, Registry, ServedModel
from flightspark.monitoring.gauges import model_load_gauges
from flightspark.operators.joins import semi_join
from flightspark.operators.schedule import current_legs
from flightspark.sources.files import repartition_across_cores
from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store
from flightspark.tables import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    LEGS,
    LONG,
    POSITIONS,
    STRING,
    Table,
    record,
)

PREDICTION_FIELDS = dict(
    indice=LONG,
    unique_key=STRING,
    observed_at=TIMESTAMP,
    departure_difference=DOUBLE,
    prediction=DOUBLE,
    predicted_delay=DOUBLE,
    model_version=STRING,
)

# Both logs are stored in the model registry. A call logs one row per prediction, so an empty call logs no rows.
CALL_LOG = Table(
    "call_log",
    record(call_id=STRING, called_at=TIMESTAMP, model_name=STRING, **PREDICTION_FIELDS),
)
MODEL_LOADS = Table(
    "model_loads",
    record(
        called_at=TIMESTAMP,
        model_name=STRING,
        model_version=STRING,
        production_loaded=BOOLEAN,
    ),
)


def score(served_model: ServedModel, features: DataFrame) -> DataFrame:
    """Add the raw `prediction`, `predicted_delay` rounded to two decimals, and `model_version` columns."""
    return with_prediction(served_model.model, features).withColumns(
        {
            "predicted_delay": to_hundredths(col("prediction")),
            "model_version": lit(served_model.version),
        }
    )


def has_rows_to_score(store: Store, as_of: datetime) -> bool:
    """Return whether there are any positions to score."""
    return not build_scoring_features(
        store.read(POSITIONS), store.read(LEGS), as_of
    ).isEmpty()


def get_rows_to_score(store: Store, as_of: datetime, staging: StagingArea) -> DataFrame:
    """Build the scoring features for a store. The result is valid until `staging` is closed.

    Few legs are active, but Spark estimates their size from the full table and would shuffle every position for the
    join. Staging them gives Spark an accurate size. Their positions are concentrated in the newest few files, so the
    result is repartitioned.
    """
    legs = store.read(LEGS)
    active_legs = staging.stage(
        semi_join(legs, current_legs(legs, as_of), ["unique_key"])
    )
    return repartition_across_cores(
        build_scoring_features(store.read(POSITIONS), active_legs, as_of), "indice"
    )


def create_monitored_model_cache(
    store: Store, registry: Registry, server_name: str, model_name: str = MODEL_NAME
) -> ModelCache:
    """Create a `ModelCache` that publishes the outcome of each lookup as a gauge for `server_name`."""

    def report_load_status(loaded: bool) -> None:
        publish_gauges(
            store,
            model_load_gauges(
                store.spark, model_name, server_name, loaded, datetime.now(UTC)
            ),
        )

    return ModelCache(registry, model_name, report=report_load_status)


def predict(
    store: Store,
    registry: Registry,
    as_of: datetime,
    model_name: str = MODEL_NAME,
    server_name: str = "batch",
) -> DataFrame:
    """Score the store's active flights, log the predictions to `CALL_LOG`, and return the logged rows.

    Raises `ModelUnavailable` if the registry has no saved version. Whether or not it succeeds, the load attempt
    is recorded in `MODEL_LOADS` and published as a gauge for `server_name`.
    """
    called_at = datetime.now(UTC)
    load_attempt = {
        "called_at": called_at,
        "model_name": model_name,
        "production_loaded": False,
    }
    try:
        served_model = registry.load(model_name)
        load_attempt.update(
            model_version=served_model.version,
            production_loaded=served_model.is_production,
        )
    finally:
        registry.record(MODEL_LOADS, MODEL_LOADS.rows(store.spark, load_attempt))
        publish_gauges(
            store,
            model_load_gauges(
                store.spark,
                model_name,
                server_name,
                "model_version" in load_attempt,
                called_at,
            ),
        )

    call_columns = {
        "call_id": lit(str(uuid4())),
        "called_at": to_timestamp_column(called_at),
        "model_name": lit(model_name),
    }
    with StagingArea(store.spark) as staging:
        predictions = score(served_model, get_rows_to_score(store, as_of, staging))
        return registry.record(CALL_LOG, predictions.withColumns(call_columns))
