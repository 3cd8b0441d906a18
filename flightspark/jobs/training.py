"""Training job: prepare the data, fit and evaluate a challenger model, and promote it if it beats the champion."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from flightspark.functions.times import as_utc
from flightspark.jobs.reporting import publish_gauges
from flightspark.model.evaluation import regression_scores, compute_residuals
from flightspark.model.features import LABEL, assign_train_test_split, training_rows
from flightspark.model.forest import DelayModel, ForestSettings
from flightspark.model.promotion import NO_CHAMPION_R2, should_promote
from flightspark.model.registry import MODEL_NAME, RUN_LOG, Registry, Run
from flightspark.monitoring.gauges import score_gauges, training_gauges
from flightspark.session import hash_joins, side_jobs
from flightspark.sources.files import read_table, table_path
from flightspark.sources.folders import materialize_parquet
from flightspark.sources.store import Store
from flightspark.tables import DOUBLE, INT, LEGS, LONG, POSITIONS, STRING, Table, record

# Artifacts saved in each run directory for later analysis.
RESIDUALS = Table(
    "residuals",
    record(indice=LONG, arrival_difference=DOUBLE, prediction=DOUBLE, residual=DOUBLE),
)
IMPORTANCES = Table(
    "importances",
    record(feature=STRING, kind=STRING, importance=DOUBLE, importance_rank=INT),
)

# The other training columns have such high cardinality that Parquet dictionary encoding costs more than the write itself.
_LOW_CARDINALITY_COLUMNS = ["global_condition", "departure_difference", LABEL]
_DICTIONARY_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    **{
        f"parquet.enable.dictionary#{name}": "true" for name in _LOW_CARDINALITY_COLUMNS
    },
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Training data materialized as Parquet, with its total and held-out test row counts."""

    rows: DataFrame
    row_count: int
    test_count: int

    @property
    def skip_training(self) -> bool:
        """Whether the train or test split is empty."""
        return self.test_count in (0, self.row_count)

    def side(self, split: str) -> DataFrame:
        """Return the `train` or `test` split."""
        return self.rows.filter(assign_train_test_split("indice") == split)


@dataclass(frozen=True)
class Challenger:
    """The result of a training run in `folder`. It has no model or scores if training was skipped."""

    folder: str
    data: TrainingSet
    model: DelayModel | None = None
    scores: dict[str, float] = field(default_factory=dict)


def write_training_set(
    positions: DataFrame, legs: DataFrame, as_of: datetime, path: str
) -> TrainingSet:
    """Write the training data to a new `path` and read it back. Row counts are collected during the write."""
    observation = Observation()
    test_count = count_if(assign_train_test_split("indice") == "test").alias(
        "test_count"
    )
    training_df = training_rows(positions, legs, as_of).observe(
        observation, count("*").alias("row_count"), test_count
    )
    with hash_joins(positions.sparkSession):
        dataset = TrainingSet(
            materialize_parquet(training_df, path, _DICTIONARY_ENCODING_OPTIONS),
            **observation.get,
        )
    log.info(
        "training set has %d rows%s",
        dataset.row_count,
        "; too few, training is skipped" if dataset.skip_training else "",
    )
    return dataset


def train_challenger(
    positions: DataFrame,
    legs: DataFrame,
    as_of: datetime,
    run_dir: str,
    settings: ForestSettings = ForestSettings(),
    on_prepared: Callable[[TrainingSet], None] = lambda dataset: None,
) -> Challenger:
    """Fit a model and evaluate it on the test split, writing the data, `RESIDUALS` and `IMPORTANCES` to a new `run_dir`."""
    spark = positions.sparkSession
    dataset = write_training_set(
        positions, legs, as_of, f"{run_dir}/training_set.parquet"
    )
    on_prepared(dataset)
    if dataset.skip_training:
        return Challenger(run_dir, dataset)
    model = DelayModel.fit(dataset.side("train"), f"{run_dir}/model", settings)

    with hash_joins(spark):
        # Persist the predictions from the timed run so that writing them does not score every row again.
        scored_df = compute_residuals(model.transform(dataset.side("test"))).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            start_time = time.perf_counter()
            scored_df.write.format("noop").mode("overwrite").save()
            latency_ms = 1000 * (time.perf_counter() - start_time) / dataset.test_count
            scored_df.write.parquet(table_path(run_dir, RESIDUALS))
        finally:
            scored_df.unpersist()

    importances = (dict(zip(IMPORTANCES.columns, row)) for row in model.importances())
    IMPORTANCES.rows(spark, *importances).write.parquet(
        table_path(run_dir, IMPORTANCES)
    )
    scores = (
        read_table(spark, run_dir, RESIDUALS)
        .agg(*regression_scores())
        .drop("row_count", "rmse")
        .first()
    )
    return Challenger(
        run_dir, dataset, model, {**scores.asDict(), "latency_ms": latency_ms}
    )


def log_and_promote_challenger(
    registry: Registry,
    challenger: Challenger,
    cutoff: datetime | None = None,
    force: bool = False,
) -> Run:
    """Log a challenger's run, and promote it if it beats the champion or `force` is set."""
    champion = registry.champion()
    run = Run(
        run_id=registry.next_run_id(),
        model_name=MODEL_NAME,
        run_ts=datetime.now(UTC),
        training_rows=challenger.data.row_count,
        test_rows=challenger.data.test_count,
        champion_r2=(
            NO_CHAMPION_R2 if champion is None or champion.r2 is None else champion.r2
        ),
        folder=challenger.folder,
        cutoff=cutoff,
        **challenger.scores,
    )
    if challenger.model and (
        force or should_promote(run.r2, run.latency_ms, run.champion_r2)
    ):
        run = replace(run, promoted=True, version=registry.next_version())
    registry.log_run(run, challenger.model)
    return run


def train(
    store: Store,
    registry: Registry,
    as_of: datetime,
    settings: ForestSettings = ForestSettings(),
    force: bool = False,
) -> Run | None:
    """Train a challenger on the store's history and compare it with the champion. Return the run, or None if skipped.

    The training set size and then the scores are published to the store as gauges.
    """
    challenger = _train_with_gauges(
        store, registry, store.read(LEGS), as_of, as_of, settings
    )
    if challenger.model is None:
        return None
    return _publish_run_gauges(
        store, registry, log_and_promote_challenger(registry, challenger, force=force)
    )


def retrain(
    store: Store,
    registry: Registry,
    as_of: datetime,
    cutoffs: Iterable[datetime],
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Train once per cutoff on the legs last updated at or before it, skipping cutoffs already in the run log."""
    for cutoff in sorted(map(as_utc, cutoffs)):
        if registry.store.read(
            RUN_LOG, {"model_name": MODEL_NAME, "cutoff": cutoff}
        ).isEmpty():
            legs = store.read(LEGS).filter(col("last_update") <= cutoff)
            challenger = _train_with_gauges(
                store, registry, legs, as_of, cutoff, settings
            )
            _publish_run_gauges(
                store,
                registry,
                log_and_promote_challenger(registry, challenger, cutoff),
            )


def _train_with_gauges(
    store: Store,
    registry: Registry,
    legs: DataFrame,
    as_of: datetime,
    reported_at: datetime,
    settings: ForestSettings,
) -> Challenger:
    with side_jobs(store.spark) as submit:

        def publish_dataset_size(dataset: TrainingSet) -> None:
            submit(
                publish_gauges,
                store,
                training_gauges(store.spark, dataset.row_count, reported_at),
            )

        return train_challenger(
            store.read(POSITIONS),
            legs,
            as_of,
            registry.new_run_folder(),
            settings,
            publish_dataset_size,
        )


def _publish_run_gauges(store: Store, registry: Registry, run: Run) -> Run:
    scores = {
        "challenger": asdict(run),
        "production": asdict(run) if run.promoted else registry.production_scores(),
    }
    publish_gauges(store, score_gauges(store.spark, MODEL_NAME, run.run_ts, **scores))
    return run
