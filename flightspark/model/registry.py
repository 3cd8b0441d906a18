"""Model registry: tracks all training runs and saved model versions, one of which is in production."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from flightspark.model.forest import DelayModel
from flightspark.model.pipelines import ForestStage, save_pipeline
from flightspark.model.promotion import replay_promotions
from flightspark.sources.folders import HadoopFolder
from flightspark.sources.store import Store, Transaction
from flightspark.tables import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    MODEL_RUNS,
    STRING,
    Table,
    record,
)

MODEL_NAME = "arrival_delay"
# How long a server caches a loaded model before checking the registry again.
MODEL_CACHE_TTL = timedelta(seconds=300)

RUN_LOG = MODEL_RUNS.widened(
    training_rows=LONG,
    test_rows=LONG,
    champion_r2=DOUBLE,
    promoted=BOOLEAN,
    version=INT,
    cutoff=TIMESTAMP,
    folder=STRING,
)
VERSIONS = Table(
    "model_versions",
    record(
        model_name=STRING,
        version=INT,
        run_id=LONG,
        r2=DOUBLE,
        is_production=BOOLEAN,
        folder=STRING,
    ),
)

log = logging.getLogger(__name__)


class ModelUnavailable(LookupError):
    """Raised when the model has no saved version, or the requested version is missing or fails to load."""


@dataclass(frozen=True)
class Run:
    """A row of `RUN_LOG`. The scores are None if there was too little data to train and test."""

    run_id: int
    model_name: str
    run_ts: datetime
    training_rows: int
    test_rows: int
    champion_r2: float
    folder: str
    cutoff: datetime | None = None
    r2: float | None = None
    mae: float | None = None
    mse: float | None = None
    max_error: float | None = None
    latency_ms: float | None = None
    promoted: bool = False
    version: int | None = None


@dataclass(frozen=True)
class ServedModel:
    """A loaded model with its version (`v<number>`), production alias flag and storage path."""

    model: Transformer
    version: str
    is_production: bool
    folder: str


class Registry:
    """Model registry stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = Store(spark, folder)

    def import_history(self, runs: DataFrame) -> DataFrame:
        """Seed a new registry from historical run scores and return the promotion decision for each run."""
        decisions = replay_promotions(runs)
        with self.store.transaction() as txn:
            if not txn.has(RUN_LOG):
                txn.replace(MODEL_RUNS, runs)
                txn.replace(VERSIONS, VERSIONS.padded(decisions.filter("promoted")))
        return decisions

    def runs(self) -> DataFrame:
        """Return the log of all training runs."""
        return self.store.read(RUN_LOG)

    def record(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a log table and return the rows read back from storage. Safe for concurrent writers.

        Each entry is staged in its own directory, outside the manifest, and renamed once the write completes.
        """
        folder = HadoopFolder(
            self.spark,
            f"{self.store.root}/logs/{table.name}/{datetime.now(UTC).date()}",
        )
        entry_name = f"entry-{uuid4().hex}"
        df.select(*table.columns).write.parquet(f"{folder.path}/draft-{entry_name}")
        folder.publish(entry_name, f"{folder.path}/draft-{entry_name}")
        return self.spark.read.schema(table.schema).parquet(
            f"{folder.path}/{entry_name}"
        )

    def recorded(self, table: Table) -> DataFrame:
        """Read all committed entries of a log table."""
        folder = HadoopFolder(self.spark, f"{self.store.root}/logs/{table.name}")
        entry_glob = "*/entry-*"
        if folder.last_name(entry_glob) is None:
            return table.rows(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            f"{folder.path}/{entry_glob}"
        )

    def new_run_folder(self) -> str:
        """Return a unique path for a training run's artifacts."""
        return f"{self.store.root}/runs/{uuid4().hex}"

    def next_run_id(self) -> int:
        """Return the ID for the next run to be logged."""
        return (self.runs().agg(F.max("run_id")).first()[0] or 0) + 1

    def champion(self, model_name: str = MODEL_NAME) -> Row | None:
        """Return the `VERSIONS` row with the model's production alias, if any."""
        return self.store.read(
            VERSIONS, {"model_name": model_name, "is_production": True}
        ).first()

    def next_version(self, model_name: str = MODEL_NAME) -> int:
        """Return the model's next version number. After a rollback, this is not the champion's version plus one."""
        return (
            self.store.read(VERSIONS, {"model_name": model_name})
            .agg(F.max("version"))
            .first()[0]
            or 0
        ) + 1

    def production_scores(
        self, model_name: str = MODEL_NAME
    ) -> dict[str, float | None] | None:
        """Return the champion's scores from its run, or from its `VERSIONS` row if it was trained externally."""
        champion = self.champion(model_name)
        return (
            champion
            and (
                self.store.read(RUN_LOG, {"run_id": champion.run_id}).first()
                or champion
            ).asDict()
        )

    def log_run(self, run: Run, model: DelayModel | None) -> None:
        """Log a training run. A promoted `model` is saved before the production alias is moved to it."""
        folder = self._save(ForestStage(model)) if run.promoted else None
        with self.store.transaction() as txn:
            txn.append(RUN_LOG, RUN_LOG.rows(self.spark, asdict(run)))
            if run.promoted:
                new_version_df = VERSIONS.rows(
                    self.spark, {**asdict(run), "folder": folder}
                )
                _set_production_alias(
                    txn,
                    txn.read(VERSIONS).unionByName(new_version_df),
                    run.model_name,
                    run.version,
                )

    def register(
        self,
        model: Transformer,
        model_name: str = MODEL_NAME,
        r2: float | None = None,
        promote: bool = True,
    ) -> int:
        """Save a model of any type (see `pipelines`) as the next version and return the version number.

        `r2` is the score a trained challenger must beat while this version is in production.
        If omitted, challengers are evaluated as if there were no champion.
        """
        entry = {
            "model_name": model_name,
            "r2": r2,
            "is_production": False,
            "folder": self._save(model),
        }
        with self.store.transaction() as txn:
            version = self.next_version(model_name)
            txn.append(
                VERSIONS, VERSIONS.rows(self.spark, {**entry, "version": version})
            )
            if promote:
                _set_production_alias(txn, txn.read(VERSIONS), model_name, version)
        return version

    def promote(self, version: int, model_name: str = MODEL_NAME) -> None:
        """Promote or roll back to a saved version by moving the production alias. All versions are retained.

        Raises `ModelUnavailable` without making changes if the version is unknown or fails to load.
        """
        with self.store.transaction() as txn:
            version_row = self.store.read(
                VERSIONS, {"model_name": model_name, "version": version}
            ).first()
            if version_row is None or version_row.folder is None:
                raise ModelUnavailable(
                    f"no saved version {version} of {model_name!r} in {self.store.root}"
                )
            try:
                PipelineModel.load(version_row.folder)
            except Exception as error:
                raise ModelUnavailable(
                    f"version {version} in {version_row.folder} does not load"
                ) from error
            _set_production_alias(txn, txn.read(VERSIONS), model_name, version)

    def load(
        self, model_name: str = MODEL_NAME, cached: ServedModel | None = None
    ) -> ServedModel:
        """Load the production version, falling back to the latest saved one. Reuse `cached` if it matches."""
        saved_versions = self.store.read(VERSIONS, {"model_name": model_name}).dropna(
            subset="folder"
        )
        version_row = saved_versions.orderBy(
            desc("is_production"), desc("version")
        ).first()
        if version_row is None:
            raise ModelUnavailable(
                f"no saved version of {model_name!r} in {self.store.root}; train one first"
            )
        model = (
            cached.model
            if cached and cached.folder == version_row.folder
            else PipelineModel.load(version_row.folder)
        )
        return ServedModel(
            model,
            f"v{version_row.version}",
            version_row.is_production,
            version_row.folder,
        )

    def _save(self, model: Transformer) -> str:
        folder = f"{self.store.root}/models/{uuid4().hex}"
        save_pipeline(self.spark, model, folder)
        return folder


def _set_production_alias(
    txn: Transaction, versions: DataFrame, model_name: str, version: int
) -> None:
    has_alias = when(
        col("model_name") == model_name, col("version") == version
    ).otherwise(col("is_production"))
    txn.replace(VERSIONS, versions.withColumn("is_production", has_alias))


class ModelCache:
    """TTL cache that keeps a model loaded for a long-running job and picks up newly promoted versions.

    The `report` callback is invoked after every registry lookup with a success flag.
    """

    def __init__(
        self,
        registry: Registry,
        model_name: str = MODEL_NAME,
        ttl: timedelta = MODEL_CACHE_TTL,
        clock: Callable[[], float] = time.monotonic,
        report: Callable[[bool], None] = lambda loaded: None,
    ):
        self._registry = registry
        self._model_name = model_name
        self._report = report
        self._lifetime = ttl.total_seconds()
        self._clock = clock
        self._held: ServedModel | None = None
        self._looked_up_at = 0.0

    def get(self) -> ServedModel:
        """Return the cached model, refreshing it after the TTL expires. Serve the stale model if the refresh fails."""
        now = self._clock()
        if self._held is None or now - self._looked_up_at > self._lifetime:
            try:
                self._held, self._looked_up_at = (
                    self._registry.load(self._model_name, self._held),
                    now,
                )
                self._report(True)
            except Exception:
                self._report(False)
                if self._held is None:
                    raise
                log.exception(
                    "could not look up %s; keeping %s",
                    self._model_name,
                    self._held.version,
                )
        return self._held
