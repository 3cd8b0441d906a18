"""Arrival-delay model consisting of a feature encoder and a random forest."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint, struct, when

from flightspark.functions.numbers import finite_or_null
from flightspark.model.encoding import CODE_COLUMNS, Encoder
from flightspark.model.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SEED,
)
from flightspark.model.growing import train_forest
from flightspark.model.trees import Trees
from flightspark.session import hash_joins, memory_per_core_mb
from flightspark.sources.folders import HadoopFolder, shared_folder

# MLlib training uses about 1 KB of memory per row. Above this row count, `train_forest` is used instead.
MAX_MLLIB_ROWS = 200_000
# Each task sends statistics for every active node of every tree, which costs about as much as reading this many rows.
ROWS_WORTH_A_TASK = 1_500
# Bounds on per-task memory for those statistics. More memory means fewer passes over the data.
MIN_STATISTICS_MB = 32
MAX_STATISTICS_MB = 512

# Maximum number of bins per feature.
BINS = 32

_INPUTS = [*NUMERIC_FEATURES, *CODE_COLUMNS.values()]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and the seed for bootstrap sampling."""

    trees: int = 100
    max_depth: int = 10
    seed: int = SEED


@dataclass(frozen=True)
class DelayModel:
    """Predicts the arrival delay in minutes from the eight features of a position record.

    Training is deterministic across clusters for the same data and seed. `delay_edges` holds the bin edges for the
    departure delay. `trees` holds the trees of `forest` in a layout optimized for scoring.
    """

    encoder: Encoder
    delay_edges: list[float]
    forest: RandomForestRegressionModel
    trees: Trees

    @classmethod
    def fit(
        cls, df: DataFrame, folder: str, settings: ForestSettings = ForestSettings()
    ) -> DelayModel:
        """Fit the encoder and forest on labeled data, writing the category codes and forest to a new `folder`."""
        spark = df.sparkSession
        shared_folder(spark)
        df = _mask_infinities(df)
        encoder = Encoder.fit(df, f"{folder}/encoder")
        edges = _learn_delay_edges(df)
        row_count = df.count()
        encoded_df = encoder.transform(df)
        path = f"{folder}/forest"
        if row_count > MAX_MLLIB_ROWS:
            forest = _fit_from_histograms(encoded_df, row_count, edges, settings, path)
        else:
            forest = _fit_with_mllib(encoded_df, row_count, edges, settings)
            forest.write().save(path)
        return cls(encoder, edges, forest, Trees.read(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DelayModel:
        """Load a saved model from `folder`."""
        edges = json.loads(HadoopFolder(spark, folder).read_text("delay_edges.json"))
        forest = RandomForestRegressionModel.load(f"{folder}/forest")
        return cls(
            Encoder.load(spark, f"{folder}/encoder"),
            edges,
            forest,
            Trees.read(spark, f"{folder}/forest"),
        )

    def save(self, folder: str) -> None:
        """Save all model artifacts to `folder`: feature means, category codes, bin edges and the forest."""
        self.encoder.save(f"{folder}/encoder")
        HadoopFolder(self.encoder.codes.sparkSession, folder).publish_text(
            "delay_edges.json", json.dumps(self.delay_edges)
        )
        self.forest.write().save(f"{folder}/forest")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to `df`, leaving the input columns unchanged."""
        features_df = _mask_infinities(
            df.select(
                struct("*").alias("_row"), *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
            )
        )
        binned_df = _with_delay_bin(
            self.encoder.transform(features_df), self.delay_edges
        )
        return binned_df.select(
            "_row.*", self.trees.prediction(_INPUTS).alias("prediction")
        )

    def importances(self) -> list[tuple[str, str, float, int]]:
        """Return (feature, type, importance, rank) tuples. Importance is the share of the squared error reduction."""
        feature_types = {
            **dict.fromkeys(NUMERIC_FEATURES, "numeric"),
            **dict.fromkeys(CATEGORICAL_FEATURES, "categorical"),
        }
        scores = dict(
            zip(feature_types, self.forest.featureImportances.toArray().tolist())
        )
        ranked = sorted(scores, key=lambda feature: (-scores[feature], feature))
        return [
            (feature, feature_types[feature], scores[feature], rank)
            for rank, feature in enumerate(ranked, start=1)
        ]


def _mask_infinities(df: DataFrame) -> DataFrame:
    """Replace non-finite numeric features with null, because the forest rejects infinite values."""
    return df.withColumns(
        {name: finite_or_null(col(name)) for name in NUMERIC_FEATURES}
    )


def _with_delay_bin(encoded_df: DataFrame, delay_edges: list[float]) -> DataFrame:
    def build_bin_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        is_above_edge = col("departure_difference") > delay_edges[mid]
        return when(is_above_edge, build_bin_search(mid + 1, high)).otherwise(
            build_bin_search(low, mid)
        )

    return encoded_df.withColumn(
        "departure_difference", build_bin_search(0, len(delay_edges))
    )


def _fit_with_mllib(
    encoded_df: DataFrame, size: int, delay_edges: list[float], settings: ForestSettings
) -> RandomForestRegressionModel:
    # Bootstrap sampling depends on row position within a partition, so a recomputed task must see the same
    # order. This sort order also groups rows that follow the same branches, which speeds up training.
    partitioned_df = encoded_df.repartition(
        max(math.isqrt(size // ROWS_WORTH_A_TASK), 1), "indice"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "departure_difference", "callsign_code", "icao24_code", "indice"
    )
    regressor = RandomForestRegressor(
        labelCol=LABEL,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy="all",
        maxBins=BINS,
        cacheNodeIds=True,
        maxMemoryInMB=min(
            max(memory_per_core_mb(encoded_df.sparkSession) // 2, MIN_STATISTICS_MB),
            MAX_STATISTICS_MB,
        ),
    )
    assembler = VectorAssembler(inputCols=_INPUTS, outputCol="features")
    return regressor.fit(
        assembler.transform(_with_delay_bin(sorted_df, delay_edges)).select(
            "features", LABEL
        )
    )


def _fit_from_histograms(
    encoded_df: DataFrame,
    size: int,
    delay_edges: list[float],
    settings: ForestSettings,
    path: str,
) -> RandomForestRegressionModel:
    delay_thresholds = [bin_idx + 0.5 for bin_idx in range(len(delay_edges))]
    feature_thresholds = {
        **dict.fromkeys(_INPUTS),
        "departure_difference": delay_thresholds,
    }
    binned_df = _with_delay_bin(encoded_df, delay_edges)
    with hash_joins(encoded_df.sparkSession):
        train_forest(
            binned_df,
            size,
            "indice",
            feature_thresholds,
            LABEL,
            path,
            bins=BINS,
            **asdict(settings),
        )
    return RandomForestRegressionModel.load(path)


def _learn_delay_edges(df: DataFrame) -> list[float]:
    """Compute bin edges for the departure delay using supervised binning.

    MLlib's equal-frequency binning puts all long delays, which cause most of the squared error, in the top bin.
    Instead, start with one bin per minute and repeatedly merge the adjacent pair that adds the least error.
    A delay is the difference between two times of day, so only a few thousand rows are collected to the driver.
    """
    minute_stats_df = (
        df.groupBy(rint("departure_difference").alias("minute"))
        .agg(count("*"), F.sum(LABEL))
        .dropna()
    )
    minutes, counts, label_sums = (
        np.array(sorted(minute_stats_df.collect()), float).reshape(-1, 3).T
    )
    edges = (minutes[:-1] + minutes[1:]) / 2
    while len(counts) >= BINS:
        merge_costs = np.diff(label_sums / counts) ** 2 / (
            1 / counts[:-1] + 1 / counts[1:]
        )
        merge_idx = merge_costs.argmin()
        counts[merge_idx + 1] += counts[merge_idx]
        label_sums[merge_idx + 1] += label_sums[merge_idx]
        edges, counts, label_sums = (
            np.delete(values, merge_idx) for values in (edges, counts, label_sums)
        )
    return edges.tolist()
