"""Feature encoding: mean imputation for numeric features and ordinal encoding for categorical ones.

Callsign and aircraft cardinality grows with the data, so the codes live in a lookup table built by a distributed
sort and applied with joins. MLlib's `StringIndexer` would hold them all in a single process.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, zeroifnull

from flightspark.functions.numbers import nan_to_null
from flightspark.model.features import NUMERIC_FEATURES
from flightspark.operators.joins import lookup_join
from flightspark.operators.ordering import number_rows_per_key
from flightspark.operators.rows import union_by_name
from flightspark.sources.folders import HadoopFolder
from flightspark.tables import LONG, STRING, record

CODE_COLUMNS = {
    "callsign": "callsign_code",
    "icao24": "icao24_code",
    "global_condition": "condition_code",
}
UNSEEN_CODE = -1

_CODES_SCHEMA = record(value=STRING, code=LONG, feature=STRING)


@dataclass(frozen=True)
class Encoder:
    """Fitted numeric feature means and ordinal codes (each category's index among its feature's sorted values)."""

    means: dict[str, float]
    codes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> Encoder:
        """Fit on `train_df` and save the encoder to a new `folder`. A feature that is always missing gets mean 0."""
        means = train_df.agg(
            *(
                zeroifnull(avg(nan_to_null(col(name)))).alias(name)
                for name in NUMERIC_FEATURES
            )
        )
        categories = (
            train_df.unpivot([], list(CODE_COLUMNS), "feature", "value")
            .dropna()
            .distinct()
        )
        codes = number_rows_per_key(categories, ["feature"], ["value"], "code", start=0)
        cls(means.first().asDict(), codes).save(folder)
        return cls.load(train_df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoder:
        """Load the encoder saved in `folder`.

        Each feature's partition is scanned separately. Otherwise Spark would estimate the few weather conditions
        at the size of the whole code table and shuffle every row for that join.
        """
        means = json.loads(HadoopFolder(spark, folder).read_text("means.json"))
        codes_dir = HadoopFolder(spark, f"{folder}/codes")
        reader = spark.read.schema(_CODES_SCHEMA)
        scans = [
            reader.parquet(f"{codes_dir.path}/{name}").withColumn(
                "feature", lit(name.removeprefix("feature="))
            )
            for name in codes_dir.names("feature=*")
        ]
        return cls(
            means, union_by_name(*scans) if scans else reader.parquet(codes_dir.path)
        )

    def save(self, folder: str) -> None:
        """Write the means and the codes to a new `folder`."""
        self.codes.write.partitionBy("feature").parquet(f"{folder}/codes")
        HadoopFolder(self.codes.sparkSession, folder).publish_text(
            "means.json", json.dumps(self.means)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute numeric features and add the code columns. Null and unseen categories map to `UNSEEN_CODE`."""
        for feature, code_col in CODE_COLUMNS.items():
            codes = self.codes.filter(col("feature") == feature)
            df = lookup_join(
                df,
                codes.select(col("value").alias(feature), col("code").alias(code_col)),
                [feature],
            )
        imputed_cols = {
            name: coalesce(nan_to_null(col(name).cast("double")), lit(mean))
            for name, mean in self.means.items()
        }
        return df.withColumns(imputed_cols).fillna(
            UNSEEN_CODE, list(CODE_COLUMNS.values())
        )
