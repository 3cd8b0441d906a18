"""Tests that encoding shuffles rows only for lookup tables too large to broadcast."""

from pyspark.sql.functions import lit

from flightspark.model.encoding import CODE_COLUMNS, UNSEEN_CODE, Encoder
from flightspark.model.features import NUMERIC_FEATURES
from tests.support import values


def test_only_high_cardinality_feature_uses_shuffle_join(
    spark, tmp_path, configured, capsys
):
    categorical_exprs = (
        "md5(string(id)) AS callsign",
        "string(id % 3) AS icao24",
        "'Sunny' AS global_condition",
    )
    df = spark.range(5000).selectExpr(
        *categorical_exprs, *(f"double(id) AS {name}" for name in NUMERIC_FEATURES)
    )
    encoder = Encoder.fit(df, str(tmp_path))
    configured({"spark.sql.autoBroadcastJoinThreshold": "20k"})

    encoded_df = encoder.transform(df)

    encoded_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1
    assert values(
        encoded_df.select("icao24_code", "condition_code").distinct(), "*"
    ) == [(0, 0), (1, 0), (2, 0)]


def test_all_null_features_are_encoded_as_unseen(spark, tmp_path):
    null_df = spark.range(1).withColumns(dict.fromkeys(NUMERIC_FEATURES, lit(1.0)))
    null_df = null_df.withColumns(dict.fromkeys(CODE_COLUMNS, lit(None).cast("string")))
    for code, df in (
        (UNSEEN_CODE, null_df),
        (0, null_df.withColumn("icao24", lit("aaa"))),
    ):
        encoded_df = Encoder.fit(df, str(tmp_path / f"code{code}")).transform(df)
        assert values(encoded_df, *CODE_COLUMNS.values()) == [
            (UNSEEN_CODE, code, UNSEEN_CODE)
        ]
