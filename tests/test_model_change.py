"""Tests for custom models in the registry, rollbacks and prediction verification."""

import pytest
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from flightspark.jobs import load, scoring, training, verification
from flightspark.model.forest import ForestSettings
from flightspark.model.pipelines import UnsuitableModel
from flightspark.model.registry import VERSIONS, ModelUnavailable
from flightspark.plans import model as plans
from flightspark.plans.inputs import AS_OF, open_registry, open_store
from flightspark.tables import LEGS, MODEL_RUNS, PENDING_LOADS, POSITIONS, ROUTES
from tests.support import (
    at,
    make_df,
    write_landing_file,
    leg,
    make_position,
    make_route,
    values,
)

ACTIVE_LEGS = {
    "late": leg("late", departure_actual="01:50:00"),
    "early": leg("early", departure_actual="00:55:00"),
    "not off yet": leg("not off yet"),
    "diverted": leg("diverted"),
}


def make_stub_model(expression: str) -> Transformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS prediction FROM __THIS__"
    )


def update(load_id: int, key: str, **fields) -> dict:
    return dict(
        load_id=load_id,
        observed_at=at(90 + load_id),
        scraped=True,
        dynamic_row={**ACTIVE_LEGS[key], **fields},
    )


@pytest.fixture
def folder(tmp_path) -> str:
    """Write one arrived leg that was 20 minutes late, and active legs with positions at speeds of 10, 20 and 60."""
    arrived_leg = leg(
        "landed",
        status="arrived",
        departure_actual="01:20:00",
        arrival_actual="03:20:00",
    )
    positions = [make_position(i, arrived_leg) for i in range(100, 140)]
    for i, active_leg in enumerate(ACTIVE_LEGS.values()):
        observations = enumerate([(10, -2), (20, -2), (60, -1440)], 3 * i)
        positions += [
            make_position(n, active_leg, velocity=speed, observed_at=at(minute))
            for n, (speed, minute) in observations
        ]
    for table, rows in {
        ROUTES: [make_route("AFR1")],
        LEGS: [arrived_leg, *ACTIVE_LEGS.values()],
        POSITIONS: positions,
    }.items():
        write_landing_file(tmp_path, table, rows)
    return str(tmp_path)


@pytest.fixture
def registry(spark, store, folder):
    return open_registry(
        spark, folder, open_store(spark, folder, store.root, ROUTES).root
    )[1]


def get_served_predictions(store, registry) -> list[tuple]:
    return values(
        scoring.predict(store, registry, AS_OF).filter("indice < 2"),
        "model_version",
        "predicted_delay",
    )


def test_custom_model_replaces_forest_and_rollback_restores_it(
    spark, store, folder, registry
):
    result = plans.replace_served_model(spark, folder, out=store.root)

    assert result.count() == 12 and registry.recorded(scoring.CALL_LOG).count() == 36
    assert sorted(result.drop("indice").distinct().collect()) == [
        (key, departure_delay, 20, custom_prediction, 20, ["v1", "v2", "v1"])
        for key, departure_delay, custom_prediction in [
            ("diverted", 0, 0),
            ("early", 1435, -5),
            ("late", 50, 50),
            ("not off yet", 0, 0),
        ]
    ]
    assert (
        training.train(
            store, registry, AS_OF, ForestSettings(trees=1), force=True
        ).version
        == 3
    )


def test_fitted_pipeline_is_saved_with_preprocessing_stages(spark, store, registry):
    train_df = spark.range(5).selectExpr(
        "double(id) AS velocity", "3 * id + 1 AS label"
    )
    stages = [
        SQLTransformer(
            statement="SELECT * EXCEPT (velocity), velocity / 2 AS velocity FROM __THIS__"
        ),
        VectorAssembler(inputCols=["velocity"], outputCol="features"),
        LinearRegression(),
    ]
    assert registry.register(make_stub_model("velocity / 3")) == 1
    assert registry.register(Pipeline(stages=stages).fit(train_df), promote=False) == 2
    assert get_served_predictions(store, registry) == [("v1", 3.33), ("v1", 6.67)]
    registry.promote(2)
    assert get_served_predictions(store, registry) == [("v2", 31), ("v2", 61)]


@pytest.mark.parametrize(("r2", "replaced"), [(None, True), (1.0, False)])
def test_challenger_must_beat_registered_r2_of_custom_model(
    store, registry, r2, replaced, monkeypatch
):
    monkeypatch.setattr("flightspark.model.promotion.MAX_LATENCY_MS", 1e9)
    registry.register(make_stub_model("0"), r2=r2)
    assert (
        training.train(store, registry, AS_OF, ForestSettings(trees=1)).promoted
        == replaced
    )


def test_invalid_models_and_unloadable_versions_are_not_promoted(
    spark, store, registry, tmp_path
):
    class UnwritableTransformer(Transformer):
        def _transform(self, dataset):
            return make_stub_model("0").transform(dataset)

    metrics_only_run = dict(
        run_id=1, model_name="arrival_delay", run_ts=at(0), r2=0.5, latency_ms=1
    )
    registry.import_history(make_df(spark, MODEL_RUNS, [metrics_only_run]))
    registry.register(make_stub_model("2"))
    # Corrupt the metadata of version 2 so that it cannot be loaded.
    for file in tmp_path.glob("store/registry/models/*/stages/*/metadata/part-*"):
        file.write_text("")
    registry.register(make_stub_model("3"))

    prediction_only_model, passthrough_model = (
        SQLTransformer(statement=f"SELECT {projection} FROM __THIS__")
        for projection in ("1 AS prediction", "*")
    )
    for model in (
        UnwritableTransformer(),
        prediction_only_model,
        passthrough_model,
        make_stub_model("wind_speed"),
        make_stub_model("array(1)"),
    ):
        with pytest.raises(UnsuitableModel):
            registry.register(model)
    for version in (1, 2, 4):
        with pytest.raises(ModelUnavailable):
            registry.promote(version)
    assert values(registry.store.read(VERSIONS), "version", "is_production") == [
        (1, False),
        (2, False),
        (3, True),
    ]
    assert get_served_predictions(store, registry) == [("v3", 3)] * 2


def test_predictions_are_verified_as_flights_arrive(spark, store, registry):
    registry.register(make_stub_model("velocity"))
    predictions = scoring.predict(store, registry, AS_OF)

    def load_and_verify(*updates: dict) -> list[tuple]:
        load.load_routes_and_legs(store, make_df(spark, PENDING_LOADS, updates))
        verification.verify_predictions(store, predictions, at(100))
        outcomes = store.read(verification.OUTCOMES)
        prediction_stats = values(
            outcomes,
            "predictions",
            "mean_prediction",
            "last_prediction",
            "model_version",
        )
        assert set(prediction_stats) == {(3, 30, 20, "v1")}
        return values(
            outcomes,
            "unique_key",
            "outcome",
            "arrival_difference",
            "mae",
            "baseline_error",
        )

    def make_arrival(load_id: int, key: str, arrival_time: str) -> dict:
        return update(load_id, key, status="arrived", arrival_actual=arrival_time)

    assert load_and_verify(
        make_arrival(1, "not off yet", "03:15:00"),
        update(2, "diverted", status="unknown"),
    ) == [
        ("diverted", "lost", None, None, None),
        ("early", "waiting", None, None, None),
        ("late", "waiting", None, None, None),
        ("not off yet", "landed", 15, 55 / 3, 15),
    ]
    for _ in range(2):
        assert load_and_verify(
            make_arrival(3, "late", "08:00:00"), make_arrival(4, "diverted", "08:01:00")
        ) == [
            ("diverted", "outlier", 301, None, None),
            ("early", "waiting", None, None, None),
            ("late", "landed", 300, 270, 250),
            ("not off yet", "landed", 15, 55 / 3, 15),
        ]
    accuracy = verification.accuracy_by_version(store.read(verification.OUTCOMES))
    assert accuracy.collect() == [
        ("v1", 2, 1, 1, 0, (55 / 3 + 270) / 2, (15 + 250) / 2)
    ]


def test_pending_loads_do_not_leak_into_model_even_on_rerun(
    spark, store, folder, tmp_path
):
    write_landing_file(
        tmp_path,
        PENDING_LOADS,
        [update(1, "late", status="arrived", arrival_actual="04:00:00")],
    )
    for _ in range(2):
        verified_df = plans.verify_predictions(spark, folder, out=store.root).filter(
            "outcome <> 'waiting'"
        )
        assert verified_df.collect() == [("late", 3, 20, 20, "landed", 60, 40, 10)]
    assert plans.prediction_accuracy(spark, folder, out=store.root).collect() == [
        ("v1", 1, 0, 3, 0, 40, 10)
    ]


@pytest.mark.parametrize(
    "query", [plans.replace_served_model, plans.verify_predictions]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for table in (ROUTES, LEGS, POSITIONS, PENDING_LOADS):
        write_landing_file(tmp_path, table, [])
    assert query(spark, str(tmp_path)).isEmpty()
