"""Tests for model training, the model registry and scoring."""

import math
import random
from dataclasses import replace
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from flightspark.jobs import scoring, training
from flightspark.model.encoding import Encoder
from flightspark.model.features import build_scoring_features, assign_train_test_split
from flightspark.model.forest import DelayModel, ForestSettings
from flightspark.model.promotion import should_promote
from flightspark.model.registry import VERSIONS, ModelCache, ModelUnavailable, Registry
from flightspark.plans import model as plans
from flightspark.plans import model_sql
from flightspark.plans.inputs import AS_OF, open_registry
from flightspark.plans.streams import stream_scoring
from flightspark.session import side_jobs
from flightspark.sources.files import read_table
from flightspark.tables import DOUBLE, LEGS, MODEL_RUNS, POSITIONS, SCORING_CALLS
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    connect,
    make_df,
    write_landing_file,
    leg,
    make_position,
    collect_rows,
    read_stored_rows,
)

# A small forest is enough for tests that check run tracking rather than accuracy.
SMALL_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=4)


@pytest.fixture(scope="module")
def trained(spark, data, tmp_path_factory):
    """Train a full-size model on the sample data and promote it to production as version 1."""
    store, registry = open_registry(
        spark, data, str(tmp_path_factory.mktemp("trained"))
    )
    challenger = training.train_challenger(
        store.read(POSITIONS), store.read(LEGS), AS_OF, registry.new_run_folder()
    )
    return (
        store,
        registry,
        challenger,
        training.log_and_promote_challenger(registry, challenger),
    )


@pytest.fixture(scope="module")
def predictions(trained):
    store, registry, *_ = trained
    return index_by_key(scoring.predict(store, registry, AS_OF), "indice")


def test_held_out_accuracy(spark, data, trained):
    *_, challenger, run = trained
    residuals = pd.DataFrame(
        collect_rows(read_table(spark, run.folder, training.RESIDUALS))
    )
    test_df = plans.split_train_test(spark, data).where("row_split = 'test'")
    baseline = (
        plans.baseline_regression_metrics(spark, data).where("scope = 'all'").first()
    )

    assert set(residuals.indice) == set(index_by_key(test_df, "indice"))
    assert run.r2 == pytest.approx(
        1 - (residuals.residual**2).mean() / residuals.arrival_difference.var(ddof=0)
    )
    assert (run.mae, run.max_error) == pytest.approx(
        (residuals.residual.abs().mean(), residuals.residual.abs().max())
    )
    assert run.r2 > baseline.r2
    assert (run.training_rows, run.champion_r2, run.promoted, run.version) == (
        baseline.row_count,
        -1,
        True,
        1,
    )
    assert challenger.model.forest.getNumTrees == 100


def test_departure_delay_is_most_important_feature(spark, trained):
    ranked = collect_rows(
        read_table(spark, trained[3].folder, training.IMPORTANCES).orderBy(
            "importance_rank"
        )
    )
    assert len(ranked) == 8 and ranked[0]["feature"] == "departure_difference"
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)


def test_loaded_model_predictions_match_trained_model(trained, predictions):
    store, registry, challenger, _ = trained
    expected = index_by_key(
        challenger.model.transform(
            build_scoring_features(store.read(POSITIONS), store.read(LEGS), AS_OF)
        ),
        "indice",
    )

    assert {key: row["prediction"] for key, row in predictions.items()} == {
        key: row["prediction"] for key, row in expected.items()
    }
    predictions_pdf = pd.DataFrame(predictions.values())
    delayed_pdf = predictions_pdf[predictions_pdf.departure_difference.between(1, 300)]
    assert (
        delayed_pdf.departure_difference.rank().corr(delayed_pdf.predicted_delay.rank())
        > 0.5
    )
    assert predictions_pdf.predicted_delay.between(-60, 300).all() and set(
        predictions_pdf.model_version
    ) == {"v1"}
    assert_same_rows(registry.recorded(scoring.CALL_LOG), predictions.values())
    assert [
        row["production_loaded"]
        for row in collect_rows(registry.recorded(scoring.MODEL_LOADS))
    ] == [True]


def test_streaming_predictions_match_batch(spark, data, trained, predictions, tmp_path):
    positions = read_stored_rows(data, POSITIONS)
    for batch in (positions[::2], positions[1::2]):
        write_landing_file(tmp_path, POSITIONS, batch)
        streamed_df = stream_scoring(spark, str(tmp_path), out=trained[0].root)
    assert_same_rows(
        streamed_df,
        [
            {name: row[name] for name in streamed_df.columns}
            for row in predictions.values()
        ],
    )


def test_model_beats_mean_baseline_on_held_out_flights(spark, data):
    legs = pd.DataFrame(collect_rows(plans.train_by_flight_holdout(spark, data)))
    train = legs[legs.split == "train"]
    test = legs[legs.split == "test"]
    mean_delay = (
        train.arrival_difference * train.positions
    ).sum() / train.positions.sum()
    assert legs.unique_key.is_unique
    assert (test.mae * test.positions).sum() < (
        (test.arrival_difference - mean_delay).abs() * test.positions
    ).sum()


@pytest.fixture(scope="module")
def odd_history(tmp_path_factory) -> str:
    """Write flights with equal departure and arrival delays (0, 20 or 50 minutes) and no other usable feature."""
    folder = tmp_path_factory.mktemp("odd_history")
    choice = random.Random(2).choice
    arrived_legs = [
        leg(
            f"landed {delay}",
            status="arrived",
            departure_actual=f"01:{delay}:00",
            arrival_actual=f"03:{delay}:00",
        )
        for delay in ("00", "20", "50")
    ]
    active_legs = [
        leg("late", callsign="new", icao24="new", departure_actual="01:50:00"),
        leg("not off yet"),
    ]
    positions = [
        make_position(
            n,
            flight_leg,
            longitude=choice([None, math.nan, math.inf]),
            velocity=choice([None, 1e300]),
        )
        for n, flight_leg in enumerate(arrived_legs * 100 + active_legs)
    ]
    write_landing_file(folder, LEGS, arrived_legs + active_legs)
    write_landing_file(folder, POSITIONS, positions)
    return str(folder)


def test_noise_free_target_has_zero_residuals(spark, odd_history):
    residuals = collect_rows(plans.delay_model_residuals(spark, odd_history))
    assert {(row["arrival_difference"], row["residual"]) for row in residuals} == {
        (0, 0),
        (20, 0),
        (50, 0),
    }


def test_uninformative_features_have_zero_importance_and_rank_by_name(
    spark, odd_history
):
    first, *others = collect_rows(
        plans.feature_importance(spark, odd_history).orderBy("importance_rank")
    )
    assert (first["feature"], first["importance"]) == ("departure_difference", 1)
    assert [row["feature"] for row in others] == sorted(
        row["feature"] for row in others if row["importance"] == 0
    )


def test_scoring_handles_unseen_categories_and_missing_values(spark, odd_history):
    predicted = index_by_key(plans.predict_delays(spark, odd_history), "unique_key")
    assert {key: row["predicted_delay"] for key, row in predicted.items()} == {
        "late": 50,
        "not off yet": 0,
    }


def test_latency_is_measured_over_all_test_rows(spark, odd_history):
    (metrics,) = collect_rows(plans.inference_latency(spark, odd_history))
    assert (
        metrics["test_rows"]
        == plans.split_train_test(spark, odd_history)
        .where("row_split = 'test'")
        .count()
    )
    assert metrics["latency_ms"] > 0 and metrics["within_limit"] == (
        metrics["latency_ms"] < 200
    )


@pytest.mark.parametrize(
    "query", [plans.feature_importance, plans.train_by_flight_holdout]
)
def test_training_is_skipped_without_history(spark, tmp_path, query):
    write_landing_file(tmp_path, LEGS, [leg("flying")])
    write_landing_file(tmp_path, POSITIONS, [make_position(1, leg("flying"))])
    assert query(spark, str(tmp_path)).isEmpty()


def test_scoring_without_model_raises_and_logs_failed_load(spark, tmp_path):
    write_landing_file(tmp_path, LEGS, [leg("flying")])
    write_landing_file(tmp_path, POSITIONS, [])
    assert plans.predict_delays(spark, str(tmp_path)).isEmpty()

    write_landing_file(tmp_path, POSITIONS, [make_position(1, leg("flying"))])
    for query in (plans.predict_delays, stream_scoring):
        with pytest.raises(ModelUnavailable):
            query(spark, str(tmp_path), out=str(tmp_path / "out"))
    model_loads_df = Registry(spark, str(tmp_path / "out" / "registry")).recorded(
        scoring.MODEL_LOADS
    )
    assert [row["production_loaded"] for row in collect_rows(model_loads_df)] == [False]


def test_concurrent_scoring_calls_are_both_logged(spark, odd_history, tmp_path):
    store, registry = open_registry(spark, odd_history, str(tmp_path))
    training.train(store, registry, AS_OF, SMALL_FOREST_SETTINGS, force=True)
    with side_jobs(spark) as submit:
        for _ in range(2):
            submit(scoring.predict, store, registry, AS_OF)
    assert [
        row["count"]
        for row in registry.recorded(scoring.CALL_LOG)
        .groupBy("call_id")
        .count()
        .collect()
    ] == [2, 2]


def test_model_fits_wide_delay_range_regardless_of_parallelism(
    spark, tmp_path, monkeypatch
):
    delays = [-60, -10, 324, 330, 700]
    choice = random.Random(1).choice
    rows = [
        dict(
            indice=n,
            velocity=n % 7,
            departure_difference=delay,
            arrival_difference=delay + choice([-1, 0, 1]),
        )
        for n, delay in enumerate(delays * 2000)
    ]
    rows = make_df(
        spark,
        POSITIONS.widened(departure_difference=DOUBLE, arrival_difference=DOUBLE),
        rows,
    )
    predicted = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = DelayModel.fit(
            rows.repartition(cores), str(tmp_path / str(cores)), SMALL_FOREST_SETTINGS
        )
        predicted.append(
            [
                row.prediction
                for row in model.transform(rows.where("indice < 5"))
                .orderBy("indice")
                .collect()
            ]
        )
    assert predicted[0] == predicted[1] == pytest.approx(delays, abs=1)


def test_split_holds_out_20_percent_regardless_of_partitioning(spark):
    ids_df = spark.range(0, 5_000_000_000, 100_000)
    test_sets = [
        set(index_by_key(df.where(assign_train_test_split("id") == "test"), "id"))
        for df in (ids_df, ids_df.repartition(7))
    ]
    assert test_sets[0] == test_sets[1]
    assert abs(len(test_sets[0]) - 10_000) <= 1.6 * math.sqrt(50_000)


def test_encoder_handles_missing_values_and_unseen_categories(spark, tmp_path):
    table = POSITIONS.widened(departure_difference=DOUBLE)
    training_rows = [
        dict(indice=n, callsign=callsign, velocity=speed)
        for n, (callsign, speed) in enumerate(
            [("b", 1), ("B", 3), ("", math.nan), (None, None)]
        )
    ]
    encoder = Encoder.fit(
        make_df(spark, table, training_rows), str(tmp_path / "encoder")
    )

    rows = collect_rows(
        encoder.transform(
            make_df(
                spark,
                table,
                [*training_rows, dict(indice=4, callsign="new", velocity=9)],
            )
        ).orderBy("indice")
    )

    assert [(row["callsign_code"], row["velocity"]) for row in rows] == [
        (2, 1),
        (1, 3),
        (0, 2),
        (-1, 2),
        (-1, 9),
    ]
    assert {(row["longitude"], row["icao24_code"]) for row in rows} == {(0, -1)}


def test_retraining_resumes_and_cache_refreshes_from_registry(
    spark, small_data, tmp_path
):
    store, registry = open_registry(spark, small_data, str(tmp_path))
    with pytest.raises(ModelUnavailable):
        scoring.predict(store, registry, AS_OF)
    assert [
        row["production_loaded"]
        for row in collect_rows(registry.recorded(scoring.MODEL_LOADS))
    ] == [False]

    cutoffs = [AS_OF - timedelta(days=100), AS_OF]
    training.retrain(store, registry, AS_OF, cutoffs[:1], SMALL_FOREST_SETTINGS)
    training.retrain(store, registry, AS_OF, cutoffs, SMALL_FOREST_SETTINGS)
    runs = collect_rows(
        plans.retrain_and_promote(
            spark, small_data, cutoffs=cutoffs, out=str(tmp_path)
        ).orderBy("cutoff")
    )
    assert [(run["r2"] is None, run["promoted"], run["version"]) for run in runs] == [
        (True, False, None),
        (False, True, 1),
    ]

    now = [0]
    cache = ModelCache(registry, clock=lambda: now[0])
    assert cache.get().version == "v1"

    stump_settings = replace(SMALL_FOREST_SETTINGS, max_depth=1)
    weak_challenger = training.train_challenger(
        store.read(POSITIONS),
        store.read(LEGS),
        AS_OF,
        registry.new_run_folder(),
        stump_settings,
    )
    assert not training.log_and_promote_challenger(registry, weak_challenger).promoted
    assert (
        training.log_and_promote_challenger(
            registry, weak_challenger, force=True
        ).version
        == 2
    )
    assert registry.runs().count() == 4
    for now[0], version in [(300, "v1"), (301, "v2")]:
        assert cache.get().version == version

    with registry.store.transaction() as txn:
        txn.replace(
            VERSIONS, txn.read(VERSIONS).withColumn("is_production", lit(False))
        )
    now[0] = 700
    assert (cache.get().version, cache.get().is_production) == ("v2", False)
    with registry.store.transaction() as txn:
        txn.clear(VERSIONS)
    now[0] = 1100
    assert cache.get().version == "v2"


def test_challenger_is_compared_with_champion_from_imported_runs(
    spark, small_data, tmp_path
):
    for table in (LEGS, POSITIONS):
        write_landing_file(tmp_path, table, read_stored_rows(small_data, table))
    write_landing_file(
        tmp_path,
        MODEL_RUNS,
        (
            dict(
                run_id=n, model_name="arrival_delay", run_ts=at(n), r2=r2, latency_ms=1
            )
            for n, r2 in enumerate([0.1, 0.3, 0.2])
        ),
    )

    (run,) = collect_rows(
        plans.train_delay_model(spark, str(tmp_path), out=str(tmp_path / "out"))
    )

    assert (run["champion_r2"], run["promoted"], run["version"]) == (0.3, True, 3)
    versions = index_by_key(
        Registry(spark, str(tmp_path / "out" / "registry")).store.read(VERSIONS),
        "version",
    )
    assert {version: row["is_production"] for version, row in versions.items()} == {
        1: False,
        2: False,
        3: True,
    }


def test_promotion_and_serving_match_sql_with_ties_and_invalid_metrics(spark, tmp_path):
    choice = random.Random(4).choice
    runs = [
        dict(
            run_id=n * 7 % 120,
            model_name=choice(["one", "One"]),
            run_ts=at(n // 3 * 25),
            r2=choice([None, math.nan, -1.0, -2.0, n // 8 / 20, n // 8 / 20]),
            mae=choice([None, n]),
            latency_ms=choice([1, 1, 199.9, 200, None, math.nan]),
        )
        for n in range(120)
    ]
    calls = [
        dict(
            call_id=n,
            called_at=at(n * 11 % 1000),
            server_name="a",
            model_name=choice(["one", "one", "One", "none"]),
            predictions=[],
        )
        for n in range(1200)
    ]
    write_landing_file(tmp_path, MODEL_RUNS, runs)
    write_landing_file(tmp_path, SCORING_CALLS, calls + calls[:50])

    decisions_df = plans.promote_challengers(spark, str(tmp_path))
    assert_same_rows(
        decisions_df,
        connect(tmp_path).sql(model_sql.PROMOTE_CHALLENGERS).to_arrow_table(),
    )
    decisions = index_by_key(decisions_df, "run_id")
    assert all(
        should_promote(
            run["r2"], run["latency_ms"], decisions[run["run_id"]]["champion_r2"]
        )
        == decisions[run["run_id"]]["promoted"]
        for run in runs
    )
    assert_same_rows(
        plans.resolve_served_model(spark, str(tmp_path)),
        connect(tmp_path).sql(model_sql.RESOLVE_SERVED_MODEL).to_arrow_table(),
    )
