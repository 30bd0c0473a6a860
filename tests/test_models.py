"""Tests for the models, evaluated on held-out rows of synthetic histories whose labels follow a known rule."""

import math
from statistics import mean, pstdev

import pytest
from pyspark import SparkContext
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from dockpulse.columns import FEATURE_COLUMNS
from dockpulse.jobs.history_upkeep import TrainingHistory
from dockpulse.jobs.retraining import retrain_and_promote
from dockpulse.ml import features, forecasts, forest
from dockpulse.ml.city_models import CityModels, train_city_models
from dockpulse.ml.forest import ForestSettings, UtilisationModel
from dockpulse.ml.local_time import get_city_utc_offsets
from dockpulse.ml.station_forecast import StationForecast, fit_station_forecast
from dockpulse.operators.metrics import regression_metrics
from dockpulse.session import default_settings, create_local_dataframe
from dockpulse.sources.history_csv import read_daily_history
from tests.builders import (
    at,
    csv_text,
    history,
    hour,
    make_training_rows,
    make_message,
    messages,
    observations,
    make_request,
    table,
    weather_json,
    write_files,
)
from tests.comparison import assert_rows, rows_of

_STUMPS = ForestSettings(num_trees=2, max_depth=1)
_SMALL_FOREST = ForestSettings(num_trees=5, max_depth=6)


def test_split_assigns_80_percent_to_train_regardless_of_partitioning(spark):
    ids = spark.range(0, 10**9, 10**5).withColumnRenamed("id", "row_id")
    split_df = features.split_train_validation(ids)
    assert split_df.filter("split = 'train'").count() == pytest.approx(8000, abs=200)
    assert_rows(features.split_train_validation(ids.repartition(3)), rows_of(split_df))


def test_new_rows_are_scaled_by_training_stddev(spark, examples, model):
    train_df = features.with_features(examples.training, examples.fills)
    stddevs = train_df.agg(*(F.stddev_samp(name) for name in FEATURE_COLUMNS)).first()
    new_df = features.with_features(
        history(spark, [hour(1, at("06:00", day=5), None)]), examples.fills
    )
    values = [285.0, 3.0, 0.0, 50.0, 6, 7, 1]
    expected = [
        value / stddev if stddev else 0.0
        for value, stddev in zip(values, stddevs, strict=True)
    ]
    assert list(
        features.scale_features(new_df, model.scaler).first().scaled_features
    ) == pytest.approx(expected)


def test_forest_outperforms_mean_baseline_on_validation_set(examples, model):
    scored = model.predict(examples.rows)
    validation_metrics = forest.evaluate(scored).filter("split = 'validation'").first()
    assert validation_metrics.rmse < 0.3 * validation_metrics.baseline_rmse

    for metric in ("rmse", "mae", "r2"):
        expected = RegressionEvaluator(metricName=metric).evaluate(
            scored.filter("split = 'validation'")
        )
        assert validation_metrics[metric] == pytest.approx(expected)
    train_mean = mean(row.label for row in examples.training.collect())
    squared_errors = [
        (row.label - train_mean) ** 2 for row in examples.validation.collect()
    ]
    assert validation_metrics.baseline_rmse == pytest.approx(
        math.sqrt(mean(squared_errors))
    )


def test_training_is_independent_of_partitioning_parallelism_and_validation_labels(
    examples, monkeypatch
):
    corrupted_df = examples.rows.withColumn(
        "label", F.when(F.col("split") == "train", F.col("label")).otherwise(1e6)
    )
    first_model = forest.train_forest(examples, _SMALL_FOREST)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    second_model = forest.train_forest(
        features.Examples(corrupted_df.repartition(3), examples.fills), _SMALL_FOREST
    )
    assert_rows(
        second_model.predict(examples.rows), rows_of(first_model.predict(examples.rows))
    )


def test_save_and_load_preserves_predictions(spark, tmp_path, examples, model):
    model.save(spark, str(tmp_path))
    df = examples.rows.withColumn(
        "temperature", F.when(F.col("row_id") % 2 == 0, F.col("temperature"))
    )
    assert_rows(
        UtilisationModel.load(spark, str(tmp_path)).predict(df),
        rows_of(model.predict(df)),
    )


def test_training_raises_without_valid_rows(spark):
    invalid_df = history(spark, [hour(1, "soon", 30.0), hour(2, at("10:00"), None)])
    with pytest.raises(ValueError, match="no row is left to train on"):
        forest.train_forest(features.build_same_hour_examples(invalid_df))


def test_feature_importance_ranks_predictive_features_first(spark, model):
    ranking = model.feature_importance(spark).orderBy("importance_rank").collect()
    assert [row.feature for row in ranking[:2]] == ["hour_of_day", "temperature"]
    assert [tuple(row) for row in ranking[-2:]] == [
        ("cloudiness", 0.0, 6),
        ("precipitation", 0.0, 7),
    ]
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_tuning_selects_best_candidate_and_prefers_first_on_ties(examples):
    best_model, comparison = forest.tune_forest(
        examples, [_STUMPS, _SMALL_FOREST, _SMALL_FOREST]
    )
    stumps, best, duplicate = comparison.collect()
    assert (stumps.is_best, best.is_best, duplicate.is_best) == (False, True, False)
    assert best.validation_rmse < stumps.validation_rmse
    assert regression_metrics(
        best_model.predict(examples.validation)
    ).first().rmse == pytest.approx(best.validation_rmse)


def test_invalid_requests_report_bad_field_instead_of_prediction(spark, model):
    requests = [
        make_request(1, "2024-01-08 00:00:00"),
        make_request(2, None),
        make_request(3, None, wind_speed="3,5"),
    ]
    responses = forecasts.score_requests(
        model, table(spark, "prediction_requests", requests)
    )
    assert sorted(
        rows_of(responses.select("request_id", "timestamp", "bad_field", "prediction"))
    ) == [
        (1, at("00:00"), None, pytest.approx(50, abs=3)),
        (2, None, "timestamp", None),
        (3, None, "wind_speed", None),
    ]


def test_forecast_from_weather_predicts_next_hour_with_imputed_values(spark, model):
    reports = [
        make_message(1, at("11:00"), weather_json(temp=None)),
        make_message(2, at("11:00"), weather_json(None)),
    ]
    imputed_row = hour(
        1,
        at("12:00"),
        None,
        temperature=model.fills["temperature"],
        wind_speed=3.5,
        cloudiness=75.0,
    )
    expected = model.predict(history(spark, [imputed_row])).first().prediction
    actual = forecasts.forecast_from_weather(model, observations(spark, *reports))
    assert_rows(actual, [(1, "Alpha", at("12:00"), expected)])


def test_summary_errors_skip_hours_with_null_rate(spark, model):
    summary = history(spark, [hour(1, at("12:00"), 100.0), hour(2, at("13:00"), None)])
    [(_, time, actual, prediction, error)] = rows_of(
        forecasts.compute_summary_errors(model, summary)
    )
    assert (time, actual, error) == (at("12:00"), 100.0, prediction - 100.0)


def test_next_hour_examples_hold_out_latest_hours(spark):
    rows = [
        hour(n, at(f"0{n}:00"), float(n), temperature=280.0 + n, cloudiness=None)
        for n in range(8)
    ]
    examples = forecasts.build_next_hour_examples(
        history(spark, [*rows, rows[0] | {"row_id": 8}])
    )
    assert_rows(examples.validation.select("row_id", "label"), [(5, 6.0), (6, 7.0)])
    assert examples.training.count() == 6
    assert (examples.fills["temperature"], examples.fills["cloudiness"]) == (
        pytest.approx(280 + 10 / 6),
        0.0,
    )


def test_trains_separate_model_for_each_city_with_enough_rows(spark, tmp_path):
    cities = [
        ("Alpha", 900, 10.0),
        ("alpha", 200, -10.0),
        ("Small", 40, 5.0),
        ("Tiny", 39, 5.0),
        (None, 100, 5.0),
    ]
    rows = [
        row
        for n, (city, size, amplitude) in enumerate(cities)
        for row in make_training_rows(city, size, 1000 * n, amplitude)
    ]
    rows += [
        hour(9000 + n, at("10:00"), 33.0, "Flat", temperature=None) for n in range(50)
    ]
    examples = features.build_same_hour_examples(history(spark, rows))

    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        train_city_models(examples).save(str(tmp_path))
    scored = CityModels.load(spark, str(tmp_path)).predict(examples.validation)
    rmse = dict(
        regression_metrics(scored, ["city_name"]).select("city_name", "rmse").collect()
    )
    assert rmse.keys() == {"Alpha", "alpha", "Small", "Flat"}
    assert max(rmse["Alpha"], rmse["alpha"]) < 0.7
    assert rmse["Small"] < 0.5 * pstdev(
        row.label for row in examples.rows.filter("city_name = 'Small'").collect()
    )
    assert rmse["Flat"] == pytest.approx(0, abs=1e-6)
    assert_rows(
        train_city_models(examples).predict(examples.validation), rows_of(scored)
    )


def test_utc_offsets_apply_to_history_timestamps_but_not_request_times(spark, tmp_path):
    reports = [
        ("Alpha", 3600),
        ("Alpha", 43200),
        ("Alpha", "0"),
        ("Alpha", 64801),
        ("Beta", 1.5),
        (None, 60),
    ]
    rows = (
        make_message(n, at("10:00"), weather_json(city, timezone=offset))
        for n, (city, offset) in enumerate(reports)
    )
    utc_offsets = get_city_utc_offsets(messages(spark, *rows))
    examples = features.build_same_hour_examples(
        history(spark, make_training_rows(hours=600)), utc_offsets
    )
    forest.train_forest(examples, ForestSettings(20, 8)).save(spark, str(tmp_path))
    model = UtilisationModel.load(spark, str(tmp_path))
    assert_rows(model.zones, [("Alpha", 43200)])

    utc_times = {"Alpha": "00:00", "Beta": "12:00", None: "12:00"}
    local_noon_df = history(
        spark, [hour(1, at(time), None, city) for city, time in utc_times.items()]
    )
    responses = forecasts.score_requests(
        model,
        table(spark, "prediction_requests", [make_request(1, "2024-01-08 12:00:00")]),
    )
    peak = responses.first().prediction
    assert [row.prediction for row in model.predict(local_noon_df).collect()] == [
        peak
    ] * 3 and peak > 45


def test_candidate_is_promoted_only_if_it_outperforms_serving_model(spark, tmp_path):
    def get_serving_prediction() -> float:
        input_df = history(spark, [hour(1, at("10:00"), None)])
        return UtilisationModel.load(spark, path).predict(input_df).first().prediction

    def retrain(day: int, label: float, hours: int) -> list[bool]:
        lines = (
            f"{at(f'{n:02}:00', day)},Alpha,285,3,,50,{label}" for n in range(hours)
        )
        root = write_files(
            tmp_path / f"daily-{day}", {"date=20240201/a.csv": csv_text(*lines)}
        )
        result = retrain_and_promote(
            store,
            read_daily_history(spark, root),
            path,
            f"{tmp_path}/trial-{day}",
            _STUMPS,
        )
        return [row.promoted for row in result.collect()]

    path = f"{tmp_path}/model"
    store = TrainingHistory(spark, f"{tmp_path}/history")
    initial_examples = features.build_same_hour_examples(
        history(spark, [hour(n, at("10:00"), 10.0) for n in range(30)])
    )
    forest.train_forest(initial_examples, _STUMPS).save(spark, path)
    assert retrain(1, 50.0, hours=1) == [] and get_serving_prediction() == 10
    assert retrain(2, 50.0, hours=19) == [True] * 4 and get_serving_prediction() == 50
    assert retrain(3, 90.0, hours=5) == [False] * 5 and get_serving_prediction() == 50


def test_station_forecast_falls_back_to_last_rate_without_training_data(spark):
    hourly = create_local_dataframe(
        spark,
        [(10.0, 20.0, None)],
        "average_rate double, last_rate double, next_rate double",
    )
    assert fit_station_forecast(hourly) == StationForecast()
    assert (
        fit_station_forecast(hourly.fillna(25.0)).predict(hourly).first().prediction
        == 25
    )
