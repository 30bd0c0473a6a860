"""Tests for the named queries that train a model. SQL cannot express a random forest, so reference models are used."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from dockpulse.columns import (
    CITY_HOUR_KEY,
    FEATURE_COLUMNS,
    MEAN_UTILISATION,
    STATION_KEY,
    WEATHER_COLUMNS,
)
from dockpulse.plans import (
    history_files_sql,
    ingestion_sql,
    models,
    preparation_sql,
    stations_sql,
    summaries_sql,
)
from dockpulse.plans.catalog import QUERIES
from tests.comparison import run_sql, to_arrow

_QUERY_NAMES = [
    *(name for name, query in QUERIES.items() if query.__module__ == models.__name__),
    "stream_predict_utilisation",
    "stream_weather_forecast",
]


@pytest.fixture(scope="module")
def found(spark, small_tables) -> dict[str, pd.DataFrame]:
    with ThreadPoolExecutor(max_workers=4) as pool:
        frames = pool.map(
            lambda name: to_arrow(QUERIES[name](spark, small_tables)).to_pandas(),
            _QUERY_NAMES,
        )
        return dict(zip(_QUERY_NAMES, frames, strict=True))


@pytest.fixture(scope="module")
def exact(small_tables):
    return lambda sql: run_sql(sql, small_tables).to_pandas()


@pytest.fixture(scope="module")
def scored(found, exact) -> pd.DataFrame:
    """Return every example with its features and prediction, ordered by timestamp."""
    cleaned = exact(preparation_sql.CLEAN_HISTORY).drop(columns="label")
    return (
        found["train_utilisation_model"]
        .merge(cleaned, on="row_id")
        .sort_values(["timestamp", "row_id"])
    )


def _rows(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(df[list(columns)].itertuples(index=False, name=None))


def _rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def _with_calendar_features(df: pd.DataFrame, times: pd.Series) -> pd.DataFrame:
    day = times.dt.dayofweek
    return df.assign(
        hour_of_day=times.dt.hour,
        day_of_week=(day + 1) % 7 + 1,
        is_weekend=(day >= 5).astype(int),
    )


def _fit_reference_forest(
    spark, train_df: pd.DataFrame, df: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions and feature importances from an MLlib forest with our default settings and a different seed."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    regressor = RandomForestRegressor(
        numTrees=100, maxDepth=10, minInstancesPerNode=5, subsamplingRate=0.8, seed=1
    )
    forest = regressor.fit(
        assembler.transform(
            spark.createDataFrame(train_df[[*FEATURE_COLUMNS, "label"]]).coalesce(1)
        )
    )
    predictions = forest.transform(
        assembler.transform(spark.createDataFrame(df[FEATURE_COLUMNS]))
    ).select("prediction")
    return predictions.toArrow()[0].to_numpy(), forest.featureImportances.toArray()


def test_predictions_and_importances_are_close_to_reference_forest(
    spark, found, scored
):
    predictions, importances = _fit_reference_forest(
        spark, scored[scored.split == "train"], scored
    )
    assert _rmse(scored.prediction - predictions) < 0.25 * scored.label.std()
    ranking = found["feature_importance"].set_index("feature")
    np.testing.assert_allclose(
        ranking.importance[FEATURE_COLUMNS], importances, atol=0.1
    )
    assert ranking.sort_values("importance_rank").importance.is_monotonic_decreasing


def test_local_time_model_trains_on_local_calendar_features(spark, found, scored):
    local_df = (
        found["train_local_time_model"]
        .set_index("row_id")
        .loc[scored.row_id]
        .reset_index()
    )
    df = scored.reset_index(drop=True)
    df = _with_calendar_features(
        df, df.timestamp + pd.to_timedelta(local_df.utc_offset, unit="s")
    )
    assert local_df.utc_offset.any() and local_df.split.equals(df.split)
    np.testing.assert_array_equal(
        local_df[FEATURE_COLUMNS[4:]], df[FEATURE_COLUMNS[4:]]
    )
    predictions, _ = _fit_reference_forest(spark, df[df.split == "train"], df)
    assert _rmse(local_df.prediction - predictions) < 0.25 * df.label.std()


def test_candidate_is_evaluated_on_latest_inserted_hours_and_promoted_if_better(
    spark, found, exact
):
    df = (
        exact(history_files_sql.UPSERT_HISTORY)
        .rename(columns={MEAN_UTILISATION: "label"})
        .dropna(subset="label")
    )
    inserted_hours = sorted(set(df.timestamp[df.change == "inserted"]))
    is_train = df.timestamp < inserted_hours[len(inserted_hours) * 4 // 5]
    df = _with_calendar_features(
        df.fillna(df[is_train][WEATHER_COLUMNS].mean().fillna(0)), df.timestamp
    )
    test_df = df[~is_train & (df.change == "inserted")].sort_values(CITY_HOUR_KEY)

    actual = found["retrain_and_promote"].sort_values(CITY_HOUR_KEY)
    assert _rows(actual, *CITY_HOUR_KEY, "label") == _rows(
        test_df, *CITY_HOUR_KEY, "label"
    )
    assert (
        _rmse(
            actual.candidate_prediction
            - _fit_reference_forest(spark, df[is_train], test_df)[0]
        )
        < 0.25 * df.label.std()
    )
    is_better = _rmse(actual.candidate_prediction - actual.label) < _rmse(
        actual.serving_prediction - actual.label
    )
    assert set(actual.promoted) == {is_better}


def test_station_forecast_is_comparable_to_linear_fit_on_last_rate(
    spark, medium_tables
):
    rates = (
        run_sql(stations_sql.STATION_UTILISATION, medium_tables)
        .to_pandas()
        .dropna(subset="utilization_rate")
    )
    rates = rates.sort_values(["status_timestamp", "message_id", "position"])
    hourly = rates.groupby(
        [*STATION_KEY, rates.status_timestamp.dt.floor("h").rename("timestamp")]
    ).utilization_rate
    hourly = hourly.agg(average_rate="mean", last_rate="last").reset_index()
    one_hour = pd.Timedelta(hours=1)
    next_rates = hourly[STATION_KEY].assign(
        timestamp=hourly.timestamp - one_hour, next_rate=hourly.average_rate
    )
    hourly = hourly.merge(next_rates, "left")
    cutoff = sorted(set(hourly.timestamp))[hourly.timestamp.nunique() * 4 // 5]
    train_df = hourly[hourly.timestamp + one_hour < cutoff].dropna()
    test_df = hourly[hourly.timestamp >= cutoff]

    forecasts = to_arrow(
        models.forecast_station_utilisation(spark, medium_tables)
    ).to_pandas()
    forecasts = forecasts.sort_values([*STATION_KEY, "timestamp"], ignore_index=True)
    expected = test_df.reset_index(drop=True)
    pd.testing.assert_frame_equal(
        forecasts.drop(columns="prediction"), expected, check_dtype=False
    )
    baseline = np.polyval(
        np.polyfit(train_df.last_rate, train_df.next_rate, 1), test_df.last_rate
    )
    assert np.isfinite(forecasts.prediction).all()
    assert _rmse(forecasts.prediction - forecasts.next_rate) <= 1.05 * _rmse(
        baseline - test_df.next_rate
    )


def test_cluster_centroids_converge_to_mean_profiles(found, exact):
    rates = exact(stations_sql.STATION_UTILISATION).dropna(subset="utilization_rate")
    by_hour = rates.pivot_table(
        "utilization_rate", STATION_KEY, rates.status_timestamp.dt.hour
    )
    profiles = by_hour.sub(
        rates.groupby(STATION_KEY).utilization_rate.mean(), axis=0
    ).fillna(0)
    clusters = (
        found["cluster_daily_profiles"].set_index(STATION_KEY).loc[profiles.index]
    )
    centroids = profiles.groupby(clusters.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3] and len(clusters) == len(
        found["cluster_daily_profiles"]
    )
    np.testing.assert_allclose(
        clusters.distance,
        distances[np.arange(len(clusters)), clusters.cluster],
        atol=1e-4,
    )
    assert (distances.argmin(axis=1) != clusters.cluster).sum() <= np.ceil(
        len(clusters) / 100
    )


def test_every_labelled_row_is_scored_within_training_label_range(scored, exact):
    columns = ("row_id", "label", "split")
    assert _rows(scored, *columns) == _rows(
        exact(preparation_sql.SPLIT_TRAIN_VALIDATION), *columns
    )
    train_labels = scored[scored.split == "train"].label
    assert scored.prediction.between(train_labels.min(), train_labels.max()).all()
    assert scored.groupby(FEATURE_COLUMNS).prediction.nunique().max() == 1


@pytest.mark.parametrize("split", ["train", "validation"])
def test_final_and_running_metrics_are_consistent_with_predictions(
    found, scored, split
):
    df = scored[scored.split == split]
    errors = df.prediction - df.label
    total_sum_squares = ((df.label - df.label.mean()) ** 2).sum()
    running = (
        found["model_running_metrics"].query("split == @split").sort_values("position")
    )
    assert running.row_id.tolist() == df.row_id.tolist()
    np.testing.assert_allclose(
        running.cumulative_rmse,
        np.sqrt((errors**2).cumsum() / running.position.to_numpy()),
    )
    np.testing.assert_allclose(
        running.cumulative_r2, 1 - (errors**2).cumsum() / total_sum_squares
    )

    final = found["evaluate_model"].set_index("split").loc[split]
    assert (final.rmse, final.mae) == pytest.approx(
        (_rmse(errors), running.cumulative_mae.iloc[-1])
    )
    assert final.rmse < final.baseline_rmse


def test_tuning_includes_default_settings_and_flags_best_candidate(found):
    candidates = found["tune_forest"].set_index(["num_trees", "max_depth"])
    default_rmse = found["evaluate_model"].set_index("split").rmse
    assert candidates.validation_rmse[100, 10] == pytest.approx(
        default_rmse["validation"]
    )
    assert candidates.index[candidates.is_best].tolist() == [
        candidates.validation_rmse.idxmin()
    ]


def test_batch_and_streaming_predictions_match(found, exact):
    requests = exact(preparation_sql.VALIDATE_PREDICTION_REQUESTS)
    valid_requests = _rows(
        requests[requests.bad_field.isna()], "request_id", "timestamp"
    )
    assert (
        _rows(found["predict_utilisation"], "request_id", "timestamp") == valid_requests
    )
    assert (
        _rows(found["train_and_predict"], "request_id", "timestamp") == valid_requests
    )

    stream_df = found["stream_predict_utilisation"]
    columns = ("request_id", "prediction")
    assert sorted(stream_df.request_id) == sorted(requests.request_id)
    assert _rows(stream_df.dropna(subset="prediction"), *columns) == _rows(
        found["predict_utilisation"], *columns
    )


def test_scores_all_observations_with_city_and_hours_with_rate(found, exact):
    with_city = exact(ingestion_sql.PARSE_WEATHER).dropna(subset="city_name")
    assert sorted(found["stream_weather_forecast"].dropna().message_id) == sorted(
        with_city.message_id
    )
    with_rate = exact(summaries_sql.HOURLY_SUMMARY_LATEST_WEATHER).dropna(
        subset=MEAN_UTILISATION
    )
    assert _rows(found["live_model_errors"].dropna(), *CITY_HOUR_KEY) == _rows(
        with_rate, *CITY_HOUR_KEY
    )


def test_forecasts_are_compared_on_latest_20_percent_of_hours(found, exact):
    examples = exact(preparation_sql.NEXT_HOUR_LABEL).dropna(subset="next_label")
    hours = sorted(set(examples.timestamp))
    holdout = examples[examples.timestamp >= hours[len(hours) * 4 // 5]]
    assert sorted(found["next_hour_forecast"].row_id) == sorted(holdout.row_id)

    labelled = holdout.dropna(subset="label").merge(
        found["next_hour_forecast"][["row_id", "prediction"]]
    )
    rmse = found["forecast_comparison"].set_index("method").rmse
    assert rmse["forest"] == pytest.approx(
        _rmse(labelled.prediction - labelled.next_label)
    )
    assert rmse["same_as_now"] == pytest.approx(
        _rmse(labelled.label - labelled.next_label)
    )
    assert rmse["now_plus_change"] < rmse["same_as_now"]


def test_city_models_outperform_shared_forest_on_validation_set(found, scored):
    city_df = found["city_models"].query("split == 'validation'")
    shared_df = scored[scored.row_id.isin(city_df.row_id)]
    assert _rmse(city_df.prediction - city_df.label) < _rmse(
        shared_df.prediction - shared_df.label
    )


def test_city_models_are_comparable_to_per_city_reference_forests(spark, found, scored):
    city_df = found["city_models"].query("split == 'validation'")
    errors = []
    for city in city_df.city_name.unique():
        train_df, val_df = (
            scored[(scored.city_name == city) & (scored.split == s)]
            for s in ("train", "validation")
        )
        errors.append(val_df.label - _fit_reference_forest(spark, train_df, val_df)[0])
    assert _rmse(city_df.prediction - city_df.label) <= 1.25 * _rmse(pd.concat(errors))


def test_requests_use_city_model_or_fall_back_to_shared_model(found):
    actual = found["predict_with_city_models"].set_index("request_id").sort_index()
    shared_df = found["predict_utilisation"].set_index("request_id").sort_index()
    has_city_model = actual.city_name.isin(found["city_models"].city_name)
    assert set(actual.model[has_city_model]) == {"city"} and set(
        actual.model[~has_city_model]
    ) == {"shared"}
    assert (actual.prediction != shared_df.prediction).equals(has_city_model)


def test_rebalancing_moves_are_consistent_with_operational_insights(found):
    insights = found["operational_insights"].set_index(STATION_KEY)
    for station_column, action in [
        ("from_station", "collect"),
        ("to_station", "deliver"),
    ]:
        bikes_moved = (
            found["rebalancing_moves"]
            .groupby(["city_name", station_column])
            .bikes.sum()
        )
        recommended = insights.loc[bikes_moved.index]
        assert set(recommended.action) == {action}
        assert (bikes_moved.to_numpy() <= recommended.bikes_to_move.to_numpy()).all()
