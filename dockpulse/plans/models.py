"""Model training and inference queries. Each query trains from scratch on its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import CALENDAR_COLUMNS, CITY_HOUR_KEY
from dockpulse.jobs import learning, operations, retraining
from dockpulse.jobs.history_upkeep import TrainingHistory
from dockpulse.ml import advice, clustering, forecasts, forest
from dockpulse.ml.city_models import CityModels, train_city_models
from dockpulse.ml.features import Examples, build_same_hour_examples
from dockpulse.ml.local_time import get_city_utc_offsets, to_local_time
from dockpulse.operators.history import with_calendar_features
from dockpulse.operators.reuse import materialise
from dockpulse.plans import inputs
from dockpulse.sources.history_csv import parse_daily_files, parse_history_lines
from dockpulse.sources.replay import StoredFeeds
from dockpulse.sources.tables import read_table
from dockpulse.storage import create_temp_dir


def _load_examples(spark: SparkSession, data_dir: str) -> Examples:
    return build_same_hour_examples(inputs.history(spark, data_dir))


def _train_and_reload_city_models(examples: Examples) -> CityModels:
    spark = examples.rows.sparkSession
    path = create_temp_dir(spark, "city-models")
    train_city_models(examples).save(path)
    return CityModels.load(spark, path)


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = _load_examples(spark, data_dir)
    scored = forest.train_forest(examples).predict(examples.rows)
    return scored.select("row_id", "timestamp", "split", "label", "prediction")


def train_utilisation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, and return its predictions and errors on the train and validation splits."""
    _, scored = learning.train_model(
        inputs.history(spark, data_dir), create_temp_dir(spark, "model")
    )
    return scored.select(
        "row_id", "split", "label", "prediction", "absolute_error", "squared_error"
    )


def train_local_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on local-time calendar features, using city UTC offsets from the weather feed."""
    utc_offsets = get_city_utc_offsets(read_table(spark, data_dir, "weather_feed"))
    _, scored = learning.train_model(
        inputs.history(spark, data_dir),
        create_temp_dir(spark, "model"),
        zones=utc_offsets,
    )
    localised = with_calendar_features(to_local_time(scored, utc_offsets))
    return localised.select(
        "row_id",
        "city_name",
        "utc_offset",
        *CALENDAR_COLUMNS,
        "split",
        "label",
        "prediction",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the daily files added and report whether the candidate beats the serving model on their latest hours."""
    work_dir = create_temp_dir(spark, "retraining")
    forest.train_forest(_load_examples(spark, data_dir)).save(
        spark, f"{work_dir}/model"
    )
    history = TrainingHistory(spark, f"{work_dir}/history")
    history.seed(inputs.history(spark, data_dir))
    daily_rows = parse_daily_files(read_table(spark, data_dir, "daily_files"))
    return retraining.retrain_and_promote(
        history, daily_rows, f"{work_dir}/model", f"{work_dir}/trial"
    )


def forecast_station_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-hour utilisation per station over the most recent 20% of hours."""
    readings = inputs.readings(spark, data_dir)
    listings = inputs.listings(spark, data_dir)
    return learning.forecast_stations(
        readings, listings, create_temp_dir(spark, "station-forecast")
    )


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on the manually merged history file and return predictions for the requests."""
    history = parse_history_lines(
        read_table(spark, data_dir, "training_lines")
    ).withColumnRenamed("line_id", "row_id")
    requests = read_table(spark, data_dir, "prediction_requests")
    return learning.train_and_predict(
        history, requests, create_temp_dir(spark, "learning")
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's RMSE, MAE and R2 per split, along with the baseline RMSE of predicting the mean."""
    return forest.evaluate(_score_examples(spark, data_dir))


def model_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's cumulative RMSE, MAE and R2 per split, in timestamp order."""
    return learning.compute_learning_curves(
        materialise(_score_examples(spark, data_dir))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's importance score for each weather and calendar feature."""
    return forest.train_forest(_load_examples(spark, data_dir)).feature_importance(
        spark
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four random forest sizes on held-out data and save the best model."""
    best_model, comparison = forest.tune_forest(_load_examples(spark, data_dir))
    best_model.save(spark, create_temp_dir(spark, "model"))
    return comparison


def predict_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid prediction requests with a saved model."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return learning.predict_requests(
        inputs.train_and_reload_model(spark, data_dir),
        requests,
        create_temp_dir(spark, "answers"),
    )


def live_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saved model's errors per city-hour against the utilisation observed in the feeds."""
    return operations.compute_model_errors(
        inputs.train_and_reload_model(spark, data_dir), StoredFeeds(spark, data_dir)
    )


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest to predict next-hour utilisation and score the most recent 20% of hours."""
    examples = forecasts.build_next_hour_examples(inputs.history(spark, data_dir))
    scored = forest.train_forest(examples).predict(examples.validation)
    return scored.select(
        "row_id", *CITY_HOUR_KEY, F.col("label").alias("next_label"), "prediction"
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next-hour random forest with a persistence baseline on the latest hours.

    The model is evaluated both on its own and as an adjustment to current utilisation.
    """
    examples = forecasts.build_next_hour_examples(inputs.history(spark, data_dir))
    return forecasts.compare_forecasts(
        forest.train_forest(examples), examples.validation
    )


def city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model for every city with enough history, and score its train and validation splits."""
    examples = _load_examples(spark, data_dir)
    scored = _train_and_reload_city_models(examples).predict(examples.rows)
    return scored.select("row_id", "city_name", "split", "label", "prediction")


def predict_with_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with its city's saved model, falling back to the saved shared model."""
    shared_model = inputs.train_and_reload_model(spark, data_dir)
    per_city_models = _train_and_reload_city_models(_load_examples(spark, data_dir))
    requests = read_table(spark, data_dir, "prediction_requests")
    return learning.predict_requests(
        shared_model, requests, create_temp_dir(spark, "answers"), per_city_models
    )


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily utilisation profile."""
    profiles = clustering.build_daily_profiles(
        inputs.readings(spark, data_dir), inputs.listings(spark, data_dir)
    )
    return clustering.cluster_profiles(profiles)


def operational_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend how many bikes to deliver to or collect from each station before the next hour."""
    return operations.recommend_station_actions(
        forest.train_forest(_load_examples(spark, data_dir)),
        StoredFeeds(spark, data_dir),
    )


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend how many bikes to move between nearby stations before the next hour."""
    return advice.recommend_moves(operational_insights(spark, data_dir))
