"""Queries that prepare model inputs and evaluate baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import CITY_HOUR_KEY, FEATURE_COLUMNS, WEATHER_COLUMNS
from dockpulse.ml import features
from dockpulse.operators import history, metrics
from dockpulse.operators.requests import parse_requests
from dockpulse.plans import inputs
from dockpulse.sources.tables import read_table


def weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation value and missing-value count for each weather column."""
    return history.weather_means(inputs.history(spark, data_dir))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table by parsing timestamps, imputing missing weather and adding calendar features."""
    cleaned = history.clean_history(inputs.history(spark, data_dir))
    return cleaned.select("row_id", "timestamp", "city_name", *FEATURE_COLUMNS, "label")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each of the seven features in the cleaned history by dividing by its standard deviation."""
    features_df = clean_history(spark, data_dir).select(
        "row_id", *(F.col(name).cast("double") for name in FEATURE_COLUMNS)
    )
    if features_df.isEmpty():
        return features_df
    scaler = features.fit_scaler(features.assemble_features(features_df))
    return features.scale_features(features_df, scaler).select(
        "row_id", *FEATURE_COLUMNS
    )


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/validation split of the labelled history."""
    labelled = history.labelled(inputs.history(spark, data_dir))
    return features.split_train_validation(labelled).select("row_id", "label", "split")


def next_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each history row with its city's utilisation in the following hour."""
    return history.with_next_hour_label(inputs.history(spark, data_dir)).select(
        "row_id", *CITY_HOUR_KEY, "label", "next_label"
    )


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city error metrics for the persistence baseline, which repeats the previous hour's utilisation."""
    scored = metrics.persistence_forecast(inputs.history(spark, data_dir))
    city_metrics = metrics.regression_metrics(scored, ["city_name"])
    return city_metrics.withColumnRenamed("row_count", "scored_rows").drop("mean_label")


def baseline_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative error metrics for the hour-of-day mean baseline, in timestamp order."""
    scored = metrics.hour_of_day_forecast(inputs.history(spark, data_dir))
    sort_columns = ["timestamp", "row_id"]
    cumulative_metrics = metrics.running_metrics(
        scored.select(*sort_columns, "label", "prediction"), sort_columns
    )
    return cumulative_metrics.select(
        "row_id",
        "position",
        "label",
        "prediction",
        "absolute_error",
        "squared_error",
        *metrics.RUNNING_METRICS
    )


def validate_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse prediction requests, reporting the first invalid field of each, if any."""
    parsed = parse_requests(
        read_table(spark, data_dir, "prediction_requests").distinct()
    )
    return parsed.select("request_id", *CITY_HOUR_KEY, *WEATHER_COLUMNS, "bad_field")
