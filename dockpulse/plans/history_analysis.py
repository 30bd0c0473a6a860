"""Data quality and profiling queries for the usage history."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.columns import HISTORY_NUMERIC_COLUMNS
from dockpulse.operators import history, patterns, profiling
from dockpulse.plans import inputs


def _load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_history(inputs.history(spark, data_dir))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable timestamps, missing values, duplicates and conflicts in each city's history."""
    return history.history_quality(inputs.history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing hours to backfill in each city's history."""
    return history.history_gaps(inputs.history(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of temperature, wind, precipitation and utilisation after cleaning."""
    return profiling.histogram(_load_clean_history(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of temperature, wind, precipitation and utilisation after cleaning."""
    return profiling.kernel_density(_load_clean_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of temperature, wind, precipitation and utilisation after cleaning."""
    return profiling.correlation_matrix(_load_clean_history(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of all eight numeric columns in one pass."""
    return profiling.approx_quartiles(
        inputs.history(spark, data_dir), HISTORY_NUMERIC_COLUMNS
    )


def city_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear fit of utilisation against each weather variable, per city."""
    return patterns.city_weather_correlation(inputs.history(spark, data_dir))


def utilisation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean utilisation by hour of day, by day of week and by weekend flag."""
    return patterns.utilisation_profile(inputs.history(spark, data_dir))


def daily_utilisation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily utilisation, with the peak hour and a seven-day rolling mean."""
    return patterns.daily_trend(inputs.history(spark, data_dir))


def utilisation_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilisation over bins of each weather variable to reveal non-linear effects."""
    return patterns.utilisation_by_weather(inputs.history(spark, data_dir))


def weather_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between historical weather and the live feed to indicate when to retrain."""
    return patterns.weather_drift(
        inputs.history(spark, data_dir), inputs.observations(spark, data_dir)
    )
