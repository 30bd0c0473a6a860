"""Shared query inputs, loaded and decoded from a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.columns import HISTORY_COLUMNS
from dockpulse.ml.features import build_same_hour_examples
from dockpulse.ml.forest import UtilisationModel, train_forest
from dockpulse.operators.decoding import decode_observations, decode_readings
from dockpulse.operators.history import cast_stored_history, truncate_cloudiness
from dockpulse.operators.stations import distinct_listings
from dockpulse.sources.file_trees import unpack_files
from dockpulse.sources.history_csv import read_daily_history
from dockpulse.sources.tables import read_table
from dockpulse.storage import create_temp_dir


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings from the station status feed."""
    return decode_readings(read_table(spark, data_dir, "station_status_feed"))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the station information feed, deduplicating repeated station lists."""
    return distinct_listings(read_table(spark, data_dir, "station_info_feed"))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all observations from the weather feed."""
    return decode_observations(read_table(spark, data_dir, "weather_feed"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usage history and cast its columns to their expected types."""
    return cast_stored_history(read_table(spark, data_dir, "usage_history"))


def restore_snapshot_archive(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame]:
    """Unpack the snapshot archive and return its root directory and an index mapping each file to its city."""
    files = read_table(spark, data_dir, "snapshot_files")
    root = create_temp_dir(spark, "snapshots")
    unpack_files(files, root)
    return root, files.select("file_path", "city_name")


def restore_daily_folders(spark: SparkSession, data_dir: str) -> str:
    """Unpack the daily CSV files into their date partitions and return the root directory."""
    root = create_temp_dir(spark, "daily")
    unpack_files(read_table(spark, data_dir, "daily_files"), root)
    return root


def read_stored_summary(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows appended under ``root`` by a summary job, restoring their original column types."""
    summary = truncate_cloudiness(read_daily_history(spark, root, verbatim=True))
    # CSV does not distinguish empty strings from nulls, and city_name is never null in a summary.
    return summary.fillna({"city_name": ""}).select(*HISTORY_COLUMNS)


def train_and_reload_model(spark: SparkSession, data_dir: str) -> UtilisationModel:
    """Train a model on the usage history, save it, and reload it as a scoring job would."""
    path = create_temp_dir(spark, "model")
    train_forest(build_same_hour_examples(history(spark, data_dir))).save(spark, path)
    return UtilisationModel.load(spark, path)
