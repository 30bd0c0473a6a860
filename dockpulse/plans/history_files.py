"""Queries that read, write and maintain the history CSV files."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.columns import HISTORY_COLUMNS
from dockpulse.jobs import history_upkeep
from dockpulse.plans import inputs
from dockpulse.sources import history_csv
from dockpulse.sources.tables import read_table
from dockpulse.storage import create_temp_dir


def read_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually merged history file into typed rows, skipping headers and blank lines."""
    return history_csv.parse_history_lines(
        read_table(spark, data_dir, "training_lines")
    ).select("line_id", *HISTORY_COLUMNS)


def read_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all daily CSV partitions to a single typed table and return it."""
    output_path = f"{create_temp_dir(spark, 'export')}/history"
    return history_upkeep.export_daily_history(
        spark, inputs.restore_daily_folders(spark, data_dir), output_path
    )


def write_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage history as CSV partitioned by day, then read it back."""
    root = create_temp_dir(spark, "history")
    history_csv.write_daily_history(inputs.history(spark, data_dir), root)
    return history_csv.read_daily_history(spark, root, verbatim=True).select(
        "folder_date", *HISTORY_COLUMNS
    )


def daily_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, rows and rows stored under the wrong date in each daily partition."""
    files = read_table(spark, data_dir, "daily_files")
    return history_upkeep.compute_daily_counts(
        files, history_csv.parse_daily_files(files)
    )


def compact_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily history, repartition it by event date and return compaction statistics per day."""
    root = inputs.restore_daily_folders(spark, data_dir)
    return history_upkeep.compact_daily_history(
        spark, root, create_temp_dir(spark, "compacted")
    )


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files into the usage history, keyed by city and hour, and return the stored table."""
    table = history_upkeep.TrainingHistory(
        spark, create_temp_dir(spark, "training-history")
    )
    table.seed(inputs.history(spark, data_dir))
    table.merge_daily_rows(
        history_csv.parse_daily_files(read_table(spark, data_dir, "daily_files"))
    )
    return table.read()
