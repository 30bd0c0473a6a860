"""Maintenance jobs that export, count, compact and merge the history's daily CSV partitions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import HISTORY_COLUMNS, HISTORY_NUMERIC_COLUMNS
from dockpulse.functions.times import utc_date
from dockpulse.operators.history import (
    add_missing_history,
    has_city_and_timestamp,
    merge_history,
    deduplicate_city_hours,
    truncate_cloudiness,
)
from dockpulse.operators.reuse import materialise
from dockpulse.sources.history_csv import (
    filter_to_date_folders,
    read_daily_history,
    write_daily_history,
)
from dockpulse.sources.merged_table import MergedTable
from dockpulse.sources.tables import write_table
from dockpulse.storage import require_empty

_log = logging.getLogger(__name__)

_NUMERIC_FIELDS_DDL = ", ".join(f"{name} double" for name in HISTORY_NUMERIC_COLUMNS)
_MERGED_SCHEMA = (
    f"timestamp timestamp, city_name string, {_NUMERIC_FIELDS_DDL}, change string"
)
_SKIPPED_SCHEMA = (
    f"source string, timestamp_text string, city_name string, {_NUMERIC_FIELDS_DDL}"
)


def export_daily_history(spark: SparkSession, root: str, output_path: str) -> DataFrame:
    """Export all date partitions under ``root`` to a new typed table, log its row count and return it."""
    exported_df = write_table(
        truncate_cloudiness(read_daily_history(spark, root)).select(
            "folder_date", *HISTORY_COLUMNS
        ),
        output_path,
    )
    _log.info("%s holds %d history rows", root, exported_df.count())
    return exported_df


def compute_daily_counts(files_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count the files, rows and misfiled rows (those dated another day) in each date partition."""
    file_stats_df = history_df.groupBy("file_path").agg(
        F.count("*").alias("rows"),
        F.count_if(utc_date("timestamp") != F.col("folder_date")).alias("misfiled"),
        F.min("timestamp").alias("first_hour"),
        F.max("timestamp").alias("last_hour"),
    )
    return (
        filter_to_date_folders(files_df.select("file_path"))
        .join(file_stats_df, "file_path", "left")
        .groupBy("folder_date")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("rows").isNull()).alias("empty_files"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.zeroifnull(F.sum("misfiled")).alias("misfiled_rows"),
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
        )
    )


def _to_skipped_rows(df: DataFrame, source_col: str) -> DataFrame:
    return df.select(
        F.col(source_col).cast("string").alias("source"),
        "timestamp_text",
        "city_name",
        *HISTORY_NUMERIC_COLUMNS,
    )


def compact_daily_history(
    spark: SparkSession, root: str, output_path: str
) -> DataFrame:
    """Compact small files, dropping exact duplicates and partitioning rows by the date of their timestamp.

    Writes the result to ``history`` under the new directory ``output_path``, and rows without a parseable timestamp
    to ``unreadable`` alongside it. The source is not modified. Returns a report with one row per day.
    """
    require_empty(spark, output_path)
    history_df = materialise(
        truncate_cloudiness(read_daily_history(spark, root)).drop("line", "folder_date")
    )
    _to_skipped_rows(
        history_df.filter(F.col("timestamp").isNull()), "file_path"
    ).write.parquet(f"{output_path}/unreadable")
    write_daily_history(
        history_df.select(*HISTORY_COLUMNS).distinct(), f"{output_path}/history"
    )

    counts_before_df = history_df.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count_distinct("file_path").alias("source_files"),
        F.count("*").alias("rows_before"),
    )
    counts_after_df = (
        read_daily_history(spark, f"{output_path}/history", verbatim=True)
        .groupBy(F.col("folder_date").alias("day"))
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("city_name").alias("cities"),
        )
    )
    return counts_before_df.join(counts_after_df, "day")


class TrainingHistory:
    """History table keyed by city and timestamp, partitioned by day so a merge rewrites only the affected partitions.

    Rows with an incomplete key are quarantined in :meth:`skipped`. All merges are safe to rerun.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._rows = MergedTable(
            spark, f"{root}/rows", _MERGED_SCHEMA, part=utc_date("timestamp")
        )
        source_partition = F.concat(
            F.lit("from"), F.regexp_extract("source", r"\Adate=(\d{8})/", 1)
        )
        self._skipped = MergedTable(
            spark, f"{root}/skipped", _SKIPPED_SCHEMA, part=source_partition
        )

    def read(self) -> DataFrame:
        """Return the stored rows. ``change`` records the last change made by daily files; ``kept`` means unchanged."""
        return self._rows.read()

    def skipped(self) -> DataFrame:
        """Return the distinct rows missing a city or a parseable timestamp, with their source row id or file path."""
        return self._skipped.read()

    def seed(self, history_df: DataFrame) -> None:
        """Insert missing keys from an older typed history, keeping the row with the highest ``row_id`` per key."""
        self._set_aside(history_df, "row_id")
        self._rows.merge(
            materialise(deduplicate_city_hours(history_df, ["row_id"])),
            add_missing_history,
        )

    def merge_daily_rows(self, daily_df: DataFrame) -> None:
        """Upsert rows from daily files, keeping the last row per key when ordered by ``file_path`` and ``line``."""
        daily_df = materialise(daily_df)
        self._set_aside(daily_df, "file_path")
        self._rows.merge(
            deduplicate_city_hours(daily_df, ["file_path", "line"]), merge_history
        )

    def _set_aside(self, df: DataFrame, source_col: str) -> None:
        invalid_df = _to_skipped_rows(df.filter(~has_city_and_timestamp()), source_col)
        self._skipped.merge(
            invalid_df,
            lambda existing_df, incoming_df: existing_df.unionByName(
                incoming_df
            ).distinct(),
        )
