"""Queries that aggregate the feeds by city."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.jobs import backfill
from dockpulse.jobs.backfill import BackfillConfig
from dockpulse.operators import stations, utilisation
from dockpulse.plans import inputs
from dockpulse.plans.ingestion import load_snapshot_archive
from dockpulse.sources.replay import StoredFeeds
from dockpulse.sources.tables import read_table
from dockpulse.storage import create_temp_dir


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily CSV partitions with hourly utilisation and weather per city, and return the written rows."""
    history_dir = create_temp_dir(spark, "history")
    backfill.backfill_history(StoredFeeds(spark, data_dir), history_dir)
    return inputs.read_stored_summary(spark, history_dir)


def hourly_summary_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary, joining each reading to every historical listing of its station."""
    return backfill.summarise_messages(
        StoredFeeds(spark, data_dir), BackfillConfig(capacities="all")
    )


def hourly_summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary with point-in-time capacities, so a station resize does not affect earlier hours."""
    return backfill.summarise_messages(
        StoredFeeds(spark, data_dir), BackfillConfig(capacities="as_of")
    )


def hourly_summary_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary with only the latest weather observation per hour, to avoid double counting."""
    return backfill.summarise_messages(
        StoredFeeds(spark, data_dir), BackfillConfig(weather="latest")
    )


def hourly_summary_carried_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary with forward-filled weather, so hours without an observation are kept."""
    return backfill.summarise_messages(
        StoredFeeds(spark, data_dir), BackfillConfig(weather="carried")
    )


def responses_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw responses, write their hourly summary to daily CSV partitions, and return the written rows."""
    output_dir = create_temp_dir(spark, "chain")
    responses = read_table(spark, data_dir, "api_responses")
    backfill.run_history_pipeline(
        responses, f"{output_dir}/topics", f"{output_dir}/history"
    )
    return inputs.read_stored_summary(spark, f"{output_dir}/history")


def archive_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary for a period that is only available as archived snapshot files."""
    return backfill.summarise_archive(load_snapshot_archive(spark, data_dir))


def hourly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation statistics per city and hour, including hours without weather data."""
    return utilisation.hourly_utilisation(
        inputs.readings(spark, data_dir), inputs.listings(spark, data_dir)
    )


def city_current_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest station readings into bikes, capacity, and empty and full station counts per city."""
    return stations.city_current_utilisation(
        inputs.readings(spark, data_dir), inputs.listings(spark, data_dir)
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail utilisation quantiles per city and day. These are robust to a few overfull stations."""
    station_rates = utilisation.station_utilisation(
        inputs.readings(spark, data_dir), inputs.listings(spark, data_dir)
    )
    return utilisation.approx_rate_quantiles(station_rates)
