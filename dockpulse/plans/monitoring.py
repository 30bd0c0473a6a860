"""Queries that monitor the health of the three feed topics."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.feeds import FEEDS, Feed
from dockpulse.operators import monitoring, summary
from dockpulse.plans import inputs
from dockpulse.sources.tables import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.table) for feed in FEEDS}


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each collector's outages: gaps between messages longer than 1.5 polling intervals."""
    return monitoring.feed_gaps(_read_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages more than ten minutes behind the latest event time already seen on their topic."""
    return monitoring.find_late_messages(_read_messages(spark, data_dir))


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale status snapshots that a source returned in more than one poll."""
    return monitoring.frozen_feeds(read_table(spark, data_dir, "station_status_feed"))


def station_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in station records to detect schema drift."""
    return monitoring.profile_station_fields(
        read_table(spark, data_dir, "station_info_feed"),
        read_table(spark, data_dir, "station_status_feed"),
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether joining status to weather yields one, multiple or no matches for each city name and hour."""
    status = read_table(spark, data_dir, "station_status_feed")
    return summary.weather_coverage(status, inputs.observations(spark, data_dir))
