"""Queries that validate, publish and decode the data fetched by collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.feeds import REJECTED_TOPIC
from dockpulse.jobs.ingestion import load_indexed_archive, publish_responses
from dockpulse.operators import decoding, validation
from dockpulse.plans import inputs
from dockpulse.sources.tables import append_table, read_table
from dockpulse.sources.topics import FolderTopics
from dockpulse.storage import create_temp_dir


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed validation rule, if any, for each successful weather request."""
    return validation.validate_weather(_read_responses(spark, data_dir))


def validate_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station information response and report its invalid stations."""
    return validation.validate_station_info(_read_responses(spark, data_dir))


def validate_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station status response and report its invalid stations."""
    return validation.validate_station_status(_read_responses(spark, data_dir))


def publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid response once, and return the keyed messages from the three feed topics."""
    topics = FolderTopics(spark, create_temp_dir(spark, "topics"), ordered=False)
    publish_responses(_read_responses(spark, data_dir), topics)
    accepted_messages = topics.read_all().filter(F.col("topic") != REJECTED_TOPIC)
    return accepted_messages.select(
        F.col("message_id").alias("response_id"),
        "collector_id",
        "city_name",
        "topic",
        F.col("message_key").cast("string"),
        decoding.payload_text(),
        "sent_at",
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rejected responses and their rejection reasons to a quarantine table, and return the table."""
    return append_table(
        validation.rejected_responses(_read_responses(spark, data_dir)),
        create_temp_dir(spark, "quarantine"),
    )


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily request outcomes per collector and feed to identify failing or rate-limited sources."""
    return validation.collector_health(_read_responses(spark, data_dir))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive failed requests and whether a retry recovered the poll."""
    return validation.retry_outcomes(_read_responses(spark, data_dir))


def load_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid snapshot archive files as messages, taking the event time from each document."""
    return load_indexed_archive(
        *inputs.restore_snapshot_archive(spark, data_dir),
        create_temp_dir(spark, "archive")
    )


def flatten_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each station information message into one typed row per station."""
    return decoding.decode_listings(read_table(spark, data_dir, "station_info_feed"))


def flatten_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each station status message into one typed row per station."""
    return inputs.readings(spark, data_dir)


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather message into a typed observation."""
    return inputs.observations(spark, data_dir)
