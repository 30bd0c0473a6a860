"""Ingest polled responses and archived snapshots, and maintain the station catalog."""

import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockpulse.feeds import ALL_TOPICS, REJECTED_TOPIC
from dockpulse.operators.joins import deduplicate_by_key
from dockpulse.operators.stations import catalog_entries, merge_catalog
from dockpulse.operators.validation import route_responses, route_snapshots
from dockpulse.sources.file_trees import read_indexed_batches
from dockpulse.sources.merged_table import MergedTable, hash_partition
from dockpulse.sources.topics import Topics
from dockpulse.storage import Location, require_empty

_log = logging.getLogger(__name__)

_ARCHIVE_SCHEMA = "file_path string, city_name string, event_time timestamp, payload string, reason string, topic string"
_CATALOG_SCHEMA = (
    "city_name string, station_id string, name string, lat double, lon double, capacity int, "
    "first_listed_at timestamp, last_listed_at timestamp, message_id bigint, position int"
)


def publish_responses(responses_df: DataFrame, topics: Topics) -> dict[str, int]:
    """Deduplicate responses and publish each to its feed's topic, or to ``rejected`` with the rejection reason.

    Only duplicate responses are shuffled, unless the topics require time ordering. Returns the number of messages
    delivered to each topic.
    """
    responses_df = deduplicate_by_key(responses_df, "response_id")
    if topics.ordered:
        responses_df = responses_df.repartitionByRange("fetched_at", "response_id")
    delivery_metrics = Observation()
    count_exprs = (
        F.count_if(F.col("topic") == topic).alias(topic) for topic in ALL_TOPICS
    )
    topics.publish(
        route_responses(responses_df).observe(delivery_metrics, *count_exprs)
    )
    _log.info("messages delivered: %s", delivery_metrics.get)
    return delivery_metrics.get


def load_archive(
    spark: SparkSession, batches: Iterable[DataFrame], output_path: str
) -> DataFrame:
    """Validate batches of snapshot files, write a new table partitioned by topic, and return the valid messages.

    Invalid files are recorded in the ``topic=rejected`` partition with their rejection reason.
    """
    require_empty(spark, output_path)
    Location(spark, output_path).make_folder()
    for batch_df in batches:
        route_snapshots(batch_df).write.parquet(
            output_path, mode="append", partitionBy="topic"
        )
    valid_df = (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .parquet(output_path)
        .filter(F.col("topic") != REJECTED_TOPIC)
    )
    return valid_df.select("file_path", "city_name", "topic", "event_time", "payload")


def load_indexed_archive(root: str, index_df: DataFrame, output_path: str) -> DataFrame:
    """Run :func:`load_archive` on a directory tree of any size, using an index of ``file_path`` and ``city_name``.

    Empty or missing files are rejected as malformed.
    """
    spark = index_df.sparkSession

    def iter_batches() -> Iterator[DataFrame]:
        yield from read_indexed_batches(spark, root, index_df)
        missing_df = index_df.join(
            spark.read.schema(_ARCHIVE_SCHEMA).parquet(output_path), "file_path", "anti"
        )
        yield missing_df.withColumn("file_text", F.lit(None).cast("string"))

    return load_archive(spark, iter_batches(), output_path)


def get_station_catalog(spark: SparkSession, root: str) -> MergedTable:
    """Return the table of all stations ever listed, with their latest attributes and first and last listing times."""
    return MergedTable(spark, root, _CATALOG_SCHEMA, part=hash_partition("city_name"))


def update_station_catalog(info_df: DataFrame, root: str) -> None:
    """Upsert a batch of information messages into the catalog. Batches may arrive out of order or be replayed."""
    get_station_catalog(info_df.sparkSession, root).merge(
        catalog_entries(info_df), merge_catalog
    )
