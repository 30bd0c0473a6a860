"""Message topics backed by Kafka, a directory, or a dump of Kafka records.

All backends expose the same columns: ``message_id``, ``collector_id``, ``city_name``, ``message_key``,
``payload``, ``sent_at`` and ``topic``, plus ``feed`` and ``reason`` to describe rejected messages.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.feeds import INFO_FEED, STATUS_FEED, Feed
from dockpulse.sources.loads import IdempotentLoad
from dockpulse.sources.replay import set_mtimes_in_task_order
from dockpulse.sources.tables import batch_limit_options
from dockpulse.storage import Location

_KAFKA_SCHEME = "kafka://"
_RECORDS_PER_BATCH = 50_000
_RECORDS_PER_TASK = 2_000

_KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key string, value binary>>"
)
_MESSAGE_SCHEMA = (
    "message_id bigint, collector_id bigint, city_name string, message_key binary, payload binary, "
    "sent_at timestamp, feed string, reason string, topic string"
)


class MessageSource(Protocol):
    """A source of messages for the three feeds."""

    def read(self, feed: Feed) -> DataFrame:
        """Read all stored messages for a feed."""

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's messages, starting from the earliest."""


class Topics(MessageSource, Protocol):
    """A writable message source. If ``ordered`` is true, published messages must be range-partitioned by time."""

    ordered: bool

    def publish(self, messages: DataFrame, load: IdempotentLoad | None = None) -> None:
        """Append each message to its ``topic``. Where the backend supports it, a retried ``load`` is applied once."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as ``topic=NAME`` Parquet partitions under one root.

    Streams read files in publish order, with a byte limit per micro-batch. The limit counts files across all topics,
    which keeps low- and high-volume streams in sync so neither accumulates in join state. Files must be ``ordered``
    by time to avoid dropping rows as late data. Topics read only by batch jobs do not need to be ordered.
    """

    spark: SparkSession
    root: str
    ordered: bool = True

    def read_all(self) -> DataFrame:
        """Read messages from all topics, including ``rejected``."""
        return self.spark.read.schema(_MESSAGE_SCHEMA).parquet(self.root)

    def read(self, feed: Feed) -> DataFrame:
        return self.read_all().filter(F.col("topic") == feed.topic)

    def stream(self, feed: Feed) -> DataFrame:
        return _stream_topic(self.spark, self.root, _MESSAGE_SCHEMA, feed)

    def publish(self, messages: DataFrame, load: IdempotentLoad | None = None) -> None:
        def write_messages(output_dir: str) -> None:
            messages.write.parquet(output_dir, mode="append", partitionBy="topic")
            if self.ordered:
                set_mtimes_in_task_order(Location(self.spark, output_dir))

        active_load = load or IdempotentLoad(self.spark, uuid.uuid4().hex)
        active_load.append(self.root, write_messages)
        if load is None:
            active_load.retire()


@dataclass(frozen=True)
class StoredKafkaRecords:
    """Kafka records stored as Parquet files that arrive in time order. See :func:`from_kafka` for ``city``."""

    spark: SparkSession
    root: str
    city: str | None = None
    files_per_batch: int | None = None

    def read(self, feed: Feed) -> DataFrame:
        records = self.spark.read.schema(_KAFKA_RECORD_SCHEMA).parquet(self.root)
        return from_kafka(records.filter(F.col("topic") == feed.topic), self.city)

    def stream(self, feed: Feed) -> DataFrame:
        return from_kafka(
            _stream_topic(
                self.spark, self.root, _KAFKA_RECORD_SCHEMA, feed, self.files_per_batch
            ),
            self.city,
        )


def _stream_topic(
    spark: SparkSession,
    root: str,
    schema: str,
    feed: Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    stream_df = (
        spark.readStream.schema(schema)
        .options(**batch_limit_options(spark, files_per_batch))
        .parquet(root)
    )
    return stream_df.filter(F.col("topic") == feed.topic)


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics with at-least-once delivery. Requires Spark's Kafka connector.

    ``city`` is the default for records without a ``city_name`` header. ``options`` are passed to the
    connector, e.g. ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``. All messages in a feed share one key,
    so they are hash-partitioned by collector instead. ``partitions`` is the number of partitions per topic.
    """

    spark: SparkSession
    servers: str
    city: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1
    ordered: ClassVar[bool] = False

    def read(self, feed: Feed) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self._subscription(feed)), self.city
        )

    def stream(self, feed: Feed) -> DataFrame:
        # Scale the rate limit by each feed's polling frequency to keep the streams in sync.
        rate_limit = {
            "maxOffsetsPerTrigger": str(
                _RECORDS_PER_BATCH * STATUS_FEED.poll_seconds // feed.poll_seconds
            )
        }
        return from_kafka(
            self.spark.readStream.load(
                format="kafka", **rate_limit | self._subscription(feed)
            ),
            self.city,
        )

    def publish(self, messages: DataFrame, load: IdempotentLoad | None = None) -> None:
        to_kafka(messages, self.partitions).write.format("kafka").options(
            **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, feed: Feed) -> dict[str, str]:
        return {
            "subscribe": feed.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Parallelise reads across tasks, even for a single Kafka partition.
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self._connection(),
        }


def to_kafka(messages: DataFrame, num_partitions: int = 1) -> DataFrame:
    """Convert messages to Kafka records. Metadata goes in headers, since Spark cannot set a record's timestamp.

    Each Kafka partition is written by one task in event-time order, so rate-limited streams see no late data.
    """
    header_values = {
        name: F.col(name)
        for name in ("message_id", "collector_id", "city_name", "feed", "reason")
    }
    header_values["sent_at_millis"] = F.unix_millis("sent_at")
    headers = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    partitioned_df = messages.withColumn(
        "partition",
        F.pmod(F.xxhash64("collector_id"), F.lit(num_partitions)).cast("int"),
    )
    sorted_df = partitioned_df.repartition("topic", "partition").sortWithinPartitions(
        "sent_at", "message_id"
    )
    return sorted_df.select(
        "topic",
        "partition",
        F.col("message_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka(records: DataFrame, city: str | None = None) -> DataFrame:
    """Convert Kafka records to messages. Missing headers fall back to the offset, record timestamp and ``city``.

    A station record that still has no city fails the job, since it would silently match nothing in joins.
    """

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)[
            "value"
        ].cast("string")

    missing_city_error = F.when(
        F.col("topic").isin(INFO_FEED.topic, STATUS_FEED.topic),
        F.raise_error(
            "a station record names no city: give the city of the deployment, for instance with --city"
        ),
    )
    return records.select(
        F.coalesce(get_header("message_id").try_cast("bigint"), "offset").alias(
            "message_id"
        ),
        F.zeroifnull(get_header("collector_id").try_cast("bigint")).alias(
            "collector_id"
        ),
        F.coalesce(get_header("city_name"), F.lit(city), missing_city_error).alias(
            "city_name"
        ),
        F.col("key").alias("message_key"),
        F.col("value").alias("payload"),
        F.coalesce(
            F.timestamp_millis(get_header("sent_at_millis").try_cast("bigint")),
            "timestamp",
        ).alias("sent_at"),
        get_header("feed").alias("feed"),
        get_header("reason").alias("reason"),
        "topic",
    )


def open_topics(spark: SparkSession, address: str, city: str | None = None) -> Topics:
    """Open the topics at ``address``, either ``kafka://host:port[,host:port...][?option=value&...]`` or a directory.

    The ``partitions`` option configures :class:`KafkaTopics`; all others are passed to the connector.
    """
    if address.startswith(_KAFKA_SCHEME):
        servers, _, query_string = address.removeprefix(_KAFKA_SCHEME).partition("?")
        options = dict(parse_qsl(query_string))
        num_partitions = int(options.pop("partitions", 1))
        return KafkaTopics(spark, servers, city, options, num_partitions)
    return FolderTopics(spark, address)
