"""Streaming queries that publish logged responses and deduplicate messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.operators.validation import route_responses
from dockpulse.sources.loads import IdempotentLoad
from dockpulse.sources.topics import Topics
from dockpulse.streaming.sinks import RunConfig, append_deduplicated


def start_publishing(
    responses: DataFrame, topics: Topics, config: RunConfig
) -> StreamingQuery:
    """Publish each distinct response to its feed's topic, or to ``rejected`` with the rejection reason.

    One query writes all four topics, so they share a checkpoint and stay consistent. The broker cannot be queried for
    existing messages, so sent ids are tracked in a ``published`` table, partitioned by day, in the checkpoint directory.
    """

    def publish_batch(new_responses: DataFrame, load: IdempotentLoad) -> DataFrame:
        topics.publish(
            route_responses(
                new_responses.repartitionByRange("fetched_at", "response_id")
            ),
            load,
        )
        return new_responses.select("response_id", "fetched_at").hint("rebalance")

    published_path = f"{config.checkpoint}/published"
    return append_deduplicated(
        responses, ["response_id"], "fetched_at", published_path, config, publish_batch
    )


def start_message_deduplication(
    messages: DataFrame, path: str, config: RunConfig
) -> StreamingQuery:
    """Append messages deduplicated by collector, city, timestamp and payload, ignoring message ids.

    The table stores ``digest`` and ``sent_micros`` with each payload, so later batches can be deduplicated without
    reading payloads or files outside their time range.
    """
    with_digest = messages.withColumn(
        "digest", F.unhex(F.coalesce(F.sha2("payload", 256), F.lit("")))
    )
    with_micros = with_digest.withColumn("sent_micros", F.unix_micros("sent_at"))
    dedup_keys = ["collector_id", "city_name", "digest"]
    return append_deduplicated(
        with_micros, dedup_keys, "sent_at", path, config, time_micros="sent_micros"
    )
