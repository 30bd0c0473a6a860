"""Compute utilisation rates by joining streaming readings to the station lists from the same poll.

Spark's stream-stream join would keep a state row per station and poll, and could not split a skewed station key. Instead,
whole messages are buffered in a small table in the checkpoint directory, and each micro-batch runs a batch join over the
buffered and new messages. Messages are shuffled whole, unless a city is skewed enough to need spreading across partitions.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockpulse.feeds import INFO_FEED, WATERMARK_DELAY_SECONDS
from dockpulse.functions.times import HOUR, period_index
from dockpulse.operators.decoding import BIKES_SCHEMA, CAPACITY_SCHEMA, parse_stations
from dockpulse.operators.joins import join_within_groups
from dockpulse.operators.sequences import with_key_hash
from dockpulse.operators.utilisation import station_utilisation_by_poll
from dockpulse.sources.loads import IdempotentLoad
from dockpulse.sources.merged_table import MergedTable
from dockpulse.streaming.sinks import RunConfig, append_by_day, for_each_batch

RATES_SCHEMA = (
    "message_id bigint, position int, info_message_id bigint, info_position int, city_name string, station_id string, "
    "status_timestamp timestamp, capacity int, utilization_rate double"
)
BUFFERED_MESSAGES_SCHEMA = (
    f"message_id bigint, city_name string, sent_at timestamp, readings array<{BIKES_SCHEMA}>, listings array<{CAPACITY_SCHEMA}>, "
    "batch bigint"
)
# Spark cannot skip Parquet files on arrays or its default timestamps, so topic and time are also stored as primitives.
_STORED_MESSAGES_SCHEMA = (
    f"{BUFFERED_MESSAGES_SCHEMA}, is_list boolean, sent_second bigint"
)


def start_station_rates(
    status: DataFrame,
    info: DataFrame,
    path: str,
    config: RunConfig,
    watermark_delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Append a utilisation rate for each reading and each matching listing in its poll, as soon as both have arrived.

    A message is buffered until both topics have advanced past it by more than a poll interval plus the watermark delay.
    """
    buffer_table = MergedTable(
        status.sparkSession,
        f"{config.checkpoint}/held",
        _STORED_MESSAGES_SCHEMA,
        kept_merges=0,
    )
    metrics_by_batch: dict[int, Observation] = {}

    def parse_station_messages(
        messages: DataFrame, station_schema: str, output_col: str
    ) -> DataFrame:
        return parse_stations(messages, station_schema).selectExpr(
            "message_id", "city_name", "sent_at", f"stations AS {output_col}"
        )

    def process_batch(batch: DataFrame, batch_id: int, load: IdempotentLoad) -> None:
        previous_metrics = metrics_by_batch.pop(batch_id - 1, None)
        metrics_by_batch[batch_id] = Observation()

        # Idempotent on replay: a batch overwrites its own messages, and expiry depends only on earlier batches.
        def merge_messages(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            unexpired = _drop_expired_messages(
                existing.filter(F.col("batch") < batch_id),
                watermark_delay_seconds,
                previous_metrics,
            )
            messages = unexpired.select(incoming.columns).unionByName(incoming)
            with_filter_cols = messages.withColumns(
                {
                    "is_list": _is_station_list(messages),
                    "sent_second": F.unix_seconds("sent_at"),
                }
            )
            return with_filter_cols.observe(
                metrics_by_batch[batch_id], *_max_sent_seconds()
            )

        buffer_table.merge(batch.withColumn("batch", F.lit(batch_id)), merge_messages)
        append_by_day(
            _compute_new_rates(buffer_table.read(), batch_id),
            "status_timestamp",
            path,
            load,
        )

    readings = parse_station_messages(status, BIKES_SCHEMA, "readings")
    listings = parse_station_messages(info, CAPACITY_SCHEMA, "listings")
    return for_each_batch(
        readings.unionByName(listings, allowMissingColumns=True), process_batch, config
    )


def _is_station_list(messages: DataFrame) -> Column:
    return (
        F.col("is_list") if "is_list" in messages.columns else F.isnotnull("listings")
    )


def _max_sent_seconds() -> list[Column]:
    sent_seconds = F.unix_seconds("sent_at")
    return [
        F.max(F.when(F.isnotnull(column), sent_seconds)).alias(column)
        for column in ("readings", "listings")
    ]


def _drop_expired_messages(
    messages: DataFrame, watermark_delay_seconds: int, metrics: Observation | None
) -> DataFrame:
    """Drop expired messages based on each topic's maximum event time.

    The maxima come from ``metrics`` observed during the previous write, so only a run's first batch scans for them.
    """
    max_event_times = list(
        metrics.get.values() if metrics else messages.agg(*_max_sent_seconds()).first()
    )
    if None in max_event_times:
        return messages
    cutoff = min(max_event_times) - watermark_delay_seconds - INFO_FEED.poll_seconds
    # Older checkpoints may lack the sent_second column.
    pushdown_filter = (F.col("sent_second") >= cutoff) | F.isnull("sent_second")
    return messages.filter(pushdown_filter & (F.unix_seconds("sent_at") >= cutoff))


def _compute_new_rates(messages: DataFrame, batch_id: int) -> DataFrame:
    # A station list whose validity crosses an hour boundary is assigned to both hours.
    sent_at = F.col("sent_at")
    poll_interval = F.expr(f"INTERVAL {INFO_FEED.poll_seconds} SECONDS")
    valid_until = F.when(_is_station_list(messages), sent_at + poll_interval).otherwise(
        sent_at
    )
    by_hour = messages.withColumn(
        "hour",
        F.explode(F.sequence(*(period_index(t, HOUR) for t in (sent_at, valid_until)))),
    )
    station_count = F.coalesce(F.array_size("readings"), F.array_size("listings"))
    rates = join_within_groups(
        by_hour, ["city_name", "hour"], station_count, _join_readings_to_listings
    )
    return rates.filter(F.greatest("batch", "info_batch") == batch_id).select(
        StructType.fromDDL(RATES_SCHEMA).names
    )


def _join_readings_to_listings(messages: DataFrame, shared: list[str]) -> DataFrame:
    readings = messages.filter(~_is_station_list(messages)).selectExpr(
        "message_id",
        *shared,
        "sent_at AS status_timestamp",
        "batch",
        "posexplode(readings) AS (position, station)",
    )
    listings = messages.filter(_is_station_list(messages)).selectExpr(
        "message_id AS info_message_id",
        *shared,
        "sent_at",
        "batch AS info_batch",
        "posexplode(listings) AS (info_position, station)",
    )
    join_keys = [*shared, "station_id"]
    join_inputs = (
        with_key_hash(df.select("*", "station.*").drop("station"), join_keys)
        for df in (readings, listings)
    )
    return station_utilisation_by_poll(*join_inputs, keys=["key_hash", *join_keys])
