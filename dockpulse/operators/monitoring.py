"""Monitor feed topics for outages, late messages, stale sources and schema drift."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.feeds import INFO_FEED, WATERMARK_DELAY_SECONDS, STATUS_FEED, Feed
from dockpulse.functions.documents import schema_to_json_type, parse_document
from dockpulse.functions.times import hour_start, seconds_between
from dockpulse.operators.decoding import explode_stations, payload_text
from dockpulse.operators.reuse import materialise, with_column_evaluated_once
from dockpulse.operators.sequences import find_gaps, with_running_aggregates
from dockpulse.operators.stations import distinct_station_lists
from dockpulse.session import default_settings

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    tagged = (
        df.select(F.lit(feed.key).alias("feed"), "*")
        for feed, df in dfs_by_feed.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def feed_gaps(messages: Mapping[Feed, DataFrame], tolerance: float = 1.5) -> DataFrame:
    """Find gaps in each collector's messages longer than ``tolerance`` times the feed's polling interval."""
    gaps_by_feed = {
        feed: find_gaps(
            df, ["collector_id"], "sent_at", round(feed.poll_seconds * tolerance)
        )
        for feed, df in messages.items()
    }
    return _union_feeds(gaps_by_feed).withColumn(
        "gap_seconds", seconds_between("gap_start", "gap_end")
    )


def find_late_messages(
    messages: Mapping[Feed, DataFrame], max_delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Find messages more than ``max_delay_seconds`` behind the latest event time already seen on their topic.

    ``hour_closed`` flags messages whose hourly window a streaming query could already have emitted without them.
    """
    arrivals = _union_feeds(
        {
            feed: df.select("message_id", "collector_id", "sent_at")
            for feed, df in messages.items()
        }
    )
    hour_end = hour_start("sent_at", hours_later=1)
    return (
        with_running_aggregates(
            arrivals,
            ["feed"],
            ["message_id"],
            maxima={"newest_before": F.col("sent_at")},
        )
        .withColumn("seconds_behind", seconds_between("sent_at", "newest_before"))
        .filter(F.col("seconds_behind") > max_delay_seconds)
        .withColumn(
            "hour_closed",
            seconds_between(hour_end, "newest_before") >= max_delay_seconds,
        )
    )


def frozen_feeds(messages: DataFrame) -> DataFrame:
    """Find stale snapshots, where a collector received the same ``last_updated`` in more than one poll."""
    last_updated = parse_document(payload_text(), "last_updated bigint").last_updated
    return (
        with_column_evaluated_once(messages, "last_updated", last_updated)
        .filter(F.col("last_updated").isNotNull())
        .groupBy("collector_id", "last_updated")
        .agg(
            F.count_distinct("sent_at").alias("polls"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter(F.col("polls") > 1)
    )


def profile_station_fields(
    info_messages: DataFrame, status_messages: DataFrame
) -> DataFrame:
    """Profile station fields by feed and JSON type, with occurrence counts and first and last seen times.

    A duplicate key within a station object is counted once, using its last value.
    """
    station_lists = distinct_station_lists(info_messages, by=["collector_id"]).drop(
        "message_id"
    )
    statuses = status_messages.select(
        "collector_id",
        payload_text().alias("payload"),
        F.lit(1).alias("copies"),
        F.col("sent_at").alias("first_sent_at"),
        "sent_at",
    )
    profile = (
        explode_stations(
            _union_feeds({INFO_FEED: station_lists, STATUS_FEED: statuses}),
            "map<string, variant>",
        )
        .select(
            "*",
            F.inline(_deduplicate_entries(F.col("station"))).alias("field", "value"),
        )
        .groupBy(
            "feed",
            "field",
            F.schema_of_variant("value").alias("schema"),
            "collector_id",
        )
        .agg(
            F.sum("copies").alias("occurrences"),
            F.min("first_sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
        .groupBy(
            "feed", "field", schema_to_json_type(F.col("schema")).alias("json_type")
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("collector_id").alias("collectors"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # Spark reads this setting while parsing the JSON, so materialise the small result while it is in effect.
    with default_settings(profile.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return materialise(profile)


def _deduplicate_entries(map_col: Column) -> Column:
    keys = F.map_keys(map_col)
    entries = F.map_entries(map_col)
    last_per_key = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), last_per_key
    ).otherwise(entries)
