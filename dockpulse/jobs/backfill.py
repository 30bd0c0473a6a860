"""Backfill the hourly history from stored messages, raw responses or an archive."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.feeds import INFO_FEED, STATUS_FEED, WEATHER_FEED
from dockpulse.jobs.ingestion import publish_responses
from dockpulse.operators.decoding import (
    decode_capacities,
    decode_listings,
    decode_observations,
    decode_readings,
)
from dockpulse.operators.stations import drop_unchanged_station_lists, distinct_listings
from dockpulse.operators.summary import WeatherMatch, hourly_summary, join_weather
from dockpulse.operators.utilisation import (
    SnapshotMode,
    hourly_utilisation,
    hourly_utilisation_as_of,
)
from dockpulse.sources.history_csv import write_daily_history
from dockpulse.sources.loads import IdempotentLoad
from dockpulse.sources.topics import FolderTopics, MessageSource
from dockpulse.storage import require_empty


@dataclass(frozen=True)
class BackfillConfig:
    """Time range and join options for a backfill.

    ``since`` and ``until`` are timezone-aware hour boundaries; ``until`` is exclusive. ``capacities`` selects
    the station listings joined to each reading: the ``latest`` one, ``all`` of them, or the one in effect ``as_of``
    the reading's timestamp. See :func:`~dockpulse.operators.summary.join_weather` for ``weather``.
    """

    since: datetime | None = None
    until: datetime | None = None
    capacities: SnapshotMode | Literal["as_of"] = "latest"
    weather: WeatherMatch = "all"


FULL_BACKFILL = BackfillConfig()


def summarise_messages(
    source: MessageSource, config: BackfillConfig = FULL_BACKFILL
) -> DataFrame:
    """Compute the hourly summary from stored status, information and weather messages."""
    status_df = _filter_by_sent_at(source.read(STATUS_FEED), config.since, config.until)
    # Forward-filled weather and listings can be arbitrarily old, and the latest listing can even postdate the range.
    weather_since = None if config.weather == "carried" else config.since
    weather_df = _filter_by_sent_at(
        source.read(WEATHER_FEED), weather_since, config.until
    )
    info_df = source.read(INFO_FEED)

    if config.capacities == "as_of":
        capacities_df = decode_capacities(
            drop_unchanged_station_lists(
                _filter_by_sent_at(info_df, None, config.until)
            )
        )
        hourly_df = hourly_utilisation_as_of(decode_readings(status_df), capacities_df)
    else:
        hourly_df = hourly_utilisation(
            decode_readings(status_df), distinct_listings(info_df), config.capacities
        )
    return join_weather(hourly_df, decode_observations(weather_df), config.weather)


def _filter_by_sent_at(
    messages_df: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    if since:
        messages_df = messages_df.filter(F.col("sent_at") >= since)
    return messages_df.filter(F.col("sent_at") < until) if until else messages_df


def backfill_history(
    source: MessageSource,
    history_root: str,
    config: BackfillConfig = FULL_BACKFILL,
    load_id: str | None = None,
) -> None:
    """Append the hourly summary of the stored messages to the daily CSV partitions under ``history_root``.

    Passing a ``load_id`` makes the backfill idempotent: rerunning it after success or failure adds no duplicates.
    """
    summary_df = summarise_messages(source, config)
    if load_id:
        IdempotentLoad(summary_df.sparkSession, load_id).append(
            history_root, lambda path: write_daily_history(summary_df, path)
        )
    else:
        write_daily_history(summary_df, history_root)


def summarise_archive(snapshots_df: DataFrame) -> DataFrame:
    """Compute the hourly summary of loaded snapshots by event time. File paths replace message ids as tiebreakers."""
    messages_df = snapshots_df.withColumnsRenamed(
        {"file_path": "message_id", "event_time": "sent_at"}
    )
    info_df, status_df, weather_df = (
        messages_df.filter(
            (F.col("topic") == feed.topic) & F.col("sent_at").isNotNull()
        )
        for feed in (INFO_FEED, STATUS_FEED, WEATHER_FEED)
    )
    return hourly_summary(
        decode_readings(status_df),
        decode_listings(info_df),
        decode_observations(weather_df),
    )


def run_history_pipeline(
    responses_df: DataFrame, topics_root: str, history_root: str
) -> None:
    """Validate responses, summarise the valid ones and append the result to the history.

    Messages and rejected responses, with their rejection reasons, are kept in the new directory ``topics_root``.
    """
    require_empty(responses_df.sparkSession, topics_root)
    topics = FolderTopics(responses_df.sparkSession, topics_root, ordered=False)
    publish_responses(responses_df, topics)
    backfill_history(topics, history_root)
