"""Hourly utilisation and the hourly summary from streaming topics.

Each transformation takes message streams and returns an append-only stream. An hourly window is emitted once, when
the slowest topic has advanced more than the watermark delay past its end, and its state is then evicted.
A stalled topic therefore holds back the watermark and delays output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.columns import (
    CITY_HOUR_KEY,
    HISTORY_COLUMNS,
    UTILISATION_COLUMNS,
    WEATHER_COLUMNS,
)
from dockpulse.feeds import INFO_FEED, WATERMARK_DELAY, STATUS_FEED, WEATHER_FEED
from dockpulse.operators.decoding import decode_observations, decode_readings
from dockpulse.operators.stations import distinct_listings
from dockpulse.operators.utilisation import (
    ONE_HOUR,
    rate_statistics,
    station_utilisation,
)
from dockpulse.sources.topics import MessageSource
from dockpulse.streaming.live_summary import (
    collect_closed_hours,
    summarise_closed_hours,
)
from dockpulse.streaming.sinks import RunConfig, append_to_history


def hourly_utilisation(
    status: DataFrame, listings: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Emit utilisation statistics per city as each hour closes, using capacities from a static listings table."""
    hourly_stats = _hourly_statistics(
        station_utilisation(decode_readings(status, watermark_delay), listings)
    )
    return hourly_stats.withColumn("timestamp", F.col("window.start")).select(
        *CITY_HOUR_KEY, "readings", *UTILISATION_COLUMNS
    )


def hourly_summary(
    status: DataFrame,
    weather: DataFrame,
    listings: DataFrame,
    watermark_delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Build history rows from the status and weather topics, using capacities from a static listings table."""
    hourly_stats = _hourly_statistics(
        station_utilisation(decode_readings(status, watermark_delay), listings)
    )
    return _join_weather(hourly_stats, decode_observations(weather, watermark_delay))


def start_history(
    source: MessageSource, root: str, config: RunConfig, live_stations: bool = False
) -> StreamingQuery:
    """Start the main job, which appends each closed hour's summary to the daily CSV directories under ``root``.

    Capacities are a snapshot taken at startup, unless ``live_stations`` is set to stream the station lists too.
    """
    status = source.stream(STATUS_FEED)
    weather = source.stream(WEATHER_FEED)
    if live_stations:
        messages = collect_closed_hours(status, weather, source.stream(INFO_FEED))
        return append_to_history(messages, root, config, finish=summarise_closed_hours)
    return append_to_history(
        hourly_summary(status, weather, distinct_listings(source.read(INFO_FEED))),
        root,
        config,
    )


def _hourly_statistics(rates: DataFrame) -> DataFrame:
    by_city_hour = rates.groupBy("city_name", F.window("status_timestamp", ONE_HOUR))
    return by_city_hour.agg(F.count("*").alias("readings"), *rate_statistics())


def _join_weather(hourly_stats: DataFrame, observations: DataFrame) -> DataFrame:
    """Join weather on city and window. Using the window as a join key lets Spark evict both sides' state once emitted."""
    weather = observations.select(
        "city_name", F.window("weather_timestamp", ONE_HOUR), *WEATHER_COLUMNS
    )
    return (
        hourly_stats.join(weather, ["city_name", "window"])
        .withColumn("timestamp", F.col("window.start"))
        .select(*HISTORY_COLUMNS)
    )
