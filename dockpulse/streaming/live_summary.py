"""The hourly summary with the station lists streamed too, so that changes take effect without a restart.

Joining readings to listings as streams costs several state lookups for every station of every poll. The
summary needs nothing before its hour closes, so the stream only holds whole messages until then, and an
ordinary batch join rates them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import CITY_HOUR_KEY, WEATHER_COLUMNS
from dockpulse.feeds import INFO_FEED, WATERMARK_DELAY
from dockpulse.functions.times import HOUR, hour_start
from dockpulse.operators.decoding import (
    BIKES_SCHEMA,
    CAPACITY_SCHEMA,
    decode_observations,
    parse_stations,
)
from dockpulse.operators.joins import join_within_groups
from dockpulse.operators.sequences import with_key_hash
from dockpulse.operators.summary import join_weather
from dockpulse.operators.utilisation import rate_statistics, station_utilisation_by_poll


def collect_closed_hours(
    status: DataFrame,
    weather: DataFrame,
    info: DataFrame,
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """A stream that releases all the messages of an hour, and the lists of the poll before it, in a single batch.

    A row has the hour's ``timestamp``, one of ``readings``, ``listings`` and ``observation``, and the
    number of equal messages it stands for as ``copies``.
    """

    def stations(messages: DataFrame, element: str, name: str) -> DataFrame:
        timed = parse_stations(messages, element).withWatermark("sent_at", lateness)
        return timed.select("city_name", "sent_at", F.col("stations").alias(name))

    observations = decode_observations(weather, lateness).select(
        "city_name",
        F.col("weather_timestamp").alias("sent_at"),
        F.struct("message_id", *WEATHER_COLUMNS).alias("observation"),
    )
    margin = INFO_FEED.poll_seconds
    hour_with_margins = F.window(
        "sent_at",
        *(f"{length} seconds" for length in (HOUR + 2 * margin, HOUR, -margin)),
    )
    hour = hour_start("window.start", hours_later=1)
    own_hour = hour_start("sent_at")
    # Of the messages in its margins, an hour can use only the lists that came before it.
    usable = (own_hour == hour) | ((own_hour < hour) & F.isnotnull("listings"))
    contents = ["readings", "listings", "observation"]
    return (
        stations(status, BIKES_SCHEMA, "readings")
        .unionByName(
            stations(info, CAPACITY_SCHEMA, "listings"), allowMissingColumns=True
        )
        .unionByName(observations, allowMissingColumns=True)
        .select("*", hour_with_margins)
        .filter(usable)
        # As a plain number the time is not taken for a second event time beside the window.
        .groupBy(
            "window", "city_name", F.unix_micros("sent_at").alias("micros"), *contents
        )
        .agg(F.count("*").alias("copies"))
        .select(
            hour.alias("timestamp"),
            "city_name",
            F.timestamp_micros("micros").alias("sent_at"),
            *contents,
            "copies",
        )
    )


def summarise_closed_hours(messages: DataFrame) -> DataFrame:
    """The history rows of one batch of :func:`closed_hours`."""
    copies = F.col("copies")
    observations = _filter_within_hour(
        messages.filter(F.col("observation").isNotNull())
    ).select(
        "city_name",
        F.col("sent_at").alias("weather_timestamp"),
        F.inline(F.array_repeat("observation", copies.cast("int"))),
    )
    stations = F.coalesce(F.array_size("readings"), F.array_size("listings"))
    rated = join_within_groups(
        messages, CITY_HOUR_KEY, stations, _join_readings_to_listings
    )
    hours = rated.groupBy(*CITY_HOUR_KEY).agg(
        *rate_statistics(copies * F.col("listed_copies"))
    )
    return join_weather(hours, observations)


def _filter_within_hour(messages: DataFrame) -> DataFrame:
    return messages.filter(hour_start("sent_at") == F.col("timestamp"))


def _join_readings_to_listings(messages: DataFrame, shared: list[str]) -> DataFrame:
    readings = _filter_within_hour(messages).selectExpr(
        *shared, "sent_at AS status_timestamp", "copies", "inline(readings)"
    )
    listings = messages.selectExpr(
        *shared, "sent_at", "copies AS listed_copies", "inline(listings)"
    )
    keys = [*shared, "station_id"]
    sides = (with_key_hash(side, keys) for side in (readings, listings))
    return station_utilisation_by_poll(*sides, keys=["key_hash", *keys])
