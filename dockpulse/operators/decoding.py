"""Decode feed messages into listings, readings and observations. Supports both batch and streaming input.

A *listing* is one station in an information message, a *reading* is one station in a status message, and
an *observation* is one weather message. Event time is always the message's ``sent_at``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.documents import parse_document, parse_station_document
from dockpulse.functions.numbers import parse_decimal, truncate_to_int
from dockpulse.operators.reuse import with_column_evaluated_once

# Element schemas for the stations array: a full version and one pruned to the fields needed for utilisation rates.
LISTING_SCHEMA = (
    "struct<station_id string, name string, lat double, lon double, capacity int>"
)
CAPACITY_SCHEMA = "struct<station_id string, capacity int>"
READING_SCHEMA = (
    "struct<station_id string, num_bikes_available int, num_docks_available int>"
)
BIKES_SCHEMA = "struct<station_id string, num_bikes_available int>"

# Numeric fields are read as strings because weather services sometimes quote them.
_OBSERVATION_SCHEMA = (
    "name string, main struct<temp string>, wind struct<speed string>, "
    "rain struct<`1h` string>, clouds struct<`all` string>"
)


def payload_text() -> Column:
    """Return the message payload as a UTF-8 string."""
    return F.col("payload").cast("string")


def parse_stations(messages: DataFrame, element_schema: str) -> DataFrame:
    """Replace the payload with a parsed ``stations`` array and drop messages that have no stations."""
    parsed = with_column_evaluated_once(
        messages,
        "stations",
        parse_station_document(payload_text(), element_schema)["stations"],
    )
    return parsed.filter(F.size("stations") > 0).drop("payload")


def explode_stations(
    messages: DataFrame, element_schema: str, watermark_delay: str | None = None
) -> DataFrame:
    """Explode each payload into one row per station, with ``position`` and ``station`` columns.

    If ``watermark_delay`` is set, add a watermark. Only messages with at least one station advance it.
    """
    messages = parse_stations(messages, element_schema)
    if watermark_delay:
        messages = messages.withWatermark("sent_at", watermark_delay)
    return messages.select(
        "*", F.posexplode("stations").alias("position", "station")
    ).drop("stations")


def explode_listings(messages: DataFrame) -> DataFrame:
    """Return one row per listing, keeping all message columns except the payload."""
    return (
        explode_stations(messages, LISTING_SCHEMA)
        .select("*", "station.*")
        .drop("station")
    )


def decode_listings(messages: DataFrame) -> DataFrame:
    """Return one typed row per listing. Fields with the wrong JSON type become null and the row is kept."""
    return explode_listings(messages).select(
        "message_id",
        "position",
        "city_name",
        "sent_at",
        "station_id",
        "name",
        "lat",
        "lon",
        "capacity",
    )


def decode_capacities(
    messages: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Return the rows of :func:`decode_listings` without the name and coordinates, which are expensive to parse."""
    return explode_stations(messages, CAPACITY_SCHEMA, watermark_delay).select(
        "message_id", "position", "city_name", "sent_at", "station.*"
    )


def decode_readings(
    messages: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Return one typed row per reading. Fields with the wrong JSON type become null and the row is kept."""
    return explode_stations(messages, READING_SCHEMA, watermark_delay).select(
        "message_id",
        "position",
        "city_name",
        "station.*",
        F.col("sent_at").alias("status_timestamp"),
    )


def decode_observations(
    messages: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Return one observation per weather message. All parsed fields are null for a malformed payload.

    The city name comes from the payload. Temperature stays in kelvin, and a dry hour has null precipitation, not 0.
    """
    if watermark_delay:
        messages = messages.withWatermark("sent_at", watermark_delay)
    report = F.col("report")
    return with_column_evaluated_once(
        messages, "report", parse_document(payload_text(), _OBSERVATION_SCHEMA)
    ).select(
        "message_id",
        report["name"].alias("city_name"),
        parse_decimal(report.main.temp).alias("temperature"),
        parse_decimal(report.wind.speed).alias("wind_speed"),
        parse_decimal(report.rain["1h"]).alias("precipitation"),
        truncate_to_int(parse_decimal(report.clouds["all"])).alias("cloudiness"),
        F.col("sent_at").alias("weather_timestamp"),
    )
