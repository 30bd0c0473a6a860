"""Validation rules a document must pass to be published to its feed. Extra keys are always allowed."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.feeds import INFO_FEED, STATUS_FEED, WEATHER_FEED, Feed
from dockpulse.functions.documents import (
    is_json_string,
    is_well_formed,
    let,
    parse_document,
    parse_station_document,
)

# Required station keys for each feed, grouped by JSON type.
_REQUIRED_STRINGS = {INFO_FEED: ["station_id", "name"], STATUS_FEED: ["station_id"]}
_REQUIRED_NUMBERS = {
    INFO_FEED: ["lat", "lon"],
    STATUS_FEED: ["num_bikes_available", "num_docks_available"],
}

# A double field accepts any JSON number and nothing else, so a null check also validates the type.
_WEATHER_FIELDS = (
    "main struct<temp double, humidity double>, weather array<struct<description variant>>, "
    "wind struct<speed double>, dt double"
)


def check_weather(text: Column) -> Column:
    """Validate weather JSON, returning a struct of ``is_valid``, the first ``failed_rule`` and ``epoch_seconds``."""

    def has_description(condition: Column) -> Column:
        return is_json_string(condition["description"])

    # Spark cannot parse a struct array that contains a non-object element, so fall back to an array of strings.
    raw_condition_count = F.array_size(
        parse_document(text, "weather array<string>").weather
    )

    def build_result(document: Column) -> Column:
        failed_rule = (
            F.when(document.isNull() & ~is_well_formed(text), "json")
            .when(document.main.temp.isNull(), "main.temp")
            .when(document.main.humidity.isNull(), "main.humidity")
            .when(
                F.coalesce(
                    F.array_size(document.weather), raw_condition_count, F.lit(0)
                )
                == 0,
                "weather",
            )
            .when(
                document.weather.isNull()
                | ~F.forall(document.weather, has_description),
                "weather.description",
            )
            .when(document.wind.speed.isNull(), "wind.speed")
        )
        return F.struct(
            failed_rule.isNull().alias("is_valid"),
            failed_rule.alias("failed_rule"),
            document.dt.alias("epoch_seconds"),
        )

    return let(parse_document(text, _WEATHER_FIELDS), build_result)


def validate_stations(text: Column, feed: Feed) -> Column:
    """Validate a station document. A single invalid station fails the whole document.

    Returns a struct of ``is_valid``, ``stations``, ``bad_stations``, ``first_bad_position`` and ``epoch_seconds``.
    The counts are null if there is no station array.
    """
    string_keys = _REQUIRED_STRINGS[feed]
    numeric_keys = _REQUIRED_NUMBERS[feed]
    fields = [f"{key} variant" for key in string_keys] + [
        f"{key} double" for key in numeric_keys
    ]

    def position_if_invalid(station: Column, position: Column) -> Column:
        checks = [is_json_string(station[key]) for key in string_keys] + [
            station[key].isNotNull() for key in numeric_keys
        ]
        return F.when(~reduce(and_, checks), position)

    def build_result(document: Column, invalid_positions: Column) -> Column:
        station_count = F.array_size(document.stations)
        invalid_count = F.array_size(invalid_positions)
        is_valid = (
            document.last_updated.isNotNull()
            & (station_count > 0)
            & (invalid_count == 0)
        )
        return F.struct(
            F.coalesce(is_valid, F.lit(False)).alias("is_valid"),
            station_count.alias("stations"),
            invalid_count.alias("bad_stations"),
            F.array_min(invalid_positions).alias("first_bad_position"),
            document.last_updated.alias("epoch_seconds"),
        )

    def validate(document: Column) -> Column:
        invalid_positions = F.filter(
            F.transform(document.stations, position_if_invalid),
            lambda position: position.isNotNull(),
        )
        return let(
            invalid_positions, lambda positions: build_result(document, positions)
        )

    return let(parse_station_document(text, f"struct<{', '.join(fields)}>"), validate)


def validate_document(text: Column, feed: Feed) -> Column:
    """Validate a document, returning a struct of the fields common to all feeds: ``is_valid`` and ``epoch_seconds``."""
    validation = (
        check_weather(text) if feed == WEATHER_FEED else validate_stations(text, feed)
    )
    return let(
        validation,
        lambda result: F.struct(
            *(result[name].alias(name) for name in ("is_valid", "epoch_seconds"))
        ),
    )
