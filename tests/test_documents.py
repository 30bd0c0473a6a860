"""Test JSON parsing and validation. All corrupt documents are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from dockpulse.functions.documents import is_well_formed
from dockpulse.operators import monitoring, validation
from dockpulse.session import create_local_dataframe
from tests.builders import (
    at,
    listing,
    make_message,
    messages,
    observations,
    reading,
    readings,
    make_response,
    stations_json,
    table,
    weather_json,
)
from tests.comparison import assert_rows

_MALFORMED = object()


def _parse_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return _MALFORMED


@pytest.fixture(scope="module")
def damaged_texts() -> list[str]:
    """Return thousands of fuzzed variants of a status document, with characters deleted, inserted or replaced."""
    rng = random.Random(0)
    original = stations_json(reading("A", 12, 3), reading("B", 0, 45))
    tokens = ["", *"{}[]\",:'\\ \n\tx0", "NaN", "null", "],[", "},{"]
    texts = [original[:end] for end in range(len(original))] + [
        original[start:] for start in range(len(original))
    ]
    for _ in range(6000):
        text = original
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(tokens)
                + text[offset + rng.choice([0, 1, 1, 3]) :]
            )
        texts.append(text)
    return texts


def test_is_well_formed_matches_strict_parser(spark, damaged_texts):
    texts = [
        *damaged_texts,
        "null",
        "12",
        '"x"',
        " [] ",
        "1,2",
        "1 2",
        '1,"a":2',
        "1],[2",
        "{'a':1}",
        "[1,]",
    ]
    input_df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    actual_df = input_df.withColumn("well_formed", is_well_formed(F.col("text")))
    assert_rows(
        actual_df, [(text, _parse_json(text) is not _MALFORMED) for text in texts]
    )


def test_readings_from_fuzzed_documents_match_strict_parser(spark, damaged_texts):
    def get_field(obj: object, key: str, expected_type: type) -> object:
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if type(value) is expected_type else None

    expected = [
        (text, position, get_field(station, "num_bikes_available", int))
        for text in damaged_texts
        for position, station in enumerate(
            get_field(get_field(_parse_json(text), "data", dict), "stations", list)
            or []
        )
    ]
    actual_df = readings(
        spark,
        *(make_message(0, at("10:00"), text, city=text) for text in damaged_texts),
    )
    assert_rows(
        actual_df.select("city_name", "position", "num_bikes_available"), expected
    )


def test_invalid_field_or_element_does_not_affect_others(spark):
    stations = [
        reading(5, 3.0, -1),
        7,
        reading("a", "3", 2**31),
        None,
        json.dumps(reading("b", 1)),
        reading(None, 2),
    ]
    actual_df = readings(spark, make_message(1, at("10:00"), stations_json(*stations)))
    assert_rows(
        actual_df.select(
            "position", "station_id", "num_bikes_available", "num_docks_available"
        ),
        [
            (0, "5", None, -1),
            (2, "a", None, None),
            (5, None, 2, 5),
            *((n, None, None, None) for n in (1, 3, 4)),
        ],
    )


def test_observations_cast_numeric_strings_and_set_invalid_values_to_null(spark):
    texts = [
        weather_json(" Älpha", "290.5", rain={"1h": 0.25}, clouds={"all": 75.9}),
        weather_json(temp="mild", rain={"3h": 2}, wind=None),
        weather_json()[:-1],
        None,
    ]
    actual_df = observations(
        spark,
        *(make_message(index, at("10:00"), text) for index, text in enumerate(texts)),
    )
    assert_rows(
        actual_df.drop("weather_timestamp"),
        [
            (0, " Älpha", 290.5, 3.5, 0.25, 75),
            (1, "Alpha", None, None, None, 75),
            (2, *[None] * 5),
            (3, *[None] * 5),
        ],
    )


def test_weather_validation_reports_first_failed_rule(spark):
    cases = [
        (weather_json(None, 290, clouds=None, extra=1), None),
        (None, "json"),
        (weather_json() + " x", "json"),
        ("null", "main.temp"),
        (f"[{weather_json()}]", "main.temp"),
        *(
            (weather_json(temp=temp), "main.temp")
            for temp in ("290", "NaN", True, None)
        ),
        (weather_json(main={"temp": 1}, wind=None), "main.humidity"),
        *(
            (weather_json(weather=value), "weather")
            for value in ([], {"description": "x"}, None)
        ),
        *(
            (
                weather_json(weather=[{"description": "x"}, element]),
                "weather.description",
            )
            for element in (None, 5, {})
        ),
        (weather_json(weather=[{"description": 5}]), "weather.description"),
        (weather_json(wind={"Speed": 1}), "wind.speed"),
    ]
    responses = [
        make_response(index, "weather", body) for index, (body, _) in enumerate(cases)
    ]
    responses_df = table(
        spark,
        "api_responses",
        [*responses, responses[0], make_response(99, "weather", weather_json(), 503)],
    )
    expected = [(index, rule is None, rule) for index, (_, rule) in enumerate(cases)]
    assert_rows(validation.validate_weather(responses_df), expected)


def test_invalid_station_invalidates_whole_document(spark):
    cases = [
        (
            stations_json(listing("A", None, extra=1), listing("A", "x", lat=3)),
            (True, 2, 0, None),
        ),
        (
            stations_json(listing("A"), listing(5), listing("C", lat="1.5"), None),
            (False, 4, 3, 1),
        ),
        (stations_json(listing("A"), last_updated="1"), (False, 1, 0, None)),
        (stations_json(), (False, 0, 0, None)),
        ('{"last_updated": 1, "data": {"stations": {}}}', (False, None, None, None)),
    ]
    responses = [
        make_response(index, "station_information", body)
        for index, (body, _) in enumerate(cases)
    ]
    actual_df = validation.validate_station_info(
        table(spark, "api_responses", responses)
    )
    assert_rows(
        actual_df, [(index, *expected) for index, (_, expected) in enumerate(cases)]
    )


def test_failed_poll_recovers_only_on_accepted_retry_within_window(spark):
    attempts = [
        ("11:59:58", 503),
        ("12:00", None),
        ("12:01", 200),
        ("12:05", 429),
        ("12:06:01", 429),
        ("12:10", 200),
    ]
    responses = [
        make_response(n, "weather", weather_json(), status, time)
        for n, (time, status) in enumerate(attempts)
    ]
    responses += [
        make_response(8, "weather", None, 503, "13:00"),
        make_response(9, "weather", "{}", 200, "13:00:02"),
    ]
    assert_rows(
        validation.retry_outcomes(table(spark, "api_responses", responses * 2)).drop(
            "collector_id", "feed"
        ),
        [
            (at("11:59:58"), at("12:00"), 2, at("12:01")),
            (at("12:05"), at("12:05"), 1, None),
            (at("12:06:01"), at("12:06:01"), 1, None),
            (at("13:00"), at("13:00"), 1, None),
        ],
    )


def test_responses_are_routed_by_first_matching_reason(spark):
    valid_body = stations_json(reading("A", 3.5, -1))
    cases = [
        (("station_status", valid_body, 304), ("station_status_topic", None)),
        (("station_status", valid_body, None), ("rejected", "request_failed")),
        (("alerts", "<html>", 404), ("rejected", "request_failed")),
        (("alerts", "<html>", 200), ("rejected", "malformed_json")),
        (("STATION_STATUS", valid_body, 200), ("rejected", "unknown_feed")),
        (("weather/station_status", valid_body, 200), ("rejected", "invalid_document")),
    ]
    responses_df = table(
        spark,
        "api_responses",
        [make_response(index, *args) for index, (args, _) in enumerate(cases)],
    )
    routed_df = validation.route_responses(responses_df).select(
        "message_id", "topic", "reason"
    )
    assert_rows(
        routed_df, [(index, *expected) for index, (_, expected) in enumerate(cases)]
    )


def test_json_injection_cannot_escape_parsing_wrapper(spark):
    def make_injection_payloads(document: str) -> list[str]:
        suffixes = [
            '],"x":[1',
            '],"closed":true}',
            '],"closed":true,"x":[{}',
            ',{"closed":true}],"closed":true}',
            ",",
        ]
        return [
            *(document + suffix for suffix in suffixes),
            f'1],"content":[{document}',
        ]

    def make_messages(texts: list[str]) -> list[dict]:
        return [
            make_message(index, at("10:00"), text) for index, text in enumerate(texts)
        ]

    payloads = make_injection_payloads(weather_json())
    responses_df = table(
        spark,
        "api_responses",
        [make_response(index, "weather", text) for index, text in enumerate(payloads)],
    )
    assert_rows(
        validation.validate_weather(responses_df),
        [(index, False, "json") for index in range(len(payloads))],
    )
    assert_rows(
        validation.rejected_responses(responses_df).select("reason"),
        [("malformed_json",)] * len(payloads),
    )
    assert (
        observations(spark, *make_messages(payloads))
        .filter("city_name IS NOT NULL")
        .isEmpty()
    )
    assert readings(
        spark, *make_messages(make_injection_payloads(stations_json(reading("A", 1))))
    ).isEmpty()


def test_duplicate_json_keys_do_not_drop_records(spark):
    payload = weather_json().replace('"overcast"', '"a", "id": 1, "id": 2')
    responses_df = table(spark, "api_responses", [make_response(1, "weather", payload)])
    assert_rows(validation.validate_weather(responses_df), [(1, True, None)])

    duplicate_key_station = (
        '{"station_id": "A", "k": 1, "k": "2", "o": {"a": 1, "a": 2}}'
    )
    text = (
        '{"data": {"stations": ['
        + duplicate_key_station
        + ', 5, {"station_id": "B"}]}}'
    )
    message = make_message(1, at("10:00"), text)
    assert_rows(
        readings(spark, message).select("position", "station_id"),
        [(0, "A"), (1, None), (2, "B")],
    )
    profile_df = monitoring.profile_station_fields(
        messages(spark), messages(spark, message)
    )
    expected = [("station_id", "string", 2), ("k", "string", 1), ("o", "object", 1)]
    assert_rows(profile_df.select("field", "json_type", "occurrences"), expected)
