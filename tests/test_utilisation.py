"""Tests for utilisation rates, hourly statistics and the weather join, on data small enough to verify by hand."""

from statistics import mean, stdev

import pytest

from dockpulse.columns import MEAN_UTILISATION, UTILISATION_COLUMNS
from dockpulse.operators import stations, utilisation
from dockpulse.operators.summary import hourly_summary
from tests.builders import (
    at,
    listing,
    listings,
    make_message,
    messages,
    observations,
    reading,
    readings,
    stations_json,
    weather_json,
)
from tests.comparison import assert_rows

_STATION_LISTINGS = (
    listing("A", 10),
    listing("B", 20),
    listing("C", 0),
    listing("D", 4),
)


@pytest.fixture(scope="module")
def listed(spark):
    return listings(
        spark, make_message(1, at("10:00"), stations_json(*_STATION_LISTINGS))
    )


@pytest.fixture(scope="module")
def polled(spark):
    return readings(
        spark,
        make_message(
            1,
            at("10:05"),
            stations_json(
                reading("A", 5), reading("B", 5), reading("C", 3), reading("X", 1)
            ),
        ),
        make_message(2, at("10:55"), stations_json(reading("D", 6))),
        make_message(3, at("11:00"), stations_json(reading("A", 10))),
        make_message(4, at("10:05"), stations_json(reading("A", 1)), city="Beta"),
    )


def test_rates_are_not_clamped_and_unmatched_stations_are_dropped(polled, listed):
    rates_df = utilisation.station_utilisation(polled, listed).select(
        "station_id", "utilization_rate"
    )
    assert_rows(
        rates_df, [("A", 50.0), ("B", 25.0), ("C", None), ("D", 150.0), ("A", 100.0)]
    )


def test_hourly_windows_are_half_open_and_single_rate_has_null_stddev(polled, listed):
    assert_rows(
        utilisation.hourly_utilisation(polled, listed),
        [
            ("Alpha", at("10:00"), 4, 3, 4, 75.0, 150.0, 25.0, stdev([50, 25, 150])),
            ("Alpha", at("11:00"), 1, 1, 1, 100.0, 100.0, 100.0, None),
        ],
    )


def test_window_duration_is_configurable(polled, listed):
    half_hourly_df = utilisation.hourly_utilisation(
        polled, listed, duration="30 minutes"
    ).select("timestamp", MEAN_UTILISATION)
    assert_rows(
        half_hourly_df,
        [(at("10:00"), 37.5), (at("10:30"), 150.0), (at("11:00"), 100.0)],
    )


def test_stddev_of_equal_rates_is_exactly_zero(spark):
    listings_df = listings(
        spark,
        make_message(1, at("10:00"), stations_json(listing("A", 3), listing("B", 21))),
    )
    polls = [
        make_message(
            index, at("10:05"), stations_json(reading("A", 1), reading("B", 7))
        )
        for index in range(11)
    ]
    row = (
        utilisation.hourly_utilisation(readings(spark, *polls), listings_df)
        .select(*UTILISATION_COLUMNS)
        .first()
    )
    assert tuple(row) == (1 / 3 * 100, 1 / 3 * 100, 1 / 3 * 100, 0.0)


def test_all_snapshots_mode_weights_rates_by_listing_count(spark, polled):
    payloads = [
        stations_json(*_STATION_LISTINGS),
        stations_json(*_STATION_LISTINGS, last_updated=5),
        stations_json(listing("A", -5)),
    ]
    info_df = messages(
        spark,
        *(
            make_message(index, at("10:00"), payload)
            for index, payload in enumerate(payloads)
        ),
    )
    hourly_df = utilisation.hourly_utilisation(
        polled, stations.distinct_listings(info_df), snapshots="all"
    )
    rates_by_hour = {
        at("10:00"): [50.0, 25.0, 150.0] * 2 + [-100.0],
        at("11:00"): [100.0, 100.0, -200.0],
    }
    expected = [
        (hour, mean(rates), max(rates), min(rates), stdev(rates))
        for hour, rates in rates_by_hour.items()
    ]
    assert_rows(hourly_df.select("timestamp", *UTILISATION_COLUMNS), expected)


@pytest.mark.parametrize(
    ("match", "expected"),
    [
        ("all", [(at("10:00"), 280.0), (at("10:00"), 281.0)]),
        ("latest", [(at("10:00"), 281.0)]),
        ("carried", [(at("10:00"), 281.0), (at("11:00"), 281.0)]),
    ],
)
def test_weather_join_match_modes(spark, polled, listed, match, expected):
    weather_df = observations(
        spark,
        make_message(2, at("10:00"), weather_json(temp=280)),
        make_message(1, at("10:59:59.999"), weather_json(temp=281)),
        make_message(3, at("11:30"), weather_json("alpha", 282)),
        make_message(4, at("12:00"), weather_json(temp=283)),
    )
    assert_rows(
        hourly_summary(polled, listed, weather_df, match=match).select(
            "timestamp", "temperature"
        ),
        expected,
    )


def test_station_list_deduplication_keeps_latest_message(spark):
    def make_info_message(
        message_id: int, time: str, capacity: int, last_updated: int
    ) -> dict:
        return make_message(
            message_id,
            at(time),
            stations_json(listing("A", capacity), last_updated=last_updated),
        )

    info_df = messages(
        spark,
        make_info_message(2**63 - 1, "10:00", 10, 1),
        make_info_message(-(2**63), "10:10", 10, 22),
        make_info_message(-5, "10:10", 10, 333),
        make_info_message(-6, "10:10", 20, 333),
    )
    assert_rows(
        stations.distinct_station_lists(info_df).select(
            "copies", "first_sent_at", "sent_at", "message_id"
        ),
        [(3, at("10:00"), at("10:10"), -5), (1, at("10:10"), at("10:10"), -6)],
    )
    assert_rows(
        stations.latest_capacities(stations.distinct_listings(info_df)),
        [("Alpha", "A", 10)],
    )


@pytest.mark.parametrize("bikes", [10_000_000, 2_147_483_640])
def test_stddev_is_numerically_stable_for_large_counts(spark, bikes):
    listings_df = listings(
        spark,
        make_message(
            1, at("10:00"), stations_json(*(listing(name, 30) for name in "ABC"))
        ),
    )
    one_station_df = readings(
        spark,
        *(
            make_message(n, at("10:05"), stations_json(reading("A", bikes + n)))
            for n in range(3)
        ),
    )
    status_payload = stations_json(
        *(reading(name, bikes + n) for n, name in enumerate("ABC"))
    )
    three_stations_df = readings(spark, make_message(1, at("10:05"), status_payload))
    stddevs = [
        utilisation.station_hourly_utilisation(one_station_df, listings_df).first()[-1]
    ]
    for summarise in (
        utilisation.hourly_utilisation,
        utilisation.hourly_utilisation_as_of,
    ):
        stddevs += [
            summarise(readings_df, listings_df).first()[-1]
            for readings_df in (one_station_df, three_stations_df)
        ]
    assert stddevs == [pytest.approx(10 / 3, rel=1e-5)] * 5
