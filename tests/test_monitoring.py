"""Tests for the feed health reports, using inputs small enough to verify by hand."""

from dockpulse.feeds import STATUS_FEED
from dockpulse.operators import monitoring
from dockpulse.operators.activity import compute_station_turnover
from dockpulse.operators.decoding import decode_readings
from dockpulse.operators.patterns import weather_drift
from dockpulse.operators.stations import deduplicate_messages
from tests.builders import (
    at,
    history,
    hour,
    listing,
    make_message,
    messages,
    observations,
    reading,
    stations_json,
    weather_json,
)
from tests.comparison import assert_rows


def test_message_is_late_when_over_ten_minutes_behind_max_seen_timestamp(spark):
    times = ["10:30", "10:20", "10:19:59", "11:10", "10:59"]
    messages_df = messages(
        spark,
        *(make_message(index, at(time), None) for index, time in enumerate(times))
    )
    late_df = monitoring.find_late_messages({STATUS_FEED: messages_df})
    assert_rows(
        late_df.select("message_id", "seconds_behind", "hour_closed"),
        [(2, 601.0, False), (4, 660.0, True)],
    )


def test_feed_is_frozen_when_collector_gets_same_snapshot_at_different_times(spark):
    polls = [
        ("10:00", 100, 1),
        ("10:05", 100, 1),
        ("10:10", 200, 1),
        ("10:10", 200, 1),
        ("10:15", 200, 2),
    ]
    rows = (
        make_message(0, at(time), stations_json(last_updated=ts), collector=collector)
        for time, ts, collector in polls
    )
    assert_rows(
        monitoring.frozen_feeds(messages(spark, *rows)),
        [(1, 100, 2, at("10:00"), at("10:05"))],
    )


def test_field_profile_reports_type_changes(spark):
    polls = [
        ("10:00", 3, 1),
        ("10:05", 3, 2),
        ("10:10", 3.0, 1),
        ("10:15", "3", 1),
        ("10:20", None, 1),
    ]
    rows = (
        make_message(
            0, at(time), stations_json(listing("A", value)), collector=collector
        )
        for time, value, collector in polls
    )
    profile_df = monitoring.profile_station_fields(
        messages(spark, *rows), messages(spark)
    ).filter("field = 'capacity'")
    changes = [("decimal", "10:10"), ("string", "10:15"), ("null", "10:20")]
    assert_rows(
        profile_df.drop("feed", "field"),
        [
            ("integer", 2, 2, at("10:00"), at("10:05")),
            *((dtype, 1, 1, at(time), at(time)) for dtype, time in changes),
        ],
    )


def test_turnover_uses_last_reading_per_timestamp_across_days(spark):
    polls = [
        (at("02:00"), 5),
        (at("09:00"), 9),
        *[(at("09:00"), 2)] * 50,
        (at("23:00"), 6),
        (at("01:00", day=1), 5),
    ]
    rows = (
        make_message(n, time, stations_json(reading("A", bikes), reading("B", 1)))
        for n, (time, bikes) in enumerate(polls)
    )
    deduplicated_df = deduplicate_messages(messages(spark, *rows))
    assert_rows(deduplicated_df.select("message_id"), [(0,), (1,), (51,), (52,), (53,)])
    monday = at("00:00").date()
    tuesday = at("00:00", day=1).date()
    assert_rows(
        compute_station_turnover(decode_readings(deduplicated_df)).drop("city_name"),
        [
            ("A", monday, 3, 4, 1),
            ("B", monday, 0, 0, 2),
            ("A", tuesday, 1, 0, 1),
            ("B", tuesday, 0, 0, 2),
        ],
    )


def test_drift_is_total_variation_distance_between_binned_distributions(spark):
    train_df = history(
        spark,
        [
            hour(n, at("10:00"), 1.0, temperature=value)
            for n, value in enumerate([271.0, 291.0])
        ],
    )
    live_df = observations(
        spark,
        *(
            make_message(0, at("10:00"), weather_json(temp=value))
            for value in (291, 291, 291, 311)
        )
    )
    assert_rows(
        weather_drift(train_df, live_df).filter("variable = 'temperature'"),
        [("temperature", 2, 4, 0.5, 0.25)],
    )
