"""Tests for deduplicating repeated station lists while preserving the full capacity history."""

import json

from dockpulse.operators.stations import drop_unchanged_station_lists
from dockpulse.session import create_local_dataframe
from tests.builders import at

_MESSAGES_SCHEMA = (
    "message_id long, city_name string, sent_at timestamp, payload binary"
)


def test_drops_only_consecutive_duplicate_station_lists(spark):
    messages = [
        (1, "Alpha", "00:00", 10),
        (2, "Alpha", "00:05", 10),
        (3, "Beta", "00:05", 10),
        (4, "Alpha", "00:15", 10),
        (5, "Alpha", "00:10", 20),
        (6, "Alpha", "00:20", 30),
        (7, "Alpha", "00:20", 40),
        (8, "Alpha", "00:20", 30),
        (9, "Alpha", "00:25", 30),
        (10, "Alpha", "09:00", 30),
    ]

    def make_payload(last_updated: int, capacity: int) -> bytes:
        stations = [{"station_id": "a", "capacity": capacity}]
        return json.dumps(
            {"last_updated": last_updated, "data": {"stations": stations}}
        ).encode()

    rows = [
        (msg_id, city, at(time), make_payload(msg_id, capacity))
        for msg_id, city, time, capacity in messages
    ]
    changed_df = drop_unchanged_station_lists(
        create_local_dataframe(spark, rows, _MESSAGES_SCHEMA)
    )
    assert sorted(row.message_id for row in changed_df.collect()) == [
        1,
        3,
        4,
        5,
        7,
        8,
        10,
    ]
