"""Test that streams shuffle whole, compressed messages rather than one row per station. All messages are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame

from dockpulse.columns import HISTORY_COLUMNS, MEAN_UTILISATION
from dockpulse.operators import joins
from dockpulse.session import create_local_dataframe
from dockpulse.sources.replay import BY_TIME, write_in_order
from dockpulse.storage import Location
from dockpulse.streaming import live_summary, station_rates
from tests.builders import at, make_message, messages, stations_json, weather_json
from tests.comparison import assert_rows, executed_plan, rows_of

_FILLS = [("A", 1), ("B", 2), (None, 3)]
_CAPACITIES = [("B", 10), ("A", 20), (None, 5)]
_MESSAGE_ROWS = [
    ("Alpha", at("09:58"), None, _CAPACITIES),
    ("Alpha", at("09:59"), _FILLS, None),
    ("Alpha", at("10:01"), _FILLS, None),
    ("Alpha", at("10:03"), _FILLS, None),
    ("Beta", at("10:00"), None, [("A", 4)]),
    ("Beta", at("10:00"), [("A", 1)], None),
]


def _has_station_shuffle(df: DataFrame) -> bool:
    return bool(
        re.search(
            r"Exchange hashpartitioning\(key_hash[^\n]*station_id", executed_plan(df)
        )
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_rates_shuffle_by_station_only_for_skewed_cities(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(joins, "_ELEMENTS_PER_LANE", 6)
    buffered_df = create_local_dataframe(
        spark,
        [(n, *row, 0) for n, row in enumerate(_MESSAGE_ROWS)],
        station_rates.BUFFERED_MESSAGES_SCHEMA,
    )
    rates_df = station_rates._compute_new_rates(buffered_df, 0).select(
        "message_id", "position", "info_position", "utilization_rate"
    )
    assert _has_station_shuffle(rates_df) == crowded
    assert_rows(
        rates_df,
        [
            (1, 0, 1, 5.0),
            (1, 1, 0, 20.0),
            (2, 0, 1, 5.0),
            (2, 1, 0, 20.0),
            (5, 0, 0, 25.0),
        ],
    )


def test_summary_does_not_rescan_hours_without_stations(spark):
    no_stations_df = messages(
        spark,
        make_message(1, at("10:00"), None),
        make_message(2, at("10:00"), stations_json()),
    )
    closed_hours_df = live_summary.collect_closed_hours(
        no_stations_df,
        messages(spark, make_message(3, at("10:30"), weather_json())),
        no_stations_df,
    )
    summary_df = live_summary.summarise_closed_hours(closed_hours_df)
    assert summary_df.columns == HISTORY_COLUMNS
    assert executed_plan(summary_df).startswith("LocalTableScan <empty>")


def test_replay_writes_all_rows_in_order_and_compresses_repeated_documents(
    spark, tmp_path
):
    document = random.Random(0).randbytes(35_000).hex()
    times = [at("10:00"), None, at("09:00"), at("10:00")]
    message_rows = [make_message(n, times[n % 4], f"{n}{document}") for n in range(59)]
    messages_df = messages(
        spark, *message_rows, message_rows[0], make_message(60, at("11:00"), None)
    )
    write_in_order(messages_df, BY_TIME, 4, Location(spark, str(tmp_path)))

    files = sorted(tmp_path.glob("part-*"), key=lambda file: file.stat().st_mtime_ns)
    rows_per_file = [pyarrow.parquet.read_table(file).to_pylist() for file in files]
    sort_keys = [
        sorted((str(row["sent_at"] or ""), row["message_id"]) for row in rows)
        for rows in rows_per_file
    ]
    assert len(files) == 4 and max(map(len, sort_keys)) <= 17
    assert sum(sort_keys, []) == sorted(sum(sort_keys, []))
    assert Counter(rows_of(spark.read.parquet(str(tmp_path)))) == Counter(
        rows_of(messages_df)
    )
    assert sum(file.stat().st_size for file in files) < 10 * len(document)


@pytest.mark.parametrize("crowded", [False, True])
def test_summary_shuffles_by_station_only_for_skewed_cities(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(joins, "_ELEMENTS_PER_LANE", 6)
    weather_rows = [
        (city, at("10:30"), None, None, (1, 280.0, 3.0, None, 50))
        for city in ("Alpha", "Beta")
    ]
    closed_hours_df = create_local_dataframe(
        spark,
        [
            (at("10:00"), *row, 1)
            for row in [*((*message, None) for message in _MESSAGE_ROWS), *weather_rows]
        ],
        "timestamp timestamp, city_name string, sent_at timestamp, "
        "readings array<struct<station_id string, num_bikes_available int>>, "
        "listings array<struct<station_id string, capacity int>>, "
        "observation struct<message_id bigint, temperature double, wind_speed double, precipitation double, "
        "cloudiness int>, copies bigint",
    )
    summary_df = live_summary.summarise_closed_hours(closed_hours_df).select(
        "city_name", MEAN_UTILISATION
    )
    assert _has_station_shuffle(summary_df) == crowded
    assert_rows(summary_df, [("Alpha", 12.5), ("Beta", 25.0)])
