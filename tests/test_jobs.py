"""Test the outputs and idempotency of the batch jobs."""

from datetime import date

import pytest

from dockpulse.columns import HISTORY_COLUMNS, MEAN_UTILISATION
from dockpulse.jobs import history_upkeep, ingestion
from dockpulse.sources.history_csv import read_daily_history
from dockpulse.sources.topics import FolderTopics
from tests.builders import (
    at,
    csv_text,
    history,
    hour,
    listing,
    make_message,
    messages,
    make_response,
    stations_json,
    table,
    weather_json,
    write_files,
)
from tests.comparison import assert_rows, rows_of


def test_publish_returns_delivery_counts_and_records_rejections(spark, tmp_path):
    responses = [make_response(1, "weather", weather_json())] * 3 + [
        make_response(2, "station_status", stations_json())
    ]
    topics = FolderTopics(spark, str(tmp_path))
    delivery_counts = ingestion.publish_responses(
        table(spark, "api_responses", responses), topics
    )
    assert delivery_counts == {
        "weather_topic": 1,
        "station_info_topic": 0,
        "station_status_topic": 0,
        "rejected": 1,
    }
    assert_rows(
        topics.read_all().select("topic", "message_key", "reason"),
        [
            ("weather_topic", b"weather", None),
            ("rejected", b"station_status", "invalid_document"),
        ],
    )


def test_archive_load_records_rejection_reason_per_file(spark, tmp_path):
    files = {
        "a_weather.json": weather_json(dt=1704708000.9),
        "b_weather.json": weather_json(dt=-1),
        "c_weather.json": "",
        "d_weather.json": "{}",
        "e_weather.json.bak": weather_json(),
    }
    index_df = table(
        spark, "snapshot_files", [{"file_path": path} for path in files]
    ).select("file_path", "city_name")
    loaded_df = ingestion.load_indexed_archive(
        write_files(tmp_path / "archive", files), index_df, str(tmp_path / "out")
    )
    assert_rows(
        loaded_df.select("file_path", "event_time"),
        [("a_weather.json", at("10:00")), ("b_weather.json", None)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "topic=rejected")).orderBy(
        "file_path"
    )
    assert [row.reason for row in rejected_df.collect()] == [
        "malformed_json",
        "invalid_document",
        "unknown_feed",
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_station_catalog_is_independent_of_load_order(spark, tmp_path, order):
    loads = [
        make_message(
            9, at("09:00"), stations_json(listing("A", 10), listing("retired", 5))
        ),
        make_message(2, at("10:00"), stations_json(listing("A", 20))),
        make_message(
            3,
            at("10:00"),
            stations_json(listing("A", 30), listing("A", None), listing(None)),
        ),
    ]
    for index in order:
        ingestion.update_station_catalog(messages(spark, loads[index]), str(tmp_path))
    catalog_df = ingestion.get_station_catalog(spark, str(tmp_path)).read()
    assert_rows(
        catalog_df.select(
            "station_id", "capacity", "first_listed_at", "last_listed_at"
        ),
        [
            ("A", None, at("09:00"), at("10:00")),
            ("retired", 5, at("09:00"), at("09:00")),
        ],
    )


@pytest.fixture
def daily_root(tmp_path) -> str:
    files = {
        "date=20240108/a.csv": csv_text(
            "2024-01-08T23:00:00.000Z,Alpha,280,,,,10", "soon,Alpha,281"
        ),
        "date=20240109/b.csv": csv_text(
            "2024-01-09T01:00:00.000+02:00,Alpha,280.0,,,,10",
            "2024-01-09T00:00:00.000Z,Alpha,282,,,,20",
            "2024-01-09T00:00:00.000Z,Alpha,,,,,15",
        ),
        "date=20240109/c.csv": csv_text(),
    }
    return write_files(tmp_path / "daily", files)


def test_compaction_preserves_source_and_is_idempotent(spark, tmp_path, daily_root):
    def read_source_files() -> dict:
        return {file: file.read_bytes() for file in (tmp_path / "daily").glob("*/*")}

    original_files = read_source_files()
    first_report_df = history_upkeep.compact_daily_history(
        spark, daily_root, f"{tmp_path}/first"
    )
    assert_rows(
        first_report_df,
        [(date(2024, 1, 8), 2, 2, 1, 1), (date(2024, 1, 9), 1, 2, 2, 1)],
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/first/unreadable").select(
        "source", "timestamp_text", "temperature"
    )
    assert_rows(unreadable_df, [("date=20240108/a.csv", "soon", 281.0)])
    assert read_source_files() == original_files
    assert len(list(tmp_path.glob("first/history/*/*.csv"))) == 2

    second_report_df = history_upkeep.compact_daily_history(
        spark, f"{tmp_path}/first/history", f"{tmp_path}/second"
    )
    assert_rows(second_report_df.select("rows_before", "rows_after"), [(1, 1), (2, 2)])
    with pytest.raises(ValueError, match="not empty"):
        history_upkeep.compact_daily_history(spark, daily_root, f"{tmp_path}/first")


def test_compaction_casts_cloudiness_to_integer_before_deduplicating(spark, tmp_path):
    lines = (
        f"2024-01-08T10:00:00.000Z,Alpha,,,,{cloudiness}"
        for cloudiness in ("20", "20.7")
    )
    root = write_files(tmp_path / "daily", {"date=20240108/a.csv": csv_text(*lines)})
    history_upkeep.compact_daily_history(spark, root, f"{tmp_path}/out")
    [file] = tmp_path.glob("out/history/*/*.csv")
    assert file.read_text() == csv_text("2024-01-08T10:00:00.000Z,Alpha,,,,20,,,,")


def test_merge_daily_rows_is_idempotent(spark, tmp_path, daily_root):
    seed_df = history(
        spark,
        [
            hour(1, at("22:00"), 1.0),
            hour(2, at("22:00"), 2.0),
            hour(3, at("23:00"), 3.0),
        ],
    )
    history_table = history_upkeep.TrainingHistory(spark, f"{tmp_path}/table")
    history_table.seed(
        seed_df.union(history(spark, [hour(4, at("21:00"), 4.0, city=None)]))
    )
    history_table.merge_daily_rows(read_daily_history(spark, daily_root))
    assert_rows(
        history_table.read().select(
            "timestamp", "temperature", "wind_speed", MEAN_UTILISATION, "change"
        ),
        [
            (at("22:00"), 285.0, 3.0, 2.0, "kept"),
            (at("23:00"), 280.0, None, 10.0, "updated"),
            (at("00:00", day=1), None, None, 15.0, "inserted"),
        ],
    )

    rows_after_first_merge = rows_of(history_table.read().select(*HISTORY_COLUMNS))
    history_table.merge_daily_rows(read_daily_history(spark, daily_root))
    history_table.seed(seed_df)
    assert_rows(history_table.read().select(*HISTORY_COLUMNS), rows_after_first_merge)
    assert_rows(
        history_table.skipped().select("source"), [("4",), ("date=20240108/a.csv",)]
    )
