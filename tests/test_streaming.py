"""Streaming tests for late data and restarts. Each step writes input rows and restarts the query from its checkpoint."""

from collections.abc import Callable
from datetime import timedelta
from itertools import count
from pathlib import Path
from statistics import mean, stdev

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockpulse.columns import MEAN_UTILISATION, UTILISATION_COLUMNS
from dockpulse.feeds import INFO_FEED, STATUS_FEED, WEATHER_FEED
from dockpulse.jobs.ingestion import publish_responses
from dockpulse.ml.forecasts import score_requests
from dockpulse.operators.history import cast_stored_history
from dockpulse.operators.joins import BROADCAST_LIMIT_SETTING
from dockpulse.plans import streams, streams_sql, summaries_sql
from dockpulse.session import default_settings, create_local_dataframe
from dockpulse.sources.history_csv import (
    read_daily_history,
    stream_daily_history,
    write_daily_history,
)
from dockpulse.sources.merged_table import MergedTable
from dockpulse.sources.replay import BY_TIME, replay_table
from dockpulse.sources.tables import BATCH_SIZE_SETTING, read_table, stream_with_schema
from dockpulse.sources.topics import FolderTopics, StoredKafkaRecords
from dockpulse.storage import Location
from dockpulse.streaming import (
    live_summary,
    live_tables,
    messages,
    predictions,
    station_rates,
    utilisation,
)
from dockpulse.streaming.sinks import (
    RunConfig,
    append_to_history,
    append_to_table,
    start,
)
from tests.builders import (
    at,
    csv_text,
    history,
    hour,
    listing,
    listings,
    make_message,
    reading,
    make_request,
    make_response,
    stations_json,
    table,
    weather_json,
    write_files,
    write_rows,
)
from tests.comparison import assert_rows, rows_of, rows_scanned, run_sql


class FileStreamSource:
    """An input directory that tests write Parquet files to, and the streaming DataFrame that reads it."""

    def __init__(self, spark: SparkSession, folder: Path, name: str) -> None:
        folder.mkdir()
        self.folder, self.name = folder, name
        self.stream = stream_with_schema(spark, str(folder), name)

    def deliver(self, *rows: dict) -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.name, rows
        )


@pytest.fixture
def inbox(spark, tmp_path) -> Callable[[str], FileStreamSource]:
    return lambda name: FileStreamSource(spark, tmp_path / name, name)


@pytest.fixture
def run(tmp_path) -> RunConfig:
    return RunConfig(str(tmp_path / "checkpoint"), once=True)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def listed(spark):
    return listings(spark, _make_info_message("00:00", 100))


def _await_state_row_count(query: StreamingQuery) -> int:
    """Wait for the query to terminate and return the number of rows left in the state store."""
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def _delete_last_commit(run_config: RunConfig) -> None:
    """Delete the checkpoint's latest commit to simulate a crash just before the last micro-batch commits."""
    commits_dir = Path(run_config.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _make_info_message(time: str, capacity: int) -> dict:
    return make_message(0, at(time), stations_json(listing("A", capacity)))


def _make_status_message(
    time: str, bikes: int | None, station: str | None = "A", message_id: int = 0
) -> dict:
    return make_message(message_id, at(time), stations_json(reading(station, bikes)))


def _make_weather_message(time: str, temp: float = 280.0) -> dict:
    return make_message(0, at(time), weather_json(temp=temp))


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_late_readings_count_only_until_watermark_closes_window(
    spark, inbox, run, output, listed, broadcast_limit
):
    status = inbox("station_status_feed")
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        hourly_df = utilisation.hourly_utilisation(status.stream, listed).select(
            "timestamp", MEAN_UTILISATION
        )
    steps = [
        ([("10:05", 1), ("11:09:59.999", 5)], []),
        ([("10:55", 3), ("11:10", 6)], [(at("10:00"), 2.0)]),
        (
            [("10:10", 100), ("11:01", 1), ("12:20", 8)],
            [(at("10:00"), 2.0), (at("11:00"), 4.0)],
        ),
    ]
    for polls, expected in steps:
        status.deliver(*(_make_status_message(*poll) for poll in polls))
        open_window_count = _await_state_row_count(
            append_to_table(hourly_df, output, run)
        )
        assert_rows(spark.read.schema(hourly_df.schema).parquet(output), expected)
    assert open_window_count == 1


def test_summary_waits_for_both_topics_and_invalid_rows_advance_watermark(
    spark, inbox, run, output, listed
):
    status = inbox("station_status_feed")
    weather = inbox("weather_feed")
    summary_df = utilisation.hourly_summary(status.stream, weather.stream, listed)

    status.deliver(
        _make_status_message("22:05", 10),
        _make_status_message("23:05", 20),
        make_message(0, at("23:59"), stations_json()),
    )
    weather.deliver(
        _make_weather_message("22:00", 280),
        _make_weather_message("22:59", 281),
        _make_weather_message("23:30", 282),
    )
    _await_state_row_count(append_to_history(summary_df, output, run))
    assert read_daily_history(spark, output).isEmpty()

    status.deliver(
        _make_status_message("22:56", 30),
        _make_status_message("00:00", 1, station=None)
        | {"sent_at": at("00:10", day=1)},
    )
    weather.deliver(make_message(0, at("00:10", day=1), None))
    assert _await_state_row_count(append_to_history(summary_df, output, run)) == 0
    assert_rows(
        read_daily_history(spark, output).select(
            "timestamp", "temperature", MEAN_UTILISATION
        ),
        [
            (at("22:00"), 280.0, 20.0),
            (at("22:00"), 281.0, 20.0),
            (at("23:00"), 282.0, 20.0),
        ],
    )
    assert [folder.name for folder in Path(output).glob("date=*")] == ["date=20240108"]


@pytest.mark.parametrize("failing_step", ["touch", "move_to"])
def test_partially_failed_batch_is_appended_exactly_once(
    spark, inbox, run, output, monkeypatch, failing_step
):
    source = inbox("usage_history")
    source.deliver(*(hour(day, at("10:00", day), 1.0) for day in range(3)))
    original_method = getattr(Location, failing_step)
    call_counter = count()
    files_moved_before_failure = 1 if failing_step == "move_to" else 0

    def inject_failure(*args) -> None:
        if next(call_counter) == files_moved_before_failure:
            raise OSError("made-up failure")
        original_method(*args)

    monkeypatch.setattr(Location, failing_step, inject_failure)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        _await_state_row_count(
            append_to_history(cast_stored_history(source.stream), output, run)
        )
    assert read_daily_history(spark, output).count() == files_moved_before_failure

    _await_state_row_count(
        append_to_history(cast_stored_history(source.stream), output, run)
    )
    assert_rows(
        read_daily_history(spark, output).select("timestamp"),
        [(at("10:00", day),) for day in range(3)],
    )


def test_streams_and_backfills_can_append_to_same_history(
    spark, inbox, run, output, tmp_path
):
    source = inbox("usage_history")
    source.deliver(hour(1, at("10:00"), 1.0))
    for run_config in (run, RunConfig(f"{tmp_path}/another-stream", once=True)):
        _await_state_row_count(
            append_to_history(cast_stored_history(source.stream), output, run_config)
        )
    write_daily_history(history(spark, [hour(2, at("09:00"), 2.0)]), output)
    assert_rows(
        read_daily_history(spark, output).select(MEAN_UTILISATION),
        [(1.0,), (1.0,), (2.0,)],
    )


def test_live_summary_applies_capacity_updates_and_fifteen_minute_watermark(
    spark, inbox, run, output
):
    status = inbox("station_status_feed")
    weather = inbox("weather_feed")
    info = inbox("station_info_feed")
    closed_hours_df = live_summary.collect_closed_hours(
        status.stream, weather.stream, info.stream
    )

    def advance_event_time(time: str) -> int:
        status.deliver(_make_status_message(time, 0))
        weather.deliver(_make_weather_message(time))
        info.deliver(_make_info_message(time, 10))
        return _await_state_row_count(
            append_to_history(
                closed_hours_df, output, run, live_summary.summarise_closed_hours
            )
        )

    info.deliver(
        *(
            _make_info_message(f"10:{minute:02}", 10 if minute < 30 else 20)
            for minute in range(0, 60, 5)
        )
    )
    status.deliver(
        *(_make_status_message(f"10:{minute:02}:01", 5) for minute in range(0, 60, 5))
    )
    weather.deliver(_make_weather_message("10:30"))
    advance_event_time("11:14:59.999")
    assert read_daily_history(spark, output).isEmpty()
    advance_event_time("11:15")
    assert_rows(
        read_daily_history(spark, output).select("timestamp", MEAN_UTILISATION),
        [(at("10:00"), 37.5)],
    )
    assert advance_event_time("20:30") == 3


def test_live_summary_counts_duplicates_and_joins_listings_from_previous_window(
    spark, inbox, run, output
):
    status = inbox("station_status_feed")
    weather = inbox("weather_feed")
    info = inbox("station_info_feed")
    info.deliver(
        _make_info_message("09:55", 1),
        *[_make_info_message("09:55:00.001", 10)] * 3,
        _make_info_message("10:58", 20),
        _make_info_message("13:00", 1),
    )
    status.deliver(
        *[_make_status_message("10:00", 5)] * 2,
        _make_status_message("10:59", 5),
        _make_status_message("11:02", 10),
        _make_status_message("13:00", 0),
    )
    weather.deliver(
        _make_weather_message("10:01"),
        _make_weather_message("10:01"),
        _make_weather_message("11:04"),
        _make_weather_message("13:00"),
    )
    closed_hours_df = live_summary.collect_closed_hours(
        status.stream, weather.stream, info.stream
    )
    _await_state_row_count(
        append_to_history(
            closed_hours_df, output, run, live_summary.summarise_closed_hours
        )
    )

    rates = [50.0] * 6 + [25.0]
    expected = [(at("10:00"), mean(rates), 50.0, 25.0, stdev(rates))] * 2 + [
        (at("11:00"), 50.0, 50.0, 50.0, None)
    ]
    assert_rows(
        read_daily_history(spark, output).select("timestamp", *UTILISATION_COLUMNS),
        expected,
    )


def test_only_listings_near_window_end_are_buffered_in_two_windows(inbox, run, output):
    status = inbox("station_status_feed")
    weather = inbox("weather_feed")
    info = inbox("station_info_feed")
    status.deliver(_make_status_message("10:58", 1), _make_status_message("11:00", 1))
    weather.deliver(_make_weather_message("10:58"), _make_weather_message("11:00"))
    info.deliver(_make_info_message("10:58", 10), _make_info_message("11:00", 10))
    closed_hours_df = live_summary.collect_closed_hours(
        status.stream, weather.stream, info.stream
    )
    assert (
        _await_state_row_count(
            append_to_history(
                closed_hours_df, output, run, live_summary.summarise_closed_hours
            )
        )
        == 6 + 1
    )


def test_history_batch_is_not_counted_before_finish_callback(spark, inbox, run, output):
    source = inbox("usage_history")
    source.deliver(*(hour(day, at("10:00", day), 1.0) for day in range(3)))
    query = append_to_history(
        cast_stored_history(source.stream),
        output,
        run,
        finish=lambda batch_df: batch_df,
    )
    # One scan populates the cache and the other reads from it.
    assert len(rows_scanned(spark, query)) == 2
    assert read_daily_history(spark, output).count() == 3


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_live_summary_keeps_state_when_batch_emits_no_valid_rows(
    spark, inbox, run, output, adaptive
):
    status = inbox("station_status_feed")
    weather = inbox("weather_feed")
    info = inbox("station_info_feed")
    closed_hours_df = live_summary.collect_closed_hours(
        status.stream, weather.stream, info.stream
    )

    def process_backlog() -> None:
        with default_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
            _await_state_row_count(
                append_to_history(
                    closed_hours_df, output, run, live_summary.summarise_closed_hours
                )
            )

    invalid_overrides = [
        {"sent_at": None},
        {"payload": None},
        {"payload": b""},
        {"city_name": None, "sent_at": at("08:00")},
    ]
    for source, row in [
        (status, _make_status_message("10:00", 5)),
        (info, _make_info_message("10:00", 10)),
        (weather, _make_weather_message("10:00")),
    ]:
        source.deliver(row, *(row | override for override in invalid_overrides))
    process_backlog()
    assert not list(Path(output).glob("date=*"))

    status.deliver(
        _make_status_message("10:01", 7),
        _make_status_message("10:01", 9, station=None),
        _make_status_message("12:00", 0),
    )
    info.deliver(_make_info_message("12:00", 10))
    weather.deliver(_make_weather_message("12:00"))
    process_backlog()
    assert_rows(
        read_daily_history(spark, output).select("timestamp", MEAN_UTILISATION),
        [(at("10:00"), 60.0)],
    )


def test_listing_is_valid_for_under_five_minutes_across_time_buckets_and_restarts(
    spark, inbox, run, output
):
    status = inbox("station_status_feed")
    info = inbox("station_info_feed")

    def process_backlog() -> int:
        _await_state_row_count(
            station_rates.start_station_rates(status.stream, info.stream, output, run)
        )
        return (
            MergedTable(
                spark, f"{run.checkpoint}/held", station_rates.BUFFERED_MESSAGES_SCHEMA
            )
            .read()
            .count()
        )

    info.deliver(_make_info_message("09:58", 10))
    status.deliver(
        _make_status_message("09:57:59.999", 1),
        _make_status_message("09:58", 1),
        _make_status_message("10:03", 1),
    )
    process_backlog()
    info.deliver(_make_info_message("10:02", 20), _make_info_message("15:00", 20))
    status.deliver(
        _make_status_message("10:02:59.999", 1), _make_status_message("15:05", 1)
    )
    process_backlog()
    _delete_last_commit(run)
    process_backlog()
    status.deliver(make_message(0, at("15:06"), None))
    assert process_backlog() == 2
    expected = [
        ("09:58", 10),
        ("10:02:59.999", 10),
        ("10:02:59.999", 20),
        ("10:03", 20),
    ]
    joined_df = spark.read.parquet(output).select("status_timestamp", "capacity")
    assert_rows(joined_df, [(at(time), capacity) for time, capacity in expected])


def test_buffered_messages_are_scanned_only_for_size_estimate_and_join(
    spark, inbox, run, output
):
    with default_settings(spark, {BATCH_SIZE_SETTING: "1"}):
        status = inbox("station_status_feed")
        info = inbox("station_info_feed")
    # Each file is one micro-batch: an hour of polls, then two single polls that cause that hour to expire.
    for poll_times in (
        [f"10:{minute:02}" for minute in range(60)],
        ["12:00"],
        ["14:00"],
    ):
        status.deliver(*(_make_status_message(time, 1) for time in poll_times))
        info.deliver(*(_make_info_message(time, 10) for time in poll_times))
    scan_row_counts = rows_scanned(
        spark,
        station_rates.start_station_rates(status.stream, info.stream, output, run),
    )

    # Four scans per micro-batch: the merge, the size estimate and both sides of the join.
    assert len(scan_row_counts) == 3 * 4
    assert scan_row_counts[:4] == [120, 120, 60, 60]
    assert scan_row_counts[-4:] == [4, 4, 2, 2]
    assert (
        spark.read.parquet(output).count()
        == sum(min(minute + 1, 5) for minute in range(60)) + 2
    )


@pytest.mark.parametrize("restarts", [False, True])
def test_rates_and_expiry_of_edge_case_messages_are_unaffected_by_restarts(
    spark, inbox, run, output, restarts
):
    with default_settings(spark, {BATCH_SIZE_SETTING: "1"}):
        status = inbox("station_status_feed")
        info = inbox("station_info_feed")
    empty_messages = [
        make_message(0, at("23:00"), None),
        make_message(0, at("23:00"), stations_json()),
    ]
    status_message = _make_status_message("10:00", 1)
    info_message = _make_info_message("10:00", 10)
    null_overrides = [{"sent_at": None}, {"city_name": None}]
    batches = [
        (empty_messages, empty_messages),
        (
            [
                status_message,
                status_message,
                _make_status_message("10:00", 2, None),
                *(status_message | override for override in null_overrides),
            ],
            empty_messages,
        ),
        (
            [_make_status_message("10:15", 3)],
            [
                info_message,
                _make_info_message("09:59:59", 20),
                _make_info_message("11:00", 1),
                *(info_message | override for override in null_overrides),
            ],
        ),
        ([_make_status_message("10:01", 4)], empty_messages),
    ]
    for batch_number, (status_batch, info_batch) in enumerate(batches, 1):
        status.deliver(*status_batch)
        info.deliver(*info_batch)
        if restarts or batch_number == len(batches):
            _await_state_row_count(
                station_rates.start_station_rates(
                    status.stream, info.stream, output, run
                )
            )
    expected = [(at("10:00"), 10.0), (at("10:00"), 5.0)] * 2 + [(at("10:01"), 40.0)]
    assert_rows(
        spark.read.parquet(output).select("status_timestamp", "utilization_rate"),
        expected,
    )


def test_station_rates_resume_from_buffer_without_top_level_topic_and_time_columns(
    spark, inbox, run, output
):
    status = inbox("station_status_feed")
    info = inbox("station_info_feed")
    info.deliver(_make_info_message("09:00", 5), _make_info_message("10:00", 10))
    status.deliver(_make_status_message("10:00", 1))
    _await_state_row_count(
        station_rates.start_station_rates(status.stream, info.stream, output, run)
    )
    buffer_table = MergedTable(
        spark, f"{run.checkpoint}/held", station_rates.BUFFERED_MESSAGES_SCHEMA
    )
    buffer_table.merge(buffer_table.read(), lambda existing_df, _: existing_df)

    status.deliver(_make_status_message("09:00", 3), _make_status_message("10:01", 2))
    _await_state_row_count(
        station_rates.start_station_rates(status.stream, info.stream, output, run)
    )
    assert_rows(
        spark.read.parquet(output).select("utilization_rate"), [(10.0,), (20.0,)]
    )


def test_deduplication_works_across_restarts_without_state_store(
    spark, inbox, run, output
):
    status = inbox("station_status_feed")
    status.deliver(
        *(
            make_message(index, at("10:00"), payload)
            for index, payload in enumerate(["a", "a", None, ""])
        )
    )
    _await_state_row_count(
        messages.start_message_deduplication(status.stream, output, run)
    )
    status.deliver(
        make_message(5, at("10:00"), "a"),
        make_message(6, at("10:00"), None),
        make_message(7, at("12:00"), "a"),
    )
    assert (
        _await_state_row_count(
            messages.start_message_deduplication(status.stream, output, run)
        )
        == 0
    )
    expected = [
        (at("10:00"), b"a"),
        (at("10:00"), None),
        (at("10:00"), b""),
        (at("12:00"), b"a"),
    ]
    assert_rows(spark.read.parquet(output).select("sent_at", "payload"), expected)


def test_deduplication_scans_only_stored_messages_in_batch_time_range(
    spark, inbox, run, output
):
    status = inbox("station_status_feed")
    morning_messages = [
        make_message(n, at("08:00") + timedelta(seconds=n), "a") for n in range(500)
    ]
    noon_message = make_message(500, at("12:00"), "a")
    later_message = make_message(501, at("12:05"), "a")
    for batch in (morning_messages, [noon_message], [noon_message, later_message]):
        status.deliver(*batch)
        scan_row_counts = rows_scanned(
            spark, messages.start_message_deduplication(status.stream, output, run)
        )
    assert max(scan_row_counts) == 2
    assert_rows(
        spark.read.parquet(output).select("message_id"), [(n,) for n in range(502)]
    )


def test_deduplication_caches_batch_once_before_writing(spark, inbox, run, output):
    status = inbox("station_status_feed")
    status.deliver(*(make_message(n, at("10:00"), "a") for n in range(500)))
    # One source scan, then two scans of the deduplicated row: one to find its day and one to write it.
    assert rows_scanned(
        spark, messages.start_message_deduplication(status.stream, output, run)
    ) == [500, 1, 1]
    assert_rows(spark.read.parquet(output).select("payload"), [(b"a",)])


def test_deduplication_includes_time_range_bounds_and_matches_null_keys_only_within_batch(
    spark, inbox, run, output
):
    status = inbox("station_status_feed")
    first = make_message(1, at("10:00:00.000001"), None)
    last = make_message(1, at("09:00:00.999999", day=40), "a")
    null_key_rows = [
        first | {name: None} for name in ("collector_id", "city_name", "sent_at")
    ]
    for batch in (
        [first, last, *null_key_rows] * 2,
        [],
        null_key_rows[-1:],
        [first, last, *null_key_rows],
    ):
        status.deliver(*batch)
        _await_state_row_count(
            messages.start_message_deduplication(status.stream, output, run)
        )
    key_columns = ["collector_id", "city_name", "sent_at", "payload"]
    expected = [
        [row[name] for name in key_columns]
        for row in (first, last, *null_key_rows, null_key_rows[-1], *null_key_rows)
    ]
    assert_rows(spark.read.parquet(output).select(key_columns), expected)


def test_deduplication_matches_messages_stored_without_sent_micros(
    spark, inbox, run, output, tmp_path
):
    status = inbox("station_status_feed")
    previous_output = f"{tmp_path}/earlier"
    status.deliver(make_message(1, at("10:00"), "a"))
    _await_state_row_count(
        messages.start_message_deduplication(status.stream, previous_output, run)
    )
    spark.read.parquet(previous_output).drop("sent_micros").write.parquet(
        output, partitionBy="day"
    )
    status.deliver(make_message(2, at("10:00"), "a"), make_message(3, at("10:00"), "b"))
    _await_state_row_count(
        messages.start_message_deduplication(status.stream, output, run)
    )
    assert_rows(spark.read.parquet(output).select("message_id"), [(1,), (3,)])


def test_each_response_is_published_once_and_topic_can_be_streamed(
    spark, inbox, run, output, tmp_path
):
    source = inbox("api_responses")
    topics = FolderTopics(spark, output)
    valid = make_response(1, "weather", weather_json(), clock="23:00")
    invalid = make_response(2, "weather", "{}")
    for batch in (
        [valid, invalid, valid],
        [invalid, valid, make_response(3, "weather", weather_json(), clock="01:00")],
    ):
        source.deliver(*batch)
        _await_state_row_count(messages.start_publishing(source.stream, topics, run))
        _await_state_row_count(
            append_to_table(
                topics.stream(WEATHER_FEED),
                f"{tmp_path}/copy",
                RunConfig(f"{tmp_path}/copying", once=True),
            )
        )

    published_df = topics.read_all().select("message_id", "topic", "reason")
    assert_rows(
        published_df,
        [
            (1, "weather_topic", None),
            (2, "rejected", "invalid_document"),
            (3, "weather_topic", None),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/copy").select("message_id"), [(1,), (3,)]
    )


def test_late_duplicates_and_replayed_batches_are_not_republished(
    spark, inbox, run, output
):
    source = inbox("api_responses")
    topics = FolderTopics(spark, output)
    first, later, last = (
        make_response(day, "weather", None) | {"fetched_at": at("10:00", day)}
        for day in (0, 30, 31)
    )
    for batch in ([first] * 500, [later], [first, last]):
        source.deliver(*batch)
        assert (
            _await_state_row_count(
                messages.start_publishing(source.stream, topics, run)
            )
            == 0
        )
    _delete_last_commit(run)
    _await_state_row_count(messages.start_publishing(source.stream, topics, run))
    assert_rows(topics.read_all().select("message_id"), [(0,), (30,), (31,)])


def test_topic_backlog_is_processed_in_bounded_batches_without_data_loss(
    spark, run, output, tmp_path
):
    polls = [
        (
            "station_status",
            stations_json(reading("A", n % 12)),
            timedelta(minutes=5 * n),
        )
        for n in range(12 * 48)
    ]
    polls += [
        ("weather", weather_json(), timedelta(hours=n, minutes=30)) for n in range(48)
    ]
    polls += [("station_information", stations_json(listing("A", 100)), timedelta())]
    responses = [
        make_response(n, *poll) | {"fetched_at": at("00:00") + time_offset}
        for n, (*poll, time_offset) in enumerate(polls[::-1])
    ]
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        publish_responses(table(spark, "api_responses", responses), topics)
    with default_settings(
        spark, {BATCH_SIZE_SETTING: str(Location(spark, topics.root).size() // 4)}
    ):
        query = utilisation.start_history(topics, output, run)
    _await_state_row_count(query)

    expected = [(at("00:00") + timedelta(hours=n), 5.5) for n in range(47)]
    assert_rows(
        read_daily_history(spark, output).select("timestamp", MEAN_UTILISATION),
        expected,
    )
    state_row_counts = [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert len(state_row_counts) > 4 and max(state_row_counts) < 48
    assert len(list(Path(output).glob("_loads/*/*"))) == 1


def test_summary_of_kafka_records_without_headers_requires_default_city(
    spark, run, output, tmp_path
):
    feed_messages = [(INFO_FEED, _make_info_message("09:00", 10))]
    feed_messages += [
        (STATUS_FEED, _make_status_message(time, 4)) for time in ("10:05", "11:30")
    ]
    feed_messages += [
        (WEATHER_FEED, _make_weather_message(time)) for time in ("10:10", "11:30")
    ]
    rows = [
        (None, row["payload"], feed.topic, 0, offset, row["sent_at"])
        for offset, (feed, row) in enumerate(feed_messages)
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    create_local_dataframe(spark, rows, schema).write.parquet(
        root := f"{tmp_path}/records"
    )

    with pytest.raises(Exception, match="names no city"):
        utilisation.start_history(StoredKafkaRecords(spark, root), output, run)
    _await_state_row_count(
        utilisation.start_history(StoredKafkaRecords(spark, root, "Alpha"), output, run)
    )
    history_df = read_daily_history(spark, output).select(
        "timestamp", "city_name", MEAN_UTILISATION
    )
    assert_rows(history_df, [(at("10:00"), "Alpha", 40.0)])


def test_updating_one_station_rewrites_one_partition(inbox, run, output, listed):
    status = inbox("station_status_feed")
    for city_ids in (range(40), [7]):
        status.deliver(
            *(
                _make_status_message("12:00", 5) | {"city_name": f"City {n}"}
                for n in city_ids
            )
        )
        _await_state_row_count(
            live_tables.start_station_state(status.stream, listed, output, run)
        )
    initial_partitions, rewritten_partitions = (
        len(list(version.glob("part=*")))
        for version in sorted(Path(output).glob("version=*"))
    )
    assert initial_partitions > 8 and rewritten_partitions == 1


def test_station_state_is_unchanged_by_late_messages_and_replays(
    spark, inbox, run, output, listed, tmp_path
):
    status = inbox("station_status_feed")
    status.deliver(
        _make_status_message("12:00", 5, message_id=2),
        _make_status_message("12:00", 3, "unlisted"),
    )
    _await_state_row_count(
        live_tables.start_station_state(status.stream, listed, output, run)
    )
    status.deliver(
        _make_status_message("08:00", 9, message_id=3),
        _make_status_message("12:00", 7, message_id=1),
    )
    status.deliver(_make_status_message("13:00", None, "unlisted"))
    for run_config in (run, RunConfig(f"{tmp_path}/from-the-start", once=True)):
        _await_state_row_count(
            live_tables.start_station_state(status.stream, listed, output, run_config)
        )
        state_df = live_tables.station_state_table(spark, output).read()
        availability_df = state_df.select(
            "station_id", "num_bikes_available", "capacity"
        )
        assert_rows(availability_df, [("A", 5, 100), ("unlisted", None, None)])


def test_correlations_update_incrementally_without_rereading_files(
    spark, run, output, tmp_path
):
    for name, pairs in [("a", [(280, 10), (281, 30)]), ("b", [(282, 20)])]:
        lines = (
            f"2024-01-08 10:00:00,Alpha,{temperature},3,,,{label}"
            for temperature, label in pairs
        )
        root = write_files(
            tmp_path / "daily", {f"date=20240108/{name}.csv": csv_text(*lines)}
        )
        query = live_tables.start_history_correlation(
            stream_daily_history(spark, root), output, run
        )
        _await_state_row_count(query)
        files_read = sum(progress.numInputRows for progress in query.recentProgress)
        assert files_read == 1
    correlations_df = (
        live_tables.correlation_table(spark, output)
        .read()
        .select("variable", "pairs", "correlation")
    )
    assert_rows(correlations_df, [("temperature", 3, 0.5), ("wind_speed", 3, None)])


def test_streaming_predictions_match_batch_predictions(
    spark, inbox, run, output, model
):
    requests = [
        make_request(1),
        make_request(2, cloudiness="grey"),
        make_request(3, "2024-01-13 17:00:00", temperature="277"),
    ]
    source = inbox("prediction_requests")
    for batch in (requests[:2], requests):
        source.deliver(*batch)
        _await_state_row_count(
            predictions.start_predictions(model, source.stream, output, run)
        )
    expected_df = score_requests(model, table(spark, "prediction_requests", requests))
    assert_rows(spark.read.parquet(output).drop("day"), rows_of(expected_df))


def test_query_with_processing_time_trigger_runs_until_stopped(
    spark, inbox, output, model, tmp_path
):
    weather = inbox("weather_feed")
    forecasts_df = predictions.predict_from_weather(model, weather.stream)
    weather.deliver(_make_weather_message("10:30"))
    query = append_to_table(
        forecasts_df,
        output,
        RunConfig(f"{tmp_path}/checkpoint", every="200 milliseconds"),
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(spark.read.parquet(output).select("timestamp"), [(at("11:00"),)])


def test_replay_emits_all_rows_in_ordered_batches(spark, small_tables, run):
    batches = []
    stream_df = replay_table(
        spark, small_tables, "station_status_feed", BY_TIME
    ).select(*BY_TIME)
    _await_state_row_count(
        start(
            spark,
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: batches.append(sorted(rows_of(batch_df)))
            ),
            run,
        )
    )
    assert len(batches) == 3
    assert sum(batches, []) == sorted(
        rows_of(read_table(spark, small_tables, "station_status_feed").select(*BY_TIME))
    )


def test_streaming_hourly_utilisation_matches_batch_except_for_late_messages(
    spark, medium_tables
):
    batch_result = run_sql(
        summaries_sql.HOURLY_UTILISATION, medium_tables
    ).drop_columns(["rated_readings", "stations"])
    hours_with_late_data = run_sql(streams_sql.HOURS_WITH_LATE_STATUS, medium_tables)
    [(last_closed_hour,)] = rows_of(
        run_sql(streams_sql.LAST_CLOSED_STATUS_HOUR, medium_tables)
    )
    expected = {
        row[:2]: row[2:] for row in rows_of(batch_result) if row[1] <= last_closed_hour
    }
    actual = {
        row[:2]: row[2:]
        for row in rows_of(streams.stream_hourly_utilisation(spark, medium_tables))
    }

    assert all(values[0] <= expected[key][0] for key, values in actual.items())
    for key in expected.keys() - set(rows_of(hours_with_late_data)):
        assert actual[key] == pytest.approx(expected[key])
