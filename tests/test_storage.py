"""Tests for readers, writers and merged tables against a real filesystem."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.columns import HISTORY_COLUMNS
from dockpulse.operators.reuse import materialise
from dockpulse.operators.validation import route_responses
from dockpulse.session import create_local_dataframe
from dockpulse.sources import file_trees, history_csv, topics
from dockpulse.sources.merged_table import MergedTable
from dockpulse.sources.tables import read_table
from dockpulse.storage import (
    Location,
    create_temp_dir,
    ensure_checkpoint_dir,
    working_folder,
)
from tests.builders import (
    CSV_HEADER,
    at,
    csv_text,
    history,
    hour,
    make_response,
    table,
    weather_json,
    write_files,
)
from tests.comparison import assert_rows, rows_of


def test_temp_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_temp_dir(spark, "test")
    second_dir = create_temp_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(str(Location(spark, ensure_checkpoint_dir(spark))))


def test_working_folder_is_deleted_on_exit_and_existing_folder_is_rejected(
    spark, tmp_path
):
    with working_folder(spark, "test") as folder:
        (Location(spark, folder) / "file").touch()
    assert not Location(spark, folder).exists()
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path.parent)).make_own_folder(tmp_path.name)


def test_materialised_rows_do_not_depend_on_source_or_executor_cache(spark, tmp_path):
    write_files(tmp_path, {"lines.txt": "a\nb"})
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().keys()
    materialised_df = materialise(spark.read.text(str(tmp_path)))
    write_files(tmp_path, {"lines.txt": "changed"})
    assert_rows(materialised_df, [("a",), ("b",)])
    assert spark.sparkContext._jsc.getPersistentRDDs().keys() <= cached_before


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_unpacked_files_round_trip_without_path_traversal(spark, tmp_path):
    paths = [
        "a/b.json",
        "a b/é+%20.json",
        "_a/.b",
        "../out.json",
        "/top.json",
        "10:05.json",
        "%5Fa/.b",
        "a.gz",
        "",
    ]
    paths += ["a/[x]*/{1,2}.json", "a/c=1/d?.json"]
    files = [(path, f"{{\n  {index}\r\n}}\n") for index, path in enumerate(paths)]
    files_df = create_local_dataframe(
        spark, files, "file_path string, file_text string"
    )
    root = tmp_path / "the root"
    assert file_trees.unpack_files(files_df, str(root)) == len(paths)
    assert list(tmp_path.iterdir()) == [root]
    for max_files in (100, 2):
        batches = list(
            map(
                rows_of,
                file_trees.read_indexed_batches(
                    spark, str(root), files_df.select("file_path"), max_files
                ),
            )
        )
        assert (
            sorted(sum(batches, [])) == sorted(files)
            and max(map(len, batches)) <= max_files
        )


def test_history_csv_matches_parsed_lines_table(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "training_lines")
    root = write_files(
        tmp_path,
        {"history.csv": "\n".join(row.line_text for row in lines_df.collect())},
    )
    expected = rows_of(
        history_csv.parse_history_lines(lines_df).select(*HISTORY_COLUMNS)
    )
    assert_rows(
        history_csv.read_history(spark, f"{root}/history.csv").select(*HISTORY_COLUMNS),
        expected,
    )


def test_appends_keep_existing_files_and_partition_by_utc_date(spark, tmp_path):
    rows = [
        hour(1, at("23:00"), 0.1 + 0.2, ' "A", b '),
        hour(2, at("00:00", day=1), None, "NULL"),
        hour(3, "soon", 1.0),
    ]
    for batch in (rows, rows[:1]):
        history_csv.write_daily_history(history(spark, batch), str(tmp_path))

    files = sorted(tmp_path.glob("*/*.csv"))
    assert [file.parent.name for file in files] == [
        "date=20240108",
        "date=20240108",
        "date=20240109",
    ]
    assert {file.read_text().splitlines()[0] for file in files} == {CSV_HEADER}
    stored_df = history_csv.read_daily_history(
        spark, str(tmp_path), verbatim=True
    ).select(*HISTORY_COLUMNS)
    assert sorted(rows_of(stored_df)) == rows_of(
        history(spark, [rows[0], *rows[:2]]).select(*HISTORY_COLUMNS)
    )


def test_date_filter_prunes_partitions(spark, tmp_path):
    # The second file is not valid gzip, so reading it would fail.
    files = {
        "date=20240108/a.csv": csv_text(",Alpha"),
        "date=20240109/b.csv.gz": csv_text(",Beta"),
    }
    root = write_files(tmp_path, files)
    filtered_df = history_csv.read_daily_history(spark, root).filter(
        F.col("folder_date") == date(2024, 1, 8)
    )
    assert_rows(filtered_df.select("city_name"), [("Alpha",)])


def test_daily_file_readers_handle_headers_and_blank_lines_consistently(
    spark, tmp_path
):
    files = {
        "date=20240108/a.csv": "\n,A\n,B\n",
        "date=20240108/b.csv": csv_text(",C", "\t", " ", ",D"),
    }
    files_df = create_local_dataframe(
        spark, list(files.items()), "file_path string, file_text string"
    )
    root = write_files(tmp_path, files)
    for history_df in (
        history_csv.parse_daily_files(files_df),
        history_csv.read_daily_history(spark, root),
    ):
        assert_rows(history_df.select("city_name"), list(zip("ABCD")))


def test_line_order_is_preserved_when_file_exceeds_split_size(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"date=20240108/a.csv": csv_text(*(f",Alpha,{index}" for index in range(500)))},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    rows = history_csv.read_daily_history(session, root).orderBy("line").collect()
    assert [row.temperature for row in rows] == list(range(500))


def test_batch_append_to_streaming_sink_raises(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="output of a stream"):
        history_csv.write_daily_history(
            history(spark, [hour(1, at("10:00"), 1.0)]), str(tmp_path)
        )


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    def make_numbers_df(*values: int) -> DataFrame:
        return create_local_dataframe(spark, [(value,) for value in values], "n int")

    def fail_merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.union(incoming_df).filter(
            F.assert_true(F.col("n") != 1).isNull()
        )

    merged_table = MergedTable(spark, str(tmp_path), "n int", part=F.col("n") % 2)
    assert merged_table.read().isEmpty()
    merged_table.merge(make_numbers_df(1, 2), DataFrame.union)
    with pytest.raises(PySparkException):
        merged_table.merge(make_numbers_df(3), fail_merge)
    make_numbers_df(5).write.parquet(str(tmp_path / "version=0000000007" / "part=1"))
    assert_rows(merged_table.read(), [(1,), (2,)])

    merged_table.merge(make_numbers_df(3), DataFrame.union)
    assert_rows(merged_table.read(), [(1,), (2,), (3,)])
    assert [
        partition.name for partition in tmp_path.glob("version=0000000008/part=*")
    ] == ["part=1"]
    superseded = {Path(folder).name for folder in merged_table.superseded()}
    assert {version.name for version in tmp_path.iterdir()} - superseded == {
        "version=0000000001",
        "version=0000000008",
    }


def test_merged_table_deletes_only_unused_versions_from_current_run(spark, tmp_path):
    def merge_value(merged_table: MergedTable, value: int) -> None:
        merged_table.merge(
            create_local_dataframe(spark, [(value,)], "n int"), DataFrame.union
        )

    previous_run, current_run = (
        MergedTable(spark, str(tmp_path), "n int", F.col("n") % 2, kept_merges=1)
        for _ in "ab"
    )
    merge_value(previous_run, 1)
    for value in (2, 3, 5, 7):
        merge_value(current_run, value)
    assert sorted(
        int(version.name.removeprefix("version=")) for version in tmp_path.iterdir()
    ) == [1, 2, 4, 5]
    assert_rows(current_run.read(), [(1,), (2,), (3,), (5,), (7,)])


def test_messages_round_trip_through_kafka_records(spark):
    responses = [
        make_response(1, "weather", weather_json(), clock="10:05:00.123"),
        make_response(2, "alerts", None),
    ]
    messages_df = route_responses(table(spark, "api_responses", responses))
    records_df = topics.to_kafka(messages_df).withColumns(
        {"offset": F.lit(99), "timestamp": F.current_timestamp()}
    )
    assert_rows(topics.from_kafka(records_df), rows_of(messages_df))


def test_kafka_records_without_headers_fall_back_to_offset_timestamp_and_default_city(
    spark,
):
    schema = (
        "key binary, value binary, topic string, offset bigint, timestamp timestamp, "
    )
    headers_schema = "headers array<struct<key string, value binary>>"
    records_df = create_local_dataframe(
        spark,
        [(b"weather", b"{}", "weather_topic", 7, at("10:00"), None)],
        schema + headers_schema,
    )
    expected = (
        7,
        0,
        "Alpha",
        b"weather",
        b"{}",
        at("10:00"),
        None,
        None,
        "weather_topic",
    )
    assert_rows(topics.from_kafka(records_df, "Alpha"), [expected])
    assert topics.open_topics(spark, "kafka://a:1,b:2", "Alpha") == topics.KafkaTopics(
        spark, "a:1,b:2", "Alpha"
    )
    assert topics.open_topics(spark, "kafka://a:1?maxOffsetsPerTrigger=9").options == {
        "maxOffsetsPerTrigger": "9"
    }


def test_collectors_of_one_feed_are_distributed_across_kafka_partitions(spark):
    responses = [
        make_response(n, "weather", weather_json()) | {"collector_id": n}
        for n in range(40)
    ]
    kafka = topics.open_topics(spark, "kafka://a:1?partitions=3")
    records_df = topics.to_kafka(
        route_responses(table(spark, "api_responses", responses)), kafka.partitions
    )
    assert_rows(
        records_df.select("key", "partition").distinct(),
        [(b"weather", n) for n in range(3)],
    )
