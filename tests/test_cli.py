"""End-to-end tests that chain CLI commands as an operator would run them."""

import shlex

import pytest

from dockpulse.cli import build_parser, main
from dockpulse.jobs.history_upkeep import TrainingHistory
from dockpulse.plans import (
    history_files_sql,
    inputs,
    preparation_sql,
    streams_sql,
    summaries_sql,
)
from dockpulse.sources.tables import read_table, table_path
from tests.builders import (
    at,
    csv_text,
    make_training_rows,
    listing,
    reading,
    make_request,
    stations_json,
    weather_json,
    write_files,
    write_rows,
)
from tests.comparison import assert_matches_sql, assert_rows, rows_of, run_sql, to_arrow

pytestmark = pytest.mark.usefixtures("spark")


def _run_cli(command: str) -> None:
    main(shlex.split(command))


def test_help_lists_named_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "hourly_summary\n    Backfill" in capsys.readouterr().out


def test_named_query_writes_output(spark, small_tables, tmp_path):
    _run_cli(f"query weather_means --tables {small_tables} --output {tmp_path}/out")
    assert_matches_sql(
        to_arrow(spark.read.parquet(f"{tmp_path}/out")),
        preparation_sql.WEATHER_MEANS,
        small_tables,
    )


def test_published_responses_can_be_backfilled(spark, small_tables, tmp_path, capsys):
    _run_cli(
        f"publish --responses {table_path(small_tables, 'api_responses')} --topics {tmp_path}/topics"
    )
    assert "station_status_topic: " in capsys.readouterr().out
    _run_cli(f"backfill --topics {tmp_path}/topics --history {tmp_path}/history")
    stored = to_arrow(inputs.read_stored_summary(spark, f"{tmp_path}/history"))
    assert_matches_sql(stored, summaries_sql.RESPONSES_TO_HISTORY, small_tables)


def test_named_backfills_are_incremental_and_idempotent(spark, small_tables, tmp_path):
    hours = sorted(
        set(
            run_sql(summaries_sql.HOURLY_SUMMARY, small_tables)["timestamp"].to_pylist()
        )
    )
    midpoint = hours[len(hours) // 2].isoformat()
    for period in (
        f"--until {midpoint} --load early",
        f"--since {midpoint} --load late",
        f"--until {midpoint} --load early",
    ):
        _run_cli(f"backfill --tables {small_tables} --history {tmp_path} {period}")
    stored = to_arrow(inputs.read_stored_summary(spark, str(tmp_path)))
    assert_matches_sql(stored, summaries_sql.HOURLY_SUMMARY, small_tables)


def test_stream_summary_rerun_is_idempotent(spark, small_tables, tmp_path):
    for _ in range(2):
        _run_cli(
            f"stream-summary --tables {small_tables} --history {tmp_path}/history --checkpoint {tmp_path}/run --once"
        )
    stored = to_arrow(inputs.read_stored_summary(spark, f"{tmp_path}/history"))
    assert_matches_sql(stored, streams_sql.STREAM_HOURLY_SUMMARY, small_tables)


def test_load_archive_builds_history_for_single_city(spark, tmp_path):
    files = {
        "first/station_information.json": stations_json(listing("A", 10)),
        "first/station_status.json": stations_json(reading("A", 4)).replace(
            ", ", ",\n"
        ),
        "alpha_weather.json": weather_json(dt=1704708060),
    }
    root = write_files(tmp_path / "archive", files)
    _run_cli(
        f"load-archive --snapshots {root} --city Alpha --output {tmp_path}/messages --history {tmp_path}/history"
    )
    expected = (at("10:00"), "Alpha", 290.5, 3.5, None, 75, 40.0, 40.0, 40.0, None)
    assert_rows(inputs.read_stored_summary(spark, f"{tmp_path}/history"), [expected])


def test_daily_partitions_are_packed_exported_counted_and_merged(
    spark, small_tables, tmp_path, capsys
):
    root = f"{tmp_path}/daily"
    _run_cli(
        f"unpack --table {table_path(small_tables, 'daily_files')} --folder {root}"
    )
    _run_cli(f"pack --folder {root} --output {tmp_path}/packed")
    expected_files = rows_of(read_table(spark, small_tables, "daily_files"))
    assert capsys.readouterr().out == f"files: {len(expected_files)}\n"
    assert_rows(spark.read.parquet(f"{tmp_path}/packed"), expected_files)

    _run_cli(f"count-history --history {root} --output {tmp_path}/counts")
    counts = to_arrow(spark.read.parquet(f"{tmp_path}/counts"))
    assert_matches_sql(counts, history_files_sql.DAILY_HISTORY_COUNTS, small_tables)

    _run_cli(f"export-history --history {root} --output {tmp_path}/rows")
    assert capsys.readouterr().out == f"rows: {sum(counts['row_count'].to_pylist())}\n"

    _run_cli(
        f"merge-history --history {root} --seed {table_path(small_tables, 'usage_history')} --table {tmp_path}/table"
    )
    merged = to_arrow(TrainingHistory(spark, f"{tmp_path}/table").read())
    assert_matches_sql(merged, history_files_sql.UPSERT_HISTORY, small_tables)


def test_learn_from_csv_writes_reports_and_usable_model(spark, tmp_path, capsys):
    template = "{timestamp_text},Alpha,{temperature},{wind_speed}, NULL,20.0,{average_docking_station_utilisation}"
    write_files(
        tmp_path,
        {
            "history.csv": csv_text(
                *(template.format(**row) for row in make_training_rows(hours=600))
            )
        },
    )
    write_rows(
        tmp_path / "requests",
        "prediction_requests",
        [make_request(1), make_request(1), make_request(2, temperature="mild")],
    )
    request_args = f"--requests {tmp_path}/requests"

    _run_cli(
        f"learn --history {tmp_path}/history.csv --trees 10 {request_args} --output {tmp_path}/out"
    )
    expected_counts = {
        "metrics": 2,
        "running_metrics": 600,
        "densities": 600,
        "correlations": 16,
        "invalid_requests": 1,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert (
        spark.read.parquet(f"{tmp_path}/out/histograms")
        .groupBy()
        .sum("frequency")
        .first()[0]
        == 4 * 600
    )
    [prediction] = rows_of(spark.read.parquet(f"{tmp_path}/out/predictions"))
    assert prediction == (1, "Alpha", at("08:00"), pytest.approx(35, abs=3))

    _run_cli(
        f"predict --model {tmp_path}/out/model {request_args} --output {tmp_path}/again"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/again/predictions"), [prediction])
    weather_args = "--temperature 285 --wind-speed 3 --precipitation 0 --cloudiness 50"
    _run_cli(
        f"ask --model {tmp_path}/out/model --time '2024-01-08 08:00:00' {weather_args}"
    )
    assert capsys.readouterr().out.endswith(f"{prediction[-1]:.2f}%\n")
