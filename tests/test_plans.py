"""Physical plan tests that catch performance problems that would not show up on small tables."""

import re
from datetime import UTC

import pytest

from dockpulse.jobs.backfill import BackfillConfig, summarise_messages
from dockpulse.operators.utilisation import (
    station_utilisation_as_of,
    station_utilisation_by_poll,
)
from dockpulse.plans.catalog import QUERIES
from dockpulse.session import default_settings
from dockpulse.sources.replay import StoredFeeds
from tests.builders import at
from tests.comparison import executed_plan


@pytest.fixture
def plan_of(spark, small_tables):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: executed_plan(QUERIES[name](spark, small_tables))


def _scanned_columns(plan: str) -> set[str]:
    return {
        column
        for fields in re.findall("ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", fields)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("feed_gaps", {"collector_id", "sent_at"}),
        ("history_gaps", {"city_name", "timestamp_text"}),
        ("frozen_feeds", {"collector_id", "sent_at", "payload"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert _scanned_columns(plan_of(name)) == columns


def test_backfill_time_filter_is_pushed_down_to_status_and_weather_scans(
    spark, small_tables
):
    config = BackfillConfig(since=at("10:00").replace(tzinfo=UTC))
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            summarise_messages(StoredFeeds(spark, small_tables), config)
        )
    filtered_tables = re.findall(r"(\w+)\.parquet.*GreaterThanOrEqual\(sent_at", plan)
    assert sorted(filtered_tables) == ["station_status_feed", "weather_feed"]


@pytest.mark.parametrize(
    "name",
    ["flatten_station_status", "parse_weather", "station_utilisation", "clean_history"],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "ShuffleQueryStage" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["hourly_summary_all_snapshots", "hourly_summary_carried_weather"]
)
def test_summary_scans_each_feed_once_and_uses_equi_joins_without_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 3
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)


def test_scoring_does_not_shuffle(examples, model):
    assert "Exchange" not in executed_plan(model.predict(examples.rows))


def test_approx_quartiles_do_not_coalesce_scan_partitions(plan_of):
    assert "Coalesce" not in plan_of("approx_feature_quartiles")


@pytest.mark.parametrize(
    "rate", [station_utilisation_as_of, station_utilisation_by_poll]
)
def test_skewed_station_timestamp_partition_is_split(spark, rate):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key_exprs = [
        "id AS message_id",
        "0 AS position",
        "'Alpha' AS city_name",
        "string(least(id, 99)) AS station_id",
    ]
    time = "timestamp_seconds(least(id, 99))"
    readings = spark.range(0, 20_000, 1, 4).selectExpr(
        *key_exprs, f"{time} AS status_timestamp", "1 AS num_bikes_available"
    )
    capacities = spark.range(100).selectExpr(
        *key_exprs, f"{time} AS sent_at", "2 AS capacity"
    )
    with default_settings(spark, skew_settings):
        assert "skew=true" in executed_plan(rate(readings, capacities))
    assert rate(readings, capacities).where("utilization_rate = 50").count() == 20_000
