"""Batch commands for ingesting data and for building and maintaining the history."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dockpulse.cli.options import (
    DAILY_HISTORY_OPTION,
    TOPICS_OPTION,
    Commands,
    message_options,
    create_message_source,
    optional_arg,
    required_arg,
)
from dockpulse.feeds import INFO_FEED
from dockpulse.jobs import history_upkeep, ingestion
from dockpulse.jobs.backfill import (
    BackfillConfig,
    backfill_history,
    run_history_pipeline,
    summarise_archive,
)
from dockpulse.operators.history import cast_stored_history
from dockpulse.plans.catalog import QUERIES
from dockpulse.sources.file_trees import list_files, read_files, unpack_files
from dockpulse.sources.history_csv import read_daily_history, write_daily_history
from dockpulse.sources.tables import read_with_schema
from dockpulse.sources.topics import open_topics
from dockpulse.storage import require_empty

COMMANDS = Commands()

_RESPONSES_OPTION = required_arg("--responses", "Parquet log of API responses")
_OUTPUT_TABLE_OPTION = required_arg("--output", "new Parquet table")


@COMMANDS.taking(_RESPONSES_OPTION, TOPICS_OPTION)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Validate logged responses and publish each one to its topic, or to 'rejected'."""
    responses = read_with_schema(spark, options.responses, "api_responses")
    for topic, count in ingestion.publish_responses(
        responses, open_topics(spark, options.topics)
    ).items():
        print(f"{topic}: {count}")


def _add_archive_options(parser: ArgumentParser) -> None:
    city_group = parser.add_mutually_exclusive_group(required=True)
    city_group.add_argument("--city", help="the city of all the files")
    city_group.add_argument(
        "--index",
        help="Parquet table of file_path and city_name; reads the tree in bounded loads",
    )


@COMMANDS.taking(
    required_arg("--snapshots", "root of a folder tree of JSON files"),
    _add_archive_options,
    _OUTPUT_TABLE_OPTION,
    optional_arg(
        "--history", "daily CSV folders to append the archive's hourly summary to"
    ),
)
def load_archive(spark: SparkSession, options: Namespace) -> None:
    """Validate archived snapshot files, load them into a message table and optionally summarise them."""
    if options.index:
        file_index = spark.read.parquet(options.index).select("file_path", "city_name")
        messages = ingestion.load_indexed_archive(
            options.snapshots, file_index, options.output
        )
    else:
        files = read_files(spark, options.snapshots).withColumn(
            "city_name", F.lit(options.city)
        )
        messages = ingestion.load_archive(spark, [files], options.output)
    if options.history:
        write_daily_history(summarise_archive(messages), options.history)


@COMMANDS.taking(
    required_arg("--folder", "root of a folder tree of text files"),
    _OUTPUT_TABLE_OPTION,
)
def pack(spark: SparkSession, options: Namespace) -> None:
    """Pack a tree of small files, such as snapshots or daily partitions, into one table of paths and contents."""
    read_files(spark, options.folder).write.parquet(options.output)


@COMMANDS.taking(
    required_arg("--table", "Parquet table of file_path and file_text"),
    required_arg("--folder", "new folder"),
)
def unpack(spark: SparkSession, options: Namespace) -> None:
    """Restore a directory tree from a packed table."""
    require_empty(spark, options.folder)
    print(f"files: {unpack_files(spark.read.parquet(options.table), options.folder)}")


def _parse_utc_hour(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.replace(tzinfo=parsed.tzinfo or UTC)
        .astimezone(UTC)
        .replace(minute=0, second=0, microsecond=0)
    )


@COMMANDS.taking(
    message_options,
    DAILY_HISTORY_OPTION,
    optional_arg(
        "--since",
        "first hour, such as 2026-05-01T06, in UTC unless it has an offset",
        type=_parse_utc_hour,
    ),
    optional_arg("--until", "first hour to leave out", type=_parse_utc_hour),
    optional_arg(
        "--capacities",
        "which listings rate a reading",
        choices=["latest", "all", "as_of"],
        default="latest",
    ),
    optional_arg(
        "--weather",
        "which observations an hour gets",
        choices=["all", "latest", "carried"],
        default="all",
    ),
    optional_arg(
        "--load",
        "a name under which the rows are appended only once, however often the command runs",
    ),
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append the hourly summary of stored messages to the history."""
    config = BackfillConfig(
        options.since, options.until, options.capacities, options.weather
    )
    backfill_history(
        create_message_source(spark, options), options.history, config, options.load
    )


@COMMANDS.taking(
    _RESPONSES_OPTION,
    required_arg("--topics", "new folder for accepted and rejected messages"),
    DAILY_HISTORY_OPTION,
)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate logged responses, aggregate them by hour and write the result to the history."""
    run_history_pipeline(
        read_with_schema(spark, options.responses, "api_responses"),
        options.topics,
        options.history,
    )


@COMMANDS.taking(
    message_options, required_arg("--catalog", "folder of the station catalog")
)
def update_catalog(spark: SparkSession, options: Namespace) -> None:
    """Merge the stored station lists into the station catalog."""
    ingestion.update_station_catalog(
        create_message_source(spark, options).read(INFO_FEED), options.catalog
    )


@COMMANDS.taking(DAILY_HISTORY_OPTION, _OUTPUT_TABLE_OPTION)
def export_history(spark: SparkSession, options: Namespace) -> None:
    """Export all daily partitions to one typed table and print its row count."""
    print(
        f"rows: {history_upkeep.export_daily_history(spark, options.history, options.output).count()}"
    )


@COMMANDS.taking(DAILY_HISTORY_OPTION, _OUTPUT_TABLE_OPTION)
def count_history(spark: SparkSession, options: Namespace) -> None:
    """Count the files, rows and incorrectly partitioned rows in each daily partition."""
    files = list_files(spark, options.history)
    history = read_daily_history(spark, options.history)
    history_upkeep.compute_daily_counts(files, history).write.parquet(options.output)


@COMMANDS.taking(
    DAILY_HISTORY_OPTION,
    required_arg("--output", "new folder for history, unreadable and report"),
)
def compact_history(spark: SparkSession, options: Namespace) -> None:
    """Compact the daily history, repartitioning by event date and removing duplicates."""
    report = history_upkeep.compact_daily_history(
        spark, options.history, options.output
    )
    report.write.parquet(f"{options.output}/report")


@COMMANDS.taking(
    DAILY_HISTORY_OPTION,
    required_arg("--table", "folder of the training history"),
    optional_arg("--seed", "Parquet table of older history to store first"),
)
def merge_history(spark: SparkSession, options: Namespace) -> None:
    """Merge the daily partitions into a training history with one row per city and hour."""
    table = history_upkeep.TrainingHistory(spark, options.table)
    if options.seed:
        table.seed(
            cast_stored_history(read_with_schema(spark, options.seed, "usage_history"))
        )
    table.merge_daily_rows(read_daily_history(spark, options.history))


def _add_query_name_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )


@COMMANDS.taking(
    _add_query_name_argument,
    required_arg("--tables", "folder of stored tables"),
    _OUTPUT_TABLE_OPTION,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query against a directory of tables and write the result to Parquet."""
    QUERIES[options.name](spark, options.tables).write.parquet(options.output)
