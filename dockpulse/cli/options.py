"""Command registration and shared CLI options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from dockpulse.sources.replay import StoredFeeds
from dockpulse.sources.topics import MessageSource, StoredKafkaRecords, open_topics

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]

_TOPICS_HELP = "folder of topics, or kafka://host:port"


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler function."""

    run: Action
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


class Commands(list[Command]):
    """Registry of the commands defined in one module."""

    def taking(self, *options: Option) -> Callable[[Action], Action]:
        """Return a decorator that registers a function as a command with the given options."""

        def register(handler: Action) -> Action:
            self.append(Command(handler, options))
            return handler

        return register


def optional_arg(flag: str, description: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def required_arg(flag: str, description: str, **kwargs: Any) -> Option:
    return optional_arg(flag, description, required=True, **kwargs)


TOPICS_OPTION = required_arg("--topics", _TOPICS_HELP)
DAILY_HISTORY_OPTION = required_arg(
    "--history", "root of the date=yyyyMMdd CSV folders"
)
MODEL_OPTION = required_arg("--model", "folder of a saved model")


def message_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`create_message_source`."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topics", help=_TOPICS_HELP)
    source_group.add_argument("--tables", help="folder with the stored feed tables")
    source_group.add_argument(
        "--records", help="folder of Parquet files with the columns of Kafka records"
    )
    parser.add_argument(
        "--city", help="city of Kafka station records that carry no city_name header"
    )


def create_message_source(spark: SparkSession, options: Namespace) -> MessageSource:
    """Create a source for the selected topics, records or tables. Streams store replay files under their checkpoint."""
    if options.topics:
        return open_topics(spark, options.topics, options.city)
    if options.records:
        return StoredKafkaRecords(spark, options.records, options.city)
    replay_folder = f"{options.checkpoint}/replay" if "checkpoint" in options else None
    return StoredFeeds(spark, options.tables, replay_folder=replay_folder)
