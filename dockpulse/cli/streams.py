"""Streaming commands that run until stopped, or process the available backlog and exit."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from dockpulse.cli.options import (
    DAILY_HISTORY_OPTION,
    MODEL_OPTION,
    TOPICS_OPTION,
    Commands,
    message_options,
    create_message_source,
    optional_arg,
    required_arg,
)
from dockpulse.feeds import INFO_FEED, STATUS_FEED, WEATHER_FEED
from dockpulse.ml.forest import UtilisationModel
from dockpulse.operators.stations import distinct_listings
from dockpulse.sources.history_csv import stream_daily_history
from dockpulse.sources.tables import stream_with_schema
from dockpulse.sources.topics import open_topics
from dockpulse.streaming import (
    live_tables,
    messages,
    predictions,
    station_rates,
    utilisation,
)
from dockpulse.streaming.sinks import RunConfig, append_to_table

COMMANDS = Commands()

_SINK_OPTION = required_arg("--output", "Parquet table to append to")
_LIVE_TABLE_OPTION = required_arg("--table", "folder of the table to keep current")


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which the stream resumes"
    )
    parser.add_argument(
        "--every",
        default=RunConfig.every,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off the backlog and end"
    )


def _build_run_config(options: Namespace) -> RunConfig:
    return RunConfig(options.checkpoint, options.every, options.once)


def _run_append_stream(df: DataFrame, options: Namespace) -> None:
    append_to_table(df, options.output, _build_run_config(options)).awaitTermination()


@COMMANDS.taking(
    required_arg("--responses", "folder in which response logs land"),
    TOPICS_OPTION,
    _add_run_options,
)
def stream_publish(spark: SparkSession, options: Namespace) -> None:
    """Validate responses as they are logged and publish each one once."""
    responses = stream_with_schema(spark, options.responses, "api_responses")
    topics = open_topics(spark, options.topics)
    messages.start_publishing(
        responses, topics, _build_run_config(options)
    ).awaitTermination()


@COMMANDS.taking(
    message_options,
    DAILY_HISTORY_OPTION,
    optional_arg(
        "--live-stations",
        "stream the station lists too, instead of reading them once",
        action="store_true",
    ),
    _add_run_options,
)
def stream_summary(spark: SparkSession, options: Namespace) -> None:
    """Append utilisation and weather to the history as each hourly window closes."""
    source = create_message_source(spark, options)
    utilisation.start_history(
        source, options.history, _build_run_config(options), options.live_stations
    ).awaitTermination()


@COMMANDS.taking(message_options, _SINK_OPTION, _add_run_options)
def stream_utilisation(spark: SparkSession, options: Namespace) -> None:
    """Append utilisation as each hourly window closes, without waiting for weather data."""
    source = create_message_source(spark, options)
    status = source.stream(STATUS_FEED)
    listings = distinct_listings(source.read(INFO_FEED))
    _run_append_stream(utilisation.hourly_utilisation(status, listings), options)


@COMMANDS.taking(message_options, _SINK_OPTION, _add_run_options)
def stream_rates(spark: SparkSession, options: Namespace) -> None:
    """Append each reading with its utilisation rate, computed from the station list published with it."""
    source = create_message_source(spark, options)
    status = source.stream(STATUS_FEED)
    info = source.stream(INFO_FEED)
    station_rates.start_station_rates(
        status, info, options.output, _build_run_config(options)
    ).awaitTermination()


@COMMANDS.taking(message_options, _SINK_OPTION, _add_run_options)
def stream_deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Append status messages, dropping duplicates caused by retries."""
    status = create_message_source(spark, options).stream(STATUS_FEED)
    messages.start_message_deduplication(
        status, options.output, _build_run_config(options)
    ).awaitTermination()


@COMMANDS.taking(message_options, _LIVE_TABLE_OPTION, _add_run_options)
def stream_stations(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of each station's latest bike count, dock count and utilisation rate."""
    source = create_message_source(spark, options)
    status = source.stream(STATUS_FEED)
    listings = distinct_listings(source.read(INFO_FEED))
    live_tables.start_station_state(
        status, listings, options.table, _build_run_config(options)
    ).awaitTermination()


@COMMANDS.taking(DAILY_HISTORY_OPTION, _LIVE_TABLE_OPTION, _add_run_options)
def stream_correlation(spark: SparkSession, options: Namespace) -> None:
    """Update a table of per-city weather correlations as history files arrive."""
    history = stream_daily_history(spark, options.history)
    live_tables.start_history_correlation(
        history, options.table, _build_run_config(options)
    ).awaitTermination()


@COMMANDS.taking(
    MODEL_OPTION,
    required_arg("--requests", "folder in which requests land"),
    _SINK_OPTION,
    _add_run_options,
)
def stream_answers(spark: SparkSession, options: Namespace) -> None:
    """Score requests as they arrive, appending either the prediction or the field that failed validation."""
    requests = stream_with_schema(spark, options.requests, "prediction_requests")
    model = UtilisationModel.load(spark, options.model)
    predictions.start_predictions(
        model, requests, options.output, _build_run_config(options)
    ).awaitTermination()


@COMMANDS.taking(MODEL_OPTION, message_options, _SINK_OPTION, _add_run_options)
def stream_forecast(spark: SparkSession, options: Namespace) -> None:
    """Append a next-hour prediction for each weather observation."""
    weather = create_message_source(spark, options).stream(WEATHER_FEED)
    _run_append_stream(
        predictions.predict_from_weather(
            UtilisationModel.load(spark, options.model), weather
        ),
        options,
    )
