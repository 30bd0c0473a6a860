"""Queries that replay stored tables through a streaming job and return the final contents of its sink."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.feeds import INFO_FEED, STATUS_FEED, WEATHER_FEED
from dockpulse.operators.decoding import payload_text
from dockpulse.plans import inputs
from dockpulse.sources.history_csv import stream_daily_history
from dockpulse.sources.replay import (
    BY_ARRIVAL,
    BY_TIME,
    StoredFeeds,
    batch_count,
    stream_table,
)
from dockpulse.sources.tables import read_table
from dockpulse.sources.topics import FolderTopics
from dockpulse.storage import create_temp_dir, working_folder
from dockpulse.streaming import (
    live_tables,
    messages,
    predictions,
    station_rates,
    utilisation,
)
from dockpulse.streaming.sinks import RunConfig, append_to_table


@contextmanager
def _open_backlog_run(
    spark: SparkSession, data_dir: str, order: Sequence[str] = BY_TIME
) -> Iterator[tuple[StoredFeeds, RunConfig]]:
    """Yield the stored feeds and a run config that processes their full backlog once.

    The checkpoint and replay files are deleted on exit.
    """
    with working_folder(spark, "stream") as work_dir:
        yield StoredFeeds(spark, data_dir, order, f"{work_dir}/replay"), RunConfig(
            f"{work_dir}/checkpoint", once=True
        )


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _round_trip_through_table(rows: DataFrame, run: RunConfig) -> DataFrame:
    path = create_temp_dir(rows.sparkSession, "sink")
    append_to_table(rows, path, run).awaitTermination()
    return _read_parquet(rows.sparkSession, path, rows.schema.toDDL())


def _run_summary_stream(
    spark: SparkSession, data_dir: str, live_stations: bool
) -> DataFrame:
    root = create_temp_dir(spark, "history")
    with _open_backlog_run(spark, data_dir) as (feeds, run):
        utilisation.start_history(feeds, root, run, live_stations).awaitTermination()
    return inputs.read_stored_summary(spark, root)


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the status and weather streams into daily CSV partitions and return the finalised hourly windows."""
    return _run_summary_stream(spark, data_dir, live_stations=False)


def stream_live_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming hourly summary with station listings also read as a stream."""
    return _run_summary_stream(spark, data_dir, live_stations=True)


def stream_station_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation with a stream-stream join of each reading to listings from the preceding five minutes."""
    path = create_temp_dir(spark, "rates")
    with _open_backlog_run(spark, data_dir) as (feeds, run):
        status = feeds.stream(STATUS_FEED)
        info = feeds.stream(INFO_FEED)
        station_rates.start_station_rates(status, info, path, run).awaitTermination()
    return _read_parquet(spark, path, station_rates.RATES_SCHEMA)


def stream_hourly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay status messages in arrival order and return each city's utilisation for finalised hourly windows."""
    with _open_backlog_run(spark, data_dir, BY_ARRIVAL) as (feeds, run):
        hourly_stats = utilisation.hourly_utilisation(
            feeds.stream(STATUS_FEED), inputs.listings(spark, data_dir)
        )
        return _round_trip_through_table(hourly_stats, run)


def stream_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest availability and utilisation after all status messages are processed."""
    root = create_temp_dir(spark, "station-state")
    listings = inputs.listings(spark, data_dir)
    with _open_backlog_run(spark, data_dir, BY_ARRIVAL) as (feeds, run):
        live_tables.start_station_state(
            feeds.stream(STATUS_FEED), listings, root, run
        ).awaitTermination()
    return (
        live_tables.station_state_table(spark, root)
        .read()
        .drop("message_id", "position")
    )


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the status stream, dropping messages resent by retries."""
    path = create_temp_dir(spark, "distinct")
    with _open_backlog_run(spark, data_dir) as (feeds, run):
        messages.start_message_deduplication(
            feeds.stream(STATUS_FEED), path, run
        ).awaitTermination()
    deduplicated = _read_parquet(
        spark,
        path,
        "collector_id bigint, city_name string, sent_at timestamp, payload binary",
    )
    return deduplicated.withColumn("payload", payload_text())


def stream_publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the streamed API responses and count the messages per destination topic and city."""
    topics = FolderTopics(spark, create_temp_dir(spark, "topics"))
    with _open_backlog_run(spark, data_dir) as (_, run):
        messages.start_publishing(
            stream_table(spark, data_dir, "api_responses"), topics, run
        ).awaitTermination()
    return (
        topics.read_all()
        .groupBy(F.col("topic").alias("destination"), "city_name")
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first_fetched_at"),
            F.max("sent_at").alias("last_fetched_at"),
        )
    )


def stream_history_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each city's weather correlations as daily files arrive, and return the final table."""
    file_count = read_table(spark, data_dir, "daily_files").count()
    files_per_batch = math.ceil(
        file_count / batch_count(spark, data_dir, "daily_files")
    )
    history = stream_daily_history(
        spark, inputs.restore_daily_folders(spark, data_dir), files_per_batch
    )
    root = create_temp_dir(spark, "correlation")
    with _open_backlog_run(spark, data_dir) as (_, run):
        live_tables.start_history_correlation(history, root, run).awaitTermination()
    return live_tables.correlation_table(spark, root).read()


def stream_predict_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request with a saved model, or report the field that failed validation."""
    requests = stream_table(spark, data_dir, "prediction_requests")
    path = create_temp_dir(spark, "answers")
    with _open_backlog_run(spark, data_dir) as (_, run):
        predictions.start_predictions(
            inputs.train_and_reload_model(spark, data_dir), requests, path, run
        ).awaitTermination()
    return _read_parquet(
        spark,
        path,
        "request_id bigint, requested_at timestamp, bad_field string, prediction double",
    )


def stream_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-hour utilisation for each streamed weather observation using a saved model."""
    weather = stream_table(spark, data_dir, WEATHER_FEED.table)
    with _open_backlog_run(spark, data_dir) as (_, run):
        return _round_trip_through_table(
            predictions.predict_from_weather(
                inputs.train_and_reload_model(spark, data_dir), weather
            ),
            run,
        )
