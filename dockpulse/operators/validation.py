"""Validate API responses and archived files, route them to feed topics and report rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.feeds import (
    INFO_FEED,
    REJECTED_TOPIC,
    STATUS_FEED,
    UNKNOWN_FEED,
    WEATHER_FEED,
    Feed,
    lookup_feed_value,
)
from dockpulse.functions.documents import is_well_formed
from dockpulse.functions.rules import (
    validate_document,
    validate_stations,
    check_weather,
)
from dockpulse.functions.times import MINUTE, seconds_between, utc_date
from dockpulse.operators.reuse import materialise, with_column_evaluated_once
from dockpulse.operators.sequences import find_runs, with_ordinal_and_next_time

REQUEST_FAILED = "request_failed"
MALFORMED_JSON = "malformed_json"
UNKNOWN_FEED_REASON = "unknown_feed"
INVALID_DOCUMENT = "invalid_document"

_TOO_MANY_REQUESTS = 429
_MAX_EPOCH_SECONDS = 10**10


def _feed_from_url() -> Column:
    feed_name = lookup_feed_value(
        lambda feed: F.col("request_url").contains(feed.name), lambda feed: feed.name
    )
    return feed_name.otherwise(UNKNOWN_FEED)


def _matches_feed(feed: Feed) -> Column:
    return F.col("feed") == feed.name


def _request_failed() -> Column:
    return F.col("http_status").isNull() | F.col("http_status").between(400, 599)


def _check_feed_document(text: Column) -> Column:
    return lookup_feed_value(_matches_feed, lambda feed: validate_document(text, feed))


def _rejection_reason(text: Column, is_valid: Column) -> Column:
    """Return the rejection reason, or null for a valid document. Only the few invalid documents are parsed again."""
    return (
        F.when(is_valid, F.lit(None).cast("string"))
        .when(~is_well_formed(text), MALFORMED_JSON)
        .when(F.col("feed") == UNKNOWN_FEED, UNKNOWN_FEED_REASON)
        .otherwise(INVALID_DOCUMENT)
    )


def _validate(responses: DataFrame, feed: Feed, validation_result: Column) -> DataFrame:
    successful_responses = responses.filter(
        (_feed_from_url() == feed.name) & ~_request_failed()
    )
    # Deduplicate after validation to shuffle only the results, not the response bodies.
    results = with_column_evaluated_once(
        successful_responses, "verdict", validation_result
    ).select("response_id", "verdict.*")
    return results.drop("epoch_seconds").distinct()


def validate_weather(responses: DataFrame) -> DataFrame:
    """Return ``is_valid`` and the first ``failed_rule`` for each successful weather request."""
    return _validate(responses, WEATHER_FEED, check_weather(F.col("body")))


def validate_station_info(responses: DataFrame) -> DataFrame:
    """Return ``is_valid`` and the invalid station count for each successful station information request."""
    return _validate(responses, INFO_FEED, validate_stations(F.col("body"), INFO_FEED))


def validate_station_status(responses: DataFrame) -> DataFrame:
    """Return ``is_valid`` and the invalid station count for each successful station status request."""
    return _validate(
        responses, STATUS_FEED, validate_stations(F.col("body"), STATUS_FEED)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``feed`` and rejection ``reason`` (null if accepted)."""
    body = F.col("body")
    reason = F.when(_request_failed(), REQUEST_FAILED).otherwise(
        _rejection_reason(body, _check_feed_document(body).is_valid)
    )
    return with_column_evaluated_once(
        responses.withColumn("feed", _feed_from_url()), "reason", reason
    )


def route_responses(responses: DataFrame) -> DataFrame:
    """Convert each response in a batch or stream to a keyed message for its feed's topic.

    Rejected responses are routed to the ``rejected`` dead-letter topic with their ``reason``.
    """
    topic = lookup_feed_value(_matches_feed, lambda feed: feed.topic)
    return classify_responses(responses).select(
        F.col("response_id").alias("message_id"),
        "collector_id",
        "city_name",
        lookup_feed_value(_matches_feed, lambda feed: feed.key)
        .cast("binary")
        .alias("message_key"),
        F.col("body").cast("binary").alias("payload"),
        F.col("fetched_at").alias("sent_at"),
        "feed",
        "reason",
        F.when(F.col("reason").isNull(), topic)
        .otherwise(REJECTED_TOPIC)
        .alias("topic"),
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct rejected responses with their feed and rejection reason."""
    return (
        classify_responses(responses)
        .filter(F.col("reason").isNotNull())
        .select("response_id", "collector_id", "fetched_at", "feed", "reason", "body")
        .distinct()
    )


def collector_health(responses: DataFrame) -> DataFrame:
    """Aggregate the outcomes of deduplicated requests per collector, feed and UTC day."""
    reason = F.col("reason")
    return (
        classify_responses(responses)
        .select(
            "response_id", "collector_id", "feed", "fetched_at", "http_status", "reason"
        )
        .distinct()
        .groupBy("collector_id", "feed", utc_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(reason == REQUEST_FAILED).alias("failed"),
            F.count_if(F.col("http_status") == _TOO_MANY_REQUESTS).alias(
                "rate_limited"
            ),
            F.count_if(reason == MALFORMED_JSON).alias("malformed"),
            F.count_if(reason.isin(UNKNOWN_FEED_REASON, INVALID_DOCUMENT)).alias(
                "invalid"
            ),
            F.count_if(reason.isNull()).alias("accepted"),
            F.max(F.when(reason.isNull(), F.col("fetched_at"))).alias(
                "last_accepted_at"
            ),
        )
    )


def retry_outcomes(responses: DataFrame, max_gap_seconds: int = MINUTE) -> DataFrame:
    """Return each run of consecutive failed attempts per collector and feed, with its recovery time, if any.

    A request is a retry if it follows the previous one within ``max_gap_seconds``. The poll recovers only if the
    retry's response is accepted, because collectors stop retrying after an invalid document. A null
    ``recovered_at`` means the poll was lost. Requests with the same timestamp count as one attempt, which takes
    their best outcome.
    """
    source_keys = ["collector_id", "feed"]
    attempts = materialise(
        classify_responses(responses)
        .groupBy(*source_keys, "fetched_at")
        .agg(
            F.bool_and(_request_failed()).alias("failed"),
            F.bool_or(F.isnull("reason")).alias("accepted"),
        )
    )
    runs = materialise(
        find_runs(attempts, source_keys, "fetched_at", "failed", max_gap_seconds)
    )
    next_attempts = attempts.select(
        *source_keys, F.col("fetched_at").alias("next_time"), "accepted"
    )
    is_recovered = F.col("accepted") & (
        seconds_between("last_time", "next_time") <= max_gap_seconds
    )
    return (
        with_ordinal_and_next_time(runs, source_keys, "first_time")
        .filter("failed")
        .join(next_attempts, [*source_keys, "next_time"], "left")
        .select(
            *source_keys,
            F.col("first_time").alias("first_failed_at"),
            F.col("last_time").alias("last_failed_at"),
            F.col("length").alias("failed_attempts"),
            F.when(is_recovered, F.col("next_time")).alias("recovered_at"),
        )
    )


def route_snapshots(files: DataFrame) -> DataFrame:
    """Convert each archived file to a message, routed by filename suffix, or to ``rejected`` if invalid.

    ``event_time`` comes from the document's own timestamp, and is null if that is missing or out of range.
    """
    text = F.col("file_text")
    validation_result = F.col("verdict")
    feed_name = lookup_feed_value(
        lambda feed: F.col("file_path").endswith(feed.file_ending),
        lambda feed: feed.name,
    )
    topic = lookup_feed_value(_matches_feed, lambda feed: feed.topic)
    epoch_in_range = validation_result.epoch_seconds.between(0, _MAX_EPOCH_SECONDS)
    return with_column_evaluated_once(
        files.withColumn("feed", feed_name.otherwise(UNKNOWN_FEED)),
        "verdict",
        _check_feed_document(text),
    ).select(
        "file_path",
        "city_name",
        F.when(validation_result.is_valid, topic)
        .otherwise(REJECTED_TOPIC)
        .alias("topic"),
        F.when(
            epoch_in_range,
            F.timestamp_seconds(F.floor(validation_result.epoch_seconds)),
        ).alias("event_time"),
        text.alias("payload"),
        _rejection_reason(text, validation_result.is_valid).alias("reason"),
    )
