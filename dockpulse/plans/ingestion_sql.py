"""DuckDB reference SQL for the queries in :mod:`dockpulse.plans.ingestion`."""

from dockpulse.plans.inputs_sql import (
    FEED_CTES,
    document,
    elements_at,
    is_number,
    is_string,
    number_at,
    to_utc,
)

# Requires a preceding `fetched` CTE with `feed` and `doc` columns.
_VALIDATION_CTES = f"""
inspected AS (
    SELECT *,
        CASE WHEN doc IS NULL THEN 'json'
             WHEN NOT {is_number("doc", "$.main.temp")} THEN 'main.temp'
             WHEN NOT {is_number("doc", "$.main.humidity")} THEN 'main.humidity'
             WHEN coalesce(len({elements_at("doc", "$.weather")}), 0) = 0 THEN 'weather'
             WHEN false IN list_transform({elements_at("doc", "$.weather")}, lambda e:
                  {is_string("e", "$.description")}) THEN 'weather.description'
             WHEN NOT {is_number("doc", "$.wind.speed")} THEN 'wind.speed' END AS failed_rule,
        list_transform({elements_at("doc", "$.data.stations")}, lambda e:
            {is_string("e", "$.station_id")} AND
            CASE WHEN feed = 'station_information'
                 THEN {is_string("e", "$.name")} AND {is_number("e", "$.lat")} AND {is_number("e", "$.lon")}
                 ELSE {is_number("e", "$.num_bikes_available")} AND {is_number("e", "$.num_docks_available")} END
        ) AS good
    FROM fetched),
checked AS (
    SELECT *, replace(feed, 'information', 'info') AS message_key,
        CASE feed WHEN 'unknown' THEN false WHEN 'weather' THEN failed_rule IS NULL
             ELSE {is_number("doc", "$.last_updated")} AND coalesce(list_bool_and(good), false) END AS is_valid
    FROM inspected)"""

RESPONSE_CTES = f"""
fetched AS (
    SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at), {document("body")} AS doc,
           coalesce(http_status BETWEEN 400 AND 599, true) AS failed,
           CASE WHEN contains(request_url, 'weather') THEN 'weather'
                WHEN contains(request_url, 'station_information') THEN 'station_information'
                WHEN contains(request_url, 'station_status') THEN 'station_status' ELSE 'unknown' END AS feed
    FROM (SELECT DISTINCT * FROM api_responses)),
{_VALIDATION_CTES},
responses AS (
    SELECT *, CASE WHEN failed THEN 'request_failed' WHEN doc IS NULL THEN 'malformed_json'
                   WHEN feed = 'unknown' THEN 'unknown_feed' WHEN NOT is_valid THEN 'invalid_document' END AS reason
    FROM checked)"""

SNAPSHOT_CTES = f"""
fetched AS (
    SELECT *, {document("file_text")} AS doc,
           CASE WHEN ends_with(file_path, '_weather.json') THEN 'weather'
                WHEN ends_with(file_path, 'station_information.json') THEN 'station_information'
                WHEN ends_with(file_path, 'station_status.json') THEN 'station_status' ELSE 'unknown' END AS feed
    FROM snapshot_files),
{_VALIDATION_CTES},
snapshots AS (
    SELECT *, if(feed = 'weather', {number_at("doc", "$.dt")}, {number_at("doc", "$.last_updated")}) AS stamp,
           CASE WHEN stamp BETWEEN 0 AND 1e10
                THEN make_timestamp(CAST(floor(stamp) AS BIGINT) * 1000000) END AS event_time
    FROM checked WHERE is_valid)"""


def _station_validation_sql(feed: str) -> str:
    return f"""
WITH {RESPONSE_CTES}
SELECT response_id, is_valid, CAST(len(good) AS INTEGER) AS stations,
       CAST(len(list_filter(good, lambda is_good: NOT is_good)) AS INTEGER) AS bad_stations,
       list_position(good, false) - 1 AS first_bad_position
FROM responses WHERE feed = '{feed}' AND NOT failed"""


VALIDATE_WEATHER = f"""
WITH {RESPONSE_CTES}
SELECT response_id, is_valid, failed_rule FROM responses WHERE feed = 'weather' AND NOT failed"""

VALIDATE_STATION_INFO = _station_validation_sql("station_information")

VALIDATE_STATION_STATUS = _station_validation_sql("station_status")

PUBLISH_FEEDS = f"""
WITH {RESPONSE_CTES}
SELECT response_id, collector_id, city_name, message_key || '_topic' AS topic, message_key, body AS payload,
       fetched_at AS sent_at
FROM responses WHERE reason IS NULL"""

REJECTED_RESPONSES = f"""
WITH {RESPONSE_CTES}
SELECT response_id, collector_id, fetched_at, feed, reason, body FROM responses WHERE reason IS NOT NULL"""

COLLECTOR_HEALTH = f"""
WITH {RESPONSE_CTES}
SELECT collector_id, feed, CAST(fetched_at AS DATE) AS day, count(*) AS responses,
       count(*) FILTER (failed) AS failed,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (reason = 'malformed_json') AS malformed,
       count(*) FILTER (reason IN ('unknown_feed', 'invalid_document')) AS invalid,
       count(*) FILTER (reason IS NULL) AS accepted,
       max(fetched_at) FILTER (reason IS NULL) AS last_accepted_at
FROM responses GROUP BY ALL"""

RETRY_OUTCOMES = f"""
WITH {RESPONSE_CTES},
attempts AS (
    SELECT collector_id, feed, fetched_at, bool_and(failed) AS failed, bool_or(reason IS NULL) AS accepted
    FROM responses GROUP BY ALL),
linked AS (
    SELECT *, lag(failed) OVER source AND fetched_at <= lag(fetched_at) OVER source + INTERVAL 1 MINUTE AS is_retry
    FROM attempts WINDOW source AS (PARTITION BY collector_id, feed ORDER BY fetched_at)),
polls AS (
    SELECT *, count(*) FILTER (is_retry IS NOT TRUE) OVER (PARTITION BY collector_id, feed ORDER BY fetched_at) AS poll
    FROM linked)
SELECT collector_id, feed, min(fetched_at) AS first_failed_at, max(fetched_at) FILTER (failed) AS last_failed_at,
       count(*) FILTER (failed) AS failed_attempts, max(fetched_at) FILTER (accepted) AS recovered_at
FROM polls GROUP BY collector_id, feed, poll HAVING failed_attempts > 0"""

LOAD_SNAPSHOT_ARCHIVE = f"""
WITH {SNAPSHOT_CTES}
SELECT file_path, city_name, message_key || '_topic' AS topic, event_time, file_text AS payload FROM snapshots"""

FLATTEN_STATION_INFO = f"WITH {FEED_CTES} SELECT * FROM listings"

FLATTEN_STATION_STATUS = f"WITH {FEED_CTES} SELECT * FROM readings"

PARSE_WEATHER = f"WITH {FEED_CTES} SELECT * FROM observations"
