"""DuckDB reference SQL for the queries in :mod:`dockpulse.plans.monitoring`."""

from dockpulse.plans.inputs_sql import FEED_CTES, integer_at

_ARRIVAL_CTES = f"""
{FEED_CTES},
arrivals AS (
    SELECT 'station_info' AS feed, 300 AS expected, message_id, collector_id, sent_at FROM info_messages
    UNION ALL SELECT 'station_status', 300, message_id, collector_id, sent_at FROM status_messages
    UNION ALL SELECT 'weather', 3600, message_id, collector_id, sent_at FROM weather_messages)"""

FEED_GAPS = f"""
WITH {_ARRIVAL_CTES}
SELECT feed, collector_id, lag(sent_at) OVER (PARTITION BY feed, collector_id ORDER BY sent_at) AS gap_start,
       sent_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM arrivals QUALIFY gap_seconds > 1.5 * expected"""

LATE_MESSAGES = f"""
WITH {_ARRIVAL_CTES}
SELECT feed, message_id, collector_id, sent_at,
       max(sent_at) OVER (
           PARTITION BY feed ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       (epoch_us(newest_before) - epoch_us(sent_at)) / 1e6 AS seconds_behind,
       date_trunc('hour', sent_at) + INTERVAL 70 MINUTES <= newest_before AS hour_closed
FROM arrivals QUALIFY seconds_behind > 600"""

FROZEN_FEEDS = f"""
WITH {FEED_CTES}
SELECT collector_id, {integer_at("doc", "$.last_updated", "BIGINT")} AS last_updated,
       count(DISTINCT sent_at) AS polls, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM status_messages WHERE last_updated IS NOT NULL GROUP BY ALL HAVING polls > 1"""

STATION_FIELD_CENSUS = f"""
WITH {FEED_CTES},
elements AS (
    SELECT 'station_info' AS feed, collector_id, sent_at, station FROM info_elements
    UNION ALL SELECT 'station_status', collector_id, sent_at, station FROM status_elements),
fields AS (
    SELECT *, unnest(json_keys(station)) AS field, unnest(json_type(station, '$.*')) AS kind
    FROM elements WHERE json_type(station) = 'OBJECT')
SELECT feed, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN kind = 'DOUBLE' THEN 'decimal' ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(DISTINCT collector_id) AS collectors,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM fields GROUP BY ALL"""

WEATHER_COVERAGE = f"""
WITH {FEED_CTES},
polls AS (SELECT city_name, date_trunc('hour', sent_at) AS timestamp, count(*) AS n FROM status_messages GROUP BY ALL),
reports AS (
    SELECT city_name, date_trunc('hour', weather_timestamp) AS timestamp, count(*) AS n
    FROM observations WHERE city_name IS NOT NULL GROUP BY ALL)
SELECT city_name, timestamp, coalesce(polls.n, 0) AS status_messages, coalesce(reports.n, 0) AS observations,
       CASE WHEN polls.n IS NULL THEN 'no_status' WHEN reports.n IS NULL THEN 'no_weather'
            WHEN reports.n = 1 THEN 'matched' ELSE 'repeated' END AS outcome
FROM polls FULL JOIN reports USING (city_name, timestamp)"""
