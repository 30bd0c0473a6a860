"""DuckDB reference SQL for the final sink contents of the queries in :mod:`dockpulse.plans.streams`."""

from dockpulse.plans.history_analysis_sql import CAN_CORRELATE, WEATHER_UNPIVOT
from dockpulse.plans.ingestion_sql import RESPONSE_CTES
from dockpulse.plans.inputs_sql import DAILY_ROWS_CTES, FEED_CTES, to_utc
from dockpulse.plans.monitoring_sql import LATE_MESSAGES
from dockpulse.plans.summaries_sql import summary

_STATION_JOIN_CTES = f"""
{FEED_CTES},
pairs AS (
    SELECT r.message_id, r.position, l.message_id AS info_message_id, l.position AS info_position, r.city_name,
           r.station_id, status_timestamp, capacity, num_bikes_available / nullif(capacity, 0) * 100 AS utilization_rate
    FROM readings r JOIN listings l USING (city_name, station_id)
    WHERE sent_at <= status_timestamp AND sent_at > status_timestamp - INTERVAL 5 MINUTES)"""

STREAM_HOURLY_SUMMARY = f"""
WITH {FEED_CTES} {summary()}
WHERE timestamp + INTERVAL 70 MINUTES <= (SELECT max(status_timestamp) FROM readings)
  AND timestamp + INTERVAL 70 MINUTES <= (SELECT max(weather_timestamp) FROM observations)"""

STREAM_LIVE_HOURLY_SUMMARY = f"""
WITH {_STATION_JOIN_CTES} {summary("pairs")}
WHERE timestamp + INTERVAL 75 MINUTES <= (SELECT max(status_timestamp) FROM readings)
  AND timestamp + INTERVAL 75 MINUTES <= (SELECT max(sent_at) FROM listings)
  AND timestamp + INTERVAL 75 MINUTES <= (SELECT max(weather_timestamp) FROM observations)"""

STREAM_STATION_JOIN = f"WITH {_STATION_JOIN_CTES} SELECT * FROM pairs"

STREAM_STATION_STATE = f"""
WITH {FEED_CTES}
SELECT city_name, station_id, status_timestamp, num_bikes_available, num_docks_available, capacity,
       num_bikes_available / nullif(capacity, 0) * 100 AS utilization_rate
FROM latest_readings LEFT JOIN latest_listings USING (city_name, station_id)"""

STREAM_DROP_RESENT_MESSAGES = f"""
SELECT DISTINCT collector_id, city_name, {to_utc("sent_at")} AS sent_at, decode(payload) AS payload
FROM station_status_feed"""

STREAM_PUBLISH_FEEDS = f"""
WITH {RESPONSE_CTES}
SELECT if(reason IS NULL, message_key || '_topic', 'rejected') AS destination, city_name, count(*) AS messages,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM responses GROUP BY ALL"""

STREAM_HISTORY_CORRELATION = f"""
WITH {DAILY_ROWS_CTES},
usable AS (
    SELECT *, average_docking_station_utilisation AS label FROM daily_rows
    WHERE timestamp IS NOT NULL AND city_name IS NOT NULL AND label IS NOT NULL)
SELECT city_name, variable, count(*) AS pairs, max(timestamp) AS last_hour,
       CASE WHEN {CAN_CORRELATE} THEN corr(label, value) END AS correlation
FROM usable UNPIVOT {WEATHER_UNPIVOT} GROUP BY ALL"""

# stream_hourly_utilisation matches the batch statistics up to this hour, except for the city-hours
# in HOURS_WITH_LATE_STATUS.
LAST_CLOSED_STATUS_HOUR = f"""
WITH {FEED_CTES} SELECT date_trunc('hour', max(status_timestamp) - INTERVAL 70 MINUTES) FROM readings"""

HOURS_WITH_LATE_STATUS = f"""
SELECT DISTINCT city_name, date_trunc('hour', late.sent_at) AS timestamp
FROM ({LATE_MESSAGES}) late JOIN station_status_feed USING (message_id)
WHERE feed = 'station_status' AND hour_closed"""
