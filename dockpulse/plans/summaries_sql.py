"""DuckDB SQL equivalents of the queries in :mod:`dockpulse.plans.summaries`."""

from dockpulse.columns import HISTORY_COLUMNS
from dockpulse.plans.ingestion_sql import RESPONSE_CTES, SNAPSHOT_CTES
from dockpulse.plans.inputs_sql import DECODED_CTES, FEED_CTES
from dockpulse.plans.stations_sql import STATION_UTILISATION_AS_OF

_HISTORY_COLUMNS = ", ".join(HISTORY_COLUMNS)


def city_hourly_stats_sql(rates_table: str) -> str:
    """Build the SQL for hourly statistics per city from a table of readings with utilisation rates."""
    return f"""
SELECT city_name, date_trunc('hour', status_timestamp) AS timestamp, count(*) AS readings,
       count(utilization_rate) AS rated_readings, count(DISTINCT station_id) AS stations,
       avg(utilization_rate) AS average_docking_station_utilisation,
       max(utilization_rate) AS max_docking_station_utilisation,
       min(utilization_rate) AS min_docking_station_utilisation,
       stddev_samp(utilization_rate) AS std_dev_docking_station_utilisation
FROM {rates_table} GROUP BY ALL"""


def summary(rates_table: str = "rated", weather: str = "observations") -> str:
    """Build the SQL that joins hourly utilisation statistics to weather observations to produce history rows."""
    return f"""
SELECT {_HISTORY_COLUMNS}
FROM ({city_hourly_stats_sql(rates_table)})
JOIN (SELECT *, date_trunc('hour', weather_timestamp) AS timestamp FROM {weather}) USING (city_name, timestamp)"""


# Requires a messages table with the columns feed, message_id, city_name, sent_at and doc.
_MESSAGES_BY_FEED_CTES = f"""
info_messages AS (FROM messages WHERE feed = 'station_information'),
status_messages AS (FROM messages WHERE feed = 'station_status'),
weather_messages AS (FROM messages WHERE feed = 'weather'),
{DECODED_CTES}"""

HOURLY_SUMMARY = f"WITH {FEED_CTES} {summary()}"

HOURLY_SUMMARY_AS_OF = (
    f"WITH {FEED_CTES}, in_force AS ({STATION_UTILISATION_AS_OF}) {summary('in_force')}"
)

HOURLY_SUMMARY_ALL_SNAPSHOTS = f"""
WITH {FEED_CTES},
pairs AS (
    SELECT readings.*, num_bikes_available / nullif(capacity, 0) * 100 AS utilization_rate
    FROM readings JOIN listings USING (city_name, station_id))
{summary("pairs")}"""

HOURLY_SUMMARY_LATEST_WEATHER = f"""
WITH {FEED_CTES},
last_of_hour AS (
    FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY city_name, date_trunc('hour', weather_timestamp)
        ORDER BY weather_timestamp DESC, message_id DESC) = 1)
{summary(weather="last_of_hour")}"""

HOURLY_SUMMARY_CARRIED_WEATHER = f"""
WITH {FEED_CTES},
weather AS (SELECT * RENAME (city_name AS weather_city) FROM observations)
SELECT {_HISTORY_COLUMNS}, weather_timestamp
FROM ({city_hourly_stats_sql("rated")})
LEFT JOIN weather ON city_name = weather_city AND weather_timestamp < timestamp + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY city_name, timestamp ORDER BY weather_timestamp DESC, message_id DESC) = 1"""

RESPONSES_TO_HISTORY = f"""
WITH {RESPONSE_CTES},
messages AS (
    SELECT feed, response_id AS message_id, city_name, fetched_at AS sent_at, doc FROM responses WHERE reason IS NULL),
{_MESSAGES_BY_FEED_CTES}
{summary()}"""

ARCHIVE_HOURLY_SUMMARY = f"""
WITH {SNAPSHOT_CTES},
messages AS (
    SELECT feed, file_path AS message_id, city_name, event_time AS sent_at, doc
    FROM snapshots WHERE event_time IS NOT NULL),
{_MESSAGES_BY_FEED_CTES}
{summary()}"""

HOURLY_UTILISATION = f"WITH {FEED_CTES} {city_hourly_stats_sql('rated')}"

CITY_CURRENT_UTILISATION = f"""
WITH {FEED_CTES}
SELECT city_name, count(*) AS stations, CAST(sum(num_bikes_available) AS BIGINT) AS bikes,
       CAST(sum(capacity) AS BIGINT) AS capacity, sum(num_bikes_available) / sum(capacity) * 100 AS utilization_rate,
       count(*) FILTER (num_bikes_available = 0) AS empty_stations,
       count(*) FILTER (num_docks_available = 0) AS full_stations, max(status_timestamp) AS as_of
FROM latest_readings JOIN latest_listings USING (city_name, station_id)
WHERE num_bikes_available IS NOT NULL AND capacity > 0 GROUP BY ALL"""

# The sorted utilisation rates whose quantiles approx_rate_quantiles estimates.
SORTED_DAILY_RATES = f"""
WITH {FEED_CTES}
SELECT city_name, CAST(status_timestamp AS DATE) AS day, list_sort(list(utilization_rate)) AS rates
FROM rated WHERE utilization_rate IS NOT NULL GROUP BY ALL"""
