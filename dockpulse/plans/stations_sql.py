"""DuckDB reference SQL for the queries in :mod:`dockpulse.plans.stations`."""

from dockpulse.plans.inputs_sql import FEED_CTES


def _is_latest_arrival(time_column: str) -> str:
    return f"row_number() OVER (PARTITION BY city_name, station_id, {time_column} ORDER BY message_id DESC, position DESC) = 1"


UPSERT_STATION_CATALOG = f"""
WITH {FEED_CTES},
spans AS (
    SELECT city_name, station_id, min(sent_at) AS first_listed_at, max(sent_at) AS last_listed_at
    FROM listings GROUP BY ALL)
SELECT city_name, station_id, name, lat, lon, capacity, first_listed_at, last_listed_at
FROM latest_listings JOIN spans USING (city_name, station_id)"""

STATION_CAPACITY_HISTORY = f"""
WITH {FEED_CTES},
polls AS (FROM listings WHERE station_id IS NOT NULL QUALIFY {_is_latest_arrival("sent_at")}),
changes AS (
    SELECT *, row_number() OVER station = 1 OR capacity IS DISTINCT FROM lag(capacity) OVER station AS changed
    FROM polls WINDOW station AS (PARTITION BY city_name, station_id ORDER BY sent_at)),
versions AS (
    SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY city_name, station_id ORDER BY sent_at) AS INTEGER)
              AS version
    FROM changes)
SELECT city_name, station_id, version, capacity, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY city_name, station_id ORDER BY version) AS valid_to, count(*) AS polls
FROM versions GROUP BY city_name, station_id, version, capacity"""

STATION_UTILISATION = f"""
WITH {FEED_CTES}
SELECT message_id, position, city_name, station_id, status_timestamp, num_bikes_available, capacity, utilization_rate
FROM rated"""

STATION_UTILISATION_AS_OF = f"""
WITH {FEED_CTES},
polls AS (FROM listings WHERE station_id IS NOT NULL QUALIFY {_is_latest_arrival("sent_at")})
SELECT r.message_id, r.position, r.city_name, r.station_id, status_timestamp, num_bikes_available, capacity,
       num_bikes_available / nullif(capacity, 0) * 100 AS utilization_rate, sent_at AS listed_at
FROM readings r ASOF JOIN polls p
    ON r.city_name = p.city_name AND r.station_id = p.station_id AND r.status_timestamp >= p.sent_at"""

STATION_HOURLY_UTILISATION = f"""
WITH {FEED_CTES}
SELECT city_name, station_id, date_trunc('hour', status_timestamp) AS timestamp, count(*) AS readings,
       avg(utilization_rate) AS average_rate, max(utilization_rate) AS max_rate, min(utilization_rate) AS min_rate,
       stddev_samp(utilization_rate) AS std_dev_rate
FROM rated GROUP BY ALL"""

STATION_RATE_AUDIT = f"""
WITH {FEED_CTES},
counted AS (
    SELECT city_name, station_id, capacity, l.message_id IS NOT NULL AS listed, count(r.message_id) AS readings,
           count(r.message_id) FILTER (num_bikes_available IS NULL) AS null_bikes,
           count(*) FILTER (num_bikes_available < 0 OR num_bikes_available > capacity) AS out_of_range
    FROM readings r FULL JOIN latest_listings l USING (city_name, station_id)
    WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (listed),
       CASE WHEN NOT listed THEN 'unlisted' WHEN readings = 0 THEN 'silent'
            WHEN coalesce(capacity, 0) = 0 THEN 'no_capacity' WHEN out_of_range > 0 THEN 'out_of_range'
            ELSE 'ok' END AS finding
FROM counted"""

STATION_WEATHER_CORRELATION = f"""
WITH {FEED_CTES},
rates AS (
    SELECT city_name, station_id, date_trunc('hour', status_timestamp) AS timestamp, avg(utilization_rate) AS rate
    FROM rated GROUP BY ALL HAVING rate IS NOT NULL),
means AS (
    SELECT city_name, date_trunc('hour', weather_timestamp) AS timestamp, avg(temperature) AS temperature,
           avg(wind_speed) AS wind_speed, avg(coalesce(precipitation, 0)) AS precipitation,
           avg(cloudiness) AS cloudiness
    FROM observations GROUP BY ALL),
weather AS (FROM means UNPIVOT (value FOR variable IN (temperature, wind_speed, precipitation, cloudiness)))
SELECT city_name, station_id, variable, count(*) AS hours,
       CASE WHEN count(*) >= 3 AND stddev_samp(rate) >= 1e-9 AND stddev_samp(value) >= 1e-9
            THEN corr(rate, value) END AS correlation
FROM rates JOIN weather USING (city_name, timestamp) GROUP BY ALL"""

EMPTY_AND_FULL_SPELLS = f"""
WITH {FEED_CTES},
states AS (
    SELECT *, CASE WHEN num_bikes_available = 0 THEN 'empty' WHEN num_docks_available = 0 THEN 'full' END AS state
    FROM readings WHERE station_id IS NOT NULL QUALIFY {_is_latest_arrival("status_timestamp")}),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER station
              OR status_timestamp > lag(status_timestamp) OVER station + INTERVAL 15 MINUTES AS changed
    FROM states WINDOW station AS (PARTITION BY city_name, station_id ORDER BY status_timestamp)),
spells AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY city_name, station_id ORDER BY status_timestamp) AS spell
    FROM changes)
SELECT city_name, station_id, min(status_timestamp) AS started_at, max(status_timestamp) AS last_seen_at, state,
       count(*) AS readings
FROM spells WHERE state IS NOT NULL GROUP BY city_name, station_id, spell, state"""

STATION_TURNOVER = f"""
WITH {FEED_CTES},
counts AS (
    FROM readings WHERE station_id IS NOT NULL AND num_bikes_available >= 0
    QUALIFY {_is_latest_arrival("status_timestamp")}),
changes AS (
    SELECT *, num_bikes_available - lag(num_bikes_available, 1, num_bikes_available) OVER station AS change
    FROM counts WINDOW station AS (PARTITION BY city_name, station_id ORDER BY status_timestamp)),
daily AS (
    SELECT city_name, station_id, CAST(status_timestamp AS DATE) AS day,
           CAST(sum(greatest(-change, 0)) AS BIGINT) AS bikes_taken,
           CAST(sum(greatest(change, 0)) AS BIGINT) AS bikes_returned
    FROM changes GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY city_name, day ORDER BY bikes_taken + bikes_returned DESC) AS INTEGER)
          AS city_rank
FROM daily"""

# The exact counts that approx_active_stations estimates.
EXACT_ACTIVE_STATIONS = f"""
WITH {FEED_CTES},
periods AS (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
           unnest([date_trunc('hour', status_timestamp), date_trunc('day', status_timestamp), NULL]) AS period_start
    FROM readings WHERE station_id IS NOT NULL)
SELECT grain, period_start, count(*) AS readings, count(DISTINCT (city_name, station_id)) AS stations,
       count(DISTINCT (city_name, station_id)) FILTER (num_bikes_available = 0) AS empty_stations
FROM periods GROUP BY ALL"""
