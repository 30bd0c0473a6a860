"""DuckDB reference SQL for the queries in :mod:`dockpulse.plans.history_analysis`."""

from dockpulse.plans.inputs_sql import FEED_CTES, HISTORY_CTES

WEATHER_UNPIVOT = (
    "(value FOR variable IN (temperature, wind_speed, precipitation, cloudiness))"
)
CAN_CORRELATE = "count(*) >= 3 AND max(value) > min(value) AND max(label) > min(label)"

_VARIABLES = "['temperature', 'wind_speed', 'precipitation', 'average_docking_station_utilisation']"

_PROFILED_CTES = f"""
{HISTORY_CTES},
profiled AS (
    SELECT row_id, variable, value FROM cleaned
    UNPIVOT (value FOR variable IN (temperature, wind_speed, precipitation, average_docking_station_utilisation))),
extents AS (
    SELECT variable, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, stddev_samp(value) AS deviation
    FROM profiled GROUP BY ALL)"""

HISTORY_QUALITY = f"""
WITH {HISTORY_CTES},
marked AS (
    SELECT *, count(*) OVER same_time > 1 AS repeated, count(DISTINCT label) OVER same_time > 1 AS conflicting
    FROM history WINDOW same_time AS (PARTITION BY city_name, timestamp))
SELECT city_name, count(*) AS row_count, count(*) - count(timestamp) AS unreadable_times,
       count(*) - count(temperature) AS missing_temperature, count(*) - count(wind_speed) AS missing_wind_speed,
       count(*) - count(precipitation) AS missing_precipitation, count(*) - count(cloudiness) AS missing_cloudiness,
       count(*) - count(label) AS missing_label, count(DISTINCT timestamp) AS distinct_times,
       count(DISTINCT timestamp) FILTER (repeated) AS repeated_times,
       count(DISTINCT timestamp) FILTER (conflicting) AS conflicting_times
FROM marked GROUP BY ALL"""

HISTORY_GAPS = f"""
WITH {HISTORY_CTES},
covered AS (SELECT DISTINCT city_name, date_trunc('hour', timestamp) AS timestamp FROM placed)
SELECT city_name, lag(timestamp) OVER (PARTITION BY city_name ORDER BY timestamp) + INTERVAL 1 HOUR AS first_missing,
       timestamp - INTERVAL 1 HOUR AS last_missing, date_diff('hour', first_missing, timestamp) AS missing_hours
FROM covered QUALIFY missing_hours > 0"""

FEATURE_HISTOGRAMS = f"""
WITH {_PROFILED_CTES},
sized AS (
    SELECT *, CASE WHEN span = 0 THEN 1 ELSE
        CAST(ceil(span / least(span / (log2(n) + 1), 2 * nullif(iqr, 0) / pow(n, 1 / 3))) AS INTEGER) END AS bins
    FROM extents),
binned AS (
    SELECT variable, if(span = 0, 0, least(floor(bins * (value - low) / span), bins - 1)) AS bin, count(*) AS frequency
    FROM profiled JOIN sized USING (variable) GROUP BY ALL)
SELECT variable, CAST(bin AS INTEGER) AS bin, low + bin * span / bins AS bin_start,
       low + (bin + 1) * span / bins AS bin_end, coalesce(frequency, 0) AS frequency
FROM (SELECT *, unnest(range(bins)) AS bin FROM sized) LEFT JOIN binned USING (variable, bin)"""

FEATURE_DENSITY = f"""
WITH {_PROFILED_CTES},
grid AS (
    SELECT variable, CAST(point AS INTEGER) AS point, low + point * span / 199 AS x, deviation * pow(n, -0.2) AS h
    FROM (SELECT *, unnest(range(200)) AS point FROM extents WHERE span > 0)),
curves AS (
    SELECT variable, point, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN profiled USING (variable) GROUP BY ALL)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves"""

CORRELATION_MATRIX = f"""
WITH {HISTORY_CTES},
cells AS (
    SELECT row_id, variable, value FROM cleaned
    UNPIVOT INCLUDE NULLS
        (value FOR variable IN (temperature, wind_speed, precipitation, average_docking_station_utilisation))),
paired AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (row_id))
SELECT variable_a, variable_b, count(x) AS pairs,
       CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS correlation
FROM unnest({_VARIABLES}) a(variable_a) JOIN unnest({_VARIABLES}) b(variable_b) ON true
LEFT JOIN paired USING (variable_a, variable_b) GROUP BY ALL"""

CITY_WEATHER_CORRELATION = f"""
WITH {HISTORY_CTES}
SELECT city_name, variable, count(*) AS pairs, CASE WHEN {CAN_CORRELATE} THEN corr(label, value) END AS correlation,
       CASE WHEN {CAN_CORRELATE} THEN regr_slope(label, value) END AS slope,
       CASE WHEN {CAN_CORRELATE} THEN regr_intercept(label, value) END AS intercept
FROM labelled UNPIVOT {WEATHER_UNPIVOT} WHERE city_name IS NOT NULL GROUP BY ALL"""

UTILISATION_PROFILE = f"""
WITH {HISTORY_CTES}
SELECT city_name, dimension, slot, count(*) AS row_count, avg(label) AS mean_utilisation
FROM labelled UNPIVOT (slot FOR dimension IN (hour_of_day, day_of_week, is_weekend)) GROUP BY ALL"""

DAILY_UTILISATION_TREND = f"""
WITH {HISTORY_CTES},
levels AS (
    SELECT city_name, CAST(timestamp AS DATE) AS day, hour_of_day, avg(label) AS level
    FROM labelled WHERE city_name IS NOT NULL GROUP BY ALL),
daily AS (
    SELECT city_name, day, count(*) AS hours, avg(level) AS mean_utilisation, min(level) AS lowest,
           max(level) AS highest, first(hour_of_day ORDER BY level DESC, hour_of_day) AS peak_hour
    FROM levels GROUP BY ALL)
SELECT *, avg(mean_utilisation) OVER (
              PARTITION BY city_name ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
          AS seven_day_mean
FROM daily"""

UTILISATION_BY_WEATHER = f"""
WITH {HISTORY_CTES},
widths(variable, width) AS (VALUES ('temperature', 5), ('wind_speed', 2), ('precipitation', 1), ('cloudiness', 25))
SELECT variable, floor(value / width) * width AS band_start, count(*) AS row_count, avg(label) AS mean_utilisation,
       stddev_samp(label) AS std_dev_utilisation
FROM (FROM labelled UNPIVOT INCLUDE NULLS {WEATHER_UNPIVOT}) JOIN widths USING (variable) GROUP BY ALL"""

WEATHER_DRIFT = f"""
WITH {FEED_CTES}, {HISTORY_CTES},
pooled AS (
    SELECT *, false AS is_live FROM labelled
    UNION ALL BY NAME SELECT *, true AS is_live FROM observations WHERE city_name IS NOT NULL),
bands AS (
    SELECT variable, floor(value / width) AS band, count(*) FILTER (NOT is_live) AS learnt,
           count(*) FILTER (is_live) AS live
    FROM pooled UNPIVOT INCLUDE NULLS {WEATHER_UNPIVOT}
    JOIN (VALUES ('temperature', 5), ('wind_speed', 2), ('precipitation', 1), ('cloudiness', 25)) w(variable, width)
    USING (variable) GROUP BY ALL),
totals AS (
    SELECT variable, CAST(sum(learnt) AS BIGINT) AS history_rows, CAST(sum(live) AS BIGINT) AS observations
    FROM bands GROUP BY ALL)
SELECT totals.*, sum(abs(live / nullif(observations, 0) - learnt / nullif(history_rows, 0))) / 2 AS shift,
       sum(if(learnt = 0, live, 0) / nullif(observations, 0)) AS unseen_share
FROM bands JOIN totals USING (variable) GROUP BY ALL"""
