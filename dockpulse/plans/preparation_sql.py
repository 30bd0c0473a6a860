"""DuckDB reference SQL for the queries in :mod:`dockpulse.plans.preparation`."""

from dockpulse.columns import FEATURE_COLUMNS, WEATHER_COLUMNS
from dockpulse.plans.inputs_sql import HISTORY_CTES, decimal, parse_naive_timestamp


def _mean_sql(name: str) -> str:
    fallback = "0" if name == "precipitation" else "NULL"
    return f"""
SELECT '{name}' AS variable, count({name}) AS present_values, count(*) - count({name}) AS missing_values,
       coalesce(avg({name}), {fallback}) AS fill_value
FROM history"""


def _scaled_feature_sql(name: str) -> str:
    return f"if(max({name}) OVER () > min({name}) OVER (), {name} / stddev_samp({name}) OVER (), 0) AS {name}"


_HOURLY_CTES = f"""
{HISTORY_CTES},
hourly AS (SELECT row_id, city_name, date_trunc('hour', timestamp) AS timestamp, label FROM placed),
levels AS (SELECT city_name, timestamp, avg(label) AS level FROM hourly GROUP BY ALL)"""

WEATHER_MEANS = (
    f"WITH {HISTORY_CTES} {' UNION ALL '.join(map(_mean_sql, WEATHER_COLUMNS))}"
)

CLEAN_HISTORY = f"WITH {HISTORY_CTES} SELECT row_id, timestamp, city_name, {', '.join(FEATURE_COLUMNS)}, label FROM cleaned"

SCALED_FEATURES = f"WITH {HISTORY_CTES} SELECT row_id, {', '.join(map(_scaled_feature_sql, FEATURE_COLUMNS))} FROM cleaned"

SPLIT_TRAIN_VALIDATION = f"""
WITH {HISTORY_CTES}
SELECT row_id, label,
       if(CAST('0x' || md5('42|' || row_id)[:8] AS BIGINT) / pow(2, 32) < 0.8, 'train', 'validation') AS split
FROM labelled"""

NEXT_HOUR_LABEL = f"""
WITH {_HOURLY_CTES}
SELECT hourly.*, level AS next_label
FROM hourly LEFT JOIN levels
    ON levels.city_name = hourly.city_name AND levels.timestamp = hourly.timestamp + INTERVAL 1 HOUR"""

PERSISTENCE_METRICS = f"""
WITH {_HOURLY_CTES}
SELECT hourly.city_name, count(*) AS scored_rows, sqrt(avg(pow(level - label, 2))) AS rmse,
       avg(abs(level - label)) AS mae,
       if(max(label) > min(label), var_pop(label) * count(*), 0) AS total_sum_of_squares,
       1 - sum(pow(level - label, 2)) / nullif(total_sum_of_squares, 0) AS r2
FROM hourly JOIN levels ON levels.city_name = hourly.city_name AND levels.timestamp = hourly.timestamp - INTERVAL 1 HOUR
WHERE label IS NOT NULL AND level IS NOT NULL GROUP BY hourly.city_name"""

BASELINE_RUNNING_METRICS = f"""
WITH {HISTORY_CTES},
scored AS (
    SELECT row_id, timestamp, label, avg(label) OVER (PARTITION BY hour_of_day) AS prediction,
           abs(prediction - label) AS absolute_error, pow(prediction - label, 2) AS squared_error,
           if(max(label) OVER () > min(label) OVER (), var_pop(label) OVER () * count(*) OVER (), NULL) AS total
    FROM labelled)
SELECT row_id, row_number() OVER so_far AS position, label, prediction, absolute_error, squared_error,
       sqrt(avg(squared_error) OVER so_far) AS cumulative_rmse, avg(absolute_error) OVER so_far AS cumulative_mae,
       1 - sum(squared_error) OVER so_far / total AS cumulative_r2
FROM scored WINDOW so_far AS (ORDER BY timestamp, row_id)"""

VALIDATE_PREDICTION_REQUESTS = f"""
SELECT *, CASE {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in (*WEATHER_COLUMNS, "timestamp"))} END AS bad_field
FROM (SELECT DISTINCT request_id, city_name, {parse_naive_timestamp("timestamp_text")} AS timestamp,
             {", ".join(f"{decimal(name)} AS {name}" for name in WEATHER_COLUMNS)}
      FROM prediction_requests)"""
