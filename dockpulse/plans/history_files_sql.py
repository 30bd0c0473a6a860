"""DuckDB reference SQL for the queries in :mod:`dockpulse.plans.history_files`."""

from dockpulse import columns
from dockpulse.plans.inputs_sql import DAILY_ROWS_CTES, HISTORY_CTES, parse_lines_sql

_COLUMNS = ", ".join(columns.HISTORY_COLUMNS)

READ_TRAINING_HISTORY = f"""
SELECT line_id, {_COLUMNS} FROM {parse_lines_sql("training_lines")} WHERE cells[1] <> 'timestamp'"""

_TRUNCATED_CLOUDINESS_SUBQUERY = "(SELECT * REPLACE (try_cast(trunc(cloudiness) AS INTEGER) AS cloudiness) FROM daily_rows)"

READ_DAILY_HISTORY = f"WITH {DAILY_ROWS_CTES} SELECT folder_date, {_COLUMNS} FROM {_TRUNCATED_CLOUDINESS_SUBQUERY}"

WRITE_DAILY_HISTORY = f"""
WITH {HISTORY_CTES}
SELECT CAST(timestamp AS DATE) AS folder_date, {_COLUMNS}
FROM (SELECT * REPLACE (nullif(city_name, '') AS city_name) FROM history) WHERE timestamp IS NOT NULL"""

DAILY_HISTORY_COUNTS = f"""
WITH {DAILY_ROWS_CTES}
SELECT folder_date, count(DISTINCT file_path) AS files, count(*) FILTER (line IS NULL) AS empty_files,
       count(line) AS row_count, count(*) FILTER (CAST(timestamp AS DATE) <> folder_date) AS misfiled_rows,
       min(timestamp) AS first_hour, max(timestamp) AS last_hour
FROM dated_files LEFT JOIN daily_rows USING (file_path, folder_date) GROUP BY ALL"""

COMPACT_DAILY_HISTORY = f"""
WITH {DAILY_ROWS_CTES}
SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT file_path) AS source_files, count(*) AS rows_before,
       count(DISTINCT ({_COLUMNS})) AS rows_after, count(DISTINCT city_name) AS cities
FROM {_TRUNCATED_CLOUDINESS_SUBQUERY} WHERE timestamp IS NOT NULL GROUP BY ALL"""

UPSERT_HISTORY = f"""
WITH {HISTORY_CTES}, {DAILY_ROWS_CTES},
old_rows AS (
    SELECT {_COLUMNS} FROM placed
    QUALIFY row_number() OVER (PARTITION BY city_name, timestamp ORDER BY row_id DESC) = 1),
new_rows AS (
    SELECT {_COLUMNS} FROM daily_rows WHERE timestamp IS NOT NULL AND city_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_name, timestamp ORDER BY file_path DESC, line DESC) = 1)
SELECT *, 'kept' AS change FROM old_rows ANTI JOIN new_rows USING (city_name, timestamp)
UNION ALL SELECT *, 'updated' FROM new_rows SEMI JOIN old_rows USING (city_name, timestamp)
UNION ALL SELECT *, 'inserted' FROM new_rows ANTI JOIN old_rows USING (city_name, timestamp)"""
