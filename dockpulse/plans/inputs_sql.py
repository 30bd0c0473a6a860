"""DuckDB CTEs that decode the input tables, shared by the other SQL modules.

All timestamps are timezone-naive and in UTC. The SQL favours readability over scalability.
"""

from dockpulse.columns import HISTORY_NUMERIC_COLUMNS, MEAN_UTILISATION, WEATHER_COLUMNS

_JSON_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_INTEGERS = "('BIGINT', 'UBIGINT')"
_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def document(text: str) -> str:
    """Return SQL that parses text as JSON, yielding null if it is malformed."""
    return f"CASE WHEN json_valid({text}) THEN CAST({text} AS JSON) END"


def is_number(json: str, path: str) -> str:
    return f"coalesce(json_type({json}, '{path}') IN {_JSON_NUMBERS}, false)"


def is_string(json: str, path: str) -> str:
    return f"coalesce(json_type({json}, '{path}') = 'VARCHAR', false)"


def number_at(json: str, path: str) -> str:
    return f"CASE WHEN {is_number(json, path)} THEN try_cast({json} ->> '{path}' AS DOUBLE) END"


def integer_at(json: str, path: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN json_type({json}, '{path}') IN {_JSON_INTEGERS} THEN try_cast({json} ->> '{path}' AS {sql_type}) END"


def elements_at(json: str, path: str) -> str:
    """Return SQL that extracts the JSON array elements at ``path``, yielding null if there is no array."""
    return f"CASE WHEN json_type({json}, '{path}') = 'ARRAY' THEN json_extract({json}, '{path}[*]') END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def decimal(text: str) -> str:
    """Return SQL that parses decimal text as a finite double, yielding null if it is invalid."""
    matches_format = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {matches_format} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def parse_naive_timestamp(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DATE} {_CLOCK}') THEN try_cast({text} AS TIMESTAMP) END"


def parse_history_timestamp(text: str) -> str:
    matches_iso_format = (
        rf"regexp_full_match({text}, '{_DATE}T{_CLOCK}\.\d{{3}}(Z|[+-]\d\d:\d\d)')"
    )
    return f"CASE WHEN {matches_iso_format} THEN {to_utc(f'try_cast({text} AS TIMESTAMPTZ)')} ELSE {parse_naive_timestamp(text)} END"


def _station_elements(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (stations), unnest(stations) AS station,
               CAST(generate_subscripts(stations, 1) - 1 AS INTEGER) AS position
        FROM (SELECT * EXCLUDE (doc), {elements_at("doc", "$.data.stations")} AS stations FROM {table}))"""


def _stored_messages(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (sent_at, payload), {to_utc("sent_at")} AS sent_at, {document("decode(payload)")} AS doc
        FROM {table})"""


# Requires info_messages, status_messages and weather_messages, each with message_id, sent_at and doc columns.
DECODED_CTES = f"""
info_elements AS {_station_elements("info_messages")},
status_elements AS {_station_elements("status_messages")},
listings AS (
    SELECT message_id, position, city_name, sent_at,
           station ->> '$.station_id' AS station_id, station ->> '$.name' AS name,
           {number_at("station", "$.lat")} AS lat, {number_at("station", "$.lon")} AS lon,
           {integer_at("station", "$.capacity")} AS capacity
    FROM info_elements),
readings AS (
    SELECT message_id, position, city_name, station ->> '$.station_id' AS station_id,
           {integer_at("station", "$.num_bikes_available")} AS num_bikes_available,
           {integer_at("station", "$.num_docks_available")} AS num_docks_available,
           sent_at AS status_timestamp
    FROM status_elements),
observations AS (
    SELECT message_id, city_name, {decimal("kelvin")} AS temperature, {decimal("speed")} AS wind_speed,
           {decimal("rain")} AS precipitation, try_cast(trunc({decimal("clouds")}) AS INTEGER) AS cloudiness,
           sent_at AS weather_timestamp
    FROM (SELECT message_id, sent_at, doc ->> '$.name' AS city_name, doc ->> '$.main.temp' AS kelvin,
                 doc ->> '$.wind.speed' AS speed, doc ->> '$.rain.1h' AS rain, doc ->> '$.clouds.all' AS clouds
          FROM weather_messages)),
latest_listings AS (
    FROM listings WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name, station_id ORDER BY sent_at DESC, message_id DESC, position DESC) = 1),
latest_readings AS (
    FROM readings WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name, station_id ORDER BY status_timestamp DESC, message_id DESC, position DESC) = 1),
rated AS (
    SELECT readings.*, capacity, num_bikes_available / nullif(capacity, 0) * 100 AS utilization_rate
    FROM readings JOIN latest_listings USING (city_name, station_id))"""

FEED_CTES = f"""
info_messages AS {_stored_messages("station_info_feed")},
status_messages AS {_stored_messages("station_status_feed")},
weather_messages AS {_stored_messages("weather_feed")},
{DECODED_CTES}"""

HISTORY_CTES = f"""
history AS (
    SELECT *, {MEAN_UTILISATION} AS label, CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week,
           CAST(dayofweek(timestamp) IN (0, 6) AS INTEGER) AS is_weekend
    FROM (SELECT row_id, {parse_history_timestamp("timestamp_text")} AS timestamp, city_name,
                 {", ".join(f"{finite_or_null(name)} AS {name}" for name in HISTORY_NUMERIC_COLUMNS)}
          FROM usage_history)),
labelled AS (FROM history WHERE timestamp IS NOT NULL AND label IS NOT NULL),
placed AS (FROM history WHERE timestamp IS NOT NULL AND city_name IS NOT NULL),
cleaned AS (
    SELECT * REPLACE ({", ".join(f"coalesce({name}, avg({name}) OVER (), 0) AS {name}" for name in WEATHER_COLUMNS)})
    FROM history QUALIFY timestamp IS NOT NULL)"""


def parse_lines_sql(table: str) -> str:
    """Return a subquery that parses ``line_text`` into the ten history columns for each non-blank row of ``table``."""
    numeric_columns = ", ".join(
        f"{decimal(f'cells[{index}]')} AS {name}"
        for index, name in enumerate(HISTORY_NUMERIC_COLUMNS, 3)
    )
    return f"""(
        SELECT *, {parse_history_timestamp("cells[1]")} AS timestamp, nullif(nullif(cells[2], ''), 'NULL') AS city_name, {numeric_columns}
        FROM (SELECT *, list_transform(
                  regexp_extract_all(',' || line_text, ', *("(?:[^"]|"")*"?|[^,]*)', 1),
                  lambda cell: CASE WHEN starts_with(cell, '"')
                                    THEN replace(regexp_replace(cell[2:], '"$', ''), '""', '"') ELSE cell END) AS cells
              FROM {table} WHERE regexp_matches(line_text, '[^\\x00-\\x20]')))"""


DAILY_ROWS_CTES = rf"""
dated_files AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_path, '^date=(\d{{8}})/', 1), '%Y%m%d') AS DATE) AS folder_date
    FROM daily_files WHERE folder_date IS NOT NULL),
daily_lines AS (
    SELECT file_path, folder_date, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM dated_files)),
daily_rows AS (FROM {parse_lines_sql("daily_lines")} WHERE line > 1)"""
