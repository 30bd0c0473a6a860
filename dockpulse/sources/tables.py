"""Schemas and I/O for the input tables, each a ``NAME.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.columns import HISTORY_NUMERIC_COLUMNS, WEATHER_COLUMNS
from dockpulse.session import tune_scans

BATCH_SIZE_SETTING = "spark.dockpulse.maxBatchBytes"
_DEFAULT_BATCH_BYTES = 64 << 20

_MESSAGE_SCHEMA = "topic string, message_key binary, payload binary, sent_at timestamp"
_STATION_MESSAGE_SCHEMA = (
    f"message_id bigint, collector_id bigint, city_name string, {_MESSAGE_SCHEMA}"
)

SCHEMAS = {
    "api_responses": (
        "response_id bigint, collector_id bigint, city_name string, request_url string, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "station_info_feed": _STATION_MESSAGE_SCHEMA,
    "station_status_feed": _STATION_MESSAGE_SCHEMA,
    "weather_feed": f"message_id bigint, collector_id bigint, {_MESSAGE_SCHEMA}",
    "snapshot_files": "file_path string, collector_id bigint, city_name string, file_text string",
    "daily_files": "file_path string, file_text string",
    "training_lines": "line_id bigint, line_text string",
    "usage_history": (
        "row_id bigint, timestamp_text string, city_name string, "
        + ", ".join(f"{name} double" for name in HISTORY_NUMERIC_COLUMNS)
    ),
    "prediction_requests": (
        "request_id bigint, requested_at timestamp, city_name string, timestamp_text string, "
        + ", ".join(f"{name} string" for name in WEATHER_COLUMNS)
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_with_schema(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**batch_limit_options(spark, files_per_batch))
        .parquet(folder)
    )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the on-disk byte limit per micro-batch, which keeps state and retry cost independent of the backlog."""
    return int(spark.conf.get(BATCH_SIZE_SETTING, str(_DEFAULT_BATCH_BYTES)))


def batch_limit_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, int]:
    """Return options that limit a micro-batch to ``files_per_batch`` if set, or else to :func:`get_max_batch_bytes`."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, applying the scan defaults from :func:`~dockpulse.session.tune_scans`."""
    tune_scans(spark)
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to a Parquet table and return the full table."""
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)
