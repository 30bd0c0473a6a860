"""SparkSession setup tuned for feed data, plus helpers that work with any session."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 4

# Prevents one thread from unsetting defaults while another is starting a stream with them.
_SETTINGS_LOCK = threading.RLock()

_SCAN_DEFAULTS = {
    # Feed JSON compresses 15-60x, so even small input partitions are expensive to process.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, a file that is small on disk may still be too large to broadcast.
    "spark.sql.sources.fileCompressionFactor": "20",
    # Archive and streaming output files are only a few KB each, so pack hundreds into a task instead of 32.
    "spark.sql.files.openCostInBytes": "64k",
    # One row can hold an entire station network, so the default 4,096-row batch would use hundreds of MB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    app_name: str = "dockpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster's SQL config override the library's defaults."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = builder.getOrCreate()
    _apply_conf_defaults(spark, {"spark.sql.session.timeZone": "UTC"})
    tune_scans(spark)
    return spark


def tune_scans(spark: SparkSession) -> None:
    """Apply scan defaults suited to feed data, without overriding existing settings. Results are unaffected.

    These settings are session-scoped and read at query execution time, so they are left in place.
    """
    # Cap listing parallelism, or Spark launches one listing task per file in a micro-batch.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    _apply_conf_defaults(spark, _SCAN_DEFAULTS | listing_conf)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    with _SETTINGS_LOCK:
        applied_keys = _apply_conf_defaults(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan so reading them needs no tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(
        pyarrow.table(columns, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(
        max_workers=min(len(items), _MAX_CONCURRENT_ACTIONS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
