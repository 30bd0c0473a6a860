"""Materialise intermediate tables in shared storage.

This truncates lineage, survives executor loss and gives the query planner accurate size statistics.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dockpulse.session import default_settings
from dockpulse.storage import create_temp_dir, working_folder

Materialiser = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once the result is written, but would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table, clean up the query's shuffle files and read the table back."""
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**{"compression": "zstd"} | options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialise ``rows`` for the lifetime of the application."""
    return write_parquet(rows, f"{create_temp_dir(rows.sparkSession, 'corpus')}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with working_folder(spark, "corpus") as temp_dir:
        yield lambda rows: write_parquet(rows, f"{temp_dir}/{next(table_ids)}")
