"""Replay stored tables as streams, to run a streaming job over historical data."""

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.feeds import FEEDS, Feed
from dockpulse.session import tune_scans
from dockpulse.sources.tables import (
    SCHEMAS,
    get_max_batch_bytes,
    batch_limit_options,
    read_table,
    stream_with_schema,
    table_path,
)
from dockpulse.storage import Location, create_temp_dir

BY_TIME = ("sent_at", "message_id")
BY_ARRIVAL = ("message_id",)

_MIN_BATCHES = 3
# Target and minimum file sizes. Full batches use the target; smaller ones use fewer files to stay above the minimum.
_FILE_BYTES = 8 << 20
_SMALLEST_FILE_BYTES = 32 << 10


def _stored_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    return Location(spark, table_path(data_dir, table_name)).size()


def batch_count(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the number of micro-batches needed to keep batch size bounded as the table grows."""
    return max(
        _MIN_BATCHES,
        math.ceil(
            _stored_bytes(spark, data_dir, table_name) / get_max_batch_bytes(spark)
        ),
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table directly from its files, for jobs that do not depend on row order."""
    tune_scans(spark)
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **batch_limit_options(spark)
    )
    # The file stream source only accepts a single file through a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + table_name + "}"))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    order_by: Sequence[str],
    num_batches: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Replay a table as a stream of roughly ``num_batches`` micro-batches that arrive in ``order_by`` order.

    The stream reads a range-partitioned copy of the table from a temporary directory. To resume a job in a
    later Spark application, pass a persistent ``folder``, where the copy is written once and then reused.
    """
    num_batches = num_batches or batch_count(spark, data_dir, table_name)
    base_dir = Location(spark, folder or create_temp_dir(spark, "replay"))
    replay_dir = base_dir / table_name
    if not replay_dir.exists():
        staging_dir = base_dir.make_temporary_folder("draft") / table_name
        max_files_per_batch = math.ceil(
            _stored_bytes(spark, data_dir, table_name)
            / (num_batches * _SMALLEST_FILE_BYTES)
        )
        num_files = num_batches * min(
            math.ceil(get_max_batch_bytes(spark) / _FILE_BYTES),
            max(max_files_per_batch, 1),
        )
        write_in_order(
            read_table(spark, data_dir, table_name), order_by, num_files, staging_dir
        )
        staging_dir.move_to(replay_dir)
    return stream_with_schema(
        spark,
        str(replay_dir),
        table_name,
        files_per_batch=math.ceil(
            len(_list_files_in_task_order(replay_dir)) / num_batches
        ),
    )


def write_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    num_files: int,
    folder: Location,
    *partition_by: str,
) -> None:
    """Write ``num_files`` range partitions to an empty folder so a file stream reads them in ``order_by`` order."""
    partitioned_df = _repartition_by_range(df, order_by, num_files)
    partitioned_df.write.parquet(
        str(folder), mode="append", partitionBy=list(partition_by), compression="zstd"
    )
    set_mtimes_in_task_order(folder)


def _repartition_by_range(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Partition like ``repartitionByRange``, but shuffle the rows as compressed Arrow batches.

    Redundancy across documents extends beyond the shuffle codec's compression window, and that codec cannot be
    changed in a running session. The range bounds are therefore computed from the ``order_by`` columns alone.
    """
    keys_df = (
        df.select(*order_by)
        .repartitionByRange(num_partitions, *order_by)
        .withColumn("range", F.spark_partition_id())
    )
    min_keys_df = keys_df.groupBy("range").agg(
        F.min(F.struct(*order_by)).alias("first")
    )
    lower_bounds = min_keys_df.filter(F.col("range") > 0).select("first.*").toArrow()
    sort_keys = [(col_name, "ascending") for col_name in order_by]

    def serialize_by_range(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        options = pyarrow.ipc.IpcWriteOptions(
            compression=pyarrow.Codec("zstd", 3), use_threads=False
        )
        for batch in batches:
            batch_keys = pyarrow.Table.from_batches([batch.select(list(order_by))])
            # The sort is stable, so each lower bound sorts immediately before the rows in its range.
            bounds_and_keys = pyarrow.concat_tables(
                [lower_bounds.cast(batch_keys.schema), batch_keys]
            )
            sorted_indices = pyarrow.compute.sort_indices(
                bounds_and_keys, sort_keys, null_placement="at_start"
            ).to_numpy()
            sorted_indices = sorted_indices.astype(np.int64) - lower_bounds.num_rows
            for partition_id, range_indices in enumerate(
                np.split(sorted_indices, np.flatnonzero(sorted_indices < 0))
            ):
                if len(row_indices := np.sort(range_indices[range_indices >= 0])):
                    sink = pyarrow.BufferOutputStream()
                    with pyarrow.ipc.new_stream(
                        sink, batch.schema, options=options
                    ) as writer:
                        writer.write_batch(batch.take(row_indices))
                    yield pyarrow.record_batch(
                        {
                            "range": np.int32([partition_id]),
                            "rows": [sink.getvalue().to_pybytes()],
                        }
                    )

    def deserialize_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            for payload in batch["rows"]:
                yield from pyarrow.ipc.open_stream(payload.as_py())

    serialized_df = df.mapInArrow(
        serialize_by_range, "range int, rows binary"
    ).repartitionById(num_partitions, "range")
    return serialized_df.mapInArrow(deserialize_batches, df.schema)


def set_mtimes_in_task_order(folder: Location) -> None:
    """Set increasing modification times on a single write's files in task order, as file streams read oldest first."""
    now_ms = int(time.time() * 1000)
    for offset, file in enumerate(_list_files_in_task_order(folder)):
        file.set_modified(now_ms + offset)


def _list_files_in_task_order(folder: Location) -> list[Location]:
    directories = [folder, *(folder / name for name in folder.names() if "=" in name)]
    part_files = [
        (directory, name)
        for directory in directories
        for name in directory.names()
        if name.startswith("part-")
    ]
    return [
        directory / name
        for directory, name in sorted(
            part_files, key=lambda file: int(file[1].split("-")[1])
        )
    ]


@dataclass(frozen=True)
class StoredFeeds:
    """Message source backed by the three feed tables in a directory. Streams are replayed in sync, in ``order``."""

    spark: SparkSession
    data_dir: str
    order: Sequence[str] = BY_TIME
    replay_folder: str | None = None

    def read(self, feed: Feed) -> DataFrame:
        return read_table(self.spark, self.data_dir, feed.table)

    def stream(self, feed: Feed) -> DataFrame:
        existing_tables = (
            f.table
            for f in FEEDS
            if Location(self.spark, table_path(self.data_dir, f.table)).exists()
        )
        num_batches = max(
            batch_count(self.spark, self.data_dir, table_name)
            for table_name in {feed.table, *existing_tables}
        )
        return replay_table(
            self.spark,
            self.data_dir,
            feed.table,
            self.order,
            num_batches,
            self.replay_folder,
        )
