"""Streaming sinks that neither lose nor duplicate rows on restart."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockpulse.functions.times import utc_date
from dockpulse.session import default_settings, create_local_dataframe
from dockpulse.sources.history_csv import write_daily_history
from dockpulse.sources.loads import IdempotentLoad
from dockpulse.sources.merged_table import MergedTable
from dockpulse.storage import Location

Transform = Callable[[DataFrame], DataFrame]

_QUERY_ID_KEY = "sql.streaming.queryId"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes. Stateful queries cannot
# coalesce shuffle partitions at run time and each costs a commit per batch, so use few unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for checkpoints on a mounted disk, where Hadoop already checksums files and Spark's default checkpoint
# file manager spawns subprocesses to rename them. Opt-in: the library never applies these automatically.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class RunConfig:
    """Streaming query settings: the ``checkpoint`` location to resume from and the trigger interval, ``every``.

    With ``once``, the query processes all available data and then stops.
    """

    checkpoint: str
    every: str = "10 minutes"
    once: bool = False


def start(
    spark: SparkSession, writer: DataStreamWriter, config: RunConfig
) -> StreamingQuery:
    """Start ``writer``, applying stateful streaming defaults for any settings the session has not set."""
    trigger = (
        {"availableNow": True} if config.once else {"processingTime": config.every}
    )
    with default_settings(spark, _STATE_DEFAULTS):
        return (
            writer.option("checkpointLocation", config.checkpoint)
            .trigger(**trigger)
            .start()
        )


def append_to_table(rows: DataFrame, path: str, config: RunConfig) -> StreamingQuery:
    """Append a stream to a Parquet table."""
    return start(
        rows.sparkSession,
        rows.writeStream.format("parquet").option("path", path),
        config,
    )


def for_each_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int, IdempotentLoad], None],
    config: RunConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch, its batch id and an idempotent load that is stable across retries.

    A new batch implies that the previous one is committed to the checkpoint, so its load records are then retired.
    """
    spark, loads_to_retire = rows.sparkSession, []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        while loads_to_retire:
            loads_to_retire.pop().retire()
        load = IdempotentLoad(
            spark, f"{spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)}/{batch_id}"
        )
        handler(_rebind_to_session(spark, batch), batch_id, load)
        loads_to_retire.append(load)

    return start(
        spark, rows.writeStream.outputMode(mode).foreachBatch(process_batch), config
    )


def append_to_history(
    rows: DataFrame, root: str, config: RunConfig, finish: Transform | None = None
) -> StreamingQuery:
    """Append history rows to the daily directories under ``root``, applying ``finish`` to each batch if given.

    Unlike Spark's file sink, this writes a few plain files per batch, so any tool can read them and backfills can
    append. ``finish`` also receives empty batches. It must consume the whole batch and may read it more than once.
    """

    def write_batch(batch: DataFrame, output_dir: str) -> None:
        if finish is None:
            write_daily_history(batch, output_dir)
            return
        with _cached(batch):
            write_daily_history(finish(batch), output_dir)

    return for_each_batch(
        rows,
        lambda batch, _, load: load.append(
            root, lambda output_dir: write_batch(batch, output_dir)
        ),
        config,
    )


def append_by_day(
    rows: DataFrame, time_col: str, path: str, load: IdempotentLoad
) -> None:
    """Append rows to a Parquet table partitioned by ``day``, the UTC date of ``time_col``."""
    with_day = rows.withColumn("day", utc_date(time_col))
    load.append(
        path,
        lambda output_dir: with_day.write.parquet(
            output_dir, mode="append", partitionBy="day"
        ),
    )


def append_deduplicated(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    path: str,
    config: RunConfig,
    finish: Callable[[DataFrame, IdempotentLoad], DataFrame] | None = None,
    time_micros: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream on non-null ``keys`` and append it to a table partitioned by day.

    Duplicates share the same ``time_col``, so each batch is anti-joined only against the partitions for its days. There
    is no other state, duplicates are detected however late they arrive, and bursts of them are reduced before the shuffle.
    ``finish`` optionally transforms the new rows. It must preserve the key and time columns and may reread its input.

    ``time_micros`` names a column holding the same time in epoch microseconds. Spark can skip Parquet files on it, unlike
    on its default timestamps, so only the files in those partitions that overlap the batch's time range are read.
    """
    spark = rows.sparkSession
    dedup_keys = [*keys, time_col]
    table_dir = Location(spark, path)
    schema = rows.select(
        [*dedup_keys, time_micros] if time_micros else dedup_keys
    ).schema
    table_dir.make_folder()

    def read_existing_keys(batch: DataFrame) -> DataFrame:
        date = utc_date(time_col).cast("string")
        micros = F.unix_micros(time_col)
        days, min_micros, max_micros = batch.agg(
            F.collect_set(date), F.min(micros), F.max(micros)
        ).first()
        partition_paths = [
            str(table_dir / name)
            for name in {f"day={day}" for day in days}.intersection(table_dir.names())
        ]
        if not partition_paths:
            return create_local_dataframe(spark, [], schema.toDDL())
        existing = spark.read.schema(schema).parquet(*partition_paths)
        # Older files may lack the column.
        return (
            existing.filter(
                F.col(time_micros).between(min_micros, max_micros)
                | F.isnull(time_micros)
            )
            if time_micros
            else existing
        )

    def append_batch(batch: DataFrame, _: int, load: IdempotentLoad) -> None:
        with _cached(batch.dropDuplicates(dedup_keys)) as deduplicated:
            new_rows = deduplicated.join(
                read_existing_keys(deduplicated), dedup_keys, "anti"
            ).select(*rows.columns)
            if finish is None:
                append_by_day(new_rows, time_col, path, load)
                return
            with _cached(new_rows):
                append_by_day(finish(new_rows, load), time_col, path, load)

    return for_each_batch(rows, append_batch, config)


def merge_into_table(
    rows: DataFrame,
    table: MergedTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    config: RunConfig,
    shrink: Transform = lambda batch: batch,
) -> StreamingQuery:
    """Reduce each batch's new or updated rows with ``shrink`` and merge them into the affected partitions of ``table``.

    A batch can be replayed after a failure, so ``merge_fn`` must be idempotent.
    """

    def merge_batch(batch: DataFrame, batch_id: int, load: IdempotentLoad) -> None:
        with _cached(shrink(batch)) as updates:
            table.merge(updates, merge_fn)

    return for_each_batch(rows, merge_batch, config, mode="update")


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind ``batch`` to ``spark``, because a stateful query's own session has adaptive query execution disabled."""
    return create_local_dataframe(spark, [], batch.schema.toDDL()).union(batch)
