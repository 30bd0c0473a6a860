"""Convert between directory trees of small text files and packed tables of ``file_path`` and ``file_text``."""

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.reuse import materialise
from dockpulse.storage import Location

# Regex patterns and percent-escapes for anything that would let a path traverse outside its root, be skipped by
# Spark's readers or be treated as compressed. The percent sign is escaped first so distinct paths cannot collide.
_ESCAPES = {
    "%": "%25",
    r"\A\z": "%",
    r"(?<![^/])/|/\z": "%2F",
    r"(?<![^/])\.|\.(?=_COPYING_|(?i:gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)\z)": "%2E",
    r"(?<![^/])_": "%5F",
    ":": "%3A",
}


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``. Requires a file source."""
    prefix_pattern = rf"\A[^:/]+:(//[^/]*)?(/[^/]+){{{Location(spark, root).depth}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _escaped_path() -> Column:
    path = F.col("file_path")
    for pattern, replacement in _ESCAPES.items():
        path = F.regexp_replace(path, pattern, replacement)
    return path


def unpack_files(files: DataFrame, root: str) -> int:
    """Write each row of a packed table as a file under ``root``, in parallel, and return the file count.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    output_dir = Location(files.sparkSession, root)
    output_dir.make_folder()
    uri = output_dir.uri

    def write_partition(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            target_paths = [
                posixpath.join(base_path, path) for path in batch["path"].to_pylist()
            ]
            for parent_dir in set(map(posixpath.dirname, target_paths)):
                fs.create_dir(parent_dir)
            for target_path, text in zip(
                target_paths, batch["file_text"].to_pylist(), strict=True
            ):
                temp_path = posixpath.join(
                    posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
                )
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.encode())
                fs.move(temp_path, target_path)
            yield pyarrow.record_batch({"written": [batch.num_rows]})

    counts = files.select(_escaped_path().alias("path"), "file_text").mapInArrow(
        write_partition, "written bigint"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path`` of every non-empty file, relative to ``root``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files.select(relative_path(spark, root).alias("file_path"))


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a directory tree as a packed table with one row per non-empty file, preserving line breaks."""
    return as_packed(
        spark.read.text(root, wholetext=True, recursiveFileLookup=True), root
    )


def as_packed(files: DataFrame, root: str) -> DataFrame:
    """Convert a batch or streaming DataFrame of whole text files under ``root`` to the packed schema."""
    return files.select(
        relative_path(files.sparkSession, root).alias("file_path"),
        F.col("value").alias("file_text"),
    )


def read_indexed_batches(
    spark: SparkSession, root: str, index: DataFrame, max_files: int = 100_000
) -> Iterator[DataFrame]:
    """Join ``file_text`` onto ``index``, deduplicated by ``file_path``. Empty and missing files are dropped.

    Each batch covers whole subtrees and at most ``max_files`` indexed files. This bounds both the file listing held
    on the driver and the slice of the index that is broadcast, so file contents are never shuffled.
    """
    entries = materialise(
        index.dropDuplicates(["file_path"]).withColumn("stored_path", _escaped_path())
    )
    for depth in itertools.count():
        prefix_col = F.substring_index("stored_path", "/", depth)
        file_counts = entries.groupBy(prefix_col.alias("branch")).count()
        if file_counts.filter(F.col("count") > max_files).isEmpty():
            break

    for prefixes in _batch_by_size(
        file_counts.orderBy("branch").toLocalIterator(), max_files
    ):
        paths = (Location(spark, root) / prefix for prefix in prefixes)
        if patterns := [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
            for path in paths
            if path.exists()
        ]:
            files = as_packed(
                spark.read.text(patterns, wholetext=True, recursiveFileLookup=True),
                root,
            )
            broadcast_index = F.broadcast(
                entries.filter(prefix_col.between(prefixes[0], prefixes[-1]))
            )
            joined_df = files.withColumnRenamed("file_path", "stored_path").join(
                broadcast_index, "stored_path"
            )
            yield joined_df.select(*index.columns, "file_text")


def _batch_by_size(sizes: Iterator[tuple[str, int]], limit: int) -> Iterator[list[str]]:
    """Group consecutive names into batches with a total size of at most ``limit``."""
    batch, batch_size = [], 0
    for name, size in sizes:
        if batch_size + size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(name)
        batch_size += size
    if batch:
        yield batch
