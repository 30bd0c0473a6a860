"""Run NumPy code over size-bounded Arrow batches, and read and write their buffers."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import dockpulse
from dockpulse.storage import Location, create_temp_dir

Kernel = Callable[[pa.RecordBatch], Sequence]

_CONTEXTS_WITH_LIBRARY: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    package_dir = Path(dockpulse.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    zip_location = (
        Location(spark, create_temp_dir(spark, "code"))
        / f"dockpulse-{uuid.uuid4().hex}.zip"
    )
    zip_location.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = 1 << 20
) -> DataFrame:
    """Apply ``kernel`` to batch slices containing about ``slice_bytes`` of ``text``.

    ``kernel`` must return the columns of ``schema``. An oversized text gets its own slice, so worker memory scales
    with the longest text rather than the batch size.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                yield pa.record_batch(
                    list(kernel(batch.slice(start, end - start))), schema=arrow_schema
                )

    ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose ``sizes`` sum to at most ``max_size``, or that hold one oversized item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield start, end
        start = end


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets, including the end offset, of a string array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. The inverse of :func:`to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
