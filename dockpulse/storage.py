"""Path utilities for Hadoop-compatible file systems, and temporary directories that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Empty marker file indicating that a directory has been fully written.
COMMIT_MARKER = "_COMMITTED"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_STREAM_COMMIT_LOG = "_spark_metadata"


class Location:
    """A file or directory path whose Hadoop file system is resolved from its URI."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        sc = spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(uri)
        self._spark = spark
        self._system = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """Number of path segments below the root of the file system."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file, failing if the path already exists."""
        self.write_bytes(b"")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if the path already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_own_folder(self, name: str) -> "OwnFolder":
        """Create a subdirectory owned by this run. It must not already exist, so it is safe to delete later."""
        folder = OwnFolder(self._spark, f"{self}/{name}")
        if folder.exists():
            raise FileExistsError(str(folder))
        folder.make_folder()
        return folder

    def make_temporary_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self.make_own_folder(f"{prefix}-{uuid.uuid4().hex}")
        self._system.deleteOnExit(folder._path)
        return folder

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, raising if the file system silently ignores the update."""
        self._system.setTimes(self._path, epoch_millis, -1)
        if self._system.getFileStatus(self._path).getModificationTime() != epoch_millis:
            raise OSError(f"the file system of {self} does not keep modification times")


class OwnFolder(Location):
    """A directory created by this run. These are the only paths the library deletes."""

    def remove(self) -> None:
        self._system.delete(self._path, True)


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is empty or missing, to avoid mixing output from different runs."""
    if Location(spark, folder).names():
        raise ValueError(f"{folder} is not empty")


def require_no_stream_output(spark: SparkSession, folder: str) -> None:
    """Raise if Spark's file sink writes to ``folder``: readers follow its commit log and would miss other files."""
    if (Location(spark, folder) / _STREAM_COMMIT_LOG).exists():
        raise ValueError(
            f"{folder} is the output of a stream; a batch cannot append to it"
        )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it for ``DataFrame.checkpoint`` if needed.

    Only local mode may fall back to a temporary directory, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = str(
            Location(spark, f"file:{tempfile.gettempdir()}").make_temporary_folder(
                "dockpulse"
            )
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory, to be deleted when the application exits."""
    return str(_create_owned_temp_dir(spark, purpose))


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty directory under the checkpoint directory and delete it when the block exits."""
    temp_dir = _create_owned_temp_dir(spark, purpose)
    try:
        yield str(temp_dir)
    finally:
        temp_dir.remove()


def _create_owned_temp_dir(spark: SparkSession, purpose: str) -> OwnFolder:
    return Location(spark, ensure_checkpoint_dir(spark)).make_temporary_folder(
        f"dockpulse-{purpose}"
    )
