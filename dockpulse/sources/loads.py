"""Append files to a partitioned directory exactly once, regardless of failures and retries."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from dockpulse.storage import (
    COMMIT_MARKER,
    Location,
    OwnFolder,
    require_no_stream_output,
)

# The leading underscore hides the directory from Spark's readers.
_STAGING_DIR = "_loads"
_CONCURRENT_MOVES = 16


@dataclass
class IdempotentLoad:
    """A load applied once per target directory, keyed by ``name``. Attempts must not run concurrently."""

    spark: SparkSession
    name: str
    _records: list[OwnFolder] = field(default_factory=list)

    def append(self, root: str, write_fn: Callable[[str], None]) -> None:
        """Append the partitions written by ``write_fn`` to those under ``root``.

        Each attempt writes to its own hidden staging directory. The first to finish gets a commit marker, and only
        its files are moved to the target, either by that attempt or by a retry.
        """
        require_no_stream_output(self.spark, root)
        target_dir = Location(self.spark, root)
        staging_dir = target_dir / _STAGING_DIR / self.name
        if not staging_dir.exists():
            self._records.append((target_dir / _STAGING_DIR).make_own_folder(self.name))
        committed_dirs = [
            staging_dir / name
            for name in staging_dir.names()
            if (staging_dir / name / COMMIT_MARKER).exists()
        ]

        # Write replayed batches too, because a stream only commits its state once all rows are consumed.
        attempt_dir = staging_dir.make_own_folder(uuid.uuid4().hex)
        write_fn(str(attempt_dir))
        if committed_dirs:
            attempt_dir.remove()
        else:
            (attempt_dir / COMMIT_MARKER).touch()
        _move_partitions(
            committed_dirs[0] if committed_dirs else attempt_dir, target_dir
        )

    def retire(self) -> None:
        """Delete the staging directories this instance created. Call only once the load can no longer be retried."""
        while self._records:
            self._records.pop().remove()


def _move_partitions(source: Location, target: Location) -> None:
    """Move new partitions as whole directories. For existing partitions, move individual files concurrently."""
    moves = []
    for partition in (name for name in source.names() if "=" in name):
        source_dir, target_dir = source / partition, target / partition
        if target_dir.exists():
            # Object stores move by copying, so an interrupted move can leave a file in both locations.
            moves += [
                (source_dir / name, target_dir / name)
                for name in sorted(set(source_dir.names()) - set(target_dir.names()))
            ]
        else:
            source_dir.move_to(target_dir)
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        for future in [pool.submit(Location.move_to, *pair) for pair in moves]:
            future.result()
