"""A versioned Parquet table with atomic merges, so a failed merge cannot corrupt it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.session import create_local_dataframe
from dockpulse.storage import COMMIT_MARKER, Location, OwnFolder

_DEFAULT_PARTITION = "all"


def hash_partition(*keys: str, num_partitions: int = 16) -> Column:
    """Hash ``keys`` for tables with no natural partition column. Rows updated together should share ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions))


class MergedTable:
    """A copy-on-write table. Each merge writes the affected partitions to a new ``version=N/part=P`` and commits it.

    Each partition is read from the latest committed version that contains it. Nothing is overwritten, so
    readers never see a partial merge. Only one writer may run at a time.

    ``part`` partitions a large table so a merge rewrites only the affected partitions. The expression must depend
    only on the row's key and have low cardinality, such as a date.

    To bound disk usage when streaming, a version written by this instance is deleted once it has been
    superseded for ``kept_merges`` merges. Use :meth:`superseded` to find stale versions from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        part: Column | None = None,
        kept_merges: int = 6,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, root)
        self._empty = create_local_dataframe(spark, [], schema)
        self._part = part
        self._kept_merges = kept_merges
        self._merges_unused: dict[OwnFolder, int] = {}

    def read(self) -> DataFrame:
        """Read the table as of the latest committed merge, or return an empty DataFrame if there is none."""
        return self._read(list(self._current_folders().values()))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        For a partitioned table, ``updates_df`` is evaluated twice.
        """
        if self._part is None:
            merged_df = merge_fn(self.read(), updates_df).withColumn(
                "part", F.lit(_DEFAULT_PARTITION)
            )
        else:
            affected_partitions = {
                f"part={row[0]}"
                for row in updates_df.select(self._part.cast("string"))
                .distinct()
                .collect()
            }
            existing_df = self._read(
                [
                    path
                    for partition, path in self._current_folders().items()
                    if partition in affected_partitions
                ]
            )
            merged_df = (
                merge_fn(existing_df, updates_df)
                .withColumn("part", self._part)
                .hint("rebalance", "part")
            )

        latest_version = max(
            (int(name.removeprefix("version=")) for name in self._versions()), default=0
        )
        version_dir = self._root.make_own_folder(f"version={latest_version + 1:010d}")
        merged_df.select(*self._empty.columns, "part").write.parquet(
            str(version_dir), mode="append", partitionBy="part"
        )
        (version_dir / COMMIT_MARKER).touch()
        if self._merges_unused:
            self._retire_own_versions()
        self._merges_unused[version_dir] = 0

    def superseded(self) -> list[str]:
        """List version directories with no current data, which a retention policy can delete between merges."""
        active_dirs = {
            path.rpartition("/")[0] for path in self._current_folders().values()
        }
        return [
            path
            for name in self._versions()
            if (path := f"{self._root}/{name}") not in active_dirs
        ]

    def _retire_own_versions(self) -> None:
        superseded_dirs = set(self.superseded())
        for version_dir in [
            owned_dir
            for owned_dir in self._merges_unused
            if str(owned_dir) in superseded_dirs
        ]:
            self._merges_unused[version_dir] += 1
            if self._merges_unused[version_dir] > self._kept_merges:
                version_dir.remove()
                del self._merges_unused[version_dir]

    def _versions(self) -> list[str]:
        return [name for name in self._root.names() if name.startswith("version=")]

    def _current_folders(self) -> dict[str, str]:
        partition_paths: dict[str, str] = {}
        for name in reversed(self._versions()):
            entries = (self._root / name).names()
            if COMMIT_MARKER in entries:
                for partition in filter(
                    lambda entry: entry.startswith("part="), entries
                ):
                    partition_paths.setdefault(
                        partition, f"{self._root}/{name}/{partition}"
                    )
                if self._part is None:
                    break
        return partition_paths

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )
