"""Join strategies that Spark does not provide or cannot plan safely on its own."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dockpulse.operators.reuse import materialise, with_column_evaluated_once
from dockpulse.operators.sequences import time_slice, with_key_hash

BROADCAST_LIMIT_SETTING = "spark.dockpulse.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 128 << 20
_ROW_OVERHEAD_BYTES = 64
_SALTS = 16
_ELEMENTS_PER_LANE = 500_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join batch or streaming ``rows`` to a static lookup ``table`` that has one row per key.

    The table is materialised and its size estimated. If it fits in ``spark.dockpulse.maxBroadcastBytes``, it is
    broadcast and ``rows`` is not shuffled. Otherwise both sides are shuffled and streaming keys are salted,
    because stateful streams run without adaptive query execution (AQE), which handles skew in batch joins.
    """
    table = materialise(table)
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    if not rows.isStreaming:
        return skew_join(rows, table.hint("merge"), keys, how)

    salted = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), F.lit(_SALTS)))
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``rows``, assuming that rows with the same non-null ``key`` are identical.

    Duplicate keys are found using only the key column. If they fit in a broadcast, only their rows are
    shuffled; otherwise all rows are.
    """
    duplicate_keys = materialise(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if not _fits_broadcast(duplicate_keys):
        return rows.distinct()
    unique_rows, duplicate_rows = (
        rows.join(F.broadcast(duplicate_keys), key, how) for how in ("anti", "semi")
    )
    return unique_rows.unionByName(duplicate_rows.distinct())


def _fits_broadcast(table: DataFrame) -> bool:
    max_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns))
    non_numeric_cols = (
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    )
    variable_bytes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in non_numeric_cols
    )
    return (
        table.agg(F.sum(sum(variable_bytes, fixed_bytes))).first()[0] or 0
    ) <= max_bytes


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split skewed partitions, even if one side was just grouped by ``keys``.

    Spark would otherwise reuse that side's partitioning, and AQE only handles skew when both sides read from a shuffle.
    """
    return (
        with_key_hash(left, keys)
        .join(with_key_hash(right, keys), ["key_hash", *keys], how)
        .drop("key_hash")
    )


def join_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    size: Column,
    join_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Co-locate ``rows`` by ``keys``, then apply ``join_fn`` to explode and join their elements within each group.

    ``size`` is the number of elements in a row. ``join_fn`` receives a DataFrame and the columns it must keep and
    add to its own join keys. Each group is shuffled to one partition before exploding, so the join avoids a shuffle
    that would repeat the parent row's columns for every element. Groups too large for one partition are passed to
    ``join_fn`` separately and distributed by the join itself. ``rows`` is read more than once.
    """
    group_hash = F.xxhash64(*keys)
    group_sizes = rows.groupBy(group_hash.alias("group")).agg(F.sum(size).alias("size"))
    oversized_hash = F.when(F.col("size") > _ELEMENTS_PER_LANE, F.col("group"))
    total_elements, oversized = group_sizes.agg(
        F.zeroifnull(F.sum("size")), F.collect_list(oversized_hash)
    ).first()

    num_partitions = max(
        math.ceil(total_elements / _ELEMENTS_PER_LANE),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    small_groups = rows.filter(~group_hash.isin(oversized)).withColumn(
        "lane", F.pmod(group_hash, F.lit(num_partitions)).cast("int")
    )
    joined = join_fn(
        small_groups.repartitionById(num_partitions, "lane"), [*keys, "lane"]
    ).drop("lane")
    if not total_elements:
        # No elements means no matches. A constant false filter lets Spark skip the join and downstream tasks.
        return joined.filter(F.lit(False))
    return (
        joined.unionByName(join_fn(rows.filter(group_hash.isin(oversized)), list(keys)))
        if oversized
        else joined
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time, as the struct ``in_force``.

    ``version_order`` is the version's timestamp column followed by tie-breakers. ``in_force`` is null if
    there is no such version. Keys must not be null, and ``events`` is read twice.

    Versions are collected into one sorted array per key and time slice, with the latest version from earlier slices
    prepended. Events are shuffled once, in a join that AQE can split, and each looks up its version in the array.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, *version_order)
    ]
    version = F.struct(*version_order, *value_cols).alias("version")
    slice_versions = versions.select(
        *keys, time_slice(version_order[0]).alias("slice"), version
    )
    slice_versions = slice_versions.groupBy(*keys, "slice").agg(
        F.sort_array(F.collect_list("version")).alias("versions")
    )
    events = events.withColumn("slice", time_slice(event_time))

    # Rows per key are bounded by the number of time slices. Within a slice, the versions row sorts before the event row.
    key_window = Window.partitionBy(*keys).orderBy("slice", F.isnull("versions"))
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_version = F.last(
        F.try_element_at("versions", F.lit(-1)), ignorenulls=True
    ).over(preceding_window)
    timeline = (
        slice_versions.unionByName(
            events.select(*keys, "slice").distinct(), allowMissingColumns=True
        )
        .withColumn("known", F.array_prepend("versions", previous_version))
        .withColumn("known", F.last("known", ignorenulls=True).over(preceding_window))
        .filter(F.isnull("versions"))
        .drop("versions")
    )
    candidates = F.filter(
        "known", lambda entry: entry[version_order[0]] <= F.col(event_time)
    )
    joined = skew_join(events, timeline.hint("merge"), [*keys, "slice"], "left")
    return with_column_evaluated_once(
        joined, "in_force", F.try_element_at(candidates, F.lit(-1))
    ).drop("slice", "known")
