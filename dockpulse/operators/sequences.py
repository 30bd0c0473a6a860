"""Order-dependent operators that tolerate key skew.

A window partitioned by a key sends all of that key's rows to one task. These operators instead split each key's
rows into slices, process the slices in parallel, and exchange only summaries between them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockpulse.functions.times import HOUR, period_index, seconds_between
from dockpulse.operators.reuse import materialise

SLICE_SECONDS = 3 * HOUR


def time_slice(time_col: Column | str) -> Column:
    """Return the index of the time slice that contains ``time_col``."""
    return period_index(time_col, SLICE_SECONDS)


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_hash``. As a leading key, it preserves the groups and lets sorts compare integers instead of strings."""
    return df.withColumn("key_hash", F.xxhash64(*keys))


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``order_cols`` and ``value_cols`` from the latest row per key, as ordered by ``order_cols``.

    Partial aggregation reduces every key to one row per task before the shuffle.
    """
    latest_row = F.max_by(F.struct(*order_cols, *value_cols), F.struct(*order_cols))
    return (
        with_key_hash(df, keys)
        .groupBy("key_hash", *keys)
        .agg(latest_row.alias("newest"))
        .select(*keys, "newest.*")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold_seconds: int
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for a key's consecutive timestamps more than ``threshold_seconds`` apart.

    No such gap fits inside a period of that length, so only each period's first and last timestamps are shuffled.
    The data one key sends to a task is therefore bounded by its time range, not its row count.
    """
    periods = df.groupBy(*keys, period_index(time_col, threshold_seconds)).agg(
        F.min(time_col).alias("gap_end"), F.max(time_col).alias("last_time")
    )
    previous_time = F.lag("last_time").over(
        Window.partitionBy(*keys).orderBy("gap_end")
    )
    return periods.select(*keys, previous_time.alias("gap_start"), "gap_end").filter(
        seconds_between("gap_start", "gap_end") > threshold_seconds
    )


def partition_by_time_slice(
    df: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` with ``slice`` and ``key_hash`` added, and a time-ordered window partitioned by key and slice.

    If given, ``ties`` deduplicates by key and time, keeping the row that sorts last. This reuses the window's shuffle.
    """
    sliced = with_key_hash(
        df.withColumn("slice", time_slice(time_col)), [*keys, "slice"]
    )
    slice_window = Window.partitionBy("key_hash", *keys, "slice")
    if ties:
        is_superseded = (
            F.lead(time_col)
            .over(slice_window.orderBy(time_col, *ties))
            .eqNullSafe(F.col(time_col))
        )
        sliced = (
            sliced.withColumn("superseded", is_superseded)
            .filter("NOT superseded")
            .drop("superseded")
        )
    return sliced, slice_window.orderBy(time_col)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap_seconds: int | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return ``first_time``, ``last_time`` and ``length`` for each maximal run of equal values (gaps and islands).

    Timestamps must be unique per key unless ``ties`` supplies tie-breakers. Comparison is null-safe, and a gap longer
    than ``max_gap_seconds`` ends a run. Runs are computed per slice; only those that touch a slice boundary,
    at most two per slice, are shuffled to a single task to be merged.
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        previous_end = F.lag(end_col).over(window)
        same_value = previous_end.isNotNull() & F.lag(value_col).over(
            window
        ).eqNullSafe(F.col(value_col))
        return (
            same_value
            if max_gap_seconds is None
            else same_value
            & (seconds_between(previous_end, start_col) <= max_gap_seconds)
        )

    def run_id(window: WindowSpec) -> Column:
        return F.count_if(~F.col("continues")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    sliced, slice_window = partition_by_time_slice(df, keys, time_col, ties)
    partial_runs = (
        sliced.withColumn("continues", continues_run(slice_window, time_col, time_col))
        .withColumn("ends_slice", F.lead(time_col).over(slice_window).isNull())
        .withColumn("piece", run_id(slice_window))
        .groupBy("key_hash", *keys, "slice", "piece", value_col)
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            F.count("*").alias("length"),
            F.max("ends_slice").alias("ends_slice"),
        )
    )

    starts_slice = F.col("piece") == 1
    merge_window = Window.partitionBy(*keys, "lane").orderBy("first_time")
    return (
        partial_runs.withColumn(
            "lane", F.when(~(starts_slice | F.col("ends_slice")), F.col("slice"))
        )
        .withColumn(
            "continues",
            starts_slice & continues_run(merge_window, "first_time", "last_time"),
        )
        .withColumn("run", run_id(merge_window))
        .groupBy(*keys, "lane", "run", value_col)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("length").alias("length"),
        )
        .drop("lane", "run")
    )


def with_ordinal_and_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``ordinal``, the 1-based row number within each key, and ``next_time``, the key's next timestamp.

    Timestamps must be unique per key. ``df`` is scanned twice.
    """
    df = df.withColumn("slice", time_slice(time_col))
    key_window = Window.partitionBy(*keys).orderBy("slice")
    slice_offsets = (
        df.groupBy(*keys, "slice")
        .agg(F.count("*").alias("size"), F.min(time_col).alias("opens"))
        .select(
            *keys,
            "slice",
            (F.sum("size").over(key_window) - F.col("size")).alias("rows_before"),
            F.lead("opens").over(key_window).alias("next_opens"),
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(time_col)
    return (
        df.join(slice_offsets, [*keys, "slice"])
        .withColumns(
            {
                "ordinal": F.col("rows_before") + F.row_number().over(slice_window),
                "next_time": F.coalesce(
                    F.lead(time_col).over(slice_window), "next_opens"
                ),
            }
        )
        .drop("slice", "rows_before", "next_opens")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per key, ordered by ``order_cols`` and including the current row.

    ``order_cols`` must be unique per key. Rows are split into range partitions of roughly equal size, and
    each partition is seeded with an offset row holding the aggregates of all preceding partitions.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def running_aggregates(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_func(name).over(frame) for name, agg_func in agg_funcs.items()
        }

    # Range boundaries are sampled, so checkpoint to ensure that both passes see the same partitioning.
    checkpointed = materialise(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    data_rows = checkpointed.withColumns({**sums, **maxima, "is_row": F.lit(True)})
    offset_rows = (
        data_rows.groupBy(*keys, "range")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            running_aggregates(Window.partitionBy(*keys).orderBy("range"), frame_end=-1)
        )
    )
    return (
        data_rows.unionByName(
            offset_rows.withColumn("is_row", F.lit(False)), allowMissingColumns=True
        )
        .repartitionById(max(checkpointed.rdd.getNumPartitions(), 1), "range")
        .withColumns(
            running_aggregates(
                Window.partitionBy("range", *keys).orderBy("is_row", *order_cols),
                frame_end=0,
            )
        )
        .filter("is_row")
        .drop("range", "is_row")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within each key by the integer ``score_col``, descending, with ties sharing a rank.

    Only a key's distinct scores are sorted together, not its rows. ``df`` is scanned twice.
    """
    score_window = Window.partitionBy(*keys).orderBy(F.desc(score_col))
    ranks = (
        df.groupBy(*keys, score_col)
        .count()
        .select(
            *keys,
            score_col,
            (F.sum("count").over(score_window) - F.col("count") + 1)
            .cast("int")
            .alias(rank_col),
        )
    )
    return df.join(ranks, [*keys, score_col])
