"""Compare the time-sliced sequence operators and joins with plain Python, using data skewed towards one hot key."""

import random
from datetime import timedelta
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from dockpulse.operators import sequences
from dockpulse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    as_of_join,
    lookup_join,
    skew_join,
)
from dockpulse.session import default_settings, create_local_dataframe
from tests.builders import at
from tests.comparison import assert_rows, executed_plan

_SCHEMA = "key string, time timestamp, value int"
_STEP_SECONDS = [1, 300, 300, 900, 900, 900, 901] * 4 + [4 * sequences.SLICE_SECONDS]


def _make_time_series(seed: int) -> list[tuple]:
    """Generate rows sorted by key and time, with runs of equal values and steps from one second to several slices."""
    rng, rows = random.Random(seed), []
    for key, size in [("hot", 600), ("mild", 60), ("single", 1)]:
        time, value = at("00:00"), None
        for _ in range(size):
            time += timedelta(seconds=rng.choice(_STEP_SECONDS))
            value = rng.choice([value] * 12 + [None, 1, 2])
            rows.append((key, time, value))
    return rows


def _group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, itemgetter(0))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _make_time_series(seed=1)


@pytest.fixture(scope="module")
def frame(spark, rows):
    return create_local_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), _SCHEMA
    )


@pytest.mark.parametrize("max_pause", [None, 900])
def test_runs_are_merged_across_slices(frame, rows, max_pause):
    expected = []
    for key, time, value in rows:
        run = expected[-1] if expected else None
        if (
            run
            and run[:2] == [key, value]
            and (max_pause is None or time - run[3] <= timedelta(seconds=max_pause))
        ):
            run[3:] = time, run[4] + 1
        else:
            expected.append([key, value, time, time, 1])
    assert_rows(
        sequences.find_runs(frame, ["key"], "time", "value", max_pause), expected
    )


def test_gaps_exclude_exact_threshold_and_ignore_duplicates(frame, rows):
    consecutive_pairs = (
        pair for group in _group_by_key(rows) for pair in pairwise(group)
    )
    expected = [
        (a[0], a[1], b[1])
        for a, b in consecutive_pairs
        if b[1] - a[1] > timedelta(seconds=900)
    ]
    assert_rows(sequences.find_gaps(frame.union(frame), ["key"], "time", 900), expected)


def test_adds_ordinal_and_next_time_per_key(frame, rows):
    expected = [
        (*row, index + 1, group[index + 1][1] if index + 1 < len(group) else None)
        for group in _group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_rows(sequences.with_ordinal_and_next_time(frame, ["key"], "time"), expected)


def test_running_aggregates_accumulate_across_range_partitions(spark, frame, rows):
    expected = []
    for group in _group_by_key(rows):
        values = [row[2] or 0 for row in group]
        for (key, *rest), total, peak in zip(
            group, accumulate(values), accumulate(values, max), strict=True
        ):
            expected.append((None if key == "mild" else key, *rest, total, peak))

    value = F.zeroifnull("value")
    with_null_key = frame.withColumn("key", F.nullif("key", F.lit("mild")))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sequences.with_running_aggregates(
            with_null_key, ["key"], ["time"], {"total": value}, {"peak": value}
        )
        assert_rows(actual, expected)
        assert (
            len(
                {
                    row.task
                    for row in actual.withColumn(
                        "task", F.spark_partition_id()
                    ).collect()
                }
            )
            > 3
        )


def test_ties_share_a_rank(spark):
    scores = create_local_dataframe(
        spark,
        [("a", 9), ("a", 5), ("a", 5), ("a", 0), ("b", 0)],
        "key string, score int",
    )
    ranked = sequences.with_rank(scores, ["key"], "score", "rank")
    assert_rows(
        ranked, [("a", 9, 1), ("a", 5, 2), ("a", 5, 2), ("a", 0, 4), ("b", 0, 1)]
    )


def test_as_of_join_matches_across_empty_slices(spark, frame, rows):
    versions = [
        (key, time, serial)
        for serial, (key, time, _) in enumerate(
            rows[30::45] * 2 + _make_time_series(2)[50::70]
        )
    ]
    expected = []
    for key, time, _ in rows * 2:
        candidates = [
            (since, serial)
            for version_key, since, serial in versions
            if version_key == key and since <= time
        ]
        expected.append((key, time, max(candidates)[1] if candidates else None))

    versions_df = create_local_dataframe(
        spark, versions, "key string, since timestamp, serial int"
    )
    actual = as_of_join(
        frame.union(frame), versions_df, ["key"], "time", ["since", "serial"]
    )
    assert_rows(actual.select("key", "time", "in_force.serial"), expected)


@pytest.mark.parametrize(
    ("limit", "strategy"), [("1000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, frame, rows, limit, strategy
):
    sizes = {"hot": 10, "single": 20, "unused": 30}
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined = lookup_join(
            frame,
            create_local_dataframe(spark, list(sizes.items()), "key string, size int"),
            ["key"],
            "left",
        )
    assert_rows(joined, [(*row, sizes.get(row[0])) for row in rows])
    assert strategy in executed_plan(joined)


def test_skew_join_splits_hot_key_in_self_join_with_aggregate(spark):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 20_000, numPartitions=4).withColumn(
        "key", F.least("id", F.lit(100))
    )
    with default_settings(spark, skew_settings):
        joined = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined)
    assert_rows(
        joined, [(min(n, 100), n, 1 if n < 100 else 19_900) for n in range(20_000)]
    )
