import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from dockpulse.llm import queries
from dockpulse.llm.sharding import (
    MoveBucket,
    ShardQuotas,
    assign_shards,
    build_group_edges,
    measure_texts,
)
from dockpulse.session import create_local_dataframe
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_balanced_shards(rows, n_shards, slack):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += max(row["size"] or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
    mean_size = sum(shard_sizes.values()) / n_shards
    max_item_size = max(row["size"] or 0 for row in rows)
    assert set(shard_sizes) <= set(range(n_shards))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= slack * mean_size + max_item_size
        for shard in range(n_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_texts(docs_df, n_shards):
    items_df = measure_texts(docs_df)
    return assign_shards(
        items_df, build_group_edges(items_df, "digest"), n_shards
    ).collect()


def test_quotas_allow_swap_between_full_shards_and_reject_lowest_gain_move():
    forward_move = MoveBucket(5, 0, 1, 30)
    reverse_move = MoveBucket(5, 1, 0, 30)
    low_gain_move = MoveBucket(1, 0, 1, 30)
    assert ShardQuotas(95, 105, 0).grant(
        [100, 100], [forward_move, reverse_move, low_gain_move]
    ) == ({forward_move, reverse_move}, [100, 100])


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.builds(
            MoveBucket,
            st.integers(0, 9),
            st.integers(0, 3),
            st.integers(0, 3),
            st.integers(0, 9),
        ),
        max_size=30,
    )
)
def test_granted_moves_never_violate_quotas(buckets):
    _, loads = ShardQuotas(95, 105, 0).grant(
        [100] * 4, [bucket for bucket in buckets if bucket.source != bucket.target]
    )
    assert sum(loads) == 400 and 95 <= min(loads) and max(loads) <= 105


def test_colocates_communities_when_every_document_has_edges(spark):
    rng = random.Random(0)
    edges = [(n, n - n % 20 + rng.randrange(20)) for n in range(800) for _ in range(5)]
    items_df = create_local_dataframe(
        spark, [(n, rng.randint(50, 150)) for n in range(800)], "doc_id long, size long"
    )
    assignments = assign_shards(
        items_df,
        create_local_dataframe(spark, edges, "a long, b long"),
        4,
        slack=0.05,
        max_rounds=8,
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert_balanced_shards(assignments, 4, 0.05)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.15 * len(edges)


def test_splits_skewed_group_deterministically(spark):
    rows = [(n, generate_text(n if n % 3 else 0, 30)) for n in range(900)]
    assignments = shard_texts(documents(spark, rows), 8)
    assert_balanced_shards(assignments, 8, 0.01)
    assert sort_rows(assignments) == sort_rows(
        shard_texts(documents(spark, rows[::-1], partitions=5), 8)
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assignments = shard_texts(odd_docs, 2)
    assert_balanced_shards(assignments, 2, 0.01)
    expected = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row["size"]) for row in assignments) == sort_rows(
        expected
    )
    assert shard_texts(no_docs, 2) == []

    items_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(1, None), (2, -5), (3, 4), (None, 4)], "doc_id long, size long"
        )
    )
    edges_df = create_local_dataframe(
        spark, [(1, 1), (1, None), (1, 99), (1, 2), (2, 1)], "a long, b long"
    )
    assignments = assign_shards(items_df, edges_df, 2).collect()
    assert_balanced_shards(assignments, 2, 0)
    assert [(row.serial, row.range) for row in assignments] == [("serial", "range")] * 4


def test_query_colocates_duplicate_texts_in_balanced_shards(
    spark, medium_tables, stored_docs
):
    assignments = queries.balanced_shards(spark, medium_tables).collect()
    expected = [
        (
            doc["doc_id"],
            len(text_bytes := doc["text"].encode()) + 1,
            zlib.crc32(text_bytes),
        )
        for doc in stored_docs
    ]
    assert sorted(row[:3] for row in assignments) == sorted(expected)
    assert_balanced_shards(assignments, 16, 0.01)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {doc["text"] for doc in stored_docs}
    )
    shard_sizes = [
        sum(row["size"] for row in assignments if row.shard == shard)
        for shard in range(16)
    ]
    assert max(shard_sizes) < 1.05 * min(shard_sizes)
