from collections import Counter

import pytest

from dockpulse.llm import queries
from dockpulse.llm.mixing import Mixture, build_cyclic_weights, mix_sources, plan_mix
from dockpulse.session import create_local_dataframe
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)


def weights(spark, *rows):
    return create_local_dataframe(spark, rows, "source string, weight double")


def sum_by_key(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", "en", source) for source in ("a", None, "😀", "B", "￿", "a")]
    )
    assert dict(build_cyclic_weights(docs_df, [3.0, 1.0, 2.0]).collect()) == {
        "B": 3,
        "a": 1,
        "￿": 2,
        "😀": 3,
        None: 1,
    }


def test_plan_meets_word_budgets_exactly_and_redistributes_excess(spark):
    sources = ["small"] * 10 + ["middle"] * 40 + ["large"] * 140 + ["unwanted"] * 10
    rows = [(n, generate_text(n, 7), "en", source) for n, source in enumerate(sources)]
    weights_df = weights(
        spark, ("small", 5), ("middle", 1), ("large", 1), ("absent", 9)
    )
    mixture = Mixture(weights_df, scale=0.73, max_epochs=2)
    plan = plan_mix(documents(spark, rows), mixture).collect()
    targets = {"small": 140, "middle": 441, "large": 441, "unwanted": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan) == targets
    assert {row.taken for row in plan if row.source == "middle"} == {7, 14}
    assert sort_rows(
        plan_mix(documents(spark, rows[::-1], partitions=7), mixture).collect()
    ) == sort_rows(plan)


def test_mixed_word_counts_match_plan(spark):
    rows = [(n, " " + generate_text(n, 20 + n), "en", "ab"[n % 2]) for n in range(60)]
    docs_df = documents(spark, rows)
    mixture = Mixture(weights(spark, ("a", 5), ("b", 1)), scale=1.4)
    mixed_rows = mix_sources(docs_df, mixture).collect()
    planned_word_counts = sum_by_key(
        (row.doc_id, row.taken) for row in plan_mix(docs_df, mixture).collect()
    )
    assert (
        sum_by_key((row.doc_id, len(words(row.text))) for row in mixed_rows)
        == planned_word_counts
    )
    assert all(rows[row.doc_id][1].startswith(row.text) for row in mixed_rows)
    assert sum(row.text != rows[row.doc_id][1] for row in mixed_rows) == 2


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mixture = queries.build_default_mixture(odd_docs)
    plan = plan_mix(odd_docs, mixture).collect()
    expected = [
        (doc_id, source, len(words(text)))
        for doc_id, text, _, source in make_edge_case_rows()
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected)
    targets = {row.source: row.target for row in plan}
    assert sum_by_key((row.source, row.taken) for row in plan) == pytest.approx(
        targets, abs=0.5
    )
    mixed_df = mix_sources(odd_docs, mixture)
    assert mixed_df.columns == odd_docs.columns
    assert sum(len(words(row.text)) for row in mixed_df.collect()) == sum(
        row.taken for row in plan
    )
    assert plan_mix(no_docs, queries.build_default_mixture(no_docs)).collect() == []


def test_query_allocates_150_percent_of_corpus_with_two_epoch_cap(
    spark, medium_tables, stored_docs
):
    source_sizes = sum_by_key(
        (doc["source"], len(words(doc["text"]))) for doc in stored_docs
    )
    remaining_weights = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(source_sizes))
    }
    targets = {}
    while remaining_weights:
        rate = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if weight * rate > 2 * source_sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * rate, 2 * source_sizes[source]
            )

    plan = queries.source_mix(spark, medium_tables).collect()
    assert len(plan) == len(stored_docs) and all(
        0 <= row.taken <= 2 * row["size"] for row in plan
    )
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan) == pytest.approx(
        targets, abs=0.5
    )
