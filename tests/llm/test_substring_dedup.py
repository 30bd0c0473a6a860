import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dockpulse.llm import queries, substring_dedup
from dockpulse.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)


def reference_substring_dedup(rows, k=20):
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        doc_words, removed_positions = words(text), set()
        for start in range(len(doc_words) - k + 1):
            ngram = tuple(doc_words[start : start + k])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + k))
            seen_ngrams.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(doc_words),
            len(removed_positions),
        )
    return [results[row[:2]] for row in rows]


def run_substring_dedup(docs_df, k=20):
    return sort_rows(
        remove_repeated_spans(docs_df, k)
        .select("doc_id", "text", "n_words", "n_removed")
        .collect()
    )


def test_compacts_paths_up_to_branch_points(spark):
    passage = words(generate_text(0, 300))
    rows = [
        (1, " ".join(["intro", *passage])),
        (2, "\n".join([*passage, "end"])),
        (3, " ".join(passage[:100])),
    ]
    spans_df = find_repeated_spans(documents(spark, rows)).select(
        "doc_id", "start", "length", "source.doc_id", "source.start"
    )
    assert sort_rows(spans_df.collect()) == sort_rows(
        [
            (1, 1, 100, 1, 1),
            (2, 0, 100, 1, 1),
            (3, 0, 100, 1, 1),
            (1, 82, 219, 1, 82),
            (2, 81, 219, 1, 82),
        ]
    )


@pytest.mark.parametrize("k", [1, 7, 20])
def test_overlapping_and_periodic_passages_match_brute_force(spark, k):
    rng = random.Random(k)
    passages = [words(generate_text(seed, 80)) for seed in range(5)]

    def sample_fragment():
        start = rng.randrange(60)
        return rng.choice(
            [
                rng.choice(passages)[start : start + rng.randint(k - 1, 45)],
                rng.choices("ab", k=rng.randint(0, 60)),
                rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(1, 25),
            ]
        )

    rows = [
        (
            n,
            " ".join(
                word for _ in range(rng.randint(0, 5)) for word in sample_fragment()
            ),
        )
        for n in range(200)
    ]
    assert run_substring_dedup(documents(spark, rows), k) == sort_rows(
        reference_substring_dedup(rows, k)
    )


def test_detects_hash_collision_and_retries_with_new_seed(spark, monkeypatch):
    original_arc_visits = substring_dedup._arc_visits
    seeds = []

    def inject_collision(texts, k, seed, store):
        seeds.append(seed)
        colliding_values = {"start": 0, "n_edges": 1, "minimiser": 7, "label": 7}
        return (
            original_arc_visits(texts, k, seed, store)
            if seed
            else texts.withColumns(
                {name: F.lit(value) for name, value in colliding_values.items()}
            )
        )

    monkeypatch.setattr(substring_dedup, "_arc_visits", inject_collision)
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30)),
        (3, generate_text(2, 30)),
    ]
    assert run_substring_dedup(documents(spark, rows)) == sort_rows(
        reference_substring_dedup(rows)
    )
    assert seeds == [0, 1]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert run_substring_dedup(odd_docs) == sort_rows(
        reference_substring_dedup(make_edge_case_rows())
    )
    assert remove_repeated_spans(no_docs).collect() == []


def test_query_matches_brute_force(spark, medium_tables, stored_docs):
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_words, n_removed in reference_substring_dedup(
            [(doc["doc_id"], doc["text"]) for doc in stored_docs]
        )
    ]
    assert sort_rows(
        queries.repeated_passages(spark, medium_tables).collect()
    ) == sort_rows(expected)
