import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dockpulse.llm import queries
from dockpulse.llm.batches import to_buffers
from dockpulse.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from dockpulse.llm.lattice import Lattice, PieceTrie
from tests.comparison import executed_plan
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text


def segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = (word[:end] for end in range(1, len(word) + 1) if word[:end] in pieces)
    return [
        [pieces.index(prefix), *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :], pieces)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_file(queries.LANGUAGE_VOCABULARY)


@pytest.fixture(scope="module")
def language_model(spark, vocabulary):
    rows = [
        (n, generate_text(100 + n, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return fit_language_model(
        documents(spark, rows), vocabulary, documents_per_language=10
    )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([b"ab", b"ba", b"aba", b"abab", b"bbbb"])
    encoded_words = [b"ababa", b"b", b"abbbbab", b"\xff\x00ab"]
    weights = np.array([2, 1, 5, 3])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie)))
    likelihoods, counts = [], np.zeros(len(trie))
    for word, weight in zip(encoded_words, weights, strict=True):
        scored_paths = [
            (path, math.prod(probabilities[path]))
            for path in segmentations(word, trie.pieces)
        ]
        likelihoods.append(
            sum(path_probability for _, path_probability in scored_paths)
        )
        for path, path_probability in scored_paths:
            np.add.at(counts, path, weight * path_probability / likelihoods[-1])

    lattice = Lattice.of(trie, *to_buffers(pa.array(encoded_words)))
    assert np.allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    assert np.allclose(lattice.expected_counts(np.log(probabilities), weights), counts)


def test_prediction_uses_full_text_and_ignores_language_label(spark, language_model):
    rows = [
        (1, generate_text(1, 3000, "en") + " " + generate_text(2, 6000, "de"), "en"),
        (2, generate_text(3, 5, "ru").upper(), "de"),
        (3, generate_text(4, 300, "ru").replace(" ", "").replace("\n", ""), None),
        (4, "12 + 30 = 42 !", "en"),
        (5, "καλημέρα από την άλλη άκρη του κόσμου", "en"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents(spark, rows), language_model).collect()
    }
    assert [predictions[doc_id].lang_pred for doc_id in (1, 2, 3, 4)] == [
        "de",
        "ru",
        "ru",
        "und",
    ]
    assert (
        predictions[1].score > 0.99
        and predictions[4].score == 0
        and predictions[5].score < 0.01
    )


def test_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, language_model
):
    predictions = identify_languages(
        odd_docs, fit_language_model(odd_docs, vocabulary, rounds=1)
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        None,
        7,
        8,
        9,
    }
    assert [row.lang_pred for row in predictions if row.doc_id == 5] == ["ru"]
    empty_model = fit_language_model(no_docs, vocabulary)
    assert {
        row.lang_pred for row in identify_languages(odd_docs, empty_model).collect()
    } == {"und"}
    assert identify_languages(no_docs, language_model).collect() == []


def test_filter_keeps_requested_languages_and_preserves_columns(
    odd_docs, language_model
):
    filtered_df = filter_by_language(odd_docs, language_model, ["ru"])
    assert filtered_df.columns == odd_docs.columns
    assert {(row.doc_id, row.score) for row in filtered_df.collect()} == {
        (None, "score"),
        (5, "score"),
    }


def test_query_predicts_language_of_held_out_documents(
    spark, medium_tables, stored_docs
):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored_docs}
    predictions = queries.languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_filter_does_not_shuffle(odd_docs, language_model):
    assert "Exchange" not in executed_plan(filter_by_language(odd_docs, language_model))
