from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from dockpulse.llm import queries
from dockpulse.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    compute_text_statistics,
)
from dockpulse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from dockpulse.llm.scratch import stored
from dockpulse.session import create_local_dataframe
from dockpulse.sources.tables import table_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_counts(doc_id, text, *_):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_hand_computed_values(spark):
    [row] = compute_text_statistics(
        documents(spark, [(1, "a b c d e #\n\n \n\na b c d e <É>\nx\nx\nx ")])
    ).collect()
    assert [row[name] for name in COUNT_COLUMNS] == [1, 15, 17, 3, 1, 10]
    assert (row.n_lines, row.n_capitals, row.n_non_letters) == (5, 1, 3)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 3) == pytest.approx(2.366, abs=1e-3)


def test_mcd_is_robust_to_masking_by_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([0, 0, 5], covariance, 1500)
    outliers = rng.normal([3, -3, 5], 0.7, (500, 3))
    rows = [
        (group, list(x + 100 * group))
        for group in (0, 1)
        for x in np.vstack([inliers, outliers])
    ]
    points_df = create_local_dataframe(spark, rows, "group long, x array<double>")
    models_df = stored(
        fit_mcd(points_df, [1e-3] * 3, stored, support=0.6, max_steps=10)
    )

    for model in models_df.collect():
        cholesky_factor = np.zeros((3, 3))
        cholesky_factor[np.tril_indices(3)] = model.factor
        assert np.allclose(
            model.centre, inliers.mean(axis=0) + 100 * model.group, atol=0.1
        )
        assert np.allclose(
            cholesky_factor @ cholesky_factor.T, np.cov(inliers.T), rtol=0.15, atol=0.15
        )
    row = (
        with_mahalanobis_distance(points_df.join(models_df, "group"), 3)
        .filter(f"group = {model.group}")
        .first()
    )
    offset = np.subtract(row.x, row.centre)
    assert row.distance == pytest.approx(
        offset @ np.linalg.inv(cholesky_factor @ cholesky_factor.T) @ offset
    )


def test_detects_outliers_per_source_with_language_fallback(spark):
    rows = [(n, generate_text(n, 150), "en", "web") for n in range(60)]
    rows += [(n, generate_text(n, 150).upper(), "en", None) for n in range(100, 120)]
    rows += [(n, generate_text(n, 150), "en", "copies") for n in [200] * 20]
    rows += [(901, generate_text(1, 150).upper(), "en", "web")] * 500 + [
        (902, generate_text(2, 150), "en", None)
    ]
    rows += [
        (903, generate_text(3, 150).upper(), "en", "tiny"),
        (904, generate_text(4, 150).upper(), "xx", "web"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs_df, QualityRules(min_group_size=20))
    assert filtered_df.columns == docs_df.columns
    drop_counts = Counter(row[0] for row in rows) - Counter(
        row.doc_id for row in filtered_df.collect()
    )
    assert drop_counts == {901: 500, 902: 1, 903: 1}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = assess_quality(odd_docs).collect()
    expected = [reference_quality_counts(*row) for row in make_edge_case_rows()]
    assert sort_rows(
        [row[name] for name in COUNT_COLUMNS] for row in actual
    ) == sort_rows(expected)
    assert {row.doc_id for row in actual if not row.kept} == {None, 7, 8, 9, -4, 11, 12}
    assert all(row.kept != row.base_failed and row.distance is None for row in actual)
    assert assess_quality(no_docs).collect() == []


def test_query_matches_reference_counts_and_agrees_with_labels(
    spark, medium_tables, stored_docs
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_outliers(spark, medium_tables).collect()
    }
    assert sorted(row[:6] for row in rows_by_id.values()) == sorted(
        reference_quality_counts(doc["doc_id"], doc["text"]) for doc in stored_docs
    )
    labels = pq.read_table(table_path(medium_tables, "labels")).to_pylist()
    high_quality, low_quality = (
        [rows_by_id[label["doc_id"]] for label in labels if label["quality"] == value]
        for value in (1, 0)
    )
    assert np.mean([row.kept for row in high_quality if not row.base_failed]) > 0.97
    assert np.mean([row.kept for row in low_quality]) < 0.1
