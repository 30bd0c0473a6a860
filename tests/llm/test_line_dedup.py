import hashlib
from collections import defaultdict

from dockpulse.llm import queries
from dockpulse.llm.line_dedup import drop_common_lines
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows


def reference_line_dedup(rows):
    def normalise_line(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalise_line(line)]
        return (
            len(normalise_line(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(docs_df):
    return sort_rows(
        drop_common_lines(docs_df)
        .select("doc_id", "text", "n_lines", "n_dropped")
        .collect()
    )


def test_keeps_common_line_only_in_document_with_highest_id(spark):
    footer = "All rights reserved."
    short_line = "Nineteen characters"
    rows = [
        (1, f"one\n{footer}\n{short_line}\n{footer}\n"),
        (None, f"\t{footer.upper()} \r"),
        (2, f"{short_line}\ntwo"),
        (9, f"{footer}\n{short_line}\n{footer}"),
    ]
    expected = [
        (1, f"one\n{short_line}\n", 5, 2),
        (None, "", 1, 1),
        (*rows[2], 2, 0),
        (*rows[3], 3, 0),
    ]
    assert run_line_dedup(documents(spark, rows)) == sort_rows(expected)


def test_case_folding_is_ascii_only_and_duplicate_rows_count_once(spark):
    line = "Été comme hiver, toujours"
    rows = [(1, line), (1, line), (1, line), (2, line), (3, line.lower())]
    assert {
        row.n_dropped for row in drop_common_lines(documents(spark, rows)).collect()
    } == {0}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert run_line_dedup(odd_docs) == sort_rows(
        reference_line_dedup(make_edge_case_rows())
    )
    assert {
        (row.dropped, row["a.b"]) for row in drop_common_lines(odd_docs).collect()
    } == {("dropped", "a.b")}
    assert drop_common_lines(no_docs).collect() == []


def test_query_matches_brute_force(spark, medium_tables, stored_docs):
    expected = [
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in reference_line_dedup(
            [(doc["doc_id"], doc["text"]) for doc in stored_docs]
        )
    ]
    assert any(row[2] for row in expected)
    assert sort_rows(queries.common_lines(spark, medium_tables).collect()) == sort_rows(
        expected
    )
