import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq

from dockpulse.llm import queries
from dockpulse.llm.decontamination import (
    SpacedSeeds,
    find_candidate_pairs,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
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
)


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def plain(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_at_least_one_spaced_seed_matches_after_any_two_substitutions():
    hashes = np.random.default_rng(0).integers(1, 2**63, 13, dtype=np.uint64)
    for positions in itertools.combinations(range(13), 2):
        mutated = hashes.copy()
        mutated[list(positions)] += np.uint64(1)
        assert np.equal(
            SpacedSeeds().hash_windows(hashes, 13),
            SpacedSeeds().hash_windows(mutated, 13),
        ).any()


def test_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    benchmark_items = [rng.choices("abc", k=30) for _ in range(10)]
    texts = [rng.choices("abc", k=rng.randint(0, 80)) for _ in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 12):
            best_match = min(
                (
                    sum(
                        a != b
                        for a, b in zip(
                            text[start : start + 13],
                            item[offset : offset + 13],
                            strict=True,
                        )
                    ),
                    item_id,
                )
                for item_id, item in enumerate(benchmark_items)
                for offset in range(len(item) - 12)
            )
            expected += [(doc_id, start, *best_match)] * (best_match[0] <= 2)

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = items(spark, [*enumerate(map(" ".join, benchmark_items))])
    overlaps_df = find_overlaps(docs_df, benchmark_df).select(
        "doc_id", "start", "substitutions", "item_id"
    )
    assert len(expected) > 20 and sort_rows(overlaps_df.collect()) == sort_rows(
        expected
    )


def make_templated_question(rng, width):
    """Generate a synthetic question from a template with four variable words, all ignored by the same seed mask."""
    return [
        f"gap{rng.randrange(25)}" if position in (0, 1, 4, 8) else f"word{position}"
        for position in range(width)
    ]


def test_finds_closest_match_among_templated_items(spark):
    rng = random.Random(1)
    benchmark_items = [make_templated_question(rng, 13) for _ in range(300)]
    benchmark_items += [[f"short{n}", *"b c d e f g h i".split()] for n in range(120)]
    texts = (
        [make_templated_question(rng, 13) for _ in range(200)]
        + benchmark_items[5::40]
        + ["a b c d e f g h i".split()]
    )
    texts.append("a b c x e f g h i".split())
    expected = []
    for doc_id, text in enumerate(texts):
        same_length_items = (
            (item_id, item)
            for item_id, item in enumerate(benchmark_items)
            if len(item) == len(text)
        )
        best_match = min(
            (sum(a != b for a, b in zip(text, item, strict=True)), item_id)
            for item_id, item in same_length_items
        )
        expected += [(doc_id, *best_match)] * (best_match[0] <= 2 * len(text) // 13)

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(
        docs_df, items(spark, [*enumerate(map(" ".join, benchmark_items))])
    )
    assert {row[1] for row in expected} == {0, 1, 2} and len(expected) < len(texts) - 1
    assert sort_rows(
        overlaps_df.select("doc_id", "substitutions", "item_id").collect()
    ) == sort_rows(expected)


def test_shared_seed_does_not_produce_cartesian_product(spark):
    def make_phrases(start, end):
        phrase_expr = "concat(id, ' b c d e f g h i j k l m') AS phrase"
        return spark.range(start, end).selectExpr(
            phrase_expr, "13 AS width", "id AS item_id", "array(0L) AS seeds"
        )

    pairs_df = find_candidate_pairs(
        make_phrases(1000, 2000), make_phrases(0, 1000), SpacedSeeds(), stored
    )
    assert [tuple(row) for row in pairs_df.groupBy("item_id").count().collect()] == [
        (0, 13 * 1000)
    ]


def test_flags_reformatted_reworded_and_short_benchmark_items(spark):
    long_item = plain(generate_text(1, 30, "de"))
    short_item = plain(generate_text(2, 9))
    tiny_item = plain(generate_text(3, 4))
    reworded = [
        "other" if position % 6 == 3 else word
        for position, word in enumerate(long_item)
    ]
    quotes = [
        "“" + " – ".join(long_item).replace("ü", "Ü") + "”",
        *map(" ".join, (reworded, short_item, tiny_item, long_item[:10])),
    ]
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(10 + n, 40)} {quote} {generate_text(20 + n, 40)}")
            for n, quote in enumerate(quotes)
        ],
    )
    benchmark_df = items(
        spark,
        [
            (n, " ".join(item))
            for n, item in enumerate((long_item, short_item, tiny_item))
        ],
    )
    assert sorted(map(tuple, flag_contaminated(docs_df, benchmark_df).collect())) == [
        (0, True, 30, [0]),
        (1, True, 30, [0]),
        (2, True, 9, [1]),
        (3, False, 0, []),
        (4, False, 0, []),
    ]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(5, 20, "ru")),
        *[(4, generate_text(3, 20, "de"))] * 2,
        (5, "ha " * 500),
    ]
    benchmark_df = with_conflicting_columns(items(spark, rows))
    flags = flag_contaminated(odd_docs, benchmark_df).collect()
    assert len(flags) == len(make_edge_case_rows())
    assert sorted((row.doc_id for row in flags if row.contaminated), key=str) == [
        12,
        3,
        5,
        None,
    ]
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert (
        clean_df.columns == odd_docs.columns
        and clean_df.count() == len(make_edge_case_rows()) - 4
    )
    assert drop_contaminated(odd_docs, items(spark, [])).count() == len(
        make_edge_case_rows()
    )
    assert flag_contaminated(no_docs, benchmark_df).collect() == []


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_tables, stored_docs
):
    texts = pq.read_table(table_path(medium_tables, "benchmark"))["text"].to_pylist()
    benchmark_pattern = re.compile("|".join(" ".join(plain(text)) for text in texts))
    expected = {
        doc["doc_id"]: bool(benchmark_pattern.search(" ".join(plain(doc["text"]))))
        for doc in stored_docs
    }
    assert any(expected.values())
    actual = queries.benchmark_overlaps(spark, medium_tables).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected
