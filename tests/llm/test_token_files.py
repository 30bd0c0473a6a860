import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockpulse.llm import queries
from dockpulse.llm.rans import BLOCK_IDS, CorruptFrameError, FrequencyTable
from dockpulse.llm.token_files import read_token_files, write_token_files
from dockpulse.llm.tokenising import TextEncoder
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.!1é的😀́",
    "a",
    "Ab",
    "s",
    "re",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_file(queries.TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(queries.tokenizer_file(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def skewed():
    ids = np.random.default_rng(0).zipf(1.3, 3 * BLOCK_IDS + 77) % 70_000
    table = FrequencyTable.from_counts(np.bincount(ids))
    return ids, table, table.encode(ids)


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "ids",
    [[], [5], [0] * BLOCK_IDS, [0] * 200_000 + [1], list(range(BLOCK_IDS + 1))],
    ids=len,
)
def test_frames_round_trip(ids):
    ids = np.array(ids, np.uint32)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=1))
    assert np.array_equal(table.decode(table.encode(ids)), ids)


def test_frame_compresses_near_entropy_and_supports_random_access(skewed):
    ids, table, frame = skewed
    counts = np.unique(ids, return_counts=True)[1]
    assert len(frame) < 1.03 * -(counts * np.log2(counts / len(ids))).sum() / 8
    for start, stop in (
        (0, None),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (3 * BLOCK_IDS + 5, None),
    ):
        assert np.array_equal(table.decode(frame, start, stop), ids[start:stop])


def test_corruption_is_detected_and_does_not_affect_other_blocks(skewed):
    ids, table, frame = skewed
    # Deliberately flip one bit in the first block's stream to simulate corruption.
    corrupt_frame = frame[:2000] + bytes([frame[2000] ^ 1]) + frame[2001:]
    assert np.array_equal(table.decode(corrupt_frame, BLOCK_IDS), ids[BLOCK_IDS:])
    mismatched_table = FrequencyTable.from_counts(np.ones(2))
    for case_table, case_frame in (
        (table, corrupt_frame),
        (table, frame[:99]),
        (mismatched_table, frame),
    ):
        with pytest.raises(CorruptFrameError):
            case_table.decode(case_frame)
    with pytest.raises(ValueError, match="no slot"):
        FrequencyTable.from_counts(np.array([1, 0, 1])).encode(np.array([1]))


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, odd_docs, tokenizer, tokenizer_path, tmp_path
):
    write_token_files(
        odd_docs, str(tmp_path), tokenizer_path, end_id=70_000, tokens_per_file=50_000
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 70_000])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in expected if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert len(list(tmp_path.glob("frames/*.parquet"))) > 1
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(odd_docs, str(tmp_path), tokenizer_path, end_id=2)


def test_distributes_heavily_duplicated_row_across_files(
    spark, tokenizer_path, tmp_path
):
    duplicates_df = documents(spark, [(1, "the same")] * 3000)
    write_token_files(
        duplicates_df, str(tmp_path), tokenizer_path, end_id=2, tokens_per_file=2500
    )
    assert len(list(tmp_path.glob("frames/*.parquet"))) == 4
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 9000, 3))


def test_handles_empty_input(no_docs):
    assert queries.export_tokens(no_docs).collect() == []


def test_query_matches_reference_tokenizer(
    spark, medium_tables, stored_docs, tokenizer
):
    expected, start = [], 0
    for doc in sorted(stored_docs, key=lambda doc: doc["doc_id"]):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_index(spark, medium_tables).collect()))
        == expected
    )
