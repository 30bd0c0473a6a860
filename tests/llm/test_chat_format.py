"""All conversations in these tests are synthetic, including the turn injection attempts."""

import hashlib
import itertools

from pyspark.sql import functions as F

from dockpulse.llm.chat_format import (
    PART_SCHEMA,
    audit_chats,
    format_chats,
    extract_masked_text,
    parse_turns,
    wrap_text_turns,
)
from dockpulse.session import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "What is <|image|> here?"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "text", "text": "A 🐈."},
        {"type": "video", "uri": "cat.mp4"},
        {"type": "audio", "seconds": float("inf")},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns_df = create_local_dataframe(
        spark, rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )
    [chat] = format_chats(turns_df).collect()
    assert chat.text == (
        "<|im_start|>user\nWhat is <\\|image|> here?\n<|image|>\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>\nA 🐈.\n<|attachment|>\n<|audio|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [(a.turn, a.uri, a.n_tokens) for a in chat.attachments] == [
        (0, "cat.png", 3),
        (0, "purr.wav", 38),
        (1, "cats.pdf", 512),
        (1, "cat.mp4", 1),
        (1, None, 1),
    ]
    assert all(
        chat.text.startswith(f"<|{a.type}|>", a.start)
        for a in chat.attachments
        if a.type != "video"
    )
    assert chat.attachment_tokens == 555
    assert [
        chat.text[span.start : span.start + span.length] for span in chat.loss_spans
    ] == ["A 🐈."]


def test_text_and_role_round_trip_without_special_token_injection(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<\\|",
        "$1",
        "\r\n",
        "é😀",
        "",
    ]
    texts = ["".join(triple) for triple in itertools.product(fragments, repeat=3)] + [
        "long <| " * 100_000
    ]
    rows = [
        row
        for n, text in enumerate(texts)
        for row in ((n, 0, text[:40], text), (n, 1, "assistant", text))
    ]
    text_col = F.col("text")
    formatted_df = format_chats(
        wrap_text_turns(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    )
    parsed_rows = formatted_df.select(
        "conv_id",
        text_col,
        parse_turns(text_col),
        extract_masked_text(text_col, F.col("loss_spans")),
    ).collect()
    assert len(parsed_rows) == len(texts)
    for n, chat_text, turns, masked_text in parsed_rows:
        assert list(map(tuple, turns)) == [
            (texts[n][:40], texts[n]),
            ("assistant", texts[n]),
        ]
        assert masked_text == texts[n] and chat_text.count("<|") == 4


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        *((1, 0, "user", text) for text in "baa"),
        (1, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [*rows, (None, 0, "assistant", "hi")], TURNS_SCHEMA
        )
    )
    actual = {
        row.conv_id: row[1:5]
        for row in audit_chats(format_chats(wrap_text_turns(turns_df))).collect()
    }
    assert actual == {
        1: (5, sha256("user\na\nuser\na\nuser\nb\n\n\nuser\nlast\n"), 0, sha256("")),
        None: (1, sha256("assistant\nhi\n"), 2, sha256("hi")),
    }
    assert (
        format_chats(
            wrap_text_turns(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_splits_long_conversation_into_segments_without_data_loss(spark):
    rows = [(7, n, "assistant", str(n)) for n in range(2500)]
    formatted_df = format_chats(
        wrap_text_turns(
            create_local_dataframe(spark, rows, TURNS_SCHEMA).repartition(4)
        )
    )
    assert formatted_df.count() == 3
    [audit] = audit_chats(formatted_df).collect()
    assert (audit.n_turns, audit.loss_sha256) == (
        2500,
        sha256("".join(map(str, range(2500)))),
    )
