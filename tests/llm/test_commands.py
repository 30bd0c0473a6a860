"""Run each CLI command on a small corpus and check the result written to its output path."""

import shlex

import pytest

from dockpulse.cli import main
from dockpulse.llm import queries
from dockpulse.llm.commands import COMMANDS
from dockpulse.session import create_local_dataframe
from tests.llm.corpora import documents, generate_text

# Command name -> (CLI options, SQL filter on the output, expected count of matching rows).
_CASES = {
    "dedup-lines": (
        "--documents {root}/docs --min-documents 2",
        "n_dropped > 0 AND source = 'web'",
        1,
    ),
    "dedup-passages": ("--documents {root}/docs", "text = '' AND source = 'web'", 1),
    "dedup-documents": ("--documents {root}/docs", "true", 3),
    "filter-languages": (
        "--documents {root}/docs --labelled {root}/docs --vocabulary {pieces} --keep de",
        "true",
        1,
    ),
    "filter-quality": ("--documents {root}/docs", "true", 3),
    "decontaminate": (
        "--documents {root}/docs --benchmark {root}/benchmark",
        "true",
        2,
    ),
    "mix": (
        "--documents {root}/docs --weights {root}/weights.csv --scale 2",
        "true",
        8,
    ),
    "shard": ("--documents {root}/docs --shards 2", "slot = 0", 2),
    "write-tokens": (
        "--documents {root}/docs --tokenizer {tokenizer} --end-id 0",
        "size(doc_ids) = 4",
        1,
    ),
    "format-chats": ("--turns {root}/turns", "size(loss_spans) = 1", 1),
}


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus-commands")
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200)),
        (3, generate_text(3, 200, "de"), "de"),
        (4, generate_text(4, 5)),
    ]
    documents(spark, rows).write.parquet(f"{root}/docs")
    create_local_dataframe(
        spark, [(1, generate_text(1, 20))], "item_id long, text string"
    ).write.parquet(f"{root}/benchmark")
    synthetic_turns_df = create_local_dataframe(
        spark,
        [(1, 0, "assistant", "Hi")],
        "conv_id long, turn long, role string, text string",
    )
    synthetic_turns_df.write.parquet(f"{root}/turns")
    (root / "weights.csv").write_text("source,weight\nweb,1\n")
    vocabulary_path, tokenizer_path = map(
        queries.tokenizer_file, (queries.LANGUAGE_VOCABULARY, queries.TOKENIZER)
    )
    return {"root": root, "pieces": vocabulary_path, "tokenizer": tokenizer_path}


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_command_writes_expected_output(spark, places, tmp_path, name):
    options, condition, expected_count = _CASES[name]
    main(
        [name, *shlex.split(options.format(**places)), "--output", f"{tmp_path}/out"],
        COMMANDS,
    )
    output_dir = "out/frames" if name == "write-tokens" else "out"
    assert (
        spark.read.parquet(f"{tmp_path}/{output_dir}").filter(condition).count()
        == expected_count
    )
