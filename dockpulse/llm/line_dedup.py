"""Remove boilerplate by deduplicating lines that appear in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.documents import let
from dockpulse.llm.scratch import stored, workspace
from dockpulse.llm.text import (
    ASCII_WHITESPACE,
    DOCUMENT_KEY,
    ascii_lower,
    select_keyed_texts,
    split_lines,
    rewrite_documents,
)
from dockpulse.operators.joins import skew_join

# Lines are keyed by two 64-bit hashes; a single hash would collide in a corpus with billions of lines.
_LINE_KEY = ["line_high", "line_low"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the one with the largest ``doc_id``.

    Lines are compared after trimming whitespace and ASCII lowercasing. Lines shorter than ``min_length`` code points
    after trimming are always kept. Returns every row with its remaining ``text``, its original line count
    ``n_lines``, and ``n_dropped``.

    Null or empty text counts as one empty line, and a text becomes empty if all its lines are dropped. Documents are
    counted by distinct ``doc_id``, with null treated as a single id that sorts first. Rows that share an id count
    once, and all keep their lines if that id is the largest. Existing columns with the same names as the output
    columns are overwritten, and empty input returns an empty DataFrame.
    """
    with workspace(docs.sparkSession) as materialise:
        lines = materialise(_hash_lines(select_keyed_texts(docs), min_length))
        line_doc_pairs = lines.select(*_LINE_KEY, "doc_id").distinct()
        doc_counts = line_doc_pairs.groupBy(*_LINE_KEY).agg(
            F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
        )
        common_lines = doc_counts.filter(F.col("n_documents") >= min_documents)
        duplicate_lines = skew_join(lines, common_lines, _LINE_KEY).filter(
            "NOT doc_id <=> keeper"
        )
        dropped_positions = stored(
            duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("position").alias("dropped")
            )
        )
    return rewrite_documents(
        docs, dropped_positions, lambda text: let(split_lines(text), _reassemble_text)
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    stripped = F.transform(
        split_lines("text"), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE))
    )
    lines = texts.select(
        *DOCUMENT_KEY,
        F.posexplode(F.transform(stripped, ascii_lower)).alias("position", "key")
    )
    hashes = (
        F.xxhash64(F.lit(salt), "key").alias(name)
        for salt, name in enumerate(_LINE_KEY)
    )
    return lines.filter(F.length("key") >= min_length).select(
        *DOCUMENT_KEY, "position", *hashes
    )


def _reassemble_text(lines: Column) -> Column:
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.struct(
        F.concat_ws(
            "\n", F.transform(retained_positions, lambda position: lines[position])
        ).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
    )
