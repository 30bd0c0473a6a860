"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "the ing th er on wh ou ly ed sh an ble".split(),
    "de": "sch ung keit ü ge ver ein ß ach tz ö lich".split(),
    "ru": "ст но ов ен ра ко ли ть ый пр ия же".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash row key size start position rank range shard score kept distance fingerprint dropped removed group x "
    "n_words copies epoch right_doc_id serial key_hash contaminated lang_pred a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic words grouped into sentences and lines. Different seeds produce no shared passages."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in random_words
    ).rstrip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from rows of id, text and optional language and source."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = create_local_dataframe(spark, rows_with_defaults, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return df.repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("unordered")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows, ids and texts."""
    return [
        (1, generate_text(1, 60), "en", "web"),
        (1, generate_text(1, 60), "en", "web"),
        (2, generate_text(1, 60), "en", "news"),
        (3, generate_text(3, 45, "de"), "de", None),
        (3, generate_text(4, 45, "de"), "de", None),
        (None, generate_text(5, 50, "ru"), "ru", "web"),
        (5, generate_text(5, 50, "ru"), None, "web"),
        (None, None, None, None),
        (7, None, "en", "web"),
        (8, "", "en", ""),
        (9, " \t\r\n\x0b\x0c", "en", "web"),
        (-4, "😀   \x00 É", "en", "web"),
        (2**63 - 1, generate_text(6, 60_000), "en", "books"),
        (11, "x" * 100_000, "en", "books"),
        (12, "ha " * 3000, "en", "books"),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
