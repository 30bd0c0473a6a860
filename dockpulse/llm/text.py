"""Column expressions for document words, lines and keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.joins import lookup_join

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc_id", "text_hash"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n", -1)


def ascii_lower(text: Column) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, ``text`` with nulls replaced by the empty string, and ``extra_cols``."""
    key = _document_key()
    return docs.select(
        *(key[name].alias(name) for name in DOCUMENT_KEY),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def join_on_document_key(
    df: DataFrame, metadata: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``metadata`` to ``df`` on ``DOCUMENT_KEY`` using null-safe equality.

    Per-document metadata grows with the corpus, so it is never broadcast, regardless of its size on disk.
    """
    return null_safe_join(df, metadata.hint("merge"), DOCUMENT_KEY, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys."""
    right_aliases = {name: f"right_{name}" for name in keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in ``keys``. The deduplication and join use one struct to share a shuffle."""
    return (
        _pack_rows(docs)
        .dropDuplicates(["key"])
        .join(_select_distinct_keys(keys).hint("merge"), "key", "left_semi")
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key is in ``keys``. No text is shuffled if the measured key set is small."""
    return lookup_join(
        _pack_rows(docs), _select_distinct_keys(keys), ["key"], "left_anti"
    ).select("row.*")


def rewrite_documents(
    docs: DataFrame, metadata: DataFrame, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields of the struct ``rewrite(text)``, which may reference ``metadata``, to every row of ``docs``.

    The new columns are appended at the end and replace any existing columns with the same names.
    """
    changes = F.explode(F.array(rewrite(F.coalesce("row.text", F.lit("")))))
    rewritten = join_on_document_key(
        _pack_rows(docs).select("key.*", "row"), metadata
    ).select("row", changes.alias("changes"))
    replaced_names = {
        name.lower() for name in rewritten.schema["changes"].dataType.names
    }
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in replaced_names
    )
    return rewritten.select(*passthrough_cols, "changes.*")


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside its key, so its column names cannot collide with an operator's."""
    return docs.select(_document_key().alias("key"), F.struct("*").alias("row"))


def _select_distinct_keys(df: DataFrame) -> DataFrame:
    # Stored columns are nullable. Without the coalesce, a join would cast the document key to match, adding a shuffle.
    text_hash = F.coalesce("text_hash", F.lit(0)).alias("text_hash")
    return df.select(F.struct("doc_id", text_hash).alias("key")).distinct()
