"""Filter out documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.documents import let
from dockpulse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from dockpulse.llm.scratch import stored, workspace
from dockpulse.llm.text import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    split_lines,
    total,
    exclude_documents,
    split_words,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WIDTH = 5

# Feature expressions, transformed to be approximately normal, mapped to their minimum standard deviations.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}

# The word count at which sampling noise in a text's statistics equals the variation between documents.
_NOISY_WORDS = 50


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules and settings for the subsequent outlier test.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its
    words in repeated 5-grams. A text that passes is an outlier if its squared Mahalanobis distance exceeds the
    ``confidence`` quantile. Estimates use the ``support`` fraction of a group of at least ``min_group_size`` texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    confidence: float = 0.9999
    support: float = 0.6
    min_group_size: int = 50
    max_steps: int = 6


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return the document key, ``lang``, ``source`` and word, character and non-blank line counts for each row.

    ``n_dup_lines`` counts duplicates of an earlier line, and ``n_repeat_words`` counts words in a repeated 5-gram.
    """

    def compute_word_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def compute_line_stats(lines: Column) -> Column:
        n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines")
        )

    id_cols = [*DOCUMENT_KEY, "lang", "source"]
    counts = select_keyed_texts(docs, "lang", "source").select(
        *id_cols,
        let(split_words("text"), compute_word_stats).alias("words"),
        let(
            F.filter(split_lines("text"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_stats,
        ).alias("lines"),
        F.regexp_count("text", F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]")).alias("n_non_letters"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    flattened = counts.select("*", "words.*", "lines.*").drop("words", "lines")
    return flattened.select(
        *id_cols,
        *(
            F.col(name).cast("long")
            for name in flattened.columns
            if name not in id_cols
        ),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return :func:`compute_text_statistics` plus ``base_failed``, squared ``distance`` and ``kept`` per input row.

    Texts that pass the base rules are scored against the minimum covariance determinant (MCD) estimate for their
    language and source, falling back to the language-wide estimate if that group is too small. If both groups are
    too small, the texts are kept with a null distance.

    Null or empty text has no words and fails the base rules. A null language or source is a regular grouping value.
    Texts are deduplicated before fitting so that duplicates cannot bias the estimate, but every row is still
    assessed. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    is_too_short = F.col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    statistics = stored(compute_text_statistics(docs)).withColumn(
        "base_failed", is_too_short | is_repetitive
    )
    features = statistics.withColumn(
        "x", F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURES)))
    )

    group_keys = {"own": _group_hash("lang", "source"), "pooled": _group_hash("lang")}
    with workspace(docs.sparkSession) as materialise:
        exploded_groups = F.explode(F.array(*group_keys.values())).alias("group")
        points = materialise(
            features.filter("NOT base_failed")
            .select(exploded_groups, "text_hash", "x")
            .distinct()
        )
        models = fit_mcd(
            points,
            list(_FEATURES.values()),
            materialise,
            rules.support,
            rules.max_steps,
        )
        models = stored(models.filter(F.col("n") >= rules.min_group_size))

    for name, group_key in group_keys.items():
        model = models.select("group", F.struct("centre", "factor").alias(name))
        features = features.withColumn("group", group_key).join(model, "group", "left")
    features_with_model = features.withColumn("model", F.coalesce(*group_keys)).select(
        *statistics.columns, "x", "model.*"
    )
    is_outlier = F.zeroifnull("distance") > chi_square_quantile(
        rules.confidence, len(_FEATURES)
    )
    return (
        with_mahalanobis_distance(features_with_model, len(_FEATURES))
        .select(
            *statistics.columns,
            F.expr(f"distance * n_words / (n_words + {_NOISY_WORDS})").alias(
                "distance"
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop documents that have any row rejected by :func:`assess_quality`."""
    return exclude_documents(docs, assess_quality(docs, rules).filter("NOT kept"))


def _group_hash(*columns: str) -> Column:
    """Hash ``columns`` into a group key. Null indicators are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have no repeats, in which case the sort is skipped."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WIDTH))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(_REPEAT_WIDTH)
                ),
            )
        )

    def count_words_in_repeats(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
            )
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(let(sorted_ngrams, find_repeat_starts), count_covered_words),
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WIDTH), build_ngram
    )
    return F.when(
        F.size(words) > _REPEAT_WIDTH, let(ngrams, count_words_in_repeats)
    ).otherwise(0)
