"""Mix sources in given proportions, with word-level precision.

Each document gets a pseudo-random sampling key, and each source is read repeatedly in key order until its word budget
is reached. A source therefore contributes zero or more full epochs, then a partial epoch whose last document is
truncated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.numbers import finite_or_null
from dockpulse.llm.prefix_sums import with_exclusive_prefix_sum
from dockpulse.llm.scratch import stored, workspace
from dockpulse.llm.text import WORD_PATTERN, null_safe_join, text_or_empty


@dataclass(frozen=True)
class Mixture:
    """Settings for a mix of ``scale`` times the corpus word count, with at most ``max_epochs`` epochs per source.

    ``weights`` has ``source`` and ``weight`` columns. Weights are summed per source, and sources without a positive
    weight are excluded. ``seed`` determines the sampling order of the documents.
    """

    weights: DataFrame
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def build_cyclic_weights(docs: DataFrame, pattern: list[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern`` over the sources in ``docs``, sorted by code point, nulls last."""
    sources = stored(docs.select("source").distinct()).withColumn(
        "unnamed", F.isnull("source")
    )
    ranked = with_exclusive_prefix_sum(
        sources, [], ["unnamed", "source"], F.lit(1), "rank"
    )
    return ranked.select(
        "source",
        F.lit(pattern)[(F.col("rank") % len(pattern)).cast("int")].alias("weight"),
    )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and words ``taken`` per input row.

    The total word budget is allocated to sources by weight. Any excess over a source's epoch limit is redistributed
    to the others, and each source contributes its ``target``, rounded to a whole word. The result is deterministic
    regardless of partitioning.

    Null text has size 0, and a null source is treated as a separate source. Duplicate rows (same id, text and source)
    are each counted and sampled identically, so a cutoff that falls among them can miss the target by less than one
    word per row. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    doc_sizes = _count_document_words(docs, mixture)
    joined = null_safe_join(doc_sizes, _cuts(doc_sizes, mixture), ["source"])
    n_sampled_words = F.col("epochs") * F.col("size") + F.least(
        "size", _last_epoch_words()
    )
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample ``docs`` according to :func:`plan_mix`, emitting each row once per epoch that includes it.

    The document at a source's cutoff has its ``text`` truncated after the last sampled word. Rows with no words are
    never emitted.
    """
    cutoffs = _cuts(_count_document_words(docs, mixture), mixture)
    keyed_docs = docs.filter(text_or_empty().rlike(WORD_PATTERN)).select(
        "source", _sampling_key(mixture), F.struct("*").alias("row")
    )
    in_partial_epoch = F.coalesce(_last_epoch_words() > 0, F.lit(True)).cast("long")
    copies = null_safe_join(keyed_docs, cutoffs, ["source"]).withColumn(
        "copies", F.col("epochs") + in_partial_epoch
    )
    copies = copies.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )

    words_with_whitespace = F.regexp_extract_all(
        "row.text", F.lit(rf"\G\s*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.concat_ws(
        "", F.slice(words_with_whitespace, 1, F.col("cut_words").cast("int"))
    )
    is_cutoff_row = (F.col("epoch") > F.col("epochs")) & (
        F.col("key") == F.col("cut_key")
    )
    text = F.when(is_cutoff_row, truncated_text).otherwise(F.col("row.text"))
    return copies.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _sampling_key(mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed), "doc_id", text_or_empty()).alias("key")


def _count_document_words(docs: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return stored(
        docs.select(
            "doc_id", "source", _sampling_key(mixture), word_count.alias("size")
        )
    )


def _last_epoch_words() -> Column:
    """Return the number of words sampled from a document in the partial epoch; null means the whole document."""
    word_limit = F.when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(
        0
    )
    return F.when(F.col("key") < F.col("cut_key"), None).otherwise(word_limit)


def _cuts(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and partial-epoch cutoff (``cut_key``, ``cut_words``)."""
    with workspace(doc_sizes.sparkSession) as materialise:
        key_sizes = doc_sizes.groupBy("source", "key").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
        key_sizes = materialise(key_sizes)
        weights = mixture.weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = materialise(
            null_safe_join(
                sources,
                weights.filter(finite_or_null(F.col("weight")) > 0),
                ["source"],
                "left",
            )
        )

        max_words = F.col("source_size") * float(mixture.max_epochs)
        allocation = F.zeroifnull("weight") * _solve_words_per_weight(
            sources, max_words, mixture
        )
        budget = F.least(F.round("target"), F.floor(max_words)).cast("long")
        budgets = (
            sources.withColumn("target", F.least(allocation, max_words))
            .withColumn("budget", budget)
            .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
            .selectExpr(
                "source",
                "source_size",
                "target",
                "epochs",
                "budget - epochs * source_size AS rest",
            )
        )
        cumulative_sizes = with_exclusive_prefix_sum(
            key_sizes, ["source"], ["key"], F.col("size"), "before", materialise
        )
        cutoffs = null_safe_join(cumulative_sizes, budgets, ["source"]).filter(
            "before <= rest AND rest < before + size"
        )
        cutoffs = cutoffs.selectExpr(
            "source", "key AS cut_key", "(rest - before) div n_rows AS cut_words"
        )
        return stored(null_safe_join(budgets, cutoffs, ["source"], "left"))


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, mixture: Mixture
) -> float:
    """Solve for words per unit weight by water-filling: raise the rate until capped sources' excess is reallocated."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (mixture.scale * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= rate
        ):
            return rate
        rate = next_rate
