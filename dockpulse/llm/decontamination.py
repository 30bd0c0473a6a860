"""Detect benchmark contamination in training documents with spaced-seed hashing, allowing for word substitutions.

A seed is the hash of a word window under a fixed mask that ignores some positions. For any allowed set of
substitutions, at least one mask ignores all the substituted positions, so there are no false negatives. Document
seeds are joined with benchmark seeds, and each candidate is verified word by word over the whole window.
"""

import itertools
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.documents import let
from dockpulse.llm.batches import map_texts
from dockpulse.llm.scratch import Materialiser, stored, workspace
from dockpulse.llm.text import (
    ASCII_WHITESPACE,
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    exclude_documents,
)
from dockpulse.llm.word_arrays import (
    Words,
    make_translation_table,
    hash_window_positions,
    splitmix64_finalise,
)
from dockpulse.operators.joins import skew_join

_WINDOWS_SCHEMA = "doc_id long, text_hash long, start int, width int, phrase string, seeds array<long>"
_ASCII_SEPARATORS = make_translation_table(ASCII_WHITESPACE + string.punctuation)
# Non-ASCII whitespace and punctuation: Latin-1 symbols, general punctuation, and ideographic spaces and stops.
_OTHER_SEPARATORS = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)

_PROBE_SHIFTS = (0, 12, 24, 35)
_MIN_FILTER_BITS = 1 << 23
_MAX_FILTER_BITS = 1 << 29


@dataclass(frozen=True)
class SpacedSeeds:
    """Settings for matching ``window`` consecutive words to a benchmark item with up to ``substitutions`` mismatches.

    A shorter item is treated as a single window, with proportionally fewer substitutions allowed. Items with fewer
    than ``min_words`` words are ignored because they would cause false positives.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.substitutions <= self.window - 2
            and 2 <= self.min_words <= self.window
        ):
            raise ValueError(
                "a window needs at least min_words words, and two that are not substituted"
            )

    def hash_windows(self, word_hashes: np.ndarray, width: int) -> list[np.ndarray]:
        """Hash every window of ``width`` words, returning one array of seeds per mask.

        Positions are assigned round-robin to ``s + 2`` groups, so ``s`` substitutions leave at least two groups
        unchanged. Each mask is a pair of groups.
        """
        n_groups = width * self.substitutions // self.window + 2
        group_hashes = [
            hash_window_positions(word_hashes, range(offset, width, n_groups), width)
            for offset in range(n_groups)
        ]
        return [
            splitmix64_finalise(left + right + np.uint64(width))
            for left, right in itertools.combinations(group_hashes, 2)
        ]

    @property
    def n_fine_masks(self) -> int:
        return sum(math.comb(self.window, n) for n in range(self.substitutions + 1))

    def fine_seeds(self, phrase_col: str) -> Column:
        """Return the distinct seeds of ``phrase_col`` under every mask ignoring up to ``substitutions`` positions."""
        masks = (
            itertools.combinations(range(self.window), n)
            for n in range(self.substitutions + 1)
        )
        ignored_positions = F.lit(
            [list(mask) for mask in itertools.chain(*masks)]
        ).cast("array<array<int>>")

        def compute_seeds(words: Column) -> Column:
            def hash_with_mask(ignored: Column) -> Column:
                masked = F.transform(
                    words,
                    lambda word, i: F.when(F.array_contains(ignored, i), "").otherwise(
                        word
                    ),
                )
                return F.xxhash64(F.concat_ws(" ", masked))

            return F.array_distinct(F.transform(ignored_positions, hash_with_mask))

        return let(F.split(phrase_col, " "), compute_seeds)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return every document window that overlaps a benchmark item (``item_id``, ``text``).

    Each row has the document key, the window's ``start`` and ``width`` in words, and the ``item_id`` and number of
    ``substitutions`` of its closest match; ties go to the smallest id. Matching ignores case and punctuation. Null or
    empty texts on either side never match, and duplicate items do not affect the result.

    A Bloom filter of at most 64 MB prunes windows before the join, and phrases are deduplicated across documents and
    items before they are joined and verified. See :func:`find_candidate_pairs` for how similar items are handled.
    """
    items = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    with workspace(docs.sparkSession) as materialise:
        item_windows = _extract_windows(
            items, lambda words: _select_item_windows(words, seed_config)
        )
        item_windows = materialise(
            item_windows.groupBy("width", "phrase", "seeds").agg(
                F.min("doc_id").alias("item_id")
            )
        )
        seed_counts = dict(
            item_windows.groupBy("width").agg(F.sum(F.size("seeds"))).collect()
        )
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows, sum(seed_counts.values()))
        )
        candidates = materialise(
            _extract_windows(
                select_keyed_texts(docs),
                lambda words: _select_candidate_windows(
                    words, seed_config, list(seed_counts), bloom.value
                ),
            )
        )

        pairs = find_candidate_pairs(
            candidates.select("phrase", "seeds").distinct(),
            item_windows,
            seed_config,
            materialise,
        )
        verified = pairs.withColumn(
            "substitutions", _count_word_mismatches("phrase", "original")
        ).filter(
            F.col("substitutions") * seed_config.window
            <= F.col("width") * seed_config.substitutions
        )
        best_matches = verified.groupBy("phrase").agg(
            F.min(F.struct("substitutions", "item_id")).alias("match")
        )
        return stored(
            skew_join(candidates, best_matches, ["phrase"]).select(
                *DOCUMENT_KEY, "start", "width", "match.*"
            )
        )


def find_candidate_pairs(
    queries: DataFrame,
    item_windows: DataFrame,
    seed_config: SpacedSeeds,
    materialise: Materialiser,
) -> DataFrame:
    """Pair each query ``phrase`` with a bounded number of ``original`` benchmark phrases, including its closest match.

    Templated items share seeds with each other and with similar texts, which would cause a join explosion. For hot
    seeds (those with more benchmark phrases than there are fine masks), fine seeds are used as the join key instead.
    All benchmark phrases with the same fine seed differ from a query only at masked positions, so the first one is
    used as their representative.
    """
    seed = F.explode("seeds").alias("seed")
    query_seeds = queries.select("phrase", seed)
    item_seeds = item_windows.select(
        F.col("phrase").alias("original"), "width", "item_id", seed
    )
    hot_seeds = materialise(
        item_seeds.groupBy("seed")
        .count()
        .filter(F.col("count") > seed_config.n_fine_masks)
        .select("seed")
    )
    if hot_seeds.isEmpty():
        return query_seeds.join(item_seeds, "seed")

    def refine_hot_seeds(df: DataFrame, phrase_col: str) -> DataFrame:
        hot_rows = df.join(hot_seeds, "seed", "left_semi").drop("seed").distinct()
        return hot_rows.withColumn(
            "seed", F.explode(seed_config.fine_seeds(phrase_col))
        )

    first_item = F.min(F.struct("item_id", "original", "width")).alias("first")
    representatives = (
        refine_hot_seeds(item_seeds, "original")
        .groupBy("seed")
        .agg(first_item)
        .select("seed", "first.*")
    )
    coarse_pairs = skew_join(
        query_seeds, item_seeds.join(hot_seeds, "seed", "left_anti"), ["seed"]
    )
    return coarse_pairs.unionByName(
        skew_join(refine_hot_seeds(query_seeds, "phrase"), representatives, ["seed"])
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and the best-matching ``item_ids`` for each input row.

    The result depends only on the text, so null and duplicate ids do not affect it. An empty benchmark flags nothing.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    windows = F.collect_set(F.struct("start", "width"))
    word_positions = F.transform(
        windows,
        lambda window: F.sequence(window.start, window.start + window.width - 1),
    )
    overlaps = find_overlaps(docs, benchmark, seed_config).groupBy(*DOCUMENT_KEY)
    overlaps = overlaps.agg(
        F.size(F.array_distinct(F.flatten(word_positions))).alias("n"),
        F.collect_set("item_id").alias("items"),
    )
    return join_on_document_key(select_keyed_texts(docs).drop("text"), overlaps).select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.zeroifnull("n").cast("long").alias("n_overlap_words"),
        F.coalesce(F.sort_array("items"), F.array().cast("array<long>")).alias(
            "item_ids"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents in which :func:`find_overlaps` finds a benchmark overlap."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, seed_config))


# (window width, start position of each window, seed matrix with one row per window)
WindowSelection = tuple[int, np.ndarray, np.ndarray]


def _extract_windows(
    texts: DataFrame, select_windows: Callable[[Words], list[WindowSelection]]
) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> list:
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), _OTHER_SEPARATORS, " "
        )
        words = Words.of(normalised, _ASCII_SEPARATORS)
        chunks = []
        for width, positions, seeds in select_windows(words):
            text_indices = words.owners(positions)
            start = pa.array(positions - words.firsts[text_indices], pa.int32())
            seed_lists = pa.ListArray.from_arrays(
                np.arange(len(seeds) + 1) * seeds.shape[1], seeds.ravel().view(np.int64)
            )
            widths = pa.array(np.full(len(positions), width, np.int32))
            phrases = words.phrases(positions, width)
            key_columns = [batch[name].take(text_indices) for name in DOCUMENT_KEY]
            chunks.append([*key_columns, start, widths, phrases, seed_lists])
        return [pa.concat_arrays(column) for column in zip(*chunks, strict=True)] or [
            []
        ] * 6

    return map_texts(
        texts.withColumn("text", F.make_valid_utf8("text")),
        extract_batch,
        _WINDOWS_SCHEMA,
        slice_bytes=256 << 10,
    )


def _build_selection(
    width: int, positions: np.ndarray, seeds_by_mask: list[np.ndarray]
) -> WindowSelection:
    return (
        width,
        positions,
        np.column_stack([seeds[positions] for seeds in seeds_by_mask]),
    )


def _select_item_windows(
    words: Words, seed_config: SpacedSeeds
) -> list[WindowSelection]:
    hashes = words.hashes()
    short_item_starts = {
        width: words.firsts[:-1][words.counts == width]
        for width in range(seed_config.min_words, seed_config.window)
    }
    starts_by_width = short_item_starts | {
        seed_config.window: words.windows(seed_config.window)
    }
    return [
        _build_selection(width, starts, seed_config.hash_windows(hashes, width))
        for width, starts in starts_by_width.items()
        if len(starts)
    ]


def _select_candidate_windows(
    words: Words, seed_config: SpacedSeeds, widths: list[int], bloom: np.ndarray
) -> list[WindowSelection]:
    hashes, selections = words.hashes(), []
    for width in widths:
        seeds_by_mask = seed_config.hash_windows(hashes, width)
        positions = np.unique(
            np.concatenate(
                [_probe_bloom_filter(bloom, seeds) for seeds in seeds_by_mask]
            )
        )
        within_one_text = words.owners(positions) == words.owners(positions + width - 1)
        selections.append(
            _build_selection(width, positions[within_one_text], seeds_by_mask)
        )
    return selections


def _build_bloom_filter(item_windows: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of benchmark seeds as a byte array. Saturation only lets more windows into the join."""
    n_bits = min(
        max(1 << (64 * n_seeds).bit_length(), _MIN_FILTER_BITS), _MAX_FILTER_BITS
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    set_bits = item_windows.select(F.explode("seeds").alias("seed")).select(
        F.explode(probes).alias("bit")
    )
    blocks = (
        set_bits.groupBy(F.expr("int(bit div 64)"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit = (seeds >> shift).view(np.int64) & (8 * len(bloom) - 1)
        present = np.flatnonzero(bloom.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1)
        seeds, indices = seeds[present], indices[present]
    return indices


def _count_word_mismatches(left_col: str, right_col: str) -> Column:
    matches = F.zip_with(
        F.split(left_col, " "), F.split(right_col, " "), lambda a, b: a.eqNullSafe(b)
    )
    return F.size(F.filter(matches, lambda is_match: ~is_match))
