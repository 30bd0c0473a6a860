"""Group near-duplicate documents by the SimHash of their word shingles (Charikar, 2002; Manku et al., 2007)."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import (
    slice_by_size,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    ship_library,
)
from dockpulse.llm.bit_slices import find_spanning_edges
from dockpulse.llm.components import connected_components
from dockpulse.llm.scratch import stored, workspace
from dockpulse.llm.text import DOCUMENT_KEY, select_keyed_texts, select_one_row_per_key
from dockpulse.llm.word_arrays import Words, make_translation_table
from dockpulse.operators.joins import skew_join

_LOWER_CASE = make_translation_table(lower=True)
_HASH_SEED = 42
_MEAN_BUCKET_SIZE = 256
_FINGERPRINTS_PER_BATCH = 1 << 16


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's key and SimHash ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"], _LOWER_CASE)
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        first_word_indices = concat_ranges(words.firsts[:-1], n_shingles)
        starts = words.edges[first_word_indices] + 1
        ends = words.edges[first_word_indices + np.repeat(widths, n_shingles)]
        data = words.data.tobytes()
        hash_fn = xxhash.xxh64_intdigest
        shingle_spans = zip(starts.tolist(), ends.tolist(), strict=True)
        hashes = [hash_fn(data[start:end], _HASH_SEED) for start, end in shingle_spans]
        return [
            batch["doc_id"],
            batch["text_hash"],
            _majority_bits(np.array(hashes, "<u8"), n_shingles),
        ]

    return map_texts(
        select_keyed_texts(docs),
        fingerprint_batch,
        "doc_id long, text_hash long, fingerprint long",
        256 << 10,
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 8192
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct fingerprints within Hamming distance ``radius``.

    The edges give the same connected components as the full set of matching pairs. Every matching pair agrees under
    at least one LSH mask, so it shares a bucket. Buckets larger than ``tile_size`` are split into tiles, and each pair
    of tiles is compared in its own cell. No match is missed, no task holds more than two tiles, and each cell emits at
    most one edge per member.
    """
    masks = F.lit(_build_lsh_masks(fingerprints.count(), radius)).cast("array<long>")
    entries = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    )
    entries = entries.selectExpr("fingerprint", "table", "fingerprint & mask AS bucket")
    buckets = entries.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    oversized_buckets = buckets.filter("n_tiles > 1")

    tile = F.pmod(F.xxhash64("fingerprint"), "n_tiles")
    other_tiles = F.array_remove(F.sequence(F.lit(0), F.col("n_tiles") - 1), tile)
    cell_ids = F.transform(
        other_tiles,
        lambda other: F.least(tile, other) * F.col("n_tiles") + F.greatest(tile, other),
    )
    cells = (
        skew_join(entries, oversized_buckets, ["table", "bucket"], "left")
        .withColumn("cell", F.explode_outer(cell_ids))
        .groupBy("table", "bucket", "cell")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for start, end in slice_by_size(sizes, _FINGERPRINTS_PER_BATCH):
                members = batch["members"][start:end].flatten().to_numpy()
                a, b = find_spanning_edges(
                    members.view(np.uint64),
                    lengths_to_offsets(sizes[start:end]),
                    radius,
                )
                yield pa.record_batch({"a": members[a], "b": members[b]})

    ship_library(fingerprints.sparkSession)
    return cells.select("members").mapInArrow(find_edges, "a long, b long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and whether it ``is_first`` in its group.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest ``doc_id`` in the
    connected component. Texts without words all have fingerprint 0 and are grouped like any others. Duplicate rows get
    the same result. Null ids sort last, and ties are broken by text hash. Other columns are ignored, and empty input
    returns an empty result.
    """
    fingerprints = stored(fingerprint_texts(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    with workspace(docs.sparkSession) as materialise:
        distinct = materialise(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            link_fingerprints(distinct.select("fingerprint"), radius), materialise
        )
        with_roots = distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = materialise(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
        groups = stored(
            skew_join(with_roots.drop("first"), representatives, ["root"]).drop("root")
        )
    return fingerprints.join(groups, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each group from :func:`find_near_duplicate_groups`."""
    return select_one_row_per_key(
        docs, find_near_duplicate_groups(docs, shingle_words, radius).filter("is_first")
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of the hashes in each consecutive group, using per-byte histograms."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    group_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(group_offsets + values, minlength=256 * len(counts))
        for values in byte_columns
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _build_lsh_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build signed 64-bit masks such that fingerprints within Hamming distance ``radius`` agree under at least one.

    The bits are split into ``radius + bands_per_mask`` interleaved bands, and each combination of ``bands_per_mask``
    bands forms a mask. Larger inputs get wider masks, which keeps buckets small without changing the result.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be between 0 and 31")
    bands_per_mask = next(
        (
            n
            for n in (1, 2)
            if n_fingerprints >> (64 * n // (radius + n)) <= _MEAN_BUCKET_SIZE
        ),
        3,
    )
    bands = [
        sum(1 << bit for bit in range(start, 64, radius + bands_per_mask))
        for start in range(radius + bands_per_mask)
    ]
    return [
        (sum(selected) + (1 << 63)) % (1 << 64) - (1 << 63)
        for selected in itertools.combinations(bands, bands_per_mask)
    ]
