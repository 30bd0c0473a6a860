"""Deduplicate repeated passages by compacting the corpus's De Bruijn graph.

Each word k-gram is an edge from the node of its first ``k - 1`` words to the node of its last ``k - 1``, and a document
is a walk through the graph. Repeated passages are the paths whose edges are traversed more than once.

1. Split the walks into *segments* of edges that share a minimiser (Chikhi et al., 2016). Identical edges have the same
   minimiser, so segments whose minimiser occurs only once contain no duplicates and are dropped.
2. If all segments of a minimiser are identical, they contain no branches and each stays a single *arc*. Otherwise,
   every edge becomes its own arc. Arcs that occur at least twice form the repeated subgraph.
3. Use joins to merge arcs at the nodes where no walk enters or leaves. This yields the maximal non-branching paths, or
   *unitigs*. Each is identified by its source, the location of its first occurrence.
4. Verify the words of every occurrence against the source, so that a hash collision in the graph cannot remove text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.documents import let
from dockpulse.llm.batches import map_texts
from dockpulse.llm.scratch import Materialiser, stored, workspace
from dockpulse.llm.text import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    rewrite_documents,
    split_words,
)
from dockpulse.llm.word_arrays import Words, hash_window_positions, splitmix64_finalise

_STRETCHES = (
    "doc_id long, text_hash long, start int, n_edges int, minimiser long, label long"
)
_ARC = ["minimiser", "label", "n_edges"]
_ATTEMPTS = 3


def find_repeated_spans(docs: DataFrame, k: int = 20) -> DataFrame:
    """Find all occurrences of repeated non-branching paths of at least ``k`` words, verified against their sources.

    Each row has the document key, the span's ``start`` (a zero-based word index) and ``length``, and its ``source``:
    the key and start of the first occurrence, which is also returned as a row. If verification detects a hash
    collision between different passages, the search is retried with a new seed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = select_keyed_texts(docs)
    for seed in range(_ATTEMPTS):
        with workspace(docs.sparkSession) as store:
            occurrences = _arc_visits(texts, k, seed, store)
            unitigs = store(build_unitigs(store(find_repeated_arcs(occurrences))))
            length = (F.col("unitig_edges") + k - 1).alias("length")
            spans = stored(
                occurrences.join(unitigs, _ARC).select(
                    *DOCUMENT_KEY, "start", length, "source"
                )
            )
        if find_mismatched_sources(texts, spans).isEmpty():
            return spans
    raise RuntimeError(
        "repeated spans differ from their sources; did the input change while it was read?"
    )


def remove_repeated_spans(docs: DataFrame, k: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``k`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position within the document, based on the original input.
    Returns every row with ``text`` (the remaining words joined by spaces), ``n_words`` and ``n_removed``.

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one document, not as
    duplicates of each other. Null ids sort first, and different texts with the same id are ordered by hash. Existing
    columns with the same names as the output columns are replaced. Empty input produces empty output.
    """
    duplicate_spans = find_repeated_spans(docs, k).filter(
        _coordinates() != F.col("source")
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans_to_remove = duplicate_spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("removed")
    )

    def remove_spans(words: Column) -> Column:
        # Spans never share an edge, so sorting by start also sorts them by end.
        starts = F.coalesce(F.array_prepend("removed.end", 0), F.array(F.lit(0)))
        ends = F.coalesce(
            F.array_append("removed.start", F.size(words)), F.array(F.size(words))
        )
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                words, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        return let(
            F.flatten(gaps),
            lambda remaining_words: F.struct(
                F.concat_ws(" ", remaining_words).alias("text"),
                F.size(words).cast("long").alias("n_words"),
                (F.size(words) - F.size(remaining_words))
                .cast("long")
                .alias("n_removed"),
            ),
        )

    return rewrite_documents(
        docs, spans_to_remove, lambda text: let(split_words(text), remove_spans)
    )


def find_repeated_arcs(occurrences: DataFrame) -> DataFrame:
    """Return the arcs that occur at least twice, with their ``source`` and a walk signature for each endpoint.

    A signature is the sum of the hashed locations at which walks pass through the node. One arc's ``leaving`` equals
    another's ``entering`` if exactly the same walks go from the first to the second, i.e. the node does not branch.
    """

    def walk_signature(position: Column) -> Column:
        return F.try_sum(F.shiftright(F.xxhash64(*DOCUMENT_KEY, position), 20))

    arcs = occurrences.groupBy(*_ARC).agg(
        F.min(_coordinates()).alias("source"),
        F.count("*").alias("n_walks"),
        walk_signature(F.col("start")).alias("entering"),
        walk_signature(F.col("start") + F.col("n_edges")).alias("leaving"),
    )
    return arcs.filter("n_walks > 1")


def build_unitigs(arcs: DataFrame) -> DataFrame:
    """Merge arcs into unitigs, returning the first arc, ``source`` and total length (``unitig_edges``) of each.

    A unitig starts at an arc with no predecessor and ends at an arc with no successor. It is contiguous in its source
    document, so the n-th start in that document pairs with the n-th end, and no iteration is needed.
    """
    document = F.col("source").dropFields("start").alias("document")
    tails = arcs.select(
        *_ARC,
        "source",
        document,
        F.col("source.start").alias("at"),
        F.col("entering").alias("walks")
    )
    heads = arcs.select(
        document,
        F.expr("source.start + n_edges AS at"),
        F.col("leaving").alias("walks"),
    )
    node_key = ["walks", "at", "document"]
    rank = (
        F.row_number().over(Window.partitionBy("document").orderBy("at")).alias("rank")
    )
    starts = tails.join(heads, node_key, "left_anti").select("*", rank)
    ends = heads.join(tails, node_key, "left_anti").select(
        "document", rank, F.col("at").alias("until")
    )
    return starts.join(ends, ["document", "rank"]).select(
        *_ARC, "source", F.expr("until - at AS unitig_edges")
    )


def find_mismatched_sources(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the sources in ``spans`` whose occurrences do not all have the same words, compared by SHA-256."""

    def hash_spans(words: Column) -> Column:
        def hash_span(span: Column) -> Column:
            passage = F.concat_ws(
                " ", F.slice(words, span["start"] + 1, span["length"])
            )
            return F.struct(
                span["source"].alias("source"), F.sha2(passage, 256).alias("digest")
            )

        return F.transform("spans", hash_span)

    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "length", "source")).alias("spans")
    )
    digests = join_on_document_key(texts, doc_spans, "inner").select(
        F.inline(let(split_words("text"), hash_spans))
    )
    return stored(
        digests.distinct()
        .groupBy("source")
        .count()
        .filter("count > 1")
        .select("source")
    )


def _coordinates() -> Column:
    return F.struct(*DOCUMENT_KEY, "start")


def _arc_visits(texts: DataFrame, k: int, seed: int, store: Materialiser) -> DataFrame:
    """Return one row per occurrence of each candidate duplicate arc."""
    with workspace(texts.sparkSession) as store_temp:
        segments = store_temp(
            map_texts(
                texts, lambda batch: _split_by_minimiser(batch, k, seed), _STRETCHES
            )
        )
        has_branches = (F.min("label") < F.max("label")).alias("branches")
        buckets = segments.groupBy("minimiser").agg(
            F.count("*").alias("n"), has_branches
        )
        candidates = store(
            segments.join(store_temp(buckets.filter("n > 1").drop("n")), "minimiser")
        )

    def build_document_edges(words: Column) -> Column:
        def build_segment_edges(segment: Column) -> Column:
            def build_edge(start: Column) -> Column:
                label = F.xxhash64(F.lit(seed), F.slice(words, start + 1, k))
                return F.struct(
                    start.alias("start"),
                    segment["minimiser"].alias("minimiser"),
                    label.alias("label"),
                )

            return F.transform(
                F.sequence(segment["start"], segment["start"] + segment["n_edges"] - 1),
                build_edge,
            )

        return F.flatten(F.transform("stretches", build_segment_edges))

    segment = F.struct("start", "n_edges", "minimiser")
    branching = (
        candidates.filter("branches")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(segment).alias("stretches"))
    )
    edges = join_on_document_key(texts, branching, "inner").select(
        *DOCUMENT_KEY,
        F.lit(1).alias("n_edges"),
        F.inline(let(split_words("text"), build_document_edges))
    )
    return store(edges).unionByName(candidates.filter("NOT branches").drop("branches"))


def _split_by_minimiser(batch: pa.RecordBatch, k: int, seed: int) -> list:
    """Split a batch of documents into segments. An edge's minimiser is the smallest hash of its shorter n-grams."""
    width = max(2 * k // 5, 1)
    words = Words.of(batch["text"])
    ngram_hashes = splitmix64_finalise(
        hash_window_positions(words.hashes(seed), range(width), width)
    )
    edges = words.windows(k)
    minimiser_pos = edges
    if len(edges):
        minimiser_pos = (
            edges
            + np.lib.stride_tricks.sliding_window_view(
                ngram_hashes, k - width + 1
            ).argmin(axis=1)[edges]
        )
    boundaries = np.flatnonzero(np.diff(minimiser_pos, prepend=-1))
    starts = edges[boundaries]
    n_edges = np.diff(boundaries, append=len(edges))

    # A segment's label combines its first n-gram hash with the plain and position-weighted sums of its n-gram hashes.
    ends = starts + n_edges + k - width
    prefix_sums = np.cumulative_sum(ngram_hashes, include_initial=True)
    weighted_prefix_sums = np.cumulative_sum(
        ngram_hashes * np.arange(len(ngram_hashes), dtype=np.uint64),
        include_initial=True,
    )
    content_hash = prefix_sums[ends] - prefix_sums[starts]
    order_hash = (
        weighted_prefix_sums[ends]
        - weighted_prefix_sums[starts]
        - starts.astype(np.uint64) * content_hash
    )
    label = (
        splitmix64_finalise(splitmix64_finalise(content_hash) + order_hash)
        + ngram_hashes[starts]
    )

    doc_indices = words.owners(starts)
    key = [batch[name].take(doc_indices) for name in DOCUMENT_KEY]
    starts_in_doc = (starts - words.firsts[doc_indices]).astype(np.int32)
    return [
        *key,
        starts_in_doc,
        n_edges.astype(np.int32),
        ngram_hashes[minimiser_pos[boundaries]].view(np.int64),
        label.view(np.int64),
    ]
