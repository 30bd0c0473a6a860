"""Identify languages with unigram models over a fixed vocabulary, summing over all segmentations (Kudo, 2018).

Each language assigns a probability to every subword piece. A word's likelihood is the sum over its segmentations,
computed with the forward algorithm. A text's likelihood is the product of its word likelihoods.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import (
    from_buffers,
    to_buffers,
    slice_by_size,
    map_texts,
    concat_ranges,
    ship_library,
)
from dockpulse.llm.lattice import Lattice, PieceTrie
from dockpulse.llm.scratch import workspace
from dockpulse.llm.text import DOCUMENT_KEY, select_keyed_texts, text_or_empty
from dockpulse.llm.word_arrays import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SMOOTHING = 0.01
_FULL_WEIGHT_BYTES = 1000
_MAX_WORD_BYTES = 256
_LATTICE_CELLS = 1 << 20
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape ``(len(trie), len(languages))``."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    documents_per_language: int = 2000,
    rounds: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` with ``rounds`` iterations of expectation maximisation.

    Languages with more than ``documents_per_language`` rows are downsampled by document hash to that many on average.
    Rows with no label or no letters are ignored, duplicate rows are each counted, and empty input returns a model
    with no languages. The model is broadcast, so more than ``MAX_LANGUAGES`` labels raises ``ValueError``.
    ``vocabulary_path`` is a tiktoken rank file on the machine that submits the job.
    """
    trie = PieceTrie.load(vocabulary_path)
    labelled = select_keyed_texts(docs, "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    model = _estimate_model(
        trie, sorted(doc_counts), np.zeros((len(trie), len(doc_counts)))
    )
    if not doc_counts:
        return model

    language_index = (F.array_position(F.lit(model.languages), F.col("lang")) - 1).cast(
        "int"
    )
    doc_count = F.lit([doc_counts[name] for name in model.languages])[language_index]
    sample = labelled.filter(
        F.pmod(F.xxhash64(*DOCUMENT_KEY), doc_count) < documents_per_language
    )
    with workspace(docs.sparkSession) as materialise:
        word_counts = materialise(
            _count_words(sample.select(language_index.alias("language"), "text"))
        )
        for _ in range(rounds):
            model = _estimate_model(
                trie, model.languages, _compute_expected_counts(word_counts, model)
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the document key, most likely language ``lang_pred`` and its posterior ``score`` for each input row.

    Predictions use only the text, in full, and are case-insensitive. Languages have equal priors and ties are broken
    alphabetically. The posterior includes a uniform background model, so text in an unknown language scores low.
    Null texts and texts with no letters get ``und`` with score 0, as does every text if the model has no languages.
    Runs of more than 256 bytes without whitespace are split into multiple words.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["text_hash"],
            *_predict_languages(batch["text"], broadcast_model.value),
        ]

    texts = select_keyed_texts(docs).withColumn("text", _text_with_letters())
    return map_texts(
        texts,
        predict_batch,
        "doc_id long, text_hash long, lang_pred string, score double",
        _SLICE_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. The filter scans the documents once, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    languages = model.languages if languages is None else languages

    @F.arrow_udf("boolean")
    def is_target_language(texts: pa.Array) -> pa.Array:
        accepted = np.zeros(len(texts), bool)
        for start, end in slice_by_size(
            pc.binary_length(texts).to_numpy(), _SLICE_BYTES
        ):
            predictions, scores = _predict_languages(
                texts[start:end], broadcast_model.value
            )
            accepted[start:end] = np.isin(predictions, languages) & (
                scores >= min_score
            )
        return pa.array(accepted)

    ship_library(docs.sparkSession)
    return docs.filter(is_target_language(_text_with_letters()))


def _predict_languages(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    best_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        non_empty = pc.binary_length(texts).to_numpy() > 0
        log_likelihoods = _text_log_likelihoods(texts, model)[non_empty]
        best_indices[non_empty] = log_likelihoods[:, :-1].argmax(axis=1)
        scores[non_empty] = np.exp(
            log_likelihoods[:, :-1].max(axis=1)
            - np.logaddexp.reduce(log_likelihoods, axis=1)
        )
    return np.array([*model.languages, UNDETERMINED], object)[best_indices], scores


def _text_with_letters() -> Column:
    """Return the text as valid UTF-8, or an empty string if it has no letters."""
    return F.when(_has_letter(), F.make_valid_utf8("text")).otherwise("")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _estimate_model(
    trie: PieceTrie, languages: list[str], counts: np.ndarray
) -> LanguageModel:
    """Estimate piece probabilities from counts, with smoothing for unseen pieces.

    The smoothing mass is weighted by the language's byte frequencies, so unseen words still favour languages that
    use the same script.
    """
    piece_bytes, offsets = to_buffers(pa.array(trie.pieces))
    lengths = np.diff(offsets)
    log_probabilities = np.empty(counts.shape, np.float32)
    for language_index, piece_counts in enumerate(counts.T):
        byte_counts = 1 + np.bincount(piece_bytes, np.repeat(piece_counts, lengths))
        prior_weights = np.exp(
            np.add.reduceat(np.log(byte_counts)[piece_bytes], offsets[:-1]) / lengths
        )
        smoothed = (
            piece_counts
            + _SMOOTHING
            * (1 + piece_counts.sum())
            * prior_weights
            / prior_weights.sum()
        )
        log_probabilities[:, language_index] = np.log(smoothed / smoothed.sum())
    return LanguageModel(trie, languages, log_probabilities)


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of lowercased, space-prefixed words, and each occurrence's word id and text index."""
    words = Words.of(pc.utf8_lower(texts))
    n_chunks = -(-np.diff(words.edges) // _MAX_WORD_BYTES)
    starts = np.repeat(words.edges[:-1], n_chunks) + _MAX_WORD_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    encoded = from_buffers(
        words.data, np.append(starts, len(words.data))
    ).dictionary_encode()
    text_indices = np.repeat(np.repeat(np.arange(len(texts)), words.counts), n_chunks)
    return encoded.dictionary, encoded.indices.to_numpy(), text_indices


def _iter_lattices(
    trie: PieceTrie, words: pa.Array, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    for start, end in slice_by_size(
        pc.binary_length(words).to_numpy(), _LATTICE_CELLS // n_models
    ):
        yield slice(start, end), Lattice.of(trie, *to_buffers(words[start:end]))


def _text_log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods with one row per text, one column per language and a last column for the uniform model."""
    distinct_words, word_ids, text_indices = _encode_words(texts)
    log_probabilities = np.pad(
        model.log_probabilities,
        ((0, 0), (0, 1)),
        constant_values=-np.log(len(model.trie)),
    )
    word_scores = np.empty(
        (log_probabilities.shape[1], len(distinct_words)), np.float32
    )
    for word_slice, lattice in _iter_lattices(
        model.trie, distinct_words, len(word_scores)
    ):
        word_scores[:, word_slice] = lattice.log_likelihoods(log_probabilities).T
    return np.column_stack(
        [
            np.bincount(text_indices, scores[word_ids], len(texts))
            for scores in word_scores
        ]
    )


def _count_words(sample: DataFrame) -> DataFrame:
    """Compute weighted word counts per language. Long texts are normalised by length so that none can dominate."""

    def count_batch(batch: pa.RecordBatch) -> list:
        distinct_words, word_ids, text_indices = _encode_words(batch["text"])
        keys = (
            word_ids.astype(np.int64) * MAX_LANGUAGES
            + batch["language"].to_numpy()[text_indices]
        )
        keys, key_indices = np.unique(keys, return_inverse=True)
        weights = _FULL_WEIGHT_BYTES / np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), _FULL_WEIGHT_BYTES
        )
        counts = np.bincount(key_indices, weights[text_indices])
        return [
            keys % MAX_LANGUAGES,
            distinct_words.take(keys // MAX_LANGUAGES),
            counts,
        ]

    partial_counts = map_texts(
        sample, count_batch, "language long, text binary, count double", _SLICE_BYTES
    )
    return partial_counts.groupBy("language", "text").agg(F.sum("count").alias("count"))


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run the E-step, collecting at most one expected count per piece and language to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_batch_counts(batch: pa.RecordBatch) -> list:
        current_model = broadcast_model.value
        counts = np.zeros(current_model.log_probabilities.shape)
        for language_index in np.unique(batch["language"]):
            language_batch = batch.filter(pc.equal(batch["language"], language_index))
            log_probabilities = current_model.log_probabilities[
                :, language_index
            ].astype(np.float64)
            for word_slice, lattice in _iter_lattices(
                current_model.trie, language_batch["text"], 1
            ):
                counts[:, language_index] += lattice.expected_counts(
                    log_probabilities, language_batch["count"].to_numpy()[word_slice]
                )
        flat_indices = np.flatnonzero(counts)
        return [flat_indices, counts.flat[flat_indices]]

    totals = (
        map_texts(word_counts, compute_batch_counts, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
