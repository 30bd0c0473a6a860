"""Represent the words in a batch of texts as flat arrays for vectorised hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dockpulse.llm.batches import (
    from_buffers,
    to_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from dockpulse.llm.text import ASCII_WHITESPACE

SPACE = 0x20


def make_translation_table(
    separators: str = ASCII_WHITESPACE, lower: bool = False
) -> bytes:
    """Build a translation table that maps ASCII ``separators`` to spaces and, if ``lower`` is set, lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


@dataclass(frozen=True)
class Words:
    """A flat buffer of words, each preceded by a space.

    Word ``i`` is ``data[edges[i] + 1 : edges[i + 1]]``, and text ``t`` starts at word ``firsts[t]``.
    """

    data: np.ndarray
    edges: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = make_translation_table()) -> "Words":
        """Split non-null texts on the bytes that ``table`` maps to spaces."""
        raw, offsets = to_buffers(texts)
        normalised = np.frombuffer(
            np.insert(raw, offsets, SPACE).tobytes().translate(table), np.uint8
        )
        in_word = normalised != SPACE
        starts = np.flatnonzero(in_word[1:] > in_word[:-1])
        ends = np.flatnonzero(in_word[1:] < in_word[:-1])
        data = normalised[:-1][in_word[:-1] | in_word[1:]]
        return cls(
            data,
            lengths_to_offsets(ends - starts + 1),
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the words at ``positions``."""
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))

    def spaced(self) -> pa.Array:
        """Return every word with a leading space."""
        return from_buffers(self.data, self.edges)

    def phrases(self, positions: np.ndarray, width: int) -> pa.Array:
        """Return the ``width`` words starting at each position, joined by single spaces."""
        data = self.data.tobytes()
        bounds = zip(
            self.edges[positions] + 1, self.edges[positions + width], strict=True
        )
        return pa.array([data[start:end] for start, end in bounds], pa.string())

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of every word, processing eight bytes at a time."""
        starts = self.edges[:-1] + 1
        lengths = np.diff(self.edges) - 1
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = uint64_view[offsets] << (
                8 * np.maximum(8 - remaining_bytes, 0)
            ).astype(np.uint64)
            return splitmix64_finalise(
                content
                + splitmix64_finalise(
                    remaining_bytes.astype(np.uint64) + np.uint64(seed << 32)
                )
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_chunks = (lengths[long_words] - 1) // 8
            chunk_offsets = 8 * concat_ranges(
                np.ones_like(n_extra_chunks), n_extra_chunks
            )
            word_indices = np.repeat(long_words, n_extra_chunks)
            chunk_hashes = hash_chunks(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return hashes


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_window_positions(
    hashes: np.ndarray, positions: range, width: int
) -> np.ndarray:
    """Compute an order-sensitive sum of the hashes at ``positions`` within each sliding window of size ``width``."""
    n_windows = max(len(hashes) - width + 1, 0)
    weights = splitmix64_finalise(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    sums = np.zeros(n_windows, np.uint64)
    for position in positions:
        sums += hashes[position : position + n_windows] * weights[position]
    return sums
