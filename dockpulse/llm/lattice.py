"""Segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd


class PieceTrie:
    """A trie over a byte-level vocabulary. All 256 single bytes are included, so every word has a segmentation."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = sorted(
            {*pieces, *(bytes([value]) for value in range(256))} - {b""}
        )
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [node_by_prefix[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[node_by_prefix[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def load(cls, path: str) -> "PieceTrie":
        """Load a tiktoken rank file, which has a base64-encoded piece and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines())
        return cls(
            [base64.b64decode(fields[0]) for fields in lines if len(fields) == 2]
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or 0 (the root) if there is no such transition."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of words, with one state per byte boundary and one arc per matching piece.

    ``arcs`` holds (source, target, piece) array tuples, ordered by position within the word. Each tuple has at most
    one arc per word, so it can be applied in a single vectorised step.
    """

    arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    initial: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> "Lattice":
        """Build the lattice for a non-empty batch of words; word ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""
        lengths, arcs = np.diff(offsets), []
        for start in range(lengths.max()):
            word_ids = np.flatnonzero(lengths > start)
            positions = offsets[word_ids] + start
            nodes = np.zeros_like(word_ids)
            width = 0
            while len(word_ids):
                nodes = trie.follow(nodes, data[positions])
                positions = positions + 1
                width = width + 1
                piece_ids = trie.piece_at[nodes]
                is_piece = piece_ids >= 0
                target = (positions + word_ids)[is_piece].astype(np.int32)
                arcs.append((target - width, target, piece_ids[is_piece]))
                active = np.flatnonzero(
                    (nodes > 0) & (positions < offsets[word_ids + 1])
                )
                word_ids = word_ids[active]
                positions = positions[active]
                nodes = nodes[active]
        initial = offsets[:-1] + np.arange(len(lengths))
        return cls(arcs, initial, initial + lengths)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, per column of ``log_probabilities``."""
        return self._forward(log_probabilities)[self.final]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, using ``weights`` as word frequencies."""
        forward = self._forward(log_probabilities)
        backward = np.full_like(forward, -np.inf)
        backward[self.final] = np.log(weights) - forward[self.final]
        counts = np.zeros(len(log_probabilities))
        for source, target, piece_ids in reversed(self.arcs):
            suffix_scores = log_probabilities[piece_ids] + backward[target]
            backward[source] = np.logaddexp(backward[source], suffix_scores)
            np.add.at(counts, piece_ids, np.exp(forward[source] + suffix_scores))
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(
            (self.final[-1] + 1, *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        forward[self.initial] = 0
        for source, target, piece_ids in self.arcs:
            prefix_scores = forward.take(source, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            forward[target] = np.logaddexp(forward.take(target, axis=0), prefix_scores)
        return forward
