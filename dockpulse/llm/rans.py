"""Static range asymmetric numeral systems (rANS) codec (Duda, 2013) with interleaved states (Giesen, 2014).

A frame stores any number of ids in independently decodable blocks of 16,384. Within a block, id ``i`` is coded by
state ``i mod 32``, and the 32 states share one stream of words. All numbers are little-endian.

===========  ==============================================================================================
header       the magic bytes ``RANS``, the CRC-32 of the frequency table (u32), the number of ids (u64)
checkpoints  per block: the index of its first word (u32), the CRC-32 of its ids as u32, its 32 states (u64)
words        the concatenated block streams (u32)
===========  ==============================================================================================
"""

import struct
import zlib
from functools import cached_property

import numpy as np

LANES = 32
BLOCK_IDS = 512 * LANES
SCALE_BITS = 20

_STATE_LOWER_BOUND = 1 << 31
_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIQ")
_CHECKPOINT_DTYPE = np.dtype(
    [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", LANES)]
)


class CorruptFrameError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class FrequencyTable:
    """Per-id frequencies quantised to 2^20 slots. Only ids with a nonzero frequency can be encoded."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 1 << SCALE_BITS:
            raise ValueError(f"frequencies must add up to 2^{SCALE_BITS}")
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = checksum(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with one slot per observed id, allocating the rest in proportion to ``counts``."""
        observed = counts > 0
        remaining_slots = (1 << SCALE_BITS) - int(observed.sum())
        if remaining_slots < 0:
            raise ValueError(f"more than 2^{SCALE_BITS} different ids")
        frequencies = observed + np.floor(
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one frame. Encoding is vectorised across blocks and processes each in reverse order."""
        n_blocks = -(-len(ids) // BLOCK_IDS)
        # Pad the last block with an extra symbol of probability 1, which leaves the states unchanged.
        frequencies = np.append(self.frequencies, np.uint64(1 << SCALE_BITS))
        first_slots = np.append(self.first_slots, np.uint64(0))
        padded = np.full(n_blocks * BLOCK_IDS, len(self.frequencies))
        padded[: len(ids)] = ids
        if not self.frequencies[np.flatnonzero(np.bincount(padded[: len(ids)]))].all():
            raise ValueError("an id has no slot in the frequency table")
        symbols = padded.reshape(n_blocks, BLOCK_IDS // LANES, LANES)

        states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(symbols.shape, "<u4")
        emitted = np.empty(symbols.shape, bool)
        for step in reversed(range(symbols.shape[1])):
            frequency = frequencies.take(symbols[:, step])
            needs_renorm = states >> (63 - SCALE_BITS) >= frequency
            words[:, step], emitted[:, step] = states, needs_renorm
            quotient, remainder = np.divmod(
                states >> (needs_renorm * np.uint64(32)), frequency
            )
            states = (
                (quotient << SCALE_BITS)
                + remainder
                + first_slots.take(symbols[:, step])
            )

        word_counts = np.count_nonzero(emitted, axis=(1, 2))
        checkpoints = np.zeros(n_blocks, _CHECKPOINT_DTYPE)
        checkpoints["first_word"], checkpoints["states"] = (
            np.cumsum(word_counts) - word_counts,
            states,
        )
        checkpoints["checksum"] = _block_checksums(ids)
        return (
            _HEADER.pack(_MAGIC, self.checksum, len(ids))
            + checkpoints.tobytes()
            + words[emitted].tobytes()
        )

    def decode(
        self, frame: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``. Only overlapping blocks are decoded (vectorised) and verified."""
        n_ids, checkpoints, words = self._open(frame)
        stop = n_ids if stop is None else min(stop, n_ids)
        block_start = start // BLOCK_IDS * BLOCK_IDS
        checkpoints = checkpoints[start // BLOCK_IDS : -(-stop // BLOCK_IDS)]

        states = checkpoints["states"].flatten()
        cursors = checkpoints["first_word"].astype(np.int64)
        symbols = np.empty((len(checkpoints), BLOCK_IDS // LANES, LANES), np.uint32)
        for step in range(symbols.shape[1]):
            slots = states & ((1 << SCALE_BITS) - 1)
            ids = self._id_of_slot.take(slots.view(np.int64)).astype(np.int64)
            symbols[:, step] = ids.reshape(-1, LANES)
            states = (
                self.frequencies.take(ids) * (states >> SCALE_BITS)
                + slots
                - self.first_slots.take(ids)
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            word_counts = np.bincount(renorm_lanes // LANES, minlength=len(cursors))
            cursors += word_counts
            word_indices = np.repeat(
                cursors - word_counts.cumsum(), word_counts
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
                word_indices, mode="clip"
            )

        ids = symbols.ravel()[: n_ids - block_start]
        if _block_checksums(ids) != checkpoints["checksum"].tolist():
            raise CorruptFrameError("a block does not match its checksum")
        return ids[start - block_start : stop - block_start]

    def _open(self, frame: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        try:
            magic, table_checksum, n_ids = _HEADER.unpack_from(frame)
            checkpoints = np.frombuffer(
                frame, _CHECKPOINT_DTYPE, -(-n_ids // BLOCK_IDS), _HEADER.size
            )
            words = np.frombuffer(
                frame[_HEADER.size + checkpoints.nbytes :] + bytes(4), "<u4"
            )
        except (struct.error, ValueError) as error:
            raise CorruptFrameError("the frame is cut short") from error
        if (magic, table_checksum) != (_MAGIC, self.checksum):
            raise CorruptFrameError(
                "the frame was not written with this frequency table"
            )
        return n_ids, checkpoints, words


def _block_checksums(ids: np.ndarray) -> list[int]:
    return [
        checksum(ids[start : start + BLOCK_IDS])
        for start in range(0, len(ids), BLOCK_IDS)
    ]
