"""Encode texts as token ids with the tokenizers library, caching the result for each word."""

import functools
import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dockpulse.llm.batches import (
    from_buffers,
    to_buffers,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
)

_CACHE_BYTES = 48 << 20
_BYTES_PER_CALL = 16 << 10


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> "TextEncoder":
    """Return the per-process encoder for a tokenizer's JSON. Spark reuses workers, so its cache outlives a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE pre-tokenises text with a fixed pattern and never merges across the resulting boundaries. Texts are
    therefore split at guaranteed boundaries, and the ids of each fragment are kept in a size-limited cache. Other
    tokenizer types receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._added = {
            token.content: index
            for index, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(self._added.values())] = [
            len(token.encode()) for token in self._added
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts. Return the concatenated ids and the offsets of each text, including the final end."""
        data, offsets = to_buffers(texts)
        boundaries = self._cuts(data, offsets)
        fragments = from_buffers(data, boundaries).dictionary_encode()
        cache_indices = self._remember(fragments.dictionary)
        dict_indices = fragments.indices.to_numpy().astype(np.int64)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[dict_indices]
        return (
            self._ids[concat_ranges(starts[dict_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut and len(data):
            # In UTF-8, all non-ASCII whitespace starts with byte C2 or E1 to E3.
            is_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
            is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
            is_last_space = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & is_non_space[
                1:
            ]
            is_boundary[:-2] = is_last_space
            is_boundary[1:-1] |= (is_last_space & (data[:-1] == 0x0A)) | (
                is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            )
            self._leave_whole(is_boundary, data.tobytes(), offsets)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _leave_whole(
        self, is_boundary: np.ndarray, data: bytes, offsets: np.ndarray
    ) -> None:
        """Clear the boundaries in texts that contain an added token, which the library matches before splitting."""
        for token in map(str.encode, self._added):
            match_pos = data.find(token)
            while match_pos >= 0:
                next_text_index = np.searchsorted(offsets, match_pos, side="right")
                is_boundary[offsets[next_text_index - 1] : offsets[next_text_index]] = (
                    False
                )
                match_pos = data.find(token, offsets[next_text_index])

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``fragments``, encoding and caching any misses."""
        if self._known.nbytes + self._ids.nbytes + self._offsets.nbytes > _CACHE_BYTES:
            self._forget()
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        uncached = fragments.take(cache_misses)
        encoded = [
            self._ask(uncached[start:end])
            for start, end in slice_by_size(
                pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL
            )
        ]
        if encoded:
            ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
            self._known = pa.concat_arrays([self._known, uncached])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _ask(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run the tokenizer on ``fragments``. Return the concatenated ids and the token count of each fragment."""
        texts = fragments.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        if not self._can_cut:
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            return np.fromiter(itertools.chain(*id_lists), self._ids.dtype), np.array(
                [len(id_list) for id_list in id_lists]
            )
        [batch_encoding] = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(batch_encoding.ids, self._ids.dtype)
        return ids, np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), to_buffers(fragments)[1]
            )
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.min_scalar_type(self.n_ids - 1))
        self._offsets = np.zeros(1, np.int64)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )
