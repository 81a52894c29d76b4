"""A fixed-size, per-worker cache from words to token ids, with vectorized lookups."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gaugebook.llm.arrays import to_binary_array, concat_ranges, mix64

# A cache key is a word's zero-padded bytes followed by its length. Words too long to fit are never cached.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view(
    np.uint64
)
_HASH_MULTIPLIERS = mix64(
    np.arange(1, _KEY_BYTES // 8 + 1, dtype=np.uint64)
) | np.uint64(1)
_IDS_PER_SLOT = 6


class WordTokenCache:
    """A direct-mapped cache: each word hashes to one slot and evicts any existing entry. Lookups compare full keys."""

    def __init__(self, encode: Callable[[str], list[int]], n_slots: int = 2**20):
        self._encode = encode
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._spans = np.zeros((n_slots, 2), np.int32)
        self._ids = array("i")

    def ids_of(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word token counts for the non-empty UTF-8 words delimited by ``offsets``."""
        if len(self._ids) > _IDS_PER_SLOT * len(self._keys):
            self._keys[:], self._ids = 0, array("i")
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
            offsets[:-1]
        ].view(np.uint64)
        keys &= _KEY_MASKS.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        slots = (mix64(keys @ _HASH_MULTIPLIERS) % np.uint64(len(self._keys))).astype(
            np.int64
        )

        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero((self._keys.take(slots, axis=0) != keys).any(axis=1))
        spans[misses] = self._learn(to_binary_array(data, offsets).take(misses))
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._keys[target_slots], self._spans[target_slots] = (
            keys[cacheable[first_indices]],
            spans[cacheable[first_indices]],
        )
        return (
            np.frombuffer(self._ids, np.int32).take(concat_ranges(*spans.T)),
            spans[:, 1],
        )

    def _learn(self, words: pa.BinaryArray) -> np.ndarray:
        """Encode each distinct word, store its token ids, and return an (offset, count) pair for every input word."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        offsets = [len(self._ids)]
        for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
            self._ids.fromlist(self._encode(word))
            offsets.append(len(self._ids))
        return np.column_stack([offsets[:-1], np.diff(offsets)])[
            dict_encoded.indices.to_numpy()
        ]
