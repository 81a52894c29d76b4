"""Vectorized word operations on a batch of texts: n-gram windows, hashing and span removal.

All separators are ASCII, so UTF-8 text can be split byte by byte without decoding it.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gaugebook.llm.arrays import (
    to_list_array,
    flatten_utf8,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")
# Ranges of zero-based word indices within a text; the end is exclusive.
SPANS_TYPE = "array<struct<start: int, end: int>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Translation tables that normalize bytes for comparison and map separators to a space.
CASE_SENSITIVE = _build_translation_table(string.whitespace)
LOWER_CASE = CASE_SENSITIVE.lower()
LOWER_CASE_ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
).lower()


class WordSequences:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    Attributes:
        first: The index of each text's first word, followed by the total word count.
        counts: The word count of each text.
        raw_starts: The byte offset of each word in the concatenated texts, with one separator byte after each text.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self._raw, self._text_bounds = flatten_utf8(texts, b" ")
        normalized = np.frombuffer(
            self._raw.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.raw_starts = boundaries[::2]
        self._raw_ends = boundaries[1::2]
        self.lengths = self._raw_ends - self.raw_starts
        self.first = np.searchsorted(self.raw_starts, self._text_bounds)
        self.counts = np.diff(self.first)
        in_word[self._raw_ends] = True
        self.joined = normalized[in_word].tobytes()
        self._starts = lengths_to_offsets(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.lengths)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, side="right") - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.first))

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def bounds(
        self, positions: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the given windows in ``joined``."""
        return self._starts[positions], self._starts[positions + lengths] - 1

    def phrases(
        self, positions: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the words of each window, joined by single spaces."""
        starts, ends = self.bounds(positions, lengths)
        return map(self.joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its 8-byte chunks."""
        n_chunks = (self.lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        uint64_view = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=(1,)
        )
        chunks = uint64_view[np.repeat(self._starts[:-1], n_chunks) + chunk_offsets]
        excess_bytes = np.maximum(
            chunk_offsets + 8 - np.repeat(self.lengths, n_chunks), 0
        )
        offset_length_salt = (chunk_offsets + excess_bytes).view(np.uint64) * np.uint64(
            _HASH_BASE
        )
        chunk_hashes = mix64(
            (chunks << (excess_bytes << 3).view(np.uint64)) + offset_length_salt
        )
        return np.diff(
            np.cumsum(chunk_hashes)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
        )

    def covered(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by any of the given windows."""
        n_starts, n_ends = (
            np.bincount(indices, minlength=len(self) + 1)
            for indices in (positions, positions + lengths)
        )
        return np.cumsum(n_starts - n_ends)[:-1] > 0

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to spans of consecutive selected words per text, as ``SPANS_TYPE``."""
        starts, ends = self._runs(mask)
        text_indices = self.text_of(starts)
        relative_bounds = [
            (indices - self.first[text_indices]).astype(np.int32)
            for indices in (starts, ends)
        ]
        span_structs = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return to_list_array(
            span_structs, np.bincount(text_indices, minlength=len(self.counts))
        )

    def in_spans(self, spans: pa.ListArray) -> np.ndarray:
        """Convert per-text spans to a word mask; the inverse of ``spans``."""
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        return self.covered(
            self.first[spans.value_parent_indices().to_numpy()] + starts, ends - starts
        )

    def without(self, mask: np.ndarray) -> pa.StringArray:
        """Return the texts with each span of words selected by ``mask`` removed, preserving the surrounding text."""
        starts, ends = self._runs(mask)
        start_offsets = self.raw_starts[starts]
        removed_indices = concat_ranges(
            start_offsets, self._raw_ends[ends - 1] - start_offsets
        )
        keep_mask = np.ones(len(self._raw), bool)
        keep_mask[removed_indices] = keep_mask[self._text_bounds[1:] - 1] = False
        offsets = (
            self._text_bounds
            - np.searchsorted(removed_indices, self._text_bounds)
            - np.arange(len(self._text_bounds))
        )
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
            self._raw[keep_mask]
        )
        return pa.StringArray.from_buffers(len(self.counts), *buffers)

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        continues_run = np.append(mask, False) & np.append(False, mask)
        continues_run[self.first] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


class WindowHashes:
    """Rolling 64-bit hashes of word windows of any length. Identical windows have the same hash across batches."""

    def __init__(self, words: WordSequences):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(words), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        self._sums = np.append(np.uint64(0), np.cumsum(words.hashes() * powers))

    def at(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[positions + lengths] - self._sums[positions])
            * self._inverse_powers[positions]
        )
