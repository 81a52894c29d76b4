"""Ragged array helpers: variable-length sequences stored as one flat NumPy array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size, so temporary arrays stay small and in cache.
SLICE_BYTES = 512 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the byte ranges between consecutive offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each integer sequence."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def flatten_utf8(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by ``terminator``, and their offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), terminator, b""
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split rows into one or more slices of about ``SLICE_BYTES``. A single text is never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = (np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1).tolist()
    return map(slice, [0, *split_points], [*split_points, len(texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
