"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005), for widths too large for a single machine.

It only needs to distinguish unique values from duplicates, so its counters saturate at 2. Each input block builds
a sparse sketch of its own hashes and splits it by column into pieces, one per shard. One task merges the pieces of
a shard from all blocks and reports to each block which of its counters are saturated. This lets the sketch scale
with the input at a constant error rate, and it is never broadcast or collected.

Larger inputs produce more and smaller pieces, so each task processes all of its pieces as one array.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugebook.llm.arrays import (
    to_binary_array,
    flatten_utf8,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Each entry is 2 * the counter's column index, plus 1 if the block alone saturates that counter.
PIECES_SCHEMA = "block int, shard int, entries binary"
RESPONSES_SCHEMA = "block int, shard int, n_counters long, is_full binary"

_ENTRY_DTYPE = np.dtype("<u4")
_MAX_SHARD_WIDTH = 2**31


@dataclass(frozen=True)
class ShardedCountMin:
    """The dimensions of a sketch: ``depth`` rows, each with ``n_shards * shard_width`` counters."""

    depth: int
    n_shards: int
    shard_width: int

    def __post_init__(self):
        if self.shard_width > _MAX_SHARD_WIDTH:
            raise ValueError(
                f"a shard holds at most {_MAX_SHARD_WIDTH} counters; use more shards"
            )

    def pieces(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build the partial sketch of one block's hashes, as a table matching ``PIECES_SCHEMA``."""
        pieces = []
        for row in range(self.depth):
            counters, counts = np.unique(
                self._counters(hashes, row), return_counts=True
            )
            shards, columns = np.divmod(counters, self.shard_width)
            starts = np.flatnonzero(np.diff(shards, prepend=-1))
            entries = _pack_entries(
                2 * columns + (counts > 1), np.diff(starts, append=len(shards))
            )
            key_columns = {
                "block": np.full(len(starts), block_id, np.int32),
                "shard": shards[starts].astype(np.int32),
            }
            pieces.append(pa.table({**key_columns, "entries": entries}))
        return pa.concat_tables(pieces)

    def merge(self, pieces: DataFrame) -> DataFrame:
        """Merge the partial sketches and return each piece's counter saturation flags, as ``RESPONSES_SCHEMA`` rows."""

        def merge_shard(shard: pa.Table) -> pa.Table:
            entries, lengths = _unpack_entries(shard["entries"].combine_chunks())
            columns = entries >> 1
            sorted_columns = np.sort(columns)
            is_saturated = np.zeros(self.shard_width, bool)
            is_saturated[columns[entries % 2 == 1]] = True
            is_saturated[
                sorted_columns[1:][sorted_columns[1:] == sorted_columns[:-1]]
            ] = True
            responses = {
                "n_counters": lengths,
                "is_full": _pack_flags(is_saturated[columns], lengths),
            }
            return pa.table(
                {"block": shard["block"], "shard": shard["shard"], **responses}
            )

        return pieces.groupBy("shard").applyInArrow(merge_shard, RESPONSES_SCHEMA)

    def may_repeat(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Flag a block's hashes whose counters are saturated in every row. There are no false negatives."""
        flags = np.ones(len(hashes), bool)
        if not len(hashes):
            return flags
        responses = responses.sort_by("shard")
        is_saturated = _unpack_flags(
            responses["is_full"].combine_chunks(), responses["n_counters"].to_numpy()
        )
        for row in range(self.depth):
            counters, counter_indices = np.unique(
                self._counters(hashes, row), return_inverse=True
            )
            flags &= is_saturated[counter_indices]
            is_saturated = is_saturated[len(counters) :]
        return flags

    def _counters(self, hashes: np.ndarray, row: int) -> np.ndarray:
        width = self.n_shards * self.shard_width
        return row * width + (mix64(hashes + np.uint64(row)) % np.uint64(width)).view(
            np.int64
        )


def _byte_shuffle_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the destination indices for each byte of the entries, least significant byte first.

    Each piece groups the bytes of its sorted entries by significance, producing runs for shuffle compression.
    """
    starts = lengths_to_offsets(lengths)[:-1] * _ENTRY_DTYPE.itemsize
    return (
        concat_ranges(starts + byte * lengths, lengths)
        for byte in range(_ENTRY_DTYPE.itemsize)
    )


def _pack_entries(entries: np.ndarray, lengths: np.ndarray) -> pa.Array:
    entry_bytes = (
        entries.astype(_ENTRY_DTYPE).view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)
    )
    packed = np.empty(entry_bytes.size, np.uint8)
    for byte, indices in enumerate(_byte_shuffle_indices(lengths)):
        packed[indices] = entry_bytes[:, byte]
    return to_binary_array(packed, lengths_to_offsets(lengths) * _ENTRY_DTYPE.itemsize)


def _unpack_entries(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = flatten_utf8(pieces)
    lengths = np.diff(offsets) // _ENTRY_DTYPE.itemsize
    return (
        np.column_stack([packed[indices] for indices in _byte_shuffle_indices(lengths)])
        .view(_ENTRY_DTYPE)
        .ravel(),
        lengths,
    )


def _pack_flags(flags: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets((lengths + 7) // 8)
    padded = np.zeros(8 * offsets[-1], bool)
    padded[concat_ranges(8 * offsets[:-1], lengths)] = flags
    return to_binary_array(np.packbits(padded), offsets)


def _unpack_flags(bitmaps: pa.Array, lengths: np.ndarray) -> np.ndarray:
    packed, offsets = flatten_utf8(bitmaps)
    return np.unpackbits(packed).view(bool)[concat_ranges(8 * offsets[:-1], lengths)]
