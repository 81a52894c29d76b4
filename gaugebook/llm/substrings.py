"""Remove duplicate substrings from a corpus, using a count-min sketch as a prefilter.

Documents are shuffled once, by a hash of id and text, into evenly sized blocks that are processed in three passes:

1. Each block builds a sketch of its word windows, and the sketches are merged. Counts are never underestimated.
2. Only candidate duplicates are grouped, by a 128-bit cryptographic digest of their words.
3. Candidates that prove unique (false positives) are sent back to their block, which removes all other candidates.

Because only false positives are sent back, a passage that appears in every document is aggregated map-side and
never joined back to its occurrences.
"""

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import MEGABYTE, ConfigurableLimit
from gaugebook.llm.arrays import iter_text_slices
from gaugebook.llm.count_min import PIECES_SCHEMA, ShardedCountMin
from gaugebook.llm.words import SPANS_TYPE, CASE_SENSITIVE, WindowHashes, WordSequences

# Bytes of text per block, or 0 to use ``default_block_bytes``. A task needs about 12 times this much memory.
BLOCK_BYTES = ConfigurableLimit("spark.gaugebook.textBlockBytes", 0)

_CANDIDATES_SCHEMA = "high long, low long, block int, window long"
_RESULTS_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
)
_BLOCKS_PER_CORE = 4
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 16


def remove_repeated_substrings(
    docs: DataFrame,
    window_words: int = 35,
    sketch_depth: int = 2,
    counters_per_byte: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed_spans`` for every row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window of
    ``window_words`` words that also occurs at any other position in the input, including in the same text. Every
    occurrence is removed, so no tie-breaking is needed, and duplicate rows count as occurrences like any others.
    Whitespace around a removed span is preserved.

    A null text has no words and stays null; a text shorter than a window is never changed. Ids may be null or
    duplicated. Other columns are ignored. Empty input returns no rows.

    Args:
        sketch_depth: Number of rows in the sketch.
        counters_per_byte: Sketch width per byte of text. With the defaults, about 2% of the unique windows in
            typical prose reach the second pass. Neither setting changes the result.
    """
    if min(window_words, sketch_depth, counters_per_byte) <= 0:
        raise ValueError(
            "window_words, sketch_depth and counters_per_byte must be positive"
        )
    docs, n_blocks, n_bytes = partition_into_blocks(docs)
    sketch = ShardedCountMin(
        sketch_depth, n_blocks, math.ceil(n_bytes * counters_per_byte / n_blocks)
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        """Group with one block per task. Hash partitioning would give some tasks several times the mean load."""
        return df.repartitionById(n_blocks, "block").groupBy("block")

    def sketch_windows(rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window_words)
        return sketch.pieces(block.number, block.hashes())

    def list_candidates(rows: pa.Table, sketch_results: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window_words)
        return block.digests(sketch.may_repeat(block.hashes(), sketch_results))

    def remove_duplicate_windows(rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window_words)
        is_duplicate = sketch.may_repeat(
            block.hashes(), lookup_results.filter(lookup_results["shard"].is_valid())
        )
        is_duplicate[lookup_results["window"].drop_null().to_numpy()] = False
        return block.without(is_duplicate)

    blocks = group_by_block(docs)
    sketch_results = sketch.merge(
        blocks.applyInArrow(sketch_windows, PIECES_SCHEMA).repartitionById(
            n_blocks, "shard"
        )
    )
    candidates = blocks.cogroup(group_by_block(sketch_results)).applyInArrow(
        list_candidates, _CANDIDATES_SCHEMA
    )
    false_positives = (
        candidates.groupBy("high", "low")
        .agg(
            count("*").alias("n_occurrences"),
            F.min("block").alias("block"),
            F.min("window").alias("window"),
        )
        .filter(col("n_occurrences") == 1)
        .select("block", "window")
    )
    lookup_results = sketch_results.unionByName(
        false_positives, allowMissingColumns=True
    )
    schema = StructType(
        [docs.schema[0], *StructType.fromDDL(_RESULTS_SCHEMA)]
    ).toNullable()
    return blocks.cogroup(group_by_block(lookup_results)).applyInArrow(
        remove_duplicate_windows, schema
    )


def default_block_bytes(n_bytes: int) -> int:
    """Return a block size that grows with the square root of the corpus size.

    Every block sends a sketch fragment to every shard, so this keeps the fragments from getting too small.
    """
    return max(12 * math.isqrt(n_bytes), 8 * MEGABYTE)


def partition_into_blocks(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Return a DataFrame of ``doc_id``, ``text`` and ``block``, the number of blocks, and their total size in bytes.

    Hashing id and text spreads duplicate texts across blocks and is deterministic on task retry. Rows with the
    same id and text hash to the same block. If they would overflow it, all rows are assigned by position instead
    and materialized, because positions can change between reads.
    """
    docs = docs.select("doc_id", col("text").cast("string").alias("text"))
    row_hash = xxhash64("doc_id", "text")
    row_bytes = zeroifnull(octet_length("text")).cast("long") + _ROW_BYTES
    bytes_by_hash = docs.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    n_bytes, max_duplicate_bytes = (
        bytes_by_hash.agg(F.sum("all"), F.max(col("all") - col("one")))
        .fillna(1)
        .first()
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    block_bytes = BLOCK_BYTES.of(docs) or default_block_bytes(n_bytes)
    n_blocks = max(math.ceil(n_bytes / block_bytes), _BLOCKS_PER_CORE * n_cores)
    if max_duplicate_bytes <= block_bytes:
        return (
            docs.withColumn("block", pmod(row_hash, lit(n_blocks)).cast("int")),
            n_blocks,
            n_bytes,
        )
    block_by_position = pmod(
        xxhash64(monotonically_increasing_id()), lit(n_blocks)
    ).cast("int")
    return materialize(docs.withColumn("block", block_by_position)), n_blocks, n_bytes


class _DocumentBlock:
    """The documents in one block, sorted by text so that window indices are stable across passes."""

    def __init__(self, rows: pa.Table, window_words: int):
        self.number = rows["block"][0].as_py()
        self._rows = rows.sort_by("text")
        self._texts = self._rows["text"].combine_chunks()
        self._length = window_words

    def hashes(self) -> np.ndarray:
        chunks = [
            WindowHashes(words).at(words.windows(self._length), self._length)
            for words in self._slices()
        ]
        return np.concatenate(chunks)

    def digests(self, mask: np.ndarray) -> pa.Table:
        """Return the digests of the windows selected by ``mask``, as a table with ``_CANDIDATES_SCHEMA``."""
        digests = bytearray()
        for words, positions in self._flagged(mask):
            digests += b"".join(
                [
                    sha256(phrase).digest()
                    for phrase in words.phrases(positions, self._length)
                ]
            )
        high, low, *_ = np.frombuffer(digests, "<i8").reshape(-1, 4).T
        block = np.full(len(high), self.number, np.int32)
        return pa.table(
            {"high": high, "low": low, "block": block, "window": np.flatnonzero(mask)}
        )

    def without(self, mask: np.ndarray) -> pa.Table:
        """Return the documents with the windows selected by ``mask`` removed."""
        chunks = []
        for words, positions in self._flagged(mask):
            removed = words.covered(positions, self._length)
            counts = {"n_words": words.counts, "n_removed": words.per_text(removed)}
            chunks.append(
                pa.table(
                    {
                        "text": words.without(removed),
                        **counts,
                        "removed_spans": words.spans(removed),
                    }
                )
            )
        results = pa.concat_tables(chunks)
        results = results.set_column(
            0, "text", pc.if_else(self._texts.is_valid(), results["text"], None)
        )
        return results.add_column(0, self._rows.column_names[0], self._rows[0])

    def _slices(self) -> Iterator[WordSequences]:
        return (
            WordSequences(self._texts[row_slice], CASE_SENSITIVE)
            for row_slice in iter_text_slices(self._texts)
        )

    def _flagged(self, mask: np.ndarray) -> Iterator[tuple[WordSequences, np.ndarray]]:
        for words in self._slices():
            windows = words.windows(self._length)
            yield words, windows[mask[: len(windows)]]
            mask = mask[len(windows) :]
