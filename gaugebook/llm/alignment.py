"""Align the tokens that two tokenizers produce for the same texts, as needed for cross-tokenizer distillation.

An A token and a B token are *linked* if their byte ranges overlap. An offset where both an A and a B token end is a
*cut*, and the tokens between two cuts form a *group*. A document's links form a single path through both token lists,
stored as ``moves``: one byte per link, flagging which of its two tokens end there.

Texts are aligned within their partitions. Only the counts of linked id pairs, pre-aggregated per task, are shuffled.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import ConfigurableLimit, computed_once
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.names import unique_column_name
from gaugebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_utf8,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    iter_text_slices,
)
from gaugebook.llm.columns import make_text_udf, with_struct_fields
from gaugebook.llm.vocabularies import BroadcastableTokenizer

A_ENDS, B_ENDS = 1, 2
CUT = A_ENDS | B_ENDS

# Maximum number of id pairs (17 bytes each) to broadcast. Above this, fall back to a join.
MAX_BROADCAST_PAIRS = ConfigurableLimit("spark.gaugebook.maxBroadcastPairs", 4_000_000)

# Split long documents at a cut roughly every this many tokens, so that they don't become stragglers in the merge loop.
_LANE_TOKENS = 256
# A task flushes its buffered pair counts once they exceed this many rows.
_PENDING_PAIRS = 1_000_000
_PATH = ("moves", "a_tokens", "b_tokens")


def with_token_alignment(
    docs: DataFrame,
    tokenizer_a: BroadcastableTokenizer,
    tokenizer_b: BroadcastableTokenizer,
) -> DataFrame:
    """Align the full ``text``, prefixed with a space, and add ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` counts.

    The alignment itself is added in a packed form that ``with_links`` expands: ``moves``, plus the token ids in
    ``a_tokens`` and ``b_tokens``, stored in the smallest little-endian integer type that fits the vocabulary.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers, has no tokens,
    moves or groups. Rows are aligned independently, so duplicates get identical results and empty input gives empty
    output. Other columns pass through, nulls included, unless an output column of the same name replaces them.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_a, tokenizer_b)
    )

    def align(texts: pa.Array) -> tuple:
        vocabularies, texts = broadcast_tokenizers.value, texts.cast(pa.binary())
        encoded = [vocabulary.encode(texts) for vocabulary in vocabularies]
        is_lossless = pc.and_(
            *(
                pc.equal(vocabulary.spell(ids), texts)
                for vocabulary, ids in zip(vocabularies, encoded)
            )
        )
        a_ids, b_ids = (
            pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in encoded
        )
        a_ends, b_ends = map(_token_end_offsets, vocabularies, (a_ids, b_ids))
        n_a = a_ids.value_lengths().to_numpy()
        n_b = b_ids.value_lengths().to_numpy()
        moves, n_links = merge_token_boundaries(a_ends, b_ends, n_a)
        packed_ids = map(_pack_token_ids, vocabularies, (a_ids, b_ids))
        return (
            n_a,
            n_b,
            n_a + n_b - n_links,
            n_links,
            to_binary_array(moves, lengths_to_offsets(n_links)),
            *packed_ids,
        )

    text = make_valid_utf8(col("text").cast("string"))
    prefixed_text = when(text != "", concat(lit(" "), text)).otherwise("")
    schema_ddl = "n_a long, n_b long, n_groups long, n_links long, moves binary, a_tokens binary, b_tokens binary"
    return with_struct_fields(
        docs, make_text_udf(align, schema_ddl, bulky=True)(prefixed_text)
    )


def merge_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, n_a: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the moves for a batch of concatenated documents, and the number of moves per document.

    This is a vectorised two-pointer merge over all documents. Each step emits the link at every pointer pair,
    advances the side whose token ends first (both at a cut), and drops the finished documents.

    Args:
        a_ends, b_ends: The end byte offset of each token, cumulative across all documents.
        n_a: The number of A tokens per document.
    """
    a_offsets = np.append(0, a_ends)
    b_offsets = np.append(0, b_ends)
    n_lanes = -(-n_a // _LANE_TOKENS)
    a_starts = (
        np.repeat(lengths_to_offsets(n_a)[:-1], n_lanes)
        + concat_ranges(0, n_lanes) * _LANE_TOKENS
    )
    b_starts = np.searchsorted(b_offsets, a_offsets[a_starts])
    is_cut = b_offsets[b_starts] == a_offsets[a_starts]
    state = np.stack(
        [
            a_starts[is_cut],
            b_starts[is_cut],
            np.append(a_starts[is_cut], len(a_ends))[1:],
        ]
    )

    # The pointer sum increases with every link, so indexing by it puts the moves from all steps in text order.
    moves = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while state.size:
        a_indices, b_indices, a_stops = state
        end_diff = a_ends[a_indices] - b_ends[b_indices]
        advance_a = end_diff <= 0
        advance_b = end_diff >= 0
        moves[a_indices + b_indices] = advance_a * A_ENDS + advance_b * B_ENDS
        a_indices += advance_a
        b_indices += advance_b
        if not (is_active := a_indices < a_stops).all():
            state = state.compress(is_active, axis=1)
    move_indices = np.flatnonzero(moves)
    doc_offsets = lengths_to_offsets(n_a) + np.searchsorted(
        b_offsets, a_offsets[lengths_to_offsets(n_a)]
    )
    return moves[move_indices], np.diff(np.searchsorted(move_indices, doc_offsets))


def with_links(aligned: DataFrame) -> DataFrame:
    """Add ``a_ids``, ``b_ids`` and each link's token and group indices: ``link_a``, ``link_b``, ``link_group``."""

    def expand_links(*path_columns: pa.Array) -> list[pa.Array]:
        moves, n_links, *ids = _unpack_alignments(*path_columns)
        cumulative_counts = [
            lengths_to_offsets(moves & end_flag == end_flag)
            for end_flag in (A_ENDS, B_ENDS, CUT)
        ]
        offsets = lengths_to_offsets(n_links)
        id_lists = (
            to_list_array(side_ids.astype(np.int64), np.diff(count[offsets]))
            for side_ids, count in zip(ids, cumulative_counts)
        )
        link_indices = (
            count[:-1] - np.repeat(count[offsets[:-1]], n_links)
            for count in cumulative_counts
        )
        return [
            *id_lists,
            *(to_list_array(indices, n_links) for indices in link_indices),
        ]

    schema_ddl = ", ".join(
        f"{name} array<long>"
        for name in ("a_ids", "b_ids", "link_a", "link_b", "link_group")
    )
    return with_struct_fields(aligned, make_text_udf(expand_links, schema_ddl)(*_PATH))


def count_token_links(aligned: DataFrame) -> DataFrame:
    """Return the vocabulary mapping: ``n_links`` for each (``a_id``, ``b_id``) pair linked in any document.

    ``is_best`` flags the most frequently linked A id for each B id, including all ties.
    """

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        summed = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return summed.select(["pair", "n_sum"]).to_batches()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for row_slice in iter_text_slices(batch["moves"]):
                pair_counts = pc.value_counts(
                    _encode_link_pairs(*batch[row_slice].columns)[0]
                )
                pending.append(pa.table(pair_counts.flatten(), names=["pair", "n"]))
                if sum(map(len, pending)) > _PENDING_PAIRS:
                    yield from sum_counts(pending)
                    pending = []
        yield from sum_counts(pending) if pending else []

    partial_counts = aligned.select(*_PATH).mapInArrow(
        count_pairs, "pair long, n_sum long"
    )
    a_id = shiftright("pair", 32).cast("int").alias("a_id")
    b_id = (col("pair") % 2**32).cast("int").alias("b_id")
    counts = partial_counts.groupBy(a_id, b_id).agg(F.sum("n_sum").alias("n_links"))
    # Each window partition is bounded by the size of vocabulary A.
    return counts.withColumn(
        "is_best", col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    )


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Add corpus-wide frequency statistics for each document's links, based on ``count_token_links``.

    ``n_best`` counts the links that pair a B id with one of its most frequent A ids, and ``count_sum`` sums the corpus
    counts of all links; both are 0 without links. All rows are counted, including duplicates, and no id column is
    required. Existing columns with these two names are replaced. The alignments are materialized first to avoid
    tokenizing any text twice.
    """
    aligned = computed_once(aligned)
    pair = (shiftleft(col("a_id").cast("long"), 32) + col("b_id")).alias("pair")
    counts = materialize(count_token_links(aligned).select(pair, "n_links", "is_best"))
    if counts.count() > MAX_BROADCAST_PAIRS.of(aligned):
        return _with_joined_support(aligned, counts)
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in counts.toArrow().sort_by("pair")]
    )

    def lookup_support(*path_columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sorted_pairs, pair_counts, is_best = broadcast_counts.value
        pairs, n_links = _encode_link_pairs(*path_columns)
        dict_encoded = pa.array(pairs).dictionary_encode()
        indices = np.searchsorted(sorted_pairs, dict_encoded.dictionary.to_numpy())[
            dict_encoded.indices.to_numpy()
        ]
        return segment_sums(is_best[indices], n_links), segment_sums(
            pair_counts[indices], n_links
        )

    # As plain columns, these share one Python worker and one transfer of the ids with a later ``groups_digest``.
    support = make_text_udf(lookup_support, "n_best long, count_sum long")(*_PATH)
    return aligned.withColumns(
        {name: support[name] for name in ("n_best", "count_sum")}
    )


def groups_digest() -> Column:
    """Return the SHA-256 of an aligned row's groups, serialized as ``a1,a2|b1;a3|b2,b3``; empty if it has none."""

    def hash_groups(*path_columns: pa.Array) -> tuple[list[str]]:
        moves, n_links, a_ids, b_ids = _unpack_alignments(*path_columns)
        group_lengths = np.diff(np.flatnonzero(moves == CUT), prepend=-1)
        side_lengths = np.column_stack(
            [
                segment_sums(moves & end_flag > 0, group_lengths)
                for end_flag in (A_ENDS, B_ENDS)
            ]
        )
        side_starts = lengths_to_offsets(side_lengths.ravel())
        ids = np.empty(side_starts[-1], np.int64)
        delimiters = np.full(side_starts[-1], ord(","))
        for side, (side_ids, delimiter) in enumerate([(a_ids, "|"), (b_ids, ";")]):
            ids[concat_ranges(side_starts[side:-1:2], side_lengths[:, side])] = side_ids
            delimiters[side_starts[side + 1 :: 2] - 1] = ord(delimiter)
        serialized, id_offsets = flatten_utf8(
            pa.array(ids).cast(pa.string()), terminator=b","
        )
        serialized = serialized.copy()
        serialized[id_offsets[1:] - 1] = delimiters
        doc_offsets = id_offsets[
            lengths_to_offsets(n_links + segment_sums(moves == CUT, n_links))
        ]
        spans = zip(doc_offsets, doc_offsets[1:])
        return (
            [
                (
                    hashlib.sha256(serialized[start : end - 1]).hexdigest()
                    if end > start
                    else ""
                )
                for start, end in spans
            ],
        )

    return make_text_udf(hash_groups, "digest string")(*_PATH)["digest"]


def _token_end_offsets(
    vocabulary: BroadcastableTokenizer, ids: pa.ListArray
) -> np.ndarray:
    return np.cumsum(
        pc.binary_length(vocabulary.spellings).take(ids.flatten()).to_numpy(),
        dtype=np.int64,
    )


def _pack_token_ids(
    vocabulary: BroadcastableTokenizer, ids: pa.ListArray
) -> pa.BinaryArray:
    id_type = np.min_scalar_type(len(vocabulary.spellings) - 1).newbyteorder("<")
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy()) * id_type.itemsize
    return to_binary_array(
        ids.flatten().to_numpy().astype(id_type).view(np.uint8), offsets
    )


def _unpack_alignments(
    packed_moves: pa.Array, a_tokens: pa.Array, b_tokens: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the flattened moves, the number of moves per document, and the flattened A ids and B ids."""
    moves, offsets = flatten_utf8(packed_moves)

    def unpack_ids(tokens: pa.Array, end_flag: int) -> np.ndarray:
        flat = flatten_utf8(tokens)[0]
        return (
            flat.view(f"<u{len(flat) // np.count_nonzero(moves & end_flag)}")
            if len(flat)
            else flat
        )

    return (
        moves,
        np.diff(offsets),
        unpack_ids(a_tokens, A_ENDS),
        unpack_ids(b_tokens, B_ENDS),
    )


def _encode_link_pairs(*path_columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair packed into one int64, and the number of links per document."""
    moves, n_links, a_ids, b_ids = _unpack_alignments(*path_columns)
    a_indices, b_indices = (
        lengths_to_offsets(moves & end_flag > 0)[:-1] for end_flag in (A_ENDS, B_ENDS)
    )
    return a_ids[a_indices].astype(np.int64) << 32 | b_ids[b_indices], n_links


def _with_joined_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    def count_pairs_per_doc(*path_columns: pa.Array) -> tuple[pa.Array, pa.Array]:
        pairs, n_links = _encode_link_pairs(*path_columns)
        unique_pairs, codes = np.unique(pairs, return_inverse=True)
        doc_pair_keys, occurrences = np.unique(
            segment_ids(n_links) << 32 | codes, return_counts=True
        )
        pairs_per_doc = np.bincount(doc_pair_keys >> 32, minlength=len(n_links))
        return to_list_array(
            unique_pairs[doc_pair_keys % 2**32], pairs_per_doc
        ), to_list_array(occurrences, pairs_per_doc)

    row_id_col = unique_column_name(aligned, "row_number")
    indexed_df = materialize(
        aligned.drop("n_best", "count_sum").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    doc_counts = with_struct_fields(
        indexed_df.select(row_id_col, *_PATH),
        make_text_udf(count_pairs_per_doc, "pair array<long>, n array<long>")(*_PATH),
    )
    joined_df = salted_join(
        doc_counts.select(row_id_col, inline(arrays_zip("pair", "n"))), counts, ["pair"]
    )
    support = joined_df.groupBy(row_id_col).agg(
        F.sum(col("n") * col("is_best").cast("int")).alias("n_best"),
        F.sum(col("n") * col("n_links")).alias("count_sum"),
    )
    zero_filled_cols = {name: zeroifnull(name) for name in ("n_best", "count_sum")}
    return (
        indexed_df.join(support, row_id_col, "left")
        .withColumns(zero_filled_cols)
        .drop(row_id_col)
    )
