"""Count a document's tokens and attribute them to its fields or sections.

Tokens can span part boundaries, so encoding each part separately would not produce the tokens a model sees.
Instead, each document is encoded once in full, and its tokens' character spans are interval-joined to the parts.
Both sides are sorted and belong to the same row, so this is a task-local merge join with no shuffle.
"""

import base64
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    transform,
)

from gaugebook.llm.arrays import (
    to_list_array,
    flatten_utf8,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from gaugebook.llm.columns import make_text_udf, with_struct_fields

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies. The atomic group does not affect matches,
# but prevents a stack overflow in the regex engine on very long runs of whitespace.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1000})*\s+(?!\S)|\s+"""

AttributionRule = Literal["first", "last", "most"]
Intervals = tuple[np.ndarray, np.ndarray]

_COUNTS_SCHEMA = (
    "n_tokens long, part_tokens array<long>, n_between long, n_crossing long"
)


def load_tokenizer(
    rank_file: str | Path, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a file of base64 tokens and their ranks. Executors do not need the file."""
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        Path(rank_file).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def with_token_counts(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    parts: Column,
    separator: str = "\n",
    rule: AttributionRule = "most",
) -> DataFrame:
    """Add ``n_tokens``, ``part_tokens``, ``n_between`` and ``n_crossing`` to every row.

    Each document is built by joining its parts with the separator. ``part_tokens`` counts the tokens in each part
    and ``n_between`` counts those entirely within separators; together they sum to ``n_tokens``. ``n_crossing``
    counts the tokens that extend beyond their assigned part.

    A null part is treated as empty, and a null array has no parts or tokens. Special token strings are encoded as
    ordinary text. Rows are processed independently, so duplicates get the same result. Empty input returns no rows.

    Args:
        parts: An array of strings, such as ``array("title", "body")`` or the lines of a text.
        rule: How to assign a token that overlaps several parts: to the ``first``, the ``last``, or the one that
            contains ``most`` of its characters, with ties going to the earliest.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")
    token_byte_lengths = np.zeros(tokenizer.n_vocab, np.int64)
    for token in tokenizer.token_byte_values():
        token_byte_lengths[tokenizer.encode_single_token(token)] = len(token)
    # Broadcast the tokenizer so it is deserialized once per Python worker rather than once per task.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, token_byte_lengths)
    )

    def count_tokens(texts: pa.Array, part_lengths: pa.Array) -> tuple:
        n_tokens, token_spans = _token_spans(texts, *tokenizer_broadcast.value)
        n_parts = part_lengths.value_lengths().to_numpy()
        lengths = part_lengths.flatten().to_numpy()
        text_ids = segment_ids(n_parts)
        ends = np.cumsum(lengths + len(separator) * (concat_ranges(0, n_parts) > 0))
        nonempty = np.flatnonzero(lengths)
        assigned, is_crossing = _assign_tokens_to_parts(
            token_spans, (ends[nonempty] - lengths[nonempty], ends[nonempty]), rule
        )
        part_tokens = np.bincount(nonempty[assigned], minlength=len(lengths))
        n_assigned = np.diff(
            lengths_to_offsets(part_tokens)[lengths_to_offsets(n_parts)]
        )
        n_crossing = np.bincount(
            text_ids[nonempty[assigned[is_crossing]]], minlength=len(texts)
        )
        return (
            n_tokens,
            to_list_array(part_tokens, n_parts),
            n_tokens - n_assigned,
            n_crossing,
        )

    parts_array = coalesce(parts.cast("array<string>"), array())
    valid_parts = transform(
        parts_array, lambda part: make_valid_utf8(coalesce(part, lit("")))
    )
    lengths = transform(valid_parts, lambda part: length(part))
    return with_struct_fields(
        docs,
        make_text_udf(count_tokens, _COUNTS_SCHEMA)(
            concat_ws(separator, valid_parts), lengths
        ),
    )


def _token_spans(
    texts: pa.Array, tokenizer: tiktoken.Encoding, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, Intervals]:
    """Return each text's token count and each token's character span, as offsets into the concatenated texts."""
    encoded = [
        np.array(tokenizer.encode_ordinary(text), np.int64)
        for text in texts.to_pylist()
    ]
    byte_offsets = lengths_to_offsets(token_byte_lengths[np.concatenate(encoded)])
    cumulative_chars = np.cumsum(flatten_utf8(texts)[0] & 0xC0 != 0x80)
    spans = (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )
    return np.array([len(ids) for ids in encoded]), spans


def _assign_tokens_to_parts(
    token_spans: Intervals, part_spans: Intervals, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """For each token that overlaps a part, return its assigned part index and whether it extends beyond that part."""
    part_starts, part_ends = part_spans
    first, last = (
        np.searchsorted(part_ends, token_spans[0], "right"),
        np.searchsorted(part_starts, token_spans[1]) - 1,
    )
    has_overlap = first <= last
    starts, ends, first, last = (
        column[has_overlap] for column in (*token_spans, first, last)
    )
    assigned = (last if rule == "last" else first).copy()
    if rule == "most":
        ambiguous = np.flatnonzero(first < last)
        n_candidates = (last - first + 1)[ambiguous]
        token = np.repeat(ambiguous, n_candidates)
        part = concat_ranges(first[ambiguous], n_candidates)
        overlap_chars = np.minimum(ends[token], part_ends[part]) - np.maximum(
            starts[token], part_starts[part]
        )
        assigned[ambiguous] = part[
            np.lexsort((part, -overlap_chars, token))[
                lengths_to_offsets(n_candidates)[:-1]
            ]
        ]
    return assigned, (starts < part_starts[assigned]) | (ends > part_ends[assigned])
