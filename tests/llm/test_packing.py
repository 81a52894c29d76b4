import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import attrgetter, itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import queries
from gaugebook.llm.packing import build_padded_sequences, pack_documents
from gaugebook.llm.tiers import TierConfig, attention_cost, plan_sequences
from gaugebook.llm.vocabularies import ByteLevelTokenizer, resolve_tokenizer_path
from tests.builders import records, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    whole_text_encoder,
    with_conflicting_columns,
)

FILE, END = "word_bpe_49k.json", 2
SMALL_TIERS = TierConfig(sizes=(8, 16, 64), n_ranks=2, rank_tokens=64)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "tied",
    "tied",
    prose(5000, 0),
    *(prose(n % 23, n) for n in range(200)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteLevelTokenizer(resolve_tokenizer_path(FILE))


def decode_token_ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


def group_contiguous_pieces(
    pieces: list[dict], key_col: str, offset_col: str
) -> dict[object, list[dict]]:
    """Group pieces by document or sequence in offset order, asserting that each group has no gaps or overlaps."""
    groups = {
        key: list(group)
        for key, group in groupby(
            sorted(pieces, key=itemgetter(key_col, offset_col)), itemgetter(key_col)
        )
    }
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return groups


@given(st.lists(st.integers(1, 20) | st.integers(1, 200) | st.just(33), max_size=80))
@settings(deadline=None, database=None, max_examples=400)
def test_plan_packs_each_token_once_with_at_most_one_partial_sequence(lengths):
    plan = list(plan_sequences(lengths, SMALL_TIERS))
    pieces = [piece for sequence in plan for piece in sequence.pieces]
    packed_positions = sorted(
        (piece.document, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    )
    assert packed_positions == [
        (document, i) for document, length in enumerate(lengths) for i in range(length)
    ]
    gaps = [
        sequence.tier - sum(piece.length for piece in sequence.pieces)
        for sequence in plan
    ]
    assert (
        all(0 <= gap < sequence.tier for gap, sequence in zip(gaps, plan))
        and np.count_nonzero(gaps) <= 1
    )
    assert all(piece.length > 0 for piece in pieces)
    for _, step in groupby(plan, attrgetter("step")):
        [(tier, count)] = Counter(sequence.tier for sequence in step).items()
        assert count <= SMALL_TIERS.per_step(tier)


def test_plan_matches_worked_example():
    plan = plan_sequences(
        [11, 6, 3, 2, 1, 1], TierConfig(sizes=(4, 8), n_ranks=1, rank_tokens=8)
    )
    assert [
        (sequence.tier, sequence.step, [tuple(piece) for piece in sequence.pieces])
        for sequence in plan
    ] == [
        (8, 0, [(8, 0, 0)]),
        (8, 1, [(6, 1, 0), (2, 3, 0)]),
        (4, 2, [(3, 2, 0), (1, 5, 0)]),
        (4, 2, [(3, 0, 8), (1, 4, 0)]),
    ]


def test_typical_lengths_yield_few_splits_and_full_balanced_steps():
    lengths = (
        np.ceil(np.random.default_rng(0).lognormal(5.5, 1.3, 8000)).astype(int).tolist()
    )
    tiers = TierConfig()
    plan = list(plan_sequences(lengths, tiers))
    n_pieces = Counter(piece.document for sequence in plan for piece in sequence.pieces)
    assert (
        np.mean(
            [
                n_pieces[document] > -(-length // 4096)
                for document, length in enumerate(lengths)
            ]
        )
        < 0.1
    )
    assert {sequence.tier for sequence in plan} == set(tiers.sizes)
    costs, tokens = np.zeros((2, plan[-1].step + 1, tiers.n_ranks))
    for sequence in plan:
        costs[sequence.step, sequence.rank] += attention_cost(sequence.pieces)
        tokens[sequence.step, sequence.rank] += sequence.tier
    assert (tokens[:-1] == tiers.rank_tokens).all()
    assert costs.max(axis=1).sum() < 1.02 * costs.mean(axis=1).sum()


def test_pieces_and_sequences_round_trip_all_tokens(spark, vocabulary):
    docs = with_conflicting_columns(
        documents(spark, enumerate(TEXTS)), "shard", "row_hash", "start", "place"
    )
    packed_df = pack_documents(docs, vocabulary, END, SMALL_TIERS, shard_bytes=40_000)
    pieces = records(packed_df, "sequence_id", "offset")
    for text, group in zip(
        TEXTS, group_contiguous_pieces(pieces, "doc_id", "start").values(), strict=True
    ):
        expected = [*whole_text_encoder(FILE)(text or ""), END]
        assert (
            decode_token_ids(b"".join(piece["tokens"] for piece in group)) == expected
        )
        assert {piece["doc_tokens"] for piece in group} == {len(expected)}
    sequences = records(build_padded_sequences(packed_df, pad_id=7), "sequence_id")
    for sequence, group in zip(
        sequences,
        group_contiguous_pieces(pieces, "sequence_id", "offset").values(),
        strict=True,
    ):
        ids = decode_token_ids(b"".join(piece["tokens"] for piece in group))
        assert decode_token_ids(sequence["tokens"]) == ids + [7] * (
            sequence["tier"] - len(ids)
        )
        assert sequence["lengths"] == [piece["length"] for piece in group]
    reordered_df = documents(spark, list(enumerate(TEXTS))[::-1]).repartition(5)
    assert (
        records(
            pack_documents(reordered_df, vocabulary, END, SMALL_TIERS, 40_000),
            "sequence_id",
            "offset",
        )
        == pieces
    )


def test_skewed_null_id_duplicates_are_preserved_and_spread_across_shards(
    spark, vocabulary
):
    docs = documents(spark, [(None, "again")] * 600 + [(1, "once")]).selectExpr(
        "string(doc_id)", "text"
    )
    pieces = records(
        pack_documents(docs, vocabulary, END, SMALL_TIERS, shard_bytes=8000)
    )
    assert Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0) == {
        None: 600,
        "1": 1,
    }
    assert max(Counter(piece["sequence_id"] >> 32 for piece in pieces).values()) < 200


def test_handles_empty_input_and_rejects_invalid_tiers(spark, vocabulary):
    assert build_padded_sequences(
        pack_documents(documents(spark, []), vocabulary, END)
    ).isEmpty()
    for sizes in [(), (0, 8), (16, 8), (3000,)]:
        with pytest.raises(ValueError):
            TierConfig(sizes)


def test_packs_stored_documents_losslessly_with_little_padding(spark, data_dir):
    pieces = records(queries.packed_pieces(spark, data_dir))
    encode = whole_text_encoder(FILE, plain_specials=False)
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc in read_stored_rows(data_dir, "documents"):
        ids, group = np.array(
            [*encode(doc["text"] or ""), END], "<u4"
        ), by_document.pop(doc["doc_id"])
        assert (
            sum(piece["length"] for piece in group)
            == group[0]["doc_tokens"]
            == len(ids)
        )
        assert all(
            piece["ids_crc32"] == zlib.crc32(ids[piece["start"] :][: piece["length"]])
            for piece in group
        )
    last_pieces = [
        group[-1]
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert not by_document and all(
        last["offset"] + last["length"] <= last["tier"] <= 4096 for last in last_pieces
    )
    assert sum(piece["length"] for piece in pieces) > 0.99 * sum(
        last["tier"] for last in last_pieces
    )
