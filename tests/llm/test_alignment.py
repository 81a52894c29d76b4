import hashlib
import json
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from operator import itemgetter

import pytest
from sentencepiece import SentencePieceProcessor

from gaugebook.llm import queries
from gaugebook.llm.alignment import (
    MAX_BROADCAST_PAIRS,
    count_token_links,
    with_token_alignment,
    with_link_support,
    with_links,
)
from gaugebook.llm.vocabularies import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    resolve_tokenizer_path,
)
from gaugebook.sources.tables import table_path
from tests.builders import records, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    whole_text_encoder,
    with_conflicting_columns,
)
from tests.sessions import large_table_config, configured

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "the same",
    "the same",
    "  padded  ",
    "<|endoftext|> and <s> are text",
    "a low▁bar reads as a space",
    "1" * 3001,
    prose(4000, 1),
    prose(300, 2, "cc"),
]
NO_BROADCAST_CONFIG = {
    MAX_BROADCAST_PAIRS.setting: "0",
    **large_table_config(group_rows=3),
}


@pytest.fixture(scope="module")
def vocabularies():
    return ByteLevelTokenizer(resolve_tokenizer_path(A_FILE)), SentencePieceTokenizer(
        resolve_tokenizer_path(B_FILE)
    )


@cache
def token_lengths() -> tuple[dict[int, int], list[bytes]]:
    """Return the byte length of each A token and the bytes of each B token, indexed by token ID.

    Each character of an A vocabulary entry represents one byte.
    """
    vocab = json.loads(resolve_tokenizer_path(A_FILE).read_text())["model"]["vocab"]
    pieces = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(B_FILE))
    ).id_to_piece(list(range(32_000)))
    return {token_id: len(token) for token, token_id in vocab.items()}, [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in pieces
    ]


def align_by_bytes(text: str | None) -> dict:
    """Compute reference alignment links and groups by mapping each byte to its A and B tokens."""
    a_lengths, b_bytes = token_lengths()
    a_ids, b_ids = whole_text_encoder(A_FILE)(f" {text}"), whole_text_encoder(B_FILE)(
        text or ""
    )
    if not text or b"".join(b_bytes[token] for token in b_ids) != f" {text}".encode():
        a_ids, b_ids = [], []
    byte_to_a = [
        pos for pos, token in enumerate(a_ids) for _ in range(a_lengths[token])
    ]
    byte_to_b = [pos for pos, token in enumerate(b_ids) for _ in b_bytes[token]]
    links = sorted(set(zip(byte_to_a, byte_to_b, strict=True)))
    groups = list(
        accumulate(
            (i != k and j != m for (i, j), (k, m) in zip(links, links[1:])), initial=0
        )
    )
    return {"a": a_ids, "b": b_ids, "links": links, "groups": groups[: len(links)]}


def brute_force(texts: list[str | None]) -> list[dict]:
    alignments = list(map(align_by_bytes, texts))
    pairs_by_doc = [
        [(alignment["a"][i], alignment["b"][j]) for i, j in alignment["links"]]
        for alignment in alignments
    ]
    pair_counts = Counter(pair for doc_pairs in pairs_by_doc for pair in doc_pairs)
    max_counts = {
        b_id: count for (_, b_id), count in reversed(pair_counts.most_common())
    }
    rows = []
    for alignment, doc_pairs in zip(alignments, pairs_by_doc):
        groups = {}
        for link, group in zip(alignment["links"], alignment["groups"]):
            for side, pos, ids in zip(
                groups.setdefault(group, ({}, {})),
                link,
                (alignment["a"], alignment["b"]),
            ):
                side[pos] = str(ids[pos])
        serialized = ";".join(
            "|".join(",".join(side.values()) for side in sides)
            for sides in groups.values()
        )
        rows.append(
            {
                "n_a": len(alignment["a"]),
                "n_b": len(alignment["b"]),
                "n_groups": len(groups),
                "n_links": len(doc_pairs),
                "n_best": sum(
                    pair_counts[pair] == max_counts[pair[1]] for pair in doc_pairs
                ),
                "count_sum": sum(pair_counts[pair] for pair in doc_pairs),
                "groups_sha256": serialized
                and hashlib.sha256(serialized.encode()).hexdigest(),
            }
        )
    return rows


def test_links_and_groups_match_byte_level_alignment(spark, vocabularies):
    actual = records(
        with_links(
            with_token_alignment(documents(spark, enumerate(TEXTS)), *vocabularies)
        ),
        "doc_id",
    )
    for row, expected in zip(actual, map(align_by_bytes, TEXTS), strict=True):
        links = list(zip(row["link_a"], row["link_b"]))
        assert {
            "a": row["a_ids"],
            "b": row["b_ids"],
            "links": links,
            "groups": row["link_group"],
        } == expected


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONFIG], ids=["broadcast", "joined"]
)
def test_query_matches_brute_force_on_edge_cases(spark, tmp_path, settings):
    documents(spark, enumerate(TEXTS)).write.parquet(table_path(tmp_path, "documents"))
    with configured(spark, settings):
        actual = records(queries.token_alignments(spark, str(tmp_path)), "doc_id")
    assert actual == [
        {"doc_id": doc_id, **row} for doc_id, row in enumerate(brute_force(TEXTS))
    ]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONFIG], ids=["broadcast", "joined"]
)
def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, vocabularies, settings
):
    rows = [(None, "one two"), (None, "one two"), (1, "two three"), (1, None)]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "moves",
        "n_best",
        "pair",
        "n",
        "n_links",
        "is_best",
        "row_number",
    )
    with configured(spark, settings):
        actual = records(
            with_link_support(with_token_alignment(docs, *vocabularies)), "text"
        )
        assert with_link_support(
            with_token_alignment(documents(spark, []), *vocabularies)
        ).isEmpty()
    get_counts = itemgetter("n_links", "n_best", "count_sum")
    assert list(map(get_counts, actual)) == list(
        map(get_counts, brute_force([text for _, text in rows]))
    )
    assert {
        row[name]
        for row in actual
        for name in ("pair", "n", "is_best", "row_number", "a.b `c`")
    } == {"mine"}


def test_is_best_flags_most_frequent_pairs_including_ties(spark, vocabularies):
    counts = records(
        count_token_links(
            with_token_alignment(
                documents(spark, enumerate(["12", "13", "14", "14"])), *vocabularies
            )
        )
    )
    digit_one_id = whole_text_encoder(B_FILE)("1")[-1]
    pair_stats = sorted(
        (row["n_links"], row["is_best"])
        for row in counts
        if row["b_id"] == digit_one_id
    )
    assert pair_stats == [(1, False), (1, False), (2, True)]
    tied_df = count_token_links(
        with_token_alignment(documents(spark, enumerate(["12", "13"])), *vocabularies)
    )
    assert all(row["is_best"] for row in records(tied_df))


def test_query_matches_brute_force_on_stored_documents(spark, data_dir):
    docs = sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        {"doc_id": doc["doc_id"], **row}
        for doc, row in zip(docs, brute_force([doc["text"] for doc in docs]))
    ]
    assert records(queries.token_alignments(spark, data_dir), "doc_id") == expected
