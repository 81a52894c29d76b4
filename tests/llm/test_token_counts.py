import random
from itertools import accumulate

import pytest
import tiktoken
from pyspark.sql.functions import array, col, split

from gaugebook.llm import queries
from gaugebook.llm.token_counts import load_tokenizer, with_token_counts
from gaugebook.llm.vocabularies import resolve_tokenizer_path
from tests.builders import records, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def brute_force(tokenizer, parts, separator, rule):
    """Count tokens by mapping each byte to its character and part, then attributing each token using ``rule``."""
    char_to_part = [
        part_id
        for i, part in enumerate(parts)
        for part_id in [i] * len(part) + [None] * len(separator)
    ]
    text = separator.join(parts)
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    ends = list(
        accumulate(
            map(len, tokenizer.decode_tokens_bytes(tokenizer.encode_ordinary(text)))
        )
    )
    counts = [0] * len(parts)
    n_between = 0
    n_crossing = 0
    for start, end in zip([0, *ends], ends):
        part_ids = [char_to_part[i] for i in sorted(set(byte_to_char[start:end]))]
        candidates = [part_id for part_id in part_ids if part_id is not None]
        if candidates:
            counts[
                {
                    "first": candidates[0],
                    "last": candidates[-1],
                    "most": max(candidates, key=candidates.count),
                }[rule]
            ] += 1
        n_between += not candidates
        n_crossing += len(set(part_ids)) > 1
    return len(ends), counts, n_between, n_crossing


def outcomes(df, counts_col="part_tokens"):
    return [
        (row["n_tokens"], row[counts_col], row["n_between"], row["n_crossing"])
        for row in records(df, "doc_id")
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("first", [1, 0, 0]), ("most", [0, 1, 0]), ("last", [0, 0, 1])],
)
def test_token_spanning_three_fields_is_attributed_by_rule(spark, rule, expected):
    tokens = [bytes([byte]) for byte in range(256)] + [b"ab", b"cd", b"abcd", b"abcde"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "tiny", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    docs = make_df(
        spark,
        "doc_id long, title string, lead string, body string",
        [(1, "a", "bc", "de")],
    )
    assert outcomes(
        with_token_counts(docs, encoding, array("title", "lead", "body"), "", rule)
    ) == [(1, expected, 0, 1)]


@pytest.mark.parametrize(
    ("rule", "separator"),
    [("first", ""), ("last", " "), ("most", ""), ("most", "\n区")],
)
def test_random_parts_match_brute_force(spark, tokenizer, rule, separator):
    rng = random.Random(1)
    fragments = [
        "",
        "t",
        "he",
        " ",
        "ing",
        "\n",
        "é",
        "区域",
        "🛰",
        "42",
        "<|endoftext|>",
    ]
    parts_by_doc = [
        ["".join(rng.choices(fragments, k=2)) for _ in range(rng.randrange(9))]
        for _ in range(200)
    ]
    docs = make_df(spark, "doc_id long, parts array<string>", enumerate(parts_by_doc))
    actual = outcomes(with_token_counts(docs, tokenizer, col("parts"), separator, rule))
    assert actual == [
        brute_force(tokenizer, parts, separator, rule) for parts in parts_by_doc
    ]


def test_handles_edge_case_rows(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, prose(100_000, 1), "x", "x"]
    docs = with_conflicting_columns(
        documents(spark, zip([*range(len(texts) - 2), None, None], texts)), "n_tokens"
    )
    actual = outcomes(with_token_counts(docs, tokenizer, split("text", "\n")))
    assert actual == [
        (0, [], 0, 0),
        *(brute_force(tokenizer, text.split("\n"), "\n", "most") for text in texts[1:]),
    ]
    null_field_df = with_token_counts(
        documents(spark, [(1, "Hello")]), tokenizer, array("lang", "text")
    )
    assert outcomes(null_field_df) == [(2, [0, 1], 1, 0)]
    assert with_token_counts(documents(spark, []), tokenizer, array("text")).isEmpty()


def test_counts_tokens_in_very_long_whitespace_run(spark, tokenizer):
    counts_df = with_token_counts(
        documents(spark, [(1, "a" + " " * 2_000_000 + "b")]), tokenizer, array("text")
    )
    assert outcomes(counts_df) == [(2_000_001, [2_000_001], 0, 0)]


def test_stored_documents_match_brute_force(spark, data_dir, tokenizer):
    docs = sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    lines = [[] if row["text"] is None else row["text"].split("\n") for row in docs]
    expected = [brute_force(tokenizer, parts, "\n", "most") for parts in lines]
    assert (
        outcomes(queries.line_token_counts(spark, data_dir), "line_tokens") == expected
    )
