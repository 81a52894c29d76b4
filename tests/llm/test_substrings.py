import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gaugebook.llm import queries, queries_sql
from gaugebook.llm.count_min import ShardedCountMin
from gaugebook.llm.substrings import (
    BLOCK_BYTES,
    partition_into_blocks,
    default_block_bytes,
    remove_repeated_substrings,
)
from tests.builders import records
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.sessions import configured, physical_plan

PASSAGE = prose(40, 0)
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"Start\t{PASSAGE}\n\nend",
    f"{prose(120_000, 1)} {PASSAGE.replace(' ', '  ')}",
    " ".join(PASSAGE.split()[:34]),
    PASSAGE.upper(),
    f"{prose(35, 2)} between {prose(35, 2)}",
    "echo " * 35,
    "again " * 36,
    *[prose(60, 3)] * 30,
]


def brute_force(texts, length=35):
    words_by_doc = [(text or "").encode().split() for text in texts]
    windows = [
        [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in words_by_doc
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(words_by_doc, windows):
        removed = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(length)
        }
        yield len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize("counters_per_byte", [1.0, 1e-9])
def test_removal_matches_brute_force_even_with_saturated_sketch(
    spark, counters_per_byte
):
    cleaned_df = remove_repeated_substrings(
        documents(spark, enumerate(TEXTS)), counters_per_byte=counters_per_byte
    )
    results = records(cleaned_df, "doc_id")
    actual = [
        (row["n_words"], row["n_removed"], (row["text"] or "").encode().split())
        for row in results
    ]
    assert actual == list(brute_force(TEXTS))
    assert [row["text"] for row in results[: len(EDGE_CASE_TEXTS) + 1]] == [
        *EDGE_CASE_TEXTS,
        "Start\t\n\nend",
    ]
    assert results[len(EDGE_CASE_TEXTS)]["removed_spans"] == [{"start": 1, "end": 41}]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "e f g h")]
    cleaned_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "block", "n_words"),
        window_words=2,
    )
    actual = [
        (row["doc_id"], row["text"]) for row in records(cleaned_df, "doc_id", "text")
    ]
    assert actual == [(1, ""), (1, ""), (1, "d "), (None, " g h")]


def test_skewed_duplicates_are_spread_across_blocks(spark):
    rows = [
        *((doc_id, prose(40, doc_id + 1)) for doc_id in range(200)),
        *[(None, PASSAGE)] * 100,
    ]
    with configured(spark, {BLOCK_BYTES.setting: "4096"}):
        partitioned_df, n_blocks, _ = partition_into_blocks(documents(spark, rows))
        results = records(remove_repeated_substrings(documents(spark, rows)), "doc_id")
    assert (
        max(Counter(row.block for row in partitioned_df.collect()).values())
        < 2 * len(rows) / n_blocks
    )
    actual = [
        (row["n_words"], row["n_removed"], row["text"].encode().split())
        for row in results
    ]
    assert actual == list(brute_force(text for _, text in rows))


@pytest.mark.parametrize("n_bytes", [10**9, 10**12, 10**14])
def test_sketch_piece_count_grows_at_most_linearly_with_input_size(n_bytes):
    n_blocks = n_bytes / default_block_bytes(n_bytes)
    assert n_blocks**2 < n_bytes / 100 and default_block_bytes(n_bytes) <= 128 * 2**20


def test_blocks_and_shards_are_not_hash_partitioned(spark):
    plan = physical_plan(
        remove_repeated_substrings(documents(spark, enumerate(TEXTS[:3])))
    )
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"high"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_shards", [3, 2100])
def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark, n_shards):
    unique = np.random.default_rng(0).integers(2**63, size=(3, 10_000), dtype=np.uint64)
    blocks = [
        np.concatenate([unique[0], unique[0, :50]]),
        np.concatenate([unique[1], unique[2, :100]]),
        unique[2],
    ]
    sketch = ShardedCountMin(
        depth=2, n_shards=n_shards, shard_width=210_000 // n_shards
    )
    pieces = pa.concat_tables(
        sketch.pieces(block_id, hashes) for block_id, hashes in enumerate(blocks)
    )
    merged = sketch.merge(spark.createDataFrame(pieces)).toArrow()
    flags = [
        sketch.may_repeat(hashes, merged.filter(pc.field("block") == n))
        for n, hashes in enumerate(blocks)
    ]
    _, inverse, counts = np.unique(
        np.concatenate(blocks), return_inverse=True, return_counts=True
    )
    assert np.concatenate(flags)[counts[inverse] > 1].all()
    assert np.concatenate(flags)[counts[inverse] == 1].mean() < 0.025


def test_stored_documents_match_reference_sql(spark, data_dir):
    expected = run_reference_sql(queries_sql.REPEATED_SUBSTRINGS, data_dir)
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)
