import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from gaugebook.llm import decontamination, queries, queries_sql
from gaugebook.llm.decontamination import (
    MAX_BENCHMARK_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from gaugebook.llm.words import CASE_SENSITIVE, WindowHashes, WordSequences
from tests.builders import column, records
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.sessions import configured, physical_plan

LONG_ITEM = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (2, LONG_ITEM),
    (10, LONG_ITEM),
    (3, "Étage Deux"),
    (3, "lone"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "One, two; THREE four\nfive six seven-eight nine ten... and on",
    "one two three four five six seven eight nine",
    "ten eleven twelve",
    "étage deux is not it, but Étage DEUX and lone lone are; alone is not",
    "there is no id",
    f"{prose(150_000, 1)} {LONG_ITEM}",
]


def benchmark(spark, items=ITEMS):
    return make_df(spark, "item_id long, text string", items)


def brute_force(text):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            matched_positions |= set(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_bytes", [MAX_BENCHMARK_BYTES.default, 60])
def test_contamination_matches_brute_force_with_single_or_multiple_scans(
    spark, max_bytes
):
    with configured(spark, {MAX_BENCHMARK_BYTES.setting: str(max_bytes)}):
        actual = records(
            with_contamination(documents(spark, enumerate(TEXTS)), benchmark(spark)),
            "doc_id",
        )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in actual] == list(
        map(brute_force, TEXTS)
    )
    assert actual[-1]["item_ids"] == ["10", "2"] and actual[-1]["hit_spans"] == [
        {"start": 150_000, "end": 150_012}
    ]


def test_hash_collisions_do_not_cause_false_positives():
    texts = pa.array(["other words", "two words"])
    empty_spans = WordSequences(texts, CASE_SENSITIVE).spans(np.zeros(4, bool))
    with patch.object(
        WindowHashes,
        "at",
        lambda _, positions, lengths: np.zeros(len(positions), np.uint64),
    ):
        ngrams = decontamination._NgramSet.of(
            pa.table({"item_id": ["a", "b"], "text": ["two words", "not here"]}), 10
        )
        _, n_hit, _, item_ids = decontamination._scan(
            ngrams, texts, empty_spans, pa.nulls(2)
        )
    assert (n_hit.tolist(), item_ids) == ([0, 2], [[], ["a"]])


def test_removing_spans_or_documents_preserves_other_columns(spark):
    rows = [
        (1, f"Before: {LONG_ITEM}! After"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_hit")
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark)),
        docs.filter("doc_id IS DISTINCT FROM 1"),
    )
    cleaned_rows = records(remove_contaminated_spans(docs, benchmark(spark)), "doc_id")
    assert [row["text"] for row in cleaned_rows] == [
        "Before: ! After",
        "clean",
        "clean",
        None,
    ]
    assert [(row["n_hit"], row["record"]) for row in cleaned_rows] == [
        (12, "mine"),
        *[(0, "mine")] * 3,
    ]


def test_empty_tables(spark):
    assert with_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert column(
        with_contamination(documents(spark, [(1, LONG_ITEM)]), benchmark(spark, [])),
        "n_hit",
    ) == [0]


def test_query_avoids_shuffle_and_matches_reference_sql_on_stored_documents(
    spark, data_dir
):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert "Exchange" not in physical_plan(result_df)
    assert_same_rows(
        result_df, run_reference_sql(queries_sql.BENCHMARK_CONTAMINATION, data_dir)
    )
