"""Compare exact search with a brute-force reference on both execution paths."""

import json
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gaugebook.plans import search
from gaugebook.schemas import CARDS, SAVED_SEARCHES, USER_QUESTIONS
from gaugebook.search import retrieval
from gaugebook.search.matrices import find_k_nearest
from tests.builders import (
    DAY,
    at,
    brute_force_hits,
    card,
    day,
    hits_by_question,
    passes_filters,
    question,
    records,
    read_stored_rows,
    table,
)


@pytest.fixture(scope="module")
def cards():
    """Return cards where a third share one vector, about half share one service, and any metadata can be null."""
    rng = np.random.default_rng(2)
    return [
        card(
            f"{rng.choice(['a', 'Z', 'é', '🛰', '～'])}{n}",
            np.ones(6) if n % 3 == 0 else rng.normal(size=6),
            doc_type=rng.choice(["anomaly", "summary", "any", None]),
            environment=rng.choice(["prod", "Prod", None]),
            service=rng.choice(["hot", "hot", "hot", "cold", "", None]),
            region=rng.choice(["north", "any", None]),
        )
        for n in range(150)
    ]


@pytest.fixture(scope="module")
def questions():
    rng = np.random.default_rng(3)
    return [
        question(
            n,
            np.ones(6) if n % 4 == 0 else rng.normal(size=6),
            doc_type=rng.choice(["anomaly", "any", None, None]),
            environment=rng.choice(["prod", "any", "any", "", None]),
            service=rng.choice(["hot", "cold", " ", "", None]),
            region=rng.choice(["any", "", "", None]),
            top_k=rng.choice([None, -1, 0, 1, 10, 2**31 - 1]),
        )
        for n in range(120)
    ]


@given(
    arrays(np.float64, (4, 3), elements=st.sampled_from([0.0, 0.1, -0.3, 1.0, 1e8])),
    arrays(np.float64, (9, 3), elements=st.sampled_from([0.0, 0.1, -0.3, 1.0, 1e8])),
    arrays(np.int32, 4, elements=st.integers(1, 12)),
    arrays(bool, (4, 9)),
)
@settings(deadline=None, database=None)
def test_find_k_nearest_matches_brute_force(left, right, k, allowed):
    expected = []
    for row, vector in enumerate(left):
        by_distance = sorted(
            (np.square(vector - right[col]).sum(), col)
            for col in np.flatnonzero(allowed[row])
        )
        expected += [(row, col) for _, col in by_distance[: k[row]]]
    rows, columns, _ = find_k_nearest(left, right, k, allowed)
    assert list(zip(rows, columns)) == expected


def test_hits_match_brute_force(spark, cards, questions, both_routes):
    hits_df = retrieval.question_hits(
        table(spark, USER_QUESTIONS, questions), table(spark, CARDS, cards)
    )
    expected = {
        query["question_id"]: brute_force_hits(query, cards) for query in questions
    }
    assert hits_by_question(hits_df) == {
        question_id: hits for question_id, hits in expected.items() if hits
    }


def test_empty_cards_or_questions_return_no_hits(spark, cards, questions, both_routes):
    for question_rows, card_rows in [(questions, []), ([], cards)]:
        hits_df = retrieval.question_hits(
            table(spark, USER_QUESTIONS, question_rows), table(spark, CARDS, card_rows)
        )
        assert hits_df.isEmpty()


def test_counts_match_brute_force(spark, cards, questions):
    counts_df = retrieval.with_hit_counts(
        table(spark, USER_QUESTIONS, questions), table(spark, CARDS, cards)
    )
    assert [
        (row["n_matches"], row["n_hits"]) for row in records(counts_df, "question_id")
    ] == [
        (
            sum(passes_filters(query, candidate) for candidate in cards),
            len(brute_force_hits(query, cards)),
        )
        for query in questions
    ]


def test_saved_search_predicates(spark, both_routes):
    card_rows = [
        card("high", doc_type="anomaly", region="north", doc_date=day(0), zscore=3.0),
        card(
            "low", doc_type="anomaly", region="south", doc_date=day(1), zscore=-math.inf
        ),
        card(
            "nan", doc_type="summary", region="north", doc_date=day(2), zscore=math.nan
        ),
        card("null"),
    ]
    cases = [
        ({}, "high low nan null"),
        ({"doc_type": "anomaly", "regions": ["north", "north", None]}, "high"),
        ({"regions": ["south", "north"]}, "high low nan"),
        ({"regions": []}, ""),
        ({"regions": [None]}, ""),
        ({"date_from": day(1)}, "low nan"),
        ({"date_from": day(1), "date_to": day(1)}, "low"),
        ({"date_from": day(2), "date_to": day(1)}, ""),
        ({"min_abs_zscore": 3.0}, "high low"),
        ({"min_abs_zscore": math.nan}, ""),
    ]
    searches = [
        {"search_id": n, "embedding": [0.0, 1.0], **predicates}
        for n, (predicates, _) in enumerate(cases)
    ]
    input_dfs = table(spark, SAVED_SEARCHES, searches), table(spark, CARDS, card_rows)
    expected = [
        (n, doc_id)
        for n, (_, doc_ids) in enumerate(cases)
        for doc_id in doc_ids.split()
    ]
    for actual_df in (
        retrieval.saved_search_matches(*input_dfs),
        retrieval.saved_search_hits(*input_dfs, 10),
    ):
        assert [
            (row["search_id"], row["doc_id"])
            for row in records(actual_df, "search_id", "doc_id")
        ] == expected


def test_result_pages(spark):
    anomaly_card = card(
        "a", doc_type="anomaly", service="shop", metric_name="load", doc_date=DAY
    )
    anomaly_card |= {"win_start": at(5), "zscore": 2.5}
    cards_df = table(spark, CARDS, [anomaly_card, card("b")])
    hits_df = retrieval.question_hits(
        table(spark, USER_QUESTIONS, [question(1)]), cards_df
    )
    first, second = records(retrieval.result_pages(hits_df, cards_df), "hit_rank")
    assert (first["title"], second["title"]) == (
        "1. ANOMALY — shop load — 2026-03-08",
        "2. SUMMARY —   — ",
    )
    assert json.loads(second["metadata_json"]) == {}
    assert json.loads(first["metadata_json"]) == {
        "doc_type": "anomaly",
        "service": "shop",
        "metric_name": "load",
        "doc_date": "2026-03-08",
        "win_start": "2026-03-08T05:00:00+00:00",
        "zscore": 2.5,
    }


def test_result_pages_for_stored_questions(spark, data_dir):
    cards_by_id = {
        row["doc_id"]: row for row in read_stored_rows(data_dir, "stored_cards")
    }
    pages = records(
        search.search_result_pages(spark, data_dir), "question_id", "hit_rank"
    )
    hits = records(search.filtered_knn_join(spark, data_dir), "question_id", "hit_rank")
    assert [page["doc_id"] for page in pages] == [hit["doc_id"] for hit in hits]
    for page in pages:
        source_card = cards_by_id[page["doc_id"]]
        expected_fields = {
            name for name, value in source_card.items() if value is not None
        } - {"doc_id", "card_text", "embedding"}
        assert set(json.loads(page["metadata_json"])) == expected_fields
        assert page["card_text"] == source_card["card_text"] and page[
            "title"
        ].startswith(f"{page['hit_rank']}. ")
