import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from gaugebook.plans import search, store
from gaugebook.schemas import CARDS
from tests.builders import (
    brute_force_hits,
    column,
    default_vector,
    hits_by_question,
    passes_filters,
    records,
    read_stored_rows,
    table,
    with_default_vectors,
)


def test_unrelated_text_embeddings_are_orthogonal_on_average():
    vectors = np.array(
        [
            default_vector(" ".join(f"t{n}w{word}" for word in range(100)))
            for n in range(60)
        ]
    )
    assert abs((vectors @ vectors.T)[np.triu_indices(60, 1)].mean()) < 0.01


def test_reembedded_cards_cluster_by_service_and_metric(spark, data_dir):
    cards = sorted(
        read_stored_rows(data_dir, "stored_cards"), key=lambda row: row["doc_id"]
    )
    embedded_cards = records(store.embed_cards(spark, data_dir), "doc_id")
    assert [(row["doc_id"], row["dims"]) for row in embedded_cards] == [
        (row["doc_id"], 384) for row in cards
    ]
    vectors = np.array([row["embedding"] for row in embedded_cards])
    assert np.allclose(
        vectors,
        [row["embedding"] for row in with_default_vectors(cards, "card_text")],
        atol=1e-6,
    )
    services, metrics = (
        np.array([str(row[name]) for row in cards])
        for name in ("service", "metric_name")
    )
    same_service = services[:, None] == services
    same_metric = metrics[:, None] == metrics
    similarity = vectors @ vectors.T
    off_diagonal = ~np.eye(len(cards), dtype=bool)
    assert (
        similarity[same_service & same_metric & off_diagonal].mean()
        > similarity[~same_service & ~same_metric].mean()
    )


def test_text_search_matches_brute_force_and_favours_queried_metric(spark, data_dir):
    cards = with_default_vectors(
        read_stored_rows(data_dir, "stored_cards"), "card_text"
    )
    questions = [
        row
        for row in read_stored_rows(data_dir, "user_questions")
        if (row["question"] or "").strip()
    ]
    metric_by_doc_id = {row["doc_id"]: row["metric_name"] for row in cards}
    results = hits_by_question(search.text_search(spark, data_dir))
    precision_gains = []
    for question_row in with_default_vectors(questions, "question"):
        hits = results.pop(question_row["question_id"], [])
        assert [hit[0] for hit in hits] == pytest.approx(
            [hit[0] for hit in brute_force_hits(question_row, cards)]
        )
        for metric in {
            name
            for name in metric_by_doc_id.values()
            if hits and name and name in question_row["question"]
        }:
            base_rate = np.mean(
                [
                    row["metric_name"] == metric
                    for row in cards
                    if passes_filters(question_row, row)
                ]
            )
            precision_gains.append(
                np.mean([metric_by_doc_id[doc_id] == metric for _, doc_id in hits])
                - base_rate
            )
    assert not results
    assert np.mean(precision_gains) > 0
