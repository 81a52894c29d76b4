"""Helpers for generating test vectors and measuring nearest-neighbour recall against brute force."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from gaugebook.schemas import USER_QUESTIONS
from tests.builders import (
    brute_force_hits,
    hits_by_question,
    passes_filters,
    squared_distance,
    table,
)


def make_clustered_vectors(
    count: int, seed: int, n_clusters: int = 20, dims: int = 24
) -> np.ndarray:
    """Generate vectors around random centroids, ordered by cluster."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, dims))
    return centroids[np.arange(count) * n_clusters // count] + rng.normal(
        scale=0.25, size=(count, dims)
    )


def as_probes(spark, questions: list[dict]) -> DataFrame:
    columns = (
        "question_id AS probe_id",
        "embedding",
        "top_k AS k",
        "CAST(NULL AS array<string>) AS groups",
    )
    return table(spark, USER_QUESTIONS, questions).selectExpr(*columns)


def as_top_ten_questions(rows, id_col):
    return [
        {id_col: row[id_col], "embedding": row["embedding"], "top_k": 10}
        for row in rows
    ]


def recall(hits_df, questions, cards, id_col="question_id") -> float:
    """Return recall against brute-force search, after validating hit counts, ordering, filters and distances."""
    grouped_hits = hits_by_question(hits_df, hits_df.columns[0])
    cards_by_id = {card["doc_id"]: card for card in cards}
    is_correct = []
    for question in questions:
        actual = grouped_hits.pop(question[id_col], [])
        expected = brute_force_hits(question, cards)
        assert len(actual) == len(expected) and actual == sorted(set(actual))
        for distance, doc_id in actual:
            assert passes_filters(question, cards_by_id[doc_id])
            assert distance == pytest.approx(
                squared_distance(
                    question["embedding"], cards_by_id[doc_id]["embedding"]
                )
            )
            is_correct.append(distance <= expected[-1][0])
    assert not grouped_hits
    return float(np.mean(is_correct))
