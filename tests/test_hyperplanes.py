"""Tests comparing the hyperplane LSH join with brute-force search."""

import numpy as np
import pytest

from gaugebook.plans import search
from gaugebook.schemas import CARDS
from gaugebook.settings import HashingSettings
from tests.builders import column, question, read_stored_rows, table
from tests.neighbours import recall, as_top_ten_questions


def make_questions(vectors) -> list[dict]:
    return [question(n, vector, top_k=10) for n, vector in enumerate(vectors)]


def test_rejects_invalid_recall_target():
    with pytest.raises(ValueError, match="recall"):
        HashingSettings(recall=1)


def test_hashed_ann_join_meets_recall_target_on_stored_questions(
    spark, data_dir, stored_questions
):
    hits_df = search.hashed_ann_join(spark, data_dir)
    cards = read_stored_rows(data_dir, "stored_cards")
    assert (
        recall(hits_df, as_top_ten_questions(stored_questions, "question_id"), cards)
        >= 0.9
    )
