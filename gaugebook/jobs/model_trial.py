"""Evaluate a candidate embedding model on the store's cards before migrating the store to it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, size

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize
from gaugebook.jobs.answering import embed_questions
from gaugebook.models import TextModelLoader
from gaugebook.schemas import USER_QUESTIONS, with_missing_columns
from gaugebook.search.embedding import with_embedding
from gaugebook.search.model_comparison import (
    score_hits,
    count_relevant_cards,
    with_mentioned_values,
)
from gaugebook.search.retrieval import is_searchable, question_hits
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings
from gaugebook.sources.store import CardStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelEvaluation:
    """Per-question scores and each model's mean reciprocal rank (None if no question mentions a value to match)."""

    per_question: DataFrame
    old_mean_rr: float | None
    new_mean_rr: float | None


def evaluate_text_model(
    questions: DataFrame,
    store_path: AnyPath,
    load_model: TextModelLoader,
    search: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> ModelEvaluation:
    """Compare the retrieval quality of the stored embeddings with a candidate model's. The store is not modified.

    Args:
        questions: Same as for ``answer_questions``, embedded with the store's current model.
    """
    cards = CardStore(questions.sparkSession, store_path).read()
    searchable = with_missing_columns(questions, USER_QUESTIONS).filter(is_searchable())
    labeled_questions = materialize(with_mentioned_values(searchable, cards))
    new_hits = question_hits(
        embed_questions(labeled_questions, load_model),
        with_embedding(cards, "card_text", load_model),
        search,
    )
    old_scores, new_scores = (
        score_hits(labeled_questions, hits, cards).toDF(
            "question_id", f"{prefix}_ids", f"{prefix}_right", f"{prefix}_rr"
        )
        for prefix, hits in (
            ("old", question_hits(labeled_questions, cards, search)),
            ("new", new_hits),
        )
    )
    old_scores = old_scores.select(
        "question_id", size("old_ids").alias("n_hits"), "old_right", "old_rr"
    )
    scores = materialize(
        count_relevant_cards(labeled_questions, cards)
        .join(old_scores, "question_id")
        .join(new_scores, "question_id")
    )
    evaluation = ModelEvaluation(
        scores, *scores.agg(avg("old_rr"), avg("new_rr")).first()
    )
    log.info(
        "mean reciprocal rank: %s as stored, %s with the candidate",
        evaluation.old_mean_rr,
        evaluation.new_mean_rr,
    )
    return evaluation
