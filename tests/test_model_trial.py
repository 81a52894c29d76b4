import re

import pytest

from gaugebook.jobs.model_trial import evaluate_text_model
from gaugebook.plans import search
from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search.model_comparison import MENTION_COLUMNS
from gaugebook.sources.store import CardStore
from tests.builders import (
    DAY,
    brute_force_hits,
    card,
    passes_filters,
    question,
    records,
    read_stored_rows,
    table,
    with_default_vectors,
)


def test_card_is_relevant_when_metadata_matches_question_mentions(spark, tmp_path):
    cards = [
        card(
            "a",
            (0.0, 1.0),
            service="shop",
            metric_name="load",
            doc_date=DAY,
            region="north",
        ),
        card("b", (1.0, 0.0), service="shop-api", metric_name="load"),
        card("c", (0.8, 0.6), service="区域 (x)", metric_name=" "),
    ]
    texts = [
        "is shop slow?",
        f"load of shop-api on {DAY}",
        "区域 (x), or shop-api",
        "shops, Shop, a区域 (x)",
        "load",
    ]
    questions = [question(n, question=text) for n, text in enumerate(texts)]
    questions.append(question(5, question="load", region="north"))
    CardStore(spark, tmp_path).write(table(spark, CARDS, cards))

    def load_constant_model():
        return lambda texts: [[1.0]] * len(texts)

    evaluation = evaluate_text_model(
        table(spark, USER_QUESTIONS, questions), tmp_path, load_constant_model
    )
    assert [
        tuple(row.values()) for row in records(evaluation.per_question, "question_id")
    ] == [
        (0, 1, 3, 1, 1 / 3, ["a", "b", "c"], 1, 1),
        (1, 0, 3, 0, 0, ["a", "b", "c"], 0, 0),
        (2, 2, 3, 2, 1, ["a", "b", "c"], 2, 1 / 2),
        (4, 2, 3, 2, 1, ["a", "b", "c"], 2, 1),
        (5, 1, 1, 1, 1, ["a"], 1, 1),
    ]
    assert (evaluation.old_mean_rr, evaluation.new_mean_rr) == pytest.approx(
        (2 / 3, 0.7)
    )
    assert (
        evaluate_text_model(
            table(spark, USER_QUESTIONS, questions),
            tmp_path / "no store",
            load_constant_model,
        ).old_mean_rr
        is None
    )


def names(text: str, value: str) -> bool:
    return bool(re.search(rf"(?a)(?<![\w-]){re.escape(value)}(?![\w-])", text))


def test_model_comparison_on_stored_questions_matches_brute_force(spark, data_dir):
    cards = read_stored_rows(data_dir, "stored_cards")
    embedded_questions = [
        row for row in read_stored_rows(data_dir, "user_questions") if row["embedding"]
    ]
    questions = [row for row in embedded_questions if (row["question"] or "").strip()]
    reembedded_cards = with_default_vectors(cards, "card_text")
    expected = []
    values_by_column = {
        name: {str(row[name]) for row in cards if str(row[name] or "").strip()}
        for name in MENTION_COLUMNS
    }
    for query, reembedded_query in zip(
        questions, with_default_vectors(questions, "question")
    ):
        mentions = {
            name: {value for value in values if names(query["question"], value)}
            for name, values in values_by_column.items()
        }
        matching_cards = (
            row
            for row in cards
            if all(
                str(row[name]) in values for name, values in mentions.items() if values
            )
        )
        relevant_ids = {
            row["doc_id"] for row in matching_cards if passes_filters(query, row)
        }
        old_hits = [doc_id for _, doc_id in brute_force_hits(query, cards)]
        new_hits = [
            doc_id for _, doc_id in brute_force_hits(reembedded_query, reembedded_cards)
        ]
        old_ranks, new_ranks = (
            [rank for rank, hit in enumerate(hits, 1) if hit in relevant_ids]
            for hits in (old_hits, new_hits)
        )
        old_score, new_score = (
            (len(ranks), 1 / ranks[0] if ranks else 0)
            for ranks in (old_ranks, new_ranks)
        )
        if any(mentions.values()):
            expected.append(
                (
                    query["question_id"],
                    len(relevant_ids),
                    len(old_hits),
                    *old_score,
                    new_hits,
                    *new_score,
                )
            )
    actual = records(search.text_model_comparison(spark, data_dir), "question_id")
    assert [tuple(row.values()) for row in actual] == sorted(expected)
