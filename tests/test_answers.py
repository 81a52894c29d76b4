"""The questions, cards and model replies here are made up for the tests."""

import json
import uuid
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from gaugebook.jobs import answering
from gaugebook.jobs.answering import answer_questions
from gaugebook.plans import answers, answers_sql, cards_sql
from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search.answers import with_grounding
from gaugebook.settings import DEFAULT_ANSWER_SETTINGS
from gaugebook.sources.store import CardStore
from tests.builders import (
    brute_force_hits,
    card,
    column,
    question,
    records,
    read_stored_rows,
    table,
    with_default_vectors,
)
from tests.comparison import assert_same_rows, run_duckdb_sql

QUESTIONS = [
    question(1, question=" {p95} at 100%s?\n", top_k=2),
    question(2, use_llm=False),
    question(3, service="nobody"),
    question(4, question=" "),
    question(5, embedding=None),
]


def echo():
    """Return a factory for a model that echoes its inputs. Defined locally so it is pickled by value."""
    return lambda: lambda prompts, temperature: [
        f"{temperature}|{prompt}" for prompt in prompts
    ]


@pytest.fixture(scope="module")
def store_path(spark, tmp_path_factory):
    store = CardStore(spark, tmp_path_factory.mktemp("store"))
    store.write(
        table(
            spark,
            CARDS,
            [
                card("far", (0.0, 1.0), zscore=5.0),
                card("near"),
                card("last", (-1.0, 0.0)),
            ],
        )
    )
    return store.path


def test_routes_questions_by_llm_flag_and_hits(spark, store_path):
    result_df = answer_questions(
        table(spark, USER_QUESTIONS, QUESTIONS), store_path, echo()
    )
    generated, llm_off, no_hits = records(result_df, "question_id")
    assert generated["answer"] == (
        f"0.0|{DEFAULT_ANSWER_SETTINGS.instruction}\n\nContext:\ntext of near\n\n---\n\ntext of far\n\n"
        "Question:  {p95} at 100%s?\n\n\nAnswer:"
    )
    assert (llm_off["route"], llm_off["source_ids"], llm_off["answer"]) == (
        "off",
        ["near", "far", "last"],
        None,
    )
    assert (no_hits["route"], no_hits["source_ids"], no_hits["answer"]) == (
        "no_hits",
        [],
        DEFAULT_ANSWER_SETTINGS.no_hits_notice,
    )


def test_returns_notice_when_no_model_is_configured(spark, store_path):
    result_df = answer_questions(
        table(spark, USER_QUESTIONS, QUESTIONS), store_path, None
    )
    assert column(result_df, "answer", "question_id") == [
        DEFAULT_ANSWER_SETTINGS.no_model_notice,
        None,
        DEFAULT_ANSWER_SETTINGS.no_model_notice,
    ]


def test_model_is_not_loaded_when_no_generation_is_needed(spark, tmp_path):
    def failing_model_factory():
        raise AssertionError("the model was loaded")

    result_df = answer_questions(
        table(spark, USER_QUESTIONS, QUESTIONS),
        tmp_path / "no store",
        failing_model_factory,
    )
    assert column(result_df, "route", "question_id") == ["no_hits", "off", "no_hits"]


def test_model_runs_once_per_distinct_prompt_across_actions(spark, store_path):
    def nondeterministic_model_factory():
        return lambda prompts, temperature: [uuid.uuid4().hex for _ in prompts]

    questions_df = table(
        spark,
        USER_QUESTIONS,
        [question(n, question=f"question {n % 2}") for n in range(40)],
    ).repartition(4)
    result_df = answer_questions(
        questions_df, store_path, nondeterministic_model_factory
    )
    assert len({*column(result_df, "answer"), *column(result_df, "answer")}) == 2


def test_source_lookup_includes_metadata_and_prunes_date_partitions(spark, tmp_path):
    near_id = "a|m|e|r|2026-03-09|summary"
    far_id = "a|m|e|r|2026-03-10|summary"
    CardStore(spark, tmp_path).write(
        table(spark, CARDS, [card(near_id, p95=7.0), card(far_id, (0.0, 1.0))])
    )
    with patch.object(
        answering, "result_pages", wraps=answering.result_pages
    ) as result_pages_spy:
        [result] = records(
            answer_questions(
                table(spark, USER_QUESTIONS, [question(1, top_k=1)]), tmp_path, None
            )
        )
    [source], [input_file] = (
        result["sources"],
        result_pages_spy.call_args.args[1].inputFiles(),
    )
    assert (source["card_text"], json.loads(source["metadata_json"])) == (
        f"text of {near_id}",
        {"p95": 7},
    )
    assert "2026-03-09" in input_file


def test_filters_search_by_metadata_predicate(spark, store_path):
    questions_df = table(spark, USER_QUESTIONS, QUESTIONS[:1]).select(
        "question_id", "question", "embedding"
    )
    [result] = records(
        answer_questions(
            questions_df,
            store_path,
            None,
            where="abs(zscore) > 3 OR doc_id IN ('last')",
        )
    )
    assert result["source_ids"] == ["far", "last"]


def test_grounding_flags_unsupported_figures(spark):
    texts = {
        "context": "p95: 12.50ms",
        "question": "above 10?",
        "answer": "p95 was 12.50, then 2.5, so above 10",
    }
    [result] = records(
        with_grounding(
            spark.range(1).withColumns(
                {name: lit(text) for name, text in texts.items()}
            )
        )
    )
    assert (result["unsupported_figures"], result["is_grounded"]) == (["2.5"], False)


def test_stored_question_answers_match_duckdb_and_are_grounded(spark, data_dir):
    expected = run_duckdb_sql(answers_sql.ECHOED_ANSWERS, data_dir)
    assert_same_rows(
        answers.answer_questions(
            spark, data_dir, lambda: lambda prompts, temperature: prompts
        ),
        expected,
    )
    generated = records(answers.generate_answers(spark, data_dir))
    assert len(generated) == expected["route"].to_pylist().count("generated")
    assert all(row["answer"] and row["is_grounded"] for row in generated)


def test_saved_searches_are_answered_and_contexts_match_duckdb(spark, data_dir):
    result = answers.saved_search_answers(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("answer"),
        run_duckdb_sql(answers_sql.SAVED_SEARCH_CONTEXTS, data_dir),
    )
    assert all(result["answer"].to_pylist())


def test_ingest_then_answer_cites_nearest_cards_matching_filters(spark, data_dir):
    cards = with_default_vectors(
        run_duckdb_sql(cards_sql.BATCH_CARDS, data_dir).to_pylist(), "card_text"
    )
    non_blank_questions = [
        row
        for row in read_stored_rows(data_dir, "user_questions")
        if (row["question"] or "").strip()
    ]
    questions_by_id = {
        row["question_id"]: row
        for row in with_default_vectors(non_blank_questions, "question")
    }
    results = records(answers.ingest_then_answer(spark, data_dir))
    assert sorted(row["question_id"] for row in results) == sorted(questions_by_id)
    for row in results:
        question_row = questions_by_id[row["question_id"]]
        assert row["source_ids"] == [
            doc_id for _, doc_id in brute_force_hits(question_row, cards)
        ]
        assert row["n_hits"] == len(row["source_ids"]) and bool(row["answer"]) == (
            question_row["use_llm"] is not False
        )
