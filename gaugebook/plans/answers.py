"""Queries that build prompts and answers from retrieved cards, using a pluggable language model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline_outer, lit

from gaugebook.cluster.scratch import create_scratch_folder
from gaugebook.jobs import answering
from gaugebook.jobs.ingest import embed_and_upsert_cards
from gaugebook.jobs.store_updates import apply_batches
from gaugebook.models import (
    SIGNED_WORDS,
    LanguageModelLoader,
    QuoteBestCard,
    TextModelLoader,
    with_outage,
)
from gaugebook.plans.inputs import Inputs
from gaugebook.search.answers import (
    make_response_generator,
    with_grounding,
    with_prompts,
    with_responses,
    with_route,
)
from gaugebook.search.retrieval import (
    question_hits,
    as_unfiltered_questions,
    with_card_columns,
    with_hit_counts,
)
from gaugebook.settings import AnswerSettings

SAVED_SEARCH_HITS = 8


def question_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the context and prompt for each question with at least one hit."""
    inputs = Inputs(spark, data_dir)
    hits = with_card_columns(
        question_hits(inputs.questions, inputs.cards), inputs.cards, "card_text"
    )
    prompts = with_prompts(inputs.questions, hits)
    return prompts.filter(col("n_hits") > 0).select(
        "question_id", "n_hits", "context", "prompt"
    )


def answer_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's route, both with and without a language model configured."""
    inputs = Inputs(spark, data_dir)
    questions = with_hit_counts(inputs.table("user_questions"), inputs.cards)
    scenarios = questions.withColumn("has_model", explode(lit([True, False])))
    return with_route(scenarios, col("has_model")).select(
        "question_id", "has_model", "n_hits", "route", "notice"
    )


def answer_questions(
    spark: SparkSession, data_dir: str, load_model: LanguageModelLoader = QuoteBestCard
) -> DataFrame:
    """Return each searchable question with its sources and its answer or notice, if any."""
    answers = _build_answers(Inputs(spark, data_dir), load_model)
    return answers.select("question_id", "n_hits", "source_ids", "route", "answer")


def indexed_answers(
    spark: SparkSession, data_dir: str, load_model: LanguageModelLoader = QuoteBestCard
) -> DataFrame:
    """Answer questions using an index maintained through card updates and deletions.

    Returns one row per question and source. A question with no sources gets a single row with rank 0.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.store_copy()
    store.create_index()
    apply_batches(inputs.table("card_updates"), store.path)
    store.delete(inputs.table("card_deletions"))
    answers = answering.answer_questions(
        inputs.table("user_questions"), store.path, load_model, use_index=True
    )
    return (
        answers.select("question_id", inline_outer("sources"), "route", "answer")
        .fillna({"hit_rank": 0})
        .select(
            "question_id",
            "hit_rank",
            "doc_id",
            "distance",
            "card_text",
            "metadata_json",
            "route",
            "answer",
        )
    )


def resumable_answers(
    spark: SparkSession, data_dir: str, load_model: LanguageModelLoader = QuoteBestCard
) -> DataFrame:
    """Simulate outage recovery: run with a model that fails a quarter of the prompts, update the store, and rerun.

    Returns the second run's generated answers, each marked as ``reused``, ``retried`` or ``new``.
    """
    inputs = Inputs(spark, data_dir)
    questions = inputs.table("user_questions")
    store = inputs.store_copy()
    no_backoff_settings = AnswerSettings(retry_seconds=0)
    options = {
        "replies_path": create_scratch_folder(spark),
        "model_name": "drilled",
        "wording": no_backoff_settings,
    }
    answering.answer_questions(
        questions, store.path, with_outage(load_model, digest_starts="0123"), **options
    )
    apply_batches(inputs.table("card_updates"), store.path)
    answers = answering.answer_questions(questions, store.path, load_model, **options)
    generated = answers.filter(col("route") == "generated")
    return generated.select(
        "question_id", "source_ids", "prompt_digest", "outcome", "answer"
    )


def generate_answers(
    spark: SparkSession, data_dir: str, load_model: LanguageModelLoader = QuoteBestCard
) -> DataFrame:
    """Generate answers at temperature 0 and flag any numbers that are not grounded in the context."""
    responses = _build_answers(Inputs(spark, data_dir), load_model).filter(
        col("route") == "generated"
    )
    return with_grounding(responses).select(
        "question_id",
        "question",
        "source_ids",
        "answer",
        "unsupported_figures",
        "is_grounded",
    )


def saved_search_answers(
    spark: SparkSession, data_dir: str, load_model: LanguageModelLoader = QuoteBestCard
) -> DataFrame:
    """Answer each saved search from its eight nearest cards, without metadata filters."""
    inputs = Inputs(spark, data_dir)
    searches = inputs.table("saved_searches")
    hits = question_hits(
        as_unfiltered_questions(searches, "search_id", SAVED_SEARCH_HITS),
        inputs.cards,
        question_id="search_id",
    )
    prompts = with_prompts(
        searches,
        with_card_columns(hits, inputs.cards, "card_text"),
        question_id="search_id",
    )
    return with_responses(prompts, make_response_generator(load_model)).select(
        "search_id", "source_ids", "context", "answer"
    )


def ingest_then_answer(
    spark: SparkSession,
    data_dir: str,
    load_text_model: TextModelLoader = SIGNED_WORDS,
    load_language_model: LanguageModelLoader = QuoteBestCard,
) -> DataFrame:
    """Ingest raw exports into a new store, then answer questions. Cards and questions share one embedding model."""
    inputs = Inputs(spark, data_dir)
    store_path = create_scratch_folder(spark)
    embed_and_upsert_cards(inputs.batch_cards, store_path, load_text_model)
    questions = answering.embed_questions(
        inputs.table("user_questions"), load_text_model
    )
    answers = answering.answer_questions(questions, store_path, load_language_model)
    return answers.select(
        "question_id", "question", "n_hits", "source_ids", "route", "answer"
    )


def _build_answers(inputs: Inputs, load_model: LanguageModelLoader) -> DataFrame:
    return answering.answer_questions(
        inputs.table("user_questions"), inputs.path("stored_cards"), load_model
    )
