"""From hits to answers: contexts, prompts, and the decision whether a language model is asked."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from gaugebook.cluster.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialize,
    materialize_with_metrics,
)
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.text import render_template
from gaugebook.models import LanguageModelLoader
from gaugebook.search.model_calls import ask_model
from gaugebook.search.retrieval import is_searchable
from gaugebook.settings import DEFAULT_ANSWER_SETTINGS, AnswerSettings

log = logging.getLogger(__name__)

# From distinct rows of ``prompt_digest`` and ``prompt`` to their stored ``answer``, ``error`` and ``outcome``.
ResponseGenerator = Callable[[DataFrame], DataFrame]

# The formats of a context and of the prompt around it.
CARD_SEPARATOR = "\n\n---\n\n"
PROMPT_TEMPLATE = (
    "{instruction}\n\nContext:\n{context}\n\nQuestion: {question}\n\nAnswer:"
)


def collect_ranked_hits(hits: DataFrame, question_id: str = "question_id") -> DataFrame:
    """One row per question that has any, with its ``hits`` as an array in rank order."""
    details = [name for name in hits.columns if name not in (question_id, "hit_rank")]
    return hits.groupBy(question_id).agg(
        sort_array(collect_list(struct("hit_rank", *details))).alias("hits")
    )


def with_sources(
    questions: DataFrame, hits: DataFrame, question_id: str = "question_id"
) -> DataFrame:
    """Add the ``ranked_hits``, and ``n_hits``, ``source_ids`` and ``best_distance``."""
    source_ids = coalesce("hits.doc_id", array())
    return questions.join(
        collect_ranked_hits(hits, question_id), question_id, "left"
    ).withColumns(
        {
            "n_hits": size(source_ids),
            "source_ids": source_ids,
            "best_distance": get("hits.distance", 0),
        }
    )


def with_prompts(
    questions: DataFrame,
    hits: DataFrame,
    settings: AnswerSettings = DEFAULT_ANSWER_SETTINGS,
    question_id: str = "question_id",
) -> DataFrame:
    """``with_sources``, plus the ``context`` of the hits' whole ``card_text`` and the ``prompt``; null without hits."""
    return (
        with_sources(questions, hits, question_id)
        .withColumn("context", array_join("hits.card_text", CARD_SEPARATOR))
        .withColumn(
            "prompt",
            render_template(PROMPT_TEMPLATE, instruction=lit(settings.instruction)),
        )
    )


def with_route(
    questions: DataFrame,
    has_model: Column,
    settings: AnswerSettings = DEFAULT_ANSWER_SETTINGS,
) -> DataFrame:
    """Add ``route``, which says what happens to a question with ``n_hits``, and its fixed ``notice``, if any.

    Only ``generated`` reaches a model. The other routes are ``skipped`` (nothing to search with),
    ``off`` (no answer wanted), ``no_model`` and ``no_hits``.
    """
    route = (
        when(~is_searchable(), "skipped")
        .when(~col("use_llm"), "off")
        .when(~has_model, "no_model")
        .when(col("n_hits") == 0, "no_hits")
        .otherwise("generated")
    )
    chosen = col("route")
    notice = when(chosen == "no_hits", settings.no_hits_notice).when(
        chosen == "no_model", settings.no_model_notice
    )
    return questions.withColumn("route", route).withColumn("notice", notice)


def with_responses(prompts: DataFrame, replier: ResponseGenerator) -> DataFrame:
    """Add ``prompt_digest``, and the ``answer``, ``error`` and ``outcome`` that the replier gives for ``prompt``.

    It gets each distinct prompt once, and no null. Later actions cost no further calls.
    """
    prompts = materialize(
        prompts.withColumn("prompt_digest", sha2("prompt", 256)),
        options=COMPACT_WRITE_OPTIONS,
    )
    replies = replier(prompts.select("prompt_digest", "prompt").dropna().distinct())
    return salted_join(prompts, replies, ["prompt_digest"], "left")


def make_response_generator(
    load_model: LanguageModelLoader, settings: AnswerSettings = DEFAULT_ANSWER_SETTINGS
) -> ResponseGenerator:
    """A replier that asks the model for every prompt, and warns of those that fail."""

    def ask(prompts: DataFrame) -> DataFrame:
        replies, errors = materialize_with_metrics(
            ask_model(prompts, load_model, settings),
            count=count("error"),
            example=F.min("error"),
        )
        if errors["count"]:
            log.warning(
                "the model failed on %(count)d prompts, for example with %(example)s",
                errors,
            )
        return replies.withColumn("outcome", lit("new"))

    return ask


def with_answers(
    questions: DataFrame,
    replier: ResponseGenerator | None,
    settings: AnswerSettings = DEFAULT_ANSWER_SETTINGS,
) -> DataFrame:
    """Route the output of ``with_prompts`` and add ``answer``: a reply, a notice, or null if there is neither."""
    routed = with_route(questions, lit(replier is not None), settings)
    if replier is None:
        unasked = dict.fromkeys(
            ["prompt_digest", "error", "outcome"], lit(None).cast("string")
        )
        return routed.withColumns({"answer": col("notice"), **unasked})
    asked = routed.withColumn(
        "prompt", when(col("route") == "generated", col("prompt"))
    )
    return with_responses(asked, replier).withColumn(
        "answer", coalesce("answer", "notice")
    )


def with_grounding(answers: DataFrame) -> DataFrame:
    """Add ``unsupported_figures``, the numbers in an answer that neither its context nor its question holds.

    A made-up figure is the costliest mistake in an answer about metrics, and the easiest to catch.
    ``is_grounded`` is true if there is none.
    """

    def figures(text: Column | str) -> Column:
        return regexp_extract_all(text, lit(r"\d+(?:\.\d+)?"), 0)

    unsupported = array_except(
        figures("answer"), figures(concat_ws("\n", "context", "question"))
    )
    return answers.withColumn("unsupported_figures", unsupported).withColumn(
        "is_grounded", size("unsupported_figures") == 0
    )
