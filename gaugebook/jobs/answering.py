"""Answer a table of questions from the card store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize
from gaugebook.functions.text import is_blank
from gaugebook.models import SIGNED_WORDS, LanguageModelLoader, TextModelLoader
from gaugebook.schemas import USER_QUESTIONS, VECTOR_TYPE, with_missing_columns
from gaugebook.search.answers import (
    make_response_generator,
    collect_ranked_hits,
    with_answers,
    with_prompts,
)
from gaugebook.search.embedding import with_embedding
from gaugebook.search.retrieval import (
    is_searchable,
    question_hits,
    result_pages,
    with_card_columns,
)
from gaugebook.settings import (
    DEFAULT_ANSWER_SETTINGS,
    DEFAULT_SEARCH_SETTINGS,
    AnswerSettings,
    SearchSettings,
)
from gaugebook.sources.replies import ReplyCache
from gaugebook.sources.store import CardStore


def embed_questions(
    questions: DataFrame, load_model: TextModelLoader = SIGNED_WORDS
) -> DataFrame:
    """Drop blank questions and embed the rest. Use the same model that embedded the store's cards."""
    return materialize(
        with_embedding(
            questions.filter(~is_blank(col("question"))), "question", load_model
        )
    )


def answer_questions(
    questions: DataFrame,
    store_path: AnyPath,
    load_model: LanguageModelLoader | None,
    *,
    where: Column | str | None = None,
    use_index: bool = False,
    replies_path: AnyPath | None = None,
    model_name: str | None = None,
    search: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    wording: AnswerSettings = DEFAULT_ANSWER_SETTINGS,
) -> DataFrame:
    """Retrieve the nearest cards for each searchable question and generate an answer where requested.

    Each ``answer`` is returned with its ``sources`` in rank order, each with distance, title, text and metadata.
    If the model fails repeatedly on a prompt, the affected questions get an ``error`` instead of an answer.

    Args:
        questions: Requires ``question_id``, ``question`` and ``embedding``. The filter columns, ``top_k`` and
            ``use_llm`` from ``schemas.USER_QUESTIONS`` are optional.
        load_model: The language model loader. If None, hits are returned with a notice instead of an answer.
        where: An additional filter on card metadata, applied to all questions.
        use_index: Use the store's index for approximate nearest-neighbor search instead of exact search.
        replies_path: Path of the reply cache, keyed by ``prompt_digest``. Later runs send only the prompts with
            no cached answer, and report in ``outcome`` whether each reply was ``reused``, ``retried`` or ``new``.
        model_name: The model name under which replies are cached; see ``ReplyCache``.
    """
    response_generator = load_model and make_response_generator(load_model, wording)
    if load_model and replies_path is not None:
        response_generator = ReplyCache(
            questions.sparkSession, replies_path, load_model, model_name, wording
        ).complete
    store = CardStore(questions.sparkSession, store_path, search)
    cards = store.read() if where is None else store.read().filter(where)
    questions = with_missing_columns(questions, USER_QUESTIONS).filter(is_searchable())
    if not use_index:
        hits = question_hits(questions, cards, search)
    elif index := store.index:
        hits = index.search(questions, None if where is None else cards)
    else:
        raise ValueError(f"the store {store_path} has no index; create one first")
    hits = materialize(hits)
    hit_partition_cards = store.table.read_beside(hits)
    # Replace the embedding with an empty array: it is larger than the prompt, and routing only checks its presence.
    slim_questions = questions.withColumn("embedding", array().cast(VECTOR_TYPE))
    prompts = with_prompts(
        slim_questions,
        with_card_columns(hits, hit_partition_cards, "card_text"),
        wording,
    ).drop("hits")
    answers = with_answers(prompts, response_generator, wording)
    # Spark optimizes away this join and the metadata scan if the caller does not select the sources.
    answers_with_sources = answers.join(
        collect_ranked_hits(result_pages(hits, hit_partition_cards)),
        "question_id",
        "left",
    )
    retrieval_cols = ["n_hits", "source_ids", col("hits").alias("sources"), "context"]
    return answers_with_sources.select(
        "question_id",
        "question",
        *retrieval_cols,
        "route",
        "answer",
        "error",
        "prompt_digest",
        "outcome",
    )
