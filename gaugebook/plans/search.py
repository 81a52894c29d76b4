"""Exact and approximate nearest neighbour (ANN) search queries over the card store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, sort_array

from gaugebook.cluster.scratch import create_scratch_folder, scratch_scope
from gaugebook.jobs.answering import embed_questions
from gaugebook.jobs.model_trial import evaluate_text_model
from gaugebook.models import SIGNED_WORDS, TextModelLoader
from gaugebook.operators.card_batches import (
    get_rejected_batches,
    get_latest_accepted_cards,
)
from gaugebook.operators.store_reports import count_retrievals_by_day
from gaugebook.plans.inputs import Inputs
from gaugebook.schemas import QUESTION_FILTERS
from gaugebook.search import recurrence, retrieval
from gaugebook.search.approximate import build_recall_report
from gaugebook.search.embedding import with_embedding
from gaugebook.search.hyperplanes import hashed_nearest
from gaugebook.search.retrieval import question_hits, tree_hits, as_unfiltered_questions
from gaugebook.search.tree import CellTree, build_tree
from gaugebook.search.tree_search import pruned_nearest
from gaugebook.search.tuning import compare_methods
from gaugebook.sources.index import VectorIndex
from gaugebook.sources.replay import split_into_batches
from gaugebook.sources.store import CardStore

TOP_K = 10
# Cumulative percentage of cards in the store after each incremental write.
GROWTH = (1, 10, 100)


def filtered_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's exact nearest cards among those matching its filters."""
    inputs = Inputs(spark, data_dir)
    return question_hits(inputs.questions, inputs.cards)


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each question's results for display, with numbered titles, card text and metadata."""
    inputs = Inputs(spark, data_dir)
    return retrieval.result_pages(
        question_hits(inputs.questions, inputs.cards).drop("distance"), inputs.cards
    )


def text_search(
    spark: SparkSession, data_dir: str, load_model: TextModelLoader = SIGNED_WORDS
) -> DataFrame:
    """Search by text, embedding questions and cards with the same model and ignoring their existing embeddings."""
    inputs = Inputs(spark, data_dir)
    questions = embed_questions(inputs.table("user_questions"), load_model)
    return question_hits(
        questions, with_embedding(inputs.cards, "card_text", load_model)
    )


def text_model_comparison(
    spark: SparkSession, data_dir: str, load_model: TextModelLoader = SIGNED_WORDS
) -> DataFrame:
    """Compare retrieval quality of stored and new embeddings for each question naming a service, metric or date."""
    inputs = Inputs(spark, data_dir)
    return evaluate_text_model(
        inputs.table("user_questions"), inputs.path("stored_cards"), load_model
    ).per_question


def metadata_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards matching each question's filters, to help diagnose empty results."""
    inputs = Inputs(spark, data_dir)
    filter_counts = retrieval.with_filter_counts(
        inputs.table("user_questions"), inputs.cards
    )
    return filter_counts.select("question_id", "n_filters", "n_matches", "latest_date")


def empty_search_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question with no matching cards, count the matches with each filter removed in turn."""
    inputs = Inputs(spark, data_dir)
    return retrieval.empty_search_hints(inputs.table("user_questions"), inputs.cards)


def card_retrieval_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often questions retrieve each day's cards, to inform the retention period."""
    inputs = Inputs(spark, data_dir)
    return count_retrievals_by_day(
        inputs.cards, question_hits(inputs.questions, inputs.cards)
    )


def predicate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards matching each saved search's type, region list, date range and z-score threshold."""
    inputs = Inputs(spark, data_dir)
    return retrieval.saved_search_matches(inputs.table("saved_searches"), inputs.cards)


def predicate_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's exact ten nearest cards among those matching its predicates."""
    inputs = Inputs(spark, data_dir)
    return retrieval.saved_search_hits(
        inputs.table("saved_searches"), inputs.cards, TOP_K
    )


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's exact ten nearest cards, ignoring its predicates."""
    inputs = Inputs(spark, data_dir)
    hits = question_hits(
        _load_unfiltered_searches(inputs), inputs.cards, question_id="search_id"
    )
    return retrieval.with_card_columns(hits, inputs.cards, "doc_type", "card_text")


def card_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's exact ten nearest neighbours across services, excluding itself, for its "see also" list."""
    cards = Inputs(spark, data_dir).cards
    result = pruned_nearest(
        _to_probes(cards, "doc_id", TOP_K + 1),
        cards.withColumn("group", col("service")),
    )
    return retrieval.exclude_self_hits(result.hits, TOP_K).toDF(
        "doc_id", "hit_rank", "neighbour_id", "distance"
    )


def similar_past_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored anomaly, return the six most similar earlier anomalies from the same service."""
    return recurrence.similar_past_anomalies(Inputs(spark, data_dir).cards)


def recurring_anomaly_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each service's near-duplicate anomalies to identify recurring problems."""
    return recurrence.recurring_anomaly_groups(Inputs(spark, data_dir).cards)


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a vector index, then return each card's cell and distance to the cell centroid."""
    return _create_index(Inputs(spark, data_dir)).members()


def ann_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's ten approximate nearest cards, avoiding an all-pairs comparison."""
    inputs = Inputs(spark, data_dir)
    return tree_hits(
        as_unfiltered_questions(inputs.questions, "question_id", TOP_K),
        _build_cell_tree(inputs),
    )


def hashed_ann_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's ten approximate nearest cards using locality-sensitive hashing, with no index needed."""
    inputs = Inputs(spark, data_dir)
    hits = hashed_nearest(
        _to_probes(inputs.questions, "question_id"), inputs.cards, TOP_K
    ).hits
    return hits.withColumnRenamed("probe_id", "question_id")


def growing_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index cards incrementally, oldest first, and return each card's cell and the questions that retrieve it."""
    inputs = Inputs(spark, data_dir)
    path = create_scratch_folder(spark)
    CardStore(spark, path).create_index()
    with scratch_scope():
        for batch in split_into_batches(inputs.cards, GROWTH):
            CardStore(spark, path).write(batch)
    index = CardStore(spark, path).index
    hits = index.search(as_unfiltered_questions(inputs.questions, "question_id", TOP_K))
    questions_by_card = hits.groupBy("doc_id").agg(
        sort_array(collect_set("question_id")).alias("question_ids")
    )
    cells = index.saved_tree().entries.select("doc_id", col("ball_id").alias("cell_id"))
    return cells.join(questions_by_card, "doc_id", "left").withColumn(
        "question_ids", coalesce("question_ids", array())
    )


def search_method_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recall and computation saved by pruned exact, indexed and hash-based search over all questions."""
    inputs = Inputs(spark, data_dir)
    return compare_methods(
        _to_probes(inputs.questions, "question_id"), inputs.cards, TOP_K
    )


def ann_filtered_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANN search using each question's filters and ``top_k``."""
    inputs = Inputs(spark, data_dir)
    return tree_hits(inputs.questions, _build_cell_tree(inputs))


def ann_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending batches and deletions to an index, then run the saved searches against it."""
    inputs = Inputs(spark, data_dir)
    index = _create_index(inputs)
    updates = inputs.table("card_updates")
    index.write(get_latest_accepted_cards(updates, get_rejected_batches(updates)))
    index.delete(inputs.table("card_deletions"))
    return VectorIndex(spark, index.path).search(
        _load_unfiltered_searches(inputs), "search_id"
    )


def ann_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ANN recall on the saved searches, using exact search as the ground truth."""
    inputs = Inputs(spark, data_dir)
    searches = _load_unfiltered_searches(inputs)
    exact_hits = question_hits(searches, inputs.cards, question_id="search_id")
    return build_recall_report(
        exact_hits,
        tree_hits(searches, _build_cell_tree(inputs), question_id="search_id"),
        "search_id",
    )


def _load_unfiltered_searches(inputs: Inputs) -> DataFrame:
    return as_unfiltered_questions(inputs.table("saved_searches"), "search_id", TOP_K)


def _to_probes(df: DataFrame, id_column: str, k: int = TOP_K) -> DataFrame:
    no_group_filter = lit(None).cast("array<string>").alias("groups")
    return df.select(
        col(id_column).alias("probe_id"),
        "embedding",
        lit(k).alias("k"),
        no_group_filter,
    )


def _build_cell_tree(inputs: Inputs) -> CellTree:
    return build_tree(inputs.cards.select("doc_id", "embedding", *QUESTION_FILTERS))


def _create_index(inputs: Inputs) -> VectorIndex:
    index = VectorIndex(inputs.spark, create_scratch_folder(inputs.spark))
    index.write(inputs.cards)
    return index
