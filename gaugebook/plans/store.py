"""Queries that update, inspect and audit the card store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from gaugebook.cluster.scratch import create_scratch_folder
from gaugebook.jobs.change_log import ChangeLog
from gaugebook.jobs.store_updates import (
    REPAIR,
    apply_batches,
    reembed_store,
    repair_store,
)
from gaugebook.models import SIGNED_WORDS, TextModelLoader
from gaugebook.operators import store_reports
from gaugebook.operators.card_batches import build_batch_report
from gaugebook.plans.inputs import Inputs
from gaugebook.schemas import KEY_COLUMNS
from gaugebook.search.embedding import normalize_embeddings


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after upserting the pending batches by id, rejecting any batch with duplicate ids."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_copy()
    apply_batches(inputs.table("card_updates"), store.path)
    return store.read().select(
        "doc_id",
        "batch_id",
        "card_text",
        "embedding",
        "doc_type",
        "service",
        "doc_date",
        "zscore",
        "mean_value",
    )


def upsert_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending batch is valid and how many cards it would insert or replace."""
    inputs = Inputs(spark, data_dir)
    return build_batch_report(inputs.table("card_updates"), inputs.cards)


def store_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after applying the requested deletions."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_copy()
    store.delete(inputs.table("card_deletions"))
    return store.read().select("doc_id", "doc_type", "service", "doc_date", "card_text")


def store_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending batches, then deletions, to the indexed store and return the change log, excluding no-ops."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_copy()
    store.create_index()
    change_log = ChangeLog(spark, create_scratch_folder(spark), store.path)
    change_log.apply(inputs.table("card_updates"), inputs.table("card_deletions"))
    return change_log.read()


def embed_cards(
    spark: SparkSession, data_dir: str, load_model: TextModelLoader = SIGNED_WORDS
) -> DataFrame:
    """Re-embed all cards into a new store, as required when the text model changes."""
    store = reembed_store(
        spark,
        Inputs(spark, data_dir).path("stored_cards"),
        create_scratch_folder(spark),
        load_model,
    )
    return store.read().select("doc_id", size("embedding").alias("dims"), "embedding")


def vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending cards' L2-normalized embeddings and their original norms."""
    normalized = normalize_embeddings(Inputs(spark, data_dir).table("card_updates"))
    return normalized.select("batch_id", "doc_id", "norm", "embedding")


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored cards by date, card type and environment."""
    return store_reports.build_inventory(Inputs(spark, data_dir).cards)


def store_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cards with invalid metadata or unnormalized embeddings, which break filtering or ranking."""
    return store_reports.find_inconsistencies(Inputs(spark, data_dir).cards)


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from its card ids and return each card with its outcome: sound, repaired or quarantined."""
    folder = create_scratch_folder(spark)
    source_path = Inputs(spark, data_dir).path("stored_cards")
    new_store, quarantine = repair_store(
        spark, source_path, folder / "store", folder / "quarantine"
    )
    valid_cards = new_store.read().withColumn(
        "outcome", when(col("written_by") == REPAIR, "repaired").otherwise("sound")
    )
    cards = valid_cards.union(
        quarantine.read().withColumn("outcome", lit("quarantined"))
    )
    return cards.select(
        "doc_id",
        "outcome",
        "doc_type",
        *KEY_COLUMNS,
        "doc_date",
        "card_text",
        "embedding"
    )


def stale_anomaly_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored anomalies that are no longer detected in the batch's samples for the same window."""
    inputs = Inputs(spark, data_dir)
    return store_reports.find_stale_anomalies(inputs.cards, inputs.grid, inputs.events)


def missing_summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and dates that have data in the history but no summary card in the store."""
    inputs = Inputs(spark, data_dir)
    return store_reports.find_missing_summaries(inputs.cards, inputs.history.read())


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stored anomalies by absolute z-score for each environment and day."""
    return store_reports.top_anomalies(Inputs(spark, data_dir).cards)


def weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stored summaries by absolute week-over-week percentage change for each day."""
    return store_reports.weekly_movers(Inputs(spark, data_dir).cards)
