"""Card store updates outside of ingestion: batch upserts, re-embedding and repair."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize
from gaugebook.models import SIGNED_WORDS, TextModelLoader
from gaugebook.operators.card_batches import (
    filter_unapplied_updates,
    get_rejected_batches,
    get_latest_accepted_cards,
)
from gaugebook.operators.repair import repair_cards
from gaugebook.search.embedding import with_embedding
from gaugebook.sources.store import CardStore

log = logging.getLogger(__name__)

# The ``written_by`` value for cards modified by a repair.
REPAIR = "(repair)"


def apply_batches(updates: DataFrame, store_path: AnyPath) -> DataFrame:
    """Upsert numbered batches of cards, and return the batches rejected for containing duplicate ids.

    For each id the highest accepted ``batch_id`` wins, even across calls. Batches may therefore arrive
    out of order, and reapplying a batch is a no-op.
    """
    store = CardStore(updates.sparkSession, store_path)
    rejected_batches = materialize(get_rejected_batches(updates))
    if n_rejected := rejected_batches.count():
        log.warning("refused %d card batches that hold an id twice", n_rejected)
    store.write(
        filter_unapplied_updates(
            get_latest_accepted_cards(updates, rejected_batches),
            store.table.read_beside(updates),
        )
    )
    return rejected_batches


def reembed_store(
    spark: SparkSession,
    store_path: AnyPath,
    new_store_path: AnyPath,
    load_model: TextModelLoader = SIGNED_WORDS,
) -> CardStore:
    """Re-embed all cards into a new store. The old store can keep serving queries in the meantime."""
    new_store = CardStore(spark, new_store_path)
    new_store.write(
        with_embedding(CardStore(spark, store_path).read(), "card_text", load_model)
    )
    return new_store


def repair_store(
    spark: SparkSession,
    store_path: AnyPath,
    new_store_path: AnyPath,
    quarantine_path: AnyPath,
) -> tuple[CardStore, CardStore]:
    """Write a repaired copy of a corrupted store, quarantine unrepairable cards, and return both new stores.

    Use this when the source exports are no longer available to re-ingest. The old store is not modified.
    """
    cards = repair_cards(CardStore(spark, store_path).read())
    outcome = col("outcome")
    tagged_cards = cards.withColumn(
        "written_by", when(outcome == "repaired", REPAIR).otherwise(col("written_by"))
    )
    new_store = CardStore(spark, new_store_path)
    quarantine = CardStore(spark, quarantine_path)
    new_store.write(tagged_cards.filter(outcome != "quarantined"))
    if n_quarantined := quarantine.write(
        cards.filter(outcome == "quarantined")
    ).count():
        log.warning(
            "%d cards could not be mended and are in %s", n_quarantined, quarantine_path
        )
    return new_store, quarantine
