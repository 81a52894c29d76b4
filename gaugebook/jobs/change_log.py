"""Update the card store incrementally and record each change in a change log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize, scratch_scope
from gaugebook.cluster.skew import filter_by_values, salted_join
from gaugebook.operators.card_batches import validate_batches
from gaugebook.operators.card_changes import (
    assign_revisions,
    compute_card_changes,
    compute_net_changes,
)
from gaugebook.schemas import (
    CARD_CHANGES,
    CARD_DELETIONS,
    CARD_UPDATES,
    VALIDATED_BATCHES,
    create_empty_df,
    with_missing_columns,
)
from gaugebook.sources.store import CardStore
from gaugebook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeResult:
    """Result of one ``apply`` call: its changes, rejected batches, and stale folders still containing deleted cards."""

    changes: DataFrame
    refused: DataFrame
    left_over: list[str]


class ChangeLog:
    """Applies batches and deletions to a store, and logs each card's revisions with their old and new text.

    Each call first stages its pending cards and processed batches, then commits by publishing its log rows.
    If the job fails after the commit but before the store is updated, the next call replays the pending changes.
    Batches that are already logged are skipped, so a rerun neither loses nor duplicates a change.
    """

    def __init__(self, spark: SparkSession, folder: AnyPath, store_path: AnyPath):
        self.spark = spark
        self.store = CardStore(spark, store_path)
        self._changes, self._batches, self._pending = (
            VersionedTable(spark, f"{folder}/{name}", schema, col("call"))
            for name, schema in {
                "changes": CARD_CHANGES,
                "batches": VALIDATED_BATCHES,
                "pending": CARD_UPDATES,
            }.items()
        )

    def read(self) -> DataFrame:
        """Return all logged changes. ``batch_id`` is null for deletions."""
        return self._changes.read()

    def batches(self) -> DataFrame:
        """Return all batches processed so far, with their ``accepted`` flag."""
        return self._batches.read(self._changes.partitions())

    @scratch_scope()
    def apply(
        self, updates: DataFrame | None = None, deletions: DataFrame | None = None
    ) -> ChangeResult:
        """Apply the new batches in ``updates`` in ascending ``batch_id`` order, then the ``deletions`` as one write.

        A batch with duplicate ids is rejected entirely. A card that is resubmitted unchanged is neither logged
        nor rewritten.
        """
        self.store.table.require_writable()
        stale_folders = self._complete()
        call_id = len(self._changes.partitions()) + 1
        updates = (
            create_empty_df(self.spark, CARD_UPDATES)
            if updates is None
            else with_missing_columns(updates, CARD_UPDATES)
        )
        deleted_ids = (
            create_empty_df(self.spark, CARD_DELETIONS)
            if deletions is None
            else deletions
        ).select("doc_id")

        def write_partition(table: VersionedTable, df: DataFrame) -> DataFrame:
            table.replace(df.withColumn("call", lit(call_id)), [call_id])
            return table.read([call_id])

        batches = write_partition(
            self._batches,
            validate_batches(updates).join(self.batches(), "batch_id", "left_anti"),
        )
        accepted_updates = salted_join(
            updates, batches.filter("accepted"), ["batch_id"], "left_semi"
        )
        affected_ids = materialize(
            accepted_updates.select("doc_id").union(deleted_ids).distinct()
        )
        changes = materialize(
            compute_card_changes(
                self.store.get(affected_ids), accepted_updates, deleted_ids
            )
        )
        write_partition(self._pending, compute_net_changes(changes))
        logged_changes = write_partition(
            self._changes,
            assign_revisions(
                changes, filter_by_values(self.read(), changes.select("doc_id"))
            ),
        )

        rejected_batches = batches.filter(~col("accepted")).drop("accepted")
        if n_rejected := rejected_batches.count():
            log.warning("refused %d card batches that hold an id twice", n_rejected)
        return ChangeResult(
            logged_changes, rejected_batches, stale_folders + self._complete()
        )

    def _complete(self) -> list[str]:
        """Apply committed but still pending changes to the store. This is idempotent."""
        pending_calls = self._pending.partitions()
        stale_folders = []
        if committed_calls := sorted(
            set(pending_calls) & set(self._changes.partitions())
        ):
            cards = self._pending.read(committed_calls)
            is_deleted = col("batch_id").isNull()
            stale_folders = self.store.delete(
                cards.filter(is_deleted), and_write=cards.filter(~is_deleted)
            )
        self._pending.retire(pending_calls)
        return stale_folders
