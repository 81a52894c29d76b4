"""Change data capture for cards: derive inserts, replacements and deletes from a series of writes, ignoring no-ops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from gaugebook.cluster.skew import (
    split_into_overlapping_blocks,
    salted_join,
    split_hot_groups,
    with_positions,
)
from gaugebook.schemas import CARD_CHANGES, CARDS

_COMPARED_COLUMNS = sorted(set(CARDS.names) - {"doc_id"})
_STORED, _UPDATED, _DELETED = range(3)
_WRITE_ORDER = ["stage", "batch_id"]


def compute_card_changes(
    stored_cards: DataFrame, updates: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """Return one row per write and changed card. ``card`` holds the new state, or null for a delete.

    Ids must be unique within each batch of ``updates``. Batches apply in ascending ``batch_id`` order, then deletes.
    Values are compared exactly, with null equal to null, NaN to NaN and 0 to -0. A single shuffle co-locates all
    versions of a card, regardless of the number of batches.
    """

    def to_versions(df: DataFrame, stage: int) -> DataFrame:
        batch_id = col("batch_id") if stage == _UPDATED else lit(None)
        card = lit(None) if stage == _DELETED else struct(*_COMPARED_COLUMNS)
        return df.select(
            "doc_id",
            lit(stage).alias("stage"),
            batch_id.alias("batch_id"),
            card.alias("card"),
        )

    writes = to_versions(updates, _UPDATED).union(
        to_versions(deleted_ids.select("doc_id").dropna().distinct(), _DELETED)
    )
    blocks = split_into_overlapping_blocks(
        writes.union(to_versions(stored_cards, _STORED)),
        ["doc_id"],
        _WRITE_ORDER,
        overlap=1,
    )
    with_previous = blocks.withColumn(
        "before",
        lag("card").over(Window.partitionBy("doc_id", "block").orderBy(*_WRITE_ORDER)),
    )

    before, after = col("before"), col("card")
    diff_columns = array_compact(
        array(
            *(
                when(~before[name].eqNullSafe(after[name]), name)
                for name in _COMPARED_COLUMNS
            )
        )
    )
    change_type = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("replaced")
    )
    return with_previous.filter(
        ~col("is_overlap") & (col("stage") != _STORED) & ~before.eqNullSafe(after)
    ).select(
        "doc_id",
        *_WRITE_ORDER,
        change_type.alias("change"),
        when(change_type == "replaced", diff_columns)
        .otherwise(array())
        .alias("changed_columns"),
        before["card_text"].alias("old_text"),
        after["card_text"].alias("new_text"),
        "card",
    )


def assign_revisions(changes: DataFrame, existing_log: DataFrame) -> DataFrame:
    """Assign a ``revision`` to each change, continuing from the card's latest revision in the existing change log."""
    non_skewed, skewed = split_hot_groups(changes.drop("card"), ["doc_id"])
    ranked = non_skewed.withColumn(
        "position",
        row_number().over(Window.partitionBy("doc_id").orderBy(*_WRITE_ORDER)) - 1,
    )
    if skewed is not None:
        ranked = ranked.unionByName(
            with_positions(skewed, ["doc_id"], _WRITE_ORDER, lit(1)).drop("total")
        )
    latest_revisions = existing_log.groupBy("doc_id").agg(
        F.max("revision").alias("last_revision")
    )
    revision = (zeroifnull("last_revision") + col("position") + 1).cast("int")
    return (
        salted_join(ranked, latest_revisions, ["doc_id"], "left")
        .withColumn("revision", revision)
        .select(*CARD_CHANGES.names)
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return the final state of each changed card. For deleted cards, every column but ``doc_id`` is null."""
    latest = changes.groupBy("doc_id").agg(
        max_by(struct("batch_id", "card"), struct(*_WRITE_ORDER)).alias("last")
    )
    return latest.select("doc_id", "last.batch_id", "last.card.*")
