"""Numbered batches of pending card upserts. A batch with a duplicate id is rejected entirely."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from gaugebook.cluster.skew import salted_join


def validate_batches(updates: DataFrame) -> DataFrame:
    """Count rows and duplicate ids per ``batch_id``, and mark batches without duplicates as ``accepted``."""
    return (
        updates.groupBy("batch_id", "doc_id")
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count_if(col("count") > 1).alias("n_repeated_ids"),
        )
        .withColumn("accepted", col("n_repeated_ids") == 0)
    )


def get_rejected_batches(updates: DataFrame) -> DataFrame:
    return validate_batches(updates).filter(~col("accepted")).drop("accepted")


def get_latest_accepted_cards(
    updates: DataFrame, rejected_batches: DataFrame
) -> DataFrame:
    """Return the card from the latest accepted batch for each id.

    Upserting the result once is equivalent to applying the batches in order.
    """
    latest_first = Window.partitionBy("doc_id").orderBy(desc("batch_id"))
    return (
        salted_join(
            updates, rejected_batches.select("batch_id"), ["batch_id"], "left_anti"
        )
        .withColumn("place", row_number().over(latest_first))
        .filter(col("place") == 1)
        .drop("place")
    )


def filter_unapplied_updates(updates: DataFrame, stored_cards: DataFrame) -> DataFrame:
    """Drop updates whose card was already written by the same batch or a later one."""
    applied = stored_cards.select(
        col("doc_id").alias("stored_id"), col("batch_id").alias("stored_batch")
    ).dropna()
    is_stale = (col("doc_id") == col("stored_id")) & (
        col("batch_id") <= col("stored_batch")
    )
    return updates.join(applied, is_stale, "left_anti")


def build_batch_report(updates: DataFrame, stored_cards: DataFrame) -> DataFrame:
    """Extend ``validate_batches`` with the number of cards each batch would insert and replace if applied in order."""
    validation = validate_batches(updates)
    insert_counts = (
        salted_join(
            updates.select("batch_id", "doc_id"),
            validation.filter("accepted"),
            ["batch_id"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(stored_cards.select("doc_id"), "doc_id", "left_anti")
        .groupBy("batch_id")
        .agg(count("*").alias("n_inserted"))
    )
    return (
        validation.join(insert_counts, "batch_id", "left")
        .fillna({"n_inserted": 0})
        .withColumn(
            "n_replaced",
            when(col("accepted"), col("n_rows") - col("n_inserted")).otherwise(0),
        )
    )
