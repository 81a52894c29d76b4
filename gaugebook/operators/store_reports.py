"""Reports on the card store: inventory, usage, top-N rankings and data quality checks."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnan,
    lit,
    min_by,
    row_number,
    when,
)

from gaugebook.cluster.skew import salted_join
from gaugebook.functions.numbers import is_finite
from gaugebook.functions.text import render_template
from gaugebook.functions.vectors import norm
from gaugebook.operators.cards import ID_PREFIX_TEMPLATE, build_anomaly_id, summary_id
from gaugebook.schemas import KEY_COLUMNS


def build_inventory(cards: DataFrame) -> DataFrame:
    """Count cards, services, metrics and raised flags per day, type and environment. Nulls form their own group."""
    return cards.groupBy("doc_date", "doc_type", "environment").agg(
        count("*").alias("n_cards"),
        count_distinct("service").alias("n_services"),
        count_distinct("metric_name").alias("n_metrics"),
        count_if("is_sustained").alias("n_sustained"),
        count_if("is_level_shift").alias("n_level_shifts"),
        count_if("slo_breached").alias("n_breaches"),
    )


def count_retrievals_by_day(cards: DataFrame, hits: DataFrame) -> DataFrame:
    """Count retrieved cards and total hits per day and type. Days with no hits are safe to expire."""
    hits_per_card = hits.groupBy("doc_id").agg(
        count("*").alias("n_hits"), F.min("hit_rank").alias("best_rank")
    )
    return (
        cards.join(hits_per_card, "doc_id", "left")
        .groupBy("doc_date", "doc_type")
        .agg(
            count("*").alias("n_cards"),
            count("n_hits").alias("n_retrieved"),
            coalesce(F.sum("n_hits"), lit(0)).alias("n_hits"),
            F.min("best_rank").alias("best_rank"),
        )
    )


def find_inconsistencies(cards: DataFrame, norm_tolerance: float = 0.01) -> DataFrame:
    """Return one row per card and problem that would break metadata filtering or distance ranking."""
    doc_id = col("doc_id")
    is_complete = reduce(
        and_, (col(name).isNotNull() for name in ("doc_type", *KEY_COLUMNS, "doc_date"))
    )
    id_matches = doc_id.startswith(
        render_template(ID_PREFIX_TEMPLATE + "{doc_date}")
    ) & doc_id.endswith(render_template("|{doc_type}"))
    problems = array(
        when(~is_complete, "missing_metadata").when(~id_matches, "id_mismatch"),
        when(F.abs(norm(col("embedding")) - 1) > norm_tolerance, "not_unit_length"),
    )
    return cards.select("doc_id", explode(array_compact(problems)).alias("problem"))


def find_stale_anomalies(
    cards: DataFrame, windows: DataFrame, events: DataFrame
) -> DataFrame:
    """Find stored anomalies whose window has new samples but no event. Upserts never delete these cards."""
    join_keys = [*KEY_COLUMNS, "win_start"]
    sample_counts = (
        windows.filter(col("n_samples") > 0)
        .groupBy(*join_keys)
        .agg(F.sum("n_samples").alias("n_samples"))
    )
    return (
        salted_join(
            cards.filter(col("doc_type") == "anomaly").select("doc_id", *join_keys),
            sample_counts,
            join_keys,
        )
        .join(events.select(build_anomaly_id().alias("doc_id")), "doc_id", "left_anti")
        .select("doc_id", *join_keys, "n_samples")
    )


def find_missing_summaries(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Find the keys and days that have data in ``history`` but no summary card."""
    return (
        history.filter(is_finite(col("avg_value")))
        .groupBy(*KEY_COLUMNS, "win_date")
        .agg(count_distinct("win_start").alias("n_hours"))
        .withColumn("doc_id", summary_id("win_date"))
        .join(cards.select("doc_id"), "doc_id", "left_anti")
        .select(*KEY_COLUMNS, "win_date", "doc_id", "n_hours")
    )


def top_anomalies(cards: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top anomalies by absolute z-score per environment and day, joined to that day's summary statistics."""
    join_keys = [*KEY_COLUMNS, "doc_date"]
    anomalies = cards.filter((col("doc_type") == "anomaly") & is_finite(col("zscore")))
    top_cards = _get_top_n_per_group(
        anomalies.select("doc_id", *join_keys, "zscore"),
        ["environment", "doc_date"],
        "zscore",
        top_n,
    )
    summaries = (
        cards.filter(col("doc_type") == "summary")
        .groupBy(*join_keys)
        .agg(
            F.min("doc_id").alias("summary_id"),
            min_by("mean_value", "doc_id").alias("day_mean"),
            min_by("p95", "doc_id").alias("day_p95"),
        )
    )
    anomaly_cols = ["doc_id", "service", "metric_name", "zscore"]
    return top_cards.join(summaries, join_keys, "left").select(
        "environment",
        "doc_date",
        "place",
        *anomaly_cols,
        "summary_id",
        "day_mean",
        "day_p95"
    )


def weekly_movers(cards: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's summaries with the largest absolute week-over-week change. Infinite changes rank first."""
    change = col("d7_pct")
    changed_summaries = cards.filter(
        (col("doc_type") == "summary") & (change != 0) & ~isnan(change)
    )
    top_cards = _get_top_n_per_group(changed_summaries, ["doc_date"], "d7_pct", top_n)
    return top_cards.select(
        "doc_date", "place", "doc_id", *KEY_COLUMNS, "mean_value", "d7_pct"
    )


def _get_top_n_per_group(
    cards: DataFrame, group_cols: list[str], measure: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` cards per group by absolute ``measure``.

    Spark applies the limit within each task before the shuffle, so skewed groups cost no more than others.
    """
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.abs(measure).desc(), "doc_id")
    )
    return (
        cards.dropna(subset=group_cols)
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
    )
