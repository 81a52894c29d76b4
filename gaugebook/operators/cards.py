"""Build cards: short searchable documents (id, text and metadata) for events and daily summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    regexp_extract,
    row_number,
    when,
)

from gaugebook.functions.text import (
    render_template,
    format_fixed_point,
    is_blank,
    format_yes_no,
)
from gaugebook.functions.times import format_iso_timestamp
from gaugebook.schemas import (
    ANOMALY_METADATA,
    CARD_METADATA,
    KEY_COLUMNS,
    SERIES_COLUMNS,
    SUMMARY_METADATA,
)

# Card id and text templates. Existing stores depend on these formats, so they must not change.
ID_PREFIX_TEMPLATE = "{service}|{metric_name}|{environment}|{region}|"
ANOMALY_ID_TEMPLATE = ID_PREFIX_TEMPLATE + "{start}|anomaly"
SUMMARY_ID_TEMPLATE = ID_PREFIX_TEMPLATE + "{day}|summary"
ANOMALY_TEXT_TEMPLATE = """\
[Anomaly] {service} {metric_name} ({environment}/{region}) on {win_date} {win_start}–{win_end} UTC
avg: {avg_value}{unit} p95: {p95}{unit} max: {max_value}{unit}
Pattern: {trend}, volatility: {volatility}; z={zscore}
Sustained: {is_sustained} | Level shift: {is_level_shift} | SLO breach: {slo_breached}
Labels: {labels}
Provenance: {source_csv}"""
SUMMARY_TEXT_TEMPLATE = """\
[Daily Summary] {service} {metric_name} ({environment}/{region}) on {sample_day}
mean: {mean_value}{unit} p50: {p50}{unit} p95: {p95}{unit} max: {max_value}{unit}
DoD: {d1_pct}% WoW: {d7_pct}% z(28d)={zscore_28d}
Trend: {trend}; Level shift: no
Labels: {labels}
Provenance: {source_csv}"""


def build_anomaly_id() -> Column:
    """Build the anomaly card id from a row's key and ``win_start``."""
    return render_template(ANOMALY_ID_TEMPLATE, start=format_iso_timestamp("win_start"))


def summary_id(date_column: str = "sample_day") -> Column:
    """Build the summary card id from a row's key and ``date_column``."""
    return render_template(SUMMARY_ID_TEMPLATE, day=col(date_column))


def extract_day_from_id() -> Column:
    """Extract the date from a card's id, or return ``undated`` if it has no valid date.

    Cards are partitioned by this value rather than ``doc_date``: an update can change any metadata but
    never the id, so ingesting a day rewrites only that day's partition.
    """
    day = regexp_extract("doc_id", r"\|(\d{4}-\d\d-\d\d)[^|]*\|[^|]*$", 1)
    return when(day.try_cast("date").isNotNull(), day).otherwise("undated")


def build_anomaly_cards(
    events: DataFrame, batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one card per anomaly id from the events, with text and metadata."""
    text = render_template(
        ANOMALY_TEXT_TEMPLATE,
        labels=_format_labels(),
        **{name: format_iso_timestamp(name, " ") for name in ("win_start", "win_end")},
        **{
            name: format_fixed_point(col(name))
            for name in ("avg_value", "p95", "max_value", "volatility", "zscore")
        },
        **{
            name: format_yes_no(col(name))
            for name in ("is_sustained", "is_level_shift", "slo_breached")
        },
    )
    deduplicated = _deduplicate_by_id(
        events.withColumn("doc_id", build_anomaly_id()), batch_columns
    )
    return deduplicated.select(
        *batch_columns,
        *_build_common_columns("anomaly", text, "win_date"),
        *ANOMALY_METADATA.names,
    )


def summary_cards(summaries: DataFrame, batch_columns: Sequence[str] = ()) -> DataFrame:
    """Build one card per summary id from the daily summaries, with text and metadata."""
    text = render_template(
        SUMMARY_TEXT_TEMPLATE,
        labels=_format_labels(),
        **{
            name: format_fixed_point(col(name))
            for name in ("mean_value", "p50", "p95", "max_value", "zscore_28d")
        },
        **{
            name: format_fixed_point(col(name) * 100, places=1, signed=True)
            for name in ("d1_pct", "d7_pct")
        },
    )
    deduplicated = _deduplicate_by_id(
        summaries.withColumn("doc_id", summary_id()), batch_columns
    )
    return deduplicated.select(
        *batch_columns,
        *_build_common_columns("summary", text, "sample_day"),
        *SUMMARY_METADATA.names,
    )


def build_all_cards(
    events: DataFrame, summaries: DataFrame, batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Build and union the anomaly and summary cards. Metadata specific to the other card type is null."""
    cards = build_anomaly_cards(events, batch_columns).unionByName(
        summary_cards(summaries, batch_columns), allowMissingColumns=True
    )
    return cards.select(*batch_columns, "doc_id", "card_text", *CARD_METADATA.names)


def find_id_collisions(events: DataFrame, rollups: DataFrame) -> DataFrame:
    """Find ids shared by multiple series and report which series is kept. The others get no card."""

    def select_candidates(df: DataFrame, doc_id: Column, doc_type: str) -> DataFrame:
        return df.select(
            doc_id.alias("doc_id"), lit(doc_type).alias("doc_type"), "unit", "labels"
        )

    per_unit = (
        select_candidates(events, build_anomaly_id(), "anomaly")
        .unionByName(select_candidates(rollups, summary_id(), "summary"))
        .groupBy("doc_id", "doc_type", "unit")
        .agg(count("*").alias("n_claims"), F.min("labels").alias("labels"))
    )
    per_id = per_unit.groupBy("doc_id", "doc_type").agg(
        F.sum("n_claims").alias("n_claims"),
        count("*").alias("n_units"),
        F.min("unit").alias("kept_unit"),
        min_by("labels", "unit").alias("kept_labels"),
    )
    return per_id.filter(col("n_claims") > 1)


def compute_batch_counts(
    grid: DataFrame, events: DataFrame, batch_columns: Sequence[str]
) -> DataFrame:
    """Count samples, windows, events, daily summaries and distinct card ids per batch.

    A key has a summary for each day with a non-empty window, so summaries can be counted from the grid alone.
    """
    grid_counts = grid.groupBy(*batch_columns).agg(
        F.sum("n_samples").alias("n_samples"), count("*").alias("n_windows")
    )
    summaries = (
        grid.filter(col("n_samples") > 0)
        .select(*batch_columns, *KEY_COLUMNS, "win_date")
        .distinct()
    )
    candidate_ids = events.select(
        *batch_columns, build_anomaly_id().alias("doc_id"), lit(True).alias("is_event")
    ).union(summaries.select(*batch_columns, summary_id("win_date"), lit(False)))
    card_counts = candidate_ids.groupBy(*batch_columns).agg(
        count_if("is_event").alias("n_anomalies"),
        count_if(~col("is_event")).alias("n_summaries"),
        count_distinct("doc_id").alias("n_stored"),
    )
    return grid_counts.join(card_counts, list(batch_columns))


def compute_key_counts(
    grid: DataFrame, history_baseline: DataFrame, events: DataFrame, cards: DataFrame
) -> DataFrame:
    """Report history statistics and counts of events, spikes and cards of each type for every key in a batch."""
    history = history_baseline.select(*KEY_COLUMNS, "n_windows", "baseline_mean").toDF(
        *KEY_COLUMNS, "n_history", "history_mean"
    )
    event_counts = events.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_anomalies"), count_if("is_anomaly").alias("n_spikes")
    )
    card_count_exprs = (
        count_if(col("doc_type") == doc_type).alias(f"n_{doc_type}_cards")
        for doc_type in ("anomaly", "summary")
    )
    report = grid.select(*KEY_COLUMNS).distinct()
    for counts in (
        history,
        event_counts,
        cards.groupBy(*KEY_COLUMNS).agg(*card_count_exprs),
    ):
        report = report.join(counts, list(KEY_COLUMNS), "left")
    return report.fillna(0, [name for name in report.columns if name.startswith("n_")])


def _deduplicate_by_id(df: DataFrame, batch_columns: Sequence[str]) -> DataFrame:
    """Keep the first series of the latest batch for each id. Ids can collide because they omit unit and labels."""
    precedence = Window.partitionBy("doc_id").orderBy(
        *map(desc, batch_columns), "unit", "labels", *KEY_COLUMNS
    )
    return df.withColumn("place", row_number().over(precedence)).filter(
        col("place") == 1
    )


def _build_common_columns(
    doc_type: str, text: Column, date_column: str
) -> list[Column | str]:
    doc_type_expr = lit(doc_type).alias("doc_type")
    doc_date_expr = col(date_column).alias("doc_date")
    return [
        "doc_id",
        text.alias("card_text"),
        doc_type_expr,
        *SERIES_COLUMNS,
        doc_date_expr,
        "source_csv",
    ]


def _format_labels() -> Column:
    return when(is_blank(col("labels")), "none").otherwise(col("labels"))
