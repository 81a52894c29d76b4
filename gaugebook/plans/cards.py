"""Queries that render the batch as cards and run the ingest jobs end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from gaugebook.cluster.scratch import create_scratch_folder, scratch_scope
from gaugebook.jobs.history_export import export_history
from gaugebook.jobs.ingest import ingest_export, ingest_folder, key_report, window_grid
from gaugebook.operators import cards
from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.operators.rollups import compute_daily_rollups, daily_summaries
from gaugebook.operators.rules import find_events
from gaugebook.plans.inputs import Inputs
from gaugebook.schemas import SERIES_COLUMNS
from gaugebook.sources.replay import write_exports, write_files
from gaugebook.sources.store import CardStore


def anomaly_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each anomalous window as a six-line card with a deterministic ID."""
    return cards.build_anomaly_cards(Inputs(spark, data_dir).events).select(
        "doc_id", "card_text"
    )


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each daily summary as a six-line card with a deterministic ID."""
    summaries = daily_summaries(compute_daily_rollups(Inputs(spark, data_dir).samples))
    return cards.summary_cards(summaries).select("doc_id", "card_text")


def card_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed metadata used by search filters, for both anomaly and summary cards."""
    return Inputs(spark, data_dir).batch_cards.drop("card_text")


def card_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card IDs shared by multiple series, where deduplication drops all but one card."""
    inputs = Inputs(spark, data_dir)
    series_days = (
        inputs.grid.filter(col("n_samples") > 0)
        .select(*SERIES_COLUMNS, col("win_date").alias("sample_day"))
        .distinct()
    )
    return cards.find_id_collisions(inputs.events, series_days)


def ingest_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each daily export would produce and store if ingested independently, without history."""
    inputs = Inputs(spark, data_dir)
    batch_columns = ["export_date"]
    grid = window_grid(inputs.samples, batch=batch_columns)
    events = find_events(
        grid,
        compute_baseline_stats(grid, batch_columns),
        inputs.table("slo_rules"),
        batch=batch_columns,
    )
    export_dates = inputs.table("metric_samples").select(*batch_columns).distinct()
    return export_dates.join(
        cards.compute_batch_counts(grid, events, batch_columns), batch_columns, "left"
    ).fillna(0)


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports using the historical baseline and return each stored card with its upsert outcome."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_copy()
    with scratch_scope():
        exports_path = write_exports(inputs.table("metric_samples"))
        ingest_export(
            spark,
            exports_path,
            store.path,
            inputs.path("window_history"),
            rules=inputs.table("slo_rules"),
        )

    existing_ids = inputs.cards.select("doc_id", lit(True).alias("was_stored"))
    outcome = (
        when(col("written_by").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        _read_with_dims(store)
        .join(existing_ids, "doc_id", "left")
        .select(
            "doc_id",
            "doc_type",
            "service",
            "doc_date",
            "card_text",
            "dims",
            outcome.alias("outcome"),
        )
    )


def first_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the exports, with no existing store or history, and return the stored cards."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    with scratch_scope():
        exports_path = write_exports(inputs.table("metric_samples"))
        ingest_export(
            spark,
            exports_path,
            scratch_dir / "store",
            scratch_dir / "history",
            rules=inputs.table("slo_rules"),
        )
    return _read_with_dims(CardStore(spark, scratch_dir / "store")).select(
        "doc_id", "doc_type", "doc_date", "card_text", "dims"
    )


def window_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a plain folder of daily window files as history, and report history, events and cards per key."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    with scratch_scope():
        exports_path = write_exports(inputs.table("metric_samples"))
        history_path = create_scratch_folder(spark) / "windows"
        export_history(spark, inputs.history.path, history_path)
        rules = inputs.table("slo_rules")
        ingest_export(
            spark,
            exports_path,
            scratch_dir / "store",
            history_path,
            rules=rules,
            key_report_path=scratch_dir / "keys",
        )
    return key_report(spark, scratch_dir / "keys").read()


def csv_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a folder of ad hoc CSV files into a new store, one batch per file, and return the stored cards."""
    inputs = Inputs(spark, data_dir)
    store = CardStore(spark, create_scratch_folder(spark))
    csv_dir = write_files(inputs.table("export_files"))
    ingest_folder(
        spark, csv_dir, store.path, rules=inputs.table("slo_rules"), encoded_names=True
    )
    return _read_with_dims(store).select(
        "doc_id", "doc_type", "card_text", col("written_by").alias("file_name"), "dims"
    )


def _read_with_dims(store: CardStore) -> DataFrame:
    return store.read().withColumn("dims", size("embedding"))
