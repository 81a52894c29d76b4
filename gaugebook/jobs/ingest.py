"""Ingest CSV exports into the store as embedded cards."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import PurePath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)
from gaugebook.models import SIGNED_WORDS, ColumnModel, TextModelLoader
from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.operators.cards import (
    build_all_cards,
    compute_batch_counts,
    compute_key_counts,
)
from gaugebook.operators.rollups import compute_daily_rollups, daily_summaries
from gaugebook.operators.rules import find_events, require_unique_objectives
from gaugebook.operators.sample_batch import SampleBatch
from gaugebook.operators.samples import clean_samples, get_rejected_lines
from gaugebook.operators.windows import fill_gaps, window_stats
from gaugebook.schemas import KEY_REPORT, QUARANTINE, SLO_RULES, create_empty_df
from gaugebook.search.embedding import with_embedding
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings
from gaugebook.sources.exports import CsvExports
from gaugebook.sources.history import WindowFiles, WindowHistory, latest_dates_before
from gaugebook.sources.store import CardStore
from gaugebook.sources.versioned import Observer, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of the cards written by type, and of the events (anomalous windows) before deduplication by card id."""

    n_anomalies: int = 0
    n_summaries: int = 0
    n_events: int = 0

    def __str__(self) -> str:
        return f"{self.n_events} events; stored {self.n_anomalies} anomaly cards and {self.n_summaries} summary cards"


def ingest_export(
    spark: SparkSession,
    csv_path: AnyPath,
    store_path: AnyPath,
    history_path: AnyPath | None = None,
    *,
    rules: DataFrame | None = None,
    batch_date: date | None = None,
    save_windows: bool = False,
    key_report_path: AnyPath | None = None,
    load_model: TextModelLoader = SIGNED_WORDS,
    settings: MetricSettings = HOURLY_SETTINGS,
) -> IngestReport:
    """Build anomaly and summary cards from one batch of samples and upsert them into the store.

    Existing cards that the batch does not produce are left unchanged, including anomalies that no longer fire.

    Args:
        csv_path: A CSV file, or a folder whose files form a single batch.
        history_path: Historical windows for computing baselines: either a ``WindowHistory`` (uses the latest dates
            before ``batch_date``) or ``WindowFiles`` (uses the latest files). If there are no such windows,
            the baseline is computed from the batch itself.
        rules: Service-level objectives (SLOs) with the schema ``schemas.SLO_RULES``.
        batch_date: The start date of the batch. Defaults to the earliest export date in the file
            paths, falling back to the date with the most samples.
        save_windows: Also write the batch's windows from ``batch_date`` onward to the history. The date must then
            be given or appear in the paths; otherwise one late-arriving sample could overwrite a whole saved day.
        key_report_path: Output path for the run's ``key_report``.
    """
    rules = validate_rules(spark, rules)
    with scratch_scope():
        exports = CsvExports(spark, csv_path)
        batch_date = batch_date or exports.first_export_date()
        if save_windows and (history_path is None or batch_date is None):
            raise ValueError(
                "save_windows needs a history_path, and a batch_date or a date in the export's path"
            )
        samples = SampleBatch(
            clean_samples(exports.lines().drop("file_name", "export_date"), settings),
            settings,
        )
        if not samples.n_samples:
            log.warning("no valid samples in %s; the store is unchanged", csv_path)
            return IngestReport()
        grid, rollups = samples.grid_and_rollups()
        history = (
            None
            if history_path is None
            else _read_baseline_windows(history_path, batch_date, grid, settings)
        )
        if save_windows:
            WindowHistory(spark, history_path).save_batch(grid, batch_date)
        baseline = compute_baseline_stats(grid if history is None else history)
        events, metrics = materialize_with_metrics(
            find_events(grid, baseline, rules, settings), n_events=count("*")
        )
        cards = build_cards_from_rollups(rollups, events, settings).withColumn(
            "written_by", lit(PurePath(str(csv_path)).name)
        )
        written_cards, report = _upsert_and_report(
            cards, store_path, load_model, metrics["n_events"]
        )
        if key_report_path is not None:
            historical_baseline = baseline.filter(lit(history is not None))
            key_report(spark, key_report_path).replace(
                compute_key_counts(grid, historical_baseline, events, written_cards)
            )
        return report


def ingest_folder(
    spark: SparkSession,
    folder: AnyPath,
    store_path: AnyPath,
    *,
    rules: DataFrame | None = None,
    encoded_names: bool = False,
    load_model: TextModelLoader = SIGNED_WORDS,
    settings: MetricSettings = HOURLY_SETTINGS,
) -> tuple[IngestReport, DataFrame]:
    """Ingest each CSV file in a folder as a separate batch, without history.

    The result is equivalent to ingesting the files sequentially in name order, but they are processed
    together and cards are deduplicated before embedding. Files with the same name in different
    subfolders form one batch. Returns the report and the header check results for files with no valid samples.
    """
    rules = validate_rules(spark, rules)
    result_folder = create_scratch_folder(spark)
    with scratch_scope():
        exports = CsvExports(spark, folder, encoded_names)
        cards, counts = build_cards_from_files(exports, rules, settings)
        counts, metrics = materialize_with_metrics(
            counts, n_events=F.sum("n_anomalies")
        )
        _, report = _upsert_and_report(
            cards, store_path, load_model, metrics["n_events"] or 0
        )
        files_without_data = materialize(
            exports.header_check().join(counts, "file_name", "left_anti"), result_folder
        )
    if n_files := files_without_data.count():
        log.warning("%d files in %s gave no data", n_files, folder)
    return report, files_without_data


def key_report(spark: SparkSession, path: AnyPath) -> VersionedTable:
    """Return the table of per-key history, event and card counts for the latest non-empty ingest."""
    return VersionedTable(spark, path, KEY_REPORT, lit("all"))


def quarantine_lines(lines: DataFrame, path: AnyPath) -> DataFrame:
    """Write the lines that ingest would reject, with the rejection reason, and return the quarantine table.

    Existing rows for the same export date are overwritten, so reruns do not create duplicates.
    """
    quarantine = VersionedTable(
        lines.sparkSession, path, QUARANTINE, col("export_date")
    )
    export_dates = [
        row.export_date for row in lines.select("export_date").distinct().collect()
    ]
    quarantine.replace(get_rejected_lines(lines), export_dates)
    return quarantine.read()


def validate_rules(spark: SparkSession, rules: DataFrame | None) -> DataFrame:
    """Return the SLO rules (empty by default) after checking that they are unique per service and metric."""
    if rules is None:
        return create_empty_df(spark, SLO_RULES)
    require_unique_objectives(rules)
    return rules


def window_grid(
    samples: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Aggregate samples into gap-filled windows, materialized once for reuse by downstream steps."""
    windows = window_stats(samples, settings, batch)
    return fill_gaps(
        windows, settings, batch, save=lambda df: materialize(df.drop("seq"))
    )


def build_cards(
    samples: DataFrame,
    events: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Build cards from the events and the samples' daily summaries, deduplicated by id and without embeddings."""
    return build_cards_from_rollups(
        compute_daily_rollups(samples, batch), events, settings, batch
    )


def build_cards_from_rollups(
    rollups: DataFrame,
    events: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Build the same cards as ``build_cards`` from precomputed daily rollups."""
    return build_all_cards(events, daily_summaries(rollups, settings, batch), batch)


def build_cards_from_files(
    exports: CsvExports, rules: DataFrame, settings: MetricSettings
) -> tuple[DataFrame, DataFrame]:
    """Treat each file as a batch; return the last file's card for each id, and ``compute_batch_counts`` per file."""
    batch = ["file_name"]
    samples = clean_samples(exports.lines().drop("export_date"), settings)
    grid, rollups = SampleBatch(samples, settings, batch).grid_and_rollups()
    events = materialize(
        find_events(grid, compute_baseline_stats(grid, batch), rules, settings, batch)
    )
    cards = build_cards_from_rollups(
        rollups, events, settings, batch
    ).withColumnRenamed("file_name", "written_by")
    return cards, compute_batch_counts(grid, events, batch)


def embed_and_upsert_cards(
    cards: DataFrame,
    store_path: AnyPath,
    load_model: TextModelLoader,
    observe: Observer | None = None,
) -> DataFrame:
    """Embed each card once, upsert its text, embedding and metadata, and return the written cards."""
    store = CardStore(cards.sparkSession, store_path)
    if isinstance(load_model, ColumnModel):
        return store.write(
            cards,
            observe,
            lambda df: with_embedding(df, "card_text", load_model, in_place=True),
        )
    return store.write(with_embedding(cards, "card_text", load_model), observe)


def _upsert_and_report(
    cards: DataFrame, store_path: AnyPath, load_model: TextModelLoader, n_events: int
) -> tuple[DataFrame, IngestReport]:
    """Run ``embed_and_upsert_cards``, collecting card counts as observed metrics during the write."""
    observation = Observation()
    doc_types = ("anomaly", "summary")
    count_exprs = [
        count_if(col("doc_type") == doc_type).alias(doc_type) for doc_type in doc_types
    ]
    written_cards = embed_and_upsert_cards(
        cards, store_path, load_model, lambda df: df.observe(observation, *count_exprs)
    )
    report = IngestReport(
        *(observation.get[doc_type] for doc_type in doc_types), n_events
    )
    log.info("%s", report)
    return written_cards, report


def _read_baseline_windows(
    history_path: AnyPath,
    batch_date: date | None,
    grid: DataFrame,
    settings: MetricSettings,
) -> DataFrame | None:
    """Read the historical windows for a batch's baseline. Log a warning and return None if there are none."""
    files = WindowFiles(grid.sparkSession, history_path)
    history = WindowHistory(grid.sparkSession, history_path)
    if files.exist():
        if not (windows := files.latest(settings.baseline_days)).isEmpty():
            return windows
    elif history_dates := history.dates():
        if baseline_dates := latest_dates_before(
            history_dates, batch_date or _infer_batch_date(grid), settings.baseline_days
        ):
            return history.read(baseline_dates)
    log.warning(
        "%s holds no earlier windows; the batch is its own baseline", history_path
    )
    return None


def _infer_batch_date(grid: DataFrame) -> date:
    """Return the date with the most samples, which is robust to a few late-arriving or misdated samples."""
    daily_counts = grid.groupBy("win_date").agg(F.sum("n_samples").alias("n_samples"))
    return daily_counts.orderBy(desc("n_samples"), "win_date").first().win_date
