"""Ingest ad hoc CSV files as they arrive in a drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_date, lit
from pyspark.sql.streaming import StreamingQuery

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize
from gaugebook.jobs.ingest import (
    build_cards_from_files,
    validate_rules,
    embed_and_upsert_cards,
)
from gaugebook.models import SIGNED_WORDS, TextModelLoader
from gaugebook.schemas import FILE_LOG, create_empty_df, with_missing_columns
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings
from gaugebook.sources.exports import CsvExports, empty_exports, watch_exports
from gaugebook.sources.store import CardStore
from gaugebook.sources.versioned import VersionedTable
from gaugebook.streaming.job import StreamJob


class DropFolderIngest(StreamJob):
    """Ingests each inbox file as a separate batch, and records its counts or the reason it was skipped in ``log``.

    Files may have any column layout and arrive in any order: for each card, the file name that sorts last takes
    precedence. Files that are empty or missing a required column are logged without failing the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        inbox: AnyPath,
        store_path: AnyPath,
        *,
        rules: DataFrame | None = None,
        encoded_names: bool = False,
        load_model: TextModelLoader = SIGNED_WORDS,
        settings: MetricSettings = HOURLY_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.store = CardStore(spark, store_path)
        self.log = VersionedTable(spark, self.folder / "log", FILE_LOG, current_date())
        self.rules = validate_rules(spark, rules)
        self.encoded_names = encoded_names
        self.load_model = load_model
        self.settings = settings
        self._is_catching_up = self._has_all_empty_files = False

    def arrivals(self, max_files: int = 10_000) -> DataFrame:
        """Return the job's input stream, with at most ``max_files`` files per micro-batch."""
        return watch_exports(self.spark, self.inbox, self.encoded_names, max_files)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        Empty files are detected by listing the inbox. A backlog run's input is fixed at startup, so it lists only once.
        """
        self._is_catching_up, self._has_all_empty_files = not every, False
        return super().start(stream, every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.log.last_batch() == batch_id:
            return
        entries = (
            create_empty_df(self.spark, FILE_LOG)
            if self._has_all_empty_files
            else self._new_empty_files()
        )
        if paths := [file.path for file in batch_df.collect()]:
            exports = CsvExports(self.spark, paths, self.encoded_names)
            cards, counts = build_cards_from_files(exports, self.rules, self.settings)
            embed_and_upsert_cards(
                self._not_overtaken(materialize(cards)),
                self.store.path,
                self.load_model,
            )
            entries = entries.union(
                exports.header_check()
                .join(counts, "file_name", "left")
                .select(*FILE_LOG.names)
            )
        self.log.append(entries.fillna(0), batch_id)
        self._has_all_empty_files = self._is_catching_up

    def report(self) -> DataFrame:
        """Return the log with ``n_live``, the number of cards from each file that are still in the store."""
        live_counts = (
            self.store.read()
            .groupBy(col("written_by").alias("file_name"))
            .agg(count("*").alias("n_live"))
        )
        return (
            self.log.read().join(live_counts, "file_name", "left").fillna({"n_live": 0})
        )

    def _new_empty_files(self) -> DataFrame:
        logged_df = self.log.read().filter(col("status") == "empty")
        empty_files = empty_exports(self.spark, self.inbox, self.encoded_names).join(
            logged_df, "path", "left_anti"
        )
        return with_missing_columns(
            empty_files.select("path", "file_name", lit("empty").alias("status")),
            FILE_LOG,
        )

    def _not_overtaken(self, cards: DataFrame) -> DataFrame:
        stored_df = (
            self.store.table.read_beside(cards)
            .select("doc_id", "written_by")
            .toDF("stored_id", "stored_by")
        )
        is_superseded = (col("doc_id") == col("stored_id")) & (
            col("written_by") < col("stored_by")
        )
        return cards.join(stored_df, is_superseded, "left_anti")
