"""Input tables of a data directory and intermediate results shared across queries."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.cluster.scratch import materialize, create_scratch_folder
from gaugebook.cluster.sizing import materialize_for_reuse
from gaugebook.jobs.ingest import build_cards_from_rollups, window_grid
from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.operators.rules import find_events, with_spikes
from gaugebook.operators.sample_batch import SampleBatch
from gaugebook.operators.samples import clean_samples
from gaugebook.search.retrieval import is_searchable
from gaugebook.settings import HOURLY_SETTINGS
from gaugebook.sources.history import WindowHistory, latest_dates_before
from gaugebook.sources.store import CardStore
from gaugebook.sources.tables import read_table, table_path


class Inputs:
    """Lazily loaded query inputs from a data directory, treating all of ``metric_samples`` as one batch."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def samples(self) -> DataFrame:
        return clean_samples(self.table("metric_samples"))

    @cached_property
    def shared_samples(self) -> DataFrame:
        """``samples`` materialized to avoid reparsing in queries that read them more than once."""
        return materialize_for_reuse(self.samples)

    @cached_property
    def batch_date(self) -> date | None:
        """The earliest export date in the batch."""
        return self.table("metric_samples").agg(F.min("export_date")).first()[0]

    @cached_property
    def history(self) -> WindowHistory:
        return WindowHistory(self.spark, self.path("window_history"))

    @cached_property
    def baseline_dates(self) -> list[date]:
        return latest_dates_before(
            self.history.dates(), self.batch_date, HOURLY_SETTINGS.baseline_days
        )

    @cached_property
    def history_baseline(self) -> DataFrame:
        return compute_baseline_stats(self.history.read(self.baseline_dates))

    @cached_property
    def grid(self) -> DataFrame:
        return window_grid(self.shared_samples)

    @cached_property
    def baseline(self) -> DataFrame:
        """Baseline statistics from the history, falling back to the batch itself if there is no earlier history."""
        return self._baseline_for(self.grid)

    @cached_property
    def events(self) -> DataFrame:
        return find_events(self.grid, self.baseline, self.table("slo_rules"))

    @cached_property
    def batch_cards(self) -> DataFrame:
        """The batch's event and daily summary cards, without embeddings."""
        grid, rollups = SampleBatch(self.samples).grid_and_rollups()
        return build_cards_from_rollups(
            rollups,
            find_events(grid, self._baseline_for(grid), self.table("slo_rules")),
        )

    @cached_property
    def cards(self) -> DataFrame:
        return CardStore(self.spark, self.path("stored_cards")).read()

    @cached_property
    def questions(self) -> DataFrame:
        """User questions with non-blank text and an embedding."""
        return self.table("user_questions").filter(is_searchable())

    def scored(self, windows: DataFrame) -> DataFrame:
        """Score the batch's windows against the same statistics as ``baseline``, without building the full grid."""
        if self.baseline_dates:
            return with_spikes(windows, self.history_baseline)
        windows = materialize(windows)
        return with_spikes(windows, compute_baseline_stats(windows))

    def store_copy(self) -> CardStore:
        """Create a writable scratch copy of ``stored_cards``."""
        store = CardStore(self.spark, create_scratch_folder(self.spark))
        store.write(self.cards)
        return store

    def history_copy(self) -> WindowHistory:
        """Create a writable scratch copy of ``window_history``."""
        history = WindowHistory(self.spark, create_scratch_folder(self.spark))
        history.replace_dates(self.history.read())
        return history

    def _baseline_for(self, grid: DataFrame) -> DataFrame:
        return (
            self.history_baseline
            if self.baseline_dates
            else compute_baseline_stats(grid)
        )
