"""Streaming jobs that upsert batches into the card store and search it for incoming questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize
from gaugebook.jobs.store_updates import apply_batches
from gaugebook.schemas import QUESTION_LOG, REJECTED_BATCHES
from gaugebook.search.answers import with_sources
from gaugebook.search.retrieval import is_searchable, question_hits
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings
from gaugebook.sources.store import CardStore
from gaugebook.sources.versioned import VersionedTable
from gaugebook.streaming.job import StreamJob


class StoreUpserts(StreamJob):
    """Applies card batches that arrive complete but possibly out of order. Logs rejected batches in ``refused``."""

    def __init__(self, spark: SparkSession, folder: AnyPath, store_path: AnyPath):
        super().__init__(spark, folder)
        self.store_path = store_path
        self.refused = VersionedTable(
            spark, self.folder / "refused", REJECTED_BATCHES, current_date()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.refused.append(apply_batches(batch_df, self.store_path), batch_id)


class QuestionLog(StreamJob):
    """Searches the current store snapshot for each incoming question and records the retrieved sources in ``log``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        store_path: AnyPath,
        settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.store = CardStore(spark, store_path)
        self.settings = settings
        self.log = VersionedTable(
            spark, self.folder / "log", QUESTION_LOG, current_date()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        questions = materialize(batch_df.filter(is_searchable()))
        self.log.append(
            with_sources(
                questions, question_hits(questions, self.store.read(), self.settings)
            ),
            batch_id,
        )
