"""The card store: the text, vector and metadata of every card, keyed by ``doc_id``."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize, scratch_scope
from gaugebook.cluster.skew import filter_by_values
from gaugebook.operators.cards import extract_day_from_id
from gaugebook.schemas import CARD_STORE, create_empty_df, with_missing_columns
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings
from gaugebook.sources.buckets import BucketedTable
from gaugebook.sources.store_index import StoreChange, StoreIndex
from gaugebook.sources.versioned import Finisher, Observer


class CardStore:
    """A persistent collection of cards. A store that does not exist yet reads as empty.

    Cards are partitioned by the date in their id, and large partitions are bucketed by id hash, so reading, replacing
    or deleting a card touches one bucket. Once the store has an index, every write and delete from any job keeps it
    in sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    ):
        self.path = str(path)
        self.table = BucketedTable(
            spark,
            path,
            CARD_STORE,
            extract_day_from_id(),
            "doc_id",
            sought_by=["doc_id"],
        )
        self._settings = settings
        self._index_folder = self.table.root / "_index"

    @property
    def index(self) -> StoreIndex | None:
        return (
            StoreIndex(self.table, self._index_folder, self._settings)
            if self._index_folder.exists()
            else None
        )

    def create_index(self) -> None:
        """Create an index for approximate search. The store may be empty, as the index is updated incrementally."""
        self.table.require_writable()
        self._index_folder.make_folder()
        self.index.catch_up()

    def read(self) -> DataFrame:
        return self.table.read()

    def get(self, ids: DataFrame) -> DataFrame:
        """Look up cards by ``doc_id``, reading only the matching buckets."""
        return filter_by_values(self.table.read_beside(ids), ids.select("doc_id"))

    def write(
        self,
        cards: DataFrame,
        observe: Observer | None = None,
        finish: Finisher | None = None,
    ) -> DataFrame:
        """Upsert cards, replacing entire rows, and return them as written. Missing columns are set to null.

        The ids must be unique; ``jobs.store_updates`` validates this for external input.
        """
        base_version = self.table.version()
        written = self.table.upsert(
            with_missing_columns(cards, CARD_STORE),
            ["doc_id"],
            observe=observe,
            finish=finish,
        )
        if index := self.index:
            index.catch_up(StoreChange(base_version, written, written.select("doc_id")))
        return written

    @scratch_scope()
    def delete(self, ids: DataFrame, and_write: DataFrame | None = None) -> list[str]:
        """Delete cards by ``doc_id``. The ids may come from a query on the store itself.

        Null and unknown ids are ignored. The cards are purged from files written by this run. Folders from earlier
        runs are never removed; those that still contain a deleted card are returned, and the store no longer needs them.

        Args:
            and_write: Other cards to upsert in the same operation, so that no bucket is rewritten twice.
        """
        ids = materialize(ids.select("doc_id").dropna().distinct())
        base_version = self.table.version()
        if and_write is None:
            written = create_empty_df(ids.sparkSession, CARD_STORE)
            stale_folders = self.table.delete(ids)
        else:
            written = self.table.upsert(
                with_missing_columns(and_write, CARD_STORE), ["doc_id"], dropped=ids
            )
            stale_folders = self.table.erase(ids)
        if index := self.index:
            index.catch_up(
                StoreChange(base_version, written, ids.union(written.select("doc_id")))
            )
            stale_folders += index.erase(ids)
        return stale_folders
