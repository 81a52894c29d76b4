"""A persistent vector index that stores the cells and each card's vector, cell and filter columns."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.vectors import squared_distance
from gaugebook.operators.cards import extract_day_from_id
from gaugebook.schemas import (
    INDEX_CELLS,
    INDEX_ENTRIES,
    USER_QUESTIONS,
    with_missing_columns,
)
from gaugebook.search.approximate import approximate_nearest
from gaugebook.search.cells import fit_cells, with_cell_ids
from gaugebook.search.matrices import as_matrix, as_vectors
from gaugebook.search.neighbours import nearest
from gaugebook.search.retrieval import question_hits
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings
from gaugebook.sources.versioned import VersionedTable


class VectorIndex:
    """A flat index of fixed k-means cells, maintained through ``write`` and ``delete``.

    The cells are fitted on the first write and later cards are assigned to the nearest cell, so it suits a
    mostly static collection. Use ``StoreIndex`` for a growing store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    ):
        self.spark = spark
        self.path = str(path)
        self.settings = settings
        self.cells = VersionedTable(spark, f"{path}/cells", INDEX_CELLS, lit("all"))
        self.entries = VersionedTable(
            spark,
            f"{path}/entries",
            INDEX_ENTRIES,
            extract_day_from_id(),
            cluster_by="cell_id",
        )

    def write(self, cards: DataFrame) -> None:
        """Upsert cards by ``doc_id``. The ids must be unique."""
        if (pivots := self.pivots_for(cards)) is not None:
            self.entries.upsert(with_cell_ids(cards, pivots), ["doc_id"])

    def delete(self, ids: DataFrame) -> list[str]:
        """Delete entries by ``doc_id`` and return the older folders that still contain any of them."""
        return self.entries.delete(ids.select("doc_id"))

    def search(self, questions: DataFrame, id_column: str = "question_id") -> DataFrame:
        """Return each question's approximate ``top_k`` nearest cards among those matching its filters, if any."""
        queries = with_missing_columns(questions, USER_QUESTIONS)
        pivots = self.saved_pivots()
        knn_join = (
            nearest
            if pivots is None
            else partial(approximate_nearest, pivots=pivots, settings=self.settings)
        )
        return question_hits(
            queries, self.entries.read(), self.settings, id_column, knn_join
        )

    def members(self) -> DataFrame:
        """Return each card's cell and its squared distance to that cell's centroid at fit time."""
        distance = squared_distance(col("embedding"), col("centre")).alias("distance")
        return salted_join(self.entries.read(), self.cells.read(), ["cell_id"]).select(
            "doc_id", "cell_id", distance
        )

    def saved_pivots(self) -> np.ndarray | None:
        if not self.cells.partitions():
            return None
        pivots = (
            self.cells.read()
            .select("cell_id", "pivot")
            .toArrow()
            .sort_by("cell_id")["pivot"]
        )
        return as_matrix(pivots).astype(np.float32)

    def pivots_for(self, cards: DataFrame) -> np.ndarray | None:
        """Return the saved pivots, or fit and save new ones. Return None if there are neither pivots nor cards."""
        if (pivots := self.saved_pivots()) is not None:
            return pivots
        cells = fit_cells(cards, self.settings.max_cells)
        if cells is None:
            return None
        columns = [
            np.arange(len(cells.pivots), dtype=np.int32),
            as_vectors(cells.pivots),
            as_vectors(cells.centres),
        ]
        self.cells.replace(
            self.spark.createDataFrame(pa.table(columns, names=INDEX_CELLS.names))
        )
        return cells.pivots
