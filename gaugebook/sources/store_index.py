"""The card store's index: a persisted ``CellTree`` that is updated incrementally as the store changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize, scratch_scope
from gaugebook.cluster.sizing import computed_once
from gaugebook.cluster.skew import filter_by_values
from gaugebook.functions.vectors import digest
from gaugebook.schemas import INDEX_NODES, QUESTION_FILTERS, with_missing_columns
from gaugebook.search.retrieval import tree_hits
from gaugebook.search.tree import CellTree, TreeChange, build_tree, grow
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings
from gaugebook.sources.buckets import BucketedTable

_INDEXED = ["doc_id", "embedding", *QUESTION_FILTERS]
_COLUMNS = {
    "entries": [*_INDEXED, "digest", "ball_id", "offset"],
    "cells": ["ball_id", "embedding", "radius", "size", "region_id"],
    "regions": ["ball_id", "embedding", "radius"],
}
_KEY = ["level", "ball_id", "doc_id"]
_COMPARED = ["doc_id", "digest", "filters"]


class StoreChange(NamedTuple):
    """All changes to a store after version ``since``: the cards ``written`` and the upserted or deleted ``ids``."""

    since: int
    written: DataFrame
    ids: DataFrame


class StoreIndex:
    """An index of each card's vector and filter columns, bucketed by cell, plus the parent cells and regions.

    All three levels share one table, so they update atomically. The table also records the last indexed store version.
    On a write, the affected entries are looked up by id, and only those whose vector or filters changed are reindexed.
    If a job fails between updating the store and the index, the store's changed buckets are diffed in full instead:
    searches do this on the fly, and the next write persists the result.
    """

    def __init__(
        self,
        cards: BucketedTable,
        path: AnyPath,
        settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    ):
        self._cards = cards
        self.settings = settings
        level = col("level")
        lookup_columns = ["doc_id", "digest"]
        self.nodes = BucketedTable(
            cards.spark, f"{path}/nodes", INDEX_NODES, level, "ball_id", lookup_columns
        )

    def saved_tree(self) -> CellTree:
        """Read the most recently saved tree."""
        partitions = self.nodes.partitions()
        level_dfs = (
            self.nodes.read([name for name in partitions if name.startswith(level)])
            for level in _COLUMNS
        )
        return CellTree(
            *(df.select(columns) for df, columns in zip(level_dfs, _COLUMNS.values()))
        )

    def current_tree(self) -> CellTree:
        """Return the tree with any pending store changes applied."""
        if self._is_current():
            return self.saved_tree()
        dropped, added = map(_as_nodes, self._pending_change())
        nodes = materialize(
            self.nodes.read()
            .join(dropped.union(added), _KEY, "left_anti")
            .unionByName(added)
        )
        return CellTree(
            *(
                nodes.filter(col("level") == level).select(columns)
                for level, columns in _COLUMNS.items()
            )
        )

    @scratch_scope()
    def catch_up(self, latest_change: StoreChange | None = None) -> None:
        """Apply pending store changes to the index, building it in full the first time.

        Args:
            latest_change: The most recent write. If it is the only pending change, no other cards are read.
        """
        if not self._is_current():
            dropped, added = map(_as_nodes, self._pending_change(latest_change))
            self.nodes.upsert(
                added,
                _KEY,
                dropped=materialize(dropped.select(_KEY)),
                batch_id=self._cards.version(),
            )

    def erase(self, ids: DataFrame) -> list[str]:
        """Purge the index entries of deleted cards. See ``VersionedTable.erase``."""
        return self.nodes.erase(ids.withColumn("level", lit("entries")))

    def search(
        self, questions: DataFrame, candidate_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return each question's approximate ``top_k`` nearest cards among those matching its filters, if any.

        Args:
            candidate_ids: Search only the cards whose ``doc_id`` is in this DataFrame.
        """
        tree = self.current_tree()
        if candidate_ids is not None:
            tree = tree._replace(
                entries=tree.entries.join(
                    candidate_ids.select("doc_id"), "doc_id", "left_semi"
                )
            )
        return tree_hits(questions, tree, self.settings)

    def _is_current(self) -> bool:
        return (self.nodes.last_batch() or 0) == self._cards.version()

    def _pending_change(self, latest_change: StoreChange | None = None) -> TreeChange:
        tree = self.saved_tree()
        version = self.nodes.last_batch() or 0
        written, rewritten = self._cards.changes_since(version)
        if not self.nodes.partitions():
            return TreeChange(tree, build_tree(written.select(_INDEXED), self.settings))
        affected = tree.entries.filter(self._cards.is_in(rewritten))
        if latest_change is not None and latest_change.since == version:
            written = latest_change.written
            affected = filter_by_values(affected, latest_change.ids)
        filters = array(*QUESTION_FILTERS).alias("filters")
        before = affected.select("doc_id", "digest", filters, "ball_id")
        after = written.select(
            *_INDEXED, digest(col("embedding")).alias("digest"), filters
        )
        unchanged = materialize(
            before.select(_COMPARED).join(after, _COMPARED, "left_semi")
        )
        if not unchanged.isEmpty():
            before, after = (
                df.join(unchanged, _COMPARED, "left_anti") for df in (before, after)
            )
        return grow(
            tree,
            computed_once(after.select(_INDEXED)),
            materialize(before),
            self.settings,
        )


def _as_nodes(tree: CellTree) -> DataFrame:
    entries, cells, regions = (
        with_missing_columns(df.withColumn("level", lit(level)), INDEX_NODES).select(
            INDEX_NODES.names
        )
        for level, df in tree._asdict().items()
    )
    return entries.union(cells).union(regions).fillna({"doc_id": ""})
