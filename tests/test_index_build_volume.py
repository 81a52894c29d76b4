"""Tests that an index build shuffles and writes each vector only once."""

import numpy as np

from gaugebook.cluster.sizing import is_simple_scan
from gaugebook.schemas import CARDS
from gaugebook.search.tree import build_tree
from gaugebook.settings import SearchSettings
from tests.builders import card, records, table
from tests.neighbours import make_clustered_vectors
from tests.volume import written_tables


def test_entries_are_written_once_with_all_columns(spark):
    vectors = make_clustered_vectors(900, seed=0)
    vectors_with_duplicates = [*vectors, *vectors[:20], *[np.ones(24)] * 30]
    cards_df = table(
        spark,
        CARDS,
        [
            card(f"c{n}", vector, service=f"s{n}")
            for n, vector in enumerate(vectors_with_duplicates)
        ],
    )
    with written_tables() as written_dfs:
        entries_df = build_tree(cards_df, SearchSettings(fit_rows=256)).entries
    n_written = sum(
        df.dropna(subset="embedding").count()
        for df in written_dfs
        if "embedding" in df.columns
    )
    assert n_written < 1.5 * len(vectors_with_duplicates) and is_simple_scan(entries_df)
    assert records(entries_df.select(cards_df.columns), "doc_id") == records(
        cards_df, "doc_id"
    )
    assert entries_df.select("digest", "ball_id").distinct().count() == len(vectors) + 1
