"""Cards added to an existing index are not materialized just for sorting or comparison."""

from unittest.mock import patch

from gaugebook.schemas import CARDS
from gaugebook.sources import store_index
from gaugebook.sources.replay import split_into_batches
from gaugebook.sources.store import CardStore
from tests.builders import card, column, day, table
from tests.volume import written_tables


def test_split_into_batches_does_not_materialize_embeddings(spark):
    cards_df = table(
        spark,
        CARDS,
        [card(f"c{n}", doc_date=day(n // 4) if n < 8 else None) for n in range(10)],
    )
    with written_tables() as written_dfs:
        batch_doc_ids = [
            column(batch_df, "doc_id")
            for batch_df in split_into_batches(cards_df, (1, 5, 50, 90, 100))
        ]
    assert batch_doc_ids == [
        ["c0"],
        [],
        ["c1", "c2", "c3", "c4"],
        ["c5", "c6", "c7", "c8"],
        ["c9"],
    ]
    assert not any("embedding" in df.columns for df in written_dfs)


def test_index_update_reads_new_cards_directly_from_store(spark, tmp_path):
    store = CardStore(spark, tmp_path)
    store.write(table(spark, CARDS, [card("first")]))
    store.create_index()
    with patch.object(store_index, "grow", wraps=store_index.grow) as grow_spy:
        written_df = store.write(table(spark, CARDS, [card("second", (0.0, 1.0))]))
    assert grow_spy.call_args.args[1].inputFiles() == written_df.inputFiles()
    assert column(store.index.saved_tree().entries, "doc_id") == ["first", "second"]
