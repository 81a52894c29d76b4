"""An upsert does not shuffle the unchanged rows to compare their keys."""

from pyspark.sql.functions import col, lit, nullif

from gaugebook.cluster.skew import lacking
from gaugebook.schemas import CARDS
from gaugebook.sources.store import CardStore
from tests.builders import card, column, table
from tests.sessions import large_table_config, configured, physical_plan
from tests.volume import plan_node_input_columns, written_tables


def test_upsert_selects_unchanged_cards_with_broadcast_anti_join(spark, tmp_path):
    store = CardStore(spark, tmp_path)
    store.write(table(spark, CARDS, [card(doc_id, service="old") for doc_id in "abc"]))
    with configured(
        spark, large_table_config(group_rows=100)
    ), written_tables() as written_dfs:
        store.write(
            table(spark, CARDS, [card(doc_id, service="new") for doc_id in "bd"])
        )
        assert "BroadcastHashJoin LeftAnti" in physical_plan(written_dfs[-1])
    assert column(store.read(), "service", "doc_id") == ["old", "new", "old", "new"]


def test_anti_join_keeps_null_keys_and_unmatched_duplicates(spark):
    df = spark.range(12).select("id", nullif(col("id") % 4, lit(0)).alias("key"))
    keys_df = df.filter("id IN (0, 1, 5)").select("key")
    with configured(spark, large_table_config(group_rows=100)):
        assert column(lacking(df, keys_df), "id") == [0, 2, 3, 4, 6, 7, 8, 10, 11]


def test_upsert_rewrites_unchanged_cards_without_shuffle(spark, tmp_path):
    store = CardStore(spark, tmp_path)
    store.write(table(spark, CARDS, [card(doc_id, service="old") for doc_id in "abc"]))
    with written_tables() as written_dfs:
        store.write(table(spark, CARDS, [card("b", service="new")]))
    assert (
        "embedding" in written_dfs[-1].columns
        and plan_node_input_columns("Exchange", written_dfs[-1]) == []
    )
    assert column(store.read(), "service", "doc_id") == ["old", "new", "old"]


def test_rewrite_compacts_small_files(spark, tmp_path):
    store = CardStore(spark, tmp_path)
    for doc_id in "abcdea":
        store.write(table(spark, CARDS, [card(doc_id)]))
    assert len(store.read().inputFiles()) == 2 and column(
        store.read(), "doc_id"
    ) == list("abcde")
