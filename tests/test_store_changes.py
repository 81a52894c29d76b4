"""Tests for incremental store writes, whose cost scales with the changed data, and for the change log."""

import math
import re
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugebook.cluster.sizing import MAX_BUCKET_BYTES, MAX_GROUP_ROWS
from gaugebook.jobs.change_log import ChangeLog
from gaugebook.schemas import CARD_DELETIONS, CARD_UPDATES, CARDS
from gaugebook.sources import store_index
from gaugebook.sources.store import CardStore
from tests.builders import card, column, records, table
from tests.neighbours import make_clustered_vectors
from tests.sessions import large_table_config, configured, physical_plan
from tests.stops import Stopped, stop_before_publishing

LARGE_DAY_CARDS = [
    card(f"s{n}|m|e|r|2026-03-09|summary", vector)
    for n, vector in enumerate(make_clustered_vectors(800, seed=0, dims=64))
]
SMALL_DAY_CARDS = [card("s|m|e|r|2026-03-10|summary", LARGE_DAY_CARDS[0]["embedding"])]


def ids(spark, *doc_ids):
    return table(spark, CARD_DELETIONS, [{"doc_id": doc_id} for doc_id in doc_ids])


def list_store_files(store: CardStore) -> set[str]:
    return {
        *store.read().inputFiles(),
        *(store.index.nodes.read().inputFiles() if store.index else []),
    }


def get_bucket_names(files, prefix: str) -> set[str]:
    return {Path(file).parent.name for file in files if f"/part={prefix}" in file}


@pytest.fixture
def bucketed(spark, tmp_path):
    with configured(spark, {MAX_BUCKET_BYTES.setting: "100000"}):
        store = CardStore(spark, tmp_path / "store")
        store.write(table(spark, CARDS, LARGE_DAY_CARDS + SMALL_DAY_CARDS))
        yield store


def test_single_card_change_rewrites_at_most_one_store_and_one_index_bucket(
    spark, bucketed
):
    bucketed.create_index()
    assert (
        min(
            len(get_bucket_names(list_store_files(bucketed), prefix))
            for prefix in ("2026-03-09.", "entries.")
        )
        >= 6
    )
    assert get_bucket_names(list_store_files(bucketed), "2026-03-10") == {
        "part=2026-03-10"
    }
    tree = bucketed.index.saved_tree()
    doc_id = (
        tree.entries.join(tree.cells.filter("size >= 8"), "ball_id")
        .agg(F.min("doc_id"))
        .first()[0]
    )
    [original] = (row for row in LARGE_DAY_CARDS if row["doc_id"] == doc_id)

    def count_changed_buckets(apply_change) -> tuple[int, int]:
        files_before = list_store_files(bucketed)
        apply_change()
        return tuple(
            len(get_bucket_names(files_before ^ list_store_files(bucketed), prefix))
            for prefix in ("2026", "entries")
        )

    assert count_changed_buckets(
        lambda: bucketed.write(table(spark, CARDS, [original | {"card_text": "new"}]))
    ) == (1, 0)
    assert count_changed_buckets(
        lambda: bucketed.write(table(spark, CARDS, [original | {"service": "new"}]))
    ) == (1, 1)
    assert column(
        bucketed.index.saved_tree().entries.filter("service = 'new'"), "doc_id"
    ) == [doc_id]
    assert count_changed_buckets(
        lambda: bucketed.delete(bucketed.read().filter("service = 'new'"))
    ) == (1, 1)
    assert (
        bucketed.read().count()
        == bucketed.index.saved_tree().entries.count()
        == len(LARGE_DAY_CARDS)
    )
    ids_on_disk = duckdb.sql(
        f"SELECT doc_id FROM read_parquet('{bucketed.path}/**/*.parquet', union_by_name = true)"
    )
    assert (doc_id,) not in ids_on_disk.fetchall()


def test_index_update_looks_up_written_card_by_id_without_scanning_other_cards(
    spark, bucketed
):
    bucketed.create_index()
    updated_card = LARGE_DAY_CARDS[5] | {"card_text": "new"}
    patcher = patch.object(store_index, "materialize", wraps=store_index.materialize)
    with configured(spark, {MAX_GROUP_ROWS.setting: "100"}), patcher as materialize_spy:
        written_df = bucketed.write(table(spark, CARDS, [updated_card]))
    [comparison_df] = materialize_spy.call_args_list[0].args
    assert {
        file for file in comparison_df.inputFiles() if "/_index/" not in file
    } == set(written_df.inputFiles())
    assert re.search(r"PushedFilters.*doc_id,s5\|", physical_plan(comparison_df))


def test_next_write_applies_missed_index_update(spark, tmp_path):
    store = CardStore(spark, tmp_path / "store")
    store.write(table(spark, CARDS, LARGE_DAY_CARDS[:40]))
    store.create_index()
    with stop_before_publishing("nodes"), pytest.raises(Stopped):
        store.delete(ids(spark, LARGE_DAY_CARDS[0]["doc_id"]))
    store.delete(ids(spark, LARGE_DAY_CARDS[1]["doc_id"]))
    assert column(store.index.saved_tree().entries, "doc_id") == sorted(
        row["doc_id"] for row in LARGE_DAY_CARDS[2:40]
    )


def test_point_lookup_uses_bucket_pruning_and_bloom_filter(spark, bucketed):
    with configured(spark, large_table_config(group_rows=1)):
        result_df = bucketed.get(ids(spark, LARGE_DAY_CARDS[5]["doc_id"], None))
    [file] = result_df.inputFiles()
    assert column(result_df, "doc_id") == [LARGE_DAY_CARDS[5]["doc_id"]] and re.search(
        "PushedFilters.*s5", physical_plan(result_df)
    )
    probe_sql = (
        f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', 'doc_id', ?)"
    )
    assert [
        duckdb.execute(probe_sql, [doc_id]).fetchone()[0]
        for doc_id in (LARGE_DAY_CARDS[5]["doc_id"], "s5")
    ] == [False, True]


def test_bucket_count_grows_with_partition_and_is_inherited_by_new_dates(
    spark, bucketed
):
    n_buckets_before = len(get_bucket_names(list_store_files(bucketed), "2026-03-09"))
    upserts = [
        row | {"doc_id": prefix + row["doc_id"]}
        for row in LARGE_DAY_CARDS
        for prefix in ("", "a", "b", "c", "d")
    ]
    bucketed.write(table(spark, CARDS, upserts))
    bucketed.write(
        table(
            spark,
            CARDS,
            [
                row | {"doc_id": row["doc_id"].replace("-09", "-11")}
                for row in LARGE_DAY_CARDS
            ],
        )
    )
    n_buckets = [
        len(get_bucket_names(list_store_files(bucketed), f"2026-03-{day}"))
        for day in ("09", "10", "11")
    ]
    assert n_buckets[0] == n_buckets[2] >= 2 * n_buckets_before and n_buckets[1] == 1
    assert (
        bucketed.read().count()
        == bucketed.read().select("doc_id").distinct().count()
        == 6 * len(LARGE_DAY_CARDS) + 1
    )


INITIAL_CARDS = [
    card("same", (0.0, 1.0), zscore=math.nan),
    card("edited"),
    card("resent"),
    card("bystander"),
]
UPDATES = [
    card("same", (-0.0, 1.0), zscore=math.nan, batch_id=1),
    card("resent", batch_id=1),
    card("edited", (2.0, 0.0), batch_id=1, unit=""),
    card("edited", batch_id=2),
    card("brief", batch_id=2),
    *[card("bystander", batch_id=3, card_text="refused")] * 2,
    card("new", batch_id=4),
    card("new", batch_id=5, card_text="newer"),
]
DELETED_IDS = ["resent", "brief", "brief", "unknown", None]
EXPECTED_CHANGE_LOG = [
    ("brief", 1, 2, "inserted", [], None, "text of brief"),
    ("brief", 2, None, "deleted", [], "text of brief", None),
    (
        "edited",
        1,
        1,
        "replaced",
        ["embedding", "unit"],
        "text of edited",
        "text of edited",
    ),
    (
        "edited",
        2,
        2,
        "replaced",
        ["embedding", "unit"],
        "text of edited",
        "text of edited",
    ),
    ("new", 1, 4, "inserted", [], None, "text of new"),
    ("new", 2, 5, "replaced", ["card_text"], "text of new", "newer"),
    ("resent", 1, None, "deleted", [], "text of resent", None),
]


@pytest.fixture
def change_log(spark, tmp_path):
    CardStore(spark, tmp_path / "store").write(table(spark, CARDS, INITIAL_CARDS))
    return ChangeLog(spark, tmp_path / "log", tmp_path / "store")


def collect_change_log(changes_df) -> list[tuple]:
    return [tuple(row.values()) for row in records(changes_df, "doc_id", "revision")]


def test_changes_are_logged_exactly_once_across_failures_and_retries(spark, change_log):
    writes = table(spark, CARD_UPDATES, UPDATES), ids(spark, *DELETED_IDS)
    for failing_table, n_logged_batches in [("changes", 0), ("store", 5)]:
        with stop_before_publishing(failing_table), pytest.raises(Stopped):
            change_log.apply(*writes)
        assert change_log.batches().count() == n_logged_batches
    assert change_log.apply(*writes).changes.isEmpty()
    assert collect_change_log(change_log.read()) == EXPECTED_CHANGE_LOG and column(
        change_log.batches().filter("NOT accepted"), "batch_id"
    ) == [3]
    unchanged_texts = [
        f"text of {doc_id}" for doc_id in ("bystander", "edited", "same")
    ]
    assert column(change_log.store.read(), "card_text") == ["newer", *unchanged_texts]
    reinsert_result = change_log.apply(
        table(spark, CARD_UPDATES, [card("brief", batch_id=6)])
    )
    assert collect_change_log(reinsert_result.changes) == [
        ("brief", 3, 6, "inserted", [], None, "text of brief")
    ]


def test_noop_write_rewrites_no_files(spark, change_log):
    files_before = list_store_files(change_log.store)
    result = change_log.apply(
        table(spark, CARD_UPDATES, [*UPDATES[:2], *UPDATES[5:7]]), ids(spark, "unknown")
    )
    assert (
        list_store_files(change_log.store) == files_before
        and change_log.read().isEmpty()
    )
    assert records(result.refused) == [
        {"batch_id": 3, "n_rows": 2, "n_repeated_ids": 1}
    ]


def test_change_log_handles_skewed_key_exceeding_group_row_limit(spark, change_log):
    updates = [card("edited", batch_id=n, card_text=str(n // 2)) for n in range(60)]
    with configured(spark, large_table_config(group_rows=7)):
        changes_df = change_log.apply(table(spark, CARD_UPDATES, updates)).changes
    assert [(row[1], row[2], row[6]) for row in collect_change_log(changes_df)] == [
        (n + 1, 2 * n, str(n)) for n in range(30)
    ]
