from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gaugebook.cluster.scratch import materialize, create_scratch_folder, scratch_scope
from gaugebook.jobs.ingest import quarantine_lines
from gaugebook.jobs.store_updates import apply_batches
from gaugebook.schemas import (
    CARD_DELETIONS,
    CARD_STORE,
    CARD_UPDATES,
    CARDS,
    METRIC_SAMPLES,
    WINDOW_HISTORY,
)
from gaugebook.sources import versioned
from gaugebook.sources.history import WindowHistory
from gaugebook.sources.store import CardStore
from gaugebook.sources.versioned import VersionedTable
from tests.builders import card, column, day, line, records, saved_window, table
from tests.stops import Stopped, stop_before_publishing

MONDAY = "a|m|e|r|2026-03-09|summary"
TUESDAY = "a|m|e|r|2026-03-10T05:00:00+00:00|anomaly"
OTHER_MONDAY_ID = "b|m|e|r|2026-03-09|summary"


@pytest.fixture
def store(spark, tmp_path):
    store = CardStore(spark, tmp_path / "store")
    cards = [
        card(doc_id, service="old", doc_date=day(1))
        for doc_id in (MONDAY, OTHER_MONDAY_ID, TUESDAY, "odd id", "")
    ]
    store.write(table(spark, CARDS, cards))
    return store


def services(store):
    return {row["doc_id"]: row["service"] for row in records(store.read())}


def test_missing_store_and_history_are_empty(spark, tmp_path):
    assert CardStore(spark, tmp_path / "none").read().schema == CARD_STORE
    assert CardStore(spark, tmp_path / "none").read().isEmpty()
    assert WindowHistory(spark, tmp_path / "none").dates() == []


def test_upsert_replaces_whole_cards_and_rewrites_only_their_date_partition(
    spark, store
):
    files_before = set(store.read().inputFiles())
    store.write(table(spark, CARDS, [card(MONDAY, doc_date=day(30))]))
    assert services(store) == {
        MONDAY: None,
        OTHER_MONDAY_ID: "old",
        TUESDAY: "old",
        "odd id": "old",
        "": "old",
    }
    [replaced_file] = files_before - set(store.read().inputFiles())
    assert [Path(folder).parts[-2:] for folder in store.table.superseded_folders()] == [
        Path(replaced_file).parts[-3:-1]
    ]
    assert "2026-03-09" in replaced_file


def test_delete_matches_exact_ids_and_can_empty_a_partition(spark, store):
    deletions = [
        {"doc_id": doc_id}
        for doc_id in (TUESDAY, TUESDAY, "", None, "unknown", MONDAY.upper(), " odd id")
    ]
    store.delete(table(spark, CARD_DELETIONS, deletions))
    files = store.read().inputFiles()
    store.delete(table(spark, CARD_DELETIONS, deletions))
    assert set(services(store)) == {MONDAY, OTHER_MONDAY_ID, "odd id"}
    assert set(store.read().inputFiles()) == set(files)


def test_insert_only_upsert_rewrites_no_files_until_compaction(spark, store):
    files_before = set(store.read().inputFiles())
    store.write(table(spark, CARDS, [card("c|m|e|r|2026-03-09|summary")]))
    assert (
        files_before < set(store.read().inputFiles())
        and store.table.superseded_folders() == []
    )
    with patch.object(versioned, "_MAX_FOLDERS", 2):
        store.write(table(spark, CARDS, [card("d|m|e|r|2026-03-09|summary")]))
    assert len(store.table.superseded_folders()) == 2 and store.read().count() == 7


def ids_on_disk(store) -> set[str]:
    files = (
        file
        for file in Path(store.path).rglob("*.parquet")
        if "cells" not in file.parts
    )
    return {
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    }


def test_delete_purges_all_copies_written_by_current_run(spark, store):
    store.create_index()
    store.write(table(spark, CARDS, [card(MONDAY, service="new")]))
    assert store.delete(table(spark, CARD_DELETIONS, [{"doc_id": MONDAY}])) == []
    assert (
        ids_on_disk(store)
        == set(services(store))
        == {OTHER_MONDAY_ID, TUESDAY, "odd id", ""}
    )


def test_delete_retains_and_reports_folders_from_previous_runs(spark, store):
    with patch.dict(versioned._current_run_folders, clear=True):
        [retained_folder] = store.delete(
            table(spark, CARD_DELETIONS, [{"doc_id": MONDAY}])
        )
    assert MONDAY in column(
        spark.read.parquet(retained_folder), "doc_id"
    ) and MONDAY not in services(store)


def test_interrupted_upsert_is_atomic_and_completes_on_retry(spark, store):
    update_df = table(spark, CARDS, [card(MONDAY, service="new")])
    before = services(store)
    snapshot_df = store.read()
    with stop_before_publishing("store"), pytest.raises(Stopped):
        store.write(update_df)
    assert services(store) == before
    store.write(update_df)
    assert services(store) == before | {MONDAY: "new"}
    assert set(column(snapshot_df, "service")) == {"old"}


def test_batches_with_duplicate_ids_are_rejected_and_highest_batch_id_wins(
    spark, store
):
    def make_updates(*entries):
        return table(
            spark,
            CARD_UPDATES,
            [card(doc_id, batch_id=n, service=f"batch {n}") for n, doc_id in entries],
        )

    before = services(store)
    rejected_df = apply_batches(
        make_updates((2, MONDAY), (3, MONDAY), (4, MONDAY), (4, "x"), (4, "x")),
        store.path,
    )
    assert records(rejected_df) == [{"batch_id": 4, "n_rows": 3, "n_repeated_ids": 1}]
    apply_batches(make_updates((1, MONDAY), (1, "y")), store.path)
    assert services(store) == before | {MONDAY: "batch 3", "y": "batch 1"}


def test_history_overwrites_date_partitions_except_for_late_samples(spark, tmp_path):
    history = WindowHistory(spark, tmp_path)
    existing_windows = [
        saved_window(-1, 1.0),
        saved_window(-1, 1.0),
        saved_window(0, 2.0, service="trial"),
    ]
    history.replace_dates(table(spark, WINDOW_HISTORY, existing_windows))
    for _ in range(2):
        history.save_batch(
            table(spark, WINDOW_HISTORY, [saved_window(n, 9.0) for n in (-1, 0, 1)]),
            day(0),
        )
    assert column(history.read(), "avg_value", "win_date") == [1, 1, 9, 9]
    assert history.dates() == [day(-1), day(0), day(1)]
    assert len(history.read([day(0)]).inputFiles()) == 1


def test_unversioned_parquet_is_read_only(spark, tmp_path):
    windows_df = table(
        spark, WINDOW_HISTORY, [saved_window(-2, 1.0), saved_window(-1, 2.0)]
    )
    windows_df.write.partitionBy("win_date").parquet(str(tmp_path / "plain"))
    history = WindowHistory(spark, tmp_path / "plain")
    assert history.dates() == [day(-2), day(-1)]
    assert column(history.read([day(-1)]), "avg_value") == [2]
    assert history.read([]).isEmpty()
    with pytest.raises(PermissionError):
        history.replace_dates(windows_df)


def test_append_is_idempotent_and_returns_same_rows_on_retry(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, tmp_path, spark.range(0).schema, col("id") % 2
    )
    assert versioned_table.append(spark.range(0, 2), batch_id=0).earlier is None
    for _ in range(2):
        appended = versioned_table.append(spark.range(2, 3), batch_id=1)
        assert (column(appended.rows, "id"), column(appended.earlier, "id")) == (
            [2],
            [0],
        )
    assert versioned_table.append(spark.range(0), batch_id=2).rows.isEmpty()
    assert column(versioned_table.read(), "id") == [0, 1, 2]


def test_revalidating_an_export_overwrites_its_quarantined_rows(spark, tmp_path):
    invalid_df = table(
        spark, METRIC_SAMPLES, [line(unit=None), line(unit=None, export_date=day(1))]
    )
    assert quarantine_lines(invalid_df, tmp_path).count() == 2
    assert column(
        quarantine_lines(table(spark, METRIC_SAMPLES, [line()]), tmp_path),
        "export_date",
    ) == [day(1)]


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        assert scoped_folder.exists()
    assert not scoped_folder.exists()
    assert unscoped_df.count() == 3


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    ), scratch_scope():
        assert Path(str(create_scratch_folder(spark))).parent.name == tmp_path.name
    assert tmp_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)
