from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from gaugebook.streaming import drop_folder
from gaugebook.streaming.drop_folder import DropFolderIngest
from tests.builders import HEADER, column, csv_text, records, sample
from tests.stops import Stopped, stop_before_publishing


def test_logs_each_file_once_and_prefers_greatest_file_name_regardless_of_arrival_order(
    spark, tmp_path
):
    inbox = tmp_path / "in box"
    inbox.mkdir()
    job = DropFolderIngest(spark, tmp_path / "job", inbox, tmp_path / "store")
    (inbox / "b.csv").write_text(
        csv_text([sample(0, 2), sample(0, 2)]) + "a made-up broken line\n"
    )
    (inbox / "empty 100%.csv").write_text("")
    (inbox / "wrong.csv").write_text("timestamp,value\n2026-03-08,1\n")
    with stop_before_publishing("log"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(job.arrivals())
    (inbox / "a.csv").write_text(
        csv_text([sample(0, 1), sample(24, 1)]).rstrip() + ",surplus" * 21_000
    )
    (inbox / "header.csv").write_text(HEADER)
    job.catch_up(job.arrivals())
    (inbox / "z.csv").write_text("")
    job.catch_up(job.arrivals())

    assert [
        tuple(row.values()) for row in records(job.report().drop("path"), "file_name")
    ] == [
        ("a.csv", "ok", 2, 2, 0, 2, 2, 1),
        ("b.csv", "ok", 3, 2, 0, 1, 1, 1),
        ("empty 100%.csv", "empty", 0, 0, 0, 0, 0, 0),
        ("header.csv", "no_records", 0, 0, 0, 0, 0, 0),
        ("wrong.csv", "missing_columns", 1, 0, 0, 0, 0, 0),
        ("z.csv", "empty", 0, 0, 0, 0, 0, 0),
    ]
    assert column(job.store.read(), "mean_value", "doc_date") == [2, 1]


def test_lists_empty_files_once_when_backlog_starts_with_replayed_batch(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = DropFolderIngest(spark, tmp_path / "job", inbox, tmp_path / "store")
    original_append = job.log.append

    def append_then_fail(*args):
        original_append(*args)
        raise Stopped

    (inbox / "a.csv").write_text("")
    with patch.object(job.log, "append", append_then_fail), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(job.arrivals())
    for name in "bcd":
        (inbox / f"{name}.csv").write_text("")
    with patch.object(
        drop_folder, "empty_exports", wraps=drop_folder.empty_exports
    ) as empty_exports_spy:
        job.catch_up(job.arrivals(max_files=1))
    assert (empty_exports_spy.call_count, job.log.last_batch()) == (1, 3)
    assert column(job.log.read(), "file_name") == ["a.csv", "b.csv", "c.csv", "d.csv"]
