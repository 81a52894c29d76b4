from unittest.mock import Mock, patch

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count

from gaugebook.cluster.scratch import materialize_with_metrics
from gaugebook.jobs.history_import import import_windows
from gaugebook.jobs.ingest import IngestReport, ingest_export, ingest_folder, key_report
from gaugebook.plans import cards, cards_sql, exports
from gaugebook.schemas import SLO_RULES, WINDOW_HISTORY
from gaugebook.sources.history import WindowHistory
from gaugebook.sources.store import CardStore
from tests.builders import (
    DAY,
    HEADER,
    at,
    column,
    csv_text,
    day,
    every,
    records,
    rule,
    sample,
    saved_window,
    table,
)
from tests.comparison import assert_same_rows, run_duckdb_sql

NOON_SPIKE = [
    sample(hour, value)
    for hour, value in {0: 10, 1: 11, 6: 9, 12: 80, 13: 10, 18: 12, 23: 10}.items()
]


def test_single_spike_produces_one_anomaly_and_one_summary(spark, tmp_path):
    (tmp_path / "day.csv").write_text(csv_text(NOON_SPIKE))
    slo_rules_df = table(spark, SLO_RULES, [rule(50)])
    snapshots = []
    for _ in range(2):
        report = ingest_export(
            spark, tmp_path / "day.csv", tmp_path / "store", rules=slo_rules_df
        )
        assert report == IngestReport(n_anomalies=1, n_summaries=1, n_events=1)
        snapshots.append(
            records(CardStore(spark, tmp_path / "store").read(), "doc_type")
        )
    assert snapshots[0] == snapshots[1]
    anomaly, summary = snapshots[0]
    assert (anomaly["win_start"], anomaly["slo_breached"], anomaly["written_by"]) == (
        at(12),
        True,
        "day.csv",
    )
    assert len(summary["embedding"]) == 384 and np.linalg.norm(
        summary["embedding"]
    ) == pytest.approx(1)


def test_observed_counts_exclude_failed_task_attempts(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    df, metrics = materialize_with_metrics(
        spark.range(50_000).mapInArrow(fail_first_attempt, "id long"), n=count("*")
    )
    assert metrics == {"n": df.count()} == {"n": 50_000}


def test_ingest_report_triggers_no_extra_spark_jobs(spark, tmp_path):
    (tmp_path / "day.csv").write_text(csv_text(NOON_SPIKE))
    sc = spark.sparkContext
    failing_action = Mock(side_effect=AssertionError("an action was run for a count"))
    sc.setJobGroup(tmp_path.name, "one ingest")
    with patch.multiple(
        type(spark.range(0)), count=failing_action, isEmpty=failing_action
    ):
        assert ingest_export(
            spark, tmp_path / "day.csv", tmp_path / "store"
        ) == IngestReport(1, 1, 1)
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) <= 26


def test_folder_without_samples_reports_zero_counts(spark, tmp_path):
    (tmp_path / "header.csv").write_text(HEADER)
    assert ingest_folder(spark, tmp_path, tmp_path / "store")[0] == IngestReport()
    (tmp_path / "none").mkdir()
    assert (
        ingest_folder(spark, tmp_path / "none", tmp_path / "store")[0] == IngestReport()
    )


def test_ingest_uses_history_as_baseline_and_saves_new_windows(spark, tmp_path):
    history = WindowHistory(spark, tmp_path / "history")
    history_rows = [saved_window(-1, 9.0), saved_window(-1, 11.0), saved_window(0, 1e6)]
    history.replace_dates(table(spark, WINDOW_HISTORY, history_rows))
    export_path = tmp_path / f"metrics_{DAY}.csv"
    export_path.write_text(
        csv_text(
            [
                sample(-1, 10),
                *every(1, [10, 50]),
                *every(1, [1, 999], service="no history"),
            ]
        )
    )
    ingest_export(
        spark, export_path, tmp_path / "store", history.path, save_windows=True
    )
    [anomaly] = records(
        CardStore(spark, tmp_path / "store").read().where("doc_type = 'anomaly'")
    )
    assert (anomaly["service"], anomaly["zscore"]) == (
        "shop",
        pytest.approx(40 / 2**0.5),
    )
    assert column(history.read([day(-1)]), "avg_value") == [9, 11]
    assert column(history.read([DAY]), "avg_value") == [1, 10, 50, 999]


def test_export_without_valid_samples_writes_nothing(spark, tmp_path):
    (tmp_path / "day.csv").write_text(f"{HEADER}\nnot,a,sample\n")
    assert (
        ingest_export(spark, tmp_path / "day.csv", tmp_path / "store") == IngestReport()
    )
    assert not (tmp_path / "store").exists()


def test_folder_ingest_matches_sequential_file_ingest(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    files = {
        "b10.csv": csv_text([*NOON_SPIKE, sample(30, 10, service="other")]),
        "b2.csv": csv_text(every(1, [1, 1, 1, 9, 9, 9])),
        "c empty.csv": "",
        "d wrong.csv": "timestamp,value\n2026-03-08,1\n",
    }
    for name, text in files.items():
        (export_dir / name).write_text(text)
        ingest_export(spark, export_dir / name, tmp_path / "one by one")
    report, skipped_files_df = ingest_folder(spark, export_dir, tmp_path / "together")
    assert_same_rows(
        CardStore(spark, tmp_path / "together").read(),
        CardStore(spark, tmp_path / "one by one").read(),
    )
    assert report == IngestReport(n_anomalies=2, n_summaries=2, n_events=2)
    assert column(skipped_files_df, "status", "file_name") == [
        "empty",
        "missing_columns",
    ]


def test_folder_ingest_of_stored_files_matches_per_file_reference_sql(spark, data_dir):
    file_samples = exports.csv_export_scan(spark, data_dir).toArrow()
    expected = run_duckdb_sql(
        cards_sql.FILE_INGEST_CARDS, data_dir, file_samples=file_samples
    )
    assert_same_rows(cards.csv_folder_ingest(spark, data_dir), expected)


def test_saving_windows_of_undated_export_requires_batch_date(spark, tmp_path):
    (tmp_path / "undated.txt").write_text(csv_text(NOON_SPIKE))
    paths = tmp_path / "undated.txt", tmp_path / "store", tmp_path / "history"
    with pytest.raises(ValueError, match="batch_date"):
        ingest_export(spark, *paths, save_windows=True)
    ingest_export(spark, *paths, save_windows=True, batch_date=DAY)
    assert WindowHistory(spark, tmp_path / "history").read().count() == 24


def test_undated_export_uses_history_despite_late_or_misdated_samples(spark, tmp_path):
    history = WindowHistory(spark, tmp_path / "history")
    history.replace_dates(
        table(spark, WINDOW_HISTORY, [saved_window(-1, 9.0), saved_window(-1, 11.0)])
    )
    out_of_range_samples = [
        sample(-0.02, 10),
        sample(-24 * 20_000, 1, service="wrong clock"),
    ]
    (tmp_path / "metrics.csv").write_text(
        csv_text(
            [*every(1, [10, 500]), sample(1, 500, labels="b"), *out_of_range_samples]
        )
    )
    report = ingest_export(
        spark, tmp_path / "metrics.csv", tmp_path / "store", history.path
    )
    assert report == IngestReport(n_anomalies=1, n_summaries=3, n_events=2)


def save_with_pandas(output_dir, averages_by_day: dict[int, float]):
    output_dir.mkdir()
    for offset, average in averages_by_day.items():
        window_pdf = pd.DataFrame([saved_window(offset, average)]).rename(
            columns={"avg_value": "avg", "win_date": "date"}
        )
        nanosecond_pdf = window_pdf.astype(
            {name: "datetime64[ns, UTC]" for name in ("win_start", "win_end")}
        )
        nanosecond_pdf.to_parquet(output_dir / f"{day(offset)}.parquet")


def test_windows_saved_with_pandas_can_be_imported(spark, tmp_path):
    save_with_pandas(tmp_path / "old", {-2: 5.0, -1: 5.0})
    with pytest.raises(ValueError, match="import-history"):
        WindowHistory(spark, tmp_path / "old").dates()
    imported_df = import_windows(spark, tmp_path / "old", tmp_path / "history").read()
    assert_same_rows(
        imported_df,
        table(spark, WINDOW_HISTORY, [saved_window(-2, 5.0), saved_window(-1, 5.0)]),
    )


def test_last_28_daily_window_files_are_read_in_place_as_history(spark, tmp_path):
    save_with_pandas(
        tmp_path / "old",
        {-27: 1e6, **{offset: 9.0 + 2 * (offset % 2) for offset in range(-26, 2)}},
    )
    (tmp_path / "old" / "notes.txt").write_text("not windows")
    export_path = tmp_path / f"{DAY}.csv"
    export_path.write_text(
        csv_text([*every(1, [10, 500]), sample(0, 500, service="unknown")])
    )
    ingest_export(
        spark,
        export_path,
        tmp_path / "store",
        tmp_path / "old",
        key_report_path=tmp_path / "keys",
    )
    actual = [
        tuple(row.values())[4:]
        for row in records(key_report(spark, tmp_path / "keys").read(), "service")
    ]
    assert actual == [(28, 10, 1, 1, 1, 1), (0, None, 0, 0, 0, 1)]
    assert len(list((tmp_path / "old").iterdir())) == 30
