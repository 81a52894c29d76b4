import math

import pandas as pd
import pytest

from gaugebook.jobs.history_export import export_history, read_export
from gaugebook.schemas import WINDOW_HISTORY
from gaugebook.sources.history import SHORT_NAMES, WindowFiles, WindowHistory
from tests.builders import at, column, day, saved_window, table
from tests.comparison import assert_same_rows
from tests.sessions import configured

WINDOWS = [
    *[saved_window(-1, 1.0)] * 3,
    saved_window(0, math.nan),
    saved_window(0, None, win_start=at(-24 * 500_000)),
]
EXPECTED_ENTRIES = [f"{day(offset)}.parquet" for offset in (-1, 0)]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    history = WindowHistory(spark, tmp_path_factory.mktemp("history"))
    history.replace_dates(table(spark, WINDOW_HISTORY, WINDOWS))
    return history


@pytest.mark.parametrize("rows_per_file", [0, 2], ids=["files", "folders"])
def test_export_is_readable_by_spark_pandas_and_ingest(
    spark, history, tmp_path, rows_per_file
):
    export_dir = tmp_path / "new" / "export"
    version = history.table.version()
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}):
        export_history(spark, history.path, export_dir)
    visible_entries = sorted(
        entry for entry in export_dir.iterdir() if not entry.name.startswith(("_", "."))
    )
    assert [(entry.name, entry.is_dir()) for entry in visible_entries] == [
        (name, rows_per_file > 0) for name in EXPECTED_ENTRIES
    ]
    exported_df = spark.read.parquet(
        f"{export_dir}/*.parquet" if rows_per_file else str(export_dir)
    )
    assert_same_rows(exported_df.withColumnsRenamed(SHORT_NAMES), history.read())
    assert pd.read_parquet(export_dir)["win_start"].min() == at(-24 * 500_000)
    assert column(read_export(spark, export_dir), "entry_name") == sorted(
        EXPECTED_ENTRIES * 2 + EXPECTED_ENTRIES[:1]
    )
    assert (
        WindowFiles(spark, export_dir).exist()
        and WindowFiles(spark, export_dir).latest(1).count() == 2
    )
    assert history.table.version() == version and list(export_dir.parent.iterdir()) == [
        export_dir
    ]


def test_partitioned_export_is_readable_as_single_table(spark, history, tmp_path):
    export_history(spark, history.path, tmp_path / "export", partitioned=True)
    exported_df = spark.read.parquet(str(tmp_path / "export")).withColumnsRenamed(
        SHORT_NAMES
    )
    assert_same_rows(exported_df.select(*WINDOW_HISTORY.names), history.read())


def test_exports_empty_history_and_rejects_existing_directory(spark, history, tmp_path):
    export_history(spark, tmp_path / "no history", tmp_path / "export")
    assert read_export(spark, tmp_path / "export").isEmpty()
    with pytest.raises(FileExistsError):
        export_history(spark, history.path, tmp_path / "export")
