"""Tests for replaying archived tables as their original source files."""

from unittest.mock import patch

from gaugebook.schemas import METRIC_SAMPLES
from gaugebook.sources import replay
from gaugebook.sources.exports import CsvExports
from tests.builders import column, line, table
from tests.comparison import assert_same_rows


def test_replayed_exports_are_compact_and_respect_lines_per_file_limit(spark):
    rows = [
        line(metric_value=str(n), labels="pod=1", source_csv="export.csv")
        for n in range(3000)
    ]
    lines_df = table(spark, METRIC_SAMPLES, rows).coalesce(1)
    with patch.object(replay, "_LINES_PER_FILE", 1000):
        export_dir = replay.write_exports(lines_df)
    exports = CsvExports(spark, export_dir)
    assert (
        export_dir.size() < 10 * 3000
        and column(exports.header_check(), "n_records") == [1000] * 3
    )
    assert_same_rows(exports.lines().drop("file_name"), lines_df)
