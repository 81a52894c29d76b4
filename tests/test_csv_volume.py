"""Tests for the cost and correctness of detecting quoted line breaks in CSV exports."""

from gaugebook.sources.exports import CsvExports
from tests.builders import HEADER, column
from tests.sessions import physical_plan
from tests.volume import written_tables


def test_evaluates_at_most_two_regexes_per_line(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f'{HEADER}\n1,"",s,e,r,m,1,u,"a,b",x\n')
    with written_tables() as written_dfs:
        CsvExports(spark, tmp_path)
    [plan] = map(physical_plan, written_dfs)
    assert plan.count("RLIKE") == 2 and "regexp_extract_all" not in plan


def test_detects_multiline_fields_with_escaped_quotes(spark, tmp_path):
    labels = ['"\n"', 'a"\n""\n"b', '""', '",\n,"']
    for n, label in enumerate(labels):
        escaped = label.replace('"', '""')
        (tmp_path / f"{n}.csv").write_text(
            f'{HEADER}\n{n},"",s,e,r,m,1,u,"{escaped}",x\n'
        )
    assert (
        column(CsvExports(spark, tmp_path).lines(), "labels", "sample_time") == labels
    )
