"""Every named query with a SQL definition must return the same rows as that SQL does in DuckDB."""

from importlib import import_module

import pytest

from gaugebook.cli import get_named_queries
from tests.comparison import assert_same_rows, run_duckdb_sql


def queries_with_sql_definitions():
    for name, query in get_named_queries().items():
        if statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql_definitions()))
def test_query_matches_sql_definition(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_duckdb_sql(statement, data_dir))
