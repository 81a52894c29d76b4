"""Run DuckDB SQL against a data directory and compare tables, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugebook.sources.tables import TABLES, table_path


def run_duckdb_sql(query: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance for summation rounding error. Null and NaN are treated as distinct.
    """
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_equality_mask(actual[name], expected[name]))
        examples = [
            table.take(mismatches[:2]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows: {examples[0]} instead of {examples[1]}"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    non_list_cols = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_list(column.type)
    }
    float_cols = {
        name: column.cast("float32", safe=False)
        for name, column in non_list_cols.items()
        if column.type == "double"
    }
    sort_keys = {
        name: column for name, column in non_list_cols.items() if name not in float_cols
    } | float_cols
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(actual.type):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        if pa.types.is_floating(actual.type.value_type):
            return np.array(
                [np.allclose(left, right, rtol=1e-6) for left, right in pairs],
                dtype=bool,
            )
        return np.array([left == right for left, right in pairs], dtype=bool)
    assert actual.type == expected.type, f"{actual.type} instead of {expected.type}"
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
