"""Helpers for inspecting the data a job writes and shuffles."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from tests.sessions import physical_plan


@contextmanager
def written_tables():
    """Yield a list that captures each DataFrame written as Parquet within the context."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **options):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def plan_node_input_columns(node_name: str, df: DataFrame) -> list[set[str]]:
    """Return the input columns of each physical plan node with the given name, such as ``Exchange``."""
    inputs = re.findall(rf"\) {node_name}\b.*\nInput \[\d+\]: (.*)", physical_plan(df))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]
