"""Helpers for temporarily overriding the shared SparkSession's config and inspecting query plans."""

import io
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame

from gaugebook.cluster.sizing import (
    BLOCK_ROWS,
    MAX_GROUP_ROWS,
    MAX_PROBE_BYTES,
    MAX_UNPRUNED_PROBES,
)


def large_table_config(group_rows: int, block_rows: int = 16) -> dict[str, str]:
    """Return config overrides that force small tables through the large-table code paths."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MAX_GROUP_ROWS.setting: str(group_rows),
        MAX_PROBE_BYTES.setting: "0",
        BLOCK_ROWS.setting: str(block_rows),
        MAX_UNPRUNED_PROBES.setting: str(2 * block_rows),
    }


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()
