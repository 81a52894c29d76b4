"""Tests for the cost of large writes to the window history."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from gaugebook.cluster.files import use_small_read_splits
from gaugebook.cluster.scratch import materialize
from gaugebook.schemas import WINDOW_HISTORY
from gaugebook.sources.history import WindowHistory
from gaugebook.sources.versioned import VersionedTable
from tests.builders import day, saved_window, table
from tests.comparison import assert_same_rows
from tests.sessions import large_table_config, configured
from tests.volume import plan_node_input_columns, written_tables


def test_writes_materialized_windows_without_shuffle(spark, tmp_path):
    windows_df = materialize(
        table(
            spark,
            WINDOW_HISTORY,
            [saved_window(n % 3, n, service=f"s{n}") for n in range(30)],
        )
    )
    history = WindowHistory(spark, tmp_path)
    with configured(
        spark, large_table_config(group_rows=20)
    ), written_tables() as written_dfs:
        history.replace_dates(windows_df)
        assert [plan_node_input_columns("Exchange", df) for df in written_dfs] == [[]]
    assert history.dates() == [day(0), day(1), day(2)]
    assert_same_rows(history.read(), windows_df)


def test_large_write_uses_zstd_compression(spark, tmp_path):
    df = spark.range(600_000)
    versioned_table = VersionedTable(spark, tmp_path, df.schema, lit("all"))
    versioned_table.replace(df)
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"} and versioned_table.read().count() == 600_000


def test_use_small_read_splits_caps_and_restores_max_partition_bytes(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    for original_value, expected_bytes in [("1g", 16 * 2**20), ("1m", 2**20)]:
        with configured(spark, {config_key: original_value}):
            with use_small_read_splits(spark):
                assert spark.conf.get(config_key) == str(expected_bytes)
            assert spark.conf.get(config_key) == original_value
