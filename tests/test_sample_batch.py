"""Tests for computing windows and daily rollups from a single shuffle of the samples."""

import re

import numpy as np
import pytest

from gaugebook.jobs.ingest import ingest_export, window_grid
from gaugebook.operators.rollups import compute_daily_rollups
from gaugebook.operators.sample_batch import SampleBatch
from gaugebook.settings import QUARTER_HOURLY_SETTINGS
from tests.builders import csv_text, day, every, sample, samples
from tests.comparison import assert_same_rows
from tests.sessions import large_table_config, configured, physical_plan
from tests.volume import plan_node_input_columns, written_tables


def test_ingest_shuffles_samples_once(spark, tmp_path):
    rows = [row for n in range(10) for row in every(5, range(10), service=f"s{n}")]
    (tmp_path / "export.csv").write_text(csv_text(rows))
    with configured(spark, large_table_config(group_rows=20)):
        with written_tables() as written_dfs:
            assert (
                ingest_export(
                    spark, tmp_path / "export.csv", tmp_path / "store"
                ).n_summaries
                == 20
            )
        assert (
            sum(
                any(
                    "metric_value" in columns
                    for columns in plan_node_input_columns("Exchange", df)
                )
                for df in written_dfs
            )
            == 1
        )


def test_windows_and_rollups_reuse_the_same_exchange(spark):
    two_series_df = samples(
        spark, every(5, range(15)) + every(5, range(15), service="other")
    )
    with configured(
        spark, large_table_config(group_rows=20)
    ), written_tables() as written_dfs:
        SampleBatch(two_series_df).grid_and_rollups()
    [combined_df] = (df for df in written_dfs if "mean_value" in df.columns)
    combined_df.toArrow()
    executed_plan = physical_plan(combined_df).partition("== Initial Plan ==")[0]
    assert sorted(re.findall(r"- (\w*Exchange)", executed_plan)) == [
        "Exchange",
        "ReusedExchange",
    ]


@pytest.mark.parametrize("group_rows", [50, 10_000])
def test_results_match_standalone_operators(spark, group_rows):
    rng = np.random.default_rng(0)
    batch_columns = ["export_date"]
    hours_by_service = {
        "hot": [*[0.1] * 150, *rng.uniform(0, 30, 99)],
        "busy": rng.uniform(0, 200, 150),
        "gap": [-1, 1500],
    }
    rows = [
        sample(
            hour,
            rng.integers(99),
            service=service,
            export_date=day(n % 3 // 2),
            source_csv=f"{n % 7}.csv",
        )
        for service in hours_by_service
        for n, hour in enumerate(hours_by_service[service])
    ]
    rows = samples(spark, rows)
    with configured(spark, large_table_config(group_rows)):
        grid_df, rollups_df = SampleBatch(
            rows, QUARTER_HOURLY_SETTINGS, batch_columns
        ).grid_and_rollups()
    assert_same_rows(grid_df, window_grid(rows, QUARTER_HOURLY_SETTINGS, batch_columns))
    assert_same_rows(rollups_df, compute_daily_rollups(rows, batch_columns))


def test_empty_batch_returns_no_rows(spark):
    empty_batch = SampleBatch(samples(spark, []))
    assert empty_batch.n_samples == 0 and all(
        df.isEmpty() for df in empty_batch.grid_and_rollups()
    )
