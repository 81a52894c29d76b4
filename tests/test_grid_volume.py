"""Tests for the shuffle and sort cost of aggregating a large samples table into a window grid."""

import pytest

from gaugebook.jobs.ingest import window_grid
from tests.builders import at, records, sample, samples
from tests.sessions import large_table_config, configured
from tests.volume import plan_node_input_columns, written_tables

HOURS = [0, 1, 4, 9001, 9002]


@pytest.fixture(scope="module")
def grid_and_steps(spark):
    samples_df = samples(
        spark, [sample(hour, hour + value) for hour in HOURS for value in range(3)]
    )
    with configured(
        spark, large_table_config(group_rows=20)
    ), written_tables() as written_dfs:
        grid = records(window_grid(samples_df), "win_start")
        node_inputs = {
            node: [
                columns
                for df in written_dfs
                for columns in plan_node_input_columns(node, df)
            ]
            for node in ("Exchange", "Window")
        }
    return grid, node_inputs


def test_fills_long_gaps_without_extra_sort(grid_and_steps):
    grid, node_inputs = grid_and_steps
    assert [window["win_start"] for window in grid] == list(map(at, range(9003)))
    assert [window["p50"] for window in grid] == [
        hour + 1 if hour in HOURS else None for hour in range(9003)
    ]
    assert [window["left_in_day"] for window in grid] == [
        min(23 - hour % 24, 9002 - hour) for hour in range(9003)
    ]
    assert [hour for hour, window in enumerate(grid) if window["trend"] != "flat"] == [
        1,
        9002,
    ]
    assert sum("own_slot" in columns for columns in node_inputs["Window"]) == 1


def test_shuffles_samples_once_and_does_not_shuffle_windows(grid_and_steps):
    shuffles = grid_and_steps[1]["Exchange"]
    assert sum("metric_value" in columns for columns in shuffles) == 1
    assert not any("avg_value" in columns for columns in shuffles)
