import math
from collections import defaultdict

import numpy as np
import pytest

from gaugebook.operators import rollups
from gaugebook.plans import daily, exports
from gaugebook.schemas import KEY_COLUMNS
from tests.builders import day, every, records, sample, samples


def changes(spark, rows):
    return records(
        rollups.with_daily_changes(rollups.compute_daily_rollups(samples(spark, rows))),
        "sample_day",
        "labels",
    )


def test_percent_change_from_zero_is_infinite(spark):
    actual = changes(spark, every(24, [0, 0, 5, 10, 0, -1]))
    assert [row["d1_pct"] for row in actual] == [0, 0, math.inf, 1, -1, -math.inf]
    assert [row["trend"] for row in actual] == [
        "flat",
        "flat",
        "up",
        "up",
        "down",
        "down",
    ]


def test_window_offsets_count_rows_not_calendar_days(spark):
    actual = changes(spark, every(72, range(1, 9)))
    assert [row["d7_pct"] for row in actual] == [0] * 7 + [7]
    assert [row["zscore_28d"] for row in actual[:7]] == pytest.approx(
        [0] * 6 + [1.38873]
    )
    assert [row["roll_mean"] for row in actual[5:7]] == [None, 4]


def test_rolling_window_is_limited_to_28_rows(spark):
    actual = changes(spark, every(24, [5, *[123456789.1] * 29]))
    assert actual[27]["roll_std"] > 0
    assert [(row["roll_std"], row["zscore_28d"]) for row in actual[28:]] == [
        (0, 0),
        (0, 0),
    ]


def test_summary_keeps_first_series_but_computes_changes_over_all_series(spark):
    rows = [*every(24, [1, 4], labels="shard=10"), *every(24, [2, 8], labels="shard=2")]
    actual = records(
        rollups.daily_summaries(rollups.compute_daily_rollups(samples(spark, rows))),
        "sample_day",
    )
    assert [row["labels"] for row in actual] == ["shard=10", "shard=10"]
    assert [(row["mean_value"], row["d1_pct"]) for row in actual] == [(1, 0), (4, 1)]


def test_late_sample_corrections_report_on_time_and_final_stats(spark):
    rows = [
        sample(0, 1),
        sample(1, 3, export_date=day(2)),
        sample(24, 7, export_date=day(2)),
        sample(48, 1),
    ]
    actual = records(
        rollups.late_sample_corrections(samples(spark, rows)), "sample_day"
    )
    assert [
        (row["n_on_time"], row["on_time_p95"], row["final_mean"]) for row in actual
    ] == [(1, 1, 2), (0, None, 7)]


def assert_within_rank_error(estimates, all_samples):
    group_columns = (*KEY_COLUMNS, "unit", "sample_day")
    values_by_group = defaultdict(list)
    for row in all_samples:
        values_by_group[tuple(row[name] for name in group_columns)].append(
            row["metric_value"]
        )
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = np.array(values_by_group[tuple(row[name] for name in group_columns)])
        assert (row["n_samples"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in {"p50": 0.5, "p95": 0.95}.items():
            assert (values < row[name]).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.01) * len(values) - 1


def test_estimated_percentiles_of_hot_key(spark):
    hot_key_rows = [
        sample(0, value, labels=str(n % 3))
        for n, value in enumerate(np.random.default_rng(0).pareto(1, 30_000))
    ]
    rows = [*hot_key_rows, sample(0, -1, unit="s")]
    assert_within_rank_error(
        records(
            rollups.estimate_daily_percentiles(samples(spark, rows).repartition(7))
        ),
        rows,
    )


def test_estimated_percentiles_of_stored_samples(spark, data_dir):
    estimates = records(daily.approx_daily_percentiles(spark, data_dir))
    assert_within_rank_error(estimates, records(exports.clean_samples(spark, data_dir)))
