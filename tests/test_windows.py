import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gaugebook.operators.windows import fill_gaps, compute_window_averages, window_stats
from gaugebook.settings import QUARTER_HOURLY_SETTINGS, MetricSettings
from tests.builders import at, column, day, every, records, sample, samples


def test_computes_window_statistics(spark):
    rows = [
        *every(0.25, [1, 2, 4, 10], source_csv="b.csv"),
        sample(1, 5, source_csv=""),
    ]
    rows[1]["source_csv"], rows[2]["source_csv"] = "", "a.csv"
    full, single = records(window_stats(samples(spark, rows)), "win_start")
    stats = [
        full[name]
        for name in (
            "n_samples",
            "min_value",
            "avg_value",
            "max_value",
            "p50",
            "p95",
            "volatility",
        )
    ]
    assert stats == pytest.approx([4, 1, 4.25, 10, 3, 9.1, 4.031129])
    assert (full["win_start"], full["win_end"], full["source_csv"]) == (
        at(0),
        at(1),
        "a.csv",
    )
    assert (single["p95"], single["volatility"], single["source_csv"]) == (5, None, "")


def test_constant_and_zero_sum_values_have_no_floating_point_error(spark):
    rows = [
        *[sample(0, 123456789.1)] * 7,
        *(sample(1, value) for value in (0.1, 0.2, -0.3)),
    ]
    constant, zero_sum = records(
        window_stats(samples(spark, rows).repartition(3)), "win_start"
    )
    assert (constant["avg_value"], constant["volatility"], zero_sum["avg_value"]) == (
        123456789.1,
        0,
        0,
    )


def test_fill_gaps_adds_empty_windows_with_flat_trend_across_gap(spark):
    grid = records(
        fill_gaps(window_stats(samples(spark, every(1, [1, 2, None, 9, 3, 3])))),
        "win_start",
    )
    assert [row["trend"] for row in grid] == [
        "flat",
        "up",
        "flat",
        "flat",
        "down",
        "flat",
    ]
    assert [row["seq"] for row in grid] == [1, 2, 3, 4, 5, 6]
    assert [
        grid[2][name] for name in ("win_start", "n_samples", "p95", "source_csv")
    ] == [at(2), 0, None, ""]


def test_multi_year_gap_is_filled_completely(spark):
    grid_df = fill_gaps(
        compute_window_averages(samples(spark, [sample(-20_000, 1), sample(0, 2)]))
    )
    assert column(grid_df, "win_start") == [at(hour) for hour in range(-20_000, 1)]


def test_gaps_between_batches_are_not_filled(spark):
    batch_keys = ["export_date"]
    grid_df = fill_gaps(
        compute_window_averages(
            samples(spark, [sample(0, 1), sample(48, 2)]), batch=batch_keys
        ),
        batch=batch_keys,
    )
    assert column(grid_df, "win_date") == [day(0), day(2)]


def test_window_size_is_configurable(spark):
    windows_df = window_stats(
        samples(spark, [sample(0.2499, 1), sample(0.25, 2)]), QUARTER_HOURLY_SETTINGS
    )
    assert column(windows_df, "win_end") == [at(0.25), at(0.5)]
    with pytest.raises(ValueError, match="divide a day"):
        MetricSettings(window_minutes=7)


def test_gap_from_outlier_timestamp_is_filled_across_multiple_partitions(spark):
    rows = [sample(-1_106_088, 1), sample(0, 2)]
    assert rows[0]["sample_ts"].year == 1900
    grid_df = fill_gaps(compute_window_averages(samples(spark, rows)))
    partition_stats = records(
        grid_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.sum("seq").alias("seqs")
        )
    )
    assert (
        sum(row["n"] for row in partition_stats) == 1_106_089
        and max(row["n"] for row in partition_stats) < 400_000
    )
    assert sum(row["seqs"] for row in partition_stats) == sum(range(1_106_090))
