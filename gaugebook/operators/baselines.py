"""Per-key baselines: the mean and standard deviation of window averages.

All series of a key are pooled and windows are weighted equally. Windows without a finite average
are skipped. Every baseline has ``n_windows``, ``baseline_mean`` and ``baseline_std``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from gaugebook.cluster.skew import salted_join
from gaugebook.functions.numbers import (
    stable_stddev,
    is_finite,
    stable_mean,
    stabilize_stddev,
    stabilize_mean,
)
from gaugebook.schemas import KEY_COLUMNS, SERIES_COLUMNS
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings


def compute_baseline_stats(
    windows: DataFrame, batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute one baseline per key over all given windows. ``has_spread`` is true if their averages differ."""
    return (
        windows.filter(is_finite(col("avg_value")))
        .groupBy(*batch_columns, *KEY_COLUMNS)
        .agg(
            count("*").alias("n_windows"),
            stable_mean("avg_value").alias("baseline_mean"),
            stable_stddev("avg_value").alias("baseline_std"),
            (F.min("avg_value") < F.max("avg_value")).alias("has_spread"),
        )
    )


def compute_trailing_baselines(
    windows: DataFrame, settings: MetricSettings = HOURLY_SETTINGS
) -> DataFrame:
    """Compute one baseline per key and ``win_date`` from the preceding ``baseline_days`` calendar days.

    Windows are pre-aggregated to one row per key and day, so the sliding frame is a few dozen rows
    even for hot keys.
    """
    lookback = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy(unix_date("win_date"))
        .rangeBetween(-settings.baseline_days, -1)
    )
    moments = _compute_daily_moments(windows).select(
        *KEY_COLUMNS, "win_date", collect_list("day").over(lookback).alias("days")
    )
    return _merge_daily_moments(moments)


def compute_export_baselines(
    history: DataFrame, dates_by_export: Mapping[date, Sequence[date]]
) -> DataFrame:
    """Compute one baseline per key and ``export_date`` from the history dates listed for that export."""
    date_pairs = [
        {"export_date": export, "win_date": day}
        for export, days in dates_by_export.items()
        for day in days
    ]
    date_mapping = history.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            date_pairs, pa.schema({"export_date": pa.date32(), "win_date": pa.date32()})
        )
    )
    moments = salted_join(
        _compute_daily_moments(history).filter(col("day").isNotNull()),
        date_mapping,
        ["win_date"],
    )
    return _merge_daily_moments(
        moments.groupBy("export_date", *KEY_COLUMNS).agg(
            collect_list("day").alias("days")
        )
    )


def _compute_daily_moments(windows: DataFrame) -> DataFrame:
    """Compute a ``day`` struct of mergeable statistics per key and date; null if there are no finite averages."""
    finite_avg = when(is_finite(col("avg_value")), col("avg_value"))
    moments = struct(
        count(finite_avg).alias("n"),
        stable_mean(finite_avg).alias("mean"),
        (var_pop(finite_avg) * count(finite_avg)).alias("squares"),
        F.min(finite_avg).alias("low"),
        F.max(finite_avg).alias("high"),
    )
    return windows.groupBy(*KEY_COLUMNS, "win_date").agg(
        when(count(finite_avg) > 0, moments).alias("day")
    )


def _merge_daily_moments(df: DataFrame) -> DataFrame:
    """Reduce the ``days`` array to baseline columns. Sums of squares are mean-centered for numerical stability."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    n = col("n_windows")
    mean = col("baseline_mean")
    low = array_min("days.low")
    high = array_max("days.high")
    weighted_sum = sum_array(transform("days", lambda day: day["n"] * day["mean"]))
    sum_squares = sum_array(
        transform(
            "days", lambda day: day["squares"] + day["n"] * (day["mean"] - mean) ** 2
        )
    )
    return (
        df.withColumn("n_windows", sum_array(col("days.n")).cast("long"))
        .withColumn(
            "baseline_mean", stabilize_mean(try_divide(weighted_sum, n), low, high)
        )
        .withColumn(
            "baseline_std",
            stabilize_stddev(
                when(n > 1, sqrt(try_divide(sum_squares, n - 1))), low, high
            ),
        )
        .drop("days")
    )


def build_export_entry_report(windows: DataFrame) -> DataFrame:
    """Summarize an export by ``entry_name``: row, series and empty window counts, time range and finite value range."""
    value_columns = map(col, ("min_value", "avg_value", "max_value"))
    finite_min, finite_avg, finite_max = (
        when(is_finite(column), column) for column in value_columns
    )
    return windows.groupBy("entry_name").agg(
        count("*").alias("n_rows"),
        count_distinct(struct(*SERIES_COLUMNS)).alias("n_series"),
        count_if(finite_avg.isNull()).alias("n_empty"),
        F.min("win_start").alias("first_start"),
        F.max("win_end").alias("last_end"),
        F.min(finite_min).alias("lowest"),
        F.max(finite_max).alias("highest"),
        avg(finite_avg).alias("mean_avg"),
    )


def check_baseline_coverage(samples: DataFrame, baseline: DataFrame) -> DataFrame:
    """Report whether each key can be scored reliably against the output of ``compute_baseline_stats``.

    ``silent`` keys have no samples, ``no_baseline`` keys can never spike, and for ``no_spread`` keys any
    change counts as a spike.
    """
    sample_counts = samples.groupBy(*KEY_COLUMNS).agg(count("*").alias("n_samples"))
    status = (
        when(col("n_samples").isNull(), "silent")
        .when(col("n_windows").isNull(), "no_baseline")
        .when(~col("has_spread"), "no_spread")
        .otherwise("ok")
    )
    return sample_counts.join(baseline, list(KEY_COLUMNS), "full").select(
        *KEY_COLUMNS,
        coalesce("n_samples", lit(0)).alias("n_samples"),
        coalesce("n_windows", lit(0)).alias("n_history"),
        status.alias("status"),
    )


def build_history_report(
    history: DataFrame, baseline_dates: Sequence[date]
) -> DataFrame:
    """Count rows, duplicates, empty windows and keys per history date, and flag the dates in ``baseline_dates``."""
    has_average = coalesce(is_finite(col("avg_value")), lit(False))
    key_counts = history.groupBy("win_date", *KEY_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_distinct("unit", "labels", "win_start").alias("n_distinct"),
        count_if(~has_average).alias("n_empty"),
    )
    daily_counts = key_counts.groupBy("win_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - col("n_distinct")).alias("n_repeats"),
        F.sum("n_empty").alias("n_empty"),
        count("*").alias("n_keys"),
    )
    return daily_counts.withColumn("in_baseline", col("win_date").isin(*baseline_dates))
