"""Daily aggregates, computed from raw samples rather than from window averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from gaugebook.cluster.skew import split_into_overlapping_blocks
from gaugebook.functions.numbers import (
    close,
    trend_direction,
    stable_mean,
    relative_change,
    stabilize_stddev,
    stabilize_mean,
)
from gaugebook.operators.percentiles import (
    MEDIAN_AND_P95,
    Aggregator,
    aggregate_with_percentiles,
)
from gaugebook.operators.samples import min_source_csv
from gaugebook.schemas import (
    DAILY_ROLLUPS,
    DAILY_SUMMARIES,
    KEY_COLUMNS,
    SERIES_COLUMNS,
)
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings

ROWS_PER_WEEK = 7

_ROLLUP_ORDER = ("sample_day", "unit", "labels")


def compute_daily_means(samples: DataFrame) -> DataFrame:
    """Compute the mean per series and UTC day, a cheap aggregate that is sufficient for ``with_daily_changes``."""
    return samples.groupBy(*SERIES_COLUMNS, "sample_day").agg(
        stable_mean("metric_value").alias("mean_value")
    )


def compute_daily_rollups(
    samples: DataFrame,
    batch: Sequence[str] = (),
    aggregate: Aggregator = aggregate_with_percentiles,
) -> DataFrame:
    """Compute the count, mean, exact percentiles and maximum for each series and UTC day that has samples."""
    measures = [
        count("*").alias("n_samples"),
        stable_mean("metric_value").alias("mean_value"),
        F.max("metric_value").alias("max_value"),
        min_source_csv(),
    ]
    group_cols = [*batch, *SERIES_COLUMNS, "sample_day"]
    rollups = aggregate(samples, group_cols, measures, {"metric_value": MEDIAN_AND_P95})
    return rollups.select(*batch, *DAILY_ROLLUPS.names)


def get_lookback_row_count(settings: MetricSettings = HOURLY_SETTINGS) -> int:
    """Return how many preceding rollups of the same key can affect a rollup's changes and z-score."""
    return max(settings.rolling_rows - 1, ROWS_PER_WEEK)


def with_daily_changes(
    rollups: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Compare each rollup with the preceding rollups of the same key.

    Adds the fractional changes ``d1_pct`` and ``d7_pct``, ``trend``, the rolling statistics ``roll_mean``,
    ``roll_std`` and ``zscore_28d``, and ``leads_day``, which flags the key's first rollup of each day. A key's
    rollups are ordered by day, unit and labels. All lags and frames count rows, not calendar days.
    """
    key_cols = [*batch, *KEY_COLUMNS]
    blocks = split_into_overlapping_blocks(
        rollups, key_cols, _ROLLUP_ORDER, get_lookback_row_count(settings)
    )

    window_spec = Window.partitionBy(*key_cols, "block").orderBy(*_ROLLUP_ORDER)
    rolling_frame = window_spec.rowsBetween(1 - settings.rolling_rows, 0)
    mean = col("mean_value")
    window_exprs = {
        "row_before": lag(mean).over(window_spec),
        "week_before": lag(mean, ROWS_PER_WEEK).over(window_spec),
        "day_before": lag("sample_day").over(window_spec),
        "frame_rows": count("*").over(rolling_frame),
        "frame_mean": avg(mean).over(rolling_frame),
        "frame_std": stddev_samp(mean).over(rolling_frame),
        "frame_low": F.min(mean).over(rolling_frame),
        "frame_high": F.max(mean).over(rolling_frame),
    }
    has_min_rows = col("frame_rows") >= settings.rolling_min_rows
    min_max = col("frame_low"), col("frame_high")
    change_exprs = {
        "d1_pct": relative_change(mean, col("row_before")),
        "d7_pct": relative_change(mean, col("week_before")),
        "trend": trend_direction(mean, col("row_before")),
        "roll_mean": when(has_min_rows, stabilize_mean(col("frame_mean"), *min_max)),
        "roll_std": when(has_min_rows, stabilize_stddev(col("frame_std"), *min_max)),
        "leads_day": ~col("sample_day").eqNullSafe(col("day_before")),
    }
    zscore = when(
        ~close(mean, col("roll_mean")), try_divide(mean - col("roll_mean"), "roll_std")
    )
    return (
        blocks.withColumns(window_exprs)
        .filter(~col("is_overlap"))
        .withColumns(change_exprs)
        .withColumn("zscore_28d", coalesce(zscore, lit(0.0)))
        .drop("block", "is_overlap", *window_exprs)
    )


def daily_summaries(
    rollups: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Return the first rollup per key and day, by unit and labels, with changes computed over all the key's series."""
    return (
        with_daily_changes(rollups, settings, batch)
        .filter("leads_day")
        .select(*batch, *DAILY_SUMMARIES.names)
    )


def late_sample_corrections(samples: DataFrame) -> DataFrame:
    """Return each series and day with late-arriving samples, with its mean and p95 before and after they arrived."""
    is_late = col("export_date") > col("sample_day")
    measures = [
        count("on_time_value").alias("n_on_time"),
        count_if(is_late).alias("n_late"),
        F.max("export_date").alias("last_export"),
        stable_mean("on_time_value").alias("on_time_mean"),
        stable_mean("metric_value").alias("final_mean"),
    ]
    daily_stats = aggregate_with_percentiles(
        samples.withColumn("on_time_value", when(~is_late, col("metric_value"))),
        [*SERIES_COLUMNS, "sample_day"],
        measures,
        {"on_time_value": {"on_time_p95": 0.95}, "metric_value": {"final_p95": 0.95}},
    )
    stat_cols = [
        "n_on_time",
        "n_late",
        "last_export",
        "on_time_mean",
        "on_time_p95",
        "final_mean",
        "final_p95",
    ]
    return daily_stats.filter(col("n_late") > 0).select(
        *SERIES_COLUMNS, "sample_day", *stat_cols
    )


def estimate_daily_percentiles(
    samples: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate p50 and p95 per key, unit and day, across all labels.

    Mergeable sketches allow a single pass with a small shuffle. The rank error of an estimate is at most
    ``rank_error`` times the number of samples.
    """
    estimates = percentile_approx(
        "metric_value", list(MEDIAN_AND_P95.values()), int(1 / rank_error)
    )
    return samples.groupBy(*KEY_COLUMNS, "unit", "sample_day").agg(
        count("*").alias("n_samples"),
        F.min("metric_value").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(MEDIAN_AND_P95)),
        F.max("metric_value").alias("max_value"),
    )
