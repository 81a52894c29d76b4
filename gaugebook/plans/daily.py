"""Daily aggregation queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import rollups
from gaugebook.plans.inputs import Inputs
from gaugebook.schemas import SERIES_COLUMNS


def daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate samples by series and UTC day."""
    return rollups.compute_daily_rollups(Inputs(spark, data_dir).samples)


def daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rollup's day-over-day change, week-over-week change and trend."""
    return _changes(spark, data_dir).select(
        *SERIES_COLUMNS, "sample_day", "mean_value", "d1_pct", "d7_pct", "trend"
    )


def daily_rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of each daily mean over its key's last 28 rollups."""
    return _changes(spark, data_dir).select(
        *SERIES_COLUMNS,
        "sample_day",
        "mean_value",
        "roll_mean",
        "roll_std",
        "zscore_28d"
    )


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary per key and day, with statistics, relative changes and the rolling z-score."""
    return rollups.daily_summaries(daily_rollups(spark, data_dir))


def late_sample_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series and days that need reprocessing because of late-arriving samples."""
    return rollups.late_sample_corrections(Inputs(spark, data_dir).samples)


def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles per key and unit, which is much cheaper than computing them exactly."""
    return rollups.estimate_daily_percentiles(Inputs(spark, data_dir).samples)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.with_daily_changes(
        rollups.compute_daily_means(Inputs(spark, data_dir).samples)
    )
