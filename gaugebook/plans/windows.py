"""Queries for time-window aggregates, their stored history and the baselines derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from gaugebook.cluster.scratch import create_scratch_folder, scratch_scope
from gaugebook.jobs.history_export import export_history, read_export
from gaugebook.operators import baselines, windows
from gaugebook.plans.inputs import Inputs
from gaugebook.schemas import SERIES_COLUMNS, WINDOW_STATISTICS
from gaugebook.settings import QUARTER_HOURLY_SETTINGS, MetricSettings
from gaugebook.sources.history import WindowHistory


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, exact percentiles and volatility for each series and hour."""
    return windows.window_stats(Inputs(spark, data_dir).samples)


def window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a gap-filled hourly grid, with each window's trend."""
    grid = windows.fill_gaps(
        windows.compute_window_averages(Inputs(spark, data_dir).samples)
    )
    return grid.select(
        *SERIES_COLUMNS, "win_start", "seq", "n_samples", "avg_value", "trend"
    )


def window_stats_15min(
    spark: SparkSession,
    data_dir: str,
    settings: MetricSettings = QUARTER_HOURLY_SETTINGS,
) -> DataFrame:
    """Compute 15-minute window statistics and trends for troubleshooting, including empty windows."""
    grid = windows.fill_gaps(
        windows.window_stats(Inputs(spark, data_dir).samples, settings), settings
    )
    return grid.select(
        *SERIES_COLUMNS,
        "win_start",
        "win_end",
        "n_samples",
        *WINDOW_STATISTICS,
        "trend"
    )


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the window history by date and flag the dates used in the batch's baseline."""
    inputs = Inputs(spark, data_dir)
    return baselines.build_history_report(inputs.history.read(), inputs.baseline_dates)


def window_history_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after overwriting the batch's dates with its hourly windows. NaN is returned as null."""
    history = _build_history_with_batch(Inputs(spark, data_dir))
    return history.read().withColumns(
        {name: nanvl(name, lit(None)) for name in WINDOW_STATISTICS}
    )


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history, including the batch's windows, as plain Parquet and summarize each daily entry."""
    folder = create_scratch_folder(spark) / "export"
    with scratch_scope():
        export_history(
            spark, _build_history_with_batch(Inputs(spark, data_dir)).path, folder
        )
    return baselines.build_export_entry_report(read_export(spark, folder))


def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's mean and standard deviation over the last 28 stored dates before the batch."""
    return Inputs(spark, data_dir).history_baseline.drop("has_spread")


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline over the preceding 28 calendar days for each key and history date."""
    return baselines.compute_trailing_baselines(Inputs(spark, data_dir).history.read())


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baseline coverage per key, flagging keys that stopped reporting or have no usable baseline."""
    inputs = Inputs(spark, data_dir)
    return baselines.check_baseline_coverage(inputs.samples, inputs.history_baseline)


def _build_history_with_batch(inputs: Inputs) -> WindowHistory:
    history = inputs.history_copy()
    history.save_batch(
        windows.fill_gaps(windows.window_stats(inputs.samples)), inputs.batch_date
    )
    return history
