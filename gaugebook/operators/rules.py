"""The four anomaly detection rules for windows: spike, saturation, level shift and SLO breach."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnan,
    lit,
    row_number,
    when,
)

from gaugebook.cluster.sizing import with_known_size
from gaugebook.cluster.skew import lookup_join
from gaugebook.functions.evaluation import with_columns_once
from gaugebook.functions.numbers import at_least, close, stable_stddev, is_finite
from gaugebook.operators.baselines import compute_trailing_baselines
from gaugebook.schemas import KEY_COLUMNS, SERIES_COLUMNS
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings

FLAGS = ("is_anomaly", "is_sustained", "is_level_shift", "slo_breached")
SINGLE_WINDOW_FLAGS = ("is_anomaly", "is_sustained", "slo_breached")

# Replaces a standard deviation of zero, so any departure from a constant baseline is a spike.
STDDEV_EPSILON = 1e-9

# Maps each field an objective can test to its window column.
OBJECTIVE_FIELDS = {
    "min": "min_value",
    "avg": "avg_value",
    "max": "max_value",
    "p50": "p50",
    "p95": "p95",
    "volatility": "volatility",
    "zscore": "zscore",
    "baseline_mean": "baseline_mean",
    "baseline_std": "baseline_std",
}
OBJECTIVE_OPS = ("<=", ">=")
OBJECTIVE_DEFAULTS = {"field": "p95", "op": "<="}
OBJECTIVE_KEY = ("service", "metric_name")


def with_spikes(
    windows: DataFrame,
    baseline: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Add the key's baseline, ``zscore`` and the two-sided flag ``is_anomaly``.

    The z-score is 0 for empty windows and for keys with no baseline. ``n_history`` is the number of windows
    used to compute the baseline.
    """
    join_keys = [*batch, *KEY_COLUMNS]
    baseline_stats = baseline.select(
        *join_keys, col("n_windows").alias("n_history"), "baseline_mean", "baseline_std"
    )
    window_avg = col("avg_value")
    mean = col("baseline_mean")
    stddev = col("baseline_std")
    zscore = (window_avg - mean) / when(stddev == 0, STDDEV_EPSILON).otherwise(stddev)
    return (
        lookup_join(windows, with_known_size(baseline_stats), join_keys)
        .withColumn("baseline_std", coalesce(stddev, lit(0.0)))
        .transform(
            with_columns_once,
            zscore=when(is_finite(zscore) & ~close(window_avg, mean), zscore).otherwise(
                0.0
            ),
        )
        .withColumn("is_anomaly", at_least(F.abs("zscore"), settings.spike_zscore))
    )


def backfill_spikes(
    windows: DataFrame, history: DataFrame, settings: MetricSettings = HOURLY_SETTINGS
) -> DataFrame:
    """Find spikes across multiple days of windows, scoring each day against its trailing baseline.

    Baselines use both ``history`` and the earlier days in ``windows``, as if the days had been ingested one
    at a time.
    """
    input_cols = [*KEY_COLUMNS, "win_date", "avg_value"]
    baselines = compute_trailing_baselines(
        history.select(*input_cols).unionByName(windows.select(*input_cols)), settings
    )
    return with_spikes(windows, baselines, settings, batch=["win_date"]).filter(
        "is_anomaly"
    )


def is_percentage(settings: MetricSettings = HOURLY_SETTINGS) -> Column:
    """Return whether the saturation rule applies to a row, based on its metric name suffix rather than its unit."""
    return col("metric_name").endswith(settings.saturation_suffix)


def with_saturation(
    windows: DataFrame, settings: MetricSettings = HOURLY_SETTINGS
) -> DataFrame:
    """Add ``is_sustained``, which flags percentage metrics whose p95 reaches the saturation threshold."""
    is_saturated = at_least(col("p95"), settings.saturation_p95)
    return windows.withColumn("is_sustained", is_percentage(settings) & is_saturated)


def level_shifts(
    grid: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Detect level shifts per key and day by comparing the means of the day's last two blocks of windows.

    A key's series are interleaved, and empty windows count towards the block size. Days too short for two
    blocks are omitted. ``unit``, ``labels`` and ``win_start`` identify the day's last window.

    Spark applies the limit on ``from_end`` before the shuffle, so no task receives a key's entire day.
    """
    day_key = [*batch, *KEY_COLUMNS, "win_date"]
    block_size = settings.shift_block
    order_cols = ["win_start", "unit", "labels"]
    rank_from_end = col("from_end")
    block_means = (
        grid.filter(col("left_in_day") < 2 * block_size)
        .withColumn(
            "from_end",
            row_number().over(
                Window.partitionBy(*day_key).orderBy(*map(desc, order_cols))
            ),
        )
        .filter(rank_from_end <= 2 * block_size)
        .groupBy(*day_key)
        .agg(
            count("*").alias("n_rows"),
            *(
                F.max(when(rank_from_end == 1, col(name))).alias(name)
                for name in order_cols
            ),
            avg(when(rank_from_end > block_size, col("avg_value"))).alias(
                "previous_mean"
            ),
            avg(when(rank_from_end <= block_size, col("avg_value"))).alias(
                "recent_mean"
            ),
        )
        .filter(col("n_rows") == 2 * block_size)
        .drop("n_rows")
    )
    stddev = stable_stddev("avg_value")
    daily_stddevs = grid.groupBy(*day_key).agg(
        when(stddev == 0, 1.0).otherwise(stddev).alias("sigma")
    )
    shift_size = F.abs(col("recent_mean") - col("previous_mean"))
    return block_means.join(daily_stddevs, day_key).withColumn(
        "is_level_shift", at_least(shift_size, col("sigma") * settings.shift_sigmas)
    )


def get_valid_objectives(slo_rules: DataFrame) -> DataFrame:
    """Fill in objective defaults and drop objectives with an unsupported field or operator."""
    is_supported = col("field").isin(*OBJECTIVE_FIELDS) & col("op").isin(*OBJECTIVE_OPS)
    return (
        slo_rules.fillna(OBJECTIVE_DEFAULTS)
        .filter(is_supported)
        .select(*OBJECTIVE_KEY, "field", "op", "target_value")
    )


def require_unique_objectives(slo_rules: DataFrame) -> None:
    """Raise ``ValueError`` if objectives share a join key, which would duplicate the matching windows."""
    duplicate = (
        slo_rules.groupBy(*OBJECTIVE_KEY).count().filter(col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(
            f"more than one objective for {duplicate.service} {duplicate.metric_name}"
        )


def with_objectives(scored_windows: DataFrame, slo_rules: DataFrame) -> DataFrame:
    """Add each scored window's objective, the ``actual`` value it tests and ``slo_breached``.

    An objective applies to every environment and region, and ``op`` is the condition that should hold.
    A value that equals the target or is missing does not count as a breach.
    """
    return with_breaches(join_objectives(scored_windows, slo_rules))


def join_objectives(windows: DataFrame, slo_rules: DataFrame) -> DataFrame:
    """Add the ``field``, ``op`` and ``target_value`` of each window's objective, or nulls if it has none."""
    return lookup_join(windows, get_valid_objectives(slo_rules), OBJECTIVE_KEY)


def with_breaches(windows: DataFrame) -> DataFrame:
    """Add ``actual`` and ``slo_breached`` to scored windows that are joined to their objectives."""
    field_value = coalesce(
        *(
            when(col("field") == field, col(name))
            for field, name in OBJECTIVE_FIELDS.items()
        )
    )
    actual = col("actual")
    target = col("target_value")
    violates_target = when(col("op") == "<=", actual > target).otherwise(
        actual < target
    )
    is_breached = (
        violates_target & ~close(actual, target) & ~isnan(target) & ~isnan(actual)
    )
    return with_columns_once(windows, actual=field_value).withColumn(
        "slo_breached", coalesce(is_breached, lit(False))
    )


def apply_single_window_rules(
    windows: DataFrame,
    baseline: DataFrame,
    slo_rules: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Apply the spike, saturation and SLO rules, which evaluate each window independently."""
    return with_objectives(
        with_saturation(with_spikes(windows, baseline, settings, batch), settings),
        slo_rules,
    )


def flag_windows(
    grid: DataFrame,
    baseline: DataFrame,
    slo_rules: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Add the z-score and all four flags to every window of a materialized grid. None of them is ever null."""
    return _with_level_shift(
        apply_single_window_rules(grid, baseline, slo_rules, settings, batch),
        grid,
        settings,
        batch,
    )


def find_events(
    grid: DataFrame,
    baseline: DataFrame,
    slo_rules: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Return the ``flag_windows`` rows with any flag set. Most other rows are filtered out before the final join."""
    scored_windows = apply_single_window_rules(
        grid, baseline, slo_rules, settings, batch
    )
    candidates = scored_windows.filter(
        any_flag(SINGLE_WINDOW_FLAGS) | (col("left_in_day") == 0)
    )
    return _with_level_shift(candidates, grid, settings, batch).filter(any_flag())


def any_flag(flags: Sequence[str] = FLAGS) -> Column:
    """Return a predicate that matches events: windows on which at least one rule fired."""
    return reduce(or_, map(col, flags))


def _with_level_shift(
    windows: DataFrame, grid: DataFrame, settings: MetricSettings, batch: Sequence[str]
) -> DataFrame:
    join_keys = [*batch, *SERIES_COLUMNS, "win_start"]
    shifts = (
        level_shifts(grid, settings, batch)
        .filter("is_level_shift")
        .select(*join_keys, "is_level_shift")
    )
    return windows.join(with_known_size(shifts), join_keys, "left").fillna(
        {"is_level_shift": False}
    )
