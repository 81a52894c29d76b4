"""Tumbling windows over each series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    pmod,
    sequence,
    stddev_samp,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from gaugebook.cluster.sizing import get_target_parallelism
from gaugebook.functions.numbers import trend_direction, stable_mean
from gaugebook.functions.times import (
    DAY,
    floor_time,
    time_bucket_index,
    time_bucket_start,
    to_utc_date,
)
from gaugebook.operators.percentiles import (
    MEDIAN_AND_P95,
    Aggregator,
    aggregate_with_percentiles,
)
from gaugebook.operators.samples import min_source_csv
from gaugebook.schemas import SERIES_COLUMNS, WINDOW_STATISTICS
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings

# Long gaps are split into chunks of this many windows and repartitioned, so an outlier timestamp causes no straggler task.
_GAP_CHUNK_SIZE = 4096

_EMPTY_WINDOW_DEFAULTS = {
    "n_samples": 0,
    **dict.fromkeys(WINDOW_STATISTICS),
    "source_csv": "",
}


def window_start(settings: MetricSettings = HOURLY_SETTINGS) -> Column:
    """Return the start of the window containing a sample. The start is inclusive and the end is exclusive."""
    return floor_time("sample_ts", settings.window_seconds).alias("win_start")


def compute_window_averages(
    samples: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Compute the count and mean per series and non-empty window: cheap, and sufficient for spikes and level shifts."""
    windows = samples.groupBy(*batch, *SERIES_COLUMNS, window_start(settings)).agg(
        *_count_and_mean()
    )
    return _with_end_and_date(windows, settings)


def build_mergeable_aggregates() -> list[Column]:
    """Return expressions for the window statistics that support partial aggregation (all except percentiles).

    Volatility is the sample standard deviation: null for a single sample, exactly 0 when all values are equal.
    """
    value = col("metric_value")
    is_constant = (count("*") > 1) & (F.min(value) == F.max(value))
    return [
        *_count_and_mean(),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        when(is_constant, 0.0).otherwise(stddev_samp(value)).alias("volatility"),
    ]


def window_stats(
    samples: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
    aggregate: Aggregator = aggregate_with_percentiles,
) -> DataFrame:
    """Compute the ``build_mergeable_aggregates`` statistics and exact percentiles per series and non-empty window."""
    windows = aggregate(
        samples.select("*", window_start(settings)),
        [*batch, *SERIES_COLUMNS, "win_start"],
        [*build_mergeable_aggregates(), min_source_csv()],
        {"metric_value": MEDIAN_AND_P95},
    )
    return _with_end_and_date(windows, settings).select(
        *batch,
        *SERIES_COLUMNS,
        "win_start",
        "win_end",
        "win_date",
        "n_samples",
        *WINDOW_STATISTICS,
        "source_csv",
    )


def fill_gaps(
    windows: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
    batch: Sequence[str] = (),
    save: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Insert empty windows so that each series forms a contiguous grid from its first window to its last.

    Empty windows have null statistics. ``seq`` numbers a series' windows from 1, ``left_in_day`` counts
    the remaining windows on the same day, and ``trend`` compares the mean with that of the previous window.

    Each non-empty window generates the empty ones before it, which avoids joining a calendar table. A series
    has at most one row per window at this point, regardless of its sample count.

    Args:
        save: Applied first to the grid without its long gaps, then to the long-gap rows. Those are derived from the
            grid, so if this function materializes its input, the windows are computed and sorted only once.
    """
    window_seconds = settings.window_seconds
    window_spec = Window.partitionBy(*batch, *SERIES_COLUMNS).orderBy("own_slot")
    unbounded_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    source_slot = col("own_slot")
    slot = col("slot")
    chunk_start = col("chunk")
    non_empty_windows = windows.withColumn(
        "own_slot", time_bucket_index("win_start", window_seconds)
    ).withColumns(
        {
            "first_slot": F.min(source_slot).over(unbounded_frame),
            "last_slot": F.max(source_slot).over(unbounded_frame),
            "gap_from": coalesce(lag(source_slot).over(window_spec) + 1, source_slot),
            "previous_avg": lag("avg_value").over(window_spec),
        }
    )
    stat_cols = [name for name in _EMPTY_WINDOW_DEFAULTS if name in windows.columns]
    left_in_day = least(
        col("last_slot") - slot, pmod(-slot - 1, lit(DAY // window_seconds))
    ).alias("left_in_day")
    seq = (slot - col("first_slot") + 1).alias("seq")
    grid_cols = [
        *batch,
        *SERIES_COLUMNS,
        time_bucket_start(slot, window_seconds).alias("win_start"),
        seq,
        left_in_day,
    ]

    is_long_gap = source_slot - col("gap_from") >= _GAP_CHUNK_SIZE
    fill_start = when(is_long_gap, source_slot).otherwise(col("gap_from"))
    adjacent_avg = when(col("gap_from") == source_slot, col("previous_avg"))
    grid = non_empty_windows.withColumn(
        "slot", explode(sequence(fill_start, source_slot))
    ).select(
        *grid_cols,
        *(
            when(slot == source_slot, col(name))
            .otherwise(_EMPTY_WINDOW_DEFAULTS[name])
            .alias(name)
            for name in stat_cols
        ),
        trend_direction(col("avg_value"), adjacent_avg).alias("trend"),
        when(
            is_long_gap, struct("gap_from", "own_slot", "first_slot", "last_slot")
        ).alias("long_gap"),
    )
    grid = save(_with_end_and_date(grid, settings))

    default_exprs = (
        lit(_EMPTY_WINDOW_DEFAULTS[name]).cast(grid.schema[name].dataType).alias(name)
        for name in stat_cols
    )
    long_gaps = (
        grid.filter(col("long_gap.gap_from").isNotNull())
        .select(*batch, *SERIES_COLUMNS, "long_gap.*")
        .withColumn(
            "chunk",
            explode(sequence("gap_from", source_slot - 1, lit(_GAP_CHUNK_SIZE))),
        )
        .repartition(get_target_parallelism(windows), *SERIES_COLUMNS, "chunk")
        .withColumn(
            "slot",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _GAP_CHUNK_SIZE, source_slot) - 1
                )
            ),
        )
        .select(*grid_cols, *default_exprs, lit("flat").alias("trend"))
    )
    return grid.drop("long_gap").union(save(_with_end_and_date(long_gaps, settings)))


def _count_and_mean() -> list[Column]:
    return [
        count("*").alias("n_samples"),
        stable_mean("metric_value").alias("avg_value"),
    ]


def _with_end_and_date(windows: DataFrame, settings: MetricSettings) -> DataFrame:
    window_end = timestamp_seconds(unix_seconds("win_start") + settings.window_seconds)
    return windows.withColumns(
        {"win_end": window_end, "win_date": to_utc_date("win_start")}
    )
