"""Compute window statistics and daily rollups from the same samples with a single shuffle."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from gaugebook.cluster.files import use_small_read_splits
from gaugebook.cluster.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialize,
    materialize_with_metrics,
    materialize_together,
)
from gaugebook.cluster.sizing import MAX_GROUP_ROWS, is_simple_scan
from gaugebook.cluster.skew import split_hot_groups
from gaugebook.functions.times import time_bucket_index, time_bucket_start, to_utc_date
from gaugebook.operators.percentiles import (
    Aggregator,
    aggregate_busy,
    aggregate_dealt,
    aggregate_with_percentiles,
    repartition_by_group_hash,
)
from gaugebook.operators.rollups import compute_daily_rollups
from gaugebook.operators.windows import fill_gaps, window_stats
from gaugebook.schemas import SERIES_COLUMNS
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings

_WindowsAndRollups = tuple[DataFrame, DataFrame]


class SampleBatch:
    """Samples materialized once, with timestamps reduced to a window index. ``n_samples`` holds the row count.

    Args:
        batch: Columns that split the samples into independently processed batches.
    """

    def __init__(
        self,
        samples: DataFrame,
        settings: MetricSettings = HOURLY_SETTINGS,
        batch: Sequence[str] = (),
    ):
        self._settings = settings
        self._batch = batch
        self._series = [*batch, *SERIES_COLUMNS]
        self._start = time_bucket_start(col("slot"), settings.window_seconds)
        slot = time_bucket_index("sample_ts", settings.window_seconds).alias("slot")
        projected_samples = samples.select(
            *self._series, slot, "metric_value", "source_csv"
        )
        self._rows, metrics = materialize_with_metrics(
            projected_samples, COMPACT_WRITE_OPTIONS, n_rows=count("*")
        )
        self.n_samples: int = metrics["n_rows"]

    def grid_and_rollups(self) -> _WindowsAndRollups:
        """Return the gap-filled window grid and the output of ``compute_daily_rollups``, both materialized.

        Samples are partitioned by series, so one task computes both results. Skewed series are partitioned by series
        and day instead, and only days too large for one task are shuffled once per result. Small batches are
        aggregated directly because the sort is not worth its cost.
        """
        if self.n_samples <= MAX_GROUP_ROWS.of(self._rows):
            return self._saved(
                *self._aggregated(self._rows, aggregate_with_percentiles)
            )
        with use_small_read_splits(self._rows.sparkSession):
            regular_series, skewed_series = split_hot_groups(
                self._rows, self._series, n_rows=self.n_samples
            )
            hashed_rows = regular_series.withColumn("share", xxhash64(*self._series))
            results = self._saved(*self._in_one_shuffle(hashed_rows, self._series))
            return (
                results
                if skewed_series is None
                else _union_pairs(
                    results, self._saved(*self._of_busy_series(skewed_series))
                )
            )

    def _of_busy_series(self, rows: DataFrame) -> _WindowsAndRollups:
        hashed_rows = materialize(
            rows.withColumn("share", xxhash64(*self._series, to_utc_date(self._start))),
            options=COMPACT_WRITE_OPTIONS,
        )
        regular_days, skewed_days = split_hot_groups(
            hashed_rows, ["share"], n_rows=self.n_samples
        )
        results = self._in_one_shuffle(regular_days, ["share"])
        if skewed_days is None:
            return results
        skewed_days, metrics = materialize_with_metrics(
            skewed_days.drop("share"), COMPACT_WRITE_OPTIONS, n_rows=count("*")
        )
        return _union_pairs(
            results,
            self._aggregated(skewed_days, partial(aggregate_busy, metrics["n_rows"])),
        )

    def _in_one_shuffle(
        self, hashed_rows: DataFrame, partition_cols: Sequence[str]
    ) -> _WindowsAndRollups:
        return self._aggregated(
            repartition_by_group_hash(hashed_rows, partition_cols, self.n_samples),
            partial(aggregate_dealt, partition_cols),
        )

    def _aggregated(self, rows: DataFrame, aggregate: Aggregator) -> _WindowsAndRollups:
        # Spark only reuses a shuffle across branches that need the same columns, so both derive their time from ``slot``.
        rows = rows.withColumns(
            {"sample_ts": self._start, "sample_day": to_utc_date(self._start)}
        )
        return window_stats(
            rows, self._settings, self._batch, aggregate
        ), compute_daily_rollups(rows, self._batch, aggregate)

    def _saved(self, windows: DataFrame, rollups: DataFrame) -> _WindowsAndRollups:
        def materialize_outputs(grid: DataFrame) -> DataFrame:
            nonlocal rollups
            if is_simple_scan(rollups):
                return materialize(grid.drop("seq"), options=COMPACT_WRITE_OPTIONS)
            grid, rollups = materialize_together(
                [grid.drop("seq"), rollups], COMPACT_WRITE_OPTIONS
            )
            return grid

        grid = fill_gaps(windows, self._settings, self._batch, materialize_outputs)
        return grid, rollups


def _union_pairs(
    first: _WindowsAndRollups, second: _WindowsAndRollups
) -> _WindowsAndRollups:
    return first[0].unionByName(second[0]), first[1].unionByName(second[1])
