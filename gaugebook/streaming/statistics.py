"""Streaming jobs that incrementally update window statistics, alerts and daily summaries.

Exact percentiles cannot be merged from partial aggregates, so the samples must be retained. They are stored
in a table partitioned by day rather than in Spark's state store, which would send each window to a single
task and never evict it. Each step re-reads only the affected days and applies the batch
operators to them, including their handling of hot keys.
"""

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import with_known_size
from gaugebook.cluster.skew import semi_join_keys, salted_join
from gaugebook.functions.times import to_utc_date
from gaugebook.jobs.ingest import validate_rules
from gaugebook.operators.rollups import (
    compute_daily_rollups,
    daily_summaries,
    get_lookback_row_count,
)
from gaugebook.operators.rules import (
    SINGLE_WINDOW_FLAGS,
    any_flag,
    apply_single_window_rules,
)
from gaugebook.operators.samples import clean_samples
from gaugebook.operators.windows import window_start, window_stats
from gaugebook.schemas import (
    CLEAN_SAMPLES,
    DAILY_ROLLUPS,
    DAILY_SUMMARIES,
    FIRST_SEEN_DAYS,
    KEY_COLUMNS,
    SERIES_COLUMNS,
    WINDOW_ALERTS,
    WINDOW_STATS,
)
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings
from gaugebook.sources.versioned import VersionedTable
from gaugebook.streaming.job import ExportJob, Step


class _SampleJob(ExportJob):
    """Base class for jobs that store the valid samples from a stream of export lines."""

    def __init__(self, spark: SparkSession, folder: AnyPath, settings: MetricSettings):
        super().__init__(spark, folder)
        self.settings = settings
        self.samples = VersionedTable(
            spark, self.folder / "samples", CLEAN_SAMPLES, col("sample_day")
        )

    def _receive(self, lines: DataFrame, step: Step, period: Column) -> DataFrame:
        """Append the new samples, and return them with the existing samples for the same series and period."""
        appended = self.samples.append(clean_samples(lines, self.settings), step.id)
        if appended.earlier is None:
            return appended.rows
        affected_keys = with_known_size(
            appended.continuing.select(
                *SERIES_COLUMNS, period.alias("period")
            ).distinct()
        )
        existing_df = semi_join_keys(
            appended.earlier.withColumn("period", period), affected_keys
        )
        return appended.rows.unionByName(materialize(existing_df.drop("period")))


class WindowStatsTable(_SampleJob):
    """Maintains window statistics over all received samples in ``windows``, including arbitrarily late data."""

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        settings: MetricSettings = HOURLY_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        self.windows = VersionedTable(
            spark, self.folder / "windows", WINDOW_STATS, to_utc_date("win_start")
        )

    def process_lines(self, lines: DataFrame, step: Step) -> None:
        samples = self._receive(lines, step, window_start(self.settings))
        self.windows.upsert(
            window_stats(samples, self.settings), [*SERIES_COLUMNS, "win_start"]
        )


class DailySummaryTable(_SampleJob):
    """Maintains daily summaries of all received samples in ``summaries``.

    A late sample updates its day's rollup, which in turn updates every later summary for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        settings: MetricSettings = HOURLY_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        self.rollups = VersionedTable(
            spark, self.folder / "rollups", DAILY_ROLLUPS, col("sample_day")
        )
        self.summaries = VersionedTable(
            spark, self.folder / "summaries", DAILY_SUMMARIES, col("sample_day")
        )
        self.first_days = VersionedTable(
            spark, self.folder / "first_days", FIRST_SEEN_DAYS, lit("all")
        )

    def process_lines(self, lines: DataFrame, step: Step) -> None:
        samples = self._receive(lines, step, col("sample_day"))
        updated_rollups = self.rollups.upsert(
            compute_daily_rollups(samples), [*SERIES_COLUMNS, "sample_day"]
        )
        changed_from = col("changed_from")
        changes = updated_rollups.groupBy(*KEY_COLUMNS).agg(
            F.min("sample_day").alias("changed_from")
        )
        changes = materialize(
            changes.join(self.first_days.read(), list(KEY_COLUMNS), "left")
        )
        has_new_first_day = col("first_day").isNull() | (
            changed_from < col("first_day")
        )
        self.first_days.upsert(
            changes.filter(has_new_first_day).withColumn("first_day", changed_from),
            KEY_COLUMNS,
        )
        summaries = daily_summaries(self._rollups_behind(changes), self.settings).join(
            changes, list(KEY_COLUMNS)
        )
        self.summaries.upsert(
            summaries.filter(col("sample_day") >= changed_from),
            [*KEY_COLUMNS, "sample_day"],
        )

    def _rollups_behind(self, changes: DataFrame) -> DataFrame:
        """Read the rollups for the changed keys, including the lookback rows before each key's first change.

        A key with daily data needs one partition per lookback row. Older partitions are read only for keys with gaps.
        """
        days = self.rollups.partitions()
        lookback_rows = get_lookback_row_count(self.settings)

        def find_min_day_index(keys: DataFrame, column: str) -> int:
            (day,) = keys.agg(F.min(column).cast("string")).first()
            return len(days) if day is None else bisect_left(days, day)

        start = max(find_min_day_index(changes, "changed_from") - lookback_rows, 0)
        recent_df = salted_join(self.rollups.read(days[start:]), changes, KEY_COLUMNS)
        if start == 0:
            return recent_df
        n_before = count_if(col("sample_day") < col("changed_from")).alias("n_before")
        lookback_counts = (
            recent_df.filter(col("first_day") < days[start])
            .groupBy(*changes.columns)
            .agg(n_before)
        )
        keys_with_gaps = materialize(
            lookback_counts.filter(col("n_before") < lookback_rows).drop("n_before")
        )
        older_df = self.rollups.read(
            days[find_min_day_index(keys_with_gaps, "first_day") : start]
        )
        return recent_df.unionByName(salted_join(older_df, keys_with_gaps, KEY_COLUMNS))


class WindowAlerts(_SampleJob):
    """Writes spike, saturation and objective alerts to ``alerts``, using a fixed baseline.

    Lines must arrive in ``export_date`` order. A sample is accepted if it is exported at most
    ``lateness_days`` after its ``sample_day``. Once a later export arrives, that day's windows are closed:
    they are evaluated once over all their samples, which are then evicted. This uses export dates rather than
    an event-time watermark, which one source with clock skew could advance past the data of all other sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        baseline: DataFrame,
        *,
        rules: DataFrame | None = None,
        lateness_days: int = 1,
        settings: MetricSettings = HOURLY_SETTINGS,
    ):
        super().__init__(spark, folder, settings)
        self.alerts = VersionedTable(
            spark, self.folder / "alerts", WINDOW_ALERTS, to_utc_date("win_start")
        )
        self.baseline = materialize(baseline)
        self.rules = validate_rules(spark, rules)
        self.lateness_days = lateness_days

    def process_lines(self, lines: DataFrame, step: Step) -> None:
        is_on_time = datediff("export_date", "sample_day") <= self.lateness_days
        self.samples.append(
            clean_samples(lines, self.settings).filter(is_on_time), step.id
        )
        self.close_days(before=step.newest_export - timedelta(days=self.lateness_days))

    def close_days(self, before: date | None = None) -> None:
        """Evaluate and close the open days earlier than ``before``. Omit it at the end of the input to close all."""
        open_days = set(self.samples.partitions()) - set(self.alerts.partitions())
        days = [day for day in open_days if before is None or day < before.isoformat()]
        if days:
            windows = window_stats(self.samples.read(days), self.settings)
            flagged_df = apply_single_window_rules(
                windows, self.baseline, self.rules, self.settings
            )
            self.alerts.replace(flagged_df.filter(any_flag(SINGLE_WINDOW_FLAGS)), days)
        self.samples.retire(self.alerts.partitions())
