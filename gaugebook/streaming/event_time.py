"""Event-time alerts, emitted as soon as the watermark passes the end of a window.

Spark's state store keeps a few mergeable aggregates per open window. Partial aggregation runs before the shuffle, so
even a heavily skewed window needs only one state row. When the watermark passes a window, it is joined to the baseline
and the objectives. Exact percentiles are not mergeable, but they are bounded by the window's min and max. Samples are
therefore re-read only for the few windows that could alert with their percentiles at either bound.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from gaugebook.cluster.files import AnyPath, ManagedFolder, literal_path
from gaugebook.cluster.scratch import materialize, scratch_scope
from gaugebook.cluster.skew import semi_join_keys
from gaugebook.functions.times import to_utc_date
from gaugebook.jobs.ingest import validate_rules
from gaugebook.operators.percentiles import MEDIAN_AND_P95, aggregate_with_percentiles
from gaugebook.operators.rules import (
    SINGLE_WINDOW_FLAGS,
    any_flag,
    join_objectives,
    with_breaches,
    with_saturation,
    with_spikes,
)
from gaugebook.operators.samples import clean_samples
from gaugebook.operators.windows import build_mergeable_aggregates, window_start
from gaugebook.schemas import (
    CLOSED_ALERTS,
    DROPPED_SAMPLES,
    RECEIVED_SAMPLES,
    SERIES_COLUMNS,
    WATERMARK_LOG,
)
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings
from gaugebook.sources.tables import watch_parquet
from gaugebook.sources.versioned import VersionedTable
from gaugebook.streaming.job import ExportJob, Step

log = logging.getLogger(__name__)

DEFAULT_WATERMARK_DELAY = timedelta(hours=2)

_WINDOW_KEY = [*SERIES_COLUMNS, "win_start"]


def closed_windows(
    samples: DataFrame, delay: timedelta, settings: MetricSettings = HOURLY_SETTINGS
) -> DataFrame:
    """Aggregate a sample stream with ``build_mergeable_aggregates``, emitting windows as the watermark passes them.

    Spark's watermark starts at the Unix epoch, so earlier event times are clamped to it for watermarking.
    """
    clamped_df = samples.withColumn(
        "clock", greatest("sample_ts", timestamp_seconds(lit(0)))
    )
    return (
        clamped_df.withWatermark("clock", f"{delay // timedelta(seconds=1)} seconds")
        .groupBy(
            window("clock", f"{settings.window_minutes} minutes"),
            *SERIES_COLUMNS,
            window_start(settings),
        )
        .agg(*build_mergeable_aggregates())
        .drop("window")
    )


def alert_candidate_windows(
    windows: DataFrame,
    baseline: DataFrame,
    rules: DataFrame,
    settings: MetricSettings = HOURLY_SETTINGS,
) -> DataFrame:
    """Return the windows that could alert given their percentile bounds, with their score and objective."""
    windows = join_objectives(
        with_spikes(windows, baseline, settings), rules
    ).withColumn("is_suspect", lit(False))
    for bound in ("min_value", "max_value"):
        flagged_df = _with_percentile_flags(
            windows.withColumns(dict.fromkeys(MEDIAN_AND_P95, col(bound))), settings
        )
        windows = flagged_df.withColumn(
            "is_suspect", any_flag(["is_suspect", *SINGLE_WINDOW_FLAGS])
        )[windows.columns]
    return windows.filter("is_suspect").drop("is_suspect")


class EventTimeAlerts(ExportJob):
    """Appends each spike, saturation and objective alert to ``alerts`` exactly once, when its window closes.

    After each export, the watermark is the max event time so far minus ``delay``, and windows ending at or before it
    are closed. A sample is routed to ``dropped`` if its window closed before its export arrived (``late``), or if it
    is dated after its export (``future``), so clock skew in one source cannot close the windows of every series.
    ``watermarks`` records the watermark before and after each export, so that processing a backlog produces the same
    rows as processing the exports one at a time.

    Each step's valid samples are committed as one folder under ``received``, which a second, stateful query
    consumes. The samples are retained, but a folder is not re-read once the watermark has passed its last window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        baseline: DataFrame,
        *,
        rules: DataFrame | None = None,
        delay: timedelta = DEFAULT_WATERMARK_DELAY,
        settings: MetricSettings = HOURLY_SETTINGS,
    ):
        if delay < timedelta(0) or delay.microseconds:
            raise ValueError(
                f"the delay must be whole seconds and not negative, got {delay}"
            )
        super().__init__(spark, folder)
        self.alerts = VersionedTable(
            spark, self.folder / "alerts", CLOSED_ALERTS, to_utc_date("win_start")
        )
        self.dropped = VersionedTable(
            spark, self.folder / "dropped", DROPPED_SAMPLES, col("export_date")
        )
        self.watermarks = VersionedTable(
            spark, self.folder / "watermarks", WATERMARK_LOG, lit("all")
        )
        self.baseline = materialize(baseline)
        self.rules = validate_rules(spark, rules)
        self.delay = delay
        self.settings = settings
        self._received = self.folder / "received"

    def process_lines(self, lines: DataFrame, step: Step) -> None:
        step_name = f"{step.batch_id}-{step.newest_export}"
        if not (self._received / step_name).exists():
            staging_folder = ManagedFolder(self.spark, self._received, prefix="_draft-")
            valid_df = clean_samples(lines, self.settings).withColumn(
                "step", lit(step_name)
            )
            valid_df.write.parquet(str(staging_folder), mode="append")
            staging_folder.move_to(self._received / step_name)
        samples = self._samples_of([step_name])
        watermarks = self.watermarks.upsert(
            self._watermarks_of(samples, step_name), ["step", "export_date"]
        )
        dropped_df = self.dropped.append(
            self._with_reason(samples, watermarks).dropna(subset="reason"), step.id
        ).rows
        if n_dropped := dropped_df.count():
            log.warning(
                "dropped %d samples of the exports up to %s",
                n_dropped,
                step.newest_export,
            )
        self._close_windows()

    def report(self) -> DataFrame:
        """Return every window that has an alert or a dropped sample, with its ``n_dropped`` count."""
        drop_counts = (
            self.dropped.read()
            .groupBy(*SERIES_COLUMNS, window_start(self.settings))
            .agg(count("*").alias("n_dropped"))
        )
        return (
            self.alerts.read()
            .join(drop_counts, _WINDOW_KEY, "full")
            .fillna({"n_dropped": 0})
        )

    def _samples_of(self, step_names: list[str]) -> DataFrame:
        paths = (literal_path(self._received / name) for name in step_names)
        return self.spark.read.schema(RECEIVED_SAMPLES).parquet(*paths)

    def _watermarks_of(self, samples: DataFrame, step_name: str) -> DataFrame:
        """Compute the watermark before and after each export.

        Late samples are behind the watermark, so the max event time can be computed before dropping them.
        """
        previous_df = self.watermarks.read().filter(col("step") != step_name)
        previous_watermark = timestamp_micros(
            lit(previous_df.agg(unix_micros(F.max("watermark"))).first()[0]).cast(
                "long"
            )
        )
        export_watermark = timestamp_micros(
            unix_micros("latest") - self.delay // timedelta(microseconds=1)
        )
        preceding_rows = (
            Window.partitionBy("step")
            .orderBy("export_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            samples.filter(~_is_future())
            .groupBy("step", "export_date")
            .agg(F.max("sample_ts").alias("latest"))
            .withColumn(
                "watermark_before",
                greatest(
                    previous_watermark, F.max(export_watermark).over(preceding_rows)
                ),
            )
            .withColumn("watermark", greatest("watermark_before", export_watermark))
        )

    def _with_reason(self, samples: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Add each sample's drop ``reason``, or null. Watermarks have one row per daily export, so are broadcast."""
        cutoffs = broadcast(
            watermarks.select("step", "export_date", "watermark_before")
        )
        is_late = self._end_of(window_start(self.settings)) <= unix_seconds(
            "watermark_before"
        )
        reason = when(_is_future(), "future").when(is_late, "late")
        return samples.join(cutoffs, ["step", "export_date"], "left").withColumn(
            "reason", reason
        )

    def _counted(self, samples: DataFrame) -> DataFrame:
        return self._with_reason(samples, self.watermarks.read()).filter(
            col("reason").isNull()
        )

    def _end_of(self, start: Column | str) -> Column:
        return unix_seconds(start) + self.settings.window_seconds

    def _close_windows(self) -> None:
        samples = self._counted(
            watch_parquet(self.spark, self._received, RECEIVED_SAMPLES)
        )
        windows = closed_windows(samples, self.delay, self.settings)
        candidates = alert_candidate_windows(
            windows, self.baseline, self.rules, self.settings
        )
        writer = candidates.writeStream.outputMode("append").foreachBatch(
            scratch_scope()(self._raise_alerts)
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{self.folder}/open_windows"
        ).awaitTermination()

    def _raise_alerts(self, candidates: DataFrame, batch_id: int) -> None:
        candidates = materialize(candidates)
        (earliest_start,) = candidates.agg(unix_seconds(F.min("win_start"))).first()
        if earliest_start is None:
            return
        recent_watermarks = self.watermarks.read().filter(
            unix_seconds("latest") >= earliest_start
        )
        watermark_seconds = map(unix_seconds, ("watermark_before", "watermark"))
        exports = recent_watermarks.select(
            "step", "export_date", *watermark_seconds
        ).collect()
        samples = self._counted(
            self._samples_of(sorted({export.step for export in exports}))
        )
        values_df = samples.select(
            *SERIES_COLUMNS, window_start(self.settings), "metric_value"
        )
        matched_df = semi_join_keys(values_df, candidates.select(*_WINDOW_KEY))
        n_values = count("*").alias("n_values")
        percentiles = aggregate_with_percentiles(
            matched_df, _WINDOW_KEY, [n_values], {"metric_value": MEDIAN_AND_P95}
        )
        flagged_df = _with_percentile_flags(
            candidates.join(percentiles, _WINDOW_KEY), self.settings
        )

        advances = sorted(
            (after, day) for _, day, before, after in exports if after != before
        )
        closed_on = coalesce(
            *(
                when(self._end_of("win_start") <= watermark, day)
                for watermark, day in advances
            )
        )
        self.alerts.append(
            flagged_df.filter(any_flag(SINGLE_WINDOW_FLAGS)).withColumn(
                "closed_on", closed_on
            ),
            batch_id,
        )


def _is_future() -> Column:
    return col("sample_day") > col("export_date")


def _with_percentile_flags(windows: DataFrame, settings: MetricSettings) -> DataFrame:
    return with_breaches(with_saturation(windows, settings))
