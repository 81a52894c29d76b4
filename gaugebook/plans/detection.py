"""Anomaly detection queries and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import can_broadcast
from gaugebook.jobs.ingest import window_grid
from gaugebook.operators import health, rules
from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.operators.windows import fill_gaps, compute_window_averages, window_stats
from gaugebook.plans.inputs import Inputs
from gaugebook.schemas import KEY_COLUMNS, SERIES_COLUMNS
from gaugebook.settings import QUARTER_HOURLY_SETTINGS, MetricSettings

_WINDOW = (*SERIES_COLUMNS, "win_start")


def spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hourly window against its key's baseline and flag spikes in either direction."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.scored(fill_gaps(compute_window_averages(inputs.samples)))
    return scored.select(
        *_WINDOW, "avg_value", "baseline_mean", "baseline_std", "zscore", "is_anomaly"
    )


def self_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes without history, using a baseline computed from the batch itself."""
    windows = materialize(
        compute_window_averages(Inputs(spark, data_dir).samples).select(
            *_WINDOW, "avg_value"
        )
    )
    spikes = rules.with_spikes(windows, compute_baseline_stats(windows)).filter(
        "is_anomaly"
    )
    return spikes.select(
        *_WINDOW, "avg_value", "baseline_mean", "baseline_std", "zscore"
    )


def spike_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill spikes for all days in the batch at once, scoring each day against the preceding 28 days."""
    inputs = Inputs(spark, data_dir)
    in_batch = col("win_date") >= inputs.batch_date
    windows = materialize(
        compute_window_averages(inputs.samples)
        .filter(in_batch)
        .select(*_WINDOW, "win_date", "avg_value")
    )
    spikes = rules.backfill_spikes(windows, inputs.history.read().filter(~in_batch))
    return spikes.select(*_WINDOW, "avg_value", "n_history", "baseline_mean", "zscore")


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows per metric that would be flagged at each candidate spike threshold."""
    inputs = Inputs(spark, data_dir)
    return health.spike_threshold_sweep(
        inputs.scored(compute_window_averages(inputs.samples))
    )


def region_wide_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which multiple services in a region spiked, suggesting a common root cause."""
    inputs = Inputs(spark, data_dir)
    return health.region_wide_spikes(
        inputs.scored(compute_window_averages(inputs.samples))
    )


def saturated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly windows in which a percentage metric reached the saturation threshold."""
    windows = window_stats(
        Inputs(spark, data_dir).samples.filter(rules.is_percentage())
    )
    return (
        rules.with_saturation(windows)
        .filter("is_sustained")
        .select(*_WINDOW, "n_samples", "p95", "max_value")
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag level shifts per key and day by comparing the last three windows with the previous three."""
    grid = fill_gaps(compute_window_averages(Inputs(spark, data_dir).samples))
    return rules.level_shifts(
        materialize(grid.select(*_WINDOW, "win_date", "left_in_day", "avg_value"))
    ).select(
        *KEY_COLUMNS,
        "win_date",
        "unit",
        "labels",
        "win_start",
        "previous_mean",
        "recent_mean",
        "sigma",
        "is_level_shift"
    )


def slo_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly windows that breach their service's SLO."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.scored(
        fill_gaps(window_stats(_filter_samples_with_objectives(inputs)))
    )
    breaches = rules.with_objectives(scored, inputs.table("slo_rules")).filter(
        "slo_breached"
    )
    return breaches.select(*_WINDOW, "field", "op", "target_value", "actual")


def slo_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hourly windows that met the SLO for each key."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.scored(window_stats(_filter_samples_with_objectives(inputs)))
    return health.slo_compliance(
        rules.with_objectives(scored, inputs.table("slo_rules"))
    )


def slo_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SLO rule's status, flagging unit mismatches and rules that silently never fire."""
    inputs = Inputs(spark, data_dir)
    return health.slo_rule_audit(inputs.table("slo_rules"), inputs.samples)


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly windows that triggered any of the four rules, with their statistics and rule flags."""
    stat_columns = ["avg_value", "p95", "max_value", "volatility", "trend", "zscore"]
    return Inputs(spark, data_dir).events.select(
        *_WINDOW, "win_end", "win_date", *stat_columns, *rules.FLAGS, "source_csv"
    )


def anomaly_events_15min(
    spark: SparkSession,
    data_dir: str,
    settings: MetricSettings = QUARTER_HOURLY_SETTINGS,
) -> DataFrame:
    """Detect events in 15-minute windows. Hourly history does not apply, so the baseline comes from the batch."""
    inputs = Inputs(spark, data_dir)
    grid = window_grid(inputs.samples, settings)
    events = rules.find_events(
        grid, compute_baseline_stats(grid), inputs.table("slo_rules"), settings
    )
    return events.select(*_WINDOW, "avg_value", "p95", "trend", "zscore", *rules.FLAGS)


def service_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health metrics for each service and environment."""
    inputs = Inputs(spark, data_dir)
    return health.compute_service_health(
        rules.flag_windows(inputs.grid, inputs.baseline, inputs.table("slo_rules"))
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each key's consecutive anomalous hours into one row per episode."""
    return health.find_anomaly_episodes(
        Inputs(spark, data_dir).events
    ).withColumnRenamed("n_windows", "n_hours")


def _filter_samples_with_objectives(inputs: Inputs) -> DataFrame:
    """Drop keys with no SLO early, since they cannot breach one. Skip the filter if it would require a shuffle."""
    objectives = rules.get_valid_objectives(inputs.table("slo_rules"))
    if not can_broadcast(objectives):
        return inputs.samples
    return inputs.samples.join(objectives, list(rules.OBJECTIVE_KEY), "left_semi")
