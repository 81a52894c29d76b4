"""Reports over scored and flagged windows: service health, anomaly episodes, region-wide spikes and SLOs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from gaugebook.functions.numbers import at_least
from gaugebook.functions.times import time_bucket_index
from gaugebook.operators.rules import (
    OBJECTIVE_FIELDS,
    OBJECTIVE_KEY,
    OBJECTIVE_OPS,
    any_flag,
)
from gaugebook.schemas import KEY_COLUMNS, SERIES_COLUMNS
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings


def compute_service_health(flagged_windows: DataFrame) -> DataFrame:
    """Summarize window counts and triggered rules per service, environment and day."""
    return flagged_windows.groupBy("service", "environment", "win_date").agg(
        count("*").alias("n_windows"),
        count_if(col("n_samples") == 0).alias("n_empty"),
        count_if(any_flag()).alias("n_events"),
        count_if("is_anomaly").alias("n_spikes"),
        count_if("is_sustained").alias("n_saturated"),
        count_if("is_level_shift").alias("n_level_shifts"),
        count_if("slo_breached").alias("n_breaches"),
        F.max(F.abs("zscore")).alias("max_abs_zscore"),
    )


def find_anomaly_episodes(
    events: DataFrame, settings: MetricSettings = HOURLY_SETTINGS
) -> DataFrame:
    """Return one row per key and run of consecutive windows in which any of its series had an event."""
    anomalous_windows = events.groupBy(*KEY_COLUMNS, "win_start", "win_end").agg(
        count("*").alias("n_events"),
        F.max(F.abs("zscore")).alias("max_abs_zscore"),
        bool_or("slo_breached").alias("any_slo_breach"),
    )
    # Gaps and islands: the window index minus the row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("win_start")
    )
    return (
        anomalous_windows.withColumn(
            "run", time_bucket_index("win_start", settings.window_seconds) - row_number
        )
        .groupBy(*KEY_COLUMNS, "run")
        .agg(
            F.min("win_start").alias("episode_start"),
            F.max("win_end").alias("episode_end"),
            count("*").alias("n_windows"),
            F.sum("n_events").alias("n_events"),
            F.max("max_abs_zscore").alias("max_abs_zscore"),
            bool_or("any_slo_breach").alias("any_slo_breach"),
        )
        .drop("run")
    )


def region_wide_spikes(scored_windows: DataFrame, min_services: int = 2) -> DataFrame:
    """Find windows in which at least ``min_services`` services spiked in the same environment and region."""
    group_columns = ["environment", "region", "win_start"]
    service_counts = (
        scored_windows.filter(col("n_samples") > 0)
        .groupBy(*group_columns, "service")
        .agg(count_if("is_anomaly").alias("n_spikes"))
    )
    n_spiking = count_if(col("n_spikes") > 0)
    region_counts = service_counts.groupBy(*group_columns).agg(
        count("*").alias("n_services"),
        n_spiking.alias("n_spiking"),
        (n_spiking / count("*")).alias("share"),
        F.sum("n_spikes").alias("n_spike_windows"),
    )
    return region_counts.filter(col("n_spiking") >= min_services)


def spike_threshold_sweep(
    scored_windows: DataFrame, thresholds: Sequence[float] = (2.0, 2.5, 3.0)
) -> DataFrame:
    """Count the windows and keys that each candidate z-score threshold would flag, per metric."""
    zscore = col("zscore")
    threshold_counts = [
        struct(
            lit(float(threshold)).alias("threshold"),
            count_if(at_least(zscore, threshold)).alias("n_high"),
            count_if(at_least(-zscore, threshold)).alias("n_low"),
        )
        for threshold in thresholds
    ]
    key_counts = (
        scored_windows.filter(col("n_samples") > 0)
        .groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("n_windows"), array(*threshold_counts).alias("outcomes"))
    )
    return (
        key_counts.select("metric_name", "n_windows", inline("outcomes"))
        .groupBy("metric_name", "threshold")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_windows", "n_high", "n_low")),
            count_if(col("n_high") + col("n_low") > 0).alias("n_keys"),
        )
    )


def slo_compliance(evaluated_windows: DataFrame) -> DataFrame:
    """Compute the fraction of non-empty windows that met the SLO, for each key with a valid SLO rule."""
    daily_stats = (
        evaluated_windows.filter(col("field").isNotNull() & (col("n_samples") > 0))
        .groupBy(*KEY_COLUMNS, "win_date")
        .agg(
            count("*").alias("n_windows"),
            count_if("slo_breached").alias("n_breaches"),
            F.max(when(col("slo_breached"), col("win_start"))).alias("last_breach"),
        )
    )
    return daily_stats.groupBy(*KEY_COLUMNS).agg(
        F.sum("n_windows").alias("n_windows"),
        F.sum("n_breaches").alias("n_breaches"),
        (1 - F.sum("n_breaches") / F.sum("n_windows")).alias("compliance"),
        count("last_breach").alias("n_breach_days"),
        F.max("last_breach").alias("last_breach"),
    )


def slo_rule_audit(rules: DataFrame, samples: DataFrame) -> DataFrame:
    """Report whether each SLO rule can be triggered and whether its series use the expected unit."""
    series_per_unit = (
        samples.select(*SERIES_COLUMNS)
        .distinct()
        .groupBy(*OBJECTIVE_KEY, "unit")
        .count()
    )
    unit_mismatch_count = when(col("unit") != col("rule_unit"), col("count"))
    series_per_rule = (
        rules.withColumnRenamed("unit", "rule_unit")
        .join(series_per_unit, list(OBJECTIVE_KEY), "left")
        .groupBy(*OBJECTIVE_KEY, "field", "op")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_series"),
            coalesce(F.sum(unit_mismatch_count), lit(0)).alias("n_other_unit"),
        )
    )
    status = (
        when(~col("field").isin(*OBJECTIVE_FIELDS), "unknown_field")
        .when(~col("op").isin(*OBJECTIVE_OPS), "unknown_op")
        .when(col("n_series") == 0, "no_samples")
        .when(col("n_other_unit") > 0, "unit_mismatch")
        .otherwise("ok")
    )
    return series_per_rule.select(
        *OBJECTIVE_KEY, "n_series", "n_other_unit", status.alias("status")
    )
