"""DuckDB reference SQL for the queries in ``detection``."""

from gaugebook.plans.common_sql import (
    KEY_COLUMNS,
    SERIES_COLUMNS,
    sample_stddev,
    approx_equal,
    reaches_threshold,
)
from gaugebook.plans.exports_sql import CLEAN_SAMPLES
from gaugebook.plans.windows_sql import (
    BASELINE_DATES,
    BASELINE_WINDOWS,
    BATCH_DATE,
    HOURLY_GRID,
    HOURLY_WINDOWS,
    ONE_BATCH,
    build_baseline_sql,
    build_grid_sql,
    build_windows_sql,
)

FLAGS = "is_anomaly, is_sustained, is_level_shift, slo_breached"
IS_EVENT = "(is_anomaly OR is_sustained OR is_level_shift OR slo_breached)"
OBJECTIVE_FIELDS = "('min', 'avg', 'max', 'p50', 'p95', 'volatility', 'zscore', 'baseline_mean', 'baseline_std')"


def build_scored_windows_sql(windows: str, baseline: str) -> str:
    """Build SQL that evaluates the spike, saturation and SLO rules for each window."""
    return f"""
    WITH compared AS (
        SELECT * REPLACE (coalesce(baseline_std, 0) AS baseline_std),
               (avg_value - baseline_mean) / coalesce(nullif(baseline_std, 0), 1e-9) AS quotient
        FROM ({windows}) LEFT JOIN ({baseline}) USING (batch, {KEY_COLUMNS})
    ), objectives AS (
        SELECT service, metric_name, coalesce(field, 'p95') AS field, coalesce(op, '<=') AS op, target_value
        FROM slo_rules
    ), measured AS (
        SELECT *, CASE WHEN isfinite(quotient) AND NOT {approx_equal("avg_value", "baseline_mean")} THEN quotient ELSE 0 END
                  AS zscore,
               CASE field WHEN 'min' THEN min_value WHEN 'avg' THEN avg_value WHEN 'max' THEN max_value
                          WHEN 'p50' THEN p50 WHEN 'p95' THEN p95 WHEN 'volatility' THEN volatility
                          WHEN 'zscore' THEN zscore WHEN 'baseline_mean' THEN baseline_mean
                          WHEN 'baseline_std' THEN baseline_std END AS actual
        FROM compared LEFT JOIN objectives USING (service, metric_name)
    )
    SELECT *, {reaches_threshold("abs(zscore)", "2")} AS is_anomaly,
           suffix(metric_name, '_percent') AND {reaches_threshold("p95", "85")} AS is_sustained,
           coalesce((op = '<=' AND actual > target_value OR op = '>=' AND actual < target_value)
                    AND NOT isnan(target_value) AND NOT {approx_equal("actual", "target_value")}, false) AS slo_breached
    FROM measured
    """


def build_level_shifts_sql(grid: str) -> str:
    return f"""
    WITH days AS (
        SELECT batch, {KEY_COLUMNS}, win_date, max({{'start': win_start, 'unit': unit, 'labels': labels}}) AS last_row,
               list(avg_value ORDER BY win_start DESC, unit DESC, labels DESC) AS newest_first,
               {sample_stddev("avg_value")} AS spread
        FROM ({grid}) GROUP BY ALL HAVING count(*) >= 6
    )
    SELECT batch, {KEY_COLUMNS}, win_date, last_row.unit AS unit, last_row.labels AS labels, last_row.start AS win_start,
           list_avg(newest_first[4:6]) AS previous_mean, list_avg(newest_first[1:3]) AS recent_mean,
           CASE WHEN spread = 0 THEN 1 ELSE spread END AS sigma,
           {reaches_threshold("abs(recent_mean - previous_mean)", "sigma")} AS is_level_shift
    FROM days
    """


def build_flagged_windows_sql(grid: str, baseline: str) -> str:
    return f"""
    WITH grid AS MATERIALIZED ({grid})
    SELECT scored.*, coalesce(shifts.is_level_shift, false) AS is_level_shift
    FROM ({build_scored_windows_sql("FROM grid", baseline)}) AS scored
    LEFT JOIN ({build_level_shifts_sql("FROM grid")}) AS shifts USING (batch, {SERIES_COLUMNS}, win_start)
    """


BASELINE_WITH_FALLBACK = build_baseline_sql(f"""
{BASELINE_WINDOWS}
UNION ALL
SELECT batch, {KEY_COLUMNS}, avg_value FROM ({HOURLY_WINDOWS}) WHERE NOT EXISTS ({BASELINE_DATES})
""")
SCORED_WINDOWS = build_scored_windows_sql(HOURLY_GRID, BASELINE_WITH_FALLBACK)
FLAGGED_WINDOWS = build_flagged_windows_sql(HOURLY_GRID, BASELINE_WITH_FALLBACK)
EVENTS = f"SELECT * FROM ({FLAGGED_WINDOWS}) WHERE {IS_EVENT}"

SPIKE_SCORES = f"SELECT {SERIES_COLUMNS}, win_start, avg_value, baseline_mean, baseline_std, zscore, is_anomaly FROM ({SCORED_WINDOWS})"

SELF_BASELINE_SPIKES = f"""
SELECT {SERIES_COLUMNS}, win_start, avg_value, baseline_mean, baseline_std, zscore
FROM ({build_scored_windows_sql(HOURLY_WINDOWS, build_baseline_sql(HOURLY_WINDOWS))}) WHERE is_anomaly
"""

_BATCH_PER_DAY = f"""
SELECT * REPLACE (win_start::DATE AS batch) FROM ({HOURLY_WINDOWS}) WHERE win_start::DATE >= {BATCH_DATE}
"""
_TRAILING_WINDOWS = f"""
SELECT day + unnest(range(1, 29))::INT AS batch, {KEY_COLUMNS}, avg_value FROM (
    SELECT win_date AS day, {KEY_COLUMNS}, avg_value FROM window_history WHERE win_date < {BATCH_DATE}
    UNION ALL
    SELECT batch, {KEY_COLUMNS}, avg_value FROM ({_BATCH_PER_DAY})
)
"""
SPIKE_BACKFILL = f"""
SELECT {SERIES_COLUMNS}, win_start, avg_value, n_windows AS n_history, baseline_mean, zscore
FROM ({build_scored_windows_sql(_BATCH_PER_DAY, build_baseline_sql(_TRAILING_WINDOWS))}) WHERE is_anomaly
"""

SPIKE_THRESHOLD_SWEEP = f"""
SELECT metric_name, threshold, count(*) AS n_windows,
       count(*) FILTER ({reaches_threshold("zscore", "threshold")}) AS n_high,
       count(*) FILTER ({reaches_threshold("-zscore", "threshold")}) AS n_low,
       count(DISTINCT ({KEY_COLUMNS})) FILTER ({reaches_threshold("abs(zscore)", "threshold")}) AS n_keys
FROM (SELECT *, unnest([2.0, 2.5, 3.0])::DOUBLE AS threshold FROM ({SCORED_WINDOWS}) WHERE n_samples > 0) GROUP BY ALL
"""

REGION_WIDE_SPIKES = f"""
SELECT environment, region, win_start, count(DISTINCT service) AS n_services,
       count(DISTINCT service) FILTER (is_anomaly) AS n_spiking, n_spiking / n_services AS share,
       count(*) FILTER (is_anomaly) AS n_spike_windows
FROM ({SCORED_WINDOWS}) WHERE n_samples > 0 GROUP BY environment, region, win_start HAVING n_spiking >= 2
"""

SATURATED_WINDOWS = f"SELECT {SERIES_COLUMNS}, win_start, n_samples, p95, max_value FROM ({SCORED_WINDOWS}) WHERE is_sustained"

LEVEL_SHIFTS = f"SELECT * EXCLUDE (batch) FROM ({build_level_shifts_sql(HOURLY_GRID)})"

SLO_BREACHES = f"SELECT {SERIES_COLUMNS}, win_start, field, op, target_value, actual FROM ({SCORED_WINDOWS}) WHERE slo_breached"

SLO_COMPLIANCE = f"""
SELECT {KEY_COLUMNS}, count(*) AS n_windows, count(*) FILTER (slo_breached) AS n_breaches,
       1 - n_breaches / count(*) AS compliance, count(DISTINCT win_date) FILTER (slo_breached) AS n_breach_days,
       max(win_start) FILTER (slo_breached) AS last_breach
FROM ({SCORED_WINDOWS}) WHERE n_samples > 0 AND field IN {OBJECTIVE_FIELDS} AND op IN ('<=', '>=') GROUP BY {KEY_COLUMNS}
"""

SLO_RULE_AUDIT = f"""
SELECT service, metric_name, count(series.unit) AS n_series,
       count(*) FILTER (series.unit <> slo_rules.unit) AS n_other_unit,
       CASE WHEN field NOT IN {OBJECTIVE_FIELDS} THEN 'unknown_field' WHEN op NOT IN ('<=', '>=') THEN 'unknown_op'
            WHEN n_series = 0 THEN 'no_samples' WHEN n_other_unit > 0 THEN 'unit_mismatch' ELSE 'ok' END AS status
FROM slo_rules LEFT JOIN (SELECT DISTINCT {SERIES_COLUMNS} FROM ({CLEAN_SAMPLES})) AS series USING (service, metric_name)
GROUP BY service, metric_name, field, op
"""

ANOMALY_EVENTS = f"""
SELECT {SERIES_COLUMNS}, win_start, win_end, win_date, avg_value, p95, max_value, volatility, trend, zscore, {FLAGS}, source_csv
FROM ({EVENTS})
"""

ANOMALY_EVENTS_15MIN = f"""
SELECT {SERIES_COLUMNS}, win_start, avg_value, p95, trend, zscore, {FLAGS}
FROM ({build_flagged_windows_sql(build_grid_sql(ONE_BATCH, 15), build_baseline_sql(build_windows_sql(ONE_BATCH, 15)))}) WHERE {IS_EVENT}
"""

SERVICE_HEALTH_DAILY = f"""
SELECT service, environment, win_date, count(*) AS n_windows, count(*) FILTER (n_samples = 0) AS n_empty,
       count(*) FILTER ({IS_EVENT}) AS n_events, count(*) FILTER (is_anomaly) AS n_spikes,
       count(*) FILTER (is_sustained) AS n_saturated, count(*) FILTER (is_level_shift) AS n_level_shifts,
       count(*) FILTER (slo_breached) AS n_breaches, max(abs(zscore)) AS max_abs_zscore
FROM ({FLAGGED_WINDOWS}) GROUP BY ALL
"""

ANOMALY_EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(lag(win_end) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY win_start) < win_start, true) AS opens
    FROM ({EVENTS})
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY win_start) AS episode FROM marked
)
SELECT {KEY_COLUMNS}, min(win_start) AS episode_start, max(win_end) AS episode_end, count(DISTINCT win_start) AS n_hours,
       count(*) AS n_events, max(abs(zscore)) AS max_abs_zscore, bool_or(slo_breached) AS any_slo_breach
FROM numbered GROUP BY {KEY_COLUMNS}, episode
"""
