"""DuckDB reference SQL for the queries in ``daily``."""

from gaugebook.plans.common_sql import (
    KEY_COLUMNS,
    SERIES_COLUMNS,
    sample_stddev,
    approx_equal,
    mean,
    trend,
)
from gaugebook.plans.exports_sql import CLEAN_SAMPLES
from gaugebook.plans.windows_sql import ONE_BATCH


def build_rollups_sql(samples: str) -> str:
    return f"""
    SELECT batch, {SERIES_COLUMNS}, sample_day, count(*) AS n_samples, {mean("metric_value")} AS mean_value,
           quantile_cont(metric_value, 0.5) AS p50, quantile_cont(metric_value, 0.95) AS p95,
           max(metric_value) AS max_value, coalesce(min(nullif(source_csv, '')), '') AS source_csv
    FROM ({samples}) GROUP BY ALL
    """


def build_daily_changes_sql(samples: str) -> str:
    def relative_change(previous: str) -> str:
        return f"""CASE WHEN {previous} IS NULL OR {approx_equal("mean_value", previous)} THEN 0
                        WHEN {previous} = 0 THEN sign(mean_value) * 'inf'::DOUBLE ELSE mean_value / {previous} - 1 END"""

    return f"""
    WITH framed AS (
        SELECT *, lag(mean_value) OVER in_order AS one_back, lag(mean_value, 7) OVER in_order AS seven_back,
               CASE WHEN count(*) OVER frame >= 7 THEN avg(mean_value) OVER frame END AS roll_mean,
               CASE WHEN count(*) OVER frame >= 7 THEN {sample_stddev("mean_value", "OVER frame")} END AS roll_std
        FROM ({build_rollups_sql(samples)})
        WINDOW in_order AS (PARTITION BY batch, {KEY_COLUMNS} ORDER BY sample_day, unit, labels),
               frame AS (in_order ROWS 27 PRECEDING)
    )
    SELECT *, {relative_change("one_back")} AS d1_pct, {relative_change("seven_back")} AS d7_pct,
           {trend("mean_value", "one_back")} AS trend,
           CASE WHEN roll_std > 0 AND NOT {approx_equal("mean_value", "roll_mean")} THEN (mean_value - roll_mean) / roll_std
                ELSE 0 END AS zscore_28d
    FROM framed
    """


def build_summaries_sql(samples: str) -> str:
    return f"""
    SELECT batch, {KEY_COLUMNS}, sample_day, unit, labels, mean_value, p50, p95, max_value, d1_pct, d7_pct, zscore_28d, trend,
           source_csv
    FROM ({build_daily_changes_sql(samples)})
    QUALIFY row_number() OVER (PARTITION BY batch, {KEY_COLUMNS}, sample_day ORDER BY unit, labels) = 1
    """


SUMMARIES = build_summaries_sql(ONE_BATCH)

DAILY_ROLLUPS = f"SELECT * EXCLUDE (batch) FROM ({build_rollups_sql(ONE_BATCH)})"

DAILY_DELTAS = f"SELECT {SERIES_COLUMNS}, sample_day, mean_value, d1_pct, d7_pct, trend FROM ({build_daily_changes_sql(ONE_BATCH)})"

DAILY_ROLLING_ZSCORE = f"""
SELECT {SERIES_COLUMNS}, sample_day, mean_value, roll_mean, roll_std, zscore_28d FROM ({build_daily_changes_sql(ONE_BATCH)})
"""

DAILY_SUMMARIES = f"SELECT * EXCLUDE (batch) FROM ({SUMMARIES})"

LATE_SAMPLE_CORRECTIONS = f"""
SELECT {SERIES_COLUMNS}, sample_day, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
       max(export_date) AS last_export, avg(metric_value) FILTER (on_time) AS on_time_mean,
       quantile_cont(metric_value, 0.95) FILTER (on_time) AS on_time_p95,
       avg(metric_value) AS final_mean, quantile_cont(metric_value, 0.95) AS final_p95
FROM (SELECT *, export_date <= sample_day AS on_time FROM ({CLEAN_SAMPLES})) GROUP BY ALL HAVING n_late > 0
"""
