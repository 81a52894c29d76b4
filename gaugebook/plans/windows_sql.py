"""DuckDB definitions of the queries in ``windows``. The ``batch`` column identifies the run each row belongs to."""

from gaugebook.plans.common_sql import (
    KEY_COLUMNS,
    SERIES_COLUMNS,
    sample_stddev,
    mean,
    trend,
)
from gaugebook.plans.exports_sql import CLEAN_SAMPLES

STATISTICS = "min_value, avg_value, max_value, p50, p95, volatility"
BATCH_DATE = "(SELECT min(export_date) FROM metric_samples)"

ONE_BATCH = f"SELECT 0 AS batch, * FROM ({CLEAN_SAMPLES})"
BATCH_PER_EXPORT = f"SELECT export_date AS batch, * FROM ({CLEAN_SAMPLES})"


def build_windows_sql(samples_sql: str, minutes: int = 60) -> str:
    return f"""
    SELECT batch, {SERIES_COLUMNS}, time_bucket(INTERVAL {minutes} MINUTE, sample_ts) AS win_start,
           count(*) AS n_samples, min(metric_value) AS min_value, {mean("metric_value")} AS avg_value,
           max(metric_value) AS max_value, quantile_cont(metric_value, 0.5) AS p50,
           quantile_cont(metric_value, 0.95) AS p95, {sample_stddev("metric_value")} AS volatility,
           coalesce(min(nullif(source_csv, '')), '') AS source_csv
    FROM ({samples_sql}) GROUP BY ALL
    """


def build_grid_sql(samples_sql: str, minutes: int = 60) -> str:
    return f"""
    WITH occupied AS ({build_windows_sql(samples_sql, minutes)}),
    calendar AS (
        SELECT batch, {SERIES_COLUMNS}, unnest(generate_series(min(win_start), max(win_start), INTERVAL {minutes} MINUTE))
               AS win_start
        FROM occupied GROUP BY batch, {SERIES_COLUMNS}
    )
    SELECT batch, {SERIES_COLUMNS}, win_start, win_start + INTERVAL {minutes} MINUTE AS win_end, win_start::DATE AS win_date,
           row_number() OVER in_time AS seq, coalesce(n_samples, 0) AS n_samples, {STATISTICS},
           {trend("avg_value", "lag(avg_value) OVER in_time")} AS trend, coalesce(source_csv, '') AS source_csv
    FROM calendar LEFT JOIN occupied USING (batch, {SERIES_COLUMNS}, win_start)
    WINDOW in_time AS (PARTITION BY batch, {SERIES_COLUMNS} ORDER BY win_start)
    """


def build_baseline_sql(windows_sql: str) -> str:
    return f"""
    SELECT batch, {KEY_COLUMNS}, count(*) AS n_windows, avg(avg_value) AS baseline_mean,
           {sample_stddev("avg_value")} AS baseline_std
    FROM ({windows_sql}) WHERE isfinite(avg_value) GROUP BY ALL
    """


HOURLY_WINDOWS = build_windows_sql(ONE_BATCH)
HOURLY_GRID = build_grid_sql(ONE_BATCH)

BASELINE_DATES = f"""
SELECT DISTINCT win_date FROM window_history WHERE win_date < {BATCH_DATE} ORDER BY win_date DESC LIMIT 28
"""
BASELINE_WINDOWS = f"SELECT 0 AS batch, {KEY_COLUMNS}, avg_value FROM window_history WHERE win_date IN ({BASELINE_DATES})"

WINDOW_STATS = f"""
SELECT {SERIES_COLUMNS}, win_start, win_start + INTERVAL 1 HOUR AS win_end, win_start::DATE AS win_date, n_samples,
       {STATISTICS}, source_csv
FROM ({HOURLY_WINDOWS})
"""

WINDOW_GRID = f"SELECT {SERIES_COLUMNS}, win_start, seq, n_samples, avg_value, trend FROM ({HOURLY_GRID})"

WINDOW_STATS_15MIN = f"""
SELECT {SERIES_COLUMNS}, win_start, win_end, n_samples, {STATISTICS}, trend FROM ({build_grid_sql(ONE_BATCH, 15)})
"""

HISTORY_SCAN = f"""
SELECT win_date, count(*) AS n_rows, count(*) - count(DISTINCT ({SERIES_COLUMNS}, win_start)) AS n_repeats,
       count(*) FILTER (isfinite(avg_value) IS NOT TRUE) AS n_empty, count(DISTINCT ({KEY_COLUMNS})) AS n_keys,
       win_date IN ({BASELINE_DATES}) AS in_baseline
FROM window_history GROUP BY win_date
"""

WINDOW_HISTORY_WRITE = f"""
WITH written AS (SELECT * FROM ({HOURLY_GRID}) WHERE win_date >= {BATCH_DATE})
SELECT win_date, {SERIES_COLUMNS}, win_start, win_end, {STATISTICS}, trend FROM written
UNION ALL
SELECT win_date, {SERIES_COLUMNS}, timezone('UTC', win_start), timezone('UTC', win_end),
       {", ".join(f"CASE WHEN NOT isnan({name}) THEN {name} END" for name in STATISTICS.split(", "))}, trend
FROM window_history WHERE win_date NOT IN (SELECT win_date FROM written)
"""

HISTORY_EXPORT = f"""
SELECT win_date || '.parquet' AS entry_name, count(*) AS n_rows, count(DISTINCT ({SERIES_COLUMNS})) AS n_series,
       count(*) FILTER (isfinite(avg_value) IS NOT TRUE) AS n_empty, min(win_start) AS first_start,
       max(win_end) AS last_end, min(min_value) FILTER (isfinite(min_value)) AS lowest,
       max(max_value) FILTER (isfinite(max_value)) AS highest, avg(avg_value) FILTER (isfinite(avg_value)) AS mean_avg
FROM ({WINDOW_HISTORY_WRITE}) GROUP BY win_date
"""

BASELINE_STATS = (
    f"SELECT * EXCLUDE (batch) FROM ({build_baseline_sql(BASELINE_WINDOWS)})"
)

TRAILING_BASELINE = f"""
SELECT days.*, count(past.avg_value) AS n_windows, avg(past.avg_value) AS baseline_mean,
       {sample_stddev("past.avg_value")} AS baseline_std
FROM (SELECT DISTINCT {KEY_COLUMNS}, win_date FROM window_history) AS days
LEFT JOIN window_history AS past
    ON (past.service, past.environment, past.region, past.metric_name)
        = (days.service, days.environment, days.region, days.metric_name)
    AND days.win_date - past.win_date BETWEEN 1 AND 28 AND isfinite(past.avg_value)
GROUP BY ALL
"""

BASELINE_COVERAGE = f"""
SELECT {KEY_COLUMNS}, coalesce(sent, 0) AS n_samples, coalesce(saved, 0) AS n_history,
       CASE WHEN sent IS NULL THEN 'silent' WHEN saved IS NULL THEN 'no_baseline'
            WHEN levels = 1 THEN 'no_spread' ELSE 'ok' END AS status
FROM (SELECT {KEY_COLUMNS}, count(*) AS sent FROM ({CLEAN_SAMPLES}) GROUP BY ALL)
FULL JOIN (
    SELECT {KEY_COLUMNS}, count(*) AS saved, count(DISTINCT avg_value) AS levels
    FROM ({BASELINE_WINDOWS}) WHERE isfinite(avg_value) GROUP BY ALL
) USING ({KEY_COLUMNS})
"""
