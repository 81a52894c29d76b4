"""DuckDB definitions of the queries in ``exports``."""

from gaugebook.plans.common_sql import KEY_COLUMNS, SERIES_COLUMNS

PARSED_LINES = r"""
WITH pieces AS (
    SELECT *, regexp_extract(
        sample_time,
        '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
        ['date', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS t
    FROM metric_samples
), typed AS (
    SELECT * EXCLUDE (t),
           try_cast(trim(t.date || ' ' || t.clock || left(t.fraction, 7)) AS TIMESTAMP)
               - to_minutes(coalesce(try_cast(t.sign || t.hours AS INT) * 60 + try_cast(t.sign || t.minutes AS INT), 0))
               AS sample_ts,
           CASE WHEN regexp_full_match(metric_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(metric_value) AS DOUBLE) END AS number
    FROM pieces
)
SELECT *, CASE WHEN sample_ts IS NULL OR year(sample_ts) < 1 THEN 'bad_time'
               WHEN number IS NULL OR NOT isfinite(number) THEN 'bad_value'
               WHEN ('' NOT IN (service, environment, region, metric_name, unit)) IS NOT TRUE THEN 'missing_name'
          END AS reason
FROM typed
"""

CLEAN_SAMPLES = f"""
SELECT export_date, sample_ts, sample_ts::DATE AS sample_day, {KEY_COLUMNS}, unit, coalesce(labels, '') AS labels,
       number AS metric_value, source_csv
FROM ({PARSED_LINES}) WHERE reason IS NULL
"""

REJECTED_SAMPLES = f"SELECT * EXCLUDE (sample_ts, number) FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"

EXPORT_QUALITY_REPORT = f"""
SELECT export_date, count(*) AS n_rows,
       count(*) FILTER (reason = 'bad_time') AS n_bad_time,
       count(*) FILTER (reason = 'bad_value') AS n_bad_value,
       count(*) FILTER (reason = 'missing_name') AS n_missing_name,
       count(*) FILTER (reason IS NULL) AS n_valid,
       count(*) FILTER (reason IS NULL AND sample_ts::DATE < export_date) AS n_late,
       greatest(max(export_date - sample_ts::DATE) FILTER (reason IS NULL), 0)::INT AS max_days_late,
       count(*) FILTER (reason IS NULL AND sample_date NOT IN ('', sample_ts::DATE::VARCHAR)) AS n_wrong_date,
       count(DISTINCT ({KEY_COLUMNS}, unit, coalesce(labels, ''))) FILTER (reason IS NULL) AS n_series
FROM ({PARSED_LINES}) GROUP BY export_date
"""

REPEATED_SAMPLES = f"""
SELECT {SERIES_COLUMNS}, sample_ts, count(*) AS n_rows, count(DISTINCT metric_value) AS n_values,
       min(metric_value) AS min_value, max(metric_value) AS max_value, count(DISTINCT export_date) AS n_exports
FROM ({CLEAN_SAMPLES}) GROUP BY ALL HAVING count(*) > 1
"""

SERIES_CATALOG = f"""
SELECT {SERIES_COLUMNS}, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts, count(*) AS n_samples,
       count(DISTINCT sample_day) AS n_days, count(DISTINCT date_trunc('hour', sample_ts)) AS n_occupied,
       date_diff('hour', date_trunc('hour', first_ts), date_trunc('hour', last_ts)) + 1 - n_occupied AS n_empty,
       count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS series_in_key
FROM ({CLEAN_SAMPLES}) GROUP BY {SERIES_COLUMNS}
"""

REPORTING_GAPS = f"""
SELECT {SERIES_COLUMNS}, hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (PARTITION BY {SERIES_COLUMNS} ORDER BY hour) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS n_hours
FROM (SELECT DISTINCT {SERIES_COLUMNS}, date_trunc('hour', sample_ts) AS hour FROM ({CLEAN_SAMPLES}))
QUALIFY n_hours > 0
"""

SILENT_SERIES = f"""
SELECT {SERIES_COLUMNS}, date_trunc('hour', last_ts) + INTERVAL 1 HOUR AS silent_since,
       date_diff('hour', silent_since, (SELECT max(export_date) + INTERVAL 1 DAY FROM metric_samples)) AS n_hours,
       coalesce(longest, 0) AS longest_gap_hours
FROM ({SERIES_CATALOG})
LEFT JOIN (SELECT {SERIES_COLUMNS}, max(n_hours) AS longest FROM ({REPORTING_GAPS}) GROUP BY ALL) USING ({SERIES_COLUMNS})
WHERE n_hours >= 24 AND n_hours > longest_gap_hours
"""
