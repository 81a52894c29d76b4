"""DuckDB definitions of the final output tables of the queries in ``streams``."""

from gaugebook.plans.cards_sql import build_cards_sql
from gaugebook.plans.common_sql import KEY_COLUMNS, SERIES_COLUMNS
from gaugebook.plans.daily_sql import DAILY_SUMMARIES, build_summaries_sql
from gaugebook.plans.detection_sql import (
    IS_EVENT,
    build_flagged_windows_sql,
    build_scored_windows_sql,
)
from gaugebook.plans.exports_sql import PARSED_LINES
from gaugebook.plans.search_sql import QUESTION_SOURCES
from gaugebook.plans.store_sql import STORE_UPSERT
from gaugebook.plans.windows_sql import (
    BASELINE_WINDOWS,
    BATCH_PER_EXPORT,
    ONE_BATCH,
    WINDOW_STATS,
    build_baseline_sql,
    build_grid_sql,
    build_windows_sql,
)

STREAM_SAMPLE_LANDING = f"""
SELECT export_date, coalesce(reason, 'valid') AS outcome, count(*) AS n_rows,
       min(sample_ts) FILTER (reason IS NULL) AS first_ts, max(sample_ts) FILTER (reason IS NULL) AS last_ts,
       sum(number) FILTER (reason IS NULL) AS value_sum
FROM ({PARSED_LINES}) GROUP BY ALL
"""

STREAM_WINDOW_STATS = (
    f"SELECT * EXCLUDE (win_end, win_date, source_csv) FROM ({WINDOW_STATS})"
)

_ON_TIME_SAMPLES = f"SELECT * FROM ({ONE_BATCH}) WHERE export_date - sample_day <= 1"
STREAM_WINDOW_EVENTS = f"""
SELECT {SERIES_COLUMNS}, win_start, n_samples, avg_value, p95, zscore, is_anomaly, is_sustained, slo_breached
FROM ({build_scored_windows_sql(build_windows_sql(_ON_TIME_SAMPLES), build_baseline_sql(BASELINE_WINDOWS))})
WHERE is_anomaly OR is_sustained OR slo_breached
"""

_ACCEPTED_SAMPLE_WINDOWS = build_windows_sql("FROM judged WHERE NOT is_dropped")
STREAM_EVENT_TIME_ALERTS = f"""
WITH samples AS MATERIALIZED (
    SELECT *, date_trunc('hour', sample_ts) AS hour FROM ({ONE_BATCH})
), watermarks AS (
    SELECT export_date, max(sample_ts) - INTERVAL 2 HOUR AS watermark
    FROM samples WHERE sample_day <= export_date GROUP BY ALL
), closings AS (
    SELECT hour, min(export_date) AS closed_on
    FROM (SELECT DISTINCT hour FROM samples) JOIN watermarks ON hour + INTERVAL 1 HOUR <= watermark GROUP BY ALL
), judged AS (
    SELECT *, sample_day > export_date OR (closed_on < export_date) IS TRUE AS is_dropped
    FROM samples LEFT JOIN closings USING (hour)
), alerts AS (
    FROM ({build_scored_windows_sql(_ACCEPTED_SAMPLE_WINDOWS, build_baseline_sql(BASELINE_WINDOWS))}) JOIN closings ON hour = win_start
    WHERE is_anomaly OR is_sustained OR slo_breached
), losses AS (
    SELECT {SERIES_COLUMNS}, hour AS win_start, count(*) AS n_lost FROM judged WHERE is_dropped GROUP BY ALL
)
SELECT {SERIES_COLUMNS}, win_start, closed_on, n_samples, avg_value, p95, zscore, is_anomaly, is_sustained, slo_breached,
       coalesce(n_lost, 0) AS n_dropped
FROM alerts FULL JOIN losses USING ({SERIES_COLUMNS}, win_start)
"""

STREAM_DAILY_SUMMARIES = f"SELECT * EXCLUDE (p50, source_csv) FROM ({DAILY_SUMMARIES})"

_EVENTS_PER_EXPORT = f"FROM ({build_flagged_windows_sql('FROM export_windows', build_baseline_sql('FROM normal'))}) WHERE {IS_EVENT}"
STREAM_EXPORT_INGEST = f"""
WITH export_windows AS MATERIALIZED (
    {build_grid_sql(BATCH_PER_EXPORT)}
), saved AS (
    SELECT win_date, {KEY_COLUMNS}, avg_value FROM export_windows WHERE win_date = batch
), history AS (
    FROM saved UNION ALL SELECT win_date, {KEY_COLUMNS}, avg_value FROM window_history ANTI JOIN saved USING (win_date)
), chosen AS (
    SELECT batch, win_date
    FROM (SELECT DISTINCT batch FROM export_windows) JOIN (SELECT DISTINCT win_date FROM history) ON win_date < batch
    QUALIFY row_number() OVER (PARTITION BY batch ORDER BY win_date DESC) <= 28
), normal AS (
    SELECT batch, {KEY_COLUMNS}, avg_value FROM chosen JOIN history USING (win_date)
    UNION ALL
    SELECT batch, {KEY_COLUMNS}, avg_value FROM export_windows ANTI JOIN chosen USING (batch)
), written AS MATERIALIZED (
    {build_cards_sql(_EVENTS_PER_EXPORT, build_summaries_sql(BATCH_PER_EXPORT))}
)
SELECT doc_id, doc_type, card_text, batch AS export_date FROM written
UNION ALL
SELECT doc_id, doc_type, card_text, NULL FROM stored_cards ANTI JOIN written USING (doc_id)
"""

STREAM_STORE_UPSERT = (
    f"SELECT doc_id, batch_id, card_text, doc_type, doc_date FROM ({STORE_UPSERT})"
)

STREAM_QUESTION_HITS = QUESTION_SOURCES
