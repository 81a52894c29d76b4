"""DuckDB reference SQL for the queries in ``cards``."""

from gaugebook.plans.common_sql import KEY_COLUMNS, SERIES_COLUMNS, is_not_blank
from gaugebook.plans.daily_sql import DAILY_ROLLUPS, SUMMARIES, build_summaries_sql
from gaugebook.plans.detection_sql import EVENTS, IS_EVENT, build_flagged_windows_sql
from gaugebook.plans.windows_sql import (
    BATCH_PER_EXPORT,
    ONE_BATCH,
    build_baseline_sql,
    build_grid_sql,
    build_windows_sql,
)

ID_PREFIX = "service, metric_name, environment, region"
ANOMALY_ID = f"concat_ws('|', {ID_PREFIX}, strftime(win_start, '%Y-%m-%dT%H:%M:%S+00:00'), 'anomaly')"
SUMMARY_ID = f"concat_ws('|', {ID_PREFIX}, sample_day, 'summary')"

_CARD_FOOTER = f"""
'Labels: ' || CASE WHEN {is_not_blank("labels")} THEN labels ELSE 'none' END, 'Provenance: ' || source_csv
"""
_DEDUPLICATE_BY_ID = f"QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch DESC, unit, labels, {KEY_COLUMNS}) = 1"


def _format_number(number: str, decimals: int = 2, positive_sign: str = "") -> str:
    """Build SQL that formats a number, rounding to six decimals and then half-even to ``decimals`` in integer arithmetic."""
    millionths = f"(abs({number})::VARCHAR::DECIMAL(32, 6) * 1000000)::HUGEINT"
    step = 10 ** (6 - decimals)
    scale_factor = 10**decimals
    rounded = (
        f"(({millionths} + {step // 2 - 1} + {millionths} // {step} % 2) // {step})"
    )
    digits = f"({rounded} // {scale_factor})::VARCHAR || '.' || lpad(({rounded} % {scale_factor})::VARCHAR, {decimals}, '0')"
    return f"""CASE WHEN {number} IS NULL THEN 'nan'
                    WHEN isinf({number}) THEN CASE WHEN {number} < 0 THEN '-inf' ELSE '{positive_sign}inf' END
                    ELSE CASE WHEN {number} < 0 AND {millionths} > 0 THEN '-' ELSE '{positive_sign}' END || {digits} END"""


def _format_yes_no(flag: str) -> str:
    return f"CASE WHEN {flag} THEN 'yes' ELSE 'no' END"


def build_anomaly_cards_sql(events: str) -> str:
    return f"""
    SELECT batch, {ANOMALY_ID} AS doc_id,
           concat_ws(chr(10),
               printf('[Anomaly] %s %s (%s/%s) on %s %s+00:00–%s+00:00 UTC',
                      {ID_PREFIX}, win_date::VARCHAR, win_start::VARCHAR, win_end::VARCHAR),
               printf('avg: %s p95: %s max: %s',
                      {_format_number("avg_value")} || unit, {_format_number("p95")} || unit, {_format_number("max_value")} || unit),
               printf('Pattern: %s, volatility: %s; z=%s', trend, {_format_number("volatility")}, {_format_number("zscore")}),
               printf('Sustained: %s | Level shift: %s | SLO breach: %s',
                      {_format_yes_no("is_sustained")}, {_format_yes_no("is_level_shift")}, {_format_yes_no("slo_breached")}),
               {_CARD_FOOTER}) AS card_text,
           'anomaly' AS doc_type, {SERIES_COLUMNS}, win_date AS doc_date, source_csv,
           win_start, win_end, zscore, volatility, is_sustained, is_level_shift, slo_breached
    FROM ({events}) {_DEDUPLICATE_BY_ID}
    """


def build_summary_cards_sql(summaries: str) -> str:
    return f"""
    SELECT batch, {SUMMARY_ID} AS doc_id,
           concat_ws(chr(10),
               printf('[Daily Summary] %s %s (%s/%s) on %s', {ID_PREFIX}, sample_day::VARCHAR),
               printf('mean: %s p50: %s p95: %s max: %s', {_format_number("mean_value")} || unit, {_format_number("p50")} || unit,
                      {_format_number("p95")} || unit, {_format_number("max_value")} || unit),
               printf('DoD: %s%% WoW: %s%% z(28d)=%s', {_format_number("100 * d1_pct", 1, "+")},
                      {_format_number("100 * d7_pct", 1, "+")}, {_format_number("zscore_28d")}),
               printf('Trend: %s; Level shift: no', trend),
               {_CARD_FOOTER}) AS card_text,
           'summary' AS doc_type, {SERIES_COLUMNS}, sample_day AS doc_date, source_csv,
           mean_value, p50, p95, max_value, d1_pct, d7_pct, zscore_28d, trend
    FROM ({summaries}) {_DEDUPLICATE_BY_ID}
    """


def build_cards_sql(events: str, summaries: str) -> str:
    return f"({build_anomaly_cards_sql(events)}) UNION ALL BY NAME ({build_summary_cards_sql(summaries)})"


def _build_events_without_history_sql(samples: str) -> str:
    return f"SELECT * FROM ({build_flagged_windows_sql(build_grid_sql(samples), build_baseline_sql(build_windows_sql(samples)))}) WHERE {IS_EVENT}"


def build_cards_without_history_sql(samples: str) -> str:
    return build_cards_sql(
        _build_events_without_history_sql(samples), build_summaries_sql(samples)
    )


ANOMALY_CARDS = f"SELECT doc_id, card_text FROM ({build_anomaly_cards_sql(EVENTS)})"

SUMMARY_CARDS = f"SELECT doc_id, card_text FROM ({build_summary_cards_sql(SUMMARIES)})"

BATCH_CARDS = build_cards_sql(EVENTS, SUMMARIES)

CARD_METADATA = f"SELECT * EXCLUDE (batch, card_text) FROM ({BATCH_CARDS})"

CARD_ID_COLLISIONS = f"""
SELECT doc_id, doc_type, count(*) AS n_claims, count(DISTINCT unit) AS n_units,
       first(unit ORDER BY unit, labels) AS kept_unit, first(labels ORDER BY unit, labels) AS kept_labels
FROM (
    SELECT {ANOMALY_ID} AS doc_id, 'anomaly' AS doc_type, unit, labels FROM ({EVENTS})
    UNION ALL
    SELECT {SUMMARY_ID}, 'summary', unit, labels FROM ({DAILY_ROLLUPS})
) GROUP BY ALL HAVING n_claims > 1
"""

INGEST_RUN_COUNTS = f"""
WITH claims AS (
    SELECT batch, {ANOMALY_ID} AS doc_id, true AS is_event FROM ({_build_events_without_history_sql(BATCH_PER_EXPORT)})
    UNION ALL
    SELECT batch, {SUMMARY_ID}, false FROM ({build_summaries_sql(BATCH_PER_EXPORT)})
), volumes AS (
    SELECT batch, sum(n_samples)::BIGINT AS samples, count(*) AS windows FROM ({build_grid_sql(BATCH_PER_EXPORT)}) GROUP BY ALL
)
SELECT batch AS export_date, coalesce(samples, 0) AS n_samples, coalesce(windows, 0) AS n_windows,
       count(*) FILTER (is_event) AS n_anomalies, count(*) FILTER (NOT is_event) AS n_summaries,
       count(DISTINCT doc_id) AS n_stored
FROM (SELECT DISTINCT export_date AS batch FROM metric_samples)
LEFT JOIN volumes USING (batch) LEFT JOIN claims USING (batch) GROUP BY ALL
"""

DAILY_INGEST = f"""
WITH written AS MATERIALIZED ({BATCH_CARDS})
SELECT doc_id, doc_type, service, doc_date, card_text, 384 AS dims,
       CASE WHEN doc_id IN (SELECT doc_id FROM stored_cards) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM written
UNION ALL
SELECT doc_id, doc_type, service, doc_date, card_text, len(embedding)::INT, 'kept'
FROM stored_cards ANTI JOIN written USING (doc_id)
"""

FIRST_INGEST = f"SELECT doc_id, doc_type, doc_date, card_text, 384 AS dims FROM ({build_cards_without_history_sql(ONE_BATCH)})"

# Expected output of ``csv_folder_ingest``. Requires the ``csv_export_scan`` result as the table ``file_samples``.
_BATCH_PER_FILE = "SELECT file_name AS batch, * REPLACE (timezone('UTC', sample_ts) AS sample_ts) FROM file_samples"
FILE_INGEST_CARDS = f"""
SELECT doc_id, doc_type, card_text, batch AS file_name, 384 AS dims FROM ({build_cards_without_history_sql(_BATCH_PER_FILE)})
"""

# Expected ``stream_drop_folder_ingest`` counts for files that contain samples. Also reads ``file_samples``.
FILE_INGEST_COUNTS = f"""
WITH claims AS (
    SELECT batch, {ANOMALY_ID} AS doc_id, true AS is_event FROM ({_build_events_without_history_sql(_BATCH_PER_FILE)})
    UNION ALL
    SELECT batch, {SUMMARY_ID}, false FROM ({build_summaries_sql(_BATCH_PER_FILE)})
)
SELECT batch AS file_name, n_samples, count(*) FILTER (is_event) AS n_anomalies,
       count(*) FILTER (NOT is_event) AS n_summaries, count(DISTINCT doc_id) AS n_cards,
       count(DISTINCT doc_id) FILTER (batch = winner) AS n_live
FROM (SELECT *, max(batch) OVER (PARTITION BY doc_id) AS winner FROM claims)
JOIN (SELECT file_name AS batch, count(*) AS n_samples FROM file_samples GROUP BY ALL) USING (batch) GROUP BY ALL
"""

_RECENT_FILES_BASELINE = build_baseline_sql("""
SELECT 0 AS batch, * FROM window_history
WHERE win_date IN (SELECT DISTINCT win_date FROM window_history ORDER BY win_date DESC LIMIT 28)
""")
_FILES_BASELINE_WITH_FALLBACK = f"""
({_RECENT_FILES_BASELINE})
UNION ALL
SELECT * FROM ({build_baseline_sql(build_windows_sql(ONE_BATCH))}) WHERE NOT EXISTS (FROM window_history)
"""
WINDOW_FILES_INGEST = f"""
WITH found AS (
    SELECT {KEY_COLUMNS}, count(*) FILTER ({IS_EVENT}) AS n_anomalies, count(*) FILTER (is_anomaly) AS n_spikes,
           count(DISTINCT win_start) FILTER ({IS_EVENT}) AS n_anomaly_cards,
           count(DISTINCT win_date) FILTER (n_samples > 0) AS n_summary_cards
    FROM ({build_flagged_windows_sql(build_grid_sql(ONE_BATCH), _FILES_BASELINE_WITH_FALLBACK)}) GROUP BY ALL
)
SELECT {KEY_COLUMNS}, coalesce(n_windows, 0) AS n_history, baseline_mean AS history_mean,
       n_anomalies, n_spikes, n_anomaly_cards, n_summary_cards
FROM found LEFT JOIN ({_RECENT_FILES_BASELINE}) USING ({KEY_COLUMNS})
"""
