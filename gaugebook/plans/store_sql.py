"""DuckDB definitions of the queries in ``store``."""

from gaugebook.plans.cards_sql import ANOMALY_ID, ID_PREFIX
from gaugebook.plans.common_sql import KEY_COLUMNS
from gaugebook.plans.detection_sql import EVENTS
from gaugebook.plans.exports_sql import CLEAN_SAMPLES
from gaugebook.schemas import CARDS

_L2_NORM = "sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[]))"

_ACCEPTED_UPDATES = """
SELECT * FROM card_updates
WHERE batch_id IN (SELECT batch_id FROM card_updates GROUP BY batch_id HAVING count(*) = count(DISTINCT doc_id))
"""

UPDATED_CARDS = f"""
SELECT * FROM (({_ACCEPTED_UPDATES}) UNION ALL BY NAME (FROM stored_cards))
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch_id DESC NULLS LAST) = 1
"""

STORE_UPSERT = f"""
SELECT doc_id, batch_id, card_text, embedding, doc_type, service, doc_date, zscore, mean_value FROM ({UPDATED_CARDS})
"""

UPSERT_BATCH_REPORT = f"""
WITH ids AS (
    SELECT batch_id, doc_id, count(*) AS copies,
           doc_id IN (SELECT doc_id FROM stored_cards) OR EXISTS (
               FROM ({_ACCEPTED_UPDATES}) AS earlier
               WHERE earlier.doc_id = pending.doc_id AND earlier.batch_id < pending.batch_id
           ) AS is_known
    FROM card_updates AS pending GROUP BY batch_id, doc_id
)
SELECT batch_id, sum(copies)::BIGINT AS n_rows, count(*) FILTER (copies > 1) AS n_repeated_ids,
       n_repeated_ids = 0 AS accepted,
       CASE WHEN accepted THEN count(*) FILTER (NOT is_known) ELSE 0 END AS n_inserted,
       CASE WHEN accepted THEN count(*) FILTER (is_known) ELSE 0 END AS n_replaced
FROM ids GROUP BY batch_id
"""

STORE_DELETE = """
SELECT doc_id, doc_type, service, doc_date, card_text FROM stored_cards ANTI JOIN card_deletions USING (doc_id)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(card.{name} IS DISTINCT FROM earlier.{name}, '{name}', NULL)"
    for name in CARDS.names
)
STORE_CHANGE_LOG = f"""
WITH versions AS (
    SELECT doc_id, stage, batch_id, CASE WHEN stage < 2 THEN struct_pack({", ".join(CARDS.names)}) END AS card
    FROM (
        (SELECT *, 0 AS stage FROM stored_cards) UNION ALL BY NAME (SELECT *, 1 AS stage FROM ({_ACCEPTED_UPDATES}))
        UNION ALL BY NAME (SELECT DISTINCT doc_id, 2 AS stage FROM card_deletions)
    )
), steps AS (
    SELECT *, lag(card) OVER (PARTITION BY doc_id ORDER BY stage, batch_id) AS earlier FROM versions
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY stage, batch_id)::INT AS revision, batch_id,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN card IS NULL THEN 'deleted' ELSE 'replaced' END AS change,
       list_sort([name FOR name IN [{_CHANGED_COLUMNS}] IF name IS NOT NULL AND stage = 1 AND earlier IS NOT NULL])
           AS changed_columns,
       earlier.card_text AS old_text, card.card_text AS new_text
FROM steps WHERE stage > 0 AND card IS DISTINCT FROM earlier
"""

VECTOR_NORMALIZE = f"""
SELECT batch_id, doc_id, norm, [coalesce(x / nullif(norm, 0), 0)::FLOAT FOR x IN embedding] AS embedding
FROM (SELECT *, {_L2_NORM} AS norm FROM card_updates)
"""

STORE_INVENTORY = """
SELECT doc_date, doc_type, environment, count(*) AS n_cards, count(DISTINCT service) AS n_services,
       count(DISTINCT metric_name) AS n_metrics, count(*) FILTER (is_sustained) AS n_sustained,
       count(*) FILTER (is_level_shift) AS n_level_shifts, count(*) FILTER (slo_breached) AS n_breaches
FROM stored_cards GROUP BY ALL
"""

STORE_CONSISTENCY_CHECK = f"""
WITH cards AS (SELECT *, list_count([doc_type, {KEY_COLUMNS}, doc_date::VARCHAR]) = 6 AS is_complete FROM stored_cards)
SELECT doc_id, 'missing_metadata' AS problem FROM cards WHERE NOT is_complete
UNION ALL
SELECT doc_id, 'id_mismatch' FROM cards
WHERE is_complete AND NOT (prefix(doc_id, concat_ws('|', {ID_PREFIX}, doc_date)) AND suffix(doc_id, '|' || doc_type))
UNION ALL
SELECT doc_id, 'not_unit_length' FROM cards WHERE abs({_L2_NORM} - 1) > 0.01
"""

STALE_ANOMALY_CARDS = f"""
SELECT doc_id, {KEY_COLUMNS}, win_start, n_samples
FROM (SELECT * REPLACE (timezone('UTC', win_start) AS win_start) FROM stored_cards WHERE doc_type = 'anomaly')
JOIN (
    SELECT {KEY_COLUMNS}, date_trunc('hour', sample_ts) AS win_start, count(*) AS n_samples FROM ({CLEAN_SAMPLES}) GROUP BY ALL
) USING ({KEY_COLUMNS}, win_start)
WHERE doc_id NOT IN (SELECT {ANOMALY_ID} FROM ({EVENTS}))
"""

MISSING_SUMMARY_CARDS = f"""
FROM (
    SELECT {KEY_COLUMNS}, win_date, concat_ws('|', {ID_PREFIX}, win_date, 'summary') AS doc_id,
           count(DISTINCT win_start) AS n_hours
    FROM window_history WHERE isfinite(avg_value) GROUP BY ALL
) ANTI JOIN stored_cards USING (doc_id)
"""

TOP_ANOMALIES = f"""
WITH strongest AS (
    SELECT *, row_number() OVER (PARTITION BY environment, doc_date ORDER BY abs(zscore) DESC, doc_id)::INT AS place
    FROM stored_cards
    WHERE doc_type = 'anomaly' AND isfinite(zscore) AND environment IS NOT NULL AND doc_date IS NOT NULL
    QUALIFY place <= 10
), summaries AS (
    SELECT {KEY_COLUMNS}, doc_date, doc_id AS summary_id, mean_value AS day_mean, p95 AS day_p95
    FROM stored_cards WHERE doc_type = 'summary'
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS}, doc_date ORDER BY doc_id) = 1
)
SELECT environment, doc_date, place, doc_id, service, metric_name, zscore, summary_id, day_mean, day_p95
FROM strongest LEFT JOIN summaries USING ({KEY_COLUMNS}, doc_date)
"""

WEEKLY_MOVERS = f"""
SELECT doc_date, row_number() OVER (PARTITION BY doc_date ORDER BY abs(d7_pct) DESC, doc_id)::INT AS place,
       doc_id, {KEY_COLUMNS}, mean_value, d7_pct
FROM stored_cards WHERE doc_type = 'summary' AND doc_date IS NOT NULL AND d7_pct <> 0 AND NOT isnan(d7_pct)
QUALIFY place <= 10
"""

STORE_REPAIR = rf"""
WITH judged AS (
    SELECT *, string_split(doc_id, '|') AS parts, {_L2_NORM} AS norm,
           try_cast(regexp_extract(parts[5], '^\d{{4}}-\d\d-\d\d') AS DATE) AS id_date,
           coalesce(len(parts) = 6 AND NOT list_contains(parts, '') AND parts[6] IN ('anomaly', 'summary')
                    AND year(id_date) > 0 AND norm > 0, false) AS can_mend
    FROM stored_cards
)
SELECT doc_id, 'quarantined' AS outcome, doc_type, {KEY_COLUMNS}, doc_date, card_text, embedding FROM judged WHERE NOT can_mend
UNION ALL
SELECT doc_id,
       CASE WHEN abs(norm - 1) <= 0.01 AND service = parts[1] AND metric_name = parts[2] AND environment = parts[3]
                 AND region = parts[4] AND doc_date = id_date AND doc_type = parts[6] THEN 'sound' ELSE 'repaired' END,
       parts[6], parts[1], parts[3], parts[4], parts[2], id_date, card_text,
       CASE WHEN abs(norm - 1) > 0.01 THEN [(x / norm)::FLOAT FOR x IN embedding] ELSE embedding END
FROM judged WHERE can_mend
"""
