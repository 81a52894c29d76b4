"""DuckDB definitions of the exact queries in ``search``. They compare all pairs, so keep their input small."""

from gaugebook.plans.common_sql import is_not_blank
from gaugebook.plans.store_sql import UPDATED_CARDS

IS_SEARCHABLE = f"({is_not_blank('asker.question')} AND asker.embedding IS NOT NULL)"

_DISTANCE = """
list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(asker.embedding::DOUBLE[], card.embedding::DOUBLE[])])
"""

_FILTER_WILDCARDS = {
    "doc_type": "any",
    "environment": "any",
    "service": "",
    "region": "",
}
_FILTER_PREDICATES = {
    name: f"(coalesce(asker.{name}, '{wildcard}') = '{wildcard}' OR asker.{name} = card.{name})"
    for name, wildcard in _FILTER_WILDCARDS.items()
}
_PASSES_FILTERS = " AND ".join(_FILTER_PREDICATES.values())

_MEETS_CONDITIONS = """
    (asker.doc_type IS NULL OR asker.doc_type = card.doc_type)
AND (asker.regions IS NULL OR list_contains(asker.regions, card.region))
AND (asker.date_from IS NULL OR card.doc_date >= asker.date_from)
AND (asker.date_to IS NULL OR card.doc_date <= asker.date_to)
AND (asker.min_abs_zscore IS NULL
     OR NOT isnan(card.zscore) AND NOT isnan(asker.min_abs_zscore)
        AND (card.zscore >= asker.min_abs_zscore OR card.zscore <= -asker.min_abs_zscore))
"""


def build_saved_search_hits_sql(k: int, condition: str = "true") -> str:
    return f"""
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY distance, doc_id)::INT AS hit_rank,
           doc_id, distance, doc_type, card_text
    FROM (
        SELECT search_id, doc_id, {_DISTANCE} AS distance, card.doc_type, card_text
        FROM saved_searches AS asker JOIN stored_cards AS card ON {condition}
    ) QUALIFY hit_rank <= {k}
    """


FILTERED_KNN_JOIN = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id)::INT AS hit_rank,
       doc_id, distance
FROM (
    SELECT question_id, top_k, doc_id, {_DISTANCE} AS distance
    FROM user_questions AS asker JOIN stored_cards AS card ON {_PASSES_FILTERS} WHERE {IS_SEARCHABLE}
) QUALIFY hit_rank <= coalesce(top_k, 6)
"""

QUESTION_SOURCES = f"""
SELECT question_id, count(doc_id)::INT AS n_hits,
       coalesce(list(doc_id ORDER BY hit_rank) FILTER (doc_id IS NOT NULL), []) AS source_ids,
       min(distance) AS best_distance
FROM user_questions AS asker LEFT JOIN ({FILTERED_KNN_JOIN}) USING (question_id)
WHERE {IS_SEARCHABLE} GROUP BY question_id
"""

METADATA_FILTER_COUNTS = f"""
SELECT question_id,
       list_count([nullif(asker.doc_type, 'any'), nullif(asker.environment, 'any'),
                   nullif(asker.service, ''), nullif(asker.region, '')])::INT AS n_filters,
       count(doc_id) AS n_matches, max(doc_date) AS latest_date
FROM user_questions AS asker LEFT JOIN stored_cards AS card ON {_PASSES_FILTERS} GROUP BY ALL
"""

EMPTY_SEARCH_HINTS = "UNION ALL".join(f"""
    SELECT question_id, '{name}' AS filter_name, asker.{name} AS filter_value, count(doc_id) AS n_matches_without
    FROM user_questions AS asker LEFT JOIN stored_cards AS card ON {_PASSES_FILTERS.replace(_FILTER_PREDICATES[name], "true")}
    WHERE asker.{name} <> '{wildcard}' AND NOT EXISTS (FROM stored_cards AS card WHERE {_PASSES_FILTERS}) GROUP BY ALL
    """ for name, wildcard in _FILTER_WILDCARDS.items())

CARD_RETRIEVAL_BY_DAY = f"""
SELECT doc_date, doc_type, count(DISTINCT doc_id) AS n_cards, count(DISTINCT hits.doc_id) AS n_retrieved,
       count(hit_rank) AS n_hits, min(hit_rank) AS best_rank
FROM stored_cards LEFT JOIN ({FILTERED_KNN_JOIN}) AS hits USING (doc_id) GROUP BY ALL
"""

PREDICATE_FILTER = f"""
SELECT search_id, doc_id, doc_date FROM saved_searches AS asker JOIN stored_cards AS card ON {_MEETS_CONDITIONS}
"""

PREDICATE_TOPK = f"SELECT search_id, hit_rank, doc_id, distance FROM ({build_saved_search_hits_sql(10, _MEETS_CONDITIONS)})"

VECTOR_TOPK = build_saved_search_hits_sql(10)

CARD_NEIGHBOURS = """
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY distance, neighbour_id)::INT AS hit_rank,
       neighbour_id, distance
FROM (
    SELECT asker.doc_id, card.doc_id AS neighbour_id,
           list_distance(asker.embedding::DOUBLE[], card.embedding::DOUBLE[]) ** 2 AS distance
    FROM stored_cards AS asker JOIN stored_cards AS card ON asker.doc_id <> card.doc_id
) QUALIFY hit_rank <= 10
"""

SIMILAR_PAST_ANOMALIES = f"""
WITH anomalies AS (SELECT * FROM stored_cards WHERE doc_type = 'anomaly')
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY distance, past_id)::INT AS hit_rank,
       past_id, distance, days_earlier
FROM (
    SELECT asker.doc_id, card.doc_id AS past_id, {_DISTANCE} AS distance,
           (asker.doc_date - card.doc_date)::INT AS days_earlier
    FROM anomalies AS asker JOIN anomalies AS card ON asker.service = card.service AND card.doc_date < asker.doc_date
) QUALIFY hit_rank <= 6
"""

RECURRING_ANOMALY_GROUPS = f"""
WITH RECURSIVE anomalies AS (
    SELECT * FROM stored_cards WHERE doc_type = 'anomaly'
), links AS MATERIALIZED (
    SELECT asker.doc_id AS here, card.doc_id AS there
    FROM anomalies AS asker JOIN anomalies AS card USING (service) WHERE {_DISTANCE} <= 0.15
), reached AS (
    SELECT doc_id, doc_id AS here FROM anomalies
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, group_id, count(*) OVER family AS group_size, count(DISTINCT doc_date) OVER family AS n_days
FROM (SELECT doc_id, min(here) AS group_id FROM reached GROUP BY doc_id) JOIN anomalies USING (doc_id)
WINDOW family AS (PARTITION BY group_id)
"""

# Cards remaining after upserts and deletions, as searched by ``ann_after_updates``.
LIVE_CARDS = f"SELECT * FROM ({UPDATED_CARDS}) ANTI JOIN card_deletions USING (doc_id)"
