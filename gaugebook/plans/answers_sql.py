"""DuckDB reference SQL for the model-independent parts of the queries in ``answers``."""

from gaugebook.plans.search_sql import (
    FILTERED_KNN_JOIN,
    IS_SEARCHABLE,
    QUESTION_SOURCES,
    build_saved_search_hits_sql,
)

QUESTION_PROMPTS = rf"""
SELECT question_id, count(*)::INT AS n_hits, string_agg(card_text, e'\n\n---\n\n' ORDER BY hit_rank) AS context,
       concat_ws(e'\n\n', 'Answer briefly from the context alone. Say so if it does not help.',
                 e'Context:\n' || context, 'Question: ' || question, 'Answer:') AS prompt
FROM ({FILTERED_KNN_JOIN}) JOIN stored_cards USING (doc_id) JOIN user_questions USING (question_id)
GROUP BY question_id, question
"""

ANSWER_ROUTING = f"""
SELECT question_id, has_model, coalesce(found, 0)::INT AS n_hits,
       CASE WHEN NOT {IS_SEARCHABLE} THEN 'skipped' WHEN NOT use_llm THEN 'off' WHEN NOT has_model THEN 'no_model'
            WHEN n_hits = 0 THEN 'no_hits' ELSE 'generated' END AS route,
       CASE route WHEN 'no_hits' THEN 'No relevant documents were found to answer your question.'
                  WHEN 'no_model' THEN 'No answer model is configured.' END AS notice
FROM (SELECT *, unnest([true, false]) AS has_model FROM user_questions) AS asker
LEFT JOIN (SELECT question_id, count(*) AS found FROM ({FILTERED_KNN_JOIN}) GROUP BY ALL) USING (question_id)
"""

# Expected output of ``answer_questions`` with a model that echoes its prompt.
ECHOED_ANSWERS = f"""
SELECT question_id, sources.n_hits, source_ids, route,
       CASE WHEN route = 'generated' THEN prompt ELSE notice END AS answer
FROM ({QUESTION_SOURCES}) AS sources
JOIN ({ANSWER_ROUTING}) USING (question_id)
LEFT JOIN ({QUESTION_PROMPTS}) USING (question_id)
WHERE has_model
"""

SAVED_SEARCH_CONTEXTS = rf"""
SELECT search_id, list(doc_id ORDER BY hit_rank) AS source_ids,
       string_agg(card_text, e'\n\n---\n\n' ORDER BY hit_rank) AS context
FROM ({build_saved_search_hits_sql(8)}) GROUP BY search_id
"""
