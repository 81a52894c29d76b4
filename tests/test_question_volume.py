"""A questions table slightly over the broadcast limit does not trigger a shuffle of the whole store."""

import numpy as np

from gaugebook.cluster.sizing import BLOCK_ROWS, MAX_PROBE_BYTES
from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search.retrieval import question_hits
from tests.builders import brute_force_hits, card, hits_by_question, question, table
from tests.sessions import configured
from tests.volume import plan_node_input_columns, written_tables


def test_cards_are_not_shuffled_by_service(spark):
    vectors = np.random.default_rng(0).integers(3, size=(200, 4)).astype(float)
    cards = [
        card(f"c{n}", vector, service=f"s{n % 9}", region=[None, "r"][n % 2])
        for n, vector in enumerate(vectors)
    ]
    filters = [
        {},
        {"service": "s1"},
        {"service": "s2", "region": "r"},
        {"region": "r"},
        {"service": "unknown"},
    ]
    questions = [
        question(n, vector, top_k=1 + n % 4, **filters[n % 5])
        for n, vector in enumerate(vectors[:100])
    ]
    with configured(
        spark, {MAX_PROBE_BYTES.setting: "2000", BLOCK_ROWS.setting: "40"}
    ), written_tables() as written_dfs:
        hits_df = question_hits(
            table(spark, USER_QUESTIONS, questions), table(spark, CARDS, cards)
        )
        shuffle_inputs = [
            columns
            for df in [*written_dfs, hits_df]
            for columns in plan_node_input_columns("Exchange", df)
        ]
        assert hits_by_question(hits_df) == {
            query["question_id"]: expected
            for query in questions
            if (expected := brute_force_hits(query, cards))
        }
    assert shuffle_inputs and not any(
        {"doc_id", "embedding"} <= columns for columns in shuffle_inputs
    )
