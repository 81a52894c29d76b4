"""Tests that exact search shuffle volume scales with the input size, not the cross product of the two sides."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search import blocks, neighbours
from gaugebook.search.retrieval import question_hits
from tests.builders import brute_force_hits, card, hits_by_question, question, table
from tests.sessions import large_table_config, configured


@pytest.mark.parametrize("services", [[None], ["hot", "cold"], [None, "hot", "cold"]])
def test_shuffle_does_not_replicate_blocks_per_block_pair(spark, services):
    vectors = np.random.default_rng(0).integers(4, size=(200, 4)).astype(float)
    cards = [
        card(f"c{n}", vector, service="hot" if n % 20 else "cold")
        for n, vector in enumerate(vectors)
    ]
    questions = [
        question(n, vector, service=services[n % len(services)])
        for n, vector in enumerate(vectors[:120])
    ]
    input_dfs = table(spark, USER_QUESTIONS, questions), table(spark, CARDS, cards)
    shuffle_patch = patch.object(blocks, "_by_block_pair", wraps=blocks._by_block_pair)
    with configured(
        spark, large_table_config(group_rows=10_000)
    ), shuffle_patch as shuffle_spy:
        hits = hits_by_question(question_hits(*input_dfs, join=neighbours.nearest))
        assert sum(call.args[0].count() for call in shuffle_spy.call_args_list) <= 2 * (
            len(cards) + len(questions)
        )
    assert hits == {
        row["question_id"]: brute_force_hits(row, cards) for row in questions
    }


def test_task_emits_only_top_k_across_blocks():
    probes = pa.table({"probe_id": [7, 8], "k": [2, 5]})
    distance_bounds = np.full(2, np.inf)
    block_hits = [
        pa.table({"row": [0, 1], "doc_id": [doc_id] * 2, "distance": [1.0, 2.0]})
        for doc_id in "cab"
    ]
    (top_k,) = neighbours.accumulate_top_k(block_hits, probes, distance_bounds)
    assert top_k["doc_id"].to_pylist() == list("ababc") and top_k[
        "probe_id"
    ].to_pylist() == [7, 7, 8, 8, 8]
    assert distance_bounds.tolist() == [1, np.inf]
