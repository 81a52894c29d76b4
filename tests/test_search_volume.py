"""Shuffle volume of an indexed search must scale with input size, not with the number of cells each probe scans."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search import neighbours
from gaugebook.search.matrices import DistancePrefilter
from gaugebook.search.retrieval import tree_hits
from gaugebook.search.tree import build_tree
from gaugebook.search.tree_search import pruned_nearest
from tests.builders import (
    brute_force_hits,
    card,
    column,
    hits_by_question,
    question,
    table,
)
from tests.neighbours import as_probes
from tests.sessions import large_table_config, configured

# The vectors are unclustered, so each probe has to scan most cells.
VECTORS = np.random.default_rng(0).normal(size=(400, 16)).round(1)


@pytest.fixture
def most_shuffled_probes():
    """Yield a function that returns the maximum number of probe rows shuffled by any cogroup so far."""
    with patch.object(
        neighbours, "cogroup_blocks", wraps=neighbours.cogroup_blocks
    ) as cogroup_spy:
        yield lambda: max(call.args[0].count() for call in cogroup_spy.call_args_list)


def test_probes_are_not_replicated_per_scanned_cell(spark, most_shuffled_probes):
    cards = [card(f"c{n}", vector) for n, vector in enumerate(VECTORS.round())]
    questions = [
        question(n, vector, top_k=5) for n, vector in enumerate(VECTORS[::4].round())
    ]
    with configured(spark, large_table_config(group_rows=10_000, block_rows=60)):
        result = pruned_nearest(
            as_probes(spark, questions),
            table(spark, CARDS, cards).withColumn("group", lit("")),
        )
        expected = {
            row["question_id"]: brute_force_hits(row, cards) for row in questions
        }
        assert hits_by_question(result.hits, "probe_id") == expected
        assert (
            most_shuffled_probes()
            <= 6 * len(questions)
            < sum(column(result.work, "n_blocks")) / 5
        )


def test_filtered_search_returns_same_hits_with_large_table_config(
    spark, most_shuffled_probes
):
    cards = [
        card(f"c{n}", vector, service="ab"[n % 2], region=f"r{n % 50}")
        for n, vector in enumerate(VECTORS)
    ]
    filters = [{}, {"service": "a"}, {"region": "r7"}, {"service": "unknown"}]
    questions = [
        question(n, vector + 0.3, top_k=3, **filters[n % 4])
        for n, vector in enumerate(VECTORS[:80])
    ]
    questions_df = table(spark, USER_QUESTIONS, questions)
    tree = build_tree(table(spark, CARDS, cards))
    expected = hits_by_question(tree_hits(questions_df, tree))
    with configured(spark, large_table_config(group_rows=10_000, block_rows=30)):
        assert hits_by_question(tree_hits(questions_df, tree)) == expected
        assert most_shuffled_probes() <= 5 * len(questions)


@given(
    arrays(
        float,
        (7, 3),
        elements=st.sampled_from(
            [0, 1e-30, 0.1, -0.3, 1, 1 + 1e-9, 1e8, -1e19, 1e30, 1e60]
        ),
    )
)
@settings(deadline=None, database=None)
def test_single_precision_prefilter_prunes_far_rows_without_false_negatives(vectors):
    left = vectors[:4]
    right = vectors[4:]
    row_indices = np.arange(4)
    min_distances = np.square(left[:, None] - right).sum(axis=2).min(axis=1)
    assert DistancePrefilter(left).near_rows(
        row_indices, right, min_distances
    ).tolist() == [0, 1, 2, 3]
    assert DistancePrefilter(VECTORS).near_rows(
        row_indices, VECTORS[2:9], np.ones(4)
    ).tolist() == [2, 3]
