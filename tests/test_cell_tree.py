"""Tests for the two-level index: cell balance under incremental updates, and exact and approximate search."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gaugebook.plans import search
from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search.bisection import fit_planes, partition_into_leaves
from gaugebook.search.tree import CellTree, build_tree
from gaugebook.search.tree_search import pruned_nearest
from gaugebook.settings import SearchSettings
from gaugebook.sources.replay import split_into_batches
from gaugebook.sources.store import CardStore
from tests.builders import (
    brute_force_hits,
    card,
    column,
    day,
    hits_by_question,
    question,
    records,
    read_stored_rows,
    table,
)
from tests.neighbours import as_probes, make_clustered_vectors, recall
from tests.sessions import large_table_config, configured

SMALL_TREE_SETTINGS = SearchSettings(fit_rows=256, region_cells=4)


def assert_balanced_cells(cell_by_doc_id: dict[str, int], cards: list[dict]) -> None:
    vectors_by_cell = defaultdict(set)
    for row in cards:
        vectors_by_cell[cell_by_doc_id[row["doc_id"]]].add(
            tuple(np.float32(row["embedding"]))
        )
    sizes = list(map(len, vectors_by_cell.values()))
    n_distinct = len(set().union(*vectors_by_cell.values()))
    assert len(cell_by_doc_id) == len(cards) and sum(sizes) == n_distinct
    assert len(sizes) <= math.ceil(n_distinct / 2) and max(sizes) <= 4 * min(
        np.mean(sizes), n_distinct**0.5
    )


def assert_tree_invariants(tree: CellTree, cards: list[dict]) -> dict[str, int]:
    """Check cell balance, stored cell sizes and bounding radii, and return a mapping of doc_id to cell ID."""
    entries = records(tree.entries)
    cells, regions = (
        {ball["ball_id"]: ball for ball in records(balls_df)} for balls_df in tree[1:]
    )

    def radius_excess(inner: dict, outer: dict) -> float:
        return (
            math.dist(inner["embedding"], outer["embedding"])
            + inner.get("radius", 0)
            - outer["radius"]
        )

    assert len(entries) == len(cards) and all(
        radius_excess(entry, cells[entry["ball_id"]]) < 1e-9 for entry in entries
    )
    assert all(
        radius_excess(cell, regions[cell["region_id"]]) < 1e-9
        for cell in cells.values()
    )
    assert {cell["region_id"] for cell in cells.values()} == set(regions)
    sizes = Counter(
        cell_id
        for cell_id, _ in {(entry["ball_id"], entry["digest"]) for entry in entries}
    )
    assert sizes == {cell_id: cell["size"] for cell_id, cell in cells.items()}
    assert_balanced_cells(
        cell_by_doc_id := {entry["doc_id"]: entry["ball_id"] for entry in entries},
        cards,
    )
    return cell_by_doc_id


@given(
    arrays(
        float,
        st.tuples(st.integers(1, 90), st.just(3)),
        elements=st.sampled_from([0, 0.1, 1, -7, 1e30]),
    )
)
@settings(deadline=None, database=None)
def test_bisection_yields_balanced_leaves_with_ties_and_outliers(vectors):
    random_keys = np.random.default_rng(0).permutation(len(vectors)).astype(float)
    leaves = list(
        partition_into_leaves(
            fit_planes(vectors, random_keys, 6), vectors, random_keys
        ).values()
    )
    assert sorted(np.concatenate(leaves)) == list(range(len(vectors)))
    assert all(min(3, len(vectors)) <= len(leaf) <= 9 for leaf in leaves)


def test_distributed_build_is_independent_of_input_order(spark):
    cards = [
        card(f"c{n}", vector)
        for n, vector in enumerate(
            [*make_clustered_vectors(1500, seed=0), *[np.ones(24)] * 700]
        )
    ]
    expected_cells = assert_tree_invariants(
        build_tree(table(spark, CARDS, cards), SMALL_TREE_SETTINGS), cards
    )
    with configured(spark, large_table_config(group_rows=300, block_rows=500)):
        rebuilt_tree = build_tree(
            table(spark, CARDS, cards[::-1]).repartition(3), SMALL_TREE_SETTINGS
        )
        assert (
            dict(rebuilt_tree.entries.select("doc_id", "ball_id").collect())
            == expected_cells
        )


def test_index_maintains_balance_and_recall_across_inserts_and_deletes(spark, tmp_path):
    initial_vectors = make_clustered_vectors(600, seed=1)
    new_vectors = make_clustered_vectors(300, seed=2, n_clusters=2)
    cards = [
        card(f"c{n:04}", vector)
        for n, vector in enumerate(
            [*initial_vectors, *new_vectors, *initial_vectors[:200]]
        )
    ]
    store = CardStore(spark, tmp_path, SMALL_TREE_SETTINGS)
    store.create_index()
    assert store.index.search(
        table(spark, USER_QUESTIONS, [question(1, initial_vectors[0])])
    ).isEmpty()
    for start, end in [(0, 11), (11, 600)]:
        store.write(table(spark, CARDS, cards[start:end]))
        cells_before = assert_tree_invariants(store.index.saved_tree(), cards[:end])

    collected_columns = []
    dataframe_cls = type(store.read())
    to_arrow = dataframe_cls.toArrow
    with patch.object(
        dataframe_cls,
        "toArrow",
        lambda df: collected_columns.append(df.columns) or to_arrow(df),
    ):
        store.write(table(spark, CARDS, cards[600:]))
    assert not any(
        "size" in columns for columns in collected_columns
    ), "cells were collected"
    cells_after = assert_tree_invariants(store.index.saved_tree(), cards)
    assert (
        np.mean(
            [cells_after[doc_id] == cell_id for doc_id, cell_id in cells_before.items()]
        )
        > 0.7
    )

    # This delete leaves some regions with a single card, which must be reassigned to a distant cell.
    store.delete(
        store.read().filter(
            "doc_id < 'c0450' AND int(substr(doc_id, 2)) % 15 > 0 OR doc_id >= 'c0900'"
        )
    )
    remaining_cards = cards[:450:15] + cards[450:900]
    questions = [
        question(n, vector + 0.1, top_k=10)
        for n, vector in enumerate([*initial_vectors, *new_vectors][::15])
    ]
    assert_tree_invariants(store.index.saved_tree(), remaining_cards)
    assert (
        recall(
            store.index.search(table(spark, USER_QUESTIONS, questions)),
            questions,
            remaining_cards,
        )
        >= 0.9
    )
    exact_hits_df = CardStore(
        spark, tmp_path, replace(SMALL_TREE_SETTINGS, reach=1)
    ).index.search(table(spark, USER_QUESTIONS, questions))
    assert hits_by_question(exact_hits_df) == {
        row["question_id"]: brute_force_hits(row, remaining_cards) for row in questions
    }


def test_index_is_usable_after_deleting_all_cards(spark, tmp_path):
    store = CardStore(spark, tmp_path)
    questions_df = table(spark, USER_QUESTIONS, [question(1)])
    store.create_index()
    store.write(table(spark, CARDS, [card("first")]))
    store.delete(store.read())
    assert store.index.nodes.read().isEmpty()
    store.write(table(spark, CARDS, [card("second")]))
    assert hits_by_question(store.index.search(questions_df)) == {1: [(0, "second")]}


def test_pruned_join_matches_brute_force_with_ties_and_skips_most_comparisons(spark):
    quantized_vectors = np.round(make_clustered_vectors(900, seed=3, dims=4) * 3)
    cards = [card(f"c{n}", vector) for n, vector in enumerate(quantized_vectors)]
    questions = [
        question(n, vector, top_k=7) for n, vector in enumerate(quantized_vectors[::3])
    ]
    result = pruned_nearest(
        as_probes(spark, questions),
        table(spark, CARDS, cards).withColumn("group", lit("")),
        (),
        20,
    )
    expected = {row["question_id"]: brute_force_hits(row, cards) for row in questions}
    assert hits_by_question(result.hits, "probe_id") == expected
    (n_measured,) = result.work.agg(F.sum("n_measured")).first()
    assert n_measured < 0.3 * len(questions) * len(np.unique(quantized_vectors, axis=0))


def test_split_into_batches_rounds_up_and_puts_null_dates_last(spark):
    cards = [
        card(f"c{n:03}", doc_date=day(-n) if n < 100 else None) for n in range(101)
    ]
    batches = [
        column(batch_df, "doc_id")
        for batch_df in split_into_batches(table(spark, CARDS, cards), (1, 10, 100))
    ]
    assert (
        batches[0] == ["c098", "c099"]
        and list(map(len, batches)) == [2, 9, 90]
        and "c100" in batches[2]
    )


def test_incremental_index_on_stored_cards_is_balanced_and_meets_recall_target(
    spark, data_dir, stored_questions
):
    cards = read_stored_rows(data_dir, "stored_cards")
    results = records(search.growing_index_search(spark, data_dir))
    assert_balanced_cells({row["doc_id"]: row["cell_id"] for row in results}, cards)
    is_true_neighbour = []
    for question_row in stored_questions:
        ranked = brute_force_hits(
            {"embedding": question_row["embedding"], "top_k": len(cards)}, cards
        )
        expected_ids = {
            doc_id for distance, doc_id in ranked if distance <= ranked[9][0]
        }
        is_true_neighbour += (
            hits := [
                row["doc_id"] in expected_ids
                for row in results
                if question_row["question_id"] in row["question_ids"]
            ]
        )
        assert len(hits) == 10
    assert np.mean(is_true_neighbour) >= 0.9


def test_search_method_report_compares_recall_and_cost(spark, data_dir):
    hashing, index, pruned = records(
        search.search_method_report(spark, data_dir), "method"
    )
    assert pruned["recall"] == 1 and min(hashing["recall"], index["recall"]) >= 0.9
    assert max(hashing["share_measured"], index["share_measured"]) < min(
        pruned["share_measured"], 0.3
    )
    assert (
        index["n_blocks_skipped"] > pruned["n_blocks_skipped"] > 0
        and hashing["n_blocks_skipped"] is None
    )
