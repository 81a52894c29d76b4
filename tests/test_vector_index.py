"""Tests for vector index cell assignments and for search recall against brute force."""

import json
import math
import re

import numpy as np
import pytest

from gaugebook.jobs.answering import answer_questions
from gaugebook.plans import answers, search
from gaugebook.plans.search_sql import LIVE_CARDS
from gaugebook.schemas import CARD_DELETIONS, CARDS, USER_QUESTIONS
from gaugebook.settings import SearchSettings
from gaugebook.sources.index import VectorIndex
from gaugebook.sources.store import CardStore
from tests.builders import (
    brute_force_hits,
    card,
    hits_by_question,
    question,
    records,
    read_stored_rows,
    table,
)
from tests.comparison import run_duckdb_sql
from tests.neighbours import recall, as_top_ten_questions
from tests.sessions import physical_plan
from tests.stops import Stopped, stop_before_publishing


def assert_cells_converged(members_df, cards):
    vectors = np.float32(
        [row["embedding"] for row in sorted(cards, key=lambda row: row["doc_id"])]
    ).astype(float)
    assignments = records(members_df, "doc_id")
    cell_ids = np.array([row["cell_id"] for row in assignments])
    k = math.ceil(math.sqrt(len(np.unique(vectors, axis=0))))
    assert 0 <= cell_ids.min() and cell_ids.max() < k <= 2 * len(set(cell_ids))
    assert len(np.unique(np.column_stack([vectors, cell_ids]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    centroids = {cell: vectors[cell_ids == cell].mean(axis=0) for cell in set(cell_ids)}
    assigned_distances = np.square(
        vectors - [centroids[cell] for cell in cell_ids]
    ).sum(axis=1)
    assert [row["distance"] for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    min_distances = np.min(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert min_distances.sum() >= 0.99 * assigned_distances.sum()


@pytest.fixture(scope="module")
def cards():
    """Return cards with unclustered vectors (the hard case for the index) and many duplicate vectors."""
    rng = np.random.default_rng(5)
    vectors = [*rng.normal(size=(600, 16)), *[np.full(16, 0.5)] * 100, np.zeros(16)]
    return [
        card(f"c{n}", vector, service="rare" if n % 100 == 0 else "common")
        for n, vector in enumerate(vectors)
    ]


@pytest.fixture(scope="module")
def questions():
    rng = np.random.default_rng(6)
    return [
        question(
            n,
            rng.normal(size=16),
            service=[None, "common", "rare", "none"][n % 4],
            top_k=[5, 10, 200][n % 3],
        )
        for n in range(60)
    ]


@pytest.fixture(scope="module")
def index(spark, cards, tmp_path_factory):
    index = VectorIndex(spark, tmp_path_factory.mktemp("index"))
    index.write(table(spark, CARDS, cards))
    return index


def test_cells_converge_and_are_independent_of_row_order(spark, index, cards, tmp_path):
    assert_cells_converged(index.members(), cards)
    rebuilt = VectorIndex(spark, tmp_path)
    rebuilt.write(table(spark, CARDS, cards[::-1]).repartition(3))
    assert records(rebuilt.members().drop("distance"), "doc_id") == records(
        index.members().drop("distance"), "doc_id"
    )


def test_search_meets_recall_target(spark, index, cards, questions):
    common_questions = [
        row
        for row in questions
        if row["top_k"] <= 10 and row["service"] in (None, "common")
    ]
    assert (
        recall(
            index.search(table(spark, USER_QUESTIONS, common_questions)),
            common_questions,
            cards,
        )
        >= 0.9
    )


def test_search_is_exact_at_full_reach(spark, index, cards, questions, both_routes):
    reopened = VectorIndex(spark, index.path, SearchSettings(reach=1))
    assert (
        recall(
            reopened.search(table(spark, USER_QUESTIONS, questions)), questions, cards
        )
        == 1
    )


def test_index_handles_empty_input_and_single_distinct_vector(spark, tmp_path):
    index = VectorIndex(spark, tmp_path)
    questions_df = table(spark, USER_QUESTIONS, [question(1)]).select(
        "question_id", "embedding"
    )
    index.write(table(spark, CARDS, []))
    assert index.search(questions_df).isEmpty() and index.members().isEmpty()
    index.write(table(spark, CARDS, [card("a"), card("b")]))
    assert_cells_converged(index.members(), [card("a"), card("b")])
    index.write(table(spark, CARDS, [card("a", (3.0, 0.0))]))
    assert hits_by_question(index.search(questions_df)) == {1: [(0, "b"), (4, "a")]}


def test_write_raises_when_index_exceeds_max_cells(spark, cards, tmp_path):
    with pytest.raises(ValueError, match="need 25 cells"):
        VectorIndex(spark, tmp_path, SearchSettings(max_cells=24)).write(
            table(spark, CARDS, cards)
        )


def test_unprobed_cells_are_skipped_by_predicate_pushdown(spark, index, questions):
    plan = physical_plan(index.search(table(spark, USER_QUESTIONS, questions[:1])))
    [pushed_filters] = re.findall("PushedFilters: .*cell_id.*", plan)
    assert 0 < pushed_filters.count("EqualTo(cell_id,") < 22


def test_store_keeps_index_in_sync_after_interrupted_write(spark, tmp_path):
    def get_source_ids(**options) -> list[str]:
        questions_df = table(spark, USER_QUESTIONS, [question(1)])
        return (
            answer_questions(questions_df, tmp_path, None, use_index=True, **options)
            .first()
            .source_ids
        )

    first, second, third = (f"a|m|e|r|2026-03-0{n}|summary" for n in (1, 2, 3))
    CardStore(spark, tmp_path).write(
        table(spark, CARDS, [card(first), card(second, (0.0, 1.0), p95=1.0)])
    )
    with pytest.raises(ValueError, match="no index"):
        get_source_ids()
    CardStore(spark, tmp_path).create_index()
    with stop_before_publishing("nodes"), pytest.raises(Stopped):
        CardStore(spark, tmp_path).write(
            table(spark, CARDS, [card(first, (-1.0, 0.0)), card(third)])
        )
    assert get_source_ids() == [third, second, first]

    store = CardStore(spark, tmp_path)
    store.delete(table(spark, CARD_DELETIONS, [{"doc_id": third}]))
    indexed_df, live_df = (
        df.select("doc_id", "embedding")
        for df in (store.index.saved_tree().entries, store.read())
    )
    assert records(indexed_df, "doc_id") == records(live_df, "doc_id")
    assert get_source_ids(where="p95 IS NULL") == [first]


def test_indexed_answers_cite_latest_version_of_live_cards(
    spark, data_dir, stored_questions
):
    live_cards = {
        row["doc_id"]: row for row in run_duckdb_sql(LIVE_CARDS, data_dir).to_pylist()
    }
    answers_df = answers.indexed_answers(spark, data_dir)
    assert (
        recall(
            answers_df.filter("hit_rank > 0"),
            stored_questions,
            list(live_cards.values()),
        )
        >= 0.9
    )
    llm_enabled = {
        row["question_id"]: row["use_llm"] is not False for row in stored_questions
    }
    rows = records(answers_df)
    assert {row["question_id"] for row in rows} == set(llm_enabled)
    for row in rows:
        route = (
            "off"
            if not llm_enabled[row["question_id"]]
            else "generated" if row["hit_rank"] else "no_hits"
        )
        assert row["route"] == route and bool(row["answer"]) == (route != "off")
        cited_card = live_cards.get(row["doc_id"], {})
        assert row["card_text"] == cited_card.get("card_text")
        assert json.loads(row["metadata_json"] or "{}").get(
            "service"
        ) == cited_card.get("service")


def test_cells_converge_for_stored_cards(spark, data_dir):
    assert_cells_converged(
        search.vector_index_cells(spark, data_dir),
        read_stored_rows(data_dir, "stored_cards"),
    )


def test_ann_joins_meet_recall_target_for_stored_questions(
    spark, data_dir, stored_questions
):
    cards = read_stored_rows(data_dir, "stored_cards")
    assert (
        recall(
            search.ann_join(spark, data_dir),
            as_top_ten_questions(stored_questions, "question_id"),
            cards,
        )
        >= 0.9
    )
    assert (
        recall(search.ann_filtered_join(spark, data_dir), stored_questions, cards)
        >= 0.9
    )


def test_search_after_updates_returns_only_live_cards(spark, data_dir):
    live_cards = run_duckdb_sql(LIVE_CARDS, data_dir)
    searches = as_top_ten_questions(
        read_stored_rows(data_dir, "saved_searches"), "search_id"
    )
    assert (
        recall(
            search.ann_after_updates(spark, data_dir),
            searches,
            live_cards.to_pylist(),
            "search_id",
        )
        >= 0.9
    )


def test_recall_report_for_saved_searches(spark, data_dir):
    cards = read_stored_rows(data_dir, "stored_cards")
    searches = as_top_ten_questions(
        read_stored_rows(data_dir, "saved_searches"), "search_id"
    )
    report = {
        row["search_id"]: row
        for row in records(search.ann_recall_report(spark, data_dir))
    }
    for saved_search in searches:
        row = report[saved_search["search_id"]]
        assert row["exact_last_distance"] == pytest.approx(
            brute_force_hits(saved_search, cards)[-1][0]
        )
        assert row["approx_last_distance"] >= row["exact_last_distance"]
        assert (row["approx_last_distance"] == row["exact_last_distance"]) == (
            row["recall"] == 1
        )
    assert np.mean([row["recall"] for row in report.values()]) >= 0.9
