import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr

from gaugebook.llm import queries, queries_sql
from gaugebook.llm.angles import (
    Vectors,
    compute_norms_and_angles,
    fit_directions,
    score_bounds,
    score_top_k_candidates,
)
from gaugebook.llm.negatives import MINING_BLOCK_BYTES, mine_hard_negatives
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_reference_sql, make_df, with_conflicting_columns
from tests.sessions import configured

SCHEMA = "vec_id long, label int, embedding array<float>"
IS_ANCHOR = "vec_id % 10 = 0"
INVALID_ROWS = [
    (None, 1, [1.0]),
    (500, None, [1.0]),
    (510, 1, None),
    (520, 1, [1.0, None]),
    (530, 1, [math.nan]),
]
EDGE_CASE_ROWS = [
    (-10, 0, []),
    (540, 1, [0.0] * 6),
    (550, 1, [0.5]),
    (560, 9, [0.5] * 6),
    (571, 2, [-math.inf] * 6),
]


def placed(components: np.ndarray, n_directions: int) -> Vectors:
    norms, angles = compute_norms_and_angles(
        fit_directions(components.astype(float), n_directions), components.astype(float)
    )
    return Vectors(components, norms, angles.T)


def brute_force(rows: list[tuple]) -> list[tuple]:
    valid_rows = {
        vec_id: (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % 10 == 0):
        label, vector = valid_rows[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, valid_rows[vec_id][1]))
            for vec_id in valid_rows
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked if valid_rows[vec_id][0] == label][
            :5
        ]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            negatives = [
                vec_id
                for vec_id in ranked
                if valid_rows[vec_id][0] != label
                and low <= 100 * scores[vec_id] <= high
            ][:10]
            results += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives, 1)
            ]
    return sorted(results)


@pytest.fixture(scope="module")
def rows():
    """Generate embedding rows: a third share one vector to force score ties, and the rest vary widely in norm."""
    rng = np.random.default_rng(0)
    vectors = (
        np.full(6, 0.3) if n % 3 == 0 else rng.normal(size=6) * rng.lognormal(-1)
        for n in range(450)
    )
    return [
        *(
            (n, int(rng.integers(3)), vector.tolist())
            for n, vector in enumerate(vectors)
        ),
        *INVALID_ROWS,
        *EDGE_CASE_ROWS,
    ]


@given(
    arrays(
        np.int64,
        (7, 3),
        elements=st.sampled_from([0, 1, -1, 3, 10**9, 1 - 10**9])
        | st.integers(-300, 300),
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_all_scores_are_within_bounds(components):
    vectors = placed(components, 3)
    for anchor, scores in enumerate((components @ components.T).tolist()):
        lower, upper = score_bounds(
            vectors, anchor, vectors, np.arange(len(components))
        )
        assert all(
            int(low) <= score <= int(high)
            for low, score, high in zip(lower, scores, upper)
        )


def test_top_k_search_prunes_other_clusters():
    rng = np.random.default_rng(1)
    components = np.repeat(
        rng.integers(-100, 100, (10, 32)), 300, axis=0
    ) + rng.integers(-9, 9, (3000, 32))
    vectors = placed(components, 16)
    scores = components @ components[0]
    for score_range in ([-(2**62), 2**62], [scores[0] * 9 // 10, scores[0]]):
        scored_indices, _ = score_top_k_candidates(
            vectors, 0, vectors, np.arange(3000), np.array([score_range]), 5
        )
        top_k = [
            index
            for index in np.argsort(-scores)
            if score_range[0] <= scores[index] <= score_range[1]
        ][:5]
        assert set(top_k) <= set(scored_indices) and len(scored_indices) <= 300


@pytest.mark.parametrize("block_bytes", [MINING_BLOCK_BYTES.default, 3000])
def test_negatives_match_brute_force(spark, rows, block_bytes):
    input_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows + rows[:40]), "id", "vector", "rank", "is_anchor"
    )
    with configured(spark, {MINING_BLOCK_BYTES.setting: str(block_bytes)}):
        assert sorted(
            map(tuple, mine_hard_negatives(input_df, expr(IS_ANCHOR)).collect())
        ) == brute_force(rows)


def test_score_range_is_inclusive_and_ids_are_deduplicated(spark):
    values = {"anchor": 1, "same": 100, "a": 29, "b": 30, "c": 90, "d": 90, "e": 91}
    input_rows = [
        (name, "own" if len(name) > 1 else "other", [float(value)])
        for name, value in values.items()
    ]
    input_df = make_df(
        spark,
        "vec_id string, label string, embedding array<float>",
        [*input_rows, ("b", "other", [50.0])],
    )
    actual = (
        mine_hard_negatives(input_df, col("vec_id") == "anchor", scale=1)
        .orderBy("rank")
        .collect()
    )
    assert [(row.negative_id, row.negative_score) for row in actual] == [
        ("c", 90),
        ("d", 90),
        ("b", 30),
    ]


def test_returns_empty_without_valid_anchors_and_raises_on_int64_overflow(spark):
    for input_rows in ([], INVALID_ROWS, [(1, 0, [1.0])]):
        assert mine_hard_negatives(
            make_df(spark, SCHEMA, input_rows), expr(IS_ANCHOR)
        ).isEmpty()
    with pytest.raises(PythonException, match="lower the scale"):
        mine_hard_negatives(make_df(spark, SCHEMA, [(0, 0, [1e30])]), expr(IS_ANCHOR))


def test_query_matches_reference_sql_on_stored_embeddings(spark, data_dir):
    assert_same_rows(
        queries.hard_negatives(spark, data_dir),
        run_reference_sql(queries_sql.HARD_NEGATIVES, data_dir),
    )
