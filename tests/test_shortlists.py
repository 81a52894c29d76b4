"""Selecting candidates in single precision must not change search results."""

from unittest.mock import patch

import numpy as np
import pytest

from gaugebook.search import matrices

VECTORS = np.random.default_rng(0).normal(size=(340, 12))


@pytest.mark.parametrize(
    "vectors",
    [
        VECTORS,
        VECTORS.round(),
        VECTORS.round() + VECTORS / 1e9,
        VECTORS + 1e4,
        VECTORS * 1e25,
        VECTORS / 1e25,
    ],
)
def test_hits_match_brute_force_with_ties_offsets_and_extreme_magnitudes(vectors):
    left, right = vectors[:40], vectors[40:]
    squared_distances = np.square(left[:, None] - right).sum(axis=2)
    expected = np.argsort(squared_distances, axis=1, kind="stable")[:, :5]
    for max_distance in (np.inf, np.sort(squared_distances)[:, 4]):
        _, neighbour_indices, distances = matrices.find_k_nearest(
            left, right, np.full(40, 5), within=max_distance
        )
        assert neighbour_indices.tolist() == expected.ravel().tolist()
        assert distances.tolist() == np.sort(squared_distances)[:, :5].ravel().tolist()


def test_typical_vectors_skip_double_precision_matrix_product():
    with patch.object(
        matrices, "rough_distances", wraps=matrices.rough_distances
    ) as double_precision_spy:
        matrices.find_k_nearest(VECTORS[:40], VECTORS[40:], np.full(40, 5))
    double_precision_spy.assert_not_called()
