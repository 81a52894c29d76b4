"""Partition a task's in-memory vectors into compact leaves of bounded size using a tree of hyperplanes.

Each split is a 2-means split with a minimum size per side. A plane is stored as a row holding its normal, threshold
and tie-breaker. A tree's rows are in breadth-first order, with NaN rows for leaves. This lets planes fitted on a
sample be applied to the full set of vectors in other tasks.
"""

import numpy as np

_DIRECTION_ITERATIONS = 4
_KMEANS_ITERATIONS = 4
# Minimum fraction of vectors on each side of a split, which bounds the depth of the tree.
_MIN_SPLIT_FRACTION = 1 / 8


def leaf_size_bounds(target_size: int) -> tuple[int, int]:
    """Return the minimum and maximum leaf size for a target size. New leaves stay well below the maximum."""
    return -(-target_size // 2), 2 * target_size


def fit_planes(
    vectors: np.ndarray, tie_breakers: np.ndarray, target_size: int
) -> np.ndarray:
    """Fit planes so that each leaf holds 0.5 to 1.5 times ``target_size`` vectors, given enough vectors.

    Args:
        tie_breakers: A unique number per vector, used to order vectors with equal projections onto a normal.
    """
    planes, nodes = [], [np.arange(len(vectors))]
    for indices in nodes:
        if len(indices) <= 1.5 * target_size:
            planes.append(np.full(vectors.shape[1] + 2, np.nan))
        else:
            planes.append(
                _find_best_plane(
                    vectors[indices],
                    tie_breakers[indices],
                    leaf_size_bounds(target_size)[0],
                )
            )
            nodes += _split_by_plane(planes[-1], vectors, tie_breakers, indices)
    return np.array(planes)


def partition_into_leaves(
    planes: np.ndarray, vectors: np.ndarray, tie_breakers: np.ndarray
) -> dict[int, np.ndarray]:
    """Return the row indices in each leaf, keyed by the leaf's index in ``planes``."""
    leaves, nodes = {}, [np.arange(len(vectors))]
    for node_id, (plane, indices) in enumerate(zip(planes, nodes)):
        if np.isnan(plane[-1]):
            leaves[node_id] = indices
        else:
            nodes += _split_by_plane(plane, vectors, tie_breakers, indices)
    return leaves


def _project_onto_normal(vectors: np.ndarray, normal: np.ndarray) -> np.ndarray:
    """Project vectors onto a normal. Unlike a matrix product, a vector's result is bitwise identical in any block."""
    return np.einsum("ij,j->i", vectors, normal)


def _split_by_plane(
    plane: np.ndarray,
    vectors: np.ndarray,
    tie_breakers: np.ndarray,
    indices: np.ndarray,
) -> list[np.ndarray]:
    projections, (threshold, tie_breaker) = (
        _project_onto_normal(vectors[indices], plane[:-2]),
        plane[-2:],
    )
    is_above = (projections > threshold) | (
        (projections == threshold) & (tie_breakers[indices] > tie_breaker)
    )
    return [indices[~is_above], indices[is_above]]


def _find_best_plane(
    vectors: np.ndarray, tie_breakers: np.ndarray, min_leaf_size: int
) -> np.ndarray:
    """Estimate the direction of maximum variance by power iteration, then refine the split with 2-means.

    Each refinement picks the split with the highest gain and realigns the normal with the two sides' means.
    """
    centred = vectors - vectors.mean(axis=0)
    n_vectors = len(vectors)
    left_sizes = np.arange(1, n_vectors)
    is_valid_split = np.minimum(left_sizes, n_vectors - left_sizes) >= max(
        min_leaf_size, n_vectors * _MIN_SPLIT_FRACTION
    )
    weights = np.eye(1, n_vectors, tie_breakers.argmin())[0]
    for iteration in range(_DIRECTION_ITERATIONS + _KMEANS_ITERATIONS):
        normal = np.einsum("i,ij->j", weights, centred)
        normal /= np.abs(normal).max(initial=0) or 1
        projections = _project_onto_normal(vectors, normal)
        weights = projections - projections.mean()
        if iteration >= _DIRECTION_ITERATIONS:
            order = np.lexsort((tie_breakers, projections))
            gains = np.cumsum(weights[order])[:-1] ** 2 / (
                left_sizes * (n_vectors - left_sizes)
            )
            split_index = np.where(is_valid_split, gains, -1).argmax()
            weights[order] = np.arange(n_vectors) > split_index
    return np.append(
        normal, [projections[order[split_index]], tie_breakers[order[split_index]]]
    )
