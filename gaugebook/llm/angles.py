"""Inner product bounds derived from the vectors' angles to a few reference directions.

Angles between directions obey the triangle inequality. If two vectors are at angles a and b from one direction, the
angle between them is at least ``|a - b|`` and at most ``min(a + b, 2 * pi - a - b)``. The cosines of those limits,
multiplied by both norms, bound the inner product.
"""

from typing import NamedTuple

import numpy as np

# The angle tolerance exceeds the error of arccos near 0 and of float32 angles; the relative one, of a float64 product.
_ANGLE_TOLERANCE = 2e-5
_RELATIVE_TOLERANCE = 1e-12
_FIT_ITERATIONS = 8
# Number of rows, as a multiple of k, to score first (highest upper bounds) to narrow the score ranges for the rest.
_INITIAL_SCORE_BATCH_SIZE = 16


class Vectors(NamedTuple):
    """Integer-valued vectors with their norms and angles. ``angles`` has one row per reference direction."""

    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray


def compute_norms_and_angles(
    directions: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angle to each unit direction. A zero vector is orthogonal to all of them."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        np.einsum("ij,kj->ik", vectors, directions)
        / np.where(norms > 0, norms, 1)[:, None]
    )
    return norms, np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


def fit_directions(sample: np.ndarray, n_directions: int) -> np.ndarray:
    """Fit unit directions with spherical k-means. The closer a vector is to one, the tighter its bounds."""
    norms = np.linalg.norm(sample, axis=1)
    unit_vectors = (
        sample[norms > 0] / norms[norms > 0, None]
        if norms.any()
        else np.eye(1, sample.shape[1])
    )
    directions = unit_vectors[:1]
    while len(directions) < n_directions:
        directions = np.vstack(
            [
                directions,
                unit_vectors[
                    compute_norms_and_angles(directions, unit_vectors)[1]
                    .min(axis=1)
                    .argmax()
                ],
            ]
        )
    for _ in range(_FIT_ITERATIONS):
        cluster_sums = np.zeros_like(directions)
        np.add.at(
            cluster_sums,
            compute_norms_and_angles(directions, unit_vectors)[1].argmin(axis=1),
            unit_vectors,
        )
        cluster_norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        directions = np.divide(
            cluster_sums,
            cluster_norms,
            out=directions.copy(),
            where=cluster_norms > 1e-6,
        )
    return directions


def score_bounds(
    anchors: Vectors, anchor_index: int, block: Vectors, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on an anchor's inner product with each row, allowing for rounding error."""
    anchor_angles = anchors.angles[:, [anchor_index]]
    row_angles = block.angles.take(rows, axis=1)
    min_angle = (
        np.abs(row_angles - anchor_angles).max(axis=0).astype(float) - _ANGLE_TOLERANCE
    )
    max_angle = (
        np.pi
        - np.abs(row_angles + (anchor_angles - np.float32(np.pi)))
        .max(axis=0)
        .astype(float)
        + _ANGLE_TOLERANCE
    )
    scale = anchors.norms[anchor_index] * block.norms[rows]
    lower = scale * (np.cos(np.minimum(max_angle, np.pi)) - _RELATIVE_TOLERANCE)
    upper = scale * (np.cos(np.maximum(min_angle, 0)) + _RELATIVE_TOLERANCE)
    return np.floor(lower), np.ceil(upper)


def score_top_k_candidates(
    anchors: Vectors,
    anchor_index: int,
    block: Vectors,
    rows: np.ndarray,
    score_ranges: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows that may be in the top k of a score range, and their exact scores. Other rows are not scored.

    Args:
        score_ranges: The inclusive minimum and maximum score of each range.
    """
    lower, upper = score_bounds(anchors, anchor_index, block, rows)
    score_ranges = score_ranges[score_ranges[:, 0] <= score_ranges[:, 1]]

    def overlaps_any_range() -> np.ndarray:
        return ((upper >= score_ranges[:, :1]) & (lower <= score_ranges[:, 1:])).any(
            axis=0
        )

    def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,j->i",
            block.components.take(rows[indices], axis=0),
            anchors.components[anchor_index],
        )

    initial_indices = np.flatnonzero(overlaps_any_range())
    if len(initial_indices) <= _INITIAL_SCORE_BATCH_SIZE * k:
        return rows[initial_indices], compute_exact_scores(initial_indices)
    initial_indices = initial_indices[
        np.argpartition(-upper[initial_indices], _INITIAL_SCORE_BATCH_SIZE * k)[
            : _INITIAL_SCORE_BATCH_SIZE * k
        ]
    ]
    scores = compute_exact_scores(initial_indices)
    for score_range in score_ranges:
        if (
            len(top_k := top_k_in_range(rows[initial_indices], scores, score_range, k))
            == k
        ):
            score_range[0] = scores[top_k[-1]]
    is_candidate = overlaps_any_range()
    is_candidate[initial_indices] = False
    remaining_indices = np.flatnonzero(is_candidate)
    return rows[np.append(initial_indices, remaining_indices)], np.append(
        scores, compute_exact_scores(remaining_indices)
    )


def top_k_in_range(
    rows: np.ndarray, scores: np.ndarray, score_range: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top k scores within a range, highest first. Ties are broken by the lower row."""
    indices = np.flatnonzero((scores >= score_range[0]) & (scores <= score_range[1]))
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.lexsort((rows[indices], -scores[indices]))[:k]]
