"""NumPy distance computations on the block of vectors that a Spark task receives.

A matrix product computes all pairwise distances quickly, but its rounding error depends on the block's
shape. It is therefore only used to select candidate pairs, whose distances are recomputed directly. This gives
a pair the same distance in every task and keeps tie-breaking independent of partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of entries in a temporary matrix (32 MB of float64).
_MAX_ENTRIES = 1 << 22
# Direct distance computation needs several temporaries and gains nothing from large ones, so shrink them by this factor.
_PAIR_CHUNKS = 64
# No step overflows in float32 while the sum of two squared norms is below this value.
_MAX_SINGLE_SQUARES = 1e36
# With fewer left rows than this, casting the right side to float32 costs more time than it saves.
_MIN_SINGLE_ROWS = 32
# Computing one distance directly costs about as much as this many entries of a matrix product.
_PAIR_COST = 100


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a float64 matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).unique().to_pylist() or [0]
    if len(lengths) > 1 or None in lengths:
        raise ValueError(
            f"vectors must be present and equally long, but their lengths include {lengths[:3]}"
        )
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), lengths[0])
        .astype(np.float64)
    )


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_chunks(n_rows: int, width: int) -> Iterator[slice]:
    """Return row slices that bound the size of a temporary matrix of the given width."""
    chunk_size = max(1, _MAX_ENTRIES // max(width, 1))
    return (
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    )


def rough_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate pairwise squared distances and a rounding error bound for each left row."""
    left_sq_norms = np.einsum("ij,ij->i", left, left)[:, None]
    right_sq_norms = np.einsum("ij,ij->i", right, right)
    distances = (-2 * left) @ right.T
    distances += left_sq_norms
    distances += right_sq_norms
    return distances, 8 * left.shape[1] * np.finfo(np.float64).eps * (
        left_sq_norms + right_sq_norms.max()
    )


def paired_squared_distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the squared distance between ``left[rows[i]]`` and ``right[columns[i]]`` for every i."""
    distances = np.empty(len(rows))
    for chunk in row_chunks(len(rows), _PAIR_CHUNKS * left.shape[1]):
        distances[chunk] = np.square(left[rows[chunk]] - right[columns[chunk]]).sum(
            axis=1
        )
    return distances


def find_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, max_distance: float, allowed_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of allowed pairs whose squared distance is at most ``max_distance``."""
    approx_distances, error_bound = rough_distances(left, right)
    rows, columns = np.divmod(
        np.flatnonzero((approx_distances <= max_distance + error_bound) & allowed_mask),
        len(right),
    )
    in_range = approx_distances[rows, columns] < max_distance - error_bound[rows, 0]
    in_range[~in_range] = (
        paired_squared_distances(left, right, rows[~in_range], columns[~in_range])
        <= max_distance
    )
    return rows[in_range], columns[in_range]


def find_k_nearest(
    left: np.ndarray,
    right: np.ndarray,
    k: np.ndarray,
    allowed_mask: np.ndarray | None = None,
    within: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, columns and squared distances of the ``k[i]`` nearest allowed right rows for each left row i.

    Results are sorted by row, then by distance, with ties broken by the lower column index. Pairs farther apart
    than ``within[i]`` may be omitted.
    """
    estimate = (
        _float32_distances(left, right) if len(left) >= _MIN_SINGLE_ROWS else None
    )
    is_candidate = estimate and _candidate_mask(*estimate, k, allowed_mask, within)
    if (
        is_candidate is None
        or np.count_nonzero(is_candidate)
        > 4 * k.sum() + is_candidate.size // _PAIR_COST
    ):
        is_candidate = _candidate_mask(
            *rough_distances(left, right), k, allowed_mask, within
        )
    rows, columns = np.divmod(np.flatnonzero(is_candidate), len(right))

    # Identical vectors all become candidates together, so deduplicate them to compute each distance only once.
    canonical_columns = np.arange(len(right))
    seen: dict[bytes, int] = {}
    for column in np.flatnonzero(is_candidate.any(axis=0)):
        canonical_columns[column] = seen.setdefault(right[column].tobytes(), column)
    unique_pairs, inverse = np.unique(
        rows * len(right) + canonical_columns[columns], return_inverse=True
    )
    distances = paired_squared_distances(
        left, right, *np.divmod(unique_pairs, len(right))
    )[inverse]

    top_k = np.lexsort((distances, rows))[positions_within_groups(rows) < k[rows]]
    return rows[top_k], columns[top_k], distances[top_k]


def _float32_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Compute ``rough_distances`` in float32 (twice as fast, less precise). Return None if it could overflow."""
    left_sq_norms = np.einsum("ij,ij->i", left, left)[:, None]
    right_sq_norms = np.einsum("ij,ij->i", right, right)
    scale = left_sq_norms + right_sq_norms.max()
    precision = np.finfo(np.float32)
    if not (scale < _MAX_SINGLE_SQUARES).all():
        return None
    distances = (-2 * left).astype(np.float32) @ right.astype(np.float32).T
    distances += left_sq_norms.astype(np.float32)
    distances += right_sq_norms.astype(np.float32)
    return distances, (
        16 * left.shape[1] * (precision.eps * scale + precision.tiny)
    ).astype(np.float32)


def _candidate_mask(
    approx_distances: np.ndarray,
    error_bound: np.ndarray,
    k: np.ndarray,
    allowed_mask: np.ndarray | None,
    within: np.ndarray | float,
) -> np.ndarray:
    """Return a mask of the pairs that could be among the k nearest, allowing for rounding error."""
    if allowed_mask is not None:
        np.putmask(approx_distances, ~allowed_mask, np.inf)
    thresholds = np.minimum(
        np.reshape(within, (-1, 1)) + error_bound, np.finfo(approx_distances.dtype).max
    )
    is_candidate = approx_distances <= thresholds.astype(approx_distances.dtype)
    rows_over_k = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
    if len(rows_over_k):
        approx_distances = approx_distances[rows_over_k]
        max_k = k[rows_over_k].max()
        smallest = np.sort(
            np.partition(approx_distances, max_k - 1, axis=1)[:, :max_k], axis=1
        )
        is_candidate[rows_over_k] = (
            approx_distances
            <= np.take_along_axis(smallest, k[rows_over_k, None] - 1, axis=1)
            + error_bound[rows_over_k]
        )
    return is_candidate


class DistancePrefilter:
    """A float32 copy of a block, used to quickly prune rows that are out of range of every vector in another set."""

    def __init__(self, matrix: np.ndarray):
        self.squares = np.einsum("ij,ij->i", matrix, matrix)
        with np.errstate(over="ignore"):
            self.single = matrix.astype(np.float32)

    def near_rows(
        self, rows: np.ndarray, right: np.ndarray, within: np.ndarray
    ) -> np.ndarray:
        """Return the rows that may be at most ``within[row]`` from a right row. Rounding causes no false negatives."""
        right_sq_norms = np.einsum("ij,ij->i", right, right)
        max_scores = np.empty(len(rows))
        scale = self.squares[rows] + right_sq_norms.max()
        precision = np.finfo(np.float32)
        with np.errstate(over="ignore", invalid="ignore"):
            right_float32 = right.astype(np.float32)
            half_sq_norms = (right_sq_norms / 2).astype(np.float32)
            for chunk in row_chunks(len(rows), len(right)):
                max_scores[chunk] = (
                    right_float32 @ self.single[rows[chunk]].T - half_sq_norms[:, None]
                ).max(axis=0)
            error_bound = 8 * right.shape[1] * (precision.eps * scale + precision.tiny)
            out_of_range = (
                self.squares[rows] - 2 * max_scores > within[rows] + error_bound
            )
        return rows[~(out_of_range & (scale < _MAX_SINGLE_SQUARES))]


def positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each entry within its run of equal values in a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
