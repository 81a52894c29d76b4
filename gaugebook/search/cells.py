"""Cluster vectors into compact cells with k-means to build the coarse index for approximate search.

Initial pivots are selected by vector hash rather than randomly per partition as in MLlib, so the
cells are deterministic regardless of storage layout.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from gaugebook.search.matrices import (
    as_matrix,
    as_vectors,
    find_k_nearest,
    rough_distances,
    row_chunks,
)

# K-means has converged once reassigning all vectors would reduce the total distance by less than this fraction.
CONVERGENCE_TOLERANCE = 0.009

_CELL_TOTALS_SCHEMA = "cell_id int, totals array<double>"


class Cells(NamedTuple):
    """Fitted k-means cells. A vector belongs to the cell of its nearest pivot; a centre is the mean of a cell's vectors."""

    pivots: np.ndarray
    centres: np.ndarray


def fit_cells(
    df: DataFrame, max_cells: int, n_cells: int | None = None
) -> Cells | None:
    """Fit k-means cells to the ``embedding`` column, or return None if the input is empty.

    ``n_cells`` defaults to the square root of the number of distinct vectors. Each iteration scans all
    vectors and shuffles only per-cell sums. One or two vectors per cell are collected and broadcast,
    so exceeding ``max_cells`` raises a ``ValueError``.
    """
    vectors = df.select("embedding")
    pivots = _select_initial_pivots(vectors, max_cells, n_cells)
    if pivots is None:
        return None
    cells, cost_at_centres = None, math.inf
    while True:
        sums, counts, cost = _compute_cell_totals(vectors, pivots)
        if cost >= (1 - CONVERGENCE_TOLERANCE) * cost_at_centres:
            return cells
        cells = Cells(
            pivots,
            np.divide(sums, counts, out=pivots.astype(np.float64), where=counts > 0),
        )
        cost_at_centres = cost - (counts * np.square(cells.centres - pivots)).sum()
        pivots = cells.centres.astype(np.float32)


def with_cell_ids(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``cell_id``, the index of the pivot nearest to each row's ``embedding``."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("int")
    def assign_cell_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivot_matrix = broadcast_pivots.value.astype(np.float64)
        for vectors in batches:
            yield pa.array(_find_nearest_pivots(as_matrix(vectors), pivot_matrix)[0])

    return df.withColumn("cell_id", assign_cell_ids("embedding"))


def make_cell_finder(
    spark: SparkSession, pivots: np.ndarray, min_cells: int = 1
) -> Callable[[Column, Column], Column]:
    """Create a UDF that maps a vector and a radius to the cells that may contain neighbours within that radius.

    A cell qualifies if its boundary is within the radius, where the boundary is the hyperplane halfway between
    the cell's pivot and the vector's nearest pivot. The ``min_cells`` nearest cells are always included.
    """
    broadcast_pivots = spark.sparkContext.broadcast(pivots)

    @arrow_udf("array<int>")
    def find_cells(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pivot_matrix = broadcast_pivots.value.astype(np.float64)
        for vectors, radii in batches:
            yield _find_cells_within_radius(
                as_matrix(vectors),
                radii.to_numpy(),
                pivot_matrix,
                min(min_cells, len(pivot_matrix)),
            )

    return find_cells


def _select_initial_pivots(
    vectors: DataFrame, max_cells: int, n_cells: int | None
) -> np.ndarray | None:
    """Select the distinct vectors with the lowest hashes, one per cell."""
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    n_distinct = hashed.select("hash").distinct().count()
    if n_distinct == 0:
        return None
    n_cells = n_cells or math.isqrt(n_distinct - 1) + 1
    if n_cells > max_cells:
        raise ValueError(
            f"{n_distinct} vectors need {n_cells} cells, but max_cells is {max_cells}"
        )
    # Hashes are uniform, so the lowest fall in this fraction of the range. Filter first to avoid shuffling the rest.
    sample_fraction = (2 * n_cells + 100) / n_distinct
    candidates = hashed.filter(
        col("hash") / 2.0**64 + 0.5 <= sample_fraction
    ).dropDuplicates(["hash"])
    return as_matrix(
        candidates.orderBy("hash").limit(n_cells).toArrow()["embedding"]
    ).astype(np.float32)


def _compute_cell_totals(
    vectors: DataFrame, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the vector sum and count per cell, and the total distance from the vectors to their pivots."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pivot_matrix = broadcast_pivots.value.astype(np.float64)
        for batch in batches:
            embeddings = as_matrix(batch["embedding"])
            cell_ids, distances = _find_nearest_pivots(embeddings, pivot_matrix)
            yield cell_ids, np.column_stack(
                [embeddings, np.ones(len(embeddings)), distances]
            )

    def merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_by_cell(
            (batch["cell_id"].to_numpy(), as_matrix(batch["totals"]))
            for batch in batches
        )

    partial_totals = vectors.mapInArrow(
        lambda batches: _sum_by_cell(assign_to_cells(batches)), _CELL_TOTALS_SCHEMA
    )
    cell_totals = (
        partial_totals.repartition("cell_id")
        .mapInArrow(merge_totals, _CELL_TOTALS_SCHEMA)
        .toArrow()
    )
    broadcast_pivots.destroy()
    totals = np.zeros((len(pivots), pivots.shape[1] + 2))
    totals[cell_totals["cell_id"].to_numpy()] = as_matrix(cell_totals["totals"])
    return totals[:, :-2], totals[:, -2:-1], totals[:, -1].sum()


def _sum_by_cell(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for cell_ids, rows in batches:
        order = np.argsort(cell_ids, kind="stable")
        unique_ids, start_indices = np.unique(cell_ids[order], return_index=True)
        for cell_id, total in zip(
            unique_ids.tolist(), np.add.reduceat(rows[order], start_indices)
        ):
            sums[cell_id] = sums.get(cell_id, 0) + total
    if sums:
        totals = as_vectors(np.stack(list(sums.values())))
        yield pa.record_batch(
            {"cell_id": pa.array(list(sums), pa.int32()), "totals": totals}
        )


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cell_ids = np.empty(len(vectors), dtype=np.int32)
    distances = np.empty(len(vectors))
    for chunk in row_chunks(len(vectors), len(pivots)):
        _, cell_ids[chunk], distances[chunk] = find_k_nearest(
            vectors[chunk], pivots, np.ones(len(vectors[chunk]), dtype=int)
        )
    return cell_ids, distances


def _find_cells_within_radius(
    vectors: np.ndarray, radii: np.ndarray, pivots: np.ndarray, min_cells: int
) -> pa.Array:
    cells = []
    for chunk in row_chunks(len(vectors), len(pivots)):
        distances, error = rough_distances(vectors[chunk], pivots)
        nearest_cells, nearest_distances = _find_nearest_pivots(vectors[chunk], pivots)
        pivot_distances, pivot_error = rough_distances(pivots[nearest_cells], pivots)
        boundary_thresholds = (
            nearest_distances[:, None]
            + 2 * np.sqrt(pivot_distances + pivot_error) * radii[chunk, None]
        )
        kth_distances = np.partition(distances, min_cells - 1, axis=1)[
            :, [min_cells - 1]
        ]
        cells.extend(
            map(
                np.flatnonzero,
                distances <= np.maximum(boundary_thresholds, kth_distances) + error,
            )
        )
    return pa.array(cells, pa.list_(pa.int32()))
