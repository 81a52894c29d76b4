"""A two-level ball tree with incremental updates: entries are grouped into cells, and cells into regions.

Cells are kept between half and twice a target size that grows with the square root of the distinct vector count.
Undersized cells are merged into their neighbours and oversized cells are split; all other cells and their entries
are unchanged. This keeps the tree balanced regardless of the vectors it was first built from.

Only the regions are collected to the driver. Their count is roughly the square root of the cell count: about 3,500
regions (5 MB) for 50 billion 384-dimensional vectors.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    min_by,
    sqrt,
    zeroifnull,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import computed_once
from gaugebook.cluster.skew import filter_by_values, salted_join
from gaugebook.functions.vectors import digest, squared_distance
from gaugebook.search.balls import divide
from gaugebook.search.bisection import leaf_size_bounds
from gaugebook.search.matrices import as_matrix, rough_distances, row_chunks
from gaugebook.search.neighbours import nearest
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings

# Radii are scaled by this factor to allow for floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


class CellTree(NamedTuple):
    """The three tables of a tree, or the rows that a change adds to or drops from them.

    Attributes:
        entries: ``doc_id``, ``embedding``, any extra columns, the vector's ``digest``, its cell as ``ball_id``, and
            its distance from that cell's centre as ``offset``. Identical vectors share a cell.
        cells: ``ball_id``, the centre as ``embedding``, ``radius``, distinct vector count as ``size``, and ``region_id``.
        regions: ``ball_id``, the centre as ``embedding``, and a ``radius`` that encloses the region's cells.
    """

    entries: DataFrame
    cells: DataFrame
    regions: DataFrame


class TreeChange(NamedTuple):
    """Rows to delete and rows to upsert. Balls are keyed by ``ball_id``, entries by ``ball_id`` and ``doc_id``."""

    dropped: CellTree
    added: CellTree


def target_cell_size(
    n_vectors: int, settings: SearchSettings = DEFAULT_SEARCH_SETTINGS
) -> int:
    """Return the target number of distinct vectors per cell."""
    return min(max(math.ceil(math.sqrt(n_vectors) / 4), 4), settings.fit_rows // 4)


def build_tree(
    targets: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    size: int | None = None,
) -> CellTree:
    """Build a tree from rows with a unique ``doc_id`` and an ``embedding``. ``size`` defaults to ``target_cell_size``."""
    targets = computed_once(targets.drop("ball_id", "offset")).withColumn(
        "digest", digest(col("embedding"))
    )
    n_rows, n_vectors = targets.agg(count("*"), approx_count_distinct("digest")).first()
    size = size or target_cell_size(n_vectors, settings)
    entries, cells = divide(targets, lit(0), size, settings.fit_rows, n_rows)
    cells_and_regions = _partition_into_regions(
        cells.drop("origin"),
        n_rows // leaf_size_bounds(size)[0] + 1,
        n_vectors // size,
        settings,
    )
    return CellTree(entries, *cells_and_regions)


def grow(
    tree: CellTree,
    arrivals: DataFrame,
    departures: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> TreeChange:
    """Compute the change that inserts ``arrivals`` and deletes ``departures`` (given by ``doc_id`` and ``ball_id``)."""
    arrivals = arrivals.withColumn("digest", digest(col("embedding")))
    stats_input = _with_removal_counts(tree.cells, departures).unionByName(
        arrivals.select("digest"), allowMissingColumns=True
    )
    aggregates = (
        approx_count_distinct("digest"),
        F.sum("n_lost"),
        F.sum("n_left"),
        F.min("n_left"),
        F.max("n_left"),
    )
    n_inserted, n_deleted, n_remaining, min_remaining, max_remaining = (
        stats_input.agg(*aggregates).fillna(0).first()
    )
    size = target_cell_size(n_remaining + n_inserted, settings)
    min_size, max_size = leaf_size_bounds(size)
    empty_tree = CellTree(*(df.limit(0) for df in tree))
    if not n_inserted and not n_deleted:
        return TreeChange(empty_tree, empty_tree)

    # Spark optimises away joins with a relation that it knows is empty.
    departures = departures.filter(lit(n_deleted > 0))
    retained_entries = tree.entries.join(
        departures.select("doc_id"), "doc_id", "left_anti"
    )
    if max_remaining < min_size:
        return TreeChange(
            tree,
            build_tree(
                retained_entries.unionByName(arrivals, allowMissingColumns=True),
                settings,
            ),
        )

    cells = computed_once(_with_removal_counts(tree.cells, departures))
    is_undersized = col("n_left") < min_size
    retained_cells = cells.filter(~is_undersized)
    undersized_cells = cells.filter(is_undersized & lit(min_remaining < min_size))
    pending_entries = assigned_entries = empty_tree.entries
    if n_inserted or min_remaining < min_size:
        orphaned_entries = filter_by_values(
            retained_entries, undersized_cells.select("ball_id")
        )
        pending_entries = materialize(
            orphaned_entries.unionByName(arrivals, allowMissingColumns=True)
        )
        assignments = _assign_cells(
            pending_entries, tree._replace(cells=retained_cells), settings
        )
        assigned_entries = materialize(
            salted_join(
                pending_entries.drop("ball_id", "offset"), assignments, ["digest"]
            )
        )

    needs_recount = col("n_lost").isNotNull() | (col("size") > max_size)
    members = filter_by_values(
        retained_entries,
        retained_cells.filter(needs_recount)
        .select("ball_id")
        .union(assigned_entries.select("ball_id")),
    )
    members = members.unionByName(assigned_entries)
    cell_stats = members.groupBy("ball_id").agg(
        count_distinct("digest").alias("size"), F.max("offset").alias("radius")
    )
    updated_cells = materialize(
        cell_stats.join(tree.cells.drop("size", "radius"), "ball_id")
    )

    dropped_entry_keys = departures.select("ball_id", "doc_id").union(
        pending_entries.select("ball_id", "doc_id").dropna()
    )
    dropped = CellTree(
        dropped_entry_keys, undersized_cells.select("ball_id"), empty_tree.regions
    )
    change = TreeChange(
        dropped, CellTree(assigned_entries, updated_cells, empty_tree.regions)
    )
    if (updated_cells.agg(F.max("size")).first()[0] or 0) > max_size:
        change = _split_oversized_cells(change, members, size, settings)
    return _update_regions(tree, change, settings)


def make_region_finder(
    regions: DataFrame, settings: SearchSettings = DEFAULT_SEARCH_SETTINGS
) -> Callable[[Column, Column], Column]:
    """Build a UDF mapping a vector and a squared distance bound to the nearest few regions and all others in reach."""
    broadcast_regions = regions.sparkSession.sparkContext.broadcast(
        regions.select("ball_id", "embedding", "radius").toArrow()
    )

    @arrow_udf("array<long>")
    def find_regions(vectors: pa.Array, max_sq_distances: pa.Array) -> pa.Array:
        region_ids = broadcast_regions.value["ball_id"].to_numpy()
        candidates = find_candidate_balls(
            vectors,
            max_sq_distances,
            broadcast_regions.value,
            settings.reach,
            settings.first_cells,
        )
        return pa.array(
            [region_ids[indices] for indices in candidates], pa.list_(pa.int64())
        )

    return find_regions


def find_candidate_balls(
    vectors: pa.Array,
    max_sq_distances: pa.Array,
    balls: pa.Table,
    reach: float,
    min_candidates: int = 0,
) -> Iterator[np.ndarray]:
    """For each vector, yield the indices of the balls that may have a member within its squared distance bound.

    The nearest ``min_candidates`` balls are always included.

    Pruning assumes that a member's offset from the ball's centre tilts from the perpendicular towards the vector by
    at most ``reach`` * 90 degrees. Large angles are rare in high dimensions. With a reach of 1, this reduces to the
    triangle inequality and has no false negatives.
    """
    if not len(balls):
        yield from np.empty((len(vectors), 0), int)
        return
    for is_candidate in candidate_ball_masks(
        as_matrix(vectors), max_sq_distances, balls, reach, min_candidates
    ):
        yield from map(np.flatnonzero, is_candidate)


def candidate_ball_masks(
    matrix: np.ndarray,
    max_sq_distances: pa.Array,
    balls: pa.Table,
    reach: float,
    min_candidates: int = 0,
) -> Iterator[np.ndarray]:
    """Yield ``find_candidate_balls`` results as a vector-by-ball mask, in row chunks. ``balls`` must not be empty."""
    centres = as_matrix(balls["embedding"])
    thresholds = max_sq_distances.to_numpy()[:, None]
    max_cosine = math.sin(min(reach, 1) * math.pi / 2)
    radii = balls["radius"].to_numpy() * _TOLERANCE_FACTOR
    for chunk in row_chunks(len(matrix), 4 * len(centres)):
        sq_distances, error = rough_distances(matrix[chunk], centres)
        distances = np.sqrt(np.maximum(sq_distances - error, 0))
        offsets = np.minimum(radii, max_cosine * distances)
        is_candidate = (
            distances**2 + offsets**2 - 2 * max_cosine * distances * offsets
            <= thresholds[chunk] + error
        )
        if min_candidates:
            kth = min(min_candidates, len(centres)) - 1
            is_candidate |= (
                sq_distances
                <= np.partition(sq_distances, kth, axis=1)[:, [kth]] + error
            )
        yield is_candidate


def find_nearest_cells(
    probes: DataFrame,
    cells: DataFrame,
    find_regions: Callable[[Column, Column], Column],
) -> DataFrame:
    """For each ``probe_id``, return the ``ball_id`` and squared ``distance`` of the ``k`` nearest cells in its regions."""
    routed_probes = materialize(
        probes.withColumn("groups", find_regions(col("embedding"), lit(-math.inf)))
    )
    targets = cells.selectExpr(
        "string(ball_id) AS doc_id", "embedding", "region_id AS group"
    )
    return nearest(routed_probes, targets).selectExpr(
        "probe_id", "bigint(doc_id) AS ball_id", "distance"
    )


def _with_removal_counts(cells: DataFrame, departures: DataFrame) -> DataFrame:
    """Add ``n_lost`` and ``n_left``. ``n_left`` undercounts harmlessly if a duplicate of a deleted vector remains."""
    removal_counts = departures.groupBy("ball_id").agg(count("*").alias("n_lost"))
    n_remaining = greatest(col("size") - zeroifnull("n_lost"), lit(0))
    return cells.join(removal_counts, "ball_id", "left").withColumn(
        "n_left", n_remaining
    )


def _assign_cells(
    pending_entries: DataFrame, tree: CellTree, settings: SearchSettings
) -> DataFrame:
    """Assign each digest to the cell that already contains that vector, or else to the nearest remaining cell."""
    # Duplicate vectors share a ``probe_id`` and so produce one hit, which avoids a shuffle to deduplicate them.
    probes = pending_entries.selectExpr("digest AS probe_id", "embedding", "1 AS k")
    non_empty_regions = tree.regions.join(
        tree.cells.selectExpr("region_id AS ball_id"), "ball_id", "left_semi"
    )
    nearest_cells = find_nearest_cells(
        probes, tree.cells, make_region_finder(non_empty_regions, settings)
    )
    duplicates = (
        filter_by_values(tree.entries, pending_entries.select("digest"))
        .select("digest", "ball_id", "offset")
        .distinct()
    )
    existing_assignments = duplicates.join(
        tree.cells, "ball_id", "left_semi"
    ).selectExpr("digest", "0 AS choice", "ball_id", "offset")
    candidates = existing_assignments.union(
        nearest_cells.selectExpr("probe_id", "1", "ball_id", "sqrt(distance)")
    )
    return candidates.groupBy("digest").agg(
        *(min_by(name, "choice").alias(name) for name in ("ball_id", "offset"))
    )


def _split_oversized_cells(
    change: TreeChange, members: DataFrame, size: int, settings: SearchSettings
) -> TreeChange:
    """Split each oversized cell into smaller cells in the same region."""
    dropped, added = change
    is_oversized = col("size") > leaf_size_bounds(size)[1]
    oversized_cells = added.cells.filter(is_oversized).select("ball_id", "region_id")
    entries_to_split = materialize(
        filter_by_values(members, oversized_cells.select("ball_id"))
    )
    pooled_entries = entries_to_split.drop("offset").withColumnRenamed(
        "ball_id", "pool"
    )
    reassigned_entries, new_cells = divide(
        pooled_entries, col("pool"), size, settings.fit_rows, entries_to_split.count()
    )
    new_cells = new_cells.join(
        oversized_cells.withColumnRenamed("ball_id", "origin"), "origin"
    ).drop("origin")
    unaffected_entries = salted_join(
        added.entries, oversized_cells, ["ball_id"], "left_anti"
    )
    entries = unaffected_entries.unionByName(reassigned_entries.drop("pool"))
    return TreeChange(
        dropped._replace(
            entries=dropped.entries.union(entries_to_split.select("ball_id", "doc_id")),
            cells=dropped.cells.union(oversized_cells.select("ball_id")),
        ),
        added._replace(
            entries=entries,
            cells=added.cells.filter(~is_oversized).unionByName(new_cells),
        ),
    )


def _update_regions(
    tree: CellTree, change: TreeChange, settings: SearchSettings
) -> TreeChange:
    """Expand the regions to enclose their changed cells, or rebuild them if unbalanced. No entries are moved."""
    dropped, added = change
    unchanged_cells = tree.cells.join(
        dropped.cells.union(added.cells.select("ball_id")), "ball_id", "left_anti"
    )
    cells = unchanged_cells.unionByName(added.cells)
    region_sizes = dict(cells.groupBy("region_id").count().collect())
    n_cells = sum(region_sizes.values())
    min_size, max_size = leaf_size_bounds(_target_region_size(n_cells, settings))
    if (
        max(region_sizes.values()) > max_size
        or (len(region_sizes) - 1) * min_size > n_cells
    ):
        cells, regions = _partition_into_regions(
            materialize(cells.drop("region_id")), n_cells, n_cells, settings
        )
        return TreeChange(
            dropped._replace(regions=tree.regions),
            added._replace(cells=cells, regions=regions),
        )

    region_bounds = tree.regions.selectExpr(
        "ball_id AS region_id", "embedding AS centre", "radius AS old_radius"
    )
    required_radius = sqrt(squared_distance(col("embedding"), col("centre"))) + col(
        "radius"
    )
    out_of_bounds_cells = added.cells.join(region_bounds, "region_id").filter(
        required_radius > col("old_radius")
    )
    new_radii = out_of_bounds_cells.groupBy(col("region_id").alias("ball_id")).agg(
        F.max(required_radius).alias("radius")
    )
    empty_regions = tree.regions.filter(~col("ball_id").isin(*region_sizes))
    expanded_regions = tree.regions.drop("radius").join(new_radii, "ball_id")
    return TreeChange(
        dropped._replace(regions=empty_regions),
        added._replace(regions=expanded_regions),
    )


def _target_region_size(n_cells: int, settings: SearchSettings) -> int:
    return max(math.isqrt(n_cells), settings.region_cells)


def _partition_into_regions(
    cells: DataFrame,
    max_cell_count: int,
    estimated_cell_count: int,
    settings: SearchSettings,
) -> tuple[DataFrame, DataFrame]:
    """Cluster cells into regions. Return the cells with a ``region_id``, and the regions."""
    points = cells.withColumnRenamed("ball_id", "cell_id").withColumn(
        "digest", expr("binary(string(cell_id))")
    )
    members, regions = divide(
        points,
        lit(0),
        _target_region_size(estimated_cell_count, settings),
        settings.fit_rows,
        max_cell_count,
    )
    assigned_cells = members.withColumnsRenamed(
        {"ball_id": "region_id", "cell_id": "ball_id"}
    ).drop("digest", "offset")
    return assigned_cells, regions.select("ball_id", "embedding", "radius")
