"""Nearest-neighbour joins that use a ``CellTree`` to prune the cells scanned for each probe.

Each probe first scans its nearest cells. The k-th hit found there gives an upper bound on the distance, and the probe
then scans only the regions, and the cells within them, that may contain a closer entry. Probes, targets and hits are
as defined in ``neighbours``.

With few probes, the candidate cells are listed per probe and no other cells are read. With many probes, each would be
replicated to hundreds of cells, so probe blocks are cross-joined with cell blocks instead, and each task determines
which of its probes scan which of its cells.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import (
    BLOCK_ROWS,
    MAX_PROBE_BYTES,
    MAX_UNPRUNED_PROBES,
    computed_once,
    estimate_size_bytes,
    fits_one_task,
)
from gaugebook.cluster.skew import filter_by_values, split_hot_groups
from gaugebook.search.blocks import cogroup_blocks
from gaugebook.search.conditions import Condition
from gaugebook.search.matrices import DistancePrefilter, as_matrix, row_chunks
from gaugebook.search.neighbours import (
    CANDIDATE,
    ProbeBlock,
    prepare_search_inputs,
    nearest,
    build_probe_schema,
    rank_hits,
    accumulate_top_k,
)
from gaugebook.search.packs import (
    build_left_packs,
    cross_join_packs,
    pack,
    packed,
    materialize_packs,
)
from gaugebook.search.tree import (
    CellTree,
    find_candidate_balls,
    build_tree,
    find_nearest_cells,
    candidate_ball_masks,
    make_region_finder,
)
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings

# Approximate cost of listing one cell for a probe: the cell id plus a share of the probe's per-region copy.
_BYTES_PER_LISTED_CELL = 64


class SearchResult(NamedTuple):
    """The ``hits`` of a search and its scan cost metrics, ``work``.

    ``work`` has any number of rows per ``probe_id``. Sum them to get the blocks scanned (``n_blocks``) and the
    distinct vectors compared (``n_measured``) for that probe. It is evaluated lazily.
    """

    hits: DataFrame
    work: DataFrame


def search_tree(
    tree: CellTree,
    probes: DataFrame,
    conditions: Sequence[Condition] = (),
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> SearchResult:
    """Search a tree's entries like ``nearest``. The result is approximate unless ``settings.reach`` is 1.

    Distances are exact, and each probe gets as many hits as an exact search would return. A probe with fewer than k
    matches in its first cells falls back to scanning all entries in its ``groups``, so the conditions must imply
    membership of those groups.
    """
    tree = CellTree(*map(computed_once, tree))
    n_cells, n_vectors = tree.cells.agg(count("*"), F.sum("size")).fillna(0).first()
    find_regions = make_region_finder(tree.regions, settings)
    entries_by_cell = tree.entries.withColumn("group", col("ball_id"))
    probes = computed_once(probes.filter(col("k") > 0))

    n_first_cells = least(
        ceil(col("k") * (2 * n_cells / max(n_vectors, 1))) + settings.first_cells,
        lit(n_cells),
    )
    nearest_cells = find_nearest_cells(
        probes.select("probe_id", "embedding", n_first_cells.alias("k")),
        tree.cells,
        find_regions,
    )
    first_cells = nearest_cells.groupBy("probe_id").agg(
        collect_list("ball_id").alias("first_cells")
    )
    probes = materialize(probes.join(first_cells, "probe_id"))
    first_pass_hits = materialize(
        nearest(
            probes.withColumn("groups", col("first_cells")), entries_by_cell, conditions
        )
    )

    distance_bounds = first_pass_hits.selectExpr(
        "probe_id", "hit_rank AS k", "distance AS within"
    )
    bounded_probes, fallback_probes = (
        probes.join(distance_bounds, ["probe_id", "k"], how)
        for how in ("inner", "left_anti")
    )
    bounded_probes = materialize(
        bounded_probes.withColumn(
            "groups", find_regions(col("embedding"), col("within"))
        )
    )
    n_bounded, max_k = bounded_probes.agg(count("*"), F.max("k")).first()
    if n_bounded * n_cells * _BYTES_PER_LISTED_CELL <= MAX_PROBE_BYTES.of(
        bounded_probes
    ):
        routed_probes = materialize(
            _find_remaining_cells(bounded_probes, tree.cells, settings.reach)
        )
        second_pass = SearchResult(
            nearest(routed_probes, entries_by_cell, conditions),
            _compute_scan_cost(routed_probes, "groups", tree.cells),
        )
    else:
        second_pass = _search_packs(
            bounded_probes,
            entries_by_cell,
            tree.cells,
            conditions,
            settings.reach,
            n_vectors,
            max_k,
        )
    candidates = first_pass_hits.union(second_pass.hits).join(
        bounded_probes.select("probe_id", "k"), "probe_id"
    )
    hits = rank_hits(candidates).union(
        nearest(fallback_probes, tree.entries, conditions)
    )

    scan_cost = _compute_scan_cost(bounded_probes, "first_cells", tree.cells).union(
        second_pass.work
    )
    scan_cost = scan_cost.union(
        fallback_probes.select("probe_id", lit(n_cells), lit(n_vectors))
    )
    return SearchResult(hits, scan_cost.toDF("probe_id", "n_blocks", "n_measured"))


def pruned_nearest(
    probes: DataFrame,
    targets: DataFrame,
    conditions: Sequence[Condition] = (),
    block_rows: int | None = None,
) -> SearchResult:
    """Find exactly the same hits as ``nearest``, including ties, using the triangle inequality to prune blocks.

    Args:
        block_rows: Number of distinct targets per block. Smaller blocks are pruned more often, but a probe is
            compared with the centre of each.
    """
    condition_columns = {
        f"offered_{i}": condition.target for i, condition in enumerate(conditions)
    }
    tree = build_tree(
        targets.withColumns(condition_columns).select(
            "doc_id", "embedding", "group", *condition_columns
        ),
        size=block_rows,
    )
    conditions = [
        condition._replace(target=col(name))
        for name, condition in zip(condition_columns, conditions)
    ]
    return search_tree(
        tree, probes, conditions, replace(DEFAULT_SEARCH_SETTINGS, reach=1)
    )


def exact_nearest(
    probes: DataFrame, targets: DataFrame, conditions: Sequence[Condition] = ()
) -> DataFrame:
    """Run ``nearest``, with pruning when both inputs are large. The conditions must imply the probes' groups."""
    if estimate_size_bytes(probes) <= MAX_PROBE_BYTES.of(probes) or fits_one_task(
        targets
    ):
        return nearest(probes, targets, conditions)
    cold_probes, hot_probes = split_hot_groups(probes, ["groups"], MAX_UNPRUNED_PROBES)
    hits = nearest(cold_probes, targets, conditions)
    return (
        hits
        if hot_probes is None
        else hits.union(
            pruned_nearest(hot_probes, targets, conditions, BLOCK_ROWS.of(probes)).hits
        )
    )


def _compute_scan_cost(
    probes: DataFrame, cell_ids_column: str, cells: DataFrame
) -> DataFrame:
    """Return the cost of scanning the cells listed in each probe's ``cell_ids_column``."""
    scanned_cells = probes.select("probe_id", explode(cell_ids_column).alias("ball_id"))
    return scanned_cells.join(cells, "ball_id").select("probe_id", lit(1), "size")


def _search_packs(
    probes: DataFrame,
    entries: DataFrame,
    cells: DataFrame,
    conditions: Sequence[Condition],
    reach: float,
    n_vectors: int,
    max_k: int,
) -> SearchResult:
    """Search the cells ``_find_remaining_cells`` would list, shuffling and writing each probe and entry only once."""
    comparators = [condition.test for condition in conditions]
    probes, entries = prepare_search_inputs(
        probes, entries, conditions, ["first_cells"]
    )

    def search_blocks(
        probe_table: pa.Table, blocks: Iterator[list[pa.Table]]
    ) -> Iterator[pa.Table]:
        probe_block = ProbeBlock(probe_table, comparators)
        prefilter = DistancePrefilter(probe_block.matrix)

        def iter_candidate_indices(
            entry_table: pa.Table, cell_table: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            entry_cell_ids = entry_table["ball_id"].to_numpy()
            vectors = as_matrix(entry_table["embedding"])
            for scan_mask, cell_id in zip(
                _cell_scan_mask(probe_table, probe_block.matrix, cell_table, reach).T,
                cell_table["ball_id"].to_numpy(),
            ):
                probe_indices = np.flatnonzero(scan_mask)
                entry_indices = np.flatnonzero(entry_cell_ids == cell_id)
                if len(entry_indices) and len(
                    probe_indices := prefilter.near_rows(
                        probe_indices, vectors[entry_indices], probe_block.within
                    )
                ):
                    yield probe_indices, entry_indices

        block_results = (
            probe_block.search(
                entry_table, list(iter_candidate_indices(entry_table, cell_table))
            )
            for entry_table, cell_table in blocks
        )
        return accumulate_top_k(block_results, probe_table, probe_block.within)

    def count_scanned(
        probe_table: pa.Table, blocks: Iterator[list[pa.Table]]
    ) -> Iterator[pa.Table]:
        matrix = as_matrix(probe_table["embedding"])
        for (cell_table,) in blocks:
            for chunk in row_chunks(len(probe_table), len(cell_table)):
                scan_mask = _cell_scan_mask(
                    probe_table[chunk], matrix[chunk], cell_table, reach
                )
                counts = {
                    "n_blocks": scan_mask.sum(axis=1),
                    "n_measured": scan_mask @ cell_table["size"].to_numpy(),
                }
                yield pa.table({"probe_id": probe_table["probe_id"][chunk], **counts})

    probe_packs = build_left_packs(probes)
    candidates = cross_join_packs(
        probe_packs,
        _pack_entries_with_cells(entries, cells, n_vectors),
        search_blocks,
        build_probe_schema(probes, CANDIDATE),
    )
    scan_cost = cross_join_packs(
        probe_packs,
        packed(cells),
        count_scanned,
        build_probe_schema(probes, "n_blocks long, n_measured long"),
    )
    return SearchResult(rank_hits(candidates, max_k), scan_cost)


def _pack_entries_with_cells(
    entries: DataFrame, cells: DataFrame, n_vectors: int
) -> DataFrame:
    """Build packs of entries, each paired with a pack of their cells. An entry's ``group`` must be its cell id."""
    # Leave 25% headroom per block so that few buckets have to be split.
    bucket = pmod(
        xxhash64("ball_id"), lit(4 * n_vectors // (3 * BLOCK_ROWS.of(cells)) + 1)
    )
    entries = entries.withColumnRenamed("group", "ball_id")
    entry_columns = entries.columns
    cell_columns = cells.columns

    def pack_block(entry_table: pa.Table, cell_table: pa.Table) -> pa.Table:
        packs = [
            pack(entry_table.select(entry_columns).sort_by("doc_id")),
            pack(cell_table.select(cell_columns)),
        ]
        return pa.table(packs, ["entries", "cells"])[
            : min(len(entry_table), len(cell_table))
        ]

    blocks = cogroup_blocks(
        entries.withColumn("group", bucket),
        "doc_id",
        cells.withColumn("group", bucket),
        "ball_id",
    )
    return materialize_packs(
        blocks.applyInArrow(pack_block, "entries binary, cells binary")
    )


def _cell_scan_mask(
    probes: pa.Table, matrix: np.ndarray, cells: pa.Table, reach: float
) -> np.ndarray:
    """Return a probe-by-cell mask of cells that are in reach, in one of the probe's regions, and not yet scanned."""
    in_reach = np.concatenate(
        list(candidate_ball_masks(matrix, probes["within"], cells, reach))
    )
    return (
        in_reach
        & _membership_mask(probes["groups"], cells["region_id"])
        & ~_membership_mask(probes["first_cells"], cells["ball_id"])
    )


def _membership_mask(lists: pa.ChunkedArray, values: pa.ChunkedArray) -> np.ndarray:
    """Return a list-by-value mask that is true where the list contains the value."""
    distinct_values = values.unique()
    value_indices = pc.index_in(pc.list_flatten(lists), distinct_values).fill_null(
        len(distinct_values)
    )
    is_member = np.zeros((len(lists), len(distinct_values) + 1), dtype=bool)
    is_member[pc.list_parent_indices(lists).to_numpy(), value_indices.to_numpy()] = True
    return is_member[:, pc.index_in(values, distinct_values).to_numpy()]


def _find_remaining_cells(
    probes: DataFrame, cells: DataFrame, reach: float
) -> DataFrame:
    """Return a row per probe and region with unscanned cells in reach, listing those cells in ``groups``."""
    probe_columns = probes.drop("groups").columns

    def select_candidate_cells(probe_table: pa.Table, cell_table: pa.Table) -> pa.Table:
        cell_ids = cell_table["ball_id"].to_numpy()
        candidate_ids = [
            cell_ids[indices]
            for indices in find_candidate_balls(
                probe_table["embedding"], probe_table["within"], cell_table, reach
            )
        ]
        probes_with_cells = probe_table.select(probe_columns).append_column(
            "groups", pa.array(candidate_ids, pa.list_(pa.int64()))
        )
        return probes_with_cells.take(np.flatnonzero(list(map(len, candidate_ids))))

    probes_by_region = probes.select(*probe_columns, explode("groups").alias("group"))
    cells_by_region = filter_by_values(
        cells.selectExpr("ball_id", "embedding", "radius", "region_id AS group"),
        probes_by_region.select("group"),
    )
    schema = probes.select(*probe_columns, "groups").schema
    routed_probes = cogroup_blocks(
        probes_by_region, "probe_id", cells_by_region, "ball_id"
    ).applyInArrow(select_candidate_cells, schema)
    return routed_probes.withColumn(
        "groups", array_except("groups", "first_cells")
    ).filter(size("groups") > 0)
