"""Exact nearest-neighbour joins by squared Euclidean distance.

*Probes* are the query vectors: ``probe_id``, ``embedding``, ``k`` and ``groups``, the list of
target groups to search, or null for all. An optional ``within`` column sets the maximum distance of
a hit. *Targets* are the vectors being searched: ``doc_id``, ``embedding`` and ``group``. The result
has ``probe_id``, ``hit_rank``, ``doc_id`` and ``distance``, with ties broken by the smaller ``doc_id``.

Tasks compare blocks of vectors and emit only each probe's top k, so the cross product is never materialized as rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import filterfalse
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    octet_length,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from gaugebook.cluster.sizing import (
    BLOCK_ROWS,
    MAX_PROBE_BYTES,
    MEGABYTE,
    computed_once,
    estimate_size_bytes,
    is_simple_scan,
)
from gaugebook.schemas import create_empty_df
from gaugebook.search.blocks import cogroup_blocks, find_skewed_groups
from gaugebook.search.conditions import Condition, build_pushdown_filter
from gaugebook.search.matrices import (
    as_matrix,
    find_k_nearest,
    paired_squared_distances,
    positions_within_groups,
    row_chunks,
)
from gaugebook.search.packs import (
    build_left_packs,
    cross_join_packs,
    packed,
    materialize_packs,
)

# Maximum number of filter value combinations to collect for predicate pushdown in a shuffled search.
_MAX_COLLECTED_FILTERS = 10_000
# Stored targets up to this size are repacked for each probe block instead of being materialized as packs.
_MAX_REPACKED_BYTES = 8 * MEGABYTE
# A task flushes its buffered candidates once they exceed this count, which can happen with a very large k.
_MAX_HELD_CANDIDATES = 250_000
# For probes up to this multiple of ``MAX_PROBE_BYTES``, targets are rescanned for each block instead of shuffled.
_MAX_UNSHUFFLED_FACTOR = 16
# Comparisons of up to this many pairs are batched together, as each is too small to benefit from a matrix product.
_MAX_LISTED_PAIRS = 128

# Columns that ``rank_hits`` requires in addition to ``probe_id``.
CANDIDATE = "k int, doc_id string, distance double"

# One comparison: probe row indices and the target row indices to compare them with.
_ProbeTargetIndices = tuple[np.ndarray, np.ndarray]


def nearest(
    probes: DataFrame,
    targets: DataFrame,
    conditions: Sequence[Condition] = (),
    in_order: bool = False,
) -> DataFrame:
    """Find each probe's k nearest targets among those in its groups that satisfy the conditions.

    Probes whose measured size fits ``MAX_PROBE_BYTES`` are broadcast, and the targets are scanned once without a
    shuffle. Up to a multiple of that size, packed probes are cross joined with packed targets, again without shuffling
    the targets. Beyond that, only probes that search all groups or a skewed group use the cross join; for the rest,
    both sides are shuffled by group. In every case, targets that no probe can match are filtered out at the scan.

    Args:
        in_order: Whether the first condition requires the target's date to precede the probe's, with neither null.
            If so, both sides are shuffled, and block pairs that cannot satisfy this ordering are skipped.
    """
    predicates = [condition.test for condition in conditions]
    probes, targets = prepare_search_inputs(probes, targets, conditions)
    other_columns = struct(*(name for name in probes.columns if name != "embedding"))
    n_bytes, max_k, any_group, has_grouped_probes = probes.agg(
        F.sum(size("embedding") * 4 + octet_length(to_json(other_columns))),
        F.max("k"),
        bool_or(col("groups").isNull()),
        bool_or(col("groups").isNotNull()),
    ).first()

    schema = build_probe_schema(probes, CANDIDATE)
    if n_bytes is None:
        return rank_hits(create_empty_df(probes.sparkSession, schema))
    if not in_order and n_bytes <= MAX_PROBE_BYTES.of(probes):
        return rank_hits(
            _search_with_broadcast(probes, targets, predicates, schema), max_k
        )

    exploded_probes = probes.withColumn("group", explode_outer("groups")).drop("groups")
    filter_values = (
        exploded_probes.select("group", *_value_column_names(predicates))
        .distinct()
        .take(_MAX_COLLECTED_FILTERS + 1)
    )
    if len(filter_values) <= _MAX_COLLECTED_FILTERS:
        targets = _prefilter_targets(targets, predicates, filter_values)
    if in_order:
        return rank_hits(
            _search_in_blocks(
                exploded_probes, targets, predicates, schema, any_group, in_order
            ),
            max_k,
        )
    if (
        not has_grouped_probes
        or n_bytes <= _MAX_UNSHUFFLED_FACTOR * MAX_PROBE_BYTES.of(probes)
    ):
        return rank_hits(_search_in_packs(probes, targets, predicates, schema), max_k)
    return rank_hits(
        _search_large_probe_set(
            exploded_probes, computed_once(targets), predicates, schema, any_group
        ),
        max_k,
    )


def rank_hits(candidates: DataFrame, max_k: int | None = None) -> DataFrame:
    """Rank each probe's candidates by distance and keep the top ``k``.

    Passing ``max_k`` lets Spark prune each task's candidates before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy("probe_id").orderBy("distance", "doc_id")
    )
    ranked = candidates.withColumn("hit_rank", rank)
    if max_k is not None:
        ranked = ranked.filter(col("hit_rank") <= max_k)
    return ranked.filter(col("hit_rank") <= col("k")).select(
        "probe_id", "hit_rank", "doc_id", "distance"
    )


def prepare_search_inputs(
    probes: DataFrame,
    targets: DataFrame,
    conditions: Sequence[Condition],
    extra_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Project both sides to the columns ``ProbeBlock`` expects, plus the probes' ``extra_columns``.

    Probes without a positive ``k`` or with an empty ``groups`` list are dropped.
    """
    within = col("within") if "within" in probes.columns else lit(None)
    probes = probes.select(
        "probe_id",
        "embedding",
        col("k").cast("int"),
        coalesce(within, lit(math.inf)).alias("within"),
        array_distinct(array_compact("groups")).alias("groups"),
        *(
            condition.probe.alias(f"value_{index}")
            for index, condition in enumerate(conditions)
        ),
        *extra_columns,
    ).filter((col("k") > 0) & (col("groups").isNull() | (size("groups") > 0)))
    targets = targets.select(
        "doc_id",
        "embedding",
        "group",
        *(
            condition.target.alias(f"value_{index}")
            for index, condition in enumerate(conditions)
        ),
    )
    return probes, targets


def build_probe_schema(probes: DataFrame, columns: str) -> str:
    """Build a DDL schema of ``probe_id``, with its type taken from ``probes``, followed by ``columns``."""
    return f"probe_id {probes.schema['probe_id'].dataType.simpleString()}, {columns}"


def accumulate_top_k(
    hit_batches: Iterable[pa.Table], probes: pa.Table, within: np.ndarray
) -> Iterator[pa.Table]:
    """Merge batches of probe ``row``, ``doc_id`` and ``distance`` into each probe's top ``k`` candidates.

    Before the next batch is read, ``within`` is tightened in place to each probe's current k-th distance.
    """
    k, buffer = probes["k"].to_numpy(), []
    for batch in filter(len, hit_batches):
        merged = pa.concat_tables([*buffer, batch]).combine_chunks()
        merged = merged.sort_by(
            [(name, "ascending") for name in ("row", "distance", "doc_id")]
        )
        rows = merged["row"].to_numpy()
        n_remaining = k[rows] - 1 - positions_within_groups(rows)
        np.fmin.at(
            within,
            rows[n_remaining == 0],
            merged["distance"].to_numpy()[n_remaining == 0],
        )
        buffer = [merged.filter(n_remaining >= 0)]
        if len(buffer[0]) > _MAX_HELD_CANDIDATES:
            yield _as_candidates(buffer.pop(), probes)
    if buffer:
        yield _as_candidates(buffer[0], probes)


def _as_candidates(hits: pa.Table, probes: pa.Table) -> pa.Table:
    probe_columns = {
        name: probes[name].take(hits["row"].to_numpy()) for name in ("probe_id", "k")
    }
    return pa.table(
        {**probe_columns, "doc_id": hits["doc_id"], "distance": hits["distance"]}
    )


def _value_column_names(predicates: Sequence[Callable]) -> list[str]:
    return [f"value_{index}" for index in range(len(predicates))]


def _prefilter_targets(
    targets: DataFrame, predicates: list[Callable], filter_values: Collection[tuple]
) -> DataFrame:
    """Keep the targets that may match at least one ``(group, *condition_values)`` tuple in ``filter_values``."""
    return targets.filter(
        build_pushdown_filter(
            ["group", *_value_column_names(predicates)],
            [eq, *predicates],
            filter_values,
        )
    )


def _search_with_broadcast(
    probes: DataFrame, targets: DataFrame, predicates: list[Callable], schema: str
) -> DataFrame:
    probe_table = probes.toArrow()
    groups_per_probe = [
        groups or [None] for groups in probe_table["groups"].to_pylist()
    ]
    filters = zip(
        groups_per_probe,
        *(probe_table[name].to_pylist() for name in _value_column_names(predicates)),
    )
    targets = _prefilter_targets(
        targets,
        predicates,
        {(group, *values) for groups, *values in filters for group in groups},
    )
    probe_rows_by_group = _rows_by_group(groups_per_probe)
    broadcast_probes = probes.sparkSession.sparkContext.broadcast(
        (probe_table.drop_columns("groups"), probe_rows_by_group)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in _search_matching_groups(
            *broadcast_probes.value, predicates, batches
        ):
            yield from candidates.to_batches()

    return targets.mapInArrow(search, schema)


def _search_large_probe_set(
    probes: DataFrame,
    targets: DataFrame,
    predicates: list[Callable],
    schema: str,
    any_group: bool,
) -> DataFrame:
    """Shuffle only the groups where one side fits in a block, keeping the shuffle size linear in the input size."""
    cross_join_probes = probes.filter(col("group").isNull())
    grouped_probes = probes.dropna(subset="group")
    cross_join_targets = targets
    if (skewed_groups := find_skewed_groups(grouped_probes, targets)) is not None:
        is_skewed = xxhash64("group") == col("group_hash")
        cross_join_probes = cross_join_probes.union(
            grouped_probes.join(skewed_groups, is_skewed, "left_semi")
        )
        grouped_probes = grouped_probes.join(skewed_groups, is_skewed, "left_anti")
        cross_join_targets = (
            targets
            if any_group
            else targets.join(skewed_groups, is_skewed, "left_semi")
        )
    cross_join_probes = cross_join_probes.withColumn("groups", array("group")).drop(
        "group"
    )
    candidates = _search_in_blocks(
        grouped_probes, targets, predicates, schema, any_group=False, in_order=False
    )
    return (
        candidates.union(
            _search_in_packs(cross_join_probes, cross_join_targets, predicates, schema)
        )
        if any_group or skewed_groups is not None
        else candidates
    )


def _search_in_packs(
    probes: DataFrame, targets: DataFrame, predicates: list[Callable], schema: str
) -> DataFrame:
    def search(
        probe_table: pa.Table, blocks: Iterator[list[pa.Table]]
    ) -> Iterator[pa.Table]:
        probe_rows_by_group = _rows_by_group(
            groups or [None] for groups in probe_table["groups"].to_pylist()
        )
        return _search_matching_groups(
            probe_table, probe_rows_by_group, predicates, (block for (block,) in blocks)
        )

    # Unless materialized, the packs are recomputed for each probe block by a second Python worker in the same task.
    is_cheap_to_repack = (
        is_simple_scan(targets) and estimate_size_bytes(targets) <= _MAX_REPACKED_BYTES
    )
    packs = (
        packed(targets)
        if is_cheap_to_repack or probes.count() < BLOCK_ROWS.of(probes)
        else materialize_packs(packed(targets))
    )
    return cross_join_packs(build_left_packs(probes), packs, search, schema)


def _search_in_blocks(
    probes: DataFrame,
    targets: DataFrame,
    predicates: list[Callable],
    schema: str,
    any_group: bool,
    in_order: bool,
) -> DataFrame:
    """Search cogrouped blocks. Probes that search all groups use the null group, to which every target is replicated."""
    wildcard_group = array(lit(None)) if any_group else array()
    targets = targets.withColumn(
        "group", explode(concat(array_compact(array("group")), wildcard_group))
    )

    def search(probe_table: pa.Table, target_table: pa.Table) -> pa.Table:
        all_indices = np.arange(len(probe_table)), np.arange(len(target_table))
        comparisons = [all_indices] if len(probe_table) and len(target_table) else []
        hits = ProbeBlock(probe_table, predicates).search(
            target_table.sort_by("doc_id"), comparisons
        )
        return _as_candidates(hits, probe_table)

    order_column = _value_column_names(predicates)[0] if in_order else None
    return cogroup_blocks(
        probes, "probe_id", targets, "doc_id", order_column
    ).applyInArrow(search, schema)


def _search_matching_groups(
    probes: pa.Table,
    probe_rows_by_group: dict[object, np.ndarray],
    predicates: list[Callable],
    targets: Iterable[pa.Table],
) -> Iterator[pa.Table]:
    """Find candidates in the target blocks. In ``probe_rows_by_group``, the key None stands for all groups."""
    block = ProbeBlock(probes, predicates)

    def search(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("doc_id")
        target_rows_by_group = _rows_by_group(
            {None, group} for group in batch["group"].to_pylist()
        )
        return block.search(
            batch,
            [
                (probe_rows_by_group[group], rows)
                for group, rows in target_rows_by_group.items()
                if group in probe_rows_by_group
            ],
        )

    return accumulate_top_k(map(search, targets), probes, block.within)


def _rows_by_group(
    groups_per_row: Iterable[Iterable[object]],
) -> dict[object, np.ndarray]:
    row_indices = defaultdict(list)
    for row, groups in enumerate(groups_per_row):
        for group in groups:
            row_indices[group].append(row)
    return {group: np.array(rows) for group, rows in row_indices.items()}


def _is_small(meeting: _ProbeTargetIndices) -> bool:
    return 0 < math.prod(map(len, meeting)) <= _MAX_LISTED_PAIRS


class ProbeBlock:
    """Search state for one task's probes. Once a probe has k hits, later targets beyond its k-th distance are pruned."""

    def __init__(self, probes: pa.Table, predicates: list[Callable]):
        self.probes = probes
        self.tests = predicates
        self.matrix = as_matrix(probes["embedding"])
        self.k = probes["k"].to_numpy()
        self.within = probes["within"].to_numpy().copy()
        equality_values = [
            probes[name].to_pylist()
            for name, predicate in zip(_value_column_names(predicates), predicates)
            if predicate is eq
        ]
        self.filter_of_row = np.zeros(len(probes), dtype=int)
        for filter_id, rows in enumerate(
            _rows_by_group([values] for values in zip(*equality_values)).values()
        ):
            self.filter_of_row[rows] = filter_id

    def search(
        self, targets: pa.Table | pa.RecordBatch, comparisons: list[_ProbeTargetIndices]
    ) -> pa.Table:
        """Return the probe ``row``, ``doc_id`` and ``distance`` of candidate hits. Targets must be sorted by ``doc_id``."""
        target_matrix = as_matrix(targets["embedding"])
        operands = [self._operands(targets, index) for index in range(len(self.tests))]
        hits = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
        if small_comparisons := [
            comparison for comparison in comparisons if _is_small(comparison)
        ]:
            hits.append(self._measure_pairs(small_comparisons, target_matrix, operands))
        for probe_rows, columns in self._by_filter(
            filterfalse(_is_small, comparisons), operands
        ):
            vectors = target_matrix[columns]
            for chunk in row_chunks(len(probe_rows), len(columns)):
                rows = probe_rows[chunk]
                allowed_mask = np.ones((len(rows), len(columns)), dtype=bool)
                for predicate, (target_values, probe_values, is_active) in zip(
                    self.tests, operands
                ):
                    if predicate is not eq:
                        active = np.flatnonzero(is_active[rows])
                        allowed_mask[active] &= predicate(
                            target_values[columns], probe_values[rows[active], None]
                        )
                k = self.k[rows]
                hit_rows, hit_columns, distances = find_k_nearest(
                    self.matrix[rows], vectors, k, allowed_mask, self.within[rows]
                )
                is_kth_hit = positions_within_groups(hit_rows) == k[hit_rows] - 1
                np.minimum.at(
                    self.within, rows[hit_rows[is_kth_hit]], distances[is_kth_hit]
                )
                hits.append((rows[hit_rows], columns[hit_columns], distances))
        rows, columns, distances = map(np.concatenate, zip(*hits))
        in_range = distances <= self.within[rows]
        doc_ids = targets["doc_id"].take(columns[in_range])
        return pa.table(
            {"row": rows[in_range], "doc_id": doc_ids, "distance": distances[in_range]}
        )

    def _measure_pairs(
        self,
        comparisons: list[_ProbeTargetIndices],
        target_matrix: np.ndarray,
        operands: list[list[np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top k like ``find_k_nearest``, but by enumerating every probe-target pair in ``comparisons``."""
        rows = np.concatenate(
            [
                probe_rows.repeat(len(target_rows))
                for probe_rows, target_rows in comparisons
            ]
        )
        columns = np.concatenate(
            [
                target_rows
                for probe_rows, target_rows in comparisons
                for _ in range(len(probe_rows))
            ]
        )
        for predicate, (target_values, probe_values, is_active) in zip(
            self.tests, operands
        ):
            is_match = ~is_active[rows] | predicate(
                target_values[columns], probe_values[rows]
            )
            rows, columns = rows[is_match], columns[is_match]
        distances = paired_squared_distances(self.matrix, target_matrix, rows, columns)
        order = np.lexsort((columns, distances, rows))
        top_k = order[
            (positions_within_groups(rows[order]) < self.k[rows[order]])
            & np.isfinite(distances[order])
        ]
        return rows[top_k], columns[top_k], distances[top_k]

    def _by_filter(
        self,
        comparisons: Iterable[_ProbeTargetIndices],
        operands: list[list[np.ndarray]],
    ) -> Iterator[_ProbeTargetIndices]:
        """Split comparisons by the probes' equality filter values, so distances are computed only for matching targets."""
        for probe_rows, columns in comparisons:
            sorted_rows = probe_rows[
                np.argsort(self.filter_of_row[probe_rows], kind="stable")
            ]
            for rows in np.split(
                sorted_rows,
                np.flatnonzero(np.diff(self.filter_of_row[sorted_rows])) + 1,
            ):
                matching_columns = columns
                for predicate, (target_values, probe_values, is_active) in zip(
                    self.tests, operands
                ):
                    if predicate is eq and is_active[rows[0]]:
                        matching_columns = matching_columns[
                            target_values[matching_columns] == probe_values[rows[0]]
                        ]
                if len(matching_columns):
                    yield rows, matching_columns

    def _operands(
        self, targets: pa.Table | pa.RecordBatch, index: int
    ) -> list[np.ndarray]:
        """Return a condition's target and probe values as numbers (NaN for null) and a mask of the probes it applies to."""
        target_values, probe_values = (
            targets[f"value_{index}"],
            self.probes[f"value_{index}"],
        )
        is_active = probe_values.is_valid()
        if self.tests[index] is eq:
            target_values, probe_values = pc.index_in(
                target_values, probe_values
            ), pc.index_in(probe_values, probe_values)
        elif pa.types.is_date(probe_values.type):
            target_values, probe_values = target_values.cast(
                pa.int32()
            ), probe_values.cast(pa.int32())
        return [
            values.to_numpy(zero_copy_only=False)
            for values in (target_values, probe_values, is_active)
        ]
