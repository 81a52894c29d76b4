"""Detect recurring anomalies by comparing the stored anomalies within each service."""

import math
from operator import lt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    explode,
    first,
    lit,
    row_number,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import BLOCK_ROWS
from gaugebook.cluster.skew import salted_join, split_hot_groups
from gaugebook.functions.vectors import fingerprint
from gaugebook.search.blocks import cogroup_blocks
from gaugebook.search.cells import make_cell_finder, fit_cells, with_cell_ids
from gaugebook.search.components import connected_components, union_sets
from gaugebook.search.conditions import Condition
from gaugebook.search.matrices import as_matrix, find_pairs_within_distance, row_chunks
from gaugebook.search.neighbours import nearest
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS

_LINKS_SCHEMA = "node string, root string"


def similar_past_anomalies(cards: DataFrame, k: int = 6) -> DataFrame:
    """For each dated anomaly, find the k nearest anomalies of the same service from earlier days.

    Duplicate vectors within a service and day have the same hits, and only the first k of them can appear as hits.
    Each set of duplicates is therefore reduced to one probe and at most k targets before the search.
    """
    dedup_keys = ["fingerprint", "service", "doc_date"]
    anomalies = _select_anomalies(cards).dropna(subset=["service", "doc_date"])
    duplicate_rank = row_number().over(
        Window.partitionBy(*dedup_keys).orderBy("doc_id")
    )
    candidates = materialize(
        anomalies.withColumn("copy", duplicate_rank).filter(col("copy") <= k)
    )
    probes = candidates.filter(col("copy") == 1).withColumns(
        {"probe_id": col("doc_id"), "k": lit(k), "groups": array("service")}
    )
    doc_date = col("doc_date")
    targets = candidates.withColumn("group", col("service"))
    hits = materialize(
        nearest(probes, targets, [Condition(doc_date, lt, doc_date)], in_order=True)
    )
    hits_by_key = (
        salted_join(
            hits,
            candidates.select("doc_id", col("doc_date").alias("past_date")),
            ["doc_id"],
        )
        .withColumnRenamed("doc_id", "past_id")
        .join(probes.select("probe_id", *dedup_keys), "probe_id")
    )
    return salted_join(anomalies.drop("embedding"), hits_by_key, dedup_keys).select(
        "doc_id",
        "hit_rank",
        "past_id",
        "distance",
        datediff("doc_date", "past_date").alias("days_earlier"),
    )


def recurring_anomaly_groups(cards: DataFrame, max_distance: float = 0.15) -> DataFrame:
    """Group each service's anomalies into connected components, linking vectors within ``max_distance``.

    A group's ID is its smallest ``doc_id``. Identical vectors are first deduplicated into one node. Small services
    are then each processed in a single task, and skewed ones across the cluster. No edge is missed.
    """
    dedup_keys = ["fingerprint", "service"]
    anomalies = _select_anomalies(cards)
    nodes = materialize(
        anomalies.dropna(subset=["service"])
        .groupBy(*dedup_keys)
        .agg(F.min("doc_id").alias("node"), first("embedding").alias("embedding"))
    )
    regular_nodes, skewed_nodes = split_hot_groups(
        nodes.drop("fingerprint"), ["service"], BLOCK_ROWS
    )
    roots = regular_nodes.groupBy("service").applyInArrow(
        lambda block: _link_blocks(block, block, max_distance), _LINKS_SCHEMA
    )
    if skewed_nodes is not None:
        roots = roots.unionByName(
            connected_components(_links_by_cell(skewed_nodes, max_distance))
        )

    components = nodes.join(roots, "node", "left").select(
        *dedup_keys, coalesce("root", "node").alias("family")
    )
    members = materialize(
        salted_join(anomalies.drop("embedding"), components, dedup_keys, "left").select(
            "doc_id", "doc_date", coalesce("family", "doc_id").alias("group_id")
        )
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), count_distinct("doc_date").alias("n_days")
    )
    return salted_join(members, group_stats, ["group_id"]).select(
        "doc_id", "group_id", "group_size", "n_days"
    )


def _select_anomalies(cards: DataFrame) -> DataFrame:
    return cards.filter(col("doc_type") == "anomaly").select(
        "doc_id",
        "service",
        "doc_date",
        "embedding",
        fingerprint(col("embedding")).alias("fingerprint"),
    )


def _links_by_cell(nodes: DataFrame, max_distance: float) -> DataFrame:
    """Build edges connecting all pairs within ``max_distance`` in large services, comparing only neighbouring cells.

    If two nodes are in different cells, one lies within half their distance of the boundary between the cells.
    It is therefore enough to replicate each node to the cells whose boundary is that close. The number of
    cells affects only the number of comparisons, not the resulting components.
    """
    n_cells = min(
        16 + 4 * nodes.count() // BLOCK_ROWS.of(nodes),
        DEFAULT_SEARCH_SETTINGS.max_cells,
    )
    pivots = fit_cells(nodes, DEFAULT_SEARCH_SETTINGS.max_cells, n_cells).pivots
    nearby_cells = make_cell_finder(nodes.sparkSession, pivots)(
        col("embedding"), lit(math.sqrt(max_distance) / 2)
    )
    nodes_with_cells = materialize(
        with_cell_ids(nodes, pivots).withColumn("visited", nearby_cells)
    )
    columns = ["node", "embedding", concat_ws("|", "cell_id", "service").alias("group")]
    probes = nodes_with_cells.withColumn("cell_id", explode("visited")).select(*columns)
    targets = nodes_with_cells.select(*columns)
    return cogroup_blocks(probes, "node", targets, "node").applyInArrow(
        lambda left, right: _link_blocks(left, right, max_distance), _LINKS_SCHEMA
    )


def _link_blocks(left: pa.Table, right: pa.Table, max_distance: float) -> pa.Table:
    """Run union-find over the left-right pairs within ``max_distance``.

    Return one row per non-root node rather than per pair, linking it to the smallest node in its component.
    """
    nodes = (
        pa.chunked_array(left["node"].chunks + right["node"].chunks, left["node"].type)
        .unique()
        .sort()
    )
    roots = np.arange(len(nodes))
    if len(left) and len(right):
        left_nodes, right_nodes = (
            pc.index_in(block["node"], nodes).to_numpy() for block in (left, right)
        )
        left_matrix = as_matrix(left["embedding"])
        right_matrix = as_matrix(right["embedding"])
        for chunk in row_chunks(len(left), len(right)):
            is_disconnected = roots[left_nodes[chunk], None] != roots[right_nodes]
            rows, columns = find_pairs_within_distance(
                left_matrix[chunk], right_matrix, max_distance, is_disconnected
            )
            roots = union_sets(roots, left_nodes[chunk][rows], right_nodes[columns])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )
