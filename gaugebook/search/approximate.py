"""Approximate nearest-neighbour join that scans only the candidate index cells for each probe.

A fixed number of cells per probe is too many for a query inside a cluster and too few for one
between clusters. The search therefore scans a few cells first and takes the distance to the k-th
hit as a radius. It then expands to the cells whose boundary is within ``reach`` times that radius.
No closer vector can lie beyond the full radius, so a ``reach`` of 1 gives exact results.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    when,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import MAX_PROBE_BYTES, estimate_size_bytes
from gaugebook.search.cells import make_cell_finder
from gaugebook.search.conditions import Condition
from gaugebook.search.neighbours import nearest, rank_hits
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings


def approximate_nearest(
    probes: DataFrame,
    targets: DataFrame,
    conditions: Sequence[Condition],
    pivots: np.ndarray,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> DataFrame:
    """Run an approximate version of ``nearest`` on targets with a ``cell_id`` assigned from the given pivots.

    Distances are exact, and each probe gets as many hits as an exact search would return. A probe with
    fewer than k matching targets in its initial cells falls back to exact search. For a small probe set,
    the fallback is part of the second of the two index scans. Otherwise it runs as a separate search
    restricted by ``groups``, so the conditions must imply that restriction.
    """
    find_cells = make_cell_finder(probes.sparkSession, pivots, settings.first_cells)
    targets_by_cell = targets.withColumn("group", col("cell_id"))
    probes = materialize(
        probes.withColumn("first_cells", find_cells(col("embedding"), lit(0.0)))
    )
    initial_hits = materialize(
        nearest(
            probes.withColumn("groups", col("first_cells")), targets_by_cell, conditions
        )
    )

    distance_bounds = initial_hits.select(
        "probe_id", col("hit_rank").alias("k"), col("distance").alias("within")
    )
    candidate_cells = find_cells(
        col("embedding"), coalesce(sqrt("within") * settings.reach, lit(0.0))
    )
    probes = materialize(
        probes.join(distance_bounds, ["probe_id", "k"], "left").withColumn(
            "more", array_except(candidate_cells, "first_cells")
        )
    )
    has_k_hits = col("within").isNotNull()
    retained_hits = initial_hits.join(
        probes.filter(has_k_hits), "probe_id", "left_semi"
    )
    second_pass_probes = probes.withColumn("groups", when(has_k_hits, col("more")))
    if estimate_size_bytes(probes) <= MAX_PROBE_BYTES.of(probes):
        second_pass_hits = nearest(second_pass_probes, targets_by_cell, conditions)
    else:
        fallback_probes = probes.filter(~has_k_hits)
        second_pass_hits = nearest(
            second_pass_probes.filter(has_k_hits), targets_by_cell, conditions
        ).union(nearest(fallback_probes, targets, conditions))
    return rank_hits(
        retained_hits.unionByName(second_pass_hits).join(
            probes.select("probe_id", "k"), "probe_id"
        )
    )


def build_recall_report(
    exact_hits: DataFrame, approximate_hits: DataFrame, search_id: str
) -> DataFrame:
    """Compute recall per search. An approximate hit counts as correct if it is no farther than the last exact hit."""
    ground_truth = exact_hits.groupBy(search_id).agg(
        count("*").cast("int").alias("n_exact"),
        F.max("distance").alias("exact_last_distance"),
    )
    return (
        ground_truth.join(approximate_hits, search_id)
        .groupBy(*ground_truth.columns)
        .agg(
            F.max("distance").alias("approx_last_distance"),
            count_if(col("distance") <= col("exact_last_distance"))
            .cast("int")
            .alias("n_right"),
        )
        .withColumn("recall", col("n_right") / col("n_exact"))
    )
