"""Partition any number of vectors into balls: compact clusters of similar size, each with a centre and a radius.

Vectors are grouped into pools, which are partitioned independently. A pool that fits in one task is bisected in memory.
A larger pool is first split into up to a few hundred pools by hyperplanes fitted on a sample and applied block by
block. A billion vectors take three such rounds, and no vectors or centres are collected to the driver. As long as the
planes are small enough to broadcast, the vectors are shuffled only once, to the task that bisects them.

Sampling and ordering use the vectors' digests, so the result is deterministic regardless of storage layout.
"""

from hashlib import blake2b
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import (
    MAX_CARRIED_COPIES,
    MAX_PROBE_BYTES,
    build_group_lookup,
    estimate_size_bytes,
)
from gaugebook.cluster.skew import salted_join, split_hot_groups
from gaugebook.functions.names import quoted
from gaugebook.search.bisection import fit_planes, partition_into_leaves
from gaugebook.search.blocks import cogroup_blocks
from gaugebook.search.matrices import as_matrix, as_vectors

# Approximate minimum number of sampled vectors per child pool when splitting an oversized pool.
_SAMPLES_PER_POOL = 32
_PASSTHROUGH_COLUMNS = ["digest", "embedding", "others"]
_BALL_PARTITION_SCHEMA = "offset double, ball_id long, origin long, centre array<float>, radius double, size long"


class BallPartitioning(NamedTuple):
    """The result of ``divide``.

    Attributes:
        members: Each point with all its columns, its ``ball_id`` and its distance from the centre as ``offset``.
        balls: One row per ball, with its ``ball_id``, source pool (``origin``), centre (``embedding``), enclosing
            ``radius`` and member count (``size``).
    """

    members: DataFrame
    balls: DataFrame


def divide(
    points: DataFrame,
    pool_key: Column,
    target_size: int,
    max_fit_rows: int,
    max_pool_size: int,
) -> BallPartitioning:
    """Partition each pool of points into balls of about ``target_size`` points.

    Points need a ``digest`` and an ``embedding``; other columns are passed through. Points with the same digest
    count once. Points that are themselves balls also have a ``radius``.

    Args:
        max_fit_rows: Maximum distinct points partitioned in one task. Half as many are sampled from a larger pool.
        max_pool_size: Upper bound on the points per pool, including duplicates. Counting is skipped if this is at
            most ``max_fit_rows``.
    """
    pooled = points.select(
        *(pool_key.cast("long").alias(name) for name in ("pool", "origin")),
        "digest",
        "embedding",
        struct(*map(quoted, points.drop("digest", "embedding").columns)).alias(
            "others"
        ),
        (col("radius") if "radius" in points.columns else lit(0.0)).alias("radius"),
        shiftrightunsigned(xxhash64("digest"), 11).cast("double").alias("draw"),
    )
    passthrough_schema = pooled.select(_PASSTHROUGH_COLUMNS).schema.toNullable()
    duplicates = None
    if max_pool_size > max_fit_rows:
        pooled, duplicates = split_hot_groups(pooled, ["digest"], MAX_CARRIED_COPIES)
        if duplicates is not None:
            # A heavily duplicated vector would skew its task, so use one placeholder row without the other columns.
            duplicates = materialize(duplicates)
            pooled = pooled.unionByName(
                duplicates.drop("others").dropDuplicates(["digest"]),
                allowMissingColumns=True,
            )
        pooled = _split_oversized_pools(pooled, max_fit_rows)
    arrow_schema = to_arrow_schema(passthrough_schema)
    output_schema = f"{passthrough_schema.toDDL()}, {_BALL_PARTITION_SCHEMA}"
    partitioned = materialize(
        pooled.groupBy("pool").applyInArrow(
            lambda table: _build_balls(table, target_size, arrow_schema), output_schema
        )
    )

    members = partitioned.where(col("others").isNotNull()).select(
        *_PASSTHROUGH_COLUMNS, "ball_id", "offset"
    )
    if duplicates is not None:
        ball_assignments = (
            partitioned.where(col("others").isNull())
            .select("digest", "ball_id", "offset")
            .dropna()
        )
        members = members.unionByName(
            materialize(
                salted_join(
                    duplicates.select(_PASSTHROUGH_COLUMNS),
                    ball_assignments,
                    ["digest"],
                )
            )
        )
    members = members.select("digest", "embedding", "others.*", "ball_id", "offset")
    balls = partitioned.dropna(subset="size").selectExpr(
        "ball_id", "origin", "centre AS embedding", "radius", "size"
    )
    return BallPartitioning(
        members.select(*map(quoted, points.columns), "ball_id", "offset"), balls
    )


def _split_oversized_pools(points: DataFrame, max_fit_rows: int) -> DataFrame:
    def fit_pool_planes(sample: pa.Table) -> pa.Table:
        sample, _ = _deduplicate_points(sample)
        leaf_size = max(
            _SAMPLES_PER_POOL,
            len(sample) * max_fit_rows // (2 * sample["count"][0].as_py()),
        )
        planes = fit_planes(*_extract_vectors_and_draws(sample), leaf_size)
        return pa.table(
            {"group": sample["pool"][:1], "planes": as_vectors(planes.reshape(1, -1))}
        )

    small_pool_points = points.limit(0)
    for iteration in count():
        pool_sizes = points.groupBy("pool").agg(count_distinct("digest").alias("count"))
        oversized_pools = build_group_lookup(
            pool_sizes.where(col("count") > max_fit_rows)
        )
        if oversized_pools is None:
            return small_pool_points.unionByName(points)
        is_sampled = (
            pmod(xxhash64(lit(iteration), "digest"), "count") < max_fit_rows // 2
        )
        sample = points.drop("others").join(oversized_pools, "pool").where(is_sampled)
        planes = materialize(
            sample.groupBy("pool").applyInArrow(
                fit_pool_planes, "group long, planes array<double>"
            )
        )
        if estimate_size_bytes(planes) <= MAX_PROBE_BYTES.of(planes):
            points = _assign_leaves_broadcast(points, planes)
        else:
            small_pool_points = small_pool_points.unionByName(
                points.join(oversized_pools, "pool", "left_anti")
            )
            points = materialize(
                _assign_leaves_blockwise(
                    points.join(oversized_pools, "pool", "left_semi"), planes
                )
            )
        points = points.withColumn("pool", xxhash64("pool", "leaf")).drop("leaf")


def _assign_leaves_broadcast(points: DataFrame, planes: DataFrame) -> DataFrame:
    """Broadcast the planes and add each point's ``leaf`` ID within its pool, or 0 if the pool has no planes."""
    broadcast_planes = points.sparkSession.sparkContext.broadcast(planes.toArrow())

    @arrow_udf("long")
    def assign_leaf_ids(
        pool_ids: pa.Array, vectors: pa.Array, tie_breakers: pa.Array
    ) -> pa.Array:
        block = pa.table({"embedding": vectors, "draw": tie_breakers})
        leaf_ids = np.zeros(len(pool_ids), np.int64)
        for i, pool_id in enumerate(broadcast_planes.value["group"].to_numpy()):
            indices = np.flatnonzero(pool_ids.to_numpy() == pool_id)
            leaf_ids[indices] = _compute_leaf_ids(
                block.take(indices), broadcast_planes.value.slice(i, 1)
            )
        return pa.array(leaf_ids)

    return points.withColumn("leaf", assign_leaf_ids("pool", "embedding", "draw"))


def _assign_leaves_blockwise(points: DataFrame, planes: DataFrame) -> DataFrame:
    """Add ``leaf`` like ``_assign_leaves_broadcast``, using a cogroup for planes too large to broadcast."""
    columns = points.columns
    output_schema = points.schema.toNullable().add("leaf", "long")
    arrow_schema = to_arrow_schema(output_schema)

    def assign_leaf_ids(block: pa.Table, pool_planes: pa.Table) -> pa.Table:
        return (
            block.select(columns)
            .append_column("leaf", pa.array(_compute_leaf_ids(block, pool_planes)))
            .cast(arrow_schema)
        )

    blocks = cogroup_blocks(
        points.withColumn("group", col("pool")), "digest", planes, "group"
    )
    return blocks.applyInArrow(assign_leaf_ids, output_schema)


def _compute_leaf_ids(block: pa.Table, pool_planes: pa.Table) -> np.ndarray:
    leaf_ids = np.zeros(len(block), np.int64)
    if len(block) and len(pool_planes):
        vectors, tie_breakers = _extract_vectors_and_draws(block)
        planes = as_matrix(pool_planes["planes"]).reshape(-1, vectors.shape[1] + 2)
        for leaf_id, indices in partition_into_leaves(
            planes, vectors, tie_breakers
        ).items():
            leaf_ids[indices] = leaf_id
    return leaf_ids


def _deduplicate_points(points: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the points deduplicated and sorted by digest, and each input point's index in that result."""
    _, first_indices, inverse_indices = np.unique(
        points["digest"].to_numpy(), return_index=True, return_inverse=True
    )
    return points.take(first_indices), inverse_indices


def _extract_vectors_and_draws(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = as_matrix(points["embedding"])
    if not np.isfinite(vectors).all():
        raise ValueError("vectors must hold finite numbers only")
    return vectors, points["draw"].to_numpy()


def _build_balls(
    points: pa.Table, target_size: int, passthrough_schema: pa.Schema
) -> pa.Table:
    """Return one row per member and one per ball. A ball's ID is a hash of its origin and its initial members."""
    (unique_points, inverse_indices), origin = (
        _deduplicate_points(points),
        points["origin"][0].as_py(),
    )
    vectors, tie_breakers = _extract_vectors_and_draws(unique_points)
    leaves = list(
        partition_into_leaves(
            fit_planes(vectors, tie_breakers, target_size), vectors, tie_breakers
        ).values()
    )
    ball_hashes = (
        blake2b(b"%d:" % origin + tie_breakers[leaf].tobytes(), digest_size=8).digest()
        for leaf in leaves
    )
    ball_ids = np.frombuffer(b"".join(ball_hashes), np.int64)
    sizes = np.array(list(map(len, leaves)))
    member_indices = np.concatenate(leaves)
    centres = np.array([vectors[leaf].mean(axis=0) for leaf in leaves], np.float32)
    offsets = np.concatenate(
        [
            np.linalg.norm(vectors[leaf] - centre, axis=1)
            for leaf, centre in zip(leaves, centres)
        ]
    )
    radii = np.maximum.reduceat(
        offsets + unique_points["radius"].to_numpy()[member_indices],
        np.cumsum(sizes) - sizes,
    )
    positions = np.argsort(member_indices)[inverse_indices]
    members = (
        points.select(_PASSTHROUGH_COLUMNS)
        .cast(passthrough_schema)
        .append_column("offset", pa.array(offsets[positions]))
    )
    members = members.append_column(
        "ball_id", pa.array(np.repeat(ball_ids, sizes)[positions])
    ).take(np.argsort(positions))
    balls = {
        "ball_id": ball_ids,
        "origin": [origin] * len(ball_ids),
        "centre": as_vectors(centres),
        "radius": radii,
    }
    return pa.concat_tables(
        [members, pa.table({**balls, "size": sizes})], promote_options="default"
    )
