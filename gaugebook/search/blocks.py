"""Cogroup two DataFrames of vectors, splitting large groups into blocks that fit in one task."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from gaugebook.cluster.sizing import BLOCK_ROWS, build_group_lookup

_STAGE = ["group_hash", "stage"]
_BLOCK_PAIR = ["group", "left_block", "right_block"]


def cogroup_blocks(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    order: str | None = None,
) -> PandasCogroupedOps:
    """Cogroup by ``group`` so that each left row is paired exactly once with each right row in its group.

    A group with more than ``BLOCK_ROWS`` rows on either side is split into blocks by ID hash, and each
    pair of blocks forms its own cogroup. Spark shuffles blocks, never individual row pairs.

    Args:
        order: A low-cardinality, non-null column on both sides, such as a date. Set it if a left row only needs
            right rows with a lower value. Blocks then follow that order, and unneeded block pairs are skipped.
    """
    left_blocks, right_blocks = (
        _by_block_pair(side)
        for side in _in_blocks(left, left_id, right, right_id, order)
    )
    return left_blocks.cogroup(right_blocks)


def find_skewed_groups(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return the ``group_hash`` of each group with multiple blocks on both sides, or None if there are none.

    For these groups, the shuffle volume of ``cogroup_blocks`` grows with the product of the two sides' sizes.
    """
    stage_columns = {"group_hash": xxhash64("group"), "stage": lit(0)}
    group_sizes = _compute_stage_offsets(
        left.withColumns(stage_columns), right.withColumns(stage_columns)
    )
    return build_group_lookup(
        group_sizes.where(
            least("left_rows", "right_rows") > BLOCK_ROWS.of(left)
        ).select("group_hash")
    )


def _in_blocks(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, order: str | None
) -> tuple[DataFrame, DataFrame]:
    block_rows = BLOCK_ROWS.of(left)
    stage_columns = {
        "group_hash": xxhash64("group"),
        "stage": col(order) if order else lit(0),
    }
    left = left.withColumns(stage_columns)
    right = right.withColumns(stage_columns)
    oversized_groups = build_group_lookup(
        _compute_stage_offsets(left, right).where(
            greatest("left_total", "right_total") > block_rows
        )
    )

    def assign_blocks(
        rows: DataFrame,
        row_id: str,
        side: str,
        other_side: str,
        required_range: tuple[Column, Column],
    ) -> DataFrame:
        if oversized_groups is None:
            return rows.withColumns({"left_block": lit(0), "right_block": lit(0)})

        def get_block_id(position: Column) -> Column:
            return coalesce(floor(position / block_rows), lit(0))

        start, end = required_range
        return (
            rows.join(oversized_groups, _STAGE, "left")
            .where(coalesce(start < end, lit(True)))
            .withColumn(
                f"{side}_block",
                get_block_id(
                    col(f"{side}_start") + pmod(xxhash64(row_id), f"{side}_rows")
                ),
            )
            .withColumn(
                f"{other_side}_block",
                explode(sequence(get_block_id(start), get_block_id(end - 1))),
            )
        )

    required_right_range = lit(0), col("right_start" if order else "right_total")
    required_left_range = (
        col("left_start") + col("left_rows") if order else lit(0)
    ), col("left_total")
    left_blocks = assign_blocks(left, left_id, "left", "right", required_right_range)
    return left_blocks, assign_blocks(
        right, right_id, "right", "left", required_left_range
    )


def _compute_stage_offsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute, per side, each stage's row count (``rows``), offset in its group (``start``) and group size (``total``)."""
    combined = left.select(*_STAGE, lit(True).alias("is_left")).union(
        right.select(*_STAGE, lit(False))
    )
    counts = combined.groupBy(*_STAGE).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    group_window = Window.partitionBy("group_hash")
    for side in ("left", "right"):
        row_count = col(f"{side}_rows")
        start = F.sum(row_count).over(group_window.orderBy("stage")) - row_count
        counts = counts.withColumns(
            {
                f"{side}_start": start,
                f"{side}_total": F.sum(row_count).over(group_window),
            }
        )
    return counts


def _by_block_pair(rows: DataFrame) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    aliased_columns = [col(name).alias(name) for name in rows.columns]
    return rows.select(*aliased_columns).groupBy(*_BLOCK_PAIR)
