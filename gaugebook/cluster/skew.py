"""Skew handling for joins and ordered computations over groups that may be too large for one task.

Sums and counts are unaffected, because Spark partially aggregates them before the shuffle. Joins, percentiles
and row-based window frames do suffer from skew. These functions count the rows per group, then salt or split
the hot groups. No rows are dropped, and results are exact.

Counting is done by key hash, so it shuffles 16 bytes per group. A hash collision can only cause a regular
group to be treated as hot, which gives the same result. Inputs that are expensive to compute are materialized
first, so the count reads only the key columns and nothing is recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import (
    MAX_GROUP_ROWS,
    ConfigurableLimit,
    build_group_lookup,
    can_broadcast,
    computed_once,
    fits_lookup_limit,
    fits_one_task,
    with_known_size,
)
from gaugebook.functions.names import quoted, unique_column_name

# A stream cannot be counted in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 8
_MAX_PUSHDOWN_VALUES = 1000


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise each hot key is split into as many salt
    buckets as it needs, and its lookup rows are replicated to every bucket. Spark's own skew join optimization
    is not relied on, because it is skipped whenever an adjacent operator shares the join's partitioning.
    """
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    if df.isStreaming:
        return _join_with_salt(df, lookup_df, join_keys, how, lit(_STREAM_SALT_BUCKETS))
    df, hot_groups = _detect_hot_groups(df, join_keys)
    if hot_groups is None:
        return df.join(lookup_df, list(join_keys), how)
    hash_col, n_buckets_col = (
        unique_column_name(df, name) for name in ("hot_hash", "n_shares")
    )
    hot_groups, is_hot = hot_groups.toDF(hash_col, n_buckets_col), xxhash64(
        *join_keys
    ) == col(hash_col)
    df, lookup_df = (side.join(hot_groups, is_hot, "left") for side in (df, lookup_df))
    return _join_with_salt(
        df, lookup_df, join_keys, how, coalesce(n_buckets_col, lit(1))
    ).drop(hash_col, n_buckets_col)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a much smaller lookup table: broadcast it if its measured size allows, else use ``salted_join``."""
    if not can_broadcast(lookup_df) and fits_lookup_limit(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_join(df, lookup_df, join_keys, "left")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join to ``keys_df``, handling skewed keys.

    This is the complement of ``lacking`` and likewise avoids shuffling unmatched rows.
    """
    if (key_hashes := _build_key_hash_lookup(keys_df)) is not None:
        df = df.join(
            key_hashes, xxhash64(*keys_df.columns) == col("key_hash"), "left_semi"
        )
    return salted_join(df, keys_df, keys_df.columns, "left_semi")


def filter_by_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the values in the single-column ``values_df``, matching on the column of the same name.

    A small set of values is pushed down to the scan, where statistics and Bloom filters skip most row groups.
    """
    [col_name] = values_df.columns
    if fits_one_task(df):
        return df.join(values_df, col_name, "left_semi").select(
            *map(quoted, df.columns)
        )
    values_df = materialize(values_df.distinct())
    if (
        len(value_rows := values_df.take(_MAX_PUSHDOWN_VALUES + 1))
        <= _MAX_PUSHDOWN_VALUES
    ):
        return df.filter(col(col_name).isin([value for (value,) in value_rows]))
    return salted_join(df, values_df, [col_name], "left_semi").select(
        *map(quoted, df.columns)
    )


def lacking(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join on all columns of the materialized ``keys_df``, whose column types must match those of ``df``.

    If the keys are too large to broadcast, their hashes are used as a prefilter. Only rows with a matching
    hash are shuffled.
    """
    if (key_hashes := _build_key_hash_lookup(keys_df)) is None:
        return df.join(keys_df, keys_df.columns, "left_anti")
    hash_matches = xxhash64(*keys_df.columns) == col("key_hash")
    candidates_df, unmatched_df = (
        df.join(key_hashes, hash_matches, how) for how in ("left_semi", "left_anti")
    )
    return candidates_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        unmatched_df
    )


def split_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    max_rows: ConfigurableLimit = MAX_GROUP_ROWS,
    n_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split a DataFrame into the rows of regular groups and the rows of hot groups (None if there are none).

    Args:
        n_rows: The row count, if known. Otherwise it is estimated from the DataFrame's size.
    """
    df, hot_groups = _detect_hot_groups(df, group_cols, max_rows, n_rows)
    if hot_groups is None:
        return df, None
    is_hot = xxhash64(*group_cols) == col("hot_hash")
    return df.join(hot_groups, is_hot, "left_anti"), df.join(
        hot_groups, is_hot, "left_semi"
    )


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    around: Sequence[float] = (),
) -> DataFrame:
    """Add ``position``, the cumulative weight of the preceding rows in the group, and the group's ``total`` weight.

    The rows are range-partitioned, so a large group spans many partitions. Each partition is summed
    independently and offset by the totals of the preceding partitions. Group columns must not be null.

    Args:
        around: If given, return only the partitions that contain the positions adjacent to these quantiles.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {"piece": spark_partition_id(), "weight": weight}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    end = F.sum("weight").over(group_window.orderBy("piece"))
    offsets = (
        partitioned_df.groupBy(*group_cols, "piece")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "start": end - col("weight"),
                "end": end,
                "total": F.sum("weight").over(group_window),
            }
        )
        .drop("weight")
    )
    if around:
        ranks = array(*((col("total") - 1) * quantile for quantile in around))
        offsets = offsets.filter(
            exists(ranks, lambda rank: (rank > col("start") - 1) & (rank < col("end")))
        )
    running_window = (
        Window.partitionBy(*group_cols, "piece")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = col("start") + F.sum("weight").over(running_window) - col("weight")
    positioned_df = partitioned_df.join(
        with_known_size(offsets), [*group_cols, "piece"]
    ).withColumn("position", position)
    return positioned_df.drop("piece", "weight", "start", "end")


def split_into_overlapping_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], overlap: int
) -> DataFrame:
    """Add ``block`` and ``is_overlap``, for window frames with at most ``overlap`` preceding rows.

    A regular group is a single block. A hot group is split into blocks that each start with copies of the
    preceding rows. Partition the window by group and block, then drop the overlap rows.
    """
    regular_df, hot_df = split_hot_groups(df, group_cols)
    regular_blocks = regular_df.withColumns(
        {"block": lit(0).cast("long"), "is_overlap": lit(False)}
    )
    if hot_df is None:
        return regular_blocks
    block_rows = max(MAX_GROUP_ROWS.of(df), overlap)
    primary_block = floor(col("position") / block_rows)
    last_block = floor((col("position") + overlap) / block_rows)
    hot_blocks = (
        with_positions(hot_df, group_cols, order_cols, lit(1))
        .withColumn("block", explode(sequence(primary_block, last_block)))
        .withColumn("is_overlap", col("block") != primary_block)
    )
    return regular_blocks.unionByName(hot_blocks.select(*regular_blocks.columns))


def _build_key_hash_lookup(keys_df: DataFrame) -> DataFrame | None:
    """Build a ``key_hash`` lookup table. Return None if ``keys_df`` is empty or small enough to broadcast directly."""
    return (
        None
        if can_broadcast(keys_df)
        else build_group_lookup(
            keys_df.select(xxhash64(*keys_df.columns).alias("key_hash"))
        )
    )


def _join_with_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    n_buckets: Column,
) -> DataFrame:
    salt_col = unique_column_name(df, "salt")
    # Hashing the row values spreads a key confined to one partition, and the partition id spreads duplicate rows.
    # Unlike a random salt, both are deterministic across task retries.
    value_cols = (quoted(name) for name, dtype in df.dtypes if "map<" not in dtype)
    salt = when(
        n_buckets > 1, pmod(xxhash64(spark_partition_id(), *value_cols), n_buckets)
    ).otherwise(0)
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        df.withColumn(salt_col, salt)
        .join(replicated_df, [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def _detect_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    max_rows: ConfigurableLimit = MAX_GROUP_ROWS,
    n_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the input, materialized if needed, and a lookup table of hot groups (None if there are none).

    The lookup table holds each group's ``hot_hash`` and ``n_shares``, the number of salt buckets it needs.
    """
    is_small = (
        fits_one_task(df, max_rows) if n_rows is None else n_rows <= max_rows.of(df)
    )
    if is_small:
        return df, None
    df = computed_once(df)
    n_buckets = ceil(count("*") / max_rows.of(df)).alias("n_shares")
    bucket_counts = df.groupBy(xxhash64(*group_cols).alias("hot_hash")).agg(n_buckets)
    return df, build_group_lookup(bucket_counts.filter(col("n_shares") > 1))
