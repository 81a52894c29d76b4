"""Grouped aggregation with exact percentiles, for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    percentile,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import computed_once, fits_one_task
from gaugebook.cluster.skew import split_hot_groups, with_positions
from gaugebook.functions.evaluation import with_columns_once

Quantiles = Mapping[str, float]
# Signature of ``aggregate_with_percentiles`` and its drop-in replacements.
Aggregator = Callable[
    [DataFrame, Sequence[str], Sequence[Column], Mapping[str, Quantiles]], DataFrame
]

MEDIAN_AND_P95: Quantiles = {"p50": 0.5, "p95": 0.95}

# Target row count per sort task, roughly 100 MB of samples.
_ROWS_PER_SORT = 500_000


def aggregate_with_percentiles(
    rows: DataFrame,
    group: Sequence[str],
    measures: Sequence[Column],
    percentiles: Mapping[str, Quantiles],
) -> DataFrame:
    """Return one row per group with the ``measures`` and exact, linearly interpolated percentiles.

    ``percentiles`` maps an input column to output names and quantiles, such as
    ``{"metric_value": {"p95": 0.95}}``. Group columns must not be null.

    Spark's ``percentile`` holds a whole group in one task's memory, and for a small group it shuffles a buffer larger
    than the rows themselves, so it is only used for small tables. Large tables are partitioned by series (all group
    columns but the last) and sorted once. Skewed series are partitioned by the full group key instead, and skewed
    groups have their values ranked across the cluster.
    """
    if fits_one_task(rows):
        return _aggregate_single_pass(rows, group, measures, percentiles)
    rows = computed_once(rows)
    series_cols = group[:-1] or group
    regular_series, skewed_series = split_hot_groups(rows, series_cols)
    hashed_rows = regular_series.withColumn("share", xxhash64(*series_cols))
    skewed_groups = None
    if skewed_series is not None:
        regular_groups, skewed_groups = split_hot_groups(skewed_series, group)
        hashed_rows = hashed_rows.unionByName(
            regular_groups.withColumn("share", xxhash64(*group))
        )
    # Spark tracks partitioning on the series columns themselves, so later per-series steps avoid another shuffle.
    partition_cols = series_cols if skewed_series is None else ["share"]
    result = aggregate_dealt(
        partition_cols,
        repartition_by_group_hash(hashed_rows, partition_cols, rows.count()),
        group,
        measures,
        percentiles,
    )
    return (
        result
        if skewed_groups is None
        else result.unionByName(
            _aggregate_skewed_groups(skewed_groups, group, measures, percentiles)
        )
    )


def aggregate_busy(
    n_rows: int,
    rows: DataFrame,
    group: Sequence[str],
    measures: Sequence[Column],
    percentiles: Mapping[str, Quantiles],
) -> DataFrame:
    """Aggregate like ``aggregate_with_percentiles`` when the row count is known and no series fits in one task."""
    regular_groups, skewed_groups = split_hot_groups(rows, group, n_rows=n_rows)
    partitioned_rows = repartition_by_group_hash(
        regular_groups.withColumn("share", xxhash64(*group)), ["share"], n_rows
    )
    result = aggregate_dealt(["share"], partitioned_rows, group, measures, percentiles)
    return (
        result
        if skewed_groups is None
        else result.unionByName(
            _aggregate_skewed_groups(skewed_groups, group, measures, percentiles)
        )
    )


def _aggregate_skewed_groups(
    rows: DataFrame,
    group: Sequence[str],
    measures: Sequence[Column],
    percentiles: Mapping[str, Quantiles],
) -> DataFrame:
    rows = materialize(rows)
    result = rows.groupBy(*group).agg(*measures)
    for column, quantiles in percentiles.items():
        result = result.join(
            _compute_quantiles_by_rank(rows, group, column, quantiles),
            list(group),
            "left",
        )
    return result


def _aggregate_single_pass(
    rows: DataFrame,
    group: Sequence[str],
    measures: Sequence[Column],
    percentiles: Mapping[str, Quantiles],
) -> DataFrame:
    percentile_exprs = [
        percentile(column, list(quantiles.values()))[index].alias(name)
        for column, quantiles in percentiles.items()
        for index, name in enumerate(quantiles)
    ]
    # This aggregation sorts by group key. A leading hash lets it compare integers instead of strings.
    return (
        rows.groupBy(xxhash64(*group).alias("group_hash"), *group)
        .agg(*measures, *percentile_exprs)
        .drop("group_hash")
    )


def repartition_by_group_hash(
    rows: DataFrame, dealt_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition rows for ``aggregate_dealt``. Requires a ``share`` hash column that is constant within each group."""
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_SORT + 1
    )
    # Sorting keeps rows with the same hash adjacent in this shuffle and the next, so their repeated key strings
    # compress to almost nothing. The generator stops the optimizer from eliminating the first sort as redundant.
    rows = with_columns_once(
        rows.sortWithinPartitions("share"), group_hash=col("share")
    )
    return rows.repartition(n_partitions, *dealt_by)


def aggregate_dealt(
    dealt_by: Sequence[str],
    rows: DataFrame,
    group: Sequence[str],
    measures: Sequence[Column],
    percentiles: Mapping[str, Quantiles],
) -> DataFrame:
    """Aggregate the output of ``repartition_by_group_hash`` like ``aggregate_with_percentiles``.

    ``dealt_by`` lists the partition columns. Percentiles are computed by sorting, with Spark's interpolation formula.
    """
    group_hash = col("group_hash").bitwiseXOR(
        shiftrightunsigned(xxhash64(group[-1]), 32)
    )
    rows = rows.withColumn("group_hash", group_hash)
    key_cols = list(dict.fromkeys(["group_hash", *dealt_by, *group]))
    percentile_exprs = []
    for index, (column, quantiles) in enumerate(percentiles.items()):
        window_spec = Window.partitionBy(*key_cols).orderBy(asc_nulls_last(column))
        unbounded_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position_col, last_position_col = f"position_{index}", f"last_position_{index}"
        position_exprs = {
            position_col: row_number().over(window_spec) - 1,
            last_position_col: count(column).over(unbounded_frame) - 1,
        }
        rows, value = rows.withColumns(position_exprs), col(column).cast("double")
        for name, quantile in quantiles.items():
            row_target_rank, target_rank = col(last_position_col) * float(
                quantile
            ), F.max(last_position_col) * float(quantile)
            lower, upper = (
                F.max(when(col(position_col) == round_fn(row_target_rank), value))
                for round_fn in (floor, ceil)
            )
            interpolated = (ceil(target_rank) - target_rank) * lower + (
                target_rank - floor(target_rank)
            ) * upper
            percentile_exprs.append(
                when(lower == upper, lower).otherwise(interpolated).alias(name)
            )
    return (
        rows.groupBy(*key_cols)
        .agg(*measures, *percentile_exprs)
        .drop("group_hash", "share")
    )


def _compute_quantiles_by_rank(
    rows: DataFrame, group: Sequence[str], column: str, quantiles: Quantiles
) -> DataFrame:
    value_counts = rows.filter(col(column).isNotNull()).groupBy(*group, column).count()
    ranked = with_positions(
        value_counts, group, [column], col("count"), around=list(quantiles.values())
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("position") <= rank, col(column)))

    def interpolate_quantile(quantile: float) -> Column:
        rank = (col("total") - 1) * quantile
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*group).agg(
        *(
            interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
