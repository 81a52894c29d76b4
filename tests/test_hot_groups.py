"""Tests for skew handling: groups too large for one task use a separate code path that must give the same results."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.skew import (
    split_into_overlapping_blocks,
    salted_join,
    split_hot_groups,
    with_positions,
)
from gaugebook.operators import rollups
from gaugebook.operators.percentiles import aggregate_with_percentiles
from gaugebook.operators.windows import window_stats
from tests.builders import column, day, records, sample, samples
from tests.comparison import assert_same_rows
from tests.sessions import large_table_config, configured, physical_plan


@pytest.fixture
def tiny_tasks(spark):
    with configured(spark, large_table_config(group_rows=40)):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return samples with a third of the rows in one window, one key with hundreds of series, and non-skewed keys."""
    rng = np.random.default_rng(1)
    hot_window_rows = [
        sample(0.5, rng.integers(200), export_date=day(n % 2)) for n in range(500)
    ]
    constant_rows = [sample(1.5, 0.1, service="constant", export_date=day(1))] * 100
    hot_key_rows = [
        sample(rng.uniform(0, 72), rng.normal(), service="pods", labels=f"pod={n}")
        for n in range(400)
    ]
    non_skewed_rows = [
        sample(rng.uniform(0, 240), rng.normal(), service=f"s{n % 20}")
        for n in range(500)
    ]
    return samples(
        spark, hot_window_rows + constant_rows + hot_key_rows + non_skewed_rows
    )


def test_only_oversized_groups_are_hot(spark, skewed):
    with configured(spark, large_table_config(group_rows=100)):
        non_skewed_df, hot_df = split_hot_groups(skewed, ["service"])
    assert column(hot_df.select("service").distinct(), "service") == ["pods", "shop"]
    assert non_skewed_df.count() + hot_df.count() == skewed.count()
    with configured(spark, large_table_config(group_rows=500)):
        assert split_hot_groups(skewed, ["service"])[1] is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    spark, tiny_tasks, how
):
    id_col = col("id")
    skewed_key = when(id_col % 3 > 0, greatest(id_col, lit(2900)))
    df = spark.range(3000, numPartitions=30).withColumn("key", skewed_key)
    lookup_df = spark.range(5800, 5900).select(
        floor(id_col / 2).alias("key"), id_col.alias("value")
    )
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_sizes = column(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_salted_join_distributes_hot_key_from_single_partition(spark, tiny_tasks):
    df = spark.range(2000, numPartitions=1).withColumns(
        {"key": lit(1), "salt": lit("mine"), "a.b": lit(0)}
    )
    joined_df = salted_join(materialize(df), spark.range(5).toDF("key"), ["key"])
    assert max(column(joined_df.groupBy(spark_partition_id()).count(), "count")) < 1000
    assert joined_df.columns == ["key", "id", "salt", "a.b"]


def test_positions_are_continuous_across_partitions(spark, tiny_tasks):
    df = spark.range(1000).withColumn("group", col("id") >= 900)
    results = records(with_positions(df, ["group"], ["id"], lit(2)), "id")
    assert [row["position"] for row in results] == [
        *range(0, 1800, 2),
        *range(0, 200, 2),
    ]
    assert {row["total"] for row in results} == {1800, 200}


def test_hot_group_block_size_is_bounded(spark, tiny_tasks):
    blocks_df = split_into_overlapping_blocks(
        spark.range(1000).withColumn("group", lit(1)), ["group"], ["id"], 5
    )
    assert max(column(blocks_df.groupBy("block").count(), "count")) == 45
    assert column(blocks_df.filter("not is_overlap"), "id") == list(range(1000))


def test_hot_group_percentiles_match_numpy(skewed, tiny_tasks):
    quantiles = {"least": 0.0, "third": 1 / 3, "p95": 0.95, "greatest": 1.0}
    result = aggregate_with_percentiles(
        skewed, ["region"], [count("*")], {"metric_value": quantiles}
    ).first()
    expected = np.quantile(column(skewed, "metric_value"), list(quantiles.values()))
    assert [result[name] for name in quantiles] == pytest.approx(expected)


def test_large_table_percentiles_match_spark_without_shuffling_aggregation_buffers(
    spark,
):
    select_exprs = (
        "greatest(id % 7, 3) AS series",
        "id % 101 AS hour",
        "sin(id) AS full",
        "if(id % 9 = 0, id, NULL) AS rare",
    )
    df = materialize(spark.range(600).selectExpr(*select_exprs))
    group_cols = ["series", "hour"]
    agg_args = [count("*").alias("n")], {
        "full": {"p0": 0.0, "p50": 0.5, "p95": 0.95},
        "rare": {"third": 1 / 3},
    }
    expected = records(
        aggregate_with_percentiles(df, group_cols, *agg_args), *group_cols
    )
    with configured(spark, large_table_config(group_rows=100)):
        result_df = aggregate_with_percentiles(df, group_cols, *agg_args)
        assert (
            "partial_percentile" not in physical_plan(result_df)
            and records(result_df, *group_cols) == expected
        )


def daily_changes(rows):
    return rollups.with_daily_changes(rollups.compute_daily_rollups(rows))


@pytest.mark.parametrize(
    "operator", [window_stats, daily_changes, rollups.late_sample_corrections]
)
def test_skew_handling_does_not_change_results(spark, skewed, operator):
    expected = operator(skewed).toArrow()
    with configured(spark, large_table_config(group_rows=40)):
        assert_same_rows(operator(skewed), expected)
