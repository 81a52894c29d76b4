"""Check the shuffles required to score windows and build their cards at scale."""

import pytest

from gaugebook.jobs.ingest import window_grid
from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.operators.rules import apply_single_window_rules
from gaugebook.plans.cards import card_metadata
from gaugebook.schemas import SLO_RULES
from tests.builders import (
    at,
    column,
    write_data_folder,
    every,
    line,
    rule,
    samples,
    table,
)
from tests.sessions import large_table_config, configured
from tests.volume import plan_node_input_columns, written_tables


@pytest.mark.parametrize(("max_bytes", "is_shuffled"), [(1000, False), (10, True)])
def test_windows_are_shuffled_only_for_large_baselines_and_slo_rules(
    spark, max_bytes, is_shuffled
):
    grid_df = window_grid(samples(spark, every(1, [1, 2, 3])))
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.gaugebook.maxLookupBytes": str(max_bytes),
    }
    with configured(spark, spark_conf):
        scored_df = apply_single_window_rules(
            grid_df, compute_baseline_stats(grid_df), table(spark, SLO_RULES, [rule(2)])
        )
        assert (
            any(
                "win_start" in columns
                for columns in plan_node_input_columns("Exchange", scored_df)
            )
            == is_shuffled
        )
        assert column(scored_df, "zscore", "win_start") == pytest.approx([-1, 0, 1])
        assert column(scored_df, "slo_breached", "win_start") == [False, False, True]


def test_both_card_types_share_one_shuffle_of_samples(spark, tmp_path):
    lines = [
        line(sample_time=at(hour).isoformat(), service=f"s{n}")
        for hour in range(10)
        for n in range(5)
    ]
    with configured(
        spark, large_table_config(group_rows=20)
    ), written_tables() as written_dfs:
        cards_df = card_metadata(
            spark, write_data_folder(tmp_path, metric_samples=lines)
        )
        assert (
            sum(
                any(
                    "metric_value" in columns
                    for columns in plan_node_input_columns("Exchange", df)
                )
                for df in [*written_dfs, cards_df]
            )
            == 1
        )
        assert column(cards_df, "doc_type") == ["summary"] * 5
