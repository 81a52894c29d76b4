"""Check physical plan properties that matter at scale but are not visible in small test results."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from gaugebook.cli import get_named_queries
from gaugebook.schemas import SAVED_SEARCHES, USER_QUESTIONS
from gaugebook.search.retrieval import question_hits, saved_search_hits
from gaugebook.sources.tables import read_table
from tests.builders import day, question, table
from tests.sessions import large_table_config, configured, physical_plan


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    return lambda name: physical_plan(get_named_queries()[name](spark, data_dir))


def columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_parses_each_field_once_and_pushes_down_filters(plan_of):
    plan = plan_of("clean_samples")
    assert count_shuffles(plan) == 0 and plan.count("RLIKE") == 2
    assert "Not(EqualTo(service,))" in plan and "sample_date" not in columns_read(plan)


@pytest.mark.parametrize(
    ("name", "expected"), [("window_stats", 1), ("daily_summaries", 2)]
)
def test_samples_are_partially_aggregated_before_their_only_shuffle(
    plan_of, name, expected
):
    plan = plan_of(name)
    assert count_shuffles(plan) == expected and "partial_avg" in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_window_grid_scans_once_and_shuffles_at_most_three_times(spark, data_dir):
    grid_df = get_named_queries()["window_grid"](spark, data_dir)
    grid_df.toArrow()
    executed_plan = physical_plan(grid_df).partition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("Scan parquet") == 1
        and len(re.findall(r"- Exchange", executed_plan)) <= 3
    )


@pytest.mark.parametrize("name", ["slo_breaches", "card_metadata", "repeated_samples"])
def test_large_sample_tables_are_parsed_once(spark, plan_of, name):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        write_plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with configured(spark, large_table_config(group_rows=5000)), patch.object(
        DataFrameWriter, "parquet", record_plan_and_write
    ):
        final_plan = plan_of(name)
    assert [
        "sample_time" in columns_read(plan) for plan in (*write_plans, final_plan)
    ].count(True) == 1
    assert len(re.findall("ReadSchema: .*sample_time", "".join(write_plans))) == 1


def test_search_filters_are_pushed_down_to_store_scan(spark, data_dir, both_routes):
    def get_pushed_filters(hits_df) -> str:
        return "".join(re.findall("PushedFilters: .*", physical_plan(hits_df)))

    cards_df = read_table(spark, data_dir, "stored_cards")
    few_questions = [
        question(1, doc_type="anomaly", environment="prod"),
        question(2, region="north"),
    ]
    filters = get_pushed_filters(
        question_hits(table(spark, USER_QUESTIONS, few_questions), cards_df)
    )
    assert all(
        f"EqualTo({operands})" in filters
        for operands in ("doc_type,anomaly", "environment,prod", "region,north")
    )
    many_questions = [
        question(n, environment="prod", service=f"s{n}") for n in range(100)
    ]
    filters = get_pushed_filters(
        question_hits(table(spark, USER_QUESTIONS, many_questions), cards_df)
    )
    assert "EqualTo(environment,prod)" in filters and "In(service" in filters
    date_range_searches = [
        {"search_id": n, "embedding": [1.0], "date_from": day(n), "date_to": day(n + 1)}
        for n in range(50)
    ]
    filters = get_pushed_filters(
        saved_search_hits(
            table(spark, SAVED_SEARCHES, date_range_searches), cards_df, 10
        )
    )
    assert (
        f"GreaterThanOrEqual(doc_date,{day(0)})" in filters
        and f"LessThanOrEqual(doc_date,{day(50)})" in filters
    )


@pytest.mark.parametrize(
    "name", ["level_shifts", "top_anomalies", "summary_cards", "filtered_knn_join"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_search_shuffles_hits_but_not_store(plan_of):
    plan = plan_of("filtered_knn_join")
    assert count_shuffles(plan) == 1 and "card_text" not in columns_read(plan)


@pytest.mark.parametrize(
    "name", ["predicate_filter", "metadata_filter_counts", "similar_past_anomalies"]
)
def test_predicates_are_planned_as_equi_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(name))
