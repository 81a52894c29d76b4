import re
from collections import Counter, defaultdict

import pytest

from gaugebook.llm import queries
from gaugebook.llm.mixing import (
    cyclic_weights,
    mix_sources,
    water_fill,
    with_repeat_counts,
)
from tests.builders import column, records, read_stored_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_df, with_conflicting_columns
from tests.sessions import large_table_config, configured, physical_plan


def weights(spark, rows):
    return make_df(spark, "source string, weight double", rows)


def brute_force_targets(sizes: dict, source_weights: dict) -> dict:
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[name] for name in sizes.keys() - capped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in sizes.keys() - capped
            if scale * source_weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {name: scale * source_weights[name] for name in sizes} | capped
        capped |= over_cap


def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources_df = make_df(
        spark,
        "source_size long, weight double",
        [(0, 1), (10, 1), (90, 1), (400, 1), (500, 1)],
    )
    assert column(water_fill(sources_df), "target", "source_size") == pytest.approx(
        [0, 30, 270, 350, 350]
    )
    assert column(water_fill(sources_df, 1e6, 1.5), "target", "source_size") == [
        0,
        15,
        135,
        600,
        750,
    ]


def test_weights_cycle_over_sources_in_code_point_order(spark):
    names = ["", "B", "a", "a", "～", "🛰", None]
    weights_df = cyclic_weights(
        documents(spark, [(1, "", None, name) for name in names])
    )
    assert dict(weights_df.collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "～": 1,
        "🛰": 2,
        None: 3,
    }


def test_skewed_source_meets_target_on_both_code_paths(spark):
    docs = documents(
        spark,
        [
            (n, "word " * (1 + n % 9), None, "small" if n % 10 == 0 else "hot")
            for n in range(900)
        ],
    )
    weights_df = weights(spark, [("hot", 3), ("small", 1)])
    mixed_table = with_repeat_counts(docs, weights_df).toArrow()
    word_counts, repeats = Counter(), defaultdict(set)
    for row in mixed_table.to_pylist():
        word_counts[row["source"]] += row["repeats"] * len(row["text"].split())
        repeats[row["source"]].add(row["repeats"])
    assert word_counts == pytest.approx({"hot": 3375, "small": 1125}, abs=4.5)
    assert repeats == {"hot": {0, 1}, "small": {2, 3}}
    with configured(spark, large_table_config(group_rows=100)):
        assert_same_rows(
            with_repeat_counts(docs.repartition(7), weights_df), mixed_table
        )


def test_edge_case_rows_are_repeated_intact_or_dropped(spark):
    long_text = "word " * 99_998
    rows = [
        (1, long_text),
        (None, "a"),
        (None, "a"),
        (2, None),
        (3, " "),
        (4, "unweighted", None, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "plan", "target", "repeats"
    )
    mixed_df = mix_sources(
        docs,
        weights(spark, [(None, 1), (None, None), ("absent", 5)]),
        total_words=200_000,
    )
    assert mixed_df.columns == [*docs.columns, "epoch"]
    actual = Counter(
        (row["doc_id"], row["epoch"], row["repeats"]) for row in records(mixed_df)
    )
    assert actual == {
        (1, 1, "mine"): 1,
        (1, 2, "mine"): 1,
        (None, 1, "mine"): 2,
        (None, 2, "mine"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, cyclic_weights(empty_df)).isEmpty()


def test_stored_sources_meet_targets_within_half_max_document_size(spark, data_dir):
    mixed_df = queries.source_mix(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow|hashpartitioning", physical_plan(mixed_df)
    )
    rows_by_id = {row["doc_id"]: row for row in records(mixed_df)}
    rows_by_source = defaultdict(list)
    for row in read_stored_rows(data_dir, "documents"):
        assert rows_by_id[row["doc_id"]]["size"] == len(
            (row["text"] or "").encode().split()
        )
        rows_by_source[row["source"]].append(rows_by_id[row["doc_id"]])
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = brute_force_targets(
        sizes, {name: 1 + index % 3 for index, name in enumerate(sorted_sources)}
    )
    for name, rows in rows_by_source.items():
        assert all(
            (row["source_size"], row["target"])
            == (sizes[name], pytest.approx(targets[name]))
            for row in rows
        )
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[name])
            <= max(row["size"] for row in rows) / 2
        )
