import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugebook.cluster.sizing import BLOCK_ROWS
from gaugebook.schemas import CARDS
from gaugebook.search.blocks import cogroup_blocks
from gaugebook.search.components import connected_components
from gaugebook.search.recurrence import recurring_anomaly_groups, similar_past_anomalies
from tests.builders import card, day, records, squared_distance, table
from tests.sessions import configured


@pytest.fixture(scope="module")
def cards():
    """Return cards with chained, duplicate and random vectors, skewed to one service and with some null metadata."""
    rng = np.random.default_rng(4)
    vectors = (
        [(0.35 * n, 9.0) for n in range(40)]
        + [(0.0, 0.0)] * 50
        + list(rng.uniform(0, 4, size=(70, 2)))
    )
    return [
        card(
            f"card {card_number}",
            vector,
            doc_type=(
                "anomaly" if n < 40 else rng.choice(["anomaly"] * 8 + ["summary", None])
            ),
            service=(
                "hot" if n < 40 else rng.choice(["hot", "hot", "hot", "cold", None])
            ),
            doc_date=rng.choice([day(0), day(1), day(5), None]),
        )
        for n, (card_number, vector) in enumerate(
            zip(rng.permutation(len(vectors)), vectors)
        )
    ]


def peer_distances(anomaly: dict, cards: list[dict]) -> list[tuple[float, dict]]:
    peers = (
        other
        for other in cards
        if other["doc_type"] == "anomaly" and other["service"] == anomaly["service"]
    )
    return [
        (squared_distance(anomaly["embedding"], other["embedding"]), other)
        for other in peers
        if anomaly["service"]
    ]


def test_similar_past_anomalies_match_brute_force(spark, cards, both_routes):
    dated_anomalies = [
        row for row in cards if row["doc_date"] and row["doc_type"] == "anomaly"
    ]
    expected = []
    for anomaly in dated_anomalies:
        past_neighbors = sorted(
            (distance, other["doc_id"], (anomaly["doc_date"] - other["doc_date"]).days)
            for distance, other in peer_distances(anomaly, dated_anomalies)
            if other["doc_date"] < anomaly["doc_date"]
        )
        expected += [
            (anomaly["doc_id"], rank, past_id, distance, days)
            for rank, (distance, past_id, days) in enumerate(past_neighbors[:6], 1)
        ]
    actual_df = similar_past_anomalies(table(spark, CARDS, cards))
    assert sorted(tuple(row.values()) for row in records(actual_df)) == sorted(expected)


def test_recurring_anomaly_groups_match_breadth_first_search(spark, cards, both_routes):
    expected = {}
    for start in (
        row
        for row in cards
        if row["doc_type"] == "anomaly" and row["doc_id"] not in expected
    ):
        component = [start]
        for member in component:
            component += [
                other
                for distance, other in peer_distances(member, cards)
                if distance <= 0.15 and other not in component
            ]
        ids = [row["doc_id"] for row in component]
        days = {row["doc_date"] for row in component} - {None}
        expected |= dict.fromkeys(ids, (min(ids), len(ids), len(days)))
    actual = records(recurring_anomaly_groups(table(spark, CARDS, cards)))
    assert len(actual) == len(expected)
    assert {
        row["doc_id"]: (row["group_id"], row["group_size"], row["n_days"])
        for row in actual
    } == expected


def test_input_without_anomalies_returns_no_rows(spark):
    summaries_df = table(
        spark, CARDS, [card("a", doc_type="summary", service="shop", doc_date=day(0))]
    )
    assert (
        similar_past_anomalies(summaries_df).isEmpty()
        and recurring_anomaly_groups(summaries_df).isEmpty()
    )


def test_connected_components_of_long_chains(spark):
    edges_df = spark.range(200).select(
        col("id").alias("node"), (col("id") + 2).alias("root")
    )
    assert dict(connected_components(edges_df).collect()) == {
        node: node % 2 for node in range(2, 202)
    }


def test_date_ordered_cogroup_prunes_later_blocks(spark):
    df = spark.range(400).withColumns({"group": lit("hot"), "day": col("id") % 40})

    def count_pairs(left, right):
        is_earlier = left["day"].to_numpy()[:, None] > right["day"].to_numpy()
        return pa.table({"met": [is_earlier.size], "needed": [is_earlier.sum()]})

    with configured(spark, {BLOCK_ROWS.setting: "32"}):
        pair_counts_df = cogroup_blocks(df, "id", df, "id", "day").applyInArrow(
            count_pairs, "met long, needed long"
        )
    n_compared, n_required = pair_counts_df.agg(F.sum("met"), F.sum("needed")).first()
    assert n_required == 400 * 390 / 2 and n_compared < 0.6 * 400**2
