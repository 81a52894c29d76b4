import math

from pyspark.sql.functions import array, col, explode, lit

from gaugebook.functions.text import render_template, format_fixed_point
from gaugebook.jobs.ingest import build_cards, window_grid
from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.operators.cards import summary_cards
from gaugebook.operators.rollups import compute_daily_rollups, daily_summaries
from gaugebook.operators.rules import find_events
from gaugebook.schemas import SLO_RULES
from tests.builders import DAY, at, records, rule, sample, samples, table


def build_summary_cards(spark, rows):
    return records(
        summary_cards(daily_summaries(compute_daily_rollups(samples(spark, rows)))),
        "doc_id",
    )


def test_format_fixed_point_rounds_half_even_ignoring_float_noise(spark):
    expected = {
        0.125: ("0.12", "+0.1"),
        0.135: ("0.14", "+0.1"),
        2.675: ("2.68", "+2.7"),
        0.12500000001: ("0.12", "+0.1"),
        -12.25: ("-12.25", "-12.2"),
        -0.001: ("-0.00", "-0.0"),
        -1e-9: ("0.00", "+0.0"),
        1234567890123.0: ("1234567890123.00", "+1234567890123.0"),
        -1e40: (f"-{10**40}.00", f"-{10**40}.0"),
        math.inf: ("inf", "+inf"),
        -math.inf: ("-inf", "-inf"),
        None: ("nan", "nan"),
    }
    numbers_df = spark.range(1).select(explode(array(*map(lit, expected))).alias("x"))
    formatted_df = numbers_df.select(
        "x",
        format_fixed_point(col("x")),
        format_fixed_point(col("x"), places=1, signed=True),
    )
    assert {row[0]: tuple(row[1:]) for row in formatted_df.collect()} == expected


def test_render_template_does_not_expand_placeholders_in_values(spark):
    assert (
        spark.range(1)
        .select(render_template("{id}: {text}", text=lit("{id} 100%s")))
        .first()[0]
        == "0: {id} 100%s"
    )


def test_anomaly_and_summary_cards_have_expected_text_and_metadata(spark):
    samples_df = samples(
        spark,
        [sample(23.5, 400, source_csv="a.csv"), sample(23.5, 900, labels="shard=2")],
    )
    grid_df = window_grid(samples_df)
    cards_df = build_cards(
        samples_df,
        find_events(
            grid_df,
            compute_baseline_stats(grid_df),
            table(spark, SLO_RULES, [rule(300)]),
        ),
    )
    anomaly, summary = records(cards_df, "doc_id")
    assert (
        anomaly["doc_id"]
        == "shop|latency_ms|prod|north|2026-03-08T23:00:00+00:00|anomaly"
    )
    assert anomaly["card_text"].split("\n") == [
        "[Anomaly] shop latency_ms (prod/north) on 2026-03-08 2026-03-08 23:00:00+00:00–2026-03-09 00:00:00+00:00 UTC",
        "avg: 400.00ms p95: 400.00ms max: 400.00ms",
        "Pattern: flat, volatility: nan; z=-0.71",
        "Sustained: no | Level shift: no | SLO breach: yes",
        "Labels: none",
        "Provenance: a.csv",
    ]
    assert summary["doc_id"] == "shop|latency_ms|prod|north|2026-03-08|summary"
    assert summary["card_text"].split("\n") == [
        "[Daily Summary] shop latency_ms (prod/north) on 2026-03-08",
        "mean: 400.00ms p50: 400.00ms p95: 400.00ms max: 400.00ms",
        "DoD: +0.0% WoW: +0.0% z(28d)=0.00",
        "Trend: flat; Level shift: no",
        "Labels: none",
        "Provenance: a.csv",
    ]
    assert [anomaly[name] for name in ("doc_date", "win_start", "labels")] == [
        DAY,
        at(23),
        "",
    ]
    assert anomaly["p95"] is None and anomaly["trend"] is None
    assert [
        summary[name] for name in ("doc_date", "win_start", "p95", "slo_breached")
    ] == [DAY, None, 400, None]


def test_blank_labels_render_as_none(spark):
    labels = ["", "\t", "  ", " a=1 "]
    cards = build_summary_cards(
        spark,
        [sample(0, 1, service=f"s{n}", labels=text) for n, text in enumerate(labels)],
    )
    assert [card["card_text"].split("\n")[4] for card in cards] == [
        "Labels: none"
    ] * 3 + ["Labels:  a=1 "]


def test_deduplicates_cards_with_colliding_doc_ids(spark):
    rows = [
        sample(0, 1, service="a|b", metric_name="c"),
        sample(0, 2, service="a", metric_name="b|c"),
    ]
    assert [card["service"] for card in build_summary_cards(spark, rows)] == ["a"]
