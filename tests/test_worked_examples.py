"""Tests for named queries on small synthetic datasets with hand-computed expected values."""

import math

import pytest

from gaugebook.cli import get_named_queries
from gaugebook.settings import DEFAULT_ANSWER_SETTINGS
from tests.builders import (
    DAY,
    SERIES,
    at,
    card,
    write_data_folder,
    day,
    line,
    question,
    records,
    rule,
    saved_window,
)


def sample_line(hours: float, value: float, **overrides) -> dict:
    return line(sample_time=at(hours).isoformat(), metric_value=str(value), **overrides)


def anomaly_at(hours: int, **overrides) -> dict:
    doc_id = f"shop|latency_ms|prod|north|{at(hours).isoformat()}|anomaly"
    return card(doc_id, **SERIES, doc_type="anomaly", win_start=at(hours)) | overrides


@pytest.fixture
def result(spark):
    """Return a function that runs a named query and collects the given columns as tuples.

    Rows are sorted by the selected non-array columns.
    """

    def run_query(query_name: str, data_dir: str, columns: str) -> list[tuple]:
        df = get_named_queries()[query_name](spark, data_dir).select(*columns.split())
        sort_columns = [
            column for column, dtype in df.dtypes if not dtype.startswith("array")
        ]
        return [tuple(row.values()) for row in records(df, *sort_columns)]

    return run_query


@pytest.fixture(scope="module")
def morning(tmp_path_factory):
    """Write a dataset with three services that have history and one that has none.

    Each history has mean 10 and standard deviation 2, so a value of 14 has a z-score of 2.
    """
    history = [
        saved_window(-1, value, service=name)
        for name in ("shop", "cart", "mail")
        for value in (8, 10, 12)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("morning"),
        window_history=history,
        metric_samples=[
            *(sample_line(hour, value) for hour, value in {0: 14, 1: 10, 3: 4}.items()),
            sample_line(0, 15, unit="s", labels="b"),
            sample_line(0, 16, service="cart"),
            sample_line(1, 20, service="cart"),
            sample_line(0, 11, service="mail"),
            sample_line(0, 99, service="new"),
            line(export_date=day(1), metric_value="made-up nonsense"),
        ],
        slo_rules=[
            rule(10, unit="ms"),
            rule(1, service="cart", field="median", op="<"),
            rule(1, service="mail", op="<"),
            rule(100, service="new"),
            rule(1, service="gone", unit="s"),
        ],
        stored_cards=[
            anomaly_at(0),
            anomaly_at(1),
            anomaly_at(2),
            anomaly_at(1, doc_id="other", doc_type="summary"),
        ],
    )


def test_region_wide_spike_requires_two_services_spiking_in_same_hour(result, morning):
    actual = result(
        "region_wide_spikes",
        morning,
        "win_start n_services n_spiking share n_spike_windows",
    )
    assert actual == [(at(0), 4, 2, 0.5, 3)]


def test_threshold_sweep_is_inclusive_and_excludes_empty_windows(result, morning):
    actual = result(
        "spike_threshold_sweep", morning, "threshold n_windows n_high n_low n_keys"
    )
    assert actual == [(2.0, 8, 4, 1, 2), (2.5, 8, 3, 1, 2), (3.0, 8, 2, 1, 2)]


def test_slo_compliance_counts_each_series_and_treats_equality_as_compliant(
    result, morning
):
    actual = result(
        "slo_compliance",
        morning,
        "service n_windows n_breaches compliance n_breach_days last_breach",
    )
    assert actual == [("new", 1, 0, 1, 0, None), ("shop", 4, 2, 0.5, 1, at(0))]


def test_slo_rule_audit_reports_first_failed_check_per_rule(result, morning):
    assert result(
        "slo_rule_audit", morning, "service n_series n_other_unit status"
    ) == [
        ("cart", 1, 0, "unknown_field"),
        ("gone", 0, 0, "no_samples"),
        ("mail", 1, 0, "unknown_op"),
        ("new", 1, 0, "ok"),
        ("shop", 2, 1, "unit_mismatch"),
    ]


def test_service_health_counts_events_once_and_flags_separately(result, morning):
    columns = "service n_windows n_empty n_events n_spikes n_saturated n_level_shifts n_breaches max_abs_zscore"
    assert result("service_health_daily", morning, columns) == [
        ("cart", 2, 0, 2, 2, 0, 0, 0, 5),
        ("mail", 1, 0, 0, 0, 0, 0, 0, 0.5),
        ("new", 1, 0, 0, 0, 0, 0, 0, 0),
        ("shop", 5, 1, 3, 3, 0, 0, 2, 3),
    ]


def test_series_sharing_a_key_collide_on_card_id_and_first_unit_is_kept(
    result, morning
):
    assert result(
        "card_id_collisions", morning, "doc_id n_claims n_units kept_unit kept_labels"
    ) == [
        (anomaly_at(0)["doc_id"], 2, 2, "ms", ""),
        (f"shop|latency_ms|prod|north|{DAY}|summary", 2, 2, "ms", ""),
    ]


def test_run_counts_ignore_history_and_include_exports_without_samples(result, morning):
    actual = result(
        "ingest_run_counts",
        morning,
        "export_date n_samples n_windows n_anomalies n_summaries n_stored",
    )
    assert actual == [(DAY, 8, 9, 2, 4, 5), (day(1), 0, 0, 0, 0, 0)]


def test_anomaly_is_stale_if_its_hour_has_samples_but_no_event(result, morning):
    assert result("stale_anomaly_cards", morning, "doc_id n_samples") == [
        (anomaly_at(1)["doc_id"], 1)
    ]


def test_backfill_uses_28_calendar_day_lookback_over_history_and_batch(
    result, tmp_path
):
    history = [
        saved_window(-29, 1000),
        *(saved_window(-28, value) for value in (8, 10, 12)),
        saved_window(0, 500),
    ]
    samples = [
        sample_line(-24, 777),
        sample_line(0, 16),
        sample_line(24, 16),
        sample_line(48, 17),
    ]
    data_dir = write_data_folder(
        tmp_path, window_history=history, metric_samples=samples
    )
    actual = result(
        "spike_backfill", data_dir, "win_start n_history baseline_mean zscore"
    )
    assert actual == [(at(0), 3, 10, 3), (at(48), 2, 16, pytest.approx(1e9))]


def test_15min_anomalies_use_current_batch_as_baseline(result, tmp_path):
    samples = [
        sample_line(quarter / 4, value) for quarter, value in enumerate([10] * 7 + [90])
    ]
    data_dir = write_data_folder(
        tmp_path, metric_samples=samples, window_history=[saved_window(-1, 90)]
    )
    actual = result(
        "anomaly_events_15min",
        data_dir,
        "win_start trend zscore is_anomaly is_level_shift",
    )
    assert actual == [(at(1.75), "up", pytest.approx(70 / math.sqrt(800)), True, False)]


def test_history_scan_counts_available_dates_rather_than_calendar_days(
    result, tmp_path
):
    history = [saved_window(-2 * n, 1) for n in range(30)]
    history += [
        saved_window(0, 1),
        saved_window(0, math.nan, labels="b"),
        saved_window(0, None, service="cart"),
    ]
    data_dir = write_data_folder(
        tmp_path, window_history=history, metric_samples=[line()]
    )
    actual = result(
        "history_scan", data_dir, "win_date n_rows n_repeats n_empty n_keys in_baseline"
    )
    assert actual == [
        *((day(-2 * n), 1, 0, 0, 1, n < 29) for n in range(29, 0, -1)),
        (DAY, 4, 1, 2, 2, False),
    ]


def test_summary_is_missing_if_no_card_matches_its_id(result, tmp_path):
    history = [
        saved_window(0, 1),
        saved_window(0, 2, labels="b"),
        saved_window(0, 3, win_start=at(5)),
    ]
    history += [
        saved_window(0, None, win_start=at(6)),
        saved_window(1, 1),
        saved_window(2, math.nan),
    ]
    cards = [card(f"shop|latency_ms|prod|north|{day(1)}|summary")]
    cards += [card("wrong id", **SERIES, doc_type="summary", doc_date=DAY)]
    data_dir = write_data_folder(tmp_path, window_history=history, stored_cards=cards)
    actual = result("missing_summary_cards", data_dir, "doc_id n_hours")
    assert actual == [(f"shop|latency_ms|prod|north|{DAY}|summary", 2)]


def test_ids_from_rejected_batch_are_not_counted_as_existing(result, tmp_path):
    batches = {1: "old a", 2: "b b c", 3: "a b"}
    updates = [
        card(doc_id, batch_id=batch_id)
        for batch_id, ids in batches.items()
        for doc_id in ids.split()
    ]
    data_dir = write_data_folder(
        tmp_path, stored_cards=[card("old")], card_updates=updates
    )
    actual = result(
        "upsert_batch_report",
        data_dir,
        "batch_id n_rows n_repeated_ids accepted n_inserted n_replaced",
    )
    assert actual == [
        (1, 2, 0, True, 1, 1),
        (2, 3, 1, False, 0, 0),
        (3, 2, 0, True, 1, 1),
    ]


def test_inventory_groups_nulls_and_case_variants_separately(result, tmp_path):
    cards = [
        card(
            "a",
            environment="prod",
            service="shop",
            metric_name="load",
            is_sustained=True,
            slo_breached=True,
        ),
        card(
            "b",
            environment="prod",
            service="shop",
            metric_name="lag",
            is_sustained=False,
            slo_breached=True,
        ),
        card("c", environment="Prod", is_level_shift=True),
        card("d"),
    ]
    columns = (
        "environment n_cards n_services n_metrics n_sustained n_level_shifts n_breaches"
    )
    actual = result(
        "store_inventory", write_data_folder(tmp_path, stored_cards=cards), columns
    )
    assert actual == [
        ("Prod", 1, 0, 0, 0, 1, 0),
        ("prod", 2, 1, 2, 1, 0, 2),
        (None, 1, 0, 0, 0, 0, 0),
    ]


def test_top_ten_finite_anomalies_join_to_summary_with_lowest_id(result, tmp_path):
    scores = {
        "b": 9,
        "a": -9,
        "infinite": math.inf,
        "unknown": math.nan,
        **{f"weak {n}": 2 for n in range(9)},
    }
    cards = [
        card(name, **SERIES, doc_type="anomaly", doc_date=DAY, zscore=score)
        for name, score in scores.items()
    ]
    cards[0]["region"] = None
    cards += [
        card(f"s{n}", **SERIES, doc_type="summary", doc_date=DAY, mean_value=-n, p95=n)
        for n in (2, 1)
    ]
    data_dir = write_data_folder(tmp_path, stored_cards=cards)
    actual = result(
        "top_anomalies", data_dir, "place doc_id zscore summary_id day_mean"
    )
    low_score_rows = [(3 + n, f"weak {n}", 2, "s1", -1) for n in range(8)]
    assert actual == [(1, "a", -9, "s1", -1), (2, "b", 9, None, None), *low_score_rows]


def test_weekly_movers_ranks_infinite_change_first(result, tmp_path):
    changes = {
        "b": 0.5,
        "a": -0.5,
        "c": -math.inf,
        "still": 0,
        "unknown": math.nan,
        "absent": None,
    }
    cards = [
        card(name, doc_type="summary", doc_date=DAY, d7_pct=change)
        for name, change in changes.items()
    ]
    cards += [
        card("undated", doc_type="summary", d7_pct=9),
        card("other", doc_type="anomaly", doc_date=DAY, d7_pct=9),
    ]
    actual = result(
        "weekly_movers",
        write_data_folder(tmp_path, stored_cards=cards),
        "place doc_id d7_pct",
    )
    assert actual == [(1, "c", -math.inf), (2, "a", -0.5), (3, "b", 0.5)]


def test_repair_derives_metadata_from_id_and_quarantines_invalid_cards(
    result, tmp_path
):
    valid_card = anomaly_at(0, doc_date=DAY, embedding=[1.0, 0.125])
    cards = [
        valid_card,
        anomaly_at(1),
        anomaly_at(2, doc_date=DAY, embedding=[0, 2]),
        anomaly_at(3, embedding=[0, 0]),
    ]
    malformed_ids = [
        "t|m|e|r|2026-02-30|summary",
        "u||e|r|2026-03-08|summary",
        "v|m|e|r|2026-03-08|Summary",
        "w",
    ]
    data_dir = write_data_folder(
        tmp_path,
        stored_cards=cards + [card(doc_id, (3.0, 0.0)) for doc_id in malformed_ids],
    )
    assert [
        row[1:]
        for row in result("store_repair", data_dir, "doc_id outcome doc_date embedding")
    ] == [
        ("sound", DAY, [1, 0.125]),
        ("repaired", DAY, [1, 0]),
        ("repaired", DAY, [0, 1]),
        ("quarantined", None, [0, 0]),
        *[("quarantined", None, [3, 0])] * 4,
    ]


@pytest.fixture(scope="module")
def help_desk(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("help_desk"),
        stored_cards=[
            card("near", (1.0, 0.0), doc_date=DAY, service="shop", region="north"),
            card("middle", (0.0, 1.0), doc_date=day(1), service="cart", region="south"),
            card("far", (-1.0, 0.0), doc_date=day(1), service="cart", region="south"),
        ],
        user_questions=[
            question(1, top_k=2),
            question(2, top_k=1, use_llm=False),
            question(3, service="shop", region="south", environment="any"),
            question(4, question=" ", use_llm=False),
        ],
    )


def test_answer_routing_selects_first_matching_route(result, help_desk):
    assert result(
        "answer_routing", help_desk, "question_id has_model n_hits route notice"
    ) == [
        (1, False, 2, "no_model", DEFAULT_ANSWER_SETTINGS.no_model_notice),
        (1, True, 2, "generated", None),
        (2, False, 1, "off", None),
        (2, True, 1, "off", None),
        (3, False, 0, "no_model", DEFAULT_ANSWER_SETTINGS.no_model_notice),
        (3, True, 0, "no_hits", DEFAULT_ANSWER_SETTINGS.no_hits_notice),
        (4, False, 0, "skipped", None),
        (4, True, 0, "skipped", None),
    ]


def test_hints_drop_one_active_filter_at_a_time(result, help_desk):
    actual = result(
        "empty_search_hints",
        help_desk,
        "question_id filter_name filter_value n_matches_without",
    )
    assert actual == [(3, "region", "south", 1), (3, "service", "shop", 2)]


def test_retrieval_by_day_counts_distinct_cards_and_hits_separately(result, help_desk):
    actual = result(
        "card_retrieval_by_day",
        help_desk,
        "doc_date n_cards n_retrieved n_hits best_rank",
    )
    assert actual == [(DAY, 1, 1, 2, 1), (day(1), 2, 1, 1, 2)]
