"""Tests for event-time alerts: emission timing, dropped samples, and consistency across restarts and backlogs."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.operators.rules import (
    OBJECTIVE_FIELDS,
    SINGLE_WINDOW_FLAGS,
    any_flag,
    apply_single_window_rules,
)
from gaugebook.operators.windows import window_stats
from gaugebook.schemas import SLO_RULES, WINDOW_ALERTS, WINDOW_HISTORY
from gaugebook.settings import QUARTER_HOURLY_SETTINGS
from gaugebook.sources.exports import watch_exports
from gaugebook.streaming.event_time import EventTimeAlerts
from tests.builders import (
    at,
    column,
    csv_text,
    day,
    records,
    rule,
    sample,
    samples,
    saved_window,
    table,
)
from tests.comparison import assert_same_rows
from tests.sessions import large_table_config, configured
from tests.stops import stop_before_publishing

BEFORE_1970 = -24 * 21_000
# The first export advances the watermark to exactly 21:00, the second to 08:30 the next day.
EXPORTS = [
    [
        sample(BEFORE_1970, 700),
        sample(20, 300),
        sample(21, 150),
        sample(22, 1),
        sample(23, 1),
        sample(24 * 400, 900),
    ],
    [
        sample(20.9, 0),
        sample(21.5, 10),
        sample(22.5, 999),
        sample(31, 200),
        sample(32, 500),
        sample(34.5, 1),
    ],
]
EXPECTED_REPORT = [
    (at(BEFORE_1970), day(0), 700, 0),
    (at(20), day(0), 300, 1),
    (at(22), day(1), 500, 0),
    (at(31), day(1), 200, 0),
    (at(24 * 400), None, None, 1),
]


def make_job(spark, tmp_path) -> EventTimeAlerts:
    empty_baseline_df = compute_baseline_stats(table(spark, WINDOW_HISTORY, []))
    rules_df = table(spark, SLO_RULES, [rule(100, field="avg")])
    return EventTimeAlerts(spark, tmp_path / "job", empty_baseline_df, rules=rules_df)


def write_and_watch_exports(spark, tmp_path, exports: dict[int, list[dict]]):
    (tmp_path / "inbox").mkdir(exist_ok=True)
    for day_offset, rows in exports.items():
        (tmp_path / "inbox" / f"{day(day_offset)}.csv").write_text(csv_text(rows))
    return watch_exports(spark, tmp_path / "inbox")


def collect_report(job) -> list[tuple]:
    rows = records(
        job.report().select("win_start", "closed_on", "avg_value", "n_dropped"),
        "win_start",
    )
    return [tuple(row.values()) for row in rows]


def test_emits_alerts_on_window_close_and_recovers_state_after_restart(spark, tmp_path):
    job = make_job(spark, tmp_path)
    job.catch_up(write_and_watch_exports(spark, tmp_path, {0: EXPORTS[0]}))
    assert column(job.alerts.read(), "win_start") == [at(BEFORE_1970), at(20)]
    open_windows_df = spark.read.format("statestore").load(
        str(tmp_path / "job" / "open_windows")
    )
    assert open_windows_df.count() == 3

    stream = write_and_watch_exports(spark, tmp_path, {1: EXPORTS[1]})
    for table_name in ("dropped", "alerts"):
        with stop_before_publishing(table_name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job.catch_up(stream)
    restarted_job = make_job(spark, tmp_path)
    restarted_job.catch_up(stream)
    assert collect_report(restarted_job) == EXPECTED_REPORT
    assert column(restarted_job.dropped.read(), "reason", "sample_ts") == [
        "late",
        "future",
    ]
    assert column(restarted_job.watermarks.read(), "watermark") == [at(21), at(32.5)]


def test_backlog_matches_incremental_processing(spark, tmp_path):
    job = make_job(spark, tmp_path)
    job.catch_up(
        write_and_watch_exports(spark, tmp_path, {0: EXPORTS[0], 1: EXPORTS[1], 2: []})
    )
    assert collect_report(job) == EXPECTED_REPORT


def test_streaming_alerts_match_batch_for_all_slo_types(spark, tmp_path):
    rng = np.random.default_rng(0)
    slo_rules = [
        rule(
            2 if field == "zscore" else 70, service=f"{field} {op}", field=field, op=op
        )
        for field in OBJECTIVE_FIELDS
        for op in ("<=", ">=")
    ]
    series_keys = [{"service": slo_rule["service"]} for slo_rule in slo_rules] + [
        {"metric_name": "cpu_percent"}
    ] * 20
    rows = [
        sample(rng.uniform(0, 2), rng.normal(65, 12), **key)
        for key in series_keys
        for _ in range(24)
    ]
    history = [
        saved_window(-1, value, **key)
        for key in series_keys[:19]
        for value in (61.0, 69.0)
    ]
    baseline_df = compute_baseline_stats(table(spark, WINDOW_HISTORY, history))
    rules_df = table(spark, SLO_RULES, slo_rules)
    evaluated_df = apply_single_window_rules(
        window_stats(samples(spark, rows), QUARTER_HOURLY_SETTINGS),
        baseline_df,
        rules_df,
    )
    expected = (
        evaluated_df.filter(any_flag(SINGLE_WINDOW_FLAGS))
        .select(*WINDOW_ALERTS.names)
        .toArrow()
    )

    with configured(spark, large_table_config(group_rows=20)):
        job = EventTimeAlerts(
            spark,
            tmp_path,
            baseline_df,
            rules=rules_df,
            delay=timedelta(0),
            settings=QUARTER_HOURLY_SETTINGS,
        )
        job.catch_up(
            write_and_watch_exports(spark, tmp_path, {0: [*rows, sample(2, 1e9)]})
        )
    assert 50 < len(expected) < 19 * 8
    assert_same_rows(job.alerts.read().drop("closed_on"), expected)


def test_rejects_negative_watermark_delay(spark, tmp_path):
    with pytest.raises(ValueError, match="delay"):
        EventTimeAlerts(
            spark, tmp_path, table(spark, WINDOW_HISTORY, []), delay=timedelta(hours=-1)
        )
