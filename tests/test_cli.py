import json

from gaugebook.cli import main
from gaugebook.schemas import CARD_UPDATES, USER_QUESTIONS, WINDOW_HISTORY
from gaugebook.sources.history import WindowHistory
from tests.builders import (
    DAY,
    card,
    column,
    csv_text,
    question,
    rule,
    sample,
    saved_window,
    table,
)


def run(capsys, *args) -> str:
    main([str(arg) for arg in args])
    return capsys.readouterr().out


def test_ingest_then_ask(spark, tmp_path, capsys):
    export_path = tmp_path / f"metrics_{DAY}.csv"
    rules_path = tmp_path / "rules.json"
    store_args = ("--store", tmp_path / "store")
    export_path.write_text(
        csv_text([sample(0.3, 400), sample(0, 7, metric_name="queue_depth")])
    )
    rules_path.write_text(json.dumps(rule(300)))
    stdout = run(
        capsys,
        "ingest",
        export_path,
        *store_args,
        "--rules",
        rules_path,
        "--window-minutes",
        15,
    )
    assert stdout == "1 events; stored 1 anomaly cards and 2 summary cards\n"

    model_args = ("--language-model", "gaugebook.models:QuoteBestCard")
    stdout = run(
        capsys, "ask", "How deep was the queue?", *store_args, *model_args, "--top-k", 1
    )
    assert stdout.startswith("Closest match: [Daily Summary] shop queue_depth")
    stdout = run(capsys, "ask", "Anything?", *store_args, "--doc-type", "anomaly")
    assert (
        stdout.startswith("No answer model is configured.")
        and "00:15:00+00:00–" in stdout
    )

    table(spark, USER_QUESTIONS, [question(1, embedding=None)]).write.parquet(
        str(tmp_path / "questions")
    )
    run(
        capsys,
        "answer",
        tmp_path / "questions",
        tmp_path / "answers",
        *store_args,
        *model_args,
    )
    assert column(spark.read.parquet(str(tmp_path / "answers")), "n_hits") == [3]


def test_watch_index_ask_delete_and_repair(spark, tmp_path, capsys):
    store_args = ("--store", tmp_path / "store")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "upload.csv").write_text(
        csv_text([sample(0, 1), sample(0, 7, metric_name="queue_depth")])
    )
    run(capsys, "index", *store_args)
    run(
        capsys,
        "watch-folder",
        tmp_path / "inbox",
        *store_args,
        "--state",
        tmp_path / "state",
    )
    (tmp_path / "ids.txt").write_text(f"shop|latency_ms|prod|north|{DAY}|summary\n")
    assert run(capsys, "delete", tmp_path / "ids.txt", *store_args) == ""
    stdout = run(capsys, "ask", "How slow was it?", *store_args, "--use-index")
    assert (
        f"1. SUMMARY — shop queue_depth — {DAY}" in stdout
        and '"mean_value":7.0' in stdout
    )
    assert "latency_ms" not in stdout
    assert (
        run(capsys, "repair", tmp_path / "new", tmp_path / "bad", *store_args)
        == "kept 1 cards and quarantined 0\n"
    )


def test_watch_alerts_export_history_and_apply_changes(spark, tmp_path, capsys):
    history = WindowHistory(spark, tmp_path / "history")
    inbox = tmp_path / "inbox"
    history.replace_dates(
        table(spark, WINDOW_HISTORY, [saved_window(-1, 9.0), saved_window(-1, 11.0)])
    )
    inbox.mkdir()
    loose_timestamp_csv = csv_text(
        [sample(0, 50), sample(1.5, 10), sample(99, 1)]
    ).replace(":00+00:00", "+0000")
    (inbox / f"{DAY}.csv").write_text(loose_timestamp_csv)
    options = (
        "--history",
        history.path,
        "--state",
        tmp_path / "state",
        "--delay-minutes",
        30,
        "--loose-times",
    )
    assert (
        run(capsys, "watch-alerts", inbox, *options)
        == "1 alerts and 1 dropped samples so far\n"
    )
    run(capsys, "export-history", tmp_path / "export", "--history", history.path)
    assert column(spark.read.parquet(str(tmp_path / "export")), "avg") == [9, 11]

    table(
        spark, CARD_UPDATES, [card("a", batch_id=1), card("a", batch_id=2)]
    ).write.parquet(str(tmp_path / "batches"))
    options = (
        "--store",
        tmp_path / "store",
        "--log",
        tmp_path / "log",
        "--batches",
        tmp_path / "batches",
    )
    assert (
        run(capsys, "apply-changes", *options)
        == "1 inserted, 0 replaced, 0 deleted; 0 batches refused\n"
    )


def test_query_prints_named_query_result(spark, data_dir, capsys):
    assert "n_cards" in run(capsys, "query", "store_inventory", data_dir)
