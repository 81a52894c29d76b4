"""Command-line interface. Run with ``python -m gaugebook <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugebook.jobs.answering import answer_questions, embed_questions
from gaugebook.jobs.change_log import ChangeLog
from gaugebook.jobs.history_export import export_history
from gaugebook.jobs.history_import import import_windows
from gaugebook.jobs.ingest import ingest_export, ingest_folder
from gaugebook.jobs.model_trial import evaluate_text_model
from gaugebook.jobs.store_updates import repair_store
from gaugebook.models import SIGNED_WORDS
from gaugebook.operators.baselines import compute_baseline_stats
from gaugebook.plans import (
    answers,
    cards,
    daily,
    detection,
    exports,
    search,
    store,
    streams,
    windows,
)
from gaugebook.schemas import CARD_UPDATES, QUESTION_FILTERS, SLO_RULES, USER_QUESTIONS
from gaugebook.session import get_session
from gaugebook.settings import HOURLY_SETTINGS, DEFAULT_SEARCH_SETTINGS, MetricSettings
from gaugebook.sources.exports import watch_exports
from gaugebook.sources.history import WindowHistory
from gaugebook.sources.store import CardStore
from gaugebook.streaming.drop_folder import DropFolderIngest
from gaugebook.streaming.event_time import DEFAULT_WATERMARK_DELAY, EventTimeAlerts
from gaugebook.streaming.ingest import ExportIngest

_TUNABLE_SETTINGS = (
    "window_minutes",
    "baseline_days",
    "spike_zscore",
    "saturation_p95",
    "shift_sigmas",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``gaugebook.plans`` modules, keyed by name."""
    return {
        name: function
        for module in (
            exports,
            windows,
            detection,
            daily,
            cards,
            store,
            search,
            answers,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gaugebook").setLevel(logging.INFO)
    arguments.command(SparkSession.getActiveSession() or get_session(), arguments)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest one CSV export into the card store."""
    report = ingest_export(
        spark,
        arguments.csv,
        arguments.store,
        arguments.history,
        batch_date=arguments.date,
        save_windows=arguments.save_windows,
        key_report_path=arguments.key_report,
        **_build_ingest_options(spark, arguments),
    )
    print(report)


def _ingest_folder(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest each CSV file in a folder independently."""
    report, files_without_data = ingest_folder(
        spark,
        arguments.folder,
        arguments.store,
        **_build_ingest_options(spark, arguments),
    )
    print(report)
    for file in files_without_data.orderBy("file_name").toLocalIterator():
        print(
            f"no data from {file.file_name}: header {file.status}, {file.n_records} records"
        )


def _import_history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Import Parquet files written by other tools into the window history."""
    dates = import_windows(spark, arguments.folder, arguments.history).dates()
    print(f"the history holds {len(dates)} dates")


def _export_history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export the window history to a new folder as plain Parquet."""
    export_history(spark, arguments.history, arguments.folder, arguments.partitioned)


def _watch_alerts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Alert on each window once the watermark passes it, using the latest days of history as the baseline."""
    settings = _build_metric_settings(arguments)
    history = WindowHistory(spark, arguments.history)
    baseline = compute_baseline_stats(
        history.read(history.dates()[-settings.baseline_days :])
    )
    options = {
        "rules": _read_rules(spark, arguments),
        "delay": timedelta(minutes=arguments.delay_minutes),
    }
    job = EventTimeAlerts(
        spark, arguments.state, baseline, settings=settings, **options
    )
    job.start(
        watch_exports(spark, arguments.folder), arguments.every
    ).awaitTermination()
    print(
        f"{job.alerts.read().count()} alerts and {job.dropped.read().count()} dropped samples so far"
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest daily exports as they arrive in a folder."""
    job = ExportIngest(
        spark,
        arguments.state,
        arguments.store,
        arguments.history,
        **_build_ingest_options(spark, arguments),
    )
    job.start(
        watch_exports(spark, arguments.folder), arguments.every
    ).awaitTermination()


def _watch_folder(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest ad hoc CSV files with any schema as they arrive in a drop folder."""
    options = _build_ingest_options(spark, arguments)
    job = DropFolderIngest(
        spark, arguments.state, arguments.folder, arguments.store, **options
    )
    job.start(job.arrivals(), arguments.every).awaitTermination()


def _index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create an approximate search index on the store. Later writes keep it up to date."""
    CardStore(spark, arguments.store).create_index()


def _delete(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Delete the cards whose ids are listed in a text file, one per line."""
    _print_leftover_folders(
        CardStore(spark, arguments.store).delete(
            spark.read.text(arguments.ids).toDF("doc_id")
        )
    )


def _apply_changes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert batches of cards, then apply deletions, and log the effective changes."""
    updates = arguments.batches and spark.read.schema(CARD_UPDATES).parquet(
        arguments.batches
    )
    deletions = arguments.deletions and spark.read.text(arguments.deletions).toDF(
        "doc_id"
    )
    result = ChangeLog(spark, arguments.log, arguments.store).apply(updates, deletions)
    counts = dict(result.changes.groupBy("change").count().collect())
    summary = ", ".join(
        f"{counts.get(change, 0)} {change}"
        for change in ("inserted", "replaced", "deleted")
    )
    print(f"{summary}; {result.refused.count()} batches refused")
    _print_leftover_folders(result.left_over)


def _repair(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy a corrupted store, restoring metadata from the ids and renormalizing the vectors."""
    new_store, quarantine = repair_store(
        spark, arguments.store, arguments.new_store, arguments.quarantine
    )
    print(
        f"kept {new_store.read().count()} cards and quarantined {quarantine.read().count()}"
    )


def _try_model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compare a text model with the stored vectors on a Parquet table of embedded questions."""
    questions = spark.read.schema(USER_QUESTIONS).parquet(arguments.questions)
    evaluation = evaluate_text_model(questions, arguments.store, arguments.text_model)
    print(
        f"mean reciprocal rank: {evaluation.old_mean_rr} as stored, {evaluation.new_mean_rr} with the candidate"
    )


def _ask(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the answer to one question, along with its source cards."""
    question_cols = {
        name: lit(getattr(arguments, name)).cast("string")
        for name in ("question", *QUESTION_FILTERS)
    }
    question = (
        spark.range(1)
        .toDF("question_id")
        .withColumns({**question_cols, "top_k": lit(arguments.top_k)})
    )
    for row in _generate_answers(question, arguments).collect():
        sources = [
            "\n".join([hit.title, hit.card_text, hit.metadata_json])
            for hit in row.sources or []
        ]
        print(
            row.answer or f"The model failed: {row.error}",
            *sources or ["No cards match."],
            sep="\n\n",
        )


def _answer(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Answer the questions in a Parquet table and write the results to a new Parquet table."""
    _generate_answers(
        spark.read.schema(USER_QUESTIONS).parquet(arguments.questions), arguments
    ).write.parquet(arguments.output)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    result = get_named_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _generate_answers(questions: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    embedded = embed_questions(questions, arguments.text_model)
    options = {
        name: getattr(arguments, name)
        for name in ("where", "use_index", "replies_path", "model_name")
    }
    return answer_questions(
        embedded, arguments.store, arguments.language_model, **options
    )


def _print_leftover_folders(folders: list[str]) -> None:
    for folder in folders:
        print(f"no longer used, but still holding deleted cards: {folder}")


def _read_rules(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    return (
        spark.read.json(arguments.rules, SLO_RULES, mode="FAILFAST")
        if arguments.rules
        else None
    )


def _build_metric_settings(arguments: argparse.Namespace) -> MetricSettings:
    return MetricSettings(
        **{
            name: getattr(arguments, name)
            for name in (*_TUNABLE_SETTINGS, "loose_times")
        }
    )


def _build_ingest_options(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    rules = _read_rules(spark, arguments)
    settings = _build_metric_settings(arguments)
    return {"rules": rules, "load_model": arguments.text_model, "settings": settings}


def _build_parser() -> argparse.ArgumentParser:
    store_options = argparse.ArgumentParser(add_help=False)
    store_options.add_argument(
        "--store", required=True, help="folder of the card store"
    )

    history_options = argparse.ArgumentParser(add_help=False)
    history_options.add_argument(
        "--history", required=True, help="folder of saved windows"
    )

    model_options = argparse.ArgumentParser(add_help=False, parents=[store_options])
    model_options.add_argument(
        "--text-model", type=resolve_name, default=SIGNED_WORDS, metavar="MODULE:LOADER"
    )

    detection_options = argparse.ArgumentParser(add_help=False)
    detection_options.add_argument(
        "--rules", help="service objectives, one JSON object per line"
    )
    detection_options.add_argument(
        "--loose-times",
        action="store_true",
        help="also read times such as 2026-03-08T12:00+0100",
    )
    for name in _TUNABLE_SETTINGS:
        default = getattr(HOURLY_SETTINGS, name)
        detection_options.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    ingest_options = argparse.ArgumentParser(
        add_help=False, parents=[model_options, detection_options]
    )

    answer_options = argparse.ArgumentParser(add_help=False, parents=[model_options])
    answer_options.add_argument(
        "--language-model", type=resolve_name, metavar="MODULE:LOADER"
    )
    answer_options.add_argument(
        "--where", help="a SQL condition on the cards' metadata"
    )
    answer_options.add_argument(
        "--use-index",
        action="store_true",
        help="search approximately, through the store's index",
    )
    answer_options.add_argument(
        "--replies",
        dest="replies_path",
        help="folder of saved replies, which are not asked for again",
    )
    answer_options.add_argument(
        "--model-name",
        help="the name and version under which the model's replies are saved",
    )

    streaming_options = argparse.ArgumentParser(add_help=False)
    streaming_options.add_argument("folder")
    streaming_options.add_argument(
        "--state", required=True, help="folder in which the stream records its progress"
    )
    streaming_options.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )

    parser = argparse.ArgumentParser(prog="gaugebook")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    ingest = add_command("ingest", _ingest, ingest_options)
    ingest.add_argument("csv", help="a CSV file, or a folder of its parts")
    ingest.add_argument(
        "--history", help="folder of saved windows to take baselines from"
    )
    ingest.add_argument(
        "--save-windows",
        action="store_true",
        help="add the export's windows to the history",
    )
    ingest.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the export's day, if its path does not name it",
    )
    ingest.add_argument(
        "--key-report",
        help="folder for each key's history, events and cards in this run",
    )

    add_command("ingest-folder", _ingest_folder, ingest_options).add_argument("folder")

    add_command("import-history", _import_history, history_options).add_argument(
        "folder"
    )

    export = add_command("export-history", _export_history, history_options)
    export.add_argument("folder")
    export.add_argument(
        "--partitioned",
        action="store_true",
        help="write folders date=YYYY-MM-DD, not daily files",
    )

    add_command("watch", _watch, streaming_options, ingest_options, history_options)
    add_command("watch-folder", _watch_folder, streaming_options, ingest_options)

    alerts = add_command(
        "watch-alerts",
        _watch_alerts,
        streaming_options,
        detection_options,
        history_options,
    )
    alerts.add_argument(
        "--delay-minutes",
        type=int,
        default=DEFAULT_WATERMARK_DELAY // timedelta(minutes=1),
    )

    changes = add_command("apply-changes", _apply_changes, store_options)
    changes.add_argument("--log", required=True, help="folder of the change log")
    changes.add_argument(
        "--batches", help="a Parquet table of cards, each with a batch_id"
    )
    changes.add_argument("--deletions", help="a text file with one id on each line")

    add_command("index", _index, store_options)
    add_command("delete", _delete, store_options).add_argument("ids")
    add_command("try-model", _try_model, model_options).add_argument("questions")

    repair = add_command("repair", _repair, store_options)
    repair.add_argument("new_store")
    repair.add_argument("quarantine")

    ask = add_command("ask", _ask, answer_options)
    ask.add_argument("question")
    ask.add_argument("--top-k", type=int, default=DEFAULT_SEARCH_SETTINGS.default_k)
    for name in QUESTION_FILTERS:
        ask.add_argument(f"--{name.replace('_', '-')}")

    answer = add_command("answer", _answer, answer_options)
    answer.add_argument("questions")
    answer.add_argument("output")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser
