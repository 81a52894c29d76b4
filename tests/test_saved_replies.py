"""Tests for model call failures, retries and resumption. All prompts, replies and failures are synthetic."""

import hashlib
import uuid
from collections import Counter
from unittest.mock import patch

import pytest

from gaugebook.jobs.answering import answer_questions
from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search import model_calls
from gaugebook.settings import AnswerSettings
from gaugebook.sources import replies
from gaugebook.sources.store import CardStore
from tests.builders import card, column, question, records, table
from tests.stops import Stopped

NO_RETRY_DELAY_SETTINGS = AnswerSettings(retry_seconds=0, prompts_per_call=3)


def make_recording_model(log_dir, failing: tuple[str, ...] = ()):
    """Return a loader for a fake model that logs each call to a file in a new `log_dir` and raises on `failing` questions."""
    log_dir.mkdir()

    def model(prompts, temperature):
        questions = [prompt.partition("Question: ")[2].split()[0] for prompt in prompts]
        (log_dir / uuid.uuid4().hex).write_text(" ".join(questions))
        if set(questions) & set(failing):
            raise TimeoutError("made up")
        return [f"about {text}" for text in questions]

    return lambda: model


def count_recorded_questions(log_dir) -> Counter:
    questions_by_call = [file.read_text().split() for file in log_dir.iterdir()]
    assert all(
        len(questions) <= NO_RETRY_DELAY_SETTINGS.prompts_per_call
        for questions in questions_by_call
    )
    return Counter(text for questions in questions_by_call for text in questions)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    store = CardStore(spark, tmp_path_factory.mktemp("store"))
    store.write(table(spark, CARDS, [card("only")]))

    def get_answers(
        n_questions: int, load_model, settings=NO_RETRY_DELAY_SETTINGS, **kwargs
    ):
        questions_df = table(
            spark,
            USER_QUESTIONS,
            [
                question(n, question=f"q{n % n_questions}")
                for n in range(2 * n_questions)
            ],
        )
        answers_df = answer_questions(
            questions_df, store.path, load_model, wording=settings, **kwargs
        )
        return answers_df.filter(f"question_id < {n_questions}")

    return get_answers


def test_failed_prompts_are_retried_individually_with_backoff():
    attempts = Counter()

    def model(prompts, temperature):
        attempts.update(prompts)
        if "bad" in prompts or ("flaky" in prompts and attempts["flaky"] < 3):
            raise OSError("made up")
        return [
            {"mute": "", "cut": "\ud83d"}.get(prompt, prompt.upper())
            for prompt in prompts
        ]

    with patch.object(model_calls.time, "sleep") as mock_sleep:
        actual = model_calls.call_model_with_retries(
            model, ["good", "bad", "flaky", "mute", "cut"], AnswerSettings()
        )
    assert [reply.answer for reply in actual] == ["GOOD", None, "FLAKY", None, "?"]
    assert [reply.error for reply in actual] == [
        None,
        "OSError: made up",
        None,
        "the model gave no text",
        None,
    ]
    assert (attempts["good"], attempts["bad"]) == (2, 3) and [
        call.args for call in mock_sleep.call_args_list
    ] == [(1,), (2,)]


def test_failing_prompt_does_not_affect_other_answers(ask, tmp_path, caplog):
    actual = records(
        ask(6, make_recording_model(tmp_path / "calls", failing=("q1",))), "question_id"
    )
    assert [row["answer"] for row in actual] == [
        "about q0",
        None,
        *(f"about q{n}" for n in range(2, 6)),
    ]
    assert (
        actual[1]["error"] == "TimeoutError: made up"
        and "failed on 1 prompts" in caplog.text
    )


def test_rerun_sends_only_prompts_without_cached_answer_from_same_model(ask, tmp_path):
    cache_options = {"replies_path": tmp_path / "replies", "model_name": "first"}
    ask(
        20,
        make_recording_model(tmp_path / "outage", failing=("q1", "q2")),
        **cache_options,
    )
    answers_df = ask(21, make_recording_model(tmp_path / "rerun"), **cache_options)
    assert (
        count_recorded_questions(tmp_path / "rerun") == {"q1": 1, "q2": 1, "q20": 1}
        and count_recorded_questions(tmp_path / "outage")["q1"] == 3
    )
    assert column(answers_df, "outcome", "question_id") == [
        "reused",
        "retried",
        "retried",
        *["reused"] * 17,
        "new",
    ]
    assert column(answers_df, "answer", "question_id") == [
        f"about q{n}" for n in range(21)
    ]
    assert set(
        column(
            ask(21, make_recording_model(tmp_path / "idle"), **cache_options), "outcome"
        )
    ) == {"reused"}

    ask(
        2,
        make_recording_model(tmp_path / "other"),
        **cache_options | {"model_name": "second"},
    )
    ask(
        2,
        make_recording_model(tmp_path / "warmer"),
        AnswerSettings(temperature=1),
        **cache_options,
    )
    assert [
        len(count_recorded_questions(tmp_path / name))
        for name in ("idle", "other", "warmer")
    ] == [0, 2, 2]
    with pytest.raises(ValueError, match="give the model a name"):
        ask(
            2,
            make_recording_model(tmp_path / "nameless"),
            replies_path=tmp_path / "replies",
        )


def test_interrupted_run_resumes_from_saved_batches(ask, tmp_path):
    batch_settings = AnswerSettings(prompts_per_call=3, prompts_per_save=10)
    batch_calls = []
    cache_options = {"replies_path": tmp_path / "replies", "model_name": "any"}

    def interrupt_third_batch(*args):
        batch_calls.append(args)
        if len(batch_calls) == 3:
            raise Stopped
        return model_calls.ask_model(*args)

    with patch.object(replies, "ask_model", interrupt_third_batch), pytest.raises(
        Stopped
    ):
        ask(
            30,
            make_recording_model(tmp_path / "before"),
            batch_settings,
            **cache_options,
        )
    assert None not in column(
        ask(
            30,
            make_recording_model(tmp_path / "after"),
            batch_settings,
            **cache_options,
        ),
        "answer",
    )
    counts_before = count_recorded_questions(tmp_path / "before")
    counts_after = count_recorded_questions(tmp_path / "after")
    assert (
        counts_before
        and counts_after
        and counts_before + counts_after == {f"q{n}": 1 for n in range(30)}
    )
