"""Batched language model calls with retries, producing an answer or an error for every prompt."""

import time
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugebook.cluster.sizing import get_target_parallelism
from gaugebook.models import LanguageModel, LanguageModelLoader, once_per_worker
from gaugebook.settings import DEFAULT_ANSWER_SETTINGS, AnswerSettings


class Reply(NamedTuple):
    """The model's ``answer`` to a prompt, or the ``error`` from the last attempt."""

    answer: str | None
    error: str | None


def ask_model(
    prompts: DataFrame,
    load_model: LanguageModelLoader,
    settings: AnswerSettings = DEFAULT_ANSWER_SETTINGS,
) -> DataFrame:
    """Send each ``prompt`` to the model and return its ``answer`` or ``error``, keyed by ``prompt_digest``.

    Materialize the result, or every action calls the model again. Calls are expensive relative to their data size,
    so the prompts are repartitioned evenly across all cores. A failure to load the model fails the task, because it
    is not specific to any prompt.
    """
    load_model = once_per_worker(prompts.sparkSession, load_model)

    def answer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), settings.prompts_per_call):
                chunk = batch.slice(start, settings.prompts_per_call)
                reply_columns = zip(
                    *call_model_with_retries(
                        load_model(), chunk["prompt"].to_pylist(), settings
                    )
                )
                columns = [
                    chunk["prompt_digest"],
                    *(pa.array(column, pa.string()) for column in reply_columns),
                ]
                yield pa.record_batch(columns, ["prompt_digest", *Reply._fields])

    repartitioned = prompts.select("prompt_digest", "prompt").repartition(
        get_target_parallelism(prompts)
    )
    return repartitioned.mapInArrow(
        answer_partition, "prompt_digest string, answer string, error string"
    )


def call_model_with_retries(
    model: LanguageModel, prompts: list[str], settings: AnswerSettings
) -> list[Reply]:
    """Send the prompts as one batch, then retry failures individually so that a bad prompt cannot fail the others."""
    replies = _call_model(model, prompts, settings.temperature)
    for retry in range(settings.max_retries):
        failed_indices = [index for index, reply in enumerate(replies) if reply.error]
        if not failed_indices:
            break
        time.sleep(settings.retry_seconds * 2**retry)
        for index in failed_indices:
            [replies[index]] = _call_model(
                model, [prompts[index]], settings.temperature
            )
    return replies


def _call_model(
    model: LanguageModel, prompts: list[str], temperature: float
) -> list[Reply]:
    try:
        answers = list(model(prompts, temperature))
        if len(answers) != len(prompts):
            raise ValueError("a language model must return one answer for each prompt")
    except Exception as error:
        return [Reply(None, _sanitize_utf8(f"{type(error).__name__}: {error}"))] * len(
            prompts
        )
    return [
        (
            Reply(_sanitize_utf8(answer), None)
            if isinstance(answer, str) and answer
            else Reply(None, "the model gave no text")
        )
        for answer in answers
    ]


def _sanitize_utf8(text: str) -> str:
    """Replace characters that UTF-8 cannot encode, such as a lone surrogate in a truncated reply."""
    return text.encode(errors="replace").decode()
