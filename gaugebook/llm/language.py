"""Identify the language of documents with a byte-level convolutional network.

The network is trained on a bounded sample and has a few thousand weights, which are serialised in the task closure.
Inference runs over every window of every text within its partition, without a shuffle.
"""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
)

from gaugebook.llm import byte_network
from gaugebook.llm.byte_network import WINDOW_BYTES, extract_byte_windows
from gaugebook.llm.columns import make_text_udf, with_struct_fields
from gaugebook.llm.foreign_text import generate_foreign_texts
from gaugebook.llm.training import Weights, bounded_sample

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: Weights


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 4000,
    windows_per_document: int = 12,
    max_languages: int = 200,
    can_reject: bool = False,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Rows with a null ``lang`` or no letters are dropped, and duplicate rows count once. If no rows remain,
    the model has no languages.

    Args:
        max_documents: Maximum sample size, split equally across languages.
        windows_per_document: Maximum number of training windows per text, evenly spaced.
        max_languages: If there are more labels, those with the most distinct texts are kept, with a warning.
        can_reject: Also train an ``und`` class on random text in other scripts and in encodings such as base64.
            Without it, any text with a letter is assigned a trained language. Even with it, an unknown language
            in a known script is assigned a trained language.
    """
    examples = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).toDF("lang", "text")
    valid_df = examples.filter(col("lang").isNotNull() & _has_letter(col("text")))
    sampled_df = bounded_sample(
        valid_df, max_documents, seed, per="lang", max_values=max_languages
    )
    n_bytes = octet_length("text").cast("long")
    n_windows = least(ceil(n_bytes / WINDOW_BYTES), lit(windows_per_document))

    def extract_window(index: Column) -> Column:
        start = (index * n_bytes / n_windows).cast("int") + 1
        return col("text").cast("binary").substr(start, lit(WINDOW_BYTES))

    window_col = explode(
        transform(sequence(lit(0), n_windows - 1), extract_window)
    ).alias("window")
    sample = sampled_df.select("lang", window_col).toArrow()
    if not len(sample):
        return LanguageModel([], {})
    sample = sample.sort_by([("lang", "ascending"), ("window", "ascending")])
    if can_reject:
        sample = pa.concat_tables([sample, _generate_foreign_windows(sample, seed)])
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, row_idx = extract_byte_windows(sample["window"].combine_chunks())
    is_first_window = np.diff(row_idx, prepend=-1) > 0
    return LanguageModel(
        languages.tolist(),
        byte_network.train(
            windows[is_first_window], class_ids, len(languages), steps, seed
        ),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its ``text``.

    The score is the predicted language's mean probability over all windows, weighted by letter count, so it is
    low for ambiguous and mixed-language texts. Ties go to the first language in code point order. Null texts,
    texts without letters, and all texts under a model with no languages get ``und`` and 0. Rows are classified
    independently, so duplicates get identical results, and empty input produces empty output. Existing columns
    with these two names are replaced.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, that ``with_language`` assigns to one of ``languages`` with at least ``min_score``.

    By default, every trained language except ``und`` is allowed.
    """
    allowed_languages = list(
        set(model.languages) - {UNDETERMINED} if languages is None else languages
    )
    predictions = with_language(docs.select("text", struct("*").alias("row")), model)
    return predictions.filter(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    ).select("row.*")


def _generate_foreign_windows(sample: pa.Table, seed: int) -> pa.Table:
    """Generate ``und`` training windows, matching the average number of windows per language."""
    windows_by_language = (
        sample.group_by("lang")
        .aggregate([("window", "list")])["window_list"]
        .to_pylist()
    )
    language_samples = (
        b" ".join(windows).decode(errors="ignore") for windows in windows_by_language
    )
    texts = generate_foreign_texts(
        language_samples, len(sample) // len(windows_by_language), WINDOW_BYTES, seed
    )
    windows = [text.encode()[:WINDOW_BYTES] for text in texts]
    return pa.table([[UNDETERMINED] * len(windows), windows], schema=sample.schema)


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    def classify(
        texts: pa.Array, has_letter: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        windows, text_idx = extract_byte_windows(texts)
        n_letters = (
            ((windows >= ord("a")) & (windows <= ord("z"))) | (windows > 127)
        ).sum(axis=1)
        weighted_probs = (
            byte_network.predict(model.weights, windows) * n_letters[:, None]
        )
        totals = np.stack(
            [np.bincount(text_idx, column, len(texts)) for column in weighted_probs.T],
            axis=1,
        )
        is_classifiable = has_letter.to_numpy(zero_copy_only=False)
        predictions = np.array(model.languages, object)[totals.argmax(axis=1)]
        score = np.divide(
            totals.max(axis=1),
            totals.sum(axis=1),
            out=np.zeros(len(texts)),
            where=is_classifiable,
        )
        return np.where(is_classifiable, predictions, UNDETERMINED), score

    text = col("text").cast("string")
    return make_text_udf(classify, "lang_pred string, score double")(
        text, _has_letter(text)
    )
