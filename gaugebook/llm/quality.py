"""Score document quality by labelling each line as good or bad with a linear-chain CRF.

Each line is classified from its own features and from the features and labels of the adjacent lines. A document's
score is the expected fraction of its length in good lines. The features describe structure rather than
vocabulary, so one model covers all languages with space-delimited words.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from gaugebook.llm import chain_crf
from gaugebook.llm.arrays import (
    to_list_array,
    flatten_utf8,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)
from gaugebook.llm.columns import make_text_udf, with_struct_fields
from gaugebook.llm.training import Weights, bounded_sample
from gaugebook.llm.words import LOWER_CASE, WindowHashes, WordSequences

# ASCII character classes whose per-line ratios are features. All other ASCII characters count as symbols.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
)
_SYMBOL = len(_CHAR_CLASSES)
_CONTINUATION = len(_CHAR_CLASSES) + 1
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
# Number of runs concatenated into each training chain, and the maximum number of lines per run.
_RUNS_PER_CHAIN, _LINES_PER_RUN = 4, 12


class QualityModel(NamedTuple):
    """CRF weights, plus the mean and scale (``spread``) used to standardise line features."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    lines_per_document: int = 96,
    steps: int = 120,
    seed: int = 0,
) -> QualityModel | None:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Lines inherit their document's label. Runs of lines from different documents are concatenated into chains so
    the model learns label transitions within a text. Null ids, other labels and blank texts are excluded, and
    rows are deduplicated. Returns None if there is no training data.

    Args:
        max_documents: Maximum sample size. Only the sampled ids are broadcast, and only line features are collected.
        lines_per_document: Maximum lines sampled per document, as one contiguous run at a pseudo-random offset.
            This prevents a few very large documents from exhausting memory or dominating the training data.
    """
    if lines_per_document < 1:
        raise ValueError("lines_per_document must be positive")
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("quality")
    ).filter("quality IN (0, 1)")
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_documents,
        seed,
    )
    texts = docs.select("doc_id", col("text").cast("string").alias("text")).filter(
        col("text").rlike(r"\S")
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "quality")
        .distinct()
    )

    def extract_features(texts: pa.Array, hashes: pa.Array) -> tuple:
        lines = _LineFeatures(texts)
        n_sampled = np.minimum(lines.counts, lines_per_document)
        n_skipped = hashes.to_numpy() % (lines.counts - n_sampled + 1)
        sampled_features = lines.features[
            concat_ranges(lengths_to_offsets(lines.counts)[:-1] + n_skipped, n_sampled)
        ]
        return n_sampled, to_list_array(
            sampled_features.ravel(), n_sampled * sampled_features.shape[1]
        )

    hashed_df = examples.withColumn("draw", xxhash64("text", "quality"))
    features_df = with_struct_fields(
        hashed_df,
        make_text_udf(extract_features, "n_lines long, features array<float>")(
            "text", "draw"
        ),
    )
    sample = features_df.drop("text").orderBy("draw").limit(max_documents).toArrow()
    if not len(sample):
        return None
    n_lines = sample["n_lines"].to_numpy()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(n_lines.sum(), -1)
    )
    order, lengths = _shuffle_line_runs(n_lines, np.random.default_rng(seed))
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + np.float32(0.05)
    context_features = _add_context_features(
        (features[order] - mean) / scale, lengths
    ).astype(float)
    line_labels = np.repeat(sample["quality"].to_numpy(), n_lines)[order]
    return QualityModel(
        chain_crf.train(context_features, line_labels, lengths, steps), mean, scale
    )


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` and ``line_scores`` (each line's probability of being good), computed from ``text`` only.

    Lines are split on line feeds and weighted by their non-whitespace character count. Null or blank text scores 0,
    and null is treated as one empty line. Without a model, every line scores 0.5. Rows are scored independently, so
    duplicate rows get identical results and empty input gives empty output. Existing columns with either name are
    overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple:
        lines = _LineFeatures(texts)
        line_scores = np.full(len(lines.sizes), 0.5)
        if model:
            features = _add_context_features(
                (lines.features - model.mean) / model.spread, lines.counts
            )
            line_scores, _ = chain_crf.marginals(model.weights, features, lines.counts)
        text_ids = segment_ids(lines.counts)
        good_chars, total_chars = (
            np.bincount(text_ids, sizes, len(texts))
            for sizes in (line_scores * lines.sizes, lines.sizes)
        )
        return good_chars / np.maximum(total_chars, 1), to_list_array(
            line_scores.astype(np.float32), lines.counts
        )

    score_udf = make_text_udf(score_batch, "score double, line_scores array<float>")
    return with_struct_fields(docs, score_udf(col("text").cast("string")))


class _LineFeatures:
    """Line statistics for a batch: line ``counts`` per text, and non-whitespace ``sizes`` and ``features`` per line."""

    def __init__(self, texts: pa.Array):
        buffer, offsets = flatten_utf8(texts, b"\n")
        ends = np.flatnonzero(buffer == ord("\n"))
        self.counts = np.diff(np.searchsorted(ends, offsets))
        n_classes = _CONTINUATION + 1
        bin_ids = (
            segment_ids(np.diff(ends, prepend=-1)) * n_classes
            + _build_char_class_table()[buffer]
        )
        class_counts = np.bincount(bin_ids, minlength=len(ends) * n_classes).reshape(
            -1, n_classes
        )[:, :_CONTINUATION]
        n_chars = class_counts.sum(axis=1)
        self.sizes = n_chars - class_counts[:, _CHAR_CLASSES.index(string.whitespace)]

        words = WordSequences(texts, LOWER_CASE)
        word_line_ids = np.searchsorted(ends, words.raw_starts)
        n_words = np.bincount(word_line_ids, minlength=len(ends))
        is_last_word = np.diff(word_line_ids, append=len(ends)) > 0
        ends_sentence = np.isin(
            buffer[words.raw_starts + words.lengths - 1], list(b".?!")
        )
        flags = (
            words.lengths <= _SHORT_WORD_BYTES,
            ends_sentence,
            *_flag_repetitions(words),
        )
        self.features = np.column_stack(
            [
                np.log(n_chars),
                n_words == 0,
                np.log1p(self.sizes / np.maximum(n_words, 1)),
                np.bincount(word_line_ids, ends_sentence & is_last_word, len(ends)),
                class_counts / n_chars[:, None],
                *(
                    np.bincount(word_line_ids, flag, len(ends)) / (n_words + 1)
                    for flag in flags
                ),
            ]
        ).astype(np.float32)


def _build_char_class_table() -> np.ndarray:
    """Map each UTF-8 byte to a character class. A non-ASCII character counts once, as a lower-case letter."""
    table = np.repeat(
        [_SYMBOL, _CONTINUATION, _CHAR_CLASSES.index(string.ascii_lowercase)],
        [128, 64, 64],
    )
    for class_id, chars in enumerate(_CHAR_CLASSES):
        table[list(chars.encode())] = class_id
    return table.astype(np.uint8)


def _flag_repetitions(words: WordSequences) -> tuple[np.ndarray, np.ndarray]:
    """Flag words that repeat the previous word, and words that start an n-gram seen earlier in the same text."""
    hashes = WindowHashes(words)
    is_repeated_word, is_repeated_ngram = np.zeros((2, len(words)), bool)
    bigram_starts = words.windows(2)
    ngram_starts = words.windows(_PHRASE_WORDS)
    is_repeated_word[bigram_starts + 1] = hashes.at(bigram_starts, 1) == hashes.at(
        bigram_starts + 1, 1
    )
    ngram_keys = hashes.at(ngram_starts, _PHRASE_WORDS) ^ mix64(
        words.text_of(ngram_starts).view(np.uint64)
    )
    is_repeated_ngram[
        np.delete(ngram_starts, np.unique(ngram_keys, return_index=True)[1])
    ] = True
    return is_repeated_word, is_repeated_ngram


def _add_context_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Extend each line's features with those of the previous and next line in its chain, plus a bias term."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    offsets = lengths_to_offsets(lengths)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.hstack(
        [
            features,
            prev_features,
            next_features,
            np.ones((len(features), 1), features.dtype),
        ]
    )


def _shuffle_line_runs(
    n_lines: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle runs of consecutive lines and return the resulting line order and chain lengths."""
    starts = np.flatnonzero(concat_ranges(0, n_lines) % _LINES_PER_RUN == 0)
    order = rng.permutation(len(starts))
    lengths = np.diff(starts, append=n_lines.sum())[order]
    return concat_ranges(starts[order], lengths), np.add.reduceat(
        lengths, np.arange(0, len(lengths), _RUNS_PER_CHAIN)
    )
