import math
import string
from itertools import pairwise, product

import numpy as np
import pytest

from gaugebook.llm import chain_crf, queries
from gaugebook.llm.quality import fit_quality_model, with_quality
from tests.builders import column, records, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_df,
    with_conflicting_columns,
)


def junk(n_words: int, seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(n_words, seed).upper().replace(" ", "$$$ ")


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def line_features(text: str):
    """Yield each line's reference feature vector, computed with plain loops over characters and words."""
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,;:'\"()-",
    ]
    words, start = text.encode().lower().split(), 0
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    for line in text.split("\n"):
        chars = [char if char.isascii() else "a" for char in line + "\n"]
        char_ratios = [
            sum(char in char_class for char in chars) / len(chars)
            for char_class in char_classes
        ]
        word_indices = range(start, start := start + len(line.encode().split()))
        flags = [
            [len(words[i]) <= 3 for i in word_indices],
            [words[i][-1] in b".?!" for i in word_indices],
            [i > 0 and words[i] == words[i - 1] for i in word_indices],
            [words[i : i + 3] in trigrams[:i] for i in word_indices],
        ]
        shape = [
            math.log(len(chars)),
            not word_indices,
            math.log1p(size_of(line) / max(len(word_indices), 1)),
            any(flags[1][-1:]),
        ]
        yield [
            *shape,
            *char_ratios,
            1 - sum(char_ratios),
            *(sum(flag) / (len(word_indices) + 1) for flag in flags),
        ]


def size_of(line: str) -> int:
    return sum(char not in string.whitespace for char in line)


def brute_force_score(text: str, model) -> float:
    """Compute the expected fraction of text in high-quality lines by enumerating all label sequences."""
    features = np.pad(
        (np.array(list(line_features(text))) - model.mean) / model.spread,
        [(1, 1), (0, 0)],
    )
    context_features = np.array(
        [
            [*features[i], *features[i - 1], *features[i + 1], 1]
            for i in range(1, len(features) - 1)
        ]
    )
    paths = np.array(list(product((0, 1), repeat=len(context_features))))
    transition_scores = [
        sum(model.weights["transition"][pair] for pair in pairwise(path))
        for path in paths
    ]
    log_potentials = (
        paths @ context_features @ model.weights["emission"] + transition_scores
    )
    potentials = np.exp(log_potentials - log_potentials.max())
    sizes = list(map(size_of, text.split("\n")))
    return potentials @ paths @ sizes / potentials.sum() / max(sum(sizes), 1)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, (junk, prose)[n % 2](80, n)) for n in range(80)] + [
        (80, None),
        (81, "unlabelled"),
        (None, "no id"),
    ]
    label_rows = [(n, n % 2) for n in range(81)] + [
        (0, 0),
        (81, None),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_model(
        with_conflicting_columns(documents(spark, docs), "quality", "features"),
        labels(spark, label_rows),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    weights = {"emission": rng.normal(size=3), "transition": rng.normal(size=(2, 2))}
    chains = [rng.normal(size=(length, 3)) for length in (1, 7, 2, 5)]
    expected, transitions = [], np.zeros((2, 2))
    for chain in chains:
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        transition_scores = [
            sum(weights["transition"][pair] for pair in pairwise(path))
            for path in paths
        ]
        potentials = np.exp(paths @ chain @ weights["emission"] + transition_scores)
        expected.extend(potentials @ paths / potentials.sum())
        for path, probability in zip(paths, potentials / potentials.sum()):
            np.add.at(transitions, (path[:-1], path[1:]), probability)
    actual = chain_crf.marginals(
        weights, np.vstack(chains), np.array(list(map(len, chains)))
    )
    assert actual[0] == pytest.approx(expected) and actual[1] == pytest.approx(
        transitions
    )


def test_scores_match_brute_force(spark, model):
    rng = np.random.default_rng(1)
    lines = [
        "",
        " \t",
        "la la la la la?",
        "Ka lo mi. KA LO MI!",
        "12,5 (é区域) $",
        prose(12, 1),
        junk(9, 2),
        "x\r",
    ]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 8))) for _ in range(60)]
    # Small random weights keep line probabilities from saturating, so every feature affects the score.
    weights = {
        name: rng.normal(0, 0.05, trained.shape)
        for name, trained in model.weights.items()
    }
    for scoring_model in (model, model._replace(weights=weights)):
        actual = column(
            with_quality(documents(spark, enumerate(texts)), scoring_model),
            "score",
            "doc_id",
        )
        assert actual == pytest.approx(
            [brute_force_score(text, scoring_model) for text in texts], abs=1e-4
        )


def test_score_is_length_weighted_fraction_of_good_lines(spark, model):
    good, bad = prose(120_000, 100), junk(24_000, 101)
    texts = [prose(60, 102), junk(60, 103), f"{good}\n{bad}"]
    actual = records(with_quality(documents(spark, enumerate(texts)), model), "doc_id")
    n_good, n_bad = (len("".join(text.split())) for text in (good, bad))
    assert [row["score"] for row in actual] == pytest.approx(
        [1, 0, n_good / (n_good + n_bad)], abs=0.02
    )
    assert [score > 0.5 for score in actual[2]["line_scores"]] == [True] * 10_000 + [
        False
    ] * 2_000


def test_ambiguous_line_is_classified_by_context(spark, model):
    texts = [
        f"{make_text(24, 1)}\nKa LO$$$ mi TA$$$ nu.\n{make_text(24, 2)}"
        for make_text in (prose, junk)
    ]
    good_doc_scores, bad_doc_scores = column(
        with_quality(documents(spark, enumerate(texts)), model), "line_scores", "doc_id"
    )
    assert good_doc_scores[2] > 0.5 > bad_doc_scores[2]


def test_large_mislabelled_document_does_not_dominate_training(spark):
    docs = [
        *((n, (junk, prose)[n % 2](80, n)) for n in range(80)),
        (80, prose(120_000, 80)),
    ]
    noisy_labels_df = labels(spark, [(n, n % 2) for n in range(81)])
    model = fit_quality_model(
        documents(spark, docs), noisy_labels_df, lines_per_document=12
    )
    test_df = documents(spark, enumerate([prose(60, 102), junk(60, 103)]))
    good_score, bad_score = column(with_quality(test_df, model), "score", "doc_id")
    assert good_score > 0.7 and bad_score < 0.3


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]),
        "Score",
    )
    actual = records(with_quality(docs, model), "doc_id")
    scores = [row["score"] for row in actual]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert (
        scores[-2:] == pytest.approx([scores[EDGE_CASE_TEXTS.index("x")]] * 2)
        and actual[0]["record"] == "mine"
    )


def test_empty_tables(spark, model):
    docs = documents(spark, [(1, "text")])
    assert with_quality(documents(spark, []), model).isEmpty()
    assert column(
        with_quality(docs, fit_quality_model(docs, labels(spark, []))), "score"
    ) == [0.5]


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }
    actual = records(queries.quality_scores(spark, data_dir))
    assert len(actual) == len(read_stored_rows(data_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in actual
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)
