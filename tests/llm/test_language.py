import base64
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from gaugebook.llm import byte_network, queries
from gaugebook.llm.language import fit_language_model, filter_by_language, with_language
from gaugebook.llm.training import bounded_sample
from tests.builders import column, records, read_stored_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(60, seed, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [(1, None, "dd"), (2, "1234", "ee"), (3, prose(60, 0), None)]
    return fit_language_model(
        documents(spark, rows + rows[:5] + invalid_rows), steps=150
    )


def test_predicts_language_for_unseen_mixed_and_edge_case_texts(spark, model):
    mixed_text = f"{prose(30_000, 1, 'aa')} {prose(60_000, 2, 'bb')}"
    texts = [
        *(prose(8, 99, language) for language in SYLLABLES),
        prose(8, 99).upper(),
        mixed_text,
        None,
        "",
        "12 ?! 🛰",
    ]
    predictions = records(
        with_language(documents(spark, enumerate(texts)), model), "doc_id"
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row["lang_pred"] for row in predictions] == [
        "aa",
        "bb",
        "cc",
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [row["score"] for row in predictions] == pytest.approx(
        [1, 1, 1, 1, 0.75, 0, 0, 0], abs=0.05
    )


def test_filter_returns_matching_rows_unchanged(spark, model):
    mixed_text = " ".join(
        prose(n_words, 1, language)
        for language, n_words in zip(SYLLABLES, (300, 200, 150))
    )
    rows = [
        (1, prose(20, 1), "wrong"),
        (1, prose(20, 1), "wrong"),
        (2, prose(20, 1, "bb")),
        (3, mixed_text),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id <= 2"))
    assert column(filter_by_language(docs, model, ["bb"]), "doc_id") == [2]


def test_scores_match_naive_convolution(spark, model):
    embedding, filters, filter_bias, output, output_bias = model.weights.values()

    def compute_expected_score(text: str) -> float:
        data, weighted_probs = text.encode().lower(), 0
        for start in range(0, len(data), 60):
            window = data[start : start + 64].ljust(64, b"\0")
            conv_outputs = [
                embedding[list(window[pos : pos + 5])].ravel() @ filters
                for pos in range(60)
            ]
            exp_logits = np.exp(
                np.maximum(np.max(conv_outputs, axis=0) + filter_bias, 0) @ output
                + output_bias,
                dtype=float,
            )
            weighted_probs += (
                exp_logits
                / exp_logits.sum()
                * sum(chr(byte).islower() or byte > 127 for byte in window)
            )
        return weighted_probs.max() / weighted_probs.sum()

    texts = [
        *EDGE_CASE_TEXTS[4:],
        f"{prose(30, 5)} {prose(20, 5, 'bb')} {prose(9, 5, 'cc')}",
    ]
    actual = column(
        with_language(documents(spark, enumerate(texts)), model), "score", "doc_id"
    )
    assert actual == pytest.approx(list(map(compute_expected_score, texts)), abs=1e-4)


def test_training_is_robust_to_duplicates_empty_texts_and_noisy_labels(spark):
    clean_df = documents(
        spark,
        [
            (n, prose(60, n, language), language)
            for language in SYLLABLES
            for n in range(40)
        ],
    )
    duplicates_df = spark.range(600_000).selectExpr(
        "id", "if(id % 2 = 0, 'kalo', '')", "if(id % 2 = 0, 'aa', 'bb')", "null"
    )
    noisy_labels_df = spark.range(6000).selectExpr(
        "id", "concat('stray ', id)", "concat('label ', id)", "null"
    )
    with pytest.warns(UserWarning, match="200 commonest values of lang"):
        fitted_model = fit_language_model(
            clean_df.union(duplicates_df).union(noisy_labels_df), steps=150
        )
    assert with_language(clean_df, fitted_model).filter("lang_pred != lang").isEmpty()


def test_unseen_scripts_and_encoded_data_can_be_rejected(spark):
    train_rows = [
        (seed, prose(60, seed, language), language)
        for language in ("aa", "bb")
        for seed in range(60)
    ]
    unknown_texts = [
        "今天的天气很好，我们一起去公园散步吧。",
        "Сегодня хорошая погода, пойдём гулять.",
        "الطقس جميل اليوم فلنذهب إلى الحديقة",
    ]
    unknown_texts += [base64.b64encode(zlib.compress(prose(90, 0).encode())).decode()]
    input_df = documents(
        spark,
        enumerate(
            [
                prose(4, 98),
                prose(300, 99, "bb"),
                f"{prose(50, 97)} {unknown_texts[0]}",
                *unknown_texts,
            ]
        ),
    )
    filtered_df = filter_by_language(
        input_df,
        fit_language_model(documents(spark, train_rows), can_reject=True, steps=300),
    )
    assert column(filtered_df, "doc_id") == [0, 1, 2]


def test_ties_resolve_to_first_language(spark, model):
    zeroed_model = model._replace(
        weights={name: 0 * values for name, values in model.weights.items()}
    )
    [prediction] = records(
        with_language(documents(spark, [(1, prose(9, 1, "cc"))]), zeroed_model)
    )
    assert (prediction["lang_pred"], prediction["score"]) == (
        "aa",
        pytest.approx(1 / 3),
    )


def test_empty_tables(spark, model):
    assert with_language(documents(spark, []), model).isEmpty()
    untrained_model = fit_language_model(documents(spark, []))
    assert column(
        with_language(documents(spark, [(1, "text")]), untrained_model), "lang_pred"
    ) == ["und"]


def test_gradients_match_finite_differences():
    windows, labels = byte_network.extract_byte_windows(
        pa.array([prose(20, 0, language) for language in SYLLABLES])
    )
    weights = {
        name: values.astype(float)
        for name, values in byte_network.train(windows, labels, 3, 1, 0).items()
    }
    rng = np.random.default_rng(0)

    def compute_loss(overrides):
        return -np.log(
            byte_network.predict(weights | overrides, windows)[
                np.arange(len(windows)), labels
            ]
        ).mean()

    for name, gradient in byte_network.loss_gradients(weights, windows, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (weights[name] != 0)
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "kind", when(col("id") < 3, "rare").otherwise("common")
    )
    first, second = (
        column(bounded_sample(df.repartition(n), 40, 0, per="kind"), "id")
        for n in (1, 5)
    )
    assert first == second and first[:3] == [0, 1, 2] and len(first) == 23


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["text"] and row["lang"]
        for row in read_stored_rows(data_dir, "documents")
    }
    predictions = records(queries.predicted_languages(spark, data_dir))
    assert len(predictions) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"] and labels[row["doc_id"]]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )
