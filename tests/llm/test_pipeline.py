"""The documents and the card number here are made up for the tests."""

import pytest

import corpus_pipeline
from gaugebook.cluster.scratch import materialize
from gaugebook.llm.pseudonyms import SECRET_SETTING
from gaugebook.sources.tables import table_path
from tests.builders import column, records
from tests.llm.corpus import documents, prose, make_df, with_conflicting_columns
from tests.sessions import configured

CARD = "4111111111111111"
QUESTION = prose(15, 500)
LONG_TEXT = prose(90_000, 501)
CLEAN_DOCS = [
    (n, prose(80, n, language), language, f"source {n % 2}")
    for n, language in enumerate(["aa", "bb", "aa"] * 6)
]
DIRTY_DOCS = [
    (100, None, "aa", "source 0"),
    (101, "", "aa", "source 0"),
    (102, "12345 ?!", None, None),
    (103, LONG_TEXT, "aa", "source 0"),
    (104, f"{LONG_TEXT} ka", "aa", "source 1"),
    (105, *CLEAN_DOCS[0][1:]),
    CLEAN_DOCS[1],
    (106, f"{prose(40, 502)} {QUESTION.upper()}", "aa", "source 1"),
    (107, prose(80, 504, "cc"), None, "source 1"),
    (None, f"{prose(40, 503)} {CARD}", None, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        table_path(tmp_path, "benchmark")
    )
    with configured(spark, {SECRET_SETTING: "made-up secret"}):
        yield str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, folder):
    input_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + DIRTY_DOCS),
        "score",
        "fingerprint",
        "n_hit",
        "pii_kinds",
        "target",
    )
    results = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    _, identified_df, deduped_df, decontaminated_df, pseudonymized_df, mixed_df = (
        results
    )
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])

    clean_ids = list(range(len(CLEAN_DOCS)))
    assert column(identified_df, "doc_id") == [
        0,
        1,
        *clean_ids[1:],
        103,
        104,
        105,
        106,
        None,
    ]
    assert column(deduped_df, "doc_id") == [*clean_ids, 103, 106, None]
    assert column(decontaminated_df, "doc_id") == [*clean_ids, 103, None]
    (*rows_before, card_row), (*rows_after, pseudonymized_row) = records(
        decontaminated_df, "doc_id"
    ), records(pseudonymized_df, "doc_id")
    assert rows_before == rows_after and {row["score"] for row in rows_after} == {
        "mine"
    }
    assert (
        pseudonymized_row["text"][:-16] == card_row["text"][:-16]
        and CARD not in pseudonymized_row["text"]
    )
    assert column(mixed_df.filter("source IS NULL"), "epoch") == [1, 2, 3]
    assert column(mixed_df.filter("source = 'source 1'"), "doc_id") == sorted(
        clean_ids[1::2] * 3
    )


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(table_path(folder, "documents"))
    result = corpus_pipeline.run(spark, folder)
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "epoch",
    ]
