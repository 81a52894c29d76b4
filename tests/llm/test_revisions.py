import re

import pytest
from pyspark.sql.functions import col

from gaugebook.llm.revisions import compute_revision_similarity, with_next_text
from tests.builders import records
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.sessions import physical_plan

STRING_ID_DOCS = [
    *((f"é'{n}", f"text {n}") for n in range(60)),
    *(("twice", text) for text in "bab"),
    (None, "z"),
    (None, None),
]


@pytest.mark.parametrize(
    "rows",
    [STRING_ID_DOCS, STRING_ID_DOCS[-2:], []],
    ids=["strings", "only nulls", "none"],
)
def test_next_text_is_ordered_by_id_desc_nulls_last_then_by_text(spark, rows):
    by_text = sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=lambda row: row[1]
    )
    ordered = sorted(
        by_text, key=lambda row: (row[0] is not None, row[0] or ""), reverse=True
    )
    expected = [
        (*row, next_row[1]) for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    paired_df = with_next_text(
        with_conflicting_columns(
            make_df(spark, "doc_id string, text string", rows), "place", "id_range"
        )
    )
    actual = (
        paired_df.where("NOT is_borrowed")
        .select("doc_id", "text", "next_text")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_similarities_match_when_edited_text_equals_next_text(spark):
    paired_df = with_next_text(
        make_df(spark, "doc_id string, text string", STRING_ID_DOCS)
    )
    similarity_df = compute_revision_similarity(paired_df, col("next_text"))
    actual = records(similarity_df)
    assert len(actual) == len(STRING_ID_DOCS) and all(
        row["near_edited"] == row["near_next"] for row in actual
    )
    assert [row["doc_id"] for row in actual if row["near_next"] == 1] == ["twice"]
    assert not re.search("Python|Pandas|Arrow", physical_plan(similarity_df))
