import numpy as np
import pytest
import xxhash

from gaugebook.llm import queries
from gaugebook.llm.simhash import (
    MAX_REPEATED_ROWS,
    TILE_ROWS,
    drop_near_duplicates,
    link_similar_fingerprints,
    near_duplicate_groups,
)
from tests.builders import records, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.sessions import configured, physical_plan


def brute_force_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def component_roots(adjacency: np.ndarray) -> list[int]:
    roots = np.arange(len(adjacency))
    while (
        (next_roots := np.where(adjacency, roots, len(adjacency)).min(axis=1)) < roots
    ).any():
        roots = next_roots
    return roots.tolist()


def within(fingerprints, max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(3, 1024), (3, 16), (1, 1024), (6, 1024)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, tile_rows
):
    rng = np.random.default_rng(max_distance)
    values = [0, 2**64 - 1, *rng.integers(2**64, size=60, dtype=np.uint64).tolist()]
    for _ in range(500):
        flipped_bits = rng.choice(
            64, rng.integers(max_distance, max_distance + 2), replace=False
        ).tolist()
        values.append(
            values[rng.integers(len(values))] ^ sum(1 << bit for bit in flipped_bits)
        )
    values = sorted({*values, *(values[2] ^ mask << 40 for mask in range(120))})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    with configured(spark, {TILE_ROWS.setting: str(tile_rows)}):
        edges = (
            link_similar_fingerprints(
                make_df(spark, "fingerprint long", zip(signed)), max_distance
            )
            .distinct()
            .collect()
        )
    adjacency = np.eye(len(values), dtype=bool)
    for node, root in (map(signed.index, edge) for edge in edges):
        adjacency[node, root] = adjacency[root, node] = True
    assert component_roots(adjacency) == component_roots(within(values, max_distance))


def test_tiling_dense_cluster_preserves_connectivity(spark):
    rng = np.random.default_rng(0)
    values = sorted(
        {
            sum(1 << bit for bit in rng.choice(64, 4, replace=False).tolist())
            for _ in range(2500)
        }
    )
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    with configured(spark, {TILE_ROWS.setting: "128"}):
        edges = (
            link_similar_fingerprints(make_df(spark, "fingerprint long", zip(signed)))
            .distinct()
            .collect()
        )
    adjacency = np.eye(len(values), dtype=bool)
    for node, root in (map(signed.index, edge) for edge in edges):
        adjacency[node, root] = adjacency[root, node] = True
    assert edges and component_roots(adjacency) == component_roots(within(values, 3))


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = prose(100_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "an even tie here",
        "É",
        "é",
        long_text,
        f"{long_text} ending",
    ]
    actual = records(
        near_duplicate_groups(documents(spark, enumerate(texts))), "doc_id"
    )
    fingerprints = list(map(brute_force_fingerprint, texts))
    assert [row["fingerprint"] % 2**64 for row in actual] == fingerprints
    assert [row["component_id"] for row in actual] == component_roots(
        within(fingerprints, 3)
    )
    assert actual[-1]["component_id"] == len(texts) - 2


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (prose(50, seed) for seed in range(3))
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (9, first.upper()),
        (7, second),
        (None, third),
        (None, third),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "copy", "fingerprint", "keeper"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = [(row["doc_id"], row["text"], row["copy"]) for row in records(deduped_df)]
    assert len(actual) == 3 and set(actual) == {
        (7, first, "mine"),
        (7, second, "mine"),
        (None, third, "mine"),
    }


def test_skewed_rows_are_partially_deduplicated_before_shuffle(spark):
    first, second = prose(50, 0), prose(50, 1)
    rows = [
        *((None, first, None, f"source {n % 5}") for n in range(40)),
        *[(9, second)] * 40,
        (3, second),
    ]
    with configured(
        spark,
        {MAX_REPEATED_ROWS.setting: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        deduped_df = drop_near_duplicates(
            with_conflicting_columns(documents(spark, rows), "count")
        )
        assert "row_number(), 1, Partial" in physical_plan(deduped_df)
        actual = [
            (row["doc_id"], row["text"], row["source"])
            for row in records(deduped_df, "doc_id")
        ]
    assert actual == [(3, second, None), (None, first, "source 0")]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_stored_documents_match_brute_force(spark, data_dir):
    docs = sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [brute_force_fingerprint(row["text"]) for row in docs]
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": docs[root]["doc_id"],
        }
        for row, fingerprint, root in zip(
            docs, fingerprints, component_roots(within(fingerprints, 3))
        )
    ]
    assert records(queries.simhash_groups(spark, data_dir), "doc_id") == expected
