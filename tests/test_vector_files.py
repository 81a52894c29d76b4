"""Tests for on-disk storage of intermediate vectors."""

import numpy as np

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import estimate_size_bytes
from gaugebook.schemas import CARDS
from tests.builders import card, column, table


def test_half_precision_embeddings_compress_losslessly_below_float32_size(spark):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(600, 384))
        .astype(np.float16)
        .astype(np.float32)
    )
    materialized_df = materialize(
        table(
            spark, CARDS, [card(f"c{n:03}", vector) for n, vector in enumerate(vectors)]
        )
    )
    assert column(materialized_df, "embedding", "doc_id") == vectors.tolist()
    assert estimate_size_bytes(materialized_df) < 0.7 * vectors.nbytes
