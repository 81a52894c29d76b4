"""Check the per-task Python memory usage of a search."""

import tracemalloc

import numpy as np

from gaugebook.schemas import CARDS, USER_QUESTIONS
from gaugebook.search.matrices import paired_squared_distances
from gaugebook.search.retrieval import question_hits
from tests.builders import table


def test_distances_for_many_tied_pairs_use_bounded_memory():
    vectors = np.eye(384)
    row_indices = np.arange(50_000) % 384
    tracemalloc.start()
    distances = paired_squared_distances(
        vectors, vectors, row_indices, (row_indices + 1) % 384
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (distances == 2).all() and peak_bytes < 8 * 2**20
