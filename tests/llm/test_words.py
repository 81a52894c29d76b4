import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gaugebook.llm.arrays import SLICE_BYTES, iter_text_slices
from gaugebook.llm.words import (
    LOWER_CASE,
    LOWER_CASE_ALPHANUMERIC,
    CASE_SENSITIVE,
    WindowHashes,
    WordSequences,
)

texts_strategy = st.lists(
    st.none() | st.text("aaab_Z9 \n\x0b\x00,É\u00a0区", max_size=40),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None)


@given(texts_strategy)
@hypothesis_settings
def test_tokenization_matches_reference_regexes(texts):
    encoded = [(text or "").encode() for text in texts]
    expected = {
        CASE_SENSITIVE: [re.findall(rb"[^\x20\x09-\x0D]+", text) for text in encoded],
        LOWER_CASE: [
            re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in encoded
        ],
        LOWER_CASE_ALPHANUMERIC: [
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
            for text in encoded
        ],
    }
    for normalization, expected_words in expected.items():
        words = WordSequences(pa.array(["skipped", *texts])[1:], normalization)
        assert words.counts.tolist() == list(map(len, expected_words))
        assert list(words.phrases(words.windows(1), 1)) == sum(expected_words, [])


@given(texts_strategy, st.integers(1, 3))
@example(["a \x00a \x00 \x00\x00"], 1)
@hypothesis_settings
def test_window_hashes_are_equal_iff_words_are_equal(texts, length):
    pairs = set()
    for batch in (texts, ["a long word: aaaaaaaaaaaaaaaaaaab", *reversed(texts)]):
        words = WordSequences(pa.array(batch, pa.string()), CASE_SENSITIVE)
        positions = words.windows(length)
        pairs |= set(
            zip(
                words.phrases(positions, length),
                WindowHashes(words).at(positions, length).tolist(),
            )
        )
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@given(texts_strategy, st.randoms())
@hypothesis_settings
def test_flags_round_trip_through_spans_and_flagged_words_are_removed(texts, rng):
    words = WordSequences(pa.array(texts, pa.string()), CASE_SENSITIVE)
    flags = np.array([rng.random() < 0.6 for _ in range(len(words))], bool)
    assert words.in_spans(words.spans(flags)).tolist() == flags.tolist()
    keep_flags = iter(~flags)
    expected = [
        [word for word in (text or "").encode().split() if next(keep_flags)]
        for text in texts
    ]
    assert [
        text.encode().split() for text in words.without(flags).to_pylist()
    ] == expected


def test_slices_cover_all_rows_and_end_after_a_long_text():
    texts = pa.array(["a", None, "b" * 3 * SLICE_BYTES, "c", ""])
    assert list(iter_text_slices(texts)) == [slice(0, 3), slice(3, 5)]
