import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from gaugebook.llm.fingerprints import (
    damped_count,
    fingerprint_similarity,
    weighted_fingerprints,
)
from tests.builders import column, records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.sessions import physical_plan

# Term frequencies for pairs of texts. The first pair shares the same terms and differs only in their weights.
COUNTS = [
    ([1, 20, 3], [20, 1, 3]),
    ([1] * 10 + [0] * 5, [0] * 5 + [1] * 10),
    ([8, 8], [2, 2]),
    ([4, 0], [0, 4]),
]
# Term weighting functions as (Spark, plain Python) pairs. The last pair yields weights both below and above 1.
WEIGHTS = [
    (damped_count, lambda n: n and 1 + math.log(n)),
    (lambda count: count, float),
    (lambda count: count / 10, lambda n: n / 10),
]


def reference_ioffe_samples(text, weight_fn, n_bands):
    """Return each sample's selected (term, step) under Ioffe's consistent weighted sampling.

    Follows the published algorithm, using the same random numbers as the library.
    """
    rng = random.Random(0)
    sample_salts = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(16)]
    band_salts = [rng.getrandbits(63) for _ in range(n_bands)]
    term_counts = Counter(text.lower().encode().split())

    def hash_to_uniforms(term, salt):
        bits = xxh64_intdigest(
            (xxh64_intdigest(term, 42) ^ salt).to_bytes(8, "little"), 42
        )
        return [(half + 0.5) / 2**32 for half in divmod(bits, 2**32)]

    def score_term(term, first_salt, second_salt):
        (u, v), (x, y) = hash_to_uniforms(term, first_salt), hash_to_uniforms(
            term, second_salt
        )
        r = -math.log(u) - math.log(v)
        c = -math.log(x) - math.log(y)
        beta = -math.log(u) / r
        step = math.floor(math.log(weight_fn(term_counts[term])) / r + beta)
        return c / (math.exp(r * (step - beta)) * math.exp(r)), term, step

    salt_pairs = [
        (band ^ first, band ^ second)
        for band in band_salts
        for first, second in sample_salts
    ]
    return [
        min(score_term(term, *pair) for term in term_counts)[1:] for pair in salt_pairs
    ]


@pytest.mark.parametrize(("weight", "expected_weight"), WEIGHTS)
def test_sample_collisions_match_reference_sampler(spark, weight, expected_weight):
    texts = [
        prose(n_words, seed)
        for seed in range(2)
        for n_words in (1, 2, 9, 60, 80, 700, 900, 1500, 2500)
    ]
    texts += ["ka " * n + "lo" for n in (1, 2, 3, 10, 50)]
    result_df = weighted_fingerprints(
        documents(spark, enumerate(texts)), n_samples=40, weight=weight
    )
    samples = [
        re.findall("....", fingerprint)
        for fingerprint in column(result_df, "fingerprint", "doc_id")
    ]
    expected = [
        reference_ioffe_samples(text, expected_weight, n_bands=3)[:40] for text in texts
    ]

    def get_first_match_indices(samples_by_text):
        return [
            [sample.index(value) for value in sample]
            for sample in zip(*samples_by_text)
        ]

    assert get_first_match_indices(samples) == get_first_match_indices(expected)


@pytest.mark.parametrize(("weight", "expected_weight"), WEIGHTS)
def test_collision_rate_approximates_weighted_jaccard_similarity(
    spark, weight, expected_weight
):
    trial_counts = [
        (trial, counts) for pair in COUNTS for trial in range(600) for counts in pair
    ]
    texts = [
        " ".join(f"t{trial}-{term} " * n for term, n in enumerate(counts))
        for trial, counts in trial_counts
    ]
    result_df = weighted_fingerprints(
        documents(spark, enumerate(texts)), n_samples=8, weight=weight
    )
    samples = np.array(
        [
            re.findall("....", fingerprint)
            for fingerprint in column(result_df, "fingerprint", "doc_id")
        ]
    )
    rates = (samples[::2] == samples[1::2]).reshape(len(COUNTS), -1).mean(axis=1)
    weights = [np.vectorize(expected_weight, [float])(pair) for pair in COUNTS]
    assert rates == pytest.approx(
        [pair.min(axis=0).sum() / pair.max(axis=0).sum() for pair in weights], abs=0.025
    )


def test_handles_edge_case_rows(spark):
    long_text = "filler " * 100_000
    texts = [*EDGE_CASE_TEXTS, "b A a", "a\nB  a", long_text, long_text + prose(50, 1)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (4, "x"), (None, "x"), (None, "y")]),
        "term",
        "weight",
    )
    result_df = weighted_fingerprints(docs, n_samples=8)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
    rows = records(result_df, "doc_id")
    fingerprints = [row["fingerprint"] for row in rows]
    assert Counter(row["doc_id"] for row in rows) == Counter(
        [*range(len(texts)), None, None]
    )
    assert (
        fingerprints[:3] == ["0" * 32] * 3
        and len(set(fingerprints[2 : len(EDGE_CASE_TEXTS)])) == len(EDGE_CASE_TEXTS) - 2
    )
    reordered, recased, without_suffix, with_suffix, *without_id = fingerprints[
        len(EDGE_CASE_TEXTS) :
    ]
    assert (
        reordered == recased
        and without_suffix != with_suffix
        and fingerprints[4] in without_id
    )


def test_handles_conflicting_key_name_and_empty_input(spark):
    docs = documents(spark, [(1, "a")]).withColumnRenamed("doc_id", "term")
    assert column(weighted_fingerprints(docs, ["term"], n_samples=1), "term") == [1]
    assert weighted_fingerprints(documents(spark, []), n_samples=1).isEmpty()


def test_similarity_counts_only_exact_sample_matches(spark):
    others = ["aaaabbbb", "aaaabbbc", "bbbbaaaa", None]
    result_df = spark.range(1).select(
        *(
            fingerprint_similarity(lit("aaaabbbb"), lit(other).cast("string"))
            for other in others
        )
    )
    assert tuple(result_df.first()) == (1, 0.5, 0, None)
