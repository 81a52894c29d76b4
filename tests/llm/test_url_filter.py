"""The URLs here are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from gaugebook.llm import queries
from gaugebook.llm.markov import MAX_BROADCAST_GRAMS, fit_markov_model, with_log_ratio
from gaugebook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
    with_block_probability,
    with_matching_rule,
)
from tests.builders import column, records, read_stored_rows
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.sessions import large_table_config, configured

KEYWORDS_BY_VERDICT = {
    ALLOW: ["news", "library", "science", "recipes"],
    BLOCK: ["casino", "jackpot", "pills", "winnings"],
}
NO_BROADCAST_CONFIG = {MAX_BROADCAST_GRAMS.setting: "0"}


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def make_urls(verdict: str, domain: str, count: int) -> list[str]:
    rng = random.Random(domain)
    return [
        f"https://{'-'.join(rng.choices(KEYWORDS_BY_VERDICT[verdict], k=3))}.{domain}/{n}"
        for n in range(count)
    ]


def brute_force_likelihood(examples: list[str], text: str, order: int) -> float:
    def get_transitions(value: str):
        padded = b"\xff" * order + value.encode() + b"\xff"
        return [
            ([padded[i - n : i] for n in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        transition for example in examples for transition in get_transitions(example)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    log_probs = []
    for contexts, byte in get_transitions(text):
        probability = 1 / 256
        for counts in (
            next_byte_counts[context]
            for context in contexts
            if next_byte_counts[context].total() > 1
        ):
            probability = (counts[byte] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return np.mean(log_probs)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?x=/es/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "x://com/de/a://b\nc": ("com", "/de/a://b\nc", "com/de/", BLOCK),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.telecom/de/": ("É.telecom", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = records(
        with_matching_rule(
            with_conflicting_columns(pages(spark, cases), "host", "rule"),
            queries.URL_RULES,
        ),
        "page_id",
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual
    ] == list(cases.values())
    tied_rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    assert column(
        with_matching_rule(pages(spark, ["http://a.test/ab"]), tied_rules), "verdict"
    ) == [BLOCK]


@pytest.mark.parametrize(
    "settings",
    [{}, NO_BROADCAST_CONFIG, NO_BROADCAST_CONFIG | large_table_config(5)],
    ids=["broadcast", "joined", "salted"],
)
def test_likelihood_ratios_match_brute_force_for_each_join_strategy(spark, settings):
    examples = ["abracadabra", "abra/é", "cadabra", "", "abra/é"], [
        "zebra",
        "zebu",
        "cobra",
    ]
    texts = ["abrac", "zé", "", "a", None, "abra" * 2000, *["zebra"] * 12]
    model, baseline = (
        fit_markov_model(make_df(spark, "address string", zip(corpus)), max_order=3)
        for corpus in examples
    )
    input_df = with_conflicting_columns(
        pages(spark, texts), "string", "ratio", "log_ratio"
    )
    with configured(spark, settings):
        scored_df = with_log_ratio(input_df, col("url"), model, baseline)
        actual = column(scored_df, "log_ratio", "page_id")
    model_scores, baseline_scores = (
        [brute_force_likelihood(corpus, text or "", 3) for text in texts]
        for corpus in examples
    )
    assert scored_df.columns == input_df.columns and actual == pytest.approx(
        np.subtract(model_scores, baseline_scores)
    )


def test_model_counts_ngrams_only_for_repeated_contexts(spark):
    addresses = make_urls(ALLOW, "a.test", 300)
    padded = [b"\xff" * 5 + address.encode() + b"\xff" for address in addresses]
    ngrams = [
        encoded[i - order : i + 1]
        for encoded in padded
        for i in range(5, len(encoded))
        for order in range(6)
    ]
    context_counts = Counter(ngram[:-1] for ngram in ngrams)
    expected = Counter(
        int.from_bytes(b"\x01" + ngram, "big")
        for ngram in ngrams
        if context_counts[ngram[:-1]] > 1
    )
    model = fit_markov_model(make_df(spark, "address string", zip(addresses)))
    assert dict(model.counts.collect()) == expected and model.n_grams == len(expected)
    with configured(spark, NO_BROADCAST_CONFIG):
        assert with_log_ratio(pages(spark, []), col("url"), model, model).isEmpty()


def test_urls_without_matching_rule_are_classified_by_model(spark):
    matched = (
        make_urls(ALLOW, "a.test", 200)
        + make_urls(BLOCK, "b.test", 200)
        + ["http://casino.a.test/"] * 200
    )
    unmatched = make_urls(ALLOW, "c.test", 50) + make_urls(BLOCK, "c.test", 50)
    edge_cases = [
        f"http://news.c.test/{'jackpot-casino-' * 50_000}",
        None,
        "",
        "no scheme",
    ]
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "b.test")]
    actual = records(
        filter_urls(
            with_conflicting_columns(
                pages(spark, matched + unmatched + edge_cases), "verdict"
            ),
            rules,
        ),
        "page_id",
    )
    expected = [ALLOW] * 200 + [BLOCK] * 200 + [ALLOW] * 250 + [BLOCK] * 51
    assert [row["verdict"] for row in actual[:-3]] == expected
    assert len({(row["verdict"], row["block_probability"]) for row in actual[-3:]}) == 1


def test_model_distinguishes_urls_by_query_or_fragment(spark):
    suffixes = {
        "?lang=en": False,
        "#contents": False,
        "?casino=jackpot": True,
        "#pills": True,
    }
    train_rows = [
        (f"http://a.test/{n}{suffix}", is_rejected)
        for n in range(150)
        for suffix, is_rejected in suffixes.items()
    ]
    model = fit_url_model(make_df(spark, "url string, is_rejected boolean", train_rows))
    scored_df = with_block_probability(
        pages(spark, [f"HTTP://A.test/777{suffix}" for suffix in suffixes]), model
    )
    assert column(scored_df, "block_probability", "page_id") == pytest.approx(
        [0, 0, 1, 1], abs=0.1
    )


def test_probabilities_are_calibrated_on_held_out_urls(spark):
    rng = random.Random(0)

    def make_example(is_rejected: bool) -> tuple[str, bool]:
        weights = [
            1 + 2 * (is_rejected == (verdict == BLOCK))
            for verdict in KEYWORDS_BY_VERDICT
            for _ in KEYWORDS_BY_VERDICT[verdict]
        ]
        return (
            f"http://a.test/{'-'.join(rng.choices(sum(KEYWORDS_BY_VERDICT.values(), []), weights, k=7))}",
            is_rejected,
        )

    train_df, test_df = (
        make_df(
            spark,
            "url string, is_rejected boolean",
            [make_example(n % 4 == 0) for n in range(8000)],
        )
        for _ in range(2)
    )
    scored = (
        with_block_probability(test_df, fit_url_model(train_df))
        .toArrow()
        .sort_by("block_probability")
    )
    predicted, observed = (
        np.reshape(scored[name], (5, -1)).mean(1)
        for name in ("block_probability", "is_rejected")
    )
    assert predicted == pytest.approx(observed, abs=0.05) and observed[-1] > 0.8


def test_defaults_to_allow_without_training_data(spark):
    [actual] = records(filter_urls(pages(spark, ["http://casino.test/"]), []))
    assert (actual["rule"], actual["block_probability"], actual["verdict"]) == (
        None,
        0.5,
        ALLOW,
    )
    assert filter_urls(pages(spark, []), queries.URL_RULES).isEmpty()


def test_verdicts_and_model_agree_with_rules_on_stored_pages(spark, data_dir):
    actual = records(queries.url_verdicts(spark, data_dir))
    assert len(actual) == len(read_stored_rows(data_dir, "pages"))
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    for row in actual:
        address = f".{row['host']}{row['path']}"
        matching_rules = [
            rule for rule in verdicts if re.match(rf"[^/]*\.{re.escape(rule)}", address)
        ]
        assert row["rule"] == max(matching_rules, key=len, default=None)
        assert row["verdict"] == verdicts.get(
            row["rule"], BLOCK if row["block_probability"] > 0.5 else ALLOW
        )
    matched = [row for row in actual if row["rule"]]
    assert (
        np.mean(
            [
                (row["block_probability"] > 0.5) == (row["verdict"] == BLOCK)
                for row in matched
            ]
        )
        > 0.85
    )
