"""Allow or block pages by URL rules, falling back to a classifier trained on the URLs that match a rule.

One character-level Markov model is fitted to the accepted URLs and another to the rejected URLs. A URL's score is
its per-character log-likelihood ratio. Platt scaling (Platt, 1999), fitted on URLs held out from both models,
converts that score into the probability that the URL belongs to the rejected class.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    length,
    lit,
    pmod,
    regexp_extract,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.llm.markov import MarkovModel, fit_markov_model, with_log_ratio

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# URLs are hashed into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 5
_RATIO_DECIMALS = 3


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    accepted: MarkovModel
    rejected: MarkovModel
    slope: float
    intercept: float


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], max_block_probability: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_probability`` and ``verdict`` to every row.

    The verdict comes from the rule selected by ``with_matching_rule``. Unmatched URLs are scored by a model fitted
    to the matched URLs, and blocked if their probability is strictly above ``max_block_probability``. If either
    verdict has no training examples, the probability defaults to 0.5. Null and malformed URLs are treated as empty
    strings. URLs are deduplicated for fitting, but every row gets a verdict. Empty input returns no rules.

    Rules match on host and path; the model uses the full URL. Existing columns with the same names are replaced.
    """
    labelled = with_matching_rule(pages, rules)
    model = fit_url_model(
        labelled.select("url", (col("verdict") == BLOCK).alias("is_rejected"))
    )
    model_verdict = when(
        col("block_probability") > max_block_probability, BLOCK
    ).otherwise(ALLOW)
    return with_block_probability(labelled, model).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def with_matching_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and has A-Z lowercased. Without that delimiter, host and path are empty.
    Among rules of equal length, block rules take precedence, and remaining ties are broken by code point order.

    Rules are inlined into the query plan, so use at most a few hundred. For a long list of labelled URLs, use
    ``fit_url_model`` instead.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    best_match = coalesce(
        *map(match_rule, ranked_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    parsed = pages.withColumns({"host": _extract_host(), "path": _path()})
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def fit_url_model(examples: DataFrame, max_order: int = 5) -> UrlModel:
    """Fit and calibrate both Markov models using the ``url`` of every row with a non-null ``is_rejected``."""
    labelled = examples.filter(col("is_rejected").isNotNull())
    urls = materialize(
        labelled.select(_normalize_url().alias("address"), "is_rejected").distinct()
    )
    is_calibration = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
    accepted, rejected = (
        fit_markov_model(
            urls.filter(~is_calibration & class_filter).select("address"), max_order
        )
        for class_filter in (~col("is_rejected"), col("is_rejected"))
    )
    if not accepted.n_grams or not rejected.n_grams:
        return UrlModel(accepted, rejected, 0.0, 0.0)
    scored = with_log_ratio(
        urls.filter(is_calibration), col("address"), rejected, accepted
    )
    # Smoothing bounds the ratio, so the histogram is small enough to collect regardless of the number of URLs.
    histogram = (
        scored.groupBy(F.round("log_ratio", _RATIO_DECIMALS), "is_rejected")
        .count()
        .collect()
    )
    return UrlModel(
        accepted,
        rejected,
        *_fit_logistic(*np.array(sorted(histogram), float).reshape(-1, 3).T),
    )


def with_block_probability(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``log_ratio`` and ``block_probability``. The ratio is higher when ``url`` resembles the rejected URLs."""
    scored = with_log_ratio(pages, _normalize_url(), model.rejected, model.accepted)
    log_odds = col("log_ratio") * model.slope + model.intercept
    return scored.withColumn("block_probability", 1 / (1 + exp(-log_odds)))


def _normalize_url() -> Column:
    """Return the full URL, including query and fragment, with A-Z lowercased in the scheme and host."""
    origin = regexp_extract("url", "(?s)^.*?://[^/?#]*", 0)
    return when(
        origin != "", concat(_ascii_lower(origin), substr("url", length(origin) + 1))
    ).otherwise("")


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, 1))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _path() -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, 2)


def _fit_logistic(
    ratios: np.ndarray, is_rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's soft targets keep them finite for separable classes."""
    n_rejected = counts @ is_rejected
    n_accepted = counts @ (1 - is_rejected)
    if not n_rejected or not n_accepted:
        return 1.0, 0.0
    targets = np.where(
        is_rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features, weights = np.column_stack([ratios, np.ones(len(ratios))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probabilities - targets))
        )
        weights = min(
            (weights - step * step_size for step_size in (0, 1, 1 / 4, 1 / 16)),
            key=loss,
        )
    return float(weights[0]), float(weights[1])
