"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels 0 and 1.

Chains are processed in batches: their elements are concatenated, and ``positions`` holds each element's index
within its own chain. Sums over the features use ``einsum``, which is single-threaded; a matrix multiplication
keeps every CPU core busy-waiting between training steps and is no faster.
"""

import numpy as np

from gaugebook.llm.arrays import concat_ranges
from gaugebook.llm.training import Weights, minimise_with_adam

_MAX_LOG_ODDS = 50


def marginals(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return each element's probability of label 1 and the expected transition counts."""
    log_odds = np.clip(
        np.einsum("ef,f->e", features, weights["emission"]),
        -_MAX_LOG_ODDS,
        _MAX_LOG_ODDS,
    )
    emission = np.exp(np.outer([-0.5, 0.5], log_odds))
    transition = np.exp(weights["transition"])
    positions = concat_ranges(0, lengths)
    forward = _forward_scan(emission, transition, positions)
    backward = _forward_scan(
        emission[:, ::-1], transition.T, concat_ranges(0, lengths[::-1])
    )[:, ::-1]
    unary = forward * backward / emission
    successor_indices = np.flatnonzero(positions)
    pairwise = (
        forward[:, None, successor_indices - 1]
        * transition[:, :, None]
        * backward[None, :, successor_indices]
    )
    return unary[1] / unary.sum(axis=0), (pairwise / pairwise.sum(axis=(0, 1))).sum(
        axis=2
    )


def train(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    steps: int,
    l2_penalty: float = 1.0,
) -> Weights:
    """Maximise the conditional log-likelihood of labelled chains, minus ``l2_penalty * ||weights||^2 / 2``."""
    successor_indices = np.flatnonzero(concat_ranges(0, lengths))
    observed = np.bincount(
        2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
    ).reshape(2, 2)

    def compute_gradients(weights: Weights) -> Weights:
        probabilities, expected = marginals(weights, features, lengths)
        nll_gradients = {
            "emission": np.einsum("e,ef->f", probabilities - labels, features),
            "transition": expected - observed,
        }
        return {
            name: (nll_gradients[name] + l2_penalty * weights[name]) / len(labels)
            for name in weights
        }

    initial_weights = {
        "emission": np.zeros(features.shape[1]),
        "transition": np.zeros((2, 2)),
    }
    return minimise_with_adam(initial_weights, compute_gradients, steps, rate=0.15)


def _forward_scan(
    emission: np.ndarray, transition: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the total weight of all paths from a chain's start to each label of each element, up to a scale factor.

    Uses a parallel prefix scan over products of 2 x 2 matrices. The stride doubles at every step, so a chain of a
    million elements takes twenty vectorised steps rather than a million.
    """
    products = np.where(positions == 0, 1.0, transition[:, :, None]) * emission
    stride = 1
    while len(active_indices := np.flatnonzero(positions >= stride)):
        left = products.take(active_indices - stride, axis=2)
        right = products.take(active_indices, axis=2)
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active_indices] = product / product.sum(axis=(0, 1))
        stride *= 2
    return products[0]
