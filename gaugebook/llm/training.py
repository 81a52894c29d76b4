"""Shared training utilities for the small classifiers: a held-out split, bounded sampling and an optimiser."""

import warnings
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    crc32,
    create_map,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

Weights = dict[str, np.ndarray]

_HASH_RANGE = 2**62
_OVERSAMPLING_FACTOR = 1.5


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 25% of ids to hold out from training for evaluation. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    seed: int,
    per: str | None = None,
    max_values: int | None = None,
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by a hash of their values, so partitioning does not affect the result.

    Distinct rows are counted approximately first, so all but a small surplus can be filtered out before the shuffle.

    Args:
        per: A non-null column to stratify by. Each value gets an equal quota, regardless of its frequency.
        max_values: Maximum number of strata, capped at ``max_rows``. If there are more, only those with the most
            distinct rows are sampled and a warning is issued.
    """
    stratum = col(per) if per else lit("all")
    row_hash = xxhash64(lit(seed), *df.columns)
    max_values = min(max_values or max_rows, max_rows)
    counts = df.groupBy(stratum.alias("value")).agg(
        approx_count_distinct(row_hash).alias("size")
    )
    sizes = counts.orderBy(desc("size"), "value").take(max_values + 1)
    if len(sizes) > max_values:
        warnings.warn(
            f"only the {max_values} commonest values of {per} are learned", stacklevel=2
        )
        sizes.pop()
    if not sizes:
        return df
    quota = max_rows // len(sizes)
    fractions = create_map(
        *(
            lit(entry)
            for value, size in sizes
            for entry in (value, (_OVERSAMPLING_FACTOR * quota + 8) / size)
        )
    )
    uniform_hash = pmod(row_hash, lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = df.filter(uniform_hash < fractions[stratum]).distinct()
    rank = row_number().over(Window.partitionBy(stratum).orderBy(uniform_hash))
    return (
        sampled.withColumn("sample_rank", rank)
        .filter(col("sample_rank") <= quota)
        .drop("sample_rank")
    )


def minimise_with_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Optimise the weights with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
