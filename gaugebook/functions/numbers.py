"""Comparisons and aggregates that tolerate floating-point rounding error.

Spark sums partitions in a nondeterministic order, so the least significant bits of a mean differ
between runs. Trends and flags must not depend on those bits.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    lit,
    signum,
    stddev_samp,
    try_divide,
    when,
)

RELATIVE_TOLERANCE = 1e-12

# Residual error allowed when values cancel out, relative to the largest magnitude among them.
CANCELLATION_NOISE = 1e-14


def is_finite(value: Column) -> Column:
    """Check that a value is finite: False for infinities and NaN (which Spark sorts above infinity), null for null."""
    return F.abs(value) < math.inf


def close(left: Column, right: Column | float) -> Column:
    """Return whether two values are equal within the relative tolerance."""
    right = lit(right)
    return (left == right) | (
        F.abs(left - right) < greatest(F.abs(left), F.abs(right)) * RELATIVE_TOLERANCE
    )


def at_least(value: Column, threshold: Column | float) -> Column:
    """Return whether ``value >= threshold`` within the tolerance. False, not null, if either is null."""
    return coalesce((value >= threshold) | close(value, threshold), lit(False))


def trend_direction(current: Column, previous: Column) -> Column:
    """Return ``up`` or ``down``, or ``flat`` if the values are equal within the tolerance or either is null."""
    direction = when(current > previous, "up").otherwise("down")
    return when(~close(current, previous), direction).otherwise("flat")


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1``, with 0 if ``previous`` is null and signed infinity for a change from zero."""
    return (
        when(previous.isNull() | close(current, previous), 0.0)
        .when(previous == 0, signum(current) * math.inf)
        .otherwise(try_divide(current, previous) - 1)
    )


def stabilize_mean(mean: Column, min_value: Column, max_value: Column) -> Column:
    """Remove rounding error from a computed mean when its inputs are all equal or cancel out."""
    noise_floor = greatest(F.abs(min_value), F.abs(max_value)) * CANCELLATION_NOISE
    return (
        when(min_value == max_value, min_value)
        .when(F.abs(mean) < noise_floor, 0.0)
        .otherwise(mean)
    )


def stabilize_stddev(stddev: Column, min_value: Column, max_value: Column) -> Column:
    """Set a computed standard deviation to exactly 0 when its inputs are equal within the tolerance."""
    return when(stddev.isNotNull() & close(min_value, max_value), 0.0).otherwise(stddev)


def stable_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean, corrected by ``stabilize_mean``."""
    return stabilize_mean(avg(value), F.min(value), F.max(value))


def stable_stddev(value: Column | str) -> Column:
    """Aggregate function: return the stabilized sample standard deviation, or null for fewer than two values."""
    return stabilize_stddev(stddev_samp(value), F.min(value), F.max(value))
