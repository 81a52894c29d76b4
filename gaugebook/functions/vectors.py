"""Row-wise vector expressions, computed in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    lpad,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)


def _sum_of_squares(vector: Column) -> Column:
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(_sum_of_squares(vector))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance. For unit vectors it equals ``2 - 2 * cosine``."""
    return _sum_of_squares(zip_with(left, right, lambda x, y: x.cast("double") - y))


def unit_vector(vector: Column, l2_norm: Column) -> Column:
    """Normalize a vector to unit length, as 32-bit floats. A zero vector is returned unchanged.

    Pass the norm as a precomputed column: an expression would be re-evaluated for every element.
    """
    return when(
        l2_norm > 0, transform(vector, lambda x: (x / l2_norm).cast("float"))
    ).otherwise(vector)


def fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash, so that equal vectors can be matched without shuffling the vectors themselves."""
    return struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low"))


def digest(vector: Column) -> Column:
    """Return the ``fingerprint`` as 16 bytes, for use as a standalone binary column."""
    return unhex(
        concat(
            *(
                lpad(F.hex(fingerprint(vector)[field]), 16, "0")
                for field in ("high", "low")
            )
        )
    )
