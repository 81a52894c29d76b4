"""Helpers that prevent repeated evaluation of an expression."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, for expensive expressions that later filters reference several times.

    The optimizer inlines a column's expression at every reference in a filter. It cannot inline through
    a generator, so wrapping the expressions in a single-row generator evaluates each one only once.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
