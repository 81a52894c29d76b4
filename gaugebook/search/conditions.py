"""Match conditions between probes and targets, and the pushdown filter they imply for the target scan."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_, eq, ge, gt, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, col, expr, lit

# Maximum number of value combinations pushed down as separate predicates. Above this, combinations with the same
# non-null columns are merged into one IN list or range bound per column.
_MAX_ALTERNATIVES = 32


class Condition(NamedTuple):
    """A target matches if ``test(target, probe)`` is true: ``eq`` for strings, or a range comparison for dates or doubles.

    A null probe value disables the condition; a null or NaN target value fails it.
    """

    target: Column
    test: Callable
    probe: Column


def build_pushdown_filter(
    columns: Sequence[str],
    operators: Sequence[Callable],
    probe_values: Collection[tuple],
) -> Column:
    """Build a Parquet pushdown filter that retains every target matching at least one probe.

    Args:
        probe_values: The probes' distinct combinations of values for the columns. None matches any value.
    """
    alternatives = defaultdict(list)
    for values in probe_values:
        non_null_mask = tuple(value is not None for value in values)
        alternatives[
            non_null_mask if len(probe_values) > _MAX_ALTERNATIVES else values
        ].append(values)
        if not any(non_null_mask):
            return lit(True)

    def build_group_filter(combinations: list[tuple]) -> Column:
        column_specs = zip(columns, operators, map(set, zip(*combinations)))
        return reduce(
            and_,
            (
                _build_column_filter(name, op, values)
                for name, op, values in column_specs
                if None not in values
            ),
        )

    return reduce(or_, map(build_group_filter, alternatives.values()))


def _build_column_filter(column: str, op: Callable, values: set) -> Column:
    """Build a predicate that is true if the column satisfies ``op`` for any of the values."""
    if op is not eq:
        bounds = lit(list(values))
        return op(
            col(column), array_min(bounds) if op in (ge, gt) else array_max(bounds)
        )
    if all(isinstance(value, int) for value in values):
        # A SQL string passes thousands of index cell IDs in a single JVM call instead of one call per value.
        return expr(f"`{column}` IN ({', '.join(map(str, values))})")
    return col(column).isin(*values)
