"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network (Black and Rogaway, 2002) whose halves are the even and odd positions.
Each round shifts one half by amounts derived from a keyed SHA-256 digest of the other, so it is invertible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    get,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from gaugebook.functions.evaluation import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of symbols, each in the range ``[0, radix)`` for its position."""
    rounds, direction = (range(ROUNDS)[::-1], -1) if inverse else (range(ROUNDS), 1)

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_in_active_half(position: Column) -> Column:
            return position % 2 == round_index % 2

        def shift_active_half(digest: Column) -> Column:
            def shift_symbol(symbol: Column, position: Column) -> Column:
                radix = get(radices, position)
                amount = when(
                    is_in_active_half(position), pmod(xxhash64(position, digest), radix)
                ).otherwise(0)
                return pmod(symbol + direction * amount, radix)

            return transform(state, shift_symbol)

        other_half = F.filter(state, lambda _, position: ~is_in_active_half(position))
        return let(
            sha2(
                concat_ws(
                    "|",
                    key,
                    round_index.cast("string"),
                    other_half.cast("array<string>"),
                ),
                256,
            ),
            shift_active_half,
        )

    return aggregate(lit(list(rounds)), symbols.cast("array<long>"), apply_round)
