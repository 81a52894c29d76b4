"""String helpers for human-readable text: cards, titles and prompts."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    format_string,
    isnan,
    lit,
    when,
)

from gaugebook.functions.numbers import is_finite


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def render_template(template: str, **values: Column) -> Column:
    """Render a ``{name}`` template. Placeholders missing from ``values`` resolve to the column of the same name.

    Values are concatenated, never interpreted, so braces and percent signs in them are safe. The
    result is null if any value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat(*parts)


def format_fixed_point(value: Column, places: int = 2, signed: bool = False) -> Column:
    """Format a number with exactly ``places`` decimals, or as ``nan`` if null or NaN and ``inf`` if infinite.

    The value is first rounded to six decimals to remove floating-point summation error, then rounded half-even
    to ``places``. This way the same samples produce the same card text regardless of partitioning.
    """
    rounded = value.try_cast("decimal(38, 6)")
    overflow_digits = when(
        is_finite(value), format_string(f"%.{places}f", F.abs(value))
    ).otherwise("inf")
    digits = coalesce(bround(F.abs(rounded), places).cast("string"), overflow_digits)
    sign = when(coalesce(rounded < 0, value < 0), "-").otherwise("+" if signed else "")
    return when(value.isNull() | isnan(value), "nan").otherwise(concat(sign, digits))


def format_yes_no(flag: Column) -> Column:
    return when(flag, "yes").otherwise("no")
