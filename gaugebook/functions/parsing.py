"""Strict parsers for the string fields of an export. Each returns null for invalid input.

Spark's casts are too lenient on their own: they accept ``07:45:00`` as a timestamp on the current date and
``NaN`` or ``1d`` as numbers. A regex therefore validates the format before the cast validates the value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    regexp_replace,
    substring,
    trim,
    when,
)

ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
DECIMAL_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    text = trim(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    default_suffix = (
        when(length(text) == len("YYYY-MM-DD"), "T00:00:00Z")
        .when(has_offset, "")
        .otherwise("Z")
    )
    return when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        concat(text, default_suffix).try_cast("timestamp"),
    )


def normalize_iso_timestamp(text: Column | str) -> Column:
    """Fill in the parts that are optional in ISO 8601: the seconds, and the offset's colon and minutes."""
    text = regexp_replace(trim(text), r"([T ]\d\d:\d\d)(?![:\d])", "$1:00")
    text = regexp_replace(text, r"(:[\d.]+[+-]\d\d)\z", "$1:00")
    return regexp_replace(text, r"(:[\d.]+[+-]\d\d)(\d\d)\z", "$1:$2")


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number with optional sign and exponent. Values that overflow a double become infinite."""
    text = col(text) if isinstance(text, str) else text
    # Adding zero normalizes -0.0 to 0.0.
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double") + 0.0)
