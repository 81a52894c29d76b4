"""Parse raw export lines into typed samples, and assign a rejection reason to invalid lines."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from gaugebook.functions.evaluation import with_columns_once
from gaugebook.functions.numbers import is_finite
from gaugebook.functions.parsing import (
    normalize_iso_timestamp,
    parse_timestamp,
    parse_number,
)
from gaugebook.functions.times import to_utc_date
from gaugebook.schemas import KEY_COLUMNS, SERIES_COLUMNS
from gaugebook.settings import HOURLY_SETTINGS, MetricSettings

_LINE_FIELDS = (
    "sample_time",
    "sample_date",
    *SERIES_COLUMNS,
    "metric_value",
    "source_csv",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``sample_ts`` and ``number``, and a rejection ``reason`` that is null for valid samples.

    The reason is the first failed check, in the order ``bad_time``, ``bad_value``, ``missing_name``.
    """
    reason = (
        when(col("sample_ts").isNull(), "bad_time")
        .when(~_has_finite_value(), "bad_value")
        .when(_has_required_fields(), None)
        .otherwise("missing_name")
    )
    return _with_parsed_fields(lines).withColumn("reason", reason)


def clean_samples(
    lines: DataFrame, settings: MetricSettings = HOURLY_SETTINGS
) -> DataFrame:
    """Return the valid samples, typed and in UTC. Duplicates are kept, and names are never trimmed or case-folded.

    Lineage columns such as ``export_date`` pass through. The date reported by the sender is ignored
    in favour of the timestamp's UTC date.
    """
    lineage_cols = [name for name in lines.columns if name not in _LINE_FIELDS]
    if settings.loose_times:
        lines = lines.withColumn("sample_time", normalize_iso_timestamp("sample_time"))
    valid_lines = _with_parsed_fields(lines.filter(_has_required_fields())).filter(
        col("sample_ts").isNotNull() & _has_finite_value()
    )
    return to_samples(valid_lines, lineage_cols)


def to_samples(valid_lines: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Project valid parsed lines onto the sample schema."""
    return valid_lines.select(
        *lineage_cols,
        "sample_ts",
        to_utc_date("sample_ts").alias("sample_day"),
        *KEY_COLUMNS,
        "unit",
        coalesce("labels", lit("")).alias("labels"),
        col("number").alias("metric_value"),
        "source_csv",
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``clean_samples`` rejects, unchanged, each with its ``reason``."""
    return (
        parse_lines(lines)
        .filter(col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def min_source_csv() -> Column:
    """Return an aggregate expression that records a group's lineage as its minimum non-empty ``source_csv``."""
    return coalesce(F.min(nullif("source_csv", lit(""))), lit("")).alias("source_csv")


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    return with_columns_once(
        lines,
        sample_ts=parse_timestamp("sample_time"),
        number=parse_number("metric_value"),
    )


def _has_finite_value() -> Column:
    return col("number").isNotNull() & is_finite(col("number"))


def _has_required_fields() -> Column:
    return reduce(and_, (col(name) != "" for name in (*KEY_COLUMNS, "unit")))
