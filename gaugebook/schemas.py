"""Column groups and explicit schemas for all tables. Schemas are never inferred from files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Baselines, level shifts, daily changes and card IDs are computed per key. Windows and daily rollups
# are computed per series, and one key can have any number of series.
KEY_COLUMNS = ("service", "environment", "region", "metric_name")
SERIES_COLUMNS = (*KEY_COLUMNS, "unit", "labels")

WINDOW_STATISTICS = ("min_value", "avg_value", "max_value", "p50", "p95", "volatility")

VECTOR_TYPE = ArrayType(FloatType())

# Embedding values rarely repeat, so disable Parquet dictionary encoding for them.
PARQUET_OPTIONS = {"parquet.enable.dictionary#embedding.list.element": "false"}


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


METRIC_SAMPLES = StructType(
    _make_fields(DateType(), "export_date")
    + _make_fields(
        StringType(),
        "sample_time",
        "sample_date",
        *KEY_COLUMNS,
        "metric_value",
        "unit",
        "labels",
        "source_csv"
    )
)

CLEAN_SAMPLES = StructType(
    _make_fields(DateType(), "export_date")
    + _make_fields(TimestampType(), "sample_ts")
    + _make_fields(DateType(), "sample_day")
    + _make_fields(StringType(), *SERIES_COLUMNS)
    + _make_fields(DoubleType(), "metric_value")
    + _make_fields(StringType(), "source_csv")
)

QUARANTINE = StructType(METRIC_SAMPLES.fields + _make_fields(StringType(), "reason"))

LANDED_LINES = StructType(
    QUARANTINE.fields
    + _make_fields(TimestampType(), "sample_ts")
    + _make_fields(DoubleType(), "number")
    + _make_fields(StringType(), "table")
)

EXPORT_FILES = StructType(_make_fields(StringType(), "file_name", "csv_text"))

WINDOW_STATS = StructType(
    _make_fields(StringType(), *SERIES_COLUMNS)
    + _make_fields(TimestampType(), "win_start")
    + _make_fields(LongType(), "n_samples")
    + _make_fields(DoubleType(), *WINDOW_STATISTICS)
)

WINDOW_HISTORY = StructType(
    _make_fields(DateType(), "win_date")
    + _make_fields(StringType(), *SERIES_COLUMNS)
    + _make_fields(TimestampType(), "win_start", "win_end")
    + _make_fields(DoubleType(), *WINDOW_STATISTICS)
    + _make_fields(StringType(), "trend")
)

_WINDOW_FIELDS = _make_fields(StringType(), *SERIES_COLUMNS) + _make_fields(
    TimestampType(), "win_start"
)
_ALERT_FIELDS = (
    _make_fields(LongType(), "n_samples")
    + _make_fields(DoubleType(), "avg_value", "p95", "zscore")
    + _make_fields(BooleanType(), "is_anomaly", "is_sustained", "slo_breached")
)

WINDOW_ALERTS = StructType(_WINDOW_FIELDS + _ALERT_FIELDS)

CLOSED_ALERTS = StructType(
    _WINDOW_FIELDS + _make_fields(DateType(), "closed_on") + _ALERT_FIELDS
)

RECEIVED_SAMPLES = StructType(CLEAN_SAMPLES.fields + _make_fields(StringType(), "step"))

DROPPED_SAMPLES = StructType(
    CLEAN_SAMPLES.fields + _make_fields(StringType(), "reason")
)

WATERMARK_LOG = StructType(
    _make_fields(StringType(), "step")
    + _make_fields(DateType(), "export_date")
    + _make_fields(TimestampType(), "latest", "watermark_before", "watermark")
)

DAILY_ROLLUPS = StructType(
    _make_fields(StringType(), *SERIES_COLUMNS)
    + _make_fields(DateType(), "sample_day")
    + _make_fields(LongType(), "n_samples")
    + _make_fields(DoubleType(), "mean_value", "p50", "p95", "max_value")
    + _make_fields(StringType(), "source_csv")
)

FIRST_SEEN_DAYS = StructType(
    _make_fields(StringType(), *KEY_COLUMNS) + _make_fields(DateType(), "first_day")
)

SUMMARY_METADATA = StructType(
    _make_fields(
        DoubleType(),
        "mean_value",
        "p50",
        "p95",
        "max_value",
        "d1_pct",
        "d7_pct",
        "zscore_28d",
    )
    + _make_fields(StringType(), "trend")
)

DAILY_SUMMARIES = StructType(
    _make_fields(StringType(), *KEY_COLUMNS)
    + _make_fields(DateType(), "sample_day")
    + _make_fields(StringType(), "unit", "labels")
    + SUMMARY_METADATA.fields
    + _make_fields(StringType(), "source_csv")
)

SLO_RULES = StructType(
    _make_fields(StringType(), "service", "metric_name", "field", "op")
    + _make_fields(DoubleType(), "target_value")
    + _make_fields(StringType(), "unit")
)

ANOMALY_METADATA = StructType(
    _make_fields(TimestampType(), "win_start", "win_end")
    + _make_fields(DoubleType(), "zscore", "volatility")
    + _make_fields(BooleanType(), "is_sustained", "is_level_shift", "slo_breached")
)

CARD_METADATA = StructType(
    _make_fields(StringType(), "doc_type", *SERIES_COLUMNS)
    + _make_fields(DateType(), "doc_date")
    + _make_fields(StringType(), "source_csv")
    + ANOMALY_METADATA.fields
    + SUMMARY_METADATA.fields
)

CARDS = StructType(
    _make_fields(StringType(), "doc_id", "card_text")
    + _make_fields(VECTOR_TYPE, "embedding")
    + CARD_METADATA.fields
)

# The store also records the last writer of each card: a numbered batch or an ingested export.
CARD_STORE = StructType(
    CARDS.fields
    + _make_fields(LongType(), "batch_id")
    + _make_fields(StringType(), "written_by")
)

CARD_UPDATES = StructType(_make_fields(LongType(), "batch_id") + CARDS.fields)

REJECTED_BATCHES = StructType(
    _make_fields(LongType(), "batch_id", "n_rows", "n_repeated_ids")
)

VALIDATED_BATCHES = StructType(
    REJECTED_BATCHES.fields + _make_fields(BooleanType(), "accepted")
)

CARD_CHANGES = StructType(
    _make_fields(StringType(), "doc_id")
    + _make_fields(IntegerType(), "revision")
    + _make_fields(LongType(), "batch_id")
    + _make_fields(StringType(), "change")
    + _make_fields(ArrayType(StringType()), "changed_columns")
    + _make_fields(StringType(), "old_text", "new_text")
)

KEY_REPORT = StructType(
    _make_fields(StringType(), *KEY_COLUMNS)
    + _make_fields(LongType(), "n_history")
    + _make_fields(DoubleType(), "history_mean")
    + _make_fields(
        LongType(), "n_anomalies", "n_spikes", "n_anomaly_cards", "n_summary_cards"
    )
)

FILE_LOG = StructType(
    _make_fields(StringType(), "path", "file_name", "status")
    + _make_fields(
        LongType(), "n_records", "n_samples", "n_anomalies", "n_summaries", "n_stored"
    )
)

CARD_DELETIONS = StructType(
    _make_fields(LongType(), "request_id") + _make_fields(StringType(), "doc_id")
)

QUESTION_FILTERS = ("doc_type", "environment", "service", "region")

USER_QUESTIONS = StructType(
    _make_fields(LongType(), "question_id")
    + _make_fields(TimestampType(), "asked_at")
    + _make_fields(StringType(), "question", *QUESTION_FILTERS)
    + _make_fields(IntegerType(), "top_k")
    + _make_fields(BooleanType(), "use_llm")
    + _make_fields(VECTOR_TYPE, "embedding")
)

QUESTION_LOG = StructType(
    _make_fields(LongType(), "question_id")
    + _make_fields(IntegerType(), "n_hits")
    + _make_fields(ArrayType(StringType()), "source_ids")
    + _make_fields(DoubleType(), "best_distance")
)

CACHED_RESPONSES = StructType(
    _make_fields(StringType(), "model", "prompt_digest", "answer", "error")
)

SAVED_SEARCHES = StructType(
    _make_fields(LongType(), "search_id")
    + _make_fields(StringType(), "question")
    + _make_fields(VECTOR_TYPE, "embedding")
    + _make_fields(StringType(), "doc_type")
    + _make_fields(ArrayType(StringType()), "regions")
    + _make_fields(DateType(), "date_from", "date_to")
    + _make_fields(DoubleType(), "min_abs_zscore")
)

INDEX_CELLS = StructType(
    _make_fields(IntegerType(), "cell_id")
    + _make_fields(VECTOR_TYPE, "pivot")
    + _make_fields(ArrayType(DoubleType()), "centre")
)

INDEX_ENTRIES = StructType(
    _make_fields(StringType(), "doc_id")
    + _make_fields(IntegerType(), "cell_id")
    + _make_fields(VECTOR_TYPE, "embedding")
    + _make_fields(StringType(), *QUESTION_FILTERS)
)

INDEX_NODES = StructType(
    _make_fields(StringType(), "level", "doc_id")
    + _make_fields(LongType(), "ball_id", "region_id", "size")
    + _make_fields(VECTOR_TYPE, "embedding")
    + _make_fields(BinaryType(), "digest")
    + _make_fields(DoubleType(), "offset", "radius")
    + _make_fields(StringType(), *QUESTION_FILTERS)
)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).filter("false")


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any schema columns missing from the DataFrame as typed nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields)
    )
