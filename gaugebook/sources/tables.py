"""Readers for tables with a declared schema, including those stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugebook import schemas
from gaugebook.cluster.files import AnyPath

TABLES = {
    "metric_samples": schemas.METRIC_SAMPLES,
    "export_files": schemas.EXPORT_FILES,
    "window_history": schemas.WINDOW_HISTORY,
    "slo_rules": schemas.SLO_RULES,
    "stored_cards": schemas.CARDS,
    "card_updates": schemas.CARD_UPDATES,
    "card_deletions": schemas.CARD_DELETIONS,
    "user_questions": schemas.USER_QUESTIONS,
    "saved_searches": schemas.SAVED_SEARCHES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def arriving_files(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Create a streaming reader that discovers new files recursively.

    ``maxFileAge`` is raised because Spark would otherwise skip late files modified over a week before the newest one.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def watch_parquet(
    spark: SparkSession, folder: AnyPath, schema: StructType
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return arriving_files(spark, schema).parquet(str(folder))
