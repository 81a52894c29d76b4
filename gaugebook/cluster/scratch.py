"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import lit

from gaugebook.cluster.files import Location, ManagedFolder, use_concurrent_writers
from gaugebook.schemas import PARQUET_OPTIONS, create_empty_df
from gaugebook.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options for highly compressible data. Capping records per file limits the rows in each input split.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "500000"}

_MIN_ROW_GROUP_BYTES = 8 * 2**20
_MAX_ROW_GROUP_BYTES = 128 * 2**20

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugebook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` ends or otherwise at application exit."""
    folder = ManagedFolder(spark, _get_checkpoint_dir(spark), "gaugebook-")
    folder.remove_at_exit()
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, so long-running jobs do not accumulate them."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(
    rows: DataFrame,
    folder: Location | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    Use this when several branches read one expensive result. It truncates the lineage, enables column
    pruning in each branch, and gives Spark the actual size for choosing a join strategy.

    Args:
        folder: An existing folder from ``create_scratch_folder``, for data that must outlive the current scope.
        options: Additional options for the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    _build_writer(rows, options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_together(
    dfs: Sequence[DataFrame], options: Mapping[str, str] | None = None
) -> list[DataFrame]:
    """Materialize several DataFrames in a single query, so that a shared shuffle runs only once.

    Columns with the same name must have the same type.
    """
    spark = dfs[0].sparkSession
    folder = create_scratch_folder(spark) / "rows"
    tagged_dfs = (
        df.withColumn("table_number", lit(index)) for index, df in enumerate(dfs)
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    with use_concurrent_writers(spark):
        _build_writer(union_df, options).partitionBy("table_number").parquet(
            str(folder)
        )
    partitions = (
        (folder / f"table_number={index}", df.schema) for index, df in enumerate(dfs)
    )
    return [
        (
            spark.read.schema(schema).parquet(str(path))
            if path.exists()
            else create_empty_df(spark, schema)
        )
        for path, schema in partitions
    ]


def materialize_with_metrics(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics without running an extra job.

    The metrics are observed in the write tasks. Spark counts one attempt per task, so retries do not inflate them.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return materialize(observed_df, options=options), observation.get


def _build_writer(
    rows: DataFrame, options: Mapping[str, str] | None
) -> DataFrameWriter:
    spark = rows.sparkSession
    # Row groups are not splittable, so one larger than a split would overload its task and leave the next idle.
    row_group_bytes = min(
        max(spark._jconf.filesMaxPartitionBytes(), _MIN_ROW_GROUP_BYTES),
        _MAX_ROW_GROUP_BYTES,
    )
    # Embedding values rarely repeat, so Snappy compresses them poorly. Zstd's entropy coding does better.
    codec = {"compression": "zstd"} if "embedding" in rows.columns else {}
    options = {**PARQUET_OPTIONS, **codec, **(options or {})}
    return rows.write.options(**options).option("parquet.block.size", row_group_bytes)
