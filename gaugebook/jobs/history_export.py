"""Export the window history as plain Parquet for external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from gaugebook.cluster.files import AnyPath, Location, ManagedFolder, literal_path
from gaugebook.schemas import WINDOW_HISTORY, create_empty_df
from gaugebook.sources.history import SHORT_NAMES, WindowHistory

_EXPORTED_NAMES = {name: short_name for short_name, name in SHORT_NAMES.items()}


def export_history(
    spark: SparkSession,
    history_path: AnyPath,
    export_path: AnyPath,
    partitioned: bool = False,
) -> None:
    """Atomically export all windows to a new folder with ``SHORT_NAMES`` as column names. The history is not modified.

    Each date is written as an entry ``YYYY-MM-DD.parquet``, so the export can be used as an ingest's history. Entries
    are single files if every date fits in one part file. Otherwise all are folders of part files, so that no reader
    skips some dates because of a mixed layout; Spark can then read them as ``<export_path>/*.parquet``.

    Args:
        partitioned: Write ``date=YYYY-MM-DD`` partitions instead, which Spark can read and prune at any size.
    """
    target = Location(spark, export_path)
    if target.exists():
        raise FileExistsError(f"{export_path} exists; export into a new folder")
    # Other tools misread dates in the distant past or future in Spark's default timestamp encoding (INT96).
    export_session = spark.newSession()
    export_session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    for key, value in spark.conf.getAll.items():
        if key.startswith(
            ("spark.sql.adaptive.", "spark.sql.files.", "spark.sql.shuffle.")
        ):
            export_session.conf.set(key, value)

    windows = (
        WindowHistory(export_session, history_path)
        .read()
        .withColumnsRenamed(_EXPORTED_NAMES)
    )
    partition_col = "date" if partitioned else "entry"
    staging_folder = ManagedFolder(spark, target.parent, prefix="_export-")
    rebalanced = windows.withColumn(partition_col, col("date")).hint(
        "rebalance", partition_col
    )
    rebalanced.write.partitionBy(partition_col).parquet(
        str(staging_folder), mode="append"
    )
    if not partitioned:
        _rename_export_entries(staging_folder)
    staging_folder.move_to(target)


def read_export(spark: SparkSession, export_path: AnyPath) -> DataFrame:
    """Read an export's daily entries, restoring the history's column names and adding each window's ``entry_name``."""
    schema = (
        create_empty_df(spark, WINDOW_HISTORY)
        .withColumnsRenamed(_EXPORTED_NAMES)
        .schema
    )
    windows = spark.read.schema(schema).parquet(
        literal_path(export_path), recursiveFileLookup=True
    )
    entry_name = regexp_extract(
        "_metadata.file_path", r"/([+-]?\d+-\d\d-\d\d\.parquet)(?:/part-[^/]+)?$", 1
    )
    return windows.select("*", entry_name.alias("entry_name")).withColumnsRenamed(
        SHORT_NAMES
    )


def _rename_export_entries(staging_folder: ManagedFolder) -> None:
    partitions = (name for name in staging_folder.names() if name.startswith("entry="))
    files_by_partition = {
        name: [
            file
            for file in (staging_folder / name).names()
            if file.endswith(".parquet")
        ]
        for name in partitions
    }
    all_single_file = all(
        len(part_files) == 1 for part_files in files_by_partition.values()
    )
    for name, part_files in files_by_partition.items():
        entry = staging_folder / f"{name.removeprefix('entry=')}.parquet"
        (
            staging_folder / name / part_files[0]
            if all_single_file
            else staging_folder / name
        ).move_to(entry)
    staging_folder.remove_entries(files_by_partition)
