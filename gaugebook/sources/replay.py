"""Replay archived tables to the file-based jobs in the original input format.

This lets backfills and trial runs with new settings use the same jobs as production.
Rows are written as is, with none added, modified or dropped.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    floor,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from gaugebook.cluster.files import Location, use_concurrent_writers
from gaugebook.cluster.scratch import create_scratch_folder
from gaugebook.cluster.skew import with_positions
from gaugebook.sources.exports import CSV_DIALECT, EXPORT_COLUMNS, NAME_PART_SEPARATOR

_NAME_PART_CHARS = 200
_AFTER_ALL_DAYS = 2**31 - 1
# Gzip files are not splittable, so cap the number of lines that one task has to read.
_LINES_PER_FILE = 500_000


def write_exports(lines: DataFrame, *partition_columns: Column) -> Location:
    """Write export lines as gzipped CSV with headers, partitioned by ``export_date``, and return the location."""
    folder = create_scratch_folder(lines.sparkSession) / "exports"
    fields = [col(name).alias(header) for header, name in EXPORT_COLUMNS.items()]
    exports = lines.select(*partition_columns, "export_date", *fields)
    writer = exports.write.partitionBy(*exports.columns[: -len(fields)]).option(
        "maxRecordsPerFile", _LINES_PER_FILE
    )
    with use_concurrent_writers(lines.sparkSession):
        writer.options(**CSV_DIALECT).csv(str(folder), header=True, compression="gzip")
    return folder


def write_files(files: DataFrame, subfolder: Column | None = None) -> Location:
    """Write each row's ``csv_text`` to a separate file from the executors, and return the folder.

    Names are percent-encoded, and split across subfolders if too long, so that any ``file_name``
    becomes a valid path that is visible to Spark.
    """
    spark = files.sparkSession
    folder = create_scratch_folder(spark)
    uri = quote(re.sub("^s3[an]:", "s3:", str(folder)), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for prefix, name, text in zip(*batch.columns):
                path = f"{root}/{prefix}/{_encode_file_name(name.as_py())}"
                file_system.create_dir(path.rpartition("/")[0])
                with file_system.open_output_stream(path, compression=None) as file:
                    file.write(text.as_buffer())
            yield batch.select(["file_name"])

    prefix = lit("files") if subfolder is None else subfolder
    files.select(prefix.alias("inside"), "file_name", "csv_text").mapInArrow(
        write_partition, "file_name string"
    ).count()
    return folder


def split_into_batches(
    cards: DataFrame, cumulative_percents: Sequence[int]
) -> Iterator[DataFrame]:
    """Split cards into batches at cumulative percentages of the row count, rounded up.

    Cards are ordered by date, nulls last, and ids must be unique, as in a store. Only dates and ids are sorted;
    each batch is a range filter on the input.
    """
    day = coalesce(unix_date("doc_date"), lit(_AFTER_ALL_DAYS)).alias("day")
    ranked = with_positions(
        cards.select(lit(0).alias("all"), day, "doc_id"),
        ["all"],
        ["day", "doc_id"],
        lit(1),
    )
    conditions = (
        100 * col("position") < percent * col("total")
        for percent in [0, *cumulative_percents]
    )
    bounds = ranked.agg(
        *(F.max(when(condition, struct("day", "doc_id"))) for condition in conditions)
    ).first()

    def is_at_or_before(bound: Row | None) -> Column:
        if bound is None:
            return lit(False)
        return struct(day, "doc_id") <= struct(*map(lit, bound)).cast(
            "struct<day: int, doc_id: string>"
        )

    return (
        cards.filter(is_at_or_before(upper) & ~is_at_or_before(lower))
        for lower, upper in pairwise(bounds)
    )


def _encode_file_name(name: str) -> str:
    encoded = re.sub(
        "^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=" ()")
    )
    return NAME_PART_SEPARATOR.join(
        encoded[i : i + _NAME_PART_CHARS]
        for i in range(0, len(encoded), _NAME_PART_CHARS)
    )


class Deliveries:
    """Staged files delivered to an inbox folder in batches, with a single move per batch."""

    def __init__(self, staging_folder: Location, inbox: Location):
        self._waiting = staging_folder
        self.inbox = inbox

    @classmethod
    def of_exports(cls, lines: DataFrame, count: int) -> "Deliveries":
        """Stage complete CSV exports for delivery in date order."""
        min_date, max_date = lines.agg(
            F.min("export_date"), F.max("export_date")
        ).first()
        n_days = (max_date - min_date).days + 1 if min_date else 1
        delivery = floor(datediff("export_date", lit(min_date)) * count / n_days)
        return cls(
            write_exports(lines, delivery.alias("delivery")),
            create_scratch_folder(lines.sparkSession),
        )

    @classmethod
    def of_rows(cls, df: DataFrame, key_column: str, count: int) -> "Deliveries":
        """Stage unordered Parquet files, hash-partitioned so that rows with the same key arrive together."""
        staging_folder = create_scratch_folder(df.sparkSession) / "rows"
        delivery = pmod(xxhash64(key_column), lit(count))
        df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            str(staging_folder)
        )
        return cls(staging_folder, create_scratch_folder(df.sparkSession))

    @classmethod
    def of_files(cls, files: DataFrame, count: int) -> "Deliveries":
        """Stage complete ad hoc CSV files under encoded names, in no particular order."""
        delivery = concat(lit("delivery="), pmod(xxhash64("file_name"), lit(count)))
        return cls(
            write_files(files, delivery), create_scratch_folder(files.sparkSession)
        )

    def __iter__(self) -> Iterator[Location]:
        """Move the next delivery into the inbox and yield its folder."""
        names = [name for name in self._waiting.names() if name.startswith("delivery=")]
        for name in sorted(names, key=lambda name: int(name.removeprefix("delivery="))):
            (self._waiting / name).move_to(self.inbox / name)
            yield self.inbox / name
