"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import PurePath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 2
_MAX_SORTED_SPLIT_BYTES = 16 * 2**20
_MAX_OPEN_FILES = 128


class Location:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: "AnyPath"):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")


AnyPath = str | PurePath | Location


class ManagedFolder(Location):
    """A randomly named folder created by this run. Only these folders and their contents are ever deleted."""

    def __init__(self, spark: SparkSession, parent: AnyPath, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_entries(self, names: Iterable[str]) -> None:
        for name in set(names).intersection(self.names()):
            self._fs.delete((self / name)._path, True)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism to a few tasks per core, unless the session already sets it.

    By default Spark runs one task per path, up to 10,000, and each task result sent to the driver is several
    times larger than the file's listing entry.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(
        LISTING_TASKS_SETTING,
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


def use_small_read_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size, for jobs whose tasks sort their input.

    A default-sized split decompresses to gigabytes and spills to disk.
    """
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), _MAX_SORTED_SPLIT_BYTES)
    return _override_spark_conf(spark, "spark.sql.files.maxPartitionBytes", split_bytes)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tasks keep one file open per output partition, sorting only if there are too many."""
    return _override_spark_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )


@contextmanager
def _override_spark_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def list_input_files(scan: DataFrame) -> DataFrame:
    """List a scan's input files, including empty ones, as ``uri`` and ``file`` (the URI without its scheme).

    The listing is already in the JVM and is distributed from there without passing through Python.
    """
    spark = scan.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toList()
    jvm_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return (
        DataFrame(jvm_dataset.toDF(), spark)
        .toDF("uri")
        .withColumn("file", strip_uri_scheme(col("uri")))
    )


def literal_path(path: AnyPath) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def strip_uri_scheme(uri: Column) -> Column:
    """Strip the scheme from a URI, since listings and scans put different numbers of slashes after it."""
    return regexp_replace(uri, "^[^/]*/+", "/")
