"""Window history: windows saved by earlier runs, used to compute baselines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugebook.cluster.files import AnyPath, Location, literal_path
from gaugebook.cluster.sizing import can_broadcast, is_simple_scan
from gaugebook.schemas import KEY_COLUMNS, WINDOW_HISTORY
from gaugebook.sources.versioned import VersionedTable

# Maps the short column names written by single-machine tools to those of the history schema.
SHORT_NAMES = {
    "date": "win_date",
    "min": "min_value",
    "avg": "avg_value",
    "max": "max_value",
}


class WindowHistory:
    """A Parquet table of windows, partitioned by ``win_date``. A missing folder reads as an empty history."""

    def __init__(self, spark: SparkSession, path: AnyPath):
        self.path = str(path)
        self.table = VersionedTable(spark, path, WINDOW_HISTORY, col("win_date"))

    def read(self, dates: list[date] | None = None) -> DataFrame:
        """Read the saved windows, optionally limited to the given dates."""
        return self.table.read(dates)

    def dates(self) -> list[date]:
        """Return the partition dates, oldest first. Raise ``ValueError`` if there are rows but no date partitions."""
        partitions = self.table.partitions()
        if not partitions and self.table.is_plain_parquet():
            reader = self.table.spark.read.options(
                recursiveFileLookup=True, pathGlobFilter="*.parquet"
            )
            if not reader.schema("win_date date").parquet(self.path).isEmpty():
                raise ValueError(
                    f"the windows in {self.path} have an unknown layout; convert them with import-history"
                )
        return [date.fromisoformat(name) for name in partitions]

    def replace_dates(self, windows: DataFrame) -> None:
        """Atomically overwrite the date partitions present in ``windows``.

        A simple scan of a large table is not rebalanced, as the shuffle would cost more than the extra files.
        """
        self.table.replace(
            windows, rebalance=can_broadcast(windows) or not is_simple_scan(windows)
        )

    def save_batch(self, windows: DataFrame, batch_date: date | None) -> None:
        """Save a batch's windows dated on or after ``batch_date``.

        Earlier windows contain only late-arriving samples and must not overwrite complete partitions.
        """
        self.replace_dates(windows.where(col("win_date") >= batch_date))


class WindowFiles:
    """A plain folder with one Parquet file of windows per day, using the ``SHORT_NAMES`` column names.

    Files are read in place and selected by name only. Other files are ignored.
    """

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self._spark = spark
        folder = Location(spark, folder)
        names = folder.names() if folder.is_folder() else []
        data_files = (
            name
            for name in names
            if name.endswith(".parquet") and not name.startswith(("_", "."))
        )
        self._paths = [literal_path(f"{folder}/{name}") for name in data_files]

    def exist(self) -> bool:
        """Return whether the folder contains window files, based on the schema of its last file."""
        return (
            bool(self._paths)
            and "avg"
            in nanos_compatible_session(self._spark)
            .read.parquet(self._paths[-1])
            .columns
        )

    def latest(self, count: int) -> DataFrame:
        """Read the key columns and ``avg_value`` from the last ``count`` files in name order."""
        schema = ", ".join([*(f"{name} string" for name in KEY_COLUMNS), "avg double"])
        return (
            self._spark.read.schema(schema)
            .parquet(*self._paths[-count:])
            .withColumnsRenamed(SHORT_NAMES)
        )


def nanos_compatible_session(spark: SparkSession) -> SparkSession:
    """Create a session that can read pandas' nanosecond timestamps, leaving the caller's config unchanged."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return session


def latest_dates_before(
    dates: list[date], batch_date: date | None, count: int
) -> list[date]:
    """Return the last ``count`` of the sorted ``dates`` before ``batch_date``, regardless of gaps.

    The batch date is excluded so that re-ingesting a batch uses the same baseline.
    """
    return [day for day in dates if batch_date is not None and day < batch_date][
        -count:
    ]
