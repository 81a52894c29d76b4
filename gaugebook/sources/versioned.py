"""A versioned, partitioned Parquet table with atomic commits.

Overwriting partitions in place loses rows if a job fails between deleting the old files and moving
in the new ones. Instead, Spark writes each change to a new folder, and a small JSON manifest that lists
the current folders of every partition is committed last::

    <path>/_data/<write>/part=2026-03-01/*.parquet
    <path>/_versions/7.json

A failed job leaves the previous version current, and readers keep the snapshot they opened unless its rows are
purged with ``erase``. Files are immutable, and files from earlier runs are never deleted; ``superseded_folders`` lists
what a retention policy may delete. Only one writer at a time is supported. A path that contains plain Parquet files
opens as a read-only table.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from gaugebook.cluster.files import (
    AnyPath,
    Location,
    ManagedFolder,
    use_small_read_splits,
)
from gaugebook.cluster.scratch import materialize, scratch_scope
from gaugebook.cluster.sizing import MEGABYTE, estimate_size_bytes
from gaugebook.cluster.skew import lacking
from gaugebook.schemas import PARQUET_OPTIONS, create_empty_df

PartitionFolders = dict[str, list[str]]
BatchId = int | str
# Attaches an ``Observation`` after the final shuffle, where a retried task is counted only once.
Observer = Callable[[DataFrame], DataFrame]
# Populates columns after the final shuffle and sort, so that large values are neither shuffled nor spilled.
Finisher = Callable[[DataFrame], DataFrame]

# Number of consecutive ``cluster_by`` values written by the same task.
_CLUSTER_WIDTH = 256
# An upsert compacts a partition once inserts have fragmented it into this many folders.
_MAX_FOLDERS = 16
# A rewrite compacts partitions that exceed this many files each, plus one file per ``_FILE_BYTES`` of data.
_MAX_SMALL_FILES = 4
_FILE_BYTES = 2 * MEGABYTE
# Writes of at least this size use Zstandard, which compresses text and vectors much better than Snappy.
_LARGE_WRITE_BYTES = 4 * MEGABYTE

_current_run_folders: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    batch_id: BatchId | None = None


@dataclass(frozen=True)
class AppendResult:
    """The appended rows, and the rows that already existed in their partitions (None if there were none).

    ``continuing`` is the subset of appended rows that were written to non-empty partitions.
    """

    rows: DataFrame
    earlier: DataFrame | None
    continuing: DataFrame


class VersionedTable:
    """A persistent table with a declared schema, empty until first written.

    Args:
        partition: A non-null, low-cardinality expression, such as a date. For ``upsert`` and
            ``delete`` it must be derived from the key, so that a row never changes partition.
        cluster_by: An integer column to cluster rows by, enabling data skipping for filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        schema: StructType,
        partition: Column,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self._partition = partition
        self._cluster_by = cluster_by
        self._order = [cluster_by] if cluster_by else []
        self._options = dict(PARQUET_OPTIONS)

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        if self.is_plain_parquet():
            df = (
                self.spark.read.schema(self.schema)
                .parquet(str(self.root))
                .select(*self.schema.names)
            )
            return (
                df
                if partitions is None
                else df.filter(self._partition.isin(*partitions))
            )
        return self._scan(
            self._current().folders,
            None if partitions is None else set(map(str, partitions)),
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to. A plain Parquet table is read in full."""
        return self.read(None if self.is_plain_parquet() else self._partitions_of(df))

    def partitions(self) -> list[str]:
        """Return the sorted names of the partitions written so far, including empty ones."""
        return (
            self._partitions_of(self.read())
            if self.is_plain_parquet()
            else sorted(self._current().folders)
        )

    def append(self, df: DataFrame, batch_id: BatchId) -> AppendResult:
        """Append rows without a shuffle. Idempotent for the latest ``batch_id``, which a restarted stream replays."""
        after = self._current()
        if after.batch_id == batch_id:
            before = self._load(after.number - 1)
        else:
            before = after
            after = self._publish(
                before,
                _merge_partition_folders(
                    before.folders, self._write(df, rebalance=False)
                ),
                batch_id,
            )
        added = {
            name: folders[-1:]
            for name, folders in after.folders.items()
            if folders != before.folders.get(name)
        }
        existing_partitions = {name for name in added if before.folders.get(name)}
        existing_df = (
            self._scan(before.folders, existing_partitions)
            if existing_partitions
            else None
        )
        return AppendResult(
            self._scan(added),
            existing_df,
            continuing=self._scan(added, existing_partitions),
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] = (),
        partition_by: Column | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite every partition present in ``df``, and truncate any others listed in ``partitions``.

        Args:
            rebalance: Shuffle the rows to reduce the file count. Otherwise each task writes its own rows.
        """
        current = self._current()
        truncated = {str(partition): [] for partition in partitions}
        self._publish(
            current,
            current.folders | truncated | self._write(df, rebalance, partition_by),
            current.batch_id,
        )

    def retire(self, partitions: Iterable[object]) -> None:
        """Drop partitions that are no longer needed. Replaying the latest ``append`` remains a no-op."""
        current = self._current()
        to_drop = set(map(str, partitions))
        retained = {
            name: folders
            for name, folders in current.folders.items()
            if name not in to_drop
        }
        self._publish(current, retained, current.batch_id)
        self._remove_own(
            folder for name in to_drop for folder in current.folders.get(name, [])
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        dropped: DataFrame | None = None,
        batch_id: BatchId | None = None,
        observe: Observer | None = None,
        finish: Finisher | None = None,
    ) -> DataFrame:
        """Upsert rows by key, delete the ``dropped`` keys and return the upserted rows as written.

        Keys must be unique in ``df``. It is evaluated once, and only partitions with updated or deleted rows,
        or that need compaction, are rewritten.
        """
        current = self._current()
        added = self._write(df, observe=observe, finish=finish)
        written_df = self._scan(added)
        affected = {name for name in added if current.folders.get(name)}
        keys = self._scan(added, affected).select(*key)
        if dropped is not None and current.folders:
            keys = keys.union(dropped.select(*key))
            affected = affected.union(self._partitions_of(dropped))
        fragmented = {
            name for name in added if len(current.folders.get(name, [])) >= _MAX_FOLDERS
        }
        self._publish(
            current,
            _merge_partition_folders(
                self._without(current, affected, keys, fragmented), added
            ),
            batch_id,
        )
        return written_df

    def delete(self, keys: DataFrame) -> list[str]:
        """Delete the rows that match ``keys`` on all of its columns, then purge them with ``erase``."""
        self.require_writable()
        current, keys = self._current(), keys.distinct()
        self._publish(current, self._without(current, self._partitions_of(keys), keys))
        return self.erase(keys)

    def erase(self, keys: DataFrame) -> list[str]:
        """Purge this run's superseded folders that contain any of the keys, and return those from other runs."""
        superseded = self._superseded()
        if not superseded or not (partitions := self._homes_of(keys, superseded)):
            return []
        folder = regexp_extract(
            "_metadata.file_path", "/(_data/[^/]+/[^/]+)/[^/]+$", 1
        ).alias("folder")
        deleted_df = (
            self._scan(superseded, partitions)
            .select(*keys.columns, folder)
            .join(keys, keys.columns, "left_semi")
        )
        return self._remove_own(
            sorted(
                row.folder for row in deleted_df.select("folder").distinct().collect()
            )
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version does not reference. Call only while no job is writing."""
        return sorted(
            f"{self.root}/{folder}"
            for folders in self._superseded().values()
            for folder in folders
        )

    def version(self) -> int:
        return self._current().number

    def last_batch(self) -> BatchId | None:
        return self._current().batch_id

    def changes_since(self, version: int) -> tuple[DataFrame, list[str]]:
        """Return the rows written since ``version``, and its partitions that have been overwritten or dropped."""
        old = self._load(version).folders
        new = self._current().folders
        added = {
            name: [folder for folder in new[name] if folder not in old.get(name, [])]
            for name in new
        }
        return self._scan(added), [
            name for name in old if not set(old[name]) <= set(new.get(name, []))
        ]

    def is_plain_parquet(self) -> bool:
        return (
            any(not name.startswith(("_", ".")) for name in self.root.names())
            and not self._file(1).exists()
        )

    def require_writable(self) -> None:
        if self.is_plain_parquet():
            raise PermissionError(
                f"{self.root} holds files this table did not write; load them into a new folder"
            )

    def _part(self) -> Column:
        return self._partition.cast("string").alias("part")

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return sorted(
            row.part for row in df.select(self._part()).dropna().distinct().collect()
        )

    def _homes_of(
        self, keys: DataFrame, candidate_partitions: Iterable[str]
    ) -> list[str]:
        return sorted(set(candidate_partitions).intersection(self._partitions_of(keys)))

    def _scan(
        self, folders: PartitionFolders, names: Iterable[str] | None = None
    ) -> DataFrame:
        root = str(self.root)
        partitions = folders if names is None else sorted(names)
        paths = [
            f"{root}/{folder}"
            for name in partitions
            for folder in folders.get(name, [])
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _write(
        self,
        df: DataFrame,
        rebalance: bool = True,
        partition_by: Column | None = None,
        observe: Observer | None = None,
        finish: Finisher | None = None,
    ) -> PartitionFolders:
        self.require_writable()
        output_folder = ManagedFolder(self.spark, self.root / "_data")
        _current_run_folders[output_folder.name] = output_folder
        typed_cols = [col(column.name).cast(column.dataType) for column in self.schema]
        output_df = df.select(
            *typed_cols,
            self._part() if partition_by is None else partition_by.alias("part"),
        )
        output_df = (
            self._rebalanced(output_df, spread=finish is not None)
            if rebalance
            else output_df
        )
        output_df = observe(output_df) if observe else output_df
        output_df = output_df.sortWithinPartitions("part", *self._order)
        writer = (
            finish(output_df).select(*typed_cols, "part") if finish else output_df
        ).write.options(**self._options)
        codec = "zstd" if estimate_size_bytes(df) >= _LARGE_WRITE_BYTES else None
        with nullcontext() if rebalance else use_small_read_splits(df.sparkSession):
            writer.partitionBy("part").parquet(
                str(output_folder), mode="append", compression=codec
            )
        return self._folders_of(output_folder.name)

    def _rebalanced(self, df: DataFrame, spread: bool) -> DataFrame:
        """Coalesce small partitions into few files and split large ones across tasks.

        With ``spread``, hash-distribute each partition of a sorted table across all tasks.
        """
        if spread and self._order:
            salt = pmod(
                xxhash64(*self._order), lit(self.spark.sparkContext.defaultParallelism)
            )
            return (
                df.withColumn("share", salt)
                .hint("rebalance", "part", "share")
                .drop("share")
            )
        if self._cluster_by is None:
            return df.hint("rebalance", "part")
        bucketed_df = df.withColumn(
            "range", floor(col(self._cluster_by) / _CLUSTER_WIDTH)
        )
        return bucketed_df.hint("rebalance", "part", "range").drop("range")

    @scratch_scope()
    def _without(
        self,
        version: _Version,
        partitions: Iterable[str],
        keys: DataFrame,
        to_compact: Iterable[str] = (),
    ) -> PartitionFolders:
        """Rewrite the partitions that contain any of the keys without those rows, and return the updated folders.

        The remaining rows are already partitioned, so they are shuffled only to compact small files.
        """
        non_empty_partitions = [
            name for name in partitions if version.folders.get(name)
        ]
        if not non_empty_partitions:
            return version.folders
        matched_df = self._scan(version.folders, non_empty_partitions).join(
            keys, keys.columns, "left_semi"
        )
        matched_df = materialize(matched_df.select(*keys.columns, self._part()))
        matched_partitions = [
            name for (name,) in matched_df.select("part").dropna().distinct().collect()
        ]
        truncated = {name: [] for name in (*sorted(matched_partitions), *to_compact)}
        if not truncated:
            return version.folders
        df = self._scan(version.folders, truncated)
        max_files = (
            _MAX_SMALL_FILES * len(truncated) + estimate_size_bytes(df) // _FILE_BYTES
        )
        is_fragmented = bool(to_compact) or len(df.inputFiles()) > max_files
        return (
            version.folders
            | truncated
            | self._write(lacking(df, matched_df.drop("part")), rebalance=is_fragmented)
        )

    def _superseded(self) -> PartitionFolders:
        current_folders = self._current().folders
        superseded = {}
        for write_id in (self.root / "_data").names():
            for name, (folder,) in self._folders_of(write_id).items():
                if folder not in current_folders.get(name, []):
                    superseded.setdefault(name, []).append(folder)
        return superseded

    def _remove_own(self, folders: Iterable[str]) -> list[str]:
        """Delete the given data folders if this run wrote them, and return the paths of the rest."""
        skipped_paths = []
        for folder in folders:
            _, write_id, partition = folder.split("/")
            managed_folder = _current_run_folders.get(write_id)
            if managed_folder and str(managed_folder) == str(
                self.root / f"_data/{write_id}"
            ):
                managed_folder.remove_entries([partition])
            else:
                skipped_paths.append(f"{self.root}/{folder}")
        return skipped_paths

    def _folders_of(self, write_id: str) -> PartitionFolders:
        names = [
            name
            for name in (self.root / f"_data/{write_id}").names()
            if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): [f"_data/{write_id}/{name}"] for name in names
        }

    def _file(self, number: int) -> Location:
        return self.root / f"_versions/{number}.json"

    def _load(self, number: int) -> _Version:
        return (
            _Version(**json.loads(self._file(number).read_text()))
            if number
            else _Version()
        )

    def _current(self) -> _Version:
        """Load the latest version. Version numbers are contiguous, so an exponential search avoids listing them."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return self._load(
            bisect_left(
                range(1, upper_bound),
                True,
                key=lambda number: not self._file(number).exists(),
            )
        )

    def _publish(
        self,
        current: _Version,
        folders: PartitionFolders,
        batch_id: BatchId | None = None,
    ) -> _Version:
        if folders == current.folders and batch_id in (None, current.batch_id):
            return current
        version = _Version(current.number + 1, folders, batch_id)
        staging_file = self.root / f"_versions/draft-{uuid.uuid4().hex}"
        staging_file.create_text(json.dumps(asdict(version)))
        staging_file.move_to(self._file(version.number))
        return version


def _merge_partition_folders(
    first: PartitionFolders, second: PartitionFolders
) -> PartitionFolders:
    return {name: first.get(name, []) + second.get(name, []) for name in first | second}
