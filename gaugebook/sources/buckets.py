"""A table whose large partitions are hash-bucketed by key to limit write amplification."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.sizing import MAX_BUCKET_BYTES
from gaugebook.sources.versioned import VersionedTable

_BUCKET_NAME_PATTERN = re.compile(r"(.*?)(?:\.\d+of(\d+))?")
# Number of candidate Bloom filter sizes, from 1 MB down to 1 KB. Parquet picks the smallest that is sufficient.
_BLOOM_FILTER_SIZES = 11


class BucketedTable(VersionedTable):
    """A ``VersionedTable`` partitioned by group and hash bucket, such as ``2026-03-09.5of8`` when grouped by day.

    A small group is a single bucket named after the group. Once its average bucket size exceeds ``MAX_BUCKET_BYTES``,
    it is rewritten with at least twice as many buckets, at a constant amortised cost per row. A new group starts with
    the largest existing bucket count. The layout is stored only in the partition names, so it is committed together
    with the data.

    Args:
        key: The column used to bucket rows and sort files.
        sought_by: Columns that get Parquet Bloom filters, so that point lookups skip most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        schema: StructType,
        group: Column,
        key: str,
        sought_by: Sequence[str],
    ):
        super().__init__(spark, path, schema, group)
        self._key = key
        self._order = [key]
        self._options["parquet.bloom.filter.adaptive.enabled"] = "true"
        for name in sought_by:
            self._options[f"parquet.bloom.filter.enabled#{name}"] = "true"
            self._options[f"parquet.bloom.filter.candidates.number#{name}"] = str(
                _BLOOM_FILTER_SIZES
            )

    def upsert(self, df: DataFrame, key: Sequence[str], **options: Any) -> DataFrame:
        folders_before = self._current().folders
        written = super().upsert(df, key, **options)
        folders_after = self._current().folders
        max_bytes = MAX_BUCKET_BYTES.of(df)
        changed_buckets = (
            name
            for name in folders_after
            if folders_after[name] != folders_before.get(name)
        )
        if oversized_groups := {
            _parse_bucket_group(name)
            for name in changed_buckets
            if self._bytes_of(folders_after[name]) > max_bytes
        }:
            self._spread(oversized_groups, max_bytes)
        return written

    def is_in(self, buckets: Sequence[str]) -> Column:
        """Return a predicate matching rows in the given buckets, which may come from an earlier table version."""
        return self._bucket(_bucket_counts_by_group(buckets)).isin(*buckets)

    def _part(self) -> Column:
        return self._bucket(_bucket_counts_by_group(self._current().folders)).alias(
            "part"
        )

    def _bucket(self, bucket_counts: dict[str, int]) -> Column:
        group = self._partition.cast("string")
        max_count = max(bucket_counts.values(), default=1)
        if max_count == 1:
            return group
        n_buckets = lit(max_count)
        for count in set(bucket_counts.values()) - {max_count}:
            n_buckets = when(
                group.isin(
                    [name for name in bucket_counts if bucket_counts[name] == count]
                ),
                count,
            ).otherwise(n_buckets)
        bucket_id = pmod(xxhash64(self._key), n_buckets)
        return concat_ws(
            ".", group, when(n_buckets > 1, concat_ws("of", bucket_id, n_buckets))
        )

    def _spread(self, groups: set[str], max_bytes: int) -> None:
        folders = self._current().folders
        group_sizes = defaultdict(int)
        for name in folders:
            if _parse_bucket_group(name) in groups:
                group_sizes[_parse_bucket_group(name)] += self._bytes_of(folders[name])
        bucket_counts = _bucket_counts_by_group(folders)
        new_bucket_counts = {
            group: 2 * -(-size // max_bytes)
            for group, size in group_sizes.items()
            if size > bucket_counts[group] * max_bytes
        }
        if old_buckets := [
            name for name in folders if _parse_bucket_group(name) in new_bucket_counts
        ]:
            self.replace(
                self.read(old_buckets), old_buckets, self._bucket(new_bucket_counts)
            )

    def _bytes_of(self, folders: Iterable[str]) -> int:
        return sum((self.root / folder).size() for folder in folders)

    def _homes_of(self, keys: DataFrame, candidate_buckets: Iterable[str]) -> list[str]:
        """Return all candidate buckets in the keys' groups, since superseded folders may use any earlier layout."""
        groups = {
            group
            for (group,) in keys.select(self._partition.cast("string"))
            .distinct()
            .collect()
        }
        return [
            name for name in candidate_buckets if _parse_bucket_group(name) in groups
        ]


def _parse_bucket_group(bucket: str) -> str:
    return _BUCKET_NAME_PATTERN.fullmatch(bucket)[1]


def _bucket_counts_by_group(buckets: Iterable[str]) -> dict[str, int]:
    """Return each group's highest bucket count, since names from earlier layouts with fewer buckets may remain."""
    counts = sorted(
        (match[1], int(match[2] or 1))
        for match in map(_BUCKET_NAME_PATTERN.fullmatch, buckets)
    )
    return dict(counts)
