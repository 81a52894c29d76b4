"""Size-based decisions on when to broadcast, materialize or repartition a DataFrame."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

from gaugebook.cluster.scratch import materialize

MEGABYTE = 1024 * 1024


class ConfigurableLimit(NamedTuple):
    """A size limit exposed as a Spark setting so it can be tuned to cluster memory. It never affects results."""

    setting: str
    default: int

    def of(self, rows: DataFrame) -> int:
        return int(rows.sparkSession.conf.get(self.setting, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS = ConfigurableLimit("spark.gaugebook.maxGroupRows", 2_000_000)
# Questions are broadcast up to this measured size. Above it, a search shuffles both sides.
MAX_PROBE_BYTES = ConfigurableLimit("spark.gaugebook.maxProbeBytes", 32 * MEGABYTE)
# Baselines and SLO rules are broadcast up to this measured size. Above it, the join shuffles all windows.
MAX_LOOKUP_BYTES = ConfigurableLimit("spark.gaugebook.maxLookupBytes", 64 * MEGABYTE)
# Vectors per block in a shuffle-based search. A task holds two blocks at a time.
BLOCK_ROWS = ConfigurableLimit("spark.gaugebook.blockRows", 8192)
# Above this many questions in an exact search of the same cards, it is cheaper to cluster the cards and prune blocks.
MAX_UNPRUNED_PROBES = ConfigurableLimit("spark.gaugebook.maxUnprunedProbes", 131_072)
# Up to this many duplicate vectors go through cell assignment. Above it, only one does and the rest are joined back.
MAX_CARRIED_COPIES = ConfigurableLimit("spark.gaugebook.maxCarriedCopies", 4)
# Total size of the export files a streaming job processes at once. A larger backlog is split into several steps.
MAX_STEP_BYTES = ConfigurableLimit(
    "spark.gaugebook.maxStepBytes", 256 * 1024 * MEGABYTE
)
# Maximum number of paths per scan. More files than this are read in several steps.
MAX_LISTED_FILES = ConfigurableLimit("spark.gaugebook.maxListedFiles", 50_000)
# Mean bucket size at which a table's bucket count doubles. Updating one row rewrites its whole bucket.
MAX_BUCKET_BYTES = ConfigurableLimit("spark.gaugebook.maxBucketBytes", 256 * MEGABYTE)

_BYTES_PER_ROW = 16
_BYTES_PER_FIELD = 12
_MAX_BROADCAST_GROUPS = 4_000_000
_SCAN_PLAN_NODES = {"LogicalRelation", "LocalRelation", "Filter", "Project", "Union"}


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to plan broadcasts. It is based on file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_one_task(
    rows: DataFrame, max_rows: ConfigurableLimit = MAX_GROUP_ROWS
) -> bool:
    """Return whether a DataFrame is small enough that skew detection would cost more than it saves."""
    return estimate_size_bytes(rows) <= max_rows.of(rows) * _BYTES_PER_ROW


def is_simple_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a simple scan, which costs no more to reread than a materialized copy."""
    nodes = [rows._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        if node.nodeName() not in _SCAN_PLAN_NODES:
            return False
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return True


def computed_once(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is already a simple scan."""
    return rows if is_simple_scan(rows) else materialize(rows)


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that several steps read, unless it is a simple scan or small enough to recompute."""
    return rows if fits_one_task(rows) else computed_once(rows)


def can_broadcast(rows: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_lookup_limit(rows: DataFrame) -> bool:
    """Return whether the measured size of a table of strings and numbers is within ``MAX_LOOKUP_BYTES``.

    Always False when broadcast joins are disabled.
    """
    if rows.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
        return False
    strings = concat_ws("", *(name for name, dtype in rows.dtypes if dtype == "string"))
    (n_bytes,) = rows.agg(
        F.sum(octet_length(strings) + _BYTES_PER_FIELD * len(rows.columns))
    ).first()
    return (n_bytes or 0) <= MAX_LOOKUP_BYTES.of(rows)


def with_known_size(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, such as an aggregate, unless it can already be broadcast.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side before
    learning the actual size. Once materialized, it is broadcast if it is small enough.
    """
    return rows if can_broadcast(rows) else materialize(rows)


def build_group_lookup(groups: DataFrame) -> DataFrame | None:
    """Materialize a lookup table of statistics per hot group, to join back to the rows. Return None if it is empty.

    There can only be a few hot groups, but the row count is still checked before broadcasting.
    """
    groups = materialize(groups)
    n_groups = groups.count()
    if n_groups == 0:
        return None
    return broadcast(groups) if n_groups <= _MAX_BROADCAST_GROUPS else groups


def get_target_parallelism(rows: DataFrame) -> int:
    """Return a partition count that uses the whole cluster, for work that is compute-heavy for its input size."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition before compute-heavy work if cores would otherwise be idle.

    A tiny table is not worth the shuffle, and a large one has enough partitions already.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if 4 * MEGABYTE < estimate_size_bytes(rows) < cores * 64 * MEGABYTE
        else rows
    )
