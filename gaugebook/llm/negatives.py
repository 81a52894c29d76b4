"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

A negative that scores as high as the positive is often a mislabelled positive, and one far below gives no training
signal, so each positive defines a score window. Vectors are quantised, which makes scores exact and reproducible
across machines.

Every row is stored with its norm and its angles to a few reference directions. Each anchor block is then cogrouped
with each row block, once for the positives and once for the negatives. The angles bound each score, so inner products
are computed only for rows whose bounds overlap a window. A task emits only the top k rows per window, so the full
cross join is never materialized.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import MEGABYTE, ConfigurableLimit, get_target_parallelism
from gaugebook.functions.numbers import is_finite
from gaugebook.llm.angles import (
    Vectors,
    compute_norms_and_angles,
    fit_directions,
    top_k_in_range,
    score_top_k_candidates,
)
from gaugebook.llm.arrays import to_list_array, segment_ids, concat_ranges

# Size of an anchor block or row block. A task holds one of each in memory.
MINING_BLOCK_BYTES = ConfigurableLimit(
    "spark.gaugebook.miningBlockBytes", 32 * MEGABYTE
)

# Inner products of vectors up to this norm cannot overflow a long.
_MAX_NORM = 2**31
_MIN_BLOCK_ROWS = 2048
_MAX_TASKS = 100_000


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_window: tuple[int, int] = (30, 90),
    scale: int = 256,
    n_directions: int = 16,
    direction_sample_size: int = 1024,
) -> DataFrame:
    """For each anchor and each of its top positives, return the top negatives within that positive's score window.

    A score is the inner product of two embeddings with each component x quantised to ``floor(scale * x)``. Higher
    scores rank first, and ties go to the smaller id. The result has ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive that scores below zero has no negatives.

    A row is dropped if its id, label or embedding is null, or a component is null or not finite. Rows are deduplicated
    by id, keeping the minimum by label and vector. Short or empty vectors are zero-padded. Other columns are ignored,
    and empty input produces empty output. A norm large enough for scores to overflow a long raises an error.

    Args:
        df: ``vec_id``, ``label`` and ``embedding``. An anchor's positives are the other rows with the same label.
        percent_window: Minimum and maximum score of a negative, as percentages of the positive's score.
        direction_sample_size: Number of rows used to fit the directions. Affects performance only, not results.
    """
    if (
        not 0 <= percent_window[0] <= percent_window[1] <= 100
        or min(n_positives, n_negatives, n_directions) < 1
    ):
        raise ValueError(
            "the window must lie within 0 to 100 percent, and the counts must be positive"
        )
    miner = _HardNegativeMiner(
        _quantise_embeddings(df, is_anchor, scale), n_directions, direction_sample_size
    )
    anchors = miner.rows.filter("is_anchor")
    full_score_range = array(lit([-(_MAX_NORM**2), _MAX_NORM**2]))
    positives = materialize(
        miner.best(
            anchors.withColumn("windows", full_score_range),
            n_positives,
            same_label=True,
        )
    )

    min_score, max_score = (
        col("score").cast("decimal(19, 0)") * percent / 100
        for percent in percent_window
    )
    window = struct(
        "rank",
        array(ceil(min_score), floor(max_score)).cast("array<long>").alias("scores"),
    )
    windows = positives.groupBy("id").agg(
        sort_array(collect_list(window))["scores"].alias("windows")
    )
    negatives = miner.best(anchors.join(windows, "id"), n_negatives, same_label=False)

    positives_by_window = positives.selectExpr(
        "id", "rank AS window", "found_id AS positive_id", "score AS positive_score"
    )
    return negatives.join(positives_by_window, ["id", "window"]).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    vector = transform(embedding, lambda x: floor(x * scale)).alias("vector")
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(embedding, is_finite)
    )
    return valid_df.select(
        col("vec_id").alias("id"),
        "label",
        vector,
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )


class _HardNegativeMiner:
    """Top-k search over rows deduplicated by id and materialized with their ``norm`` and ``angles``."""

    def __init__(self, quantised_df: DataFrame, n_directions: int, sample_size: int):
        n_rows, n_anchors, max_dims = quantised_df.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        self._dims = dims = max_dims or 1
        sample = (
            quantised_df.orderBy(xxhash64("id"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        directions = fit_directions(
            _as_matrix(sample, dims).astype(float), n_directions
        )

        @arrow_udf("norm double, angles array<float>")
        def norm_and_angles_udf(vectors: pa.Array) -> pa.Array:
            norms, angles = compute_norms_and_angles(
                directions, _as_matrix(vectors, dims).astype(float)
            )
            if (norms > _MAX_NORM).any():
                raise ValueError(
                    "a vector is too long for its scores to fit a long; lower the scale"
                )
            angles_by_row = to_list_array(
                angles.ravel(), np.full(len(norms), n_directions)
            )
            return pa.StructArray.from_arrays(
                [pa.array(norms), angles_by_row], ["norm", "angles"]
            )

        deduplicated_df = quantised_df.groupBy("id").agg(
            F.min(struct("label", "vector", "is_anchor")).alias("row")
        )
        self.rows = materialize(
            deduplicated_df.withColumn(
                "placed", norm_and_angles_udf("row.vector")
            ).select("id", "row.*", "placed.*")
        )

        rows_per_block = max(
            MINING_BLOCK_BYTES.of(quantised_df) // (8 * dims + 4 * n_directions), 1
        )
        self._n_anchor_blocks = n_anchors // rows_per_block + 1
        cores_per_anchor_block = (
            quantised_df.sparkSession.sparkContext.defaultParallelism
            // self._n_anchor_blocks
        )
        self._n_row_blocks = max(
            n_rows // rows_per_block + 1,
            min(2 * cores_per_anchor_block, n_rows // _MIN_BLOCK_ROWS),
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top k rows by ``rank`` for each anchor ``id`` and each of its ``windows``, numbered from 1."""
        dims = self._dims

        def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _search(anchor_block, row_block.sort_by("id"), dims, k, same_label)

        id_type = self.rows.schema["id"].dataType.simpleString()
        block_pairs = self._in_blocks(anchors, is_anchors=True).cogroup(
            self._in_blocks(self.rows, is_anchors=False)
        )
        candidates = block_pairs.applyInArrow(
            search, f"id {id_type}, window long, found_id {id_type}, score long"
        )
        rank = row_number().over(
            Window.partitionBy("id", "window").orderBy(desc("score"), "found_id")
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    def _in_blocks(self, df: DataFrame, is_anchors: bool) -> GroupedData:
        """Group rows by block pair. Blocks are assigned by id hash, so frequent labels or vectors cause no skew."""
        block_counts = {
            "anchor_block": self._n_anchor_blocks,
            "row_block": self._n_row_blocks,
        }
        block_col, other_block_col = (
            block_counts if is_anchors else reversed(block_counts)
        )
        replicated_df = df.select(
            *(col(name).alias(name) for name in df.columns),
            pmod(xxhash64("id"), lit(block_counts[block_col]))
            .cast("int")
            .alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
                other_block_col
            ),
        )
        n_partitions = max(
            min(self._n_anchor_blocks * self._n_row_blocks, _MAX_TASKS),
            get_target_parallelism(df),
        )
        return replicated_df.repartition(n_partitions, *block_counts).groupBy(
            *block_counts
        )


def _search(
    anchor_block: pa.Table, row_block: pa.Table, dims: int, k: int, same_label: bool
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(anchor_block) and len(row_block):
        anchor_vectors = _as_vectors(anchor_block, dims)
        row_vectors = _as_vectors(row_block, dims)
        row_labels, anchor_labels, anchor_row_idx = (
            pc.index_in(table[name], row_block[name]).fill_null(-1).to_numpy()
            for table, name in [
                (row_block, "label"),
                (anchor_block, "label"),
                (anchor_block, "id"),
            ]
        )
        for anchor_idx, windows in enumerate(
            map(np.array, anchor_block["windows"].to_pylist())
        ):
            eligible = np.flatnonzero(
                (row_labels == anchor_labels[anchor_idx]) == same_label
            )
            candidates, scores = score_top_k_candidates(
                anchor_vectors,
                anchor_idx,
                row_vectors,
                eligible[eligible != anchor_row_idx[anchor_idx]],
                windows,
                k,
            )
            for window_number, window in enumerate(windows, 1):
                top_k = top_k_in_range(candidates, scores, window, k)
                matches.append(
                    np.stack(
                        np.broadcast_arrays(
                            anchor_idx, window_number, candidates[top_k], scores[top_k]
                        )
                    )
                )
    anchor_idx, window, row_idx, score = np.hstack(matches)
    anchor_ids = anchor_block["id"].take(anchor_idx)
    match_ids = row_block["id"].take(row_idx)
    return pa.table(
        {"id": anchor_ids, "window": window, "found_id": match_ids, "score": score}
    )


def _as_vectors(block: pa.Table, dims: int) -> Vectors:
    angles = pc.list_flatten(block["angles"]).to_numpy().reshape(len(block), -1)
    return Vectors(
        _as_matrix(block["vector"].combine_chunks(), dims),
        block["norm"].to_numpy(),
        angles.T.copy(),
    )


def _as_matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dims), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
