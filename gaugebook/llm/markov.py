"""Variable-order Markov models over the UTF-8 bytes of short strings, with Witten-Bell smoothing.

Spark counts the n-grams of all strings. Every context that occurs more than once is kept, so the model grows
with its input, uses long contexts where the data supports them, and backs off to shorter ones elsewhere. An n-gram
is packed into an integer as a leading 1 followed by its bytes, so dropping the last byte gives its context.

Models whose measured size is small enough are broadcast. Larger ones are joined as tables, with the same results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    ln,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    try_element_at,
    zeroifnull,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import ConfigurableLimit, with_known_size
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.names import unique_column_name
from gaugebook.llm.arrays import (
    flatten_utf8,
    segment_ids,
    concat_ranges,
    iter_text_slices,
)
from gaugebook.llm.columns import make_text_udf, with_struct_fields

# Broadcast threshold for the combined n-gram count of two models. Each n-gram takes at most 40 bytes.
MAX_BROADCAST_GRAMS = ConfigurableLimit("spark.gaugebook.maxBroadcastGrams", 2_000_000)

MAX_ORDER = 6
# Sentinel byte, never used in UTF-8, that marks the start and end of a string.
_BOUNDARY_BYTE = 0xFF
_UNIFORM_PROBABILITY = 1 / 256


class MarkovModel(NamedTuple):
    """A materialized table with the ``count`` of each ``gram``, and its row count."""

    counts: DataFrame
    n_grams: int
    max_order: int


def fit_markov_model(strings: DataFrame, max_order: int = 5) -> MarkovModel:
    """Fit a model to the strings in the first column. Empty input gives a uniform distribution over bytes."""
    if not 0 <= max_order <= MAX_ORDER:
        raise ValueError(f"max_order must be between 0 and {MAX_ORDER}")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for grams in _grams_by_order(*_encode_with_terminator(batch[0]), max_order):
                yield pa.record_batch(
                    list(np.unique(grams, return_counts=True)), ["gram", "count"]
                )

    counts = (
        strings.mapInArrow(count_grams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    context_total = F.sum("count").over(Window.partitionBy(shiftright("gram", 8)))
    pruned_counts = materialize(
        counts.withColumn("total", context_total).filter(col("total") > 1).drop("total")
    )
    return MarkovModel(pruned_counts, pruned_counts.count(), max_order)


def with_log_ratio(
    df: DataFrame, text: Column, model: MarkovModel, baseline: MarkovModel
) -> DataFrame:
    """Add ``log_ratio``: a string's per-byte log-likelihood under ``model`` minus that under ``baseline``.

    The string terminator counts as a byte, and null is treated as an empty string.
    """
    if model.n_grams + baseline.n_grams <= MAX_BROADCAST_GRAMS.of(df):
        return with_struct_fields(df, _ratio_by_lookup(text, model, baseline))
    join_key = unique_column_name(df, "string")
    ratio_col = unique_column_name(df, "ratio")
    keyed_df = df.withColumn(join_key, coalesce(text, lit("")))
    ratios = materialize(
        _ratios_by_join(
            keyed_df.select(col(join_key).alias("string")), model, baseline
        ).toDF(join_key, ratio_col)
    )
    return (
        salted_join(keyed_df, ratios, [join_key])
        .withColumn("log_ratio", col(ratio_col))
        .drop(join_key, ratio_col)
    )


class _Lookup(NamedTuple):
    """In-memory model: sorted n-grams and contexts, their counts, and the number of distinct next bytes per context."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray
    followers: np.ndarray
    max_order: int

    @classmethod
    def of(cls, model: MarkovModel) -> "_Lookup":
        table = model.counts.toArrow().sort_by("gram")
        grams = table["gram"].to_numpy()
        counts = table["count"].to_numpy()
        contexts, starts, n_followers = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        return cls(
            grams,
            counts,
            contexts,
            np.add.reduceat(counts, starts),
            n_followers,
            model.max_order,
        )

    def mean_log_likelihood(self, texts: pa.Array) -> np.ndarray:
        flat_bytes, lengths = _encode_with_terminator(texts)
        probability = np.full(len(flat_bytes), _UNIFORM_PROBABILITY)
        for grams in _grams_by_order(flat_bytes, lengths, self.max_order):
            positions, context_idx = _search_sorted_keys(self.contexts, grams >> 8)
            matched_idx, gram_idx = _search_sorted_keys(self.grams, grams[positions])
            numerator = self.followers[context_idx] * probability[positions]
            numerator[matched_idx] += self.gram_counts[gram_idx]
            probability[positions] = numerator / (
                self.context_counts[context_idx] + self.followers[context_idx]
            )
        return (
            np.bincount(segment_ids(lengths), np.log(probability), len(texts)) / lengths
        )


def _ratio_by_lookup(text: Column, model: MarkovModel, baseline: MarkovModel) -> Column:
    broadcast_lookups = model.counts.sparkSession.sparkContext.broadcast(
        [tuple(_Lookup.of(m)) for m in (model, baseline)]
    )

    def compute_log_ratio(texts: pa.Array) -> list[np.ndarray]:
        model_scores, baseline_scores = (
            _Lookup(*arrays).mean_log_likelihood(texts)
            for arrays in broadcast_lookups.value
        )
        return [model_scores - baseline_scores]

    return make_text_udf(compute_log_ratio, "log_ratio double")(text)


def _ratios_by_join(
    strings: DataFrame, model: MarkovModel, baseline: MarkovModel
) -> DataFrame:
    """Return each distinct ``string`` with its ``log_ratio``. Each distinct n-gram is scored only once."""
    max_order = max(model.max_order, baseline.max_order)
    strings = materialize(
        strings.distinct().withColumn("number", monotonically_increasing_id())
    )

    def extract_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            flat_bytes, lengths = _encode_with_terminator(batch["string"])
            *_, longest_grams = _grams_by_order(flat_bytes, lengths, max_order)
            yield pa.record_batch(
                [np.repeat(batch["number"].to_numpy(), lengths), longest_grams],
                ["number", "gram"],
            )

    occurrences = strings.mapInArrow(extract_grams, "number long, gram long")
    scored_df = salted_join(
        occurrences,
        _gram_ratios(occurrences.select("gram").distinct(), model, baseline, max_order),
        ["gram"],
    )
    return strings.join(
        scored_df.groupBy("number").agg(avg("log_ratio").alias("log_ratio")), "number"
    ).drop("number")


def _gram_ratios(
    grams: DataFrame, model: MarkovModel, baseline: MarkovModel, max_order: int
) -> DataFrame:
    """Compute the ``log_ratio`` of each ``gram``'s last byte, using one join per context length."""
    counts = model.counts.withColumn("sign", lit(1)).union(
        baseline.counts.withColumn("sign", lit(-1))
    )
    last_byte = col("gram").bitwiseAND(255)
    context = shiftright("gram", 8)
    # The map is bounded: a context has at most 256 distinct next bytes.
    followers = map_from_entries(collect_list(struct(last_byte, "count"))).alias(
        "followers"
    )
    by_context = counts.groupBy("sign", context.alias("context"))
    contexts = materialize(by_context.agg(followers, F.sum("count").alias("total")))

    gram_count = zeroifnull(try_element_at("followers", last_byte))
    n_followers = size("followers")
    smoothed_prob = (gram_count + n_followers * col("probability")) / (
        col("total") + n_followers
    )
    gram_probs = grams.select(
        "gram",
        explode(lit([1, -1])).alias("sign"),
        lit(_UNIFORM_PROBABILITY).alias("probability"),
    )
    for leading_one in (256**order for order in range(max_order + 1)):
        order_contexts = with_known_size(
            contexts.filter(col("context").between(leading_one, 2 * leading_one - 1))
        )
        keyed_df = gram_probs.withColumn("context", context % leading_one + leading_one)
        joined_df = salted_join(keyed_df, order_contexts, ["sign", "context"], "left")
        gram_probs = joined_df.select(
            "gram", "sign", coalesce(smoothed_prob, "probability").alias("probability")
        )
    return materialize(
        gram_probs.groupBy("gram").agg(
            F.sum(col("sign") * ln("probability")).alias("log_ratio")
        )
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[0])
    )


def _encode_with_terminator(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a terminator to each string and return the concatenated bytes and the length of each string."""
    flat_bytes, offsets = flatten_utf8(texts, bytes([_BOUNDARY_BYTE]))
    return flat_bytes, np.diff(offsets)


def _grams_by_order(
    flat_bytes: np.ndarray, lengths: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each byte, one array per context length from 0 to ``max_order``."""
    positions = concat_ranges(0, lengths)
    packed = np.zeros(len(flat_bytes), np.int64)
    for order in range(max_order + 1):
        packed |= (
            np.where(
                positions < order, _BOUNDARY_BYTE, np.roll(flat_bytes, order)
            ).astype(np.int64)
            << 8 * order
        )
        yield packed | 1 << 8 * (order + 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted keys and return the indices of the matches in ``queries`` and in ``keys``."""
    key_idx = np.searchsorted(keys, queries)
    in_bounds = np.flatnonzero(key_idx < len(keys))
    matched_idx = in_bounds[keys[key_idx[in_bounds]] == queries[in_bounds]]
    return matched_idx, key_idx[matched_idx]
