"""Mix sources according to target weights, with a cap on the number of epochs per source.

Targets come from capped water-filling. Each source is repeated for as many full epochs as its target allows, and
the remainder is sampled from its documents in a seeded random order, which misses the target by at most half a
document. Only DataFrame operations are used. Document sizes are range-partitioned, so a source of any size is spread
over many tasks; the texts are not shuffled as long as the table of sources can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.skew import salted_join, with_positions
from gaugebook.functions.names import unique_column_name


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with null last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("is_null", isnull("source"))
    )
    ranked_df = with_positions(sources, [], ["is_null", "source"], lit(1))
    cycle_idx = (col("position") % len(cycle)).cast("int")
    return ranked_df.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_idx).alias("weight"),
    )


def water_fill(
    sources: DataFrame, total: float | None = None, max_epochs: float = 3.0
) -> DataFrame:
    """Add ``target`` to a DataFrame that has one row per source, with ``source_size`` and ``weight``.

    The total, by default the sum of the sizes, is allocated by weight. Targets are clamped at ``max_epochs`` times
    the source size and the excess is redistributed until no target exceeds its cap. If all weighted sources are
    clamped, the targets sum to less than the total.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, n_clamped = 0.0, None
    while True:
        is_clamped = cap <= weight * level
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            F.sum(when(is_clamped, cap).otherwise(0.0)).alias("clamped_size"),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
            F.sum("source_size").alias("size"),
        ).first()
        if stats.n_clamped == n_clamped or not stats.open_weight:
            return sources.withColumn("target", least(cap, weight * level))
        n_clamped = stats.n_clamped
        level = max(
            level,
            ((stats.size if total is None else total) - stats.clamped_size)
            / stats.open_weight,
        )


def with_repeat_counts(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``repeats`` in the mix, and its source's ``source_size`` and ``target`` in words.

    ``repeats`` is deterministic given the data and the seed. A null source is treated as its own source. Null or
    blank texts have no words and are never sampled. Duplicate rows all count, and rows of a source with the same id
    and text are sampled together or not at all. Empty input produces empty output. Existing columns with the same
    names are replaced.

    Args:
        weights: ``source`` and ``weight``. Positive weights are summed per source; sources with none are not sampled.
        total_words: Size of the mix in words. Defaults to the input size.
    """
    if max_epochs < 0 or (total_words or 0) < 0:
        raise ValueError("max_epochs and total_words must not be negative")
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    sizes = docs.select(
        _source_key().alias("key"),
        sample_hash.alias("draw"),
        word_count(col("text")).alias("size"),
    )
    plans = _build_sampling_plans(sizes, weights, total_words, max_epochs)

    join_key = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    joined_df = salted_join(
        docs.withColumn(join_key, _source_key()),
        plans.toDF(join_key, plan_col),
        [join_key],
    )
    extra_repeat = coalesce(sample_hash <= plan["last_draw"], lit(False)).cast("long")
    repeats = when(col("text").rlike(r"\S"), plan["epochs"] + extra_repeat).otherwise(0)
    new_cols = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "repeats": repeats,
    }
    return joined_df.withColumns(new_cols).drop(join_key, plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``with_repeat_counts``, numbering its copies from 1 in ``epoch``."""
    packed_df = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    sampled_df = with_repeat_counts(
        packed_df, weights, total_words, max_epochs, seed
    ).filter(col("repeats") > 0)
    repeats_col = unique_column_name(docs, "repeats")
    unpacked_df = sampled_df.select("row.*", col("repeats").alias(repeats_col))
    return unpacked_df.withColumn("epoch", explode(sequence(lit(1), repeats_col))).drop(
        repeats_col
    )


def _source_key() -> Column:
    """Build a non-null join key that keeps a null source distinct from all other sources."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _build_sampling_plans(
    sizes: DataFrame, weights: DataFrame, total_words: float | None, max_epochs: float
) -> DataFrame:
    """Compute the full ``epochs`` and the partial epoch's inclusive hash cutoff (``last_draw``) per source ``key``."""
    sizes_by_hash = materialize(
        sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        sizes_by_hash.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    targets = water_fill(
        materialize(sources.fillna(0.0, "weight")), total_words, max_epochs
    ).drop("weight")
    targets = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )

    positions_df = salted_join(
        with_positions(sizes_by_hash, ["key"], ["draw"], col("size")), targets, ["key"]
    )
    remaining_words = col("target") - col("epochs") * col("source_size")
    sampled_df = positions_df.filter(
        col("position") + col("size") / 2 < remaining_words
    )
    plans = targets.join(
        sampled_df.groupBy("key").agg(F.max("draw").alias("last_draw")), "key", "left"
    )
    return materialize(
        plans.select(
            "key", struct("source_size", "target", "epochs", "last_draw").alias("plan")
        )
    )
