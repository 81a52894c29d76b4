"""Group near-duplicates by SimHash, using the anchor points of a covering code as join keys (Afrati et al., 2014).

A Hamming code has covering radius 1: every value is within one bit of a codeword, called its home anchor.
Each value is replicated to all anchors within that radius plus the distance threshold. Two values within the
threshold therefore both reach the home anchor of either, and only values that share an anchor are compared.

A code over all 64 bits would need about 10,000 replicas of each fingerprint at distance 3. Instead, the
fingerprint is split into enough parts that near-duplicates differ by at most one bit in some part, and the code
is applied per part. Distance 3 needs two parts, 2^26 anchors per part, and 32 replicas in total. There are no
false negatives.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import ConfigurableLimit, build_group_lookup
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.names import unique_column_name
from gaugebook.llm.arrays import segment_ids, concat_ranges
from gaugebook.llm.columns import make_text_udf
from gaugebook.llm.words import LOWER_CASE, WordSequences
from gaugebook.search.components import connected_components, union_sets

# Target fingerprints per side of a comparison tile. Skewed anchors are split into tiles to spread them across tasks.
TILE_ROWS = ConfigurableLimit("spark.gaugebook.anchorTileRows", 1024)
# Maximum rows with the same id and text to shuffle to one task. Above this, they are deduplicated map-side first.
MAX_REPEATED_ROWS = ConfigurableLimit("spark.gaugebook.maxRepeatedRows", 10_000)

_SEED = 42
_MAX_DISTANCE = 15
_ANCHOR_KEY = ["part", "anchor"]
# Skew detection ignores values that fill at most this fraction of a tile. Tile size stays bounded because only
# 497 values map to an anchor at distance 3.
_UNCOUNTED_SHARE = 1 / 128
# Up to this many pairs, checking for a match in the JVM is cheaper than passing the tile to NumPy.
_SMALL_PAIR_COUNT = 1024


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of
    the XXH64 hashes of the shingles, including duplicates. A text shorter than a shingle is treated as one
    shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_text_udf(
        lambda texts: [_compute_simhashes(texts, shingle_words)], "fingerprint long"
    )
    return simhash_udf(text.cast("string"))["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Two rows are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id``
    is the minimum ``doc_id`` in the connected component. Texts without words are matched like any other, and
    duplicate rows are preserved. A row with a null id gets its component's id, which is null only if every id in
    the component is null. Other columns are dropped. Empty input returns no rows.
    """
    fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    with_roots = _with_component_roots(fingerprints, max_distance)
    groups = salted_join(
        with_roots.drop("row"),
        materialize(_select_representatives(with_roots)),
        ["root"],
    )
    components = groups.select(
        "fingerprint", col("keeper.doc_id").alias("component_id")
    )
    return salted_join(fingerprints, components, ["fingerprint"]).select(
        "row.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each of the ``near_duplicate_groups``.

    Ties are broken by a hash of the text and then by the other columns. Exact duplicates are reduced to one row.
    """
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "copy")

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        with_sort_key = df.withColumn(
            rank_col, expr("to_json(struct(* EXCEPT (text)))")
        )
        ranked = with_sort_key.withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        return ranked.filter(col(rank_col) == 1).drop(rank_col)

    fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    keys_to_keep = _select_representatives(
        _with_component_roots(fingerprints, max_distance)
    ).select(col("keeper").alias(key_col))
    # Matching the join key types exactly avoids a cast in the join, so the window after it can reuse its shuffle.
    keyed = docs.withColumn(
        key_col, _row_key().cast(keys_to_keep.schema[key_col].dataType)
    )
    key_counts = fingerprints.groupBy(col("row").alias(key_col)).count()
    hot_keys = build_group_lookup(
        key_counts.filter(col("count") > MAX_REPEATED_ROWS.of(docs)).select(key_col)
    )
    if hot_keys is not None:
        keyed = keyed.join(hot_keys, key_col, "left_anti").union(
            deduplicate_by_key(keyed.join(hot_keys, key_col, "left_semi"))
        )
    return deduplicate_by_key(keyed.join(keys_to_keep, key_col)).drop(key_col)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return ``node`` to ``root`` edges that connect distinct fingerprints within ``max_distance``.

    The edges yield the same connected components as the full set of matching pairs. Each tile emits a spanning
    forest, so the number of edges for a dense cluster is linear in its size.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["residents"], batch["visitors"])
            forests = [
                _build_spanning_forest(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                for left, right in tiles
            ]
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), ["node", "root"]
            )

    def has_neighbour(fingerprint: Column) -> Column:
        def is_neighbour(candidate: Column) -> Column:
            return (bit_count(fingerprint.bitwiseXOR(candidate)) <= max_distance) & (
                fingerprint != candidate
            )

        return exists("visitors", is_neighbour)

    is_large = size("residents").cast("long") * size("visitors") > _SMALL_PAIR_COUNT
    tiles = _build_comparison_tiles(fingerprints, max_distance).filter(
        is_large | exists("residents", has_neighbour)
    )
    return tiles.mapInArrow(compare_tiles, "node long, root long")


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids by text, and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        _row_key().alias("row"),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``row`` key and its component's ``root`` fingerprint."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("row"))
    )
    roots = connected_components(
        link_similar_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _select_representatives(with_roots: DataFrame) -> DataFrame:
    return with_roots.groupBy("root").agg(F.min("row").alias("keeper"))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordSequences(texts, LOWER_CASE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_ids = segment_ids(n_shingles)
    shingles = words.phrases(
        concat_ranges(words.first[:-1], n_shingles),
        np.minimum(words.counts, shingle_words)[text_ids],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(text_ids)
    )
    # Deriving bit counts from a histogram of each byte takes 8 passes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _replicate_to_anchors(values: DataFrame, n_parity_bits: int) -> DataFrame:
    """Replicate each row to every ``anchor`` codeword within two bits of its ``value``; ``is_home`` marks the nearest.

    Bit positions start at 1. A value's syndrome is the XOR of the positions of its set bits, and is 0 for a
    codeword. Nearby codewords are therefore found by flipping two bits whose positions XOR to the syndrome.
    Position 0 means no flip and yields the home anchor.
    """
    positions = list(range(2**n_parity_bits))

    def bit_mask(position: Column) -> Column:
        return shiftrightunsigned(
            call_function("shiftleft", lit(1).cast("long"), position), 1
        )

    def parity(parity_bit: int) -> Column:
        mask = sum(
            1 << (position - 1) for position in positions if position >> parity_bit & 1
        )
        return bit_count(col("value").bitwiseAND(mask)) % 2

    flip = col("flip")
    other_flip = col("flip").bitwiseXOR(col("syndrome"))
    anchor = col("value").bitwiseXOR(bit_mask(flip)).bitwiseXOR(bit_mask(other_flip))
    return (
        values.withColumn(
            "syndrome",
            sum(
                parity(parity_bit) * 2**parity_bit
                for parity_bit in range(n_parity_bits)
            ),
        )
        .withColumn("flip", explode(lit(positions)))
        .filter((flip < other_flip) | (flip == 0))
        .select(*values.columns, anchor.alias("anchor"), (flip == 0).alias("is_home"))
        .drop("value")
    )


def _build_comparison_tiles(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group fingerprints by anchor into comparison tiles of bounded size.

    ``residents`` holds fingerprints whose home is the tile's anchor, and ``visitors`` holds the candidates to
    compare them with. Skewed anchors are detected from per-part value counts, which avoids shuffling the
    replicas just to count them.
    """
    n_parts = max_distance // 2 + 1
    tile_rows = TILE_ROWS.of(fingerprints)
    n_parity_bits = (64 // n_parts + 1).bit_length() - 1
    n_bits = 2**n_parity_bits - 1
    parts = fingerprints.select(
        "fingerprint", explode(lit(list(range(n_parts)))).alias("part")
    )
    shifted = call_function(
        "shiftrightunsigned", col("fingerprint"), col("part") * n_bits
    )
    values = parts.withColumn("value", shifted.bitwiseAND(2**n_bits - 1))

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("count"))) / tile_rows)

    frequent = (
        values.groupBy("part", "value")
        .count()
        .filter(col("count") > tile_rows * _UNCOUNTED_SHARE)
    )
    grid_shape = count_tiles(col("is_home")).alias("n_rows"), count_tiles(
        lit(True)
    ).alias("n_columns")
    skewed = materialize(
        _replicate_to_anchors(frequent, n_parity_bits)
        .groupBy(*_ANCHOR_KEY)
        .agg(*grid_shape)
        .filter("n_columns > 1")
    )
    replicas = salted_join(
        _replicate_to_anchors(values, n_parity_bits), skewed, _ANCHOR_KEY, "left"
    ).fillna(1, ["n_rows", "n_columns"])

    def hash_to_bucket(n_buckets_col: str) -> Column:
        return pmod(xxhash64("fingerprint"), n_buckets_col)

    def explode_buckets(n_buckets_col: str) -> Column:
        return explode(sequence(lit(0), col(n_buckets_col) - 1))

    home_replicas = (
        replicas.filter("is_home")
        .withColumn("row", hash_to_bucket("n_rows"))
        .withColumn("column", explode_buckets("n_columns"))
    )
    candidates = replicas.withColumn("row", explode_buckets("n_rows")).withColumn(
        "column", hash_to_bucket("n_columns")
    )
    combined = home_replicas.withColumnRenamed("fingerprint", "resident").unionByName(
        candidates.withColumnRenamed("fingerprint", "visitor"), allowMissingColumns=True
    )
    tiles = combined.groupBy(*_ANCHOR_KEY, "row", "column").agg(
        collect_list("resident").alias("residents"),
        collect_list("visitor").alias("visitors"),
    )
    return tiles.select("residents", "visitors")


def _build_spanning_forest(
    home_fingerprints: np.ndarray, candidates: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root fingerprint to the minimum of its component in the tile."""
    nodes = np.union1d(home_fingerprints, candidates)
    adjacency = (
        np.bitwise_count((home_fingerprints[:, None] ^ nodes).view(np.uint64))
        <= max_distance
    )
    home_indices, node_indices = np.nonzero(adjacency)
    roots = union_sets(
        np.arange(len(nodes)),
        np.searchsorted(nodes, home_fingerprints)[home_indices],
        node_indices,
    )
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
