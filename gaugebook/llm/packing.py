"""Pack documents into training sequences of several context sizes, grouped into load-balanced steps.

Short documents waste attention in a long window, and long ones lose their context in a short window. Each is therefore
assigned to the shortest tier that fits it, and short documents fill the gaps in longer tiers (after Yao et al., 2025).

Texts are hash-partitioned into fixed-size shards in a single shuffle, which also mixes their sources. Each shard is
tokenized and packed independently. A shard wastes less than one window, so a global ordering would gain nothing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import (
    MEGABYTE,
    get_target_parallelism,
    build_group_lookup,
    computed_once,
)
from gaugebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_text_slices,
)
from gaugebook.llm.tiers import TierConfig, plan_sequences
from gaugebook.llm.vocabularies import BroadcastableTokenizer

# Token ids are stored in the format that training data loaders memory-map: unsigned 32-bit little-endian.
TOKEN_TYPE = np.dtype("<u4")

# Per-row overhead added to the text size, so that empty texts also count towards the shard size.
_ROW_BYTES = 64
_SHARDS_PER_TASK = 16
_PIECES_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, tier long, step_id long, rank long, "
    "tokens binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastableTokenizer,
    eos_id: int,
    tiers: TierConfig = TierConfig(),
    shard_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Return one row per document chunk, with its ``tokens`` and its position in a packed sequence.

    A document is its tokenized ``text`` followed by ``eos_id``, ``doc_tokens`` tokens in total. A chunk covers
    ``length`` tokens from ``start`` and is placed at ``offset`` in ``sequence_id``, whose context size is ``tier``.
    Sequences with the same ``step_id`` share a tier, and each is read by one ``rank``. At most one sequence per shard
    is not full.

    Null and empty texts encode to just the EOS token. Every row is packed, including duplicates and rows with a null
    ``doc_id``, and empty input produces empty output. Other columns are dropped. Ties are broken by id and text, so
    the result does not depend on row order, unless one row has enough duplicates to fill a shard.

    Args:
        shard_bytes: Bytes of text packed together in one shard. A task needs about ten times this much memory.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
        token_ids, doc_lengths = _encode(
            shard["text"].combine_chunks(), broadcast_tokenizer.value, eos_id
        )
        sequences = list(plan_sequences(doc_lengths.tolist(), tiers))
        length, doc_idx, start = np.array(
            [chunk for sequence in sequences for chunk in sequence.pieces]
        ).T
        n_chunks = np.array([len(sequence.pieces) for sequence in sequences])
        sequence_idx = segment_ids(n_chunks)
        chunk_offsets = lengths_to_offsets(length)
        tier, step, rank = np.array([sequence_plan[:3] for sequence_plan in sequences])[
            sequence_idx
        ].T
        base_id = shard["shard"][0].as_py() << 32
        tokens = token_ids[
            concat_ranges(lengths_to_offsets(doc_lengths)[doc_idx] + start, length)
        ]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": base_id + sequence_idx,
                "offset": chunk_offsets[:-1]
                - chunk_offsets[lengths_to_offsets(n_chunks)[sequence_idx]],
                "tier": tier,
                "step_id": base_id + step,
                "rank": rank,
                "tokens": to_binary_array(
                    tokens.view(np.uint8), chunk_offsets * TOKEN_TYPE.itemsize
                ),
            }
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECES_SCHEMA}"
    return (
        _assign_shards(docs, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def build_padded_sequences(chunks: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build the training input: each sequence's ``tokens``, padded to its tier, and the ``lengths`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "tokens"))
    ).alias("pieces")
    concatenated_tokens = aggregate(
        "pieces.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
    )
    n_bytes = (col("tier") * TOKEN_TYPE.itemsize).cast("int")
    pad_bytes = np.array(pad_id, TOKEN_TYPE).tobytes()
    group_cols = ["step_id", "rank", "sequence_id", "tier"]
    padded_tokens = rpad(concatenated_tokens, n_bytes, lit(pad_bytes)).alias("tokens")
    return (
        chunks.groupBy(*group_cols)
        .agg(sorted_chunks)
        .select(*group_cols, col("pieces.length").alias("lengths"), padded_tokens)
    )


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign rows to shards by hash. Duplicates that would overflow a shard are spread out by input position."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")
    hashed_df = computed_once(docs.select("doc_id", text)).withColumn(
        "row_hash", xxhash64("doc_id", "text")
    )
    n_bytes = F.sum(octet_length("text").cast("long") + _ROW_BYTES).alias("n_bytes")
    sizes = materialize(
        hashed_df.groupBy("row_hash").agg(n_bytes, count("*").alias("n_copies"))
    )
    n_shards = max(-(-(sizes.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes), 1)
    shard_key = col("row_hash")
    if (
        hot_keys := build_group_lookup(
            sizes.filter((col("n_copies") > 1) & (col("n_bytes") > shard_bytes))
        )
    ) is not None:
        hashed_df = hashed_df.withColumn("place", monotonically_increasing_id()).join(
            hot_keys, "row_hash", "left"
        )
        shard_key = when(col("n_copies").isNull(), shard_key).otherwise(
            xxhash64("place")
        )
    sharded_df = hashed_df.select(
        "doc_id", "text", "row_hash", pmod(shard_key, lit(n_shards)).alias("shard")
    )
    # With few shards, extra partitions make it less likely that two shards hash to the same task.
    return sharded_df.repartition(
        max(
            4 * min(get_target_parallelism(docs), n_shards),
            n_shards // _SHARDS_PER_TASK,
        ),
        "shard",
    )


def _encode(
    texts: pa.Array, tokenizer: BroadcastableTokenizer, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all documents and each document's token count, including EOS."""
    encoded = pa.concat_arrays(
        [tokenizer.encode(texts[row_slice]) for row_slice in iter_text_slices(texts)]
    )
    lengths = encoded.value_lengths().to_numpy().astype(np.int64)
    return (
        np.insert(
            encoded.flatten().to_numpy().astype(TOKEN_TYPE), np.cumsum(lengths), eos_id
        ),
        lengths + 1,
    )
