"""Cross join the blocks of two tables without writing a copy to disk for each block pair.

A shuffle would write each block once for every block on the other side. Instead, each block is serialized into one
compressed value, a *pack*, and Spark's Cartesian product pairs the packs without a shuffle: each task holds one left
block and streams a partition of the right packs.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import BLOCK_ROWS, MEGABYTE

_MAX_PACK_BYTES = 32 * MEGABYTE
# Packs are already compressed, and large enough that Parquet must check the row group size from the first row.
_PACK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# Takes a left block and an iterator over a task's right rows (each a list of blocks), and returns the result tables.
PackVisitor = Callable[[pa.Table, Iterator[list[pa.Table]]], Iterable[pa.Table]]


def pack(block: pa.Table) -> pa.Array:
    """Serialize a block to a compressed Arrow IPC stream, returned as a single-element binary array."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(block.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()])


def packed(df: DataFrame) -> DataFrame:
    """Serialize each partition into packs of at most ``BLOCK_ROWS`` rows, or fewer if the rows are wide."""
    block_rows = BLOCK_ROWS.of(df)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            n_rows = min(
                block_rows, _MAX_PACK_BYTES * len(buffer) // max(buffer.nbytes, 1) + 1
            )
            while len(buffer) >= n_rows:
                yield buffer[:n_rows]
                buffer = buffer[n_rows:]
        if buffer:
            yield buffer

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"pack": pack(block)}) for block in iter_blocks(batches)
        )

    return df.mapInArrow(pack_partition, "pack binary")


def materialize_packs(packs: DataFrame) -> DataFrame:
    """Materialize a DataFrame of packs with Parquet options suited to large, compressed values."""
    return materialize(packs, options=_PACK_WRITE_OPTIONS)


def build_left_packs(df: DataFrame) -> DataFrame:
    """Build the left side of ``cross_join_packs``, using few packs because each costs a scan of the right side."""
    repartitioned = df.repartition(df.count() // BLOCK_ROWS.of(df) + 1)
    packs = materialize_packs(
        packed(repartitioned).select(
            monotonically_increasing_id().alias("number"), col("pack").alias("left")
        )
    )
    return packs.repartitionByRange(max(packs.count(), 1), "number")


def cross_join_packs(
    left: DataFrame, right: DataFrame, visitor: PackVisitor, schema: str
) -> DataFrame:
    """Pair each ``build_left_packs`` block with every right row, calling ``visitor`` once per block and right partition.

    The right side is coalesced to at most one partition per core, so the output per left row does not grow with it.
    It is scanned once per left block, so pass it through ``materialize_packs`` first unless it is small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        for (_, left_pack), grouped_pairs in groupby(
            pairs, key=lambda pair: (pair[0].as_py(), pair[1].as_py())
        ):
            for result in visitor(
                _unpack(left_pack),
                (
                    [_unpack(right_pack.as_buffer()) for right_pack in pair[2:]]
                    for pair in grouped_pairs
                ),
            ):
                yield from result.to_batches()

    coalesced_right = right.coalesce(left.sparkSession.sparkContext.defaultParallelism)
    # In a Cartesian product, Spark buffers a partition of the second side in memory and streams the first.
    product = coalesced_right.crossJoin(left.hint("shuffle_replicate_nl"))
    return product.select(*left.columns, *right.columns).mapInArrow(
        process_partition, schema
    )


def _unpack(value: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        value, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
