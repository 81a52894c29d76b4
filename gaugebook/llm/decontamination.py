"""Find benchmark passages in training documents, and remove the passages or the documents.

The hashes of the benchmark's normalised n-grams are broadcast, so every window of every document is looked up
without a shuffle. Each hit is verified against the n-gram's words, so hash collisions cause no false positives.
Normalisation lower-cases A-Z and splits on non-alphanumeric ASCII characters, so matching ignores case,
punctuation and line breaks.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import MEGABYTE, ConfigurableLimit
from gaugebook.cluster.skew import salted_join, with_positions
from gaugebook.functions.names import unique_column_name
from gaugebook.llm.arrays import segment_ids, concat_ranges
from gaugebook.llm.columns import make_text_udf, with_struct_fields
from gaugebook.llm.words import (
    LOWER_CASE_ALPHANUMERIC,
    SPANS_TYPE,
    WindowHashes,
    WordSequences,
)

# Benchmark text size limit per broadcast; the index is about five times as large. Larger benchmarks take more scans.
MAX_BENCHMARK_BYTES = ConfigurableLimit(
    "spark.gaugebook.maxBenchmarkBytes", 16 * MEGABYTE
)

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_FILTER_BITS_PER_NGRAM = 64


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_words: int = 10
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to every row.

    A word is a hit if it is part of a match with ``ngram_words`` consecutive words of a benchmark item, or with
    the whole item if that is shorter. ``hit_spans`` holds the runs of matched words, and ``item_ids`` the
    distinct ids of the matched items, as sorted strings.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. A null or empty text has no
    words, whether in a document or an item. An item with a null id still matches but is omitted from ``item_ids``.
    An empty benchmark matches nothing, and empty input gives empty output. Existing columns with the same name as
    an output column are replaced.

    Args:
        benchmark: A DataFrame with ``item_id`` and ``text`` columns.
    """
    if ngram_words < 1:
        raise ValueError("ngram_words must be positive")
    *prior_chunks, last_chunk = _split_benchmark(benchmark)
    if not prior_chunks:
        return with_struct_fields(docs, _match_benchmark_items(last_chunk, ngram_words))
    join_key = unique_column_name(docs, "text_digest")
    prior_hits_col = unique_column_name(docs, "earlier")
    hits = _find_hits_by_text(docs, prior_chunks, ngram_words).toDF(
        join_key, prior_hits_col
    )
    joined_df = salted_join(
        docs.withColumn(join_key, sha2("text", 256)), hits, [join_key], "left"
    )
    contamination = _match_benchmark_items(last_chunk, ngram_words, col(prior_hits_col))
    return with_struct_fields(joined_df, contamination).drop(join_key, prior_hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_words: int = 10
) -> DataFrame:
    """Return the rows in which ``with_contamination`` finds no hits, unchanged."""
    annotated_df = with_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, ngram_words
    )
    return annotated_df.filter(col("n_hit") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_words: int = 10
) -> DataFrame:
    """Return the output of ``with_contamination`` with the hit spans removed from ``text``. Nulls are preserved."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        words = WordSequences(texts, LOWER_CASE_ALPHANUMERIC)
        return [words.without(words.in_spans(spans))]

    has_hits = col("n_hit") > 0
    cleaned_text = make_text_udf(remove_spans, "text string")(
        when(has_hits, col("text")), "hit_spans"
    )["text"]
    annotated_df = with_contamination(docs, benchmark, ngram_words)
    return annotated_df.withColumn(
        "text", when(has_hits, cleaned_text).otherwise(col("text"))
    )


class _NgramSet(NamedTuple):
    """Benchmark n-grams sorted by hash, with a single-hash Bloom filter that rejects most non-matching hashes."""

    hashes: np.ndarray
    filter_bits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    joined_words: bytes
    item_ids: list[str | None]
    lengths: list[int]

    @classmethod
    def of(cls, items: pa.Table, ngram_words: int) -> "_NgramSet":
        words = WordSequences(items["text"].combine_chunks(), LOWER_CASE_ALPHANUMERIC)
        n_ngrams = np.maximum(words.counts - ngram_words + 1, words.counts > 0)
        positions = concat_ranges(words.first[:-1], n_ngrams)
        item_indices = segment_ids(n_ngrams)
        lengths = np.minimum(words.counts, ngram_words)[item_indices]
        hashes = WindowHashes(words).at(positions, lengths)
        order = np.argsort(hashes)
        filter_bits = np.zeros(
            1 << (len(hashes) * _FILTER_BITS_PER_NGRAM // 16).bit_length(), np.uint8
        )
        np.bitwise_or.at(filter_bits, *_filter_bit_positions(hashes, len(filter_bits)))
        columns = (
            column[order].astype(np.int32)
            for column in (*words.bounds(positions, lengths), item_indices)
        )
        item_ids = items["item_id"].to_pylist()
        return cls(
            hashes[order],
            filter_bits,
            *columns,
            words.joined,
            item_ids,
            np.unique(lengths).tolist(),
        )

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, list[slice]]:
        """Return the indices of the hashes that are in the set, and the slice of matching entries for each."""
        byte_indices, masks = _filter_bit_positions(hashes, len(self.filter_bits))
        candidates = np.flatnonzero(self.filter_bits[byte_indices] & masks)
        low, high = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        is_present = high > low
        return candidates[is_present], list(
            map(slice, low[is_present].tolist(), high[is_present].tolist())
        )

    def verify(self, phrase: bytes, entries: slice) -> set[str | None]:
        """Return the item ids of the entries whose words exactly match the phrase."""
        candidates = zip(self.starts[entries], self.ends[entries], self.items[entries])
        return {
            self.item_ids[item]
            for start, end, item in candidates
            if self.joined_words[start:end] == phrase
        }


def _filter_bit_positions(
    hashes: np.ndarray, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    return hashes.view(np.int64) & (n_bytes - 1), np.uint8(1) << (
        hashes >> np.uint64(61)
    ).astype(np.uint8)


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the items and split them into chunks that exceed ``MAX_BENCHMARK_BYTES`` by less than one item."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    max_bytes = MAX_BENCHMARK_BYTES.of(items)
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        return [items]
    positioned_df = with_positions(
        items.withColumn("draw", xxhash64("item_id", "text")), [], ["draw"], item_bytes
    )
    chunked_df = materialize(
        positioned_df.select(
            "item_id", "text", floor(col("position") / max_bytes).alias("part")
        )
    )
    return [
        chunked_df.filter(col("part") == chunk_id)
        for (chunk_id,) in chunked_df.select("part").distinct().collect()
    ]


def _find_hits_by_text(
    docs: DataFrame, chunks: list[DataFrame], ngram_words: int
) -> DataFrame:
    """Scan the documents once per benchmark chunk and return only the hits, keyed by text digest."""
    hits = None
    for chunk in chunks:
        chunk_hits = with_struct_fields(
            docs.select("text"), _match_benchmark_items(chunk, ngram_words)
        ).filter(col("n_hit") > 0)
        chunk_hits = materialize(
            chunk_hits.select(
                sha2("text", 256).alias("digest"), "hit_spans", "item_ids"
            ).distinct()
        )
        hits = chunk_hits if hits is None else hits.union(chunk_hits)
    merged = struct(
        *(flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids"))
    )
    return materialize(hits.groupBy("digest").agg(merged.alias("hits")))


def _match_benchmark_items(
    items: DataFrame, ngram_words: int, prior_hits: Column | None = None
) -> Column:
    """Match ``text`` against these items and merge the result with ``prior_hits`` from other items."""
    broadcast_ngrams = items.sparkSession.sparkContext.broadcast(
        tuple(_NgramSet.of(items.toArrow(), ngram_words))
    )
    prior_hits = (
        lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>")
        if prior_hits is None
        else prior_hits
    )
    scan_udf = make_text_udf(
        lambda *columns: _scan(_NgramSet(*broadcast_ngrams.value), *columns),
        _CONTAMINATION_SCHEMA,
    )
    return scan_udf(
        col("text").cast("string"), prior_hits["hit_spans"], prior_hits["item_ids"]
    )


def _scan(
    ngrams: _NgramSet, texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
) -> tuple:
    words = WordSequences(texts, LOWER_CASE_ALPHANUMERIC)
    hashes = WindowHashes(words)
    is_hit = words.in_spans(prior_spans)
    items_by_text = defaultdict(
        set,
        {
            text_index: set(ids)
            for text_index, ids in enumerate(prior_item_ids.to_pylist())
            if ids
        },
    )
    for length in ngrams.lengths:
        windows = words.windows(length)
        matches, entries = ngrams.lookup(hashes.at(windows, length))
        positions = windows[matches]
        phrases = list(words.phrases(positions, length))
        items_by_phrase = {
            phrase: ngrams.verify(phrase, entry)
            for phrase, entry in dict(zip(phrases, entries)).items()
        }
        for text_index, phrase in set(zip(words.text_of(positions).tolist(), phrases)):
            items_by_text[text_index] |= items_by_phrase[phrase]
        is_hit |= words.covered(
            positions[
                np.array([bool(items_by_phrase[phrase]) for phrase in phrases], bool)
            ],
            length,
        )
    item_ids = [
        sorted(items_by_text[text_index] - {None}) for text_index in range(len(texts))
    ]
    return words.counts, words.per_text(is_hit), words.spans(is_hit), item_ids
