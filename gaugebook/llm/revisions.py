"""Compare each document's fingerprint with those of its revised text and of the next document.

Documents are shuffled once, by id range. Each range includes a copy of the document that follows its last row, so
pairing, fingerprinting and both comparisons need no further shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    lead,
    length,
    lit,
    lower,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sha2,
    unhex,
    when,
    xxhash64,
)

from gaugebook.llm.fingerprints import fingerprint_similarity, weighted_fingerprints

_RANGES_PER_PARTITION = 16
_SAMPLED_PER_RANGE = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the next text in descending id order, wrapping around at the end.

    Ids must be integers or strings. Null ids sort last, and ties are broken by text. Null text becomes an empty
    string, and other input columns are dropped. Rows flagged ``is_borrowed`` are copies of range boundary rows,
    required by ``compute_revision_similarity``.
    """
    docs = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    window = Window.partitionBy("id_range").orderBy(
        "is_borrowed", col("doc_id").desc(), "text"
    )
    window_cols = {
        "place": row_number().over(window),
        "next_text": lead("text").over(window),
    }
    return _assign_id_ranges(docs).withColumns(window_cols)


def compute_revision_similarity(
    paired_docs: DataFrame, edited_text: Column
) -> DataFrame:
    """Fingerprint each document from ``with_next_text`` and its ``edited_text``, and compute similarity scores.

    ``near_edited`` compares the original with the edited text, and ``near_next`` compares it with the next document.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    key_cols = ["id_range", "place", "is_borrowed", "doc_id", "n_chars"]
    variants = (
        paired_docs.withColumn("n_chars", length("text").cast("long"))
        .select(
            *key_cols, posexplode(array("text", edited_text)).alias("variant", "text")
        )
        .withColumn("digest", when(col("variant") == 1, unhex(sha2("text", 256))))
    )
    fingerprints = (
        weighted_fingerprints(variants, [*key_cols, "variant", "digest"])
        .groupBy(*key_cols)
        .agg(
            lower(F.hex(F.max("digest"))).alias("edited_sha256"),
            min_by("fingerprint", "variant").alias("fingerprint"),
            max_by("fingerprint", "variant").alias("edited_fingerprint"),
        )
        .withColumn(
            "next_fingerprint",
            lead("fingerprint").over(Window.partitionBy("id_range").orderBy("place")),
        )
    )
    return fingerprints.filter(~col("is_borrowed")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
            "near_edited"
        ),
        fingerprint_similarity(col("fingerprint"), col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def _assign_id_ranges(docs: DataFrame) -> DataFrame:
    """Add ``id_range`` and copy each range's highest-id document into the next range, wrapping around to the first."""
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ids = docs.select("doc_id").dropna()
    n_ids, max_id = ids.agg(F.count("*"), F.max("doc_id")).first()
    is_sampled = (
        pmod(xxhash64("doc_id"), lit(n_ids + 1)) <= _SAMPLED_PER_RANGE * n_ranges
    )
    sampled_ids = sorted(
        {max_id, *(row.doc_id for row in ids.filter(is_sampled).distinct().collect())}
        - {None}
    )
    upper_bounds = sampled_ids[::-_SAMPLED_PER_RANGE][::-1]

    literals = (
        f"string(X'{bound.encode().hex()}')" if isinstance(bound, str) else str(bound)
        for bound in upper_bounds
    )
    boundary_ids = expr(
        f"CAST(array({', '.join(literals)}) AS array<{dict(docs.dtypes)['doc_id']}>)"
    )
    range_id = _count_below(boundary_ids, len(upper_bounds))
    is_boundary = (col("doc_id") == get(boundary_ids, range_id)) | lit(not upper_bounds)
    target_ranges = when(
        is_boundary, array(range_id, (range_id + 1) % max(len(upper_bounds), 1))
    ).otherwise(array(range_id))
    assigned_docs = docs.select(
        "*", posexplode(target_ranges).alias("is_borrowed", "id_range")
    )
    return assigned_docs.withColumn("is_borrowed", col("is_borrowed") == 1)


def _count_below(sorted_ids: Column, n_ids: int) -> Column:
    """Count the values in ``sorted_ids`` that are less than ``doc_id``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_ids, count + step - 1) < col("doc_id"), count + step
        ).otherwise(count)

    return aggregate(
        lit([2**power for power in range(n_ids.bit_length(), -1, -1)]), lit(0), advance
    )
