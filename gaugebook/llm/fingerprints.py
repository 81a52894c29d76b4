"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010), a form of weighted MinHash.

Each sample of two fingerprints matches with a probability equal to the generalised Jaccard similarity of the
texts: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights. Only DataFrame
operations are used. Terms are counted within each row and aggregated into samples map-side, so only a few small
rows per document are shuffled.
"""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline_outer,
    length,
    lit,
    ln,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gaugebook.functions.evaluation import let

# Hexadecimal digits stored per sample. Different samples collide with a probability of 1 in 65,536.
SAMPLE_DIGITS = 4

# Samples are computed in bands that share the same generated code. Wider bands are slower to plan and to run.
_SAMPLES_PER_BAND = 16
# A text's minimum draw exceeds this multiple of its mean with a probability of 4e-18, below double precision.
_PRUNING_FACTOR = 40.0


def damped_count(count: Column) -> Column:
    """Return the sublinear term frequency, which keeps very common words from dominating the similarity."""
    return 1 + ln(count)


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    n_samples: int = 64,
    weight: Callable[[Column], Column] = damped_count,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and a hexadecimal ``fingerprint`` for each distinct combination of keys and ``text``.

    Terms are lower-cased words split on ASCII whitespace. A null or blank text has no terms and gets an all-zero
    fingerprint. Keys may be null. Duplicate rows produce one row, other columns are ignored, and empty input
    produces empty output. Each sample is a hash of the minimum draw itself, so ties do not affect the result.

    Args:
        n_samples: Samples per fingerprint. The standard error of a similarity is at most 0.5 / sqrt(n_samples).
        weight: Maps a term's count in the text to a positive weight.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be positive")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    term_counts = docs.select(*keys, xxhash64("text"), _term_counts(col("text"))).toDF(
        *key_aliases, "text_hash", "terms"
    )
    rng = random.Random(seed)
    group_cols = [*key_aliases, "text_hash"]
    min_draws = [
        F.min(_exponential_draw(rng)) for _ in range(min(n_samples, _SAMPLES_PER_BAND))
    ]
    band_salts = [rng.getrandbits(63) for _ in range(0, n_samples, _SAMPLES_PER_BAND)]
    bands = (
        _salted_terms(term_counts, band_salts, weight)
        .groupBy(*group_cols, "band")
        .agg(
            array_join(transform(array(*min_draws), _sample_to_hex), "").alias("digits")
        )
    )
    fingerprint = array_join(
        sort_array(collect_list(struct("band", "digits")))["digits"], ""
    )
    fingerprints_df = bands.groupBy(*group_cols).agg(
        lower(substring(fingerprint, 1, n_samples * SAMPLE_DIGITS))
    )
    return fingerprints_df.drop("text_hash").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(SAMPLE_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, SAMPLE_DIGITS)
        == substring(right, pos, SAMPLE_DIGITS),
    )
    return when(right.isNotNull(), array_size(matches) / array_size(starts))


def _term_counts(text: Column) -> Column:
    """Return an array of each distinct ``term`` hash and its ``count`` by run-length encoding the sorted hashes."""

    def run_length_encode(hashes: Column) -> Column:
        def build_runs(boundaries: Column) -> Column:
            def build_run(start: Column, index: Column) -> Column:
                return struct(
                    get(hashes, start).alias("term"),
                    (get(boundaries, index + 1) - start).alias("count"),
                )

            return transform(F.slice(boundaries, 1, size(boundaries) - 1), build_run)

        def is_boundary(index: Column) -> Column:
            return coalesce(get(hashes, index) != get(hashes, index - 1), lit(True))

        return let(F.filter(sequence(lit(0), size(hashes)), is_boundary), build_runs)

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    return let(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )


def _salted_terms(
    term_counts: DataFrame, band_salts: list[int], weight: Callable[[Column], Column]
) -> DataFrame:
    """Explode to one row per ``band`` and ``term``, with its ``weight`` and the pruning threshold (``hopeless``).

    A text without terms gets one row per band, with all of its draws pruned. The draw's input columns are
    non-nullable, which avoids a null check before every operation in the generated code.
    """
    total_weight = aggregate(
        "terms", lit(0.0), lambda acc, term: acc + weight(term["count"]).cast("double")
    )
    pruning_threshold = coalesce(
        try_divide(lit(_PRUNING_FACTOR), total_weight), lit(-1.0)
    )
    salted_cols = {
        "term": coalesce(col("term").bitwiseXOR(col("salt")), lit(0)),
        "weight": coalesce(weight(col("count")).cast("double"), lit(1.0)),
    }
    return (
        term_counts.withColumn("hopeless", pruning_threshold)
        .select("*", posexplode(lit(band_salts)).alias("band", "salt"))
        .select("*", inline_outer("terms"))
        .withColumns(salted_cols)
    )


def _sample_to_hex(sample: Column) -> Column:
    short_hash = when(
        sample.isNotNull(), pmod(xxhash64(sample), lit(16**SAMPLE_DIGITS))
    ).otherwise(0)
    return lpad(F.hex(short_hash), SAMPLE_DIGITS, "0")


def _exponential_draw(rng: random.Random) -> Column:
    """Build one sample's draw for a ``term``: exponential with rate ``weight``. The minimum draw becomes the sample.

    Ioffe draws r and c from Gamma(2, 1) and a uniform b, computes the step t = floor(ln(weight) / r + b), and returns
    c * exp(-r * (t + 1 - b)). With uniform u and v, r = -ln(u * v) and b = -ln(u) / r have the same distribution, and
    the value becomes c * v * (u * v)^t. The value depends only on the term and its step, so it identifies the pair.

    Logarithms dominate the cost. The step is 0 whenever u <= weight < 1 / v, which leaves only one logarithm. Since
    -ln(z) >= 1 - z, a lower bound needs none. If that bound exceeds the pruning threshold (``hopeless``), as it does
    for most draws, the value is null.

    The expression is built as a SQL string because building this many through the Column API takes seconds.
    """

    def draw_uniform_pair() -> tuple[str, str]:
        bits = f"xxhash64(term ^ {rng.getrandbits(63)}L)"
        halves = f"shiftrightunsigned({bits}, 32)", f"({bits} & {2**32 - 1}L)"
        return tuple(f"(({half} + 0.5D) * {2.0**-32}D)" for half in halves)

    (u, v), (x, y) = draw_uniform_pair(), draw_uniform_pair()
    r, c = f"(-ln({u} * {v}))", f"(-ln({x} * {y}))"
    step = f"floor(ln(weight / {u}) / {r})"
    value = f"{c} * {v} * if(weight * {v} < 1 AND weight >= {u}, 1D, pow({u} * {v}, {step}))"
    lower_bound = f"(1 - {x} * {y}) * {v} * if(weight * {v} < 1, 1D, {u} / weight)"
    return expr(f"if({lower_bound} > hopeless, NULL, {value})")
