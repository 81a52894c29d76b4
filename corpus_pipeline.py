"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, pseudonymise and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables, and processes the
full output of the previous stage. Every stage but the last preserves the input columns and their values, except
for the pseudonyms in ``text``. This includes extra columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugebook.cluster.scratch import materialize
from gaugebook.llm.decontamination import drop_contaminated
from gaugebook.llm.language import fit_language_model, filter_by_language
from gaugebook.llm.mixing import cyclic_weights, mix_sources
from gaugebook.llm.pseudonyms import pseudonymise_text, get_session_secret
from gaugebook.llm.simhash import drop_near_duplicates
from gaugebook.llm.tables import read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least 50% in one of the labelled languages, regardless of their own label.

    Drops texts in other scripts, encoded data, and null, empty or letterless texts. If no document has a label, all
    rows are dropped. Rows with a null label are scored but not used for training. Duplicate rows are kept or
    dropped together, and the threshold is inclusive.
    """
    return filter_by_language(
        docs, fit_language_model(docs, can_reject=True), min_score=0.5
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash within a Hamming distance of 3, keeping one row per group: the one with the lowest id.

    Null ids sort last, and ties are broken by a hash of the text, then by the other columns. Null and blank texts
    all have fingerprint zero, so at most one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Matching uses only the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), ngram_words=10
    )


def pseudonymise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms keyed by the session secret.

    Preserves all rows and the length of each text. Nulls stay null, and duplicate rows remain identical.
    """
    return docs.withColumn(
        "text", pseudonymise_text(col("text"), get_session_secret(spark))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample sources to weights that cycle through 1, 2, 3; ``epoch`` numbers a document's copies.

    A null source sorts last. Null and blank texts are dropped, rows with the same source, id and text are
    sampled equally often, and an existing ``epoch`` column is overwritten.
    """
    return mix_sources(docs, cyclic_weights(docs), max_epochs=3)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", pseudonymise_personal_data),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
