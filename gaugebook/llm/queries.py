"""Named queries for the corpus operators. Each reads full tables from a data directory and reports on every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    split,
    trim,
)

from gaugebook.llm.alignment import (
    groups_digest,
    with_token_alignment,
    with_link_support,
)
from gaugebook.llm.decontamination import with_contamination
from gaugebook.llm.language import fit_language_model, with_language
from gaugebook.llm.mixing import cyclic_weights, with_repeat_counts, word_count
from gaugebook.llm.negatives import mine_hard_negatives
from gaugebook.llm.packing import pack_documents
from gaugebook.llm.pseudonyms import pseudonymise, get_session_secret
from gaugebook.llm.quality import fit_quality_model, with_quality
from gaugebook.llm.simhash import near_duplicate_groups
from gaugebook.llm.substrings import remove_repeated_substrings
from gaugebook.llm.tables import read_corpus_table
from gaugebook.llm.token_counts import load_tokenizer, with_token_counts
from gaugebook.llm.training import is_held_out
from gaugebook.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from gaugebook.llm.vocabularies import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    resolve_tokenizer_path,
)

MIN_QUALITY = 0.7
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark, ngram_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining words."""
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), window_words=35
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of three.
    """
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score from a network trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(col("doc_id"))
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(col("doc_id"))
    scored = with_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixed = with_repeat_counts(docs, cyclic_weights(docs), max_epochs=3).withColumn(
        "size", word_count(col("text"))
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("repeats")).alias("taken"),
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and per line using a 50,000-token byte-level vocabulary."""
    tokenizer = load_tokenizer(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    counts = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, split("text", "\n")
    )
    return counts.select(
        "doc_id",
        "n_tokens",
        col("part_tokens").alias("line_tokens"),
        "n_between",
        "n_crossing",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and types of the replaced PII values."""
    replaced = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), get_session_secret(spark)
    )
    return replaced.select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        "pii_kinds",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its similarity to rule-matched URLs."""
    classified = filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives, using every hundredth vector as an anchor.

    Each of an anchor's top five positives gets ten negatives with 30 to 90 percent of that positive's score.
    """
    return hard_negatives_among(read_corpus_table(spark, data_dir, "embeddings"))


def hard_negatives_among(embeddings: DataFrame) -> DataFrame:
    """Run the ``hard_negatives`` query on any DataFrame of labelled embeddings."""
    is_anchor = col("vec_id") % 100 == 0
    return mine_hard_negatives(
        embeddings, is_anchor, n_positives=5, n_negatives=10, percent_window=(30, 90)
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how frequent the alignment links are."""
    byte_tokenizer = ByteLevelTokenizer(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    sp_tokenizer = SentencePieceTokenizer(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_link_support(
        with_token_alignment(docs, byte_tokenizer, sp_tokenizer).drop("text")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        groups_digest().alias("groups_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 tokens; return each chunk with its step and token id checksum."""
    tokenizer = ByteLevelTokenizer(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), plain_specials=False
    )
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT
    )
    checksum = crc32("tokens").alias("ids_crc32")
    position_cols = ["sequence_id", "offset", "tier", "step_id", "rank"]
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )
