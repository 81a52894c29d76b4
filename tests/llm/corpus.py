"""Helpers for building small test corpora. All texts, languages and sources are synthetic."""

import random
from collections.abc import Callable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugebook.llm.vocabularies import resolve_tokenizer_path
from gaugebook.sources.tables import table_path
from tests.builders import table
from tests.comparison import run_duckdb_sql

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ri"],
    "bb": ["sch", "ürz", "ent", "pf", "orb", "ung"],
    "cc": ["жа", "ло", "ми", "тэ", "ну", "ры"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "é\u00a0区域 🛰",
    "nul\x00byte",
    "w" * 70_000,
]


def prose(n_words: int, seed: int, language: str = "aa") -> str:
    """Generate random text with one sentence of up to twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a two-partition DataFrame from tuples, filling missing trailing columns with null."""
    struct_type = StructType.fromDDL(schema)
    return table(
        spark, struct_type, [dict(zip(struct_type.names, row)) for row in rows]
    ).repartition(2)


def documents(spark, rows) -> DataFrame:
    return make_df(spark, "doc_id long, text string, lang string, source string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys([*names, "record", "row", "a.b `c`"], lit("mine"))
    )


def run_reference_sql(query: str, data_dir: str):
    tables = {
        name: pq.read_table(table_path(data_dir, name))
        for name in ("documents", "benchmark", "embeddings")
    }
    return run_duckdb_sql(query, data_dir, **tables)


@cache
def whole_text_encoder(
    name: str, plain_specials: bool = True
) -> Callable[[str], list[int]]:
    """Return a reference encoder that calls the tokenizer's upstream library directly."""
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
