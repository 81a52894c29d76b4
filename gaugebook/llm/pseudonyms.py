"""Replace PII in text with format-preserving pseudonyms.

Each validated value goes through a keyed permutation, so equal values get the same pseudonym in every document
and distinct values never collide, without a lookup table or a shuffle. Only built-in SQL functions are used.

Pseudonymisation is not anonymisation: anyone with the key can reverse it, and value frequencies are preserved.
Names, street addresses and values that fail validation are left unchanged.
"""

import hashlib
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gaugebook.functions.evaluation import let
from gaugebook.llm.columns import with_struct_fields
from gaugebook.llm.feistel import permute
from gaugebook.llm.pii_formats import FORMATS, PiiFormat

SECRET_SETTING = "spark.gaugebook.pseudonymSecret"
INSECURE_DEFAULT_SECRET = "published, for trial runs only"


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret configured in ``SECRET_SETTING``, or warn and fall back to an insecure default."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    warnings.warn(
        f"{SECRET_SETTING} is not set, so anyone can undo these pseudonyms",
        stacklevel=2,
    )
    return INSECURE_DEFAULT_SECRET


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` and add ``pii_kinds``, which lists the type of each changed value in order.

    Text length and all other content are preserved. If candidates overlap, the leftmost is used, with ties broken
    by format order. Null text stays null and has no PII types. Rows are processed independently, so duplicate rows
    get identical results and empty input gives empty output. An existing ``pii_kinds`` column is overwritten.

    The key appears as a literal in the query plan. To redact it from printed plans and event logs, set
    ``spark.sql.redaction.string.regex`` to ``pseudonym-key-[0-9a-f]+``.
    """
    return with_struct_fields(
        docs, _replace_pii(col("text").cast("string"), secret, formats, backwards=False)
    )


def pseudonymise_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Pseudonymise any text column, producing the same text as ``pseudonymise``."""
    return _replace_pii(text, secret, formats, backwards=False)["text"]


def restore_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Restore text that was pseudonymised with the same secret and formats."""
    return _replace_pii(text, secret, formats, backwards=True)["text"]


def _replace_pii(
    text: Column, secret: str, formats: Sequence[PiiFormat], backwards: bool
) -> Column:
    if not secret or not formats:
        raise ValueError("a secret and at least one format are needed")
    key = lit(f"pseudonym-key-{hashlib.sha256(secret.encode()).hexdigest()}")
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def build_replacement(value: Column) -> Column:
        def build_result(result: Column, kind: Column) -> Column:
            return struct(
                result.alias("value"), when(result != value, kind).alias("kind")
            )

        def permute_value(parsed: Column) -> Column:
            radices = parsed["radices"]
            derived_key = concat_ws(
                "|", key, parsed["kind"], parsed["tweak"], radices.cast("array<string>")
            )
            symbols = permute(parsed["symbols"], radices, derived_key, backwards)
            new_value = when(
                parsed.isNotNull(),
                let(symbols, lambda permuted: _write(formats, parsed, value, permuted)),
            )
            return let(
                new_value.otherwise(value),
                lambda result: build_result(result, parsed["kind"]),
            )

        return let(_parse_candidate(formats, value), permute_value)

    def apply_replacements(replacements: Column) -> Column:
        parts = zip_with(
            split(text, pattern),
            replacements["value"],
            lambda prefix, value: concat_ws("", prefix, value),
        )
        new_text = when(size(replacements) > 0, array_join(parts, "")).otherwise(text)
        kinds = F.filter(replacements["kind"], lambda kind: kind.isNotNull())
        return struct(new_text.alias("text"), kinds.alias("pii_kinds"))

    # Every format contains a digit or an @, and pre-filtering on those is much cheaper than the full pattern.
    candidates = regexp_extract_all(
        when(text.rlike("[0-9@]"), text).otherwise(""), lit(pattern), 0
    )
    return let(transform(candidates, build_replacement), apply_replacements)


def _parse_candidate(formats: Sequence[PiiFormat], value: Column) -> Column:
    """Parse a candidate with the first format that validates it, or return null if none does."""
    branches = []
    for index, fmt in enumerate(formats):
        is_valid, tweak, symbols, radices = fmt.read(value)
        parsed = struct(
            lit(index).alias("format"),
            lit(fmt.kind).alias("kind"),
            tweak.alias("tweak"),
            symbols.cast("array<long>").alias("symbols"),
            radices.cast("array<long>").alias("radices"),
        )
        branches.append(
            when(value.rlike(f"^(?:{fmt.pattern})$"), when(is_valid, parsed))
        )
    return coalesce(*branches)


def _write(
    formats: Sequence[PiiFormat], parsed: Column, value: Column, symbols: Column
) -> Column:
    branches = (
        when(parsed["format"] == index, fmt.write(value, symbols))
        for index, fmt in enumerate(formats)
    )
    return coalesce(*branches)
