"""Repair stored cards using the metadata encoded in their IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, split, struct, substring, when

from gaugebook.functions.evaluation import with_columns_once
from gaugebook.functions.vectors import norm, unit_vector

_ID_PARTS = ("service", "metric_name", "environment", "region", "doc_date", "doc_type")
_VALID_ID_PATTERN = (
    r"^(?:[^|]+\|){4}(?!0000)\d{4}-\d\d-\d\d[^|]*\|(?:anomaly|summary)\z"
)


def repair_cards(cards: DataFrame, norm_tolerance: float = 0.01) -> DataFrame:
    """Restore filter metadata from ``doc_id``, normalize embeddings that are not unit length, and add ``outcome``.

    The outcome is ``repaired`` if anything changed and ``sound`` otherwise. A card with a malformed ID or a zero
    vector cannot be repaired, so it is left unchanged and marked ``quarantined``.
    """
    id_fields = {name: get("id_parts", index) for index, name in enumerate(_ID_PARTS)}
    id_fields["doc_date"] = substring(
        id_fields["doc_date"], 1, len("YYYY-MM-DD")
    ).try_cast("date")
    vector = col("embedding")
    vector_norm = col("length")
    needs_normalization = F.abs(vector_norm - 1) > norm_tolerance
    repair_exprs = {
        **id_fields,
        "embedding": when(
            needs_normalization, unit_vector(vector, vector_norm)
        ).otherwise(vector),
    }

    is_repairable = (
        col("doc_id").rlike(_VALID_ID_PATTERN)
        & id_fields["doc_date"].isNotNull()
        & (vector_norm > 0)
    )
    needs_repair = needs_normalization | (
        struct(*id_fields)
        != struct(*(value.alias(name) for name, value in id_fields.items()))
    )
    outcome = (
        when(~is_repairable, "quarantined")
        .when(needs_repair, "repaired")
        .otherwise("sound")
    )
    return (
        with_columns_once(cards, id_parts=split("doc_id", r"\|"), length=norm(vector))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: when(is_repairable, value).otherwise(col(name))
                for name, value in repair_exprs.items()
            }
        )
        .drop("id_parts", "length")
    )
